"""Table versions and marts stay right over crashes, restaging and bad files.

All rows are made up for these tests.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.plans import analytics as A
from loanbook.plans import incremental as I
from loanbook.plans import schedules
from loanbook.plans import staging as G
from loanbook.sources.warehouse import Warehouse, is_local_path, shared_root
from tests.conftest import raw


def test_versions_beyond_six_digits_are_found(spark, warehouse):
    warehouse.commit("analytics", "t", spark.range(2))
    warehouse._current["analytics", "t"] = (999_998, warehouse.current("analytics", "t")[1])
    for n in (3, 4, 5):
        warehouse.commit("analytics", "t", spark.range(n))
        assert Warehouse(spark, warehouse.root, "other_").read("analytics", "t").count() == n
    assert warehouse.current("analytics", "t")[0] == 1_000_001


def test_an_incomplete_version_is_never_read(spark, warehouse):
    warehouse.commit("analytics", "t", spark.range(2))
    folder = warehouse.commit("analytics", "t", spark.range(100))
    os.remove(f"{folder.removeprefix('file:')}/_SUCCESS")  # as a driver lost during the job commit leaves it
    assert Warehouse(spark, warehouse.root, "other_").read("analytics", "t").count() == 2


class ClusterSession:
    """Just the settings of a session on a cluster (made up for this test)."""

    def __init__(self, **settings: str) -> None:
        self.conf = {name.replace("_", "."): value for name, value in settings.items()}
        self.sparkContext = self
        self.master = "spark://host:7077"

    def getCheckpointDir(self) -> None:
        return None


def test_a_cluster_never_falls_back_to_a_local_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(ClusterSession(spark_sql_warehouse_dir="file:/home/me/spark-warehouse"))
    assert shared_root(ClusterSession(spark_sql_warehouse_dir="hdfs://lake/tables/")) == "hdfs://lake/tables"
    assert shared_root(ClusterSession(spark_checkpoint_dir="/mnt/shared/")) == "/mnt/shared"
    assert is_local_path("/tmp") and not is_local_path("s3a://lake")


LOANS = [{"loan_id": "L1", "term_months": 3, "origination_date": "2025-01-01"}]


def _installment(due: str) -> dict:
    return {"installment_id": "I1", "loan_id": "L1", "installment_number": 1, "due_date": due, "principal_due": 10, "interest_due": 1}


def _payment(name: str, day: str, amount: int) -> dict:
    return {"payment_id": name, "installment_id": "I1", "payment_amount": amount, "payment_date": day,
            "payment_status": "CONFIRMED", "loaded_at": f"{day}T22:00:00"}


def test_mart_catches_up_with_whatever_changed_staging(spark, warehouse):
    loans, inst = raw(spark, "loans", LOANS), raw(spark, "installments", [_installment("2025-02-10")])
    payments = [_payment("P1", "2025-02-03", 5), _payment("P2", "2025-02-05", 6)]
    equal = lambda: sorted(map(str, wh.read("analytics", "daily_collections").collect())) == sorted(
        map(str, A.daily_collections(spark, wh.read("staging", "payments"), wh.read("staging", "installments")).collect()))
    wh = warehouse
    G.stage_installments(wh, inst, loans)
    I.load_and_refresh(wh, raw(spark, "payments", payments[:1]), inst)
    assert equal()
    # A run that stops after its load, as a separate payment load does.
    G.stage_payments(wh, raw(spark, "payments", payments), inst)
    assert not equal()
    wh = Warehouse(spark, wh.root, "later_")
    I.load_and_refresh(wh, raw(spark, "payments", payments), inst)
    assert equal() and wh.read("analytics", "daily_collections").count() == 2
    # The due date moves: both payments are late now.
    G.stage_installments(wh, raw(spark, "installments", [_installment("2025-02-01")]), loans)
    version = wh.current("analytics", "daily_collections")
    I.refresh_collections(wh)
    assert equal() and wh.read("analytics", "daily_collections").agg(F.sum("late_collected")).first()[0] == 11
    latest = wh.current("analytics", "daily_collections")
    I.refresh_collections(wh)
    assert version != latest == wh.current("analytics", "daily_collections")


def test_a_load_without_eligible_rows_writes_nothing(spark, warehouse):
    inst = raw(spark, "installments", [_installment("2025-02-10")])
    rows = [_payment("P1", "2025-02-03", 5)]
    G.stage_payments(warehouse, raw(spark, "payments", rows), inst)
    before = warehouse.current("staging", "payments")
    rows.append(_payment("P2", "2025-03-03", 5) | {"installment_id": "unknown"})
    G.stage_payments(warehouse, raw(spark, "payments", rows), inst)
    assert warehouse.current("staging", "payments") == before


def _land(spark, folder, **changed) -> str:
    for name in ("customers", "loans", "installments", "payments"):
        changed.get(name, raw(spark, name, [])).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_a_renamed_column_fails_the_read(spark, warehouse, tmp_path):
    renamed = raw(spark, "payments", [_payment("P1", "2025-02-03", 5)]).withColumnRenamed("payment_amount", "amount")
    with pytest.raises(ValueError, match="lacks the columns payment_amount"):
        jobs.ingest_raw_tables(spark, _land(spark, tmp_path, payments=renamed), warehouse=warehouse)


def test_gate_over_unreadable_files(spark, warehouse, tmp_path, caplog):
    for name in ("customers", "loans", "installments", "payments"):
        (tmp_path / f"{name}.parquet").write_text("not a Parquet file")
    assert tuple(jobs.quality_gate(spark, str(tmp_path), warehouse=warehouse).first()) == (0, 0, 1)
    assert "could not be read" in caplog.text


def test_schedule_adds_up_to_the_cent(spark):
    loans = spark.createDataFrame(
        [("L1", "2025-01-31", 7, Decimal("1000.00"), Decimal("0.24"), True), ("L2", "2025-01-31", 3, Decimal("100.00"), Decimal("0"), True)],
        "loan_id string, origination_date string, term_months long, principal_amount decimal(18,2), annual_rate decimal(18,9), is_valid boolean",
    ).withColumn("origination_date", F.to_date("origination_date"))
    staged = spark.createDataFrame([("I1", "L1", 1, Decimal(1), Decimal(2)), ("I2", "L1", 1, Decimal(3), Decimal(4))],
                                   "installment_id string, loan_id string, installment_number long, principal_due decimal(18,2), interest_due decimal(18,2)")
    rows = schedules.amortization_schedule(loans, staged).orderBy("loan_id", "installment_number").collect()
    assert [r.installment_number for r in rows] == [*range(1, 8), 1, 2, 3]
    assert all(r.payment == r.interest + r.principal and r.closing_balance == r.opening_balance - r.principal for r in rows)
    assert sum(r.principal for r in rows[:7]) == 1000 and rows[6].closing_balance == 0
    assert {r.payment for r in rows[:6]} == {Decimal("154.51")} and rows[0].interest == 20 and rows[0].scheduled_principal_due == 1
    assert [r.payment for r in rows[7:]] == [Decimal("33.33"), Decimal("33.33"), Decimal("33.34")]


def test_ageing_ignores_a_paid_installment_that_was_underpaid(spark):
    loans = spark.createDataFrame([("L1", Decimal(0)), ("L2", Decimal(4))], "loan_id string, outstanding decimal(38,2)")
    balances = spark.createDataFrame([("L1", "2025-01-01", "PAID", Decimal(1)), ("L2", "2025-01-01", "LATE", Decimal(4))],
                                     "loan_id string, due_date string, installment_status string, balance decimal(38,2)")
    rows = schedules.arrears_ageing_buckets(loans, balances.withColumn("due_date", F.to_date("due_date")), "2025-01-11").collect()
    assert [(r.dpd_bucket, r.loan_count, r.past_due_balance) for r in rows] == [("current", 1, 0), ("1-30", 1, 4)]


def test_run_log_keeps_every_run_and_tells_bad_data_from_broken_runs(spark, warehouse, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    first = jobs.quality_run_log(spark, source, "2025-01-01T00:00:00", warehouse).collect()
    assert {r.failure_kind for r in first} <= {None, "violations"} and all(r.cause is None for r in first)
    for name in ("customers", "loans", "installments", "payments"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "payments":  # made up: a payment without its key, newer than all others
            newest = rows.where("loaded_at is not null").orderBy(F.desc("loaded_at")).limit(1)
            rows = rows.union(newest.withColumn("payment_id", F.lit(None).cast("string"))
                              .withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 1 day")).select(rows.columns))
        if name == "customers":
            (tmp_path / "customers.parquet").write_text("not a table")
        else:
            rows.write.parquet(f"{tmp_path}/{name}.parquet")
    second = {r.suite: r for r in jobs.quality_run_log(spark, str(tmp_path), "2025-01-02T00:00:00", warehouse).collect()}
    assert "NULL payment_id" in second["payments"].cause
    assert second["payments"].failure_kind == "rejected_data"
    assert second["customers"].failure_kind == "error" and second["customers"].cause
    log = spark.read.parquet(warehouse.location("raw", "quality_runs"))
    assert log.groupBy("run_ts").count().count() == 2
    assert sorted(map(str, log.orderBy("run_ts").limit(len(first)).collect())) == sorted(map(str, first))
