"""Incremental loads: batches equal one load, the daily replay equals running it, marts follow.

Hand-built rows here (ids, amounts, dates) are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from loanbook.plans import analytics as A
from loanbook.plans import incremental as I
from loanbook.plans import refresh as RF
from loanbook.plans import staging as G
from loanbook.sources.raw import RawTables
from loanbook.sources.warehouse import Warehouse
from tests.conftest import raw

BUSINESS = ["payment_id", "loan_id", "installment_id", "payment_date", "payment_amount", "payment_channel",
            "payment_status", "raw_loaded_at", "has_null_channel", "is_reversed", "is_pending"]


def _same(a, b, cols):
    x, y = a.select(*cols), b.select(*cols)
    return x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()


def test_two_batches_equal_one_load(spark, data_dir, tmp_path):
    src = RawTables.read(spark, f"{data_dir}/sf0.001")
    once = Warehouse.fresh(spark, "once", root=str(tmp_path))
    full = G.stage_payments(once, src.payments, src.installments)
    twice = Warehouse.fresh(spark, "twice", root=str(tmp_path))
    resumed = I.resume_payment_load(twice, src.payments, src.installments, "2024-01-01T00:00:00+00:00",
                                    "2025-10-01T00:00:00", "2025-10-02T00:00:00")
    assert _same(full, resumed, BUSINESS)
    early = resumed.where(F.col("raw_loaded_at") < F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)))
    assert early.select("loaded_at").distinct().count() == 1
    version = twice.current("staging", "payments")
    I.load_before(twice, src.payments, src.installments, None, "2025-10-03T00:00:00")
    assert twice.current("staging", "payments") == version  # a third run changes nothing


def test_incremental_mart_equals_full_rebuild(spark, data_dir, tmp_path):
    src = RawTables.read(spark, f"{data_dir}/sf0.001")
    wh = Warehouse.fresh(spark, "incremental", root=str(tmp_path))
    G.stage_installments(wh, src.installments, src.loans)
    mart = I.load_in_batches(wh, src.payments, src.installments,
                             ["2023-01-01T00:00:00+00:00", "2024-06-01T00:00:00+00:00"])
    full = A.daily_collections(spark, wh.read("staging", "payments"), wh.read("staging", "installments"))
    assert _same(mart, full, full.columns)


def test_daily_replay_matches_loading_day_by_day(spark, warehouse):
    inst = raw(spark, "installments", [{"installment_id": "I1"}, {"installment_id": "I2"}])
    pays = raw(spark, "payments", [
        {"payment_id": "P1", "installment_id": "I1", "payment_amount": 5, "loaded_at": "2025-01-01T02:00:00"},
        {"payment_id": "P2", "installment_id": "I2", "payment_amount": 5, "loaded_at": "2025-01-01T15:00:00"},
        {"payment_id": "P1", "installment_id": "I1", "payment_amount": 6, "loaded_at": "2025-01-03T02:00:00"},
        {"payment_id": "P3", "installment_id": "I9", "payment_amount": 5, "loaded_at": "2025-01-04T02:00:00"},
        {"payment_id": "P4", "installment_id": "I1", "payment_amount": 0, "loaded_at": "2025-01-04T03:00:00"},
        {"payment_id": "P2", "installment_id": "I2", "payment_amount": 7, "loaded_at": "2025-01-02T01:00:00"},
        {"payment_id": "P5", "installment_id": "I2", "payment_amount": 7, "loaded_at": None},
    ])
    report = [tuple(r) for r in I.replay_daily_payment_loads(pays, inst).orderBy("load_day").collect()]
    days = [dt.date(2025, 1, d) for d in range(1, 5)]
    literal = I.replay_by_loading(spark, warehouse, pays, inst, days)
    norm = [(d, w.astimezone(dt.timezone.utc) if w.tzinfo else w, s, n, u) for d, w, s, n, u in literal]
    got = [(d, w if w.tzinfo else w.replace(tzinfo=dt.timezone.utc), s, n, u) for d, w, s, n, u in report]
    assert [r[0] for r in got] == days
    assert [r[2:] for r in got] == [r[2:] for r in norm]
    assert [r[1].astimezone(dt.timezone.utc) for r in got] == [r[1].astimezone(dt.timezone.utc) for r in norm]


def test_ingest_appends_and_refresh_counts(spark, data_dir, tmp_path):
    src = RawTables.read(spark, f"{data_dir}/sf0.001")
    wh = Warehouse.fresh(spark, "whole-job", root=str(tmp_path))
    first = dict(RF.ingest_raw(wh, src).collect())
    second = dict(RF.ingest_raw(wh, src).collect())
    assert second == {k: 2 * v for k, v in first.items()}
    counts = dict(RF.refresh_portfolio(wh, src, "2025-09-30", "2025-10-01T00:00:00").collect())
    again = dict(RF.refresh_portfolio(wh, src, "2025-09-30", "2025-10-02T00:00:00").collect())
    assert counts == again and len(counts) == 8
    assert counts["analytics.top_delinquent_loans"] <= 10


def test_views_read_current_staging(spark, tmp_path):
    wh = Warehouse.fresh(spark, "views", root=str(tmp_path))
    customers = raw(spark, "customers", [{"customer_id": "C1", "segment": "SME", "monthly_income": 1,
                                          "created_at": "2020-01-01"}])
    loans = raw(spark, "loans", [{"loan_id": "L1", "customer_id": "C1", "origination_date": "2025-01-01",
                                  "principal_amount": 10, "annual_rate": 0.2, "term_months": 3,
                                  "loan_status": "DEFAULT"}])
    inst = raw(spark, "installments", [])
    G.stage_customers(wh, customers)
    G.stage_loans(wh, loans)
    G.stage_installments(wh, inst, loans)
    G.stage_payments(wh, raw(spark, "payments", []), inst)
    view = A.publish_views(wh, "2025-06-01")["cohort_portfolio"]
    assert spark.table(view).first()["loan_count"] == 1
    more = raw(spark, "loans", [{"loan_id": "L2", "customer_id": "C1", "origination_date": "2025-01-02",
                                 "principal_amount": 10, "annual_rate": 0.2, "term_months": 3,
                                 "loan_status": "DEFAULT"}])
    G.stage_loans(wh, more)
    assert spark.table(view).first()["loan_count"] == 2


def test_daily_replay_matches_loading_day_by_day_on_real_payments(spark, data_dir, tmp_path):
    src = RawTables.read(spark, f"{data_dir}/sf0.001")
    report = I.replay_daily_payment_loads(src.payments, src.installments).orderBy("load_day").limit(8).collect()
    days = [r["load_day"] for r in report]
    wh = Warehouse.fresh(spark, "replay", root=str(tmp_path))
    literal = I.replay_by_loading(spark, wh, src.payments, src.installments, days)
    assert [tuple(r)[2:] for r in report] == [r[2:] for r in literal]
    assert ([r["high_watermark"].astimezone(dt.timezone.utc) for r in report]
            == [w.astimezone(dt.timezone.utc) for _, w, *_ in literal])


def test_ingest_rejects_a_file_whose_types_drift(spark, tmp_path):
    import pytest

    from loanbook import jobs

    landing = f"{tmp_path}/landing"
    for name in ("customers", "loans", "installments", "payments"):
        rows = raw(spark, name, [])
        if name == "loans":  # term_months landed as text: does not fit bigint
            rows = raw(spark, name, [{"loan_id": "L1"}]).withColumn("term_months", F.lit("twelve"))
        rows.write.parquet(f"{landing}/{name}.parquet")
    wh = Warehouse.fresh(spark, "ingest", root=str(tmp_path))
    with pytest.raises(Exception, match="term_months"):
        jobs.ingest_raw_tables(spark, landing, warehouse=wh).collect()


def test_refresh_keeps_an_untouched_null_date(spark, tmp_path):
    loans = raw(spark, "loans", [{"loan_id": "L1", "term_months": 3, "origination_date": "2025-01-01"}])
    inst = raw(spark, "installments", [{"installment_id": "I1", "loan_id": "L1", "installment_number": 1,
                                        "due_date": "2025-02-01", "principal_due": 10, "interest_due": 1}])
    pays = raw(spark, "payments", [
        {"payment_id": "P1", "installment_id": "I1", "payment_amount": 5, "payment_date": None,
         "payment_status": "CONFIRMED", "loaded_at": "2025-01-10T02:00:00"},
        {"payment_id": "P2", "installment_id": "I1", "payment_amount": 6, "payment_date": "2025-02-03",
         "payment_status": "CONFIRMED", "loaded_at": "2025-03-10T02:00:00"}])
    wh = Warehouse.fresh(spark, "nulldate", root=str(tmp_path))
    G.stage_installments(wh, inst, loans)
    mart = I.load_in_batches(wh, pays, inst, ["2025-02-01T00:00:00+00:00"])
    full = A.daily_collections(spark, wh.read("staging", "payments"), wh.read("staging", "installments"))
    assert _same(mart, full, full.columns) and mart.count() == 2


def test_a_payment_load_does_not_compute_its_rows_only_to_see_whether_there_are_any(spark, warehouse, monkeypatch):
    """The join with all installments behind the rows would run twice.  All rows are made up for the test."""
    probes = []
    monkeypatch.setattr(type(spark.range(0)), "isEmpty", lambda df: probes.append(df) or not df.take(1))
    installments = raw(spark, "installments", [{"installment_id": "I1"}])
    payments = raw(spark, "payments", [{"payment_id": "P1", "installment_id": "I1", "payment_amount": 5, "loaded_at": "2025-01-01T02:00:00"}])
    assert G.stage_payments(warehouse, payments, installments).count() == 1
    version = warehouse.current(G.STAGING, "payments")
    assert G.stage_payments(warehouse, payments, installments).count() == 1  # nothing new: the table stays as it is
    assert warehouse.current(G.STAGING, "payments") == version and not probes
