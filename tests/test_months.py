"""Staged payments by month: loads write what they touch, and a stopped load changes nothing.

The payments here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from loanbook.plans import analytics as A
from loanbook.plans import incremental as I
from loanbook.plans import quality as Q
from loanbook.plans import quality_by_month as QM
from loanbook.plans import staging as G
from loanbook.sources import months as M
from loanbook.sources.warehouse import Warehouse
from loanbook.streaming.followers import PaymentsSuiteFollower
from tests.conftest import raw


def payment(name: str, day: str | None, amount: int, loaded: str, status: str = "CONFIRMED") -> dict:
    return {"payment_id": name, "installment_id": "I1", "payment_amount": amount, "payment_date": day, "payment_status": status, "loaded_at": loaded}


def files(warehouse: Warehouse) -> dict[int, dict[str, float]]:
    """Files of every month with the time at which they were written."""
    folders = warehouse.folders_of(warehouse.current("staging", "payments")[1])
    return {month: {entry.path: entry.stat().st_mtime_ns for entry in os.scandir(folder.removeprefix("file:"))} for month, folder in folders.items()}


@pytest.fixture()
def installments(spark, warehouse):
    loans = raw(spark, "loans", [{"loan_id": "L1", "term_months": 3, "origination_date": "2025-01-01"}])
    table = raw(spark, "installments", [{"installment_id": "I1", "loan_id": "L1", "installment_number": 1, "due_date": "2025-02-15", "principal_due": 10, "interest_due": 1}])
    G.stage_installments(warehouse, table, loans)
    return table


def test_a_load_writes_only_the_months_it_touches(spark, warehouse, installments):
    rows = [payment("P1", "2025-01-05", 1, "2025-01-06"), payment("P2", "2025-02-05", 2, "2025-02-06"), payment("P3", "2025-03-05", 3, "2025-03-06"),
            payment("P4", None, 4, "2025-03-07")]
    G.stage_payments(warehouse, raw(spark, "payments", rows), installments)
    first, earlier = files(warehouse), warehouse.read("staging", "payments")
    assert first.keys() == {202501, 202502, 202503, 0}
    # P2 moves to April, which leaves February empty.
    rows += [payment("P2", "2025-04-05", 5, "2025-04-06")]
    G.stage_payments(warehouse, raw(spark, "payments", rows), installments)
    second = files(warehouse)
    assert second.keys() == {202501, 202503, 202504, 0} and all(second[m] == first[m] for m in (202501, 202503, 0))
    staged = {r.payment_id: r.payment_amount for r in warehouse.read("staging", "payments").collect()}
    assert staged == {"P1": 1, "P2": 5, "P3": 3, "P4": 4}
    named = spark.table(warehouse.table_name("staging", "payments"))
    assert {r.payment_id: r.payment_amount for r in named.collect()} == staged
    assert {r.payment_amount for r in earlier.collect()} == {1, 2, 3, 4}  # the version before can still be read
    later = Warehouse(spark, warehouse.root, "later_")
    assert {r.payment_id for r in later.read("staging", "payments", {202504, 0}).collect()} == {"P2", "P4"}
    assert spark.table(later.table_name("staging", "payments")).count() == 4


@pytest.mark.parametrize("stop_at", ["write_folders", "folder_list", "point_catalog"])
def test_a_load_stopped_halfway_is_made_good_by_the_next(spark, warehouse, installments, monkeypatch, stop_at):
    rows = [payment("P1", "2025-01-05", 1, "2025-01-06"), payment("P2", "2025-02-05", 2, "2025-02-06")]
    I.load_and_refresh(warehouse, raw(spark, "payments", rows), installments)
    rows += [payment("P1", "2025-02-07", 7, "2025-03-01"), payment("P3", "2025-03-05", 3, "2025-03-06")]
    step = getattr(M, stop_at)

    def stopped(*args):
        if stop_at == "write_folders":  # as far as one of the months
            step(args[0].where("payment_id = 'P3'"), *args[1:])
        raise RuntimeError("simulated loss of the driver")

    with monkeypatch.context() as patch:
        patch.setattr(M, stop_at, stopped)
        with pytest.raises(RuntimeError, match="simulated"):
            G.stage_payments(warehouse, raw(spark, "payments", rows), installments)
    later = Warehouse(spark, warehouse.root, "later_")
    assert later.read("staging", "payments").count() == (3 if stop_at == "point_catalog" else 2)
    mart = I.load_and_refresh(later, raw(spark, "payments", rows), installments)
    assert {r.payment_id: r.payment_amount for r in later.read("staging", "payments").collect()} == {"P1": 7, "P2": 2, "P3": 3}
    assert {(str(r.collection_date), r.total_collected) for r in mart.collect()} == {("2025-02-05", 2), ("2025-02-07", 7), ("2025-03-05", 3)}


def test_a_refresh_reads_only_months_written_since(spark, warehouse, installments, monkeypatch):
    rows = [payment(f"P{i}", f"2025-{i:02}-05", i, f"2025-{i:02}-06") for i in range(1, 10)]
    I.load_and_refresh(warehouse, raw(spark, "payments", rows), installments)
    G.stage_payments(warehouse, raw(spark, "payments", [payment("P3", "2025-03-08", 30, "2025-10-01")]), installments)
    seen = []
    read = Warehouse.read_folders
    monkeypatch.setattr(Warehouse, "read_folders", lambda self, folders, schema: seen.extend(folders) or read(self, folders, schema))
    mart = I.refresh_collections(warehouse)
    assert {folder[-6:] for folder in seen} == {"202503"}
    assert {(str(r.collection_date), r.total_collected) for r in mart.where(F.month("collection_date") == 3).collect()} == {("2025-03-08", 30)}
    assert mart.count() == 9


def test_any_batches_equal_one_load(spark, warehouse, installments, tmp_path):
    rng = random.Random(6)
    day = lambda n: (dt.date(2025, 1, 1) + dt.timedelta(n)).isoformat()
    rows = [payment(f"P{rng.randint(1, 40)}", rng.choice([None, day(rng.randint(0, 200))]), rng.randint(1, 9), day(n), rng.choice(["CONFIRMED", "PENDING", "REVERSED"])) for n in range(120)]
    once = G.clean_payments(G.eligible_payments(raw(spark, "payments", rows), installments)).drop("loaded_at")
    for cut in (30, 31, 90, 120):
        mart = I.load_and_refresh(warehouse, raw(spark, "payments", rows[:cut]), installments)
    staged = warehouse.read("staging", "payments")
    assert sorted(map(str, staged.drop("loaded_at").collect())) == sorted(map(str, once.collect()))
    full = A.daily_collections(spark, staged, warehouse.read("staging", "installments"))
    assert sorted(map(str, mart.collect())) == sorted(map(str, full.collect()))


def test_payment_rules_are_counted_again_only_for_changed_months(spark, warehouse, installments, monkeypatch):
    rows = [payment(f"P{i:02}", None if i % 11 == 0 else f"2025-0{i % 3 + 1}-05", i, "2025-04-01", rng) for i, rng in enumerate(["CONFIRMED", "late", "odd"] * 12, 1)]
    follow, counted, count = PaymentsSuiteFollower(), [], QM.count_by_month
    monkeypatch.setattr(QM, "count_by_month", lambda df, date, key, rules, folders: counted.append(set(folders)) or count(df, date, key, rules, folders))
    G.create_payments(warehouse)
    for table in ([], rows, rows + [payment("P03", "2025-02-09", 5, "2025-05-01")], rows + [payment("P40", "2025-03-09", 5, "2025-06-01", "odd")]):
        G.stage_payments(warehouse, raw(spark, "payments", table), installments)
        follow(warehouse)
        whole = Q.payments_suite(warehouse.read("staging", "payments"))
        assert list(map(tuple, warehouse.read("quality", "payments_suite").collect())) == list(map(tuple, whole.collect()))
    follow(warehouse)
    assert counted == [{0, 202501, 202502, 202503}, {202501, 202502}, {202503}]


def test_repeated_keys_within_a_month_are_counted(spark):
    table = spark.createDataFrame([("A", dt.date(2025, 1, 1)), ("A", dt.date(2025, 1, 2)), ("B", dt.date(2025, 1, 2)), (None, None), (None, None)], "k string, d date")
    rules = [Q.expect_row_count_above(4), Q.expect_unique("k"), Q.expect_not_null("k")]
    report = QM.add_up(QM.count_by_month(table, "d", "k", rules, {202501: "a", 0: "b"}), "s", rules)
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, Q.run_suite(table, "s", "k", rules).collect()))
