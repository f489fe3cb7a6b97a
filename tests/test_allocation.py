"""Returns on loans and monthly snapshots on small rows made up for these tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from loanbook.plans import allocation, snapshots
from loanbook.sources import schemas as S
from loanbook.sources.warehouse import Warehouse

START = dt.date(2023, 1, 31)


def _yields(spark, receipts: dict[str, list[tuple[int, str]]], principal="1000.00"):
    """Realized yields of loans with receipts of (days since the start, amount), one installment per loan."""
    loans = spark.createDataFrame([(k, "2023-01", "P", "CLOSED", Decimal(principal), None, START, True) for k in receipts],
                                  "loan_id string, loan_cohort string, product_type string, loan_status string, principal_amount decimal(18,2), "
                                  "annual_rate decimal(18,9), origination_date date, is_valid boolean")
    installments = spark.createDataFrame([(k, k) for k in receipts], "installment_id string, loan_id string")
    rows = [(k, START + dt.timedelta(days), Decimal(amount), False, False) for k, flows in receipts.items() for days, amount in flows]
    payments = spark.createDataFrame(rows, "installment_id string, payment_date date, payment_amount decimal(18,2), is_reversed boolean, is_pending boolean")
    return {r.loan_id: r for r in allocation.loan_realized_yield(loans, installments, payments).collect()}


def test_yield_of_simple_loans(spark):
    got = _yields(spark, {"one year": [(365, "1100.00")], "loss": [(365, "500.00")], "even": [(30, "400.00"), (60, "600.00")],
                          "same day": [(0, "1200.00")], "none": [], "too fast": [(1, "1100.00")]})
    assert got["one year"].realized_rate == pytest.approx(0.1, abs=1e-12)
    assert got["loss"].realized_rate == pytest.approx(-0.5, abs=1e-12)
    assert got["even"].realized_rate == 0
    assert (got["same day"].total_received, got["same day"].realized_rate) == (0, None)
    assert (got["none"].total_received, got["none"].realized_rate) == (0, None)
    assert (got["too fast"].total_received, got["too fast"].realized_rate) == (1100, None)


def test_yield_discounts_receipts_to_the_principal(spark):
    rng = random.Random(5)
    receipts = {str(i): [(rng.randint(1, 1500), f"{rng.randint(1, 20000) / 100:.2f}") for _ in range(rng.randint(2, 30))] for i in range(40)}
    for key, row in _yields(spark, receipts).items():
        if row.realized_rate is not None and row.realized_rate > -0.999:
            assert sum(float(a) / (1 + row.realized_rate) ** (d / 365) for d, a in receipts[key]) == pytest.approx(1000, rel=1e-9)
            assert (row.realized_rate > 0) == (row.total_received > 1000)


def test_snapshots_upsert_by_loan_and_month(spark, tmp_path):
    def raw(*rows):
        return spark.createDataFrame(rows, S.RAW_LOAN_SNAPSHOTS)

    january, early, late = dt.date(2024, 1, 31), dt.datetime(2024, 2, 1), dt.datetime(2024, 5, 1)
    first = raw(("A", january, " active ", dt.date(2023, 12, 1), Decimal(5), early), ("A", january, "ACTIVE", None, Decimal(5), late),
                ("B", january, "closed", dt.date(2023, 1, 1), None, None), (None, january, "ACTIVE", None, None, early), ("C", None, "ACTIVE", None, None, early))
    warehouse = Warehouse.fresh(spark, "snapshots", str(tmp_path))
    staged = snapshots.stage_loan_snapshots(warehouse, first)
    assert {(r.loan_id, r.snapshot_month, r.loan_status, r.days_past_due, r.dpd_bucket) for r in staged.collect()} == {
        ("A", "2024-01", "ACTIVE", 0, "0"), ("B", "2024-01", "CLOSED", 395, "CLOSED")}
    later = snapshots.stage_loan_snapshots(warehouse, raw(("A", dt.date(2024, 2, 29), "ACTIVE", dt.date(2024, 1, 30), Decimal(4), late)))
    assert {(r.loan_id, r.snapshot_month, r.dpd_bucket) for r in later.collect()} == {
        ("A", "2024-01", "0"), ("B", "2024-01", "CLOSED"), ("A", "2024-02", "1-30")}
