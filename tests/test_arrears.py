"""Collections by arrears, survival and projections, on small cases worked by hand.

All loans, dates and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from loanbook.plans import arrears as A
from loanbook.plans import snapshots as SN
from loanbook.plans import staging as G
from loanbook.sources import schemas as S
from tests.conftest import raw, rows_by


def snapshot(loan: str, day: str, behind: int = 0, status: str = "ACTIVE") -> dict:
    missed = (dt.date.fromisoformat(day) - dt.timedelta(behind)).isoformat() if behind else None
    return {"loan_id": loan, "snapshot_date": day, "loan_status": status, "oldest_missed_due_date": missed, "loaded_at": f"{day}T03:00:00"}


def snapshots(spark, rows):
    return SN.clean_snapshots(raw(spark, "loan_snapshots", rows))


def test_payment_takes_the_bucket_of_the_last_snapshot_before_its_day(spark):
    loans = raw(spark, "loans", [{"loan_id": n, "term_months": 9, "origination_date": "2024-01-01"} for n in ("L1", "L2")])
    owed = raw(spark, "installments", [{"installment_id": i, "loan_id": n, "installment_number": 1, "due_date": "2024-02-01"} for i, n in (("I1", "L1"), ("I2", "L1"), ("I3", "L2"))])
    paid = lambda key, installment, day, amount, **more: {"payment_id": key, "installment_id": installment, "payment_date": day, "payment_amount": amount,
                                                         "payment_status": "CONFIRMED", "loaded_at": "2024-09-01T00:00:00", **more}
    payments = raw(spark, "payments", [
        paid("P1", "I1", "2024-02-29", 1),  # the day of the first snapshot: it does not count yet
        paid("P2", "I1", "2024-03-01", 2, loan_id="L2"), paid("P3", "I2", "2024-03-31", 4),  # the loan of the installment counts
        paid("P4", "I2", "2024-08-01", 8),  # an old snapshot is better than none
        paid("P5", "I3", "2024-03-05", 16), paid("P6", "I1", None, 32), paid("P7", "I1", "2024-03-02", 64, payment_status="PENDING")])
    states = snapshots(spark, [snapshot("L1", "2024-02-29", 10), snapshot("L1", "2024-03-31", 40), snapshot("L3", "2024-01-31", 5)])
    installments = G.clean_installments(owed, loans)
    got = A.collections_by_arrears_bucket(G.clean_payments(G.eligible_payments(payments, owed)), installments, states).collect()
    assert {(r.collection_month, r.dpd_bucket): (r.payment_count, r.loan_count, int(r.total_collected)) for r in got} == {
        ("2024-02", "NONE"): (1, 1, 1), ("2024-03", "1-30"): (2, 1, 6), ("2024-08", "31-60"): (1, 1, 8), ("2024-03", "NONE"): (1, 1, 16), (None, "NONE"): (1, 1, 32)}


def test_survival_counts_running_loans_only_while_observed(spark):
    loan = lambda name, **more: {"loan_id": name, "customer_id": "C", "origination_date": "2024-01-15", "principal_amount": 9, "annual_rate": 0.2,
                                 "term_months": 12, "loan_status": "ACTIVE", "product_type": "P", **more}
    loans = G.clean_loans(raw(spark, "loans", [*map(loan, "ABCDE"), loan("F", product_type=None), loan("G", principal_amount=0)]))
    rows = [snapshot("A", "2024-02-29", status=" default"), snapshot("A", "2024-04-30"), snapshot("B", "2024-02-29"),
            snapshot("C", "2024-04-30", status="DEFAULT"), snapshot("D", "2024-04-30", status="CLOSED"), snapshot("E", "2023-12-31", status="DEFAULT"),
            snapshot("E", "2024-05-31", status="DEFAULT"), snapshot("F", "2024-01-31"), snapshot("G", "2024-01-31")]
    got = A.survival_to_default(loans, snapshots(spark, rows)).collect()
    assert {r[:5]: r[5:] for r in map(tuple, got)} == {
        ("P", 1, 5, 1, 1): (pytest.approx(0.8), pytest.approx(0.8 * (1 / 20) ** 0.5)),
        ("P", 3, 3, 1, 1): (pytest.approx(0.8 * 2 / 3), pytest.approx(0.8 * 2 / 3 * (1 / 20 + 1 / 6) ** 0.5)),
        ("P", 4, 1, 1, 0): (0.0, None), (None, 0, 1, 0, 1): (1.0, 0.0)}


def test_projection_applies_the_past_moves_twelve_times(spark):
    month = lambda m: f"{2023 + m // 12}-{m % 12 + 1:02d}-28"
    # Of four loans up to date, one falls behind by more than 90 days at once and one closes; the rest stay.
    rows = [snapshot(n, month(0)) for n in "ABCD"] + [snapshot("A", month(1), 95), snapshot("B", month(1), status="CLOSED"), snapshot("C", month(1)), snapshot("D", month(1))]
    rows += [snapshot("C", month(12), 91), snapshot("D", month(13), 91), snapshot("E", month(1), 45)]
    got = A.projected_arrears(snapshots(spark, rows)).where("start_month < '2024'").collect()
    found = {(r.start_month, r.from_bucket): tuple(r)[2:] for r in got}
    still = 0.5 ** 12
    assert found == {
        ("2023-01", "0"): (4, 0.0, 0.0, 1.0, 0.5),  # nothing known yet: loans stay; D falls behind in the thirteenth month
        ("2023-02", "0"): (2, pytest.approx((1 - still) / 2), pytest.approx((1 - still) / 2), pytest.approx(still), 1.0),
        ("2023-02", "31-60"): (1, 0.0, 0.0, 1.0, 0.0)}
    early = rows_by(A.projected_arrears(snapshots(spark, rows[:8] + rows[-1:])).where("start_month = '2023-02'"), "from_bucket")
    assert early["0"]["behind_share"] == found["2023-02", "0"][1] and early["0"]["actual_behind_share"] is None


def test_collections_count_loans_without_a_group_for_each_loan_and_month(spark):
    """Sums go straight to months and buckets: groups of every loan and month would fill the memory of a task."""
    staged = [spark.createDataFrame([], schema) for schema in (S.STG_PAYMENTS, S.STG_INSTALLMENTS, S.STG_LOAN_SNAPSHOTS)]
    plan = A.collections_by_arrears_bucket(*staged)._jdf.queryExecution().analyzed().toString()
    groupings = [line.split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert groupings and not [g for g in groupings if "loan_id" in g and ("month" in g or "yyyy-MM" in g)]
