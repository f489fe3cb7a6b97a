"""Properties that must hold on any input: order independence, sums that add up, skew."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.plans import analytics as A
from loanbook.plans import staging as G
from loanbook.sources.raw import RawTables
from tests.conftest import raw

RUN = "2025-10-01T00:00:00"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_staging_ignores_input_order_and_partitioning(spark, data_dir):
    src = RawTables.read(spark, f"{data_dir}/sf0.001")
    def shuffled(df):
        return df.orderBy(F.rand(7)).repartition(5)
    for clean, args in ((G.clean_customers, (src.customers,)), (G.clean_loans, (src.loans,)),
                        (G.clean_installments, (src.installments, src.loans))):
        assert _rows(clean(*args, RUN)) == _rows(clean(*[shuffled(a) for a in args], RUN))
    pays = G.clean_payments(G.eligible_payments(src.payments, src.installments), RUN)
    pays_shuffled = G.clean_payments(G.eligible_payments(shuffled(src.payments), src.installments), RUN)
    assert _rows(pays) == _rows(pays_shuffled)


def test_collections_add_up_and_balances_stay_non_negative(spark, data_dir):
    s = jobs.staged_view(spark, f"{data_dir}/sf0.001")
    daily = A.daily_collections(spark, s.payments, s.installments)
    broken = daily.where(F.col("collection_date").isNotNull()
                         & (F.col("on_time_collected") + F.col("late_collected") != F.col("total_collected")))
    assert broken.count() == 0
    balances = A.installment_balances(spark, s.installments, s.payments)
    assert balances.where(F.col("balance") < 0).count() == 0


def test_one_loan_with_a_third_of_the_payments(spark):
    # Made-up portfolio: loan L0 carries a third of all payment rows.
    installments = [{"installment_id": f"I{l}-{n}", "loan_id": f"L{l}", "installment_number": n,
                     "due_date": dt.date(2025, n, 10).isoformat(), "principal_due": 100, "interest_due": 5,
                     "installment_status": "DUE"} for l in range(30) for n in range(1, 4)]
    loans = [{"loan_id": f"L{l}", "term_months": 3, "origination_date": "2025-01-01"} for l in range(30)]
    payments = []
    for i in range(600):
        loan = 0 if i % 3 == 0 else 1 + i % 29
        n = 1 + i % 3
        day = 1 + i % 28
        payments.append({"payment_id": f"P{i}", "loan_id": f"L{loan}", "installment_id": f"I{loan}-{n}",
                         "payment_date": dt.date(2025, n, day).isoformat(), "payment_amount": 1 + i % 7,
                         "payment_status": "CONFIRMED", "loaded_at": "2025-06-01T02:00:00"})
    raw_inst = raw(spark, "installments", installments)
    staged_inst = G.clean_installments(raw_inst, raw(spark, "loans", loans), RUN)
    staged_pay = G.clean_payments(G.eligible_payments(raw(spark, "payments", payments), raw_inst), RUN)
    got = {r["collection_date"]: r for r in A.daily_collections(spark, staged_pay, staged_inst).collect()}
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for p in payments:
        due = dt.date(2025, int(p["installment_id"].split("-")[1]), 10)
        day = dt.date.fromisoformat(p["payment_date"])
        w = want[day]
        w[0] += 1
        w[1] += Decimal(p["payment_amount"])
        w[2] += Decimal(p["payment_amount"]) if day > due else 0
    assert set(got) == set(want)
    for day, (count, total, late) in want.items():
        assert (got[day]["payment_count"], got[day]["total_collected"], got[day]["late_collected"]) == (count, total, late)
    paid = {r["installment_id"]: r["total_paid"] for r in A.paid_per_installment(spark, staged_pay).collect()}
    assert sum(paid.get(f"I0-{n}", 0) for n in range(1, 4)) == sum(Decimal(p["payment_amount"])
                                                           for p in payments if p["loan_id"] == "L0")
