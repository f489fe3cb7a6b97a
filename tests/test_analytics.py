"""Analytics rules on small staged tables (all ids and amounts are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from loanbook.plans import analytics as A
from loanbook.plans import staging as G
from tests.conftest import raw, rows_by

RUN = "2025-10-01T00:00:00"
AS_OF = "2025-04-30"


def _book(spark, customers, loans, installments, payments):
    raw_loans = raw(spark, "loans", loans)
    raw_inst = raw(spark, "installments", installments)
    return (G.clean_loans(raw_loans, RUN), G.clean_customers(raw(spark, "customers", customers), RUN),
            G.clean_installments(raw_inst, raw_loans, RUN),
            G.clean_payments(G.eligible_payments(raw(spark, "payments", payments), raw_inst), RUN))


def _customer(cid, valid=True, name=None):
    return {"customer_id": cid, "full_name": name or cid, "city": "x", "segment": "SME" if valid else "nope",
            "monthly_income": 10, "created_at": "2020-01-01"}


def _loan(lid, cid, status="ACTIVE", principal=1000, date="2025-01-05"):
    return {"loan_id": lid, "customer_id": cid, "origination_date": date, "principal_amount": principal,
            "annual_rate": 0.2, "term_months": 12, "loan_status": status, "product_type": "P"}


def _inst(iid, lid, n, due, status, principal=100, interest=10):
    return {"installment_id": iid, "loan_id": lid, "installment_number": n, "due_date": due,
            "principal_due": principal, "interest_due": interest, "installment_status": status}


def _pay(pid, iid, amount, date, status="CONFIRMED", loaded="2025-04-01T02:00:00"):
    return {"payment_id": pid, "installment_id": iid, "loan_id": None, "payment_amount": amount,
            "payment_date": date, "payment_status": status, "loaded_at": loaded, "payment_channel": "PSE"}


def test_balances_floor_at_zero_and_ignore_unsettled(spark):
    loans, customers, inst, pays = _book(
        spark, [_customer("C1")], [_loan("L1", "C1")],
        [_inst("I1", "L1", 1, "2025-02-05", "PAID"), _inst("I2", "L1", 2, "2025-03-05", "PARTIAL")],
        [_pay("P1", "I1", 60, "2025-02-01"), _pay("P2", "I1", 70, "2025-02-02"),
         _pay("P3", "I2", 50, "2025-03-01"), _pay("P4", "I2", 40, "2025-03-02", status="REVERSED"),
         _pay("P5", "I2", 40, "2025-03-02", status=None)])
    out = rows_by(A.installment_balances(spark, inst, pays), "installment_id")
    assert out["I1"]["total_paid"] == Decimal("130.00") and out["I1"]["balance"] == Decimal("0.00")
    assert out["I2"]["total_paid"] == Decimal("50.00") and out["I2"]["balance"] == Decimal("60.00")


def test_delinquency_views_apply_different_filters(spark):
    loans, customers, inst, pays = _book(
        spark,
        [_customer("C1"), _customer("C2", valid=False)],
        [_loan("L1", "C1", "DEFAULT"),                       # no installments
         _loan("L2", "C2"),                                   # invalid customer, late installment
         _loan("L3", "C1"),                                   # invalid LATE installment still counts
         _loan("L4", "C1"),                                   # DUE with NULL interest: outstanding NULL
         _loan("L5", "C1", "CLOSED")],
        [_inst("I2", "L2", 1, "2025-03-01", "LATE"),
         _inst("I3", "L3", 1, "2025-04-10", "LATE", principal=-5),
         _inst("I4", "L4", 1, "2025-05-01", "DUE", interest=None),
         _inst("I5", "L5", 1, "2025-03-01", "LATE")],
        [])
    delinquency = rows_by(A.loan_delinquency(spark, loans, customers, inst, pays, AS_OF), "loan_id")
    assert set(delinquency) == {"L1", "L3", "L4"}
    assert delinquency["L1"]["portfolio_state"] == "DELINQUENT" and delinquency["L1"]["days_overdue"] == 0
    assert delinquency["L1"]["outstanding"] == Decimal("0.00")
    assert delinquency["L3"]["portfolio_state"] == "DELINQUENT" and delinquency["L3"]["days_overdue"] == 20
    assert delinquency["L4"]["portfolio_state"] == "CURRENT" and delinquency["L4"]["outstanding"] is None
    arrears = rows_by(A.loan_arrears(spark, loans, customers, inst, pays, AS_OF), "loan_id")
    assert set(arrears) == {"L2", "L3"}  # L1 has no installments; L2's customer is invalid but present
    top = A.top_delinquent_loans(spark, loans, customers, inst, pays, AS_OF).collect()
    assert [r["loan_id"] for r in top] == ["L2", "L3"] and [r["ranking"] for r in top] == [1, 2]


def test_top_ten_breaks_ties_on_loan_id(spark):
    customers = [_customer("C1")]
    loans = [_loan(f"L{i:02d}", "C1") for i in range(12)]
    inst = [_inst(f"I{i:02d}", f"L{i:02d}", 1, "2025-03-01", "LATE") for i in range(12)]
    l, c, i, p = _book(spark, customers, loans, inst, [])
    top = A.top_delinquent_loans(spark, l, c, i, p, AS_OF).collect()
    assert [r["ranking"] for r in top] == list(range(1, 11))
    assert [r["loan_id"] for r in top] == [f"L{i:02d}" for i in range(10)]
    assert top[0]["outstanding_pct"] == 11.0  # 110 of 1,000


def test_cohort_rate_is_100_or_0_and_average_rounds_half_up(spark):
    loans, customers, inst, pays = _book(
        spark, [_customer("C1")],
        [_loan("L1", "C1", date="2025-01-05"), _loan("L2", "C1", date="2025-01-06"), _loan("L3", "C1")],
        [_inst("I1", "L1", 1, "2025-04-29", "LATE"), _inst("I2", "L2", 1, "2025-04-28", "LATE"),
         _inst("I3", "L3", 1, "2025-05-30", "DUE")], [])
    out = {r["portfolio_state"]: r for r in A.cohort_portfolio(spark, loans, customers, inst, pays, AS_OF).collect()}
    assert out["DELINQUENT"]["delinquency_pct"] == 100.0 and out["CURRENT"]["delinquency_pct"] == 0.0
    assert out["DELINQUENT"]["avg_days_overdue"] == 1.5 and out["DELINQUENT"]["max_days_overdue"] == 2


def test_collections_split_on_time_and_late(spark):
    loans, customers, inst, pays = _book(
        spark, [_customer("C1")], [_loan("L1", "C1")],
        [_inst("I1", "L1", 1, "2025-03-05", "PAID")],
        [_pay("P1", "I1", Decimal("1500.50"), "2025-03-05"), _pay("P2", "I1", Decimal("700.25"), "2025-03-06"),
         _pay("P3", "I9", 5, "2025-03-06")])
    out = rows_by(A.daily_collections(spark, pays, inst), "collection_date")
    day = out[dt.date(2025, 3, 5)]
    assert day["on_time_collected"] == Decimal("1500.50") and day["late_collected"] == Decimal("0.00")
    late = out[dt.date(2025, 3, 6)]
    assert late["late_pct"] == 100.0 and late["late_payment_count"] == 1 and late["payment_count"] == 1
