"""Staging rules on small hand-built tables (all names and amounts are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook.plans import staging as G
from tests.conftest import raw, rows_by

RUN = "2025-10-01T00:00:00"


def test_customer_segment_is_tested_before_trimming(spark):
    df = raw(spark, "customers", [
        {"customer_id": "C1", "segment": " Premium ", "monthly_income": 10, "created_at": "2020-01-01",
         "city": " san  josé\t", "full_name": "  Ana  "},
        {"customer_id": "C2", "segment": "Premium", "monthly_income": None, "created_at": "2020-01-01"},
        {"customer_id": None, "segment": "SME", "monthly_income": 5, "created_at": "2020-01-01"},
    ])
    out = rows_by(G.clean_customers(df, RUN), "customer_id")
    assert set(out) == {"C1", "C2"}
    assert out["C1"]["segment"] == "Premium" and out["C1"]["is_valid"] is False
    assert out["C1"]["city"] == "San  José" and out["C1"]["full_name"] == "Ana"
    assert out["C2"]["is_valid"] is None  # NULL income, no FALSE rule


def test_newer_invalid_customer_beats_older_valid_one(spark):
    df = raw(spark, "customers", [
        {"customer_id": "C1", "segment": "SME", "monthly_income": 10, "created_at": "2020-01-01", "city": "old"},
        {"customer_id": "C1", "segment": "bad", "monthly_income": 10, "created_at": "2021-01-01", "city": "new"},
        {"customer_id": "C1", "segment": "SME", "monthly_income": 10, "created_at": None, "city": "undated"},
    ])
    out = rows_by(G.clean_customers(df, RUN), "customer_id")
    assert out["C1"]["city"] == "New" and out["C1"]["is_valid"] is False


def test_ties_resolve_the_same_way_in_any_order(spark):
    rows = [
        {"customer_id": "C1", "full_name": "Zoe", "created_at": "2020-01-01", "segment": "SME"},
        {"customer_id": "C1", "full_name": None, "created_at": "2020-01-01", "segment": "SME"},
        {"customer_id": "C1", "full_name": "Ana", "created_at": "2020-01-01", "segment": "SME"},
    ]
    for order in (rows, rows[::-1], rows[1:] + rows[:1]):
        got = G.clean_customers(raw(spark, "customers", order).repartition(3), RUN).first()
        assert got["full_name"] is None  # NULLs first among the tied versions


def test_loan_rules(spark):
    df = raw(spark, "loans", [
        {"loan_id": "L1", "customer_id": "C1", "origination_date": "2024-01-15", "principal_amount": 100,
         "annual_rate": 0.01, "term_months": 12, "loan_status": " active", "product_type": " Personal "},
        {"loan_id": "L2", "customer_id": "C1", "origination_date": "2024-01-15", "principal_amount": 100,
         "annual_rate": 0.99, "term_months": 12, "loan_status": "DEFAULT"},
        {"loan_id": "L3", "customer_id": "C1", "origination_date": "2024-01-15", "principal_amount": 100,
         "annual_rate": 24, "term_months": 12, "loan_status": "ACTIVE"},
        {"loan_id": "L4", "customer_id": "C1", "origination_date": "2024-01-15", "principal_amount": 0.5,
         "annual_rate": 0.2, "term_months": 361, "loan_status": "WRITTEN_OFF"},
    ])
    out = rows_by(G.clean_loans(df, RUN), "loan_id")
    assert out["L1"]["is_valid"] and out["L1"]["loan_status"] == "ACTIVE" and out["L1"]["product_type"] == "Personal"
    assert out["L1"]["loan_cohort"] == "2024-01"
    assert out["L2"]["is_valid"] is True
    assert out["L3"]["is_valid"] is False
    assert out["L4"]["is_valid"] is False  # unknown status; principal 0.50 and term 361 alone would pass


def test_installment_admitted_by_any_raw_loan_version(spark):
    loans = raw(spark, "loans", [
        {"loan_id": "L1", "term_months": 2, "origination_date": "2024-01-01"},
        {"loan_id": "L1", "term_months": 12, "origination_date": "2024-03-01"},
    ])
    inst = raw(spark, "installments", [
        {"installment_id": "I1", "loan_id": "L1", "installment_number": 5, "due_date": "2024-06-01",
         "principal_due": 10, "interest_due": 1, "installment_status": "paid"},
        {"installment_id": "I2", "loan_id": "L1", "installment_number": 13, "due_date": "2024-06-01"},
        {"installment_id": "I3", "loan_id": "L9", "installment_number": 1, "due_date": "2024-06-01"},
        {"installment_id": "I1", "loan_id": "L1", "installment_number": 5, "due_date": "2024-07-01",
         "principal_due": 10, "interest_due": 1, "installment_status": "LATE"},
    ])
    out = rows_by(G.clean_installments(inst, loans, RUN), "installment_id")
    assert set(out) == {"I1"}
    assert out["I1"]["due_date"] == dt.date(2024, 6, 1)  # the earliest due date wins
    assert out["I1"]["installment_status"] == "PAID" and str(out["I1"]["total_due"]) == "11.00"


def _payment_tables(spark, payments):
    inst = raw(spark, "installments", [{"installment_id": "I1", "loan_id": "L1"}])
    return raw(spark, "payments", payments), inst


def test_payment_flags_and_eligibility(spark):
    pays, inst = _payment_tables(spark, [
        {"payment_id": "P1", "installment_id": "I1", "payment_amount": 5, "payment_status": "reversed",
         "loaded_at": "2025-01-01T02:00:00"},
        {"payment_id": "P2", "installment_id": "I1", "payment_amount": 5, "payment_status": None,
         "loaded_at": "2025-01-01T02:00:00"},
        {"payment_id": "P3", "installment_id": "I1", "payment_amount": 0, "loaded_at": "2025-01-01T02:00:00"},
        {"payment_id": "P4", "installment_id": "I9", "payment_amount": 5, "loaded_at": "2025-01-01T02:00:00"},
        {"payment_id": "P5", "installment_id": "I1", "payment_amount": 5, "loaded_at": None},
    ])
    out = rows_by(G.clean_payments(G.eligible_payments(pays, inst), RUN), "payment_id")
    assert set(out) == {"P1", "P2"}
    assert out["P1"]["is_reversed"] is False  # case-sensitive: lower-case counts as settled
    assert out["P2"]["is_reversed"] is None and out["P2"]["has_null_channel"] is True


def test_watermark_is_strict_and_rerun_changes_nothing(spark, warehouse):
    first, inst = _payment_tables(spark, [
        {"payment_id": "P1", "installment_id": "I1", "payment_amount": 5, "payment_status": "PENDING",
         "loaded_at": "2025-01-01T02:00:00"},
    ])
    G.stage_payments(warehouse, first, inst, RUN)
    assert G.current_watermark(warehouse) == dt.datetime(2025, 1, 1, 2, tzinfo=dt.timezone.utc)
    later, _ = _payment_tables(spark, [
        {"payment_id": "P1", "installment_id": "I1", "payment_amount": 5, "payment_status": "PENDING",
         "loaded_at": "2025-01-01T02:00:00"},
        {"payment_id": "P0", "installment_id": "I1", "payment_amount": 5, "loaded_at": "2024-12-31T00:00:00"},
        {"payment_id": "P1", "installment_id": "I1", "payment_amount": 5, "payment_status": "CONFIRMED",
         "loaded_at": "2025-01-05T02:00:00"},
        {"payment_id": "P2", "installment_id": "I1", "payment_amount": 5, "loaded_at": None},
    ])
    out = rows_by(G.stage_payments(warehouse, later, inst, "2025-10-02T00:00:00"), "payment_id")
    assert set(out) == {"P1"} and out["P1"]["payment_status"] == "CONFIRMED"  # updated in place
    version = warehouse.current("staging", "payments")
    G.stage_payments(warehouse, later, inst, "2025-10-03T00:00:00")
    assert warehouse.current("staging", "payments") == version


def test_null_payment_key_fails_and_leaves_target_unchanged(spark, warehouse):
    good, inst = _payment_tables(spark, [
        {"payment_id": "P1", "installment_id": "I1", "payment_amount": 5, "loaded_at": "2025-01-01T02:00:00"}])
    G.stage_payments(warehouse, good, inst, RUN)
    bad, _ = _payment_tables(spark, [
        {"payment_id": None, "installment_id": "I1", "payment_amount": 5, "loaded_at": "2025-02-01T02:00:00"},
        {"payment_id": "P2", "installment_id": "I1", "payment_amount": 5, "loaded_at": "2025-02-01T02:00:00"}])
    with pytest.raises(Exception, match="NULL payment_id"):
        G.stage_payments(warehouse, bad, inst, RUN)
    assert [r["payment_id"] for r in warehouse.read("staging", "payments").collect()] == ["P1"]


def test_upsert_keeps_keys_missing_from_raw_and_is_idempotent(spark, warehouse):
    both = raw(spark, "loans", [{"loan_id": "L1", "customer_id": "C1"}, {"loan_id": "L2", "customer_id": "C2"}])
    G.stage_loans(warehouse, both, RUN)
    one = raw(spark, "loans", [{"loan_id": "L1", "customer_id": "C9"}])
    first = rows_by(G.stage_loans(warehouse, one, RUN), "loan_id")
    again = rows_by(G.stage_loans(warehouse, one, RUN), "loan_id")
    assert set(first) == {"L1", "L2"} and first["L1"]["customer_id"] == "C9"
    assert first == again


def test_staged_keys_are_unique_on_real_data(spark, data_dir):
    from loanbook import jobs
    s = jobs.staged_view(spark, f"{data_dir}/sf0.001")
    for df, key in ((s.customers, "customer_id"), (s.loans, "loan_id"), (s.installments, "installment_id"),
                    (s.payments, "payment_id")):
        assert df.groupBy(key).count().where(F.col("count") > 1).count() == 0
        assert df.where(F.col(key).isNull()).count() == 0
