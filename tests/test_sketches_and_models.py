"""Jobs without an exact SQL statement, checked against brute force, round trips and held-out accuracy."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.plans import risk


def _within_rank_tolerance(values: list, got, q: float) -> bool:
    """The answer is a group value whose position is within 0.01*n of ceil(q*n) (1-based)."""
    ordered = sorted(values)
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    slack = 0.01 * n
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(p - target) <= slack for p in positions)


def test_principal_quantiles_against_brute_force(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    s = jobs.staged_view(spark, src)
    from loanbook.plans import reports
    base = reports.disbursed_loans(s.loans, s.customers).select("product_type", "principal_amount").collect()
    groups: dict = {}
    for r in base:
        groups.setdefault(r["product_type"], []).append(r["principal_amount"])
    for row in jobs.approx_principal_quantiles(spark, src).collect():
        values = groups[row["product_type"]]
        assert row["loan_count"] == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _within_rank_tolerance(values, row[col], q)


def test_days_overdue_quantiles_against_brute_force(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    delinquency = jobs.loan_delinquency(spark, src, "2025-09-30").where("portfolio_state = 'DELINQUENT'")
    groups: dict = {}
    for r in delinquency.select("loan_cohort", "days_overdue").collect():
        groups.setdefault(r["loan_cohort"], []).append(r["days_overdue"])
    rows = jobs.approx_days_overdue_quantiles(spark, src, "2025-09-30").collect()
    assert {r["cohort"] for r in rows} == set(groups)
    for row in rows:
        values = groups[row["cohort"]]
        assert row["loan_count"] == len(values)
        assert _within_rank_tolerance(values, row["p50_days"], 0.5)
        assert _within_rank_tolerance(values, row["p90_days"], 0.9)


def test_paying_loans_within_five_percent(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    s = jobs.staged_view(spark, src)
    exact = {r[0]: (r[1], r[2]) for r in s.payments.where(~F.col("is_reversed") & ~F.col("is_pending"))
             .groupBy("payment_date").agg(F.count(F.lit(1)), F.countDistinct("loan_id")).collect()}
    for row in jobs.approx_paying_loans_daily(spark, src).collect():
        payments, loans = exact[row["payment_date"]]
        assert row["payments"] == payments
        assert abs(row["paying_loans"] - loans) <= 0.05 * loans


def test_amortization_round_trip(spark, data_dir):
    schedule = jobs.amortization_schedule(spark, f"{data_dir}/sf0.001")
    per_loan = schedule.groupBy("loan_id").agg(
        F.sum("principal").alias("repaid"), F.max("installment_number").alias("n"),
        F.min_by("opening_balance", "installment_number").alias("first_open"),
        F.max_by("closing_balance", "installment_number").alias("last_close"))
    for r in per_loan.collect():
        assert abs(r["repaid"] - r["first_open"]) <= Decimal("0.01") * r["n"]
        assert r["last_close"] == Decimal("0.00")


def test_risk_scores_are_out_of_sample_and_rank_defaults(spark, data_dir):
    scores = jobs.default_risk_scores(spark, f"{data_dir}/sf0.1").cache()
    assert scores.where((F.col("default_score") < 0) | (F.col("default_score") > 1)).count() == 0
    assert scores.groupBy("loan_id").count().where("count > 1").count() == 0
    positives = scores.where("label = 1").count()
    if positives >= 200:
        assert risk.roc_auc(scores) >= 0.62
    scores.unpersist()


def test_identical_features_share_a_score(spark, data_dir):
    s = jobs.staged_view(spark, f"{data_dir}/sf0.01")
    features = risk.risk_features(s.loans, s.customers)
    scores = jobs.default_risk_scores(spark, f"{data_dir}/sf0.01")
    cols = [*risk.NUMERIC, *risk.CATEGORICAL]
    spread = (features.join(scores, "loan_id").groupBy(*cols)
              .agg((F.max("default_score") - F.min("default_score")).alias("spread")))
    assert spread.where("spread > 0.05").count() == 0


def test_amortization_reproduces_the_staged_schedules(spark, data_dir):
    # Loans whose latest version changed the principal keep the old schedule, so most, not all, match.
    schedule = jobs.amortization_schedule(spark, f"{data_dir}/sf0.01").where(
        F.col("scheduled_principal_due").isNotNull())
    matched = schedule.where((F.abs(F.col("principal") - F.col("scheduled_principal_due")) <= 0.01)
                             & (F.abs(F.col("interest") - F.col("scheduled_interest_due")) <= 0.01))
    assert matched.count() >= 0.9 * schedule.count()
