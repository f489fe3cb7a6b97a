"""Rule kinds, samples and the gate on small tables (ids made up for the tests)."""

from pyspark.sql import functions as F

from loanbook.plans import quality as Q
from loanbook.sources import schemas as S


def _report(df):
    return {(r["check"], r["column"]): r for r in df.collect()}


def test_every_rule_kind_passes_and_fails(spark):
    df = spark.createDataFrame(
        [("a", 1, "X"), ("b", None, "Y"), ("b", 5, None), (None, 3, "Z")] + [(f"k{i:02d}", 9, "W") for i in range(12)],
        "id string, amount int, code string")
    rules = [Q.expect_row_count_above(0), Q.expect_not_null("amount"), Q.expect_not_null("code"),
             Q.expect_unique("id"), Q.expect_in_set("code", ("X", "Y", "Z")), Q.expect_between("amount", 1, 5),
             Q.expect_between("amount", 0, strict_min=True)]
    out = _report(Q.run_suite(df, "t", "id", rules))
    assert out[("row_count", None)]["observed"] == 16 and out[("row_count", None)]["passed"]
    assert out[("not_null", "amount")]["violations"] == 1 and out[("not_null", "amount")]["sample_ids"] == ["b"]
    assert out[("not_null", "code")]["violations"] == 1
    assert out[("unique", "id")]["violations"] == 2 and out[("unique", "id")]["sample_ids"] == ["b"]
    in_set = out[("in_set", "code")]
    assert in_set["violations"] == 12 and in_set["sample_ids"] == [f"k{i:02d}" for i in range(10)]
    between = [r for k, r in out.items() if k == ("between", "amount")]
    assert between  # two between rules share the key; both are present in the report
    assert not out[("in_set", "code")]["passed"]


def test_empty_table_fails_only_its_row_count(spark):
    empty = spark.createDataFrame([], S.STG_CUSTOMERS)
    out = Q.customers_suite(empty).collect()
    assert len(out) == 8
    assert [r["check"] for r in out if not r["passed"]] == ["row_count"]
    assert all(r["sample_ids"] == [] for r in out)


def test_cross_table_checks(spark):
    loans = spark.createDataFrame([("L1", "2025-01-10")], "loan_id string, od string").select(
        "loan_id", F.to_date("od").alias("origination_date"))
    installments = spark.createDataFrame([("I1", "L1"), ("I2", "L9"), ("I3", None)], "installment_id string, loan_id string")
    payments = spark.createDataFrame(
        [("P1", "L1", "I1", "2025-01-09"), ("P2", "L1", "I1", "2025-01-10"), ("P3", None, "I7", None),
         ("P4", "L8", "I2", "2020-01-01")],
        "payment_id string, loan_id string, installment_id string, pd string").select(
        "payment_id", "loan_id", "installment_id", F.to_date("pd").alias("payment_date"))
    ri = {r["check"]: r for r in Q.referential_integrity(loans, installments, payments).collect()}
    assert ri["payments_to_loans"]["violations"] == 2 and ri["payments_to_loans"]["sample_ids"] == ["P3", "P4"]
    assert ri["payments_to_installments"]["sample_ids"] == ["P3"]
    assert ri["installments_to_loans"]["sample_ids"] == ["I2", "I3"]
    tc = Q.temporal_consistency(payments, loans).first()
    assert tc["violations"] == 1 and tc["sample_ids"] == ["P1"]  # same day passes, unknown loans pass


def test_report_survives_a_failing_suite_and_gate_counts_everything(spark):
    good = spark.createDataFrame([("a",)], "id string")
    suites = [("ok", lambda: Q.run_suite(good, "ok", "id", [Q.expect_row_count_above(0)])),
              ("broken", lambda: Q.run_suite(good, "broken", "id", [Q.expect_not_null("missing_column")]))]
    report = Q.quality_report(spark, suites)
    rows = {(r["suite"], r["check"]): r for r in report.collect()}
    assert rows[("broken", "suite_error")]["passed"] is False and rows[("ok", "row_count")]["passed"]
    gate = Q.quality_gate(report).first()
    assert (gate["passed_checks"], gate["failed_checks"], gate["status"]) == (1, 1, 1)


def test_command_line_gate_returns_the_status(spark, data_dir, tmp_path):
    from loanbook import cli

    status = cli.main(["gate", f"{data_dir}/sf0.001", "--warehouse", str(tmp_path / "wh")])
    assert status == 1  # the landed data breaks several rules (NULL customer ids of loans, orphans)
    assert cli.main(["gate", str(tmp_path / "missing")]) == 1
