"""Distributed data-quality checks over the staging tables.

A suite is a list of rules over one table.  Every rule gives one report row:

    suite, check, column, passed, violations, observed, sample_ids

* ``row_count``: passes when the table has more rows than a threshold
  (violations 0 or 1, ``observed`` = the row count);
* ``not_null``: counts NULLs;
* ``unique``: counts every row whose non-NULL value occurs more than once;
* ``in_set``: counts non-NULL values outside a set (exact, case-sensitive);
* ``between``: counts non-NULL values outside a range; bounds are optional and
  inclusive unless strict.

``sample_ids`` holds up to ten of the smallest distinct non-NULL key values of
the violating rows, ascending.  All staged rows are checked, invalid ones too.

How it runs: the row rules of a suite are evaluated in one aggregate pass
(partial aggregates, one result row), uniqueness in one grouping
by the checked column, and samples by numbering the distinct (rule, key) pairs
of violating rows within each rule and keeping the first ten -- a per-task
group limit before the shuffle, so no rule ever gathers all of its violators in
one task.  The cross-table checks are anti-joins and a join, reported the same
way.  Only the final report, one row per rule, is collected.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.sources import schemas as S

_log = logging.getLogger(__name__)

SAMPLE_SIZE = 10

REPORT_SCHEMA = T.StructType([
    T.StructField("suite", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("violations", T.LongType()),
    T.StructField("observed", T.LongType()),
    T.StructField("sample_ids", T.ArrayType(T.StringType())),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampType()),
    *REPORT_SCHEMA.fields[:5],
    T.StructField("failure_kind", T.StringType()),
    T.StructField("cause", T.StringType()),
])


@dataclass(frozen=True)
class Rule:
    """One expectation.  ``violation`` is a per-row predicate for row rules."""

    check: str
    column: str | None
    violation: Column | None = None
    threshold: int = 0


def expect_row_count_above(n: int = 0) -> Rule:
    return Rule("row_count", None, threshold=n)


def expect_not_null(col: str) -> Rule:
    return Rule("not_null", col, F.col(col).isNull())


def expect_unique(col: str) -> Rule:
    return Rule("unique", col)


def expect_in_set(col: str, values: Sequence[str]) -> Rule:
    c = F.col(col)
    return Rule("in_set", col, c.isNotNull() & ~c.isin(*values))


def expect_between(col: str, min_value=None, max_value=None, strict_min: bool = False,
                   strict_max: bool = False) -> Rule:
    c = F.col(col)
    inside = []
    if min_value is not None:
        inside.append(c > F.lit(min_value) if strict_min else c >= F.lit(min_value))
    if max_value is not None:
        inside.append(c < F.lit(max_value) if strict_max else c <= F.lit(max_value))
    within = reduce(lambda a, b: a & b, inside) if inside else F.lit(True)
    return Rule("between", col, c.isNotNull() & ~within)


# ------------------------------------------------------------------ samples
def smallest_keys(pairs: DataFrame, group: str, key: str, k: int = SAMPLE_SIZE) -> DataFrame:
    """Per group, the k smallest distinct non-NULL keys as a sorted array.

    ``distinct`` pre-aggregates per task; the ``row_number <= k`` filter becomes a
    group limit before and after the shuffle; only k keys per group are listed.
    """
    distinct = pairs.where(F.col(key).isNotNull()).select(group, key).distinct()
    ranked = distinct.withColumn("_n", F.row_number().over(Window.partitionBy(group).orderBy(key)))
    return (ranked.where(F.col("_n") <= k)
            .groupBy(group).agg(F.sort_array(F.collect_list(key)).alias("sample_ids")))


def report_rows(meta: DataFrame) -> DataFrame:
    """Fill defaults and put the report columns in order."""
    return meta.select(
        F.col("suite").cast("string"),
        F.col("check").cast("string"),
        F.col("column").cast("string"),
        (F.col("violations") == 0).alias("passed"),
        F.col("violations").cast("bigint"),
        F.col("observed").cast("bigint"),
        F.coalesce(F.col("sample_ids"), F.array().cast("array<string>")).alias("sample_ids"),
    )


# -------------------------------------------------------------------- suites
def run_suite(df: DataFrame, suite: str, key: str, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate a list of rules over a table; one report row per rule."""
    spark = df.sparkSession
    row_rules = [(i, r) for i, r in enumerate(rules) if r.violation is not None]
    unique_rules = [(i, r) for i, r in enumerate(rules) if r.check == "unique"]

    meta = spark.createDataFrame(
        [(i, suite, r.check, r.column) for i, r in enumerate(rules)],
        "rule int, suite string, check string, column string",
    )

    # One pass: the row count and every row rule's violation count.
    totals = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(r.violation).alias(f"v{i}") for i, r in row_rules],
    )
    pairs = ", ".join(f"{i}, v{i}" for i, _ in row_rules)
    by_rule = (totals.select("rows", F.expr(f"stack({len(row_rules)}, {pairs}) AS (rule, violations)"))
               if row_rules else totals.select("rows", F.lit(None).cast("int").alias("rule"),
                                               F.lit(None).cast("bigint").alias("violations")))
    row_count = totals.select(F.col("rows"))

    # Samples of the row rules: (rule, key) pairs of violating rows.
    flagged = F.filter(F.array(*[F.when(r.violation, F.lit(i)) for i, r in row_rules]), lambda x: x.isNotNull())
    violators = df.select(F.col(key).alias("key"), F.explode(flagged).alias("rule")) if row_rules else None

    parts = []
    if row_rules:
        samples = smallest_keys(violators, "rule", "key")
        parts.append(
            meta.join(by_rule.select("rule", "violations"), "rule").join(samples, "rule", "left")
            .select("rule", "suite", "check", "column", "violations", F.lit(None).cast("bigint").alias("observed"),
                    "sample_ids")
        )
    for i, r in unique_rules:
        counts = df.where(F.col(r.column).isNotNull()).groupBy(r.column).agg(F.count(F.lit(1)).alias("n"))
        repeated = counts.where(F.col("n") > 1)
        violations = repeated.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"), F.lit(i).alias("rule"))
        if r.column == key:
            keys = repeated.select(F.lit(i).alias("rule"), F.col(key).alias("key"))
        else:
            keys = (df.join(repeated.select(r.column), r.column, "left_semi")
                    .select(F.lit(i).alias("rule"), F.col(key).alias("key")))
        parts.append(
            meta.join(violations, "rule").join(smallest_keys(keys, "rule", "key"), "rule", "left")
            .select("rule", "suite", "check", "column", "violations", F.lit(None).cast("bigint").alias("observed"),
                    "sample_ids")
        )
    for i, r in enumerate(rules):
        if r.check == "row_count":
            observed = row_count.select(
                F.lit(i).alias("rule"),
                F.when(F.col("rows") > F.lit(r.threshold), 0).otherwise(1).cast("bigint").alias("violations"),
                F.col("rows").alias("observed"),
            )
            parts.append(
                meta.join(observed, "rule")
                .select("rule", "suite", "check", "column", "violations", "observed",
                        F.array().cast("array<string>").alias("sample_ids"))
            )
    report = reduce(DataFrame.unionByName, parts)
    return report_rows(report.orderBy("rule"))


def customers_rules() -> list[Rule]:
    return [
        expect_row_count_above(0),
        expect_not_null("customer_id"),
        expect_not_null("full_name"),
        expect_not_null("city"),
        expect_not_null("created_at"),
        expect_unique("customer_id"),
        expect_in_set("segment", S.SEGMENTS),
        expect_between("monthly_income", min_value=0, strict_min=True),
    ]


def loans_rules() -> list[Rule]:
    return [
        expect_row_count_above(0),
        expect_not_null("loan_id"),
        expect_not_null("customer_id"),
        expect_not_null("origination_date"),
        expect_not_null("loan_cohort"),
        expect_not_null("product_type"),
        expect_unique("loan_id"),
        expect_in_set("loan_status", S.LOAN_STATUSES),
        expect_between("annual_rate", min_value=F.lit(S.MIN_ANNUAL_RATE).cast(S.RATE),
                       max_value=F.lit(S.MAX_ANNUAL_RATE).cast(S.RATE)),
        expect_between("principal_amount", min_value=1),
        expect_between("term_months", min_value=1, max_value=360),
    ]


def installments_rules() -> list[Rule]:
    return [
        expect_row_count_above(0),
        expect_not_null("installment_id"),
        expect_not_null("loan_id"),
        expect_not_null("due_date"),
        expect_unique("installment_id"),
        expect_in_set("installment_status", S.INSTALLMENT_STATUSES),
        expect_between("principal_due", min_value=0, strict_min=True),
        expect_between("interest_due", min_value=0),
        expect_between("installment_number", min_value=1),
        expect_between("total_due", min_value=0),
    ]


def payments_rules() -> list[Rule]:
    return [
        expect_row_count_above(0),
        expect_not_null("payment_id"),
        expect_not_null("loan_id"),
        expect_not_null("installment_id"),
        expect_not_null("payment_date"),
        expect_unique("payment_id"),
        expect_in_set("payment_status", S.PAYMENT_STATUSES),
        expect_between("payment_amount", min_value=0, strict_min=True),
    ]


def customers_suite(customers: DataFrame) -> DataFrame:
    return run_suite(customers, "customers", "customer_id", customers_rules())


def loans_suite(loans: DataFrame) -> DataFrame:
    return run_suite(loans, "loans", "loan_id", loans_rules())


def installments_suite(installments: DataFrame) -> DataFrame:
    return run_suite(installments, "installments", "installment_id", installments_rules())


def payments_suite(payments: DataFrame) -> DataFrame:
    return run_suite(payments, "payments", "payment_id", payments_rules())


# -------------------------------------------------------- cross-table checks
def orphan_rows(loans: DataFrame, installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Every staged child row whose parent is missing (a NULL parent key included).

    Anti-joins keep left rows with a NULL key, which never match.
    """
    def orphans(child: DataFrame, child_id: str, parent: DataFrame, parent_key: str, check: str) -> DataFrame:
        parents = parent.select(F.col(parent_key).alias("_parent")).where(F.col("_parent").isNotNull())
        missing = child.join(parents, child[parent_key] == parents["_parent"], "left_anti")
        return missing.select(F.lit(check).alias("check"), F.col(child_id).alias("child_id"),
                              F.col(parent_key).alias("parent_key"))

    return (orphans(payments, "payment_id", loans, "loan_id", "payments_to_loans")
            .unionByName(orphans(payments, "payment_id", installments, "installment_id", "payments_to_installments"))
            .unionByName(orphans(installments, "installment_id", loans, "loan_id", "installments_to_loans")))


_REFERENTIAL = (
    ("payments_to_loans", "loan_id"),
    ("payments_to_installments", "installment_id"),
    ("installments_to_loans", "loan_id"),
)


def _cross_table_report(violations: DataFrame, checks: Sequence[tuple[str, str]]) -> DataFrame:
    """Summarize (check, child_id) violation rows into one report row per check."""
    spark = violations.sparkSession
    meta = spark.createDataFrame([(i, c, col) for i, (c, col) in enumerate(checks)], "rule int, check string, column string")
    counts = violations.groupBy("check").agg(F.count(F.lit(1)).alias("violations"))
    samples = smallest_keys(violations.withColumnRenamed("child_id", "key"), "check", "key")
    report = (meta.join(counts, "check", "left").join(samples, "check", "left")
              .select("rule", F.lit("cross_table").alias("suite"), "check", "column",
                      F.coalesce("violations", F.lit(0)).alias("violations"),
                      F.lit(None).cast("bigint").alias("observed"), "sample_ids"))
    return report_rows(report.orderBy("rule"))


def referential_integrity(loans: DataFrame, installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Three orphan checks: payments to loans, payments to installments, installments to loans."""
    return _cross_table_report(orphan_rows(loans, installments, payments), _REFERENTIAL)


def payments_before_origination(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Staged payments dated before the origination of the loan they name (their own loan_id)."""
    origin = loans.select(F.col("loan_id").alias("_loan_id"), "origination_date")
    matched = payments.join(origin, payments["loan_id"] == origin["_loan_id"], "inner")
    early = matched.where(F.col("payment_date") < F.col("origination_date"))
    return early.select("payment_id", "loan_id", "payment_date", "origination_date",
                        F.datediff("origination_date", "payment_date").alias("days_before"))


def temporal_consistency(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """One row: payments dated before their loan's origination; equal dates, NULLs and unknown loans pass."""
    early = payments_before_origination(payments, loans)
    rows = early.select(F.lit("payment_before_origination").alias("check"), F.col("payment_id").alias("child_id"))
    return _cross_table_report(rows, (("payment_before_origination", "payment_date"),))


# ----------------------------------------------------------- report and gate
def suite_error_row(suite: str) -> tuple:
    return (suite, "suite_error", None, False, None, None, [])


def error_message(error: BaseException) -> str:
    """The message of an error and those of everything that caused it, also inside Spark's tasks."""
    messages = [str(error) or type(error).__name__]
    cause = getattr(error, "java_exception", None) or getattr(error.__context__, "java_exception", None)
    while cause is not None:
        messages.append(cause.toString())
        cause = cause.getCause()
    return "\n".join(dict.fromkeys(messages))


def _evaluate(name: str, build: Callable[[], DataFrame], causes: dict[str, str]) -> list[tuple]:
    try:
        return [tuple(r) for r in build().collect()]
    except Exception as error:  # a suite that cannot run is reported, not raised
        _log.exception("the %s suite could not run", name)
        causes[name] = error_message(error)
        return [suite_error_row(name)]


def quality_report(spark: SparkSession, suites: Sequence[tuple[str, Callable[[], DataFrame]]],
                   causes: dict[str, str] | None = None) -> DataFrame:
    """Run every suite, even when one fails, and put all results in one table.

    Each suite is evaluated on its own, as a concurrent Spark job (its report
    rows are few), so a suite that raises contributes one ``suite_error`` row
    and the others still run.  ``causes`` receives the error message of each
    suite that could not run.
    """
    causes = {} if causes is None else causes
    with ThreadPoolExecutor(max_workers=max(1, len(suites))) as pool:
        results = [pool.submit(_evaluate, name, build, causes) for name, build in suites]
    rows = [row for result in results for row in result.result()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def run_log_rows(report: DataFrame, causes: dict[str, str], run_ts: Column) -> DataFrame:
    """The report as log rows: when it ran, and whether bad data or a broken run failed each check.

    ``rejected_data`` means that a guard of the staging layer refused the rows, as with a NULL key; any other
    reason for which a suite could not run is an ``error``.
    """
    messages = report.sparkSession.createDataFrame(list(causes.items()), "suite string, cause string")
    rejected = F.col("cause").contains("USER_RAISED_EXCEPTION")
    kind = (F.when(F.col("passed"), None).when(F.col("cause").isNull(), "violations")
            .when(rejected, "rejected_data").otherwise("error"))
    return report.join(messages, "suite", "left").select(
        run_ts.alias("run_ts"), *REPORT_SCHEMA.names[:5], kind.alias("failure_kind"), "cause")


def quality_gate(report: DataFrame) -> DataFrame:
    """One row: passed and failed totals over every report row, and status 0 only if nothing failed."""
    return report.agg(
        F.count_if(F.col("passed")).alias("passed_checks"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
    ).select(
        "passed_checks", "failed_checks",
        F.when(F.col("failed_checks") == 0, 0).otherwise(1).cast("int").alias("status"),
    )


def unreadable_gate(spark: SparkSession) -> DataFrame:
    """The verdict when the staged tables cannot be read: nothing passed, status 1."""
    return spark.createDataFrame([(0, 0, 1)], "passed_checks bigint, failed_checks bigint, status int")
