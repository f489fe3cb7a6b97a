"""Profiles of the raw layer and quarantine of the rows staging does not admit.

These explain what staging does to the landed data: how many keys have several
versions, how many rows are exact repeats left by reruns of the raw append,
where the NULLs are, how free-text codes map to clean values, and which raw
rows never reach staging and why.  All of them are grouped aggregates or
joins; none gathers a group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.text import normalize_code, title_case
from loanbook.sources import schemas as S
from loanbook.sources.raw import RawTables

TABLE_ORDER = ("customers", "loans", "installments", "payments")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _full_row_counts(df: DataFrame) -> DataFrame:
    """One row per distinct full row (NULL equal to NULL) with how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def exact_duplicate_rows(raw: RawTables) -> DataFrame:
    """Per raw table: rows, distinct full rows and the repeats between them."""
    frames = []
    for name in TABLE_ORDER:
        copies = _full_row_counts(raw.as_dict()[name])
        frames.append(copies.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ))
    return _union(frames).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def raw_key_versions(raw: RawTables) -> DataFrame:
    """Non-NULL raw keys found in more than one row, with their number of distinct versions."""
    frames = []
    for name in TABLE_ORDER:
        key = S.KEYS[name]
        df = raw.as_dict()[name]
        copies = _full_row_counts(df.where(F.col(key).isNotNull()))
        per_key = copies.groupBy(key).agg(
            F.sum("_copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        frames.append(per_key.where(F.col("row_count") > 1).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "row_count", "distinct_rows"))
    return _union(frames)


def raw_null_profile(raw: RawTables) -> DataFrame:
    """Rows and NULLs of every column of the four raw tables (blank strings are not NULL)."""
    frames = []
    for name in TABLE_ORDER:
        df = raw.as_dict()[name]
        cols = df.columns
        totals = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        frames.append(totals.select(
            F.lit(name).alias("table_name"),
            F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, null_count)"),
            F.col("_rows").alias("row_count"),
        ).select("table_name", "column_name", "row_count", "null_count"))
    return _union(frames)


def status_normalization(raw: RawTables) -> DataFrame:
    """Each raw loan and installment status spelling, its clean form and whether it is in the domain."""
    def spellings(df: DataFrame, col: str, table: str, domain: tuple[str, ...]) -> DataFrame:
        counted = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
        clean = normalize_code(col)
        return counted.select(F.lit(table).alias("table_name"), F.col(col).alias("raw_status"),
                              clean.alias("clean_status"), clean.isin(*domain).alias("in_domain"), "row_count")

    return spellings(raw.loans, "loan_status", "loans", S.LOAN_STATUSES).unionByName(
        spellings(raw.installments, "installment_status", "installments", S.INSTALLMENT_STATUSES))


def city_normalization(raw_customers: DataFrame) -> DataFrame:
    """Each distinct raw city spelling with its cleaned, title-cased form and row count."""
    counted = raw_customers.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.col("city").alias("raw_city"), title_case("city").alias("clean_city"), "row_count")


# ---------------------------------------------------------------- quarantine
def rejected_installments(raw_installments: DataFrame, raw_loans: DataFrame) -> DataFrame:
    """Raw installment rows staging does not admit, repeats included, each with the first reason.

    Reasons: ``null_key``; ``unknown_loan`` (no raw loan row with its loan_id,
    a NULL loan_id included); ``outside_loan_terms`` (no raw version of the loan
    covers its number and starts by its due date).  The anti-join uses the
    same condition as admission, so every raw row is admitted or listed, never both.
    """
    versions = raw_loans.select(
        F.col("loan_id").alias("_loan_id"),
        F.col("term_months").alias("_term_months"),
        F.col("origination_date").alias("_origination_date"),
    )
    fits = (
        (F.col("loan_id") == F.col("_loan_id"))
        & (F.col("_term_months") >= F.col("installment_number"))
        & (F.col("_origination_date") <= F.col("due_date"))
    )
    keyed = raw_installments.where(F.col("installment_id").isNotNull())
    unfit = keyed.join(versions, on=fits, how="left_anti")
    known = raw_loans.where(F.col("loan_id").isNotNull()).select(F.col("loan_id").alias("_known")).distinct()
    with_loan = unfit.join(known, unfit["loan_id"] == known["_known"], "left")
    reason = F.when(F.col("_known").isNull(), "unknown_loan").otherwise("outside_loan_terms")
    cols = raw_installments.columns
    return (raw_installments.where(F.col("installment_id").isNull()).select(*cols, F.lit("null_key").alias("reason"))
            .unionByName(with_loan.select(*cols, reason.alias("reason"))))


def rejected_payments(raw_payments: DataFrame, raw_installments: DataFrame) -> DataFrame:
    """Raw payment rows a full load does not stage, repeats included, each with the first reason.

    Reasons in order: ``null_loaded_at``, ``non_positive_amount`` (NULL or <= 0),
    ``unknown_installment`` (no raw installment row with its id, NULL included).
    """
    known = (raw_installments.where(F.col("installment_id").isNotNull())
             .select(F.col("installment_id").alias("_known")).distinct())
    flagged = raw_payments.join(known, raw_payments["installment_id"] == known["_known"], "left")
    reason = (F.when(F.col("loaded_at").isNull(), "null_loaded_at")
              .when(F.col("payment_amount").isNull() | (F.col("payment_amount") <= 0), "non_positive_amount")
              .when(F.col("_known").isNull(), "unknown_installment"))
    return flagged.select(*raw_payments.columns, reason.alias("reason")).where(F.col("reason").isNotNull())
