"""Staging: clean, deduplicate and flag the raw entities, then upsert them.

Every dataset is built in the same order: join and filter, then keep one row
per key, then project the cleaned columns and flags.  The order matters:

* validity is computed in the same projection as the cleaning, from the raw
  values where the rule says so (a customer's segment is tested *before* it is
  trimmed, so ``' Premium '`` is stored clean but flagged invalid);
* ``is_valid`` is the three-valued AND of its rules: NULL when an operand is NULL
  and no rule is FALSE;
* deduplication ignores validity, so a newer invalid row beats an older valid
  one, and the filters run first, so a zero-amount correction never replaces a
  payment;
* installments and payments are admitted against the *raw* parent tables: an
  installment stays when any raw version of its loan admits it.

Customers, loans and installments carry no change timestamp and are restaged
in full on every run; payments load incrementally from a high watermark on
their ingest time (``loaded_at``), strictly greater than the largest
``raw_loaded_at`` already staged.  Rows at or before the mark, or without an
ingest time, never load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import EPOCH, cohort_month, run_timestamp
from loanbook.functions.text import normalize_code, title_case, trim_unicode
from loanbook.operators.dedup import earliest_per_key, latest_per_key
from loanbook.operators.merge import require_not_null, upsert, upsert_newest
from loanbook.sources import schemas as S
from loanbook.sources.months import month_of
from loanbook.sources.small import empty
from loanbook.sources.warehouse import Warehouse


def all_of(*rules: Column) -> Column:
    """SQL three-valued AND of the rules."""
    return reduce(lambda a, b: a & b, rules)


# ----------------------------------------------------------------- customers
def clean_customers(raw: DataFrame, run_ts: dt.datetime | str | Column | None = None) -> DataFrame:
    """One cleaned, flagged row per non-NULL customer_id: the latest ``created_at`` wins."""
    latest = latest_per_key(raw.where(F.col("customer_id").isNotNull()), "customer_id", "created_at")
    is_valid = all_of(
        F.col("monthly_income") > 0,
        F.col("segment").isin(*S.SEGMENTS),  # the raw, untrimmed value
        F.col("created_at").isNotNull(),
    )
    return latest.select(
        "customer_id",
        trim_unicode("full_name").alias("full_name"),
        title_case("city").alias("city"),
        trim_unicode("segment").alias("segment"),
        "monthly_income",
        "created_at",
        is_valid.alias("is_valid"),
        run_timestamp(run_ts).alias("loaded_at"),
    )


# --------------------------------------------------------------------- loans
def clean_loans(raw: DataFrame, run_ts: dt.datetime | str | Column | None = None) -> DataFrame:
    """One cleaned, flagged row per non-NULL loan_id: the latest ``origination_date`` wins."""
    latest = latest_per_key(raw.where(F.col("loan_id").isNotNull()), "loan_id", "origination_date")
    status = normalize_code("loan_status")
    is_valid = all_of(
        F.col("customer_id").isNotNull(),
        F.col("origination_date").isNotNull(),
        F.col("principal_amount") > 0,
        F.col("annual_rate").between(F.lit(S.MIN_ANNUAL_RATE).cast(S.RATE), F.lit(S.MAX_ANNUAL_RATE).cast(S.RATE)),
        F.col("term_months") > 0,
        status.isin(*S.LOAN_STATUSES),
    )
    return latest.select(
        "loan_id",
        "customer_id",
        "origination_date",
        "principal_amount",
        "annual_rate",
        "term_months",
        status.alias("loan_status"),
        trim_unicode("product_type").alias("product_type"),
        cohort_month("origination_date").alias("loan_cohort"),
        is_valid.alias("is_valid"),
        run_timestamp(run_ts).alias("loaded_at"),
    )


# -------------------------------------------------------------- installments
def admitted_installments(raw_installments: DataFrame, raw_loans: DataFrame) -> DataFrame:
    """Raw installment rows with a key that fit some raw version of their loan.

    A version fits when its term covers the installment number and it starts
    on or before the due date; a NULL in any of these fails.  A semi-join keeps
    each installment row once however many versions fit.
    """
    loans = raw_loans.select(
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
    return keyed.join(loans, on=fits, how="left_semi")


def clean_installments(raw_installments: DataFrame, raw_loans: DataFrame,
                       run_ts: dt.datetime | str | Column | None = None, hashed: bool = False) -> DataFrame:
    """One cleaned, flagged row per admitted installment_id: the earliest due date wins (``hashed``: see ``first_per_key``)."""
    admitted = admitted_installments(raw_installments, raw_loans)
    return flag_installments(earliest_per_key(admitted, "installment_id", "due_date", hashed), run_ts)


def flag_installments(earliest: DataFrame, run_ts: dt.datetime | str | Column | None = None) -> DataFrame:
    """Staging columns of raw installments that were already reduced to one row per installment_id."""
    status = normalize_code("installment_status")
    is_valid = all_of(
        F.col("installment_number") > 0,
        F.col("principal_due") > 0,
        F.col("interest_due") >= 0,
        status.isin(*S.INSTALLMENT_STATUSES),
    )
    return earliest.select(
        "installment_id",
        "loan_id",
        "installment_number",
        "due_date",
        "principal_due",
        "interest_due",
        status.alias("installment_status"),
        (F.col("principal_due") + F.col("interest_due")).alias("total_due"),
        is_valid.alias("is_valid"),
        run_timestamp(run_ts).alias("loaded_at"),
    )


# ------------------------------------------------------------------ payments
def eligible_payments(raw_payments: DataFrame, raw_installments: DataFrame,
                      watermark: dt.datetime | None = None) -> DataFrame:
    """Raw payments newer than the watermark, with a positive amount and a known raw installment.

    The watermark is a literal, so the ``loaded_at`` filter reaches the Parquet
    scan and skips row groups that were already loaded.
    """
    mark = watermark or EPOCH
    known = raw_installments.select(F.col("installment_id").alias("_installment_id"))
    fresh = raw_payments.where((F.col("payment_amount") > 0) & (F.col("loaded_at") > F.lit(mark)))
    # Ids start alike (``I0000...``) and sort slowly; sorted by their hash first, both sides of a large join are ready sooner.
    same_id = ((F.xxhash64("installment_id") == F.xxhash64("_installment_id"))
               & (F.col("installment_id") == F.col("_installment_id")))
    return fresh.join(known, on=same_id, how="left_semi")


def assert_payment_keys(raw_payments: DataFrame, raw_installments: DataFrame,
                        watermark: dt.datetime | None = None) -> None:
    """Fail, as the load would, when an eligible raw payment has a NULL payment_id.

    A probe of its own: the NULL-key filter is pushed to the Parquet scan, so
    it reads few rows, and it cannot be pruned away by a report that never
    reads the payment key.
    """
    candidates = raw_payments.where(F.col("payment_id").isNull())
    if not eligible_payments(candidates, raw_installments, watermark).isEmpty():
        raise ValueError("NULL payment_id among the eligible raw payments; the payment load cannot run")


def clean_payments(eligible: DataFrame, run_ts: dt.datetime | str | Column | None = None, hashed: bool = False) -> DataFrame:
    """One flagged row per payment_id: the latest ingest wins (``hashed``: see ``first_per_key``).  No text is cleaned."""
    latest = latest_per_key(eligible, "payment_id", "loaded_at", hashed)
    return latest.select(
        "payment_id",
        "loan_id",
        "installment_id",
        "payment_date",
        "payment_amount",
        "payment_channel",
        "payment_status",
        F.col("loaded_at").alias("raw_loaded_at"),
        F.col("payment_channel").isNull().alias("has_null_channel"),
        (F.col("payment_status") == "REVERSED").alias("is_reversed"),
        (F.col("payment_status") == "PENDING").alias("is_pending"),
        run_timestamp(run_ts).alias("loaded_at"),
    )


def high_watermark(staged_payments: DataFrame) -> DataFrame:
    """One row: the largest staged ``raw_loaded_at``, or 1970-01-01 UTC for an empty table."""
    return staged_payments.agg(
        F.coalesce(F.max("raw_loaded_at"), F.lit(EPOCH)).alias("high_watermark")
    )


# ------------------------------------------------------------ upserting jobs
STAGING = "staging"
#: Rows of the latest load, before they are merged.
LOADS = "loads"


def _merge(warehouse: Warehouse, name: str, source: DataFrame) -> DataFrame:
    schema = S.STAGING_SCHEMAS[name]
    key = S.KEYS[name]
    # A table never written merges into an empty frame; the commit creates it.
    target = warehouse.read_or_empty(STAGING, name, schema)
    merged = require_not_null(upsert(target, source, key), key, f"staging.{name}")
    warehouse.commit(STAGING, name, merged, schema)
    return warehouse.read(STAGING, name)


def stage_customers(warehouse: Warehouse, raw_customers: DataFrame, run_ts=None) -> DataFrame:
    """Restage every raw customer and upsert into ``staging.customers``; returns the table."""
    return _merge(warehouse, "customers", clean_customers(raw_customers, run_ts))


def stage_loans(warehouse: Warehouse, raw_loans: DataFrame, run_ts=None) -> DataFrame:
    """Restage every raw loan and upsert into ``staging.loans``; returns the table."""
    return _merge(warehouse, "loans", clean_loans(raw_loans, run_ts))


def stage_installments(warehouse: Warehouse, raw_installments: DataFrame, raw_loans: DataFrame,
                       run_ts=None) -> DataFrame:
    """Restage every admitted raw installment and upsert into ``staging.installments``."""
    return _merge(warehouse, "installments", clean_installments(raw_installments, raw_loans, run_ts, hashed=True))


def create_payments(warehouse: Warehouse) -> None:
    """Create an empty ``staging.payments`` if absent."""
    if not warehouse.exists(STAGING, "payments"):
        warehouse.commit_months(STAGING, "payments", empty(warehouse.spark, S.STG_PAYMENTS), S.STG_PAYMENTS, "payment_date")


def merge_payments(warehouse: Warehouse, rows: DataFrame, order: Sequence[Column] | None = None) -> bool:
    """Upsert ``rows``, one per payment_id, into ``staging.payments``, writing only the months they touch.

    Returns whether the table was written: without rows a table that exists is left as it is.

    Those are the months of the new rows and of the rows they replace, which a scan of the payment ids and dates finds.
    With ``order`` a staged row stays if it comes first under it, so versions may arrive in any order.

    The rows are needed several times, so they are first written to ``loads.payments``.  Cached rows would keep as many
    partitions as a shuffle, however few they are, and every later step would run as many tasks.
    """
    rows = require_not_null(rows, "payment_id", "staging.payments")
    if not warehouse.exists(STAGING, "payments"):
        warehouse.commit_months(STAGING, "payments", rows, S.STG_PAYMENTS, "payment_date")
        return True
    warehouse.commit(LOADS, "payments", rows, S.STG_PAYMENTS)
    rows = warehouse.read(LOADS, "payments")
    staged = warehouse.read(STAGING, "payments").select("payment_id", "payment_date")
    replaced = staged.join(rows.select("payment_id"), "payment_id", "left_semi").persist()
    try:
        touched = rows.select(month_of("payment_date")).union(replaced.select(month_of("payment_date"))).distinct()
        months = {r[0] for r in touched.collect()}  # bounded by the calendar
        if not months:
            return False
        target = warehouse.read(STAGING, "payments", months)
        merged = (target.join(replaced, "payment_id", "left_anti").unionByName(rows) if order is None
                  else upsert_newest(target, rows, "payment_id", order, replaced))
        warehouse.commit_months(STAGING, "payments", merged, S.STG_PAYMENTS, "payment_date", months)
    finally:
        replaced.unpersist()
    return True


def current_watermark(warehouse: Warehouse) -> dt.datetime:
    """The watermark derived from the staged payments table (epoch when absent or empty)."""
    if not warehouse.exists(STAGING, "payments"):
        return EPOCH
    # Microseconds since the epoch, so the instant is exact whatever the local time zone.
    micros = warehouse.read(STAGING, "payments").agg(F.max(F.unix_micros("raw_loaded_at"))).first()[0]
    return EPOCH if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def stage_payments(warehouse: Warehouse, raw_payments: DataFrame, raw_installments: DataFrame,
                   run_ts=None, watermark: dt.datetime | None = None) -> DataFrame:
    """Load raw payments newer than the staged watermark and upsert them by payment_id.

    ``watermark`` is the value ``current_watermark`` just derived from this
    target, when the caller already has it.  A NULL payment_id among the
    eligible rows fails the load and leaves the target unchanged.  When no
    newer row is eligible the table is left as it is, so a rerun changes nothing.
    """
    mark = watermark if watermark is not None else current_watermark(warehouse)
    # The filters are pushed to Parquet, so row groups below the mark are skipped.
    merge_payments(warehouse, clean_payments(eligible_payments(raw_payments, raw_installments, mark), run_ts, hashed=True))
    return warehouse.read(STAGING, "payments")
