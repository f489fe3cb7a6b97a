"""Monthly loan snapshots: staging, movements between days-past-due buckets and default curves by age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import run_timestamp
from loanbook.functions.numeric import pct
from loanbook.functions.text import normalize_code
from loanbook.operators.dedup import first_per_key, tie_break
from loanbook.operators.merge import upsert
from loanbook.sources import schemas as S
from loanbook.sources.warehouse import Warehouse

KEY = ["loan_id", "snapshot_month"]
# Days-past-due buckets as (lowest day, label).
BUCKETS = ((1, "1-30"), (31, "31-60"), (61, "61-90"), (91, "91+"))


def _bucket(status: Column, days: Column) -> Column:
    label = F.lit("0")
    for low, name in BUCKETS:
        label = F.when(days >= low, F.lit(name)).otherwise(label)
    return F.when(status == "CLOSED", F.lit("CLOSED")).otherwise(label)


def clean_snapshots(raw: DataFrame, run_ts=None) -> DataFrame:
    """One row per loan and month: the latest delivery wins.  Rows without a loan or a date are dropped."""
    keyed = raw.where("loan_id IS NOT NULL AND snapshot_date IS NOT NULL").withColumn("snapshot_month", F.date_format("snapshot_date", "yyyy-MM"))
    latest = first_per_key(keyed, KEY, [F.col("loaded_at").desc_nulls_last(), *tie_break(keyed, [*KEY, "loaded_at"])])
    days = F.greatest(F.datediff("snapshot_date", "oldest_missed_due_date"), F.lit(0)).cast("bigint")
    status = normalize_code("loan_status")
    return latest.select(
        *KEY, "snapshot_date", status.alias("loan_status"), "oldest_missed_due_date", days.alias("days_past_due"),
        _bucket(status, days).alias("dpd_bucket"), "principal_balance",
        F.col("loaded_at").alias("raw_loaded_at"), run_timestamp(run_ts).alias("loaded_at"))


def stage_loan_snapshots(warehouse: Warehouse, raw: DataFrame, run_ts=None) -> DataFrame:
    """Upsert the cleaned snapshots into ``staging.loan_snapshots`` by loan and month; returns the table."""
    target = warehouse.read_or_empty("staging", "loan_snapshots", S.STG_LOAN_SNAPSHOTS)
    warehouse.commit("staging", "loan_snapshots", upsert(target, clean_snapshots(raw, run_ts), KEY), S.STG_LOAN_SNAPSHOTS)
    return warehouse.read("staging", "loan_snapshots")


def month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def with_age(snapshots: DataFrame, loans: DataFrame) -> DataFrame:
    """Columns of ``loans`` with the status and ``months_on_book`` of each snapshot since the month of origination."""
    age = (month_number("snapshot_date") - month_number("origination_date")).cast("bigint")
    states = snapshots.select("loan_id", "snapshot_date", "loan_status").join(loans, "loan_id")
    return states.withColumn("months_on_book", age).where("months_on_book >= 0").drop("snapshot_date", "origination_date")


def roll_rates(snapshots: DataFrame) -> DataFrame:
    """Loans and balances that moved from one days-past-due bucket to another between successive months.

    A window holds the months of one loan, so no self-join is needed; a loan makes no move after a missing month.
    """
    history = Window.partitionBy("loan_id").orderBy("month")
    moves = snapshots.withColumn("month", month_number("snapshot_date")).select(
        "snapshot_month", "month", F.col("dpd_bucket").alias("to_bucket"),
        F.lag("dpd_bucket").over(history).alias("from_bucket"),
        F.lag("principal_balance").over(history).alias("opening"), F.lag("month").over(history).alias("month_before"),
    ).where("month_before = month - 1")
    counted = moves.groupBy("snapshot_month", "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("opening").cast("decimal(38,2)").alias("opening_balance"))
    leaving = F.sum("loan_count").over(Window.partitionBy("snapshot_month", "from_bucket"))
    return counted.withColumn("leaving", leaving).withColumn("roll_pct", pct("loan_count", "leaving")).drop("leaving")


def vintage_default_curves(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Share of each origination cohort that was ever in default, by months on book."""
    valid = loans.where("is_valid").select("loan_id", "loan_cohort", "origination_date")
    cohorts = valid.groupBy("loan_cohort").agg(F.count(F.lit(1)).alias("loan_count"))
    aged = with_age(snapshots, valid)
    first = F.min(F.when(F.col("loan_status") == "DEFAULT", F.col("months_on_book"))).over(Window.partitionBy("loan_id"))
    new = aged.withColumn("first_default", first).groupBy("loan_cohort", "months_on_book").agg(
        F.count_if(F.col("months_on_book") == F.col("first_default")).alias("new_defaults"))
    so_far = Window.partitionBy("loan_cohort").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curves = new.withColumn("defaulted_loans", F.sum("new_defaults").over(so_far)).join(cohorts, "loan_cohort")
    return curves.select("loan_cohort", "months_on_book", "loan_count", "defaulted_loans", pct("defaulted_loans", "loan_count").alias("default_pct"))
