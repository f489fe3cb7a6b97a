"""Concentration of the open book, and how reported collections changed after the month had closed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import utc_day
from loanbook.operators.dedup import first_per_key, tie_break

TOTAL = "decimal(38,2)"
# Ranges of exposure that are ranked apart from each other; a ranking task holds about one such share of all names.
_RANGES = 256


def exposure_totals(delinquency: DataFrame) -> DataFrame:
    """Open loans, principal and outstanding per customer and per city, as rows (dimension, name)."""
    sums = [F.sum("total_principal").cast(TOTAL).alias("total_principal"), F.sum("total_outstanding").cast(TOTAL).alias("total_outstanding")]
    customers = delinquency.groupBy("customer_id", "city").agg(
        F.count(F.lit(1)).alias("open_loans"), F.sum("principal_amount").alias("total_principal"), F.sum("outstanding").alias("total_outstanding"))
    names = F.explode(F.array(
        F.struct(F.lit("customer").alias("dimension"), F.col("customer_id").alias("name")),
        F.struct(F.lit("city").alias("dimension"), F.col("city").alias("name"))))
    return customers.withColumn("of", names).groupBy("of.dimension", "of.name").agg(F.sum("open_loans").alias("open_loans"), *sums)


def concentration(totals: DataFrame) -> DataFrame:
    """Shares, ranks and cumulative shares of all names, the largest exposure first.

    ``totals`` is read several times, so pass a written table.  Names of equal exposure are counted together and
    exposures are ranked in ranges, each starting from the counts of the ranges above it; no task sees all names.
    """
    exposed = totals.withColumn("exposure", F.coalesce("total_outstanding", F.lit(0)).cast(TOTAL))
    cuts = exposed.groupBy("dimension").agg(F.percentile_approx("exposure", [i / _RANGES for i in range(1, _RANGES)], 10 * _RANGES).alias("cuts"))
    equal = exposed.groupBy("dimension", "exposure").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(cuts), "dimension")  # two rows of cuts
    equal = equal.select("dimension", "exposure", "n", (F.col("exposure") * F.col("n")).cast(TOTAL).alias("amount"),
                         F.size(F.filter("cuts", lambda cut: cut < F.col("exposure"))).alias("range"))

    def running(*keys: str, by: str) -> Window:
        return Window.partitionBy(*keys).orderBy(F.col(by).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    above = running("dimension", by="range")
    ranges = equal.groupBy("dimension", "range").agg(F.sum("n").alias("in_range"), F.sum("amount").alias("held")).select(
        "dimension", "range", (F.sum("in_range").over(above) - F.col("in_range")).alias("names_above"),
        (F.sum("held").over(above) - F.col("held")).alias("amount_above"))
    within = running("dimension", "range", by="exposure")
    ranked = equal.withColumn("upto", F.sum("n").over(within)).withColumn("amount_upto", F.sum("amount").over(within)).join(ranges, ["dimension", "range"])
    ranked = ranked.select("dimension", "exposure", (F.col("names_above") + F.col("upto") - F.col("n") + 1).alias("exposure_rank"),
                           (F.col("amount_above") + F.col("amount_upto")).alias("cumulative"))
    principal, outstanding = totals.where("dimension = 'customer'").agg(F.sum("total_principal"), F.sum("total_outstanding")).first()

    def share(part: str, whole: Decimal | None) -> Column:
        return F.col(part).cast("double") / F.lit(float(whole)) if whole else F.lit(None).cast("double")

    return exposed.join(ranked, ["dimension", "exposure"]).select(
        "dimension", "name", "open_loans", "total_principal", "total_outstanding",
        share("total_principal", principal).alias("principal_share"), share("total_outstanding", outstanding).alias("outstanding_share"),
        "exposure_rank", share("cumulative", outstanding).alias("cumulative_share"))


def collections_restatement(eligible: DataFrame, installments: DataFrame) -> DataFrame:
    """Per month of collection, every later month-end at which its reported count or total changed.

    ``eligible`` are the raw payment rows that staging admits.  The last version of a payment in a month of ingest is
    what was known from then on: it adds its own amount and takes back that of the version before.  One pass over
    the versions thus replaces a reload for every month.
    """
    versions = eligible.join(installments.select("installment_id", F.lit(True).alias("staged")), "installment_id", "left").select(*eligible.columns, "staged")
    versions = versions.withColumn("known_month", F.date_format(utc_day("loaded_at"), "yyyy-MM"))
    order = [F.col("loaded_at").desc_nulls_last(), *tie_break(eligible, ["payment_id", "loaded_at"])]
    last = first_per_key(versions, ["payment_id", "known_month"], order)
    counts = F.coalesce(F.col("staged") & ~F.col("payment_status").isin("REVERSED", "PENDING"), F.lit(False))
    state = F.struct(F.date_format("payment_date", "yyyy-MM").alias("month"), counts.cast("int").alias("n"),
                     F.when(counts, F.col("payment_amount")).otherwise(0).cast("decimal(18,2)").alias("amount"))
    before = F.lag("state").over(Window.partitionBy("payment_id").orderBy("known_month"))
    changes = last.withColumn("state", state).withColumn("before", before)

    def change(of: str, sign: int) -> Column:
        return F.struct(F.col(f"{of}.month").alias("month"), (F.col(f"{of}.n") * sign).alias("n"), (F.col(f"{of}.amount") * sign).cast(TOTAL).alias("amount"))

    monthly = changes.select("known_month", F.explode(F.array(change("state", 1), change("before", -1))).alias("c")).where("c.n != 0").groupBy(
        F.col("c.month").alias("collection_month"), "known_month").agg(F.sum("c.n").alias("n"), F.sum("c.amount").cast(TOTAL).alias("change_amount"))
    so_far = Window.partitionBy("collection_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.where("n != 0 OR change_amount != 0").select(
        "collection_month", "known_month", F.sum("n").over(so_far).alias("payment_count"),
        F.sum("change_amount").over(so_far).cast(TOTAL).alias("total_collected"), "change_amount")
