"""How cash fills what is owed: by component, by installment and as a return on each loan.

An installment owes ``total_due`` (0 if negative); its interest part is ``interest_due``, at least 0 and at
most that total, and the rest is principal.  Payments fill the interest first.  What a payment adds to a part is
the difference between the part filled up to and including it and the part filled before it, so running
sums per installment replace any row-by-row allocation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.plans.schedules import OWED

TOTAL = "decimal(38,2)"
# Higher yearly returns are left out; they come from a few days between loan and repayment.
MAX_RATE = 10
# Halvings of the interval that holds a return; its width then is below the precision of a double.
_HALVINGS = 64


def _total_part() -> Column:
    return F.when(F.col("total_due").isNotNull(), F.greatest("total_due", F.lit(0))).cast(TOTAL)


def _interest_part() -> Column:
    """NULL when the total is NULL, else the interest within it."""
    return F.when(F.col("total_due").isNotNull(), F.least(F.greatest("interest_due", F.lit(0)), _total_part())).cast(TOTAL)


def settled_payments(payments: DataFrame) -> DataFrame:
    """Payments that are neither reversed nor pending; one without a status is not settled."""
    return payments.where(~F.col("is_reversed") & ~F.col("is_pending"))


def _paid(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Staged installments with ``total_paid``, 0 without payments."""
    paid = settled_payments(payments).groupBy("installment_id").agg(F.sum("payment_amount").cast(TOTAL).alias("total_paid"))
    return installments.join(paid, "installment_id", "left").withColumn("total_paid", F.coalesce("total_paid", F.lit(0)).cast(TOTAL))


def payment_allocation(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per settled payment of a staged installment, split into interest, principal and excess.

    Payments apply by payment date (NULL last), ingest time and id; an excess never moves to another installment.
    """
    parts = installments.select("installment_id", "loan_id", _total_part().alias("_total"), _interest_part().alias("_interest"))
    running = Window.partitionBy("installment_id").orderBy(
        F.col("payment_date").asc_nulls_last(), "raw_loaded_at", "payment_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.sum("payment_amount").over(running).cast(TOTAL)
    rows = settled_payments(payments).drop("loan_id").join(parts, "installment_id").withColumn("_after", after)
    rows = rows.withColumn("_before", F.col("_after") - F.col("payment_amount"))

    def added(part: str) -> Column:
        return F.when(F.col(part).isNotNull(), F.least("_after", part) - F.least("_before", part))

    return rows.select(
        "payment_id", "installment_id", "loan_id", "payment_date", "payment_amount",
        added("_interest").cast(TOTAL).alias("interest_paid"),
        (added("_total") - added("_interest")).cast(TOTAL).alias("principal_paid"),
        (F.col("payment_amount") - added("_total")).cast(TOTAL).alias("excess_paid"),
    )


def outstanding_by_component(delinquency: DataFrame, installments: DataFrame, payments: DataFrame) -> DataFrame:
    """The outstanding balance of every open loan, split into interest and principal still owed."""
    owed = F.col("installment_status").isin(*OWED)
    of_owed = payments.join(installments.where(owed).select("installment_id"), "installment_id", "left_semi")
    left = _paid(installments, of_owed).select(
        "loan_id", owed.alias("owed"),
        F.when(F.col("total_due").isNotNull(), F.greatest(F.col("total_due") - F.col("total_paid"), F.lit(0))).alias("balance"),
        F.when(F.col("total_due").isNotNull(), F.greatest(_interest_part() - F.col("total_paid"), F.lit(0))).alias("interest"),
    )
    per_loan = left.groupBy("loan_id").agg(
        F.sum(F.when(F.col("owed"), F.col("interest")).otherwise(0)).alias("interest_left"),
        F.sum(F.when(F.col("owed"), F.col("balance") - F.col("interest")).otherwise(0)).alias("principal_left"),
        F.lit(True).alias("scheduled"),
    )

    def or_zero(name: str) -> Column:
        return F.when(F.col("scheduled"), F.col(name)).otherwise(0).cast(TOTAL)

    return delinquency.join(per_loan, "loan_id", "left").select(
        "loan_id", "loan_cohort", "segment", "portfolio_state", "outstanding",
        or_zero("interest_left").alias("interest_outstanding"), or_zero("principal_left").alias("principal_outstanding"),
    )


def reapply_loan_cash(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Every staged installment with what it would get if all cash of its loan paid the oldest ones first.

    Shows which installments are really unpaid when money was posted to the wrong one.  A window holds one loan's schedule.
    """
    loan = Window.partitionBy("loan_id")
    oldest_first = loan.orderBy(F.col("due_date").asc_nulls_last(), F.col("installment_number").asc_nulls_last(), "installment_id")
    takes = F.coalesce(_total_part(), F.lit(0)).cast(TOTAL)
    rows = _paid(installments, payments).withColumn("_takes", takes).select(
        "*", F.sum("total_paid").over(loan).cast(TOTAL).alias("_cash"),
        F.sum("_takes").over(oldest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(TOTAL).alias("_upto"))
    covered = F.least("_takes", F.greatest(F.col("_cash") - F.col("_upto") + F.col("_takes"), F.lit(0))).cast(TOTAL)
    rows = rows.withColumn("covered", covered).withColumn("shortfall", (_total_part() - F.col("covered")).cast(TOTAL))
    late_but_covered = (F.col("installment_status") == "LATE") & (F.col("shortfall") == 0)
    return rows.select("installment_id", "loan_id", "due_date", "installment_status", "total_due", "covered", "shortfall",
                       F.coalesce(late_but_covered, F.lit(False)).alias("late_but_covered"))


def loan_realized_yield(loans: DataFrame, installments: DataFrame, payments: DataFrame) -> DataFrame:
    """The yearly return that each closed or defaulted loan earned, from the dates of its receipts.

    With total receipts R, principal P and receipts between t0 and t1 years after the start, the logarithm of one plus
    the return lies between ln(R / P) / t1 and ln(R / P) / t0; halving that interval finds it.  Receipts are summed
    per loan and day first, so a loan's list is no longer than its life in days.
    """
    ended = loans.where(F.col("is_valid") & F.col("loan_status").isin("CLOSED", "DEFAULT"))
    owners = installments.select("installment_id", "loan_id")
    daily = settled_payments(payments).groupBy("installment_id", "payment_date").agg(F.sum("payment_amount").alias("amount")).join(owners, "installment_id")
    receipts = daily.join(ended.select("loan_id", "origination_date", "principal_amount"), "loan_id").where("payment_date > origination_date")
    flows = receipts.groupBy("loan_id", "payment_date").agg(
        F.sum("amount").alias("amount"),
        (F.datediff("payment_date", F.first("origination_date")) / 365).alias("years"),
        F.first("principal_amount").cast("double").alias("principal"),
    ).withColumn("share", F.col("amount").cast("double") / F.col("principal"))
    per_loan = flows.groupBy("loan_id").agg(
        F.sum("amount").cast(TOTAL).alias("total"), F.first("principal").alias("principal"),
        F.min("years").alias("t0"), F.max("years").alias("t1"), F.array_sort(F.collect_list(F.struct("years", "share"))).alias("flows"))
    growth = F.log(F.col("total").cast("double") / F.col("principal"))
    bounds = F.struct(F.least(growth / F.col("t0"), growth / F.col("t1")).alias("low"), F.greatest(growth / F.col("t0"), growth / F.col("t1")).alias("high"))

    def halve(interval: Column, _: Column) -> Column:
        middle = (interval["low"] + interval["high"]) / 2
        value = F.aggregate("flows", F.lit(0.0), lambda total, flow: total + flow["share"] * F.exp(-middle * flow["years"]))
        return F.when(value > 1, F.struct(middle.alias("low"), interval["high"].alias("high"))).otherwise(
            F.struct(interval["low"].alias("low"), middle.alias("high")))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), bounds, halve, lambda interval: (interval["low"] + interval["high"]) / 2)
    rates = per_loan.select("loan_id", "total", found.alias("log_rate"))
    rate = F.when(F.col("log_rate") <= math.log1p(MAX_RATE), F.expm1("log_rate"))
    return ended.join(rates, "loan_id", "left").select(
        "loan_id", "loan_cohort", "product_type", "loan_status", "principal_amount", "annual_rate",
        F.coalesce("total", F.lit(0)).cast(TOTAL).alias("total_received"), rate.alias("realized_rate"))
