"""Theoretical amortization schedules and arrears ageing.

``amortization_schedule`` lays out the French (constant-payment) schedule of
every valid staged loan: with monthly rate r = annual_rate / 12, principal P
and n months, the payment is P * r / (1 - (1 + r)^-n) (P / n when r is 0), and
after k payments the balance is P * (1 + r)^k - payment * ((1 + r)^k - 1) / r.
The interest of each month follows from that closed form and is rounded to the
cent; the rest of the constant payment repays principal, and the last month takes
what is left.  So interest and principal add up to the payment in every row, and the
principal of all months to the loan.  The staged installment of the same number is
attached for comparison.

``arrears_ageing_buckets`` spreads the open portfolio over the usual
days-past-due buckets, from the oldest unpaid installment of each loan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import as_of_date

MONEY = "decimal(18,2)"
# Installments that count as owed; the balance of a PAID one is a rounding or posting matter.
OWED = ("LATE", "DUE", "PARTIAL")
# Days-past-due buckets as (lowest day, label); a loan with nothing past due is 'current'.
DPD_BUCKETS = ((1, "1-30"), (31, "31-60"), (61, "61-90"), (91, "91-180"), (181, "181-360"), (361, "over 360"))


def _money(col: Column) -> Column:
    return F.round(col, 2).cast(MONEY)


def amortization_schedule(loans: DataFrame, installments: DataFrame) -> DataFrame:
    """One row per valid loan and month: opening balance, payment, interest, principal, closing balance."""
    base = loans.where(F.col("is_valid")).select(
        "loan_id", "origination_date", "term_months",
        F.col("principal_amount").cast("double").alias("p"),
        (F.col("annual_rate").cast("double") / 12).alias("r"),
    )
    growth_n = F.pow(1 + F.col("r"), F.col("term_months"))
    payment = F.when(F.col("r") == 0, F.col("p") / F.col("term_months")).otherwise(
        F.col("p") * F.col("r") * growth_n / (growth_n - 1))
    months = base.withColumn("payment", payment).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("term_months").cast("int"))).alias("installment_number"))

    def balance_after(k: Column) -> Column:
        growth = F.pow(1 + F.col("r"), k)
        amortized = F.col("p") * growth - F.col("payment") * (growth - 1) / F.col("r")
        linear = F.col("p") - F.col("payment") * k
        return F.when(F.col("r") == 0, linear).otherwise(amortized)

    opening = balance_after(F.col("installment_number") - 1)
    rounded = months.select(
        "loan_id", F.col("installment_number").cast("bigint").alias("installment_number"),
        F.add_months("origination_date", F.col("installment_number")).alias("due_date"),
        (F.col("installment_number") == F.col("term_months")).alias("is_last"),
        _money(F.col("p")).alias("loan"),
        _money(F.col("payment")).alias("payment"),
        _money(opening * F.col("r")).alias("interest"),
    )
    # A window per loan holds one row a month of its term.
    before = Window.partitionBy("loan_id").orderBy("installment_number").rowsBetween(Window.unboundedPreceding, -1)
    repaid = F.coalesce(F.sum(F.col("payment") - F.col("interest")).over(before), F.lit(0))
    opened = rounded.withColumn("opening_balance", (F.col("loan") - repaid).cast(MONEY))
    principal = F.when(F.col("is_last"), F.col("opening_balance")).otherwise(F.col("payment") - F.col("interest"))
    schedule = opened.withColumn("principal", principal.cast(MONEY)).select(
        "loan_id", "installment_number", "due_date", "opening_balance",
        (F.col("interest") + F.col("principal")).cast(MONEY).alias("payment"),
        "interest", "principal",
        (F.col("opening_balance") - F.col("principal")).cast(MONEY).alias("closing_balance"),
    )
    # Two staged installments may carry one number; the one with the smaller id is compared.
    staged = installments.groupBy("loan_id", "installment_number").agg(
        F.min_by("principal_due", "installment_id").alias("scheduled_principal_due"),
        F.min_by("interest_due", "installment_id").alias("scheduled_interest_due"),
    )
    return schedule.join(staged, ["loan_id", "installment_number"], "left")


def dpd_bucket(days: Column) -> Column:
    """The bucket label of a days-past-due value."""
    label = F.lit("current")
    for low, name in DPD_BUCKETS:
        label = F.when(days >= low, F.lit(name)).otherwise(label)
    return label


def arrears_ageing_buckets(delinquency: DataFrame, balances: DataFrame, as_of=None) -> DataFrame:
    """Open loans (of valid customers) per days-past-due bucket: loans, outstanding and past-due balance.

    A loan's days past due count from its oldest installment due before
    ``as_of`` that is still owed, by the same statuses as its outstanding
    balance; 0 when there is none.
    """
    day = as_of_date(as_of)
    past_due = balances.where((F.col("due_date") < day) & (F.col("balance") > 0)
                              & F.col("installment_status").isin(*OWED)).groupBy("loan_id").agg(
        F.max(F.datediff(day, F.col("due_date"))).alias("dpd"),
        F.sum("balance").alias("past_due_balance"),
    )
    loans = delinquency.join(past_due, "loan_id", "left").select(
        "loan_id", "outstanding",
        F.coalesce("dpd", F.lit(0)).alias("dpd"),
        F.coalesce("past_due_balance", F.lit(0)).alias("past_due_balance"),
    )
    order = F.lit(0)
    for i, (low, _) in enumerate(DPD_BUCKETS, start=1):
        order = F.when(F.col("dpd") >= low, F.lit(i)).otherwise(order)
    return loans.groupBy(dpd_bucket(F.col("dpd")).alias("dpd_bucket"), order.alias("bucket_order")).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("outstanding").cast("decimal(38,2)").alias("total_outstanding"),
        F.sum("past_due_balance").cast("decimal(38,2)").alias("past_due_balance"),
    ).orderBy("bucket_order")
