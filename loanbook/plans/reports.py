"""Portfolio and collections reports over the staging tables and installment balances.

Each report is one grouped aggregate or filter over staged data (or over a
dataset of ``plans.analytics``).  Approximate quantiles use Spark's mergeable
quantile summary (``percentile_approx``), whose partial states combine across
tasks, so a hot group never has to be sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import as_of_date
from loanbook.functions.numeric import pct

# Relative rank error of the approximate quantiles: 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def settled(payments: DataFrame) -> DataFrame:
    """Payments neither reversed nor pending; a NULL status is excluded."""
    return payments.where(~F.col("is_reversed") & ~F.col("is_pending"))


def _money_sum(col: str) -> Column:
    return F.sum(col).cast("decimal(38,2)")


# ------------------------------------------------------------- staged tables
def invalid_staged_rows(customers: DataFrame, loans: DataFrame, installments: DataFrame) -> DataFrame:
    """Staged rows per validity flag ('true', 'false' or 'null') for three entities."""
    def by_flag(df: DataFrame, entity: str) -> DataFrame:
        validity = F.when(F.col("is_valid").isNull(), "null").when(F.col("is_valid"), "true").otherwise("false")
        return df.groupBy(validity.alias("validity")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(entity).alias("entity"), "validity", "row_count")

    return (by_flag(customers, "customers").unionByName(by_flag(loans, "loans"))
            .unionByName(by_flag(installments, "installments")))


def payment_loan_mismatch(payments: DataFrame, installments: DataFrame) -> DataFrame:
    """Staged payments whose own loan_id is NULL or differs from their installment's loan."""
    inst = installments.select("installment_id", F.col("loan_id").alias("installment_loan_id"))
    joined = payments.join(inst, "installment_id", "inner")
    differs = F.col("loan_id").isNull() | (F.col("loan_id") != F.col("installment_loan_id"))
    return joined.where(differs).select(
        "payment_id", F.col("loan_id").alias("payment_loan_id"), "installment_id", "installment_loan_id",
        "payment_amount", "payment_status")


def loans_without_customer(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged loans (any validity) whose customer_id is NULL or names no staged customer."""
    known = customers.select(F.col("customer_id").alias("_customer")).where(F.col("_customer").isNotNull())
    missing = loans.join(known, loans["customer_id"] == known["_customer"], "left_anti")
    return missing.select("loan_id", "customer_id", "loan_status", "principal_amount", "is_valid")


def reversal_share_by_channel(payments: DataFrame) -> DataFrame:
    """Per channel as stored: payments, reversed, pending, unflagged (NULL status) and reversed share."""
    counted = payments.groupBy("payment_channel").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(F.col("is_reversed")).alias("reversed_count"),
        F.count_if(F.col("is_pending")).alias("pending_count"),
        F.count_if(F.col("is_reversed").isNull()).alias("unflagged_count"),
    )
    return counted.withColumn("reversed_pct", pct("reversed_count", "payment_count"))


def loan_payment_summary(payments: DataFrame) -> DataFrame:
    """Settled payments per the payment's own loan_id (NULL a group): count, total, first and last date."""
    return settled(payments).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        _money_sum("payment_amount").alias("total_paid"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
    )


def pending_payments(payments: DataFrame, as_of=None) -> DataFrame:
    """Staged payments still pending, with their age in days as of a date."""
    return payments.where(F.col("is_pending")).select(
        "payment_id", "loan_id", "installment_id", "payment_date", "payment_amount", "payment_channel",
        "raw_loaded_at", F.datediff(as_of_date(as_of), F.col("payment_date")).alias("days_pending"))


# ------------------------------------------------------ installment balances
def overpaid_installments(balances: DataFrame) -> DataFrame:
    """Installments whose settled payments exceed the amount due, with the excess."""
    over = balances.where(F.col("total_due").isNotNull() & (F.col("total_paid") > F.col("total_due")))
    return over.select("installment_id", "loan_id", "total_due", "total_paid",
                       (F.col("total_paid") - F.col("total_due")).cast("decimal(38,2)").alias("excess"))


def overdue_unflagged_installments(balances: DataFrame, as_of=None) -> DataFrame:
    """DUE or PARTIAL installments past their due date with a balance: overdue but not marked late."""
    day = as_of_date(as_of)
    overdue = balances.where(F.col("installment_status").isin("DUE", "PARTIAL")
                             & (F.col("due_date") < day) & (F.col("balance") > 0))
    return overdue.select("installment_id", "loan_id", "due_date", "installment_status", "balance",
                          F.datediff(day, F.col("due_date")).alias("days_past_due"))


def installment_status_summary(balances: DataFrame) -> DataFrame:
    """Installments by due month and status: count, amounts due and balances (NULLs skipped)."""
    return balances.groupBy(F.date_format("due_date", "yyyy-MM").alias("due_month"), "installment_status").agg(
        F.count(F.lit(1)).alias("installment_count"),
        _money_sum("total_due").alias("total_due_sum"),
        _money_sum("balance").alias("balance_sum"),
    )


# ----------------------------------------------------------- loan reports
def disbursed_loans(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid staged loans of valid staged customers, closed ones included (the disbursement base)."""
    valid_customers = customers.where(F.col("is_valid")).select("customer_id")
    return loans.where(F.col("is_valid")).join(valid_customers, "customer_id", "left_semi")


def disbursements_by_cohort(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Loans and principal disbursed per origination cohort and product."""
    return disbursed_loans(loans, customers).groupBy("loan_cohort", "product_type").agg(
        F.count(F.lit(1)).alias("loan_count"), _money_sum("principal_amount").alias("total_disbursed"))


def customer_exposure(delinquency: DataFrame) -> DataFrame:
    """Per customer with an open loan: loans, delinquent loans, principal, outstanding and worst days."""
    return delinquency.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_loans"),
        F.count_if(F.col("portfolio_state") == "DELINQUENT").alias("delinquent_loans"),
        _money_sum("principal_amount").alias("total_principal"),
        _money_sum("outstanding").alias("total_outstanding"),
        F.max("days_overdue").alias("max_days_overdue"),
    )


# -------------------------------------------------------------- approximate
def approx_days_overdue_quantiles(delinquency: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of days overdue of delinquent loans, by cohort."""
    quantiles = F.percentile_approx("days_overdue", [0.5, 0.9], QUANTILE_ACCURACY)
    grouped = delinquency.where(F.col("portfolio_state") == "DELINQUENT").groupBy(
        F.col("loan_cohort").alias("cohort")).agg(F.count(F.lit(1)).alias("loan_count"), quantiles.alias("_q"))
    return grouped.select("cohort", "loan_count", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


def approx_principal_quantiles(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate quartiles of disbursed principal per product (NULL product a group)."""
    quantiles = F.percentile_approx("principal_amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    grouped = disbursed_loans(loans, customers).groupBy("product_type").agg(
        F.count(F.lit(1)).alias("loan_count"), quantiles.alias("_q"))
    return grouped.select("product_type", "loan_count", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                          F.col("_q")[2].alias("p75"))


def approx_paying_loans_daily(payments: DataFrame) -> DataFrame:
    """Per payment day: settled payments and distinct paying loans (non-NULL loan_id).

    The distinct count is exact.  A HyperLogLog++ sketch misses small days by
    more than 5% (15 for 16 loans was seen), while Spark plans an exact
    distinct count as two aggregations -- by (day, loan), then by day -- each
    combined map-side, so it scales like the sketch without its error.
    """
    return settled(payments).groupBy("payment_date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("loan_id").cast("double").alias("paying_loans"),
    )


# ------------------------------------------------------ cash against schedule
def collections_vs_schedule(loans: DataFrame, installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month and product: amounts scheduled to fall due, cash settled, and the ratio.

    Scheduled amounts are staged installments' ``total_due`` by due month;
    collections are settled payments of staged installments by payment month,
    attributed to the product of the installment's loan (a payment names its
    installment, not always the right loan).  Both sides are aggregated to
    (month, product) before the outer join, so the join moves one row per group.
    """
    products = loans.select("loan_id", "product_type")
    inst = installments.join(products, "loan_id", "left")
    due = inst.groupBy(F.date_format("due_date", "yyyy-MM").alias("month"), "product_type").agg(
        _money_sum("total_due").alias("scheduled_due"))
    paid_rows = settled(payments).groupBy("installment_id", F.date_format("payment_date", "yyyy-MM").alias("month")
                                          ).agg(F.sum("payment_amount").alias("amount"))
    paid = (paid_rows.join(inst.select("installment_id", "product_type"), "installment_id", "inner")
            .groupBy(F.col("month").alias("_month"), F.col("product_type").alias("_product"))
            .agg(_money_sum("amount").alias("collected")))
    both = due.join(paid, [F.col("month").eqNullSafe(F.col("_month")),
                           F.col("product_type").eqNullSafe(F.col("_product"))], "full_outer")
    return both.select(
        F.coalesce("month", "_month").alias("month"),
        F.coalesce("product_type", "_product").alias("product_type"),
        F.coalesce("scheduled_due", F.lit(0).cast("decimal(38,2)")).alias("scheduled_due"),
        F.coalesce("collected", F.lit(0).cast("decimal(38,2)")).alias("collected"),
    ).withColumn("collected_pct", pct("collected", "scheduled_due"))
