"""How arrears pay, end and grow, from monthly loan snapshots.

* ``collections_by_arrears_bucket``: what each stage of arrears brings in;
* ``survival_to_default``: how long loans stay out of default, with loans still running counted while observed;
* ``projected_arrears``: which share of today's loans will be far behind within a year.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.plans.snapshots import month_number, with_age

#: Bucket of a payment made before the first snapshot of its loan.
NO_BUCKET = "NONE"
#: States of a loan in a projection: the ones it can leave, then the two that end it.
OPEN, BEHIND, CLOSED = ("0", "1-30", "31-60", "61-90"), "91+", "CLOSED"
STATES = (*OPEN, BEHIND, CLOSED)
#: Months looked ahead, and months of past moves to learn from.
HORIZON = HISTORY = 12


def collections_by_arrears_bucket(payments: DataFrame, installments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Settled payments by month and by how far behind their loan was at its last snapshot before the payment.

    Payments and snapshots of a loan are put in one order of days, in which each payment looks back to the snapshot before
    it: one pass instead of a join of every payment with every earlier snapshot.  Payments are summed per loan and day before.
    """
    settled = payments.where("NOT is_reversed AND NOT is_pending").groupBy("installment_id", "payment_date").agg(
        F.count("*").alias("n"), F.sum("payment_amount").alias("amount"))
    paid = settled.join(installments.select("installment_id", "loan_id"), "installment_id").groupBy("loan_id", F.col("payment_date").alias("day")).agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    states = snapshots.select("loan_id", F.col("snapshot_date").alias("day"), "dpd_bucket")
    # Payments have no bucket and so come first on their day: a snapshot counts from the next day on.
    before = Window.partitionBy("loan_id").orderBy("day", F.col("dpd_bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    placed = paid.unionByName(states, allowMissingColumns=True).withColumn("bucket", F.last("dpd_bucket", ignorenulls=True).over(before))
    month, bucket = F.date_format("day", "yyyy-MM"), F.coalesce("bucket", F.lit(NO_BUCKET))
    groups = placed.where("n IS NOT NULL").withColumns({"collection_month": month, "dpd_bucket": bucket})
    # A loan has one snapshot a month, so its payments of one month and bucket follow each other: the first of them counts the loan.
    group = F.struct("collection_month", "dpd_bucket")
    is_first = ~group.eqNullSafe(F.lag(group).over(Window.partitionBy("loan_id").orderBy("day")))
    return groups.withColumn("is_first", is_first).groupBy("collection_month", "dpd_bucket").agg(
        F.sum("n").alias("payment_count"), F.count_if("is_first").alias("loan_count"), F.sum("amount").cast("decimal(38,2)").alias("total_collected"))


def survival_to_default(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per product: the probability that a loan is not in default up to each age in months.

    A loan counts as at risk up to its default or its last snapshot, so young loans neither raise nor lower the later part of the curve.
    """
    aged = with_age(snapshots, loans.where("is_valid").select("loan_id", "product_type", "origination_date"))
    ends = aged.groupBy("loan_id", "product_type").agg(
        F.min(F.when(F.col("loan_status") == "DEFAULT", F.col("months_on_book"))).alias("default_age"), F.max("months_on_book").alias("last_age"))
    defaulted = F.col("default_age").isNotNull()
    by_age = ends.groupBy("product_type", F.coalesce("default_age", "last_age").alias("months_on_book")).agg(
        F.count_if(defaulted).alias("defaults"), F.count_if(~defaulted).alias("leavers"))
    product = Window.partitionBy("product_type")
    so_far = product.orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    from_here = product.orderBy(F.desc("months_on_book")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk, defaults = F.col("at_risk"), F.col("defaults")
    curve = by_age.withColumn("at_risk", F.sum(F.col("defaults") + F.col("leavers")).over(from_here))
    curve = curve.withColumn("survival", F.product((at_risk - defaults) / at_risk).over(so_far))
    # Greenwood's formula; a curve that has reached 0 has no such error.
    spread = F.sum(F.try_divide(defaults.cast("double"), (at_risk * (at_risk - defaults)).cast("double"))).over(so_far)
    error = F.when(F.col("survival") > 0, F.col("survival") * F.sqrt(spread))
    return curve.withColumn("std_error", error).select("product_type", "months_on_book", "at_risk", "defaults", "leavers", "survival", "std_error")


def _chances(month: Window) -> Column:
    """Matrix of the monthly chances to move between states, from the moves of the past ``HISTORY`` months."""
    past = month.rangeBetween(-HISTORY, -1)  # a row holds the moves that its month's loans made into the next month
    rows = []
    for start in STATES:
        moves = [F.sum(F.when((F.col("dpd_bucket") == start) & (F.col("next_bucket") == end), F.col("loans")).otherwise(0)).over(past) for end in STATES]
        stay = [F.lit(float(start == end)) for end in STATES]
        left = reduce(add, moves)
        rows.append(F.array(*[F.when(left > 0, n / left).otherwise(s) if start in OPEN else s for n, s in zip(moves, stay)]))
    return F.array(*rows)


def projected_arrears(snapshots: DataFrame) -> DataFrame:
    """Expected shares of each month's loans that are over 90 days behind, closed or still open a year on, and the true share behind.

    A Markov chain: the chances of the past year are applied once for every month ahead.  One pass over the snapshots
    counts loans by month, bucket and next bucket; all else works on those few rows a month.
    """
    history = Window.partitionBy("loan_id").orderBy("month")
    fell = F.max(F.col("dpd_bucket") == BEHIND).over(history.rangeBetween(1, HORIZON))
    follows = F.lead("month").over(history) == F.col("month") + 1
    counted = snapshots.select("loan_id", "snapshot_month", "dpd_bucket", month_number("snapshot_date").alias("month")).select(
        "snapshot_month", "month", "dpd_bucket", F.when(follows, F.lead("dpd_bucket").over(history)).alias("next_bucket"), fell.alias("fell"),
    ).groupBy("snapshot_month", "month", "dpd_bucket", "next_bucket").agg(F.count("*").alias("loans"), F.count_if("fell").alias("fell"))

    by_month = Window.orderBy("month")  # at most 42 rows a month
    known = counted.withColumn("chances", _chances(by_month)).withColumn("latest", F.max("month").over(Window.partitionBy()))
    starts = known.where(F.col("dpd_bucket").isin(*OPEN)).groupBy("snapshot_month", "month", "dpd_bucket").agg(
        F.sum("loans").alias("loan_count"), F.sum("fell").alias("fell"), F.first("chances").alias("chances"), F.first("latest").alias("latest"))

    def next_month(shares: Column, _: Column) -> Column:
        into = lambda end: reduce(add, [shares[start] * F.col("chances")[start][end] for start in range(len(STATES))])
        return F.array(*map(into, range(len(STATES)))).cast("array<double>")

    now = F.array(*[(F.col("dpd_bucket") == state).cast("double") for state in STATES]).cast("array<double>")
    shares = F.aggregate(F.sequence(F.lit(1), F.lit(HORIZON)), now, next_month)
    share = {state: F.col("shares")[at] for at, state in enumerate(STATES)}
    return starts.withColumn("shares", shares).select(
        F.col("snapshot_month").alias("start_month"), F.col("dpd_bucket").alias("from_bucket"), "loan_count",
        share[BEHIND].alias("behind_share"), share[CLOSED].alias("closed_share"), reduce(add, [share[s] for s in OPEN]).alias("open_share"),
        F.when(F.col("latest") >= F.col("month") + HORIZON, F.col("fell") / F.col("loan_count")).alias("actual_behind_share"))
