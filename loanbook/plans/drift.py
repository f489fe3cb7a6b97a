"""Days on which payment amounts differ from recent history.

Fixed limits accept any amount in their range, so a feed that starts to send cents as units, or drops small payments,
passes them.  Here each ingest day is compared with the days before it by the largest gap between their distribution functions
(the two-sample Kolmogorov-Smirnov statistic).

Every day is reduced to one quantile sketch of about 16 KB, and sketches of several days are merged into their history, so payments are
read once and only day rows are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import utc_day

#: Days of history that a day is compared with.
HISTORY_DAYS = 28
#: Size of a sketch.  Ranks are within 0.3 % of the truth, and exact up to about so many payments.
SKETCH_SIZE = 1000
#: Amounts that stand for a distribution, at the middle of equal steps of rank.  They move a gap by one step at most.
STEPS = 256
#: A gap counts beyond this allowance for harmless change plus the 1 % point of the statistic.
ALLOWANCE, CRITICAL = 0.1, 1.63


def _marks(sketch: str, sign: int) -> Column:
    """The amounts that stand for a sketch, each with a step up or down; none without a sketch."""
    ranks = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    amounts = F.coalesce(F.kll_sketch_get_quantile_double(sketch, ranks), F.array().cast("array<double>"))
    return F.transform(amounts, lambda x: F.struct(x.alias("amount"), F.lit(sign).alias("step")))


def payment_amount_drift(payments: DataFrame) -> DataFrame:
    """One row per ingest day of staged payments: its gap to the ``HISTORY_DAYS`` days before, and whether that is too large.

    ``shift`` is about 0.01 from the exact statistic at most.  A day without any history has none.
    """
    amount = F.col("payment_amount").cast("double")
    days = payments.groupBy(utc_day("raw_loaded_at").alias("load_day")).agg(
        F.count("*").alias("payment_count"), F.kll_sketch_agg_double(amount, F.lit(SKETCH_SIZE)).alias("sketch"))
    before = Window.orderBy(F.unix_date("load_day")).rangeBetween(-HISTORY_DAYS, -1)  # one row a day
    compared = days.withColumn("history_count", F.coalesce(F.sum("payment_count").over(before), F.lit(0))).withColumn(
        "history", F.when(F.col("history_count") > 0, F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(before)))
    # Up the amounts of the day and down those of its history: the farthest point from 0 is the gap.
    counts = ["load_day", "payment_count", "history_count"]
    steps = compared.select(*counts, F.inline(F.concat(_marks("sketch", 1), _marks("history", -1)))).groupBy(*counts, "amount").agg(F.sum("step").alias("step"))
    upward = Window.partitionBy(*counts).orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    gaps = steps.withColumn("gap", F.abs(F.sum("step").over(upward))).groupBy(*counts).agg(F.max("gap").alias("gap"))
    history = F.nullif("history_count", F.lit(0))
    limit = ALLOWANCE + CRITICAL * F.sqrt(1 / F.col("payment_count") + 1 / history)
    measured = gaps.select(*counts, F.when(history > 0, F.col("gap") / STEPS).alias("shift"), limit.alias("shift_limit"))
    return measured.withColumn("is_shifted", F.col("shift") > F.col("shift_limit"))
