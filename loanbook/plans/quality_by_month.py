"""Quality rules over a table kept by month, re-evaluated only for the months that changed.

Violations are counted, and the smallest violating keys kept, per month and rule.  Both add up: a suite over the
whole table follows from these few rows.  They name the folder they were counted in, so after any load, restart or repeated
batch it is plain which of them still hold.

A repeated value is found within its month.  That is enough for the key of a table that is written by keyed upsert, as an
upsert takes the replaced row out of whatever month held it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.plans import quality as Q
from loanbook.sources.months import month_of
from loanbook.sources.small import few_rows

COUNTS = "month int, folder string, rule int, counted bigint, sample_ids array<string>"


def count_by_month(df: DataFrame, date: str, key: str, rules: Sequence[Q.Rule], folders: Mapping[int, str]) -> DataFrame:
    """Violations and samples per month of ``date`` and rule, in one pass and one grouping by each unique column.

    For ``row_count`` it is the rows that are counted.  ``folders`` names the folder of every month in ``df``.
    """
    dated = df.withColumn("month", month_of(date))
    part = F.struct("month", "rule").alias("part")
    counted = [F.count(F.lit(1)) if r.violation is None else F.count_if(r.violation) for r in rules]
    rows = dated.groupBy("month").agg(F.array(*(F.struct(F.lit(i).alias("rule"), c.alias("counted")) for i, c in enumerate(counted) if rules[i].check != "unique")).alias("all"))
    counts = rows.select("month", F.inline("all"))
    broken = F.filter(F.array(*(F.when(r.violation, F.lit(i)) for i, r in enumerate(rules) if r.violation is not None)), lambda i: i.isNotNull())
    keys = dated.select("month", F.explode(broken).alias("rule"), F.col(key).alias("key")).select(part, "key")
    for i, rule in enumerate(rules):
        if rule.check == "unique":
            if rule.column != key:
                raise ValueError(f"{rule.column} is not the key of the table")
            repeated = dated.where(F.col(key).isNotNull()).groupBy("month", F.col(key).alias("key")).count().withColumn("rule", F.lit(i))
            counts = counts.union(repeated.groupBy("month", "rule").agg(F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0))))
            keys = keys.union(repeated.where("count > 1").select(part, "key"))
    samples = Q.smallest_keys(keys, "part", "key").select("part.*", "sample_ids")
    named = few_rows(df.sparkSession, folders.items(), "month int, folder string")
    return counts.join(samples, ["month", "rule"], "left").join(named, "month").select("month", "folder", "rule", "counted", "sample_ids")


def add_up(counts: DataFrame, suite: str, rules: Sequence[Q.Rule]) -> DataFrame:
    """The report of the suite over all months, as ``quality.run_suite`` gives it over the whole table."""
    meta = few_rows(counts.sparkSession, [(i, suite, r.check, r.column, r.threshold) for i, r in enumerate(rules)], "rule int, suite string, check string, column string, threshold int")
    samples = Q.smallest_keys(counts.select("rule", F.explode("sample_ids").alias("key")), "rule", "key")
    total = F.coalesce("counted", F.lit(0))
    is_size = F.col("check") == "row_count"
    report = (
        meta.join(counts.groupBy("rule").agg(F.sum("counted").alias("counted")), "rule", "left").join(samples, "rule", "left")
        .withColumn("violations", F.when(is_size, (total <= F.col("threshold")).cast("bigint")).otherwise(total))
        .withColumn("observed", F.when(is_size, total))
    )
    return Q.report_rows(report.orderBy("rule"))
