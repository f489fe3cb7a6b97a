"""Early warning: which performing loans will fall more than 60 days behind within three months.

Every staged monthly snapshot is an observation of a loan.  Its features are what was known on that day: the snapshot, the
loan's earlier ones and the terms of its contract.  Its label comes from the three months that follow.  To score a month, a
logistic regression learns from observations whose three months had passed by then, so nothing that came later
takes part, and a score given today is the one that would be found in hindsight.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A loan performs up to so many days behind, and is lost sight of beyond so many within so many months.
PERFORMING_DAYS, BEHIND_DAYS, HORIZON = 30, 60, 3
#: Observation months to learn from, the latest ones that have an outcome.
TRAINING_MONTHS = 24
#: Features that product names are hashed into.
PRODUCT_SLOTS = 256


def _month_number(month: str | Column) -> Column:
    month = F.col(month) if isinstance(month, str) else month
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def observations(snapshots: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per snapshot of a performing loan: loan_id, month, label, product_type and numeric features."""
    history = Window.partitionBy("loan_id").orderBy("month")
    past = lambda months: history.rangeBetween(-months, -1)
    ahead = history.rangeBetween(1, HORIZON)
    days, balance = F.col("days_past_due").cast("double"), F.col("principal_balance").cast("double")
    behind = lambda limit, months: F.coalesce(F.sum((days > limit).cast("double")).over(past(months)), F.lit(0.0))
    known = {
        "days": days, "is_behind": (days > 0).cast("double"),
        "days_before": F.coalesce(F.max(days).over(past(1)), F.lit(0.0)),
        "behind_3": behind(0, 3), "behind_12": behind(0, 12), "far_behind_12": behind(PERFORMING_DAYS, 12),
        "worst_12": F.log1p(F.coalesce(F.max(days).over(past(12)), F.lit(0.0))),
        "age": F.log1p(F.coalesce(F.count("*").over(past(600)), F.lit(0)).cast("double")),
        "balance": F.log1p(F.greatest(F.coalesce(balance, F.lit(0.0)), F.lit(0.0))),
    }
    dated = snapshots.withColumn("month", _month_number("snapshot_month"))
    label = F.coalesce(F.max("days_past_due").over(ahead) > BEHIND_DAYS, F.lit(False)).cast("int")
    seen = dated.select("loan_id", "month", "loan_status", "days_past_due", label.alias("label"), *(c.alias(n) for n, c in known.items()))
    performing = seen.where((F.col("loan_status") == "ACTIVE") & (F.col("days_past_due") <= PERFORMING_DAYS))
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    terms = loans.select(
        "loan_id", "product_type", number("annual_rate").alias("rate"), F.col("annual_rate").isNull().cast("double").alias("no_rate"),
        F.log1p(F.greatest(number("principal_amount"), F.lit(0.0))).alias("principal"), F.log1p(F.greatest(number("term_months"), F.lit(0.0))).alias("term"))
    joined = performing.join(terms, "loan_id", "left").drop("loan_status", "days_past_due")
    # A rate above 1 was written as a percentage.
    rate = F.when(F.col("rate") > 1, F.col("rate") / 100).otherwise(F.col("rate"))
    return joined.withColumn("rate", rate).fillna({"product_type": "(missing)", "rate": 0.0, "no_rate": 1.0, "principal": 0.0, "term": 0.0})


def early_warning_scores(snapshots: DataFrame, loans: DataFrame, score_month: str) -> DataFrame:
    """loan_id, label and warning_score in [0, 1] of every loan that performs in ``score_month`` (``yyyy-MM``).

    The label tells what happened in the three months after, as far as there are snapshots.  Without an
    outcome to learn from, every score is 0.
    """
    year, month = map(int, score_month.split("-"))
    now = year * 12 + month
    # Several passes of the fit read these rows: computed once, in the cluster's checkpoint folder.
    rows = observations(snapshots, loans).where(F.col("month").between(now - HORIZON - TRAINING_MONTHS + 1, now)).checkpoint()
    numeric = [c for c in rows.columns if c not in ("loan_id", "month", "label", "product_type")]
    train, scored = rows.where(F.col("month") <= now - HORIZON), rows.where(F.col("month") == now)
    if train.isEmpty():
        return scored.select("loan_id", "label", F.lit(0.0).alias("warning_score"))
    model = Pipeline(stages=[
        FeatureHasher(inputCols=["product_type"], outputCol="product", numFeatures=PRODUCT_SLOTS),
        VectorAssembler(inputCols=[*numeric, "product"], outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=100),
    ]).fit(train)
    return model.transform(scored).select("loan_id", "label", vector_to_array("probability")[1].alias("warning_score"))
