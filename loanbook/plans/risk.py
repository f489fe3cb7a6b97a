"""Default-risk scores from what is known at origination.

Rows are valid staged loans; the label is 1 for loans in ``DEFAULT``.  Features
are the loan's annual rate, principal (log), term and product, and the staged
customer's segment and monthly income (log, with a missing flag); statuses,
installments, payments and ids are never features.

Scores are out of sample by cross-fitting: loans are split into K folds and
each fold is scored by a logistic regression (Spark ML, trained in parallel on
the cluster) fitted on the other folds.  The fold is a hash of the feature
values, so loans with identical features fall in the same fold, meet the same
model and get the same score.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5
REGULARIZATION = 0.01
#: Features that the values of all categorical columns are hashed into.
CATEGORY_SLOTS = 4096
CATEGORICAL = ("product_type", "segment")
NUMERIC = ("annual_rate", "log_principal", "term_months", "log_income", "income_missing")


def risk_features(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per valid staged loan: id, label and origination-time features."""
    people = customers.select("customer_id", "segment", "monthly_income")
    base = loans.where(F.col("is_valid")).join(people, "customer_id", "left")
    income = F.col("monthly_income").cast("double")
    usable_income = income.isNotNull() & (income > 0)
    return base.select(
        "loan_id",
        (F.col("loan_status") == "DEFAULT").cast("int").alias("label"),
        F.col("annual_rate").cast("double").alias("annual_rate"),
        F.log1p(F.col("principal_amount").cast("double")).alias("log_principal"),
        F.col("term_months").cast("double").alias("term_months"),
        F.when(usable_income, F.log1p(income)).otherwise(F.lit(0.0)).alias("log_income"),
        F.when(usable_income, F.lit(0.0)).otherwise(F.lit(1.0)).alias("income_missing"),
        F.coalesce("product_type", F.lit("(missing)")).alias("product_type"),
        F.coalesce("segment", F.lit("(missing)")).alias("segment"),
    )


def _model() -> Pipeline:
    # Product types are free text: hashing needs no list of them on the driver.
    hasher = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="categories", numFeatures=CATEGORY_SLOTS)
    assembler = VectorAssembler(inputCols=[*NUMERIC, "categories"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    regression = LogisticRegression(featuresCol="features", labelCol="label", regParam=REGULARIZATION,
                                    elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[hasher, assembler, scaler, regression])


def default_risk_scores(loans: DataFrame, customers: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Out-of-sample default scores in [0, 1] per valid loan, higher meaning riskier."""
    features = risk_features(loans, customers)
    feature_cols = [*NUMERIC, *CATEGORICAL]
    # Every fold fits several estimators over the same rows: compute them once and
    # cut the lineage with a reliable checkpoint in the cluster's checkpoint folder.
    data = features.withColumn("fold", F.pmod(F.xxhash64(*feature_cols), F.lit(folds))).checkpoint()
    scored = []
    for k in range(folds):
        train = data.where(F.col("fold") != k)
        model = _model().fit(train)
        scored.append(model.transform(data.where(F.col("fold") == k)).select(
            "loan_id", "label", vector_to_array("probability")[1].alias("default_score")))
    return reduce(DataFrame.unionByName, scored)


def roc_auc(scores: DataFrame) -> float:
    """Area under the ROC curve of ``default_score`` against ``label`` (Spark ML's evaluator).

    The evaluator sweeps one threshold per distinct score, so tied scores count half.
    """
    data = scores.select(F.col("default_score").alias("rawPrediction"), F.col("label").cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(data)
