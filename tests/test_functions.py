from decimal import Decimal

from pyspark.sql import functions as F

from loanbook.functions.numeric import floor_at_zero, pct, round_ratio
from loanbook.functions.text import normalize_code, title_case, trim_unicode


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_trim_removes_unicode_whitespace(spark):
    assert _one(spark, trim_unicode, "\t  Premium  \n") == "Premium"
    assert _one(spark, trim_unicode, "Mass  Market") == "Mass  Market"
    assert _one(spark, trim_unicode, None) is None


def test_title_case_splits_on_punctuation_and_whitespace(spark):
    assert _one(spark, title_case, "\tbogotá d.c. ") == "Bogotá D.C."
    assert _one(spark, title_case, "SAN  o'higgins-del (norte)") == "San  O'higgins-Del (Norte)"
    assert _one(spark, title_case, "villa serena") == "Villa Serena"
    assert _one(spark, title_case, None) is None


def test_title_case_is_idempotent(spark):
    once = _one(spark, title_case, "  LAS tres-cruces/del norte ")
    assert _one(spark, title_case, once) == once


def test_normalize_code(spark):
    assert _one(spark, normalize_code, " active\t") == "ACTIVE"


def test_percentage_rounds_exactly_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("12344960.00"), Decimal("100000000.00"))], "n decimal(18,2), d decimal(18,2)")
    assert df.select(pct("n", "d")).first()[0] == 12.34
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("8.00"))], "n decimal(18,2), d decimal(18,2)")
    assert df.select(pct("n", "d")).first()[0] == 12.5
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("0.00"))], "n decimal(18,2), d decimal(18,2)")
    assert df.select(pct("n", "d")).first()[0] is None


def test_average_of_negative_days_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(-5, 2), (5, 2), (1, 3)], "s bigint, c bigint")
    got = [r[0] for r in df.select(round_ratio("s", "c", places=1, operand_type="decimal(38,0)")).collect()]
    assert got == [-2.5, 2.5, 0.3]


def test_floor_at_zero_keeps_null(spark):
    df = spark.createDataFrame([(Decimal("-3.00"),), (Decimal("4.00"),), (None,)], "v decimal(18,2)")
    assert [r[0] for r in df.select(floor_at_zero("v")).collect()] == [Decimal("0.00"), Decimal("4.00"), None]


def test_round_ratio_matches_exact_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP

    rng = random.Random(5)
    pairs = [(Decimal(rng.randint(-10**9, 10**9)) / 100, Decimal(rng.randint(1, 10**9)) / 100) for _ in range(500)]
    pairs += [(Decimal("1.25"), Decimal("100")), (Decimal("-1.25"), Decimal("100")), (Decimal("0.05"), Decimal("8"))]
    df = spark.createDataFrame(pairs, "n decimal(18,2), d decimal(18,2)")
    got = df.select("n", "d", pct("n", "d").alias("p"), round_ratio("n", "d", places=2).alias("r")).collect()
    for row in got:
        exact_pct = (row["n"] * 100 / row["d"]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        exact_ratio = (row["n"] / row["d"]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row["p"] == float(exact_pct), (row["n"], row["d"])
        assert row["r"] == float(exact_ratio), (row["n"], row["d"])
