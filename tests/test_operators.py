"""Table operators on small frames."""

from pyspark.sql import functions as F

from loanbook.operators.dedup import earliest_per_key, latest_per_key
from loanbook.operators.merge import upsert, upsert_newest
from loanbook.operators.rank import top_k_per_group, top_k_ranked


def test_latest_and_earliest_per_key_lose_nulls(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", None, "y"), ("a", 3, "z"), ("b", None, "w")],
                               "k string, t int, v string")
    assert {r["k"]: r["v"] for r in latest_per_key(df, "k", "t").collect()} == {"a": "z", "b": "w"}
    assert {r["k"]: r["v"] for r in earliest_per_key(df, "k", "t").collect()} == {"a": "x", "b": "w"}


def test_hot_key_is_reduced_before_the_shuffle(spark):
    key = F.when(F.col("id") % 1000 == 0, F.col("id").cast("string")).otherwise(F.lit("hot"))
    hot = spark.range(20000).select(key.alias("k"), F.col("id").alias("t"), F.lit("v").alias("v"))
    out = latest_per_key(hot.repartition(8), "k", "t")
    assert {r["k"]: r["t"] for r in out.collect()}["hot"] == 19999
    assert "WindowGroupLimit" in out._jdf.queryExecution().executedPlan().toString()


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    assert sorted(map(tuple, upsert(target, source, "k").collect())) == [("a", 1), ("b", 20), ("c", 30)]


def test_upsert_newest_never_goes_back(spark):
    target = spark.createDataFrame([("a", 5), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("a", 3), ("b", 4), ("c", 1)], "k string, v int")
    merged = upsert_newest(target, source, "k", [F.col("v").desc()])
    assert sorted(map(tuple, merged.collect())) == [("a", 5), ("b", 4), ("c", 1)]
    again = upsert_newest(merged, source, "k", [F.col("v").desc()])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_newest_ranks_only_keys_of_both_sides(spark):
    target = spark.createDataFrame([("a", 5), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("a", 3), ("c", 1)], "k string, v int")
    ranked = F.when(F.col("k") == "a", F.col("v")).otherwise(F.raise_error(F.concat(F.lit("ranked "), "k")).cast("int"))
    merged = upsert_newest(target, source, "k", [ranked.desc()])
    assert sorted(map(tuple, merged.collect())) == [("a", 5), ("b", 2), ("c", 1)]


def test_sorting_by_hash_keeps_the_same_rows(spark):
    df = spark.createDataFrame([(k, i, f"v{i % 5}") for i in range(40) for k in (f"P0000000{i % 7}", None)], "k string, t int, v string")
    for pick in (latest_per_key, earliest_per_key):
        assert sorted(map(str, pick(df, "k", "t", hashed=True).collect())) == sorted(map(str, pick(df, "k", "t").collect()))


def test_top_k_ranked_and_per_group(spark):
    df = spark.createDataFrame([(g, i) for g in ("x", "y", None) for i in range(15)], "g string, v int")
    top = top_k_ranked(df, [F.col("v").desc(), F.col("g").asc_nulls_first()], 4).collect()
    assert [r["ranking"] for r in top] == [1, 2, 3, 4] and [r["v"] for r in top] == [14, 14, 14, 13]
    per_group = top_k_per_group(df, "g", [F.col("v").desc()], 3).collect()
    assert len(per_group) == 9 and all(r["group_rank"] <= 3 and r["v"] >= 12 for r in per_group)
