import math

from pyspark.sql import functions as F

from shopseg.functions.columns import filled, safe_ratio, seeded_uniform, zscore


def test_filled_keeps_nan_and_stringifies_for_text_defaults(spark):
    df = spark.createDataFrame([(None, float("nan"), 7)], "a double, b double, c long")
    r = df.select(
        filled("a", 0.0).alias("a"), filled("b", 0.0).alias("b"), filled(F.lit(None).cast("long"), "unknown").alias("c")
    ).first()
    assert r["a"] == 0.0 and math.isnan(r["b"]) and r["c"] == "unknown"


def test_safe_ratio_is_zero_without_a_denominator(spark):
    df = spark.createDataFrame([(3, 2), (3, 0), (0, 5)], "p long, v long")
    assert [r[0] for r in df.select(safe_ratio("p", "v")).collect()] == [1.5, 0.0, 0.0]


def test_zscore_turns_undefined_scores_into_zero(spark):
    df = spark.createDataFrame([(5.0, 1.0, 2.0), (5.0, 1.0, 0.0), (5.0, 1.0, None), (-1.0, -1.0, 1.0)], "x double, m double, s double")
    got = [r[0] for r in df.select(zscore(F.col("x"), F.col("m"), F.col("s"))).collect()]
    assert got == [2.0, 0.0, 0.0, 0.0]
    assert math.copysign(1.0, got[3]) == 1.0  # no negative zero


def test_seeded_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(1000)
    a = {r["id"]: r["u"] for r in df.select("id", seeded_uniform(42, "id").alias("u")).collect()}
    b = {r["id"]: r["u"] for r in df.repartition(7).select("id", seeded_uniform(42, "id").alias("u")).collect()}
    assert a == b and all(0.0 < u <= 1.0 for u in a.values())
