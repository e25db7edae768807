from pyspark.sql import functions as F

from shopseg.operators.scaling import capped_sample, number_copies


def test_exact_size_distinct_and_reproducible(spark):
    df = spark.range(5000).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("x"))
    a = capped_sample(df, 123, seed=42)
    rows = [r["user_id"] for r in a.collect()]
    assert len(rows) == 123 and len(set(rows)) == 123
    b = capped_sample(df.repartition(13), 123, seed=42)
    assert sorted(rows) == sorted(r["user_id"] for r in b.collect())
    c = capped_sample(df, 123, seed=7)
    assert sorted(rows) != sorted(r["user_id"] for r in c.collect())


def test_small_input_is_returned_whole(spark):
    df = spark.range(10).select(F.col("id").alias("user_id"))
    assert capped_sample(df, 100).count() == 10


def test_sample_is_roughly_uniform(spark):
    df = spark.range(20000).select(F.col("id").alias("user_id"))
    picked = capped_sample(df, 2000, seed=1).select((F.col("user_id") % 4).alias("b")).groupBy("b").count()
    counts = sorted(r["count"] for r in picked.collect())
    assert counts[0] > 400 and counts[-1] < 600


def test_copies_of_a_row_are_drawn_one_by_one(spark):
    df = spark.range(4000).select((F.col("id") % 2).alias("user_id"), F.lit(None).cast("double").alias("x"))
    numbered = number_copies(df)
    assert numbered.distinct().count() == 4000
    picked = capped_sample(numbered, 1000, key=("user_id", "x", "copy")).groupBy("user_id").count().collect()
    assert sum(r["count"] for r in picked) == 1000 and all(400 < r["count"] < 600 for r in picked)
