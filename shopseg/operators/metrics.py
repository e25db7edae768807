"""Per-user activity, spend, diversity and conversion metrics.

The metrics job is one grouped aggregation over the filtered events.  It is
deliberately *not* "repartition by user, then aggregate": a single crawler
account can hold a large share of all rows, so every aggregate here is
algebraic (counts, sums, maxima, exact distinct counts) and Spark combines
it on the map side before shuffling.  Exact distinct counts shuffle on
(user, value) pairs first, which is bounded by a user's distinct brands and
categories, never by the user's raw row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.functions.columns import safe_ratio
from shopseg.schemas import USER_METRICS_COLUMNS

PURCHASE = "purchase"
COUNTED_TYPES: tuple[str, ...] = ("purchase", "view", "cart")


def _is_purchase() -> Column:
    return F.col("event_type") == F.lit(PURCHASE)


def user_event_counts(filtered: DataFrame, types: Sequence[str] = COUNTED_TYPES) -> DataFrame:
    """Per user: number of events of each type; 0, never null, when absent."""
    return filtered.groupBy("user_id").agg(
        *[F.count_if(F.col("event_type") == F.lit(t)).alias(t) for t in types]
    )


def user_spend_stats(filtered: DataFrame) -> DataFrame:
    """Per buying user: total and mean purchase price and last purchase day."""
    return (
        filtered.where(_is_purchase())
        .groupBy("user_id")
        .agg(
            F.sum("price").alias("total_spent"),
            F.avg("price").alias("avg_purchase_price"),
            F.max("event_date").alias("last_purchase_date"),
        )
    )


def user_diversity_stats(
    filtered: DataFrame,
    columns: Sequence[str] = ("category_code", "brand"),
    names: Sequence[str] = ("unique_categories", "unique_brands"),
) -> DataFrame:
    """Per user: exact number of distinct values of each column (nulls ignored).

    Strings compare exactly, so case and spacing variants are different
    values.
    """
    return filtered.groupBy("user_id").agg(
        *[F.count_distinct(c).alias(n) for c, n in zip(columns, names)]
    )


def approx_user_diversity(
    filtered: DataFrame,
    columns: Sequence[str] = ("category_code", "brand"),
    names: Sequence[str] = ("unique_categories", "unique_brands"),
    precision: int = 12,
) -> DataFrame:
    """Per user: estimates of the distinct counts from HyperLogLog sketches of 2^``precision`` registers.

    This aggregate needs one shuffle on the user only, however many distinct
    values a very active user has.  A sketch of few values is a short list
    of them, so most users' counts are exact and their sketches small.
    A user with no values gets exactly 0.
    """
    return filtered.groupBy("user_id").agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(precision))).alias(n) for c, n in zip(columns, names)]
    )


def user_metrics(filtered: DataFrame) -> DataFrame:
    """All per-user metrics in a single aggregation over the filtered events.

    purchase, view, cart: event counts.  total_spent and avg_purchase_price:
    sum and mean of purchase prices, 0 without purchases.
    last_purchase_date: latest purchase day.  unique_categories and
    unique_brands: exact distinct counts over all kept rows ('unknown'
    counted).  conversion_rate: purchase / view, 0 without views.
    """
    purchase_price = F.when(_is_purchase(), F.col("price"))
    agg = filtered.groupBy("user_id").agg(
        F.count_if(_is_purchase()).alias("purchase"),
        F.count_if(F.col("event_type") == F.lit("view")).alias("view"),
        F.count_if(F.col("event_type") == F.lit("cart")).alias("cart"),
        F.sum(purchase_price).alias("total_spent"),
        F.avg(purchase_price).alias("avg_purchase_price"),
        F.max(F.when(_is_purchase(), F.col("event_date"))).alias("last_purchase_date"),
        F.count_distinct("category_code").alias("unique_categories"),
        F.count_distinct("brand").alias("unique_brands"),
    )
    return finish_metrics(agg)


def finish_metrics(df: DataFrame) -> DataFrame:
    """Zero-fill spend and diversity, add the conversion rate, fix column order."""
    return df.select(
        "user_id",
        "purchase",
        "view",
        "cart",
        F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"),
        F.coalesce("avg_purchase_price", F.lit(0.0)).alias("avg_purchase_price"),
        "last_purchase_date",
        F.coalesce("unique_categories", F.lit(0)).cast("long").alias("unique_categories"),
        F.coalesce("unique_brands", F.lit(0)).cast("long").alias("unique_brands"),
        safe_ratio("purchase", "view").alias("conversion_rate"),
    )


def assemble_metrics(counts: DataFrame, spend: DataFrame, diversity: DataFrame) -> DataFrame:
    """Metrics from the three separate aggregates, joined on the user.

    The counts side decides who appears.  Equivalent to :func:`user_metrics`
    over the same rows; kept for callers that already hold the three parts.
    """
    joined = counts.join(spend, "user_id", "left").join(diversity, "user_id", "left")
    return finish_metrics(joined).select(*USER_METRICS_COLUMNS)


def exploratory_features(filtered: DataFrame, threshold: float = 2.0, activity: Sequence[str] | None = None) -> DataFrame:
    """Exploratory per-user features, keeping users with enough activity.

    Diversity is counted on category ids and brands (nulls ignored).  The
    activity score sums the listed columns; by default ``cart`` is counted
    twice, as in the exploratory analysis this job reproduces.
    """
    purchase_price = F.when(_is_purchase(), F.col("price"))
    agg = filtered.groupBy("user_id").agg(
        F.count_if(_is_purchase()).alias("purchase"),
        F.count_if(F.col("event_type") == F.lit("view")).alias("view"),
        F.count_if(F.col("event_type") == F.lit("cart")).alias("cart"),
        F.sum(purchase_price).alias("total_spent"),
        F.avg(purchase_price).alias("avg_purchase_price"),
        F.count_distinct("category_id").alias("unique_category_ids"),
        F.count_distinct("brand").alias("unique_brands"),
    )
    feats = agg.select(
        "user_id",
        "purchase",
        "view",
        "cart",
        F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"),
        F.coalesce("avg_purchase_price", F.lit(0.0)).alias("avg_purchase_price"),
        "unique_category_ids",
        "unique_brands",
        safe_ratio("purchase", "view").alias("conversion_rate"),
    )
    if activity is None:
        activity = [
            "purchase",
            "view",
            "cart",
            "cart",
            "total_spent",
            "avg_purchase_price",
            "unique_category_ids",
            "unique_brands",
            "conversion_rate",
        ]
    score = F.lit(0.0)
    for c in activity:
        score = score + F.col(c).cast("double")
    return feats.where(score >= F.lit(float(threshold)))


def category_id_diversity(filtered: DataFrame) -> DataFrame:
    """Per user: distinct category ids and distinct brands, nulls ignored."""
    return user_diversity_stats(
        filtered, ("category_id", "brand"), ("unique_category_ids", "unique_brands")
    )
