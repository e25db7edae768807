"""How segments change from month to month, what they buy, and what they leave in the cart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.functions.columns import safe_ratio
from shopseg.operators import bounded_silhouette, evaluation, history, scaling
from shopseg.plans import etl, scoring
from shopseg.schemas import RFM_FEATURES
from shopseg.sources.models import SegmentModel


def monthly_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's features and k = 5 segment at each month's end, with the segment of the month before.

    Features are scaled with the model's statistics, so a segment means the same in every month.
    """
    monthly = history.monthly_purchases(etl.filter_shop_events(spark, data_dir))
    classed = segments_by_month(monthly, scoring.scoring_model(spark, data_dir))
    before = F.lag("client_class").over(Window.partitionBy("user_id").orderBy("month"))
    return classed.select("month", "user_id", *RFM_FEATURES, "client_class", before.alias("previous_class"))


def segments_by_month(monthly: DataFrame, model: SegmentModel) -> DataFrame:
    """Features and ``client_class`` of every user at each month's end, from :func:`history.monthly_purchases`."""
    standing = history.monthly_features(monthly)
    keyed = standing.select(F.struct(*standing.columns).alias("user_id"), *RFM_FEATURES)  # the whole row is the key
    scaled = scaling.standardise_with(scaling.feature_matrix(keyed, RFM_FEATURES), RFM_FEATURES, model.means, model.stds)
    return evaluation.label_points(scaled, RFM_FEATURES, list(model.centres)).select("user_id.*", F.col("cluster").alias("client_class"))


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the k = 5 segments predict behaviour?  What each month's segments bought in the month after."""
    monthly = history.monthly_purchases(etl.filter_shop_events(spark, data_dir))
    model = scoring.scoring_model(spark, data_dir)
    return next_month_purchases(monthly, segments_by_month(monthly, model), [cluster for cluster, _ in model.centres])


def next_month_purchases(monthly: DataFrame, classed: DataFrame, clusters: Sequence[int]) -> DataFrame:
    """Per month and cluster: its users, and their purchases in the calendar month that follows.

    ``monthly`` has a row for each user and month with events, ``classed`` one
    for each user and month's end.  The latest month has no rows, as nothing
    follows it; clusters without users have rows of zeros.
    """
    bought = monthly.where("frequency > 0").select("user_id", F.add_months("month", -1).alias("month"), "frequency", "monetary")
    found = classed.select("month", "user_id", "client_class").join(bought, ["user_id", "month"], "left").groupBy("month", F.col("client_class").alias("cluster")).agg(
        F.count("*").alias("users"), F.count("frequency").alias("buyers"),
        F.sum("frequency").alias("purchases"), F.sum("monetary").alias("revenue"),
    )
    months = monthly.select("month").distinct()
    latest = monthly.agg(F.max("month")).scalar()
    grid = months.where(F.col("month") < latest).select("month", F.explode(F.lit(list(clusters)).cast("array<int>")).alias("cluster"))
    counts = grid.join(found, ["month", "cluster"], "left").select(
        "month", "cluster", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("users", "buyers", "purchases")], F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )
    return counts.select("*", safe_ratio("buyers", "users").alias("buyer_share"), safe_ratio("revenue", "users").alias("revenue_per_user"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers put in the cart and haven't bought since, with the customer's k = 5 segment."""
    left = products_left_in_carts(etl.filter_shop_events(spark, data_dir))
    segments = scoring.nearest_centroid_assignment(spark, data_dir).select("user_id", F.col("cluster").alias("client_class"))
    return left.join(segments, "user_id").select("user_id", "product_id", "client_class", "cart_date", "price")


def products_left_in_carts(filtered: DataFrame) -> DataFrame:
    """Each user's products without a purchase on or after the latest day they were put in the cart.

    ``filtered`` holds valid events.  Those without a day or a known product
    are left out.  Returns ``cart_date``, that day, and the ``price`` seen then.
    """
    dated = filtered.where("event_type in ('cart', 'purchase') and event_date is not null and product_id != 'unknown'")
    # Two values per user and product, found before anything is shuffled.
    last = dated.groupBy("user_id", "product_id").agg(
        F.max(F.when(F.col("event_type") == "cart", F.struct("event_date", "price"))).alias("cart"),
        F.max(F.when(F.col("event_type") == "purchase", F.col("event_date"))).alias("bought"),
    )
    open_carts = last.where(F.col("cart").isNotNull() & (F.col("bought").isNull() | (F.col("bought") < F.col("cart.event_date"))))
    return open_carts.select("user_id", "product_id", F.col("cart.event_date").alias("cart_date"), "cart.price")


def segment_purchase_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each k = 5 segment buys, by category and by brand, beside the whole shop's purchases."""
    filtered = etl.filter_shop_events(spark, data_dir).where("event_type = 'purchase'")
    return purchase_preferences(filtered, scoring.nearest_centroid_assignment(spark, data_dir).select("user_id", "cluster"))


def purchase_preferences(purchases: DataFrame, segments: DataFrame) -> DataFrame:
    """``purchases`` by cluster, attribute (``category_code`` or ``brand``) and value, with shares of revenue.

    ``segments`` has one row for each user.  A user's purchases of one value
    are added up before they are joined, so the events are read and shuffled
    once.
    """
    attributes = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ("category_code", "brand")]))
    by_user = purchases.select("user_id", "price", attributes).groupBy("user_id", "attribute", "value").agg(F.count("*").alias("purchases"), F.sum("price").alias("revenue"))
    by_value = by_user.join(segments, "user_id").groupBy("cluster", "attribute", "value").agg(
        F.sum("purchases").alias("purchases"), F.count("*").alias("buyers"), F.sum("revenue").alias("revenue")
    )
    # Totals over values: clusters * attributes rows, added up before they are shuffled.
    totals = by_value.groupBy("cluster", "attribute").agg(F.sum("revenue").alias("of_cluster"))
    totals = totals.withColumn("of_shop", F.sum("of_cluster").over(Window.partitionBy("attribute")))
    everywhere = F.sum("revenue").over(Window.partitionBy("attribute", "value"))  # a row for each cluster
    shares = by_value.withColumn("everywhere", everywhere).join(F.broadcast(totals), ["cluster", "attribute"])

    def share(part: str, whole: str):
        return F.when(F.col(whole) != 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return shares.select(
        "cluster", "attribute", "value", "purchases", "buyers", "revenue",
        share("revenue", "of_cluster").alias("revenue_share"), share("everywhere", "of_shop").alias("shop_share"),
    )


def silhouette_of_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the k = 5 segments over every shop user, within 0.1% of the exact value."""
    model = scoring.scoring_model(spark, data_dir)
    labelled = evaluation.label_points(scoring.shop_user_points(spark, data_dir), RFM_FEATURES, list(model.centres))
    return bounded_silhouette.bounded_silhouette(labelled, RFM_FEATURES, "cluster")
