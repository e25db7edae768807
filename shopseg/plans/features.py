"""Compositions shared by the jobs: events to metrics to features to z-scores."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopseg.operators import cleaning, metrics, rfm, scaling
from shopseg.schemas import RFM_FEATURES


def user_metrics_from_events(events: DataFrame) -> DataFrame:
    """Raw events to one metrics row per user (the default metrics job)."""
    return metrics.user_metrics(cleaning.filter_events(events))


def rfm_from_events(events: DataFrame, never_purchased_date: dt.date | None = None) -> DataFrame:
    """Raw events to RFM features, with no text export in between."""
    return rfm.rfm_features(user_metrics_from_events(events), never_purchased_date=never_purchased_date)


def rfm_zscores(rfm_rows: DataFrame, ddof: int = 1, features: Sequence[str] = RFM_FEATURES) -> DataFrame:
    """Z-scores of the RFM features (nulls as 0) with the rows' own statistics."""
    return scaling.standardise(scaling.feature_matrix(rfm_rows, features), features, ddof=ddof)


def new_client_metrics(events: DataFrame) -> DataFrame:
    """Metrics of a scoring batch as the scoring job builds them.

    Counts come from the cleaned and filtered events, but spend, last
    purchase and diversity come from the raw events of each counted user
    (every raw purchase row, repeats and out-of-range prices included).
    """
    from pyspark.sql import functions as F

    filtered = cleaning.filter_events(events)
    counts = metrics.user_event_counts(filtered)
    raw = events.where(F.col("user_id").isNotNull())
    is_purchase = F.col("event_type") == F.lit("purchase")
    raw_stats = raw.groupBy("user_id").agg(
        F.sum(F.when(is_purchase, F.col("price"))).alias("total_spent"),
        F.avg(F.when(is_purchase, F.col("price"))).alias("avg_purchase_price"),
        F.max(F.when(is_purchase, F.to_date("event_time"))).alias("last_purchase_date"),
        F.count_distinct("category_code").alias("unique_categories"),
        F.count_distinct("brand").alias("unique_brands"),
    )
    joined = counts.join(raw_stats, "user_id", "left")
    return metrics.finish_metrics(joined)


def new_client_rfm(events: DataFrame) -> DataFrame:
    """Features of a scoring batch; recency is measured to the batch's own latest purchase day."""
    return rfm.rfm_features(new_client_metrics(events))
