"""Recency, frequency and monetary features from per-user metrics.

Recency is measured to the *anchor*: the latest purchase day in the table,
not today, so the features of a historical snapshot do not drift.  The
anchor is a scalar subquery: Spark computes it once with a partial global
aggregate and inlines it, so no row moves to the driver and no join is
needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.schemas import RFM_COLUMNS

# Exploratory convention: a user who never bought is dated to this day.
NEVER_PURCHASED = dt.date(1900, 1, 1)


def anchor_date(metrics: DataFrame, column: str = "last_purchase_date") -> Column:
    """The latest non-null purchase day over all rows, as a scalar column."""
    return metrics.agg(F.max(column)).scalar()


def purchase_anchor(metrics: DataFrame) -> DataFrame:
    """One row: the anchor day and the number of buyers."""
    return metrics.agg(
        F.max("last_purchase_date").alias("anchor_date"),
        F.count_if(F.col("purchase") > 0).alias("buyers"),
    )


def rfm_features(
    metrics: DataFrame,
    anchor: Column | dt.date | None = None,
    never_purchased_date: dt.date | None = None,
) -> DataFrame:
    """Per row of metrics: recency, frequency, monetary and six behaviour columns.

    recency: whole days from the last purchase to the anchor; null without a
    purchase, unless ``never_purchased_date`` is given, which then stands in
    for the missing date.  With no buyer at all the anchor is null and so is
    every recency.  frequency is the purchase count and monetary the total
    spend, passed through unchanged.
    """
    if anchor is None:
        anchor_col = anchor_date(metrics)
    elif isinstance(anchor, dt.date):
        anchor_col = F.lit(anchor)
    else:
        anchor_col = anchor
    last = F.col("last_purchase_date")
    if never_purchased_date is not None:
        last = F.coalesce(last, F.lit(never_purchased_date))
    return metrics.select(
        "user_id",
        F.datediff(anchor_col, last).cast("int").alias("recency"),
        F.col("purchase").alias("frequency"),
        F.col("total_spent").alias("monetary"),
        "avg_purchase_price",
        "view",
        "cart",
        "conversion_rate",
        "unique_brands",
        "unique_categories",
    ).select(*RFM_COLUMNS)
