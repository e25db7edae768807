"""Customers' features as they stood at the end of every month.

All months come from one aggregation of the events: per user and month at
first, then as running totals over the user's months.  A user has at most one
row for each month, so no running total is long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopseg.sources.tables import materialize


def monthly_purchases(filtered: DataFrame) -> DataFrame:
    """What each user bought in each month with an event of theirs: ``frequency``, ``monetary`` and ``last_purchase_date``.

    ``filtered`` holds valid events; those without an ``event_date`` are left out.
    The result is stored, so that the events are read once.
    """
    bought = F.col("event_type") == "purchase"
    monthly = filtered.where(F.col("event_date").isNotNull()).groupBy("user_id", F.trunc("event_date", "month").alias("month")).agg(
        F.count_if(bought).alias("frequency"),
        F.coalesce(F.sum(F.when(bought, F.col("price"))), F.lit(0.0)).alias("monetary"),
        F.max(F.when(bought, F.col("event_date"))).alias("last_purchase_date"),
    )
    return materialize(monthly, "monthly-purchases")


def monthly_features(monthly: DataFrame) -> DataFrame:
    """``month`` (its first day), ``user_id``, ``recency``, ``frequency`` and ``monetary`` at each month's end.

    ``monthly`` comes from :func:`monthly_purchases`.  Each month with an
    event has a row for every user seen so far.  Recency counts from the
    latest purchase day up to then, and is null without purchases.
    """
    # A row for each calendar month.
    months = monthly.groupBy("month").agg(F.max("last_purchase_date").alias("last"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    anchors = months.select("month", F.max("last").over(so_far).alias("anchor"))
    own = Window.partitionBy("user_id").orderBy("month")
    running = own.rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly.select(
        "user_id", F.col("month").alias("since"), F.lead("month").over(own).alias("until"),
        *[F.sum(c).over(running).alias(c) for c in ("frequency", "monetary")], F.max("last_purchase_date").over(running).alias("last_purchase_date"),
    )
    calendar = anchors.agg(F.array_sort(F.collect_list(F.struct("month", "anchor")))).scalar()
    standing = totals.withColumn("calendar", calendar).select(
        "*", F.explode(F.filter("calendar", lambda m: (m["month"] >= F.col("since")) & (F.col("until").isNull() | (m["month"] < F.col("until"))))).alias("at")
    )
    return standing.select(
        "at.month", "user_id", F.datediff("at.anchor", "last_purchase_date").alias("recency"), "frequency", "monetary"
    )
