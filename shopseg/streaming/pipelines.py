"""Structured Streaming versions of the cleaning, metrics and scoring jobs.

Events arrive as files in a landing folder and are read as a stream in
arrival order.  Each micro-batch is handled in ``foreachBatch``:

1. The batch's dedup candidates (or raw rows, for scoring) are written to a
   log folder named after the batch id and partitioned by event day.  A
   batch replayed after a stop overwrites its own folder, so it is written
   at most once in effect.
2. Only what the batch can change is recomputed.  The *survivor* table
   holds the best row of every (user, day, type, product) group seen so far,
   partitioned by event day; the days a batch touched are recomputed from
   the log (partition pruning reads only those days) and replaced with a
   dynamic partition overwrite.  A touched day always keeps at least one
   survivor, so no day ever has to be emptied.  Valid events are the
   survivors within the price range.
3. For the metrics, per-(user, day) partial aggregates of the touched days
   are rebuilt the same way, and only the users in the batch are
   re-aggregated from their partials (one row per user and day, not per
   event) and upserted into the metrics table, published atomically.

Recomputing from the log means a late row, or a better dedup survivor
arriving in a later batch, gives exactly the table the batch job would
give; the job can be stopped at any point and restarted from its
checkpoint, and a replayed batch rewrites the same partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.functions.columns import safe_ratio
from shopseg.operators import cleaning, rfm
from shopseg.schemas import CLEAN_EVENT_COLUMNS, EVENT_SCHEMA, USER_METRICS_COLUMNS
from shopseg.sources import atomic
from shopseg.sources.models import SegmentModel
from shopseg.sources.upsert import upsert


def event_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of events under the declared schema."""
    return (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Rows per file in day-partitioned writes: one file per day for small days,
# several for large ones.
MAX_ROWS_PER_FILE = 5_000_000


def _by_day(df: DataFrame) -> DataFrame:
    """Rows brought together by event day; adaptive execution splits a large day over several tasks."""
    return df.hint("rebalance", F.col("event_date"))


def _log_batch(df: DataFrame, log: str, batch_id: int, by_day: bool = False) -> None:
    if by_day:
        writer = _by_day(df).write.mode("overwrite").option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy("event_date")
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(f"{log}/batch_id={batch_id}")


def _read_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.option("basePath", log).parquet(f"{log}/batch_id=*")


def _days_filter(days: list) -> F.Column:
    known = [d for d in days if d is not None]
    cond = F.col("event_date").isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col("event_date").isNull()
    return cond


def _replace_days(df: DataFrame, path: str) -> None:
    """Replace the day partitions present in ``df`` and leave the others alone."""
    (
        _by_day(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy("event_date")
        .parquet(path)
    )


def update_survivors(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> list:
    """Fold one batch of raw events into the survivor table; returns the touched days."""
    log = f"{state}/candidates"
    cand = cleaning.dedup_events(
        cleaning.keep_allowed_types(cleaning.clean_events(batch, allowed_types=cleaning.ALLOWED_TYPES))
    )
    _log_batch(cand, log, batch_id, by_day=True)
    days = [
        None if d is None else dt.date.fromisoformat(d)
        for d in atomic.partition_values(spark, f"{log}/batch_id={batch_id}", "event_date")
    ]
    if days:
        touched = _read_log(spark, log).where(_days_filter(days)).select(*CLEAN_EVENT_COLUMNS)
        _replace_days(cleaning.dedup_events(touched), f"{state}/survivors")
    return days


def read_survivors(spark: SparkSession, state: str) -> DataFrame:
    """The survivor table; without rows while no event of an allowed type has arrived."""
    if not atomic.partition_values(spark, f"{state}/survivors", "event_date"):
        return cleaning.clean_events(spark.createDataFrame([], EVENT_SCHEMA)).select(*CLEAN_EVENT_COLUMNS)
    return spark.read.parquet(f"{state}/survivors").select(*CLEAN_EVENT_COLUMNS)


def valid_events(spark: SparkSession, state: str) -> DataFrame:
    """The current valid events: survivors within the price range."""
    return cleaning.keep_price_range(read_survivors(spark, state))


def clean_events_stream(
    spark: SparkSession, landing: str, state: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep the table of valid, deduplicated events up to date as events arrive."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_survivors(spark, batch, batch_id, state)

    _run(event_stream(spark, landing, files_per_batch), handle, checkpoint, "clean_events_stream")
    return valid_events(spark, state)


def _day_partials(survivors: DataFrame) -> DataFrame:
    """Per (user, day): what the day adds to the user's metrics."""
    ok = F.col("price").between(cleaning.PRICE_LOW, cleaning.PRICE_HIGH)
    buy = ok & (F.col("event_type") == F.lit("purchase"))
    return survivors.groupBy("user_id", "event_date").agg(
        F.count_if(ok).alias("kept"),
        F.count_if(buy).alias("purchase"),
        F.count_if(ok & (F.col("event_type") == F.lit("view"))).alias("view"),
        F.count_if(ok & (F.col("event_type") == F.lit("cart"))).alias("cart"),
        F.sum(F.when(buy, F.col("price"))).alias("spent"),
        F.max(F.when(buy, F.col("event_date"))).alias("last_purchase_date"),
        F.collect_set(F.when(ok, F.col("category_code"))).alias("categories"),
        F.collect_set(F.when(ok, F.col("brand"))).alias("brands"),
    )


def _metrics_from_partials(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy("user_id").agg(
        F.sum("kept").alias("kept"),
        F.sum("purchase").alias("purchase"),
        F.sum("view").alias("view"),
        F.sum("cart").alias("cart"),
        F.sum("spent").alias("spent"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.size(F.array_distinct(F.flatten(F.collect_list("categories")))).alias("unique_categories"),
        F.size(F.array_distinct(F.flatten(F.collect_list("brands")))).alias("unique_brands"),
    )
    return agg.where(F.col("kept") > 0).select(
        "user_id",
        F.col("purchase").cast("long").alias("purchase"),
        F.col("view").cast("long").alias("view"),
        F.col("cart").cast("long").alias("cart"),
        F.coalesce("spent", F.lit(0.0)).alias("total_spent"),
        F.when(F.col("purchase") > 0, F.col("spent") / F.col("purchase")).otherwise(F.lit(0.0)).alias("avg_purchase_price"),
        "last_purchase_date",
        F.col("unique_categories").cast("long").alias("unique_categories"),
        F.col("unique_brands").cast("long").alias("unique_brands"),
        safe_ratio("purchase", "view").alias("conversion_rate"),
    )


def user_metrics_stream(
    spark: SparkSession, landing: str, table: str, state: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep the per-user metrics table up to date from the event stream.

    A late row changes only its own user's row; users whose rows all fail
    filtering disappear, as in the batch job.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = update_survivors(spark, batch, batch_id, state)
        if not days:
            return
        survivors = spark.read.parquet(f"{state}/survivors").where(_days_filter(days))
        _replace_days(_day_partials(survivors), f"{state}/partials")
        touched = (
            spark.read.parquet(f"{state}/candidates/batch_id={batch_id}").select("user_id").distinct()
        )
        partials = spark.read.parquet(f"{state}/partials").join(touched, "user_id", "left_semi")
        fresh = _metrics_from_partials(partials)
        if atomic.latest_version(spark, table) is None:
            merged = fresh
        else:
            old = atomic.read_current(spark, table)
            merged = old.join(touched, "user_id", "left_anti").unionByName(fresh.select(*USER_METRICS_COLUMNS))
        atomic.replace_table(merged.select(*USER_METRICS_COLUMNS), table)

    _run(event_stream(spark, landing, files_per_batch), handle, checkpoint, "user_metrics_stream")
    if atomic.latest_version(spark, table) is None:  # no user yet
        atomic.replace_table(_metrics_from_partials(_day_partials(read_survivors(spark, state))), table)
    return atomic.read_current(spark, table)


def _raw_partials(batch: DataFrame) -> DataFrame:
    """Per user, what one batch of raw rows adds to the scoring features.

    Scoring takes spend, last purchase and diversity from raw rows, repeats
    included, so these parts simply add up over batches.
    """
    is_purchase = F.col("event_type") == F.lit("purchase")
    return (
        batch.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum(F.when(is_purchase, F.col("price"))).alias("spent"),
            F.count(F.when(is_purchase, F.col("price"))).alias("priced"),
            F.max(F.when(is_purchase, F.to_date("event_time"))).alias("last_purchase_date"),
            F.collect_set("category_code").alias("categories"),
            F.collect_set("brand").alias("brands"),
        )
    )


def _scoring_features(raw_parts: DataFrame, clean_parts: DataFrame) -> DataFrame:
    """Per user with a kept event: counts from kept rows, the rest from raw rows."""
    counts = clean_parts.groupBy("user_id").agg(
        F.sum("kept").alias("kept"), F.sum("purchase").alias("purchase"), F.sum("view").alias("view"), F.sum("cart").alias("cart")
    ).where(F.col("kept") > 0)
    raw = raw_parts.groupBy("user_id").agg(
        F.sum("spent").alias("spent"),
        F.sum("priced").alias("priced"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.size(F.array_distinct(F.flatten(F.collect_list("categories")))).alias("unique_categories"),
        F.size(F.array_distinct(F.flatten(F.collect_list("brands")))).alias("unique_brands"),
    )
    return counts.join(raw, "user_id", "left").select(
        "user_id",
        F.col("purchase").cast("long").alias("purchase"),
        F.col("view").cast("long").alias("view"),
        F.col("cart").cast("long").alias("cart"),
        F.coalesce("spent", F.lit(0.0)).alias("total_spent"),
        F.when(F.col("priced") > 0, F.col("spent") / F.col("priced")).otherwise(F.lit(0.0)).alias("avg_purchase_price"),
        "last_purchase_date",
        F.coalesce("unique_categories", F.lit(0)).cast("long").alias("unique_categories"),
        F.coalesce("unique_brands", F.lit(0)).cast("long").alias("unique_brands"),
        safe_ratio("purchase", "view").alias("conversion_rate"),
    )


def _publish_counts(spark: SparkSession, table: str, model: SegmentModel, counts_table: str) -> None:
    """Replace ``counts_table`` with the number of clients in each of the model's clusters."""
    ids = spark.createDataFrame([(cid,) for cid, _ in model.centres], "cluster int")
    counts = atomic.read_current(spark, table).groupBy(F.col("client_class").alias("cluster")).agg(F.count(F.lit(1)).alias("clients"))
    atomic.replace_table(
        ids.join(counts, "cluster", "left").select("cluster", F.coalesce("clients", F.lit(0)).cast("long").alias("clients")),
        counts_table,
    )


def scoring_stream(
    spark: SparkSession,
    landing: str,
    model: SegmentModel,
    table: str,
    counts_table: str,
    state: str,
    checkpoint: str,
    classify: Callable[[DataFrame, SegmentModel], DataFrame],
    files_per_batch: int = 1,
) -> DataFrame:
    """Classify new clients as their events arrive, with the model's scaling.

    Each batch updates the survivor state and day partials (for the event
    counts) and appends its raw per-user parts (for spend, last purchase and
    diversity); the per-user feature table is upserted for the batch's
    users only.  Recency is measured to the latest purchase day of all
    users, which a batch may move, so every user is then re-classified from
    the feature table (one row per user, no event is re-read), and the
    per-class counts table is republished.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = update_survivors(spark, batch, batch_id, state)
        if days:
            survivors = spark.read.parquet(f"{state}/survivors").where(_days_filter(days))
            _replace_days(_day_partials(survivors), f"{state}/partials")
        _raw_partials(batch).write.mode("overwrite").parquet(f"{state}/raw_partials/batch_id={batch_id}")
        touched = spark.read.parquet(f"{state}/raw_partials/batch_id={batch_id}").select("user_id")
        # Raw rows of any type change spend and diversity, so a batch without
        # a single allowed event still updates its users.
        if touched.limit(1).count() == 0 or not atomic.partition_values(spark, f"{state}/partials", "event_date"):
            return
        raw_parts = _read_log(spark, f"{state}/raw_partials").join(touched, "user_id", "left_semi")
        clean_parts = spark.read.parquet(f"{state}/partials").join(touched, "user_id", "left_semi")
        fresh = _scoring_features(raw_parts, clean_parts)
        feature_table = f"{state}/features"
        if atomic.latest_version(spark, feature_table) is None:
            merged = fresh
        else:
            old = atomic.read_current(spark, feature_table)
            merged = old.join(touched, "user_id", "left_anti").unionByName(fresh)
        atomic.replace_table(merged, feature_table)
        classes = classify(rfm.rfm_features(atomic.read_current(spark, feature_table)), model).select(
            "user_id", "client_class"
        )
        if atomic.latest_version(spark, table) is None:
            atomic.replace_table(classes, table)
        else:
            # Update by user: new clients and clients whose class changed (a
            # later purchase day moves every recency); users whose events no
            # longer count leave the table.
            old = atomic.read_current(spark, table)
            changed = classes.join(old, ["user_id", "client_class"], "left_anti")
            kept = upsert(old, changed, ["user_id"]).join(classes.select("user_id"), "user_id", "left_semi")
            atomic.replace_table(kept, table)
        _publish_counts(spark, table, model, counts_table)

    _run(event_stream(spark, landing, files_per_batch), handle, checkpoint, "scoring_stream")
    if atomic.latest_version(spark, table) is None:  # no client yet
        atomic.replace_table(spark.createDataFrame([], "user_id long, client_class int"), table)
        _publish_counts(spark, table, model, counts_table)
    return atomic.read_current(spark, table)
