"""Jobs of the metrics side: cleaning, per-user metrics, exports and checks.

Every job takes the Spark session and the folder holding the input tables
(one Parquet dataset per table name).  Jobs that write keep their outputs
in a fresh folder under the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators import cleaning, metrics, rfm, scaling
from shopseg.plans import features
from shopseg.schemas import NINE_FEATURES, RFM_FEATURES, USER_METRICS_COLUMNS
from shopseg.sources import atomic, metrics_export
from shopseg.sources.events import read_events, schema_check
from shopseg.sources.tables import materialize, run_dir, table_path

SHOP_EVENTS = "shop_events"
NEW_CLIENT_EVENTS = "new_client_events"
METRICS_EXPORT = "metrics_export"

# Events loaded before this moment form the first stage of the incremental job.
INCREMENTAL_CUTOFF = dt.datetime(2026, 12, 1)

# Events of users with more than this are never brought together in one task:
# a single crawler account can hold a large share of all events.
BUSY_USER = 100_000


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, SHOP_EVENTS))


def new_client_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, NEW_CLIENT_EVENTS))


def clean_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop events with a user, defaults filled and the event day added."""
    return cleaning.clean_events(shop_events(spark, data_dir))


def filter_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, deduplicated, in-range shop events."""
    return cleaning.filter_events(shop_events(spark, data_dir))


def dedup_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned shop event per (user, day, type, product), any type or price."""
    return cleaning.dedup_events(clean_shop_events(spark, data_dir))


def shop_cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_counts(shop_events(spark, data_dir))


def quarantine_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected raw shop event, with its reason, to a quarantine table."""
    table = f"{run_dir(spark, 'quarantine')}/rejected_events"
    atomic.replace_table(cleaning.quarantine_events(shop_events(spark, data_dir)), table)
    return atomic.read_current(spark, table)


def shop_user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_event_counts(filter_shop_events(spark, data_dir))


def shop_user_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_spend_stats(filter_shop_events(spark, data_dir))


def shop_user_diversity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_diversity_stats(filter_shop_events(spark, data_dir))


def shop_approx_user_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_user_diversity(filter_shop_events(spark, data_dir))


def shop_category_id_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.category_id_diversity(cleaning.exploratory_filter_events(shop_events(spark, data_dir)))


def shop_exploratory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exploratory_features(cleaning.exploratory_filter_events(shop_events(spark, data_dir)))


def shop_event_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the required columns of the raw shop-event table."""
    return schema_check(spark, spark.read.parquet(table_path(data_dir, SHOP_EVENTS)))


def shop_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user metrics of the shop events, materialised once in the shared folder.

    Everything downstream (the anchor day, features, scaling statistics)
    reads this user-level table instead of re-running the event pipeline.
    """
    return materialize(features.user_metrics_from_events(shop_events(spark, data_dir)), "user_metrics")


@dataclass
class UserPoints:
    """Everything the model jobs need about the shop users, computed once.

    ``metrics`` and ``points`` are written tables; ``means`` and ``stds`` are
    the scaling statistics, and ``anchor`` (computed on first use) the
    anchor day saved with models.
    """

    metrics: DataFrame
    rows: DataFrame
    points: DataFrame
    means: tuple
    stds: tuple

    @cached_property
    def anchor(self) -> dt.date | None:
        return self.metrics.agg(F.max("last_purchase_date")).first()[0]


def shop_points(spark: SparkSession, data_dir: str) -> UserPoints:
    """Shop users' RFM rows and sample z-scores from one run of the event pipeline."""
    m = shop_user_metrics(spark, data_dir)
    rows = rfm.rfm_features(m)
    matrix = scaling.feature_matrix(rows, RFM_FEATURES)
    means, stds = scaling.collect_moments(matrix, RFM_FEATURES, ddof=1)
    points = materialize(scaling.standardise_with(matrix, RFM_FEATURES, means, stds), "user_points")
    return UserPoints(m, rows, points, means, stds)


def run_user_metrics_job(spark: SparkSession, events_path: str, table: str) -> DataFrame:
    """The default job: events to the user-metrics table, replaced atomically.

    The event table is read with the declared schema and the job stops if a
    required column is missing.  It can be stopped at any point and simply
    run again: readers see the old table until the new one is published.
    """
    events = read_events(spark, events_path)
    atomic.replace_table(features.user_metrics_from_events(events), table)
    return atomic.read_current(spark, table)


def user_metrics_etl(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the metrics to the table ``user_metrics`` in the folder ``out``, replacing its contents."""
    table = f"{out or run_dir(spark, 'user_metrics')}/user_metrics"
    return run_user_metrics_job(spark, table_path(data_dir, SHOP_EVENTS), table)


def user_metrics_etl_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics job twice into one table; the table holds one clean result."""
    table = f"{run_dir(spark, 'user_metrics')}/user_metrics"
    run_user_metrics_job(spark, table_path(data_dir, SHOP_EVENTS), table)
    return run_user_metrics_job(spark, table_path(data_dir, SHOP_EVENTS), table)


def user_metrics_export_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics as delimited text with a header and read the files back."""
    path = f"{run_dir(spark, 'metrics_export')}/user_metrics_csv"
    metrics_export.write_metrics_text(features.user_metrics_from_events(shop_events(spark, data_dir)), path)
    return metrics_export.load_metrics(metrics_export.read_metrics_text(spark, path))


def incremental_metrics(
    spark: SparkSession, events: DataFrame, cutoff: dt.datetime, table: str
) -> DataFrame:
    """Build the metrics table from rows loaded before ``cutoff``, then merge the rest.

    The merge recomputes only the users with late rows, from all of their
    events, so repeats across the cut-off and late events are handled as in
    one batch; every other user keeps its first-stage row untouched.
    """
    early = events.where(F.col("loaded_at") < F.lit(cutoff))
    atomic.replace_table(features.user_metrics_from_events(early), table)
    first = atomic.read_current(spark, table)
    users = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), (F.max("loaded_at") >= F.lit(cutoff)).alias("late")
    )
    touched = users.where("late").select("user_id")
    # Matching events with users by a shuffle would put all events of a user
    # into one task, so the few busy users are looked up in a list instead.
    busy = users.where(F.col("n") > BUSY_USER)
    is_busy = F.array_contains(busy.agg(F.collect_list("user_id")).scalar(), F.col("user_id"))
    busy_late = F.array_contains(busy.where("late").agg(F.collect_list("user_id")).scalar(), F.col("user_id"))
    affected = events.where(~is_busy).join(touched, "user_id", "left_semi")
    recomputed = features.user_metrics_from_events(affected).unionByName(features.user_metrics_from_events(events.where(busy_late)))
    # Users whose late rows are all rejected still lose nothing: only
    # recomputed rows replace, and a user with no surviving rows keeps none.
    merged = first.join(touched, "user_id", "left_anti").unionByName(recomputed.select(*USER_METRICS_COLUMNS))
    atomic.replace_table(merged, table)
    return atomic.read_current(spark, table)


def user_metrics_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    table = f"{run_dir(spark, 'user_metrics_incremental')}/user_metrics"
    return incremental_metrics(spark, shop_events(spark, data_dir), INCREMENTAL_CUTOFF, table)


def metrics_export_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_export.read_metrics_parquet(spark, table_path(data_dir, METRICS_EXPORT))


def metrics_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed metrics export: the date text parsed, bad dates as nulls."""
    return metrics_export.load_metrics(metrics_export_raw(spark, data_dir))


def metrics_export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_export.validate_metrics(spark, metrics_export_raw(spark, data_dir))


def rfm_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features from the metrics export, stored as Parquet for training."""
    path = f"{run_dir(spark, 'rfm_features')}/rfm"
    rfm.rfm_features(metrics_export_load(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def events_to_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user RFM features straight from the raw events."""
    return rfm.rfm_features(shop_user_metrics(spark, data_dir))


def sentinel_recency_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_features(shop_user_metrics(spark, data_dir), never_purchased_date=rfm.NEVER_PURCHASED)


def purchase_anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.purchase_anchor(features.user_metrics_from_events(shop_events(spark, data_dir)))


def rfm_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.feature_moments(scaling.feature_matrix(events_to_rfm(spark, data_dir)))


def rfm_zscores_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rfm_zscores(events_to_rfm(spark, data_dir), ddof=1)


def rfm_zscores_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rfm_zscores(events_to_rfm(spark, data_dir), ddof=0)


def rfm_zscores_from_sample_stats(spark: SparkSession, data_dir: str, sample_size: int = 1_000_000) -> DataFrame:
    """Every user z-scored with statistics estimated on a sample of users."""
    matrix = materialize(scaling.feature_matrix(events_to_rfm(spark, data_dir)), "feature_matrix")
    sample = scaling.capped_sample(matrix, sample_size)
    return scaling.standardise(matrix, ddof=1, stats_from=sample)


def capped_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.capped_sample(events_to_rfm(spark, data_dir))


def nine_feature_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sentinel_recency_rfm(spark, data_dir)
    return features.rfm_zscores(rows, ddof=0, features=NINE_FEATURES)


def new_client_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the new clients; recency is measured to the batch's own latest purchase day."""
    return rfm.rfm_features(materialize(features.new_client_metrics(new_client_events(spark, data_dir)), "new_client_metrics"))
