"""Scoring jobs: label users with a saved model's nearest centre.

A saved model is a handful of rows, so it is loaded (after its check) into
literal expressions and labelling is a projection over the users: no join,
no shuffle, and nothing about the users reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators import evaluation, rfm, scaling
from shopseg.plans import etl, features
from shopseg.schemas import RFM_FEATURES
from shopseg.sources import atomic
from shopseg.sources.models import SegmentModel, load_models, model_validity, read_saved
from shopseg.sources.tables import materialize, read_table, run_dir
from shopseg.sources.upsert import upsert

SCORING_MODEL = "rfm_kmeans_k5"


def saved_models(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[SegmentModel]:
    return load_models(read_table(spark, data_dir, "segment_models"), read_table(spark, data_dir, "segment_centroids"), names)


def scoring_model(spark: SparkSession, data_dir: str, name: str = SCORING_MODEL, saved_in: str | None = None) -> SegmentModel:
    """The newest model called ``name``, from the folder ``saved_in`` that a training job saved to, or the input tables."""
    if saved_in is None:
        return saved_models(spark, data_dir, [name])[0]
    return load_models(*read_saved(spark, saved_in), [name])[0]


def segment_model_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_validity(read_table(spark, data_dir, "segment_models"), read_table(spark, data_dir, "segment_centroids"))


def shop_user_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop user's RFM z-scores (sample deviation), written once for reuse."""
    return etl.shop_points(spark, data_dir).points


def nearest_centroid_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    model = scoring_model(spark, data_dir)
    labelled = evaluation.label_points(shop_user_points(spark, data_dir), RFM_FEATURES, list(model.centres))
    return labelled.select("user_id", "cluster", "distance")


def classify(rfm_rows: DataFrame, model: SegmentModel, scaling_mode: str = "batch") -> DataFrame:
    """Assign each user of ``rfm_rows`` to the nearest centre of ``model``.

    ``scaling_mode='batch'`` standardises with the batch's own mean and
    sample deviation (a user's class then depends on the batch);
    ``'model'`` uses the statistics saved with the model.
    """
    matrix = scaling.feature_matrix(rfm_rows, RFM_FEATURES)
    if scaling_mode == "batch":
        zs = scaling.standardise(matrix, RFM_FEATURES, ddof=1)
    elif scaling_mode == "model":
        zs = scaling.standardise_with(matrix, RFM_FEATURES, model.means, model.stds)
    else:
        raise ValueError(f"unknown scaling mode {scaling_mode!r}")
    labelled = evaluation.label_points(zs, RFM_FEATURES, list(model.centres))
    return labelled.select("user_id", F.col("cluster").alias("client_class"))


def write_classified(spark: SparkSession, classified: DataFrame, job: str, out: str | None = None) -> DataFrame:
    """Replace the contents of the table ``classified_clients`` in the folder ``out`` and read it back."""
    table = f"{out or run_dir(spark, job)}/classified_clients"
    atomic.replace_table(classified, table)
    return atomic.read_current(spark, table)


def new_client_scoring(
    spark: SparkSession, data_dir: str, name: str = SCORING_MODEL, saved_in: str | None = None, out: str | None = None
) -> DataFrame:
    """The deployed scoring job: batch scaling, spend from the raw events."""
    model = scoring_model(spark, data_dir, name, saved_in)
    rows = etl.new_client_rfm(spark, data_dir)
    return write_classified(spark, classify(rows, model, "batch"), "new_client_scoring", out)


def new_client_scoring_model_scaling(
    spark: SparkSession, data_dir: str, name: str = SCORING_MODEL, saved_in: str | None = None, out: str | None = None
) -> DataFrame:
    model = scoring_model(spark, data_dir, name, saved_in)
    rows = etl.new_client_rfm(spark, data_dir)
    return write_classified(spark, classify(rows, model, "model"), "new_client_scoring_model_scaling", out)


def new_client_scoring_filtered_spend(
    spark: SparkSession, data_dir: str, name: str = SCORING_MODEL, saved_in: str | None = None
) -> DataFrame:
    model = scoring_model(spark, data_dir, name, saved_in)
    metrics = materialize(features.user_metrics_from_events(etl.new_client_events(spark, data_dir)), "new_client_metrics")
    return classify(rfm.rfm_features(metrics), model, "batch")


def classified_clients_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new clients' classes into the table of shop users' classes."""
    training = nearest_centroid_assignment(spark, data_dir).select(
        "user_id", F.col("cluster").alias("client_class"), F.lit("training").alias("source")
    )
    table = f"{run_dir(spark, 'classified_clients')}/classified_clients"
    atomic.replace_table(training, table)
    new = new_client_scoring(spark, data_dir).select("user_id", "client_class", F.lit("new").alias("source"))
    merged = upsert(atomic.read_current(spark, table), new, ["user_id"])
    atomic.replace_table(merged, table)
    return atomic.read_current(spark, table)
