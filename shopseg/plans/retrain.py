"""From raw events to classified clients in one run, with the models that the run trains."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators import evaluation, rfm, scaling
from shopseg.plans import etl, scoring, training
from shopseg.schemas import RFM_FEATURES
from shopseg.sources import atomic, metrics_export
from shopseg.sources.models import load_models, new_model_id, read_model_set, replace_model_set
from shopseg.sources.tables import materialize, run_dir, table_path


@dataclass(frozen=True)
class TrainingSettings:
    """Numbers of clusters to try, and how many users to train on (all by default)."""

    min_k: int = 2
    max_k: int = 10
    sample_size: int | None = None
    silhouette_sample: int = training.SILHOUETTE_SAMPLE


@dataclass(frozen=True)
class TrainedModels:
    scores: DataFrame
    points: DataFrame


def train_from_text(spark: SparkSession, metrics_path: str, models_path: str, settings: TrainingSettings = TrainingSettings()) -> TrainedModels:
    """Train a model for each k on the delimited metrics at ``metrics_path`` and replace the model set at ``models_path``.

    The set is published as one table, so a run that stops leaves the models
    of the run before.  Returns inertia and silhouette by k (also written to
    ``scores`` beside the models), and the training points.
    """
    metrics = metrics_export.load_metrics(metrics_export.read_metrics_text(spark, metrics_path))
    matrix = scaling.feature_matrix(rfm.rfm_features(metrics), RFM_FEATURES)
    if settings.sample_size is not None:
        matrix = scaling.capped_sample(matrix, settings.sample_size, training.SEED)
    matrix = materialize(matrix, "training-features")
    means, stds = scaling.collect_moments(matrix, RFM_FEATURES)
    points = materialize(scaling.standardise_with(matrix, RFM_FEATURES, means, stds), "training-points")
    ks: Sequence[int] = range(settings.min_k, settings.max_k + 1)
    result = training.sweep(points, RFM_FEATURES, ks, silhouette_sample=settings.silhouette_sample)
    anchor, now = metrics.agg(F.max("last_purchase_date")).first()[0], dt.datetime.now()
    models = [(new_model_id(), f"rfm_kmeans_k{k}", result.models[k].centres, means, stds, anchor, now) for k in ks]
    atomic.replace_table(result.scores, f"{models_path}/scores")
    replace_model_set(spark, models, models_path)
    return TrainedModels(atomic.read_current(spark, f"{models_path}/scores"), points)


def run(spark: SparkSession, data_dir: str, out: str, settings: TrainingSettings = TrainingSettings(), model: str = scoring.SCORING_MODEL) -> DataFrame:
    """Metrics, models and the classes of all clients, each replacing what is in the folder ``out``.

    Writes the tables ``user_metrics``, ``models`` and ``classified_clients``
    and the text files ``user_metrics_csv``.  Returns ``source`` ('training'
    for shop users, 'new' for new clients), ``user_id`` and ``client_class``.
    """
    metrics = etl.run_user_metrics_job(spark, table_path(data_dir, etl.SHOP_EVENTS), f"{out}/user_metrics")
    metrics_export.write_metrics_text(metrics, f"{out}/user_metrics_csv")
    trained = train_from_text(spark, f"{out}/user_metrics_csv", f"{out}/models", settings)
    chosen = load_models(*read_model_set(spark, f"{out}/models"), [model])[0]
    labelled = evaluation.label_points(trained.points, RFM_FEATURES, list(chosen.centres))
    old = labelled.select(F.lit("training").alias("source"), "user_id", F.col("cluster").alias("client_class"))
    new = scoring.classify(etl.new_client_rfm(spark, data_dir), chosen, "batch").select(F.lit("new").alias("source"), "user_id", "client_class")
    atomic.replace_table(old.unionByName(new), f"{out}/classified_clients")
    return atomic.read_current(spark, f"{out}/classified_clients")


def retrain_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on every shop user and classify the new clients with the model just trained."""
    return run(spark, data_dir, run_dir(spark, "retrain_and_classify"))
