"""Saved segmentation models: a model table and a centre table.

A model row carries the scaling statistics and anchor date used in training;
its centres are in z-units.  Both tables are tiny (one row per model, k rows
per model), which is what allows scoring jobs to turn a model into literal
expressions instead of joining against it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.schemas import RFM_FEATURES
from shopseg.sources import atomic


@dataclass(frozen=True)
class SegmentModel:
    model_id: int
    model_name: str
    k: int
    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    anchor_date: object
    centres: tuple[tuple[int, tuple[float, ...]], ...] = field(default=())


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def model_validity(models: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per model: its centre count and whether it is usable for scoring.

    Valid means cluster ids exactly 0..k-1 once each, every centre value
    finite, features recency, frequency, monetary in that order and all
    three standard deviations positive.
    """
    per_model = centroids.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_centroids"),
        F.count_distinct("cluster").alias("distinct_ids"),
        F.min("cluster").alias("min_id"),
        F.max("cluster").alias("max_id"),
        F.count_if(F.col("cluster").isNull()).alias("null_ids"),
        F.count_if(~(_finite("recency") & _finite("frequency") & _finite("monetary"))).alias("bad_values"),
    )
    std_ok = F.lit(True)
    for f in RFM_FEATURES:
        std_ok = std_ok & F.coalesce(F.col(f"{f}_std") > 0, F.lit(False))
    m = models.join(per_model, "model_id", "left")
    n = F.coalesce(F.col("n_centroids"), F.lit(0))
    ids_ok = (
        (n == F.col("k"))
        & (F.col("distinct_ids") == F.col("k"))
        & (F.col("min_id") == 0)
        & (F.col("max_id") == F.col("k") - 1)
        & (F.col("null_ids") == 0)
    )
    feats_ok = F.coalesce(F.col("features") == F.array(*[F.lit(f) for f in RFM_FEATURES]), F.lit(False))
    valid = F.coalesce(ids_ok & (F.col("bad_values") == 0) & feats_ok & std_ok, F.lit(False))
    return m.select(
        "model_id", "model_name", "k", n.cast("long").alias("n_centroids"), valid.alias("valid")
    )


class ModelNotUsable(ValueError):
    """The chosen model fails the load check."""


def load_models(models: DataFrame, centroids: DataFrame, names: list[str] | None = None) -> list[SegmentModel]:
    """Collect saved models (optionally only ``names``) after checking them.

    Of several models with one of ``names``, the one trained last is loaded.
    Only model rows and their centres reach the driver: a valid model has
    exactly k centres.  Scoring stops when a chosen model is not valid.
    """
    if names is not None:
        models = models.where(F.col("model_name").isin(names))
        newest = models.groupBy("model_name").agg(F.max_by("model_id", F.struct("trained_at", "model_id")).alias("model_id"))
        models = models.join(newest, ["model_name", "model_id"], "left_semi")
    checked = model_validity(models, centroids).select("model_id", "valid")
    rows = models.join(checked, "model_id").collect()
    if names is not None and not rows:
        raise ModelNotUsable(f"no saved model named {names}")
    bad = [r["model_name"] for r in rows if not r["valid"]]
    if bad:
        raise ModelNotUsable(f"saved models failing the load check: {bad}")
    ids = [r["model_id"] for r in rows]
    cent = centroids.where(F.col("model_id").isin(ids))
    by_model: dict[int, list] = {}
    for r in cent.collect():
        by_model.setdefault(r["model_id"], []).append(
            (int(r["cluster"]), tuple(float(r[f]) for f in RFM_FEATURES))
        )
    out = []
    for r in sorted(rows, key=lambda r: (r["k"], r["model_id"])):
        out.append(
            SegmentModel(
                model_id=int(r["model_id"]),
                model_name=r["model_name"],
                k=int(r["k"]),
                features=tuple(r["features"]),
                means=tuple(float(r[f"{f}_mean"]) for f in RFM_FEATURES),
                stds=tuple(float(r[f"{f}_std"]) for f in RFM_FEATURES),
                anchor_date=r["anchor_date"],
                centres=tuple(sorted(by_model.get(int(r["model_id"]), []))),
            )
        )
    return out


def model_tables(
    spark: SparkSession,
    model_id: int,
    model_name: str,
    centres: list[tuple[int, tuple[float, ...]]],
    means: tuple[float, ...],
    stds: tuple[float, ...],
    anchor_date,
    trained_at,
) -> tuple[DataFrame, DataFrame]:
    """Build the two tables of one trained model."""
    from shopseg.schemas import CENTROID_SCHEMA, MODEL_SCHEMA

    model = spark.createDataFrame(
        [
            (
                int(model_id),
                model_name,
                len(centres),
                list(RFM_FEATURES),
                float(means[0]),
                float(stds[0]) if stds[0] is not None else None,
                float(means[1]),
                float(stds[1]) if stds[1] is not None else None,
                float(means[2]),
                float(stds[2]) if stds[2] is not None else None,
                anchor_date,
                trained_at,
            )
        ],
        MODEL_SCHEMA,
    )
    cents = spark.createDataFrame(
        [(int(model_id), int(cid), *[float(v) for v in coords]) for cid, coords in centres],
        CENTROID_SCHEMA,
    )
    return model, cents


def new_model_id() -> int:
    """An id that no other saved model has."""
    return uuid.uuid4().int >> 65


def read_saved(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The model and centre tables that :func:`save_model` wrote at ``path``."""
    return spark.read.parquet(f"{path}/models"), spark.read.parquet(f"{path}/centroids")


def save_model(model: DataFrame, centroids: DataFrame, path: str) -> None:
    """Append one model to the model tables at ``path`` (``models``, ``centroids``).

    The centres come first: until the model's own row is written, nobody looks for them.
    """
    centroids.write.mode("append").parquet(f"{path}/centroids")
    model.write.mode("append").parquet(f"{path}/models")


def replace_model_set(spark: SparkSession, models: list[tuple], path: str) -> None:
    """Replace all models at ``path`` at once; each of ``models`` has the arguments of :func:`model_tables`.

    A model's row holds its centres, so readers see whole models of one run only.
    """
    tables = [model_tables(spark, *model) for model in models]
    rows, centres = (reduce(DataFrame.unionByName, part) for part in zip(*tables))
    nested = centres.groupBy("model_id").agg(F.collect_list(F.struct("cluster", *RFM_FEATURES)).alias("centres"))
    atomic.replace_table(rows.join(nested, "model_id").coalesce(1), path)  # a row for each k


def read_model_set(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The model and centre tables that :func:`replace_model_set` wrote at ``path``."""
    stored = atomic.read_current(spark, path)
    return stored.drop("centres"), stored.select("model_id", F.inline("centres"))
