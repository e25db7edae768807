"""Evaluation of segmentations: inertia, profiles, sizes and the silhouette.

The exact silhouette needs, for every point, its mean Euclidean distance to
each cluster.  That is quadratic by definition, so it is computed on
collapsed points (distinct vectors with weights, which is exact) and in
blocks: points are hashed into B blocks, every (left block, right block)
pair is one group of a co-grouped ``applyInPandas``, and each task turns
one pair of blocks into per-(point, model, cluster) distance sums with
NumPy.  No pair of points is ever materialised as a row; memory per task is
bounded by the block size.  Many labellings (one per model) share one
distance computation.  For large inputs use :func:`sampled_silhouette`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopseg.operators.clustering import Centres, assign
from shopseg.operators.scaling import capped_sample
from shopseg.sources.tables import materialize

DEFAULT_BLOCK = 2048


def label_points(zs: DataFrame, features: Sequence[str], centres: Centres, key: str = "user_id") -> DataFrame:
    """Per row: nearest centre (ties to the lower id) and its Euclidean distance."""
    near = assign(features, centres)
    return zs.select(
        key, near["cluster"].alias("cluster"), F.sqrt(near["d2"]).alias("distance"), *features
    )


def exact_medians(
    df: DataFrame, features: Sequence[str], group: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Exact medians per group without holding a group's values in one task.

    ``percentile_approx`` at 0.5 -/+ 3/accuracy brackets the middle rank: its
    rank error is at most n/accuracy.  Equal values inside the bracket, and
    all values below it, are then counted before they are shuffled, and
    running counts find the middle value, or the two whose average it is.  A
    value that most of a group shares is one row.  The brackets are one row
    per group and feature, a bounded broadcast.  A middle rank outside its
    bracket raises an error.
    """
    q = 3.0 / accuracy
    keys = [*group, "feature"]
    values = df.select(
        *group, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    ).where(F.col("value").isNotNull())
    brackets = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.5 - q, 0.5 + q], accuracy).alias("bracket")
    )
    # Values below the bracket become null, which sorts first.
    inside = F.when(F.col("value") >= F.col("bracket")[0], F.col("value")).alias("value")
    counts = (
        values.join(F.broadcast(brackets), keys)
        .where(F.col("value") <= F.col("bracket")[1])
        .groupBy(*keys, "n", inside)
        .agg(F.count(F.lit(1)).alias("same"))
    )
    running = Window.partitionBy(*keys).orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("upto", F.sum("same").over(running))
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = ranked.groupBy(*keys).agg(
        ((F.min(F.when(F.col("upto") >= lower, F.col("value"))) + F.min(F.when(F.col("upto") >= upper, F.col("value")))) / 2).alias("median"),
        (F.bool_or(F.col("value").isNull() & (F.col("upto") >= lower)) | ~F.bool_or(F.col("upto") >= upper)).alias("missed"),
    )
    median = F.when(F.col("missed"), F.raise_error(F.lit("the middle rank lies outside its bracket")).cast("double")).otherwise(F.col("median"))
    return middle.groupBy(*group).agg(*[F.max(F.when(F.col("feature") == f, median)).alias(f"{f}_median") for f in features])


def profile(labelled: DataFrame, features: Sequence[str], group: Sequence[str] = ("cluster",), approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Mean, median and count of each feature per cluster.

    The exact median interpolates between the two middle values (1, 2, 3,
    10 gives 2.5) and is computed by :func:`exact_medians`, so no cluster's
    values are gathered in one task.  With ``approx`` the median is a
    ``percentile_approx`` whose rank error is at most 1/accuracy of the
    count, in one pass.
    """
    stats = labelled.groupBy(*group).agg(
        *[e for f in features for e in (F.avg(f).alias(f"{f}_mean"), F.count(f).alias(f"{f}_count"))],
        *([F.percentile_approx(f, 0.5, accuracy).cast("double").alias(f"{f}_median") for f in features] if approx else []),
    )
    if not approx:
        stats = stats.join(exact_medians(labelled, features, group, accuracy), list(group), "left")
    cols = [c for f in features for c in (f"{f}_mean", f"{f}_median", f"{f}_count")]
    return stats.select(*group, *cols)


def feature_means(labelled: DataFrame, features: Sequence[str], group: Sequence[str] = ("cluster",)) -> DataFrame:
    """The mean of each feature per cluster, as rows (cluster, feature, mean)."""
    return labelled.groupBy(*group).agg(*[F.avg(f).alias(f) for f in features]).select(
        *group,
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean")) for f in features])),
    )


def inertia(labelled_d2: DataFrame, group: Sequence[str]) -> DataFrame:
    """Sum of squared distances to the assigned centre per group."""
    return labelled_d2.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("d2").alias("inertia")
    )


def _block_sums_fn(dims: int, n_models: int, chunk: int = 256):
    def fn(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"pid": [], "model": [], "cluster": [], "s": []})
        lx = np.stack([left[f"x{j}"].to_numpy(dtype=float) for j in range(dims)], axis=1)
        rx = np.stack([right[f"x{j}"].to_numpy(dtype=float) for j in range(dims)], axis=1)
        rw = right["w"].to_numpy(dtype=float)
        rl = np.stack([right[f"l{m}"].to_numpy(dtype=np.int64) for m in range(n_models)], axis=1)
        clusters = [(m, c) for m in range(n_models) for c in np.unique(rl[:, m])]
        # A column per model and cluster, with the weights of its points.
        members = np.stack([np.where(rl[:, m] == c, rw, 0.0) for m, c in clusters], axis=1)
        sums = []
        for start in range(0, len(lx), chunk):
            block = lx[start : start + chunk]
            dist = np.sqrt(((block[:, None, :] - rx[None, :, :]) ** 2).sum(axis=2))
            sums.append(dist @ members)
        return pd.DataFrame(
            {
                "pid": np.repeat(left["pid"].to_numpy(), len(clusters)),
                "model": np.tile(np.array([m for m, _ in clusters], dtype=np.int32), len(lx)),
                "cluster": np.tile(np.array([c for _, c in clusters], dtype=np.int32), len(lx)),
                "s": np.concatenate(sums).ravel(),
            }
        )

    return fn


def silhouette(
    points: DataFrame,
    features: Sequence[str],
    label_cols: Sequence[str],
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Exact mean silhouette of several labellings of the same points.

    ``points`` holds one row per *user* with the features and one integer
    label column per labelling.  Users with identical features are
    collapsed (they always share labels).  For a point, a is the mean
    distance to the other members of its cluster (identical points count,
    at distance 0), b the smallest mean distance to another non-empty
    cluster, s = (b - a) / max(a, b), 0 when both are 0 and 0 for a
    singleton.  Returns one row per labelling: ``model`` (its index in
    ``label_cols``), ``n_points`` and ``silhouette`` (null with fewer than
    two non-empty clusters).
    """
    spark = points.sparkSession
    dims, n_models = len(features), len(label_cols)
    cols = [F.col(f).alias(f"x{j}") for j, f in enumerate(features)]
    labs = [F.col(c).alias(f"l{m}") for m, c in enumerate(label_cols)]
    pts = (
        points.select(*cols, *labs)
        .groupBy(*[f"x{j}" for j in range(dims)], *[f"l{m}" for m in range(n_models)])
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .withColumn("pid", F.monotonically_increasing_id())
    )
    pts = materialize(pts, "silhouette_points")
    n = pts.count()
    blocks = max(1, math.ceil(n / block))
    blk = F.pmod(F.xxhash64("pid"), F.lit(blocks))
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    xs = [f"x{j}" for j in range(dims)]
    ls = [f"l{m}" for m in range(n_models)]
    left = pts.select("pid", *xs, blk.alias("lb"), others.alias("rb"))
    right = pts.select("w", *xs, *ls, others.alias("lb"), blk.alias("rb"))
    sums = (
        left.groupBy("lb", "rb")
        .cogroup(right.groupBy("lb", "rb"))
        .applyInPandas(_block_sums_fn(dims, n_models), "pid long, model int, cluster int, s double")
        .groupBy("pid", "model", "cluster")
        .agg(F.sum("s").alias("s"))
    )
    # Cluster weights: at most sum(k) rows, a bounded broadcast.
    own = pts.select(
        "pid", "w", F.posexplode(F.array(*[F.col(c) for c in ls])).alias("model", "own")
    )
    sizes = own.groupBy("model", F.col("own").alias("cluster")).agg(F.sum("w").alias("size"))
    with_size = sums.join(F.broadcast(sizes), ["model", "cluster"]).join(own, ["pid", "model"])
    per_point = with_size.groupBy("pid", "model").agg(
        F.first("w").alias("w"),
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("size"))).alias("own_size"),
        F.max(F.when((F.col("cluster") == F.col("own")) & (F.col("size") > 1), F.col("s") / (F.col("size") - 1))).alias("a"),
        F.min(F.when(F.col("cluster") != F.col("own"), F.col("s") / F.col("size"))).alias("b"),
    )
    s = (
        F.when(F.col("own_size") <= 1, F.lit(0.0))
        .when(F.col("b").isNull(), F.lit(None).cast("double"))
        .when((F.col("a") == 0) & (F.col("b") == 0), F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    )
    scored = per_point.select("model", "w", s.alias("s"))
    nonempty = sizes.groupBy("model").agg(F.count(F.lit(1)).alias("clusters"))
    result = (
        scored.groupBy("model")
        .agg(
            F.sum("w").cast("long").alias("n_points"),
            (F.sum(F.col("w") * F.col("s")) / F.sum("w")).alias("silhouette"),
        )
        .join(F.broadcast(nonempty), "model")
        .select(
            "model",
            "n_points",
            F.when(F.col("clusters") >= 2, F.col("silhouette")).alias("silhouette"),
        )
    )
    models = spark.range(n_models).select(F.col("id").cast("int").alias("model"))
    total = pts.agg(F.sum("w").cast("long")).scalar()
    return models.join(result, "model", "left").select(
        "model", F.coalesce("n_points", total).alias("n_points"), "silhouette"
    )


def sampled_silhouette(
    points: DataFrame,
    features: Sequence[str],
    label_cols: Sequence[str],
    n: int = 1000,
    seed: int = 42,
    key: str = "user_id",
) -> DataFrame:
    """The exact silhouette within a uniform sample of ``n`` users."""
    sample = capped_sample(points, n, seed, (key,))
    return silhouette(sample, features, label_cols)
