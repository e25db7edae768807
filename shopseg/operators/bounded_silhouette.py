"""The mean silhouette of any number of users, within a stated error.

The silhouette needs every user's mean distance to every cluster.  Each
cluster is summed up by a tree of cells: a cell holds how many points it has,
their mean and their squared deviations from it.  For a point at the distance
d from a cell's mean, the distances to the cell's n points add up to at least
n * d, and to at most n * d plus the deviations / (2 * d), or plus
sqrt(n * deviations) if that is less.  So far cells can be large, and a cell
is opened into smaller ones where its deviations are a large share of its
cluster's.  A cell with one distinct point has no error, so the smallest
clusters are exact.

Every point thus gets a lower and an upper bound of its score.  Cells are
opened further until the bounds of the mean are as close as the caller asks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.operators.evaluation import silhouette
from shopseg.sources.tables import materialize

#: Halvings of the points' range: how often from one level of the tree to the next, and in all.
STEP, DEPTH = 2, 24
#: A cell's largest share of its cluster's squared deviations: at first, how much less with each try, and at last.
LARGEST_SHARE, LESS, LEAST_SHARE = 1e-5, 16, 1e-12
#: Points and cells that a task compares.
BLOCK = 4096


def tree(points: DataFrame, dims: int) -> DataFrame:
    """All cells of all levels over ``points`` (``x0``, ``x1``, ..., ``w`` and ``label``).

    Returns ``label``, ``level`` (0: the whole range), the cell's place
    ``c0``, ``c1``, ..., ``n``, the mean ``m0``, ``m1``, ... and ``deviations``.
    """
    axes = range(dims)
    low, high = points.agg(F.min(F.least(F.lit(0.0), *[f"x{j}" for j in axes]))).first()[0], points.agg(F.max(F.greatest(F.lit(0.0), *[f"x{j}" for j in axes]))).first()[0]
    finest = ((high - low) or 1.0) * (1 + 1e-9) / (1 << DEPTH)
    placed = points.select("label", "w", *[f"x{j}" for j in axes], *[F.floor((F.col(f"x{j}") - low) / finest).alias(f"p{j}") for j in axes])
    leveled = placed.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(DEPTH // STEP))))
    cells = leveled.select("*", *[F.expr(f"shiftright(p{j}, {DEPTH} - {STEP} * level)").alias(f"c{j}") for j in axes])
    # Deviations are taken from the cell's corner first: its own coordinates are small numbers.
    corner = [F.lit(low) + F.col(f"c{j}") * F.pow(F.lit(2.0), DEPTH - STEP * F.col("level")) * finest for j in axes]
    cells = cells.select("label", "level", "w", *[f"c{j}" for j in axes], *[f"x{j}" for j in axes], *[(F.col(f"x{j}") - corner[j]).alias(f"y{j}") for j in axes])
    sums = cells.groupBy("label", "level", *[f"c{j}" for j in axes]).agg(
        F.sum("w").alias("n"),
        *[F.min(f"x{j}").alias(f"low{j}") for j in axes], *[F.max(f"x{j}").alias(f"high{j}") for j in axes],
        *[F.sum(F.col("w") * F.col(f"y{j}")).alias(f"s{j}") for j in axes],
        *[F.sum(F.col("w") * F.col(f"y{j}") * F.col(f"y{j}")).alias(f"q{j}") for j in axes],
    )
    same = [F.col(f"low{j}") == F.col(f"high{j}") for j in axes]
    spread = [F.when(same[j], 0.0).otherwise(F.greatest(F.lit(0.0), F.col(f"q{j}") - F.col(f"s{j}") * F.col(f"s{j}") / F.col("n"))) for j in axes]
    means = [F.when(same[j], F.col(f"low{j}")).otherwise(corner[j] + F.col(f"s{j}") / F.col("n")).alias(f"m{j}") for j in axes]
    return sums.select("label", "level", *[f"c{j}" for j in axes], "n", *means, sum(spread, F.lit(0.0)).alias("deviations"))


def opened(cells: DataFrame, dims: int, share: float) -> DataFrame:
    """The largest cells of a :func:`tree` with at most ``share`` of their cluster's deviations; the finest in any case."""
    whole = cells.where("level = 0").groupBy("label").agg((F.sum("deviations") * share).alias("most"))  # a row for each cluster
    judged = cells.join(F.broadcast(whole), "label").withColumn("small", (F.col("deviations") <= F.col("most")) | (F.col("level") == DEPTH // STEP))
    place = [f"c{j}" for j in range(dims)]
    parents = judged.where("not small").select("label", (F.col("level") + 1).alias("level"), *[F.col(c).alias(f"of_{c}") for c in place])
    inside = [F.expr(f"shiftright({c}, {STEP})").eqNullSafe(F.col(f"of_{c}")) for c in place]
    same_level = (judged["label"] == parents["label"]) & (judged["level"] == parents["level"])
    below = judged.join(parents, [same_level, *inside], "left_semi")
    return judged.where("small and level = 0").unionByName(below.where("small")).drop("small", "most")


def _distance_sums(dims: int):
    """Bounds of the summed distances from each point on the left to each cluster's cells on the right."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        clusters = np.unique(right["label"]) if len(left) else np.zeros(0, int)
        points, means = (frame[[f"{c}{j}" for j in range(dims)]].to_numpy(float) for frame, c in ((left, "x"), (right, "m")))
        n, deviations = right["n"].to_numpy(float), right["deviations"].to_numpy(float)
        members = (right["label"].to_numpy()[:, None] == clusters).astype(float)
        near, bounds = np.sqrt(n * deviations), []
        for start in range(0, len(points) if len(clusters) else 0, 256):
            part = points[start : start + 256]
            distance = np.sqrt(sum((part[:, j, None] - means[:, j]) ** 2 for j in range(dims)))
            more = np.minimum(near, deviations / np.maximum(2 * distance, 1e-300))
            bounds.append(np.stack([distance @ (n[:, None] * members), more @ members], 2))
        found = np.concatenate(bounds).reshape(-1, 2) if bounds else np.zeros((0, 2))
        pids = np.repeat(left["pid"].to_numpy(), len(clusters))
        return pd.DataFrame({"pid": pids, "cluster": np.tile(clusters, len(left)).astype("int32"), "least": found[:, 0], "more": found[:, 1]})

    return run


def _bounds(points: DataFrame, cells: DataFrame, sizes: DataFrame, dims: int) -> tuple[float, float]:
    """Lower and upper bound of the mean silhouette."""
    left_blocks, right_blocks = (max(1, math.ceil(rows.count() / BLOCK)) for rows in (points, cells))
    place = F.pmod(F.xxhash64("pid"), F.lit(left_blocks)).alias("lb")
    left = points.select("pid", *[f"x{j}" for j in range(dims)], place, F.explode(F.sequence(F.lit(0), F.lit(right_blocks - 1))).alias("rb"))
    dealt = F.pmod(F.xxhash64(*[f"m{j}" for j in range(dims)]), F.lit(right_blocks)).alias("rb")
    right = cells.select("label", "n", "deviations", *[f"m{j}" for j in range(dims)], dealt, F.explode(F.sequence(F.lit(0), F.lit(left_blocks - 1))).alias("lb"))
    sums = left.groupBy("lb", "rb").cogroup(right.groupBy("lb", "rb")).applyInPandas(_distance_sums(dims), "pid long, cluster int, least double, more double")
    sums = sums.groupBy("pid", "cluster").agg(F.sum("least").alias("least"), (F.sum("least") + F.sum("more")).alias("most"))
    own = F.col("cluster") == F.col("label")
    means = sums.join(F.broadcast(sizes), "cluster").join(points.select("pid", "w", "label"), "pid").groupBy("pid").agg(
        F.first("w").alias("w"), F.max(F.when(own, F.col("size"))).alias("size"),
        *[F.max(F.when(own, F.col(c) / F.greatest(F.lit(1.0), F.col("size") - 1))).alias(f"a_{c}") for c in ("least", "most")],
        *[F.min(F.when(~own, F.col(c) / F.col("size"))).alias(f"b_{c}") for c in ("least", "most")],
    )

    def score(a: str, b: str):
        return F.when(F.col("size") <= 1, 0.0).otherwise(F.coalesce(F.try_divide(F.col(b) - F.col(a), F.greatest(a, b)), F.lit(0.0)))

    low, high = score("a_most", "b_least"), score("a_least", "b_most")
    row = means.agg(*[F.sum(F.col("w") * s) / F.sum("w") for s in (low, high)]).first()
    return row[0], row[1]


def bounded_silhouette(points: DataFrame, features: Sequence[str], label: str, error: float = 1e-3) -> DataFrame:
    """``n_points`` and the mean ``silhouette`` of one labelling, off by at most the share ``error`` of the exact value.

    Scores are defined as in :func:`shopseg.operators.evaluation.silhouette`.
    The result is null when fewer than two clusters have points.  If the exact
    value is so close to 0 that no cells are fine enough, all pairs of
    distinct points are compared.
    """
    spark, dims = points.sparkSession, len(features)
    xs = [F.col(f).cast("double").alias(f"x{j}") for j, f in enumerate(features)]
    collapsed = points.select(*xs, F.col(label).cast("int").alias("label")).groupBy(*[f"x{j}" for j in range(dims)], "label").agg(F.count("*").cast("double").alias("w"))
    collapsed = materialize(collapsed.withColumn("pid", F.monotonically_increasing_id()), "silhouette-points")
    sizes = collapsed.groupBy(F.col("label").alias("cluster")).agg(F.sum("w").alias("size"))  # a row for each cluster
    found = sizes.agg(F.count("*"), F.sum("size")).first()
    n_points, value = int(found[1] or 0), None
    if found[0] >= 2:
        cells, share = materialize(tree(collapsed, dims), "silhouette-cells"), LARGEST_SHARE
        while share >= LEAST_SHARE and value is None:
            low, high = _bounds(collapsed, materialize(opened(cells, dims, share), "opened-cells"), sizes, dims)
            if (high - low) / 2 <= error * min(abs(low), abs(high)) and low * high >= 0:
                value = (low + high) / 2
            share /= LESS
        if value is None:
            value = silhouette(points, features, [label]).first()["silhouette"]
    return spark.createDataFrame([(n_points, value)], "n_points long, silhouette double")
