"""The bounded silhouette against the exact one, on small made-up points."""

import random

import pytest
from pyspark.sql import functions as F

from shopseg.operators import bounded_silhouette as bounded
from shopseg.operators.evaluation import silhouette

FEATURES = ["recency", "frequency", "monetary"]


def made_points(spark, groups, seed=1):
    """Points around centres; each group is (centre, spread, number, label)."""
    rng = random.Random(seed)
    rows = [(*(c + rng.gauss(0, spread) for c in centre), label) for centre, spread, n, label in groups for _ in range(n)]
    return spark.createDataFrame(rows, "recency double, frequency double, monetary double, label int")


@pytest.mark.parametrize(
    "groups",
    [
        [((0, 0, 0), 0.5, 3000, 0), ((3, 1, 0), 0.8, 2000, 1), ((90, 40, 200), 0, 1, 2), ((50, 3, 3), 2, 4, 3)],
        [((0, 0, 0), 0, 900, 0), ((1, 0, 0), 0, 500, 1)],  # copies only
        [((0, 0, 0), 1, 900, 0), ((0.05, 0, 0), 1, 900, 1)],  # a mean close to 0
    ],
)
def test_error_is_within_the_bound(spark, groups):
    points = made_points(spark, groups)
    exact = silhouette(points, FEATURES, ["label"]).first()
    got = bounded.bounded_silhouette(points, FEATURES, "label").first()
    assert got["n_points"] == exact["n_points"]
    assert got["silhouette"] == pytest.approx(exact["silhouette"], rel=1.001e-3)


def test_cells_cover_every_point_once(spark):
    points = made_points(spark, [((0, 0, 0), 0.5, 4000, 0), ((9, 9, 9), 0, 50, 1)])
    xs = points.select(*[F.col(f).alias(f"x{j}") for j, f in enumerate(FEATURES)], "label", F.lit(1.0).alias("w"))
    cells = bounded.tree(xs, 3).cache()
    counts = []
    for share in (1.0, 1e-2, 1e-4):
        chosen = bounded.opened(cells, 3, share)
        sums = chosen.groupBy("label").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("m0")).alias("x")).orderBy("label").collect()
        assert [r["n"] for r in sums] == [4000, 50]
        assert sums[0]["x"] == pytest.approx(xs.where("label = 0").agg(F.sum("x0")).first()[0], rel=1e-9)
        counts.append(chosen.count())
    assert counts == sorted(counts) and counts[0] == 2 and counts[1] < 1000 < counts[2]


def test_no_silhouette_without_two_clusters(spark):
    points = made_points(spark, [((0, 0, 0), 1, 5, 0)])
    assert tuple(bounded.bounded_silhouette(points, FEATURES, "label").first()) == (5, None)
    assert tuple(bounded.bounded_silhouette(points.limit(0), FEATURES, "label").first()) == (0, None)
