"""K-means and evaluation laws on small inputs built here."""

import numpy as np
import pytest

from shopseg.operators import clustering, evaluation

FEATS = ["recency", "frequency", "monetary"]


def points(spark, coords):
    rows = [(i, *map(float, c)) for i, c in enumerate(coords)]
    return spark.createDataFrame(rows, "user_id long, recency double, frequency double, monetary double")


def brute_silhouette(x, labels):
    x = np.asarray(x, float)
    labels = np.asarray(labels)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_uses_plain_distance(spark):
    df = points(spark, [(0, 0, 0), (1, 0, 0), (4, 0, 0), (6, 0, 0)]).withColumn(
        "c", (clustering.F.col("recency") > 2).cast("int")
    )
    r = evaluation.silhouette(df, FEATS, ["c"]).first()
    assert r["silhouette"] == pytest.approx(0.653734, abs=1e-6)
    assert r["n_points"] == 4


def test_silhouette_matches_brute_force_with_duplicates_and_singletons(spark):
    rng = np.random.default_rng(7)
    coords = np.round(rng.normal(size=(60, 3)), 1).tolist() + [[0.0, 0.0, 0.0]] * 15 + [[9.0, 9.0, 9.0]]
    labels = [int(c[0] > 0) + (2 if c[0] == 9.0 else 0) for c in coords]
    rows = [(i, *c, l) for i, (c, l) in enumerate(zip(coords, labels))]
    df = spark.createDataFrame(rows, "user_id long, recency double, frequency double, monetary double, c int")
    got = evaluation.silhouette(df, FEATS, ["c"], block=16).first()["silhouette"]
    assert got == pytest.approx(brute_silhouette(coords, labels), abs=1e-9)


def test_single_cluster_gives_null_silhouette(spark):
    df = points(spark, [(0, 0, 0), (1, 0, 0)]).withColumn("c", clustering.F.lit(0))
    assert evaluation.silhouette(df, FEATS, ["c"]).first()["silhouette"] is None


def test_profile_median_interpolates(spark):
    df = points(spark, [(1, 0, 0), (2, 0, 0), (3, 0, 0), (10, 0, 0)]).withColumn("cluster", clustering.F.lit(0))
    r = evaluation.profile(df, FEATS).first()
    assert r["recency_median"] == 2.5 and r["recency_count"] == 4 and r["recency_mean"] == 4.0


def test_kmeans_recovers_separated_groups_and_is_a_fixed_point(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[0, 0, 0], [10, 0, 0], [0, 10, 0]], float)
    coords = np.concatenate([c + rng.normal(scale=0.3, size=(40, 3)) for c in centres])
    df = points(spark, coords.tolist())
    pts = clustering.collapse_points(df, FEATS)
    fitted = clustering.fit_many(pts, FEATS, [3], n_starts=4, seed=42)
    best = clustering.best_of(fitted, 3)
    assert sorted(int(w) for w in best.sizes.values()) == [40, 40, 40]
    # Law: each centre is the mean of its points and every point is nearest its own centre.
    cent = np.array([c for _, c in best.centres])
    d = ((coords[:, None, :] - cent[None, :, :]) ** 2).sum(-1)
    lab = d.argmin(1)
    for j in range(3):
        assert np.allclose(coords[lab == j].mean(0), cent[j], atol=1e-9)
    assert best.inertia == pytest.approx(d.min(1).sum(), rel=1e-9)
    # Renumbered by ascending centre.
    assert [c for _, c in best.centres] == sorted(c for _, c in best.centres)
    # The best start is no worse than any other.
    assert all(best.inertia <= m.inertia + 1e-9 for m in fitted.values())


def test_fewer_distinct_points_than_k(spark):
    df = points(spark, [(0, 0, 0)] * 5 + [(1, 1, 1)] * 3)
    pts = clustering.collapse_points(df, FEATS)
    best = clustering.best_of(clustering.fit_many(pts, FEATS, [5], n_starts=2), 5)
    assert best.k == 2
    assert sorted(best.sizes.values()) == [3.0, 5.0]


def test_lloyd_from_given_centres_counts_moves(spark):
    df = points(spark, [(0, 0, 0), (1, 0, 0), (10, 0, 0), (11, 0, 0)])
    pts = clustering.collapse_points(df, FEATS)
    start = {"m": [(0, (0.0, 0.0, 0.0)), (1, (1.0, 0.0, 0.0)), (2, (100.0, 0.0, 0.0))]}
    done = clustering.lloyd(pts, FEATS, start, relocate_empty=False)["m"]
    assert done.converged
    assert done.sizes[2] == 0.0 and dict(done.centres)[2] == (100.0, 0.0, 0.0)
    # 0 | 1, 10, 11 -> centres 0 and 22/3; then 0, 1 | 10, 11 -> 0.5 and 10.5; then stable.
    assert dict(done.centres)[0] == (0.5, 0.0, 0.0) and dict(done.centres)[1] == (10.5, 0.0, 0.0)
    assert done.moves == 2


def test_nearest_centre_ties_go_to_lower_id(spark):
    df = points(spark, [(0.5, 0, 0)])
    lab = evaluation.label_points(df, FEATS, [(0, (0.0, 0.0, 0.0)), (1, (1.0, 0.0, 0.0))]).first()
    assert lab["cluster"] == 0 and lab["distance"] == 0.5


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_exact_medians_match_brute_force(spark, accuracy):
    rng = np.random.default_rng(11)
    groups = {0: np.round(rng.exponential(size=4001), 2), 1: rng.integers(0, 5, size=1000).astype(float), 2: np.array([3.0])}
    rows = [(i, g, float(v), 0.0, 0.0) for g, vals in groups.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "user_id long, cluster int, recency double, frequency double, monetary double")
    got = {r["cluster"]: r["recency_median"] for r in evaluation.exact_medians(df, ["recency"], ["cluster"], accuracy).collect()}
    for g, vals in groups.items():
        assert got[g] == pytest.approx(float(np.median(vals)), abs=1e-12)


def test_no_points_gives_an_empty_model(spark):
    df = spark.createDataFrame([], "user_id long, recency double, frequency double, monetary double")
    pts = clustering.collapse_points(df, FEATS)
    best = clustering.best_of(clustering.fit_many(pts, FEATS, [3], n_starts=2), 3)
    assert best.k == 0 and best.centres == [] and best.inertia == 0.0


def test_tied_points_stay_in_their_cluster_after_renumbering(spark):
    pts = clustering.collapse_points(points(spark, [(-1, 0, 0), (0, 0, 0), (2, 0, 0)]), FEATS)
    start = {"m": [(0, (0.0, 0.0, 0.0)), (1, (-1.0, 0.0, 0.0))]}
    model = clustering.settle(pts, FEATS, clustering.lloyd(pts, FEATS, start))["m"]
    centres = [c[0] for _, c in model.centres]
    assert centres == sorted(centres)
    labels = [min(range(2), key=lambda i: (abs(x - centres[i]), i)) for x in (-1, 0, 2)]
    assert [labels.count(i) for i in range(2)] == [model.sizes[i] for i in range(2)]


def test_median_of_a_cluster_that_mostly_shares_one_value(spark):
    df = spark.range(20_000).selectExpr("0 cluster", "if(id % 10 = 0, id, 7) * 1.0D recency", "cast(null as double) frequency", "id * 0.5D monetary")
    row = evaluation.profile(df, FEATS).first()
    assert row["recency_median"] == 7.0 and row["frequency_median"] is None and row["monetary_median"] == 4999.75
