"""Training jobs over the small test tables, checked by their laws."""

import os

import numpy as np
import pytest

from shopseg.plans import etl, reports, scoring, training
from shopseg.sources.models import read_saved

FEATS = ["recency", "frequency", "monetary"]


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def points(spark, sf0001):
    rows = etl.rfm_zscores_sample(spark, sf0001).collect()
    return np.array([[r[f] for f in FEATS] for r in rows])


def check_fixed_point(points, centres, sizes):
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    lab = d.argmin(1)
    assert sum(sizes) == len(points)
    for j, c in enumerate(centres):
        members = points[lab == j]
        assert len(members) == sizes[j]
        if len(members):
            assert np.allclose(members.mean(0), c, atol=1e-9)
    return d.min(1).sum()


def test_kmeans_fit_is_a_fixed_point_numbered_by_centre(spark, sf0001, points):
    rows = sorted(training.kmeans_fit(spark, sf0001).collect(), key=lambda r: r["cluster"])
    centres = np.array([[r[f] for f in FEATS] for r in rows])
    assert [r["cluster"] for r in rows] == list(range(len(rows)))
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
    check_fixed_point(points, centres, [r["size"] for r in rows])


def test_restart_costs_mark_the_best_start(spark, sf0001):
    rows = training.kmeans_restart_costs(spark, sf0001).collect()
    assert sorted(r["start_no"] for r in rows) == list(range(1, 11))
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["inertia"] == min(r["inertia"] for r in rows)


def test_warm_start_refit_ends_at_a_fixed_point(spark, sf0001, points):
    rows = sorted(training.warm_start_kmeans_refit(spark, sf0001).collect(), key=lambda r: r["cluster"])
    assert [r["cluster"] for r in rows] == [0, 1, 2, 3, 4]
    assert len({r["iterations"] for r in rows}) == 1
    centres = np.array([[r[f] for f in FEATS] for r in rows])
    check_fixed_point(points, centres, [r["size"] for r in rows])


def test_sampled_silhouette_equals_exact_for_small_inputs(spark, sf0001):
    exact = reports.exact_silhouette(spark, sf0001).first()
    sampled = reports.sampled_silhouette(spark, sf0001).first()
    assert exact["n_points"] == sampled["n_points"] <= 1000
    assert sampled["silhouette"] == pytest.approx(exact["silhouette"], abs=1e-12)


def test_sweep_over_all_users(spark, sf0001, points):
    rows = sorted(training.rfm_kmeans_sweep_all_users(spark, sf0001).collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(2, 11))
    assert all(r["n_points"] == len(points) for r in rows)
    assert all(-1.0 <= r["silhouette"] <= 1.0 for r in rows)
    total = ((points - points.mean(0)) ** 2).sum()
    assert all(0.0 <= r["inertia"] <= total + 1e-6 for r in rows)


def test_segment_drift_accounts_for_every_user(spark, sf0001, points):
    rows = training.segment_drift(spark, sf0001).collect()
    assert sorted(r["cluster"] for r in rows) == [0, 1, 2, 3, 4]
    assert sum(r["saved_users"] for r in rows) == len(points) == sum(r["refit_users"] for r in rows)
    assert all(r["shift"] >= 0 and 0 <= r["moved_out"] <= r["saved_users"] for r in rows)
    # Users leave one cluster and arrive in another: the net change is the difference of the flows.
    assert sum(r["refit_users"] - r["saved_users"] for r in rows) == 0


def test_trained_model_reloads_and_labels_alike(spark, sf0001, scratch):
    from shopseg.operators import evaluation
    from shopseg.sources.models import load_models

    rows = sorted(training.train_scoring_model(spark, sf0001, scratch).collect(), key=lambda r: r["cluster"])
    centres = np.array([[r[f] for f in FEATS] for r in rows])
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
    assert len({(r["recency_mean"], r["monetary_std"], r["anchor_date"]) for r in rows}) == 1
    # The training points: the (whole, since small) export, z-scored with the saved statistics.
    export = etl.rfm_preparation(spark, sf0001).collect()
    x = np.array([[float(r[f] or 0.0) for f in FEATS] for r in export])
    z = (x - [rows[0][f"{f}_mean"] for f in FEATS]) / [rows[0][f"{f}_std"] for f in FEATS]
    check_fixed_point(z, centres, [r["size"] for r in rows])
    model = load_models(spark.read.parquet(f"{scratch}/models"), spark.read.parquet(f"{scratch}/centroids"))[0]
    pts = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(z)], "user_id long, recency double, frequency double, monetary double")
    again = [r["cluster"] for r in evaluation.label_points(pts, FEATS, list(model.centres)).orderBy("user_id").collect()]
    assert again == list(((z[:, None, :] - centres[None, :, :]) ** 2).sum(-1).argmin(1))


def test_scoring_uses_the_model_trained_last(spark, sf0001, tmp_path):
    saved_in = str(tmp_path / "models")
    training.train_scoring_model(spark, sf0001, saved_in)
    last = {r["cluster"]: tuple(r[f] for f in FEATS) for r in training.train_scoring_model(spark, sf0001, saved_in).collect()}
    models, _ = read_saved(spark, saved_in)
    newest = max(models.collect(), key=lambda r: r["trained_at"])
    model = scoring.scoring_model(spark, sf0001, saved_in=saved_in)
    assert models.count() == 2 and model.model_id == newest["model_id"] and dict(model.centres) == last
    scored = scoring.new_client_scoring(spark, sf0001, saved_in=saved_in)
    assert scored.count() > 0 and {r[0] for r in scored.select("client_class").distinct().collect()} <= set(last)
