"""Training jobs: k-means sweeps, the scoring model, restarts and refits.

The user-level feature table is written once to the shared folder and
collapsed to distinct weighted points; every fit and every silhouette works
from there.  All (k, start) models of a sweep train together, one Spark job
per Lloyd pass, and only centres and scores reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators import clustering, evaluation, rfm, scaling
from shopseg.plans import etl, scoring
from shopseg.schemas import NINE_FEATURES, RFM_FEATURES
from shopseg.sources.models import model_tables, new_model_id, read_saved, save_model
from shopseg.sources.tables import materialize, run_dir

#: Centre moves after which a refit from a saved model ends.
WARM_START_MOVES = 300
log = logging.getLogger(__name__)

SWEEP_KS = tuple(range(2, 11))
N_STARTS = 10
SEED = 42
TRAIN_SAMPLE = 100_000
SILHOUETTE_SAMPLE = 1_000
SCALING_SAMPLE = 1_000_000


@dataclass
class SweepResult:
    scores: DataFrame
    models: dict[int, clustering.KMeansModel]
    labelled: DataFrame


def sweep(
    points: DataFrame,
    feats: Sequence[str],
    ks: Sequence[int] = SWEEP_KS,
    n_starts: int = N_STARTS,
    seed: int = SEED,
    silhouette_sample: int | None = None,
) -> SweepResult:
    """Fit k-means for every k (best of ``n_starts``) and score each k.

    ``points`` has ``user_id`` and the (already scaled) features.  The
    silhouette is exact over all points, or exact within a uniform sample of
    ``silhouette_sample`` users.
    """
    spark = points.sparkSession
    pts = clustering.collapse_points(points, feats)
    fitted = clustering.fit_many(pts, feats, ks, n_starts=n_starts, seed=seed)
    pts.unpersist()
    best = {k: clustering.best_of(fitted, k) for k in ks}
    labelled = clustering.with_labels(points, feats, {k: best[k].centres for k in ks})
    label_cols = [f"cluster_{k}" for k in ks]
    if silhouette_sample is None:
        sil = evaluation.silhouette(labelled, feats, label_cols)
    else:
        sil = evaluation.sampled_silhouette(labelled, feats, label_cols, n=silhouette_sample, seed=seed)
    index = spark.createDataFrame(
        [(i, int(k), float(best[k].inertia)) for i, k in enumerate(ks)], "model int, k int, inertia double"
    )
    scores = index.join(sil, "model").select(
        "k", "inertia", "silhouette", F.col("n_points").alias("silhouette_points")
    )
    return SweepResult(scores=scores, models=best, labelled=labelled)


def _long(labelled: DataFrame, feats: Sequence[str], ks: Sequence[int]) -> DataFrame:
    return labelled.select(
        "user_id",
        *feats,
        F.inline(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"cluster_{k}").alias("cluster")) for k in ks])),
    )


def write_sweep_outputs(
    spark: SparkSession,
    result: SweepResult,
    feats: Sequence[str],
    out: str,
    means=None,
    stds=None,
    anchor=None,
    labelled_points: bool = True,
    profiles: bool = True,
) -> None:
    """Labelled points and profiles per k (CSV, one folder per k) and one model per k."""
    ks = sorted(result.models)
    if labelled_points:
        _long(result.labelled, feats, ks).select("k", "user_id", *feats, "cluster").write.mode(
            "overwrite"
        ).partitionBy("k").option("header", True).csv(f"{out}/labelled_points")
    if profiles:
        prof = evaluation.profile(_long(result.labelled, feats, ks), feats, group=("k", "cluster"))
        prof.write.mode("overwrite").partitionBy("k").option("header", True).csv(f"{out}/profiles")
    trained_at = dt.datetime.now().replace(microsecond=0)
    if list(feats) == RFM_FEATURES:
        tables = [
            model_tables(
                spark,
                k,
                f"rfm_kmeans_k{k}",
                result.models[k].centres,
                tuple(means or (0.0, 0.0, 0.0)),
                tuple(stds or (1.0, 1.0, 1.0)),
                anchor,
                trained_at,
            )
            for k in ks
        ]
        models = reduce(DataFrame.unionByName, [t[0] for t in tables])
        centres = reduce(DataFrame.unionByName, [t[1] for t in tables])
        # One write per table, one folder per k.
        models.write.mode("overwrite").partitionBy("k").parquet(f"{out}/models/models")
        centres.join(models.select("model_id", "k"), "model_id").write.mode("overwrite").partitionBy("k").parquet(
            f"{out}/models/centroids"
        )
    else:
        rows = [(k, cid, [float(v) for v in c]) for k in ks for cid, c in result.models[k].centres]
        spark.createDataFrame(rows, "k int, cluster int, centre array<double>").write.mode("overwrite").partitionBy(
            "k"
        ).parquet(f"{out}/models/centres")


def report_export_checks(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Count the export rows failing each check and log them before training."""
    counts = {r["check"]: r["failing_rows"] for r in etl.metrics_export_validation(spark, data_dir).collect()}
    for check, rows in counts.items():
        log.log(logging.WARNING if rows else logging.INFO, "metrics export check %s: %d failing rows", check, rows)
    return counts


def _export_points(spark: SparkSession, data_dir: str, sample_size: int = TRAIN_SAMPLE):
    """Sampled, z-scored training points from the metrics export, after its checks."""
    report_export_checks(spark, data_dir)
    prepared = etl.rfm_preparation(spark, data_dir)
    matrix = scaling.feature_matrix(prepared, RFM_FEATURES)
    # Exported rows may repeat, so the sampling unit is the whole row and its copy number.
    rows = materialize(scaling.number_copies(matrix), "export_rows")
    sample = scaling.capped_sample(rows, sample_size, SEED, key=("user_id", *RFM_FEATURES, "copy")).drop("copy")
    sample = materialize(sample, "training_sample")
    means, stds = scaling.collect_moments(sample, RFM_FEATURES)
    zs = scaling.standardise(sample, RFM_FEATURES, ddof=1)
    return prepared, sample, materialize(zs, "training_points"), means, stds


def rfm_kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training job on the metrics export: sample, scale, sweep k, write outputs."""
    prepared, sample, zs, means, stds = _export_points(spark, data_dir)
    anchor_date = etl.metrics_export_load(spark, data_dir).agg(F.max("last_purchase_date")).first()[0]
    result = sweep(zs, RFM_FEATURES)
    write_sweep_outputs(spark, result, RFM_FEATURES, run_dir(spark, "rfm_kmeans_sweep"), means, stds, anchor_date)
    n = zs.count()
    return result.scores.select("k", "inertia", "silhouette", F.lit(n).cast("long").alias("n_points"))


def train_scoring_model(spark: SparkSession, data_dir: str, out: str, k: int = 5) -> DataFrame:
    """Fit the scoring model on the metrics export and save it as tables under ``out``.

    Points are the sampled, z-scored export rows; the saved model carries the
    sample's means and deviations and the export's anchor day, so scoring
    jobs can reproduce the training scale.  Returns one row per cluster:
    centre, size among the sampled points and the saved statistics.
    """
    prepared, sample, zs, means, stds = _export_points(spark, data_dir)
    anchor_date = etl.metrics_export_load(spark, data_dir).agg(F.max("last_purchase_date")).first()[0]
    pts = clustering.collapse_points(zs, RFM_FEATURES)
    fitted = clustering.fit_many(pts, RFM_FEATURES, [k], n_starts=N_STARTS, seed=SEED)
    pts.unpersist()
    best = clustering.best_of(fitted, k)
    model_id = new_model_id()
    model, cents = model_tables(
        spark, model_id, f"rfm_kmeans_k{k}", best.centres, means, stds, anchor_date, dt.datetime.now()
    )
    save_model(model, cents, out)
    saved, saved_c = read_saved(spark, out)
    saved = saved.where(F.col("model_id") == model_id)
    sizes = spark.createDataFrame([(cid, int(round(w))) for cid, w in best.sizes.items()], "cluster int, size long")
    return (
        saved_c.join(sizes, "cluster")
        .join(saved, "model_id")
        .select(
            "cluster",
            *RFM_FEATURES,
            "size",
            *[F.col(f"{f}_{s}") for f in RFM_FEATURES for s in ("mean", "std")],
            "anchor_date",
        )
    )


def segment_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the k = 5 scoring model with its scaling statistics and anchor."""
    return train_scoring_model(spark, data_dir, run_dir(spark, "segment_model"))


def rfm_kmeans_sweep_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep over every shop user, no sampling."""
    up = etl.shop_points(spark, data_dir)
    result = sweep(up.points, RFM_FEATURES)
    write_sweep_outputs(
        spark, result, RFM_FEATURES, run_dir(spark, "rfm_kmeans_sweep_all"), up.means, up.stds, up.anchor, profiles=False
    )
    n = up.points.count()
    return result.scores.select("k", "inertia", "silhouette", F.lit(n).cast("long").alias("n_points"))


def events_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events to a stored metrics table, a stored feature table and a sweep."""
    out = run_dir(spark, "events_to_segments")
    metrics_table = f"{out}/user_metrics"
    user_metrics = etl.run_user_metrics_job(spark, etl.table_path(data_dir, etl.SHOP_EVENTS), metrics_table)
    rows = rfm.rfm_features(user_metrics)
    rows.write.mode("overwrite").parquet(f"{out}/rfm")
    stored = spark.read.parquet(f"{out}/rfm")
    matrix = scaling.feature_matrix(stored, RFM_FEATURES)
    sample = materialize(scaling.capped_sample(matrix, TRAIN_SAMPLE, SEED), "training_sample")
    means, stds = scaling.collect_moments(sample, RFM_FEATURES)
    zs = materialize(scaling.standardise(sample, RFM_FEATURES, ddof=1), "training_points")
    anchor_date = user_metrics.agg(F.max("last_purchase_date")).first()[0]
    result = sweep(zs, RFM_FEATURES)
    write_sweep_outputs(spark, result, RFM_FEATURES, out, means, stds, anchor_date, labelled_points=False, profiles=False)
    n = zs.count()
    return result.scores.select("k", "inertia", "silhouette", F.lit(n).cast("long").alias("n_points"))


def nine_feature_kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory sweep: nine population-scaled features, every user."""
    zs = materialize(etl.nine_feature_zscores(spark, data_dir), "nine_feature_points")
    result = sweep(zs, NINE_FEATURES)
    write_sweep_outputs(
        spark, result, NINE_FEATURES, run_dir(spark, "nine_feature_sweep"), labelled_points=False, profiles=False
    )
    n = zs.count()
    return result.scores.select("k", "inertia", "silhouette", F.lit(n).cast("long").alias("n_points"))


def large_scale_kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep over every user with scaling and silhouette estimated on samples."""
    metrics_table = etl.shop_user_metrics(spark, data_dir)
    rows = rfm.rfm_features(metrics_table)
    matrix = materialize(scaling.feature_matrix(rows, RFM_FEATURES), "feature_matrix")
    stats_sample = scaling.capped_sample(matrix, SCALING_SAMPLE, SEED)
    means, stds = scaling.collect_moments(stats_sample, RFM_FEATURES)
    zs = materialize(scaling.standardise_with(matrix, RFM_FEATURES, means, stds), "training_points")
    result = sweep(zs, RFM_FEATURES, silhouette_sample=SILHOUETTE_SAMPLE)
    anchor_date = metrics_table.agg(F.max("last_purchase_date")).first()[0]
    write_sweep_outputs(
        spark, result, RFM_FEATURES, run_dir(spark, "large_scale_sweep"), means, stds, anchor_date,
        labelled_points=False, profiles=False,
    )
    n = zs.count()
    return result.scores.select(
        "k",
        "inertia",
        "silhouette",
        F.lit(n).cast("long").alias("n_points"),
        F.col("silhouette_points").cast("long").alias("silhouette_points"),
    )


def _fit_k5_all_users(spark: SparkSession, data_dir: str):
    up = etl.shop_points(spark, data_dir)
    pts = clustering.collapse_points(up.points, RFM_FEATURES)
    fitted = clustering.fit_many(pts, RFM_FEATURES, [5], n_starts=N_STARTS, seed=SEED)
    pts.unpersist()
    return up, fitted


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k = 5 on every shop user (best of ten starts) and save it as a model table."""
    up, fitted = _fit_k5_all_users(spark, data_dir)
    best = clustering.best_of(fitted, 5)
    model, cents = model_tables(
        spark, new_model_id(), "rfm_kmeans_k5", best.centres, up.means, up.stds, up.anchor, dt.datetime.now()
    )
    save_model(model, cents, run_dir(spark, "kmeans_fit"))
    return spark.createDataFrame(
        [(cid, *c, int(round(best.sizes[cid]))) for cid, c in best.centres],
        "cluster int, recency double, frequency double, monetary double, size long",
    )


def best_numbering(shared: dict[tuple[int, int], int], old: Sequence[int], new: Sequence[int]) -> dict[int, int]:
    """A different old id for each new cluster, so that as many users as possible keep their class.

    ``shared`` counts users by (old id, new id).  Clusters are numbered one
    after the other; of all numberings that use up the same old ids only the
    best goes on, which takes 2 ** clusters steps.
    """
    best: dict[frozenset, tuple[int, dict[int, int]]] = {frozenset(): (0, {})}
    for cluster in new:
        longer: dict[frozenset, tuple[int, dict[int, int]]] = {}
        for used, (kept, numbers) in best.items():
            for number in old:
                if number in used:
                    continue
                total = kept + shared.get((number, cluster), 0)
                if total > longer.get(used | {number}, (-1,))[0]:
                    longer[used | {number}] = (total, numbers | {cluster: number})
        best = longer
    return max(best.values(), key=lambda found: found[0])[1]


def retrain_with_stable_numbers(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Retrain the k = 5 model on all shop users while segments keep their numbers, and save it in the folder ``out``.

    Returns every user's class under the saved model and under the new one.
    """
    saved = scoring.scoring_model(spark, data_dir)
    up, fitted = _fit_k5_all_users(spark, data_dir)
    fresh = clustering.best_of(fitted, 5)
    labelled = clustering.with_labels(up.points, RFM_FEATURES, {"saved": list(saved.centres), "fresh": list(fresh.centres)})
    # At most a row for each pair of clusters.
    shared = {(r[0], r[1]): r[2] for r in labelled.groupBy("cluster_saved", "cluster_fresh").count().collect()}
    numbers = best_numbering(shared, [cid for cid, _ in saved.centres], [cid for cid, _ in fresh.centres])
    centres = sorted((numbers[cid], c) for cid, c in fresh.centres)
    save_model(*model_tables(spark, new_model_id(), scoring.SCORING_MODEL, centres, up.means, up.stds, up.anchor, dt.datetime.now()), out)
    renumbered = F.element_at(F.lit([numbers.get(i, -1) for i in range(max(numbers, default=0) + 1)]), F.col("cluster_fresh") + 1)
    return labelled.select("user_id", F.col("cluster_saved").alias("previous_class"), renumbered.cast("int").alias("client_class"))


def stable_segment_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's old and new class after a retraining that keeps the segments' numbers."""
    return retrain_with_stable_numbers(spark, data_dir, run_dir(spark, "stable_segment_retrain"))


def kmeans_restart_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged inertia of each of the ten k = 5 starts."""
    _, fitted = _fit_k5_all_users(spark, data_dir)
    costs = sorted((s, m.inertia) for (k, s), m in fitted.items())
    best = min(costs, key=lambda t: (t[1], t[0]))[0]
    return spark.createDataFrame(
        [(s, float(c), s == best) for s, c in costs], "start_no int, inertia double, is_best boolean"
    )


def warm_start_kmeans_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lloyd iterations from the saved k = 5 centres on the current users."""
    model = scoring.scoring_model(spark, data_dir)
    pts = clustering.collapse_points(etl.shop_points(spark, data_dir).points, RFM_FEATURES)
    done = clustering.lloyd(pts, RFM_FEATURES, {"k5": list(model.centres)}, WARM_START_MOVES, relocate_empty=False)["k5"]
    pts.unpersist()
    return spark.createDataFrame(
        [(cid, *c, int(round(done.sizes.get(cid, 0.0))), done.moves) for cid, c in done.centres],
        "cluster int, recency double, frequency double, monetary double, size long, iterations int",
    )


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the current users pull the saved k = 5 segments.

    Refits the saved centres on the current users (as
    :func:`warm_start_kmeans_refit`) and reports, per cluster, the distance
    the centre moved, the users labelled with it before and after the refit,
    and the users who left it.  Large shifts or many leavers mean the saved
    model no longer describes the customer base.
    """
    model = scoring.scoring_model(spark, data_dir)
    up = etl.shop_points(spark, data_dir)
    pts = clustering.collapse_points(up.points, RFM_FEATURES)
    refit = clustering.lloyd(pts, RFM_FEATURES, {"k5": list(model.centres)}, WARM_START_MOVES, relocate_empty=False)["k5"]
    pts.unpersist()
    labelled = clustering.with_labels(
        up.points, RFM_FEATURES, {"saved": list(model.centres), "refit": list(refit.centres)}
    )
    counts = labelled.groupBy(F.col("cluster_saved").alias("cluster")).agg(
        F.count(F.lit(1)).alias("saved_users"),
        F.count_if(F.col("cluster_refit") != F.col("cluster_saved")).alias("moved_out"),
    )
    after = labelled.groupBy(F.col("cluster_refit").alias("cluster")).agg(F.count(F.lit(1)).alias("refit_users"))
    new = dict(refit.centres)
    shifts = spark.createDataFrame(
        [
            (cid, float(sum((a - b) ** 2 for a, b in zip(c, new[cid])) ** 0.5), refit.moves)
            for cid, c in model.centres
        ],
        "cluster int, shift double, iterations int",
    )
    return (
        shifts.join(counts, "cluster", "left")
        .join(after, "cluster", "left")
        .select(
            "cluster",
            "shift",
            F.coalesce("saved_users", F.lit(0)).cast("long").alias("saved_users"),
            F.coalesce("refit_users", F.lit(0)).cast("long").alias("refit_users"),
            F.coalesce("moved_out", F.lit(0)).cast("long").alias("moved_out"),
            "iterations",
        )
    )
