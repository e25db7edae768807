"""Reports on saved segmentations: sizes, profiles, inertia and silhouettes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.operators import clustering, evaluation
from shopseg.plans import etl, scoring
from shopseg.schemas import RFM_FEATURES
from shopseg.sources.models import SegmentModel
from shopseg.sources.tables import run_dir


def _labelled_by_model(pts: DataFrame, models: list[SegmentModel]) -> DataFrame:
    """Users' z-scores with one label column per saved model."""
    return clustering.with_labels(pts, RFM_FEATURES, {m.model_id: list(m.centres) for m in models})


def _long_labels(labelled: DataFrame, models: list[SegmentModel]) -> DataFrame:
    """One row per (model, user): k, features, cluster and squared distance."""
    per_model = []
    for m in models:
        cents = {cid: c for cid, c in m.centres}
        lab = F.col(f"cluster_{m.model_id}")
        d2 = F.lit(0.0)
        for j, f in enumerate(RFM_FEATURES):
            cj = F.element_at(F.array(*[F.lit(cents[c][j]) for c in sorted(cents)]), lab + 1)
            d2 = d2 + (F.col(f) - cj) * (F.col(f) - cj)
        per_model.append(
            F.struct(
                F.lit(m.model_id).cast("long").alias("model_id"),
                F.lit(m.k).alias("k"),
                lab.alias("cluster"),
                d2.alias("d2"),
            )
        )
    return labelled.select("user_id", *RFM_FEATURES, F.inline(F.array(*per_model)))


def labelled_points(spark: SparkSession, data_dir: str, pts: DataFrame | None = None) -> DataFrame:
    """One row per (saved model, user): k, z-scores, cluster and squared distance."""
    models = scoring.saved_models(spark, data_dir)
    if pts is None:
        pts = scoring.shop_user_points(spark, data_dir)
    return _long_labels(_labelled_by_model(pts, models), models)


def labelled_points_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's z-scores and cluster under each saved model, one CSV folder per k."""
    path = f"{run_dir(spark, 'labelled_points')}/points"
    rows = labelled_points(spark, data_dir).select("k", "user_id", *RFM_FEATURES, "cluster")
    rows.write.mode("overwrite").partitionBy("k").option("header", True).csv(path)
    back = spark.read.schema(
        "user_id long, recency double, frequency double, monetary double, cluster int, k int"
    ).option("header", True).csv(path)
    return back.select("k", "user_id", *RFM_FEATURES, "cluster")


def cluster_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of every saved model's clusters, one CSV folder per k."""
    path = f"{run_dir(spark, 'cluster_profiles')}/profiles"
    prof = evaluation.profile(labelled_points(spark, data_dir), RFM_FEATURES, group=("k", "cluster"))
    prof.write.mode("overwrite").partitionBy("k").option("header", True).csv(path)
    cols = ", ".join(f"{f}_mean double, {f}_median double, {f}_count long" for f in RFM_FEATURES)
    back = spark.read.schema(f"cluster int, {cols}, k int").option("header", True).csv(path)
    return back.select("k", "cluster", *[c for c in back.columns if c not in ("k", "cluster")])


def fixed_model_inertia(spark: SparkSession, data_dir: str, pts: DataFrame | None = None) -> DataFrame:
    pts = labelled_points(spark, data_dir, pts)
    return pts.groupBy("model_id", "k").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("d2").alias("inertia")
    )


def segment_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per cluster of every saved model, empty clusters included."""
    models = scoring.saved_models(spark, data_dir)
    pts = scoring.shop_user_points(spark, data_dir)
    counts = labelled_points(spark, data_dir, pts).groupBy("model_id", "cluster").agg(F.count(F.lit(1)).alias("users"))
    clusters = spark.createDataFrame(
        [(m.model_id, m.k, cid) for m in models for cid, _ in m.centres], "model_id long, k int, cluster int"
    )
    users = F.coalesce("users", F.lit(0)).cast("long")
    sized = clusters.join(counts, ["model_id", "cluster"], "left").select(
        "model_id", "k", "cluster", users.alias("users"), pts.agg(F.count(F.lit(1))).scalar().alias("total")
    )
    return sized.select(
        "model_id",
        "k",
        "cluster",
        "users",
        F.when(F.col("total") > 0, F.col("users") / F.col("total")).otherwise(F.lit(0.0)).alias("share"),
    )


def _k5_labelled(spark: SparkSession, data_dir: str, pts: DataFrame | None = None) -> DataFrame:
    model = scoring.scoring_model(spark, data_dir)
    if pts is None:
        pts = scoring.shop_user_points(spark, data_dir)
    return evaluation.label_points(pts, RFM_FEATURES, list(model.centres))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.profile(_k5_labelled(spark, data_dir), RFM_FEATURES)


def approx_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.profile(_k5_labelled(spark, data_dir), RFM_FEATURES, approx=True)


def cluster_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.feature_means(_k5_labelled(spark, data_dir), RFM_FEATURES)


def exact_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = _k5_labelled(spark, data_dir)
    return evaluation.silhouette(lab, RFM_FEATURES, ["cluster"]).select("n_points", "silhouette")


def sampled_silhouette(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    lab = _k5_labelled(spark, data_dir)
    return evaluation.sampled_silhouette(lab, RFM_FEATURES, ["cluster"], n=n, seed=seed).select(
        "n_points", "silhouette"
    )


def fixed_model_elbow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and exact silhouette of every saved model on the current users."""
    models = scoring.saved_models(spark, data_dir)
    pts = scoring.shop_user_points(spark, data_dir)
    labelled = _labelled_by_model(pts, models)
    sil = evaluation.silhouette(labelled, RFM_FEATURES, [f"cluster_{m.model_id}" for m in models])
    index = spark.createDataFrame(
        [(i, m.model_id, m.k) for i, m in enumerate(models)], "model int, model_id long, k int"
    )
    inertia = fixed_model_inertia(spark, data_dir, pts).select("model_id", "inertia")
    return index.join(sil, "model").join(inertia, "model_id").select("model_id", "k", "inertia", "silhouette")


def segment_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, buyers, spend, frequency and recency per k = 5 segment, in business units."""
    model = scoring.scoring_model(spark, data_dir)
    up = etl.shop_points(spark, data_dir)
    rows = up.rows
    labels = _k5_labelled(spark, data_dir, up.points).select("user_id", "cluster")
    joined = rows.join(labels, "user_id")
    stats = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("frequency") > 0).alias("buyers"),
        F.sum("monetary").alias("total_monetary"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("recency").alias("avg_recency"),
    )
    ids = spark.createDataFrame([(cid,) for cid, _ in model.centres], "cluster int")
    return ids.join(stats, "cluster", "left").select(
        "cluster",
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.coalesce("total_monetary", F.lit(0.0)).alias("total_monetary"),
        "avg_frequency",
        "avg_recency",
    )


def new_client_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    model = scoring.scoring_model(spark, data_dir)
    train = scoring.nearest_centroid_assignment(spark, data_dir).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("training_users")
    )
    new = scoring.new_client_scoring(spark, data_dir).groupBy(F.col("client_class").alias("cluster")).agg(
        F.count(F.lit(1)).alias("new_clients")
    )
    ids = spark.createDataFrame([(cid,) for cid, _ in model.centres], "cluster int")
    t = F.coalesce("training_users", F.lit(0)).cast("long")
    n = F.coalesce("new_clients", F.lit(0)).cast("long")
    joined = ids.join(train, "cluster", "left").join(new, "cluster", "left").select(
        "cluster", t.alias("training_users"), n.alias("new_clients")
    )
    # Five rows: the totals are a window over the whole (tiny) table.
    everything = Window.partitionBy()
    with_totals = joined.select(
        "*",
        F.sum("training_users").over(everything).alias("t_all"),
        F.sum("new_clients").over(everything).alias("n_all"),
    )
    return with_totals.select(
        "cluster",
        "training_users",
        F.when(F.col("t_all") > 0, F.col("training_users") / F.col("t_all")).otherwise(F.lit(0.0)).alias("training_share"),
        "new_clients",
        F.when(F.col("n_all") > 0, F.col("new_clients") / F.col("n_all")).otherwise(F.lit(0.0)).alias("new_share"),
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    old = scoring.nearest_centroid_assignment(spark, data_dir).select("user_id", F.col("cluster").alias("from_cluster"))
    new = scoring.new_client_scoring(spark, data_dir).select("user_id", F.col("client_class").alias("to_cluster"))
    return old.join(new, "user_id").groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("users"))
