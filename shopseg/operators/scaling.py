"""Feature matrices, their moments, z-scores and the capped training sample.

Scaling statistics are global aggregates expressed as scalar subqueries: the
mean and deviations of every feature come from one partial-then-final
aggregate that Spark runs once and inlines into the projection.  Z-scoring
a billion users is therefore a single narrow projection, with no join and
no shuffle of user rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.functions.columns import seeded_uniform, zscore
from shopseg.schemas import RFM_FEATURES

DEFAULT_SEED = 42
DEFAULT_SAMPLE_SIZE = 100_000


def feature_matrix(df: DataFrame, features: Sequence[str] = RFM_FEATURES, key: str = "user_id") -> DataFrame:
    """``key`` plus the features as doubles, missing values as 0."""
    return df.select(key, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])


def feature_moments(matrix: DataFrame, features: Sequence[str] = RFM_FEATURES) -> DataFrame:
    """One row per feature: n, mean, sample and population standard deviation."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        aggs += [
            F.avg(f).alias(f"{f}__mean"),
            F.stddev_samp(f).alias(f"{f}__samp"),
            F.stddev_pop(f).alias(f"{f}__pop"),
        ]
    one = matrix.agg(*aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col("n").alias("n"),
                        F.col(f"{f}__mean").alias("mean"),
                        F.col(f"{f}__samp").alias("stddev_samp"),
                        F.col(f"{f}__pop").alias("stddev_pop"),
                    )
                    for f in features
                ]
            )
        )
    )


def moment_stats(stats_from: DataFrame, features: Sequence[str], ddof: int = 1) -> Column:
    """A scalar subquery: one struct with ``m<j>`` (mean) and ``s<j>`` (deviation) per feature.

    All statistics come from a single aggregate, so their input is
    evaluated once however many features there are.
    """
    dev = F.stddev_samp if ddof == 1 else F.stddev_pop
    aggs = []
    for j, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{j}"), dev(f).alias(f"s{j}")]
    fields = [F.col(c) for j in range(len(features)) for c in (f"m{j}", f"s{j}")]
    return stats_from.agg(*aggs).select(F.struct(*fields).alias("stats")).scalar()


def standardise(
    matrix: DataFrame,
    features: Sequence[str] = RFM_FEATURES,
    ddof: int = 1,
    stats_from: DataFrame | None = None,
    key: str = "user_id",
) -> DataFrame:
    """Z-score each feature with the mean and deviation of ``stats_from``.

    ``stats_from`` defaults to ``matrix`` itself; pass a sample to estimate
    the statistics cheaply and apply them to every row.  ``ddof=1`` divides
    by n - 1 (as training and scoring do), ``ddof=0`` by n.  An undefined
    score (a single row, a constant feature) is 0.  The statistics are
    attached once as a column and then referenced, so Spark runs their
    subquery once.
    """
    source = matrix if stats_from is None else stats_from
    attached = matrix.select(key, *features, moment_stats(source, features, ddof).alias("_stats"))
    return attached.select(
        key,
        *[zscore(F.col(f), F.col("_stats").getField(f"m{j}"), F.col("_stats").getField(f"s{j}")).alias(f) for j, f in enumerate(features)],
    )


def standardise_with(
    matrix: DataFrame,
    features: Sequence[str],
    means: Sequence[float | None],
    stds: Sequence[float | None],
    key: str = "user_id",
) -> DataFrame:
    """Z-score each feature with fixed statistics (a saved model's, or collected ones)."""

    def lit(v):
        return F.lit(None).cast("double") if v is None else F.lit(float(v))

    return matrix.select(
        key,
        *[zscore(F.col(f), lit(m), lit(s)).alias(f) for f, m, s in zip(features, means, stds)],
    )


def collect_moments(matrix: DataFrame, features: Sequence[str], ddof: int = 1) -> tuple[tuple, tuple]:
    """Means and deviations of the features as Python numbers (one aggregate row)."""
    dev = F.stddev_samp if ddof == 1 else F.stddev_pop
    row = matrix.agg(
        *[F.avg(f).alias(f"m{j}") for j, f in enumerate(features)],
        *[dev(f).alias(f"s{j}") for j, f in enumerate(features)],
    ).first()
    return tuple(row[f"m{j}"] for j in range(len(features))), tuple(row[f"s{j}"] for j in range(len(features)))


def number_copies(df: DataFrame, name: str = "copy") -> DataFrame:
    """Every row of ``df`` with a number, from 1, that tells it from rows equal to it.

    Equal rows are counted before the shuffle and written out again from
    their count, so a row with very many copies is no burden to one task.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("int").alias(name))
    return counted.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col(name))).alias(name))


def capped_sample(
    df: DataFrame,
    n: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement.

    Each row draws a number from a hash of the seed and its key, so the
    choice is reproducible and does not depend on partitioning.  Rows with
    equal keys are chosen together; see :func:`number_copies`.  Instead of
    a global top-n over everything (which funnels n rows per partition into
    one task), rows are first pre-filtered with a threshold that keeps
    slightly more than n in expectation; only those few are ordered.  When
    the pre-filter happens to keep fewer than n rows the exact global
    ordering is used instead.
    """
    key_cols = [F.col(k) for k in key]
    drawn = df.withColumn("_draw", seeded_uniform(seed, *key_cols))
    total = df.count()
    if total <= n:
        return df
    margin = n + 8.0 * math.sqrt(n) + 64.0
    frac = min(1.0, margin / total)
    candidates = drawn.where(F.col("_draw") <= F.lit(frac))
    if frac < 1.0 and candidates.count() < n:
        candidates = drawn
    order = [F.col("_draw")] + key_cols
    return candidates.orderBy(*order).limit(n).drop("_draw")
