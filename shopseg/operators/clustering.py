"""K-means segmentation as Spark jobs.

Points are first collapsed into distinct feature vectors with a weight (the
number of users sharing it).  This is exact for k-means and for the
silhouette, and it matters: most users never buy, so they all share one
point.

Many models are trained at once.  A sweep over k = 2..10 with ten starts is
90 models; each Lloyd iteration compares every point with the centres of
every still-running model, in NumPy over the partition's own points, and
emits one row of sums per (partition, model, cluster).  Only the centres, at
most ``sum(k)`` rows, come back to the driver.  A model stops
when an assignment pass moves no point, so every result is a true fixed
point: each point is nearest its own centre and each centre is the mean of
its points.

Initial centres are drawn with k-means++ (D^2 weighting).  Each draw uses
the exponential-key method: a point gets the key ``-ln(u) / weight`` with
``u`` a hash of the seed, the step and the point's coordinates, and the
smallest key wins.  Draws are therefore reproducible and independent of
partitioning, and a draw is one grouped aggregate with a ``min_by``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.functions.columns import centre_sets_json, nearest_centre, nearest_per_model, seeded_uniform
from shopseg.sources.tables import materialize

Centres = list[tuple[int, tuple[float, ...]]]

log = logging.getLogger(__name__)

#: Passes without a lower inertia after which a fit ends though it still moves points.
MOST_STALLED = 20


@dataclass
class KMeansModel:
    """A fitted (or refitted) model; centres are renumbered when fitting."""

    key: object
    k: int
    centres: Centres
    sizes: dict[int, float]
    inertia: float
    moves: int
    converged: bool
    start: int = 0
    seed: int = 0
    history: list = field(default_factory=list)


def collapse_points(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct feature vectors with their weight and a point id.

    The result is written as a table in the shared folder, which fixes the
    point ids and cuts the lineage back to the raw events: the many passes
    that follow never recompute the ETL, even after an executor loss.
    """
    pts = matrix.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("w"))
    pts = pts.withColumn("pid", F.monotonically_increasing_id())
    stored = materialize(pts, "kmeans_points")
    # Every pass re-reads the points: spread them over the cores once and
    # keep them cached.  A lost block is re-read from the written table.
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return stored.repartition(cores).persist()


def _feature_cols(features: Sequence[str]):
    return [F.col(f) for f in features]


def assign(features: Sequence[str], centres: Centres):
    """Struct (d2, cluster) of the nearest centre, ties to the lower id."""
    return nearest_centre(_feature_cols(features), centres)


def kmeans_pp_init(
    points: DataFrame,
    features: Sequence[str],
    specs: Sequence[tuple[object, int, int]],
) -> dict[object, Centres]:
    """k-means++ starting centres for many models at once.

    ``specs`` holds ``(model key, k, seed)``.  Step s draws the s-th centre
    of every model that still needs one: the first uniformly by weight, the
    next ones with probability proportional to weight x squared distance to
    the nearest centre drawn so far.  A model with fewer distinct points
    than k ends with fewer centres.
    """
    chosen: dict[object, list[tuple[float, ...]]] = {key: [] for key, _, _ in specs}
    exhausted: set = set()
    seeds = {key: seed for key, _, seed in specs}
    ks = {key: k for key, k, _ in specs}
    keys = list(chosen)
    index = {key: i for i, key in enumerate(keys)}
    feats = _feature_cols(features)
    max_k = max((k for _, k, _ in specs), default=0)
    for step in range(max_k):
        need = [key for key in keys if key not in exhausted and len(chosen[key]) == step and step < ks[key]]
        if not need:
            break
        sets = centre_sets_json([(index[key], [(i, c) for i, c in enumerate(chosen[key])], []) for key in need])
        seed_of = F.expr("array(" + ", ".join(str(int(seeds[key])) for key in need) + ")")
        per = F.inline(
            F.arrays_zip(nearest_per_model(features, sets).alias("near"), seed_of.alias("seed"))
        )
        rows = points.select("pid", "w", *feats, per)
        d2 = F.coalesce(F.col("near.now.d2"), F.lit(1.0))
        weight = F.col("w") * d2
        u = seeded_uniform(0, F.col("seed"), F.lit(step), *feats)
        rows = rows.select(
            *feats, F.col("near.m").alias("m"), F.when(weight > 0, -F.log(u) / weight).alias("key")
        ).where(F.col("key").isNotNull())
        # Keys are distinct per distinct point, so every min_by picks the same row.
        picks = rows.groupBy("m").agg(*[F.min_by(f, "key").alias(f"x{j}") for j, f in enumerate(features)])
        coords = {keys[r["m"]]: tuple(float(r[f"x{j}"]) for j in range(len(features))) for r in picks.collect()}
        got = {key: key for key in coords}
        for key in need:
            if key in got:
                chosen[key].append(coords[key])
            else:
                exhausted.add(key)
    return {key: [(i, c) for i, c in enumerate(v)] for key, v in chosen.items()}


def _means(stats: dict[int, dict], old: Centres, dims: int) -> Centres:
    out = []
    for cid, coords in old:
        s = stats.get(cid)
        if s and s["w"] > 0:
            out.append((cid, tuple(s["sum"][j] / s["w"] for j in range(dims))))
        else:
            out.append((cid, coords))  # a centre without points stays put
    return out


def _farthest_point(points: DataFrame, features: Sequence[str], centres: Centres):
    d2 = assign(features, centres)["d2"]
    row = points.select(*features, d2.alias("d2")).orderBy(F.col("d2").desc(), *features).first()
    if row is None or row["d2"] <= 0:
        return None
    return tuple(float(row[f]) for f in features)


def _sums(dims: int) -> list[str]:
    """What a pass adds up for each cluster: weight, coordinates, squared distances, and the weight of points that moved."""
    return ["w", *[f"s{j}" for j in range(dims)], "sse", "moved"]


def _partial_sums(dims: int, models: Sequence[tuple[int, Centres, Centres | None]]):
    """Sums for each cluster of each model (its number, its centres, and those before) over one partition of weighted points."""
    arrays = [(m, *(np.array([x for _, x in sorted(cs)]) if cs else None for cs in (now, before))) for m, now, before in models]
    ids = {m: [cid for cid, _ in sorted(now)] for m, now, _ in models}

    def nearest(columns: list[np.ndarray], centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squared = sum((columns[j][:, None] - centres[:, j]) ** 2 for j in range(dims))
        at = squared.argmin(1)  # ties go to the lower id
        return at, squared[np.arange(len(at)), at]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {m: np.zeros((len(ids[m]), dims + 3)) for m in ids}
        for batch in batches:
            w, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for m, now, before in arrays:
                at, squared = nearest(columns, now)
                moved = w if before is None else w * (nearest(columns, before)[0] != at)
                for i, values in enumerate([w, *(w * x for x in columns), w * squared, moved]):
                    totals[m][:, i] += np.bincount(at, values, len(now))
        rows = [(m, cid, *sums) for m, total in totals.items() for cid, sums in zip(ids[m], total.tolist()) if sums[0] > 0]
        columns = list(zip(*rows)) or [()] * (dims + 5)
        kinds = [pa.int32(), pa.int32(), *[pa.float64()] * (dims + 3)]
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["m", "c", *_sums(dims)])

    return run


def lloyd(
    points: DataFrame,
    features: Sequence[str],
    starts: dict[object, Centres],
    max_moves: int | None = None,
    relocate_empty: bool = True,
) -> dict[object, KMeansModel]:
    """Run Lloyd iterations for many models at once until each is a fixed point.

    One pass assigns every point under the current centres of every running
    model (and, to detect change, under the previous centres), and
    aggregates weights, coordinate sums, squared distances and the weight of
    moved points per (model, cluster).  A model stops when a pass moves no
    point, or after ``max_moves`` centre moves if that is given.  A model
    whose inertia stops falling before its points rest ends there, not ``converged``.  With ``relocate_empty``,
    a cluster left without points at convergence is restarted at the point
    farthest from its centre, so a model keeps k non-empty clusters whenever
    there are at least k distinct points.
    """
    feats = _feature_cols(features)
    dims = len(features)
    keys = list(starts)
    index = {key: i for i, key in enumerate(keys)}
    state = {key: {"prev": None, "cur": list(starts[key]), "moves": 0, "least": float("inf"), "stalled": 0} for key in keys}
    done: dict[object, KMeansModel] = {}
    for key in keys:
        if not starts[key]:  # no points to start from: nothing to fit
            done[key] = KMeansModel(key=key, k=0, centres=[], sizes={}, inertia=0.0, moves=0, converged=True)
    while len(done) < len(keys):
        running = [key for key in keys if key not in done]
        now = [(index[key], state[key]["cur"], state[key]["prev"]) for key in running]
        partial = points.select("w", *feats).mapInArrow(_partial_sums(dims, now), f"m int, c int, {', '.join(f'{name} double' for name in _sums(dims))}")
        agg = partial.groupBy("m", "c").agg(*[F.sum(name).alias(name) for name in _sums(dims)])
        per_model: dict[object, dict[int, dict]] = {key: {} for key in running}
        for r in agg.collect():
            per_model[keys[r["m"]]][r["c"]] = {
                "w": r["w"],
                "sum": [r[f"s{j}"] for j in range(dims)],
                "sse": r["sse"],
                "moved": r["moved"],
            }
        for key in running:
            st = state[key]
            stats = per_model[key]
            moved = sum(s["moved"] for s in stats.values())
            stable = st["prev"] is not None and moved == 0
            inertia = sum(s["sse"] for s in stats.values())
            st["stalled"] = 0 if inertia < st["least"] else st["stalled"] + 1
            st["least"] = min(inertia, st["least"])
            given_up = st["stalled"] > MOST_STALLED and not stable
            if given_up:  # rounding moves a point between centres that are equally near
                log.warning("k-means %s: points still move, but inertia no longer falls", key)
            if stable or given_up or max_moves is not None and st["moves"] >= max_moves:
                empty = [cid for cid, _ in st["cur"] if cid not in stats]
                if stable and relocate_empty and empty:
                    far = _farthest_point(points, features, st["cur"])
                    if far is not None:
                        st["prev"] = list(st["cur"])
                        st["cur"] = [(cid, far if cid == empty[0] else c) for cid, c in st["cur"]]
                        st["moves"] += 1
                        continue
                done[key] = KMeansModel(
                    key=key,
                    k=len(st["cur"]),
                    centres=list(st["cur"]),
                    sizes={cid: stats[cid]["w"] if cid in stats else 0.0 for cid, _ in st["cur"]},
                    inertia=float(sum(s["sse"] for s in stats.values())),
                    moves=st["moves"],
                    converged=stable,
                )
                continue
            st["prev"] = list(st["cur"])
            st["cur"] = _means(stats, st["cur"], dims)
            st["moves"] += 1
    return done


def renumber(model: KMeansModel) -> KMeansModel:
    """Number clusters by ascending centre (first feature, then the next ...).

    Cluster ids of k-means are arbitrary; this makes them reproducible.
    Empty clusters are dropped.
    """
    live = [(cid, c) for cid, c in model.centres if model.sizes.get(cid, 0) > 0]
    order = sorted(live, key=lambda t: t[1])
    mapping = {old: new for new, (old, _) in enumerate(order)}
    return KMeansModel(
        key=model.key,
        k=len(order),
        centres=[(mapping[old], c) for old, c in order],
        sizes={mapping[old]: model.sizes[old] for old, _ in order},
        inertia=model.inertia,
        moves=model.moves,
        converged=model.converged,
        start=model.start,
        seed=model.seed,
    )


def settle(points: DataFrame, features: Sequence[str], fitted: dict[object, KMeansModel]) -> dict[object, KMeansModel]:
    """Renumber fitted models and keep them fixed points.

    A point as near to one centre as to another belongs to the lower id, so
    new numbers may move it.  Fitting goes on from the renumbered centres
    until they are in order; it ends, as every move lowers the inertia.
    """
    settled, todo = {}, fitted
    while todo:
        ordered = {key: renumber(m) for key, m in todo.items()}
        settled |= ordered
        again = {key: m.centres for key, m in ordered.items() if m.centres != todo[key].centres}
        todo = lloyd(points, features, again)
        for key, m in todo.items():
            m.moves += ordered[key].moves
    return settled


def start_seed(seed: int, k: int, start: int) -> int:
    """The seed of one start of one k, derived from the job's seed."""
    return (seed * 1_000_003 + k * 1_009 + start) % (1 << 31)


def fit_many(
    points: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    n_starts: int = 10,
    seed: int = 42,
) -> dict[tuple[int, int], KMeansModel]:
    """Fit every (k, start) pair: k-means++ starts, then Lloyd to a fixed point; the best start of each k has its clusters in order.

    ``points`` must be collapsed (see :func:`collapse_points`).  Keys of the
    result are ``(k, start)`` with start counted from 1.
    """
    specs = [((k, s), k, start_seed(seed, k, s)) for k in ks for s in range(1, n_starts + 1)]
    init = kmeans_pp_init(points, features, specs)
    fitted = lloyd(points, features, init)
    best = [min((m.inertia, s, key) for key, m in fitted.items() for s in [key[1]] if key[0] == k)[2] for k in ks]
    fitted |= settle(points, features, {key: fitted[key] for key in best})
    out = {}
    for (k, s), m in fitted.items():
        m.start = s
        m.seed = start_seed(seed, k, s)
        out[(k, s)] = m
    return out


def best_of(models: dict[tuple[int, int], KMeansModel], k: int) -> KMeansModel:
    """The start of ``k`` with the lowest inertia (lowest start on ties), renumbered."""
    cands = sorted((m.inertia, s, m) for (kk, s), m in models.items() if kk == k)
    best = cands[0][2]
    out = renumber(best)
    out.key = k
    return out


def with_labels(df: DataFrame, features: Sequence[str], models: dict[object, Centres], prefix: str = "cluster_") -> DataFrame:
    """Add one nearest-centre label column per model, named ``prefix + key``.

    All models are evaluated by one array expression; ties go to the lower id.
    """
    keys = list(models)
    sets = centre_sets_json([(i, models[key], []) for i, key in enumerate(keys)])
    tmp = df.withColumn("_near", nearest_per_model(features, sets))
    return tmp.select(
        *df.columns, *[F.col("_near")[i]["now"]["c"].alias(f"{prefix}{key}") for i, key in enumerate(keys)]
    )
