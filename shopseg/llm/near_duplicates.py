"""Link documents whose word shingles are nearly the same.

1. Each text becomes a set of shingles (runs of five words) and a MinHash
   signature.  Texts with the same words are one text from here on.
2. Texts that agree on a band of the signature are candidates.  Bands with
   the same members count once.
3. Candidates' signatures are compared a few values at a time.  A pair is
   dropped as soon as the posterior probability that its similarity reaches
   the threshold is below ``TOLERANCE``.
4. Texts connected by what is left are compared exactly, all with all.

Large groups are compared in cells, and each cell reports a row for each
text, never for each pair, so groups of thousands of near copies cost no
more rows than their members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.llm.cells import compare_cells, in_cells, roots
from shopseg.llm.components import components
from shopseg.llm.joins import counted
from shopseg.sources.tables import materialize

SHINGLE = 5
THRESHOLD = 0.8
#: MinHash values, and how many make a band: at the threshold, a pair shares no band once in 20 million pairs.
VALUES, BAND = 128, 4
#: Values compared between two looks at the posterior.
STEP = 16
TOLERANCE = 1e-6

_RANDOM = np.random.default_rng(1)
_FACTORS = _RANDOM.integers(0, 1 << 32, VALUES, np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, VALUES, np.uint32)
_PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


class Shingler:
    """Turns texts into sets of 32-bit shingle hashes; remembers the hashes of words."""

    REMEMBERED = 200_000

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def learn(self, word: str) -> int:
        if len(self.known) >= self.REMEMBERED:
            self.known.clear()
        self.known[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, words: list[str]) -> np.ndarray:
        """The distinct shingles; fewer than five words make one shingle, none make none."""
        if len(words) < SHINGLE:
            return np.array([xxhash.xxh32_intdigest(" ".join(words))] if words else [], np.uint32)
        known, learn = self.known.get, self.learn
        hashed = np.array([known(w) or learn(w) for w in words], np.uint64)
        n = len(words) - SHINGLE + 1
        mixed = np.zeros(n, np.uint64)
        for i in range(SHINGLE):
            mixed = (mixed ^ hashed[i : i + n]) * _PRIMES[i]
            mixed ^= mixed >> np.uint64(29)
        return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


def _words(text: str | None) -> list[str]:
    return text.lower().split() if text else []


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``VALUES`` hash functions over ``shingles``."""
    least = np.full(VALUES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 1024):
        part = shingles[at : at + 1024]
        part = part ^ (part >> np.uint32(15))
        least = np.minimum(least, (part[:, None] * _FACTORS + _OFFSETS).min(0))
    return least


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        for at in range(0, batch.num_rows, 1_000):
            part = batch.slice(at, 1_000)
            digests, signatures, bands = [], [], []
            for text in part.column(2):
                words = _words(text.as_py())
                found = shingler.shingles(words)
                if not len(found):
                    digests.append(None)
                    signatures.append(None)
                    bands.append(None)
                    continue
                signed = signature(found)
                digests.append(xxhash.xxh3_128_digest(" ".join(words)))
                signatures.append(signed.astype("<u2").tobytes())
                bands.append([xxhash.xxh3_64_intdigest(b, i) - (1 << 63) for i, b in enumerate(map(bytes, signed.reshape(-1, BAND)))])
            yield pa.record_batch(
                [part.column(0), part.column(1), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["key", "content", "digest", "signature", "bands"],
            )


def least_matches() -> dict[int, int]:
    """How many of the first n values must match for a pair to stay, by n.

    With every similarity equally likely beforehand, the posterior
    probability of at least ``THRESHOLD`` after m matches of n is that of at
    most m successes in n + 1 draws with the probability ``THRESHOLD``.
    """
    least = {}
    for n in range(STEP, VALUES + 1, STEP):
        reached, m = 0.0, -1
        while reached < TOLERANCE:
            m += 1
            reached += comb(n + 1, m) * THRESHOLD**m * (1 - THRESHOLD) ** (n + 1 - m)
        least[n] = m
    return least


def prune(signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The ``pairs`` of rows of ``signatures`` that may reach the threshold."""
    matches = np.zeros(pairs.shape[1], np.int64)
    for n, least in least_matches().items():
        values = signatures[:, n - STEP : n]
        matches = matches + (values[pairs[0]] == values[pairs[1]]).sum(1)
        pairs, matches = pairs[:, matches >= least], matches[matches >= least]
    return pairs


def _connect_candidates(cell: pa.Table, pairs: np.ndarray) -> dict:
    signatures = np.frombuffer(b"".join(cell.column("signature").to_pylist()), "<u2").reshape(-1, VALUES)
    ids, root = cell.column("id").to_numpy(), roots(len(cell), prune(signatures, pairs))
    joined = root != np.arange(len(root))
    return {"a": ids[joined], "b": ids[root[joined]]}


def _count_links(cell: pa.Table, pairs: np.ndarray) -> dict:
    """Exact similarities: what all texts of the cell share is counted once, the rest one text against the others."""
    sets = cell.column("shingles").combine_chunks()
    lengths = np.diff(sets.offsets.to_numpy())
    _, names, common = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(cell)), lengths)
    shared = common == len(cell)
    own = ~shared[names]
    names, owners = names[own], owners[own]
    starts = np.searchsorted(owners, np.arange(len(cell) + 1))
    copies, links, kept = cell.column("copies").to_numpy(), np.zeros(len(cell), np.int64), []
    order = np.argsort(pairs[0], kind="stable")
    firsts, cuts = np.unique(pairs[0][order], return_index=True)
    marked = np.zeros(len(common), bool)
    for first, seconds in zip(firsts.tolist(), np.split(pairs[1][order], cuts[1:])):
        mine = names[starts[first] : starts[first + 1]]
        marked[mine] = True
        sums = np.concatenate([[0], np.cumsum(marked[names])])
        marked[mine] = False
        both = sums[starts[seconds + 1]] - sums[starts[seconds]] + shared.sum()
        near = seconds[both >= THRESHOLD * (lengths[first] + lengths[seconds] - both) - 1e-9]
        links[first] += copies[near].sum()
        links[near] += copies[first]
        kept.append(np.stack([np.full(len(near), first), near]))
    root, ids = roots(len(cell), np.concatenate(kept, 1)), cell.column("id").to_numpy()
    linked = links > 0
    return {"a": ids[linked], "b": ids[root[linked]], "links": links[linked]}


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        for at in range(0, batch.num_rows, 1_000):
            words = [_words(t.as_py()) for t in batch.column(0).slice(at, 1_000)]
            yield pa.record_batch(
                [
                    pa.array([xxhash.xxh3_128_digest(" ".join(w)) if w else None for w in words], pa.binary()),
                    pa.array([shingler.shingles(w).view(np.int32) for w in words], pa.list_(pa.int32())),
                ],
                ["digest", "shingles"],
            )


def link_near_duplicates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The class of near duplicates of each row of ``docs``, and its number of links.

    A link joins two rows whose shingle sets have a Jaccard similarity of at
    least ``THRESHOLD``; words are compared in lower case.  A class is what
    links connect.  Returns the key, ``content`` (a digest of the text),
    ``class_id`` (the smallest key in the class), ``class_text`` (the smallest
    digest of words in the class, which tells classes apart where keys are null
    or repeated) and ``n_links``.  Null texts and texts without words have no links
    and are classes of their own, without ``class_text``; repeated rows are links of each other.
    """
    kind = docs.schema[key].dataType.simpleString()
    signed = materialize(
        docs.select(F.col(key).alias("key"), F.md5(text), F.col(text)).mapInArrow(
            _sign, f"key {kind}, content string, digest binary, signature binary, bands array<long>"
        ),
        "signatures",
    )
    texts = materialize(
        signed.where("digest is not null").groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min("key").alias("key"), F.first(F.struct("signature", "bands")).alias("s"))
        .select(F.monotonically_increasing_id().alias("id"), "digest", "copies", "key", "s.*"),
        "texts",
    )

    banded = texts.select("id", F.explode("bands").alias("grp"))
    groups = banded.groupBy("grp").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")).where("n > 1")
    groups = materialize(groups.groupBy("n", "members").agg(F.min("grp").alias("grp")).select("grp", "n"), "bands")
    candidates = texts.select("id", "signature", F.explode("bands").alias("grp")).join(groups, "grp")
    near = compare_cells(in_cells(candidates, "id"), _connect_candidates, "a long, b long")

    members = materialize(components(near), "candidate-groups")
    sizes = members.groupBy("component").agg(F.count("*").alias("n"))
    members = members.join(sizes, "component").join(texts.select(F.col("id").alias("node"), "digest", "copies", "key"), "node")
    members = materialize(members.select(F.col("node").alias("id"), F.col("component").alias("grp"), "n", "digest", "copies", "key"), "candidates")
    wanted = counted(members.select(F.col("key").alias("__wanted")).distinct())
    sets = docs.join(wanted, F.col(key).eqNullSafe(F.col("__wanted")), "left_semi").select(text).mapInArrow(_shingle_sets, "digest binary, shingles array<int>")
    sets = sets.join(members.select("digest"), "digest", "left_semi").groupBy("digest").agg(F.first("shingles").alias("shingles"))
    compared = members.drop("key").join(sets, "digest").drop("digest")
    links = materialize(compare_cells(in_cells(compared, "id"), _count_links, "a long, b long, links long"), "links")

    classes = components(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    classed = (
        texts.select("id", "digest", "copies", "key")
        .join(classes, F.col("id") == F.col("node"), "left")
        .join(counts, F.col("id") == F.col("a"), "left")
        .select("digest", "copies", "key", F.coalesce("component", "id").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    names = classed.groupBy("component").agg(F.min("key").alias("class_id"), F.min("digest").alias("class_text"))
    named = classed.join(names, "component").select(F.col("digest").alias("of"), "class_id", "class_text", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    named = materialize(named.where("n_links > 0"), "classes")
    return signed.join(named, F.col("digest") == F.col("of"), "left").select(
        F.col("key").alias(key), "content", F.coalesce("class_id", "key").alias("class_id"),
        F.hex(F.coalesce("class_text", "digest")).alias("class_text"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``docs`` without those that another row stands for: one of each class stays.

    The row with the smallest key stays, and of rows with equal keys and
    texts only one does.  Rows without words all stay.
    """
    linked = link_near_duplicates(docs, key, text).where("n_links > 0").select(F.struct(F.col(key).alias("k"), "content").alias("row"), "class_text")
    rows = materialize(linked.groupBy("class_text", "row").agg(F.count("*").alias("n")), "linked-rows")
    staying = rows.groupBy("class_text").agg(F.min("row").alias("staying"))
    judged = materialize(rows.join(staying, "class_text").select("row.*", "n", (F.col("row") == F.col("staying")).alias("stays")), "judged-rows")

    def same(listed: DataFrame) -> Column:
        return docs[key].eqNullSafe(listed["k"]) & (F.md5(docs[text]) == listed["content"])

    dropped, repeated = counted(judged.where("not stays")), counted(judged.where("stays and n > 1"))
    kept = docs.join(dropped, same(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated, same(repeated), "left_semi").dropDuplicates([key, text])
    return kept.join(repeated, same(repeated), "left_anti").unionByName(once)
