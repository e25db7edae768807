"""Runs of repeated words against a search by their definition."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from shopseg.llm.periodic import LEAST, find_runs, longest, repetition, without_repeats


def by_definition(words):
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(LEAST, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted([s, length, p] for (s, length), p in found.items())


def in_order(runs):
    return sorted(runs.tolist())


def test_runs_match_their_definition():
    rng = random.Random(1)
    for _ in range(1500):
        letters = "ab" if rng.random() < 0.5 else "abcdefgh"
        words = rng.choices(letters, k=rng.randrange(120))
        for _ in range(rng.randrange(3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 40)
            words[at:at] = (rng.choices(letters, k=period) * 9)[: rng.randint(1, 5 * period)]
        runs = find_runs(words)
        assert in_order(runs) == by_definition(words)
        assert [r[::2] for r in runs.tolist()] == sorted(r[::2] for r in runs.tolist())
        dropped = {i for s, length, p in runs.tolist() for i in range(s + p, s + length)}
        assert without_repeats(words, runs) == [w for i, w in enumerate(words) if i not in dropped]


def test_very_repetitive_texts_take_seconds():
    start = time.monotonic()
    assert find_runs(["a"] * 300_000).tolist() == [[0, 300_000, 1]]
    words = (["a"] * 1000 + ["b"]) * 100
    assert [0, 100_100, 1001] in find_runs(words).tolist()
    assert len(find_runs([str(i % 7001) for i in range(200_000)])) == 1
    assert time.monotonic() - start < 60


def test_texts_of_a_table(spark):
    texts = [None, "", " \t\n", "one", "la " * 12, "la " * 11, "x y z " * 30, "a b c d e f " * 2 + "g\n" + "h " * 20, "la " * 12]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("runs", F.lit("clashing name"))
    rows = docs.select("doc_id", repetition(F.col("text")).alias("r")).select("doc_id", "r.*", longest(F.col("r.runs")).alias("longest")).collect()
    got = {r["doc_id"]: (len(r["runs"]), r["longest"] and tuple(r["longest"]), r["collapsed"]) for r in rows}
    assert got == {
        0: (0, None, ""), 1: (0, None, ""), 2: (0, None, ""), 3: (0, None, "one"), 4: (1, (0, 12, 1), "la"), 5: (0, None, " ".join(["la"] * 11)),
        6: (1, (0, 30, 1), "x y z"), 7: (2, (13, 20, 1), "a b c d e f g h"), 8: (1, (0, 12, 1), "la"),
    }
    assert repetition(F.col("text")) is not None and docs.limit(0).select(repetition(F.col("text"))).count() == 0
    assert np.shape(find_runs([])) == (0, 3)
