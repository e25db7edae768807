"""Find stretches of words that repeat themselves, such as a line pasted over and over.

Word i and the equal word i - q lie on the diagonal q.  A diagonal along
which at least q words match without a gap is a run with the period q.
Diagonals are sparse: a run of at least q matches passes a word whose number
is a multiple of the power of two below q, so only such words look up their
earlier occurrences, each among the lags that it answers for.  From there the
match length is counted in both directions, in steps of named groups of 1, 2,
4 and more words.  n words take about n * log(n) steps however repetitive
they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in the shortest run.
LEAST = 12
#: Lags below this are followed word by word.
NEAR = 8
#: Pairs of words looked at together.
TOGETHER = 1 << 20
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = "array<struct<start:long,length:long,period:long>>"


def _named_groups(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words from each place on, equal numbers for equal groups; ends where no group occurs twice."""
    names = [words]
    while 2 << len(names) - 1 <= len(words):
        half, size = names[-1].astype(np.int64), 1 << len(names) - 1
        pairs = half[: len(half) - size] * (len(words) + 1) + half[size:]
        distinct, named = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            break
        names.append(named.astype(np.int32))
    return names


def _matches(names: list[np.ndarray], late: np.ndarray, early: np.ndarray, forward: bool) -> np.ndarray:
    """How many words match from the places ``late`` and ``early`` on, or before them."""
    count = np.zeros(len(late), np.int64)
    for level in range(len(names) - 1, -1, -1):
        size, named = 1 << level, names[level]
        a, b = (late + count, early + count) if forward else (late - count - size, early - count - size)
        inside = np.flatnonzero(a < len(named) if forward else b >= 0)
        count[inside[named[a[inside]] == named[b[inside]]]] += size
    return count


def _near_diagonals(words: np.ndarray) -> Iterator[np.ndarray]:
    for lag in range(1, min(NEAR, len(words))):
        least = max(lag, LEAST - lag)
        same = words[lag:] == words[:-lag]
        if np.count_nonzero(same) < least:
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
        starts, matches = edges[::2], edges[1::2] - edges[::2]
        long = matches >= least
        yield np.stack([starts[long], matches[long] + lag, np.full(long.sum(), lag)], 1)


def _far_diagonals(names: list[np.ndarray]) -> Iterator[np.ndarray]:
    n = len(names[0])
    for level in range(NEAR.bit_length() - 1, n.bit_length()):
        size = 1 << level  # this level's lags reach from here to twice as far
        if level > len(names) or 2 * size > n:
            return
        half = names[level - 1]  # one side of the word has half of the matches
        anchors, lags = np.arange(size, n, size), np.arange(size, 2 * size)
        for at in range(0, len(anchors), max(1, TOGETHER // size)):
            own = anchors[at : at + max(1, TOGETHER // size)]
            found = []
            for late in (own, own - size // 2):
                early = late[:, None] - lags
                named = np.where(late < len(half), half[np.minimum(late, len(half) - 1)], -1)
                found.append((early >= 0) & (half[np.maximum(early, 0)] == named[:, None]))
            row, column = np.nonzero(found[0] | found[1])
            late, lag = own[row], lags[column]
            before = _matches(names, late, late - lag, forward=False)
            total = before + _matches(names, late, late - lag, forward=True)
            long = total >= lag
            yield np.unique(np.stack([(late - before - lag)[long], (total + lag)[long], lag[long]], 1), axis=0)


def find_runs(words: list[str]) -> np.ndarray:
    """Start, length and smallest period of every run, by start, then period.

    A run is a stretch of at least ``LEAST`` words and two periods in which
    words one period apart are equal, and which can't be extended.
    """
    none = np.zeros((0, 3), np.int64)
    if len(words) < LEAST:
        return none
    numbers: dict[str, int] = {}
    names = _named_groups(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32))
    if len(names) < 3:  # the shortest match of a run has six words
        return none
    runs = np.concatenate([none, *_near_diagonals(names[0]), *_far_diagonals(names)])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)  # multiples of a period give the same stretch
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[str], runs: np.ndarray) -> list[str]:
    """The words without those that a run repeats: of each run, the first period stays unless another run drops it."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _repetition(batches: Iterable[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch:
            words = WORD.findall(text or "")
            runs = find_runs(words)
            rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs.tolist()], " ".join(without_repeats(words, runs))))
        yield pd.DataFrame(rows, columns=["runs", "collapsed"])


_repetition.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}


def repetition(text: Column) -> Column:
    """The runs of a text and the text without its repeats, words joined by one space.

    A null text has no runs and is empty when collapsed.
    """
    return F.pandas_udf(_repetition, f"struct<runs:{RUNS},collapsed:string>")(text)


def longest(runs: Column) -> Column:
    """The run with the most words, of equal ones the first, then the one with the smallest period; null without runs."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return F.when(best.isNotNull(), F.struct((-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))
