"""Tag toxic spans with a conditional random field trained from labelled documents.

Documents are labelled, words aren't.  ``mark_words`` finds what toxic
documents have and others don't: whole words, and beginnings and ends of
words, which inflected forms share.  Words so marked in toxic documents are
the labelled tokens that the field learns from.  A document's score is the
highest marginal probability of a toxic word in it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopseg.llm.chain import marginals

#: Feature weights; features are hashed to places among them.
PLACES = 1 << 18
EDGE = re.compile(r"^\W+|(?<!\W)\W++$")
BEGINNINGS, ENDS = (3, 4, 5, 6), (4, 6)
#: Toxic documents that a mark must explain beyond earlier marks, and its least share of toxic documents.
LEAST_EXPLAINED, LEAST_SHARE = 3, 0.9
PASSES, RATE, DECAY = 60, 0.5, 1e-5
#: Documents tagged together, and characters after which the rest is left to the next batch.
TOGETHER, CHARACTERS = 500, 2_000_000
#: Words whose scores a task remembers.
REMEMBERED = 200_000


def hashes(word: str) -> tuple[int, ...]:
    """Hashes of the word in lower case without punctuation around it, and of its beginnings and ends."""
    plain = word.lower()
    if not plain.isalnum():
        plain = EDGE.sub("", plain)
    if not plain or plain.isdigit():
        return ()
    parts = [f"^{plain[:n]}" for n in BEGINNINGS if len(plain) > n] + [f"{plain[-n:]}$" for n in ENDS if len(plain) > n]
    return tuple(map(xxhash.xxh32_intdigest, [plain, *parts]))


#: For training, which meets the same words again and again.
features = lru_cache(maxsize=200_000)(hashes)


def mark_words(texts: list[str], toxic: list[bool]) -> set[int]:
    """Features that tell toxic texts from others.

    A feature found almost only in toxic texts is a mark if that is no
    chance, given how many features were looked at.  Toxic texts without
    such a mark are then explained by as few more features as possible.
    """
    having = [np.unique(np.array([f for word in set(text.split()) for f in features(word)], np.uint32)) for text in texts]
    inside, outside = (
        dict(zip(*(x.tolist() for x in np.unique(np.concatenate([np.zeros(0, np.uint32), *(h for h, t in zip(having, toxic) if t == kind)]), return_counts=True))))
        for kind in (True, False)
    )
    share = sum(toxic) / max(len(texts), 1)
    chance = math.log(len(inside) + 1) + 3

    def surprise(f: int) -> float:
        a, b = inside[f], outside.get(f, 0)
        return a * math.log(a / ((a + b) * share)) + (b * math.log(b / ((a + b) * (1 - share))) if b else 0.0)

    explains = {f: set() for f, n in inside.items() if n >= LEAST_EXPLAINED and n >= LEAST_SHARE * (n + outside.get(f, 0))}
    for i, (found, t) in enumerate(zip(having, toxic)):
        for f in found.tolist() if t else ():
            if f in explains:
                explains[f].add(i)
    marks = {f for f in explains if surprise(f) > chance}
    explained = set().union(*(explains[f] for f in marks))
    left = explains
    while left := {f: rest for f, docs in left.items() if len(rest := docs - explained) >= LEAST_EXPLAINED}:
        best = max(left, key=lambda f: (len(left[f]), len(explains[f]), f))
        marks.add(best)
        explained = left[best]
    return marks


def _places(word: str) -> list[int]:
    return [f % (PLACES - 1) + 1 for f in hashes(word)]


@dataclass
class Tagger:
    """Weights of the field; place 0 belongs to every word."""

    weights: np.ndarray
    start: np.ndarray
    moves: np.ndarray

    def score(self, word: str) -> float:
        return sum(map(self.weights.item, _places(word)), self.weights.item(0))


def train(texts: list[str], toxic: list[bool]) -> Tagger:
    """Fit a tagger to whole texts and their labels.  Without toxic texts, it finds nothing toxic."""
    weights = np.zeros(PLACES)
    start, moves = np.zeros(2), np.zeros((2, 2))
    marks = mark_words(texts, toxic)
    if not marks:
        weights[0] = -30.0
        return Tagger(weights, start, moves)
    codes: dict[str, int] = {}
    parts = []
    for at in range(0, len(texts), TOGETHER):
        words = [[codes.setdefault(w, len(codes)) for w in text.split()] for text in texts[at : at + TOGETHER]]
        lengths = np.array([len(ws) for ws in words])
        first = np.zeros(lengths.sum(), bool)
        first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        parts.append((np.array([w for ws in words for w in ws], np.int64), first, np.repeat(np.array(toxic[at : at + TOGETHER]), lengths)))
    marked = np.array([not marks.isdisjoint(features(w)) for w in codes])
    lists = [[0, *_places(w)] for w in codes]
    owner, place = np.repeat(np.arange(len(lists)), [len(p) for p in lists]), np.concatenate(lists)
    squares = [np.full(PLACES, 1e-8), np.full(2, 1e-8), np.full((2, 2), 1e-8)]
    n_words = sum(len(words) for words, _, _ in parts)
    for _ in range(PASSES):
        scores = np.bincount(owner, weights[place], len(lists))
        of_word, of_start, of_moves = np.zeros(len(lists)), np.zeros(2), np.zeros((2, 2))
        for words, first, from_toxic in parts:  # observed less expected, of all texts
            labels = (marked[words] & from_toxic).astype(int)
            inner = np.flatnonzero(~first)
            chance, moved = marginals(scores[words], first, start, moves)
            of_word += np.bincount(words, labels - chance, len(lists))
            of_start += np.bincount(labels[first], minlength=2) - [(1 - chance[first]).sum(), chance[first].sum()]
            of_moves += np.bincount(labels[inner - 1] * 2 + labels[inner], minlength=4).reshape(2, 2) - moved.sum(0)
        steps = [np.bincount(place, of_word[owner], PLACES) - DECAY * n_words * weights / PLACES, of_start, of_moves]
        for value, step, square in zip((weights, start, moves), steps, squares):
            square += step**2
            value += RATE * step / np.sqrt(square)
    return Tagger(weights, start, moves)


def together(texts: list[str]) -> Iterator[list[str]]:
    """Parts of ``texts`` that need a bounded amount of memory; a longer text is alone."""
    part, size = [], 0
    for text in texts:
        if part and (len(part) == TOGETHER or size + len(text) > CHARACTERS):
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def tagging(tagger: Tagger) -> Callable[[Column], Column]:
    """A function of a text column that returns a struct of ``score`` and ``spans`` (start and end of toxic words).

    The score is between 0 and 1.  Texts without words, null ones too, score
    0.  Offsets count code points.
    """
    known: dict[str, float] = {}

    def learn(word: str) -> float:
        if len(known) >= REMEMBERED:
            known.clear()
        known[word] = value = tagger.score(word)
        return value

    def tagged(texts: list[str]) -> Iterator[tuple[float, list[dict]]]:
        split = [text.split() for text in texts]
        ends = np.cumsum([len(ws) for ws in split])
        scores = np.array([known[w] if w in known else learn(w) for ws in split for w in ws])
        first = np.zeros(len(scores), bool)
        first[[e - len(ws) for e, ws in zip(ends, split) if ws]] = True
        chance, _ = marginals(scores, first, tagger.start, tagger.moves)
        for text, end, ws in zip(texts, ends, split):
            own = chance[end - len(ws) : end]
            score = float(own.max()) if ws else 0.0
            toxic = own >= 0.5
            spans = [{"start": m.start(), "end": m.end()} for m, t in zip(re.finditer(r"\S+", text), toxic) if t] if toxic.any() else []
            yield score, spans

    def run(batches: Iterable[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ["" if t is None else t for t in batch]
            rows = [row for part in together(texts) for row in tagged(part)]
            yield pd.DataFrame(rows, columns=["score", "spans"])

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, "struct<score:double,spans:array<struct<start:int,end:int>>>")
