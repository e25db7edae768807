"""Align the tokens that two tokenizers make of the same text.

Both tokenizers' tokens are laid over the text's bytes and cut into groups
wherever tokens of both end.  Most groups are one token each of the same
bytes.  Which token of the second tokenizer that is follows from the first
one's id, so ``Vocabularies.identities`` holds it for the whole vocabulary, and
such groups are counted in vectors as long as the vocabulary.  Only the links
of other groups are shuffled as pairs of ids.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.llm.encoding import CUT, SPACED, PieceEncoder, Remembered, byte_characters
from shopseg.llm.joins import counted
from shopseg.sources.tables import materialize

#: Bytes of text aligned together, about; longer texts are aligned alone.
TOGETHER = 1 << 20
#: A link as one number: the first tokenizer's id, then this many bits for the second one's.
BITS = 32


class SpacedEncoder:
    """Encodes texts with a SentencePiece model that adds a space in front, remembering words.

    For models whose pieces reach neither across a space nor across a line end.
    """

    REMEMBERED = 200_000

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.bytes = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        #: Neighbouring characters that a piece may hold: no cut between them.
        self.joined = {name[i : i + 2].replace("▁", " ") for name in names for i in range(len(name) - 1)}
        if any(pair[1] == " " != pair[0] or "\n" in pair for pair in self.joined):
            raise ValueError("the model has pieces that reach across spaces or line ends")
        self.words = Remembered(lambda word: self.in_pieces(f" {word}"), self.REMEMBERED)
        self.pieces = Remembered(self.ids, self.REMEMBERED // 4)

    def ids(self, piece: str) -> bytes:
        """Ids as four-byte integers, none if they don't give back the piece."""
        if piece[0] == " " and len(piece) > 1:
            ids = self.model.encode(piece[1:])
        else:
            ids = self.model.encode(f"\n{piece}")[2:]  # without the space in front
        return array("I", ids).tobytes() if b"".join([self.bytes[i] for i in ids]) == piece.encode() else b""

    def in_pieces(self, text: str) -> bytes:
        cuts = [cut for m in CUT.finditer(text) if text[(cut := m.start()) - 1 : cut + 1] not in self.joined]
        if not cuts:
            return self.ids(text)
        first = text[: cuts[0]]
        own = self.words[first[1:]] if first[0] == " " < first[1:2] else self.ids(first)
        return self.whole([own, *(self.pieces[text[start:end]] for start, end in zip(cuts, [*cuts[1:], len(text)]))])

    def whole(self, parts: list[bytes]) -> bytes:
        return b"" if b"" in parts else b"".join(parts)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as four-byte integers, none if they don't give back its bytes."""
        if SPACED.search(f" {text}"):
            return self.in_pieces(f" {text}")
        return self.whole(list(map(self.words.__getitem__, text.split(" "))))


def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers below ``size`` as text, padded with zero bytes, with room for a sign after each; and their lengths."""
    texts = np.arange(size).astype("S")
    return np.pad(texts.view(np.uint8).reshape(size, -1), ((0, 0), (0, 1))), np.char.str_len(texts)


class Aligner:
    """Aligns many texts at once.  The first tokenizer is a byte-level one."""

    def __init__(self, tokenizer: str, model: bytes) -> None:
        self.first, self.second = PieceEncoder(tokenizer), SpacedEncoder(model)
        of_byte = {character: byte for byte, character in byte_characters().items()}
        vocabulary = self.first.tokenizer.get_vocab()
        first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            first_bytes[i] = bytes(of_byte[c] for c in token) if all(c in of_byte for c in token) else token.encode()
        self.lengths = [np.array([len(b) for b in tokens]) for tokens in (first_bytes, self.second.bytes)]
        ids = {self.second.bytes[i]: i for i in sorted(range(len(self.second.bytes)), key=lambda i: not self.second.model.is_byte(i))}
        #: For each id, the second tokenizer's id with the same bytes, or -1.
        self.identities = np.array([ids.get(token, -1) for token in first_bytes], np.int64)
        self.digits = _digits(max(map(len, self.lengths)))

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """A row for each text, with the columns that the function ``align`` describes."""
        encoded = [(self.first.encode(f" {t}"), ids) if t and (ids := self.second.encode(t)) else (b"", b"") for t in texts]
        a, b = np.frombuffer(b"".join(x for x, _ in encoded), self.first.dtype), np.frombuffer(b"".join(x for _, x in encoded), "<u4")
        n_a = np.array([len(x) // self.first.dtype.itemsize for x, _ in encoded])
        n_b = np.array([len(x) // 4 for _, x in encoded])
        last_a, last_b = np.cumsum(n_a), np.cumsum(n_b)

        # Where tokens end in the joined texts.  Between two ends, one token of each kind overlaps: a link.
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        is_a, is_b = (np.zeros(1 + (ends_a[-1] if len(a) else 0), bool) for _ in "ab")
        is_a[ends_a], is_b[ends_b] = True, True
        ends = np.flatnonzero(is_a | is_b)
        ended_a, ended_b = is_a[ends], is_b[ends]
        of_a, of_b = np.cumsum(ended_a) - ended_a, np.cumsum(ended_b) - ended_b
        cuts = np.flatnonzero(ended_a & ended_b)  # the last link of each group
        until_a, until_b = of_a[cuts] + 1, of_b[cuts] + 1
        in_links = np.searchsorted(ends, np.concatenate([[0], ends_a])[last_a], "right")
        in_groups = np.searchsorted(until_a, last_a, "right")

        first, second = a[of_a].astype(np.int64), b[of_b].astype(np.int64)
        alone = np.diff(cuts, prepend=-1) == 1
        same = np.zeros(len(ends), bool)
        same[cuts[alone]] = True
        same &= self.identities[first] == second
        in_same = np.concatenate([[0], np.cumsum(same)])[in_links]
        pairs = np.split((first << BITS | second)[~same], (in_links - in_same)[:-1])
        distinct = [np.unique(pair, return_counts=True) if len(pair) else (pair, pair) for pair in pairs]
        links = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p for p, _ in distinct])), pa.array(np.concatenate([n for _, n in distinct]).astype(np.int32))], ["pair", "n"]
        )
        ids_same = first[same].astype("<u4").tobytes()
        bounds = [0, *(4 * in_same).tolist()]
        columns = {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.diff(in_groups, prepend=0)), "n_links": pa.array(np.diff(in_links, prepend=0)),
            "groups": self.written(a, b, until_a, until_b, last_a + last_b),
            "same": pa.array([ids_same[start:end] for start, end in zip(bounds, bounds[1:])], pa.binary()),
            "links": pa.ListArray.from_arrays(np.cumsum([0, *(len(p) for p, _ in distinct)]).astype(np.int32), links),
        }
        return pa.record_batch(list(columns.values()), list(columns))

    def written(self, a: np.ndarray, b: np.ndarray, until_a: np.ndarray, until_b: np.ndarray, last: np.ndarray) -> pa.Array:
        """The groups as text: ids of ``a`` up to each of ``until_a``, then those of ``b`` up to each of ``until_b``."""
        digits, lengths = self.digits
        place_a = np.arange(len(a)) + np.repeat(np.concatenate([[0], until_b[:-1]]), np.diff(until_a, prepend=0)) if len(a) else a.astype(int)
        place_b = np.arange(len(b)) + np.repeat(until_a, np.diff(until_b, prepend=0))
        ids = np.empty(len(a) + len(b), np.int64)
        ids[place_a], ids[place_b] = a, b
        signs = np.full(len(ids), ord(","), np.uint8)
        signs[place_a[until_a - 1]], signs[place_b[until_b - 1]] = ord("|"), ord(";")
        signs[last[last > 0] - 1] = 0  # nothing after a text's last group
        rows, sizes = digits[ids], lengths[ids]
        rows[np.arange(len(ids)), sizes] = signs
        offsets = np.concatenate([[0], np.cumsum(sizes + (signs > 0))])[np.concatenate([[0], last])]
        return pa.StringArray.from_buffers(len(last), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(rows[rows > 0]))


def align(docs: DataFrame, key: str, text: str, tokenizer: str, model: bytes) -> DataFrame:
    """Both tokenizations of each text of ``docs``, with a space in front, and how they fit together.

    ``tokenizer`` and ``model`` are the contents of the tokenizers' files.
    Returns the key, ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` (pairs of
    overlapping tokens), ``groups`` (ids such as ``a1,a2|b1;a3|b2``), and for
    ``count_links`` ``same`` (ids in same-byte groups) and ``links`` (each
    other linked pair and how often it occurs).  A text that is null, empty or
    not given back byte for byte by both tokenizers has no tokens.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer, model)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)) // TOGETHER
            cuts = np.flatnonzero(np.diff(ends, prepend=0, append=-1))
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if end > start:
                    part = batch.slice(start, end - start)
                    aligned = aligner.align(part.column(1).to_pylist())
                    yield pa.record_batch([part.column(0), *aligned.columns], [key, *aligned.schema.names])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, same binary, links array<struct<pair:long,n:int>>"
    )


def count_links(aligned: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Compare each document's links with how often the corpus links the same ids.

    Takes the result of ``align``, with or without ``groups`` and with any
    other columns.  Adds ``n_best``, the links whose pair is the most frequent
    one of its second id, ties included, and ``count_sum``, the sum of the
    links' corpus-wide counts; drops ``same`` and ``links``.
    """
    identities = Aligner(tokenizer, model).identities  # bounded by the vocabulary
    size = len(identities)
    aligned = materialize(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned-tokens")

    def occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=size)
        met = np.flatnonzero(total)
        yield pa.record_batch([pa.array(met << BITS | identities[met]), pa.array(total[met])], ["pair", "n"])

    same = aligned.select("same").mapInArrow(occurrences, "pair long, n long").withColumn("same", F.lit(True))
    links = aligned.select("__row", F.explode("links").alias("link")).select("__row", "link.*")
    pairs = materialize(
        same.unionByName(links.select("pair", "n", F.lit(False).alias("same"))).groupBy("pair").agg(F.sum("n").alias("count"), F.max("same").alias("same")),
        "linked-tokens",
    )
    second = F.col("pair").bitwiseAND((1 << BITS) - 1)
    highest = pairs.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))  # a row for each id of a vocabulary
    judged = pairs.join(F.broadcast(highest), second == F.col("second")).select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"), "same")
    judged = materialize(judged, "judged-links")

    count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for pair, n, is_best, _ in judged.where("same").collect():  # at most one pair for each id of a vocabulary
        count[pair >> BITS], best[pair >> BITS] = n, is_best

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column(1)]
            sums = [pa.array([int(values[i].sum()) for i in ids], pa.int64()) for values in (best, count)]
            yield pa.record_batch([batch.column(0), *sums], ["__row", "n_best", "count_sum"])

    known = counted(judged.select("pair", "count", "best"))
    others = links.join(known, "pair").groupBy("__row").agg(F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    sums = aligned.select("__row", "same").mapInArrow(add_up, "__row long, n_best long, count_sum long").unionByName(others)
    sums = sums.groupBy("__row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("same", "links").join(sums, "__row").drop("__row")
