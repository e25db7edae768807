"""Keep token counts right while texts are edited, without encoding them again.

A text is cut into leaves of whole pieces, and a segment tree holds the sums
of their token counts.  An edit re-encodes the leaves it touches, with the
neighbouring leaf as context where its edge may join, and corrects the sums
above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.llm.encoding import CUT, PieceEncoder, shared_encoder

#: Characters in a leaf, about.
LEAF = 512


class TokenTree:
    """Token counts of one text, by leaf, with their sums in a segment tree."""

    def __init__(self, text: str, encoder: PieceEncoder) -> None:
        self.encoder, self.encoded = encoder, 0
        self.build(self.cut(text))

    def cut(self, text: str) -> list[str]:
        leaves, start = [], 0
        while len(text) - start > LEAF and (cut := CUT.search(text, start + LEAF)):
            leaves.append(text[start : cut.start()])
            start = cut.start()
        return [*leaves, text[start:]]

    def count(self, leaf: str) -> int:
        self.encoded += len(leaf)
        return len(self.encoder.encode(leaf)) // self.encoder.dtype.itemsize

    def build(self, leaves: list[str], counts: list[int] | None = None) -> None:
        """Lay the tree out: node i has the children 2i and 2i + 1, the leaves come last."""
        self.leaves, self.room = leaves, 1 << (len(leaves) - 1).bit_length()
        self.tokens, self.chars = [0] * (2 * self.room), [0] * (2 * self.room)
        for i, leaf in enumerate(leaves):
            self.tokens[self.room + i] = self.count(leaf) if counts is None else counts[i]
            self.chars[self.room + i] = len(leaf)
        for node in range(self.room - 1, 0, -1):
            self.add_up(node)

    def add_up(self, node: int) -> None:
        for sums in (self.tokens, self.chars):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where in the leaf it is."""
        node = 1
        while node < self.room:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.room, at

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from ``start`` to ``end``."""
        (first, begin), (last, stop) = self.find(start), self.find(end)
        text = self.leaves[first][:begin] + replacement + self.leaves[last][stop:]
        while first and not CUT.match(self.leaves[first - 1][-1:] + text[:1], 1):
            first -= 1  # the edge before the edit may no longer be a cut
            text = self.leaves[first] + text
        while last + 1 < len(self.leaves) and not CUT.match(text[-1:] + self.leaves[last + 1][:1], 1):
            last += 1
            text += self.leaves[last]
        self.put(first, last, text)

    def put(self, first: int, last: int, text: str) -> None:
        """Let ``text`` take the place of the leaves ``first`` to ``last``."""
        if len(text) > LEAF * (2 + last - first):
            cut = self.cut(text)
            counts = [self.tokens[self.room + i] for i in range(len(self.leaves))]
            counts[first : last + 1] = [self.count(leaf) for leaf in cut]
            self.build([*self.leaves[:first], *cut, *self.leaves[last + 1 :]], counts)
            return
        for i in range(first, last + 1):
            self.leaves[i] = text if i == first else ""
            self.tokens[self.room + i] = self.count(text) if i == first else 0
            self.chars[self.room + i] = len(self.leaves[i])
        nodes = {(self.room + i) // 2 for i in range(first, last + 1)} - {0}
        while nodes:
            for node in nodes:
                self.add_up(node)
            nodes = {node // 2 for node in nodes} - {0}

    def text(self) -> str:
        return "".join(self.leaves)


def apart(edits: list[dict]) -> list[dict]:
    """The ``edits`` in order, with those that overlap made one, which has the replacement of the longest."""
    merged, longest = [], 0
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"])):
        length = edit["end"] - edit["start"]
        if not merged or edit["start"] >= merged[-1]["end"]:
            merged.append(dict(edit))
            longest = length
            continue
        merged[-1]["end"] = max(merged[-1]["end"], edit["end"])
        if length > longest:
            merged[-1]["replacement"], longest = edit["replacement"], length
    return merged


def by_leaves(tree: TokenTree, text: str, edits: list[dict]) -> Iterator[dict]:
    """The ``edits`` of ``text``, in order and apart, with those that touch a leaf in common made one.

    So no leaf is encoded more than once, however long it is and however many edits it has.
    """
    parts, start, end, last = [], 0, 0, -1
    for edit in edits:
        first = tree.find(edit["start"])[0]
        if parts and first > last:
            yield {"start": start, "end": end, "replacement": "".join(parts)}
            parts = []
        if parts:
            parts.append(text[end : edit["start"]])
        else:
            start = edit["start"]
        parts.append(edit["replacement"] or "")
        end, last = edit["end"], tree.find(edit["end"])[0]
    if parts:
        yield {"start": start, "end": end, "replacement": "".join(parts)}


def recount(docs: DataFrame, key: str, text: str, edits: Column, tokenizer: str) -> DataFrame:
    """Token counts of each row of ``docs`` before and after its edits.

    ``edits`` are structs of ``start``, ``end`` (code points of the text
    before any edit) and ``replacement``; those that overlap count as one.
    Returns the key, ``n_before``, ``n_after``, ``n_edits``, ``n_chars`` and
    ``n_encoded``, the characters encoded again.  Names of special tokens in a
    text are plain text.  Null texts are empty, null
    edits are none; repeated rows each return a row.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            rows = []
            for own, changes in zip(batch["text"], batch["edits"]):
                tree = TokenTree(own or "", encoder)
                before, first, todo = tree.total, tree.encoded, [] if changes is None else apart(changes)
                for change in reversed(list(by_leaves(tree, own or "", todo))):  # from the end, so that earlier offsets stay right
                    tree.edit(change["start"], change["end"], change["replacement"])
                rows.append((before, tree.total, len(todo), len(own or ""), tree.encoded - first))
            counts = pd.DataFrame(rows, columns=["n_before", "n_after", "n_edits", "n_chars", "n_encoded"])
            yield pd.concat([batch[["key"]], counts], axis=1)

    kind = docs.schema[key].dataType.simpleString()
    counts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), edits.alias("edits")).mapInPandas(
        counted, f"key {kind}, n_before long, n_after long, n_edits long, n_chars long, n_encoded long"
    )
    return counts.withColumnRenamed("key", key)
