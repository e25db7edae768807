"""Locate pattern matches inside texts with built-in functions only.

A span is a struct of ``start`` and ``end`` (code points, end exclusive),
``value``, ``before`` (the end of the text between the previous match and this
one) and ``after`` (the beginning of the text up to the next match).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Matches placed per inner step, so that growing the result stays cheap in texts with very many matches.
BLOCK = 256
#: Characters kept of the text on each side of a match.
CONTEXT = 48

_SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
_PLACED = f"struct<pos:int,spans:{_SPANS}>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _place(items: Column, at: Column) -> Column:
    """Positions of ``items`` (gap before a match, match, text after it) that follow position ``at``."""

    def step(acc: Column, item: Column) -> Column:
        start = acc["pos"] + F.length(item["gap"])
        end = start + F.length(item["value"])
        span = F.struct(
            start.alias("start"), end.alias("end"), item["value"].alias("value"),
            F.right(item["gap"], F.lit(CONTEXT)).alias("before"), item["after"].alias("after"),
        )
        return F.struct(end.alias("pos"), F.concat(acc["spans"], F.array(span)).alias("spans")).cast(_PLACED)

    return F.aggregate(items, F.struct(at.alias("pos"), F.array().alias("spans")).cast(_PLACED), step)


def _located(text: Column, matches: Column, pattern: str) -> Column:
    def between(gaps: Column) -> Column:
        return F.transform(
            matches,
            lambda value, i: F.struct(
                gaps[i].alias("gap"), value.alias("value"), F.left(gaps[i + 1], F.lit(CONTEXT)).alias("after")
            ),
        )

    def in_blocks(found: Column) -> Column:
        n = F.size(found)
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((n - 1) / BLOCK).cast("int")),
            lambda b: F.slice(found, b * BLOCK + 1, F.least(F.lit(BLOCK), n - b * BLOCK)),
        )
        placed = F.aggregate(
            blocks,
            F.array().cast(f"array<{_PLACED}>"),
            lambda done, block: F.concat(done, F.array(_place(block, F.coalesce(F.get(done, F.size(done) - 1)["pos"], F.lit(0))))),
        )
        return F.flatten(F.transform(placed, lambda block: block["spans"]))

    return let(let(F.split(text, pattern, -1), between), in_blocks)


def with_spans(docs: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add a column of spans per pattern: its leftmost non-overlapping matches.

    ``patterns`` maps new column names to regular expressions that match at
    least one character.  Null texts have no spans.
    """
    found = docs.withColumns(
        {c: F.coalesce(F.regexp_extract_all(text, F.lit(p), F.lit(0)), F.array().cast("array<string>")) for c, p in patterns.items()}
    )
    none = F.array().cast(_SPANS)
    return found.withColumns(
        {c: F.when(F.size(c) > 0, _located(F.col(text), F.col(c), p)).otherwise(none) for c, p in patterns.items()}
    )


def in_order(kinds: Sequence[str], *fields: str) -> Column:
    """The spans in the columns ``kinds`` by start, then kind as listed: ``start``, ``rank`` of the kind, ``end`` and ``fields``."""

    def ranked(kind: str, rank: int) -> Column:
        return F.transform(
            kind,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), *(s[f].alias(f) for f in fields)
            ),
        )

    return F.array_sort(F.concat(*(ranked(kind, rank) for rank, kind in enumerate(kinds))))


def listing(kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of the spans in the columns ``kinds``, comma-joined by start, then kind as listed."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(
            in_order(kinds),
            lambda s: F.concat_ws(":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def outside(spans: Column, *kinds: str) -> Column:
    """The ``spans`` that overlap none in the columns ``kinds``.

    Within a column, spans are in order and don't overlap, so a search by
    halves finds the only one that can reach into a given span.
    """

    def clear_of(spans: Column, kind: str) -> Column:
        taken = F.col(kind)

        def overlaps(s: Column, strides: Column) -> Column:
            ahead = F.aggregate(  # how many spans begin before this one ends
                strides, F.lit(0), lambda n, stride: n + F.when(F.get(taken, n + stride - 1)["start"] < s["end"], stride).otherwise(0)
            )
            return F.coalesce(F.get(taken, ahead - 1)["end"] > s["start"], F.lit(False))

        strides = F.filter(F.lit([1 << bit for bit in range(30, -1, -1)]), lambda stride: stride <= F.size(taken))
        return F.when(F.size(taken) == 0, spans).otherwise(let(strides, lambda st: F.filter(spans, lambda s: ~overlaps(s, st))))

    for kind in kinds:
        spans = clear_of(spans, kind)
    return spans
