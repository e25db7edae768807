"""Column expressions used across the jobs.

Everything here is a plain ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a date by the metrics-export reader: a calendar day,
# optionally followed by a time separated by a space or 'T', with optional
# seconds, fraction and a trailing 'Z'.
DATE_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2})([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z?)?$"

_TWO_POW_53 = 1 << 53


def filled(col: Column | str, default) -> Column:
    """``col`` with nulls replaced by ``default``.

    Unlike ``DataFrame.fillna`` this leaves NaN alone, and a string default
    applied to a non-string column first turns the column into a string.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(default, str):
        return F.coalesce(c.cast("string"), F.lit(default))
    return F.coalesce(c, F.lit(default))


def lenient_date(col: Column | str) -> Column:
    """Parse free text into a date, giving null for anything unreadable.

    Surrounding spaces are ignored.  The text must be a valid calendar day
    ``YYYY-MM-DD``, alone or followed by a time; impossible days such as
    2026-11-31, empty strings, ``NaT`` and other words become null.  Never
    raises, even with ANSI mode on.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    day = F.regexp_extract(c, DATE_TEXT_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, or 0.0 when ``den`` is not positive."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def zscore(x: Column, mean: Column, sd: Column) -> Column:
    """``(x - mean) / sd``; an undefined or infinite score becomes 0.0.

    A null or zero deviation (one row, constant feature) therefore gives 0.
    """
    z = F.try_divide(x.cast("double") - mean, sd)
    return (
        F.when(z.isNull() | F.isnan(z) | (F.abs(z) == float("inf")), F.lit(0.0))
        .otherwise(z)
        + F.lit(0.0)  # folds -0.0 into 0.0
    )


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform number in (0, 1] that depends only on ``seed`` and ``cols``.

    Used for reproducible sampling: a row's draw does not depend on how the
    data is partitioned or on the order rows arrive in.
    """
    parts = [F.lit(seed)] + [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.pmod(F.xxhash64(*parts), F.lit(_TWO_POW_53))
    return (h + F.lit(1)).cast("double") / F.lit(float(_TWO_POW_53))


def squared_distance(features: Sequence[Column], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance between a row's features and a fixed point."""
    terms = [(f - F.lit(float(c))) * (f - F.lit(float(c))) for f, c in zip(features, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(
    features: Sequence[Column], centres: Sequence[tuple[int, Sequence[float]]]
) -> Column:
    """Struct ``(d2, cluster)`` of the nearest of a small set of fixed centres.

    ``centres`` holds ``(cluster_id, coordinates)`` pairs.  Ties on distance
    go to the lower cluster id, because structs compare field by field.  The
    centres are literals, so labelling is a projection: no join, no shuffle.
    """
    if not centres:
        raise ValueError("at least one centre is needed")
    options = [
        F.struct(squared_distance(features, coords).alias("d2"), F.lit(int(cid)).alias("cluster"))
        for cid, coords in centres
    ]
    if len(options) == 1:
        return options[0]
    return F.least(*options)


CENTRE_SETS_TYPE = (
    "array<struct<m:int,cs:array<struct<c:int,v:array<double>>>,ps:array<struct<c:int,v:array<double>>>>>"
)


def centre_sets_json(sets: Sequence[tuple[int, Sequence[tuple[int, Sequence[float]]], Sequence[tuple[int, Sequence[float]]]]]) -> str:
    """The centres of many models as one JSON text.

    Each element is ``(m, cs, ps)``: a model index, its current centres and
    (possibly empty) previous centres, each centre a ``(c, v)`` pair.
    Python's float repr and Spark's JSON reader both round-trip doubles
    exactly.
    """

    def cents(cs):
        return [{"c": int(c), "v": [float(x) for x in v]} for c, v in cs]

    return json.dumps([{"m": int(m), "cs": cents(cs), "ps": cents(ps)} for m, cs, ps in sets])


def nearest_per_model(features: Sequence[str], sets_json: str) -> Column:
    """Per model: ``(m, now, before)``, the nearest current and previous centres.

    ``now`` and ``before`` are ``(d2, c)`` structs (null when a model has no
    previous centres); ties go to the lower id.  The centres are one JSON
    literal that Catalyst parses once while optimising (constant folding),
    so the plan stays small however many models and centres there are, and
    the expression is sent to the JVM as one SQL text.
    """

    def near(arr: str) -> str:
        terms = [f"(x.v[{j}] - cast(`{f}` as double)) * (x.v[{j}] - cast(`{f}` as double))" for j, f in enumerate(features)]
        return f"array_min(transform({arr}, x -> named_struct('d2', {' + '.join(terms)}, 'c', x.c)))"

    sets = f"from_json('{sets_json}', '{CENTRE_SETS_TYPE}')"
    return F.expr(
        f"transform({sets}, mm -> named_struct('m', mm.m, 'now', {near('mm.cs')}, 'before', {near('mm.ps')}))"
    )
