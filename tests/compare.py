"""Helpers to compare a Spark job's result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["shop_events", "new_client_events", "metrics_export", "segment_models", "segment_centroids"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_equal(a: list[tuple], b: list[tuple], rel: float = 1e-6, abs_tol: float = 1e-6) -> tuple[bool, str]:
    """Compare two multisets of rows; doubles within a tolerance."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa = sorted((tuple(_norm(x) for x in r) for r in a), key=_key)
    sb = sorted((tuple(_norm(x) for x in r) for r in b), key=_key)
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb):
            return False, f"column counts differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"values differ: {ra} vs {rb}"
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"values differ: {ra} vs {rb}"
            elif x != y:
                return False, f"values differ: {ra} vs {rb}"
    return True, ""
