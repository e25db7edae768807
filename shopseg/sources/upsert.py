"""Key-based upsert of DataFrames (merge without a table format)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace or add to the rows of ``target`` by ``key``.

    A target row whose key appears in ``updates`` is dropped (anti join) and
    every update row is added, so no key appears twice as long as
    ``updates`` has one row per key.  Applying the same updates twice gives
    the same result.
    """
    keep = target.join(updates.select(*key).distinct(), list(key), "left_anti")
    return keep.unionByName(updates.select(*target.columns))
