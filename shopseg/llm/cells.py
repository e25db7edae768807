"""Compare all members of groups of any size, in cells of bounded size.

A group's members are dealt into chunks, and every pair of its chunks makes
a cell, so each pair of members meets in one cell.  A small group is one
cell.  Tasks read whole cells from sorted rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members in a chunk, about.
CHUNK = 256
_CELL = ("grp", "low", "high")


def in_cells(members: DataFrame, member: str) -> DataFrame:
    """Send each row of ``members`` (``grp``, ``n``: the group's size, ``member``, more) to its cells.

    Adds ``low`` and ``high``, the chunks that the cell compares, and
    ``chunk``, the row's own.  Each cell lies in one partition, in one piece.
    """
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    dealt = members.withColumn("chunk", F.pmod(F.xxhash64(member), chunks).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    placed = met.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other")).drop("other", "n")
    return placed.repartition(*_CELL).sortWithinPartitions(*_CELL)


def whole_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The cells in sorted ``batches``, each in one table."""
    parts: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in _CELL])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        table = pa.Table.from_batches([batch])
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(keys[:, start])
            if parts and key != last:
                yield pa.concat_tables(parts)
                parts = []
            parts.append(table.slice(start, end - start))
            last = key
    if parts:
        yield pa.concat_tables(parts)


def compare_cells(placed: DataFrame, compare: Callable[[pa.Table, np.ndarray], dict], schema: str) -> DataFrame:
    """Apply ``compare`` to every cell: its rows, and the pairs of rows to compare (2 x n).

    ``compare`` returns columns; ``schema`` names them in order.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[pa.RecordBatch] = []
        for cell in whole_cells(batches):
            chunk = cell.column("chunk").to_numpy()
            low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
            if low == high:
                pairs = np.stack(np.triu_indices(len(chunk), 1))
            else:
                pairs = np.stack([x.ravel() for x in np.meshgrid(np.flatnonzero(chunk == low), np.flatnonzero(chunk == high))])
            if pairs.shape[1]:
                ready.append(pa.RecordBatch.from_pydict(compare(cell, pairs)))
            if len(ready) >= 1_000:
                yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
                ready = []
        if ready:
            yield from pa.Table.from_batches(ready).combine_chunks().to_batches()

    return placed.mapInArrow(run, schema)


def roots(size: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that ``pairs`` (2 x n) connect it to."""
    root = np.arange(size)
    while pairs.shape[1]:
        least = np.minimum(root[pairs[0]], root[pairs[1]])
        now = root.copy()
        np.minimum.at(now, root[pairs[0]], least)
        np.minimum.at(now, root[pairs[1]], least)
        now = now[now]
        if (now == root).all():
            break
        root = now
    while (root[root] != root).any():
        root = root[root]
    return root
