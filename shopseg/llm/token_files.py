"""Write a corpus as token ids in binary shards, with keyed access to every document.

A folder of shards holds the documents in ascending order of their keys.
``<shard>.ids`` is the ids of its documents, one after another, as
little-endian integers of two or four bytes.  ``<shard>.idx`` is a NumPy
archive: where each document ends, the keys, and a minimal perfect hash from
a key to its documents.  A task writes its shard under a name of its own and
renames it when complete, so repeated and lost tasks leave no partial shard.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopseg.llm.encoding import shared_encoder
from shopseg.llm.key_index import KeyIndex, digests
from shopseg.sources.tables import materialize

#: Documents handed on at a time when shards are read.
READ = 5_000
SHARDS = "shard int, path string, width int, documents long, tokens long"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    local = folder.startswith("file:/") and not folder.startswith("file://")
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if local else folder)


def _write_shard(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, folder: str) -> Iterator[pa.RecordBatch]:
    encoder, keys, lengths = shared_encoder(tokenizer, special=True), [], []
    end = np.array([end_id], encoder.dtype).tobytes()
    files, root = _open_folder(folder)
    files.create_dir(root)
    shard = TaskContext.get().partitionId()
    part, path = f"{root}/.{uuid.uuid4().hex}", f"{root}/{shard:06d}"
    with files.open_output_stream(f"{part}.ids") as out:
        for batch in batches:
            keys.append(batch.column(0))
            for ids in encoder.encode_all(text.as_py() or "" for text in batch.column(1)):
                lengths.append(len(ids) // encoder.dtype.itemsize + 1)
                out.write(ids + end)
    if not lengths:
        files.delete_file(f"{part}.ids")
        return
    with files.open_output_stream(f"{part}.idx") as out:
        out.write(_pack_index(pa.concat_arrays(keys), np.cumsum(lengths)))
    files.move(f"{part}.ids", f"{path}.ids")
    files.move(f"{part}.idx", f"{path}.idx")
    row = {"shard": shard, "path": f"{folder}/{shard:06d}", "width": encoder.dtype.itemsize, "documents": len(lengths), "tokens": sum(lengths)}
    yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("path", pa.string()), ("width", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]))


def _pack_index(keys: pa.Array, ends: np.ndarray) -> bytes:
    """Equal keys are neighbours: the index has the first document of each key and their number."""
    named = keys.drop_null().to_pylist()  # nulls come first and aren't indexed
    first = np.array([i for i, k in enumerate(named) if i == 0 or k != named[i - 1]], np.int64)
    hashed = digests([named[i] for i in first])
    index = KeyIndex.build(hashed)
    slots, documents = index.find(hashed), np.zeros((len(first), 2), np.int64)
    documents[slots, 0] = first + keys.null_count
    documents[slots, 1] = np.diff(np.append(first, len(named)))
    stored = io.BytesIO()
    with pa.ipc.new_stream(stored, pa.schema([("key", keys.type)])) as out:
        out.write_batch(pa.record_batch([keys], ["key"]))
    packed = io.BytesIO()
    np.savez(packed, ends=ends, keys=np.frombuffer(stored.getvalue(), np.uint8), documents=documents, rows=index.rows, bits=index.bits, prints=index.prints)
    return packed.getvalue()


class Shard:
    """One shard, opened for reading."""

    def __init__(self, path: str, width: int) -> None:
        folder, _, name = path.rpartition("/")
        files, root = _open_folder(folder)
        with files.open_input_file(f"{root}/{name}.idx") as file:
            stored = np.load(io.BytesIO(file.read()))
            self.ends, self.documents = stored["ends"], stored["documents"]
            self.index = KeyIndex(stored["rows"], stored["bits"], stored["prints"])
            self.keys = pa.ipc.open_stream(stored["keys"].tobytes()).read_all().column("key").combine_chunks()
        self.payload, self.dtype = files.open_input_file(f"{root}/{name}.ids"), np.dtype(f"<u{width}")

    def find(self, keys: list) -> np.ndarray:
        """First document and number of documents for each key; (-1, 0) for keys the shard doesn't have."""
        slots = self.index.find(digests(keys))
        found = np.tile(np.array([-1, 0]), (len(keys), 1))
        found[slots >= 0] = self.documents[slots[slots >= 0]]
        return found

    def start(self, document: int) -> int:
        return int(self.ends[document - 1]) if document else 0

    def tokens(self, document: int, count: int = 1) -> np.ndarray:
        """The ids of ``count`` documents from ``document`` on."""
        start, end = self.start(document), int(self.ends[document + count - 1])
        return np.frombuffer(self.payload.read_at((end - start) * self.dtype.itemsize, start * self.dtype.itemsize), self.dtype)


def write_token_files(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode the texts of ``docs``, each followed by ``end_id``, into shards in ``folder``, a new one.

    ``tokenizer`` is the tokenizer file's contents.  Null texts are empty; the
    name of a special token in a text becomes that token.
    Documents without a key come first and are only reached by position;
    repeated keys keep all their documents.  Returns the shards in order
    (``SHARDS``), with ``start``, the ids in the shards before.
    """
    ordered = [F.col(key).asc_nulls_first(), F.xxhash64(text)]
    placed = docs.select(F.col(key), F.col(text)).repartitionByRange(*ordered).sortWithinPartitions(*ordered)
    written = materialize(placed.mapInArrow(lambda batches: _write_shard(batches, tokenizer, end_id, folder), SHARDS), "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, key: str, kind: str) -> DataFrame:
    """A row for each document, read from the shards through their key index.

    ``kind`` is the keys' type.  Returns the key, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit integers).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            shard = Shard(row["path"], row["width"])
            unnamed = shard.keys.null_count
            for at in range(0, unnamed, READ):
                yield summary(shard, row["start"], [(None, i) for i in range(at, min(at + READ, unnamed))])
            distinct = shard.keys.drop_null().unique()
            for at in range(0, len(distinct), READ):
                keys = distinct.slice(at, READ).to_pylist()
                found = zip(keys, shard.find(keys).tolist(), strict=True)
                yield summary(shard, row["start"], [(k, i) for k, (first, n) in found for i in range(first, first + n)])

    def summary(shard: Shard, before: int, found: list[tuple]) -> pa.RecordBatch:
        low = found[0][1]
        ids, base = shard.tokens(low, found[-1][1] - low + 1).astype("<u4"), shard.start(low)
        places = [(shard.start(i), int(shard.ends[i])) for _, i in found]
        return pa.record_batch(
            [
                pa.array([k for k, _ in found], shard.keys.type),
                pa.array([before + s for s, _ in places], pa.int64()),
                pa.array([e - s for s, e in places], pa.int64()),
                pa.array([zlib.crc32(ids[s - base : e - base]) for s, e in places], pa.int64()),
            ],
            [key, "start", "n_tokens", "ids_crc32"],
        )

    spread = shards.repartition(max(1, shards.count()))
    return spread.mapInArrow(read, f"`{key}` {kind}, start long, n_tokens long, ids_crc32 long")
