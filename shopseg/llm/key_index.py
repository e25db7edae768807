"""A minimal perfect hash over the keys of one shard.

Every key has a slot of its own between 0 and the number of keys.  Keys are
thrown at a row of bits; those that land alone take their bit, the rest go
on to a next, smaller row.  A key's slot is the number of bits set before
its own.  Stored fingerprints tell other keys from those in the index.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Bits per key in each row.
ROOM = 2
_STEP, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


def digests(keys: list) -> np.ndarray:
    """Two independent 64-bit hashes for each key, by the key's text."""
    whole = b"".join(xxhash.xxh3_128_digest(str(k).encode()) for k in keys)
    return np.frombuffer(whole, "<u8").reshape(-1, 2)


def _spots(hashed: np.ndarray, row: int, size: int) -> np.ndarray:
    x = hashed[:, 0] ^ np.uint64((row + 1) * _STEP % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * _MIX + hashed[:, 1]
    x = (x ^ (x >> np.uint64(27))) * _MIX
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class KeyIndex:
    def __init__(self, rows: np.ndarray, bits: np.ndarray, prints: np.ndarray) -> None:
        self.rows, self.bits, self.prints = rows, bits, prints
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, hashed: np.ndarray) -> KeyIndex:
        """Index distinct keys by their ``digests``."""
        rows, bits, left = [], [], hashed
        while len(left):
            size = -(-ROOM * len(left) // 64) * 64
            spots = _spots(left, len(rows), size)
            alone = np.bincount(spots, minlength=size) == 1
            rows.append(size)
            bits.append(np.packbits(alone, bitorder="little"))
            left = left[~alone[spots]]
        index = cls(np.array(rows, np.int64), np.concatenate(bits or [np.zeros(0, np.uint8)]), np.zeros(len(hashed), np.uint32))
        index.prints[index._slots(hashed)] = hashed[:, 1].astype(np.uint32)
        return index

    def _slots(self, hashed: np.ndarray) -> np.ndarray:
        slots, open_, start = np.full(len(hashed), -1), np.arange(len(hashed)), 0
        for row, size in enumerate(self.rows.tolist()):
            spots = _spots(hashed[open_], row, size) + start
            byte, bit = self.bits[spots >> 3], (spots & 7).astype(np.uint8)
            found = (byte >> bit & 1).astype(bool)
            lower = byte & ((np.uint8(1) << bit) - np.uint8(1)).astype(np.uint8)
            slots[open_[found]] = (self.before[spots >> 3] + np.bitwise_count(lower))[found]
            open_, start = open_[~found], start + size
            if not len(open_):
                break
        return slots

    def find(self, hashed: np.ndarray) -> np.ndarray:
        """The keys' slots, -1 for keys that aren't in the index (a wrong one passes once in 2**32)."""
        slots = self._slots(hashed)
        if len(self.prints):
            slots[self.prints[slots] != hashed[:, 1].astype(np.uint32)] = -1
        return slots
