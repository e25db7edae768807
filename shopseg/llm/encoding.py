"""Encode texts with a tokenizer file, remembering the ids of the pieces they are made of."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: The characters that the tokenizers' patterns count as white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LATIN, _SIGNS = "\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u02af", "!-&(-/:-@\\[-`{-~"
_LETTERS = f"0-9A-Za-z{_LATIN}"
#: Pieces that a byte-level tokenizer never joins characters across, and that it encodes alike whatever is around them:
#: white space with the letters and digits or the signs after it, if these end there.  An apostrophe may begin a piece
#: with letters, and other characters are left to the tokenizer, up to the next white space.
PIECE = re.compile(
    f"[{SPACE}]*(?:[{_LETTERS}]+(?![^{SPACE}{_SIGNS}'])|[{_SIGNS}]+(?![^{SPACE}{_LETTERS}])|[^{SPACE}]+)|[{SPACE}]+"
)
#: The same white space, character by character.
BLANKS = "".join(re.findall(f"[{SPACE}]", "".join(map(chr, range(0x3001)))))
#: White space before a space.  Elsewhere, a text may be cut before each space.
SPACED = re.compile(f" (?<=[{SPACE}] )")
#: Pieces that the tokenizer's pattern leaves whole.
SINGLE = re.compile(f" ?(?:[A-Za-z{_LATIN}]+|[0-9]+|[{_SIGNS}]+)")
#: Where a text may be cut for the same reason, from the characters on both sides.
CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])|(?<=[{_LETTERS}])(?=[{_SIGNS}'])|(?<=[{_SIGNS}])(?=[{_LETTERS}])")


def byte_characters() -> dict[int, str]:
    """The characters that byte-level vocabularies write bytes as: printable ones stand for themselves."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_AS_WRITTEN = byte_characters()


def read_tokenizer(path: str) -> str:
    """The tokenizer file's contents, to be sent along with tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Remembered(dict):
    """What ``make`` returned for at least the latest ``size`` keys; long keys are made anew each time."""

    LONGEST = 40

    def __init__(self, make: Callable[[str], Any], size: int) -> None:
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> Any:
        value = self.older.get(key) or self.make(key)
        if len(key) <= self.LONGEST:
            if len(self) >= self.size:  # what is met again is taken over
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class WordTable:
    """Ids of words with a space in front, in columns: the words that were asked for last come first.

    New words are encoded many at a time, which takes less time than one by
    one.  They have no spaces and don't end in white space.
    """

    REMEMBERED, TOGETHER = 500_000, 100

    def __init__(self, tokenizer: Tokenizer, special: list[str], dtype: np.dtype) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # there is a task for each core already
        self.tokenizer, self.special, self.dtype = tokenizer, special, dtype
        vocabulary = tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that begin with a space
        self.begins[[i for token, i in vocabulary.items() if token.startswith(_AS_WRITTEN[32])]] = True
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def find(self, words: pa.Array) -> pa.Array:
        """The ids of ``words``, which are all different."""
        places = pc.index_in(words, self.words)
        new, places = places.is_null().to_numpy(False), places.fill_null(0).to_numpy().astype(np.int64)
        older = np.ones(len(self.words), bool)
        older[places[~new]] = False
        places[new] = len(self.words) + np.arange(new.sum())
        ids = pa.concat_arrays([self.ids, self.encode(words.filter(pa.array(new)))]).take(pa.array(places))
        older = pa.array(np.flatnonzero(older)[: max(0, self.REMEMBERED - len(words))])
        self.words = pa.concat_arrays([words[: self.REMEMBERED], self.words.take(older)])
        self.ids = pa.concat_arrays([ids[: self.REMEMBERED], self.ids.take(older)])
        return ids

    def encode(self, words: pa.Array) -> pa.Array:
        found = [np.zeros(0, self.dtype)]
        for at in range(0, len(words), self.TOGETHER):
            some = words[at : at + self.TOGETHER].to_pylist()
            line = " " + " ".join(some)
            lines = [f" {word}" for word in some] if any(name in line for name in self.special) else [line]
            found += [np.array(x.ids, self.dtype) for x in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate(found)
        ends = np.append(np.flatnonzero(self.begins[ids]), len(ids)) * self.dtype.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])


class PieceEncoder:
    """Encodes whole texts word by word; most words of a corpus have been seen before.

    For tokenizers that split text by the byte-level pattern first, without
    normalising it.  With ``special``, a special token's name in a text becomes
    that token; otherwise it is plain text.
    """

    REMEMBERED = 250_000
    #: Characters after which ``encode_all`` leaves the rest to the next batch.
    AT_ONCE = 4_000_000

    def __init__(self, tokenizer: str, special: bool = False) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = not special
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()] if special else []
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.pieces = Remembered(lambda piece: self.pack(self.ids(piece)), self.REMEMBERED // 4)
        self.words = Remembered(self.after_space, self.REMEMBERED)

    @cached_property
    def table(self) -> WordTable:
        return WordTable(self.tokenizer, self.special, self.dtype)

    def ids(self, text: str) -> list[int]:
        if SINGLE.fullmatch(text):  # the model alone takes less than half the time
            return [token.id for token in self.model.tokenize(text.encode().decode("latin-1").translate(_AS_WRITTEN))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def after_space(self, word: str) -> bytes:
        """Ids of a word with a space in front."""
        if word.isascii() and word.isalpha():  # most new words: a single piece, written as it is
            return self.pack([token.id for token in self.model.tokenize(_AS_WRITTEN[32] + word)])
        first, *others = PIECE.findall(word) or [""]
        if not others or first[0] <= " ":
            return self.pack(self.ids(f" {word}"))
        return self.words[first] + b"".join(map(self.pieces.__getitem__, others))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian integers of ``dtype``."""
        if any(name in text for name in self.special):
            return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if SPACED.search(text):
            return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))
        first, *words = text.split(" ")
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(first))) + b"".join(map(self.words.__getitem__, words))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """What ``encode`` returns for each text; words are looked up once for many texts."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size >= self.AT_ONCE:
                yield from self.encode_batch(some)
                some, size = [], 0
        yield from self.encode_batch(some)

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        cut = [self.split(text) for text in texts]
        words = pc.split_pattern(pa.array([middle for _, middle, _ in cut], pa.large_string()), " ")
        different = words.flatten().dictionary_encode()
        ids = self.table.find(different.dictionary).take(different.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type))
        for (first, _, last), middle in zip(cut, joined, strict=True):
            yield self.encode(first) + middle.as_py() + self.encode(last)

    def split(self, text: str) -> tuple[str, str | None, str]:
        """What is before the first space, words with single spaces between them, and white space at the end."""
        body = text.rstrip(BLANKS)
        first, space, middle = body.partition(" ")
        if not space or SPACED.search(body) or any(name in text for name in self.special):
            return text, None, ""
        return first, middle, text[len(body) :]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str, special: bool = False) -> PieceEncoder:
    """The process's own encoder: later tasks profit from the words that earlier ones met."""
    return PieceEncoder(tokenizer, special)
