"""Tell the language of texts by how well they compress.

Each language has a dictionary: plain text of its own, up to
``DICTIONARY`` bytes.  A text is compressed once with each dictionary, and
the language whose dictionary makes it smallest is its language.  Long texts
are compressed in blocks, each beside the dictionary, and the sizes added up.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a dictionary, and the documents and characters of each that it is made from, at most.
DICTIONARY, DOCUMENTS, EXCERPT = 48 << 10, 200, 2_000
LEVEL, BLOCK = 6, 32 << 10
#: How surely a byte saved speaks for a language, in bits, and the score below which a text is too close to call.
BITS_A_BYTE, SURE = 0.5, 0.75
UNKNOWN = "und"
_OTHER = re.compile(r"[\W\d_]+")


def plain(text: str) -> bytes:
    """The words of a text in lower case, without digits and signs."""
    return f" {_OTHER.sub(' ', text.lower())} ".encode(errors="replace")


def dictionaries(docs: DataFrame, text: str, lang: str) -> dict[str, bytes]:
    """A dictionary for each language of the labelled rows of ``docs``, the most frequent language first.

    Rows without a text or a language teach nothing.  Reruns choose the same
    rows, by a hash of their texts.
    """
    labelled = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    shares = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, DOCUMENTS / n))))
    drawn = F.pmod(F.xxhash64(F.lit("language"), "text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000
    rows = labelled.where(drawn).select("lang", F.substring("text", 1, EXCERPT).alias("text")).distinct().collect()
    texts: dict[str, list[bytes]] = {name: [] for name in sorted(counts, key=lambda name: (-counts[name], name))}
    for row in sorted(rows):
        texts[row["lang"]].append(plain(row["text"]))
    made = {}
    for name, parts in texts.items():
        random.Random(name).shuffle(parts)
        made[name] = b"".join(parts)[-DICTIONARY:]
    return made


class Classifier:
    """Compressors for ``dictionaries``; the first language wins ties, which only very short texts have."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.compressors = {}
        for name, content in dictionaries.items():
            prepared = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            prepared.precompute_compress(level=LEVEL)
            self.compressors[name] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=prepared, write_content_size=False, write_checksum=False, write_dict_id=False
            ).compress

    def sizes(self, text: str) -> dict[str, int]:
        """Compressed bytes of a text by language."""
        data = plain(text)
        blocks = [data[at : at + BLOCK] for at in range(0, len(data), BLOCK)]
        return {name: sum(len(compress(block)) for block in blocks) for name, compress in self.compressors.items()}

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score, and whether the margin to the next language is wide enough to be sure."""
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        sizes = self.sizes(text)
        best = min(sizes, key=sizes.__getitem__)
        score = 1 / sum(2.0 ** (BITS_A_BYTE * (sizes[best] - size)) for size in sizes.values())
        return best, score, score >= SURE


def classifying(dictionaries: dict[str, bytes]) -> Callable[[Column], Column]:
    """A function of a text column that returns a struct of ``lang``, ``score`` (0 to 1) and ``sure``.

    Texts that are null or have no letter are ``UNKNOWN`` with the score 0,
    and so is every text when no language was learned.  Texts whose margin is
    narrow still name the nearest language and aren't ``sure``; callers that
    reject them test that.
    """

    def run(batches: Iterable[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(dictionaries)
        for batch in batches:
            yield pd.DataFrame([classifier.classify(text) for text in batch], columns=["lang", "score", "sure"])

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, "struct<lang:string,score:double,sure:boolean>")
