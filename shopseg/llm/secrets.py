"""Find credentials in texts: known formats, and strings that look random.

Known formats are matched by pattern.  Strings of no known format are judged
by two character Markov models, one of random strings and one of ordinary
identifiers: a string is a secret when the models' log-likelihood ratio per
character exceeds a threshold.  Everything runs as built-in functions.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.llm.spans import let, listing, outside, with_spans

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Formats by kind, in the order in which spans at the same place are listed.
FORMATS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
}
LEAST_ASSIGNED = 6
#: What the Markov models judge: unbroken runs of characters that keys are written in.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Weight, in pairs seen, of a character's overall frequency when its frequency after another is estimated.
BACKOFF = 5.0
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"


#: What joins the parts of ordinary names, paths, numbers and dividing lines.
JOINTS = ("_", "-", "/", "", "---", "===", "___", "+")


def _names(word: Column, place: Column) -> Column:
    """An ordinary string made of ``word`` and numbers, as in file names, dates, order numbers and identifiers."""
    joint = F.element_at(F.lit(list(JOINTS)), (place % len(JOINTS) + 1).cast("int"))
    digits = F.lpad(F.abs(F.xxhash64(word) % 10**18).cast("string"), 18, "0")
    cased = F.when(place % 3 == 0, F.upper(word)).when(place % 3 == 1, F.initcap(word)).otherwise(F.lower(word))
    return F.call_function("concat_ws", joint, cased, F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.lower(word), cased, F.substring(digits, 7, 12))


def labelled_samples(docs: DataFrame, text: str) -> DataFrame:
    """Strings to train on, from texts.

    Random are values in known formats and digests of the texts.  Ordinary are
    the texts' words, and names made of them and of numbers.  Returns
    ``value`` and ``random`` (boolean).
    """
    texts = docs.select(F.col(text).alias("text"))
    found = with_spans(texts, "text", FORMATS)
    digest = F.sha2("text", 512)
    known = F.concat(
        F.transform("assign", lambda s: F.regexp_extract(s["value"], ASSIGNMENT, 1)),
        F.transform("access", lambda s: s["value"]),
        F.transform("hex", lambda s: s["value"]),
        F.array(digest, F.regexp_replace(F.base64(F.unhex(digest)), "[=\\s]", "")),
    )
    random = found.select(F.explode(known).alias("value"), F.lit(True).alias("random")).where(F.length("value") >= 16)
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{6,}+(?![0-9+/=])"), F.lit(0))
    ordinary = texts.select(F.explode(F.concat(words, F.transform(words, _names))).alias("value"), F.lit(False).alias("random"))
    return random.unionByName(ordinary)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random against ordinary) of each pair of neighbouring characters.

    ``samples`` has ``value`` and ``random``.  The result is a row-major
    square over ``ALPHABET``; without samples of both kinds it is all zero,
    so nothing looks random.
    """
    chars = F.split("value", "")
    pairs = (
        samples.where(F.length("value") > 1)
        .select("random", chars.alias("chars"))
        .select("random", F.explode(F.zip_with(F.slice("chars", 1, F.size("chars") - 1), F.slice("chars", 2, F.size("chars") - 1), lambda a, b: F.concat(a, b))).alias("pair"))
        .where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
        .groupBy("random", "pair").count()
    )
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for row in pairs.collect():  # at most two rows for each pair of characters of the alphabet
        counts[row["random"]][row["pair"]] = row["count"]
    if not all(counts.values()):
        return [0.0] * len(ALPHABET) ** 2

    model = {}
    for kind, found in counts.items():
        starts, ends = Counter(), Counter()
        for (a, b), n in found.items():
            starts[a] += n
            ends[b] += n
        total = ends.total() + 0.5 * len(ALPHABET)
        model[kind] = {
            a + b: math.log((found[a + b] + BACKOFF * (ends[b] + 0.5) / total) / (starts[a] + BACKOFF))
            for a in ALPHABET
            for b in ALPHABET
        }
    return [model[True][a + b] - model[False][a + b] for a in ALPHABET for b in ALPHABET]


def randomness(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio of the neighbouring characters of ``value``, which has two or more."""
    ratios = F.lit(model)
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    total = let(
        F.struct(places.alias("at"), ratios.alias("ratios")),
        lambda v: F.aggregate(
            v["at"],
            F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
            lambda acc, at: F.struct(
                at.alias("last"),
                (acc["sum"] + F.when(acc["last"] < 0, 0.0).otherwise(v["ratios"][acc["last"] * len(ALPHABET) + at])).alias("sum"),
            ),
        )["sum"],
    )
    return total / (F.length(value) - 1)


def find_secrets(docs: DataFrame, key: str, text: str, model: list[float], threshold: float = 1.0) -> DataFrame:
    """Spans of secrets in each row of ``docs``.

    Returns the key and a column of spans per kind: ``assign``, ``access``,
    ``hex`` and ``random``.  Random strings never overlap the other kinds.
    Null and empty texts have no spans; repeated rows each return a row.
    """
    rows = docs.select(F.col(key), F.col(text).alias("__text"))
    found = with_spans(rows, "__text", {**FORMATS, "random": CANDIDATE})
    long_enough = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 1)) >= LEAST_ASSIGNED)
    new = F.filter(
        outside(F.col("random"), *FORMATS), lambda s: randomness(s["value"], model) > threshold
    )
    return found.withColumn("assign", long_enough).select(
        key, *FORMATS, F.when(F.size("random") > 0, new).otherwise(F.col("random")).alias("random")
    )


def secret_report(found: DataFrame, key: str) -> DataFrame:
    """Counts per format, a digest of the spans in known formats, and all spans as text."""
    return found.select(
        key,
        *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMATS),
        F.sha2(listing([*FORMATS]), 256).alias("base_sha256"),
        listing([*FORMATS, "random"]).alias("spans"),
    )
