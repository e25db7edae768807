"""Mix sources to target weights: repeat or thin out documents so that each source has its share of words.

A source's repetition rate is its target over its size.  Each document is
taken floor(rate) times, and once more with probability rate - floor(rate),
decided by a hash of its key, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopseg.sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources, in order of their names with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)])


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Divide ``share`` times all words among ``sources`` (source, source_size, weight) by weight.

    No source gets more than ``most`` times its size; what it can't take goes
    to the others by weight, until none is above.  Adds ``target`` and
    ``rate``; a source without words has the rate 0.
    """
    limit = most * F.col("source_size")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, full = 0.0, -1
    while True:  # ends: the sources at their limit only become more
        at_limit = F.col("weight") * per_weight >= limit
        now = sources.agg(
            F.count_if(at_limit).alias("full"),
            F.sum(F.when(at_limit, limit).otherwise(0.0)).alias("given"),
            F.sum(F.when(at_limit, 0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if now["full"] == full or not now["weight"]:
            break
        per_weight, full = (total - now["given"]) / now["weight"], now["full"]
    target = F.least(F.col("weight") * per_weight, limit) if now["weight"] else limit
    return sources.withColumn("target", target.cast("double")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )


def draw(key: str, text: str, seed: int = 0) -> Column:
    """A number from 0 to 1 for each row, by its key and text.  Rows without a key are told apart by their order."""
    order = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    return F.pmod(F.xxhash64(F.lit(seed), key, text, order), F.lit(1 << 52)) / float(1 << 52)


def copies(rate: Column, drawn: Column) -> Column:
    """How often a document is taken: floor(``rate``), plus one with the probability of the rest."""
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")).cast("long")


def mix(docs: DataFrame, key: str, text: str, source: str, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """How often each row of ``docs`` is taken, and its source's figures.

    Returns the key, ``size`` (words), ``source``, ``source_size``,
    ``target`` and ``copies``.  Rows without a source form one source;
    rows with equal keys and texts are drawn alike; null texts have the size 0.
    """
    sized = materialize(docs.select(F.col(key), F.col(source).alias("source"), word_count(text).alias("size"), draw(key, text).alias("drawn")), "sizes")
    sources = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    sources = materialize(cyclic_weights(sources, weights), "source-weights")
    targets = materialize(source_targets(sources, share, most), "source-targets").withColumnRenamed("source", "of")
    return sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        key, "size", "source", "source_size", "target", copies(F.col("rate"), F.col("drawn")).alias("copies")
    )


def mixed_documents(docs: DataFrame, key: str, text: str, source: str, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with their columns unchanged."""
    rates = materialize(
        mix(docs, key, text, source, weights, share, most)
        .groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"))
        .select(F.col("source").alias("__of"), F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0).alias("__rate")),
        "mix-rates",
    )
    taken = F.array_repeat(F.lit(0), copies(F.col("__rate"), F.col("__drawn")).cast("int"))
    return (
        docs.withColumn("__drawn", draw(key, text)).join(rates, F.col(source).eqNullSafe(F.col("__of")))
        .withColumn("__copy", F.explode(taken))
        .select(*docs.columns)
    )
