"""From raw documents to token files for training, in five stages.

Toxic documents go, one document of each class of near duplicates stays,
documents with benchmark questions go, the sources are mixed to their
weights, and the result is written as token ids.  Each stage's output is a
Parquet table that the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm import queries
from shopseg.llm.decontamination import drop_contaminated
from shopseg.llm.mixing import mixed_documents
from shopseg.llm.near_duplicates import drop_near_duplicates
from shopseg.llm.token_files import read_token_files, write_token_files
from shopseg.llm.toxicity import tagging
from shopseg.sources.tables import materialize, read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    toxicity = tagging(queries.toxicity_tagger(spark, sf_dir))
    return docs.where(toxicity(F.col("text"))["score"] < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs, "doc_id", "text")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return drop_contaminated(docs, "doc_id", "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out to the sources' weights."""
    return mixed_documents(docs, "doc_id", "text", "source", queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MOST_REPEATED)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents; returns where each document lies in them."""
    shards = write_token_files(docs, "doc_id", "text", queries.tokenizer(), queries.END_OF_DOCUMENT, run_dir(spark, "corpus"))
    return read_token_files(shards, "doc_id", docs.schema["doc_id"].dataType.simpleString())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
