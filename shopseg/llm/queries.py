"""The operators applied to the corpus tables, with production parameters.

Each function takes a session and the folder that holds the tables, works on
every row of its table and returns its full result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.alignment import align, count_links
from shopseg.llm.decontamination import find_benchmark_items
from shopseg.llm.edited_counts import recount
from shopseg.llm.encoding import read_tokenizer
from shopseg.llm.languages import classifying, dictionaries
from shopseg.llm.mixing import mix
from shopseg.llm.near_duplicates import link_near_duplicates
from shopseg.llm.pages import extract_pages
from shopseg.llm.personal_data import SCORES, find_personal_data, personal_data_report
from shopseg.llm.quality import judge_documents
from shopseg.llm.sampling import hashed_sample
from shopseg.llm.secrets import find_secrets, labelled_samples, secret_report, train
from shopseg.llm.token_files import read_token_files, write_token_files
from shopseg.llm.toxicity import Tagger, tagging
from shopseg.llm.toxicity import train as train_tagger
from shopseg.sources.tables import materialize, read_table, run_dir

#: Documents whose strings train the models of random strings.
SECRET_TRAINING_DOCUMENTS = 5_000
#: Labelled documents that train the toxicity tagger, half of them toxic.
TOXICITY_TRAINING_DOCUMENTS = 4_000
TOKENIZER = "byte_bpe_50k.json"
SECOND_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_REPEATED = 2.0


def tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and places of known formats and of random strings."""
    docs = read_table(spark, data_dir, "documents")
    model = train(labelled_samples(hashed_sample(docs, "doc_id", SECRET_TRAINING_DOCUMENTS), "text"))
    return secret_report(find_secrets(docs, "doc_id", "text", model), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether its own rules and its source's record keep it."""
    return judge_documents(read_table(spark, data_dir, "documents"), "doc_id", "text", "source")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to binary shards, and list what the shards hold."""
    docs = read_table(spark, data_dir, "documents")
    shards = write_token_files(docs, "doc_id", "text", tokenizer(), END_OF_DOCUMENT, run_dir(spark, "token-files"))
    return read_token_files(shards, "doc_id", docs.schema["doc_id"].dataType.simpleString())


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    docs = read_table(spark, data_dir, "documents")
    return personal_data_report(find_personal_data(docs, "doc_id", "text"), "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, repeats counted."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix(docs, "doc_id", "text", "source", SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATED)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, data_dir, "pages"), ["page_id", "url"], "html")


def near_duplicate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text").drop("content")


def toxicity_tagger(spark: SparkSession, data_dir: str) -> Tagger:
    """A tagger trained on labelled documents, leaving out every fifth by a checksum of its id."""
    labels = read_table(spark, data_dir, "labels").where(~held_out() & F.col("toxic").isNotNull())
    sampled = [hashed_sample(labels.where(F.col("toxic") == t), "doc_id", TOXICITY_TRAINING_DOCUMENTS // 2) for t in (0, 1)]
    chosen = materialize(sampled[0].unionByName(sampled[1]).select("doc_id", "toxic"), "toxicity-labels")
    rows = read_table(spark, data_dir, "documents").join(chosen, "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return train_tagger([r["text"] or "" for r in rows], [r["toxic"] == 1 for r in rows])


def held_out() -> Column:
    """Whether a document's labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and the places of its toxic words."""
    docs = read_table(spark, data_dir, "documents")
    tagged = docs.select("doc_id", tagging(toxicity_tagger(spark, data_dir))(F.col("text")).alias("toxicity"))
    return tagged.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark questions, with changed values or not."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = find_benchmark_items(docs, "doc_id", "text", items, "item_id", "text")
    return found.drop("content").withColumnRenamed("item", "item_id")


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count before and after its personal data is masked."""
    docs = read_table(spark, data_dir, "documents").select(F.struct("doc_id", "text").alias("doc"), "text")
    found = find_personal_data(docs, "doc", "text")
    edits = F.concat(*(F.transform(kind, _mask(f"<{kind}>")) for kind in SCORES))
    return recount(found.select("doc.*", edits.alias("edits")), "doc_id", "text", F.col("edits"), tokenizer())


def _mask(by: str) -> Callable[[Column], Column]:
    return lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(by).alias("replacement"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from labelled documents without every fourth by a checksum of its id."""
    docs = read_table(spark, data_dir, "documents")
    apart = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    told = docs.select("doc_id", apart.alias("held_out"), classifying(dictionaries(docs.where(~apart), "text", "lang"))(F.col("text")).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), F.col("told.score").alias("score"), F.col("told.sure").alias("sure"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document fit together, and how usual their links are in the corpus."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], SECOND_TOKENIZER), "rb") as file:
        files = tokenizer(), file.read()
    aligned = align(read_table(spark, data_dir, "documents"), "doc_id", "text", *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counts = count_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "same", "links"), *files)
    return counts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
