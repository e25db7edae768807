"""Language identification on held-out documents and on odd rows."""

import os

from pyspark.sql import functions as F

from shopseg.llm import queries
from shopseg.llm.languages import UNKNOWN, Classifier, classifying, dictionaries


def test_held_out_languages(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    langs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    told = queries.document_language(spark, data).where("held_out").join(langs, "doc_id").toPandas()
    assert (told.lang_pred == told.lang).mean() >= 0.99
    assert (told.lang_pred == told.lang)[told.sure].mean() >= 0.999


def test_odd_rows(spark):
    rows = [("the house is near the river and the wood", "en"), ("das Haus ist am Fluss und am Wald", "de"), (None, "en"), ("", "de"), ("no label", None)] * 3
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("told", F.lit("clashing name"))
    learned = dictionaries(docs, "text", "lang")
    assert list(learned) == ["de", "en"]  # ties by name
    texts = [None, "", "123 !?\n", "²½", "near the river the house", "am Fluss ist das Haus", "das Haus am Wald " * 100_000]
    made = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r["id"]: r["told"] for r in made.select("id", classifying(learned)(F.col("text")).alias("told")).collect()}
    assert [got[i]["lang"] for i in range(7)] == [UNKNOWN] * 4 + ["en", "de", "de"]
    assert all(0 <= r["score"] <= 1 for r in got.values()) and not got[0]["sure"] and got[6]["sure"]
    assert dictionaries(docs.limit(0), "text", "lang") == {} and Classifier({}).classify("text") == (UNKNOWN, 0.0, False)
    assert made.limit(0).select(classifying({})(F.col("text"))).count() == 0
