"""The whole corpus pipeline on small made-up tables."""

import random

import corpus_pipeline
from tests.llm.test_corpus import made


def write(spark, folder, documents, labels, benchmark):
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": (benchmark, "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_unwanted_documents_go_and_clean_ones_stay(spark, tmp_path):
    rng = random.Random(9)
    texts = {i: made(rng, 60) for i in range(400)}
    toxic = {i for i in range(400) if i % 8 == 0}
    for i in toxic:
        texts[i] += " nastyword"  # stands for an insult
    question = made(rng, 30)
    texts |= {500: texts[1], 501: f"{texts[2]} more", 502: f"{made(rng, 20)} {question}", 503: None, 504: ""}
    rows = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in texts.items()]
    write(spark, tmp_path, rows, [(i, 1, int(i in toxic)) for i in range(400)], [("q", question)])
    stages = [name for name, _ in corpus_pipeline.STAGES]
    assert stages == ["toxicity", "near duplicates", "benchmark decontamination", "source mix", "token files"]
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(texts) - toxic - {500, 501, 502}
    written = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in written} <= set(texts) - toxic - {500, 501, 502} and len(written) > 300


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
