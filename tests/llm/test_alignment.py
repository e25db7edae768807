"""Token alignment against a comparison of all tokens with all, on small made-up texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopseg.llm import queries
from shopseg.llm.alignment import align, count_links
from shopseg.llm.encoding import byte_characters


@pytest.fixture(scope="module")
def plain():
    """Functions that give each whole text's tokens as ids and bytes, and both tokenizers' files."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, queries.SECOND_TOKENIZER), "rb") as file:
        files = queries.tokenizer(), file.read()
    first, second = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    of_byte = {c: b for b, c in byte_characters().items()}

    def a(text):
        return [(i, bytes(of_byte[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]

    def b(text):
        names = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        return [(i, bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]

    return a, b, files


def by_definition(text, a, b):
    """Groups and links of one text, comparing every token with every other."""
    if not text or any(b"".join(t for _, t in tokens) != f" {text}".encode() for tokens in (a(text), b(text))):
        return "", Counter()
    placed = []
    for tokens in (a(text), b(text)):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        placed.append([(i, end - len(t), end) for (i, t), end in zip(tokens, ends)])
    links = Counter((i, j) for i, s, e in placed[0] for j, t, f in placed[1] if max(s, t) < min(e, f))
    groups, start = [], 0
    for cut in sorted({e for _, _, e in placed[0]} & {e for _, _, e in placed[1]}):
        groups.append("|".join(",".join(str(i) for i, s, _ in tokens if start <= s < cut) for tokens in placed))
        start = cut
    return ";".join(groups), links


def test_alignment_matches_all_pairs_of_tokens(spark, plain):
    a, b, files = plain
    rng = random.Random(6)
    parts = ["The ", "thing", "ation ", "\n", "\r\n", ");\r\n", " ", "  ", "é", "ß", "12", "3.", "don't", "中", "🙂", "\x1c", "\xa0", "naïve ", "<s>", "<|endoftext|>", "."]
    texts = [None, "", " ", "x", "a▁b", *("".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(300))]
    rows = [*enumerate(texts), (None, "no key"), (7, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("same", F.lit("clashing name"))
    expected = [(key, *by_definition(text, a, b)) for key, text in rows]
    total = sum((links for _, _, links in expected), Counter())
    highest = Counter()
    for (_, j), n in total.items():
        highest[j] = max(highest[j], n)
    got = count_links(align(docs, "doc_id", "text", *files), *files).collect()
    assert sorted((str(r["doc_id"]), r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in got) == sorted(
        (str(key), groups, links.total(), sum(n for pair, n in links.items() if total[pair] == highest[pair[1]]), sum(n * total[pair] for pair, n in links.items()))
        for key, groups, links in expected
    )
    for r in got:
        groups = [g.split("|") for g in r["groups"].split(";")] if r["groups"] else []
        assert (r["n_groups"], r["n_a"], r["n_b"]) == (len(groups), *(sum(g[i].count(",") + 1 for g in groups) for i in (0, 1)))


def test_empty_tables_and_long_texts(spark, plain):
    a, b, files = plain
    docs = spark.createDataFrame([(1, "x" * 200_000), (2, "la la " * 200_000)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in align(docs, "doc_id", "text", *files).collect()}
    assert rows[2]["n_links"] >= 400_000 and rows[1]["n_groups"] > 0
    assert count_links(align(docs.limit(0), "doc_id", "text", *files), *files).count() == 0
