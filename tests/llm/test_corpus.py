"""Corpus operators against brute-force versions, exact round trips and held-out labels, on small made-up rows."""

import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopseg.llm import chain, decontamination, mixing, near_duplicates, pages, quality, queries, token_files
from shopseg.llm.edited_counts import TokenTree, recount
from shopseg.llm.encoding import PieceEncoder
from shopseg.sources.tables import run_dir
from pyspark.sql import functions as F

WORDS = "red blue green stone river cloud house under over light seven maple tiger north quiet paper glass silver copper field".split()
TEXTS = [None, "", " \n", "one", "a  b\tc  d\n\n e ", "x\x1cy !\x1c?", "don't  <|endoftext|> stop", "é𝒳 " * 300, "end. " * 3000, "　wide  space \r\n"]


def made(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [*TEXTS[:4], *(made(rng, 80) for _ in range(40))]
    for base in list(texts[4:10]):
        for _ in range(60):
            words = base.split()
            for _ in range(rng.randrange(5)):
                words[rng.randrange(80)] = rng.choice(WORDS)
            texts.append(" ".join(words))
    rows = list(enumerate(texts)) + [(5, texts[5])]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for _, t in rows]
    links, group = [0] * len(rows), list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(rows[i][0] for i, h in enumerate(group) if h == g) for g in group}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit(1))
    got = near_duplicates.link_near_duplicates(docs, "doc_id", "text").select("doc_id", "class_id", "n_links").collect()
    assert sorted(map(tuple, got)) == sorted((d, least[group[i]], links[i]) for i, (d, _) in enumerate(rows))
    kept = near_duplicates.drop_near_duplicates(docs, "doc_id", "text").select("doc_id").collect()
    single = {least[g] for i, g in enumerate(group) if links[i]} | {d for i, (d, _) in enumerate(rows) if not links[i]}
    assert sorted(r[0] for r in kept) == sorted(single)


def test_texts_under_one_key_or_none_stay_apart(spark):
    rng = random.Random(4)
    texts = [made(rng, 40) for _ in range(4)]
    rows = [(key, text) for key, text in zip((1, 1, None, None), texts) for _ in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    linked = near_duplicates.link_near_duplicates(docs, "doc_id", "text").collect()
    assert len({r["class_text"] for r in linked}) == len({(r["class_text"], r["content"]) for r in linked}) == 4
    kept = near_duplicates.drop_near_duplicates(docs, "doc_id", "text").collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_token_files_give_back_every_document(spark, plain):
    rows = [(i * 7, t) for i, t in enumerate(TEXTS)] + [(14, "again"), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = token_files.write_token_files(docs, "doc_id", "text", queries.tokenizer(), 2, run_dir(spark, "test"))
    got = sorted(token_files.read_token_files(shards, "doc_id", "bigint").collect(), key=lambda r: r["start"])
    ids = {(d, t): [*plain.encode(t or "", add_special_tokens=False).ids, 2] for d, t in rows}
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["ids_crc32"]) for r in got) == sorted(
        (d or -1 if d != 0 else -1, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for (d, _), x in ids.items()
    )
    assert [r["start"] for r in got] == list(itertools.accumulate([0, *(r["n_tokens"] for r in got[:-1])]))
    keys = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert keys == sorted(keys)
    first = shards.first()
    assert token_files.Shard(first["path"], first["width"]).find([-5, "other"]).tolist() == [[-1, 0], [-1, 0]]


class Counted:
    """Counts the calls of a tokenizer's or a model's methods."""

    calls = 0

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __getattr__(self, name):
        Counted.calls += 1
        return getattr(self.tokenizer, name)


def test_new_words_of_many_texts_are_encoded_together(plain, monkeypatch):
    rng, encoder = random.Random(6), PieceEncoder(queries.tokenizer(), special=True)
    monkeypatch.setattr(PieceEncoder, "AT_ONCE", 40_000)
    monkeypatch.setattr(type(encoder.table), "REMEMBERED", 3_000)
    for owner, name in ((encoder, "tokenizer"), (encoder, "model"), (encoder.table, "tokenizer")):
        setattr(owner, name, Counted(getattr(owner, name)))
    ends = ["", ",", ".", "é", "'s", ".\nThe", "\x1c"]
    words = ["".join(rng.choices("abcdefgh", k=9)) + rng.choice(ends) for _ in range(5_000)]
    texts = ["The " + " ".join(rng.choices(words, k=200)) + rng.choice(["", "\n", " \n "]) for _ in range(100)]
    got = list(encoder.encode_all(texts))
    assert Counted.calls < 1_000
    texts += [text or "" for text in TEXTS] + ["a  b <|endoftext|>", "\n a\n b", " a", "a "]
    got += encoder.encode_all(texts[100:])
    assert got == [encoder.pack(plain.encode(text, add_special_tokens=False).ids) for text in texts]


def test_edited_counts_equal_a_new_count(plain):
    rng, encoder = random.Random(5), PieceEncoder(queries.tokenizer())
    parts = ["word ", "  ", "\n", "'s", "é", "x" * 700, "", " end.", "\x1c", "12 3"]
    for _ in range(60):
        text = "".join(rng.choices(parts, k=rng.randrange(400)))
        tree = TokenTree(text, encoder)
        for _ in range(8):
            start = rng.randint(0, len(text))
            end, new = rng.randint(start, min(len(text), start + 900)), "".join(rng.choices(parts, k=rng.randrange(5)))
            tree.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.text() == text
            assert tree.total == len(plain.encode(text, add_special_tokens=False).ids)


def test_recount_of_null_texts_and_edits(spark):
    docs = spark.createDataFrame([(1, None), (1, "a b c")], "doc_id long, text string")
    none = F.lit(None).cast("array<struct<start:int,end:int,replacement:string>>")
    assert sorted(r["n_after"] for r in recount(docs, "doc_id", "text", none, queries.tokenizer()).collect()) == [0, 3]


def test_many_edits_of_one_long_piece(plain, spark):
    words = ",".join(f"user{i}" for i in range(20_000))  # no white space at all
    edits = [{"start": m.start(), "end": m.end(), "replacement": "<name>"} for m in re.finditer("user[0-9]*5", words)]
    rows = [(1, words, edits), (2, "x" * 500_000, [{"start": i, "end": i + 1, "replacement": "y"} for i in range(0, 500_000, 500)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,replacement:string>>")
    started = time.monotonic()
    got = {r["doc_id"]: r["n_after"] for r in recount(docs, "doc_id", "text", F.col("edits"), queries.tokenizer()).collect()}
    assert time.monotonic() - started < 60
    assert got[1] == len(plain.encode(re.sub("user[0-9]*5", "<name>", words), add_special_tokens=False).ids)


def test_all_personal_data_is_masked(spark, plain, tmp_path):
    rows = {  # all numbers and addresses are made up for the test
        "pay by card 4111 1111 1111 1111 now": "pay by card <card> now",
        "call +1 (234) 567-8901 or 030 1234567": "call <phone> or <local_phone>",
        "account DE89 3704 0044 0532 0130 00 Thanks": "account <iban> Thanks",
        "mail 10.0.0.1@example.org not 999.1.1.1": "mail <email> not 999.1.1.1",
    }
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: (r["n_edits"], r["n_after"]) for r in queries.masked_token_counts(spark, str(tmp_path)).collect()}
    assert got == {i: (t.count("<"), len(plain.encode(t, add_special_tokens=False).ids)) for i, t in enumerate(rows.values())}


def test_mix_reaches_capped_targets(spark):
    rows = [(i, f"{'w ' * (i % 9)}", s) for i, s in enumerate(["a"] * 600 + ["b"] * 30 + ["c"] * 900 + [None] * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, "doc_id", "text", "source", (3, 1, 2), 1.5, 2.0).toPandas()
    by = got.fillna({"source": "~"}).groupby("source").agg(target=("target", "first"), size=("source_size", "first"))
    assert by.target.sum() == pytest.approx(1.5 * got["size"].sum())
    assert (by.target <= 2 * by["size"]).all() and got["copies"].max() <= 2
    taken = (got["copies"] * got["size"]).groupby(got["source"].fillna("~")).sum()
    assert (abs(taken - by.target) <= 0.15 * by.target + 30).all()
    out = mixing.mixed_documents(docs, "doc_id", "text", "source", (3, 1, 2), 1.5, 2.0)
    assert out.columns == docs.columns and out.count() == got["copies"].sum()
    assert mixing.mix(docs.limit(0), "doc_id", "text", "source", (3, 1, 2), 1.5, 2.0).count() == 0


def test_rows_without_keys_reach_their_share(spark):
    rows = [(None, "four words of text", s) for s in "ab" for _ in range(2000)] + [(7, f"two {i}", "c") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, "doc_id", "text", "source", (3, 1, 2), 0.5, 2.0).toPandas()
    taken = (got["copies"] * got["size"]).groupby(got["source"]).sum()
    targets = got.groupby("source").target.first()
    assert (abs(taken - targets) <= 0.15 * targets).all()


def test_quality_statistics_and_hosts(spark):
    assert quality.statistics(None) == (0, 0, 0, 0, 0)
    assert quality.statistics("a b c a b c\n#x\n\n#x\n é") == (9, 11, 2, 1, 6)
    good, bad = " ".join(f"w{i}" for i in range(60)), "short"
    rows = [(i, good if i % 10 else bad, "fine") for i in range(100)] + [(200 + i, bad if i else good, "poor") for i in range(100)] + [(400, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["kept"] for r in quality.judge_documents(docs, "doc_id", "text", "source").collect()}
    assert got == {d: t == good and s != "poor" for d, t, s in rows}


def test_main_text_of_pages():
    html = (
        '<head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar"><nav><a href=x>Menu</a></nav>'
        '<div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>First  <b>line<br>on<p>Short.'
        '<div class="ad">Buy</div><p>Last</article><section id="comments"><p>Nice!</section><footer>&copy;</footer>'
    )
    assert pages.main_text(html) == "Title & more\nFirst line on\nShort.\nLast"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>only</nav>") == ""


def test_elements_without_end_tags_end_at_any_depth():
    article = "<article><p>The text of the page</article>"
    options, cells = "<option>Land" * 1000, "<tr><td>1<td>2" * 1000
    assert pages.main_text(f"<header><form><select>{options}</select></form></header>{article}") == "The text of the page"
    assert pages.main_text(f"<aside><table>{cells}</table></aside>{article}") == "The text of the page"
    assert pages.main_text(f"<nav>{'<b>' * 1000}menu</nav>{article}") == "The text of the page"
    table = "<table><tr><td class=ad>Buy<td>Cell<tr><td>Next</table><dl><dt class=promo>Buy<dd>Meaning</dl>"
    assert pages.main_text(f"<article>{table}</article>") == "Cell\nNext\nMeaning"


def test_articles_stay_whole():
    items = "".join(f"<li><a href=x>Link {i}</a>" for i in range(7))
    listed = "".join(f"\nLink {i}" for i in range(7))
    first, second = "<h1><a href=x>Title</a></h1><p>The first half", "<p>The second half, which is longer"
    whole = "Title\nThe first half{}\nThe second half, which is longer"
    assert pages.main_text(f"<nav>{items}</nav><article>{first}<ul class=related>{items}</ul>{second}</article>") == whole.format("")
    assert pages.main_text(f"<main>{first}<ul>{items}</ul>{second}<ul>{items}</ul></main><p>End") == whole.format(listed) + listed
    assert pages.main_text(f"<ul>{items}</ul><p>One<p><a href=x>Source</a><p>Two<ul>{items}</ul><p>3") == "One\nSource\nTwo"
    assert pages.main_text("<article><a href=x>Other page</a></article><div>Text</div>") == "Text"


def test_articles_are_found_in_odd_surroundings():
    body = "".join(f"<p>Line {i} of the article that the page is about" for i in range(9))
    text = "\n".join(f"Line {i} of the article that the page is about" for i in range(9))
    article, teaser = f"<article>{body}</article>", "<article><h2>Other</h2><p>More to read</article>"
    links = "".join(f"<li><a href=x>Link {i}</a>" for i in range(5))
    half, second = body[: body.index("<p>Line 5")], body[body.index("<p>Line 5") :]
    pages_of = {
        "form around": f"<form><nav>{links}</nav>{article}</form>", "form around text": f"<form>{body}</form><footer>End</footer>",
        "layout": f'<div class="layout-sidebar">{article}<aside>{links}</aside></div>', "side": f'<div class="sidebar-right"><div>{body}</div></div>',
        "no head end": f"<html><head><title>T</title><p>{body[3:]}", "teaser below": f"<div>{body}</div>{teaser}", "teasers": article + teaser * 3,
        "link box": f"{half}<ul>{links}</ul>{second}", "comments": f'{article}<section id="comments">{"<article><p>I think so too</article>" * 90}</section>',
    }
    assert {name: pages.main_text(html) for name, html in pages_of.items()} == dict.fromkeys(pages_of, text)
    parts = '<h2 id="related-work">Related work</h2><section id="alert-fatigue"><p>Alerts tire</section>'
    assert pages.main_text(f"<article>{body}{parts}</article>") == f"{text}\nRelated work\nAlerts tire"


def test_broken_pages_take_seconds():
    started = time.monotonic()
    for part in ("<a ", '<a b="', "<a b='c\" ", "<", "<!--", "<p", "<div class=ad>", "</p", "<![", "&", "<nav>x"):
        pages.main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 120


def test_questions_with_new_values_are_found(spark):
    question = "Anna buys 12 apples for 3 kg of flour and then Anna sells 12 pears at the old market in town"
    texts = [
        f"some words before {question} and after", question.replace("Anna", "Peter").replace("12", "45"),
        question.replace("Anna buys", "Peter buys").replace("12 pears", "77 pears").replace("12 apples", "31 apples"), "clean text about apples and flour", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item", F.lit("x"))
    items = spark.createDataFrame([("q", question), ("n", None)], "item_id string, text string")
    found = decontamination.find_benchmark_items(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert {r["doc_id"]: r["n_changed"] for r in found} == {0: 0, 1: 2}
    assert decontamination.drop_contaminated(docs, "doc_id", "text", items, "item_id", "text").count() == 4


def test_repeated_phrases_are_no_question(spark):
    rng = random.Random(8)
    question, other = made(rng, 35), f"Anna pays 12 coins for {made(rng, 20)} and 30 more"
    phrase = " ".join(question.split()[5:15])
    texts = [
        " and so on ".join([phrase] * 15), f"{other} {other.replace('12', '15')}", "1 2 3 4 5 6 7 8 9 10 11 12 " * 50,
        f"{made(rng, 40)} {question} {made(rng, 9)} {question}",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([("q", question), ("o", other), ("n", "1 2 3 4 5 6 7 8 9")], "item_id string, text string")
    found = decontamination.find_benchmark_items(docs, "doc_id", "text", items, "item_id", "text").collect()
    length = len(other.split())
    assert sorted((r["doc_id"], r["item"], r["at"], r["n_changed"]) for r in found) == [
        (1, "o", 0, 0), (1, "o", length, 1), (3, "q", 40, 0), (3, "q", 84, 0)
    ]


def test_short_questions_are_found_with_a_changed_word(spark):
    question = "the old farmer sells fresh apples for 12 coins at the market near our town"
    words, filler = question.split(), " so we went on and talked about other things "
    texts = [
        f"before {question} after", question.replace("12", "twelve"), f"before {question.replace('12', 'twenty five')} after",
        filler.join(" ".join(words[i : i + 5]) for i in (0, 5, 10)), "the old farmer sells fresh bread",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([("q", question)], "item_id string, text string")
    found = decontamination.find_benchmark_items(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert sorted(r["doc_id"] for r in found) == [0, 1, 2]


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    scores, start, moves = rng.normal(0, 2, 9), rng.normal(0, 1, 2), rng.normal(0, 1, (2, 2))
    first = np.zeros(9, bool)
    first[[0, 4, 5]] = True
    total, ones, into = 0.0, np.zeros(9), np.zeros((9, 2, 2))
    for states in itertools.product((0, 1), repeat=9):
        weight = np.exp(sum(s * x for s, x in zip(states, scores)) + sum(start[s] if f else moves[states[i - 1], s] for i, (s, f) in enumerate(zip(states, first))))
        total += weight
        ones += weight * np.array(states)
        for i in np.flatnonzero(~first):
            into[i, states[i - 1], states[i]] += weight
    chance, moved = chain.marginals(scores, first, start, moves)
    assert np.allclose(chance, ones / total) and np.allclose(moved, into / total)


def test_held_out_toxicity(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "toxic")
    judged = queries.document_toxicity(spark, data).where("held_out").join(labels, "doc_id").toPandas()
    assert ((judged.predicted == judged.toxic).mean()) >= 0.97
    assert judged[judged.toxic == 1].predicted.mean() >= 0.8
