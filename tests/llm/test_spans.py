"""Secrets and personal data against plain regular expressions, and the models behind them.

All credentials, numbers and addresses here are made up for the tests.
"""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from shopseg.llm import personal_data, secrets, spans
from shopseg.sources.tables import read_table

SECRETS = {
    "assign": re.compile(
        r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}
PERSONAL = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def keeps(kind, m):
    digits = re.sub("[^0-9]", "", m[0])
    return {
        "assign": lambda: len(m[2]) >= 6,
        "access": lambda: len(m[0]) >= 20,
        "hex": lambda: len(m[0]) >= 24,
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def brute(patterns, text):
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(patterns.items()) for m in p.finditer(text or "") if keeps(k, m)]
    listed = ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found))
    return [sum(f[3] == k for f in found) for k in patterns], hashlib.sha256(listed.encode()).hexdigest()


ODD = [
    None, "", " ", "token=abc token = 'abcdef' PASSWORD: \"s3cr3tvalue", "token=token=abcdef", "é token:ééabcdefg api-key=zzzzzzz api_key=zzzzzzz",
    "AKIA" + "A" * 16 + " AKIA" + "B" * 15 + " xAKIAAKIA" + "9" * 20, "deadbeef" * 3 + "g" + "deadbeef" * 2, "𝒳𝒴 " + "0123456789abcdef" * 2,
    "a@b.c_d@e.f a@b a..b@c-d.e-f.g, @x.y", "1.2.3.4.5.6.7.8 256.1.1.1 0.0.0.0 007.1.2.3 1.2.3", "4111 1111 1111 1111 4111-1111-1111-1112 411111111111111 1",
    "+1 (234) 567-8901 +1234 +123456789012345678 +44 20 7946 0958.", "1 " * 40, "9" * 300, ("x@y.zz " * 600) + "end token: 'abcdefgh'",
]


@pytest.mark.parametrize("table", ["made", "corpus"])
def test_formats_match_plain_expressions(spark, sf001, odd, table):
    if table == "made":
        docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    else:
        docs = read_table(spark, sf001, "documents").unionByName(read_table(spark, odd, "documents")).select("doc_id", "text")
    texts = sorted(docs.collect(), key=lambda r: (r[0], r[1] or ""))
    docs = docs.withColumn("spans", docs.text)  # a column named like one of the results
    for patterns, report in (
        (SECRETS, secrets.secret_report(secrets.find_secrets(docs, "doc_id", "text", secrets.train(secrets.labelled_samples(docs, "text"))), "doc_id")),
        (PERSONAL, personal_data.personal_data_report(personal_data.find_personal_data(docs, "doc_id", "text"), "doc_id")),
    ):
        got = sorted((r["doc_id"], *(r[f"n_{k}"] for k in patterns), r["base_sha256"]) for r in report.collect())
        want = sorted((r[0], *brute(patterns, r[1])[0], brute(patterns, r[1])[1]) for r in texts)
        assert got == want


def test_long_runs_take_linear_time(spark):
    texts = ["a" * 1_000_000, "1 " * 500_000, "1." * 300_000, "+" * 200_000, "a." * 300_000 + "@", "token " * 100_000, "_" * 400_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    assert personal_data.personal_data_report(personal_data.find_personal_data(docs, "doc_id", "text"), "doc_id").count() == 7
    rows = secrets.secret_report(secrets.find_secrets(docs, "doc_id", "text", secrets.train(secrets.labelled_samples(docs, "text"))), "doc_id").collect()
    assert {r["doc_id"]: r["n_hex"] for r in rows} == {0: 1, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0}


def test_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(7)
    words = "customer order invoice payment handler request session manager factory builder default option value import".split()
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    key = lambda: "".join(rng.choices(letters, k=32))
    name = lambda: "_".join(rng.choices(words, k=4))
    samples = spark.createDataFrame([(key(), True) for _ in range(300)] + [(name(), False) for _ in range(300)], "value string, random boolean")
    model = secrets.train(samples)
    held_out = [(i, f"see {key() if i % 2 else name()} there") for i in range(200)]
    found = secrets.find_secrets(spark.createDataFrame(held_out, "doc_id long, text string"), "doc_id", "text", model)
    right = sum((len(r["random"]) == 1) == bool(r["doc_id"] % 2) for r in found.collect())
    assert right >= 196


def test_ordinary_names_and_numbers_are_not_secrets(spark, sf001):
    ordinary = [
        "20240115000123456789", "/2024/01/15/why-gardens-need-water", "get_customer_invoice_2024_v2", "-" * 32, "=" * 40, "__________________________",
        "ORDER-2024-000123-REV-07", "test_2024_01_15_backup_final", "----chapter-one----------", "archive/2023/11/customer-orders-0042", "1" * 30,
    ]
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    keys = ["".join(rng.choices(letters, k=rng.randint(20, 60))) for _ in range(200)]  # made up for the test
    docs = spark.createDataFrame([(i, f"see {v} there") for i, v in enumerate(ordinary + keys)], "doc_id long, text string")
    model = secrets.train(secrets.labelled_samples(read_table(spark, sf001, "documents"), "text"))
    found = {r["doc_id"] for r in secrets.find_secrets(docs, "doc_id", "text", model).collect() if r["random"]}
    assert not found & set(range(len(ordinary))) and len(found) >= 196


def test_spans_outside_others(spark):
    rng = random.Random(5)

    def disjoint(n):
        ends = sorted(rng.sample(range(60), 2 * n))
        return list(zip(ends[::2], ends[1::2]))

    rows = [(disjoint(rng.randint(0, 9)), disjoint(rng.randint(0, 9)), disjoint(rng.randint(0, 9))) for _ in range(300)]
    kind = "array<struct<start:int,end:int>>"
    got = spark.createDataFrame(rows, f"a {kind}, b {kind}, c {kind}").select("a", "b", "c", spans.outside(F.col("a"), "b", "c").alias("free")).collect()
    for r in got:
        taken = r["b"] + r["c"]
        assert r["free"] == [s for s in r["a"] if not any(s[0] < t[1] and t[0] < s[1] for t in taken)]


def test_very_many_spans_in_one_text(spark):
    checksums = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000))
    phones = "phone 0123 456789, a@b.cd; " * 50_000
    docs = spark.createDataFrame([(0, checksums), (1, phones)], "doc_id long, text string")
    began = time.monotonic()
    report = secrets.secret_report(secrets.find_secrets(docs, "doc_id", "text", [1.5] * len(secrets.ALPHABET) ** 2), "doc_id").collect()
    assert {r["doc_id"]: (r["n_hex"], r["spans"].count("random")) for r in report} == {0: (100_000, 0), 1: (0, 0)}
    found = personal_data.find_personal_data(docs, "doc_id", "text").select("doc_id", F.size("email"), F.size("local_phone")).collect()
    assert tuple(next(r for r in found if r[0] == 1)) == (1, 50_000, 50_000)
    assert time.monotonic() - began < 120


def test_no_samples_find_nothing_random(spark):
    empty = spark.createDataFrame([], "value string, random boolean")
    assert set(secrets.train(empty)) == {0.0}


def test_checksum_and_context_decide_doubtful_numbers(spark):
    texts = ["pay to DE89 3704 0044 0532 0130 00 now", "pay to DE88 3704 0044 0532 0130 00 now", "call 030 1234567", "order 030 1234567"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text")
    assert {r["doc_id"]: (len(r["iban"]), len(r["local_phone"])) for r in found.collect()} == {0: (1, 0), 1: (0, 0), 2: (0, 1), 3: (0, 0)}


def test_context_words_begin_where_words_do(spark):
    texts = {
        "hotel room 0123 456789": 0, "recalled part 0123 456789": 0, "Telephone 0123 456789": 1, "please call 0123 456789": 1,
        "0123 456789 (mobile)": 1, "room 0123 456789. Call later": 0, "0123 456789 hotel": 0,
    }  # made-up numbers
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: len(r["local_phone"]) for r in personal_data.find_personal_data(docs, "doc_id", "text").collect()}
    assert found == dict(enumerate(texts.values()))


def test_report_lists_scores_in_the_order_of_spans(spark):
    docs = spark.createDataFrame([(0, "a@b.cd, host 10.0.0.1; phone 0123 456789"), (1, None), (2, "")], "doc_id long, text string")
    rows = {r["doc_id"]: (r["spans"], r["scores"]) for r in personal_data.personal_data_report(personal_data.find_personal_data(docs, "doc_id", "text"), "doc_id").collect()}
    assert rows == {0: ("email:0:6,ip:13:21,local_phone:29:40", "0.9,0.9,0.6"), 1: ("", ""), 2: ("", "")}


def test_account_numbers_end_where_their_country_says(spark):
    number = "DE89 3704 0044 0532 0130 00"
    after = ["", " Thanks", " BIC COBADEFF", " 1234 5678", " GB82 WEST 1234 5698 7654 32", ", NO93 8601 1117 947 A", "X"]
    docs = spark.createDataFrame([(i, f"account {number}{a}") for i, a in enumerate(after)], "doc_id long, text string")
    found = {r["doc_id"]: [s["value"] for s in r["iban"]] for r in personal_data.find_personal_data(docs, "doc_id", "text").collect()}
    assert found == {0: [number], 1: [number], 2: [number], 3: [number], 4: [number, after[4][1:]], 5: [number, after[5][2:-2]], 6: []}
