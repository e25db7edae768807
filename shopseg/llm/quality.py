"""Drop documents that fail text rules, and documents of hosts whose documents mostly fail.

Each document's rule failures are summed by host.  A host's failure rate is
shrunk towards the rate of all hosts by a beta prior fitted to the hosts
themselves, so a host with few documents isn't judged by chance.  A host is
rejected when a shrunk rate exceeds ``MOST_FAILING``.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopseg.sources.tables import materialize

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What counts as a failure, by rule.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "2 * n_symbols > n_words",
}
#: Rules that reject a document by itself, whatever its host.
DECISIVE = ("short", "repetitive")
MOST_FAILING = 0.5


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """``STATISTICS`` of one text; a null text has no words.

    Words are separated by ASCII white space.  ``n_repeat_words`` counts the
    words inside any run of three that occurs twice or more.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    runs = list(zip(words, words[1:], words[2:]))
    often = {run for run, n in Counter(runs).items() if n > 1}
    repeated, counted = 0, 0  # words before position ``counted`` are dealt with
    if often:
        for i, run in enumerate(runs):
            if run in often:
                repeated += i + 3 - max(i, counted)
                counted = i + 3
    lines = Counter(line for line in text.split("\n") if line.strip(SPACES))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        lines.total() - len(lines),
        repeated,
    )


@F.pandas_udf(StructType([StructField(c, LongType()) for c in STATISTICS]))
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([statistics(t) for t in texts], columns=STATISTICS)


def host_verdicts(documents: DataFrame) -> DataFrame:
    """Whether each host is kept, from ``host`` and a boolean column per rule.

    The prior's mean and strength follow from the mean and variance of the
    hosts' failure rates, less the variance that chance explains.  Returns
    ``host``, the shrunk rate by rule and ``host_kept``.
    """
    hosts = materialize(
        documents.groupBy("host").agg(F.count("*").alias("n"), *(F.count_if(r).alias(r) for r in RULES)), "host-failures"
    )
    rate = lambda r: F.col(r) / F.col("n")
    moments = hosts.agg(
        F.avg(1 / F.col("n")).alias("chance"),
        *(F.avg(rate(r)).alias(f"{r}_mean") for r in RULES),
        *(F.var_samp(rate(r)).alias(f"{r}_variance") for r in RULES),
    ).first()

    def shrunk(rule: str):
        mean, variance = moments[f"{rule}_mean"] or 0.0, moments[f"{rule}_variance"] or 0.0
        spread = mean * (1 - mean)
        between = max(variance - spread * (moments["chance"] or 0.0), spread / 1000)
        strength = max(spread / between - 1, 1.0) if between else 1.0
        return (F.col(rule) + mean * strength) / (F.col("n") + strength)

    rates = hosts.select("host", *(shrunk(r).alias(r) for r in RULES))
    return rates.withColumn("host_kept", F.greatest(*RULES) <= MOST_FAILING)


def judge_documents(docs: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """Statistics and verdict for every row of ``docs``.

    Returns the key, ``STATISTICS``, ``base_failed`` (the document fails a
    decisive rule) and ``kept``.  Null texts fail; rows without a host count
    as one host; repeated rows each count and each get a row.
    """
    measured = materialize(
        docs.select(F.col(key), F.col(host).alias("host"), text_statistics(text).alias("s")).select(key, "host", "s.*"),
        "text-statistics",
    )
    tested = measured.withColumns({rule: F.expr(test) for rule, test in RULES.items()})
    hosts = materialize(host_verdicts(tested), "host-verdicts").select(F.col("host").alias("judged"), "host_kept")
    failed = F.greatest(*DECISIVE)
    return tested.join(hosts, F.col("host").eqNullSafe(F.col("judged")), "left").select(
        key, *STATISTICS, failed.alias("base_failed"), (~failed & F.col("host_kept")).alias("kept")
    )
