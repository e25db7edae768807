"""Find benchmark questions in documents, with their numbers and names changed or not.

Texts become templates: numbers, units and capitalised names turn into typed
placeholders, other words into lower case.  Windows of ``WINDOW`` template
words are joined by hash, and of ``SHORT`` words for short questions, most of
whose longer windows a single changed word would break.  Where enough windows of a question follow each
other in a document, the values in the slots are compared: a question that
was given new values has them consistently, each old value replaced by one
new value throughout.  Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.llm.joins import counted
from shopseg.sources.tables import materialize

WINDOW = 8
#: Words in a window of a question that has at least ``WINDOW`` but fewer than three times as many.
SHORT = 4
#: Words that may be added or left out between the parts of a short question: short windows further apart match by chance.
DRIFT = 3
#: Share of a question's windows that a document must have in the same order.
LEAST_COVERED = 0.5
#: Share of a question's distinct slot values that must be replaced consistently.
LEAST_CONSISTENT = 0.8

NUMBER, UNIT, NAME = "", "", ""
UNITS = "km|cm|mm|m|kg|mg|g|lb|oz|l|ml|mph|kmh|km/h|h|min|s|ms|usd|eur|gbp|euros?|dollars?|cents?|pounds?|percent|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|metres?|meters?|litres?|liters?|grams?"
#: A word of a text: a number, letters, or a sign that is a unit.
WORD = r"[0-9]++(?:[.,][0-9]++)*+|\p{L}++|[%€$£°]"
_SLOTS = f"[{NUMBER}{UNIT}{NAME}]"


def raw_words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def template_words(text: str) -> Column:
    """The words of a text with placeholders for numbers, units after numbers, and capitalised words."""
    named = F.regexp_replace(text, r"(?<!\p{L})\p{Lu}\p{Ll}++(?!\p{L})", NAME)
    measured = F.regexp_replace(named, rf"(?<=[0-9])(\x20?)(?:(?i:{UNITS})(?!\p{{L}})|[%€$£°])|[$€£](?=\x20?[0-9])", f"$1{UNIT}")
    numbered = F.regexp_replace(measured, r"[0-9]++(?:[.,][0-9]++)*+", NUMBER)
    return F.regexp_extract_all(F.lower(numbered), F.lit(rf"\p{{L}}++|{_SLOTS}|[%€$£°]"), F.lit(0))


def windows(words: Column, size: Column) -> Column:
    """A hash for each window of ``size`` words; shorter texts are one window, empty ones have none."""
    return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, size))
        )
    )


def find_benchmark_items(docs: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str) -> DataFrame:
    """The questions that each row of ``docs`` contains.

    Returns a row for each place where one begins: the key, ``content`` (a
    digest of the document's text), ``item``, ``at`` (the number of the
    document's word where it begins, or would), ``covered`` (share of the
    question's windows found there, each counted once), ``n_slots`` and
    ``n_changed`` (distinct slot values, and those replaced by others).
    Clean documents have no row, nor have null texts.  Repeated rows are
    reported once, and repeated questions each on their own.  A question of
    nothing but numbers and names is never found.
    """
    questions = materialize(
        items.where(F.col(item_text).isNotNull())
        .select(F.monotonically_increasing_id().alias("question"), F.col(item).alias("item"), raw_words(item_text).alias("values"), template_words(item_text).alias("template"))
        .where(F.size("template") > 0),
        "questions",
    )
    short = F.size("template").between(WINDOW, 3 * WINDOW - 1)
    size = F.when(short, SHORT).otherwise(WINDOW)
    # Windows of nothing but placeholders, such as rows of figures, say nothing of a question.
    worded = F.transform("template", lambda word: (~word.rlike(_SLOTS)).cast("int"))
    places = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size("template") - size, F.lit(0))), lambda i: F.array_max(F.slice(worded, i + 1, size)) == 1
    )
    asked = questions.select("question", short.alias("short"), places.alias("places"), windows(F.col("template"), size).alias("hashes"))
    asked = asked.select("question", "short", F.size("places").alias("windows"), "hashes", F.explode("places").alias("place"))
    asked = asked.select("question", "short", "windows", "place", F.get("hashes", F.col("place")).alias("window"))
    asked = materialize(asked, "question-windows")  # as a table its size is known, and only a small one is broadcast

    contents = docs.select(F.md5(text).alias("content"), template_words(text).alias("template"))
    sized = contents.withColumn("size", F.explode(F.array(F.lit(WINDOW), F.lit(SHORT))))
    found = sized.select("content", F.posexplode(windows(F.col("template"), F.col("size"))).alias("at", "window")).join(asked, "window")
    runs = found.groupBy("content", "question", (F.col("at") - F.col("place")).alias("shift")).agg(
        F.collect_set("place").alias("places"), F.first("windows").alias("windows"), F.first("short").alias("short")
    )
    # An occurrence may have words added or left out, which shifts its parts.  Shifts are dealt into overlapping
    # stretches, each shift into two, so narrow that two occurrences never share one.
    width = F.greatest(F.lit(DRIFT + 1), F.when(F.col("short"), 0).otherwise(F.floor(F.col("windows") / 2)))
    stretches = runs.withColumn("stretch", F.explode(F.array(F.floor(F.col("shift") / width), F.floor(F.col("shift") / width) + 1)))
    covered = (
        stretches.groupBy("content", "question", "stretch")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"),
            F.max_by("shift", F.struct(F.size("places"), -F.col("shift"))).alias("shift"), F.first("windows").alias("windows"), F.first("short").alias("short"),
        )
        .groupBy("content", "question", "shift")
        .agg(F.max("n").alias("n"), F.count("*").alias("stretches"), F.first("windows").alias("windows"), F.first("short").alias("short"))
        .where("stretches = 2")  # the best shift around
        .where(~F.col("short") | (F.col("n") > WINDOW - SHORT))  # as many words as a long window has
        .withColumn("covered", F.col("n") / F.col("windows"))
        .where(F.col("covered") >= LEAST_COVERED)
    )
    covered = materialize(covered.select("content", "question", "shift", "covered"), "covered-questions")

    hit = counted(covered.select(F.col("content").alias("__content")).distinct())
    suspects = docs.select(F.col(key), F.col(text).alias("__text")).join(hit, F.md5("__text") == F.col("__content"))
    suspects = suspects.select(key, F.col("__content").alias("content"), raw_words("__text").alias("doc_values"), template_words("__text").alias("doc_template"))
    compared = suspects.distinct().join(covered, "content").join(questions, "question")
    in_both = F.transform(
        F.sequence(F.lit(1), F.size("template")),
        lambda i: F.when(
            F.element_at("template", i).rlike(_SLOTS) & (F.get("doc_template", i + F.col("shift") - 1) == F.element_at("template", i)),
            F.struct(F.element_at("values", i).alias("old"), F.get("doc_values", i + F.col("shift") - 1).alias("new")),
        ),
    )
    slots = compared.withColumn("pairs", F.array_distinct(F.array_compact(in_both)))
    old = F.array_distinct(F.transform("pairs", lambda p: p["old"]))
    judged = slots.select(
        key, "content", "item", F.col("shift").alias("at"), "covered", F.size(old).alias("n_slots"),
        F.size(F.filter("pairs", lambda p: p["old"] != p["new"])).alias("n_changed"), F.size("pairs").alias("n_pairs"),
    )
    consistent = F.col("n_slots") >= LEAST_CONSISTENT * F.col("n_pairs")
    return judged.where(consistent).drop("n_pairs")


def drop_contaminated(docs: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str) -> DataFrame:
    """The rows of ``docs`` that contain none of the questions."""
    found = find_benchmark_items(docs, key, text, items, item, item_text).select("content").distinct()
    found = materialize(found, "contaminated")
    return docs.join(counted(found), F.md5(docs[text]) == found["content"], "left_anti")
