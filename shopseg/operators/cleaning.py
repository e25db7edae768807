"""Cleaning of the raw event log: fills, type allow-list, dedup, price range.

The metrics job applies, in this order: drop events without a user, fill
missing values, keep the allowed event types, keep one event per (user,
day, type, product), and finally keep prices in range.  The price check
comes *after* dedup on purpose: when the chosen row of a group is out of
range, the whole group is lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopseg.functions.columns import filled
from shopseg.schemas import CLEAN_EVENT_COLUMNS

# Fill values of the metrics job: a missing price counts as free, missing
# texts become the word 'unknown' (which is then counted like any brand).
DEFAULT_FILLS: Mapping[str, object] = {
    "price": 0.0,
    "product_id": "unknown",
    "event_type": "unknown",
    "category_code": "unknown",
    "brand": "unknown",
}

# Fill values of the exploratory analysis: category code and brand stay null.
EXPLORATORY_FILLS: Mapping[str, object] = {
    "price": 0.0,
    "product_id": "unknown",
    "event_type": "unknown",
}

# Event types the jobs count, compared exactly (case and spaces matter).
ALLOWED_TYPES: tuple[str, ...] = ("purchase", "cart", "view")

# A user's repeated action on a product within a day counts once.
DEDUP_KEYS: tuple[str, ...] = ("user_id", "event_date", "event_type", "product_id")

PRICE_LOW = 0.0
PRICE_HIGH = 10_000.0
EXPLORATORY_PRICE_LOW = 0.01


def clean_events(
    events: DataFrame,
    fills: Mapping[str, object] = DEFAULT_FILLS,
    allowed_types: Sequence[str] | None = None,
) -> DataFrame:
    """Drop events without a user, fill defaults, add the event day.

    ``event_date`` is the calendar day of ``event_time`` as written (the
    timestamps carry no zone).  Price becomes a double.  When
    ``allowed_types`` is given and the event-type fill value is not one of
    them, the type filter is applied to the raw column as well, so that it
    reaches the Parquet scan.
    """
    df = events.where(F.col("user_id").isNotNull())
    if allowed_types is not None and fills.get("event_type") not in allowed_types:
        df = df.where(F.col("event_type").isin(list(allowed_types)))
    return df.select(*cleaned_columns(fills))


def cleaned_columns(fills: Mapping[str, object] = DEFAULT_FILLS) -> list[Column]:
    """The cleaned-event columns as expressions over a raw event row."""
    cols = {
        "user_id": F.col("user_id"),
        "event_date": F.to_date("event_time"),
        "event_time": F.col("event_time"),
        "event_type": F.col("event_type"),
        "product_id": F.col("product_id").cast("string"),
        "category_id": F.col("category_id"),
        "category_code": F.col("category_code"),
        "brand": F.col("brand"),
        "price": F.col("price").cast("double"),
        "user_session": F.col("user_session"),
        "loaded_at": F.col("loaded_at"),
    }
    for name, default in fills.items():
        cols[name] = filled(cols[name], default)
    return [cols[c].alias(c) for c in CLEAN_EVENT_COLUMNS]


def keep_allowed_types(clean: DataFrame, types: Sequence[str] = ALLOWED_TYPES) -> DataFrame:
    """Keep events whose type is exactly one of ``types``."""
    return clean.where(F.col("event_type").isin(list(types)))


def survivor_order() -> list[Column]:
    """Which row of a dedup group is kept: a total order on the other columns.

    Earliest event time, then lowest price, earliest load time, then the
    smallest category code, brand, session (by code point) and category id,
    with nulls last everywhere.  Rows still tied are identical.
    """
    return [
        F.col("event_time").asc_nulls_last(),
        F.col("price").asc_nulls_last(),
        F.col("loaded_at").asc_nulls_last(),
        F.col("category_code").asc_nulls_last(),
        F.col("brand").asc_nulls_last(),
        F.col("user_session").asc_nulls_last(),
        F.col("category_id").asc_nulls_last(),
    ]


def rank_in_group(clean: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """Add ``dedup_rank``: 1 for the kept row of each group, 2.. for the others.

    The window is keyed by all four dedup columns, not by the user alone, so a
    very active user is spread over many tasks.
    """
    w = Window.partitionBy(*keys).orderBy(*survivor_order())
    return clean.withColumn("dedup_rank", F.row_number().over(w))


def dedup_events(clean: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """One event per (user, day, type, product); a null day forms its own group.

    Planned as a top-1-per-group window, which Spark limits on the map side
    before the shuffle, so repeated rows are dropped early.
    """
    return rank_in_group(clean, keys).where(F.col("dedup_rank") == 1).drop("dedup_rank")


def keep_price_range(df: DataFrame, low: float = PRICE_LOW, high: float = PRICE_HIGH) -> DataFrame:
    """Keep rows with ``low <= price <= high``."""
    return df.where(F.col("price").between(low, high))


def filter_clean_events(
    clean: DataFrame,
    types: Sequence[str] = ALLOWED_TYPES,
    low: float = PRICE_LOW,
    high: float = PRICE_HIGH,
) -> DataFrame:
    """Type allow-list, dedup, then price range, in that order."""
    return keep_price_range(dedup_events(keep_allowed_types(clean, types)), low, high)


def filter_events(
    events: DataFrame,
    fills: Mapping[str, object] = DEFAULT_FILLS,
    types: Sequence[str] = ALLOWED_TYPES,
    low: float = PRICE_LOW,
    high: float = PRICE_HIGH,
) -> DataFrame:
    """Raw events to the valid, deduplicated events the metrics are built from."""
    return filter_clean_events(clean_events(events, fills, types), types, low, high)


def exploratory_filter_events(events: DataFrame) -> DataFrame:
    """Exploratory cleaning: no category or brand fill, price floor 0.01."""
    return filter_events(events, EXPLORATORY_FILLS, ALLOWED_TYPES, EXPLORATORY_PRICE_LOW, PRICE_HIGH)


def stage_counts(
    events: DataFrame,
    fills: Mapping[str, object] = DEFAULT_FILLS,
    types: Sequence[str] = ALLOWED_TYPES,
    low: float = PRICE_LOW,
    high: float = PRICE_HIGH,
) -> DataFrame:
    """Rows surviving each cleaning stage, plus the users that remain.

    Stages: input, with_user, allowed_type, deduplicated, in_price_range and
    users.  Two aggregations (before and after the dedup shuffle) feed one
    row that is then unpivoted; nothing is collected.
    """
    type_filled = filled(F.col("event_type"), fills.get("event_type")) if "event_type" in fills else F.col("event_type")
    early = events.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(F.col("user_id").isNotNull()).alias("with_user"),
        F.count_if(F.col("user_id").isNotNull() & type_filled.isin(list(types))).alias("allowed_type"),
    )
    deduped = dedup_events(keep_allowed_types(clean_events(events, fills, types), types))
    in_range = F.col("price").between(low, high)
    late = deduped.agg(
        F.struct(
            F.count(F.lit(1)).alias("deduplicated"),
            F.count_if(in_range).alias("in_price_range"),
            F.count_distinct(F.when(in_range, F.col("user_id"))).alias("users"),
        ).alias("late")
    )
    one = early.select("*", late.scalar().alias("late")).select("*", "late.*").drop("late")
    names = ["input", "with_user", "allowed_type", "deduplicated", "in_price_range", "users"]
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("stage_no"),
                        F.lit(n).alias("stage"),
                        F.col(n).cast("long").alias("rows"),
                    )
                    for i, n in enumerate(names, start=1)
                ]
            )
        )
    )


QUARANTINE_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
    "loaded_at",
]


# Dedup groups of up to so many rows are ranked whole.  In larger ones, equal
# rows are counted, and then regenerated from their counts in chunks of this
# size, so a row repeated a huge number of times is spread over many tasks.
EXPAND_CHUNK = 100_000


def quarantine_events(
    events: DataFrame,
    fills: Mapping[str, object] = DEFAULT_FILLS,
    types: Sequence[str] = ALLOWED_TYPES,
    low: float = PRICE_LOW,
    high: float = PRICE_HIGH,
) -> DataFrame:
    """Every raw event the metrics job does not use, with the first reason.

    Reasons, in order: ``no_user``, ``type_not_allowed``, ``duplicate`` (lost
    the dedup choice) and ``price_out_of_range`` (the group's kept row failed
    the range).  Raw values are returned, without fills.  The rows here plus
    the rows of :func:`filter_events` are exactly the input rows.

    Groups of up to ``EXPAND_CHUNK`` rows are ranked after one shuffle of
    the events.  The few larger ones, found by counting hashes of their keys,
    are never ranked whole in one task (:func:`_rejected_in_large_groups`).
    """
    raw = events.select(*QUARANTINE_COLUMNS)
    type_filled = filled(F.col("event_type"), fills.get("event_type")) if "event_type" in fills else F.col("event_type")
    early_reason = (
        F.when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(~F.coalesce(type_filled.isin(list(types)), F.lit(False)), F.lit("type_not_allowed"))
    )
    tagged = raw.withColumn("reason", early_reason)
    early = tagged.where(F.col("reason").isNotNull())

    cand = tagged.where(F.col("reason").isNull()).drop("reason")
    cleaned = cand.select(*cleaned_columns(fills), *[F.col(c).alias(f"raw_{c}") for c in QUARANTINE_COLUMNS])
    group = F.xxhash64(*DEDUP_KEYS)
    sizes = cleaned.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n"))
    large = sizes.where(F.col("n") > EXPAND_CHUNK).agg(F.collect_list("group")).scalar()
    in_large = F.array_contains(large, group)
    return (
        early.unionByName(_rejected_in_small_groups(cleaned.where(~in_large), fills, low, high))
        .unionByName(_rejected_in_large_groups(cleaned.where(in_large), low, high))
    )


def _rejected_in_small_groups(cleaned: DataFrame, fills: Mapping[str, object], low: float, high: float) -> DataFrame:
    """Rejected raw rows, with their reasons, of groups that one task can rank."""
    # Only columns that cleaning changes are carried twice.
    raw = {c: f"raw_{c}" if c in {*fills, "product_id", "price"} else c for c in QUARANTINE_COLUMNS}
    ties = [F.col(r).asc_nulls_last() for c, r in raw.items() if r != c]
    rank = F.row_number().over(Window.partitionBy(*DEDUP_KEYS).orderBy(*survivor_order(), *ties))
    reason = F.when(F.col("rank") > 1, F.lit("duplicate")).when(~F.col("price").between(low, high), F.lit("price_out_of_range"))
    ranked = cleaned.withColumn("rank", rank).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return ranked.select(*[F.col(r).alias(c) for c, r in raw.items()], "reason")


def _rejected_in_large_groups(cleaned: DataFrame, low: float, high: float) -> DataFrame:
    """Rejected raw rows, with their reasons, of groups too large for one task.

    Identical rows are first collapsed with a count (combined on the map
    side), survivors come from the map-side-limited dedup, each row variant
    is joined once to its group's survivor (adaptive execution splits a
    skewed key), and duplicate rows are regenerated from their counts in
    chunks spread over tasks.
    """
    raw_cols = [f"raw_{c}" for c in QUARANTINE_COLUMNS]
    variants = cleaned.groupBy(*CLEAN_EVENT_COLUMNS, *raw_cols).agg(F.count(F.lit(1)).alias("copies"))
    # The survivor is one raw variant: the dedup order, then the raw values
    # as final tie-breakers (which never changes the cleaned survivor).
    order = survivor_order() + [F.col(c).asc_nulls_last() for c in raw_cols]
    top = Window.partitionBy(*DEDUP_KEYS).orderBy(*order)
    survivors = (
        cleaned.withColumn("_rank", F.row_number().over(top))
        .where(F.col("_rank") == 1)
        .select(*[F.col(c).alias(f"s_{c}") for c in CLEAN_EVENT_COLUMNS + raw_cols])
    )
    # Null-safe keys: a missing event day forms its own group.
    on = [variants[k].eqNullSafe(survivors[f"s_{k}"]) for k in DEDUP_KEYS]
    joined = variants.join(survivors, on, "left")
    chosen = F.lit(True)
    for c in CLEAN_EVENT_COLUMNS + raw_cols:
        if c not in DEDUP_KEYS:
            chosen = chosen & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    outputs = F.array(
        F.struct(
            F.lit("duplicate").alias("reason"),
            (F.col("copies") - F.when(chosen, 1).otherwise(0)).alias("n"),
        ),
        F.struct(
            F.lit("price_out_of_range").alias("reason"),
            F.when(chosen & ~F.col("price").between(low, high), 1).otherwise(0).cast("long").alias("n"),
        ),
    )
    counted = joined.select(*raw_cols, F.inline(outputs)).where(F.col("n") > 0)
    # Duplicates are regenerated from their counts.  Counts are cut into
    # chunks and the (still collapsed) rows spread over tasks first, so a row
    # repeated a huge number of times is not expanded by a single task.
    chunk = F.lit(EXPAND_CHUNK)
    return (
        counted.select(
            *raw_cols,
            "reason",
            "n",
            F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / chunk).cast("long"))).alias("part"),
        )
        .select(*raw_cols, "reason", "part", F.least(chunk, F.col("n") - F.col("part") * chunk).alias("n"))
        .repartition(*raw_cols[:2], "part")
        .select(
            *[F.col(f"raw_{c}").alias(c) for c in QUARANTINE_COLUMNS],
            "reason",
            F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("_copy"),
        )
        .drop("_copy")
    )
