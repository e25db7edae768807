"""Streaming jobs against their batch equivalents, including replays after a stop."""

import os

from pyspark.sql import functions as F

from shopseg.operators import cleaning
from shopseg.plans import features
from shopseg.sources import atomic
from shopseg.sources.events import read_events
from shopseg.streaming import pipelines
from tests.compare import rows_equal


def _land(events, landing, parts):
    secs = F.unix_timestamp(F.col("loaded_at").cast("timestamp"))
    lo, hi = events.agg(F.min(secs), F.max(secs)).first()
    slot = F.floor((secs - F.lit(lo)) * F.lit(parts) / F.lit(hi - lo + 1))
    for i in range(parts):
        events.where(slot == F.lit(i)).coalesce(1).write.mode("append").parquet(landing)


def _same(a, b):
    ok, msg = rows_equal([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert ok, msg


def test_metrics_stream_survives_a_replayed_batch(spark, sf001, scratch):
    events = read_events(spark, os.path.join(sf001, "shop_events.parquet"))
    landing, table, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "state", "ckpt"))
    _land(events, landing, 4)
    pipelines.user_metrics_stream(spark, landing, table, state, ckpt)
    # Simulate a stop after the last batch wrote its outputs but before the
    # stream recorded it: drop the batch's commit and leave a partial attempt.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    spark.range(3).write.mode("overwrite").parquet(os.path.join(table, "_staging"))
    got = pipelines.user_metrics_stream(spark, landing, table, state, ckpt)
    expected = features.user_metrics_from_events(events)
    _same(got, expected)


def test_clean_stream_equals_batch_filter(spark, odd, scratch):
    events = read_events(spark, os.path.join(odd, "shop_events.parquet"))
    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))
    _land(events, landing, 3)
    got = pipelines.clean_events_stream(spark, landing, state, ckpt)
    _same(got, cleaning.filter_events(events))
    assert atomic.latest_version(spark, os.path.join(scratch, "nothing")) is None


def test_scoring_stream_counts_raw_rows_of_any_type(spark, sf001, scratch):
    import datetime as dt

    from shopseg.plans import features as feats
    from shopseg.plans import scoring
    from shopseg.schemas import EVENT_SCHEMA

    model = scoring.scoring_model(spark, sf001)
    # Made-up events: a purchase, then a later file holding only a type the
    # counts ignore, whose brand must still reach the client's diversity.
    day = dt.datetime(2027, 1, 2, 10, 0)
    first = [(day, "purchase", "p1", 1, "a.b", "x", 5.0, 7, "s", day)]
    later = [(day, "remove_from_cart", "p2", 1, "a.c", "y", 5.0, 7, "s", day + dt.timedelta(hours=1))]
    landing, table, counts, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "t", "c", "state", "ckpt"))
    spark.createDataFrame(first, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    spark.createDataFrame(later, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    pipelines.scoring_stream(
        spark, landing, model, table, counts, state, ckpt,
        classify=lambda rows, m: scoring.classify(rows, m, "model"),
    )
    stored = atomic.read_current(spark, os.path.join(state, "features")).first()
    expected = feats.new_client_rfm(spark.createDataFrame(first + later, EVENT_SCHEMA)).first()
    assert (stored["unique_brands"], stored["unique_categories"]) == (expected["unique_brands"], expected["unique_categories"]) == (2, 2)


def test_streams_without_valid_events_give_empty_tables(spark, sf001, scratch):
    import datetime as dt

    from shopseg.plans import scoring
    from shopseg.schemas import EVENT_SCHEMA

    day = dt.datetime(2027, 1, 2, 10, 0)
    # Made-up events that no job keeps: a type that isn't allowed, and no user.
    rows = [(day, "remove_from_cart", "p1", 1, "a.b", "x", 5.0, 7, "s", day), (day, "view", "p1", 1, "a.b", "x", 5.0, None, "s", day)]
    landing = os.path.join(scratch, "landing")
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    events.coalesce(1).write.parquet(landing)

    def at(job, *names):
        return [os.path.join(scratch, job, n) for n in names]

    clean = pipelines.clean_events_stream(spark, landing, *at("clean", "state", "ckpt"))
    metrics = pipelines.user_metrics_stream(spark, landing, *at("metrics", "table", "state", "ckpt"))
    table, counts, state, ckpt = at("scoring", "table", "counts", "state", "ckpt")
    classes = pipelines.scoring_stream(
        spark, landing, scoring.scoring_model(spark, sf001), table, counts, state, ckpt,
        classify=lambda rows, m: scoring.classify(rows, m, "model"),
    )
    assert clean.count() == metrics.count() == classes.count() == 0
    assert clean.dtypes == cleaning.filter_events(events).select(*clean.columns).dtypes
    assert metrics.dtypes == features.user_metrics_from_events(events).select(*metrics.columns).dtypes
    assert sorted(map(tuple, atomic.read_current(spark, counts).collect())) == [(c, 0) for c in range(5)]


def test_a_large_day_is_written_by_several_tasks(spark, scratch):
    # Made-up events, all of one day; a partition counts as large from 2 KB on.
    rows = spark.range(0, 20_000, 1, 8).select(F.lit("2027-01-02").cast("date").alias("event_date"), F.rand(1).alias("x"), "id")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "2k")
    try:
        pipelines._replace_days(rows, f"{scratch}/days")
        pipelines._log_batch(rows, f"{scratch}/log", 0, by_day=True)
    finally:
        spark.conf.set(size, before)
    for path in (f"{scratch}/days", f"{scratch}/log/batch_id=0"):
        written = spark.read.parquet(path)
        assert len(written.inputFiles()) > 1
        assert (written.count(), written.select("id").distinct().count()) == (20_000, 20_000)
