import datetime as dt
import os

from shopseg.functions.columns import lenient_date
from shopseg.plans import features
from shopseg.sources import atomic
from shopseg.sources.events import EventSchemaError, read_events
from shopseg.sources.models import load_models, model_tables, save_model


def test_lenient_date(spark):
    texts = [
        ("2026-12-25", dt.date(2026, 12, 25)),
        ("  2026-11-22 ", dt.date(2026, 11, 22)),
        ("2026-12-19 06:59:10", dt.date(2026, 12, 19)),
        ("2026-11-09T19:05:14.000Z", dt.date(2026, 11, 9)),
        ("2026-11-31", None),
        ("2026-09-31", None),
        ("NaT", None),
        ("unknown", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r["d"] for r in df.select(lenient_date("t").alias("d")).collect()]
    assert got == [d for _, d in texts]


def test_atomic_replace_survives_an_interrupted_attempt(spark, scratch):
    table = os.path.join(scratch, "t")
    atomic.replace_table(spark.range(3), table)
    # An attempt stopped part-way leaves a partial staging folder behind.
    spark.range(100, 105).write.mode("overwrite").parquet(f"{table}/_staging")
    assert sorted(r["id"] for r in atomic.read_current(spark, table).collect()) == [0, 1, 2]
    atomic.replace_table(spark.range(10, 12), table)
    assert sorted(r["id"] for r in atomic.read_current(spark, table).collect()) == [10, 11]


def test_missing_column_stops_the_job(spark, scratch):
    path = os.path.join(scratch, "ev")
    spark.createDataFrame([(1, "view")], "user_id long, event_type string").write.parquet(path)
    try:
        read_events(spark, path)
    except EventSchemaError as e:
        assert "event_time" in str(e)
    else:
        raise AssertionError("a table without event_time must be refused")


def test_saved_model_round_trip(spark, scratch):
    centres = [(0, (0.0, 0.0, 0.0)), (1, (1.5, 0.0, -0.5))]
    model, cents = model_tables(spark, 77, "rfm_kmeans_k2", centres, (1.0, 2.0, 3.0), (1.0, 1.0, 1.0), dt.date(2024, 1, 10), dt.datetime(2024, 2, 1))
    save_model(model, cents, scratch)
    loaded = load_models(spark.read.parquet(f"{scratch}/models"), spark.read.parquet(f"{scratch}/centroids"))
    assert loaded[0].centres == tuple(centres) and loaded[0].means == (1.0, 2.0, 3.0)
    assert loaded[0].anchor_date == dt.date(2024, 1, 10)
