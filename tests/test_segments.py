"""Segments over time, what they buy, and retraining, against plainer computations on a small table."""

import collections
import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from shopseg.operators import metrics, rfm
from shopseg.plans import etl, retrain, scoring, segments, training
from shopseg.sources import atomic
from shopseg.sources.models import load_models, read_model_set, read_saved
from tests.compare import rows_equal


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


def test_each_month_equals_a_run_on_its_events(spark, data):
    history = segments.monthly_segment_history(spark, data).cache()
    filtered = etl.filter_shop_events(spark, data).where("event_date is not null").cache()
    model = scoring.scoring_model(spark, data)
    months = [r[0] for r in filtered.select(F.trunc("event_date", "month")).distinct().orderBy(F.trunc("event_date", "month")).collect()]
    assert len(months) > 1 and sorted(r[0] for r in history.select("month").distinct().collect()) == months
    before = {}
    for month in months:
        following = (month + dt.timedelta(days=32)).replace(day=1)
        rows = rfm.rfm_features(metrics.user_metrics(filtered.where(F.col("event_date") < F.lit(following)))).cache()
        classes = {r["user_id"]: r["client_class"] for r in scoring.classify(rows, model, "model").collect()}
        expected = [(r["user_id"], r["recency"], r["frequency"], r["monetary"], classes[r["user_id"]], before.get(r["user_id"])) for r in rows.collect()]
        ok, why = rows_equal([tuple(r)[1:] for r in history.where(F.col("month") == F.lit(month)).collect()], expected)
        assert ok, why
        before = classes


def test_preferences_add_up(spark):
    purchases = spark.createDataFrame(
        [(1, 10.0, "a", "x"), (1, 5.0, "a", "y"), (1, 10.0, "a", "x"), (2, 20.0, "a", "x"), (3, 0.0, "b", "unknown")],
        "user_id long, price double, category_code string, brand string",
    )
    clusters = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 2)], "user_id long, cluster int")
    got = sorted(map(tuple, segments.purchase_preferences(purchases, clusters).collect()))
    assert got == [
        (0, "brand", "x", 3, 2, 40.0, 40 / 45, 40 / 45), (0, "brand", "y", 1, 1, 5.0, 5 / 45, 5 / 45), (0, "category_code", "a", 4, 2, 45.0, 1.0, 1.0),
        (1, "brand", "unknown", 1, 1, 0.0, 0.0, 0.0), (1, "category_code", "b", 1, 1, 0.0, 0.0, 0.0),
    ]
    assert segments.purchase_preferences(purchases.limit(0), clusters).count() == 0


def test_backtest_follows_each_segment_into_the_next_month(spark, data):
    got = {(r["month"], r["cluster"]): r for r in segments.segment_backtest(spark, data).collect()}
    snapshots = segments.monthly_segment_history(spark, data).select("month", "user_id", "client_class").collect()
    purchases = etl.filter_shop_events(spark, data).where("event_type = 'purchase' and event_date is not null").select("user_id", "event_date", "price").collect()
    months = sorted({r["month"] for r in snapshots})
    assert len(months) > 1 and set(got) == {(m, c) for m in months[:-1] for c in range(5)}
    for (month, cluster), row in got.items():
        users = {r["user_id"] for r in snapshots if (r["month"], r["client_class"]) == (month, cluster)}
        following = (month + dt.timedelta(days=32)).replace(day=1)
        bought = [r for r in purchases if r["user_id"] in users and r["event_date"].replace(day=1) == following]
        buyers, revenue = len({r["user_id"] for r in bought}), sum(r["price"] for r in bought)
        assert (row["users"], row["buyers"], row["purchases"]) == (len(users), buyers, len(bought))
        assert row["revenue"] == pytest.approx(revenue)
        assert (row["buyer_share"], row["revenue_per_user"]) == pytest.approx((buyers / len(users), revenue / len(users)) if users else (0, 0))


def test_backtest_leaves_gaps_between_months_empty(spark):
    day = dt.date
    monthly = spark.createDataFrame(
        [(1, day(2026, 1, 1), 1, 5.0), (2, day(2026, 1, 1), 0, 0.0), (1, day(2026, 3, 1), 2, 7.0), (2, day(2026, 4, 1), 1, 3.0), (3, day(2026, 4, 1), 1, 9.0)],
        "user_id long, month date, frequency long, monetary double",
    )
    classed = spark.createDataFrame(
        [(day(2026, m, 1), u, u - 1) for m, us in ((1, (1, 2)), (3, (1, 2)), (4, (1, 2, 3))) for u in us], "month date, user_id long, client_class int"
    )
    got = sorted(map(tuple, segments.next_month_purchases(monthly, classed, [0, 1]).collect()))
    assert got == [
        (day(2026, 1, 1), 0, 1, 0, 0, 0.0, 0.0, 0.0), (day(2026, 1, 1), 1, 1, 0, 0, 0.0, 0.0, 0.0),
        (day(2026, 3, 1), 0, 1, 0, 0, 0.0, 0.0, 0.0), (day(2026, 3, 1), 1, 1, 1, 1, 3.0, 1.0, 3.0),
    ]
    assert segments.next_month_purchases(monthly.limit(0), classed.limit(0), [0, 1]).count() == 0


def test_numbering_keeps_the_most_users():
    rng = random.Random(3)
    for _ in range(50):
        old, new = range(5), range(rng.randint(1, 5))
        shared = {(a, b): rng.randint(0, 9) for a in old for b in new if rng.random() < 0.7}
        numbers = training.best_numbering(shared, old, new)
        kept = lambda ids: sum(shared.get((a, b), 0) for a, b in zip(ids, new))
        assert sorted(numbers) == list(new) and len(set(numbers.values())) == len(new)
        assert kept([numbers[b] for b in new]) == max(map(kept, itertools.permutations(old, len(new))))


def test_retrained_segments_keep_their_numbers(spark, data, scratch):
    rows = training.retrain_with_stable_numbers(spark, data, scratch).cache()
    (model,) = load_models(*read_saved(spark, scratch), [scoring.SCORING_MODEL])
    points = etl.shop_points(spark, data).points
    before = scoring.nearest_centroid_assignment(spark, data).select("user_id", "cluster")
    assert rows.select("user_id", "previous_class").exceptAll(before).isEmpty() and rows.count() == points.count()
    means = rows.join(points, "user_id").groupBy("client_class").agg(*[F.avg(f).alias(f) for f in model.features]).collect()
    found = {r["client_class"]: tuple(r[f] for f in model.features) for r in means}
    assert found.keys() == dict(model.centres).keys() and all(found[c] == pytest.approx(x, abs=1e-9) for c, x in model.centres)
    pairs = collections.Counter((r["previous_class"], r["client_class"]) for r in rows.collect())
    kept = sum(n for (a, b), n in pairs.items() if a == b)
    assert kept == max(sum(pairs[a, b] for a, b in zip(range(5), order)) for order in itertools.permutations(range(5)))


def test_retraining_replaces_models_and_classes(spark, data, scratch):
    settings = retrain.TrainingSettings(min_k=5, max_k=5)
    first = retrain.run(spark, data, scratch, settings)
    old = load_models(*read_model_set(spark, f"{scratch}/models"))
    second = retrain.run(spark, data, scratch, settings)
    (model,) = load_models(*read_model_set(spark, f"{scratch}/models"))
    assert len(old) == 1 and model.model_id != old[0].model_id
    assert rows_equal([tuple(r) for r in first.collect()], [tuple(r) for r in second.collect()])[0]
    points = etl.shop_points(spark, data).points
    means = second.where("source = 'training'").join(points, "user_id").groupBy("client_class").agg(*[F.avg(f).alias(f) for f in model.features])
    centres = sorted((r["client_class"], tuple(r[f] for f in model.features)) for r in means.collect())
    assert [c for c, _ in centres] == [0, 1, 2, 3, 4] and [x for _, x in centres] == sorted(x for _, x in centres)
    assert all(x == pytest.approx(y, abs=1e-9) for (_, x), (_, y) in zip(centres, model.centres))
    new = scoring.classify(etl.new_client_rfm(spark, data), model)
    assert rows_equal([tuple(r)[1:] for r in second.where("source = 'new'").collect()], [tuple(r) for r in new.collect()])[0]
    assert [r["k"] for r in atomic.read_current(spark, f"{scratch}/models/scores").collect()] == [5]
