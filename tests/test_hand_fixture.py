"""Fifteen hand-written events with known answers for every cleaning rule.

All rows are made up for the test.
"""

import datetime as dt

import pytest

from shopseg.operators import cleaning, metrics, rfm, scaling
from shopseg.plans import etl, features
from shopseg.schemas import EVENT_SCHEMA


def ts(day, hour):
    return dt.datetime(2024, 1, day, hour, 0)


# event_id, user, time, type, product, category id, code, brand, price
HAND = [
    (1, 1, ts(1, 9), "view", "p1", 10, "a", "x", 10.0),
    (2, 1, ts(1, 10), "view", "p1", 10, "a", "x", 10.0),
    (3, 1, ts(2, 9), "view", "p1", 10, "a", "x", 10.0),
    (4, 1, ts(2, 10), "cart", "p1", 10, "a", "x", 10.0),
    (5, 1, ts(2, 11), "purchase", "p1", 10, "a", "x", 10.0),
    (6, 1, ts(2, 12), "purchase", "p1", 10, "a", "x", 12.0),
    (7, 2, ts(5, 9), "purchase", "p2", 20, None, None, None),
    (8, 2, ts(10, 9), "purchase", "p3", 30, "b", "y", 10000.0),
    (9, 2, ts(12, 9), "purchase", "p4", 40, "c", "z", 10000.01),
    (10, 3, ts(3, 9), "view", None, 10, "a", None, 5.0),
    (11, None, ts(3, 9), "purchase", "p1", 10, "a", "x", 10.0),
    (12, 4, ts(4, 9), "remove_from_cart", "p1", 10, "a", "x", 10.0),
    (13, 4, ts(4, 10), None, "p1", 10, "a", "x", 10.0),
    (14, 5, ts(6, 9), "purchase", "p1", 10, "a", "x", -1.0),
    (15, 5, ts(6, 10), "purchase", "p1", 10, "a", "x", 10.0),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (t, typ, prod, cid, code, brand, price, user, f"s{eid}", ts(20, 0))
        for eid, user, t, typ, prod, cid, code, brand, price in HAND
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def by_user(df):
    return {r["user_id"]: r for r in df.collect()}


def test_surviving_events(events):
    kept = cleaning.filter_events(events).collect()
    sessions = sorted(int(r["user_session"][1:]) for r in kept)
    assert sessions == [1, 3, 4, 5, 7, 8, 10]


def test_user_metrics(events):
    m = by_user(features.user_metrics_from_events(events))
    assert set(m) == {1, 2, 3}
    assert (m[1]["purchase"], m[1]["view"], m[1]["cart"]) == (1, 2, 1)
    assert (m[2]["purchase"], m[2]["view"], m[2]["cart"]) == (2, 0, 0)
    assert (m[3]["purchase"], m[3]["view"], m[3]["cart"]) == (0, 1, 0)
    assert (m[1]["total_spent"], m[1]["avg_purchase_price"]) == (10.0, 10.0)
    assert (m[2]["total_spent"], m[2]["avg_purchase_price"]) == (10000.0, 5000.0)
    assert (m[3]["total_spent"], m[3]["avg_purchase_price"]) == (0.0, 0.0)
    assert m[1]["last_purchase_date"] == dt.date(2024, 1, 2)
    assert m[2]["last_purchase_date"] == dt.date(2024, 1, 10)
    assert m[3]["last_purchase_date"] is None
    assert (m[1]["unique_categories"], m[1]["unique_brands"]) == (1, 1)
    assert (m[2]["unique_categories"], m[2]["unique_brands"]) == (2, 2)
    assert (m[3]["unique_categories"], m[3]["unique_brands"]) == (1, 1)
    assert [m[u]["conversion_rate"] for u in (1, 2, 3)] == [0.5, 0.0, 0.0]


def test_single_aggregate_equals_joined_parts(events):
    f = cleaning.filter_events(events)
    joined = metrics.assemble_metrics(
        metrics.user_event_counts(f), metrics.user_spend_stats(f), metrics.user_diversity_stats(f)
    )
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, metrics.user_metrics(f).collect()))


def test_recency_and_sentinel(events):
    m = features.user_metrics_from_events(events)
    r = by_user(rfm.rfm_features(m))
    assert [r[u]["recency"] for u in (1, 2, 3)] == [8, 0, None]
    s = by_user(rfm.rfm_features(m, never_purchased_date=rfm.NEVER_PURCHASED))
    assert [s[u]["recency"] for u in (1, 2, 3)] == [8, 0, 45299]


def test_sample_and_population_zscores(events):
    rows = features.rfm_from_events(events)
    z = by_user(features.rfm_zscores(rows, ddof=1))
    expected = {1: (1.154701, 0.0, -0.576484), 2: (-0.577350, 1.0, 1.154700), 3: (-0.577350, -1.0, -0.578217)}
    for u, e in expected.items():
        assert tuple(round(z[u][f], 6) for f in ("recency", "frequency", "monetary")) == pytest.approx(e, abs=2e-6)
    p = by_user(features.rfm_zscores(rows, ddof=0))
    assert round(p[1]["recency"], 6) == pytest.approx(1.414214, abs=2e-6)
    assert round(p[2]["frequency"], 6) == pytest.approx(1.224745, abs=2e-6)


def test_scoring_features_take_spend_from_raw_events(events):
    r = by_user(features.new_client_rfm(events))
    assert (r[1]["monetary"], r[2]["monetary"], r[3]["monetary"]) == (22.0, pytest.approx(20000.01), 0.0)
    assert (r[3]["unique_categories"], r[3]["unique_brands"]) == (1, 0)
    assert r[1]["frequency"] == 1


def test_exploratory_features_leave_codes_unfilled(events):
    f = cleaning.exploratory_filter_events(events)
    e = by_user(metrics.exploratory_features(f, threshold=0))
    assert (e[2]["purchase"], e[2]["total_spent"], e[2]["unique_category_ids"], e[2]["unique_brands"]) == (1, 10000.0, 1, 1)
    assert (e[3]["unique_category_ids"], e[3]["unique_brands"]) == (1, 0)


def test_dedup_is_idempotent(events):
    once = cleaning.dedup_events(cleaning.clean_events(events))
    twice = cleaning.dedup_events(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_stage_counts_add_up_with_quarantine(events):
    counts = {r["stage"]: r["rows"] for r in cleaning.stage_counts(events).collect()}
    assert counts == {
        "input": 15, "with_user": 14, "allowed_type": 12, "deduplicated": 9, "in_price_range": 7, "users": 3,
    }
    reasons = [r["reason"] for r in cleaning.quarantine_events(events).collect()]
    assert len(reasons) + 7 == 15
    assert reasons.count("price_out_of_range") == 2 and reasons.count("duplicate") == 3
    assert reasons.count("no_user") == 1 and reasons.count("type_not_allowed") == 2


def test_standardise_single_row_gives_zero(spark):
    one = spark.createDataFrame([(1, 5.0, 2.0, 3.0)], "user_id long, recency double, frequency double, monetary double")
    z = scaling.standardise(one).first()
    assert (z["recency"], z["frequency"], z["monetary"]) == (0.0, 0.0, 0.0)


def test_quarantine_expands_heavily_repeated_rows(spark, monkeypatch):
    # A made-up row loaded many times: every copy but one is a duplicate.
    monkeypatch.setattr(cleaning, "EXPAND_CHUNK", 7)
    row = (ts(1, 9), "view", "p1", 10, "a", "x", 10.0, 1, "s1", ts(20, 0))
    events = spark.createDataFrame([row] * 30, EVENT_SCHEMA)
    reasons = [r["reason"] for r in cleaning.quarantine_events(events).collect()]
    assert reasons == ["duplicate"] * 29


def test_quarantine_ranks_small_and_large_groups_alike(events, monkeypatch):
    # Made-up repeats: some groups are above the limit, others below.
    repeated = events.unionByName(events.where("product_id = 'p1'")).unionByName(events.where("product_id = 'p1'"))
    small = cleaning.quarantine_events(repeated)
    rows = sorted(map(repr, small.collect()))
    final = small._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Join " not in final and final.count("Exchange hashpartitioning(user_id") == 1
    monkeypatch.setattr(cleaning, "EXPAND_CHUNK", 2)
    assert sorted(map(repr, cleaning.quarantine_events(repeated).collect())) == rows


def test_incremental_metrics_of_busy_users_equal_a_full_build(spark, scratch, monkeypatch):
    # Users 1 and 2 have many events, 1 and 3 have late ones.
    monkeypatch.setattr(etl, "BUSY_USER", 3)
    rows = [
        (ts(day, 9), "purchase", f"p{day}", 10, "a", f"b{day}", 10.0, user, "s", ts(20 if user in (1, 3) and day > 1 else 2, 0))
        for user, days in ((1, 6), (2, 5), (3, 2), (4, 1)) for day in range(1, days + 1)
    ]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = etl.incremental_metrics(spark, events, ts(10, 0), f"{scratch}/metrics")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, features.user_metrics_from_events(events).collect()))
