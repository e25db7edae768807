"""The physical plans have the intended shape."""

import os

from shopseg.plans import features
from shopseg.sources.events import read_events


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_plan_pushes_filters_and_stays_in_the_jvm(spark, sf001):
    events = read_events(spark, os.path.join(sf001, "shop_events.parquet"))
    df = features.user_metrics_from_events(events)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(user_id), In(event_type" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    # No join: one aggregation over the deduplicated rows.
    assert "Join" not in text
    # The dedup shuffle is keyed by all four dedup columns, with a map-side limit first.
    assert "WindowGroupLimit" in text
    assert "hashpartitioning(user_id#" in text and "event_date#" in text


def test_scoring_is_a_projection_of_the_users(spark, sf001):
    from shopseg.plans import scoring

    model = scoring.scoring_model(spark, sf001)
    rows = features.rfm_from_events(read_events(spark, os.path.join(sf001, "shop_events.parquet")))
    text = plan_text(scoring.classify(rows, model, "model"))
    assert "Join" not in text and "PythonUDF" not in text


def test_quarantine_joins_each_row_to_its_survivor_once(spark, sf001):
    from shopseg.operators import cleaning

    events = read_events(spark, os.path.join(sf001, "shop_events.parquet"))
    text = plan_text(cleaning.quarantine_events(events))
    joins = [line for line in text.split("\n") if "Join " in line and "Exchange" not in line]
    assert len(joins) == 1, joins
    assert "PythonUDF" not in text


def test_zscore_statistics_do_not_rerun_the_event_pipeline(spark, sf001):
    from shopseg.plans import etl

    text = plan_text(etl.rfm_zscores_sample(spark, sf001))
    # The user table is written once; no statistic scans the raw events again.
    assert "shop_events.parquet" not in text
