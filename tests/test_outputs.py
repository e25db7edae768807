"""Jobs that replace a named table, and estimates next to exact counts."""

import os

from shopseg import __main__ as command
from shopseg.plans import etl, scoring
from shopseg.sources import atomic


def test_a_job_replaces_its_table(spark, data_root, scratch):
    for size in ("sf0.01", "sf0.001"):
        command.main(["--data", os.path.join(data_root, size), "--output", scratch, "--show", "1"])
    kept = atomic.read_current(spark, f"{scratch}/user_metrics")
    expected = etl.user_metrics_etl(spark, os.path.join(data_root, "sf0.001"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, expected.collect()))


def test_scoring_replaces_its_table(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    scored = [scoring.new_client_scoring(spark, data, out=scratch).count() for _ in range(2)]
    assert scored[0] == scored[1] == atomic.read_current(spark, f"{scratch}/classified_clients").count() > 0


def test_estimated_diversity_is_close_to_exact(spark, sf001):
    exact = {r["user_id"]: r for r in etl.shop_user_diversity_stats(spark, sf001).collect()}
    rows = etl.shop_approx_user_diversity(spark, sf001).collect()
    assert len(rows) == len(exact)
    for row in rows:
        for name in ("unique_categories", "unique_brands"):
            assert abs(row[name] - exact[row["user_id"]][name]) <= 0.05 * exact[row["user_id"]][name]
