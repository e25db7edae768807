"""Each deterministic job equals its reference SQL run in DuckDB."""

import pytest

from shopseg.plans import etl, reports, scoring, segments
from shopseg.plans.reference_sql import reference_sql
from tests.compare import duck, rows_equal

JOBS = {
    "clean_events": etl.clean_shop_events,
    "filter_events": etl.filter_shop_events,
    "event_dedup": etl.dedup_shop_events,
    "cleaning_stage_counts": etl.shop_cleaning_stage_counts,
    "rejected_event_quarantine": etl.quarantine_shop_events,
    "user_event_counts": etl.shop_user_event_counts,
    "user_spend_stats": etl.shop_user_spend_stats,
    "user_diversity_stats": etl.shop_user_diversity_stats,
    "user_category_id_diversity": etl.shop_category_id_diversity,
    "exploratory_user_features": etl.shop_exploratory_features,
    "user_metrics_etl": etl.user_metrics_etl,
    "user_metrics_etl_restart": etl.user_metrics_etl_rerun,
    "user_metrics_export_write": etl.user_metrics_export_write,
    "user_metrics_incremental_upsert": etl.user_metrics_incremental_upsert,
    "metrics_export_load": etl.metrics_export_load,
    "metrics_export_validation": etl.metrics_export_validation,
    "rfm_preparation": etl.rfm_preparation,
    "events_to_rfm": etl.events_to_rfm,
    "sentinel_recency_rfm": etl.sentinel_recency_rfm,
    "purchase_anchor_date": etl.purchase_anchor_date,
    "rfm_feature_moments": etl.rfm_feature_moments,
    "rfm_zscores_sample": etl.rfm_zscores_sample,
    "rfm_zscores_population": etl.rfm_zscores_population,
    "nine_feature_zscores": etl.nine_feature_zscores,
    "new_client_rfm": etl.new_client_rfm,
    "segment_model_load_check": scoring.segment_model_load_check,
    "nearest_centroid_assignment": scoring.nearest_centroid_assignment,
    "new_client_scoring": scoring.new_client_scoring,
    "new_client_scoring_model_scaling": scoring.new_client_scoring_model_scaling,
    "new_client_scoring_filtered_spend": scoring.new_client_scoring_filtered_spend,
    "classified_clients_merge": scoring.classified_clients_merge,
    "fixed_model_inertia": reports.fixed_model_inertia,
    "labelled_points_export": reports.labelled_points_export,
    "segment_size_report": reports.segment_size_report,
    "cluster_profile": reports.cluster_profile,
    "cluster_profile_export": reports.cluster_profile_export,
    "cluster_feature_means": reports.cluster_feature_means,
    "segment_value_summary": reports.segment_value_summary,
    "new_client_segment_mix": reports.new_client_segment_mix,
    "segment_transitions": reports.segment_transitions,
    "exact_silhouette": reports.exact_silhouette,
    "fixed_model_elbow_scores": reports.fixed_model_elbow_scores,
    "abandoned_carts": segments.abandoned_carts,
}

# The tables with nulls, repeated rows and repeated keys exercise every cleaning rule.
ODD_JOBS = [
    "filter_events",
    "rejected_event_quarantine",
    "cleaning_stage_counts",
    "user_metrics_etl",
    "metrics_export_load",
    "metrics_export_validation",
    "rfm_preparation",
    "new_client_rfm",
    "new_client_scoring",
    "nearest_centroid_assignment",
    "exact_silhouette",
    "abandoned_carts",
]


def _check(spark, data_dir, name):
    got = [tuple(r) for r in JOBS[name](spark, data_dir).collect()]
    expected = duck(data_dir).execute(reference_sql()[name]).fetchall()
    ok, msg = rows_equal(got, expected)
    assert ok, f"{name}: {msg}"


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
