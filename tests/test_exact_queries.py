"""Test every standard query with a SQL equivalent against DuckDB, on both the sample and messy tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ebbtide.queries import (
    churn,
    engagement,
    features,
    identity,
    ingest,
    merge,
    scores,
    stability,
    statistics,
    streams,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    ingest.extract_daily_job: ingest.DAILY_USAGE_SQL,
    ingest.extract_rerun_overwrite: ingest.STORE_TOTALS_SQL,
    ingest.raw_log_quarantine: ingest.VERDICT_SHARES_SQL,
    ingest.late_arrival_profile: ingest.LATE_ARRIVALS_SQL,
    ingest.day_coverage_check: ingest.DAY_COVERAGE_SQL,
    ingest.store_reconciliation: ingest.STORE_DIFFERENCES_SQL,
    ingest.os_version_numbers: ingest.OS_VERSION_NUMBERS_SQL,
    identity.shared_id_report: identity.SHARED_IDS_SQL,
    identity.install_history: identity.INSTALL_HISTORY_SQL,
    identity.linked_device_ids: identity.LINKED_IDS_SQL,
    features.action_features_job: features.MAIN_APP_FEATURES_SQL,
    features.usage_records: features.USAGE_RECORDS_SQL,
    features.features_all_apps: features.ALL_APP_FEATURES_SQL,
    features.features_weekly_backfill: features.LABELLED_SNAPSHOTS_SQL,
    features.features_from_raw_log: features.RAW_LOG_FEATURES_SQL,
    features.features_daily_upsert: features.FEATURE_CHANGES_SQL,
    features.eligibility_funnel: features.ELIGIBILITY_FUNNEL_SQL,
    features.features_multi_window: features.MULTI_WINDOW_ACTIVITY_SQL,
    features.latest_device_features: features.LATEST_DEVICE_SQL,
    features.usage_run_features: features.USAGE_RUNS_SQL,
    features.user_activity_sequences: features.ACTIVITY_SEQUENCES_SQL,
    features.initial_use_frequency: features.INITIAL_USE_SQL,
    features.cross_app_usage_features: features.CROSS_APP_USAGE_SQL,
    merge.merge_features_job: merge.MERGED_FEATURES_SQL,
    merge.merge_device_init_use: merge.FEATURES_WITH_INIT_USE_SQL,
    merge.merge_loss_audit: merge.MERGE_LOSS_SQL,
    merge.unlisted_handset_models: merge.UNLISTED_MODELS_SQL,
    churn.churn_labels: churn.CHURN_LABELS_SQL,
    churn.churn_rate_daily_trend: churn.DAILY_CHURN_RATE_SQL,
    churn.churn_by_device_segment: churn.CHURN_BY_DEVICE_SQL,
    churn.churn_by_label_horizon: churn.CHURN_BY_HORIZON_SQL,
    churn.churn_app_or_device: churn.CHURN_OUTCOMES_SQL,
    churn.churn_after_id_linking: churn.LINKED_CHURN_SQL,
    engagement.active_users_rolling: engagement.ROLLING_ACTIVE_USERS_SQL,
    engagement.install_cohort_retention: engagement.COHORT_RETENTION_SQL,
    engagement.return_time_curve: engagement.RETURN_TIME_CURVE_SQL,
    engagement.weekly_lifecycle: engagement.WEEKLY_LIFECYCLE_SQL,
    engagement.engagement_forecast: engagement.ENGAGEMENT_FORECAST_SQL,
    stability.stay_and_exception_features: stability.STAY_AND_EXCEPTIONS_SQL,
    stability.churn_by_crash_cause: stability.CHURN_BY_CRASH_CAUSE_SQL,
    stability.release_stability: stability.RELEASE_STABILITY_SQL,
    statistics.feature_profile_by_label: statistics.FEATURE_PROFILE_SQL,
    statistics.feature_correlations: statistics.FEATURE_CORRELATIONS_SQL,
    statistics.feature_drift: statistics.POPULATION_STABILITY_SQL,
    statistics.minmax_scaled_features: statistics.SCALED_FEATURES_SQL,
    statistics.label_index: statistics.LABEL_INDEX_SQL,
    statistics.categorical_feature_index: statistics.CATEGORY_CATALOGUE_SQL,
    scores.model_report: scores.RUN_QUALITY_SQL,
    scores.model_report_by_segment: scores.SEGMENT_QUALITY_SQL,
    scores.recency_baseline_report: scores.RECENCY_BASELINE_SQL,
    scores.score_ranking_quality: scores.RANKING_QUALITY_SQL,
    scores.run_comparison: scores.RUN_COMPARISON_SQL,
    scores.threshold_sweep: scores.THRESHOLD_SWEEP_SQL,
    scores.lift_by_decile: scores.LIFT_BY_DECILE_SQL,
    scores.risk_decile_migration: scores.DECILE_MIGRATION_SQL,
    scores.score_calibration: scores.CALIBRATION_SQL,
    scores.top_risk_users: scores.TOP_RISK_USERS_SQL,
    streams.stream_daily_extract: streams.USAGE_BY_TRUE_DAY_SQL,
    streams.stream_hourly_activity: streams.HOURLY_ACTIVITY_SQL,
    streams.stream_usage_sessions: streams.USAGE_SESSIONS_SQL,
    streams.stream_user_state: streams.USER_STATE_SQL,
    streams.stream_inactivity_alerts: streams.INACTIVITY_ALERTS_SQL,
    streams.stream_score_outcomes: streams.SCORE_OUTCOMES_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> dict[str, Future]:
    """Return a future per selected test. Queries run concurrently because planning time dominates on small tables."""

    def compare(query, data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    cases = {
        item.name: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                compare, case["query"], request.getfixturevalue(case["tables"])
            )
            for name, case in cases.items()
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_query_matches_reference_sql(request, comparisons, tables, query):
    comparisons[request.node.name].result()
