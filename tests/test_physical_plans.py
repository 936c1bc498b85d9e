"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from ebbtide.functions.days import add_days
from ebbtide.operators.extract import daily_usage
from ebbtide.operators.features import usage_features
from ebbtide.operators.labels import (
    build_labelled_snapshots,
    build_labelled_usage_features,
)
from ebbtide.operators.merge import merge_features
from ebbtide.queries import (
    churn,
    engagement,
    features,
    identity,
    ingest,
    inputs,
    scores,
)
from ebbtide.queries.inputs import MAIN_APP, PERIOD, TRACKED_APPS, WATCH_DAY
from ebbtide.sources.scratch import checkpoint


@pytest.fixture(autouse=True)
def as_on_large_tables(set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def executed_plan(frame) -> str:
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_extract_pushes_down_app_filter_and_shuffles_once(spark, messy_dir):
    plan = executed_plan(daily_usage(inputs.raw_log(spark, messy_dir), TRACKED_APPS))
    assert "PushedFilters: [In(app.app_key" in plan
    assert plan.count("Exchange ") == 1


def test_usage_features_scan_input_once_without_window_functions(spark, messy_dir):
    plan = executed_plan(
        usage_features(inputs.read_main_activity(spark, messy_dir), WATCH_DAY, PERIOD)
    )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert (
        f"EqualTo(app_key,{MAIN_APP})" in plan
        and "GreaterThanOrEqual(log_day,2023-06-19)" in plan
    )
    assert "Window" not in plan


def test_labelling_features_adds_one_scan_and_one_shuffle(spark, messy_dir):
    activity_df = inputs.read_activity(spark, messy_dir)
    baseline_shuffles = executed_plan(
        usage_features(activity_df, WATCH_DAY, PERIOD)
    ).count("- Exchange ")
    by_app_df = build_labelled_usage_features(
        activity_df, WATCH_DAY, PERIOD, by=["app_key"]
    )
    by_watch_day_df = build_labelled_snapshots(
        activity_df, [add_days(WATCH_DAY, -7), WATCH_DAY], PERIOD
    )
    for plan in map(executed_plan, (by_app_df, by_watch_day_df)):
        assert (plan.count("FileScan"), plan.count("- Exchange ")) == (
            2,
            baseline_shuffles + 1,
        )


def test_features_from_raw_log_prune_unused_nested_fields(spark, messy_dir):
    (schema,) = re.findall(
        r"ReadSchema: (\S+)",
        executed_plan(features.features_from_raw_log(spark, messy_dir)),
    )
    assert "device:struct<standard_model:string>" in schema
    assert "os:" not in schema and "platform" not in schema


def test_late_arrival_profile_scans_log_once(spark, messy_dir):
    assert (
        executed_plan(ingest.late_arrival_profile(spark, messy_dir)).count("FileScan")
        == 1
    )


def test_install_history_shuffles_events_once(spark, messy_dir, monkeypatch):
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(executed_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(
        "ebbtide.operators.identity.checkpoint", record_plan_and_checkpoint
    )
    plans.append(executed_plan(identity.install_history(spark, messy_dir)))
    assert [plan.count("- Exchange ") for plan in plans if "raw_log" in plan] == [1]


def test_merge_features_does_not_force_broadcast(spark, messy_dir):
    tables = (
        read(spark, messy_dir)
        for read in (inputs.saved_features, inputs.app_features, inputs.device_info)
    )
    assert "Broadcast" not in executed_plan(merge_features(*tables))


@pytest.mark.parametrize(
    "query",
    [
        churn.churn_rate_daily_trend,
        engagement.active_users_rolling,
        engagement.install_cohort_retention,
        identity.shared_id_report,
        ingest.day_coverage_check,
        scores.model_report_by_segment,
        scores.threshold_sweep,
    ],
    ids=lambda query: query.__name__,
)
def test_range_reports_avoid_cross_joins_broadcasts_and_python_udfs(
    spark, messy_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|EvalPython",
        executed_plan(query(spark, messy_dir)),
    )
