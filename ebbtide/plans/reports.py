"""Jobs that save groups of related reports, each as a Parquet table that is overwritten on every run."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbtide.concurrency import map_concurrently
from ebbtide.functions.days import Day, DayRange, parse_day
from ebbtide.operators import (
    engagement,
    evaluation,
    identity,
    quality,
    sketches,
    stability,
)
from ebbtide.operators.labels import LABEL_PERIOD, with_label_per_watch_day
from ebbtide.operators.periods import filter_by_app
from ebbtide.operators.scores import compute_lift_by_decile
from ebbtide.plans.layout import OutputPaths, ReportTables, Store, open_store
from ebbtide.sources.day_folders import RawLogFolders, ScoreFolders
from ebbtide.sources.scratch import materialize_to_parquet
from ebbtide.sources.sinks import overwrite_table


def save_engagement_reports(
    spark: SparkSession, store: Store, output_root: str, days: DayRange
) -> list[str]:
    """Save active user, cohort retention and return time reports, plus lifecycle and forecast reports for full weeks."""
    activity = open_store(spark, store).read(days)
    num_weeks = len(days) // 7
    reports = {
        "active_users": lambda: engagement.rolling_active_users(activity, days),
        "cohort_retention": lambda: engagement.cohort_retention(activity, days),
        "return_times": lambda: engagement.return_time_curve(activity, days),
    }
    if num_weeks:
        reports["weekly_lifecycle"] = lambda: engagement.weekly_lifecycle(
            activity, days.first, num_weeks
        )
        reports["forecast"] = lambda: engagement.engagement_forecast(
            activity, days.first, num_weeks
        )
    return _save_reports(spark, output_root, reports)


def save_log_reports(
    spark: SparkSession, raw_root: str, output_root: str, days: DayRange
) -> list[str]:
    """Save raw log quality reports: late arrivals, OS version formats, heavy hitters, and shared and reset ids."""
    raw = RawLogFolders(spark, raw_root).read(days)
    reports = {
        "late_arrivals": lambda: quality.summarize_late_arrivals(raw, days),
        "os_versions": lambda: quality.summarize_os_versions(raw),
        "heavy_ids": lambda: sketches.find_heavy_hitters(raw),
        "shared_ids": lambda: identity.shared_ids(raw),
        "linked_ids": lambda: identity.linked_ids(raw),
    }
    return _save_reports(spark, output_root, reports)


def save_stability_reports(
    spark: SparkSession,
    tables: ReportTables,
    store: Store,
    output_root: str,
    app_key: str,
    watch_day: Day,
    period: int,
) -> list[str]:
    """Save reports on the stability of every release and on one app's churn by crash cause for a watch day."""
    sessions, crashes = tables.read(spark)
    activity = filter_by_app(
        open_store(spark, store).read(DayRange.around(watch_day, period, LABEL_PERIOD)),
        app_key,
    )
    reports = {
        "releases": lambda: stability.compute_release_stability(sessions, crashes),
        "crash_causes": lambda: stability.compute_churn_by_crash_cause(
            filter_by_app(crashes, app_key), activity, watch_day, period
        ),
    }
    return _save_reports(spark, output_root, reports)


def save_score_reports(
    spark: SparkSession,
    score_root: str,
    store: Store,
    output_root: str,
    app_key: str,
    watch_days: Sequence[Day],
    label_period: int = LABEL_PERIOD,
) -> list[str]:
    """Save evaluation reports for the stored scores of past watch days. Raises if any label period is incomplete."""
    days = sorted(set(map(parse_day, watch_days)))
    label_days = sorted(
        {
            day
            for watch_day in days
            for day in DayRange.starting(watch_day, label_period)
        }
    )
    activity = filter_by_app(open_store(spark, store).read(label_days), app_key)
    scores = ScoreFolders(spark, score_root).read(days)
    labelled_scores = materialize_to_parquet(
        with_label_per_watch_day(scores, activity, days, label_period), "outcomes"
    )
    group_keys = ["run_id", "watch_day"]
    reports = {
        "confusion": lambda: evaluation.confusion_report(labelled_scores, group_keys),
        "ranking_quality": lambda: evaluation.ranking_quality(
            labelled_scores, group_keys
        ),
        "thresholds": lambda: evaluation.threshold_sweep(labelled_scores, group_keys),
        "calibration": lambda: evaluation.calibration(labelled_scores, group_keys),
        "lift": lambda: compute_lift_by_decile(labelled_scores),
    }
    return _save_reports(spark, output_root, reports)


def _save_reports(
    spark: SparkSession,
    output_root: str,
    reports: Mapping[str, Callable[[], DataFrame]],
) -> list[str]:
    """Build and write the reports concurrently, and return their paths."""
    paths = {name: OutputPaths(output_root).report(name) for name in reports}
    map_concurrently(
        spark, lambda name: overwrite_table(reports[name](), paths[name]), reports
    )
    return list(paths.values())
