"""CLI commands, one per job. Each function's parameters define its options, and its docstring is the help text.

The `settings` and `reports` parameters each expand to a group of options.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.days import DayRange, add_days
from ebbtide.learning.forest import ChurnForest, ForestSettings
from ebbtide.learning.sampling import USER_KEY
from ebbtide.operators.features import ROW_KEY
from ebbtide.operators.installs import EARLY_DAYS
from ebbtide.operators.labels import LABEL_PERIOD
from ebbtide.operators.periods import filter_by_app
from ebbtide.plans.end_to_end import run_end_to_end
from ebbtide.plans.extract import extract_days
from ebbtide.plans.features import (
    backfill_snapshots,
    build_features,
    build_features_for_all_apps,
    build_labels,
)
from ebbtide.plans.layout import OutputPaths, ReportTables
from ebbtide.plans.merge import (
    read_devices,
    save_features_with_init_use,
    save_merged_features,
)
from ebbtide.plans.new_installs import score_new_installs, train_on_new_installs
from ebbtide.plans.quarantine import quarantine_raw_log
from ebbtide.plans.reports import (
    save_engagement_reports,
    save_log_reports,
    save_score_reports,
    save_stability_reports,
)
from ebbtide.plans.scoring import score_users
from ebbtide.plans.training import (
    TrainingRun,
    build_features_and_train,
    train_from_saved_features,
    train_per_app,
)
from ebbtide.queries.catalogue import get_standard_queries
from ebbtide.sources.day_folders import DayFolders, RawLogFolders, ScoreFolders
from ebbtide.sources.sinks import overwrite_table
from ebbtide.streaming.alerts import InactivityAlertStream
from ebbtide.streaming.daily_usage import DailyUsageStream
from ebbtide.streaming.hourly_activity import HourlyActivityStream
from ebbtide.streaming.job import StreamJob
from ebbtide.streaming.outcomes import ScoreOutcomeStream
from ebbtide.streaming.scoring import ChurnScoringStream
from ebbtide.streaming.sessions import SessionStream
from ebbtide.streaming.user_state import UserStateStream


def validate(
    spark: SparkSession, raw: str, output: str, start: date, end: date
) -> None:
    """Validate raw events and route them to OUTPUT/accepted (readable by extract) or OUTPUT/quarantine."""
    events = RawLogFolders(spark, raw).read(DayRange(start, end))
    _show_summary(
        quarantine_raw_log(
            events, f"{output}/accepted", f"{output}/quarantine"
        ).orderBy("log_day", "verdict")
    )


def extract(
    spark: SparkSession,
    raw: str,
    store: str,
    apps: list[str],
    start: date,
    end: date,
    resume: bool,
    zone: str,
) -> None:
    """Extract daily usage from raw logs, overwriting the matching daily partitions in the store."""
    print(
        f"extracted {len(extract_days(spark, raw, store, start, end, apps, resume, zone))} days into {store}"
    )


def features(
    spark: SparkSession,
    store: str,
    output: str,
    app: str,
    watch_day: date,
    period: int,
    feature_list: list[str],
    reports: ReportTables | None,
) -> None:
    """Save one app's usage features as of a watch day, plus any additional features in the feature list."""
    saved = build_features(
        spark,
        store,
        output,
        app,
        watch_day,
        period,
        features=feature_list,
        reports=reports,
    )
    print(f"saved {saved.row_count} feature rows to {saved.path}")


def features_all_apps(
    spark: SparkSession, store: str, output: str, watch_day: date, period: int
) -> None:
    """Save the usage features of every app in the store as of a watch day."""
    _show_summary(
        build_features_for_all_apps(spark, store, output, watch_day, period)
        .groupBy("app_key")
        .count()
    )


def labels(
    spark: SparkSession, store: str, output: str, watch_day: date, period: int
) -> None:
    """Save churn labels for recently active users, based on activity in the week starting on a watch day."""
    _show_summary(
        build_labels(spark, store, output, watch_day, period)
        .groupBy("app_key", "label")
        .count()
    )


def backfill(
    spark: SparkSession,
    store: str,
    output: str,
    app: str,
    watch_days: list[date],
    period: int,
) -> None:
    """Save labelled feature snapshots for past watch days."""
    _show_summary(
        backfill_snapshots(spark, store, output, app, watch_days, period)
        .groupBy("watch_day")
        .count()
    )


def merge(
    spark: SparkSession,
    feature_path: str,
    app_features: str,
    devices: str,
    merged_path: str,
) -> None:
    """Join features with app features and device attributes, and save the result."""
    merged = save_merged_features(
        spark, feature_path, app_features, devices, merged_path
    )
    print(f"saved {merged.count()} merged rows to {merged_path}")


def merge_init_use(
    spark: SparkSession,
    feature_path: str,
    devices: str,
    init_use: str,
    merged_path: str,
) -> None:
    """Join features with device attributes and early usage, keeping unmatched users, and save the result."""
    merged, non_numeric_count = save_features_with_init_use(
        spark, feature_path, devices, init_use, merged_path
    )
    print(
        f"saved {merged.count()} merged rows to {merged_path}; {non_numeric_count} early usages are no numbers"
    )


def train(
    spark: SparkSession,
    feature_path: str,
    store: str,
    output: str,
    app: str,
    watch_day: date,
    settings: ForestSettings,
    split_by_user: bool,
    ratio: float = 0.1,
) -> None:
    """Label saved features, then train, evaluate and save a random forest."""
    key = USER_KEY if split_by_user else ROW_KEY
    run = train_from_saved_features(
        spark,
        feature_path,
        store,
        output,
        app,
        watch_day,
        settings,
        ratio,
        split_key=key,
    )
    _save_run(run, output)


def features_and_train(
    spark: SparkSession,
    store: str,
    output: str,
    app: str,
    watch_day: date,
    period: int,
    settings: ForestSettings,
    reports: ReportTables | None,
    split_by_user: bool,
    ratio: float = 0.5,
) -> None:
    """Save one app's features, then use them to train, evaluate and save a random forest."""
    key = USER_KEY if split_by_user else ROW_KEY
    run = build_features_and_train(
        spark,
        store,
        output,
        app,
        watch_day,
        period,
        settings,
        ratio,
        split_key=key,
        reports=reports,
    )
    _save_run(run, output)


def train_all_apps(
    spark: SparkSession,
    store: str,
    output: str,
    watch_day: date,
    period: int,
    settings: ForestSettings,
) -> None:
    """Train, evaluate and save one random forest per app in the store."""
    _show_summary(train_per_app(spark, store, output, watch_day, period, settings))


def end_to_end(
    spark: SparkSession,
    raw: str,
    store: str,
    output: str,
    apps: list[str],
    app: str,
    watch_day: date,
    period: int,
    settings: ForestSettings,
    reports: ReportTables | None,
) -> None:
    """Run extraction, feature generation and training in sequence, resuming where a previous run stopped."""
    _show_summary(
        run_end_to_end(
            spark,
            raw,
            store,
            output,
            apps,
            app,
            watch_day,
            period,
            settings,
            reports=reports,
        )
    )


def score(
    spark: SparkSession,
    forest: str,
    store: str,
    output: str,
    app: str,
    watch_day: date,
    period: int,
    reports: ReportTables | None,
) -> None:
    """Score eligible users as of a watch day with a saved random forest."""
    _show_summary(
        score_users(spark, forest, store, output, app, watch_day, period, reports)
        .groupBy("predicted_label")
        .count()
    )


def train_installs(
    spark: SparkSession,
    store: str,
    devices: str,
    output: str,
    app: str,
    start: date,
    end: date,
) -> None:
    """Train and save a random forest that predicts churn for new installs from their first two days."""
    day_range = DayRange(start, add_days(end, EARLY_DAYS + LABEL_PERIOD - 1))
    activity = filter_by_app(DayFolders(spark, store).read(day_range), app)
    path = train_on_new_installs(
        activity,
        read_devices(spark, devices),
        output,
        DayRange(start, end),
        day_range.last,
    )
    print(f"saved the forest to {path}")


def score_installs(
    spark: SparkSession,
    forest: str,
    store: str,
    devices: str,
    output: str,
    app: str,
    start: date,
    end: date,
) -> None:
    """Score the installs of some days with a forest from train-installs."""
    activity = filter_by_app(
        DayFolders(spark, store).read(DayRange(start, add_days(end, EARLY_DAYS - 1))),
        app,
    )
    scores = score_new_installs(
        forest, activity, read_devices(spark, devices), output, DayRange(start, end)
    )
    _show_summary(
        scores.groupBy("install_day").avg("churn_probability").orderBy("install_day")
    )


def report_logs(
    spark: SparkSession, raw: str, output: str, start: date, end: date
) -> None:
    """Save reports on late events, OS versions, ids with excessive event volume, and shared or reset ids."""
    print(*save_log_reports(spark, raw, output, DayRange(start, end)), sep="\n")


def report_engagement(
    spark: SparkSession, store: str, output: str, start: date, end: date
) -> None:
    """Save reports on active users, retention, return times and the weekly lifecycle."""
    print(
        *save_engagement_reports(spark, store, output, DayRange(start, end)), sep="\n"
    )


def report_stability(
    spark: SparkSession,
    sessions: str,
    crashes: str,
    store: str,
    output: str,
    app: str,
    watch_day: date,
    period: int,
) -> None:
    """Save reports on the crash-free rate per release and churn by crash cause."""
    reports = ReportTables(sessions, crashes)
    print(
        *save_stability_reports(spark, reports, store, output, app, watch_day, period),
        sep="\n",
    )


def report_scores(
    spark: SparkSession,
    scores: str,
    store: str,
    output: str,
    app: str,
    watch_days: list[date],
) -> None:
    """Save reports that evaluate scores from past watch days against actual outcomes."""
    print(*save_score_reports(spark, scores, store, output, app, watch_days), sep="\n")


def stream_usage(
    spark: SparkSession, raw: str, output: str, apps: list[str], every: str | None
) -> None:
    """Update daily usage counts as raw logs arrive."""
    _run_streaming_job(
        DailyUsageStream(spark, output, apps), every, RawLogFolders(spark, raw)
    )


def stream_hours(
    spark: SparkSession,
    raw: str,
    output: str,
    apps: list[str],
    devices: str,
    every: str | None,
) -> None:
    """Update hourly event and user counts as raw logs arrive."""
    _run_streaming_job(
        HourlyActivityStream(spark, output, apps, read_devices(spark, devices)),
        every,
        RawLogFolders(spark, raw),
    )


def stream_sessions(
    spark: SparkSession, raw: str, output: str, apps: list[str], every: str | None
) -> None:
    """Update usage sessions as raw logs arrive."""
    _run_streaming_job(
        SessionStream(spark, output, apps), every, RawLogFolders(spark, raw)
    )


def stream_users(
    spark: SparkSession, store: str, output: str, start: date, every: str | None
) -> None:
    """Update each user's recency, frequency and activity gaps as new data arrives in the store."""
    _run_streaming_job(
        UserStateStream(spark, output, start), every, DayFolders(spark, store)
    )


def stream_alerts(
    spark: SparkSession, store: str, output: str, every: str | None
) -> None:
    """Raise and resolve user inactivity alerts as new data arrives in the store."""
    _run_streaming_job(
        InactivityAlertStream(spark, output), every, DayFolders(spark, store)
    )


def stream_scores(
    spark: SparkSession,
    forest: str,
    store: str,
    output: str,
    app: str,
    period: int,
    reports: ReportTables | None,
    every: str | None,
) -> None:
    """Refresh churn scores with a saved random forest as new data arrives in the store."""
    job = ChurnScoringStream(
        spark, output, ChurnForest.load(forest), app, period, reports
    )
    _run_streaming_job(job, every, DayFolders(spark, store))


def stream_outcomes(
    spark: SparkSession,
    scores: str,
    store: str,
    output: str,
    app: str,
    every: str | None,
) -> None:
    """Attach ground-truth labels to stored scores as data for their label week arrives."""
    _run_streaming_job(
        ScoreOutcomeStream(spark, output, app),
        every,
        ScoreFolders(spark, scores),
        DayFolders(spark, store),
    )


def run(spark: SparkSession, name: str, data: str, output: str) -> None:
    """Run a standard query on a folder of flat tables, save the result and show the first rows."""
    path = OutputPaths(output).report(name)
    overwrite_table(get_standard_queries()[name](spark, data), path).show()
    print(f"saved the result to {path}")


COMMANDS: tuple[Callable[..., None], ...] = (
    validate,
    extract,
    features,
    features_all_apps,
    labels,
    backfill,
    merge,
    merge_init_use,
    train,
    features_and_train,
    train_all_apps,
    end_to_end,
    score,
    train_installs,
    score_installs,
    report_logs,
    report_engagement,
    report_stability,
    report_scores,
    stream_usage,
    stream_hours,
    stream_sessions,
    stream_users,
    stream_alerts,
    stream_scores,
    stream_outcomes,
    run,
)


def _show_summary(summary: DataFrame) -> None:
    summary.show(1000, truncate=False)


def _save_run(run: TrainingRun, output: str) -> None:
    path = run.save_forest(output)
    run.save_predictions(output)
    _show_summary(run.report)
    print(f"saved the forest to {path}")


def _run_streaming_job(job: StreamJob, every: str | None, *sources: DayFolders) -> None:
    job.start(*[source.stream() for source in sources], every=every).awaitTermination()
