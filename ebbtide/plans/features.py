"""Jobs that build and save features and labels from the daily store."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.errors import SchemaError
from ebbtide.functions.days import Day, DayRange, day_folder, parse_day
from ebbtide.operators.extra_features import (
    HANDSET_FEATURES,
    RUN_FEATURES,
    latest_device,
    runs_and_misdated_events,
)
from ebbtide.operators.features import (
    FEATURE_COLUMNS,
    MODEL_FEATURES,
    Eligibility,
    usage_features,
)
from ebbtide.operators.labels import (
    LABEL_PERIOD,
    compute_churn_labels,
    build_labelled_snapshots,
)
from ebbtide.operators.periods import is_usable, filter_lookback, filter_by_app
from ebbtide.operators.stability import STAY_FEATURES, with_stability_features
from ebbtide.plans.layout import OutputPaths, ReportTables, Store, open_store
from ebbtide.session import small_scan_tasks
from ebbtide.sources.day_folders import replace_days
from ebbtide.sources.sinks import (
    new_run_id,
    overwrite_table,
    overwrite_table_by_app,
    save_result,
)

log = logging.getLogger(__name__)

# Every feature that the jobs can build for a watch day.
SUPPORTED_FEATURES = (
    *FEATURE_COLUMNS[1:],
    *STAY_FEATURES,
    *RUN_FEATURES,
    *HANDSET_FEATURES,
)


@dataclass(frozen=True)
class SavedFeatures:
    """A saved feature table and the number of usage rows excluded from it as unusable."""

    path: str
    rows: DataFrame
    row_count: int
    rows_set_aside: int


def compute_requested_features(
    activity: DataFrame,
    app_key: str,
    watch_day: Day,
    period: int,
    feature_names: Sequence[str],
    reports: ReportTables | None = None,
    eligibility: Eligibility = Eligibility(),
) -> DataFrame:
    """Compute one app's usage features, followed by only the extra features requested in `feature_names`.

    Training and scoring share this function, so a model always receives the features it was trained on.
    """
    if unsupported := [
        name for name in feature_names if name not in SUPPORTED_FEATURES
    ]:
        raise SchemaError(
            f"the daily store cannot give the features {', '.join(unsupported)}"
        )
    activity, extra_features = filter_by_app(activity, app_key), [
        name for name in feature_names if name not in FEATURE_COLUMNS
    ]
    if not extra_features:
        return usage_features(activity, watch_day, period, eligibility=eligibility)

    if set(extra_features) & set(HANDSET_FEATURES):
        users = latest_device(activity, watch_day, period)
    else:
        users = filter_lookback(activity, watch_day, period).select("tdid").distinct()
    if set(extra_features) & set(RUN_FEATURES):
        users = users.join(
            runs_and_misdated_events(activity, watch_day, period), "tdid"
        )
    if set(extra_features) & set(STAY_FEATURES):
        if reports is None:
            raise SchemaError(
                f"the features {', '.join(STAY_FEATURES)} need the tables of session and crash reports"
            )
        sessions, crashes = (
            filter_by_app(table, app_key)
            for table in reports.read(activity.sparkSession)
        )
        users = with_stability_features(users, sessions, crashes, watch_day, period)
    user_table = users.select("tdid", *extra_features)
    return usage_features(
        activity, watch_day, period, eligibility=eligibility, user_table=user_table
    )


def build_features(
    spark: SparkSession,
    store: Store,
    output_root: str,
    app_key: str,
    watch_day: Day,
    period: int,
    eligibility: Eligibility = Eligibility(),
    features: Sequence[str] = MODEL_FEATURES,
    reports: ReportTables | None = None,
) -> SavedFeatures:
    """Save one app's `compute_requested_features` output, overwriting the directory for this watch day and period.

    Also writes a per-run text file with the row count and the number of usage rows excluded
    for having no id or no usage day before the watch day.
    """
    outputs = OutputPaths(output_root)
    activity = filter_by_app(
        open_store(spark, store).read(DayRange.before(watch_day, period)), app_key
    )
    path = outputs.features(watch_day, period)
    # Keep scan tasks small: each holds daily counts in memory for every install it reads.
    with small_scan_tasks(spark):
        features_df = overwrite_table(
            compute_requested_features(
                activity, app_key, watch_day, period, features, reports, eligibility
            ),
            path,
        )
        excluded_count = activity.select(
            F.count("*") - F.count_if(is_usable(parse_day(watch_day)))
        ).first()[0]
    saved = SavedFeatures(path, features_df, features_df.count(), excluded_count)

    run_summary = {
        "app_key": app_key,
        "watch_day": day_folder(watch_day),
        "period": period,
        "row_count": saved.row_count,
        "rows_set_aside": excluded_count,
    }
    save_result(spark, outputs.results("feature_counts"), new_run_id(), run_summary)
    log.info(
        "saved %d feature rows to %s; %d usage rows set aside",
        saved.row_count,
        path,
        excluded_count,
    )
    return saved


def build_features_for_all_apps(
    spark: SparkSession,
    store: Store,
    output_root: str,
    watch_day: Day,
    period: int,
    eligibility: Eligibility = Eligibility(),
) -> DataFrame:
    """Compute usage features for every app in the store in one scan and save them partitioned by app."""
    activity = open_store(spark, store).read(DayRange.before(watch_day, period))
    features = usage_features(activity, watch_day, period, ["app_key"], eligibility)
    return overwrite_table_by_app(
        features, OutputPaths(output_root).features(watch_day, period, "all_apps")
    )


def backfill_snapshots(
    spark: SparkSession,
    store: Store,
    output_root: str,
    app_key: str,
    watch_days: Sequence[Day],
    period: int,
    label_period: int = LABEL_PERIOD,
) -> DataFrame:
    """Backfill labelled features, one partition per watch day. Snapshots for other watch days are preserved."""
    days = sorted(set(map(parse_day, watch_days)))
    required_days = {
        day
        for watch_day in days
        for day in DayRange.around(watch_day, period, label_period)
    }
    activity = filter_by_app(
        open_store(spark, store).read(sorted(required_days)), app_key
    )
    snapshots = build_labelled_snapshots(activity, days, period, label_period)
    return replace_days(snapshots, OutputPaths(output_root).by_day("snapshots"), days)


def build_labels(
    spark: SparkSession,
    store: Store,
    output_root: str,
    watch_day: Day,
    period: int,
    label_period: int = LABEL_PERIOD,
) -> DataFrame:
    """Save churn labels for all users active in any app in the `period` days before the watch day.

    A missing partition raises an error, since its users would be mislabelled as churned.
    """
    day = parse_day(watch_day)
    activity = open_store(spark, store).read(DayRange.around(day, period, label_period))
    labels = compute_churn_labels(activity, day, period, label_period).withColumn(
        "watch_day", F.lit(day)
    )
    return replace_days(labels, OutputPaths(output_root).by_day("labels"), [day]).drop(
        "watch_day"
    )
