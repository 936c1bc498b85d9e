"""Churn labels: 0.0 if a user is active in the label window starting on the watch day, otherwise 1.0.

Labels use the partition date (`log_day`), never the device-reported date. Only activity in the same app counts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.days import Day, DayRange
from ebbtide.functions.metrics import CHURNED, RETAINED
from ebbtide.operators.features import feature_snapshots, usage_features
from ebbtide.operators.joins import join_salted
from ebbtide.operators.periods import filter_lookahead, explode_lookaheads

LABEL_PERIOD = 7


def with_label(
    df: DataFrame, activity: DataFrame, watch_day: Day, period: int = LABEL_PERIOD
) -> DataFrame:
    """Add `label` to stored or checkpointed user rows, based on the activity of one app."""
    return fill_churn_labels(
        join_salted(
            df.drop("label"),
            get_retained_users(filter_lookahead(activity, watch_day, period)),
            ["tdid"],
        )
    )


def with_label_per_watch_day(
    df: DataFrame,
    activity: DataFrame,
    watch_days: Sequence[date],
    period: int = LABEL_PERIOD,
) -> DataFrame:
    """Add `label` as in `with_label`, using each row's `watch_day`, which must be one of `watch_days`."""
    retained = get_retained_users(
        explode_lookaheads(activity, watch_days, period), ["watch_day"]
    )
    return fill_churn_labels(
        join_salted(df.drop("label"), retained, ["tdid", "watch_day"])
    )


def build_labelled_usage_features(
    activity: DataFrame,
    watch_day: Day,
    period: int,
    label_period: int = LABEL_PERIOD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `usage_features` and their `label` in a single query plan."""
    retained = get_retained_users(
        filter_lookahead(activity, watch_day, label_period), by
    )
    return fill_churn_labels(
        usage_features(activity, watch_day, period, by, user_table=retained)
    )


def build_labelled_snapshots(
    activity: DataFrame,
    watch_days: Sequence[date],
    period: int,
    label_period: int = LABEL_PERIOD,
) -> DataFrame:
    """Compute `feature_snapshots` and their `label` in a single query plan."""
    retained = get_retained_users(
        explode_lookaheads(activity, watch_days, label_period), ["watch_day"]
    )
    return fill_churn_labels(
        feature_snapshots(activity, watch_days, period, user_table=retained)
    )


def get_retained_users(
    lookahead_activity: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the retained users with their `label`, deduplicated so that joins do not fan out."""
    return (
        lookahead_activity.select("tdid", *by)
        .distinct()
        .withColumn("label", F.lit(RETAINED))
    )


def fill_churn_labels(df: DataFrame) -> DataFrame:
    """Label unmatched rows as churned after a left join with `get_retained_users`."""
    return df.fillna({"label": CHURNED})


def collect_watch_days(df: DataFrame) -> list[date]:
    """Collect the sorted distinct watch days, which enable partition pruning when scanning the activity."""
    return sorted(row.watch_day for row in df.select("watch_day").distinct().collect())


def get_first_return_days(
    activity: DataFrame, watch_day: Day, lookback_period: int, period: int
) -> DataFrame:
    """Return each (app, user) active in the lookback window, with `first_return_day` within `period` days, or null."""
    lookback_days = DayRange.before(watch_day, lookback_period)
    label_days = DayRange.starting(watch_day, period)
    return (
        activity.filter(F.col("tdid").isNotNull())
        .filter(DayRange.around(watch_day, lookback_period, period).covers("log_day"))
        .groupBy("app_key", "tdid")
        .agg(
            F.bool_or(lookback_days.covers("log_day")).alias("seen"),
            F.min(F.when(label_days.covers("log_day"), F.col("log_day"))).alias(
                "first_return_day"
            ),
        )
        .filter("seen")
        .drop("seen")
    )


def compute_churn_labels(
    activity: DataFrame,
    watch_day: Day,
    lookback_period: int,
    period: int = LABEL_PERIOD,
) -> DataFrame:
    """Label every recently active user of every app, with one aggregation and no join."""
    label = F.when(F.col("first_return_day").isNull(), CHURNED).otherwise(RETAINED)
    first_returns = get_first_return_days(activity, watch_day, lookback_period, period)
    return first_returns.select(
        "app_key", "tdid", label.alias("label"), "first_return_day"
    )
