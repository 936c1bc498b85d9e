"""Additional per-user features beyond the model's core feature set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.day_marks import DayBitmap
from ebbtide.functions.days import (
    Day,
    DayRange,
    add_days,
    day_gaps,
    distinct_days,
    parse_day,
)
from ebbtide.functions.text import os_number
from ebbtide.operators.daily import aggregate_per_day
from ebbtide.operators.extract import flatten_events
from ebbtide.operators.features import RECORD_KEY
from ebbtide.operators.merge import DEFAULT_INIT_USE
from ebbtide.operators.periods import filter_lookback, filter_usage_within
from ebbtide.operators.quality import MAX_DELAY_DAYS, has_valid_usage_day

RUN_FEATURES = ("t_run", "f_misdated")
HANDSET_FEATURES = ("platform", "brand", "os_number")


def runs_and_misdated_events(
    activity: DataFrame, watch_day: Day, period: int
) -> DataFrame:
    """Compute the mean activity streak and the misdated event rate for each user in the lookback window.

    * `t_run`: mean length of streaks of consecutive active days; 0 if no row has a valid date.
    * `f_misdated`: misdated events per day of the period. An event is misdated if its date is unknown,
      after its `log_day` partition, implausibly long before it, or before the install date.

    These are proxies for session length and error rate in apps that report neither sessions nor crashes.
    """
    bitmap = DayBitmap(DayRange.before(watch_day, period + MAX_DELAY_DAYS))
    is_valid = has_valid_usage_day() & (F.col("install_day") <= F.col("receive_day"))
    users = (
        activity.filter(
            F.col("tdid").isNotNull()
            & DayRange.before(watch_day, period).covers("log_day")
        )
        .groupBy("tdid")
        .agg(
            bitmap.aggregate(F.when(has_valid_usage_day(), F.col("receive_day"))).alias(
                "used"
            ),
            F.sum(F.when(is_valid, 0).otherwise(F.col("freq"))).alias("faulty_events"),
        )
    )
    active_day_count, streak_count = (
        F.regexp_count("used", F.lit(pattern)) for pattern in ("1", "1+")
    )
    return users.select(
        "tdid",
        F.coalesce(F.try_divide(active_day_count, streak_count), F.lit(0.0)).alias(
            "t_run"
        ),
        (F.col("faulty_events") / period).alias("f_misdated"),
    )


def latest_device(activity: DataFrame, watch_day: Day, period: int) -> DataFrame:
    """Return each user's latest platform, brand and OS in the lookback window, breaking ties by highest `freq`."""
    latest = F.max(
        F.struct("receive_day", "freq", "platform", "brand", "os_standard_version")
    )
    users = (
        filter_lookback(activity, watch_day, period)
        .groupBy("tdid")
        .agg(latest.alias("latest"))
    )
    return (
        users.select("tdid", "latest.*")
        .drop("freq")
        .withColumn("os_number", os_number("os_standard_version"))
    )


def multi_window_activity(
    activity: DataFrame, watch_day: Day, periods: Sequence[int] = (7, 14, 30)
) -> DataFrame:
    """Compute record count, event count and maximum gap over multiple lookback windows in a single scan.

    `trend` is the ratio of the shortest window's daily event rate to the longest's; below 1, usage is declining.
    """
    min_period = min(periods)
    max_period = max(periods)
    freq_by_period = {
        n: F.when(DayRange.before(watch_day, n).covers("log_day"), F.col("freq"))
        for n in periods
    }
    records = (
        filter_lookback(activity, watch_day, max_period)
        .groupBy("tdid", *RECORD_KEY)
        .agg(*[F.sum(freq_by_period[n]).alias(f"freq_{n}") for n in periods])
    )
    agg_exprs = []
    for n in periods:
        freq = F.col(f"freq_{n}")
        max_gap = F.array_max(
            day_gaps(distinct_days(F.when(freq.isNotNull(), F.col("receive_day"))))
        )
        agg_exprs += [
            F.count(freq).alias(f"records_{n}"),
            F.coalesce(F.sum(freq), F.lit(0)).alias(f"f_sum_{n}"),
            F.when(F.count(freq) > 1, F.coalesce(max_gap, F.lit(0))).alias(
                f"t_max_{n}"
            ),
        ]
    trend = F.try_divide(
        F.col(f"f_sum_{min_period}") / min_period,
        F.col(f"f_sum_{max_period}") / max_period,
    )
    return records.groupBy("tdid").agg(*agg_exprs).withColumn("trend", trend)


def activity_sequences(
    activity: DataFrame, first_day: Day, watch_day: Day
) -> DataFrame:
    """Collect the sorted active `days`, their event counts (`freqs`) and the `gaps` after them, per app and user.

    The last gap ends on the watch day. Each array has at most one element per day in the range.
    """
    day_range = DayRange.of(first_day, add_days(watch_day, -1))
    series = (
        aggregate_per_day(
            filter_usage_within(activity, day_range),
            ["tdid", "app_key"],
            F.lit(parse_day(watch_day)),
            len(day_range),
        )
        .groupBy("tdid", "app_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("receive_day", "freq"))).alias(
                "series"
            )
        )
    )
    days = F.col("series.receive_day")
    gaps = day_gaps(F.array_append(days, F.lit(parse_day(watch_day))))
    return series.select(
        "app_key",
        "tdid",
        days.alias("days"),
        F.col("series.freq").alias("freqs"),
        gaps.alias("gaps"),
    )


def initial_use(
    activity: DataFrame, install_days: DayRange, num_days: int = 2
) -> DataFrame:
    """Count each install's events in its first `num_days` days; `defaulted` flags installs with none."""
    in_initial_period = F.datediff("receive_day", "install_day").between(
        0, num_days - 1
    )
    events = F.sum(F.when(in_initial_period, F.col("freq"))).cast("double")
    return (
        activity.filter(F.col("tdid").isNotNull() & install_days.covers("install_day"))
        .groupBy("app_key", "tdid", "install_day")
        .agg(
            F.coalesce(events, F.lit(DEFAULT_INIT_USE)).alias("init_use_freq"),
            events.isNull().alias("defaulted"),
        )
    )


def cross_app_usage(raw: DataFrame, app_key: str) -> DataFrame:
    """Summarize other-app usage for each user of an app, including the number of days they used only other apps."""
    events = flatten_events(raw).filter(
        F.col("tdid").isNotNull() & (F.col("app_key") != "")
    )
    counts = events.select(
        "tdid", "app_key", "log_day", (F.col("app_key") == app_key).alias("is_main")
    )
    counts = counts.groupingSets(
        [["tdid", "app_key"], ["tdid", "log_day"]], "tdid", "app_key", "log_day"
    ).agg(F.count("*").alias("events"), F.bool_or("is_main").alias("has_main"))
    is_app_level = F.col("app_key").isNotNull()
    has_main = F.col("has_main")
    is_other_app = is_app_level & ~has_main
    main_events = F.sum(F.when(is_app_level & has_main, F.col("events")))
    other_events = F.sum(F.when(is_other_app, F.col("events")).otherwise(0))
    users = counts.groupBy("tdid").agg(
        main_events.alias("main_events"),
        other_events.alias("other_events"),
        F.count_if(is_other_app).alias("other_apps"),
        (main_events / (main_events + other_events)).alias("main_share"),
        F.min(F.when(is_other_app, F.struct(-F.col("events"), "app_key")))[
            "app_key"
        ].alias("top_other_app"),
        F.count_if(~is_app_level & ~has_main).alias("other_only_days"),
    )
    return users.filter(F.col("main_events").isNotNull())
