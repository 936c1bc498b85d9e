"""Filter usage rows to the lookback and lookahead windows of a watch day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.days import Day, DayRange, add_days, parse_day


def filter_by_app(activity: DataFrame, app_key: str) -> DataFrame:
    return activity.filter(F.col("app_key") == app_key)


def is_usable(watch_day: Column | date) -> Column:
    """Check that a row is usable for features: it has a user id and a usage day before the watch day."""
    return F.col("tdid").isNotNull() & (F.col("receive_day") < watch_day)


def filter_lookback(activity: DataFrame, watch_day: Day, period: int) -> DataFrame:
    """Return the usable rows in the `period` daily partitions before the watch day."""
    return activity.filter(
        DayRange.before(watch_day, period).covers("log_day")
        & is_usable(parse_day(watch_day))
    )


def filter_lookahead(activity: DataFrame, watch_day: Day, period: int) -> DataFrame:
    """Return the rows in the `period` daily partitions starting on the watch day."""
    return activity.filter(DayRange.starting(watch_day, period).covers("log_day"))


def filter_usage_within(activity: DataFrame, days: DayRange) -> DataFrame:
    """Return rows with a user id and a usage day within `days`, regardless of partition."""
    return activity.filter(F.col("tdid").isNotNull() & days.covers("receive_day"))


def filter_usage_since(activity: DataFrame, first_day: Day) -> DataFrame:
    """Return rows with a user id and a usage day between `first_day` and their partition date, inclusive."""
    is_valid_day = F.col("receive_day").between(parse_day(first_day), F.col("log_day"))
    return activity.filter(F.col("tdid").isNotNull() & is_valid_day)


def explode_lookbacks(
    activity: DataFrame, watch_days: Sequence[date], period: int
) -> DataFrame:
    """Like `filter_lookback` for multiple watch days in one scan, emitting each row once per matching `watch_day`."""
    return _explode_watch_days(activity, watch_days, 1, period).filter(
        is_usable(F.col("watch_day"))
    )


def explode_lookaheads(
    activity: DataFrame, watch_days: Sequence[date], period: int
) -> DataFrame:
    """Like `filter_lookahead` for multiple watch days in one scan, emitting each row once per matching `watch_day`."""
    return _explode_watch_days(activity, watch_days, 1 - period, 0)


def _explode_watch_days(
    activity: DataFrame, watch_days: Sequence[date], min_offset: int, max_offset: int
) -> DataFrame:
    """Emit each row once per watch day that falls `min_offset` to `max_offset` days after its `log_day`."""
    if max_offset < min_offset:
        raise ValueError("a period must be at least 1 day")
    by_log_day: dict[date, list[date]] = {}
    for watch_day in sorted(set(watch_days)):
        for offset in range(min_offset, max_offset + 1):
            by_log_day.setdefault(add_days(watch_day, -offset), []).append(watch_day)
    log_days = DayRange(
        min(by_log_day, default=date.max), max(by_log_day, default=date.min)
    )
    date_literals = (
        ", ".join(f"DATE '{day}'" for day in by_log_day.get(log_day, []))
        for log_day in log_days
    )
    watch_day_lookup = F.expr(
        f"array({', '.join(f'array({days})' for days in date_literals)})"
    ).cast("array<array<date>>")
    matching_watch_days = F.get(
        watch_day_lookup, F.datediff("log_day", F.lit(log_days.first))
    )
    return activity.filter(F.col("log_day").isin(list(by_log_day))).withColumn(
        "watch_day", F.explode(matching_watch_days)
    )


def get_latest_before(
    activity: DataFrame, watch_days: Sequence[date], attributes: Sequence[str] = ()
) -> DataFrame:
    """Return each user's latest `log_day` before each `watch_day`, with the attributes recorded on that day.

    Ties are broken by the greatest attribute values. Rows are pre-aggregated within the interval up to the
    next watch day, so only one row per user and interval is replicated for later watch days.
    """
    watch_day_array = F.lit(sorted(watch_days)).cast("array<date>")
    next_watch_day = F.coalesce(
        *[F.when(F.col("log_day") < day, day) for day in sorted(watch_days)],
        F.lit(None),
    )
    latest_per_interval = (
        activity.filter(
            F.col("tdid").isNotNull()
            & (F.col("log_day") < F.array_max(watch_day_array))
        )
        .groupBy("tdid", next_watch_day.cast("date").alias("stretch_end"))
        .agg(F.max(F.struct("log_day", *attributes)).alias("latest"))
    )
    return (
        latest_per_interval.withColumn("watch_day", F.explode(watch_day_array))
        .filter(F.col("watch_day") >= F.col("stretch_end"))
        .groupBy("tdid", "watch_day")
        .agg(F.max("latest").alias("latest"))
        .select("tdid", "watch_day", "latest.*")
    )
