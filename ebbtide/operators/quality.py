"""Data quality checks on the logs: invalid events, late arrivals, missing or corrupt days and OS version strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.days import FOLDER_PATTERN, DayRange, add_days, epoch_day
from ebbtide.functions.text import os_number
from ebbtide.operators.extract import events_as_usage, flatten_events
from ebbtide.operators.labels import LABEL_PERIOD

ACCEPTED = "ok"

# An event that arrives more than this many days after its timestamp is assumed to have an incorrect device clock.
MAX_DELAY_DAYS = 30


def validation_verdict(max_delay_days: int = MAX_DELAY_DAYS) -> Column:
    """Return the first reason why a raw event would break or distort the features, or 'ok' if it is valid."""
    receive_time = F.col("receive_time")
    install_time = F.col("app.install_time")
    partition_start_ms = F.unix_date("log_day").cast("long") * 86_400_000
    return (
        F.when(F.coalesce("tdid", F.lit("")) == "", "no_id")
        .when(F.coalesce("app.app_key", F.lit("")) == "", "no_app")
        .when(F.coalesce(receive_time, F.lit(0)) <= 0, "no_time")
        .when(receive_time >= partition_start_ms + 86_400_000, "future_time")
        .when(
            F.datediff("log_day", epoch_day(receive_time)) > max_delay_days,
            "stale_time",
        )
        .when(F.coalesce(install_time, F.lit(0)) <= 0, "no_install")
        .when(install_time > receive_time, "install_after_use")
        .otherwise(ACCEPTED)
    )


def is_timely(max_delay_days: int) -> Column:
    """Check that a raw event occurred on its partition date or at most `max_delay_days` earlier. Never null."""
    return F.coalesce(
        F.datediff("log_day", epoch_day("receive_time")).between(0, max_delay_days),
        F.lit(False),
    )


def has_valid_usage_day() -> Column:
    """Check that the usage day is 0 to `MAX_DELAY_DAYS` days before the partition date. Null if the day is null."""
    return F.datediff("log_day", "receive_day").between(0, MAX_DELAY_DAYS)


def compute_verdict_shares(validated_events: DataFrame) -> DataFrame:
    """Count events per partition and `verdict`, with each verdict's share of the partition."""
    counts = validated_events.groupBy("log_day", "verdict").agg(
        F.count("*").alias("events")
    )
    return counts.withColumn(
        "share", F.col("events") / F.sum("events").over(Window.partitionBy("log_day"))
    )


def summarize_late_arrivals(raw: DataFrame, days: DayRange) -> DataFrame:
    """Count events and first-seen users per usage day and delay, with the cumulative share of that day's events."""
    events = (
        flatten_events(raw)
        .filter(days.covers("receive_day"))
        .select(
            "receive_day",
            "tdid",
            F.datediff("log_day", "receive_day").alias("delay_days"),
        )
    )
    min_delay = F.min("delay_days").over(Window.partitionBy("receive_day", "tdid"))
    counts = (
        events.groupBy("receive_day", "tdid", "delay_days")
        .count()
        .withColumn(
            "is_first", F.col("tdid").isNotNull() & (F.col("delay_days") == min_delay)
        )
        .groupBy("receive_day", "delay_days")
        .agg(F.sum("count").alias("events"), F.count_if("is_first").alias("new_users"))
    )
    day_window = Window.partitionBy("receive_day")
    cumulative_share = F.sum("events").over(day_window.orderBy("delay_days")) / F.sum(
        "events"
    ).over(day_window)
    return counts.withColumn("complete_share", cumulative_share)


def compute_day_coverage(
    activity: DataFrame, days: DayRange, period: int, label_period: int = LABEL_PERIOD
) -> DataFrame:
    """Return each day's row count and whether it has all lookback and label partitions needed for a watch day."""
    scan_range = DayRange(
        add_days(days.first, -period), add_days(days.last, label_period - 1)
    )
    counts = activity.filter(scan_range.covers("log_day")).groupBy("log_day").count()
    date_spine = activity.sparkSession.range(1, numPartitions=1).select(
        F.explode(scan_range.as_array()).alias("log_day")
    )
    offset = F.col("offset")
    is_missing = F.col("count").isNull()
    coverage = (
        date_spine.join(counts, "log_day", "left")
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(-period), F.lit(label_period - 1)))
        )
        .groupBy(F.date_sub("log_day", offset).alias("log_day"))
        .agg(
            F.coalesce(F.sum(F.when(offset == 0, F.col("count"))), F.lit(0)).alias(
                "row_count"
            ),
            F.count_if(is_missing & (offset < 0)).cast("int").alias("lookback_missing"),
            F.count_if(is_missing & (offset >= 0)).cast("int").alias("label_missing"),
        )
    )
    return coverage.filter(days.covers("log_day")).select(
        "log_day",
        F.date_format("log_day", FOLDER_PATTERN).alias("folder"),
        "row_count",
        "lookback_missing",
        "label_missing",
        (F.col("lookback_missing") + F.col("label_missing") == 0).alias("usable"),
    )


def reconcile_store(
    usage: DataFrame, raw: DataFrame, app_keys: Sequence[str], days: DayRange
) -> DataFrame:
    """Reconcile the store against the raw log, counting raw, stored, missing and surplus events per partition and app.

    Events are matched by user, day, install and device, so discrepancies that cancel out in the totals are detected.
    """
    raw_usage = events_as_usage(raw, app_keys)
    key_cols = raw_usage.drop("freq").columns
    stored_usage = usage.filter(F.col("app_key").isin(*app_keys)).select(
        *key_cols, F.col("freq").alias("stored")
    )
    count_diff = F.col("logged") - F.col("stored")
    return (
        raw_usage.withColumnRenamed("freq", "logged")
        .unionByName(stored_usage, allowMissingColumns=True)
        .filter(days.covers("log_day"))
        .groupBy(*key_cols)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("logged", "stored")
            ]
        )
        .groupBy("log_day", "app_key")
        .agg(
            F.sum("logged").alias("raw_events"),
            F.sum("stored").alias("stored_events"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_events"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_events"),
        )
    )


def summarize_os_versions(raw: DataFrame) -> DataFrame:
    """Return each distinct OS version string with its parsed number and its event and user counts."""
    version_col = "os_standard_version"
    counts = raw.groupBy(f"os.{version_col}").agg(
        F.count("*").alias("events"), F.count_distinct("tdid").alias("users")
    )
    return counts.select(
        version_col, os_number(version_col).alias("os_number"), "events", "users"
    )
