"""Extraction of daily usage counts from nested raw events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.days import UTC, epoch_day
from ebbtide.sources.schemas import DAILY_USAGE, UNKNOWN_INSTALL_DAY, UNKNOWN_PLATFORM


def flatten_events(raw: DataFrame, timezone: str = UTC) -> DataFrame:
    """Flatten each raw event into one row and add `receive_day`. Fields unused downstream are pruned from the scan."""
    return raw.select(
        "tdid",
        "app.app_key",
        "receive_time",
        epoch_day("receive_time", timezone).alias("receive_day"),
        "platform",
        "app.install_time",
        "device.brand",
        "device.standard_model",
        "os.os_standard_version",
        "log_day",
    )


def filter_by_apps(raw: DataFrame, app_keys: Sequence[str]) -> DataFrame:
    """Filter raw events to the given apps by exact key match."""
    return raw.filter(F.col("app.app_key").isin(*app_keys))


def daily_usage(
    raw: DataFrame, app_keys: Sequence[str], timezone: str = UTC
) -> DataFrame:
    """Count events in each `log_day` partition by user, app, day (in `timezone`), install and device.

    Installs are grouped by millisecond timestamp before being truncated to a date, so the output can contain
    identical rows that represent different events. Late-arriving events keep their `log_day`.
    """
    events = flatten_events(filter_by_apps(raw, app_keys), timezone).drop(
        "receive_time"
    )
    return _to_store_schema(
        events.groupBy(*events.columns).agg(F.count("*").alias("freq")), timezone
    )


def events_as_usage(raw: DataFrame, app_keys: Sequence[str]) -> DataFrame:
    """Convert each event to a usage row with `freq` 1, avoiding a shuffle for callers that aggregate downstream."""
    return _to_store_schema(
        flatten_events(filter_by_apps(raw, app_keys)).withColumn(
            "freq", F.lit(1).cast("long")
        )
    )


def _to_store_schema(events: DataFrame, timezone: str = UTC) -> DataFrame:
    filled_cols = {
        "platform": F.coalesce("platform", F.lit(UNKNOWN_PLATFORM)),
        "install_day": F.coalesce(
            epoch_day("install_time", timezone), F.lit(UNKNOWN_INSTALL_DAY)
        ),
    }
    return events.withColumns(filled_cols).select(*DAILY_USAGE.names, "log_day")


def usage_totals(usage: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows, distinct users and events in stored usage, for reconciliation against the source data."""
    return usage.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("tdid").alias("users"),
        F.sum("freq").alias("freq_sum"),
    )
