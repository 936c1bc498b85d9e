"""Test data builders for small, hand-written cases. Days are given as offsets from WATCH_DAY."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbtide.functions.days import DayRange, add_days
from ebbtide.sources.schemas import DAILY_USAGE, RAW_EVENT
from ebbtide.sources.tables import create_small_table

APP, OTHER_APP = "app-a", "app-b"
WATCH_DAY = date(2024, 3, 4)
MINUTE_MS = 60_000

RAW_LOG = StructType(list(RAW_EVENT)).add("log_day", "date").add("sub_dir", "string")
ACTIVITY = StructType(list(DAILY_USAGE)).add("log_day", "date")
SESSIONS = (
    "session_id bigint, tdid string, app_key string, app_version string, start_time bigint, stay_seconds int, "
    "log_day date"
)
CRASHES = (
    "report_id bigint, tdid string, app_key string, crash_time bigint, error struct<kind: string, fatal: boolean>, "
    "frames array<string>, log_day date"
)


def day(offset: int) -> date:
    return add_days(WATCH_DAY, offset)


def days(first_offset: int, last_offset: int) -> DayRange:
    return DayRange(day(first_offset), day(last_offset))


def epoch_millis(on: date, minutes: int = 720) -> int:
    """Return the epoch milliseconds for `minutes` past midnight UTC on the given date. Defaults to noon."""
    return ((on - date(1970, 1, 1)).days * 1440 + minutes) * MINUTE_MS


def event(
    tdid="u1",
    on=-1,
    app_key=APP,
    install_time=epoch_millis(day(-100)),
    model="M1",
    **changes,
) -> dict:
    return {
        "tdid": tdid,
        "receive_time": epoch_millis(day(on)),
        "platform": 1,
        "app": {"app_key": app_key, "install_time": install_time},
        "device": {"brand": "B1", "standard_model": model},
        "os": {"os_standard_version": "OS 7"},
        "log_day": day(on),
        "sub_dir": "00",
    } | changes


def usage(tdid="u1", on=-1, freq=1, **changes) -> dict:
    return {
        "tdid": tdid,
        "app_key": APP,
        "receive_day": day(on),
        "platform": 1,
        "install_day": day(-100),
        "brand": "B1",
        "standard_model": "M1",
        "os_standard_version": "OS 7",
        "freq": freq,
        "log_day": day(on),
    } | changes


def session(session_id: int, tdid="u1", on=-1, **changes) -> dict:
    base_fields = {
        "session_id": session_id,
        "tdid": tdid,
        "app_key": APP,
        "app_version": "1.0",
        "log_day": day(on),
    }
    return (
        base_fields
        | {"start_time": epoch_millis(day(on)), "stay_seconds": 60}
        | changes
    )


def make_crash(report_id: int, tdid="u1", on=-1, **changes) -> dict:
    base_fields = {
        "report_id": report_id,
        "tdid": tdid,
        "app_key": APP,
        "crash_time": epoch_millis(day(on)),
        "log_day": day(on),
    }
    return (
        base_fields
        | {"error": {"kind": "Timeout", "fatal": True}, "frames": ["app.main"]}
        | changes
    )


def make_raw_table(spark: SparkSession, *events: dict) -> DataFrame:
    return table(spark, events, RAW_LOG)


def make_usage_table(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, rows, ACTIVITY)


def table(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_table(
        spark, [[row[name] for name in struct_type.names] for row in rows], struct_type
    )


def to_camel_case(raw_df: DataFrame) -> DataFrame:
    """Convert raw events to the camelCase schema used by older collectors."""
    return raw_df.selectExpr(
        "tdid",
        "receive_time AS receiveTime",
        "platform",
        "struct(app.app_key AS appKey, app.install_time AS installTime) AS app",
        "struct(device.brand, device.standard_model AS standardModel) AS device",
        "struct(os.os_standard_version AS osStandardVersion) AS os",
    )
