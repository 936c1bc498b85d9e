"""App keys, date ranges and input tables shared by the standard queries."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.days import DayRange
from ebbtide.operators.labels import LABEL_PERIOD, with_label
from ebbtide.operators.periods import filter_by_app
from ebbtide.operators.scores import with_outcomes
from ebbtide.plans.layout import ReportTables
from ebbtide.sources.day_folders import DayFolders, DayTable, RawLogFolders
from ebbtide.sources.scratch import new_scratch_folder
from ebbtide.sources.tables import read_table, table_path

# The app whose churn is predicted, and all apps included in the extract.
MAIN_APP = "AK7F3C19D2"
TRACKED_APPS = (MAIN_APP, "AK2B8E64A0", "AKD90A57C3")

# The date range with reliable data in the daily store, and the range covered by raw logs.
STORE_DAYS = DayRange(date(2023, 5, 1), date(2023, 7, 9))
RAW_DAYS = DayRange(date(2023, 7, 10), date(2023, 7, 30))

# The last watch day with a full label week in the store, the saved features' watch day, and the default lookback days.
WATCH_DAY = date(2023, 7, 3)
SAVED_WATCH_DAY = date(2023, 5, 1)
PERIOD = 14


def get_label_week(watch_day: date) -> DayRange:
    return DayRange.starting(watch_day, LABEL_PERIOD)


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_log")


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_activity")


def read_main_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_app(read_activity(spark, data_dir), MAIN_APP)


def saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_features")


def device_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_info")


def app_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_features")


def past_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_scores")


def get_report_tables(data_dir: str) -> ReportTables:
    return ReportTables(
        table_path(data_dir, "session_reports"), table_path(data_dir, "crash_reports")
    )


def load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(
        saved_features(spark, data_dir),
        read_main_activity(spark, data_dir),
        SAVED_WATCH_DAY,
    )


def load_scores_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_outcomes(
        past_scores(spark, data_dir), read_main_activity(spark, data_dir)
    )


def open_store_table(
    spark: SparkSession, data_dir: str, required: Iterable[date] = ()
) -> DayTable:
    """Open the activity table in place as a daily store. Only the `required` days must be present."""
    return DayTable(read_activity(spark, data_dir), required)


def stage_store_folders(
    spark: SparkSession, data_dir: str, days: Iterable[date] | None = None
) -> str:
    """Copy the activity table, optionally filtered to `days`, into daily partitions and return their root path."""
    activity_df = read_activity(spark, data_dir)
    store = DayFolders(spark, new_scratch_folder(spark, "store"))
    store.write(
        activity_df
        if days is None
        else activity_df.filter(F.col("log_day").isin(list(days)))
    )
    return store.root


def stage_raw_folders(
    spark: SparkSession, data_dir: str, days: Iterable[date] | None = None
) -> str:
    """Copy the raw log unchanged into yyyy/MM/dd/sub_dir partitions, creating one for each of `days` even if empty."""
    raw_folders = RawLogFolders(spark, new_scratch_folder(spark, "raw"))
    raw_folders.write(raw_log(spark, data_dir), days)
    return raw_folders.root


def new_output_root(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "output")
