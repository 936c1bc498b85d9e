"""Queries that ingest raw logs into the daily store and run data quality checks on both."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.days import DayRange
from ebbtide.operators import quality, sketches
from ebbtide.plans.extract import extract_days, compute_store_totals
from ebbtide.plans.quarantine import quarantine_raw_log
from ebbtide.queries import inputs
from ebbtide.queries.inputs import PERIOD, RAW_DAYS, TRACKED_APPS
from ebbtide.queries.sql_parts import (
    EVENTS,
    EXTRACTED_USAGE,
    IS_TRACKED_APP,
    days_sql,
    os_number_sql,
)
from ebbtide.sources.day_folders import DayFolders


def extract_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three weeks of raw log partitions into an empty store and return the stored rows."""
    store = DayFolders(spark, inputs.new_output_root(spark))
    days = extract_days(
        spark,
        inputs.stage_raw_folders(spark, data_dir),
        store,
        "2023/07/10",
        "2023/07/30",
        TRACKED_APPS,
    )
    return store.scan(days)


DAILY_USAGE_SQL = f"FROM {EXTRACTED_USAGE}"


def extract_rerun_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract twice, overwriting the store's corrupt last partition, and return totals by day and app."""
    store = DayFolders(spark, inputs.stage_store_folders(spark, data_dir))
    raw_root = inputs.stage_raw_folders(spark, data_dir, RAW_DAYS)
    for _ in range(2):
        extract_days(
            spark, raw_root, store, RAW_DAYS.first, RAW_DAYS.last, TRACKED_APPS
        )
    return compute_store_totals(store, ["log_day", "app_key"])


STORE_TOTALS_SQL = f"""
SELECT log_day, app_key, count(*) AS row_count, count(DISTINCT tdid) AS users, sum(freq)::BIGINT AS freq_sum
FROM (FROM daily_activity WHERE log_day NOT BETWEEN '2023-07-10' AND '2023-07-30' UNION ALL BY NAME
      FROM {EXTRACTED_USAGE})
GROUP BY ALL"""


def raw_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw events that would distort the features, and count events by day and validation result."""
    output_root = inputs.new_output_root(spark)
    return quarantine_raw_log(
        inputs.raw_log(spark, data_dir),
        f"{output_root}/accepted",
        f"{output_root}/quarantine",
    )


VERDICT_SHARES_SQL = f"""
SELECT log_day, verdict, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY log_day) AS share
FROM (SELECT log_day, CASE
        WHEN tdid IS NULL OR tdid = '' THEN 'no_id'
        WHEN app_key IS NULL OR app_key = '' THEN 'no_app'
        WHEN receive_time IS NULL OR receive_time <= 0 THEN 'no_time'
        WHEN receive_day > log_day THEN 'future_time'
        WHEN log_day - receive_day > 30 THEN 'stale_time'
        WHEN install_time IS NULL OR install_time <= 0 THEN 'no_install'
        WHEN install_time > receive_time THEN 'install_after_use'
        ELSE 'ok' END AS verdict
      FROM {EVENTS})
GROUP BY log_day, verdict"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delays to show how long to wait before treating a day as complete."""
    return quality.summarize_late_arrivals(inputs.raw_log(spark, data_dir), RAW_DAYS)


LATE_ARRIVALS_SQL = f"""
SELECT receive_day, delay_days, count(*) AS events, count(DISTINCT tdid) FILTER (delay_days = least_delay) AS new_users,
       sum(count(*)) OVER (PARTITION BY receive_day ORDER BY delay_days)
           / sum(count(*)) OVER (PARTITION BY receive_day) AS complete_share
FROM (SELECT receive_day, tdid, (log_day - receive_day)::INTEGER AS delay_days,
             min(log_day - receive_day) OVER (PARTITION BY receive_day, tdid) AS least_delay
      FROM {EVENTS} WHERE receive_day BETWEEN '2023-07-10' AND '2023-07-30')
GROUP BY receive_day, delay_days"""


def day_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing store partitions and the watch days with complete lookback and label windows."""
    return quality.compute_day_coverage(
        inputs.read_activity(spark, data_dir),
        DayRange.of("2023/05/01", "2023/07/16"),
        PERIOD,
    )


DAY_COVERAGE_SQL = f"""
SELECT day AS log_day, strftime(day, '%Y/%m/%d') AS folder,
       (SELECT count(*) FROM daily_activity a WHERE a.log_day = day) AS row_count,
       (SELECT 14 - count(DISTINCT a.log_day) FROM daily_activity a
        WHERE a.log_day BETWEEN day - 14 AND day - 1)::INTEGER
           AS lookback_missing,
       (SELECT 7 - count(DISTINCT a.log_day) FROM daily_activity a WHERE a.log_day BETWEEN day AND day + 6)::INTEGER
           AS label_missing,
       (SELECT count(DISTINCT a.log_day) = 21 FROM daily_activity a
        WHERE a.log_day BETWEEN day - 14 AND day + 6) AS usable
FROM {days_sql("2023-05-01", "2023-07-16")}"""


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the raw logs to find days not yet extracted or left over from a failed run."""
    tables = inputs.read_activity(spark, data_dir), inputs.raw_log(spark, data_dir)
    return quality.reconcile_store(*tables, TRACKED_APPS, RAW_DAYS)


STORE_DIFFERENCES_SQL = f"""
SELECT log_day, app_key, sum(logged)::BIGINT AS raw_events, sum(kept)::BIGINT AS stored_events,
       sum(logged - least(logged, kept))::BIGINT AS missing_events,
       sum(kept - least(logged, kept))::BIGINT AS surplus_events
FROM (SELECT log_day, app_key, sum(if(is_raw, freq, 0)) AS logged, sum(if(is_raw, 0, freq)) AS kept
      FROM (SELECT *, true AS is_raw FROM {EXTRACTED_USAGE} UNION ALL BY NAME FROM daily_activity)
      WHERE {IS_TRACKED_APP} AND log_day BETWEEN '2023-07-10' AND '2023-07-30'
      GROUP BY log_day, app_key, tdid, receive_day, platform, install_day, brand, standard_model, os_standard_version)
GROUP BY log_day, app_key"""


def os_version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric version for each OS version string, with event and user counts."""
    return quality.summarize_os_versions(inputs.raw_log(spark, data_dir))


OS_VERSION_NUMBERS_SQL = f"""
SELECT os_standard_version, {os_number_sql("os_standard_version")} AS os_number, count(*) AS events,
       count(DISTINCT tdid) AS users
FROM {EVENTS} GROUP BY os_standard_version"""


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (IDs with more than 0.2% of a day's raw events) without counting every ID."""
    return sketches.find_heavy_hitters(inputs.raw_log(spark, data_dir), share=0.002)
