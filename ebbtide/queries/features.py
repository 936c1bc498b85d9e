"""Per-user feature queries."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.days import DayRange, add_days
from ebbtide.operators import extra_features, features
from ebbtide.operators.extract import events_as_usage
from ebbtide.plans.features import (
    backfill_snapshots,
    build_features,
    build_features_for_all_apps,
)
from ebbtide.plans.upserts import UserFeatureTable
from ebbtide.queries import inputs
from ebbtide.queries.inputs import MAIN_APP, PERIOD, RAW_DAYS, STORE_DAYS, WATCH_DAY
from ebbtide.queries.sql_parts import (
    EVENTS,
    IS_MAIN_APP,
    VISITS,
    os_number_sql,
    usage_features_sql,
)

_BACKFILL_WATCH_DAYS = [add_days(WATCH_DAY, -7 * weeks) for weeks in range(6)]

_LOOKBACK_SQL = """(
    FROM daily_activity
    WHERE log_day BETWEEN '2023-06-19' AND '2023-07-02' AND tdid IS NOT NULL AND receive_day < '2023-07-03')"""


def action_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the main app's usage features from the 14 daily partitions before the watch day."""
    store_root = inputs.stage_store_folders(
        spark, data_dir, DayRange.before(WATCH_DAY, PERIOD)
    )
    return build_features(
        spark, store_root, inputs.new_output_root(spark), MAIN_APP, WATCH_DAY, PERIOD
    ).rows


MAIN_APP_FEATURES_SQL = f"SELECT * EXCLUDE (app_key) FROM {usage_features_sql('2023-07-03', 14)} WHERE {IS_MAIN_APP}"


def usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input records for the main app's features: event counts per user, day, install and device model."""
    return features.usage_records(
        inputs.read_main_activity(spark, data_dir), WATCH_DAY, PERIOD
    )


USAGE_RECORDS_SQL = f"""
SELECT tdid, install_day, standard_model, receive_day, sum(freq)::BIGINT AS freq
FROM {_LOOKBACK_SQL} WHERE {IS_MAIN_APP} GROUP BY ALL"""


def features_all_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save usage features for every app over a 30-day lookback window."""
    store = inputs.open_store_table(spark, data_dir)
    return build_features_for_all_apps(
        spark, store, inputs.new_output_root(spark), WATCH_DAY, period=30
    )


ALL_APP_FEATURES_SQL = f"FROM {usage_features_sql('2023-07-03', 30)}"


def features_weekly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill labelled snapshots for six Mondays, computing each one's features from earlier partitions only."""
    store = inputs.open_store_table(spark, data_dir)
    return backfill_snapshots(
        spark,
        store,
        inputs.new_output_root(spark),
        MAIN_APP,
        _BACKFILL_WATCH_DAYS,
        PERIOD,
    )


LABELLED_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"""
    SELECT DATE '{day}' AS watch_day, * EXCLUDE (app_key), (NOT EXISTS (
        FROM daily_activity a WHERE a.tdid = f.tdid AND a.app_key = f.app_key AND log_day - DATE '{day}' BETWEEN 0 AND 6
    ))::INTEGER::DOUBLE AS label
    FROM {usage_features_sql(str(day), 14)} f WHERE {IS_MAIN_APP}"""
    for day in _BACKFILL_WATCH_DAYS
)


def features_from_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage features directly from raw events, for days that have not been extracted yet."""
    usage = events_as_usage(inputs.raw_log(spark, data_dir), [MAIN_APP])
    return features.usage_features(usage, add_days(RAW_DAYS.last, 1), len(RAW_DAYS))


RAW_LOG_FEATURES_SQL = f"""
SELECT * EXCLUDE (app_key) FROM {usage_features_sql("2023-07-31", 21, EVENTS)} WHERE {IS_MAIN_APP}"""


def features_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user feature table for the watch day, advance it by one day, and return the change set."""
    activity = inputs.read_main_activity(spark, data_dir)
    table = UserFeatureTable(spark, inputs.new_output_root(spark), PERIOD)
    table.advance(activity, WATCH_DAY)
    return table.advance(activity, add_days(WATCH_DAY, 1))


FEATURE_CHANGES_SQL = f"""
WITH versions AS (
    SELECT watch_day, tdid, count(DISTINCT (receive_day, install_day, standard_model)) AS f_period_active,
           sum(freq)::BIGINT AS f_sum, max(receive_day) AS last_day
    FROM daily_activity JOIN (VALUES (DATE '2023-07-03'), (DATE '2023-07-04')) w(watch_day)
         ON watch_day - log_day BETWEEN 1 AND 14 AND receive_day < watch_day
    WHERE {IS_MAIN_APP} AND tdid IS NOT NULL GROUP BY watch_day, tdid HAVING f_period_active > 2)
SELECT tdid, CASE WHEN a.f_sum IS NULL THEN 'insert' WHEN b.f_sum IS NULL THEN 'delete'
                  WHEN (a.f_period_active, a.f_sum, a.last_day) = (b.f_period_active, b.f_sum, b.last_day) THEN 'same'
                  ELSE 'update' END AS change_kind, b.f_period_active, b.f_sum, b.last_day
FROM (FROM versions WHERE watch_day = '2023-07-03') a
FULL JOIN (FROM versions WHERE watch_day = '2023-07-04') b USING (tdid)"""


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each app's users before and after applying the activity and tenure thresholds."""
    return features.eligibility_funnel(
        inputs.read_activity(spark, data_dir), WATCH_DAY, PERIOD
    )


ELIGIBILITY_FUNNEL_SQL = f"""
SELECT app_key, count(*) AS seen_users, count(*) FILTER (records > 2) AS active_users, count(n) AS eligible_users,
       count(*) FILTER (n > 1) AS multi_row_users, coalesce(sum(n), 0)::BIGINT AS feature_rows
FROM (SELECT app_key, tdid, count(DISTINCT (receive_day, install_day, standard_model)) AS records
      FROM {_LOOKBACK_SQL} GROUP BY ALL)
LEFT JOIN (SELECT app_key, tdid, count(*) AS n FROM {usage_features_sql("2023-07-03", 14)} GROUP BY ALL)
     USING (app_key, tdid)
GROUP BY app_key"""


def features_multi_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's activity over 7, 14 and 30-day windows to detect declining usage."""
    return extra_features.multi_window_activity(
        inputs.read_main_activity(spark, data_dir), WATCH_DAY, (7, 14, 30)
    )


MULTI_WINDOW_ACTIVITY_SQL = f"""
WITH records AS (
    SELECT n, tdid, receive_day, install_day, standard_model, sum(freq) AS freq
    FROM daily_activity JOIN (VALUES (7), (14), (30)) p(n) ON DATE '2023-07-03' - log_day BETWEEN 1 AND n
    WHERE {IS_MAIN_APP} AND tdid IS NOT NULL AND receive_day < '2023-07-03' GROUP BY ALL),
gaps AS (SELECT *, receive_day - lag(receive_day) OVER (PARTITION BY n, tdid ORDER BY receive_day) AS gap FROM records)
SELECT tdid,
       count(*) FILTER (n = 7) AS records_7, sum(if(n = 7, freq, 0))::BIGINT AS f_sum_7,
       max(if(n = 7, gap, NULL))::INTEGER AS t_max_7,
       count(*) FILTER (n = 14) AS records_14, sum(if(n = 14, freq, 0))::BIGINT AS f_sum_14,
       max(if(n = 14, gap, NULL))::INTEGER AS t_max_14,
       count(*) FILTER (n = 30) AS records_30, sum(if(n = 30, freq, 0))::BIGINT AS f_sum_30,
       max(if(n = 30, gap, NULL))::INTEGER AS t_max_30,
       (f_sum_7 / 7) / (f_sum_30 / 30) AS trend
FROM gaps GROUP BY tdid"""


def latest_device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest platform, brand and OS version before the watch day."""
    return extra_features.latest_device(
        inputs.read_main_activity(spark, data_dir), WATCH_DAY, PERIOD
    )


LATEST_DEVICE_SQL = f"""
SELECT DISTINCT ON (tdid) tdid, receive_day, platform, brand, os_standard_version,
       {os_number_sql("os_standard_version")} AS os_number
FROM {_LOOKBACK_SQL} WHERE {IS_MAIN_APP}
ORDER BY tdid, receive_day DESC, freq DESC, platform DESC, brand DESC NULLS LAST, os_standard_version DESC NULLS LAST"""


def usage_run_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean streak of consecutive active days and daily rate of events with invalid dates."""
    return extra_features.runs_and_misdated_events(
        inputs.read_main_activity(spark, data_dir), WATCH_DAY, PERIOD
    )


USAGE_RUNS_SQL = f"""
WITH seen AS (FROM daily_activity
              WHERE {IS_MAIN_APP} AND tdid IS NOT NULL AND log_day BETWEEN '2023-06-19' AND '2023-07-02'),
days AS (SELECT DISTINCT tdid, receive_day FROM seen WHERE log_day - receive_day BETWEEN 0 AND 30),
stays AS (
    SELECT tdid, count(*) AS length
    FROM (SELECT tdid, receive_day - (row_number() OVER (PARTITION BY tdid ORDER BY receive_day))::INTEGER AS island
          FROM days)
    GROUP BY tdid, island)
SELECT tdid, coalesce((SELECT avg(length) FROM stays WHERE stays.tdid = seen.tdid), 0) AS t_run,
       sum(if(receive_day IS NULL OR receive_day NOT BETWEEN log_day - 30 AND log_day OR install_day > receive_day,
              freq, 0)) / 14
           AS f_misdated
FROM seen GROUP BY tdid"""


def user_activity_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's active days, event counts and gaps into ordered arrays.

    The final gap is measured to the day after the last date in the store.
    """
    watch_day = add_days(STORE_DAYS.last, 1)
    return extra_features.activity_sequences(
        inputs.read_activity(spark, data_dir), STORE_DAYS.first, watch_day
    )


ACTIVITY_SEQUENCES_SQL = f"""
SELECT app_key, tdid, list(receive_day ORDER BY receive_day) AS days, list(freq ORDER BY receive_day) AS freqs,
       list((next_day - receive_day)::INTEGER ORDER BY receive_day) AS gaps
FROM (SELECT *, lead(receive_day, 1, DATE '2023-07-10') OVER (PARTITION BY app_key,
                                                              tdid ORDER BY receive_day) AS next_day
      FROM {VISITS})
GROUP BY app_key, tdid"""


def initial_use_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in the first two days of each new install."""
    install_days = DayRange(STORE_DAYS.first, add_days(STORE_DAYS.last, -1))
    return extra_features.initial_use(
        inputs.read_activity(spark, data_dir), install_days
    )


INITIAL_USE_SQL = """
SELECT app_key, tdid, install_day, coalesce(events, 2)::DOUBLE AS init_use_freq, events IS NULL AS defaulted
FROM (SELECT app_key, tdid, install_day, sum(freq) FILTER (receive_day IN (install_day, install_day + 1)) AS events
      FROM daily_activity WHERE tdid IS NOT NULL AND install_day BETWEEN '2023-05-01' AND '2023-07-08' GROUP BY ALL)"""


def cross_app_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise usage of other apps for each user of the main app."""
    return extra_features.cross_app_usage(inputs.raw_log(spark, data_dir), MAIN_APP)


CROSS_APP_USAGE_SQL = f"""
SELECT tdid, count(*) FILTER (is_main) AS main_events, count(*) FILTER (NOT is_main) AS other_events,
       count(DISTINCT app_key) - 1 AS other_apps, main_events / count(*) AS main_share,
       first(app_key ORDER BY app_rows DESC, app_key) FILTER (NOT is_main) AS top_other_app,
       count(DISTINCT log_day) - count(DISTINCT log_day) FILTER (is_main) AS other_only_days
FROM (SELECT *, {IS_MAIN_APP} AS is_main, count(*) OVER (PARTITION BY tdid, app_key) AS app_rows
      FROM {EVENTS} WHERE tdid IS NOT NULL AND app_key <> '')
GROUP BY tdid HAVING main_events > 0"""
