"""Queries for session and crash features, release stability and churn by crash cause."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import stability
from ebbtide.operators.periods import filter_lookback, filter_by_app
from ebbtide.queries import inputs
from ebbtide.queries.inputs import MAIN_APP, PERIOD, WATCH_DAY
from ebbtide.queries.sql_parts import IS_MAIN_APP, stability_features_sql
from ebbtide.sources.tables import read_table


def stay_and_exception_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean session duration and reported exceptions per day for each recently active user."""
    users_df = (
        filter_lookback(inputs.read_main_activity(spark, data_dir), WATCH_DAY, PERIOD)
        .select("tdid")
        .distinct()
    )
    sessions_df, crashes_df = (
        filter_by_app(df, MAIN_APP)
        for df in inputs.get_report_tables(data_dir).read(spark)
    )
    return stability.with_stability_features(
        users_df, sessions_df, crashes_df, WATCH_DAY, PERIOD
    )


STAY_AND_EXCEPTIONS_SQL = f"FROM {stability_features_sql('2023-07-03')}"


def churn_by_crash_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed churn for each crash cause with the churn expected for users at the same activity level."""
    crashes_df = read_table(spark, data_dir, "crash_reports")
    activity_df = inputs.read_main_activity(spark, data_dir)
    return stability.compute_churn_by_crash_cause(
        filter_by_app(crashes_df, MAIN_APP), activity_df, WATCH_DAY, PERIOD
    )


CHURN_BY_CRASH_CAUSE_SQL = f"""
WITH users AS (
    SELECT tdid, count(DISTINCT log_day) FILTER (log_day < '2023-07-03') AS level,
           max(log_day) < '2023-07-03' AS churned
    FROM daily_activity WHERE {IS_MAIN_APP} AND tdid IS NOT NULL AND log_day BETWEEN '2023-06-19' AND '2023-07-09'
    GROUP BY tdid HAVING level > 0),
met AS (
    SELECT tdid, error.kind AS error_kind, [frame FOR frame IN frames IF starts_with(frame, 'app.')][1] AS app_frame,
           count(DISTINCT report_id) AS reports
    FROM crash_reports WHERE {IS_MAIN_APP} AND log_day BETWEEN '2023-06-19' AND '2023-07-02' GROUP BY 1, 2, 3)
SELECT error_kind, app_frame, sum(reports)::BIGINT AS reports, count(*) AS users,
       count(*) FILTER (churned) AS churned_users, sum(rate) AS expected_churned,
       churned_users / nullif(expected_churned, 0) AS churn_ratio
FROM met JOIN (SELECT *, avg(churned::INTEGER) OVER (PARTITION BY level) AS rate FROM users) USING (tdid)
GROUP BY error_kind, app_frame"""


def release_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crash-free session and user rates for each release, counting only fatal crashes."""
    return stability.compute_release_stability(
        *inputs.get_report_tables(data_dir).read(spark)
    )


RELEASE_STABILITY_SQL = """
WITH begun AS (
    SELECT DISTINCT * FROM session_reports WHERE tdid IS NOT NULL AND app_key IS NOT NULL AND start_time > 0),
ended AS (
    SELECT session_id FROM crash_reports c JOIN begun s USING (tdid, app_key)
    WHERE c.error.fatal AND start_time <= crash_time
    QUALIFY rank() OVER (PARTITION BY report_id ORDER BY start_time DESC, session_id DESC) = 1
        AND crash_time - start_time <= 1000 * if(stay_seconds BETWEEN 0 AND 86400, stay_seconds, 0))
SELECT app_key, app_version, count(*) AS sessions, count(DISTINCT tdid) AS users,
       count(*) FILTER (crashed) AS crashed_sessions, count(DISTINCT tdid) FILTER (crashed) AS crashed_users,
       (sessions - crashed_sessions) / sessions AS crash_free_sessions,
       (users - crashed_users) / users AS crash_free_users
FROM (SELECT *, session_id IN (FROM ended) AS crashed FROM begun) GROUP BY app_key, app_version"""
