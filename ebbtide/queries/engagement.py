"""User engagement reports over the ten weeks of data in the activity store."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import engagement, sketches
from ebbtide.queries import inputs
from ebbtide.queries.inputs import STORE_DAYS
from ebbtide.queries.sql_parts import VISITS, days_sql
from ebbtide.sources.sinks import overwrite_table

_WEEKS = len(STORE_DAYS) // 7

_USER_WEEKS_SQL = f"""(
    SELECT *, lag(active_days, 1, 0) OVER w AS days_before, sum(active_days) OVER w - active_days > 0 AS known
    FROM (SELECT app_key, tdid, week, count(*) FILTER ((receive_day - DATE '2023-05-01') // 7 = week) AS active_days
          FROM (SELECT *, unnest(range(10))::INTEGER AS week FROM {VISITS}) GROUP BY ALL)
    WINDOW w AS (PARTITION BY app_key, tdid ORDER BY week))"""


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts and stickiness (DAU/MAU) per app."""
    return engagement.rolling_active_users(
        inputs.read_activity(spark, data_dir), STORE_DAYS
    )


ROLLING_ACTIVE_USERS_SQL = f"""
SELECT app_key, day AS activity_day, count(DISTINCT tdid) FILTER (receive_day = day) AS users_1d,
       count(DISTINCT tdid) FILTER (day - receive_day BETWEEN 0 AND 6) AS users_7d,
       count(DISTINCT tdid) FILTER (day - receive_day BETWEEN 0 AND 29) AS users_30d,
       users_1d / nullif(users_30d, 0) AS stickiness
FROM (SELECT *, unnest((SELECT list(day) FROM {days_sql("2023-05-01", "2023-07-09")})) AS day FROM {VISITS})
GROUP BY app_key, day"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one cardinality sketch per app and day, and use them to estimate 7, 14 and 30-day active users."""
    daily_sketches = sketches.build_daily_user_sketches(
        inputs.read_activity(spark, data_dir), STORE_DAYS
    )
    return sketches.estimate_active_users(
        overwrite_table(daily_sketches, inputs.new_output_root(spark)), STORE_DAYS
    )


def install_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day 1, 3, 7, 14 and 30 retention for each daily install cohort."""
    return engagement.cohort_retention(
        inputs.read_activity(spark, data_dir), STORE_DAYS
    )


COHORT_RETENTION_SQL = f"""
SELECT c.app_key, install_day, day_number, count(*) AS cohort_users, count(v.tdid) AS retained_users,
       retained_users / cohort_users AS retention
FROM (SELECT DISTINCT app_key, tdid, install_day, unnest([1, 3, 7, 14, 30]) AS day_number FROM daily_activity
      WHERE tdid IS NOT NULL AND install_day >= '2023-05-01') c
LEFT JOIN {VISITS} v ON v.app_key = c.app_key AND v.tdid = c.tdid AND receive_day = install_day + day_number
WHERE install_day + day_number <= '2023-07-09' GROUP BY c.app_key, install_day, day_number"""


def return_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a user has not returned N days after an active day (Kaplan-Meier curve)."""
    return engagement.return_time_curve(
        inputs.read_activity(spark, data_dir), STORE_DAYS
    )


RETURN_TIME_CURVE_SQL = f"""
WITH waits AS (SELECT *, lead(receive_day) OVER (PARTITION BY app_key, tdid ORDER BY receive_day) AS next_day
               FROM {VISITS}),
steps AS (
    SELECT app_key, wait_days, count(*) AS at_risk, count(*) FILTER (next_day = receive_day + wait_days) AS returned
    FROM (SELECT *, unnest(generate_series(1,
                                           coalesce(next_day, DATE '2023-07-09') - receive_day))::INTEGER AS wait_days
          FROM waits)
    GROUP BY ALL)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY app_key ORDER BY wait_days) AS still_away FROM steps"""


def weekly_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-seen, retained, resurrected and lapsed users per app and week."""
    return engagement.weekly_lifecycle(
        inputs.read_activity(spark, data_dir), STORE_DAYS.first, _WEEKS
    )


WEEKLY_LIFECYCLE_SQL = f"""
SELECT app_key, DATE '2023-05-01' + 7 * week AS week_start, count(*) FILTER (active_days > 0) AS active_users,
       count(*) FILTER (active_days > 0 AND NOT known) AS first_seen,
       count(*) FILTER (active_days > 0 AND days_before > 0) AS retained,
       count(*) FILTER (active_days > 0 AND days_before = 0 AND known) AS resurrected,
       count(*) FILTER (active_days = 0 AND days_before > 0) AS lapsed
FROM {_USER_WEEKS_SQL} GROUP BY app_key, week"""


def engagement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each app's existing users by weekly activity level for the next twelve weeks."""
    return engagement.engagement_forecast(
        inputs.read_activity(spark, data_dir), STORE_DAYS.first, _WEEKS, weeks_ahead=12
    )


ENGAGEMENT_FORECAST_SQL = f"""
WITH RECURSIVE states AS (
    SELECT app_key, week, known, least((days_before + 1) // 2, 3) AS a, least((active_days + 1) // 2, 3) AS b
    FROM {_USER_WEEKS_SQL} WHERE known OR active_days > 0),
grid AS (SELECT *, unnest(range(4)) AS b FROM (SELECT DISTINCT app_key, unnest(range(4)) AS a FROM states)),
chances AS (
    SELECT app_key, a, b,
           coalesce(count(known) / nullif(sum(count(known)) OVER (PARTITION BY app_key, a), 0),
                    (a = b)::INTEGER) AS chance
    FROM grid LEFT JOIN (FROM states WHERE known) USING (app_key, a, b) GROUP BY app_key, a, b),
forecast(app_key, weeks_ahead, a, users) AS (
    SELECT app_key, 0, b, count(week)::DOUBLE FROM grid LEFT JOIN (FROM states WHERE week = 9) USING (app_key, a, b)
    GROUP BY app_key, b
    UNION ALL
    SELECT app_key, weeks_ahead + 1, b, sum(users * chance) FROM forecast JOIN chances USING (app_key, a)
    WHERE weeks_ahead < 12 GROUP BY app_key, weeks_ahead, b)
SELECT app_key, weeks_ahead, ['silent', 'light', 'regular', 'heavy'][a + 1] AS state, users AS expected_users
FROM forecast"""
