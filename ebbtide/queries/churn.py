"""Churn label and churn report queries."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.days import DayRange
from ebbtide.operators import churn
from ebbtide.plans.features import build_labels
from ebbtide.queries import inputs
from ebbtide.queries.identity import LINKED_IDS_SQL
from ebbtide.queries.inputs import PERIOD, STORE_DAYS, TRACKED_APPS, WATCH_DAY
from ebbtide.queries.sql_parts import (
    DEDUPLICATED_DEVICES,
    EVENTS,
    IS_TRACKED_APP,
    LABELLED_FEATURES,
    days_sql,
)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save churn labels for every app's recently active users, based on the week starting on the watch day."""
    store = inputs.open_store_table(
        spark, data_dir, required=inputs.get_label_week(WATCH_DAY)
    )
    return build_labels(spark, store, inputs.new_output_root(spark), WATCH_DAY, PERIOD)


CHURN_LABELS_SQL = """
SELECT app_key, tdid, (first_return_day IS NULL)::INTEGER::DOUBLE AS label, first_return_day
FROM (SELECT DISTINCT app_key, tdid FROM daily_activity
      WHERE tdid IS NOT NULL AND log_day BETWEEN '2023-06-19' AND '2023-07-02')
LEFT JOIN (SELECT app_key, tdid, min(log_day) AS first_return_day FROM daily_activity
           WHERE log_day BETWEEN '2023-07-03' AND '2023-07-09' GROUP BY ALL) USING (app_key, tdid)"""


def churn_rate_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate of the model's target population per app and watch day."""
    return churn.daily_churn_rate(
        inputs.read_activity(spark, data_dir),
        DayRange.of("2023/05/25", WATCH_DAY),
        PERIOD,
    )


DAILY_CHURN_RATE_SQL = f"""
WITH eligible AS (
    SELECT app_key, tdid, day AS watch_day
    FROM daily_activity JOIN {days_sql("2023-05-25", "2023-07-03")}
         ON day - log_day BETWEEN 1 AND 14 AND receive_day < day
    WHERE tdid IS NOT NULL GROUP BY app_key, tdid, day
    HAVING count(DISTINCT (receive_day, install_day, standard_model)) > 2 AND max(receive_day) - min(install_day) > 7)
SELECT app_key, watch_day, count(*) AS eligible_users, count(*) FILTER (NOT returned) AS churned_users,
       churned_users / eligible_users AS churn_rate
FROM (SELECT *, EXISTS (FROM daily_activity a WHERE a.app_key = e.app_key AND a.tdid = e.tdid
                                                AND log_day BETWEEN watch_day AND watch_day + 6) AS returned
      FROM eligible e)
GROUP BY app_key, watch_day"""


def churn_by_device_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by device price range and network type, with subtotals and a grand total."""
    return churn.churn_by_device(
        inputs.load_labelled_features(spark, data_dir),
        inputs.device_info(spark, data_dir),
    )


CHURN_BY_DEVICE_SQL = f"""
SELECT ['both', 'price', 'network', 'total'][grouping(price_range, network_type) + 1] AS level, price_range,
       network_type,
       count(*) AS feature_rows, count(DISTINCT tdid) AS users,
       count(DISTINCT tdid) FILTER (label = 1) AS churned_users,
       churned_users / users AS churn_rate
FROM {LABELLED_FEATURES} LEFT JOIN {DEDUPLICATED_DEVICES} USING (standard_model)
GROUP BY CUBE (price_range, network_type) HAVING count(*) > 0"""


def churn_by_label_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn for each label horizon, and count the users labelled as churned who return later."""
    return churn.churn_by_horizon(
        inputs.read_activity(spark, data_dir), "2023/06/05", PERIOD, STORE_DAYS.last
    )


CHURN_BY_HORIZON_SQL = """
SELECT app_key, horizon_days, count(*) AS users, count(*) FILTER (NOT soon) AS churned_users,
       churned_users / users AS churn_rate, count(*) FILTER (later AND NOT soon) AS returned_later
FROM (SELECT app_key, horizon_days, bool_or(day BETWEEN 0 AND horizon_days - 1) AS soon,
             bool_or(day >= horizon_days AND log_day <= '2023-07-09') AS later
      FROM (SELECT *, log_day - DATE '2023-06-05' AS day, unnest([1, 3, 7, 14, 28]) AS horizon_days FROM daily_activity)
      WHERE tdid IS NOT NULL GROUP BY app_key, tdid, horizon_days HAVING bool_or(day BETWEEN -14 AND -1))
GROUP BY app_key, horizon_days"""


def churn_app_or_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish users who churned from one app from devices that became inactive across all apps."""
    return churn.churn_outcomes(
        inputs.raw_log(spark, data_dir), TRACKED_APPS, "2023/07/24", PERIOD
    )


CHURN_OUTCOMES_SQL = f"""
WITH used AS (FROM {EVENTS} WHERE tdid IS NOT NULL AND app_key <> ''),
earlier AS (SELECT DISTINCT tdid, app_key FROM used WHERE log_day BETWEEN '2023-07-10' AND '2023-07-23'),
later AS (SELECT DISTINCT tdid, app_key FROM used WHERE log_day BETWEEN '2023-07-24' AND '2023-07-30')
SELECT app_key, outcome, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY app_key) AS share
FROM (SELECT app_key, CASE
        WHEN EXISTS (FROM later l WHERE l.tdid = e.tdid AND l.app_key = e.app_key) THEN 'returned'
        WHEN tdid IN (SELECT tdid FROM (FROM later EXCEPT FROM earlier)) THEN 'new_app'
        WHEN tdid IN (SELECT tdid FROM later) THEN 'other_apps' ELSE 'device_silent' END AS outcome
      FROM earlier e WHERE {IS_TRACKED_APP})
GROUP BY app_key, outcome"""


def churn_after_id_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each app's apparent churn is due to users returning under a new device ID."""
    return churn.churn_with_linked_ids(
        inputs.raw_log(spark, data_dir), TRACKED_APPS, "2023/07/24", PERIOD
    )


LINKED_CHURN_SQL = f"""
WITH used AS (
    SELECT DISTINCT app_key, tdid, group_id, log_day >= '2023-07-24' AS is_later
    FROM {EVENTS} LEFT JOIN ({LINKED_IDS_SQL}) USING (tdid)
    WHERE {IS_TRACKED_APP} AND tdid IS NOT NULL AND log_day BETWEEN '2023-07-10' AND '2023-07-30')
SELECT app_key, count(*) AS users, count(*) FILTER (NOT same_id) AS churned_users,
       count(*) FILTER (same_handset AND NOT same_id) AS reset_users, churned_users / users AS churn_rate,
       (churned_users - reset_users) / users AS linked_churn_rate
FROM (SELECT app_key, EXISTS (FROM used l WHERE l.is_later AND l.app_key = e.app_key AND l.tdid = e.tdid) AS same_id,
             EXISTS (FROM used l WHERE l.is_later AND l.app_key = e.app_key AND l.group_id = e.group_id) AS same_handset
      FROM used e WHERE NOT is_later)
GROUP BY app_key"""
