"""SQL fragments shared by multiple queries."""

from ebbtide.operators.features import MODEL_FEATURES
from ebbtide.queries.inputs import MAIN_APP, TRACKED_APPS

IS_MAIN_APP = f"app_key = '{MAIN_APP}'"
IS_TRACKED_APP = f"app_key IN {TRACKED_APPS}"
MODEL_FEATURE_LIST = ", ".join(MODEL_FEATURES)


def epoch_day_sql(millis: str) -> str:
    return f"(DATE '1970-01-01' + floor(trunc({millis} / 1000) / 86400)::INTEGER)"


def days_sql(start: str, end: str, step: int = 1) -> str:
    """Build a date spine subquery with a single `day` column."""
    return f"(SELECT d::DATE AS day FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL {step} DAY) t(d))"


def os_number_sql(version: str) -> str:
    return f"coalesce(nullif(regexp_extract({version}, '[0-9]'), '')::DOUBLE, 5.0)"


def unpivot_features_sql(
    table: str, features: tuple[str, ...], id_columns: str = ""
) -> str:
    """Build a subquery that unpivots the feature columns into `feature` and `value` columns."""
    selects = [
        f"SELECT {id_columns} '{name}' AS feature, {name}::DOUBLE AS value FROM {table}"
        for name in features
    ]
    return f"({' UNION ALL '.join(selects)})"


def confusion_sql(prediction: str) -> str:
    """Build aggregates for the confusion matrix (tp, fp, fn, tn) and derived metrics over rows with a `label`."""
    return f"""
        count(*) FILTER ({prediction} AND label = 1) AS tp, count(*) FILTER ({prediction} AND label = 0) AS fp,
        count(*) FILTER (NOT ({prediction}) AND label = 1) AS fn, count(*) FILTER (NOT ({prediction}) AND label = 0) AS tn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
        2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, (recall + tn / nullif(tn + fp, 0)) / 2 AS auc"""


def usage_features_sql(
    watch_day: str, period: int, usage_table: str = "daily_activity"
) -> str:
    """Build a subquery that computes usage features for all apps."""
    return f"""(
    WITH records AS (
        SELECT app_key, tdid, receive_day, install_day, standard_model, sum(freq)::DOUBLE AS freq FROM {usage_table}
        WHERE log_day >= DATE '{watch_day}' - {period} AND log_day < DATE '{watch_day}'
          AND tdid IS NOT NULL AND receive_day < DATE '{watch_day}'
        GROUP BY ALL),
    gaps AS (
        SELECT *, (receive_day - lag(receive_day) OVER (PARTITION BY app_key, tdid ORDER BY receive_day))::DOUBLE AS gap
        FROM records),
    users AS (
        SELECT app_key, tdid, avg(gap) AS t_mean, max(gap) AS t_max, min(gap) AS t_min, var_pop(gap) AS t_var,
               avg(freq) AS f_mean, max(freq) AS f_max, min(freq) AS f_min, var_pop(freq) AS f_var, sum(freq) AS f_sum,
               count(*) AS f_period_active, sum(freq) / {period} AS f_day_active,
               (DATE '{watch_day}' - max(receive_day))::DOUBLE AS t_near_use_diff, max(receive_day) AS last_day
        FROM gaps GROUP BY app_key, tdid HAVING count(*) > 2)
    SELECT users.* EXCLUDE (last_day), standard_model, (last_day - install_day)::DOUBLE AS t_alive_time
    FROM users JOIN (SELECT DISTINCT app_key, tdid, install_day, standard_model FROM records) USING (app_key, tdid)
    WHERE last_day - install_day > 7)"""


def stability_features_sql(watch_day: str) -> str:
    """Build a subquery for `t_stay` and `f_exception` per main app user over the 14 days before `watch_day`."""
    lookback_filter = f"{IS_MAIN_APP} AND DATE '{watch_day}' - log_day BETWEEN 1 AND 14"
    return f"""(
    SELECT tdid,
           (SELECT coalesce(avg(stay_seconds), 0) FROM (SELECT DISTINCT * FROM session_reports) s
            WHERE s.tdid = u.tdid AND {lookback_filter} AND stay_seconds BETWEEN 0 AND 86400) AS t_stay,
           (SELECT count(DISTINCT report_id) / 14 FROM crash_reports c
            WHERE c.tdid = u.tdid AND {lookback_filter}) AS f_exception
    FROM (SELECT DISTINCT tdid FROM daily_activity
          WHERE {lookback_filter} AND tdid IS NOT NULL AND receive_day < '{watch_day}') u)"""


EVENTS = f"""(
    SELECT tdid, app.app_key, receive_time, {epoch_day_sql("receive_time")} AS receive_day, platform, app.install_time,
           {epoch_day_sql("coalesce(app.install_time, 0)")} AS install_day,
           device.brand, device.standard_model, os.os_standard_version, 1 AS freq, log_day
    FROM raw_log)"""

EXTRACTED_USAGE = f"""(
    SELECT tdid, app_key, receive_day, coalesce(e.platform, 0) AS platform, install_day, brand, standard_model,
           os_standard_version, count(*) AS freq, log_day
    FROM {EVENTS} e WHERE {IS_TRACKED_APP} AND log_day BETWEEN '2023-07-10' AND '2023-07-30'
    GROUP BY log_day, tdid, app_key, receive_day, e.platform, install_time, install_day, brand, standard_model,
             os_standard_version)"""

VISITS = """(
    SELECT app_key, tdid, receive_day, sum(freq)::BIGINT AS freq FROM daily_activity
    WHERE tdid IS NOT NULL AND receive_day BETWEEN '2023-05-01' AND '2023-07-09' GROUP BY ALL)"""

LABELLED_FEATURES = f"""(
    SELECT *, (NOT EXISTS (
        FROM daily_activity a WHERE a.tdid = f.tdid AND {IS_MAIN_APP} AND log_day BETWEEN '2023-05-01' AND '2023-05-07'
    ))::INTEGER::DOUBLE AS label
    FROM saved_features f)"""

LABELLED_SCORES = f"""(
    SELECT *, (NOT EXISTS (
        FROM daily_activity a WHERE a.tdid = s.tdid AND {IS_MAIN_APP} AND log_day BETWEEN watch_day AND watch_day + 6
    ))::INTEGER::DOUBLE AS label
    FROM past_scores s)"""

DEDUPLICATED_DEVICES = """(
    SELECT standard_model, max(price_range) FILTER (NOT isnan(price_range)) AS price_range,
           max(network_type) FILTER (NOT isnan(network_type)) AS network_type
    FROM device_info GROUP BY standard_model)"""

IS_COMPLETE_DEVICE = (
    "NOT (isnan(price_range) OR isnan(hardware_type) OR isnan(network_type))"
)
