"""Queries that replay historical data through the streaming jobs and return their final output tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbtide.learning.forest import ChurnForest
from ebbtide.plans.scoring import train_production_forest
from ebbtide.queries import inputs
from ebbtide.queries.inputs import MAIN_APP, PERIOD, STORE_DAYS, TRACKED_APPS
from ebbtide.queries.sql_parts import (
    DEDUPLICATED_DEVICES,
    EVENTS,
    IS_MAIN_APP,
    IS_TRACKED_APP,
)
from ebbtide.sources.day_folders import RawLogFolders, ScoreFolders
from ebbtide.streaming.alerts import InactivityAlertStream
from ebbtide.streaming.daily_usage import DailyUsageStream
from ebbtide.streaming.hourly_activity import HourlyActivityStream
from ebbtide.streaming.outcomes import ScoreOutcomeStream
from ebbtide.streaming.replay import ReplaySource, replay
from ebbtide.streaming.scoring import ChurnScoringStream
from ebbtide.streaming.sessions import SessionStream
from ebbtide.streaming.user_state import UserStateStream

_TIMELY_EVENTS_SQL = (
    f"(FROM {EVENTS} WHERE {IS_TRACKED_APP} AND log_day - receive_day BETWEEN 0 AND 2)"
)


def _raw_history(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(inputs.raw_log(spark, data_dir), RawLogFolders)


def _usage_history(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(inputs.read_activity(spark, data_dir))


def stream_daily_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate raw logs into daily usage, attributing late events to their event date."""
    return replay(
        partial(DailyUsageStream, app_keys=TRACKED_APPS), _raw_history(spark, data_dir)
    )


USAGE_BY_TRUE_DAY_SQL = f"""
SELECT tdid, app_key, receive_day, coalesce(platform, 0) AS platform, install_day, brand, standard_model,
       os_standard_version, count(*) AS freq
FROM {EVENTS} WHERE {IS_TRACKED_APP} GROUP BY ALL"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by hour, app and device price range, excluding events beyond the allowed lateness."""
    job_factory = partial(
        HourlyActivityStream,
        app_keys=TRACKED_APPS,
        device_info=inputs.device_info(spark, data_dir),
    )
    return replay(job_factory, _raw_history(spark, data_dir))


HOURLY_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', epoch_ms(receive_time)) AS hour_start, app_key, price_range, count(*) AS events,
       count(DISTINCT tdid) AS users
FROM {_TIMELY_EVENTS_SQL} LEFT JOIN {DEDUPLICATED_DEVICES} USING (standard_model) GROUP BY ALL"""


def stream_usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by user and app, closing a session after more than 30 minutes of inactivity."""
    return replay(
        partial(SessionStream, app_keys=TRACKED_APPS), _raw_history(spark, data_dir)
    )


USAGE_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT app_key, tdid, receive_time,
           receive_time - lag(receive_time) OVER (PARTITION BY app_key, tdid ORDER BY receive_time) > 1800000 AS opens
    FROM {_TIMELY_EVENTS_SQL} WHERE tdid IS NOT NULL)
SELECT app_key, tdid, min(receive_time) AS start_time, max(receive_time) AS end_time, end_time - start_time AS stay_ms,
       count(*) AS events
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY app_key, tdid ORDER BY receive_time) AS number FROM marked)
GROUP BY app_key, tdid, number"""


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running recency, frequency and activity gap statistics for each user."""
    return replay(
        partial(UserStateStream, first_day=STORE_DAYS.first),
        _usage_history(spark, data_dir),
    )


USER_STATE_SQL = """
SELECT app_key, tdid, min(receive_day) AS first_day, max(receive_day) AS last_day, count(*)::INTEGER AS active_days,
       sum(freq)::BIGINT AS f_sum, max(freq)::BIGINT AS f_max, avg(gap) AS t_mean, max(gap)::INTEGER AS t_max
FROM (SELECT app_key, tdid, receive_day, sum(freq) AS freq,
             receive_day - lag(receive_day) OVER (PARTITION BY app_key, tdid ORDER BY receive_day) AS gap
      FROM daily_activity WHERE tdid IS NOT NULL AND receive_day BETWEEN '2023-05-01' AND log_day
      GROUP BY app_key, tdid, receive_day)
GROUP BY app_key, tdid"""


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a user has been inactive for seven days, and close it if the user returns."""
    return replay(InactivityAlertStream, _usage_history(spark, data_dir))


INACTIVITY_ALERTS_SQL = """
SELECT app_key, tdid, log_day AS last_active_day, log_day + 7 AS alert_day,
       lead(log_day) OVER (PARTITION BY app_key, tdid ORDER BY log_day) AS returned_day
FROM (SELECT DISTINCT app_key, tdid, log_day FROM daily_activity WHERE tdid IS NOT NULL)
QUALIFY (returned_day IS NULL OR returned_day > alert_day) AND alert_day <= (SELECT max(log_day) FROM daily_activity)"""


def stream_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach ground-truth labels to the stored predictions as scores and activity arrive."""
    scores_source = ReplaySource(inputs.past_scores(spark, data_dir), ScoreFolders)
    return replay(
        partial(ScoreOutcomeStream, app_key=MAIN_APP),
        scores_source,
        _usage_history(spark, data_dir),
    )


SCORE_OUTCOMES_SQL = f"""
SELECT *, CASE WHEN first_return_day IS NOT NULL THEN 0
               WHEN (SELECT max(log_day) FROM daily_activity) >= watch_day + 6 THEN 1 END::DOUBLE AS label
FROM (SELECT *, (SELECT min(log_day) FROM daily_activity a
                 WHERE a.tdid = s.tdid AND {IS_MAIN_APP}
                   AND log_day BETWEEN watch_day AND watch_day + 6) AS first_return_day
      FROM (SELECT run_id, tdid, watch_day, max(churn_probability) AS churn_probability
            FROM past_scores GROUP BY ALL) s)"""


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a random forest, then update users' churn scores as new daily partitions arrive."""
    labelled_df = inputs.load_labelled_features(spark, data_dir)
    model_path = train_production_forest(
        labelled_df, inputs.new_output_root(spark), retained_ratio=1.0
    )
    job_factory = partial(
        ChurnScoringStream,
        forest=ChurnForest.load(model_path),
        app_key=MAIN_APP,
        period=PERIOD,
    )
    return replay(job_factory, _usage_history(spark, data_dir))
