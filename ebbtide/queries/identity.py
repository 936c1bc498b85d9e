"""Identity resolution reports on device IDs and the physical devices they map to."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import identity
from ebbtide.queries import inputs
from ebbtide.queries.sql_parts import EVENTS


def shared_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs shared by more than three device models, which fan out feature rows and bias training."""
    return identity.shared_ids(inputs.raw_log(spark, data_dir))


SHARED_IDS_SQL = f"""
SELECT tdid, count(DISTINCT standard_model) AS models,
       count(DISTINCT (app_key, install_time)) FILTER (app_key IS NOT NULL AND install_time IS NOT NULL) AS installs,
       count(*) AS events, count(*) / (SELECT count(*) FROM raw_log) AS event_share,
       first(standard_model ORDER BY model_rows DESC, standard_model) FILTER (standard_model IS NOT NULL) AS top_model
FROM (SELECT *, count(*) OVER (PARTITION BY tdid, standard_model) AS model_rows FROM {EVENTS} WHERE tdid IS NOT NULL)
GROUP BY tdid HAVING models > 3"""


def install_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of reinstalls and device changes per user and app, with validity intervals (SCD Type 2)."""
    return identity.install_history(inputs.raw_log(spark, data_dir))


INSTALL_HISTORY_SQL = f"""
WITH moments AS (
    SELECT tdid, app_key, receive_time, install_time, standard_model, count(*) AS events FROM {EVENTS}
    WHERE tdid IS NOT NULL AND app_key IS NOT NULL AND standard_model IS NOT NULL AND receive_time > 0
      AND install_time > 0
    GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY tdid, app_key ORDER BY receive_time, install_time, standard_model)
            - row_number() OVER (PARTITION BY tdid, app_key, install_time,
                                 standard_model ORDER BY receive_time) AS island
    FROM moments),
runs AS (
    SELECT tdid, app_key, install_time, standard_model, min(receive_time) AS valid_from, sum(events)::BIGINT AS events
    FROM islands GROUP BY tdid, app_key, install_time, standard_model, island)
SELECT tdid, app_key, row_number() OVER w AS version, install_time, standard_model, valid_from,
       lead(valid_from) OVER w AS valid_to, events,
       CASE WHEN lag(install_time) OVER w IS NULL THEN 'first'
            WHEN lag(standard_model) OVER w = standard_model THEN 'reinstall'
            WHEN lag(install_time) OVER w = install_time THEN 'new_model' ELSE 'both' END AS change_kind
FROM runs WINDOW w AS (PARTITION BY tdid, app_key ORDER BY valid_from, install_time, standard_model)"""


def linked_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs that belong to the same physical device, linking them through shared app installs."""
    return identity.linked_ids(inputs.raw_log(spark, data_dir))


LINKED_IDS_SQL = f"""
WITH RECURSIVE ids AS (SELECT tdid, count(DISTINCT standard_model) AS models FROM {EVENTS}
                       WHERE tdid <> '' GROUP BY tdid),
installs AS (
    SELECT DISTINCT tdid, app_key, install_time, standard_model FROM {EVENTS} JOIN ids USING (tdid)
    WHERE models <= 3 AND install_time > 0),
links AS (SELECT DISTINCT a.tdid AS a, b.tdid AS b
          FROM installs a JOIN installs b USING (app_key, install_time, standard_model)),
reach(tdid, other) AS (SELECT tdid, tdid FROM ids UNION SELECT tdid, b FROM reach JOIN links ON other = a)
SELECT tdid, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY tdid"""
