"""Queries that enrich the saved features by joining lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators.merge import compute_merge_loss, find_unmatched_models
from ebbtide.plans.merge import save_features_with_init_use, save_merged_features
from ebbtide.queries import inputs
from ebbtide.queries.sql_parts import IS_COMPLETE_DEVICE
from ebbtide.sources.tables import table_path

_COMPLETE_APPS_SQL = """(
    FROM app_features WHERE installed_apps IS NOT NULL AND rival_apps IS NOT NULL AND top_category IS NOT NULL
                        AND NOT isnan(game_share) AND NOT isnan(social_share))"""
_COMPLETE_DEVICES_SQL = (
    f"(FROM device_info WHERE {IS_COMPLETE_DEVICE} AND ram IS NOT NULL)"
)


def merge_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the saved features with app features and device attributes, and save a wide table with no missing values."""
    paths = [
        table_path(data_dir, name)
        for name in ("saved_features", "app_features", "device_info")
    ]
    return save_merged_features(spark, *paths, inputs.new_output_root(spark))


MERGED_FEATURES_SQL = f"""
SELECT * EXCLUDE (t_min, f_min)
FROM saved_features JOIN {_COMPLETE_APPS_SQL} USING (tdid) JOIN {_COMPLETE_DEVICES_SQL} USING (standard_model)"""


def merge_device_init_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the features left-joined with device attributes and initial usage, keeping unmatched users."""
    paths = [
        table_path(data_dir, name)
        for name in ("saved_features", "device_info", "init_use")
    ]
    merged_df, _ = save_features_with_init_use(
        spark, *paths, inputs.new_output_root(spark)
    )
    return merged_df


FEATURES_WITH_INIT_USE_SQL = r"""
SELECT f.*, CASE WHEN init_use_freq IS NULL THEN 2.0
                 WHEN regexp_full_match(trim(init_use_freq, ' '), '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
                 THEN trim(init_use_freq, ' ')::DOUBLE END AS init_use_freq
FROM (SELECT DISTINCT * EXCLUDE (t_min, f_min, standard_model)
      FROM saved_features LEFT JOIN device_info USING (standard_model)) f
LEFT JOIN init_use USING (tdid)"""


def merge_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many feature rows the joins drop or duplicate, by cause."""
    lookup_dfs = inputs.app_features(spark, data_dir), inputs.device_info(
        spark, data_dir
    )
    return compute_merge_loss(inputs.saved_features(spark, data_dir), *lookup_dfs)


MERGE_LOSS_SQL = f"""
SELECT CASE WHEN apps > 0 THEN 'ok' WHEN any_app THEN 'incomplete' ELSE 'missing' END AS app_status,
       CASE WHEN standard_model IS NULL THEN 'no_model' WHEN devices > 0 THEN 'ok' WHEN any_device THEN 'incomplete'
            ELSE 'missing' END AS device_status,
       count(*) AS feature_rows, count(DISTINCT tdid) AS users, sum(apps * devices)::BIGINT AS merged_rows
FROM (SELECT tdid, standard_model,
             EXISTS (FROM app_features a WHERE a.tdid = f.tdid) AS any_app,
             EXISTS (FROM device_info d WHERE d.standard_model = f.standard_model) AS any_device,
             (SELECT count(*) FROM {_COMPLETE_APPS_SQL} a WHERE a.tdid = f.tdid) AS apps,
             (SELECT count(*) FROM {_COMPLETE_DEVICES_SQL} d WHERE d.standard_model = f.standard_model) AS devices
      FROM saved_features f)
GROUP BY ALL"""


def unlisted_handset_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device models whose users the join drops because the catalogue entry is missing or spelled differently."""
    return find_unmatched_models(
        inputs.saved_features(spark, data_dir), inputs.device_info(spark, data_dir)
    )


UNLISTED_MODELS_SQL = r"""
SELECT standard_model, count(*) AS feature_rows, count(DISTINCT tdid) AS users,
       (SELECT min(d.standard_model) FROM device_info d
        WHERE lower(regexp_replace(d.standard_model, '[\s\pZ]', '', 'g'))
            = lower(regexp_replace(f.standard_model, '[\s\pZ]', '', 'g'))) AS likely_model
FROM saved_features f ANTI JOIN device_info USING (standard_model)
WHERE standard_model IS NOT NULL GROUP BY standard_model"""
