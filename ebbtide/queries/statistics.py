"""Queries that profile and encode the saved features."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.learning import encoding, segments
from ebbtide.operators import sketches, statistics
from ebbtide.operators.features import MODEL_FEATURES, ROW_KEY, usage_features
from ebbtide.operators.merge import (
    NUMERIC_DEVICE_COLUMNS,
    with_numeric_device_attributes,
)
from ebbtide.queries import inputs
from ebbtide.queries.inputs import PERIOD, WATCH_DAY
from ebbtide.queries.sql_parts import (
    IS_COMPLETE_DEVICE,
    IS_MAIN_APP,
    LABELLED_FEATURES,
    unpivot_features_sql,
    usage_features_sql,
)
from ebbtide.sources.sinks import overwrite_table

_VARIABLES = (*MODEL_FEATURES, "label")
_DRIFT_FEATURES = ("f_period_active", "f_sum", "t_near_use_diff", "t_alive_time")
_MODEL_AND_DEVICE_FEATURES = (*MODEL_FEATURES, *NUMERIC_DEVICE_COLUMNS)


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each model feature for churned and retained rows separately."""
    return statistics.profile_by_label(
        inputs.load_labelled_features(spark, data_dir), MODEL_FEATURES
    )


FEATURE_PROFILE_SQL = f"""
WITH labelled AS {LABELLED_FEATURES}
SELECT feature, label, count(*) AS row_count, avg(value) AS mean, stddev_pop(value) AS std_dev, min(value) AS min_value,
       list(value ORDER BY value)[(count(*) + 1) // 2] AS p50,
       list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS p90,
       max(value) AS max_value
FROM {unpivot_features_sql("labelled", MODEL_FEATURES, "label,")} GROUP BY feature, label"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among the model features and the label."""
    return statistics.compute_correlations(
        inputs.load_labelled_features(spark, data_dir), _VARIABLES
    )


_MEAN_RANKS_SQL = ", ".join(
    f"rank() OVER (ORDER BY {x}) + (count(*) OVER (PARTITION BY {x}) - 1) / 2 AS rank_{x}"
    for x in _VARIABLES
)
_PAIRS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS name_a, '{b}' AS name_b, nullif(corr({a}, {b}), 'NaN') AS linear_corr,
               nullif(corr(rank_{a}, rank_{b}), 'NaN') AS rank_corr FROM ranked"""
    for a, b in combinations(_VARIABLES, 2)
)
FEATURE_CORRELATIONS_SQL = f"WITH ranked AS (SELECT *, {_MEAN_RANKS_SQL} FROM {LABELLED_FEATURES}) {_PAIRS_SQL}"


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of the latest watch day's features against the training features."""
    current_df = usage_features(
        inputs.read_main_activity(spark, data_dir), WATCH_DAY, PERIOD
    )
    return statistics.compute_population_stability(
        inputs.saved_features(spark, data_dir), current_df, _DRIFT_FEATURES
    )


POPULATION_STABILITY_SQL = f"""
WITH latest AS (FROM {usage_features_sql("2023-07-03", 14)} WHERE {IS_MAIN_APP}),
vals AS (FROM {unpivot_features_sql("saved_features", _DRIFT_FEATURES, "true AS is_old,")}
         UNION ALL FROM {unpivot_features_sql("latest", _DRIFT_FEATURES, "false,")}),
cuts AS (
    SELECT DISTINCT feature, sorted[(k * len(sorted) + 9) // 10] AS cut
    FROM (SELECT feature, list(value ORDER BY value) AS sorted, unnest(range(1, 10)) AS k FROM vals
          WHERE is_old GROUP BY feature)),
binned AS (SELECT *, (SELECT count(*) FROM cuts c WHERE c.feature = v.feature AND cut < value) AS bin FROM vals v),
counts AS (
    SELECT feature, count(*) FILTER (is_old) AS n_old, count(*) FILTER (NOT is_old) AS n_new
    FROM (SELECT feature, unnest(range(count(cut) + 1)) AS bin
          FROM (SELECT unnest({list(_DRIFT_FEATURES)}) AS feature) LEFT JOIN cuts USING (feature) GROUP BY feature)
    LEFT JOIN binned USING (feature, bin) GROUP BY feature, bin),
totals AS (
    SELECT feature, sum(n_old)::BIGINT AS old_rows, sum(n_new)::BIGINT AS new_rows, count(*)::INTEGER AS bins
    FROM counts GROUP BY feature)
SELECT feature, old_rows, new_rows, bins, sum((q - p) * ln(q / p)) AS psi
FROM (SELECT *, (n_old + 0.5) / (old_rows + 0.5 * bins) AS p, (n_new + 0.5) / (new_rows + 0.5 * bins) AS q
      FROM counts JOIN totals USING (feature))
GROUP BY ALL"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles that split each model feature into 32 equal-frequency bins."""
    return sketches.estimate_bin_edges(
        inputs.saved_features(spark, data_dir), MODEL_FEATURES, bins=32
    )


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each model feature to [0, 1]."""
    scaled_df = statistics.min_max_scale(
        inputs.saved_features(spark, data_dir), MODEL_FEATURES
    )
    return scaled_df.select(*ROW_KEY, *[f"scaled_{name}" for name in MODEL_FEATURES])


_SCALED_COLUMNS_SQL = ", ".join(
    f"coalesce(({x} - min({x}) OVER ()) / nullif(max({x}) OVER () - min({x}) OVER (), 0), 0.5) AS scaled_{x}"
    for x in MODEL_FEATURES
)
SCALED_FEATURES_SQL = f"SELECT tdid, standard_model, t_alive_time, {_SCALED_COLUMNS_SQL} FROM saved_features"


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the labelled features, with labels indexed by descending frequency."""
    return encoding.label_index(inputs.load_labelled_features(spark, data_dir))


LABEL_INDEX_SQL = f"""
SELECT f.label::VARCHAR AS label, (row_number() OVER (ORDER BY count(*) DESC, f.label) - 1)::INTEGER AS label_index,
       count(*) AS row_count, count(DISTINCT tdid) AS users, count(*) / sum(count(*)) OVER () AS share
FROM {LABELLED_FEATURES} f GROUP BY f.label"""


def categorical_feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index usage and device features with at most four distinct values, save the rows and return category metadata."""
    joined_df = with_numeric_device_attributes(
        inputs.saved_features(spark, data_dir), inputs.device_info(spark, data_dir)
    )
    categories_df, encoded_df = encoding.index_categories(
        joined_df, _MODEL_AND_DEVICE_FEATURES
    )
    overwrite_table(encoded_df, inputs.new_output_root(spark))
    return categories_df


CATEGORY_CATALOGUE_SQL = f"""
WITH paired AS (FROM saved_features JOIN device_info USING (standard_model) WHERE {IS_COMPLETE_DEVICE}),
seen AS (SELECT DISTINCT * FROM {unpivot_features_sql("paired", _MODEL_AND_DEVICE_FEATURES)})
SELECT feature, (list_position({list(_MODEL_AND_DEVICE_FEATURES)}, feature) - 1)::INTEGER AS position,
       count(value) <= 4 AS is_categorical,
       if(is_categorical, coalesce(list(value ORDER BY value <> 0, value) FILTER (value IS NOT NULL), []),
          NULL) AS categories
FROM (SELECT unnest({list(_MODEL_AND_DEVICE_FEATURES)}) AS feature) LEFT JOIN seen USING (feature) GROUP BY feature"""


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by recency, frequency and tenure."""
    return segments.usage_segments(inputs.saved_features(spark, data_dir), segments=5)
