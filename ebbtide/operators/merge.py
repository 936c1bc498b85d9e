"""Enrich feature rows with app features, device attributes and early usage.

Side tables have no broadcast hints: Spark broadcasts them automatically when their measured size is small enough.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.text import decimal_number, normalize_spelling
from ebbtide.operators.features import UNUSED_FEATURES
from ebbtide.operators.joins import join_salted, join_skewed, left_join_skewed_right
from ebbtide.sources.schemas import quoted_col, require_columns

NUMERIC_DEVICE_COLUMNS = ("price_range", "hardware_type", "network_type")

# Imputed for users with no early usage data.
DEFAULT_INIT_USE = 2.0


def merge_features(
    features: DataFrame, app_features: DataFrame, device_info: DataFrame
) -> DataFrame:
    """Inner join the features with both side tables, dropping rows that contain a null or NaN.

    Rows without a complete match are dropped and duplicate keys fan out; `compute_merge_loss` measures both.
    Incomplete rows are filtered before the joins, so they are never shuffled.
    """
    _require_keys(features, app_features, device_info)
    tables = features.drop(*UNUSED_FEATURES), app_features, device_info
    valid_features, valid_apps, valid_devices = (
        table.filter(_is_complete(table)) for table in tables
    )
    return join_skewed(
        join_salted(valid_features, valid_apps, ["tdid"], "inner"),
        valid_devices,
        ["standard_model"],
        "inner",
    )


def merge_device_and_init_use(
    features: DataFrame, device_info: DataFrame, init_use: DataFrame
) -> DataFrame:
    """Replace `standard_model` with its device attributes and add early usage, keeping every user.

    `init_use_freq` defaults to `DEFAULT_INIT_USE` when missing, and is null when it cannot be parsed as a number.
    """
    require_columns(init_use, ["tdid", "init_use_freq"], "the early usage")
    _require_keys(features, init_use, device_info)
    with_devices = join_salted(
        features.drop(*UNUSED_FEATURES), device_info, ["standard_model"]
    )
    merged = left_join_skewed_right(
        with_devices.drop("standard_model").distinct(), init_use, ["tdid"]
    )
    parsed_freq = F.when(F.col("init_use_freq").isNull(), DEFAULT_INIT_USE).otherwise(
        decimal_number("init_use_freq")
    )
    return merged.withColumn("init_use_freq", parsed_freq)


def with_numeric_device_attributes(
    features: DataFrame, device_info: DataFrame
) -> DataFrame:
    """Inner join feature rows to every catalogue row for their model that has no missing numeric attributes."""
    catalogue = device_info.select("standard_model", *NUMERIC_DEVICE_COLUMNS).dropna()
    return join_salted(features, catalogue, ["standard_model"], "inner")


def deduplicate_devices(device_info: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per model with the maximum non-NaN value of each attribute, so that joins do not fan out."""
    max_exprs = [
        F.max(F.when(~F.isnan(name), F.col(name))).alias(name) for name in attributes
    ]
    return device_info.groupBy("standard_model").agg(*max_exprs)


def compute_merge_loss(
    features: DataFrame, app_features: DataFrame, device_info: DataFrame
) -> DataFrame:
    """Count the input rows, users and output rows of `merge_features` by match status in each side table."""
    _require_keys(features, app_features, device_info)
    joined = join_salted(
        features, _count_complete_rows(app_features, "tdid", "app_rows"), ["tdid"]
    )
    joined = join_skewed(
        joined,
        _count_complete_rows(device_info, "standard_model", "device_rows"),
        ["standard_model"],
    )
    device_status = F.when(F.col("standard_model").isNull(), "no_model").otherwise(
        _match_status("device_rows")
    )
    return joined.groupBy(
        _match_status("app_rows").alias("app_status"),
        device_status.alias("device_status"),
    ).agg(
        F.count("*").alias("feature_rows"),
        F.count_distinct("tdid").alias("users"),
        F.sum(F.coalesce(F.col("app_rows") * F.col("device_rows"), F.lit(0))).alias(
            "merged_rows"
        ),
    )


def find_unmatched_models(features: DataFrame, device_info: DataFrame) -> DataFrame:
    """Return device models missing from the catalogue, with counts of the feature rows and users the merge drops.

    `likely_model` is a catalogue model that differs only in case and spaces (the smallest if several match), or null.
    """
    normalized_model = normalize_spelling("standard_model").alias("spelling")
    candidates = device_info.groupBy(normalized_model).agg(
        F.min("standard_model").alias("likely_model")
    )
    unmatched = (
        features.filter(F.col("standard_model").isNotNull())
        .groupBy("standard_model")
        .agg(
            F.count("*").alias("feature_rows"), F.count_distinct("tdid").alias("users")
        )
        .join(
            device_info.select("standard_model").distinct(),
            "standard_model",
            "left_anti",
        )
    )
    return join_skewed(
        unmatched.select("*", normalized_model), candidates, ["spelling"]
    ).drop("spelling")


def _require_keys(
    features: DataFrame, user_table: DataFrame, device_info: DataFrame
) -> None:
    require_columns(features, ["tdid", "standard_model"], "the feature table")
    require_columns(user_table, ["tdid"], "the per-user side table")
    require_columns(device_info, ["standard_model"], "the device catalogue")


def _is_complete(df: DataFrame) -> Column:
    """Check that a row has no null or NaN. Unlike `dropna`, this handles dots in column names."""
    not_null_checks = [quoted_col(name).isNotNull() for name in df.columns]
    not_nan_checks = [
        ~F.isnan(quoted_col(name))
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    ]
    return reduce(and_, not_null_checks + not_nan_checks)


def _count_complete_rows(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return df.groupBy(key).agg(F.count_if(_is_complete(df)).alias(count_col))


def _match_status(count_col: str) -> Column:
    return (
        F.when(F.col(count_col) > 0, "ok")
        .when(F.col(count_col) == 0, "incomplete")
        .otherwise("missing")
    )
