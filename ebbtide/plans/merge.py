"""Jobs that enrich a feature table with lookup tables and save the result."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.text import decimal_number
from ebbtide.operators.merge import (
    NUMERIC_DEVICE_COLUMNS,
    merge_device_and_init_use,
    merge_features,
)
from ebbtide.plans.layout import read_features
from ebbtide.sources.schemas import normalize_column_names
from ebbtide.sources.sinks import overwrite_table

log = logging.getLogger(__name__)


def save_merged_features(
    spark: SparkSession,
    feature_path: str,
    app_feature_path: str,
    device_path: str,
    output_path: str,
) -> DataFrame:
    """Save the features joined with all app and device columns, keeping only complete rows."""
    features = read_features(spark, feature_path)
    merged = merge_features(
        features, spark.read.parquet(app_feature_path), read_devices(spark, device_path)
    )
    return overwrite_table(merged, output_path)


def save_features_with_init_use(
    spark: SparkSession,
    feature_path: str,
    device_path: str,
    init_use_path: str,
    output_path: str,
) -> tuple[DataFrame, int]:
    """Save the features joined with device attributes and early usage.

    Returns the saved table and the count of non-numeric early-usage values, including those of users without features.
    """
    init_use = normalize_column_names(
        spark.read.parquet(init_use_path), ["init_use_freq"]
    )
    merged = merge_device_and_init_use(
        read_features(spark, feature_path), read_devices(spark, device_path), init_use
    )
    saved_df = overwrite_table(merged, output_path)
    non_numeric_count = init_use.filter(
        F.col("init_use_freq").isNotNull() & decimal_number("init_use_freq").isNull()
    ).count()
    if non_numeric_count:
        log.warning("%d values of %s are no numbers", non_numeric_count, init_use_path)
    return saved_df, non_numeric_count


def read_devices(spark: SparkSession, path: str) -> DataFrame:
    """Read the device catalogue, matching column names case-insensitively."""
    return normalize_column_names(
        spark.read.parquet(path), ["standard_model", *NUMERIC_DEVICE_COLUMNS, "ram"]
    )
