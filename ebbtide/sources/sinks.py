"""Job sinks: Parquet tables that are overwritten on rerun, and append-only text results."""

import math
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.session import estimate_size_bytes, requires_shuffle, small_scan_tasks
from ebbtide.sources.files import HadoopFileSystem

# Device ids account for most of the file size, and Snappy compresses them poorly.
COMPRESSION = "zstd"

# Sorting this many raw events takes about 300 MB.
MAX_SORTED_ROWS = 1_000_000

# Inputs up to this total size do not justify an extra Spark job to count their rows.
_ROW_COUNT_THRESHOLD_BYTES = 8 * 2**20


def new_run_id() -> str:
    """Generate a unique run id that sorts by start time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}_{uuid4().hex[:6]}"


def write_partitioned(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Write Parquet to a new `path`, with one `column=value` directory level per partition column.

    Each task first sorts its rows by those columns. Unless a shuffle sizes the tasks, the scan must keep them small.
    """
    if requires_shuffle(df):
        df.write.partitionBy(*partition_columns).parquet(path, compression=COMPRESSION)
        return
    with small_scan_tasks(df.sparkSession):
        _split_row_groups(df).write.partitionBy(*partition_columns).parquet(
            path, compression=COMPRESSION
        )


def _split_row_groups(df: DataFrame) -> DataFrame:
    """Split the scan into tasks of at most roughly `MAX_SORTED_ROWS` rows, regardless of row group size.

    Spark assigns a whole Parquet row group to one task. Here several tasks read it and each keeps a range of its rows,
    which avoids a shuffle. Ranges are based on the row index within the file, so task retries are deterministic.
    """
    if estimate_size_bytes(df) <= _ROW_COUNT_THRESHOLD_BYTES:
        return df
    try:
        indexed_df = df.withColumn(
            "_place", F.coalesce(df.metadataColumn("_metadata")["row_index"], F.lit(0))
        )
    except AnalysisException:
        # The row index is unavailable because the input is not a single direct Parquet scan.
        return df
    max_partition_rows = (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    )
    num_splits = math.ceil(max_partition_rows / MAX_SORTED_ROWS)
    if num_splits <= 1:
        return df
    split_id = (
        F.floor(F.col("_place") / math.ceil(max_partition_rows / num_splits))
        % num_splits
    )
    return reduce(
        DataFrame.union, [indexed_df.filter(split_id == i) for i in range(num_splits)]
    ).drop("_place")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_table_by_app(df: DataFrame, path: str) -> DataFrame:
    """Like `overwrite_table`, with one `app=<key>` partition per app.

    `app_key` is also stored in the files, since a partition value cannot distinguish an empty key from a null one.
    """
    writer = df.withColumn("app", F.col("app_key")).write.partitionBy("app")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def read_one_app(
    spark: SparkSession, path: str, schema: StructType, app_key: str
) -> DataFrame:
    """Read one app's rows from a table written by `overwrite_table_by_app`, pruning the other partitions."""
    df = spark.read.schema(StructType(list(schema)).add("app", "string")).parquet(path)
    return df.filter(
        F.col("app").eqNullSafe(app_key or None) & (F.col("app_key") == app_key)
    ).drop("app")


def save_result(
    spark: SparkSession, output_dir: str, run_id: str, metrics: Mapping[str, object]
) -> None:
    """Write a run's metrics as `name=value` lines to its own file, alongside those of earlier runs."""
    text = "".join(
        f"{name}={'' if value is None else value}\n" for name, value in metrics.items()
    )
    HadoopFileSystem(spark, output_dir).publish_text(f"{output_dir}/{run_id}.txt", text)


def append_results(df: DataFrame, output_dir: str) -> None:
    """Append result rows to a directory of CSV files."""
    df.write.mode("append").csv(output_dir, header=True)
