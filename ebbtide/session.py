"""SparkSession setup for the CLI, and configuration and query plan helpers for any session."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Rows are about 20 times larger in memory than in Parquet.
SMALL_SCAN_BYTES = 16 * 2**20

_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"

# Per-session reference count of active `small_scan_tasks` contexts, and the original settings to restore.
_scan_size_overrides: dict[SparkSession, tuple[int, dict[str, int]]] = {}
_scan_lock = Lock()


def build_session(app_name: str = "ebbtide") -> SparkSession:
    """Get or create a session for an unattended job, with adaptive skew handling enabled for joins on device IDs.

    Master, resources, shuffle partitions and `spark.checkpoint.dir` are left to `spark-submit`.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Without this, Spark averages shuffle block sizes above 2,000 partitions, which hides skewed blocks.
        .config("spark.shuffle.accurateBlockSkewedFactor", "5")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def requires_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan contains a shuffle exchange."""
    return bool(
        re.search(
            r"^[ :+-]*Exchange ",
            df._jdf.queryExecution().executedPlan().toString(),
            re.MULTILINE,
        )
    )


@contextmanager
def small_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the session's scan partition size so that each task's rows fit in memory.

    Parquet row groups cannot be split, so an oversized row group is still read by one task. Contexts may overlap,
    for example when streams share a session; the original settings are restored when the last one exits.
    """
    with _scan_lock:
        ref_count, original_conf = _scan_size_overrides.get(spark) or (
            0,
            _reduce_scan_partition_size(spark),
        )
        _scan_size_overrides[spark] = ref_count + 1, original_conf
    try:
        yield
    finally:
        with _scan_lock:
            ref_count, original_conf = _scan_size_overrides.pop(spark)
            if ref_count > 1:
                _scan_size_overrides[spark] = ref_count - 1, original_conf
            else:
                _set_byte_configs(spark, original_conf)


def _reduce_scan_partition_size(spark: SparkSession) -> dict[str, int]:
    """Cap the scan partition size and return the original values of any changed settings.

    The file open cost is scaled proportionally, so each task reads as many small files as before.
    """
    scan_bytes = spark._jconf.filesMaxPartitionBytes()
    if scan_bytes <= SMALL_SCAN_BYTES:
        return {}
    original_conf = {
        _SCAN_BYTES_SETTING: scan_bytes,
        _OPEN_COST_SETTING: spark._jconf.filesOpenCostInBytes(),
    }
    _set_byte_configs(
        spark,
        {
            name: size * SMALL_SCAN_BYTES // scan_bytes
            for name, size in original_conf.items()
        },
    )
    return original_conf


def _set_byte_configs(spark: SparkSession, sizes: dict[str, int]) -> None:
    for name, size in sizes.items():
        spark.conf.set(name, f"{size}b")
