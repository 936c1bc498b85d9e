"""Exact running totals, ranks and quantiles over groups too large for one task.

A window over a scoring run or a feature would sort the whole group in a single task. Instead, rows are
range-partitioned into buckets of roughly equal size. Each bucket is windowed independently, and only one
summary row per bucket is needed to propagate totals across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.session import shuffle_partitions
from ebbtide.sources.scratch import checkpoint, materialize_to_parquet

RANGE_BUCKET = "_slice"

# A hot key gets one bucket boundary per this many sampled rows. The sample covers `_BUCKETS_PER_TASK` buckets per task.
_SAMPLE_ROWS_PER_BUCKET = 20
_BUCKETS_PER_TASK = 4


def with_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a `RANGE_BUCKET` id that is non-decreasing in `order_by` order.

    Ties are broken by input partition id, so even heavily duplicated values are split across buckets.
    The boundaries are sampled, so checkpoint any derived DataFrame before reusing it.
    """
    # Without an explicit count, AQE would coalesce partitions by compressed size and undo the split of a duplicated key.
    num_buckets = shuffle_partitions(df.sparkSession)
    partitioned = df.withColumn(
        RANGE_BUCKET, F.spark_partition_id()
    ).repartitionByRange(num_buckets, *order_by, RANGE_BUCKET)
    return partitioned.withColumn(RANGE_BUCKET, F.spark_partition_id())


def with_hot_key_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], max_rows: int
) -> DataFrame:
    """Add a `RANGE_BUCKET` id: 0 for regular keys, and 1 upward in `order_by` order for keys too large for one task.

    The id is a column expression, so a window over the keys and bucket needs only one shuffle. Boundaries come from
    a sample sized by the number of tasks, which bounds their broadcast. Ties are split as in `with_range_buckets`.
    """
    sample_size = (
        _SAMPLE_ROWS_PER_BUCKET
        * _BUCKETS_PER_TASK
        * shuffle_partitions(df.sparkSession)
    )
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    sort_key = F.struct(*order_by, "_origin")
    boundaries = materialize_to_parquet(
        with_partition_id.sample(min(sample_size / max(max_rows, 1), 1.0), seed=0)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(sort_key))
        )
        .filter(F.col("_rank") % _SAMPLE_ROWS_PER_BUCKET == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts")),
        "cuts",
    )

    def binary_search_step(acc: Column, step: Column) -> Column:
        return F.when(F.get("_cuts", acc + step - 1) <= sort_key, acc + step).otherwise(
            acc
        )

    steps = F.lit(
        [
            1 << bit
            for bit in reversed(
                range((2 * sample_size // _SAMPLE_ROWS_PER_BUCKET).bit_length())
            )
        ]
    )
    bucket_id = F.when(F.col("_cuts").isNull(), 0).otherwise(
        1 + F.aggregate(steps, F.lit(0), binary_search_step)
    )
    return (
        with_partition_id.join(F.broadcast(boundaries), list(keys), "left")
        .withColumn(RANGE_BUCKET, bucket_id)
        .drop("_origin", "_cuts")
    )


def repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Repartition for windows over `RANGE_BUCKET`, whose own hash shuffle would put several buckets in one task."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), RANGE_BUCKET)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """For each of `sum_cols`, add `<col>_so_far` (inclusive running total) and `<col>_total` (group total).

    `group_cols` and `sum_cols` must not contain nulls, and `order_by` must be unique within each group.
    """
    bucketed = checkpoint(with_range_buckets(df, [*group_cols, *order_by]))
    bucket_window = (
        Window.partitionBy(*group_cols, RANGE_BUCKET)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(RANGE_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )

    bucket_sums = bucketed.groupBy(*group_cols, RANGE_BUCKET).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    bucket_offsets = bucket_sums.select(
        *group_cols,
        RANGE_BUCKET,
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_carried"
            )
            for name in sum_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols],
    )
    return (
        repartition_by_bucket(bucketed)
        .withColumns(
            {f"{name}_so_far": F.sum(name).over(bucket_window) for name in sum_cols}
        )
        .join(bucket_offsets, [*group_cols, RANGE_BUCKET])
        .withColumns(
            {
                f"{name}_so_far": F.col(f"{name}_so_far") + F.col(f"{name}_carried")
                for name in sum_cols
            }
        )
        .drop(RANGE_BUCKET, *[f"{name}_carried" for name in sum_cols])
    )


def compute_value_distribution(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the count `n`, cumulative count `n_so_far` and group total `n_total` per group and distinct `value`."""
    counts = df.groupBy(*group_cols, "value").agg(F.count("*").alias("n"))
    return running_totals(counts, group_cols, ["value"], ["n"])


def exact_quantile(numerator: int, denominator: int) -> Column:
    """Aggregate `compute_value_distribution` output to the value at rank ceil(n_total * numerator / denominator)."""
    return F.min(
        F.when(
            F.col("n_so_far") * denominator >= F.col("n_total") * numerator,
            F.col("value"),
        )
    )
