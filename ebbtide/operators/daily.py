"""Daily aggregation that minimizes shuffle in downstream per-user aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of days packed into one row for the shuffle.
MAX_BLOCK_DAYS = 32


def aggregate_per_day(
    usage: DataFrame,
    keys: Sequence[str],
    end_day: Column,
    period: int,
    column: str = "freq",
    agg_func: str = "sum",
) -> DataFrame:
    """Aggregate a non-null column by `keys` and `receive_day`.

    Grouping by key and day would spread a user's days across partitions, forcing every downstream
    per-user aggregation to shuffle them again. Instead, each block of days is pivoted into one row
    and exploded after the shuffle, which keeps those days co-located for map-side aggregation.
    Any date is supported, but blocks are aligned to the `period` days before `end_day`.
    """
    block_size = min(period, MAX_BLOCK_DAYS)
    slots_sql = ", ".join(
        f"{agg_func}(if(slot = {slot}, {column}, NULL))" for slot in range(block_size)
    )
    return (
        usage.withColumn(
            "slot", F.pmod(F.datediff("receive_day", end_day), F.lit(block_size))
        )
        .groupBy(*keys, F.date_sub("receive_day", "slot").alias("block_start"))
        .agg(F.expr(f"array({slots_sql})").alias("slots"))
        .select(*keys, "block_start", F.posexplode("slots").alias("slot", column))
        .filter(F.col(column).isNotNull())
        .select(*keys, F.date_add("block_start", "slot").alias("receive_day"), column)
    )
