"""Approximate aggregations using fixed-size sketches that merge map-side."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.days import DayRange
from ebbtide.operators.periods import filter_usage_within


def build_daily_user_sketches(
    activity: DataFrame, days: DayRange, precision_bits: int = 14
) -> DataFrame:
    """Compute the exact `events` count and a HyperLogLog `sketch` of users per app and usage day.

    With 14 bits, a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    # Hash the id because the sketch ignores empty strings, and an empty id still counts as a user.
    sketch = F.hll_sketch_agg(F.xxhash64("tdid"), precision_bits)
    by_day = filter_usage_within(activity, days).groupBy("app_key", "receive_day")
    return by_day.agg(F.sum("freq").alias("events"), sketch.alias("sketch"))


def estimate_active_users(
    sketches: DataFrame, days: DayRange, periods: Sequence[int] = (7, 14, 30)
) -> DataFrame:
    """Count events and estimate distinct users over trailing periods, per app and across all apps (null `app_key`)."""
    date_spine = (
        sketches.select("app_key")
        .distinct()
        .withColumn("receive_day", F.explode(days.as_array()))
    )
    daily_rollup = (
        sketches.unionByName(date_spine, allowMissingColumns=True)
        .groupingSets(
            [["app_key", "receive_day"], ["receive_day"]], "app_key", "receive_day"
        )
        .agg(
            F.sum("events").alias("events"),
            F.hll_union_agg("sketch", True).alias("sketch"),
        )
        .withColumn("sketch", F.when(F.col("events").isNotNull(), F.col("sketch")))
    )
    day_window = Window.partitionBy("app_key").orderBy(F.unix_date("receive_day"))
    trailing_metrics = [
        F.struct(
            F.lit(period).alias("period_days"),
            F.sum("events").over(frame).alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True).over(frame)).alias(
                "approx_users"
            ),
        )
        for period in periods
        for frame in [day_window.rangeBetween(1 - period, 0)]
    ]
    return (
        daily_rollup.select(
            "app_key",
            F.col("receive_day").alias("end_day"),
            F.array(*trailing_metrics).alias("periods"),
        )
        .select("app_key", "end_day", F.inline("periods"))
        .filter(days.covers("end_day") & F.col("events").isNotNull())
    )


def estimate_bin_edges(
    df: DataFrame, features: Sequence[str], bins: int = 32, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate equal-frequency bin edges for each feature, with a relative rank error of at most `rank_error`."""
    probabilities = [k / bins for k in range(1, bins)]
    edge_exprs = [
        F.percentile_approx(
            F.col(name).cast("double"), probabilities, math.ceil(1 / rank_error)
        )
        for name in features
    ]
    summary = df.select(
        F.count("*").alias("row_count"),
        *[expr.alias(name) for expr, name in zip(edge_exprs, features)]
    )
    return (
        summary.unpivot("row_count", list(features), "feature", "cuts")
        .select(
            "feature", "row_count", F.posexplode("cuts").alias("place", "cut_value")
        )
        .select(
            "feature",
            (F.col("place") + 1).alias("cut_number"),
            "row_count",
            "cut_value",
        )
    )


def find_heavy_hitters(raw: DataFrame, share: float = 0.002) -> DataFrame:
    """Find each day's heavy hitters: all ids with more than `share` of its events, and none with less than half that.

    A frequent-items sketch with m counters has an error below 3.5/m of the event count. The sketch is sized
    to keep that error below a quarter of `share`, and the reporting threshold is three quarters of `share`.
    """
    num_counters = math.ceil(16 / share)
    top_k = F.call_function(
        "approx_top_k", F.col("tdid"), F.lit(math.ceil(2 / share)), F.lit(num_counters)
    )
    return (
        raw.filter(F.col("tdid").isNotNull())
        .groupBy("log_day")
        .agg(F.count("*").alias("day_events"), top_k.alias("top"))
        .select("log_day", "day_events", F.inline("top").alias("tdid", "approx_events"))
        .filter(F.col("approx_events") >= 0.75 * share * F.col("day_events"))
        .select("log_day", "tdid", "day_events", "approx_events")
    )
