"""Exact statistics for feature tables: profiles, correlations, drift and scaling."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.operators.joins import join_skewed
from ebbtide.operators.ordering import (
    exact_quantile,
    running_totals,
    compute_value_distribution,
)
from ebbtide.sources.scratch import checkpoint
from ebbtide.sources.tables import create_small_table


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a feature table to long format: one row per input row and `feature`, with its `value`."""
    return df.unpivot(
        list(id_columns),
        [F.col(name).cast("double").alias(name) for name in features],
        "feature",
        "value",
    )


def profile_by_label(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean, standard deviation, range, and exact median and 90th percentile per feature and label."""
    group_keys = ["feature", "label"]
    value = F.col("value")
    n = F.col("n")
    counts = (
        unpivot_features(labelled, features, ["label"])
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("n"))
    )
    distribution = running_totals(
        counts.withColumn("sum", value * n), group_keys, ["value"], ["n", "sum"]
    )
    mean = F.col("sum_total") / F.col("n_total")
    return distribution.groupBy(*group_keys).agg(
        F.sum(n).alias("row_count"),
        F.max(mean).alias("mean"),
        F.sqrt(F.sum(n * (value - mean) ** 2) / F.sum(n)).alias("std_dev"),
        F.min(value).alias("min_value"),
        exact_quantile(1, 2).alias("p50"),
        exact_quantile(9, 10).alias("p90"),
        F.max(value).alias("max_value"),
    )


def compute_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations, which are null if either variable is constant.

    Ranks are computed per distinct value and joined back, so a binary variable costs no more than any other.
    """
    value, n = F.col("value"), F.col("n")
    indexed = checkpoint(
        df.select(*variables, F.monotonically_increasing_id().alias("row_id"))
    )
    long_df = unpivot_features(indexed, variables, ["row_id"])
    counts = (
        long_df.groupBy("feature", "value")
        .agg(F.count("*").alias("n"))
        .withColumn("sum", value * n)
    )
    deviations = running_totals(counts, ["feature"], ["value"], ["n", "sum"]).select(
        "feature",
        "value",
        F.when(n == F.col("n_total"), 0.0)
        .otherwise(value - F.col("sum_total") / F.col("n_total"))
        .alias("linear"),
        (F.col("n_so_far") - (n + F.col("n_total")) / 2).alias("rank"),
    )
    methods = ("linear", "rank")
    indices = range(len(variables))
    wide_df = (
        join_skewed(long_df, deviations, ["feature", "value"], "inner")
        .groupBy("row_id")
        .agg(
            *[
                F.max(
                    F.when(F.col("feature") == variables[index], F.col(method))
                ).alias(f"{method}_{index}")
                for method in methods
                for index in indices
            ]
        )
    )
    product_exprs = [
        f"sum({method}_{a} * {method}_{b}) AS {method}_{a}_{b}"
        for method in methods
        for a, b in combinations_with_replacement(indices, 2)
    ]
    product_sums = wide_df.selectExpr(*product_exprs).first()

    def correlate(method: str, a: int, b: int) -> float | None:
        sum_squares_a = product_sums[f"{method}_{a}_{a}"]
        sum_squares_b = product_sums[f"{method}_{b}_{b}"]
        if not sum_squares_a or not sum_squares_b:
            return None
        return max(
            -1.0,
            min(
                1.0,
                product_sums[f"{method}_{a}_{b}"]
                / sum_squares_a**0.5
                / sum_squares_b**0.5,
            ),
        )

    pairs = [
        (variables[a], variables[b], correlate("linear", a, b), correlate("rank", a, b))
        for a, b in combinations(indices, 2)
    ]
    return create_small_table(
        df.sparkSession,
        pairs,
        "name_a string, name_b string, linear_corr double, rank_corr double",
    )


def compute_population_stability(
    baseline: DataFrame, current: DataFrame, features: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI), using equal-frequency bins from the baseline.

    Duplicate bin edges are dropped, and 0.5 is added to every bin count so that empty bins give a finite PSI.
    """
    quantiles = F.array(*[exact_quantile(k, bins) for k in range(1, bins)])
    distribution = compute_value_distribution(
        unpivot_features(baseline, features), ["feature"]
    )
    collected_edges = dict(
        distribution.groupBy("feature").agg(F.array_distinct(quantiles)).collect()
    )
    bin_edges = {name: collected_edges.get(name, []) for name in features}

    def assign_bins(df: DataFrame, side: str) -> DataFrame:
        bin_indices = {
            name: sum(
                ((F.col(name) > edge).cast("int") for edge in bin_edges[name]), F.lit(0)
            )
            for name in features
        }
        return unpivot_features(df.withColumns(bin_indices), features).withColumn(
            "side", F.lit(side)
        )

    all_bins = [
        (name, float(index), None)
        for name in features
        for index in range(len(bin_edges[name]) + 1)
    ]
    counts = (
        assign_bins(baseline, "old")
        .union(assign_bins(current, "new"))
        .union(
            create_small_table(
                baseline.sparkSession,
                all_bins,
                "feature string, value double, side string",
            )
        )
        .groupBy("feature", "value")
        .agg(
            *[F.count_if(F.col("side") == side).alias(side) for side in ("old", "new")]
        )
    )

    def bin_share(side: str) -> Column:
        smoothed = F.col(side) + 0.5
        return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))

    return (
        counts.withColumn(
            "shift",
            (bin_share("new") - bin_share("old"))
            * F.log(bin_share("new") / bin_share("old")),
        )
        .groupBy("feature")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            F.count("*").cast("int").alias("bins"),
            F.sum("shift").alias("psi"),
        )
    )


def min_max_scale(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add `scaled_<feature>` columns, min-max scaled to [0, 1] over all rows. Constant features scale to 0.5."""
    ranges = df.select(
        *[F.array(F.min(name), F.max(name)).cast("array<double>") for name in features]
    ).first()
    return df.withColumns(
        {
            f"scaled_{name}": (
                F.lit(0.5) if low == high else (F.col(name) - low) / (high - low)
            )
            for name, (low, high) in zip(features, ranges)
        }
    )


def log_standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each feature x with the z-score of ln(1+x) to compress heavy tails. Constant features become 0."""
    log_exprs = [F.log1p(name) for name in features]
    stats = df.select(
        *[
            F.array(F.avg(expr), F.stddev_pop(expr), F.max(expr) - F.min(expr))
            for expr in log_exprs
        ]
    ).first()
    return df.withColumns(
        {
            name: (expr - mean) / std_dev if value_range else F.lit(0.0)
            for name, expr, (mean, std_dev, value_range) in zip(
                features, log_exprs, stats
            )
        }
    )
