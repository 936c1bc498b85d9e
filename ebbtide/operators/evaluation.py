"""Evaluation of churn predictions against observed labels.

Inputs contain `label` and either `predicted_label` or `churn_probability`. `by` lists the grouping columns
that identify runs, models or segments, so any number of them can be evaluated in one query plan.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.draws import DEFAULT_SEED
from ebbtide.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    has_churned,
    predicts_churn,
    quality_ratios,
)
from ebbtide.operators.ordering import running_totals


def confusion_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and hard-label ROC AUC in a single aggregation."""
    return (
        predictions.groupBy(*by).agg(*confusion_counts()).select("*", *quality_ratios())
    )


def ranking_quality(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC, average precision and the Kolmogorov-Smirnov statistic; null for single-class groups."""
    score_counts = predictions.groupBy(*by, "churn_probability").agg(
        F.count_if(has_churned()).alias("churned"),
        F.count_if(~has_churned()).alias("retained"),
    )
    curve = running_totals(
        score_counts, by, [F.desc("churn_probability")], ["churned", "retained"]
    )
    has_both_classes = (F.col("churned_total") > 0) & (F.col("retained_total") > 0)
    recall = F.when(has_both_classes, F.try_divide("churned_so_far", "churned_total"))
    recall_delta = F.when(has_both_classes, F.try_divide("churned", "churned_total"))
    precision = F.col("churned_so_far") / (
        F.col("churned_so_far") + F.col("retained_so_far")
    )
    return curve.groupBy(*by).agg(
        F.sum(F.col("churned") + F.col("retained")).alias("row_count"),
        F.sum("churned").alias("churned_rows"),
        F.try_divide(
            F.sum(F.col("retained") * (recall - recall_delta / 2)), F.sum("retained")
        ).alias("roc_auc"),
        F.try_divide(
            F.sum(F.when(has_both_classes, F.col("churned") * precision)),
            F.sum("churned"),
        ).alias("average_precision"),
        F.max(F.abs(recall - F.try_divide("retained_so_far", "retained_total"))).alias(
            "ks"
        ),
    )


def threshold_sweep(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute metrics at each whole-percent probability threshold; `is_best` flags the lowest one with the best F1."""
    probability = F.col("churn_probability")
    # Multiplying by 100 can introduce floating-point error, so round and then compare against that threshold.
    nearest_pct = F.rint(probability * 100).cast("int")
    max_threshold_met = F.when(probability >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    sweep = _sweep_cutoffs(
        predictions, by, max_threshold_met, range(101), "threshold_pct"
    )
    rank_window = Window.partitionBy(*by).orderBy(
        F.desc_nulls_last("f1"), "threshold_pct"
    )
    return sweep.withColumn("is_best", F.row_number().over(rank_window) == 1)


def recency_baseline(labelled: DataFrame, max_silent_days: int = 14) -> DataFrame:
    """Evaluate the baseline a trained model must beat: predict churn after at least k days of inactivity."""
    inactive_days = F.floor(F.least("t_near_use_diff", F.lit(max_silent_days)))
    return _sweep_cutoffs(
        labelled, [], inactive_days, range(1, max_silent_days + 1), "min_silent_days"
    )


def _sweep_cutoffs(
    df: DataFrame,
    by: Sequence[str],
    max_threshold_met: Column,
    thresholds: range,
    output_col: str,
) -> DataFrame:
    """Compute confusion counts at each threshold from a histogram of the highest threshold each row meets."""
    histogram = (
        df.groupBy(
            *by, max_threshold_met.alias("passed"), has_churned().alias("churned")
        )
        .count()
        .groupBy(*by)
        .agg(F.collect_list(F.struct("passed", "churned", "count")).alias("bars"))
    )

    def count_rows(predicted: bool, actual: bool) -> Column:
        bins = F.filter(
            "bars",
            lambda x: ((x["passed"] >= F.col(output_col)) == predicted)
            & (x["churned"] == actual),
        )
        return F.aggregate(bins, F.lit(0).cast("long"), lambda acc, x: acc + x["count"])

    return (
        histogram.withColumn(
            output_col,
            F.explode(F.sequence(F.lit(thresholds[0]), F.lit(thresholds[-1]))),
        )
        .select(
            *by,
            output_col,
            count_rows(predicted=True, actual=True).alias("tp"),
            count_rows(predicted=True, actual=False).alias("fp"),
            count_rows(predicted=False, actual=True).alias("fn"),
            count_rows(predicted=False, actual=False).alias("tn"),
        )
        .select("*", *quality_ratios())
    )


def calibration(
    predictions: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute predicted and observed churn rates and the Brier score in equal-width probability bins."""
    probability = F.col("churn_probability")
    score_bin = F.least(F.floor(num_bins * probability), F.lit(num_bins - 1)).cast(
        "int"
    )
    return predictions.groupBy(*by, score_bin.alias("score_bin")).agg(
        F.count("*").alias("row_count"),
        F.avg(probability).alias("mean_probability"),
        F.avg("label").alias("churn_rate"),
        F.avg((probability - F.col("label")) ** 2).alias("brier"),
    )


def compare_runs(predictions: DataFrame) -> DataFrame:
    """Apply McNemar's test to each pair of runs with the same watch day; a `z` above 2 favours `run_b`.

    Users are first counted by their pattern of correct and incorrect predictions across the day's runs,
    so run pairs are generated per pattern rather than per user.
    """
    user_results = predictions.groupBy("watch_day", "tdid", "run_id").agg(
        (F.bool_or(predicts_churn()) == F.bool_or(has_churned())).alias("right")
    )
    pattern_counts = (
        user_results.groupBy("watch_day", "tdid")
        .agg(F.sort_array(F.collect_list(F.struct("run_id", "right"))).alias("pattern"))
        .groupBy("watch_day", "pattern")
        .count()
    )
    runs = (
        predictions.groupBy("watch_day")
        .agg(F.collect_set("run_id").alias("runs"))
        .where(F.size("runs") > 1)
    )
    a_correct, b_correct = (
        F.try_element_at(F.map_from_entries("pattern"), F.col(run))
        for run in ("run_a", "run_b")
    )
    cases = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
        "unshared_users": a_correct.isNull() != b_correct.isNull(),
    }
    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return (
        pattern_counts.join(runs, "watch_day")
        .withColumn("run_a", F.explode("runs"))
        .withColumn(
            "run_b", F.explode(F.filter("runs", lambda run: run > F.col("run_a")))
        )
        .groupBy("run_a", "run_b")
        .agg(
            *[
                F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
                for name, cond in cases.items()
            ]
        )
        .withColumn("z", F.try_divide(only_b - only_a, F.sqrt(only_a + only_b)))
    )


def confidence_intervals(
    predictions: DataFrame,
    by: Sequence[str],
    num_resamples: int = 2000,
    level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute bootstrap confidence intervals for precision, recall and hard-label ROC AUC.

    Sampling n rows with replacement is equivalent to sampling the four confusion counts from a multinomial
    distribution, so the input is scanned once and the resampling cost is independent of the row count.
    """
    percentiles = [50 * (1 - level), 50 * (1 + level)]

    @F.pandas_udf("array<double>")
    def compute_bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        def bootstrap(metric: str, group_seed: int, *counts: int) -> np.ndarray:
            total = sum(counts)
            samples = np.random.default_rng(group_seed).multinomial(
                total, np.divide(counts, total), num_resamples
            )
            tp, fp, fn, tn = samples.T
            with np.errstate(invalid="ignore"):
                recall = tp / (tp + fn)
                values = {
                    "precision": tp / (tp + fp),
                    "recall": recall,
                    "auc": (recall + tn / (tn + fp)) / 2,
                }[metric]
            valid_values = values[~np.isnan(values)]
            return (
                np.percentile(valid_values, percentiles) if valid_values.size else None
            )

        for batch in batches:
            yield pd.Series(
                [bootstrap(*row) for row in batch.itertuples(index=False)], dtype=object
            )

    metrics = ["precision", "recall", "auc"]
    estimates = confusion_report(predictions, by).unpivot(
        [*by, *CONFUSION_COLUMNS], metrics, "metric", "estimate"
    )
    group_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by), 1)
    with_bounds = estimates.withColumn(
        "limits", compute_bounds(F.struct("metric", group_seed, *CONFUSION_COLUMNS))
    )
    low, high = (F.coalesce(F.col("limits")[i], "estimate") for i in (0, 1))
    return with_bounds.select(
        *by, "metric", "estimate", low.alias("low"), high.alias("high")
    )
