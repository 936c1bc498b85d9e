"""Experiments that train and compare multiple random forests.

The labelled data is prepared once and checkpointed. The models are trained concurrently, each using the
whole cluster, and all predictions are evaluated in a single query plan.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ebbtide.concurrency import map_concurrently
from ebbtide.functions.days import add_days
from ebbtide.functions.metrics import (
    confusion_counts,
    has_churned,
    quality_ratios,
    undo_downsampling,
)
from ebbtide.learning.encoding import Encoding
from ebbtide.learning.forest import ChurnForest, ForestSettings, cached_training_rows
from ebbtide.learning.sampling import (
    TEST,
    downsample,
    split_users,
    with_fold,
    with_sampled,
)
from ebbtide.operators.evaluation import calibration, ranking_quality
from ebbtide.operators.labels import LABEL_PERIOD, build_labelled_snapshots
from ebbtide.sources.scratch import checkpoint
from ebbtide.sources.tables import create_small_table


def search_parameters(
    labelled_df: DataFrame,
    tree_counts: Sequence[int],
    depths: Sequence[int],
    num_folds: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Grid-search tree count and depth by exact ROC AUC, using cross-validation folds grouped by user.

    `is_best` marks the highest mean AUC. Ties go to the smaller forest.
    """
    spark = labelled_df.sparkSession
    folds_df = checkpoint(with_fold(labelled_df, num_folds, settings.seed))
    param_grid = list(product(sorted(tree_counts), sorted(depths)))

    with cached_training_rows(
        folds_df, [*settings.features, "label", "fold"], settings.partitions
    ) as cached_df:
        encoding = Encoding.fit(cached_df, settings.features, settings.max_text_values)
        encoded_df = encoding.transform(cached_df)

        def run_trial(trial: tuple[tuple[int, int], int]) -> DataFrame:
            (num_trees, depth), fold = trial
            trial_settings = replace(settings, num_trees=num_trees, max_depth=depth)
            forest = ChurnForest.grow(
                encoded_df.filter(F.col("fold") != fold), encoding, trial_settings
            )
            scored_df = forest.score(folds_df.filter(F.col("fold") == fold)).select(
                "fold", "label", "churn_probability"
            )
            return scored_df.withColumns(
                {"num_trees": F.lit(num_trees), "max_depth": F.lit(depth)}
            )

        predictions_df = _union(
            map_concurrently(spark, run_trial, product(param_grid, range(num_folds)))
        )

    results = ranking_quality(
        predictions_df, ["num_trees", "max_depth", "fold"]
    ).collect()
    summaries = [
        _SettingQuality.of(num_trees, depth, results) for num_trees, depth in param_grid
    ]
    best = max(
        summaries,
        key=lambda summary: -1 if summary.mean_auc is None else summary.mean_auc,
    )
    return create_small_table(
        spark,
        [(*summary, summary is best) for summary in summaries],
        "num_trees int, max_depth int, rows_scored bigint, min_auc double, mean_auc double, max_auc double, "
        "is_best boolean",
    )


class _SettingQuality(NamedTuple):
    num_trees: int
    max_depth: int
    rows_scored: int
    min_auc: float | None = None
    mean_auc: float | None = None
    max_auc: float | None = None

    @classmethod
    def of(
        cls, num_trees: int, max_depth: int, results: Sequence[Row]
    ) -> "_SettingQuality":
        """Aggregate fold metrics for one grid point. Single-class folds have no AUC, but their rows are counted."""
        folds = [
            row
            for row in results
            if (row.num_trees, row.max_depth) == (num_trees, max_depth)
        ]
        aucs = [fold.roc_auc for fold in folds if fold.roc_auc is not None]
        auc_stats = (min(aucs), fmean(aucs), max(aucs)) if aucs else ()
        return cls(
            num_trees, max_depth, sum(fold.row_count for fold in folds), *auc_stats
        )


def compare_sampling_ratios(
    labelled_df: DataFrame,
    percentages: Sequence[int],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train one model per sampling percentage of the retained class and evaluate all on the same full holdout set.

    Downsampling the holdout set would inflate precision compared with what a real campaign would achieve.
    """
    train_df, test_df = split_users(labelled_df, settings.seed)

    def run_trial(percentage: int) -> DataFrame:
        candidates_df = with_sampled(train_df, percentage / 100, settings.seed)
        forest = ChurnForest.fit(
            candidates_df.filter("sampled"), settings, allow_single_class=True
        )
        combined_df = forest.score(test_df).unionByName(
            candidates_df, allowMissingColumns=True
        )
        return combined_df.withColumn("ratio_pct", F.lit(percentage))

    return (
        _union(map_concurrently(labelled_df.sparkSession, run_trial, percentages))
        .groupBy("ratio_pct")
        .agg(
            F.count("*").alias("feature_rows"),
            F.count_if(has_churned()).alias("churned_rows"),
            F.count_if("sampled").alias("train_rows"),
            *confusion_counts(),
        )
        .select("*", *quality_ratios())
    )


def compare_corrected_probabilities(
    labelled_df: DataFrame,
    retained_ratio: float,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on downsampled data and compare 'raw' and 'corrected' probability calibration on the full holdout set."""
    train_df, test_df = split_users(labelled_df, settings.seed)
    forest = ChurnForest.fit(
        downsample(train_df, retained_ratio, settings.seed),
        settings,
        allow_single_class=True,
    )
    raw_prob = F.col("churn_probability")
    variants = [
        raw_prob.alias("raw"),
        undo_downsampling(raw_prob, retained_ratio).alias("corrected"),
    ]
    return calibration(
        forest.score(test_df).unpivot(
            "label", variants, "variant", "churn_probability"
        ),
        ["variant"],
    )


def compare_feature_sets(
    labelled_df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the ROC AUC of each named feature set, evaluated on the same holdout users."""
    spark = labelled_df.sparkSession
    train_df, test_df = split_users(labelled_df, settings.seed)

    def run_trial(name: str) -> DataFrame:
        trial_settings = replace(settings, features=tuple(feature_sets[name]))
        forest = ChurnForest.fit(train_df, trial_settings, allow_single_class=True)
        return forest.score(test_df).select(
            F.lit(name).alias("feature_set"), "label", "churn_probability"
        )

    metrics_df = ranking_quality(
        _union(map_concurrently(spark, run_trial, feature_sets)), ["feature_set"]
    )
    auc_by_set = dict(metrics_df.select("feature_set", "roc_auc").collect())
    combined_df = train_df.union(test_df)
    counts = combined_df.select(
        F.count("*"), F.count_if(has_churned()), F.count_if(F.col("split") == TEST)
    ).first()
    return create_small_table(
        spark,
        [(name, *counts, auc_by_set.get(name)) for name in feature_sets],
        "feature_set string, row_count bigint, churned_rows bigint, test_rows bigint, roc_auc double",
    )


def backtest(
    activity_df: DataFrame,
    watch_days: Sequence[date],
    period: int,
    retained_ratio: float = 0.5,
    label_period: int = LABEL_PERIOD,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """For each watch day, evaluate a model trained on the latest snapshot whose labels were known by then.

    That snapshot is one label period earlier, so no partition on or after the test day leaks into training.
    """
    train_days = {day: add_days(day, -label_period) for day in watch_days}
    all_days = sorted({*train_days, *train_days.values()})
    snapshots_df = checkpoint(
        build_labelled_snapshots(activity_df, all_days, period, label_period)
    )

    def run_trial(day: date) -> DataFrame:
        train_df = downsample(
            snapshots_df.filter(F.col("watch_day") == train_days[day]),
            retained_ratio,
            settings.seed,
        )
        forest = ChurnForest.fit(train_df, settings, allow_single_class=True)
        scored_df = forest.score(snapshots_df.filter(F.col("watch_day") == day))
        return scored_df.unionByName(
            train_df.withColumn("watch_day", F.lit(day)), allowMissingColumns=True
        )

    is_test_row = F.col("predicted_label").isNotNull()
    return (
        _union(map_concurrently(activity_df.sparkSession, run_trial, watch_days))
        .groupBy("watch_day")
        .agg(
            F.count_if(~is_test_row).alias("train_rows"),
            F.count_if(is_test_row).alias("test_rows"),
            F.count_if(is_test_row & has_churned()).alias("churned_rows"),
            *confusion_counts(),
        )
        .select("*", *quality_ratios())
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
