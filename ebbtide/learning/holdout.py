"""Standard holdout evaluation: downsample, hold out 30%, train on the rest and evaluate on the holdout set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.metrics import confusion_counts, has_churned, quality_ratios
from ebbtide.learning.forest import ChurnForest, ForestSettings
from ebbtide.learning.sampling import TEST, TRAIN, with_sampled, with_split
from ebbtide.operators.features import ROW_KEY


def assign_sample_and_split(
    labelled_df: DataFrame,
    retained_ratio: float,
    seed: int,
    split_key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Add `sampled` and `split`. Unsampled rows are kept so that the report can count them."""
    return with_split(with_sampled(labelled_df, retained_ratio, seed), split_key, seed)


def is_trained_on() -> Column:
    return F.col("sampled") & (F.col("split") == TRAIN)


def is_held_out() -> Column:
    return F.col("sampled") & (F.col("split") == TEST)


def train_and_predict(
    split_df: DataFrame, settings: ForestSettings
) -> tuple[ChurnForest, DataFrame]:
    """Train on the sampled 'train' rows. Return the model and all rows, with predictions for holdout rows only."""
    forest = ChurnForest.fit(split_df.filter(is_trained_on()), settings)
    scored_df = forest.score(split_df.filter(is_held_out()))
    return forest, scored_df.unionByName(
        split_df.filter(~is_held_out()), allowMissingColumns=True
    )


def holdout_report(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the row counts after each step, plus the holdout confusion matrix and classification metrics."""
    return (
        predictions_df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("feature_rows"),
            F.count_if(has_churned()).alias("churned_rows"),
            F.count_if("sampled").alias("kept_rows"),
            F.count_if(is_trained_on()).alias("train_rows"),
            *confusion_counts(),
        )
        .select("*", *quality_ratios())
    )
