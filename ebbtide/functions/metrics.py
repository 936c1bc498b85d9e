"""Confusion matrix counts and derived classification metrics. Churn is the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RETAINED = 0.0
CHURNED = 1.0

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
RATIO_COLUMNS = ("precision", "recall", "f1", "auc")


def has_churned() -> Column:
    return F.col("label") == CHURNED


def predicts_churn() -> Column:
    return F.col("predicted_label") == str(CHURNED)


def undo_downsampling(probability: Column, retained_ratio: float) -> Column:
    """Recalibrate a churn probability from a model trained with retained users downsampled to `retained_ratio`.

    Downsampling multiplies the odds of churn by 1 / `retained_ratio`, regardless of the features.
    """
    return (
        probability
        * retained_ratio
        / (probability * retained_ratio + (1 - probability))
    )


def confusion_counts() -> list[Column]:
    """Aggregate `label` and `predicted_label` into tp, fp, fn and tn, ignoring rows without a prediction."""
    actual = has_churned()
    predicted = predicts_churn()
    return [
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & actual).alias("fn"),
        F.count_if(~predicted & ~actual).alias("tn"),
    ]


def quality_ratios() -> list[Column]:
    """Compute precision, recall, F1 and hard-label ROC AUC from the tp, fp, fn and tn columns.

    Precision is 0 when there are no positive predictions; the other metrics are null when undefined.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    recall = F.try_divide(tp, tp + fn)
    return [
        F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0)).alias("precision"),
        recall.alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        ((recall + F.try_divide(tn, tn + fp)) / 2).alias("auc"),
    ]
