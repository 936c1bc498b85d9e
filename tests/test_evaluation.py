"""Test evaluation metrics against Spark ML evaluators and hand-computed results."""

import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from ebbtide.operators.evaluation import (
    confusion_report,
    ranking_quality,
    threshold_sweep,
)
from ebbtide.operators.scores import get_top_risk_users
from ebbtide.sources.tables import create_small_table
from tests.builders import WATCH_DAY, day, usage, make_usage_table
from tests.compare import assert_rows


def create_predictions_df(spark, label_probability_pairs):
    rows = [
        (1, label, probability, str(float(probability > 0.5)))
        for label, probability in label_probability_pairs
    ]
    return create_small_table(
        spark,
        rows,
        "run_id int, label double, churn_probability double, predicted_label string",
    )


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(5)
    probabilities = [rng.randint(0, 40) / 40 for _ in range(500)]
    return create_predictions_df(
        spark,
        [
            (float(rng.random() < probability), probability)
            for probability in probabilities
        ],
    )


def test_confusion_report_matches_spark_ml(scored):
    predictions_df = scored.withColumn(
        "prediction", F.col("predicted_label").cast("double")
    )
    label_metrics = [
        MulticlassClassificationEvaluator(
            metricName=f"{metric}ByLabel", metricLabel=1.0
        ).evaluate(predictions_df)
        for metric in ("precision", "recall", "fMeasure")
    ]
    auc = BinaryClassificationEvaluator(rawPredictionCol="prediction").evaluate(
        predictions_df
    )
    assert_rows(
        confusion_report(scored).select("precision", "recall", "f1", "auc"),
        [(*label_metrics, auc)],
    )


def test_roc_auc_with_tied_probabilities_matches_spark_ml(scored):
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", numBins=0
    ).evaluate(scored)
    assert ranking_quality(scored, ["run_id"]).first().roc_auc == pytest.approx(auc)


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_ranking_metrics_are_null_for_single_class(spark, label):
    metrics_df = ranking_quality(
        create_predictions_df(spark, [(label, 0.1), (label, 0.9)]), ["run_id"]
    )
    assert_rows(metrics_df, [(1, 2, 2 * int(label), None, None, None)])


def test_sweep_thresholds_are_inclusive(spark):
    sweep_df = threshold_sweep(
        create_predictions_df(spark, [(1.0, percent / 100) for percent in range(101)]),
        ["run_id"],
    )
    expected = [(percent, 101 - percent, percent == 0) for percent in range(101)]
    assert_rows(sweep_df.select("threshold_pct", "tp", "is_best"), expected)


@pytest.mark.parametrize("limit", [2, 5000])
def test_top_risk_users_are_deduplicated_and_include_last_visit(spark, limit):
    rows = [
        (1, WATCH_DAY, tdid, risk)
        for tdid, risk in [("b", 0.9), ("b", 0.1), ("a", 0.9), ("c", 0.5)]
    ]
    scores_df = create_small_table(
        spark,
        rows,
        "run_id long, watch_day date, tdid string, churn_probability double",
    )
    activity_df = make_usage_table(
        spark, usage("a", -5), usage("a", -2), usage("a", 0), usage("b", 1)
    )
    expected = [
        (1, 1, "a", 0.9, day(-2)),
        (1, 2, "b", 0.9, None),
        (1, 3, "c", 0.5, None),
    ]
    assert_rows(get_top_risk_users(scores_df, activity_df, limit), expected[:limit])
