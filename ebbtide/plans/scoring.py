"""Jobs that train a production model, score users, and evaluate stored predictions against actual outcomes."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.days import Day, DayRange, parse_day
from ebbtide.learning.forest import ChurnForest, ForestSettings
from ebbtide.learning.sampling import downsample
from ebbtide.operators.evaluation import confusion_report
from ebbtide.operators.features import ROW_KEY
from ebbtide.operators.scores import with_outcomes
from ebbtide.plans.features import compute_requested_features
from ebbtide.plans.layout import OutputPaths, ReportTables, Store, open_store
from ebbtide.sources.day_folders import replace_days
from ebbtide.sources.scratch import checkpoint
from ebbtide.sources.sinks import append_results, new_run_id


def train_production_forest(
    labelled_df: DataFrame,
    output_root: str,
    retained_ratio: float,
    settings: ForestSettings = ForestSettings(),
) -> str:
    """Train and save a production random forest without a holdout split, and return the model path."""
    path = OutputPaths(output_root).forest(new_run_id())
    ChurnForest.fit(
        checkpoint(downsample(labelled_df, retained_ratio, settings.seed)), settings
    ).save(path)
    return path


def score_users(
    spark: SparkSession,
    model_path: str,
    store: Store,
    output_root: str,
    app_key: str,
    watch_day: Day,
    period: int,
    reports: ReportTables | None = None,
) -> DataFrame:
    """Score the users eligible on `watch_day` with a saved model, overwriting that day's score partition.

    The model determines which features are computed. `run_id` is the run's start time in epoch milliseconds.
    Use `ScoreFolders` to read the scores for evaluation.
    """
    day = parse_day(watch_day)
    model = ChurnForest.load(model_path)
    activity = open_store(spark, store).read(DayRange.before(day, period))
    predictions = model.score(
        compute_requested_features(
            activity, app_key, day, period, model.features, reports
        )
    )
    run_columns = {
        "run_id": F.lit(time.time_ns() // 1_000_000),
        "watch_day": F.lit(day),
    }
    scores = predictions.select(
        *ROW_KEY, "predicted_label", "churn_probability"
    ).withColumns(run_columns)
    return replace_days(scores, OutputPaths(output_root).by_day("scores"), [day])


def report_runs(scores: DataFrame, activity: DataFrame, output_root: str) -> DataFrame:
    """Return each stored run's confusion matrix and metrics, and save its ROC AUC, precision and recall as text."""
    report = checkpoint(
        confusion_report(with_outcomes(scores, activity), ["run_id", "watch_day"])
    )
    metrics = report.select(
        F.lit(new_run_id()).alias("report_id"), "run_id", "auc", "precision", "recall"
    )
    append_results(metrics, OutputPaths(output_root).results("run_quality"))
    return report
