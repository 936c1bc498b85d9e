"""Jobs that label saved features, train the random forest churn model and record its evaluation metrics."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.concurrency import map_concurrently
from ebbtide.errors import UntrainableError
from ebbtide.functions.days import Day, DayRange
from ebbtide.functions.metrics import CONFUSION_COLUMNS, RATIO_COLUMNS
from ebbtide.learning.forest import ChurnForest, ForestSettings
from ebbtide.learning.holdout import (
    assign_sample_and_split,
    holdout_report,
    is_held_out,
    train_and_predict,
)
from ebbtide.learning.sampling import with_sampled
from ebbtide.operators.features import ROW_KEY
from ebbtide.operators.labels import (
    LABEL_PERIOD,
    build_labelled_usage_features,
    with_label,
)
from ebbtide.operators.periods import filter_by_app
from ebbtide.plans.features import build_features
from ebbtide.plans.layout import (
    OutputPaths,
    ReportTables,
    Store,
    open_store,
    read_features,
)
from ebbtide.sources.schemas import require_columns
from ebbtide.sources.scratch import checkpoint, new_scratch_folder
from ebbtide.sources.sinks import (
    new_run_id,
    read_one_app,
    overwrite_table,
    overwrite_table_by_app,
    save_result,
)
from ebbtide.sources.tables import create_small_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """All labelled feature rows, each with a `features` array in model input order and a `sampled` flag."""

    rows: DataFrame

    @property
    def examples(self) -> DataFrame:
        """The sampled rows as `tdid`, a `features` vector and `label`, ready for any Spark ML classifier."""
        return self.rows.filter("sampled").select(
            "tdid", array_to_vector("features").alias("features"), "label"
        )


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model, its single-row evaluation report, and all labelled rows with predictions for the holdout set."""

    run_id: str
    forest: ChurnForest
    report: DataFrame
    rows: DataFrame

    def save_forest(self, output_root: str) -> str:
        """Save the model to a directory named after the run ID, and return its path."""
        path = OutputPaths(output_root).forest(self.run_id)
        self.forest.save(path)
        return path

    def save_predictions(self, output_root: str, table: str | None = None) -> DataFrame:
        """Save the holdout predictions under the run ID, registering them in the catalog if `table` is given."""
        path = OutputPaths(output_root).predictions(self.run_id)
        predictions = self.rows.filter(is_held_out()).select(
            *ROW_KEY, "label", "predicted_label", "churn_probability"
        )
        if table is None:
            return overwrite_table(predictions, path)
        predictions.write.format("parquet").option("path", path).saveAsTable(table)
        return predictions.sparkSession.table(table)


def label_saved_features(
    spark: SparkSession,
    feature_path: str,
    store: Store,
    app_key: str,
    watch_day: Day,
    label_period: int = LABEL_PERIOD,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Read the saved key columns and model features, and add a churn `label` derived from the activity store."""
    features = read_features(spark, feature_path)
    columns = list(dict.fromkeys([*ROW_KEY, *settings.features]))
    require_columns(features, columns, feature_path)
    activity = filter_by_app(
        open_store(spark, store).read(DayRange.starting(watch_day, label_period)),
        app_key,
    )
    return with_label(features.select(columns), activity, watch_day, label_period)


def build_training_set(
    spark: SparkSession,
    feature_path: str,
    store: Store,
    app_key: str,
    watch_day: Day,
    label_period: int = LABEL_PERIOD,
    retained_ratio: float = 0.1,
    settings: ForestSettings = ForestSettings(),
) -> TrainingSet:
    """Label saved features and flag the training sample: all churned rows and a fraction of the retained rows."""
    labelled_df = label_saved_features(
        spark, feature_path, store, app_key, watch_day, label_period, settings
    )
    feature_array = F.array(*settings.features).cast("array<double>").alias("features")
    flagged_df = with_sampled(labelled_df, retained_ratio, settings.seed)
    return TrainingSet(
        checkpoint(flagged_df.select(*ROW_KEY, feature_array, "label", "sampled"))
    )


def train_and_report(
    labelled_df: DataFrame,
    output_root: str,
    retained_ratio: float,
    settings: ForestSettings = ForestSettings(),
    split_key: Sequence[str] = ROW_KEY,
) -> TrainingRun:
    """Train a random forest, evaluate it on a 30% holdout set, and append its metrics to the text results.

    The split is row-level by default; pass `split_key=USER_KEY` to keep each user's rows in the same split.
    """
    spark = labelled_df.sparkSession
    run_id = new_run_id()
    split_df = checkpoint(
        assign_sample_and_split(labelled_df, retained_ratio, settings.seed, split_key)
    )
    model, predictions = train_and_predict(split_df, settings)
    report = holdout_report(predictions)
    metrics = report.first()
    save_result(
        spark,
        OutputPaths(output_root).results("model_quality"),
        run_id,
        metrics.asDict(),
    )
    log.info("run %s: %s", run_id, metrics.asDict())
    return TrainingRun(
        run_id, model, create_small_table(spark, [metrics], report.schema), predictions
    )


def train_from_saved_features(
    spark: SparkSession,
    feature_path: str,
    store: Store,
    output_root: str,
    app_key: str,
    watch_day: Day,
    settings: ForestSettings = ForestSettings(),
    retained_ratio: float = 0.1,
    label_period: int = LABEL_PERIOD,
    split_key: Sequence[str] = ROW_KEY,
) -> TrainingRun:
    """Run the training job: label saved features from the activity store, downsample, train and evaluate."""
    labelled_df = label_saved_features(
        spark, feature_path, store, app_key, watch_day, label_period, settings
    )
    return train_and_report(
        labelled_df, output_root, retained_ratio, settings, split_key
    )


def build_features_and_train(
    spark: SparkSession,
    store: Store,
    output_root: str,
    app_key: str,
    watch_day: Day,
    period: int,
    settings: ForestSettings = ForestSettings(),
    retained_ratio: float = 0.5,
    label_period: int = LABEL_PERIOD,
    split_key: Sequence[str] = ROW_KEY,
    reports: ReportTables | None = None,
) -> TrainingRun:
    """Run the feature job, then run the training job on its output."""
    saved_features = build_features(
        spark,
        store,
        output_root,
        app_key,
        watch_day,
        period,
        features=settings.features,
        reports=reports,
    )
    return train_from_saved_features(
        spark,
        saved_features.path,
        store,
        output_root,
        app_key,
        watch_day,
        settings,
        retained_ratio,
        label_period,
        split_key,
    )


def train_per_app(
    spark: SparkSession,
    store: Store,
    output_root: str,
    watch_day: Day,
    period: int,
    settings: ForestSettings = ForestSettings(),
    retained_ratio: float = 0.5,
    label_period: int = LABEL_PERIOD,
) -> DataFrame:
    """Train, evaluate and save a model for each app in the store, and return one report row per app.

    Features and labels for all apps are computed in a single query plan. An app with too few training rows or
    only one class is skipped and reported with null metrics, without failing the other apps.
    """
    activity = open_store(spark, store).read(
        DayRange.around(watch_day, period, label_period)
    )
    labelled_df = build_labelled_usage_features(
        activity, watch_day, period, label_period, ["app_key"]
    )
    staging_path = new_scratch_folder(spark, "apps")
    split_df = overwrite_table_by_app(
        assign_sample_and_split(labelled_df, retained_ratio, settings.seed),
        staging_path,
    )
    models_root = OutputPaths(output_root).forest(new_run_id())

    def train_app(app_key: str) -> DataFrame:
        app_df = read_one_app(spark, staging_path, split_df.schema, app_key)
        try:
            model, predictions = train_and_predict(app_df, settings)
        except UntrainableError as error:
            log.warning("no forest for app %s: %s", app_key, error)
            return _report_without_forest(app_df)
        model.save(f"{models_root}/app={quote(app_key, safe='')}")
        return checkpoint(holdout_report(predictions, ["app_key"]))

    app_keys = [row.app_key for row in split_df.select("app_key").distinct().collect()]
    reports = map_concurrently(spark, train_app, app_keys) or [
        _report_without_forest(split_df)
    ]
    return reduce(DataFrame.unionByName, reports).drop("kept_rows")


def _report_without_forest(split_df: DataFrame) -> DataFrame:
    report = holdout_report(
        split_df.withColumn("predicted_label", F.lit(None).cast("string")), ["app_key"]
    )
    null_metrics = {
        col: F.lit(None).cast(report.schema[col].dataType)
        for col in (*CONFUSION_COLUMNS, *RATIO_COLUMNS)
    }
    return report.withColumns(null_metrics)
