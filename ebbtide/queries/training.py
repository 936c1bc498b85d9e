"""Queries for churn model training, evaluation and scoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.days import DayRange, add_days
from ebbtide.learning import experiments, explain
from ebbtide.learning.forest import ChurnForest, ForestSettings
from ebbtide.learning.logistic import logistic_coefficients
from ebbtide.learning.sampling import USER_KEY, downsample, split_users, with_split
from ebbtide.learning.survival import days_to_return
from ebbtide.operators.extra_features import HANDSET_FEATURES
from ebbtide.operators.features import MODEL_FEATURES, ROW_KEY
from ebbtide.operators.installs import with_abandonment_label
from ebbtide.operators.labels import LABEL_PERIOD, with_label
from ebbtide.operators.merge import NUMERIC_DEVICE_COLUMNS, merge_features
from ebbtide.operators.stability import STAY_FEATURES
from ebbtide.plans.end_to_end import run_end_to_end
from ebbtide.plans.features import build_features, compute_requested_features
from ebbtide.plans.new_installs import score_new_installs, train_on_new_installs
from ebbtide.plans.scoring import train_production_forest, score_users
from ebbtide.plans.training import (
    build_features_and_train,
    build_training_set,
    train_and_report,
    train_from_saved_features,
    train_per_app,
)
from ebbtide.queries import inputs
from ebbtide.queries.inputs import (
    MAIN_APP,
    PERIOD,
    SAVED_WATCH_DAY,
    STORE_DAYS,
    TRACKED_APPS,
    WATCH_DAY,
)
from ebbtide.sources.scratch import checkpoint, new_scratch_folder
from ebbtide.sources.sinks import overwrite_table
from ebbtide.sources.tables import table_path

FOREST = ForestSettings(num_trees=20, max_depth=5)


def feature_and_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save features from the store, train on all churners and 50% of retained rows, and return the report."""
    days = DayRange.around(WATCH_DAY, PERIOD, LABEL_PERIOD)
    store = inputs.stage_store_folders(spark, data_dir, days)
    output = inputs.new_output_root(spark)
    return build_features_and_train(
        spark, store, output, MAIN_APP, WATCH_DAY, PERIOD, FOREST
    ).report


def train_from_saved_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label saved features from the store, train on all churners and 10% of retained rows, and return the report."""
    features_path = table_path(data_dir, "saved_features")
    output = inputs.new_output_root(spark)
    store = inputs.stage_store_folders(
        spark, data_dir, inputs.get_label_week(SAVED_WATCH_DAY)
    )
    return train_from_saved_features(
        spark, features_path, store, output, MAIN_APP, SAVED_WATCH_DAY, FOREST
    ).report


def raw_log_to_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run extraction, feature engineering and training on the raw logs, and return the model report."""
    roots = (
        inputs.stage_raw_folders(spark, data_dir),
        new_scratch_folder(spark, "store"),
        inputs.new_output_root(spark),
    )
    return run_end_to_end(
        spark, *roots, TRACKED_APPS, MAIN_APP, "2023/07/24", PERIOD, FOREST
    )


def training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all churners and 10% of retained rows as labelled vectors, and return all rows with a sampled flag."""
    features_path = table_path(data_dir, "saved_features")
    store = inputs.open_store_table(
        spark, data_dir, required=inputs.get_label_week(SAVED_WATCH_DAY)
    )
    training_set = build_training_set(
        spark, features_path, store, MAIN_APP, SAVED_WATCH_DAY, retained_ratio=0.1
    )
    overwrite_table(training_set.examples, inputs.new_output_root(spark))
    return training_set.rows


def split_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the saved features 70/30 by user, so that no user appears in both the training and holdout sets."""
    return with_split(inputs.saved_features(spark, data_dir).select(*ROW_KEY), USER_KEY)


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 70% of the labelled rows, save the holdout predictions, and return all rows with their split."""
    output = inputs.new_output_root(spark)
    run = train_and_report(
        inputs.load_labelled_features(spark, data_dir),
        output,
        retained_ratio=1.0,
        settings=FOREST,
    )
    run.save_predictions(output)
    return run.rows.select(
        *ROW_KEY, "label", "split", "predicted_label", "churn_probability"
    )


def forest_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a separate random forest for each app in the store."""
    store = inputs.open_store_table(spark, data_dir)
    return train_per_app(
        spark, store, inputs.new_output_root(spark), WATCH_DAY, PERIOD, FOREST
    )


def score_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the saved features, save it, and score users whose outcome is not yet known."""
    output = inputs.new_output_root(spark)
    today = add_days(STORE_DAYS.last, 1)
    forest_path = train_production_forest(
        inputs.load_labelled_features(spark, data_dir), output, 0.5, FOREST
    )
    scores = score_users(
        spark,
        forest_path,
        inputs.open_store_table(spark, data_dir),
        output,
        MAIN_APP,
        today,
        PERIOD,
    )
    return scores.drop("run_id", "watch_day")


def full_vector_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all 13 features, including stay time and exceptions, train and save a model, and score current users."""
    store = inputs.open_store_table(spark, data_dir)
    reports = inputs.get_report_tables(data_dir)
    output = inputs.new_output_root(spark)
    today = add_days(STORE_DAYS.last, 1)
    settings = replace(FOREST, features=(*MODEL_FEATURES, *STAY_FEATURES))
    past, current = (
        build_features(
            spark,
            store,
            output,
            MAIN_APP,
            day,
            PERIOD,
            features=settings.features,
            reports=reports,
        )
        for day in (WATCH_DAY, today)
    )
    run = train_from_saved_features(
        spark,
        past.path,
        store,
        output,
        MAIN_APP,
        WATCH_DAY,
        settings,
        retained_ratio=0.5,
    )
    scores = score_users(
        spark, run.save_forest(output), store, output, MAIN_APP, today, PERIOD, reports
    )

    split = F.when(F.col("sampled"), F.col("split")).otherwise("dropped")
    labelled = run.rows.withColumns({"watch_day": F.lit(WATCH_DAY), "split": split})
    row_key = F.struct(*ROW_KEY).alias("row")
    scored = current.rows.select("*", row_key).join(
        scores.select(row_key, "watch_day", "churn_probability"), "row"
    )
    combined = labelled.unionByName(
        scored.withColumn("split", F.lit("current")), allowMissingColumns=True
    )
    feature_vector = F.array(*settings.features).cast("array<double>").alias("features")
    return combined.select(
        "watch_day", *ROW_KEY, feature_vector, "label", "split", "churn_probability"
    )


def new_install_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a month of installs to predict abandonment after two days, and score the last three weeks' installs."""
    activity = inputs.read_main_activity(spark, data_dir)
    devices = inputs.device_info(spark, data_dir)
    output = inputs.new_output_root(spark)
    scoring_days = DayRange.of("2023/06/19", "2023/07/08")
    forest = train_on_new_installs(
        activity,
        devices,
        output,
        DayRange.of("2023/05/11", "2023/06/10"),
        STORE_DAYS.last,
    )
    scores = score_new_installs(forest, activity, devices, output, scoring_days)
    labelled = with_abandonment_label(scores, activity, scoring_days, STORE_DAYS.last)
    return labelled.select(
        "tdid", "install_day", "init_use_freq", "label", "churn_probability"
    )


def days_to_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's observed days of inactivity and the duration predicted by a survival model."""
    return days_to_return(
        inputs.saved_features(spark, data_dir),
        inputs.read_main_activity(spark, data_dir),
        STORE_DAYS,
    )


def forest_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number of trees and maximum depth using three-fold cross-validation grouped by user."""
    labelled = inputs.load_labelled_features(spark, data_dir)
    return experiments.search_parameters(
        labelled, tree_counts=(10, 30), depths=(3, 5, 8)
    )


def forest_weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest on four Mondays, training each model on the previous Monday."""
    mondays = [add_days(WATCH_DAY, -7 * weeks) for weeks in range(4)]
    return experiments.backtest(
        inputs.read_main_activity(spark, data_dir), mondays, PERIOD, settings=FOREST
    )


def forest_merged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the usage-only baseline with models that add device attributes and app features."""
    apps = inputs.app_features(spark, data_dir)
    devices = inputs.device_info(spark, data_dir)
    merged = merge_features(
        inputs.load_labelled_features(spark, data_dir), apps, devices
    )
    with_device = (*MODEL_FEATURES, *NUMERIC_DEVICE_COLUMNS, "ram")
    feature_sets = {
        "action": MODEL_FEATURES,
        "action_device": with_device,
        "all": (*with_device, *apps.drop("tdid").columns),
    }
    return experiments.compare_feature_sets(
        merged, feature_sets, FOREST
    ).withColumnRenamed("row_count", "merged_rows")


def forest_extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the usage-only baseline with models that add stay time, exception frequency and the latest handset."""
    with_stay = (*MODEL_FEATURES, *STAY_FEATURES)
    feature_sets = {
        "action": MODEL_FEATURES,
        "action_stay": with_stay,
        "all": (*with_stay, *HANDSET_FEATURES),
    }
    activity = inputs.read_main_activity(spark, data_dir)
    features = compute_requested_features(
        activity,
        MAIN_APP,
        WATCH_DAY,
        PERIOD,
        feature_sets["all"],
        inputs.get_report_tables(data_dir),
    )
    labelled = with_label(checkpoint(features), activity, WATCH_DAY)
    return experiments.compare_feature_sets(labelled, feature_sets, FOREST)


def sampling_ratio_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precision and recall on one unsampled holdout set when training on 10%, 50% or 100% of retained rows."""
    return experiments.compare_sampling_ratios(
        inputs.load_labelled_features(spark, data_dir), (10, 50, 100), FOREST
    )


def forest_probability_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the upward probability bias from downsampling retained rows to 10%, before and after correction."""
    return experiments.compare_corrected_probabilities(
        inputs.load_labelled_features(spark, data_dir), 0.1, FOREST
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the usage features by random forest feature importance."""
    training, holdout = split_users(inputs.load_labelled_features(spark, data_dir))
    return explain.feature_importance(
        ChurnForest.fit(training, FOREST, allow_single_class=True), holdout
    )


def churn_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three features that increased the churn score of each user predicted to be at risk."""
    labelled = checkpoint(inputs.load_labelled_features(spark, data_dir))
    return explain.risk_reasons(
        ChurnForest.fit(downsample(labelled, 0.5), FOREST, allow_single_class=True),
        labelled,
    )


def logistic_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression churn model, an interpretable alternative to the forest."""
    return logistic_coefficients(
        inputs.load_labelled_features(spark, data_dir), MODEL_FEATURES
    )
