"""Churn model for new installs, which the tenure threshold excludes from the main model."""

from dataclasses import replace

from pyspark.sql import DataFrame

from ebbtide.functions.days import Day, DayRange
from ebbtide.learning.forest import ChurnForest, ForestSettings
from ebbtide.operators.installs import (
    EARLY_FEATURES,
    early_features,
    with_abandonment_label,
)
from ebbtide.plans.layout import OutputPaths
from ebbtide.sources.day_folders import replace_days
from ebbtide.sources.sinks import new_run_id


def train_on_new_installs(
    activity: DataFrame,
    device_info: DataFrame,
    output_root: str,
    install_days: DayRange,
    last_log_day: Day,
    settings: ForestSettings = ForestSettings(),
) -> str:
    """Train on all of one app's installs in `install_days` with a known outcome, and return the saved model's path."""
    installs = early_features(activity, device_info, install_days)
    labelled = with_abandonment_label(
        installs, activity, install_days, last_log_day
    ).dropna(subset=["label"])
    path = OutputPaths(output_root).forest(new_run_id())
    ChurnForest.fit(labelled, replace(settings, features=EARLY_FEATURES)).save(path)
    return path


def score_new_installs(
    forest_path: str,
    activity: DataFrame,
    device_info: DataFrame,
    output_root: str,
    install_days: DayRange,
) -> DataFrame:
    """Score one app's installs with a saved model, overwriting each install day's score partition."""
    scored = ChurnForest.load(forest_path).score(
        early_features(activity, device_info, install_days)
    )
    scores = scored.select(
        "tdid", "install_day", "init_use_freq", "churn_probability"
    ).hint("rebalance", "install_day")
    return replace_days(
        scores,
        OutputPaths(output_root).by_day("install_scores"),
        install_days,
        "install_day",
    )
