"""Survival analysis of time to return, treating users who have not yet returned as right-censored."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.days import DayRange
from ebbtide.operators.statistics import log_standardize
from ebbtide.sources.scratch import materialize_to_parquet

SURVIVAL_FEATURES = (
    "t_near_use_diff",
    "t_mean",
    "f_period_active",
    "f_mean",
    "t_alive_time",
)


def observed_return_times(
    features_df: DataFrame,
    activity_df: DataFrame,
    days: DayRange,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Return each user's maximum feature values, whether they `returned` within `days`, and their `wait_days`.

    `wait_days` is 1 for a return on the first day. Users who did not return are censored at the length of the range.
    """
    users_df = features_df.groupBy("tdid").agg(
        *[F.max(name).alias(name) for name in feature_cols]
    )
    returns_df = (
        activity_df.filter(days.covers("log_day"))
        .groupBy("tdid")
        .agg(F.min("log_day").alias("day"))
    )
    duration = F.coalesce(F.datediff("day", F.lit(days.first)) + 1, F.lit(len(days)))
    joined_df = users_df.join(returns_df, "tdid", "left")
    return joined_df.withColumns(
        {"returned": F.col("day").isNotNull(), "wait_days": duration}
    ).drop("day")


def days_to_return(
    features_df: DataFrame,
    activity_df: DataFrame,
    days: DayRange,
    feature_cols: Sequence[str] = SURVIVAL_FEATURES,
) -> DataFrame:
    """Return each user's observed time to return and the `median_days` predicted by a Weibull model.

    The accelerated failure time (AFT) model is fitted to all users by maximum likelihood, with ln(1+x) features and
    right censoring. If nobody returned or all durations are equal, no maximum exists and the median is null.
    """
    durations_df = materialize_to_parquet(
        observed_return_times(features_df, activity_df, days, feature_cols), "waits"
    )
    median = F.lit(None).cast("double")
    if durations_df.select(
        F.bool_or("returned") & (F.min("wait_days") < F.max("wait_days"))
    ).first()[0]:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        vectors_df = assembler.transform(log_standardize(durations_df, feature_cols))
        train_df = vectors_df.withColumn("censor", F.col("returned").cast("double"))
        model = AFTSurvivalRegression(labelCol="wait_days", maxIter=300, tol=1e-10).fit(
            train_df
        )
        durations_df = model.transform(vectors_df)
        median = F.col("prediction") * math.log(2) ** model.scale
    return durations_df.select(
        "tdid", "returned", "wait_days", median.alias("median_days")
    )
