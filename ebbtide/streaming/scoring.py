"""Churn scores refreshed as new data arrives in the daily store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.days import DayRange, add_days
from ebbtide.learning.forest import ChurnForest
from ebbtide.plans.features import compute_requested_features
from ebbtide.plans.layout import ReportTables
from ebbtide.sources.batch_table import BatchTable
from ebbtide.sources.day_folders import MicroBatch
from ebbtide.streaming.job import StreamJob


class ChurnScoringStream(StreamJob):
    """After each batch, scores all eligible users as of the day after the latest non-empty partition.

    Every user's recency changes with the watch day, so the scores are fully overwritten. The features required by the
    forest are computed directly from the store's complete partitions in the lookback window, so the job keeps no
    copy that could become stale after a rerun.
    """

    SCORES = (
        "tdid string, watch_day date, feature_rows bigint, churn_probability double"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        forest: ChurnForest,
        app_key: str,
        period: int,
        reports: ReportTables | None = None,
    ):
        super().__init__(spark, root)
        self.forest = forest
        self.app_key = app_key
        self.period = period
        self.reports = reports
        self.scores = BatchTable(spark, f"{root}/scores", self.SCORES)

    def apply(self, batch_id: int, usage_batch: MicroBatch) -> None:
        store = usage_batch.source
        complete_days = usage_batch.source.days()
        as_of_day = next(
            (day for day in reversed(complete_days) if not store.read([day]).isEmpty()),
            None,
        )
        if as_of_day is None:
            self.scores.commit(batch_id, self.scores.read([]), as_of=date.min)
            return
        watch_day = add_days(as_of_day, 1)
        lookback_days = set(DayRange.before(watch_day, self.period))
        if as_of_day == self.scores.as_of and lookback_days.isdisjoint(
            usage_batch.days
        ):
            return

        activity = store.read(sorted(lookback_days.intersection(complete_days)))
        features = compute_requested_features(
            activity,
            self.app_key,
            watch_day,
            self.period,
            self.forest.features,
            self.reports,
        )
        scores = (
            self.forest.score(features)
            .groupBy("tdid")
            .agg(
                F.count("*").alias("feature_rows"),
                F.max("churn_probability").alias("churn_probability"),
            )
        )
        self.scores.commit(
            batch_id, scores.withColumn("watch_day", F.lit(watch_day)), as_of=as_of_day
        )

    def result(self) -> DataFrame:
        return self.scores.read()
