"""Ground-truth labels for stored predictions, attached as activity in their label window arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.days import DayRange
from ebbtide.functions.metrics import CHURNED, RETAINED
from ebbtide.operators.labels import LABEL_PERIOD
from ebbtide.operators.periods import explode_lookaheads
from ebbtide.operators.scores import get_max_user_scores
from ebbtide.sources.batch_table import BatchTable
from ebbtide.sources.day_folders import MicroBatch
from ebbtide.streaming.job import StreamJob

_SCORE_COLUMNS = ("run_id", "tdid", "watch_day", "churn_probability")


class ScoreOutcomeStream(StreamJob):
    """Joins a score stream with a usage stream, regardless of arrival order.

    The label is 0.0 once the user returns, 1.0 once the usage partitions reach the end of the label window without
    a return, and null until then. A batch relabels only the watch days that it affects.
    """

    SCHEMA = "run_id bigint, tdid string, watch_day date, churn_probability double, first_return_day date, label double"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        app_key: str,
        label_period: int = LABEL_PERIOD,
    ):
        super().__init__(spark, root)
        self.app_key = app_key
        self.label_period = label_period
        self.visits = BatchTable(
            spark, f"{root}/visits", "tdid string, log_day date", day=F.col("log_day")
        )
        self.outcomes = BatchTable(
            spark, f"{root}/outcomes", self.SCHEMA, day=F.col("watch_day")
        )

    def apply(
        self, batch_id: int, score_batch: MicroBatch, usage_batch: MicroBatch
    ) -> None:
        # Other apps' rows do not count as returns but still advance the as-of day, as one null-tdid row per day.
        app_tdid = F.when(F.col("app_key") == self.app_key, F.col("tdid")).alias("tdid")
        self.visits.commit(
            batch_id,
            usage_batch.rows.select(app_tdid, "log_day").distinct(),
            replacing=usage_batch.days,
        )
        as_of_day = max(self.visits.days(), default=date.min)

        affected_days = {
            day
            for day in self.outcomes.days()
            if self._has_news(day, usage_batch.days, as_of_day)
        }
        stored_outcomes = self.outcomes.read(affected_days - set(score_batch.days))
        scores = get_max_user_scores(
            score_batch.rows.select(*_SCORE_COLUMNS).union(
                stored_outcomes.select(*_SCORE_COLUMNS)
            )
        )
        watch_days = sorted({*score_batch.days, *affected_days})
        self.outcomes.commit(
            batch_id,
            self._labelled(scores, watch_days, as_of_day),
            replacing=watch_days,
            as_of=as_of_day,
        )

    def result(self) -> DataFrame:
        return self.outcomes.read()

    def _has_news(
        self, watch_day: date, batch_days: list[date], as_of_day: date
    ) -> bool:
        """Return whether the batch overlaps the label window, or the as-of day has just crossed the window's end."""
        label_window = DayRange.starting(watch_day, self.label_period)
        was_closed = (self.outcomes.as_of or date.min) >= label_window.last
        return was_closed != (as_of_day >= label_window.last) or not set(
            label_window
        ).isdisjoint(batch_days)

    def _labelled(
        self, scores: DataFrame, watch_days: list[date], as_of_day: date
    ) -> DataFrame:
        label_days = {
            day
            for watch_day in watch_days
            for day in DayRange.starting(watch_day, self.label_period)
        }
        first_returns = (
            explode_lookaheads(
                self.visits.read(label_days), watch_days, self.label_period
            )
            .groupBy("watch_day", "tdid")
            .agg(F.min("log_day").alias("first_return_day"))
        )
        closed_watch_days = [
            day
            for day in watch_days
            if DayRange.starting(day, self.label_period).last <= as_of_day
        ]
        is_window_closed = F.col("watch_day").isin(closed_watch_days)
        label = F.when(F.col("first_return_day").isNotNull(), RETAINED).when(
            is_window_closed, CHURNED
        )
        return scores.join(first_returns, ["watch_day", "tdid"], "left").withColumn(
            "label", label
        )
