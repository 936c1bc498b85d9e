"""Tables maintained incrementally through batch upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.days import Day, parse_day
from ebbtide.operators.extract import events_as_usage
from ebbtide.operators.features import Eligibility, usage_records, user_totals
from ebbtide.operators.periods import filter_usage_since
from ebbtide.sources.batch_table import BatchTable
from ebbtide.sources.sinks import overwrite_table


class UsageByDay:
    """Event counts per app, user and event date, with late-arriving events applied to their original dates.

    A batch rewrites only the daily partitions it has events for. Counts are additive, so an already
    applied `batch_id` is skipped to avoid double counting.
    """

    SCHEMA = (
        "app_key string, tdid string, receive_day date, freq bigint, last_log_day date"
    )

    def __init__(self, spark: SparkSession, root: str, first_day: Day):
        self.table = BatchTable(spark, root, self.SCHEMA, day=F.col("receive_day"))
        self.first_day = first_day

    def merge_usage(self, batch_id: str, usage: DataFrame) -> None:
        """Upsert a batch of rows from the daily activity store."""
        updates = filter_usage_since(usage, self.first_day).withColumnRenamed(
            "log_day", "last_log_day"
        )
        self.table.upsert(batch_id, updates, self._combine)

    def merge_raw(
        self, batch_id: str, raw_events: DataFrame, app_keys: Sequence[str]
    ) -> None:
        """Convert the given apps' raw events to usage rows and upsert them."""
        self.merge_usage(batch_id, events_as_usage(raw_events, app_keys))

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        by_day = df.groupBy("app_key", "tdid", "receive_day")
        return by_day.agg(
            F.sum("freq").alias("freq"), F.max("last_log_day").alias("last_log_day")
        )


class LatestScores:
    """The latest score for each user, determined by watch day and then run ID.

    The merge uses only max and min, so it is idempotent and independent of load order. Each load therefore just
    appends rows for its own users; they are merged on read, and the table is compacted periodically.
    """

    SCHEMA = "tdid string, run_id bigint, watch_day date, churn_probability double, first_watch_day date"

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchTable(spark, root, self.SCHEMA)

    def load(self, batch_id: str, scores: DataFrame) -> None:
        """Append a batch of predictions, which may span multiple runs."""
        updates = scores.withColumn("first_watch_day", F.col("watch_day")).select(
            self.table.schema.names
        )
        self.table.append(batch_id, updates, self._combine)

    def read(self) -> DataFrame:
        return self._combine(self.table.read())

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        latest_score = F.max(
            F.struct("watch_day", "run_id", "churn_probability")
        ).alias("latest")
        users = df.groupBy("tdid").agg(
            latest_score, F.min("first_watch_day").alias("first_watch_day")
        )
        return users.select(
            "tdid",
            "latest.run_id",
            "latest.watch_day",
            "latest.churn_probability",
            "first_watch_day",
        )


class UserFeatureTable:
    """Record count, event count and last active date for each active user of one app, refreshed per watch day.

    Each refresh saves a change set that a serving system can apply incrementally.
    """

    SCHEMA = "tdid string, f_period_active bigint, f_sum bigint, last_day date"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: int,
        eligibility: Eligibility = Eligibility(),
    ):
        self.table = BatchTable(spark, f"{root}/users", self.SCHEMA)
        self.changes_root = f"{root}/changes"
        self.period = period
        self.eligibility = eligibility

    def advance(self, activity: DataFrame, watch_day: Day) -> DataFrame:
        """Advance to a later watch day, and return the `change_kind` and new values for each existing or new user.

        Repeating an already applied watch day is a no-op that returns its saved change set.
        """
        day = parse_day(watch_day)
        changes_path = f"{self.changes_root}/{day}"
        if self.table.has_applied(str(day)):
            return self.table.spark.read.parquet(changes_path)
        if self.table.as_of and day < self.table.as_of:
            raise ValueError(
                f"the table is at {self.table.as_of} and cannot go back to {day}"
            )

        changes = overwrite_table(
            self._changes(self._summarise(activity, day)), changes_path
        )
        self.table.commit(
            str(day), changes.filter(F.col("change_kind") != "delete"), as_of=day
        )
        return changes

    def read(self) -> DataFrame:
        return self.table.read()

    def _summarise(self, activity: DataFrame, day: Day) -> DataFrame:
        users = user_totals(usage_records(activity, day, self.period))
        active_users = users.filter(self.eligibility.is_active(F.col("records")))
        return active_users.select("tdid", "records", "events", "last_day").toDF(
            *self.table.schema.names
        )

    def _changes(self, new_snapshot: DataFrame) -> DataFrame:
        value_struct = F.struct(*self.table.schema.names[1:])
        old_snapshot = self.read().select("tdid", value_struct.alias("old"))
        joined_df = old_snapshot.join(
            new_snapshot.select("tdid", value_struct.alias("new")), "tdid", "full"
        )
        old, new = F.col("old"), F.col("new")
        kind = (
            F.when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .when(old == new, "same")
            .otherwise("update")
        )
        return joined_df.select("tdid", kind.alias("change_kind"), "new.*")
