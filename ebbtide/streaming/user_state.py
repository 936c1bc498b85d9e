"""Running recency, frequency and activity gap metrics per user."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.days import Day, add_days, day_gaps, distinct_days, parse_day
from ebbtide.operators.daily import MAX_BLOCK_DAYS, aggregate_per_day
from ebbtide.operators.joins import prefilter_by_key_bitmap
from ebbtide.operators.periods import filter_usage_since
from ebbtide.session import estimate_size_bytes, fits_broadcast, small_scan_tasks
from ebbtide.sources.batch_table import BatchTable
from ebbtide.sources.day_folders import MicroBatch
from ebbtide.sources.scratch import materialize_to_parquet
from ebbtide.streaming.job import StreamJob

_USER_APP_KEY = ["app_key", "tdid"]
_SUMMARY_COLUMNS = ("first_day", "last_day", "active_days", "f_sum", "f_max", "t_max")


class UserStateStream(StreamJob):
    """Maintains a fixed-size summary per app and user. A batch writes rows only for the users that it changes.

    The `ledger` records each batch's additions and retractions by log day. Days after all existing partitions update
    the summary incrementally. Only users with late or retracted rows, which may split or merge gaps, are recomputed
    from the ledger. They are identified first, so that their history and the batch share a single aggregation.

    After each batch, the metrics of the changed users are published to `changes/batch=<id>`. A user who appeared only
    in a replaced version of a day is published with 0 active days.
    """

    LEDGER = "app_key string, tdid string, log_day date, receive_day date, freq bigint"
    USERS = (
        "app_key string, tdid string, changed_in bigint, first_day date, last_day date, active_days int, "
        "f_sum bigint, f_max bigint, t_max int"
    )

    def __init__(self, spark: SparkSession, root: str, first_day: Day):
        super().__init__(spark, root)
        self.first_day = first_day
        self.ledger = BatchTable(
            spark, f"{root}/ledger", self.LEDGER, day=F.col("log_day")
        )
        self.users = BatchTable(spark, f"{root}/users", self.USERS)

    def apply(self, batch_id: int, usage_batch: MicroBatch) -> None:
        self._record(batch_id, usage_batch)
        end_day = add_days(max(usage_batch.days, default=self.first_day), 1)
        with small_scan_tasks(self.spark):
            updated_users = self._updated(self.ledger.read_last_written(), end_day)
            self.users.append(
                batch_id,
                updated_users.withColumn("changed_in", F.lit(batch_id)),
                _get_latest_versions,
            )
        changed_metrics = _select_user_metrics(
            self.users.read_last_written().filter(F.col("changed_in") == batch_id)
        )
        changed_metrics.write.mode("overwrite").parquet(
            f"{self.root}/changes/batch={batch_id}"
        )

    def result(self) -> DataFrame:
        return _select_user_metrics(
            _get_latest_versions(self.users.read()).filter(F.col("active_days") > 0)
        )

    def _record(self, batch_id: int, usage_batch: MicroBatch) -> None:
        """Append new days to the ledger as is. If the batch replaces a day, append only the net changes."""
        retractions = self.ledger.read(usage_batch.days).withColumn(
            "freq", -F.col("freq")
        )
        additions = filter_usage_since(usage_batch.rows, self.first_day).select(
            retractions.columns
        )
        all_days_new = set(usage_batch.days).isdisjoint(self.ledger.days())
        entries = (
            additions
            if all_days_new
            else _compute_net_changes(additions.union(retractions))
        )
        self.ledger.commit(batch_id, entries, replacing=[], gathered=all_days_new)

    def _updated(self, changes: DataFrame, end_day: date) -> DataFrame:
        """Compute updated summaries for the users affected by the latest ledger entries."""
        entries = changes
        stored = self._stored(changes)
        is_changed = F.col("active_days") > 0
        late_users = self._late_users(changes)
        if late_users is not None:
            # Recompute late users from their full history, ignoring the old summary. They may have no active days left.
            entries = changes.unionByName(self._history(late_users))
            is_changed = is_changed | F.col("is_late")
            # Add the flag after the join, so that Spark reuses the scan and exchange of `late_users` for the history.
            stored = stored.join(
                late_users.alias("late"), _USER_APP_KEY, "left"
            ).withColumn("is_late", F.isnotnull("late.tdid"))
            stored = stored.withColumn("old", F.when(~F.col("is_late"), F.col("old")))
        return (
            _summarize_users(entries, end_day)
            .join(stored, _USER_APP_KEY, "left")
            .filter(is_changed)
            .select(*_USER_APP_KEY, *_merged_summary_columns())
        )

    def _late_users(self, changes: DataFrame) -> DataFrame | None:
        """Return the users with changes on or before the latest previously written log day, or None if there are none.

        Some of these changes could be applied incrementally, but recomputing avoids a scan of all stored users.
        """
        previous_partitions = self.ledger.written_earlier()
        if not previous_partitions:
            return None
        # No user's last day is after the latest of those partitions, so the scan can skip the files of later days.
        backdated = changes.filter(
            F.col("receive_day") <= parse_day(max(previous_partitions))
        )
        daily_changes = (
            backdated.groupBy(*_USER_APP_KEY, "receive_day")
            .agg(F.sum("freq").alias("freq"))
            .filter(F.col("freq") != 0)
        )
        late_users = materialize_to_parquet(
            daily_changes.select(_USER_APP_KEY).distinct(), "late-users"
        )
        return None if late_users.isEmpty() else late_users

    def _history(self, users: DataFrame) -> DataFrame:
        """Read the given users' ledger entries from before the latest batch."""
        entries = self.ledger.read_written_earlier()
        # A broadcast join has no shuffle for the bitmap prefilter to reduce.
        return (
            entries
            if fits_broadcast(users)
            else prefilter_by_key_bitmap(entries, users, _USER_APP_KEY)
        ).join(users, _USER_APP_KEY, "left_semi")

    def _stored(self, target_users: DataFrame) -> DataFrame:
        """Read the stored summaries of `target_users` as an `old` struct. The result may include other users."""
        versions = self.users.read()
        # The bitmap prefilter rescans `target_users`, which only pays off if it reduces the shuffle of a larger table.
        if estimate_size_bytes(versions) > estimate_size_bytes(target_users):
            versions = prefilter_by_key_bitmap(versions, target_users, _USER_APP_KEY)
        return _get_latest_versions(versions).select(
            *_USER_APP_KEY, F.struct(*_SUMMARY_COLUMNS).alias("old")
        )


def _compute_net_changes(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy(*_USER_APP_KEY, "log_day", "receive_day")
        .agg(F.sum("freq").alias("freq"))
        .filter(F.col("freq") != 0)
    )


def _summarize_users(ledger: DataFrame, end_day: date) -> DataFrame:
    """Aggregate all given entries into per-user metrics. Days shortly before `end_day` are the cheapest to aggregate.

    A day whose entries net to zero is not active, so a user can have 0 active days.
    """
    return (
        aggregate_per_day(ledger, _USER_APP_KEY, F.lit(end_day), MAX_BLOCK_DAYS)
        .select(
            *_USER_APP_KEY,
            *[
                F.when(F.col("freq") != 0, F.col(name)).alias(name)
                for name in ("receive_day", "freq")
            ],
        )
        .groupBy(*_USER_APP_KEY)
        .agg(
            F.min("receive_day").alias("first_day"),
            F.max("receive_day").alias("last_day"),
            F.count("receive_day").cast("int").alias("active_days"),
            F.sum("freq").alias("f_sum"),
            F.max("freq").alias("f_max"),
            F.array_max(day_gaps(distinct_days("receive_day"))).alias("t_max"),
        )
    )


def _merged_summary_columns() -> list[Column]:
    """Return expressions that merge a summary of later days with the `old` summary, if there is one."""
    old = F.col("old")
    return [
        F.least(old["first_day"], "first_day").alias("first_day"),
        F.col("last_day"),
        *[
            (F.coalesce(old[name], F.lit(0)) + F.col(name)).alias(name)
            for name in ("active_days", "f_sum")
        ],
        F.greatest(old["f_max"], "f_max").alias("f_max"),
        F.greatest(
            old["t_max"], F.datediff("first_day", old["last_day"]), "t_max"
        ).alias("t_max"),
    ]


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = F.max(F.struct("changed_in", *_SUMMARY_COLUMNS)).alias("newest")
    return (
        versions.groupBy(*_USER_APP_KEY)
        .agg(latest_version)
        .select(*_USER_APP_KEY, "newest.*")
    )


def _select_user_metrics(users: DataFrame) -> DataFrame:
    mean_gap = F.try_divide(
        F.datediff("last_day", "first_day"), F.col("active_days") - 1
    )
    return users.select(
        *_USER_APP_KEY, *_SUMMARY_COLUMNS[:-1], mean_gap.alias("t_mean"), "t_max"
    )
