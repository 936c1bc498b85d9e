"""Churn alerts for inactive users."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.day_marks import count_days_among, collect_days_among
from ebbtide.functions.days import add_days, parse_day
from ebbtide.operators.labels import LABEL_PERIOD
from ebbtide.sources.batch_table import BatchTable
from ebbtide.sources.day_folders import MicroBatch
from ebbtide.streaming.job import StreamJob

_USER_APP_KEY = ("app_key", "tdid")


class InactivityAlertStream(StreamJob):
    """Raises an alert once the as-of day is `silent_days` past a user's last log day, and closes it when they return.

    The as-of day is the latest non-empty partition, or the latest of all with `empty_days_count`. The job stores each
    day's active users, the alerts due that day and the users who arrived after a period of inactivity. Alerts and
    arrivals depend only on the preceding `silent_days`, so a batch touches only nearby days, regardless of history size.

    Visits are stored without deduplication. Readers aggregate them map-side to one bit per user and day.

    With `running_totals`, the same pass also stores each batch's deltas to the per-user totals, so that `user_totals`
    does not have to rescan all visits. This setting must be the same for all runs that share a root.
    """

    VISITS = "app_key string, tdid string, log_day date, freq bigint"
    EVENTS = (
        "app_key string, tdid string, day date, is_alert boolean, "
        "change struct<active_days: int, f_sum: bigint, f_count: bigint>"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        silent_days: int = LABEL_PERIOD,
        empty_days_count: bool = False,
        running_totals: bool = False,
    ):
        super().__init__(spark, root)
        self.silent_days = silent_days
        self.empty_days_count = empty_days_count
        self.running_totals = running_totals
        self.visits = BatchTable(
            spark, f"{root}/visits", self.VISITS, day=F.col("log_day")
        )
        self.events = BatchTable(spark, f"{root}/alerts", self.EVENTS, day=F.col("day"))

    def apply(self, batch_id: int, usage_batch: MicroBatch) -> None:
        latest_day = max([*usage_batch.days, self.visits.as_of or date.min])
        self.visits.commit(
            batch_id,
            usage_batch.rows,
            replacing=usage_batch.days,
            as_of=latest_day,
            gathered=True,
        )

        active_days = self.visits.days()
        as_of_day = (
            self.visits.as_of
            if self.empty_days_count
            else max(active_days, default=date.min)
        )
        affected_days = self._near(usage_batch.days, direction=1)
        stale_days = {
            day
            for day in {
                *active_days,
                *[add_days(day, self.silent_days) for day in active_days],
                *self.events.days(),
            }
            if day in affected_days
            or day > min(as_of_day, self.events.as_of or date.min)
        }
        self.events.commit(
            batch_id,
            self._events([day for day in stale_days if day <= as_of_day]),
            stale_days,
            as_of=as_of_day,
        )

    def result(self) -> DataFrame:
        returned_day = F.lead("day").over(
            Window.partitionBy(*_USER_APP_KEY).orderBy("day")
        )
        alerts = (
            self.events.read(self.events.days())
            .withColumn("returned_day", returned_day)
            .filter("is_alert")
        )
        last_active_day = F.date_sub("day", self.silent_days).alias("last_active_day")
        return alerts.select(
            *_USER_APP_KEY,
            last_active_day,
            F.col("day").alias("alert_day"),
            "returned_day",
        )

    def user_totals(self) -> DataFrame:
        """Return `active_days`, `last_day`, the total event count and the number of `alerts` per app and user."""
        if self.running_totals:
            return self._summed_changes()
        visits_and_alerts = self.visits.read().unionByName(
            self.events.read().filter("is_alert"), allowMissingColumns=True
        )
        return (
            visits_and_alerts.filter(F.col("tdid").isNotNull())
            .groupBy(*_USER_APP_KEY)
            .agg(
                count_days_among("log_day", self.visits.days()).alias("active_days"),
                F.max("log_day").alias("last_day"),
                F.sum("freq").alias("f_sum"),
                F.count("is_alert").cast("int").alias("alerts"),
            )
        )

    def _summed_changes(self) -> DataFrame:
        """Sum the stored deltas. `last_day` is not additive, but can always be derived from a recent visit or an alert."""
        recent_visits = self.visits.read(
            self._near(self.visits.days()[-1:], direction=-1)
        )
        alerts_and_deltas = self.events.read().filter(
            F.col("is_alert") | F.col("day").isNull()
        )
        return (
            recent_visits.filter(F.col("tdid").isNotNull())
            .unionByName(alerts_and_deltas, allowMissingColumns=True)
            .groupBy(*_USER_APP_KEY)
            .agg(
                F.sum("change.active_days").cast("int").alias("active_days"),
                F.max(F.coalesce("log_day", F.date_sub("day", self.silent_days))).alias(
                    "last_day"
                ),
                F.when(F.sum("change.f_count") > 0, F.sum("change.f_sum")).alias(
                    "f_sum"
                ),
                F.count("day").cast("int").alias("alerts"),
            )
            .filter(F.col("active_days") > 0)
        )

    def _near(self, days: list[date], direction: int) -> set[date]:
        return {
            add_days(day, direction * offset)
            for day in days
            for offset in range(self.silent_days + 1)
        }

    def _events(self, days: list[date]) -> DataFrame:
        """Build the alert and arrival events for the given days, plus a row with a null day for each `change`."""
        lookback_days = self._near(days, direction=-1).intersection(self.visits.days())
        day = F.col("log_day")
        alert_day = F.date_add("log_day", self.silent_days)
        prev_active_day, next_active_day = (
            F.get("active", F.col("place") + offset) for offset in (-1, 1)
        )
        inactive_before = F.coalesce(
            F.datediff(day, prev_active_day) > self.silent_days, F.lit(True)
        )
        inactive_after = F.coalesce(next_active_day > alert_day, F.lit(True))
        return (
            self._per_user(lookback_days)
            # Append a null element to carry the delta. A union of deltas and events would scan the visits twice.
            .select(
                "*",
                F.posexplode(F.array_append("active", F.lit(None).cast("date"))).alias(
                    "place", "log_day"
                ),
            )
            .withColumns(
                {
                    "arrival": F.when(inactive_before, day),
                    "alert": F.when(inactive_after, alert_day),
                }
            )
            .withColumn("change", F.when(day.isNull(), F.col("change")))
            .unpivot([*_USER_APP_KEY, "change"], ["arrival", "alert"], "kind", "day")
            .withColumn("is_alert", F.col("kind") == "alert")
            .filter(
                F.col("day").isin(days)
                | (F.col("change").isNotNull() & ~F.col("is_alert"))
            )
        )

    def _per_user(self, days: set[date]) -> DataFrame:
        """Collect each user's `active` days within `days`, and any `change` to their totals from the latest batch."""
        visits, delta = (
            self._with_change(days)
            if self.running_totals
            else (self.visits.read(days), F.lit(None))
        )
        by_user = visits.filter(F.col("tdid").isNotNull()).groupBy(*_USER_APP_KEY)
        return by_user.agg(
            collect_days_among("log_day", days).alias("active"), delta.alias("change")
        )

    def _with_change(self, days: set[date]) -> tuple[DataFrame, Column]:
        """Return the visits for `days` plus those the latest batch added or retracted, and the delta aggregate."""
        added_days = list(map(parse_day, self.visits.last_written()))
        replaced_days, retracted = self.visits.last_replaced()
        retracted = retracted.withColumnRenamed("log_day", "withdrawn_day").withColumn(
            "sign", F.lit(-1)
        )
        current = self.visits.read([*days, *added_days]).withColumn(
            "sign", F.col("log_day").isin(added_days).cast("int")
        )

        added_day_count = count_days_among(
            F.when(F.col("sign") == 1, F.col("log_day")), added_days
        )
        active_days = added_day_count - count_days_among(
            "withdrawn_day", map(parse_day, replaced_days)
        )
        f_sum = F.sum(F.col("sign") * F.col("freq"))
        # Track the non-null count: once no non-null freq remains, a user's sum must be null rather than 0.
        f_count = F.sum(F.when(F.col("freq").isNotNull(), F.col("sign")))
        delta = F.struct(
            active_days.alias("active_days"),
            f_sum.alias("f_sum"),
            f_count.alias("f_count"),
        )
        is_changed = (active_days != 0) | (f_sum != 0) | (f_count != 0)
        return current.unionByName(retracted, allowMissingColumns=True), F.when(
            is_changed, delta
        )
