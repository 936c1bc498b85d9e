"""Event and user counts per hour, app and device price range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.days import epoch_day
from ebbtide.operators.extract import flatten_events, filter_by_apps
from ebbtide.operators.joins import join_skewed
from ebbtide.operators.merge import deduplicate_devices
from ebbtide.operators.quality import is_timely
from ebbtide.session import small_scan_tasks
from ebbtide.sources.batch_table import BatchTable
from ebbtide.sources.day_folders import MicroBatch
from ebbtide.streaming.job import StreamJob

_HOUR_MS = 3_600_000
_GROUP_KEY = ("hour_start", "app_key", "price_range")


class HourlyActivityStream(StreamJob):
    """Aggregates on-time events by hour.

    Events that are misdated or more than `max_delay_days` late are quarantined in `set_aside/batch=<id>`.

    Exact distinct user counts are not additive across batches, so the job stores hourly visits per user and
    recomputes the hourly totals for the days affected by each batch.
    """

    VISITS = "hour_start timestamp, app_key string, price_range double, tdid string, events bigint"
    HOURS = "hour_start timestamp, app_key string, price_range double, events bigint, users bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        app_keys: Sequence[str],
        device_info: DataFrame,
        max_delay_days: int = 2,
    ):
        super().__init__(spark, root)
        self.app_keys = app_keys
        self.prices = deduplicate_devices(device_info, ["price_range"])
        self.timely = is_timely(max_delay_days)
        day = epoch_day(F.unix_millis("hour_start"))
        self.visits = BatchTable(spark, f"{root}/visits", self.VISITS, day=day)
        self.hours = BatchTable(spark, f"{root}/hours", self.HOURS, day=day)

    def apply(self, batch_id: int, raw_batch: MicroBatch) -> None:
        batch_df = filter_by_apps(raw_batch.rows, self.app_keys)
        batch_df.filter(~self.timely).write.mode("overwrite").parquet(
            f"{self.root}/set_aside/batch={batch_id}"
        )
        hour_start = F.timestamp_millis(
            F.col("receive_time") - F.pmod("receive_time", F.lit(_HOUR_MS))
        )
        events = flatten_events(batch_df.filter(self.timely)).withColumns(
            {"hour_start": hour_start, "events": F.lit(1)}
        )
        enriched_events = join_skewed(events, self.prices, ["standard_model"]).select(
            *_GROUP_KEY, "tdid", "events"
        )
        aggregations = F.sum("events").alias("events"), F.count_distinct("tdid").alias(
            "users"
        )

        # Keep tasks small: in both steps, a task holds every distinct visit it reads in memory.
        with small_scan_tasks(self.spark):
            self.visits.append(batch_id, enriched_events, _per_user)
            affected_days = self.visits.last_written()
            self.hours.commit(
                batch_id,
                self.visits.read(affected_days).groupBy(*_GROUP_KEY).agg(*aggregations),
                replacing=affected_days,
            )

    def result(self) -> DataFrame:
        return self.hours.read()


def _per_user(visits: DataFrame) -> DataFrame:
    return visits.groupBy(*_GROUP_KEY, "tdid").agg(F.sum("events").alias("events"))
