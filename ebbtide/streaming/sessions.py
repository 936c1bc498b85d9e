"""Sessionization of incoming raw logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.days import epoch_day
from ebbtide.operators.extract import filter_by_apps
from ebbtide.operators.quality import is_timely
from ebbtide.operators.spans import merge_spans, timestamps_to_spans
from ebbtide.session import small_scan_tasks
from ebbtide.sources.batch_table import BatchTable
from ebbtide.sources.day_folders import MicroBatch
from ebbtide.sources.scratch import cached
from ebbtide.streaming.job import StreamJob

_USER_APP_KEY = ("app_key", "tdid")


class SessionStream(StreamJob):
    """Sessionizes each user's on-time events, starting a new session after any gap longer than `max_gap_ms`.

    Sessions are partitioned by end date. A batch can only extend or merge sessions that end at most
    `max_gap_ms` before its earliest event, so earlier partitions are neither read nor rewritten.
    """

    SCHEMA = "app_key string, tdid string, start bigint, end bigint, events bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        app_keys: Sequence[str],
        max_gap_ms: int = 1_800_000,
        max_delay_days: int = 2,
    ):
        super().__init__(spark, root)
        self.app_keys = app_keys
        self.max_gap_ms = max_gap_ms
        self.timely = is_timely(max_delay_days)
        self.sessions = BatchTable(
            spark, f"{root}/sessions", self.SCHEMA, day=epoch_day("end")
        )

    def apply(self, batch_id: int, raw_batch: MicroBatch) -> None:
        events = filter_by_apps(raw_batch.rows, self.app_keys).filter(
            F.col("tdid").isNotNull() & self.timely
        )
        event_times = events.select("app.app_key", "tdid", "receive_time")
        spans = timestamps_to_spans(
            event_times, _USER_APP_KEY, F.col("receive_time"), self.max_gap_ms
        )
        with small_scan_tasks(self.spark), cached(spans) as new_spans:
            earliest_day = new_spans.select(
                epoch_day(F.min("start") - self.max_gap_ms)
            ).first()[0]
            if earliest_day is None:
                return
            affected_days = [day for day in self.sessions.days() if day >= earliest_day]
            merged = merge_spans(
                new_spans.unionByName(self.sessions.read(affected_days)),
                _USER_APP_KEY,
                self.max_gap_ms,
            )
            self.sessions.commit(batch_id, merged, replacing=affected_days)

    def result(self) -> DataFrame:
        start, end = F.col("start"), F.col("end")
        return self.sessions.read().select(
            *_USER_APP_KEY,
            start.alias("start_time"),
            end.alias("end_time"),
            (end - start).alias("stay_ms"),
            "events",
        )
