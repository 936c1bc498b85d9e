"""Extract job that aggregates raw logs into daily usage partitions."""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.days import UTC, Day, DayRange
from ebbtide.operators.extract import daily_usage, usage_totals
from ebbtide.session import small_scan_tasks
from ebbtide.sources.day_folders import DayFolders, RawLogFolders
from ebbtide.sources.scratch import materialize_to_parquet
from ebbtide.sources.sinks import new_run_id
from ebbtide.sources.tables import create_small_table

log = logging.getLogger(__name__)

# Completion marker, written last to each day's partition. It identifies the attempt that completed the day.
ATTEMPT_RECORD = "_ATTEMPT"


@dataclass(frozen=True)
class Attempt:
    """One run of the extract job. Its `number` is 1, or one more than that of the latest attempt it resumes."""

    number: int
    run_id: str
    app_keys: list[str]
    zone: str

    def can_keep(self, previous: "Attempt | None") -> bool:
        """Return whether a previous attempt used the same apps and time zone, so its output can be reused."""
        return previous is not None and (previous.app_keys, previous.zone) == (
            self.app_keys,
            self.zone,
        )


def extract_days(
    spark: SparkSession,
    raw_root: str,
    store: str | DayFolders,
    start_day: Day,
    end_day: Day,
    app_keys: Sequence[str],
    resume: bool = False,
    zone: str = UTC,
    days_per_job: int = 31,
) -> list[date]:
    """Extract `start_day` through `end_day` (yyyy/MM/dd) into the store and return the days written.

    Each day's partition is fully overwritten; others are untouched. Timestamps are converted to dates in time zone `zone`.
    With `resume`, days that a previous attempt completed for the same apps and time zone are skipped.
    An interruption loses at most `days_per_job` days of work.
    """
    raw = RawLogFolders(spark, raw_root)
    store = DayFolders(spark, store) if isinstance(store, str) else store
    days = DayRange.of(start_day, end_day)
    store.finish_pending()
    completed = get_completed_attempts(store, days) if resume else {}
    attempt_number = (
        max((previous.number for previous in completed.values()), default=0) + 1
    )
    attempt = Attempt(attempt_number, new_run_id(), sorted(set(app_keys)), zone)
    pending = [day for day in days if not attempt.can_keep(completed.get(day))]
    raw.require(pending)
    batches = [
        pending[start : start + days_per_job]
        for start in range(0, len(pending), days_per_job)
    ]
    # Validate every input schema before writing the first day.
    events_by_batch = [raw.read(batch) for batch in batches]

    def record_attempt(day: date) -> None:
        store.files.publish_text(
            f"{store.path(day)}/{ATTEMPT_RECORD}", json.dumps(asdict(attempt))
        )

    for batch, events in zip(batches, events_by_batch):
        # Without the rebalance, every aggregation task would write a small file to every day's partition.
        usage = daily_usage(events, app_keys, zone).hint(
            "rebalance", "log_day", "app_key"
        )
        # Keep scan tasks small: each holds a count in memory for every distinct event it reads.
        with small_scan_tasks(spark):
            store.write(usage, batch, on_complete=record_attempt)
        log.info("attempt %d extracted %s to %s", attempt_number, batch[0], batch[-1])
    return pending


def get_completed_attempts(
    store: DayFolders, days: Iterable[date]
) -> dict[date, Attempt]:
    """Map each fully extracted day to the attempt that completed it."""
    fs = store.files
    marker_paths = {day: f"{store.path(day)}/{ATTEMPT_RECORD}" for day in days}
    return {
        day: Attempt(**json.loads(fs.read_text(path)))
        for day, path in marker_paths.items()
        if fs.exists(path)
    }


def get_extract_status(store: DayFolders, days: DayRange) -> DataFrame:
    """Return each day's completed attempt number (null if incomplete), row count and event count."""
    attempt_numbers = {
        day: attempt.number
        for day, attempt in get_completed_attempts(store, days).items()
    }
    status = create_small_table(
        store.spark,
        [(day, attempt_numbers.get(day)) for day in days],
        "log_day date, attempt int",
    )
    by_day = store.scan(attempt_numbers).groupBy("log_day")
    daily_counts = by_day.agg(
        F.count("*").alias("row_count"), F.sum("freq").alias("freq_sum")
    )
    return status.join(daily_counts, "log_day", "left").fillna(
        0, ["row_count", "freq_sum"]
    )


def compute_store_totals(store: DayFolders, group_keys: Sequence[str]) -> DataFrame:
    """Compute `usage_totals` over all complete days, using small tasks because each holds its distinct users in memory."""
    with small_scan_tasks(store.spark):
        return materialize_to_parquet(
            usage_totals(store.scan(store.days()), group_keys), "store-totals"
        )
