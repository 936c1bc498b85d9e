"""Daily usage counts from incoming raw logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.operators.extract import events_as_usage
from ebbtide.operators.quality import has_valid_usage_day
from ebbtide.session import small_scan_tasks
from ebbtide.sources.batch_table import MAX_FOLDERS, BatchTable
from ebbtide.sources.day_folders import MicroBatch
from ebbtide.sources.schemas import DAILY_USAGE
from ebbtide.streaming.job import StreamJob


class DailyUsageStream(StreamJob):
    """Counts events by event date, no matter how late they arrive.

    To avoid rewriting a whole day for a few late events, each batch appends partial counts that are summed
    on read. A day is compacted once it spans `max_folders` directories. Incorrect clocks can produce
    arbitrary dates, so those counts share one partition instead of creating one per date.
    """

    SCHEMA = StructType(list(DAILY_USAGE)).add("filed_under", "date")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        app_keys: Sequence[str],
        max_folders: int = MAX_FOLDERS,
    ):
        super().__init__(spark, root)
        self.app_keys = app_keys
        self.max_folders = max_folders
        self.usage = BatchTable(
            spark, f"{root}/usage", self.SCHEMA, day=F.col("filed_under")
        )

    def apply(self, batch_id: int, raw_batch: MicroBatch) -> None:
        partition_day = F.when(has_valid_usage_day(), F.col("receive_day"))
        usage = (
            events_as_usage(raw_batch.rows, self.app_keys)
            .withColumn("filed_under", partition_day)
            .drop("log_day")
        )
        with small_scan_tasks(self.spark):
            self.usage.append(batch_id, usage, _sum_usage, self.max_folders)

    def result(self) -> DataFrame:
        """Return the stored counts summed by key.

        A key has at most one row per directory, and most have just one overall. With groupBy, each scan task would
        buffer its whole input for almost no map-side reduction, so a window sums the rows after the shuffle instead.
        """
        usage = self.usage.read().drop("filed_under")
        key_window = Window.partitionBy(*usage.drop("freq").columns).orderBy("freq")
        total_freq = F.sum("freq").over(
            key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        ranked = usage.withColumns(
            {"freq": total_freq, "number": F.row_number().over(key_window)}
        )
        return ranked.filter(F.col("number") == 1).drop("number")


def _sum_usage(usage: DataFrame) -> DataFrame:
    return usage.groupBy(*usage.drop("freq").columns).agg(F.sum("freq").alias("freq"))
