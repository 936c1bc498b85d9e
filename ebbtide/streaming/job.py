"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.sources.day_folders import MicroBatch, FolderStream


class StreamJob(ABC):
    """A streaming job whose tables and checkpoint are all stored under one `root`.

    On restart, Spark replays the unfinished batch with the same id and input. Each table skips batch ids
    it has already committed, so a new job on the same root neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def apply(self, batch_id: int, *batches: MicroBatch) -> None:
        """Merge one batch into the tables. Receives one possibly empty `MicroBatch` per input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the tables."""

    def start(self, *streams: FolderStream, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'. By default, process available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            notifications_by_stream: list[list[str]] = [[] for _ in streams]
            for notification, index in batch_df.collect():
                notifications_by_stream[index].append(notification)
            self.apply(
                batch_id,
                *[
                    stream.fetch(notifications)
                    for stream, notifications in zip(streams, notifications_by_stream)
                ],
            )

        tagged_streams = [
            stream.notices.withColumn("input", F.lit(index))
            for index, stream in enumerate(streams)
        ]
        writer = reduce(DataFrame.union, tagged_streams).writeStream.foreachBatch(
            process_batch
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.root}/progress").start()

    def catch_up(self, *streams: FolderStream) -> None:
        """Process all data that has arrived since the last run, then return."""
        self.start(*streams).awaitTermination()
