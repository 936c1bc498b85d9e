"""Backfill a streaming job's tables by replaying historical data from unpartitioned tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbtide.sources.day_folders import DayFolders
from ebbtide.sources.scratch import new_scratch_folder
from ebbtide.streaming.job import StreamJob


@dataclass(frozen=True)
class ReplaySource:
    """Historical rows for one input, and a factory that creates its `DayFolders` from a session and root path."""

    rows: DataFrame
    folders: Callable[[SparkSession, str], DayFolders] = DayFolders


def replay(
    job_factory: Callable[[SparkSession, str], StreamJob],
    *sources: ReplaySource,
    num_chunks: int = 3,
) -> DataFrame:
    """Replay each source's daily partitions in order, in `num_chunks` chunks, and return the job's final result.

    As with scheduled runs, each chunk is processed by a new job instance that relies only on persisted state.
    """
    spark = sources[0].rows.sparkSession
    root = new_scratch_folder(spark, "replay")
    feeds = []
    for index, source in enumerate(sources):
        staging, landing = (
            source.folders(spark, f"{root}/{state}-{index}")
            for state in ("waiting", "inbox")
        )
        feeds.append((staging, landing, staging.write(source.rows)))

    for chunk_index in range(num_chunks):
        for staging, landing, days in feeds:
            chunk_size = math.ceil(len(days) / num_chunks)
            for day in days[chunk_index * chunk_size : (chunk_index + 1) * chunk_size]:
                landing.files.move(staging.path(day), landing.path(day))
        job = job_factory(spark, f"{root}/job")
        job.catch_up(*[landing.stream() for _, landing, _ in feeds])
    return job.result()
