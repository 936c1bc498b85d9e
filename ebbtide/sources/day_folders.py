"""Daily data stored as Parquet partitions under `root/yyyy/MM/dd`, or as a table with a `log_day` column."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ebbtide.concurrency import map_concurrently
from ebbtide.errors import MissingDayError
from ebbtide.functions.days import FOLDER_PATTERN, day_folder, parse_day
from ebbtide.sources.files import HadoopFileSystem, is_visible
from ebbtide.sources.schemas import (
    DAILY_USAGE,
    RAW_EVENT,
    SCORE,
    alias_to_declared_names,
    resolve_stored_schema,
)
from ebbtide.sources.sinks import new_run_id, write_partitioned
from ebbtide.sources.tables import create_small_table

COMPLETE_MARKER = "_SUCCESS"

# Folders under the root for fully written partitions awaiting publication, replaced versions and completion records.
PENDING = "_pending"
REPLACED = "_replaced"
COMPLETED = "_completed"

# Limit micro-batch size when processing a backlog, so that an interruption loses at most one batch of work.
MAX_BATCH_BYTES = 2**40
MAX_BATCH_DAYS = 31

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class DaySource(Protocol):
    """A data source that can be read by day."""

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the given days, including `log_day`. Raise MissingDayError if a required day is missing."""


def _raise_if_days_missing(missing: list[date], source: str) -> None:
    if missing:
        raise MissingDayError(
            f"{source} has no complete data for {', '.join(map(day_folder, missing))}"
        )


class DayTable:
    """A `DaySource` backed by a flat or catalog table. A day with no rows is treated as missing.

    Every requested day must be present, unless `required` limits the check to specific days.
    """

    def __init__(self, df: DataFrame, required: Iterable[date] | None = None):
        self.rows = df
        self.required = None if required is None else set(required)

    def read(self, days: Iterable[date]) -> DataFrame:
        days = list(days)
        required = [
            day for day in days if self.required is None or day in self.required
        ]
        if required:
            present = {
                row.log_day
                for row in self._of(required).select("log_day").distinct().collect()
            }
            _raise_if_days_missing(
                [day for day in required if day not in present], "the table"
            )
        return self._of(days)

    def _of(self, days: list[date]) -> DataFrame:
        return self.rows.filter(F.col("log_day").isin(days))


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch from `source`, with its `rows` and the `days` that they fully overwrite."""

    source: DayFolders
    rows: DataFrame
    days: list[date]


@dataclass(frozen=True)
class FolderStream:
    """A streaming DataFrame of change notification strings, and a function that loads the data for a batch of them."""

    notices: DataFrame
    fetch: Callable[[list[str]], MicroBatch]


class DayFolders:
    """Daily Parquet partitions under `root/yyyy/MM/dd`, using the daily usage schema by default.

    A date range is read in one scan and written in one job. The day is derived from the file path rather than
    stored in the files. A partition is complete once it contains a `_SUCCESS` marker, so a partial write is
    never mistaken for user inactivity.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType = DAILY_USAGE,
        day_column: str = "log_day",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.day_column = day_column
        self.files = HadoopFileSystem(spark, self.root)

    def path(self, day: date) -> str:
        return f"{self.root}/{day_folder(day)}"

    def is_complete(self, day: date) -> bool:
        return self.files.exists(f"{self.path(day)}/{COMPLETE_MARKER}")

    def days(self) -> list[date]:
        """Return all complete days in ascending order."""
        folders = [""]
        for _ in FOLDER_PATTERN.split("/"):
            children = (
                (parent, name)
                for parent in folders
                for name in self.files.names(self.root + parent)
            )
            folders = [
                f"{parent}/{name}" for parent, name in children if name.isdigit()
            ]
        return [
            day
            for day in (parse_day(folder[1:]) for folder in folders)
            if self.is_complete(day)
        ]

    def require(self, days: Iterable[date]) -> None:
        _raise_if_days_missing(
            [day for day in days if not self.is_complete(day)], self.root
        )

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the given days, validating that each partition is complete and matches the declared schema."""
        days = list(days)
        self.require(days)
        return self._checked_scan(
            {folder: [folder] for day in days for folder in self._deliveries(day)}
        )

    def scan(self, days: Iterable[date]) -> DataFrame:
        """Read the given days without validation. Intended for partitions that the caller has just written."""
        return self._scan([self.path(day) for day in days], self.schema)

    def stream(self, max_batch_days: int = MAX_BATCH_DAYS) -> FolderStream:
        """Stream each partition when it is complete, and again whenever it is overwritten.

        The stream reads completion records written by `publish`. Records for externally written days are backfilled here.
        """
        self.files.make_folder(f"{self.root}/{COMPLETED}")
        map_concurrently(self.spark, self._record_completion, self.days())
        records = (
            self._stream_reader()
            .option("maxFilesPerTrigger", max_batch_days)
            .text(f"{self.root}/{COMPLETED}")
        )

        def load_batch(notifications: list[str]) -> MicroBatch:
            # A partition that is being overwritten can be skipped, as it will trigger another notification.
            days = sorted(filter(self.is_complete, set(map(parse_day, notifications))))
            return MicroBatch(self, self.read(days), days)

        return FolderStream(records, load_batch)

    def write(
        self,
        df: DataFrame,
        days: Iterable[date] | None = None,
        on_complete: Callable[[date], None] | None = None,
    ) -> list[date]:
        """Overwrite the partitions for `days` (default: the days in `df`) and return those days.

        All rows are written to a staging folder before any existing partition is modified. A listed day
        with no rows becomes an empty partition marked as complete.
        """
        self.finish_pending()
        with self.files.staging(self.root) as staging_path:
            self._stage(df, staging_path)
            staged_days = map(
                parse_day, self.files.partition_values(staging_path, self.day_column)
            )
            days = list(staged_days if days is None else days)

            def publish_day(day: date) -> None:
                self.publish(f"{staging_path}/{self.day_column}={day}", day)
                if on_complete:
                    on_complete(day)

            map_concurrently(self.spark, publish_day, days)
        return days

    def publish(self, staged_path: str, day: date) -> None:
        """Publish a staged folder as the day's partition using renames. Any old version is archived in `_replaced`.

        If interrupted, either the old partition is unchanged or `finish_pending` can recover the new one from `_pending`.
        """
        if not self.files.exists(staged_path):
            create_small_table(self.spark, [], self.schema).write.parquet(staged_path)
        self._seal(staged_path)
        pending_name = f"{day}_{new_run_id()}"
        self.files.move(staged_path, f"{self.root}/{PENDING}/{pending_name}")
        self._go_live(pending_name)

    def finish_pending(self) -> None:
        """Publish fully written partitions left pending by an interrupted run, oldest first."""
        for name in self.files.names(f"{self.root}/{PENDING}"):
            self._go_live(name)

    def _go_live(self, pending_name: str) -> None:
        day = parse_day(pending_name.partition("_")[0])
        if self.files.exists(self.path(day)):
            self.files.move(
                self.path(day), f"{self.root}/{REPLACED}/{day}_{new_run_id()}"
            )
        self.files.move(f"{self.root}/{PENDING}/{pending_name}", self.path(day))
        self._record_completion(day)

    def _record_completion(self, day: date) -> None:
        """Write one completion record per partition version, identified by its file names (unique to each write)."""
        file_names = "/".join(filter(is_visible, self.files.names(self.path(day))))
        record_path = f"{self.root}/{COMPLETED}/{day}_{hashlib.sha256(file_names.encode()).hexdigest()[:16]}"
        try:
            if not self.files.exists(record_path):
                self.files.publish_text(record_path, day.isoformat())
        except OSError:
            # A stream that is starting up may have written the same record concurrently.
            if not self.files.exists(record_path):
                raise

    def _stage(self, df: DataFrame, staging_path: str) -> None:
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        write_partitioned(
            df.select(*columns, self.day_column), staging_path, self.day_column
        )

    def _seal(self, staged_path: str) -> None:
        self.files.write_text(f"{staged_path}/{COMPLETE_MARKER}")

    def _deliveries(self, day: date) -> list[str]:
        """Return the day's independently written folders, whose schemas may differ."""
        return [self.path(day)]

    def _checked_scan(self, deliveries: dict[str, list[str]]) -> DataFrame:
        """Validate each delivery's schema and read its paths, using one scan per distinct schema."""
        footers = map_concurrently(
            self.spark,
            lambda paths: self.files.parquet_schema(paths[0]),
            deliveries.values(),
        )
        schema_groups: dict[str, tuple[list[str], StructType]] = {}
        for (delivery, paths), footer in zip(deliveries.items(), footers):
            if footer is None:
                continue
            if footer not in schema_groups:
                actual_schema = self.spark.read.parquet(
                    paths[0], recursiveFileLookup=True
                ).schema
                schema_groups[footer] = [], resolve_stored_schema(
                    self.schema, actual_schema, delivery
                )
            schema_groups[footer][0].extend(paths)
        scans = [
            self._scan(paths, stored_schema)
            for paths, stored_schema in schema_groups.values()
        ]
        return reduce(DataFrame.unionByName, scans) if scans else self.scan([])

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            null_metadata = F.lit(None).cast("struct<file_path: string>")
            return self._with_day(
                create_small_table(self.spark, [], schema).withColumn(
                    "_metadata", null_metadata
                ),
                schema,
            )
        return self._with_day(
            self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True),
            schema,
        )

    def _stream_reader(self) -> DataStreamReader:
        # The default `maxFileAge` would skip late-arriving files that keep an old modification time.
        return self.spark.readStream.option("maxFileAge", "36500d")

    def _path_columns(self) -> dict:
        date_start_pos = len(self.files.uri(self.root)) + 2
        folder = F.substring("_metadata.file_path", date_start_pos, len(FOLDER_PATTERN))
        return {self.day_column: F.replace(folder, F.lit("/"), F.lit("-")).cast("date")}

    def _with_day(self, df: DataFrame, stored_schema: StructType) -> DataFrame:
        path_columns = [
            column.alias(name) for name, column in self._path_columns().items()
        ]
        return df.select(
            *alias_to_declared_names(self.schema, stored_schema), *path_columns
        )


class _SubpartitionedDayFolders(DayFolders):
    """Daily partitions split into sub-folders, with the sub-folder name exposed as an additional column."""

    sub_folder_column: str

    def _seal(self, staged_path: str) -> None:
        """Rename the `column=value` sub-folders created by a partitioned write to `value`."""
        for name in self.files.names(staged_path):
            _, is_partition, value = name.partition("=")
            if is_partition and is_visible(value):
                self.files.move(f"{staged_path}/{name}", f"{staged_path}/{value}")

    def _path_columns(self) -> dict:
        sub_folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        return {**super()._path_columns(), self.sub_folder_column: sub_folder}


class RawLogFolders(_SubpartitionedDayFolders):
    """Nested raw events in `root/yyyy/MM/dd/<sub_dir>`, one sub-folder per delivery.

    Collectors write no success marker, so a day is considered complete as soon as it contains a delivery.
    """

    sub_folder_column = "sub_dir"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, RAW_EVENT)

    def is_complete(self, day: date) -> bool:
        return bool(self._deliveries(day))

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> FolderStream:
        """Stream each existing and new file once, validating delivery schemas before reading each batch.

        The latest day is validated at startup to fail fast on a wrong folder. Batches are append-only.
        """
        self.files.make_folder(self.root)
        self.read(self.days()[-1:])
        reader = self._stream_reader().options(
            maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True
        )

        def load_batch(paths: list[str]) -> MicroBatch:
            deliveries: dict[str, list[str]] = {}
            for path in paths:
                deliveries.setdefault(path.rpartition("/")[0], []).append(path)
            return MicroBatch(self, self._checked_scan(deliveries), [])

        return FolderStream(
            reader.load(self.root, "binaryFile", _FILE_LISTING_SCHEMA).select("path"),
            load_batch,
        )

    def _stage(self, df: DataFrame, staging_path: str) -> None:
        event_columns = alias_to_declared_names(
            self.schema, resolve_stored_schema(self.schema, df.schema, "the raw log")
        )
        write_partitioned(
            df.select(*event_columns, "log_day", "sub_dir"),
            staging_path,
            "log_day",
            "sub_dir",
        )

    def _deliveries(self, day: date) -> list[str]:
        return [
            f"{self.path(day)}/{name}"
            for name in self.files.names(self.path(day))
            if is_visible(name)
        ]

    def _record_completion(self, day: date) -> None:
        """Do nothing: the raw log stream discovers files directly and needs no completion records."""


class QuarantineFolders(_SubpartitionedDayFolders):
    """Rejected raw events in `root/yyyy/MM/dd/<verdict>`, with their source `sub_dir`."""

    sub_folder_column = "verdict"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, StructType(list(RAW_EVENT)).add("sub_dir", "string")
        )

    def _seal(self, staged_path: str) -> None:
        super()._seal(staged_path)
        self.files.write_text(f"{staged_path}/{COMPLETE_MARKER}")


class ScoreFolders(DayFolders):
    """Predictions from scoring runs, partitioned by watch day."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SCORE, "watch_day")


def replace_days(
    df: DataFrame, root: str, days: Iterable[date], day_column: str = "watch_day"
) -> DataFrame:
    """Overwrite the given days of a table partitioned by `day_column`, and read back the stored rows."""
    folders = DayFolders(df.sparkSession, root, df.drop(day_column).schema, day_column)
    return folders.scan(folders.write(df, days)).select(df.columns)
