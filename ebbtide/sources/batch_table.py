"""A Parquet table with exactly-once batch commits."""

import json
from collections.abc import Callable, Iterable
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.errors import ConcurrentWriteError
from ebbtide.sources.files import HadoopFileSystem
from ebbtide.sources.scratch import cached
from ebbtide.sources.sinks import COMPRESSION, write_partitioned
from ebbtide.sources.tables import create_small_table

# Partition for rows with a null day. Also the only partition of a table that is not partitioned by day.
NULL_DAY_PARTITION = "none"

MAX_FOLDERS = 8

Partition = date | str

# Reduces a DataFrame with the table's schema to one row per key.
Combine = Callable[[DataFrame], DataFrame]


class BatchTable:
    """A single-writer table, optionally partitioned by day and updated one batch at a time.

    Plain Parquet cannot be updated in place, and overwriting a table from its own data loses rows if
    the job fails midway. Each batch therefore writes its changed partitions to a new folder, then publishes
    a commit file recording the batch ID and every partition's current folders. Readers see the previous
    snapshot until that file exists; after that, replaying the same batch is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        day: Column | None = None,
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._by_day = day is not None
        self._partition = (
            F.lit(NULL_DAY_PARTITION)
            if day is None
            else F.coalesce(day.cast("string"), F.lit(NULL_DAY_PARTITION))
        )
        self._files = HadoopFileSystem(spark, root)
        self._superseded: list[str] = []

        commits = [
            name
            for name in self._files.names(f"{root}/_commits")
            if name.endswith(".json")
        ]
        self._batches = {
            unquote(name.removesuffix(".json").partition("-")[2]) for name in commits
        }
        manifest = (
            json.loads(self._files.read_text(f"{root}/_commits/{commits[-1]}"))
            if commits
            else {}
        )
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self.as_of: date | None = (
            date.fromisoformat(manifest["as_of"]) if manifest.get("as_of") else None
        )

    def has_applied(self, batch_id: int | str) -> bool:
        return str(batch_id) in self._batches

    def days(self) -> list[date]:
        return [
            date.fromisoformat(name)
            for name in sorted(self._folders)
            if name != NULL_DAY_PARTITION
        ]

    def last_written(self) -> list[Partition]:
        """Return the partitions that the latest batch added rows to."""
        prefix = _format_batch_number(len(self._batches) - 1)
        return [
            name
            for name, folders in self._folders.items()
            if folders[-1].startswith(prefix)
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self._scan(
            [
                folder
                for name in self._stored(partitions)
                for folder in self._folders[name]
            ]
        )

    def read_last_written(self) -> DataFrame:
        """Read the rows written by the latest batch."""
        return self._scan([self._folders[name][-1] for name in self.last_written()])

    def written_earlier(self) -> list[Partition]:
        """Return the partitions containing rows written before the latest batch."""
        prefix = _format_batch_number(len(self._batches) - 1)
        return [
            name
            for name, folders in self._folders.items()
            if not folders[0].startswith(prefix)
        ]

    def read_written_earlier(self) -> DataFrame:
        """Read all rows except those written by the latest batch."""
        prefix = _format_batch_number(len(self._batches) - 1)
        return self._scan(
            [
                path
                for paths in self._folders.values()
                for path in paths
                if not path.startswith(prefix)
            ]
        )

    def last_replaced(self) -> tuple[list[Partition], DataFrame]:
        """Return the partitions dropped by the latest batch and their rows, readable until the next batch."""
        commits = [
            name
            for name in self._files.names(f"{self.root}/_commits")
            if name.endswith(".json")
        ]
        commits = commits[: max(len(self._batches) - 1, 0)]
        previous_folders = (
            json.loads(self._files.read_text(f"{self.root}/_commits/{commits[-1]}"))[
                "folders"
            ]
            if commits
            else {}
        )
        dropped = [
            name
            for name, folders in previous_folders.items()
            if folders[0] not in self._folders.get(name, [])
        ]
        return dropped, self._scan(
            [folder for name in dropped for folder in previous_folders[name]]
        )

    def commit(
        self,
        batch_id: int | str,
        df: DataFrame,
        replacing: Iterable[Partition] | None = None,
        as_of: date | None = None,
        gathered: bool = False,
    ) -> None:
        """Drop the partitions in `replacing` (default: all) and add `df`, unless the batch is already committed.

        `as_of` records, in the same commit, the day through which the table is up to date. Set `gathered` to skip
        the shuffle when `df` is already clustered by day, for example when it was read from day folders.
        """
        if self.has_applied(batch_id):
            return
        batch_number = _format_batch_number(len(self._batches))
        replaced = self._stored(replacing)
        folders = {
            name: list(paths)
            for name, paths in self._folders.items()
            if name not in replaced
        }
        for name, folder in self._write(df, batch_number, gathered).items():
            folders.setdefault(name, []).append(folder)

        if self._files.any_match(f"{self.root}/_commits/{batch_number}-*.json"):
            raise ConcurrentWriteError(
                f"another job has changed {self.root}; batch {batch_id} was not applied"
            )
        as_of = as_of or self.as_of
        manifest = json.dumps(
            {"folders": folders, "as_of": as_of and as_of.isoformat()}
        )
        self._files.publish_text(
            f"{self.root}/_commits/{batch_number}-{quote(str(batch_id), safe='')}.json",
            manifest,
        )

        # Retain replaced folders for one more batch so that in-flight reads can finish.
        for folder in self._superseded:
            self._files.discard_if_own(f"{self.root}/{folder}")
        self._superseded = [
            folder for name in replaced for folder in self._folders[name]
        ]
        self._batches.add(str(batch_id))
        self._folders, self.as_of = folders, as_of

    def append(
        self,
        batch_id: int | str,
        df: DataFrame,
        combine: Combine,
        max_folders: int = MAX_FOLDERS,
    ) -> None:
        """Append rows without rewriting their partitions, so readers must also apply `combine` (merge-on-read).

        Partitions that already span at least `max_folders` folders are compacted into one folder each.
        """
        to_compact = [
            name
            for name, folders in self._folders.items()
            if len(folders) >= max_folders
        ]
        self.commit(
            batch_id,
            combine(df.unionByName(self.read(to_compact))),
            replacing=to_compact,
        )

    def upsert(self, batch_id: int | str, df: DataFrame, combine: Combine) -> None:
        """Merge `df` into the table, rewriting the affected partitions with one row per key."""
        if self.has_applied(batch_id):
            return
        if not self._folders:
            self.commit(batch_id, combine(df))
            return
        with cached(combine(df)) as changes:
            affected = self._stored(
                row[0] for row in changes.select(self._partition).distinct().collect()
            )
            self.commit(
                batch_id,
                (
                    combine(self.read(affected).unionByName(changes))
                    if affected
                    else changes
                ),
                affected,
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders for the table owner's retention job. Only call this while no batch is running."""
        referenced = {
            folder for folders in self._folders.values() for folder in folders
        }
        return [
            f"{self.root}/{version}/part={name}"
            for version in self._files.names(self.root)
            if version[0].isdigit()
            for name in self._files.partition_values(f"{self.root}/{version}", "part")
            if f"{version}/part={name}" not in referenced
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_small_table(self.spark, [], self.schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(
        self, df: DataFrame, batch_number: str, gathered: bool
    ) -> dict[str, str]:
        """Write `df` to an uncommitted version folder and return each partition's path relative to the root."""
        version_path = self._files.new_folder(self.root, batch_number)
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        if self._by_day:
            output_df = df.select(*columns, self._partition.alias("part"))
            write_partitioned(
                output_df if gathered else _rebalance_by_day(output_df),
                version_path,
                "part",
            )
        else:
            df.select(*columns).write.parquet(
                f"{version_path}/part={NULL_DAY_PARTITION}", compression=COMPRESSION
            )
        version = version_path.rpartition("/")[2]
        return {
            name: f"{version}/part={name}"
            for name in self._files.partition_values(version_path, "part")
        }

    def _stored(self, partitions: Iterable[Partition] | None) -> list[str]:
        if partitions is None:
            return sorted(self._folders)
        return sorted(self._folders.keys() & set(map(str, partitions)))


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by day to avoid writing a small file per task in every partition.

    Spark splits large partitions by size. Rows with a null day can make up most of a table, so they are salted.
    """
    salt = F.when(F.col("part") == NULL_DAY_PARTITION, F.hash(*df.columns))
    return (
        df.withColumn("spread", salt).hint("rebalance", "part", "spread").drop("spread")
    )


def _format_batch_number(batch_index: int) -> str:
    """Zero-pad the batch index so that file names sort in commit order."""
    return f"{batch_index:010d}"
