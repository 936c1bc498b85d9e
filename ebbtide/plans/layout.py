"""Input and output locations for the batch jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.days import Day, day_folder
from ebbtide.operators.features import FEATURE_COLUMNS
from ebbtide.sources.day_folders import DayFolders, DaySource
from ebbtide.sources.schemas import require_columns, normalize_column_names

# The daily usage store: the root path of its day partitions, or any `DaySource`.
Store = str | DaySource


def open_store(spark: SparkSession, store: Store) -> DaySource:
    return DayFolders(spark, store) if isinstance(store, str) else store


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved feature table, accepting snake_case or camelCase column names."""
    return normalize_column_names(spark.read.parquet(path), FEATURE_COLUMNS)


@dataclass(frozen=True)
class ReportTables:
    """Paths to the session and crash report Parquet tables, which should be partitioned by `log_day`."""

    sessions: str
    crashes: str

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read both tables with a fresh file listing and check their required columns."""
        sessions = spark.read.parquet(self.sessions)
        crashes = spark.read.parquet(self.crashes)
        require_columns(
            sessions,
            ["session_id", "tdid", "app_key", "stay_seconds", "log_day"],
            self.sessions,
        )
        require_columns(
            crashes, ["report_id", "tdid", "app_key", "log_day"], self.crashes
        )
        return sessions, crashes


@dataclass(frozen=True)
class OutputPaths:
    """Directory layout under an output root."""

    root: str

    def features(self, watch_day: Day, period: int, kind: str = "action") -> str:
        return f"{self.root}/features/{kind}/{day_folder(watch_day)}-{period}"

    def results(self, kind: str) -> str:
        return f"{self.root}/results/{kind}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def forest(self, run_id: str) -> str:
        return f"{self.root}/forests/{run_id}"

    def predictions(self, run_id: str) -> str:
        return f"{self.root}/predictions/{run_id}"

    def by_day(self, table: str) -> str:
        """Return the root path of a table partitioned by watch day or install day: labels, snapshots or scores."""
        return f"{self.root}/{table}"
