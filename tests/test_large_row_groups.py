"""Spark reads a Parquet row group in one task, so partitioned writes must split large row groups before sorting."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ebbtide.queries.catalogue import get_standard_queries
from ebbtide.sources.day_folders import DayFolders
from ebbtide.sources.sinks import write_partitioned
from tests.builders import day
from tests.compare import assert_rows, get_parquet_mtimes
from tests.messy_tables import write_messy_tables

GROUP_ROWS, TASK_ROWS = 30_000, 10_000

# Synthetic padding that produces a large file from relatively few rows.
LONG_ID = "x" * 500


def write_single_row_group(table: pa.Table, path) -> None:
    pq.write_table(
        table, path, row_group_size=len(table), compression="none", use_dictionary=False
    )


def assert_row_group_was_split(output_dir: str) -> None:
    assert (
        TASK_ROWS / 2
        < max(
            pq.read_metadata(path).num_rows for path in get_parquet_mtimes(output_dir)
        )
        <= TASK_ROWS
    )


def compute_count_and_checksum(df, *columns: str):
    return df.select(F.count("*"), F.sum(F.hash(*columns)))


@pytest.fixture(scope="module")
def one_group_dir(tmp_path_factory) -> str:
    """Write the test tables, padding two with duplicates of a synthetic row to form one large row group each."""
    data_dir = tmp_path_factory.mktemp("one-group")
    write_messy_tables(data_dir)
    for name in ("raw_log", "daily_activity"):
        path = data_dir / f"{name}.parquet"
        table = pq.read_table(path)
        padding = pa.Table.from_pylist(
            [table[:1].to_pylist()[0] | {"tdid": LONG_ID}] * GROUP_ROWS, table.schema
        )
        write_single_row_group(pa.concat_tables([table, padding]), path)
    return str(data_dir)


@pytest.fixture(autouse=True)
def scratch(tmp_path, monkeypatch) -> str:
    """Set up the scratch directory for queries and scale the per-task row limit down to the test data."""
    monkeypatch.setattr("ebbtide.sources.sinks.MAX_SORTED_ROWS", TASK_ROWS)
    monkeypatch.setattr(
        "ebbtide.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    return str(tmp_path)


@pytest.fixture(scope="module")
def numbers(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("numbers") / "numbers.parquet"
    write_single_row_group(
        pa.table(
            {
                "n": [*range(GROUP_ROWS - 3), 0, None, None],
                "tdid": [LONG_ID] * GROUP_ROWS,
            }
        ),
        path,
    )
    return spark.read.parquet(str(path)).withColumn(
        "folder", (F.col("n") % 100 == 0).cast("int")
    )


def test_row_group_split_preserves_all_rows_including_duplicates_and_nulls(
    spark, root, numbers
):
    write_partitioned(numbers, f"{root}/out", "folder")
    written_df = spark.read.parquet(f"{root}/out")
    assert written_df.columns == numbers.columns
    assert_rows(
        compute_count_and_checksum(written_df, "n", "folder"),
        compute_count_and_checksum(numbers, "n", "folder"),
    )
    assert_row_group_was_split(f"{root}/out")


def test_row_group_split_preserves_partition_date_from_path(spark, root, numbers):
    source, target = (
        DayFolders(spark, f"{root}/{name}", numbers.schema)
        for name in ("source", "copy")
    )
    writer = numbers.write.option("parquet.enable.dictionary", False)
    writer.parquet(source.path(day(0)), compression="none")
    assert target.write(source.read([day(0)])) == [day(0)]
    expected_df = numbers.withColumn("log_day", F.lit(day(0)))
    assert_rows(
        compute_count_and_checksum(target.read([day(0)]), "n", "log_day"),
        compute_count_and_checksum(expected_df, "n", "log_day"),
    )
    assert_row_group_was_split(target.root)


def test_writes_all_rows_when_file_metadata_is_unavailable(spark, root, numbers):
    mapped_df = numbers.mapInArrow(lambda batches: batches, numbers.schema)
    for name, df in {"union": numbers.union(numbers), "mapped": mapped_df}.items():
        write_partitioned(df, f"{root}/{name}", "folder")
        assert_rows(
            compute_count_and_checksum(
                spark.read.parquet(f"{root}/{name}"), "n", "folder"
            ),
            compute_count_and_checksum(df, "n", "folder"),
        )


@pytest.mark.parametrize(
    "name",
    [
        "extract_daily_job",
        "extract_rerun_overwrite",
        "raw_log_to_churn_model",
        "stream_daily_extract",
        "stream_hourly_activity",
        "stream_usage_sessions",
    ],
)
def test_large_row_group_is_written_by_multiple_tasks(
    spark, one_group_dir, scratch, name
):
    get_standard_queries()[name](spark, one_group_dir)
    assert_row_group_was_split(scratch)
