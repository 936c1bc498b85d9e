"""Tests that large files are split across tasks, because each task that writes day partitions sorts all its rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ebbtide.queries.catalogue import get_standard_queries
from tests.compare import get_parquet_mtimes
from tests.messy_tables import write_messy_tables

FILLER_ROWS = 100_000


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    """Write the test tables, padding a single day in two of them with 40 MB of rows that have a long synthetic ID."""
    data_dir = tmp_path_factory.mktemp("bulky")
    write_messy_tables(data_dir)
    for name in ("raw_log", "daily_activity"):
        path = data_dir / f"{name}.parquet"
        table = pq.read_table(path)
        filler = pa.Table.from_pylist(
            [table[:1].to_pylist()[0] | {"tdid": "x" * 400}] * FILLER_ROWS, table.schema
        )
        write_options = {
            "row_group_size": 2000,
            "compression": "none",
            "use_dictionary": False,
        }
        pq.write_table(pa.concat_tables([table, filler]), path, **write_options)
    return str(data_dir)


@pytest.fixture
def rows_of_largest_file(spark, tmp_path, bulky_dir, set_conf, monkeypatch):
    """Return a function that runs a query on the padded tables and returns the row count of its largest output file."""
    monkeypatch.setattr(
        "ebbtide.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    # This file open cost makes Spark use the same split size as it would for a large table.
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": f"{2**27}b",
            "spark.sql.files.openCostInBytes": f"{2**27}b",
        }
    )

    def get_max_rows_per_file(query) -> int:
        query(spark, bulky_dir)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == f"{2**27}b"
        return max(
            pq.read_metadata(path).num_rows
            for path in get_parquet_mtimes(str(tmp_path))
        )

    return get_max_rows_per_file


@pytest.mark.parametrize(
    "name",
    [
        "raw_log_quarantine",
        "extract_daily_job",
        "extract_rerun_overwrite",
        "raw_log_to_churn_model",
        "stream_daily_extract",
        "stream_hourly_activity",
        "stream_usage_sessions",
    ],
)
def test_large_file_is_split_across_write_tasks(rows_of_largest_file, name):
    assert (
        FILLER_ROWS / 10
        < rows_of_largest_file(get_standard_queries()[name])
        < FILLER_ROWS / 2
    )
