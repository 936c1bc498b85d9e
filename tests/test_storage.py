"""Tests for day-partitioned storage, batch tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ebbtide.errors import (
    ConcurrentWriteError,
    EbbtideError,
    MissingDayError,
    SchemaError,
)
from ebbtide.sources.batch_table import BatchTable
from ebbtide.sources.day_folders import DayFolders, DayTable, RawLogFolders
from ebbtide.sources.files import HadoopFileSystem
from ebbtide.sources.scratch import new_scratch_folder, shared_folder
from ebbtide.sources.sinks import read_one_app, overwrite_table_by_app
from ebbtide.sources.tables import create_small_table
from tests.builders import day, days, event, make_raw_table, usage, make_usage_table
from tests.compare import assert_rows, get_parquet_mtimes


class TestDayFolders:
    def test_read_derives_log_day_from_partition_path(self, spark, root):
        store = DayFolders(spark, f"{root}/a root with 1999/01/01 and é/")
        usage_df = make_usage_table(
            spark, usage(on=-2, receive_day=None), usage(None), usage(""), usage("")
        )
        assert store.write(usage_df) == store.days() == list(days(-2, -1))
        assert get_parquet_mtimes(f"{store.root}/2024/03/03")
        assert_rows(store.read(days(-2, -1)), usage_df)

    def test_write_overwrites_only_specified_partitions(self, spark, root):
        store = DayFolders(spark, root)
        store.write(make_usage_table(spark, usage(on=-3), usage(on=-2), usage(on=-1)))
        mtimes_before = get_parquet_mtimes(store.path(day(-3)))
        store.write(make_usage_table(spark, usage("new", on=-2)), days(-2, -1))
        assert_rows(
            store.read(days(-3, -1)),
            make_usage_table(spark, usage(on=-3), usage("new", on=-2)),
        )
        assert get_parquet_mtimes(store.path(day(-3))) == mtimes_before

    def test_failed_write_preserves_existing_partition(self, spark, root):
        store = DayFolders(spark, root)
        usage_df = make_usage_table(spark, usage())
        store.write(usage_df)
        with pytest.raises(Exception, match="broken on purpose"):
            store.write(
                store.read([day(-1)]).withColumn(
                    "freq", F.raise_error("broken on purpose")
                )
            )
        assert_rows(store.read([day(-1)]), usage_df)

    def test_overwrite_triggers_no_extra_spark_jobs(self, spark, root):
        store = DayFolders(spark, root)
        df = make_usage_table(spark, *[usage(on=on) for on in range(5)])
        job_counts = []
        for attempt in ("first", "second"):
            spark.sparkContext.setJobGroup(f"{root}/{attempt}", attempt)
            store.write(df)
            job_counts.append(
                len(
                    spark.sparkContext.statusTracker().getJobIdsForGroup(
                        f"{root}/{attempt}"
                    )
                )
            )
        assert job_counts == [1, 1]

    @pytest.mark.parametrize(
        "fails_at, survivor",
        [("_pending", "old"), ("_replaced", "new"), ("/2024/03/", "new")],
    )
    def test_failed_publish_recovers_to_one_complete_version(
        self, spark, root, monkeypatch, fails_at, survivor
    ):
        def failing_move(fs, source, target, original_move=HadoopFileSystem.move):
            if fails_at in target:
                raise InterruptedError
            original_move(fs, source, target)

        store = DayFolders(spark, root)
        store.write(make_usage_table(spark, usage("old")))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopFileSystem, "move", failing_move)
            store.write(make_usage_table(spark, usage("new")))
        DayFolders(spark, root).write(make_usage_table(spark, usage(on=0)))
        assert_rows(store.read([day(-1)]), make_usage_table(spark, usage(survivor)))

    def test_error_lists_missing_and_incomplete_partitions(self, spark, root):
        store = DayFolders(spark, root)
        store.write(make_usage_table(spark, usage(on=-1)))
        no_marker_writer = make_usage_table(spark, usage()).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        no_marker_writer.parquet(store.path(day(-2)))
        with pytest.raises(MissingDayError, match="2024/03/01, 2024/03/02$"):
            store.read(days(-3, -1))

    def test_rejects_partition_with_missing_column(self, spark, root):
        store = DayFolders(spark, root)
        store.write(make_usage_table(spark, usage(on=-2)))
        make_usage_table(spark, usage()).drop("brand").write.parquet(
            store.path(day(-1))
        )
        with pytest.raises(SchemaError, match="2024/03/03 lacks the column brand"):
            store.read(days(-2, -1))

    def test_reads_legacy_camel_case_int_schema_alongside_current_schema(
        self, spark, root
    ):
        store = DayFolders(spark, root)
        store.write(make_usage_table(spark, usage(on=-1)))
        legacy_columns = "tdid appKey receiveTime platform installTime brand standardModel osStandardVersion freq"
        legacy_df = (
            make_usage_table(spark, usage(on=-2, freq=4))
            .drop("log_day")
            .withColumn("freq", F.col("freq").cast("int"))
        )
        legacy_df.toDF(*legacy_columns.split()).write.parquet(store.path(day(-2)))
        assert_rows(
            store.read(days(-2, -1)),
            make_usage_table(spark, usage(on=-1), usage(on=-2, freq=4)),
        )

    def test_day_table_validates_and_filters_requested_days(self, spark):
        usage_df = make_usage_table(spark, usage(on=-1), usage(on=0))
        with pytest.raises(MissingDayError, match="2024/03/02"):
            DayTable(usage_df).read(days(-2, -1))
        assert DayTable(usage_df, required=[day(-1)]).read(days(-2, -1)).count() == 1


class TestRawLogFolders:
    def test_reads_all_subdirectories_of_a_day(self, spark, root):
        raw_logs = RawLogFolders(spark, root)
        for sub_dirs in (["00", "06"], ["06", "12"]):
            events_df = make_raw_table(
                spark, *[event(sub_dir=name, app=None, os=None) for name in sub_dirs]
            )
            raw_logs.write(events_df)
            assert (
                sorted(path.name for path in Path(root).glob("2024/03/03/[0-9]*"))
                == sub_dirs
            )
            assert_rows(raw_logs.read([day(-1)]), events_df)

    def test_rejects_missing_nested_field(self, spark, root):
        events_df = make_raw_table(spark, event()).withColumn(
            "app", F.col("app").dropFields("install_time")
        )
        events_df.write.parquet(f"{root}/2024/03/03/00")
        with pytest.raises(SchemaError, match="app.install_time"):
            RawLogFolders(spark, root).read([day(-1)])
        with pytest.raises(SchemaError, match="app.install_time"):
            RawLogFolders(spark, root).stream()

    def test_rejects_column_type_mismatch(self, spark, root):
        make_raw_table(spark, event()).withColumn(
            "receive_time", F.lit("noon")
        ).write.parquet(f"{root}/2024/03/03/00")
        with pytest.raises(SchemaError, match="receive_time as string"):
            RawLogFolders(spark, root).read([day(-1)])


class TestBatchTable:
    SCHEMA = "day date, n bigint"

    def open(self, spark, root) -> BatchTable:
        return BatchTable(spark, root, self.SCHEMA, day=F.col("day"))

    def add(self, table: BatchTable, batch_id: str, *rows: tuple) -> None:
        changes_df = create_small_table(table.spark, rows, self.SCHEMA)
        table.upsert(
            batch_id,
            changes_df,
            lambda combined_df: combined_df.groupBy("day").agg(F.sum("n").alias("n")),
        )

    def test_upsert_is_idempotent_across_writers(self, spark, root):
        for batch_id in ("2024/03-a", "b", "2024/03-a"):
            self.add(self.open(spark, root), batch_id, (day(0), 1), (None, 10))
        assert_rows(self.open(spark, root).read(), [(day(0), 2), (None, 20)])

    def test_upsert_does_not_rewrite_unaffected_partitions(self, spark, root):
        table = self.open(spark, root)
        self.add(table, "a", (day(0), 1), (day(1), 1))
        files_before = table.read([day(0)]).inputFiles()
        self.add(table, "b", (day(1), 1), (day(2), 5))
        assert table.read([day(0)]).inputFiles() == files_before
        assert_rows(table.read(), [(day(0), 1), (day(1), 2), (day(2), 5)])

    def test_stale_writer_raises_concurrent_write_error(self, spark, root):
        stale_writer = self.open(spark, root)
        current_writer = self.open(spark, root)
        self.add(current_writer, "a", (day(0), 1))
        with pytest.raises(ConcurrentWriteError):
            self.add(stale_writer, "b", (day(0), 5))
        assert_rows(self.open(spark, root).read(), [(day(0), 1)])

    def test_uncommitted_batch_is_invisible_and_can_be_retried(
        self, spark, root, monkeypatch
    ):
        def failing_publish(*_):
            raise InterruptedError

        self.add(self.open(spark, root), "a", (day(0), 1))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopFileSystem, "publish_text", failing_publish)
            self.add(self.open(spark, root), "b", (day(0), 1))
        table = self.open(spark, root)
        assert_rows(table.read(), [(day(0), 1)])
        self.add(table, "b", (day(0), 1))
        assert_rows(table.read(), [(day(0), 2)])
        assert len(table.unused_folders()) == 2


def test_file_system_deletes_only_directories_it_created(spark, root):
    owner_fs = HadoopFileSystem(spark, root)
    other_fs = HadoopFileSystem(spark, root)
    work_dir = owner_fs.new_folder(root, "work")
    owner_fs.write_text(f"{work_dir}/note")
    other_fs.discard_if_own(work_dir)
    owner_fs.discard_if_own(root)
    owner_fs.discard_if_own(f"{work_dir}/..")
    assert owner_fs.exists(f"{work_dir}/note")
    owner_fs.discard_if_own(work_dir)
    assert owner_fs.names(root) == []


def test_scratch_directories_are_unique_and_under_shared_directory(spark):
    first_dir = new_scratch_folder(spark, "work")
    second_dir = new_scratch_folder(spark, "work")
    assert first_dir != second_dir
    assert first_dir.startswith(shared_folder(spark))


def test_cluster_requires_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(EbbtideError, match="spark.checkpoint.dir"):
        shared_folder(cluster_spark)
    cluster_spark.conf["spark.checkpoint.dir"] = "hdfs:///scratch/"
    assert shared_folder(cluster_spark) == "hdfs:///scratch"


def test_edge_case_app_keys_round_trip_when_partitioned_by_app(spark, root):
    df = create_small_table(
        spark, [("", 1), ("007", 2), ("a/b c", 3), (None, 4)], "app_key string, n int"
    )
    overwrite_table_by_app(df.withColumn("app_key", F.lit("older")), root)
    assert_rows(overwrite_table_by_app(df, root), df)
    for row in df.dropna().collect():
        assert_rows(read_one_app(spark, root, df.schema, row.app_key), [row])
