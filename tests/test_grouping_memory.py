"""Aggregation tasks hold every group in memory, so no single task should read a large fraction of a large table."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from ebbtide.operators.spans import merge_spans
from ebbtide.plans.extract import extract_days, get_extract_status, compute_store_totals
from ebbtide.plans.features import build_features
from ebbtide.session import small_scan_tasks
from ebbtide.sources.day_folders import MicroBatch, DayFolders, RawLogFolders
from ebbtide.sources.tables import create_small_table
from ebbtide.streaming.daily_usage import DailyUsageStream
from ebbtide.streaming.hourly_activity import HourlyActivityStream
from ebbtide.streaming.sessions import SessionStream
from tests.builders import ACTIVITY, APP, RAW_LOG, day, days, event, usage
from tests.compare import assert_rows

USERS, DAYS = 100, 12
PERIOD = days(0, DAYS - 1)


def write_daily_partitions(folders: DayFolders, make_row, schema) -> DayFolders:
    """Write one file per daily partition, each with one row per user."""
    rows = [
        make_row(f"u{user}", day_offset)
        for day_offset in range(DAYS)
        for user in range(USERS)
    ]
    folders.write(
        create_small_table(
            folders.spark, [row.values() for row in rows], schema
        ).coalesce(1)
    )
    return folders


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> DayFolders:
    return write_daily_partitions(
        DayFolders(spark, str(tmp_path_factory.mktemp("store"))), usage, ACTIVITY
    )


@pytest.fixture
def days_per_task(spark, set_conf, monkeypatch):
    """Scale scan sizes to the test data: a default task reads all files, while a small scan task reads only a few."""
    monkeypatch.setattr("ebbtide.session.SMALL_SCAN_BYTES", 6000)
    set_conf({"spark.sql.files.openCostInBytes": "0"})
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    yield partial(most_days_grouped, spark)
    spark.conf.unset("spark.sql.files.minPartitionNum")


def most_days_grouped(spark, work) -> float:
    """Run `work` and return the largest input of any shuffle map task, measured in days of data."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    work()
    context.listenerBus().waitUntilEmpty()
    max_records_read = 0
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        tasks = context.statusStore().taskList(stage_id, 0, 1000)
        for metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            if metrics.shuffleWriteMetrics().recordsWritten():
                max_records_read = max(
                    max_records_read, metrics.inputMetrics().recordsRead()
                )
    return max_records_read / USERS


def test_small_scan_tasks_restores_config_after_last_overlapping_context_exits(
    spark, set_conf
):
    default_conf = {
        "spark.sql.files.maxPartitionBytes": f"{2**27}b",
        "spark.sql.files.openCostInBytes": f"{2**22}b",
    }
    set_conf(default_conf)
    first_context = small_scan_tasks(spark)
    first_context.__enter__()
    with small_scan_tasks(spark):
        first_context.__exit__(None, None, None)
        assert [spark.conf.get(name) for name in default_conf] == [
            f"{2**24}b",
            f"{2**19}b",
        ]
    assert {name: spark.conf.get(name) for name in default_conf} == default_conf


def test_store_totals_use_small_scan_tasks(store, days_per_task):
    expected = [(log_day, USERS, USERS, USERS) for log_day in PERIOD]
    assert (
        1
        <= days_per_task(
            lambda: assert_rows(compute_store_totals(store, ["log_day"]), expected)
        )
        <= 3
    )


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory) -> MicroBatch:
    folders = write_daily_partitions(
        RawLogFolders(spark, str(tmp_path_factory.mktemp("raw"))), event, RAW_LOG
    )
    return MicroBatch(folders, folders.read(PERIOD), [])


def test_resumed_extract_uses_small_scan_tasks(spark, root, raw, days_per_task):
    extract = partial(
        extract_days,
        spark,
        raw.source.root,
        root,
        PERIOD.first,
        app_keys=[APP],
        resume=True,
    )
    extract(PERIOD.first)
    assert 1 <= days_per_task(lambda: extract(PERIOD.last)) <= 3
    expected = [
        (log_day, 1 if log_day == PERIOD.first else 2, USERS, USERS)
        for log_day in PERIOD
    ]
    assert_rows(get_extract_status(DayFolders(spark, root), PERIOD), expected)


def test_build_features_uses_small_scan_tasks(spark, root, store, days_per_task):
    def build_and_check() -> None:
        saved = build_features(spark, store, root, APP, day(DAYS), DAYS)
        assert_rows(
            saved.rows.select("tdid", "f_sum"),
            [(f"u{user}", float(DAYS)) for user in range(USERS)],
        )

    assert 1 <= days_per_task(build_and_check) <= 3


def test_daily_usage_stream_uses_small_scan_tasks_and_sums_without_hash_aggregate(
    spark, root, raw, days_per_task
):
    job = DailyUsageStream(spark, root, [APP])
    for batch_id in range(2):
        assert 1 <= days_per_task(partial(job.apply, batch_id, raw)) <= 3
    assert (
        "Aggregate" not in job.result()._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows(job.result().groupBy("freq").count(), [(2, USERS * DAYS)])


def test_hourly_activity_stream_uses_small_scan_tasks(spark, root, raw, days_per_task):
    prices_df = create_small_table(
        spark, [("M1", 2.0)], "standard_model string, price_range double"
    )
    job = HourlyActivityStream(spark, root, [APP], prices_df)
    assert 1 <= days_per_task(partial(job.apply, 0, raw)) <= 3
    assert_rows(job.result().drop("hour_start"), [(APP, 2.0, USERS, USERS)] * DAYS)


def test_session_stream_uses_small_scan_tasks(spark, root, raw, days_per_task):
    job = SessionStream(spark, root, [APP])
    assert 1 <= days_per_task(partial(job.apply, 0, raw)) <= 3
    assert_rows(
        job.result().groupBy("stay_ms", "events").count(), [(0, 1, USERS * DAYS)]
    )


def test_merge_spans_uses_one_sort_and_no_hash_aggregate(spark):
    nested_spans = [
        ("a", 0, 50, 1),
        ("a", 0, 50, 2),
        ("a", 5, 6, 4),
        ("a", 60, 61, 8),
        ("a", 72, 90, 16),
        ("a", 73, 74, 32),
    ]
    null_spans = [
        ("a", None, None, 1),
        ("a", None, None, 2),
        ("b", None, None, 7),
        (None, -5, -5, 1),
        (None, 6, 6, 1),
    ]
    merged_df = merge_spans(
        create_small_table(
            spark,
            nested_spans + null_spans,
            "key string, start long, end long, events long",
        ),
        ["key"],
        10,
    )
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Sort ["), plan.count("Aggregate")) == (1, 0)
    assert_rows(
        merged_df,
        [("a", 0, 61, 15), ("a", 72, 90, 48), ("a", None, None, 3), *null_spans[2:]],
    )
