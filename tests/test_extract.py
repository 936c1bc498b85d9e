"""Test raw log validation and extraction into the daily store."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ebbtide.errors import MissingDayError, SchemaError
from ebbtide.operators.extract import daily_usage
from ebbtide.operators.quality import reconcile_store
from ebbtide.plans.extract import extract_days, get_extract_status
from ebbtide.plans.quarantine import quarantine_raw_log
from ebbtide.sources.day_folders import DayFolders, QuarantineFolders, RawLogFolders
from tests.builders import (
    APP,
    OTHER_APP,
    day,
    days,
    event,
    to_camel_case,
    epoch_millis,
    make_raw_table,
    usage,
    make_usage_table,
)
from tests.compare import assert_rows, get_parquet_mtimes


@pytest.fixture(scope="module")
def raw_root(spark, tmp_path_factory) -> str:
    raw_store = RawLogFolders(spark, str(tmp_path_factory.mktemp("raw")))
    raw_store.write(
        make_raw_table(
            spark,
            event(on=0),
            event(on=0, sub_dir="06"),
            event(on=1, app_key=OTHER_APP),
            event(on=2),
        )
    )
    return raw_store.root


def test_nulls_are_filled_with_zero_only_after_aggregation(spark):
    null_event = event(platform=None, install_time=None)
    zero_event = event(platform=0, install_time=0)
    defaults = {"platform": 0, "install_day": date(1970, 1, 1)}
    expected_df = make_usage_table(
        spark, usage(freq=2, **defaults), usage(freq=1, **defaults)
    )
    assert_rows(
        daily_usage(make_raw_table(spark, null_event, null_event, zero_event), [APP]),
        expected_df,
    )


def test_app_keys_match_exactly_and_late_events_stay_in_arrival_partition(spark):
    unmatched_events = [
        event(app_key=key) for key in (APP.upper(), f"{APP} ", None)
    ] + [event(app=None)]
    raw_df = make_raw_table(
        spark,
        event(receive_time=epoch_millis(day(-9))),
        event(None, receive_time=None),
        *unmatched_events,
    )
    expected_df = make_usage_table(
        spark, usage(receive_day=day(-9)), usage(None, receive_day=None)
    )
    assert_rows(daily_usage(raw_df, [APP]), expected_df)


def test_rerun_fully_overwrites_only_requested_partitions(spark, raw_root, root):
    store = DayFolders(spark, root)
    store.write(
        make_usage_table(
            spark, usage("kept", on=-1), usage("stale", on=0), usage("stale", on=1)
        )
    )
    for _ in range(2):
        assert extract_days(
            spark, raw_root, root, "2024/03/04", "2024/03/06", [APP]
        ) == list(days(0, 2))
        expected_df = make_usage_table(
            spark, usage("kept", on=-1), usage(on=0, freq=2), usage(on=2)
        )
        assert_rows(store.read(days(-1, 2)), expected_df)


def test_reversed_date_range_writes_nothing(spark, raw_root, tmp_path):
    assert extract_days(spark, raw_root, str(tmp_path), day(2), day(0), [APP]) == []
    assert not list(tmp_path.iterdir())


def test_missing_raw_partition_fails_before_writing(spark, raw_root, tmp_path):
    with pytest.raises(MissingDayError, match="2024/03/07"):
        extract_days(
            spark, raw_root, str(tmp_path), day(0), day(3), [APP], days_per_job=1
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("broken", ["00", "18"])
@pytest.mark.parametrize("column", ["app", "tdid", "device.brand"])
def test_missing_column_in_any_subdirectory_fails_before_writing(
    spark, tmp_path, broken, column
):
    raw_store = RawLogFolders(spark, f"{tmp_path}/raw")
    events_df = make_raw_table(spark, event()).coalesce(1)
    invalid_df = (
        events_df.withColumn("device", F.col("device").dropFields("brand"))
        if "." in column
        else events_df.drop(column)
    )
    raw_store.write(make_raw_table(spark, event(on=0), event(on=1, sub_dir="06")))
    invalid_df.write.parquet(f"{raw_store.path(day(1))}/{broken}")
    with pytest.raises(
        SchemaError, match=f"2024/03/05/{broken} lacks the column {column}$"
    ):
        extract_days(
            spark,
            raw_store.root,
            f"{tmp_path}/store",
            day(0),
            day(1),
            [APP],
            days_per_job=1,
        )
    assert not (tmp_path / "store").exists()


def test_extracts_all_rows_with_mixed_column_naming_and_empty_subdirectory(spark, root):
    raw_store = RawLogFolders(spark, f"{root}/raw")
    raw_store.write(make_raw_table(spark, event()))
    to_camel_case(make_raw_table(spark, event())).write.parquet(
        f"{raw_store.path(day(-1))}/06"
    )
    raw_store.files.make_folder(f"{raw_store.path(day(-1))}/12")
    extract_days(spark, raw_store.root, f"{root}/store", day(-1), day(-1), [APP])
    assert_rows(
        DayFolders(spark, f"{root}/store").read([day(-1)]),
        make_usage_table(spark, usage(freq=2)),
    )


def test_validation_reads_input_once(spark, root):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = make_raw_table(spark, event(on=0), event(None, on=1))
    assert (
        quarantine_raw_log(
            raw_df.mapInArrow(count_rows, raw_df.schema), f"{root}/good", f"{root}/bad"
        ).count()
        == 2
    )
    assert rows_read.value == 2


def test_resume_skips_completed_partitions(spark, raw_root, root):
    store = DayFolders(spark, root)
    extract_days(spark, raw_root, store, day(0), day(0), [APP])
    store.write(make_usage_table(spark, usage("left by a stopped attempt", on=1)))
    original_mtimes = get_parquet_mtimes(store.path(day(0)))

    assert extract_days(
        spark, raw_root, store, day(0), day(2), [APP], resume=True
    ) == list(days(1, 2))
    assert get_parquet_mtimes(store.path(day(0))) == original_mtimes
    expected = [
        (day(0), 1, 1, 2),
        (day(1), 2, 0, 0),
        (day(2), 2, 1, 1),
        (day(3), None, 0, 0),
    ]
    assert_rows(get_extract_status(store, days(0, 3)), expected)


def test_resume_reprocesses_partitions_when_app_keys_change(spark, raw_root, root):
    extract_days(spark, raw_root, root, day(1), day(1), [APP])
    assert extract_days(
        spark, raw_root, root, day(1), day(1), [APP, OTHER_APP], resume=True
    ) == [day(1)]
    assert (
        extract_days(
            spark, raw_root, root, day(1), day(1), [OTHER_APP, APP], resume=True
        )
        == []
    )


def test_resume_reprocesses_partitions_when_time_zone_changes(spark, raw_root, root):
    extract_days(spark, raw_root, root, day(2), day(2), [APP])
    extract_days(
        spark,
        raw_root,
        root,
        day(2),
        day(2),
        [APP],
        resume=True,
        zone="Pacific/Auckland",
    )
    expected_df = make_usage_table(
        spark, usage(on=2, receive_day=day(3), install_day=day(-99))
    )
    assert_rows(DayFolders(spark, root).read([day(2)]), expected_df)


def test_reconciliation_accepts_correct_extract_and_detects_offsetting_errors(spark):
    raw_df = make_raw_table(
        spark, event(), event(), event(None, receive_time=None, platform=None)
    )
    assert_rows(
        reconcile_store(daily_usage(raw_df, [APP]), raw_df, [APP], days(-1, 0)),
        [(day(-1), APP, 3, 3, 0, 0)],
    )
    mismatched_df = make_usage_table(spark, usage(freq=3))
    assert_rows(
        reconcile_store(mismatched_df, raw_df, [APP], days(-1, 0)),
        [(day(-1), APP, 3, 3, 1, 1)],
    )


def test_events_are_accepted_unchanged_or_quarantined_with_first_failed_check(
    spark, root
):
    valid_events = [
        event(),
        event(),
        event(" ", device=None),
        event(receive_time=epoch_millis(day(-31), 0)),
    ]
    invalid_events = {
        "no_id": event("", app=None),
        "no_app": event(app=None, receive_time=None),
        "no_time": event(receive_time=-1),
        "future_time": event(receive_time=2**63 - 1),
        "stale_time": event(receive_time=epoch_millis(day(-31), 0) - 1),
        "no_install": event(install_time=0),
        "install_after_use": event(install_time=epoch_millis(day(-1)) + 1),
    }
    summary_df = quarantine_raw_log(
        make_raw_table(spark, *valid_events, *invalid_events.values()),
        f"{root}/good",
        f"{root}/bad",
    )

    assert_rows(
        summary_df,
        [
            (day(-1), "ok", 4, 4 / 11),
            *[(day(-1), verdict, 1, 1 / 11) for verdict in invalid_events],
        ],
    )
    assert_rows(
        RawLogFolders(spark, f"{root}/good").read([day(-1)]),
        make_raw_table(spark, *valid_events),
    )
    quarantined_df = QuarantineFolders(spark, f"{root}/bad").read([day(-1)])
    expected_df = make_raw_table(spark, *invalid_events.values())
    expected_rows = [
        (*row, verdict) for row, verdict in zip(expected_df.collect(), invalid_events)
    ]
    assert_rows(quarantined_df.select(*expected_df.columns, "verdict"), expected_rows)
