"""Tests for the number of records shuffled by streams over the usage store."""

import pytest
from pyspark.sql import functions as F

from ebbtide.sources.day_folders import MicroBatch, DayFolders
from ebbtide.streaming.alerts import InactivityAlertStream
from ebbtide.streaming.user_state import UserStateStream
from tests.builders import APP, day, usage, make_usage_table
from tests.compare import assert_rows

USERS, DAYS = 1000, 30


@pytest.fixture
def month(spark, root, set_conf) -> MicroBatch:
    """Yield a batch in which every user is active daily. Zero file open cost keeps tasks independent of core count."""
    set_conf({"spark.sql.files.openCostInBytes": "0"})
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    day_col = F.date_add(F.lit(day(0)), (F.col("id") / USERS).cast("int"))
    overrides = {
        "tdid": (F.col("id") % USERS).cast("string"),
        "log_day": day_col,
        "receive_day": day_col,
    }
    df = spark.range(USERS * DAYS).withColumns(
        {name: F.lit(value) for name, value in usage().items()} | overrides
    )
    yield make_arrival(DayFolders(spark, f"{root}/store"), df)
    spark.conf.unset("spark.sql.files.minPartitionNum")


def make_arrival(store: DayFolders, df) -> MicroBatch:
    days = store.write(df)
    return MicroBatch(store, store.read(days), days)


def count_shuffle_write_records(spark, job_group: str) -> int:
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return sum(
        sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    )


def test_alert_and_totals_shuffle_scales_with_users_not_days(spark, root, month):
    spark.sparkContext.setJobGroup(root, "alerts")
    job = InactivityAlertStream(spark, f"{root}/job")
    job.apply(0, month)
    assert_rows(
        job.user_totals(),
        [(APP, str(user), DAYS, day(DAYS - 1), DAYS, 0) for user in range(USERS)],
    )
    assert USERS <= count_shuffle_write_records(spark, root) <= 5 * USERS


def test_active_days_are_deduplicated_across_wide_date_range(spark, root):
    visits = [usage(on=offset) for offset in (-9000, 0, 62, 63, 70, 78)] * 2
    job = InactivityAlertStream(spark, f"{root}/job")
    assert job.user_totals().isEmpty()
    job.apply(
        0,
        make_arrival(
            DayFolders(spark, f"{root}/store"), make_usage_table(spark, *visits)
        ),
    )
    assert_rows(job.user_totals(), [(APP, "u1", 6, day(78), 12, 3)])
    inactivity_gaps = [(day(-9000), day(0)), (day(0), day(62)), (day(70), day(78))]
    assert_rows(job.result().select("last_active_day", "returned_day"), inactivity_gaps)


def test_user_state_shuffle_scales_with_users_and_excludes_history_for_late_row(
    spark, root, month, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.sparkContext.setJobGroup(f"{root}/month", "month")
    job = UserStateStream(spark, f"{root}/job", day(0))
    job.apply(0, month)
    assert USERS <= count_shuffle_write_records(spark, f"{root}/month") <= 5 * USERS

    spark.sparkContext.setJobGroup(f"{root}/late", "late")
    job.apply(
        1,
        make_arrival(
            month.source,
            make_usage_table(spark, usage("7", on=DAYS, receive_day=day(3))),
        ),
    )
    assert 0 < count_shuffle_write_records(spark, f"{root}/late") < USERS
    assert_rows(
        job.result().filter("f_max > 1"),
        [(APP, "7", day(0), day(DAYS - 1), DAYS, DAYS + 1, 2, 1.0, 1)],
    )
