"""Tests for late data and failure recovery in the streaming jobs. The job is restarted for each input batch."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ebbtide.learning.forest import ChurnForest, ForestSettings
from ebbtide.operators.features import usage_features
from ebbtide.sources.batch_table import BatchTable
from ebbtide.sources.day_folders import DayFolders, RawLogFolders, ScoreFolders
from ebbtide.sources.tables import create_small_table
from ebbtide.streaming.alerts import InactivityAlertStream
from ebbtide.streaming.daily_usage import DailyUsageStream
from ebbtide.streaming.hourly_activity import HourlyActivityStream
from ebbtide.streaming.outcomes import ScoreOutcomeStream
from ebbtide.streaming.scoring import ChurnScoringStream
from ebbtide.streaming.sessions import SessionStream
from ebbtide.streaming.user_state import UserStateStream
from tests.builders import (
    APP,
    MINUTE_MS,
    OTHER_APP,
    day,
    event,
    to_camel_case,
    epoch_millis,
    make_raw_table,
    usage,
    make_usage_table,
)
from tests.compare import assert_rows, get_parquet_mtimes


class StreamJobHarness:
    """Manage a streaming job's input directories and restart the job for each input batch."""

    def __init__(self, spark, root: str, job_factory, *source_types):
        self.new_job = partial(job_factory, spark, f"{root}/job")
        self.inputs = [
            source_type(spark, f"{root}/input-{index}")
            for index, source_type in enumerate(source_types)
        ]

    def deliver(self, df, to: int = 0, interrupted: bool = False):
        """Write `df` to the input at index `to`, run the job and return its result.

        With `interrupted`, an initial run fails after its first table commit, before Spark commits the micro-batch.
        """
        self.inputs[to].write(df)
        if interrupted:
            original_commit = BatchTable.commit

            def commit_then_fail(*args, **kwargs):
                original_commit(*args, **kwargs)
                raise InterruptedError

            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(BatchTable, "commit", commit_then_fail)
                self.run()
        return self.run()

    def run(self, **stream_options):
        job = self.new_job()
        job.catch_up(*[source.stream(**stream_options) for source in self.inputs])
        return job.result()


@pytest.fixture(scope="module")
def forest(spark) -> ChurnForest:
    examples = [
        (float(inactive_days), float(inactive_days > 3))
        for inactive_days in range(1, 9)
    ] * 5
    training_df = create_small_table(
        spark, examples, "t_near_use_diff double, label double"
    )
    return ChurnForest.fit(
        training_df, ForestSettings(num_trees=3, features=("t_near_use_diff",))
    )


def create_scores_df(spark, *users: str):
    schema = "tdid string, run_id long, watch_day date, predicted_label string, churn_probability double"
    return create_small_table(
        spark, [(tdid, 1, day(0), "1.0", 0.8) for tdid in users], schema
    )


def test_late_events_are_counted_by_event_day_across_restart_and_compaction(
    spark, root
):
    harness = StreamJobHarness(
        spark,
        root,
        partial(DailyUsageStream, app_keys=[APP], max_folders=2),
        RawLogFolders,
    )
    for batch_id in range(3):
        events = event(on=40 * batch_id, receive_time=epoch_millis(day(0))), event(
            on=40 * batch_id, receive_time=None
        )
        result_df = harness.deliver(
            make_raw_table(spark, *events), interrupted=batch_id == 1
        )
        assert_rows(
            result_df.select("receive_day", "freq"),
            [(day(0), batch_id + 1), (None, batch_id + 1)],
        )


def test_clock_skewed_events_are_counted_without_a_partition_per_event_day(spark, root):
    harness = StreamJobHarness(
        spark, root, partial(DailyUsageStream, app_keys=[APP]), RawLogFolders
    )
    event_days = [day(100 * i) for i in range(-50, 50)]
    result_df = harness.deliver(
        make_raw_table(
            spark, *[event(on=0, receive_time=epoch_millis(d)) for d in event_days]
        )
    )
    assert_rows(result_df.select("receive_day", "freq"), [(d, 1) for d in event_days])
    assert len(result_df.inputFiles()) == 2


def test_day_partition_can_span_multiple_micro_batches(spark, root):
    harness = StreamJobHarness(
        spark, root, partial(DailyUsageStream, app_keys=[APP]), RawLogFolders
    )
    harness.inputs[0].write(
        make_raw_table(spark, *[event(sub_dir=name) for name in ("00", "06", "12")])
    )
    assert_rows(harness.run(max_batch_bytes=1).select("freq"), [(3,)])
    assert harness.new_job().usage.has_applied(2)


def test_stream_accepts_snake_and_camel_case_and_fails_on_missing_column(spark, root):
    harness = StreamJobHarness(
        spark, root, partial(DailyUsageStream, app_keys=[APP]), RawLogFolders
    )
    raw_logs = harness.inputs[0]
    events_df = make_raw_table(spark, event())
    raw_logs.write(make_raw_table(spark, event(), event(on=0)))
    to_camel_case(events_df).write.parquet(f"{raw_logs.path(day(-1))}/06")
    assert_rows(
        harness.run().select("receive_day", "freq"), [(day(-1), 2), (day(0), 1)]
    )
    events_df.drop("app").write.parquet(f"{raw_logs.path(day(-1))}/12")
    with pytest.raises(
        StreamingQueryException, match="2024/03/03/12 lacks the column app"
    ):
        harness.run()


def test_hourly_users_are_deduplicated_across_batches_and_very_late_events_are_quarantined(
    spark, root
):
    devices_df = create_small_table(
        spark, [("M1", 2.0), ("M1", 3.0)], "standard_model string, price_range double"
    )
    harness = StreamJobHarness(
        spark,
        root,
        partial(HourlyActivityStream, app_keys=[APP], device_info=devices_df),
        RawLogFolders,
    )
    noon = epoch_millis(day(0))
    harness.deliver(
        make_raw_table(
            spark,
            event(on=0),
            event(None, on=0),
            event("too late", on=3, receive_time=noon),
        )
    )
    late_events = event(on=2, receive_time=noon + 59 * MINUTE_MS), event(
        "no time", on=2, receive_time=None
    )
    hourly_df = harness.deliver(make_raw_table(spark, *late_events), interrupted=True)
    assert_rows(
        hourly_df.selectExpr(
            "unix_millis(hour_start)", "price_range", "events", "users"
        ),
        [(noon, 3.0, 3, 1)],
    )
    assert_rows(
        spark.read.parquet(f"{root}/job/set_aside").select("tdid"),
        [("too late",), ("no time",)],
    )


def test_late_event_merges_two_sessions_across_midnight(spark, root):
    harness = StreamJobHarness(
        spark, root, partial(SessionStream, app_keys=[APP]), RawLogFolders
    )
    start_ms, middle_ms, end_ms = (
        epoch_millis(day(1), minutes) for minutes in (-20, 10, 40)
    )
    assert (
        harness.deliver(
            make_raw_table(
                spark,
                event(on=0, receive_time=start_ms),
                event(on=1, receive_time=end_ms),
            )
        ).count()
        == 2
    )
    sessions_df = harness.deliver(
        make_raw_table(spark, event(on=2, receive_time=middle_ms)), interrupted=True
    )
    assert_rows(sessions_df, [(APP, "u1", start_ms, end_ms, 60 * MINUTE_MS, 3)])


def test_late_row_splits_inactivity_gap_and_only_changed_users_are_published(
    spark, root
):
    harness = StreamJobHarness(
        spark, root, partial(UserStateStream, first_day=day(0)), DayFolders
    )
    harness.deliver(
        make_usage_table(spark, usage(on=0, freq=2), usage(on=100), usage("u2", on=0))
    )
    late_rows = usage(on=101, receive_day=day(40)), usage(
        on=101, receive_day=day(0), freq=3
    )
    state_df = harness.deliver(make_usage_table(spark, *late_rows), interrupted=True)
    changed = (APP, "u1", day(0), day(100), 3, 7, 5, 50.0, 60)
    assert_rows(state_df, [changed, (APP, "u2", day(0), day(0), 1, 1, 1, None, None)])
    assert_rows(spark.read.parquet(f"{root}/job/changes/batch=1"), [changed])


def test_alerts_are_raised_on_timeout_closed_on_return_and_retracted_by_late_data(
    spark, root
):
    harness = StreamJobHarness(spark, root, InactivityAlertStream, DayFolders)
    assert harness.deliver(
        make_usage_table(spark, usage(on=0), usage(None, on=6))
    ).isEmpty()
    assert_rows(
        harness.deliver(make_usage_table(spark, usage(None, on=7))),
        [(APP, "u1", day(0), day(7), None)],
    )
    assert_rows(
        harness.deliver(make_usage_table(spark, usage(on=9)), interrupted=True),
        [(APP, "u1", day(0), day(7), day(9))],
    )
    assert harness.deliver(make_usage_table(spark, usage(on=4))).isEmpty()


def test_outcomes_join_scores_and_activity_in_either_arrival_order(spark, root):
    harness = StreamJobHarness(
        spark, root, partial(ScoreOutcomeStream, app_key=APP), ScoreFolders, DayFolders
    )
    scores_df = create_scores_df(spark, "early", "late", "gone")

    def get_labels_after(df, **kwargs) -> dict:
        return {
            row.tdid: (row.first_return_day, row.label)
            for row in harness.deliver(df, **kwargs).collect()
        }

    assert get_labels_after(make_usage_table(spark, usage("early", on=2)), to=1) == {}
    assert get_labels_after(scores_df) == {
        "early": (day(2), 0.0),
        "late": (None, None),
        "gone": (None, None),
    }
    closed_window_labels = get_labels_after(
        make_usage_table(spark, usage("gone", on=9, app_key=OTHER_APP)),
        to=1,
        interrupted=True,
    )
    assert closed_window_labels == {
        "early": (day(2), 0.0),
        "late": (None, 1.0),
        "gone": (None, 1.0),
    }
    assert get_labels_after(
        make_usage_table(spark, usage("late", on=5)), to=1
    ) == closed_window_labels | {"late": (day(5), 0.0)}


def test_rescoring_watch_day_replaces_its_outcomes(spark, root):
    harness = StreamJobHarness(
        spark, root, partial(ScoreOutcomeStream, app_key=APP), ScoreFolders, DayFolders
    )
    harness.deliver(create_scores_df(spark, "old"))
    assert_rows(
        harness.deliver(create_scores_df(spark, "new")).select("tdid"), [("new",)]
    )


def test_streaming_scores_match_batch_scores(spark, root, forest):
    harness = StreamJobHarness(
        spark,
        root,
        partial(ChurnScoringStream, forest=forest, app_key=APP, period=8),
        DayFolders,
    )
    first_batch = [
        usage(tdid, offset + shift)
        for tdid, shift in (("expires", 0), ("fades", 2))
        for offset in range(3)
    ]
    second_batch = [usage("joins", offset) for offset in (7, 8, 9)]

    assert harness.deliver(make_usage_table(spark, *first_batch)).count() == 2
    streamed_df = harness.deliver(
        make_usage_table(spark, *second_batch), interrupted=True
    )
    batch_scores = forest.score(
        usage_features(make_usage_table(spark, *first_batch, *second_batch), day(10), 8)
    ).collect()
    assert {row.tdid: row.predicted_label for row in batch_scores} == {
        "fades": "1.0",
        "joins": "0.0",
    }
    assert_rows(
        streamed_df,
        [(row.tdid, day(10), 1, row.churn_probability) for row in batch_scores],
    )


@pytest.mark.parametrize("job", ["users", "alerts", "outcomes", "scores"])
def test_stream_matches_full_recompute_after_partition_overwrite(
    spark, root, forest, job
):
    new_job, *source_types = {
        "users": (partial(UserStateStream, first_day=day(-9)), DayFolders),
        "alerts": (partial(InactivityAlertStream, silent_days=2), DayFolders),
        "outcomes": (
            partial(ScoreOutcomeStream, app_key=APP),
            ScoreFolders,
            DayFolders,
        ),
        "scores": (
            partial(ChurnScoringStream, forest=forest, app_key=APP, period=8),
            DayFolders,
        ),
    }[job]
    harness = StreamJobHarness(spark, root, new_job, *source_types)
    if job == "outcomes":
        harness.inputs[0].write(create_scores_df(spark, "steady", "phantom", "found"))
    unchanged_rows = [usage("steady", offset) for offset in (-1, 0, 3, 5)] + [
        usage("found", offset) for offset in (-2, -1)
    ]
    incorrect_rows = [
        usage("steady", 1, freq=9),
        *[
            usage("phantom", offset, standard_model=m)
            for offset in (1, 9)
            for m in "ABC"
        ],
    ]
    before = harness.deliver(
        make_usage_table(spark, *unchanged_rows, *incorrect_rows), to=-1
    ).collect()

    harness.inputs[-1].write(make_usage_table(spark), [day(9)])
    corrected_rows = usage("found", 1), usage("steady", 1, receive_day=day(-4))
    after = harness.deliver(
        make_usage_table(spark, *corrected_rows), to=-1, interrupted=True
    ).collect()
    recompute_job = new_job(spark, f"{root}/fresh")
    recompute_job.catch_up(
        *[source.stream(max_batch_days=4) for source in harness.inputs]
    )
    assert_rows(after, recompute_job.result())
    assert after and set(after) != set(before)


def test_partition_is_skipped_until_success_marker_exists_then_counted_once(
    spark, root
):
    harness = StreamJobHarness(
        spark, root, partial(UserStateStream, first_day=day(0)), DayFolders
    )
    store = harness.inputs[0]
    usage_df = make_usage_table(spark, usage(on=1, freq=2))
    usage_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(store.path(day(1)))
    assert harness.deliver(make_usage_table(spark, usage(on=0))).first().f_sum == 1
    store.files.write_text(f"{store.path(day(1))}/_SUCCESS")
    assert harness.run().first().f_sum == harness.deliver(usage_df).first().f_sum == 3


@pytest.mark.parametrize(
    "new_job", [partial(UserStateStream, first_day=day(0)), InactivityAlertStream]
)
def test_rows_written_scale_with_batch_size_not_state_size(spark, root, new_job):
    harness = StreamJobHarness(spark, root, new_job, DayFolders)
    file_snapshots = [set()]
    for offset, num_users in enumerate([100_000, 10]):
        constants = {name: F.lit(value) for name, value in usage(on=offset).items()}
        harness.deliver(
            spark.range(num_users).withColumns(
                constants | {"tdid": F.col("id").cast("string")}
            )
        )
        file_snapshots.append(set(get_parquet_mtimes(f"{root}/job")))
    assert (
        10
        <= sum(
            pq.read_metadata(path).num_rows
            for path in file_snapshots[-1] - file_snapshots[-2]
        )
        <= 30
    )
