"""Tests that streams over the usage store limit the records they read while still producing correct results."""

from functools import partial

import pytest

from ebbtide.sources.day_folders import MicroBatch, DayFolders
from ebbtide.streaming.alerts import InactivityAlertStream
from ebbtide.streaming.user_state import UserStateStream
from tests.builders import APP, day, usage, make_usage_table
from tests.compare import assert_rows

USERS, DAYS = 100, 28
VISITS = USERS * DAYS


@pytest.fixture
def deliver(spark, root):
    """Return a function that writes rows to a store and returns a micro-batch. Days in `cleared_days` are truncated."""
    store = DayFolders(spark, f"{root}/store")

    def write_batch(*rows: dict, cleared_days=()) -> MicroBatch:
        days = sorted({*[row["log_day"] for row in rows], *map(day, cleared_days)})
        store.write(make_usage_table(spark, *rows), days)
        return MicroBatch(store, store.read(days), days)

    return write_batch


@pytest.fixture
def month(deliver) -> MicroBatch:
    return deliver(
        *[usage(f"u{user}", offset) for offset in range(DAYS) for user in range(USERS)]
    )


def count_input_records(spark, action) -> int:
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        tracker.getStageInfo, range(first_stage_id, sc.dagScheduler().nextStageId())
    )
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


class TestAlertTotals:
    def test_running_totals_read_only_the_most_recent_visits(
        self, spark, root, month, deliver
    ):
        job = InactivityAlertStream(spark, f"{root}/job", running_totals=True)
        job.apply(0, month)
        job.apply(
            1, deliver(*[usage(f"u{user}", on=10, freq=3) for user in range(USERS)])
        )
        expected = [
            (APP, f"u{user}", DAYS, day(DAYS - 1), DAYS + 2, 0) for user in range(USERS)
        ]
        assert (
            USERS
            <= count_input_records(
                spark, lambda: assert_rows(job.user_totals(), expected)
            )
            < VISITS / 2
        )

    @pytest.mark.parametrize("options", [{}, {"running_totals": True}])
    def test_overwriting_another_day_preserves_edge_case_rows(
        self, spark, root, deliver, options
    ):
        edge_cases = [
            usage("unknown", 0, freq=None),
            usage("zero", 0, freq=0),
            usage("no app", 0, app_key=None),
        ]
        edge_cases += [usage(None, 0), usage("", 0, freq=2), usage("", 0, freq=2)]
        job = InactivityAlertStream(
            spark, f"{root}/job", empty_days_count=True, **options
        )
        assert job.user_totals().isEmpty()
        job.apply(
            0,
            deliver(
                *edge_cases,
                usage("unknown", 1, freq=5),
                usage("gone", 1),
                cleared_days=[7],
            ),
        )
        job.apply(1, deliver(cleared_days=[1]))
        job.apply(2, deliver())
        retained = [
            (APP, "unknown", None),
            (APP, "zero", 0),
            (None, "no app", 1),
            (APP, "", 4),
        ]
        assert_rows(
            job.user_totals(),
            [(app_key, tdid, 1, day(0), f_sum, 1) for app_key, tdid, f_sum in retained],
        )

    def test_retracted_last_active_day_falls_back_to_much_earlier_day_after_retry(
        self, spark, root, deliver
    ):
        def failing_commit(*_, **__):
            raise InterruptedError

        new_job = partial(
            InactivityAlertStream, spark, f"{root}/job", running_totals=True
        )
        new_job().apply(
            0, deliver(usage("u1", 0, freq=2), usage("u1", 90), usage("u2", 90))
        )
        failing_job = new_job()
        corrected_batch = deliver(usage("u2", 90, freq=5))
        failing_job.events.commit = failing_commit
        with pytest.raises(InterruptedError):
            failing_job.apply(1, corrected_batch)
        for _ in range(2):
            new_job().apply(1, corrected_batch)
        assert_rows(
            new_job().user_totals(),
            [(APP, "u1", 1, day(0), 2, 1), (APP, "u2", 1, day(90), 5, 0)],
        )
        assert_rows(new_job().result(), [(APP, "u1", day(0), day(7), None)])


class TestUserState:
    def test_batch_with_late_row_is_read_once_to_store_and_once_to_aggregate(
        self, spark, root, deliver
    ):
        job = UserStateStream(spark, f"{root}/job", day(-9))
        job.apply(0, deliver(usage("u0", on=-9), usage("u0", on=-1)))
        on_time_rows = [
            usage(f"u{user}", offset) for offset in range(DAYS) for user in range(USERS)
        ]
        batch = deliver(*on_time_rows, usage("u0", on=0, receive_day=day(-4)))
        assert (
            2 * VISITS
            <= count_input_records(spark, lambda: job.apply(1, batch))
            < 2.2 * VISITS
        )
        metrics_df = (
            job.result()
            .filter("tdid = 'u0'")
            .select("first_day", "active_days", "f_sum", "t_max")
        )
        assert_rows(metrics_df, [(day(-9), DAYS + 3, DAYS + 3, 5)])

    @pytest.mark.parametrize("broadcast_bytes, list_reads", [("10m", 2), ("-1", 3)])
    def test_late_rows_scan_stored_users_once(
        self, spark, root, deliver, set_conf, broadcast_bytes, list_reads
    ):
        set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
        job = UserStateStream(spark, f"{root}/job", day(0))
        job.apply(0, deliver(*[usage(f"u{user}", on=0) for user in range(VISITS)]))
        batch = deliver(
            *[usage(f"u{user}", on=1, receive_day=day(0)) for user in range(USERS)]
        )
        # The batch is read to store it, detect late rows, build a key filter, aggregate and publish.
        max_records = 2 * VISITS + (5 + list_reads) * USERS
        assert (
            2 * VISITS
            <= count_input_records(spark, lambda: job.apply(1, batch))
            <= max_records
        )
        assert_rows(
            job.result().groupBy("active_days", "f_max").count(),
            [(1, 2, USERS), (1, 1, VISITS - USERS)],
        )

    @pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
    def test_late_edge_case_rows_after_last_day_extend_summary(
        self, spark, root, deliver, set_conf, broadcast_bytes
    ):
        set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
        job = UserStateStream(spark, f"{root}/job", day(0))
        initial_rows = [
            usage("", 0, freq=3),
            usage("", 1),
            usage("idle", 0, freq=0),
            usage("unknown", 0, freq=None),
        ]
        job.apply(0, deliver(*initial_rows, usage("back", 2), usage("steady", 9)))
        job.apply(1, deliver(cleared_days=[2]))

        late_usage = partial(usage, on=10, receive_day=day(5))
        job.apply(
            2,
            deliver(
                *map(late_usage, ["", "", "idle", "unknown", "back", "new", None]),
                late_usage("new", app_key=None),
            ),
        )

        new_users = [
            (APP, "idle"),
            (APP, "unknown"),
            (APP, "back"),
            (APP, "new"),
            (None, "new"),
        ]
        changed = [(*user, day(5), day(5), 1, 1, 1, None, None) for user in new_users]
        changed.append((APP, "", day(0), day(5), 3, 6, 3, 2.5, 4))
        assert_rows(spark.read.parquet(f"{root}/job/changes/batch=2"), changed)
        assert_rows(
            job.result(),
            [*changed, (APP, "steady", day(9), day(9), 1, 1, 1, None, None)],
        )

    def test_edge_case_rows_publish_only_changed_users(self, spark, root, deliver):
        job = UserStateStream(spark, f"{root}/job", day(0))
        initial_rows = [usage(tdid, 0) for tdid in ("", "unknown", "zero", "cancelled")]
        job.apply(
            0,
            deliver(
                *initial_rows,
                usage("no app", 0, app_key=None),
                usage("gone", 1),
                usage("delayed", 0),
            ),
        )

        late_usage = partial(usage, on=3, receive_day=day(0))
        no_ops = [
            late_usage("unknown", freq=None),
            late_usage("zero", freq=0),
            late_usage("cancelled"),
            late_usage("cancelled", freq=-1),
        ]
        no_ops += [
            late_usage(None),
            late_usage("zero", receive_day=None),
            usage("never active", 3, freq=0),
        ]
        updates = [
            late_usage(""),
            late_usage(""),
            late_usage("no app", app_key=None, freq=5),
            late_usage("delayed", receive_day=day(1)),
        ]
        job.apply(1, deliver(*no_ops, *updates, cleared_days=[1]))
        job.apply(2, deliver())

        changed = [
            (APP, "", day(0), day(0), 1, 3, 3, None, None),
            (None, "no app", day(0), day(0), 1, 5, 5, None, None),
            (APP, "delayed", day(0), day(1), 2, 2, 1, 1.0, 1),
        ]
        tombstone = (APP, "gone", None, None, 0, None, None, None, None)
        unchanged = [
            (APP, tdid, day(0), day(0), 1, 1, 1, None, None)
            for tdid in ("unknown", "zero", "cancelled")
        ]
        assert_rows(
            spark.read.parquet(f"{root}/job/changes/batch=1"), [*changed, tombstone]
        )
        assert spark.read.parquet(f"{root}/job/changes/batch=2").isEmpty()
        assert_rows(job.result(), changed + unchanged)
