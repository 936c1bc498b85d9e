"""Tests for tables maintained by incremental upserts."""

import pytest

from ebbtide.plans.upserts import LatestScores, UsageByDay, UserFeatureTable
from ebbtide.sources.tables import create_small_table
from tests.builders import (
    APP,
    day,
    event,
    epoch_millis,
    make_raw_table,
    usage,
    make_usage_table,
)
from tests.compare import assert_rows, get_parquet_mtimes


def test_late_events_merge_into_event_day_idempotently(spark, root):
    UsageByDay(spark, root, day(-5)).merge_usage(
        "history", make_usage_table(spark, usage(on=-2, freq=4), usage(on=-1))
    )
    late, too_early, future_dated = (
        event(on=0, receive_time=epoch_millis(day(offset))) for offset in (-2, -6, 1)
    )
    raw_df = make_raw_table(
        spark, late, late, event(on=0), too_early, future_dated, event(None, on=0)
    )
    for _ in range(2):
        UsageByDay(spark, root, day(-5)).merge_raw("monday", raw_df, [APP])
    expected = [(day(-2), 6, day(0)), (day(-1), 1, day(-1)), (day(0), 1, day(0))]
    assert_rows(
        UsageByDay(spark, root, day(-5)).read().drop("app_key", "tdid"), expected
    )


def test_older_watch_day_does_not_overwrite_newer_score(spark, root):
    schema = "tdid string, run_id bigint, watch_day date, churn_probability double"
    newer_df = create_small_table(
        spark, [("u1", 1, day(7), 0.2), ("u1", 1, day(7), 0.3)], schema
    )
    older_df = create_small_table(
        spark, [("u1", 2, day(0), 0.9), ("u2", 2, day(0), 0.5)], schema
    )
    for index, scores_df in enumerate([newer_df, older_df, older_df]):
        LatestScores(spark, root).load(f"load-{index}", scores_df)
    assert_rows(
        LatestScores(spark, root).read(),
        [("u1", 1, day(7), 0.3, day(0)), ("u2", 2, day(0), 0.5, day(0))],
    )


def test_incremental_load_writes_only_affected_users(spark, root):
    for run_id, num_users in enumerate([100_000, 10]):
        score_exprs = (
            f"{run_id}L AS run_id",
            "DATE '2024-03-04' AS watch_day",
            "0.5D AS churn_probability",
        )
        LatestScores(spark, root).load(
            f"load-{run_id}",
            spark.range(num_users).selectExpr("string(id) AS tdid", *score_exprs),
        )
    latest_scores = LatestScores(spark, root)
    assert latest_scores.table.read_last_written().count() == 10
    assert_rows(latest_scores.read().groupBy("run_id").count(), [(0, 99_990), (1, 10)])


def test_incremental_feature_update_matches_full_rebuild(spark, root):
    active_days = {
        "insert": (-2, -1, 0),
        "delete": (-4, -3, -2),
        "update": (-3, -2, -1, 0),
        "same": (-3, -2, -1),
    }
    activity_df = make_usage_table(
        spark,
        *[
            usage(tdid, offset)
            for tdid, offsets in active_days.items()
            for offset in offsets
        ],
    )
    table, rebuilt_table = (
        UserFeatureTable(spark, f"{root}/{name}", period=4)
        for name in ("moved", "afresh")
    )
    table.advance(activity_df, day(0))
    changes = table.advance(activity_df, day(1)).collect()
    rebuilt_table.advance(activity_df, day(1))

    assert {row.tdid: row.change_kind for row in changes} == {
        kind: kind for kind in active_days
    }
    assert_rows(table.read(), rebuilt_table.read())

    mtimes_before = get_parquet_mtimes(root)
    assert_rows(
        UserFeatureTable(spark, f"{root}/moved", period=4).advance(activity_df, day(1)),
        changes,
    )
    assert get_parquet_mtimes(root) == mtimes_before
    with pytest.raises(ValueError, match="cannot go back"):
        table.advance(activity_df, day(-1))
