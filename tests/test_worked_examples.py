"""Test queries on small tables against hand-calculated results, covering boundaries, ties and nulls."""

import math
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbtide.operators.features import FEATURE_COLUMNS
from ebbtide.queries import (
    churn,
    engagement,
    features,
    identity,
    ingest,
    merge,
    scores,
    stability,
    statistics,
    training,
)
from ebbtide.queries.inputs import MAIN_APP
from tests import builders
from tests.builders import epoch_millis
from tests.compare import assert_rows

_FEATURE_TYPES = {
    "tdid": "string",
    "standard_model": "string",
    "f_period_active": "bigint",
}
SCHEMAS = {
    "raw_log": builders.RAW_LOG,
    "daily_activity": builders.ACTIVITY,
    "saved_features": ", ".join(
        f"{name} {_FEATURE_TYPES.get(name, 'double')}" for name in FEATURE_COLUMNS
    ),
    "device_info": "standard_model string, price_range double, hardware_type double, network_type double",
    "app_features": "tdid string, game_share double",
    "past_scores": "tdid string, run_id bigint, watch_day date, predicted_label string, churn_probability double",
    "session_reports": builders.SESSIONS,
    "crash_reports": builders.CRASHES,
}


def parse_month_day(month_day: str) -> date:
    return date.fromisoformat(f"2023-{month_day}")


def make_usage_row(tdid, day: str, freq: int = 1, **overrides) -> dict:
    defaults = {
        "app_key": MAIN_APP,
        "receive_day": parse_month_day(day),
        "log_day": parse_month_day(day),
        "install_day": parse_month_day("01-01"),
    }
    return builders.usage(tdid, freq=freq) | defaults | overrides


def make_usage_rows(tdid, days: str, **overrides) -> list[dict]:
    return [make_usage_row(tdid, day, **overrides) for day in days.split()]


def make_event_row(tdid, day: str, app_key=MAIN_APP, **overrides) -> dict:
    return builders.event(
        tdid,
        app_key=app_key,
        **(
            {
                "receive_time": epoch_millis(parse_month_day(day)),
                "log_day": parse_month_day(day),
            }
            | overrides
        ),
    )


def make_saved_features_row(tdid: str, model="M1", **overrides) -> dict:
    return (
        dict.fromkeys(FEATURE_COLUMNS, 1)
        | {"tdid": tdid, "standard_model": model}
        | overrides
    )


def make_device_row(model, price=1.0, network=4.0) -> dict:
    return {
        "standard_model": model,
        "price_range": price,
        "hardware_type": 0.0,
        "network_type": network,
    }


def score(
    tdid: str, probability: float, run_id: int = 1, watch_day: str = "05-15"
) -> dict:
    prediction = {
        "predicted_label": str(float(probability > 0.5)),
        "churn_probability": probability,
    }
    return {
        "tdid": tdid,
        "run_id": run_id,
        "watch_day": parse_month_day(watch_day),
        **prediction,
    }


def session(session_id: int, tdid="a", day="07-02", **overrides) -> dict:
    return (
        builders.session(session_id, tdid)
        | {"app_key": MAIN_APP, "log_day": parse_month_day(day)}
        | overrides
    )


def make_crash_row(report_id: int, tdid="a", day="07-02", **overrides) -> dict:
    return (
        builders.make_crash(report_id, tdid)
        | {"app_key": MAIN_APP, "log_day": parse_month_day(day)}
        | overrides
    )


@pytest.fixture
def run(spark, root):
    def run_query(query, **tables: list[dict]):
        for name, rows in tables.items():
            schema = (
                StructType.fromDDL(SCHEMAS[name])
                if isinstance(SCHEMAS[name], str)
                else SCHEMAS[name]
            )
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(schema)),
                Path(root, f"{name}.parquet"),
            )
        return query(spark, root)

    return run_query


class TestLogs:
    def test_late_arrival_counts_user_as_new_at_minimum_delay(self, run):
        late = {"log_day": parse_month_day("07-12")}
        rows = [
            make_event_row("a", "07-10"),
            make_event_row("a", "07-10", **late),
            make_event_row("b", "07-10", **late),
            make_event_row(None, "07-10"),
        ]
        rows += [
            make_event_row("a", "07-30", log_day=parse_month_day("07-29")),
            make_event_row("a", "07-09"),
            make_event_row("a", "07-11", receive_time=None),
        ]
        expected = [
            (parse_month_day("07-10"), 0, 2, 1, 0.5),
            (parse_month_day("07-10"), 2, 2, 1, 1.0),
            (parse_month_day("07-30"), -1, 1, 1, 1.0),
        ]
        assert_rows(run(ingest.late_arrival_profile, raw_log=rows), expected)

    def test_21_consecutive_partitions_cover_one_watch_day(self, run):
        rows = [make_usage_row(None, f"05-{day:02d}") for day in [1, *range(1, 22)]]
        coverage = {
            row.folder: row[2:]
            for row in run(ingest.day_coverage_check, daily_activity=rows).collect()
        }
        assert len(coverage) == 77 and [
            day for day, row in coverage.items() if row[-1]
        ] == ["2023/05/15"]
        boundary_counts = [
            coverage[f"2023/05/{day}"][:3] for day in ("01", "14", "16", "22")
        ]
        assert boundary_counts == [(2, 14, 0), (1, 1, 0), (1, 0, 1), (0, 0, 7)]

    def test_id_is_flagged_as_shared_at_four_distinct_models(self, run):
        rows = [
            make_event_row("four", "07-10", model=model)
            for model in ("", "b", "b", "B", "B")
        ]
        rows += [
            make_event_row("four", "07-10", model="c", install_time=None),
            make_event_row("four", "07-10", "x", device=None),
        ]
        rows += [
            make_event_row("three", "07-10", model=model)
            for model in ("a", "b", "c", None)
        ] + [make_event_row(None, "07-10")] * 3
        assert_rows(
            run(identity.shared_id_report, raw_log=rows), [("four", 4, 2, 7, 0.5, "B")]
        )


class TestFeatures:
    def test_eligibility_funnel_thresholds_are_exclusive(self, run):
        days = "06-19 06-25 07-02"
        rows = make_usage_rows(
            "two records", "06-18 06-19 06-19 07-02 07-03"
        ) + make_usage_rows(None, days)
        rows += make_usage_rows(
            "seven days", days, install_day=parse_month_day("06-25")
        ) + make_usage_rows("eight days", days, install_day=parse_month_day("06-24"))
        rows += [
            make_usage_row("three models", "07-02", standard_model=model)
            for model in ("M1", "m1", None)
        ]
        assert_rows(
            run(features.eligibility_funnel, daily_activity=rows),
            [(MAIN_APP, 4, 3, 2, 1, 4)],
        )

    def test_each_window_uses_its_own_start_date(self, run):
        rows = make_usage_rows("a", "06-02 06-03 06-18 06-19 06-25 06-26 06-26")
        rows += [
            make_usage_row("b", "06-03"),
            make_usage_row("b", "06-03", standard_model=None),
        ]
        expected = [
            ("a", 1, 2, None, 3, 4, 6, 5, 6, 15, 10 / 7),
            ("b", 0, 0, None, 0, 0, None, 2, 2, 0, 0.0),
        ]
        assert_rows(run(features.features_multi_window, daily_activity=rows), expected)

    def test_latest_device_breaks_ties_by_highest_single_row_frequency(self, run):
        rows = [
            make_usage_row("a", "07-01", 9),
            *[make_usage_row("a", "07-02", 2)] * 2,
            make_usage_row("a", "07-02", 9, receive_day=parse_month_day("07-03")),
        ]
        rows += [
            make_usage_row("a", "07-02", 3, brand=None, os_standard_version=None),
            make_usage_row("b", "06-19", brand=None),
        ]
        rows += [make_usage_row("b", "06-19", brand="", os_standard_version="OS 12.1")]
        expected = [
            ("a", parse_month_day("07-02"), 1, None, None, 5.0),
            ("b", parse_month_day("06-19"), 1, "", "OS 12.1", 1.0),
        ]
        assert_rows(run(features.latest_device_features, daily_activity=rows), expected)

    def test_activity_sequence_is_ordered_by_receive_day_and_ends_at_watch_day(
        self, run
    ):
        rows = [
            *make_usage_rows("a", "04-30 05-01 07-09 07-10"),
            make_usage_row("a", "05-01", 4, log_day=parse_month_day("07-10")),
            make_usage_row(None, "05-01"),
        ]
        expected = [
            (
                MAIN_APP,
                "a",
                [parse_month_day("05-01"), parse_month_day("07-09")],
                [5, 1],
                [69, 1],
            )
        ]
        assert_rows(
            run(features.user_activity_sequences, daily_activity=rows), expected
        )

    def test_initial_use_frequency_sums_first_two_days_or_uses_default(self, run):
        rows = make_usage_rows(
            "a", "04-30 05-01 05-02 05-02 05-03", install_day=parse_month_day("05-01")
        )
        rows += [
            make_usage_row(
                "a", "07-08", install_day=parse_month_day("07-08"), receive_day=None
            ),
            make_usage_row("a", "07-09", install_day=parse_month_day("07-09")),
        ]
        expected = [
            (MAIN_APP, "a", parse_month_day("05-01"), 3.0, False),
            (MAIN_APP, "a", parse_month_day("07-08"), 2.0, True),
        ]
        assert_rows(run(features.initial_use_frequency, daily_activity=rows), expected)

    def test_cross_app_usage_includes_only_main_app_users(self, run):
        rows = [make_event_row("a", "07-10", app) for app in (MAIN_APP, "y", "x")] + [
            make_event_row("a", "07-11", app) for app in "xy"
        ]
        rows += [
            make_event_row("a", "07-12", ""),
            make_event_row("a", "07-12", None),
            make_event_row("b", "07-10"),
            make_event_row("c", "07-10", "x"),
        ]
        expected = [("a", 1, 4, 2, 0.2, "x", 1), ("b", 1, 0, 0, 1.0, None, 0)]
        assert_rows(run(features.cross_app_usage_features, raw_log=rows), expected)


class TestMerges:
    def test_join_fans_out_complete_matches_and_drops_other_rows(self, run):
        app_rows = [
            {"tdid": tdid, "game_share": share}
            for tdid, share in zip("aaab", [0.1, 0.1, None, math.nan])
        ]
        rows = [
            make_saved_features_row("a"),
            make_saved_features_row("a", t_alive_time=9),
            make_saved_features_row("a", None),
            make_saved_features_row("b", "M2"),
            make_saved_features_row("A", "m1"),
        ]
        audit_df = run(
            merge.merge_loss_audit,
            saved_features=rows,
            app_features=app_rows,
            device_info=[
                *[make_device_row("M1")] * 3,
                make_device_row("M2", math.nan),
                make_device_row(None),
            ],
        )
        dropped_statuses = [
            ("ok", "no_model"),
            ("incomplete", "incomplete"),
            ("missing", "missing"),
        ]
        assert_rows(
            audit_df,
            [
                ("ok", "ok", 2, 1, 12),
                *[(*statuses, 1, 1, 0) for statuses in dropped_statuses],
            ],
        )

    def test_unlisted_models_are_matched_by_normalized_name(self, run):
        rows = [
            make_saved_features_row("a"),
            make_saved_features_row("a", "m 1"),
            make_saved_features_row("a", "m 1", t_alive_time=9),
            make_saved_features_row("b", "X"),
            make_saved_features_row("c", None),
        ]
        unlisted_df = run(
            merge.unlisted_handset_models,
            saved_features=rows,
            device_info=[make_device_row("m1"), make_device_row("M1")],
        )
        assert_rows(unlisted_df, [("m 1", 2, 1, "M1"), ("X", 1, 1, None)])


class TestChurn:
    def test_daily_churn_rate_respects_lookback_and_label_windows(self, run):
        rows = (
            make_usage_rows("a", "05-12 05-13 05-14 06-01")
            + make_usage_rows("b", "05-12 05-13 05-25")
            + make_usage_rows("c", "07-01 07-02 07-03")
        )
        expected = [
            (MAIN_APP, parse_month_day("05-25"), 1, 1, 1.0),
            (MAIN_APP, parse_month_day("05-26"), 2, 1, 0.5),
        ]
        assert_rows(run(churn.churn_rate_daily_trend, daily_activity=rows), expected)

    def test_user_with_two_devices_is_counted_in_both_segments(self, run):
        segments_df = run(
            churn.churn_by_device_segment,
            saved_features=[
                make_saved_features_row("a"),
                make_saved_features_row("a", None),
                make_saved_features_row("b"),
            ],
            daily_activity=[make_usage_row("a", "05-08"), make_usage_row("b", "05-07")],
            device_info=[
                make_device_row("M1", 3.0, math.nan),
                make_device_row("M1", 2.0, 4.0),
                make_device_row(None),
            ],
        )
        matched_rows = [
            (*key, 2, 2, 1, 0.5)
            for key in [
                ("both", 3.0, 4.0),
                ("price", 3.0, None),
                ("network", None, 4.0),
            ]
        ]
        unmatched_rows = [
            (level, None, None, 1, 1, 1, 1.0) for level in ("both", "price", "network")
        ]
        assert_rows(
            segments_df,
            [*matched_rows, *unmatched_rows, ("total", None, None, 3, 2, 1, 0.5)],
        )

    def test_label_horizon_starts_on_watch_day(self, run):
        rows = (
            make_usage_rows("a", "05-22 06-05")
            + make_usage_rows("b", "06-04 06-08")
            + make_usage_rows("c", "06-04 07-09")
            + make_usage_rows("d", "06-04 07-10")
        )
        metrics_by_horizon = {
            1: (3, 0.75, 2),
            3: (3, 0.75, 2),
            7: (2, 0.5, 1),
            14: (2, 0.5, 1),
            28: (2, 0.5, 1),
        }
        result_df = run(
            churn.churn_by_label_horizon,
            daily_activity=[*rows, make_usage_row("e", "05-21")],
        )
        assert_rows(
            result_df,
            [
                (MAIN_APP, horizon, 4, *metrics)
                for horizon, metrics in metrics_by_horizon.items()
            ],
        )

    def test_churned_users_are_classified_by_other_app_usage(self, run):
        rows = [
            make_event_row(tdid, "07-23", app)
            for tdid in "abcd"
            for app in (MAIN_APP, "old")
        ]
        rows += [
            make_event_row(tdid, "07-24", app)
            for tdid, app in zip("aabbcd", [MAIN_APP, "new", "new", "old", "old", ""])
        ]
        expected = [
            (MAIN_APP, outcome, 1, 0.25)
            for outcome in ("returned", "new_app", "other_apps", "device_silent")
        ]
        assert_rows(run(churn.churn_app_or_device, raw_log=rows), expected)

    def test_return_with_new_id_and_same_install_counts_as_id_reset(self, run):
        events = [
            ("a", "07-10", 1),
            ("a", "07-30", 1),
            ("b", "07-23", 2),
            ("b2", "07-24", 2),
            ("c", "07-23", 0),
        ]
        rows = [
            make_event_row(tdid, day, install_time=install_time)
            for tdid, day, install_time in [*events, ("c2", "07-24", 0)]
        ]
        assert_rows(
            run(churn.churn_after_id_linking, raw_log=rows),
            [(MAIN_APP, 3, 2, 1, 2 / 3, 1 / 3)],
        )


class TestEngagement:
    def test_rolling_active_users_excludes_activity_outside_window(self, run):
        rows = [
            *make_usage_rows("a", "04-30 05-01 05-01"),
            make_usage_row("b", "05-07"),
            make_usage_row(None, "05-07"),
        ]
        metrics_by_day = {
            row[1]: row[2:]
            for row in run(
                engagement.active_users_rolling, daily_activity=rows
            ).collect()
        }
        expected = {
            "05-01": (1, 1, 1, 1.0),
            "05-07": (1, 2, 2, 0.5),
            "05-08": (0, 1, 2, 0.0),
            "05-30": (0, 0, 2, 0.0),
            "05-31": (0, 0, 1, 0.0),
            "06-06": (0, 0, 0, None),
        }
        assert (
            len(metrics_by_day) == 70
            and {day: metrics_by_day[parse_month_day(day)] for day in expected}
            == expected
        )

    def test_day_n_retention_requires_activity_on_exact_day(self, run):
        rows = [
            make_usage_row(
                tdid, "07-02", install_day=parse_month_day("07-02"), receive_day=None
            )
            for tdid in ("a", "b", None)
        ]
        rows += make_usage_rows("a", "07-03 07-03 07-04 07-09") + make_usage_rows(
            "b", "07-03"
        )
        expected = [
            (MAIN_APP, parse_month_day("07-02"), day, 2, users, users / 2)
            for day, users in {1: 2, 3: 0, 7: 1}.items()
        ]
        assert_rows(
            run(engagement.install_cohort_retention, daily_activity=rows), expected
        )

    def test_censored_intervals_stay_at_risk_until_censoring_time(self, run):
        rows = (
            make_usage_rows("a", "07-03 07-04 07-06")
            + make_usage_rows("b", "07-08 07-08")
            + make_usage_rows("c", "07-09")
        )
        expected = [
            (MAIN_APP, 1, 4, 1, 0.75),
            (MAIN_APP, 2, 2, 1, 0.375),
            (MAIN_APP, 3, 1, 0, 0.375),
        ]
        assert_rows(run(engagement.return_time_curve, daily_activity=rows), expected)

    def test_forecast_transitions_half_of_light_users_to_silent_each_week(self, run):
        rows = (
            make_usage_rows("a", "07-01 07-02 07-03")
            + make_usage_rows("b", "06-26")
            + make_usage_rows("c", "07-03 07-04 07-05 07-06 07-09")
        )
        expected = [
            (MAIN_APP, week, *state)
            for week in range(13)
            for state in {
                "silent": 2 - 0.5**week,
                "light": 0.5**week,
                "regular": 0.0,
                "heavy": 1.0,
            }.items()
        ]
        assert_rows(run(engagement.engagement_forecast, daily_activity=rows), expected)


class TestStatistics:
    def test_quantiles_use_nearest_rank_method(self, run):
        rows = [
            make_saved_features_row("a", t_alive_time=days)
            for days in (2, 4, 4, 4, 5, 5, 7, 9)
        ] + [make_saved_features_row("b")]
        profile_df = run(
            statistics.feature_profile_by_label,
            saved_features=rows,
            daily_activity=[make_usage_row("b", "05-01")],
        )
        expected = [
            (1.0, 8, 5.0, 2.0, 2.0, 4.0, 9.0, 9.0),
            (0.0, 1, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0),
        ]
        assert_rows(
            profile_df.where("feature = 't_alive_time'").drop("feature"), expected
        )

    def test_ties_share_rank_and_constant_features_have_null_correlation(self, run):
        rows = [
            make_saved_features_row("a", t_mean=0),
            make_saved_features_row("b", t_mean=1),
            make_saved_features_row("c", t_mean=5),
        ]
        correlations = run(
            statistics.feature_correlations,
            saved_features=rows,
            daily_activity=[make_usage_row("a", "05-07")],
        ).collect()
        non_null_correlations = [row for row in correlations if row[2:] != (None, None)]
        assert len(correlations) == 66
        assert_rows(
            non_null_correlations,
            [("t_mean", "label", math.sqrt(3 / 7), math.sqrt(3) / 2)],
        )

    def test_value_on_bin_edge_is_assigned_to_lower_bin(self, run):
        baseline_row = make_saved_features_row(
            "a", f_sum=3, f_period_active=3, t_near_use_diff=2
        )
        drift_df = run(
            statistics.feature_drift,
            saved_features=[baseline_row],
            daily_activity=make_usage_rows("b", "06-19 07-01 07-02"),
        )
        no_drift_rows = [
            (name, 1, 1, 2, 0.0)
            for name in ("f_sum", "f_period_active", "t_near_use_diff")
        ]
        assert_rows(drift_df, [*no_drift_rows, ("t_alive_time", 1, 1, 2, math.log(3))])

    def test_minmax_scales_constant_feature_to_midpoint(self, run):
        rows = [
            make_saved_features_row("a", None, t_alive_time=days)
            for days in (8, 10, 16)
        ]
        expected = [
            ("a", None, days, *[0.5] * 10, scaled)
            for days, scaled in {8.0: 0.0, 10.0: 0.25, 16.0: 1.0}.items()
        ]
        assert_rows(
            run(statistics.minmax_scaled_features, saved_features=rows), expected
        )

    def test_label_index_orders_retained_class_first_on_tie(self, run):
        rows = [
            make_saved_features_row("a"),
            make_saved_features_row("a", "M2"),
            make_saved_features_row("b"),
            make_saved_features_row("c"),
        ]
        label_index_df = run(
            statistics.label_index,
            saved_features=rows,
            daily_activity=make_usage_rows("a", "05-01 05-07"),
        )
        assert_rows(label_index_df, [("0.0", 0, 2, 1, 0.5), ("1.0", 1, 2, 2, 0.5)])


class TestScores:
    def test_segment_uses_latest_device_before_watch_day(self, run):
        rows = [
            make_usage_row("a", "05-01", platform=9),
            make_usage_row("a", "05-14", brand=None),
            make_usage_row("a", "05-14"),
        ]
        rows += [
            make_usage_row("a", "05-15", brand="later"),
            make_usage_row("b", "05-02"),
            make_usage_row("b", "05-22"),
        ]
        score_rows = [
            score("a", 0.9),
            score("b", 0.9),
            score("b", 0.9),
            score("unseen", 0.1),
        ]
        expected = [
            (1, 1, "B1", 2, 1, 0, 0, 2 / 3, 1.0, 0.8, 0.5),
            (1, None, None, 0, 0, 1, 0, 0.0, 0.0, 0.0, None),
        ]
        assert_rows(
            run(
                scores.model_report_by_segment,
                past_scores=score_rows,
                daily_activity=rows,
            ),
            expected,
        )

    def test_recency_baseline_threshold_is_inclusive(self, run):
        rows = [
            make_saved_features_row("stays", t_near_use_diff=1),
            make_saved_features_row("leaves", t_near_use_diff=2),
        ]
        report_df = run(
            scores.recency_baseline_report,
            saved_features=rows,
            daily_activity=[make_usage_row("stays", "05-01")],
        )
        no_predicted_churn_rows = [
            (days, 0, 0, 1, 1, 0.0, 0.0, 0.0, 0.5) for days in range(3, 15)
        ]
        assert_rows(
            report_df,
            [
                (1, 1, 1, 0, 0, 0.5, 1.0, 2 / 3, 0.5),
                (2, 1, 0, 0, 1, 1.0, 1.0, 1.0, 1.0),
                *no_predicted_churn_rows,
            ],
        )

    def test_run_comparison_includes_only_users_scored_in_both_runs(self, run):
        first_run_rows = [
            score(tdid, p)
            for tdid, p in zip("aabcdef", [0.9, 0.1, 0.9, 0.1, 0.9, 0.1, 0.9])
        ]
        second_run_rows = [
            score(tdid, p, 2) for tdid, p in zip("abcde", [0.9, 0.1, 0.9, 0.1, 0.1])
        ]
        score_rows = [*first_run_rows, *second_run_rows, score("a", 0.9, 3, "05-22")]
        result_df = run(
            scores.run_comparison,
            past_scores=score_rows,
            daily_activity=[make_usage_row("d", "05-21")],
        )
        assert_rows(result_df, [(1, 2, 1, 1, 2, 1, 1, 1 / math.sqrt(3))])

    def test_lift_by_decile_breaks_score_ties_by_id(self, run):
        score_rows = [
            score(tdid, p) for tdid, p in zip("abBcc", [0.9, 0.5, 0.5, 0.2, 0.1])
        ] + [score("b", 0.9, 2)]
        lift_df = run(
            scores.lift_by_decile,
            past_scores=score_rows,
            daily_activity=[make_usage_row("b", "05-15"), make_usage_row("c", "05-21")],
        )
        expected = [
            (1, 1, 1, 1, 2.0, 0.5),
            (1, 3, 1, 1, 2.0, 1.0),
            (1, 6, 1, 0, 0.0, 1.0),
            (1, 8, 1, 0, 0.0, 1.0),
        ]
        assert_rows(lift_df, [*expected, (2, 1, 1, 0, None, None)])

    def test_decile_migration_orders_runs_by_watch_day(self, run):
        score_rows = [
            score("a", 0.9, 7),
            score("b", 0.1, 7),
            score("b", 0.9, 3, "05-22"),
            score("c", 0.1, 3, "05-22"),
        ]
        expected = [(7, 3, 1, None, 1), (7, 3, 6, 1, 1), (7, 3, None, 6, 1)]
        assert_rows(run(scores.risk_decile_migration, past_scores=score_rows), expected)


class TestStability:
    def test_stay_time_excludes_duplicates_and_invalid_durations(self, run):
        durations = [(1, 0), (2, 86_400), (2, 86_400), (3, 86_401), (4, -1), (5, None)]
        sessions = [
            session(session_id, stay_seconds=duration)
            for session_id, duration in durations
        ]
        result_df = run(
            stability.stay_and_exception_features,
            daily_activity=[make_usage_row("a", "06-19"), make_usage_row("b", "07-02")],
            session_reports=[*sessions, session(6, "b", "07-03")],
            crash_reports=[
                make_crash_row(1),
                make_crash_row(1),
                make_crash_row(2, error=None),
                make_crash_row(3, "b", app_key="x"),
                make_crash_row(4, "c"),
            ],
        )
        assert_rows(result_df, [("a", 43_200.0, 2 / 14), ("b", 0.0, 0.0)])

    def test_churn_by_crash_cause_controls_for_activity_level(self, run):
        rows = (
            make_usage_rows("a", "06-19")
            + make_usage_rows("b", "07-02 07-02 07-09")
            + make_usage_rows("c", "06-20 06-21 07-03")
            + make_usage_rows("d", "07-03")
        )
        stack = {"frames": [None, "lib.io", "app.save", "app.main"]}
        crashes = [
            make_crash_row(1, **stack),
            make_crash_row(1, **stack),
            make_crash_row(2, **stack),
            make_crash_row(3, "c", **stack),
        ]
        crashes += [
            make_crash_row(4, "c", error=None, frames=None),
            make_crash_row(5, "d"),
            make_crash_row(6, "b", "07-03"),
        ]
        expected = [
            ("Timeout", "app.save", 3, 2, 1, 0.5, 2.0),
            (None, None, 1, 1, 0, 0.0, None),
        ]
        assert_rows(
            run(
                stability.churn_by_crash_cause,
                daily_activity=rows,
                crash_reports=crashes,
            ),
            expected,
        )

    def test_crash_is_attributed_only_to_most_recently_started_session(self, run):
        sessions = [
            session(
                1,
                "at the end",
                start_time=1000,
                stay_seconds=2,
                app_version="at the end",
            ),
            session(
                2,
                "just after",
                start_time=1000,
                stay_seconds=2,
                app_version="just after",
            ),
            session(
                3, "overlap", start_time=1000, stay_seconds=99, app_version="overtaken"
            ),
            session(
                4,
                "overlap",
                start_time=2000,
                stay_seconds=86_401,
                app_version="overtaken",
            ),
            session(5, "tie", start_time=3000, stay_seconds=9, app_version="lesser id"),
            *[session(6, "tie", start_time=3000, stay_seconds=None, app_version=None)]
            * 2,
            session(7, "tie", start_time=9000, app_version=None),
            session(8, start_time=0, app_version="never begun"),
        ]
        crash_times = {
            "at the end": 3000,
            "just after": 3001,
            "overlap": 3000,
            "tie": 3000,
        }
        crashes = [
            make_crash_row(report_id, tdid, crash_time=crash_time)
            for report_id, (tdid, crash_time) in enumerate(crash_times.items())
        ]
        crashes += [
            make_crash_row(
                9, "tie", crash_time=9000, error={"kind": "Timeout", "fatal": False}
            )
        ]
        expected = [
            ("at the end", 1, 1, 1, 1, 0.0, 0.0),
            ("just after", 1, 1, 0, 0, 1.0, 1.0),
            ("overtaken", 2, 1, 0, 0, 1.0, 1.0),
            ("lesser id", 1, 1, 0, 0, 1.0, 1.0),
            (None, 2, 1, 1, 1, 0.5, 0.0),
        ]
        releases_df = run(
            stability.release_stability, session_reports=sessions, crash_reports=crashes
        )
        assert_rows(releases_df.drop("app_key"), expected)


def test_new_install_churn_uses_first_two_days_for_features_and_next_week_for_labels(
    run,
):
    def make_install_rows(
        tdid: str, day: str, later_days: str = "", **overrides
    ) -> list[dict]:
        return make_usage_rows(
            tdid, f"{day} {later_days}", install_day=parse_month_day(day), **overrides
        )

    rows = [
        row
        for i in range(10)
        for row in make_install_rows(f"stays{i}", "05-11", "05-12 05-19")
    ]
    rows += [
        row
        for i in range(10)
        for row in make_install_rows(f"leaves{i}", "06-10", "06-19")
    ]
    rows += (
        make_install_rows("a", "06-19", "06-20", standard_model=None)
        + make_usage_rows("a", "06-27")
        + make_install_rows("b", "07-01", "07-10")
    )
    rows += make_install_rows(
        "c", "07-02", "07-03 07-04", standard_model="unlisted"
    ) + make_install_rows("d", "07-09")
    result_df = run(
        training.new_install_churn_job,
        daily_activity=rows,
        device_info=[make_device_row("M1"), make_device_row("M1", 2.0)],
    )
    expected = [
        ("a", parse_month_day("06-19"), 2.0, 0.0, False),
        ("b", parse_month_day("07-01"), 1.0, 1.0, True),
    ]
    expected += [("c", parse_month_day("07-02"), 2.0, None, False)]
    assert_rows(
        result_df.withColumn("churn_probability", F.col("churn_probability") > 0.5),
        expected,
    )
