"""Test approximate queries and fitted models against brute-force results on the messy tables."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ebbtide.learning.segments import usage_segments
from ebbtide.operators.features import MODEL_FEATURES
from ebbtide.operators.sketches import find_heavy_hitters
from ebbtide.queries import engagement, ingest, scores, statistics, training
from ebbtide.queries.sql_parts import LABELLED_FEATURES, VISITS, days_sql
from ebbtide.sources.tables import create_small_table
from tests.compare import assert_rows, connect_duckdb, fetch_sql_rows


def query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def compute_log_z_scores(features_pdf: pd.DataFrame) -> np.ndarray:
    logs = np.log1p(features_pdf.to_numpy(float))
    return np.where(
        np.ptp(logs, axis=0) > 0,
        (logs - logs.mean(axis=0)) / np.maximum(logs.std(axis=0), 1e-300),
        0,
    )


def test_approx_active_users_are_close_to_exact_counts(spark, messy_dir):
    exact_sql = f"""
        SELECT app_key, day, n, sum(freq), count(DISTINCT tdid)
        FROM {VISITS} JOIN (SELECT *, unnest([7, 14, 30]) AS n FROM {days_sql("2023-05-01", "2023-07-09")})
             ON day - receive_day BETWEEN 0 AND n - 1
        GROUP BY day, n, ROLLUP (app_key)"""
    exact_counts = {row[:3]: row[3:] for row in fetch_sql_rows(exact_sql, messy_dir)}
    estimates = engagement.approx_active_users(spark, messy_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(exact_counts.keys())
    for row in estimates:
        event_count, user_count = exact_counts[row[:3]]
        assert row.events == event_count
        assert row.approx_users == pytest.approx(user_count, rel=0.05, abs=3)


def test_approx_quantiles_are_within_rank_tolerance(spark, messy_dir):
    features_pdf = query_to_pandas("FROM saved_features", messy_dir)
    quantiles = statistics.approx_feature_quantiles(spark, messy_dir).collect()
    assert sorted(row[:3] for row in quantiles) == sorted(
        (x, k, len(features_pdf)) for x in MODEL_FEATURES for k in range(1, 32)
    )
    for row in quantiles:
        values = features_pdf[row.feature]
        rank = row.cut_number * len(features_pdf) / 32
        tolerance = 0.002 * len(features_pdf) + 1
        assert (values == row.cut_value).any()
        assert (values < row.cut_value).sum() <= rank + tolerance
        assert (values <= row.cut_value).sum() >= rank - tolerance


def assert_heavy_hitters(heavy_hitters: list, exact_counts: dict[tuple, int]) -> None:
    daily_totals = Counter()
    for (day, _), count in exact_counts.items():
        daily_totals[day] += count
    assert {
        key
        for key, count in exact_counts.items()
        if count > 0.002 * daily_totals[key[0]]
    } <= {row[:2] for row in heavy_hitters}
    for row in heavy_hitters:
        assert row.day_events == daily_totals[row.log_day]
        assert (
            exact_counts[row[:2]]
            >= 0.001 * row.day_events
            >= abs(row.approx_events - exact_counts[row[:2]])
        )


def test_finds_heavy_hitters_in_messy_log(spark, messy_dir):
    counts = fetch_sql_rows(
        "SELECT log_day, tdid, count(*) FROM raw_log WHERE tdid IS NOT NULL GROUP BY ALL",
        messy_dir,
    )
    assert_heavy_hitters(
        ingest.approx_heavy_ids(spark, messy_dir).collect(),
        {row[:2]: row[2] for row in counts},
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    tdid_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 480 = 1 THEN 'just heavy' WHEN id % 1020 = 2 THEN 'too light' END"
    raw_df = spark.range(300_000).selectExpr(
        f"coalesce({tdid_expr}, string(id)) AS tdid", "DATE '2024-03-04' AS log_day"
    )
    counts = raw_df.groupBy("log_day", "tdid").count().toArrow().to_pylist()
    assert_heavy_hitters(
        find_heavy_hitters(raw_df).collect(),
        {(row["log_day"], row["tdid"]): row["count"] for row in counts},
    )


def test_bootstrap_intervals_match_normal_approximation(spark, messy_dir):
    def standard_error(successes: int, failures: int) -> float:
        return math.sqrt(successes * failures / (successes + failures) ** 3)

    runs_pdf = query_to_pandas(scores.RUN_QUALITY_SQL, messy_dir).set_index("run_id")
    intervals = scores.metric_confidence_intervals(spark, messy_dir).collect()
    assert len(intervals) == 3 * len(runs_pdf)
    for row in intervals:
        run = runs_pdf.loc[row.run_id]
        assert row.estimate == pytest.approx(run[row.metric])
        if run.tp + run.fp == 0:
            assert row.low == row.high == row.estimate
            continue
        metric_se = {
            "precision": standard_error(run.tp, run.fp),
            "recall": standard_error(run.tp, run.fn),
            "auc": math.hypot(
                standard_error(run.tp, run.fn), standard_error(run.tn, run.fp)
            )
            / 2,
        }[row.metric]
        expected = row.estimate - 1.96 * metric_se, row.estimate + 1.96 * metric_se
        assert (row.low, row.high) == pytest.approx(expected, abs=0.5 * metric_se)


def test_logistic_coefficients_match_newtons_method(spark, messy_dir):
    train_pdf = query_to_pandas(f"FROM {LABELLED_FEATURES}", messy_dir)
    x = np.column_stack(
        [compute_log_z_scores(train_pdf[list(MODEL_FEATURES)]), np.ones(len(train_pdf))]
    )
    penalty = np.diag([0.01] * len(MODEL_FEATURES) + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - train_pdf.label.to_numpy()) / len(x) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + penalty, gradient)

    expected = dict(zip([*MODEL_FEATURES, "intercept"], weights))
    assert dict(
        training.logistic_churn_model(spark, messy_dir).collect()
    ) == pytest.approx(expected, 1e-3, 1e-6)


def test_users_are_assigned_to_nearest_centroid_and_segments_are_ordered_by_size(
    spark, messy_dir
):
    agg_exprs = "max(t_near_use_diff), max(t_mean), max(f_period_active), max(f_mean), max(t_alive_time)"
    users_pdf = query_to_pandas(
        f"SELECT tdid, {agg_exprs} FROM saved_features GROUP BY tdid", messy_dir
    ).set_index("tdid")
    assignments_pdf = statistics.usage_segments(spark, messy_dir).toPandas()
    assert sorted(assignments_pdf.tdid) == sorted(users_pdf.index)

    points = compute_log_z_scores(users_pdf.loc[assignments_pdf.tdid])
    segments = assignments_pdf.segment.to_numpy()
    sizes = np.bincount(segments)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(len(sizes))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert len(sizes) == 5 and list(sizes) == sorted(sizes, reverse=True)
    assert assignments_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), segments]
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (assignments_pdf.distance**2).mean() <= 0.65 * (points**2).sum(axis=1).mean()


def test_segment_count_is_capped_by_distinct_feature_vectors(spark):
    users_df = create_small_table(
        spark,
        [("a", 9.0), ("b", 1.0), ("c", 1.0), ("c", 0.0)],
        "tdid string, f_mean double",
    )
    assert_rows(
        usage_segments(users_df, habits=["f_mean"]),
        [("a", 1, 0.0), ("b", 0, 0.0), ("c", 0, 0.0)],
    )
