"""Test the standard training queries on the messy tables: exact counts against SQL, and holdout model quality."""

import math
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.learning.experiments import compare_feature_sets
from ebbtide.learning.forest import ChurnForest
from ebbtide.learning.sampling import downsample, split_users
from ebbtide.learning.survival import SURVIVAL_FEATURES, days_to_return
from ebbtide.operators.features import MODEL_FEATURES
from ebbtide.queries import inputs, merge, streams, training
from ebbtide.queries.inputs import (
    MAIN_APP,
    STORE_DAYS,
    TRACKED_APPS,
    read_activity,
    load_labelled_features,
    saved_features,
)
from ebbtide.queries.sql_parts import (
    EXTRACTED_USAGE,
    IS_MAIN_APP,
    LABELLED_FEATURES,
    stability_features_sql,
    usage_features_sql,
)
from tests.compare import assert_matches_sql, assert_rows, fetch_sql_rows

ROW_KEY = "tdid, standard_model, t_alive_time"


def count_saved_features(data_dir: str) -> tuple[int, int]:
    return fetch_sql_rows(
        f"SELECT count(*), count(*) FILTER (label = 1) FROM {LABELLED_FEATURES}",
        data_dir,
    )[0]


def count_built_features(
    data_dir: str, watch_day, app_key: str = MAIN_APP, usage: str = "daily_activity"
) -> tuple[int, int]:
    """Return the total and churned feature row counts for a watch day."""
    sql = f"""
        SELECT count(*), count(*) FILTER (NOT EXISTS (
            FROM {usage} a
            WHERE a.tdid = f.tdid AND a.app_key = f.app_key AND log_day - DATE '{watch_day}' BETWEEN 0 AND 6))
        FROM {usage_features_sql(str(watch_day), 14, usage)} f WHERE app_key = '{app_key}'"""
    return fetch_sql_rows(sql, data_dir)[0]


def assert_sample_size(sample_size: int, population_size: int, fraction: float) -> None:
    assert abs(sample_size - population_size * fraction) <= 4 * math.sqrt(
        population_size * fraction * (1 - fraction)
    )


def assert_valid_holdout(
    report, counts: tuple[int, int], retained_ratio: float
) -> None:
    total, churned = counts
    holdout_count = report.tp + report.fp + report.fn + report.tn
    assert (report.feature_rows, report.churned_rows) == counts
    assert_sample_size(
        report.train_rows + holdout_count - churned, total - churned, retained_ratio
    )
    assert_sample_size(holdout_count, report.train_rows + holdout_count, 0.3)


def compute_roc_auc(rows) -> float:
    churned_scores, retained_scores = (
        [row.churn_probability for row in rows if row.label == label]
        for label in (1, 0)
    )
    return fmean(
        (a > b) + (a == b) / 2 for a in churned_scores for b in retained_scores
    )


def test_training_from_saved_features(spark, messy_dir):
    (report,) = training.train_from_saved_features_job(spark, messy_dir).collect()
    assert_valid_holdout(report, count_saved_features(messy_dir), 0.1)
    assert (
        report.kept_rows
        == report.train_rows + report.tp + report.fp + report.fn + report.tn
    )
    assert report.recall > 0.8


def test_building_features_and_training(spark, messy_dir):
    (report,) = training.feature_and_train_job(spark, messy_dir).collect()
    assert_valid_holdout(report, count_built_features(messy_dir, "2023-07-03"), 0.5)
    assert report.auc > 0.7


def test_training_from_raw_logs(spark, messy_dir):
    (report,) = training.raw_log_to_churn_model(spark, messy_dir).collect()
    assert [(report.extract_rows,)] == fetch_sql_rows(
        f"SELECT count(*) FROM {EXTRACTED_USAGE}", messy_dir
    )
    assert_valid_holdout(
        report,
        count_built_features(messy_dir, "2023-07-24", usage=EXTRACTED_USAGE),
        0.5,
    )
    assert report.auc > 0.6


def test_training_set_samples_all_churned_and_ten_percent_of_retained_rows(
    spark, messy_dir
):
    training_df = training.training_set_build(spark, messy_dir)
    expected_sql = f"SELECT {ROW_KEY}, [{', '.join(MODEL_FEATURES)}] AS features, label FROM {LABELLED_FEATURES}"
    assert_matches_sql(training_df.drop("sampled"), expected_sql, messy_dir)
    total, churned = count_saved_features(messy_dir)
    sampled_counts = dict(
        training_df.filter("sampled").groupBy("label").count().collect()
    )
    assert sampled_counts[1.0] == churned
    assert_sample_size(sampled_counts[0.0], total - churned, 0.1)


def test_train_and_test_users_are_disjoint(spark, messy_dir):
    split_df = training.split_by_user(spark, messy_dir)
    assert_matches_sql(
        split_df.drop("split"), f"SELECT {ROW_KEY} FROM saved_features", messy_dir
    )
    user_splits = {(row.tdid, row.split) for row in split_df.collect()}
    assert len(user_splits) == len(dict(user_splits))
    assert_sample_size(
        sum(split == "test" for _, split in user_splits), len(user_splits), 0.3
    )


def test_only_holdout_rows_have_predictions(spark, messy_dir):
    rows = training.forest_holdout_predictions(spark, messy_dir).collect()
    assert_rows(
        [row[:4] for row in rows],
        fetch_sql_rows(f"SELECT {ROW_KEY}, label FROM {LABELLED_FEATURES}", messy_dir),
    )
    assert {row[-2:] for row in rows if row.split == "train"} == {(None, None)}
    holdout_rows = [row for row in rows if row.split == "test"]
    assert_sample_size(len(holdout_rows), len(rows), 0.3)
    assert compute_roc_auc(holdout_rows) > 0.7


def test_trains_one_forest_per_app(spark, messy_dir):
    reports = training.forest_per_app(spark, messy_dir).collect()
    assert sorted(report.app_key for report in reports) == sorted(TRACKED_APPS)
    for report in reports:
        assert_valid_holdout(
            report, count_built_features(messy_dir, "2023-07-03", report.app_key), 0.5
        )
        assert report.auc > 0.6


def test_inactive_users_have_higher_churn_scores(spark, messy_dir):
    sql = f"SELECT {ROW_KEY}, t_near_use_diff > 7 FROM {usage_features_sql('2023-07-10', 14)} WHERE {IS_MAIN_APP}"
    is_inactive = {row[:3]: row[3] for row in fetch_sql_rows(sql, messy_dir)}
    scores = training.score_current_users(spark, messy_dir).collect()
    assert_rows([row[:3] for row in scores], is_inactive)
    inactive_scores, active_scores = (
        [row.churn_probability for row in scores if is_inactive[row[:3]] == flag]
        for flag in (True, False)
    )
    assert fmean(inactive_scores) > fmean(active_scores)


def test_stream_scores_cover_users_eligible_on_final_watch_day(spark, messy_dir):
    scores_df = streams.stream_churn_scoring(spark, messy_dir)
    eligible_users_sql = f"""
        SELECT tdid, DATE '2023-07-11' AS watch_day, count(*) AS feature_rows
        FROM {usage_features_sql("2023-07-11", 14)} WHERE {IS_MAIN_APP} GROUP BY tdid"""
    assert_matches_sql(
        scores_df.drop("churn_probability"), eligible_users_sql, messy_dir
    )
    assert all(0 <= row.churn_probability <= 1 for row in scores_df.collect())


def test_grid_search_scores_each_row_once_per_config_and_flags_best(spark, messy_dir):
    results = training.forest_parameter_search(spark, messy_dir).collect()
    total, _ = count_saved_features(messy_dir)
    assert_rows(
        [row[:3] for row in results],
        [(trees, depth, total) for trees in (10, 30) for depth in (3, 5, 8)],
    )
    assert all(row.min_auc <= row.mean_auc <= row.max_auc for row in results)
    (best,) = [row for row in results if row.is_best]
    assert best.mean_auc == max(row.mean_auc for row in results) > 0.7


def test_backtest_trains_on_previous_week(spark, messy_dir):
    mondays = ["2023-06-05", "2023-06-12", "2023-06-19", "2023-06-26", "2023-07-03"]
    weeks = sorted(training.forest_weekly_backtest(spark, messy_dir).collect())
    assert [str(week.watch_day) for week in weeks] == mondays[1:]
    for week, previous_monday in zip(weeks, mondays):
        total, churned = count_built_features(messy_dir, previous_monday)
        assert_sample_size(week.train_rows - churned, total - churned, 0.5)
        assert (week.test_rows, week.churned_rows) == count_built_features(
            messy_dir, week.watch_day
        )
        assert (week.tp + week.fp + week.fn + week.tn, week.tp + week.fn) == (
            week.test_rows,
            week.churned_rows,
        )
        assert week.auc > 0.7


def test_merged_feature_sets_are_evaluated_on_same_rows(spark, messy_dir):
    sql = f"""
        SELECT count(*), count(*) FILTER (tdid IN (SELECT tdid FROM {LABELLED_FEATURES} WHERE label = 1))
        FROM ({merge.MERGED_FEATURES_SQL})"""
    results = training.forest_merged_features(spark, messy_dir).collect()
    assert [row.feature_set for row in results] == ["action", "action_device", "all"]
    assert {(row.merged_rows, row.churned_rows) for row in results} == set(
        fetch_sql_rows(sql, messy_dir)
    )
    assert all(
        row.test_rows == results[0].test_rows and row.roc_auc > 0.7 for row in results
    )


def test_merged_feature_sets_preserve_rows_with_infinite_values(
    spark, messy_dir, monkeypatch
):
    game_share = (
        F.col("game_share")
        + F.lit([math.inf, -math.inf, 0.0])[F.pmod(F.hash("tdid"), F.lit(3))]
    )
    app_features_df = inputs.app_features(spark, messy_dir).withColumn(
        "game_share", game_share
    )
    monkeypatch.setattr(inputs, "app_features", lambda *_: app_features_df)
    ((expected,),) = fetch_sql_rows(
        f"SELECT count(*) FROM ({merge.MERGED_FEATURES_SQL})", messy_dir
    )
    assert [
        row.merged_rows
        for row in training.forest_merged_features(spark, messy_dir).collect()
    ] == [expected] * 3


def test_extended_feature_sets_preserve_all_rows(spark, messy_dir):
    results = training.forest_extended_features(spark, messy_dir).collect()
    assert [(row.row_count, row.churned_rows) for row in results] == [
        count_built_features(messy_dir, "2023-07-03")
    ] * 3
    assert all(row.roc_auc > 0.7 for row in results)


def test_adding_predictive_feature_improves_auc(spark):
    key_exprs = (
        "string(id) AS tdid",
        "'M1' AS standard_model",
        "double(id % 7) AS t_alive_time",
    )
    df = spark.range(2000).selectExpr(
        *key_exprs, "string(id % 50) AS ram", "double(id % 50 % 3 = 0) AS label"
    )
    results = compare_feature_sets(
        df, {"without": ["t_alive_time"], "with": ["t_alive_time", "ram"]}
    ).collect()
    assert results[0].roc_auc < 0.6 and results[1].roc_auc > 0.99


def test_trains_and_scores_with_full_feature_vector(spark, messy_dir):
    rows = training.full_vector_churn_job(spark, messy_dir).collect()
    vector_queries = [
        f"""SELECT DATE '{day}', {ROW_KEY}, [{", ".join(MODEL_FEATURES)}, t_stay, f_exception]
            FROM {usage_features_sql(day, 14)} JOIN {stability_features_sql(day)} USING (tdid) WHERE {IS_MAIN_APP}"""
        for day in ("2023-07-03", "2023-07-10")
    ]
    expected = fetch_sql_rows(" UNION ALL ".join(vector_queries), messy_dir)
    assert_rows(
        [(*row[:4], *row.features) for row in rows],
        [(*row[:4], *row[4]) for row in expected],
    )

    groups = {
        (row.watch_day.day, row.split, row.label, row.churn_probability is not None)
        for row in rows
    }
    train_test_groups = {
        (3, split, label, split == "test")
        for split in ("train", "test")
        for label in (0.0, 1.0)
    }
    assert groups == {
        *train_test_groups,
        (3, "dropped", 0.0, False),
        (10, "current", None, True),
    }
    assert (
        sum(row.label == 1 for row in rows)
        == count_built_features(messy_dir, "2023-07-03")[1]
    )
    assert compute_roc_auc([row for row in rows if row.split == "test"]) > 0.7


def test_median_days_to_return_match_maximum_likelihood_estimate(spark, messy_dir):
    max_features_sql = ", ".join(f"max({name})::DOUBLE" for name in SURVIVAL_FEATURES)
    sql = f"""
        SELECT tdid, min(log_day) IS NOT NULL, coalesce(min(log_day) - DATE '2023-04-30', 70), {max_features_sql}
        FROM saved_features LEFT JOIN (SELECT tdid, min(log_day) AS log_day FROM daily_activity
                                       WHERE {IS_MAIN_APP} AND log_day <= '2023-07-09' GROUP BY tdid) USING (tdid)
        GROUP BY tdid"""
    users = sorted(fetch_sql_rows(sql, messy_dir))
    actual = sorted(training.days_to_return_model(spark, messy_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in users]

    # Newton's method, parameterised by 1 / scale and coefficients / scale so that the log-likelihood is concave.
    returned, durations, *covariates = np.array([row[1:] for row in users], float).T
    design_matrix = np.column_stack(
        [np.log(durations), -np.ones(len(users)), *-np.log1p(covariates)]
    )
    params = np.eye(design_matrix.shape[1])[0] / 10
    for _ in range(60):
        cum_hazard = np.exp(design_matrix @ params)
        scale_gradient = np.eye(len(params))[0] * returned.sum() / params[0]
        neg_hessian = design_matrix.T @ (design_matrix * cum_hazard[:, None]) + np.diag(
            scale_gradient / params[0]
        )
        params += (
            np.linalg.solve(
                neg_hessian, design_matrix.T @ (returned - cum_hazard) + scale_gradient
            )
            / 2
        )
    medians = np.exp(
        (math.log(math.log(2)) - design_matrix[:, 1:] @ params[1:]) / params[0]
    )
    assert [row.median_days for row in actual] == pytest.approx(medians, rel=1e-3)


def test_median_days_is_null_when_no_user_returns(spark, messy_dir):
    predictions_df = days_to_return(
        saved_features(spark, messy_dir),
        read_activity(spark, messy_dir).limit(0),
        STORE_DAYS,
    )
    assert_rows(predictions_df.drop("tdid").distinct(), [(False, 70, None)])


def test_downsampling_retained_rows_increases_recall(spark, messy_dir):
    results = sorted(training.sampling_ratio_comparison(spark, messy_dir).collect())
    downsampled, _, baseline = results
    assert [row[:3] for row in results] == [
        (percent, *count_saved_features(messy_dir)) for percent in (10, 50, 100)
    ]
    assert len({(row.tp + row.fn, row.fp + row.tn) for row in results}) == 1
    assert (
        baseline.train_rows + baseline.tp + baseline.fp + baseline.fn + baseline.tn
        == baseline.feature_rows
    )
    assert downsampled.recall > baseline.recall


def test_raw_and_corrected_probabilities_are_binned_over_same_holdout_rows(
    spark, messy_dir
):
    train_df, test_df = split_users(load_labelled_features(spark, messy_dir))
    bins = {}
    for row in (
        ChurnForest.fit(downsample(train_df, 0.1), training.FOREST)
        .score(test_df)
        .collect()
    ):
        raw = row.churn_probability
        for variant, probability in {
            "raw": raw,
            "corrected": raw / (raw + 10 * (1 - raw)),
        }.items():
            metrics = probability, row.label, (probability - row.label) ** 2
            bins.setdefault((variant, min(int(10 * probability), 9)), []).append(
                metrics
            )
    expected = [
        (*key, len(rows), *map(fmean, zip(*rows))) for key, rows in bins.items()
    ]
    assert_rows(training.forest_probability_correction(spark, messy_dir), expected)


def test_feature_importance_is_high_for_recency_and_zero_for_constant_feature(
    spark, messy_dir
):
    ranking = {
        row.feature: row
        for row in training.forest_feature_importance(spark, messy_dir).collect()
    }
    assert sorted(row.importance_rank for row in ranking.values()) == list(range(1, 12))
    assert sum(row.importance for row in ranking.values()) == pytest.approx(1)
    assert (
        ranking["t_near_use_diff"].importance_rank <= 3
        and ranking["t_near_use_diff"].auc_drop > 0
    )
    assert (ranking["f_var"].importance, ranking["f_var"].auc_drop) == pytest.approx(
        (0, 0)
    )


def test_churn_risk_reasons_are_ranked_by_contribution(spark, messy_dir):
    contributions_by_user = {}
    for row in (
        training.churn_risk_reasons(spark, messy_dir).orderBy("reason_rank").collect()
    ):
        contributions_by_user.setdefault(row.tdid, []).append(row.contribution)
        assert (
            row.churn_probability >= 0.5
            and row.reason_rank == len(contributions_by_user[row.tdid]) <= 3
        )
    assert contributions_by_user
    assert all(
        values == sorted(values, reverse=True) and values[-1] > 0
        for values in contributions_by_user.values()
    )
