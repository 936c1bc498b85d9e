"""Test the random forest churn model, including feature encoding, sampling and feature contributions."""

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ebbtide.errors import SchemaError, SingleClassError, UntrainableError
from ebbtide.learning.encoding import index_categories
from ebbtide.learning.experiments import compare_corrected_probabilities
from ebbtide.learning.explain import risk_reasons, with_contributions
from ebbtide.learning.forest import ChurnForest, ForestSettings, cached_training_rows
from ebbtide.learning.holdout import assign_sample_and_split
from ebbtide.learning.logistic import logistic_coefficients
from ebbtide.sources.tables import create_small_table
from tests.compare import assert_rows

SETTINGS = ForestSettings(
    num_trees=8, max_depth=4, features=("silence", "noise", "tier", "brand")
)
SCHEMA = (
    "tdid string, silence double, noise double, tier int, brand string, label double"
)


def users(spark, churn_threshold: float, count: int = 400):
    """Generate users labelled as churned if and only if their inactivity exceeds `churn_threshold`."""
    rng, rows = random.Random(1), []
    for i in range(count):
        inactive_days = float(rng.randint(1, 14))
        noise_features = (
            rng.random(),
            rng.choice([1, 2, 3]),
            rng.choice(["B1", "B2", "", None]),
        )
        rows.append(
            (
                f"u{i}",
                inactive_days,
                *noise_features,
                float(inactive_days > churn_threshold),
            )
        )
    return create_small_table(spark, rows, SCHEMA)


@pytest.fixture(
    scope="module", params=[10, 4], ids=["churn is rarer", "churn is commoner"]
)
def trained(request, spark):
    df = users(spark, request.param)
    return ChurnForest.fit(df, SETTINGS), df


def test_positive_label_is_churn_regardless_of_majority_class(trained):
    forest, df = trained
    predictions = forest.score(df).collect()
    assert sum(
        row.predicted_label == str(row.label) for row in predictions
    ) > 0.95 * len(predictions)
    assert all(
        (row.churn_probability > 0.5) == (row.predicted_label == "1.0")
        for row in predictions
    )


@pytest.mark.parametrize("shuffle_partitions", ["2", "11"])
def test_training_is_deterministic_across_input_and_shuffle_partitioning(
    trained, set_conf, shuffle_partitions
):
    forest, df = trained
    set_conf({"spark.sql.shuffle.partitions": shuffle_partitions})
    with cached_training_rows(
        df, SETTINGS.features, SETTINGS.partitions
    ) as partitioned_df:
        assert (
            partitioned_df.select(F.spark_partition_id()).distinct().count()
            == SETTINGS.partitions
            > 1
        )
    assert_rows(
        ChurnForest.fit(df.repartition(5), SETTINGS).score(df), forest.score(df)
    )


def test_learns_all_string_categories_and_enforces_cardinality_limit(spark):
    df = spark.range(2000).selectExpr(
        "concat('B', id % 100) AS brand", "double(id % 100 % 3 = 0) AS label"
    )
    settings = ForestSettings(num_trees=5, max_depth=2, features=("brand",))
    assert (
        ChurnForest.fit(df, settings)
        .score(df)
        .filter("double(predicted_label) <> label")
        .isEmpty()
    )
    with pytest.raises(UntrainableError, match="brand has more than 99 values"):
        ChurnForest.fit(df, replace(settings, max_text_values=99))


def test_fit_and_score_accept_and_preserve_infinite_values(spark):
    inactive_days = [-math.inf, 1.0, 2.0, 3.0, 4.0, math.inf] * 20
    df = create_small_table(
        spark,
        [(value, float(value > 4)) for value in inactive_days],
        "silence double, label double",
    )
    scored_df = ChurnForest.fit(df, ForestSettings(features=("silence",))).score(df)
    assert_rows(scored_df.select("silence", "churn_probability"), df)


def test_reloaded_model_scores_match_with_unseen_values_and_reordered_columns(
    spark, trained, root
):
    forest, df = trained
    forest.save(f"{root}/forest")
    reloaded = ChurnForest.load(f"{root}/forest")
    df = df.union(
        create_small_table(
            spark, [("new", 19_500.0, -1.0, 99, "unheard of", 1.0)], SCHEMA
        )
    )
    expected_df = forest.score(df)
    assert reloaded.features == list(SETTINGS.features)
    assert_rows(
        reloaded.score(df.select(df.columns[::-1])).select(expected_df.columns),
        expected_df,
    )


def test_contributions_sum_to_probability_minus_constant_base_rate(trained):
    forest, df = trained
    explanations = with_contributions(forest, forest.score(df)).collect()
    base_rates = [
        row.churn_probability - sum(row.contributions.values()) for row in explanations
    ]
    assert base_rates == pytest.approx([base_rates[0]] * 400)
    assert base_rates[0] == pytest.approx(
        sum(row.label for row in explanations) / 400, abs=0.05
    )


def test_top_risk_reason_is_the_predictive_feature(trained):
    forest, df = trained
    expected_df = (
        forest.score(df)
        .filter("predicted_label = '1.0'")
        .select("tdid", F.lit("silence"), "silence")
    )
    reasons_df = risk_reasons(forest, df.union(df)).filter("reason_rank = 1")
    assert_rows(reasons_df.select("tdid", "feature", "feature_value"), expected_df)


def test_low_cardinality_feature_uses_categorical_split(spark):
    df = users(spark, 0).withColumn("label", (F.col("tier") == 2).cast("double"))
    stump = ChurnForest.fit(
        df, ForestSettings(num_trees=1, max_depth=1, features=("tier",))
    )
    assert stump.score(df).filter("double(predicted_label) <> label").isEmpty()


def test_fit_rejects_invalid_training_sets(spark):
    with pytest.raises(SingleClassError, match="label 1.0"):
        ChurnForest.fit(users(spark, 0), SETTINGS)
    with pytest.raises(SingleClassError, match="no rows"):
        ChurnForest.fit(users(spark, 7, count=0), SETTINGS)
    with pytest.raises(
        UntrainableError,
        match="6 training rows are too few for the 7 categories of brand",
    ):
        ChurnForest.fit(
            users(spark, 7, count=6).withColumn("brand", F.col("tdid")), SETTINGS
        )
    with pytest.raises(SchemaError, match="noise"):
        ChurnForest.fit(users(spark, 7).drop("noise"), SETTINGS)


@pytest.mark.parametrize("churns_above, label", [(0, 1.0), (14, 0.0)])
def test_allow_single_class_predicts_the_only_class(spark, churns_above, label):
    df = users(spark, churns_above, count=3)
    scored_df = ChurnForest.fit(df, SETTINGS, allow_single_class=True).score(df)
    assert_rows(
        scored_df.select("predicted_label", "churn_probability"),
        [(str(label), label)] * 3,
    )


def test_corrected_probabilities_match_churn_rate_and_raw_probabilities_overestimate(
    spark,
):
    ids_df = spark.range(0, 10_000, numPartitions=8)
    features_df = ids_df.selectExpr(
        "string(id) AS tdid", "'M1' AS standard_model", "id % 10 AS t_alive_time"
    )
    labelled_df = features_df.withColumn(
        "label", (F.rand(3) < F.col("t_alive_time") / 20).cast("double")
    )
    calibration_df = compare_corrected_probabilities(
        labelled_df, 0.1, ForestSettings(features=("t_alive_time",))
    )
    bias_expr = F.sum(
        (F.col("mean_probability") - F.col("churn_rate")) * F.col("row_count")
    ) / F.sum("row_count")
    bias = dict(calibration_df.groupBy("variant").agg(bias_expr).collect())
    assert bias["raw"] > 0.3
    assert abs(bias["corrected"]) < 0.03


def test_logistic_coefficients_are_empty_for_single_class(spark):
    assert logistic_coefficients(users(spark, 0), ["silence"]).isEmpty()


def test_category_indexing_orders_zero_first(spark):
    df = create_small_table(
        spark,
        zip([-2.0, 0.0, -0.0, 7.0, 3.0], [1.0, 2.0, 3.0, 4.0, 5.0]),
        "few double, many double",
    )
    catalogue_df, encoded_df = index_categories(df, ["few", "many"])
    assert_rows(
        catalogue_df,
        [("few", 0, True, [0.0, -2.0, 3.0, 7.0]), ("many", 1, False, None)],
    )
    assert_rows(
        encoded_df, [(1.0, 1.0), (0.0, 2.0), (0.0, 3.0), (3.0, 4.0), (2.0, 5.0)]
    )


def test_sampling_depends_on_seed_but_not_on_order_or_partitioning(spark):
    df = users(spark, 10).withColumnsRenamed(
        {"brand": "standard_model", "noise": "t_alive_time"}
    )
    baseline_rows = set(assign_sample_and_split(df, 0.5, seed=1).collect())
    assert (
        set(assign_sample_and_split(df.repartition(5), 0.5, seed=1).collect())
        == baseline_rows
    )
    assert set(assign_sample_and_split(df, 0.5, seed=2).collect()) != baseline_rows
