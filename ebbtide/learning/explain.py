"""Model explainability: global feature importance and per-user feature contributions."""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.draws import DEFAULT_SEED, deterministic_uniform
from ebbtide.functions.metrics import predicts_churn
from ebbtide.learning.forest import ChurnForest
from ebbtide.operators.evaluation import ranking_quality
from ebbtide.operators.features import ROW_KEY
from ebbtide.operators.joins import join_skewed
from ebbtide.sources.scratch import new_scratch_folder
from ebbtide.sources.tables import create_small_table

# Values are permuted within random groups of about this many rows. Each group is sorted by a single task.
_SHUFFLE_GROUP_ROWS = 10_000


def feature_importance(
    forest: ChurnForest, test_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each feature's impurity-based importance and permutation importance (drop in holdout ROC AUC).

    The former needs no extra work but favours high-cardinality features. The latter measures actual predictive value.
    """
    features = forest.features
    values = [
        F.when(F.col("shuffled") == name, F.col("donor")[name]).otherwise(F.col(name))
        for name in features
    ]
    permuted_df = (
        _with_permuted_features(test_df, features, seed)
        .withColumn("shuffled", F.explode(F.lit(["", *features])))
        .select(
            "shuffled",
            "label",
            *[value.alias(name) for value, name in zip(values, features)],
        )
    )
    aucs = dict(
        ranking_quality(forest.score(permuted_df), ["shuffled"])
        .select("shuffled", "roc_auc")
        .collect()
    )
    baseline_auc = aucs.get("")
    importance = dict(
        zip(features, map(float, forest.classifier.featureImportances.toArray()))
    )
    ranked_features = sorted(features, key=lambda name: (-importance[name], name))
    return create_small_table(
        test_df.sparkSession,
        [
            (
                name,
                importance[name],
                rank,
                None if baseline_auc is None else baseline_auc - aucs[name],
            )
            for rank, name in enumerate(ranked_features, start=1)
        ],
        "feature string, importance double, importance_rank int, auc_drop double",
    )


def _with_permuted_features(
    df: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Add another row's features as `donor`. A cyclic shift within random groups uses every row exactly once."""
    num_groups = math.ceil(df.count() / _SHUFFLE_GROUP_ROWS)
    rand_df = df.withColumn("draw", deterministic_uniform("shuffle", seed, *ROW_KEY))
    w = Window.partitionBy(F.floor(F.col("draw") * num_groups)).orderBy("draw")
    values = F.struct(*features)
    return rand_df.withColumn(
        "donor", F.coalesce(F.lead(values).over(w), F.first(values).over(w))
    ).drop("draw")


def with_contributions(forest: ChurnForest, users_df: DataFrame) -> DataFrame:
    """Add `contributions`, mapping each feature to its contribution to the churn probability. Rows must be distinct.

    Along a row's decision path, the change in churn rate at each split is attributed to the split feature.
    The contributions therefore sum to the predicted probability minus the forest's base rate.
    """
    features = forest.features
    leaf_model = PipelineModel(
        [*forest.model.stages[:-2], forest.classifier.copy().setLeafCol("_leaves")]
    )
    leaves = vector_to_array(F.col("_leaves")).cast("array<int>")
    leaf_df = leaf_model.transform(forest.inputs(users_df)).select(
        "_row.*", F.posexplode(leaves).alias("tree", "leaf")
    )
    contribution_sums = F.array(
        *[F.sum(F.col("credit")[i]) for i in range(len(features))]
    )
    return (
        join_skewed(
            leaf_df,
            _leaf_contributions(users_df.sparkSession, forest),
            ["tree", "leaf"],
            "inner",
        )
        .groupBy(*users_df.columns)
        .agg(
            F.map_from_arrays(F.lit(features), contribution_sums).alias("contributions")
        )
    )


def risk_reasons(forest: ChurnForest, df: DataFrame, max_reasons: int = 3) -> DataFrame:
    """Return the top positive feature contributions for the highest-scoring row of each user predicted to churn."""
    features = forest.features
    at_risk_df = (
        forest.score(df)
        .filter(predicts_churn())
        .groupBy("tdid")
        .agg(F.max(F.struct("churn_probability", *features)).alias("riskiest"))
        .select("tdid", "riskiest.*")
    )
    candidates = F.array(
        *[
            F.struct(
                F.col("contributions")[name].alias("contribution"),
                F.lit(name).alias("feature"),
                F.col(name).try_cast("double").alias("feature_value"),
            )
            for name in features
        ]
    )
    top_reasons = F.slice(F.sort_array(candidates, asc=False), 1, max_reasons)
    return (
        with_contributions(forest, at_risk_df)
        .select(
            "tdid",
            "churn_probability",
            F.posexplode(top_reasons).alias("place", "reason"),
        )
        .filter(F.col("reason.contribution") > 0)
        .select(
            "tdid",
            "churn_probability",
            (F.col("place") + 1).alias("reason_rank"),
            "reason.feature",
            "reason.feature_value",
            "reason.contribution",
        )
    )


def _leaf_contributions(spark: SparkSession, forest: ChurnForest) -> DataFrame:
    """Return decision path feature contributions (`credit`) per `tree` and `leaf`. Size scales with the forest."""
    path = new_scratch_folder(spark, "forest-nodes")
    forest.classifier.save(path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{path}/data").collect()
    }
    num_trees = forest.classifier.getNumTrees
    churn_index = forest.churn_index

    def churn_rate(node) -> float:
        return node.impurityStats[churn_index] / sum(node.impurityStats)

    def traverse_tree(tree_id: int, node, contributions: list[float]):
        if node.leftChild < 0:
            yield contributions
            return
        for child in (nodes[tree_id, node.leftChild], nodes[tree_id, node.rightChild]):
            child_contributions = list(contributions)
            child_contributions[node.split.featureIndex] += (
                churn_rate(child) - churn_rate(node)
            ) / num_trees
            yield from traverse_tree(tree_id, child, child_contributions)

    initial_contributions = [0.0] * len(forest.features)
    leaf_rows = [
        (tree_id, leaf_id, contributions)
        for tree_id in range(num_trees)
        for leaf_id, contributions in enumerate(
            traverse_tree(tree_id, nodes[tree_id, 0], initial_contributions)
        )
    ]
    return create_small_table(
        spark, leaf_rows, "tree int, leaf int, credit array<double>"
    )
