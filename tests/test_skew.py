"""Test that the skew-handling operators return exact results and distribute hot keys across tasks."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from ebbtide.operators.components import connected_components
from ebbtide.operators.identity import install_history, linked_ids
from ebbtide.operators.joins import join_salted, join_skewed, left_join_skewed_right
from ebbtide.operators.ordering import (
    RANGE_BUCKET,
    running_totals,
    with_hot_key_buckets,
    with_range_buckets,
)
from ebbtide.operators.spans import merge_spans, timestamps_to_spans
from ebbtide.sources.tables import create_small_table
from tests.builders import APP, event, make_raw_table
from tests.compare import assert_rows


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_skewed_join_splits_hot_key_between_aggregations_on_join_key(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "rand(1) AS x"
    )
    joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
    totals_df = (
        joined_df.groupBy("key")
        .agg(F.sum("count").alias("pairs"), F.max("x"))
        .filter("pairs > 1")
    )
    assert [row[:2] for row in totals_df.collect()] == [(0, 20_000**2)]
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_duplicates_and_matches_plain_join(
    spark, set_conf, how
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key_expr = "CASE WHEN id % 4 < 2 THEN 0 WHEN id % 4 = 2 THEN id END AS key"
    left_df = spark.range(0, 60_000, numPartitions=32).selectExpr(key_expr)
    right_df = spark.range(20_000).selectExpr("id div 2 AS key", "id AS value")
    joined_df = join_salted(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)
    assert_rows(
        joined_df.groupBy("key", "value").count(),
        expected_df.groupBy("key", "value").count(),
    )
    assert get_max_partition_fraction(joined_df) < 0.3


def test_left_join_splits_hot_key_in_right_table(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    left_df = spark.range(20_000).selectExpr("id AS value", "nullif(id, 7) AS key")
    right_df = spark.range(0, 20_000, numPartitions=32).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "'copy' AS note"
    )
    joined_df = left_join_skewed_right(left_df, right_df, ["key"])
    columns = ["value", "key", "note"]
    assert joined_df.columns == columns
    assert_rows(
        joined_df.groupBy(columns).count(),
        left_df.join(right_df, "key", "left").groupBy(columns).count(),
    )
    assert get_max_partition_fraction(joined_df) < 0.3


def test_duplicate_rows_are_split_across_range_buckets(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=8).select(
        F.lit("same").alias("key")
    )
    assert (
        max(
            row["count"]
            for row in with_range_buckets(duplicates_df, ["key"])
            .groupBy(RANGE_BUCKET)
            .count()
            .collect()
        )
        <= 2000
    )


@pytest.mark.parametrize("time", ["id", "0"], ids=["spread in time", "all copies"])
def test_only_hot_keys_are_split_into_ordered_buckets(spark, time):
    df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", f"{time} AS time"
    )
    bucketed_df = with_hot_key_buckets(df, ["key"], ["time"], 30_000)
    default_bucket, *hot_buckets = sorted(
        bucketed_df.groupBy(RANGE_BUCKET)
        .agg(F.count("*"), F.min("time"), F.max("time"))
        .collect()
    )
    assert (
        default_bucket[:2] == (0, 20_000) and max(row[1] for row in hot_buckets) < 2500
    )
    bounds = [bound for row in hot_buckets for bound in row[2:]]
    assert bounds == sorted(bounds)


def test_running_totals_accumulate_across_buckets(spark):
    amounts = {"big": [i % 7 for i in range(900)], "": [5]}
    rows = [
        (group, index, amount)
        for group, values in amounts.items()
        for index, amount in enumerate(values)
    ]
    expected = [
        (group, index, values[index], running_total, sum(values))
        for group, values in amounts.items()
        for index, running_total in enumerate(accumulate(values))
    ]
    totals_df = running_totals(
        create_small_table(spark, rows, "group string, place int, n int"),
        ["group"],
        ["place"],
        ["n"],
    )
    assert_rows(totals_df, expected)


def test_spans_split_only_when_max_gap_is_exceeded(spark):
    timestamps_df = create_small_table(
        spark,
        [("a", t) for t in (-10, 0, 0, 10, 21, 29, 39)] + [("b", 11)],
        "key string, t long",
    )
    spans_df = merge_spans(
        timestamps_to_spans(timestamps_df, ["key"], F.col("t"), 10), ["key"], 10
    )
    assert_rows(spans_df, [("a", -10, 10, 4), ("a", 21, 39, 3), ("b", 11, 11, 1)])


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain_edges = [(n, n + 1) for n in range(200)]
    star_edges = [(1000, n) for n in range(1001, 1500)]
    edges_df = create_small_table(
        spark,
        [*chain_edges, *star_edges, *chain_edges[:9], (5000, 5000), (7, None)],
        "a long, b long",
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert_rows(components_df.drop("component"), [(0, 200, 201), (1000, 1499, 500)])


def test_connected_components_merges_star_graph_in_one_pass(spark):
    components_df = connected_components(
        spark.range(1, 50_000).selectExpr("0L AS a", "id AS b")
    )
    assert_rows(components_df.groupBy("component").count().select("count"), [(50_000,)])
    assert len({path.rpartition("/")[0] for path in components_df.inputFiles()}) == 1


def test_shared_ids_are_excluded_from_linking(spark):
    linked_events = [
        event("c", install_time=1),
        event("b", install_time=1),
        event("b", install_time=2),
    ]
    linked_events += [event("a", install_time=2)]
    shared_id_events = [
        event("shared", install_time=time, model=f"M{n}")
        for n in range(4)
        for time in (2, 3)
    ]
    other_events = [
        event("d", install_time=3),
        event("e", install_time=0),
        event("", install_time=1),
    ]
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
        ("shared", "shared", 1),
    ]
    assert_rows(
        linked_ids(
            make_raw_table(spark, *linked_events, *shared_id_events, *other_events)
        ),
        expected,
    )


@pytest.mark.parametrize("change_rate", [0, 0.01, 0.6])
def test_install_history_of_hot_key_is_merged_across_buckets(spark, change_rate):
    rng, state, records = random.Random(3), (1, "M1"), []
    for i in range(1200):
        if rng.random() < change_rate:
            state = rng.choice([1, 2]), rng.choice(["M1", "M2"])
        records.append((1 + min(i // 2, 400), *state))
    events = [
        event(receive_time=time, install_time=install, model=model)
        for time, install, model in records
    ]

    runs = [
        (state, list(run))
        for state, run in groupby(sorted(records), key=lambda record: record[1:])
    ]
    change_types = {
        (True, False): "reinstall",
        (False, True): "new_model",
        (True, True): "both",
    }
    expected = []
    for index, (state, run) in enumerate(runs):
        valid_to = runs[index + 1][1][0][0] if index + 1 < len(runs) else None
        change_type = (
            change_types[
                tuple(new != old for new, old in zip(state, runs[index - 1][0]))
            ]
            if index
            else "first"
        )
        expected.append(
            ("u1", APP, index + 1, *state, run[0][0], valid_to, len(run), change_type)
        )
    assert_rows(install_history(make_raw_table(spark, *events)), expected)
