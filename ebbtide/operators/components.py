"""Connected components by iterative local contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
Each node is merged into the node with the smallest hash within two hops. A star graph of any size takes one
iteration, a path of n nodes takes O(log n), and fully contracted components drop out of later iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.joins import join_skewed
from ebbtide.sources.scratch import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to a `component`, identified by one of its nodes.

    Nodes that have only self-loops are excluded.
    """
    # Truncate lineage via Parquet: a checkpoint keeps earlier joins' size estimates, which multiply and stall planning.
    mappings: list[DataFrame] = []
    remaining = materialize_to_parquet(_deduplicate_edges(edges), "links")
    while not remaining.isEmpty():
        mapping = materialize_to_parquet(
            _smallest_within_two_hops(remaining, salt=len(mappings)), "merges"
        )
        mappings.append(mapping)
        remaining = materialize_to_parquet(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(remaining, "a", mapping), "b", mapping)
            ),
            "links",
        )

    components = mappings.pop() if mappings else remaining.toDF("node", "component")
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _smallest_within_two_hops(edges: DataFrame, salt: int) -> DataFrame:
    symmetric_edges = edges.union(edges.select("b", "a"))
    endpoints = [
        F.struct(F.xxhash64(F.lit(salt), name).alias("hash"), F.col(name).alias("id"))
        for name in ("a", "b")
    ]
    one_hop_min = symmetric_edges.groupBy("b").agg(
        F.min(F.least(*endpoints)).alias("smallest")
    )
    candidates = join_skewed(symmetric_edges, one_hop_min, ["b"], "inner")
    return candidates.groupBy(F.col("a").alias("node")).agg(
        F.min("smallest")["id"].alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node IDs in `column` according to `mapping`, leaving unmapped IDs unchanged."""
    joined = join_skewed(df, mapping.toDF(column, "merged_into"), [column])
    return joined.withColumn(column, F.coalesce("merged_into", column)).drop(
        "merged_into"
    )
