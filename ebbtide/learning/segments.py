"""Behavioural user segmentation for targeted retention campaigns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.draws import DEFAULT_SEED
from ebbtide.operators.statistics import log_standardize
from ebbtide.sources.scratch import checkpoint
from ebbtide.sources.tables import create_small_table

SEGMENTATION_FEATURES = (
    "t_near_use_diff",
    "t_mean",
    "f_period_active",
    "f_mean",
    "t_alive_time",
)


def usage_segments(
    features_df: DataFrame,
    segments: int = 5,
    habits: Sequence[str] = SEGMENTATION_FEATURES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster users with k-means on z-scores of ln(1+x), where x is the per-user maximum of each `habits` column.

    Segments are numbered from 0 by descending size. `distance` is the Euclidean distance to the segment centroid.
    """
    spark = features_df.sparkSession
    users_df = checkpoint(
        features_df.groupBy("tdid").agg(*[F.max(name).alias(name) for name in habits])
    )
    if users_df.isEmpty():
        return create_small_table(
            spark, [], "tdid string, segment int, distance double"
        )

    vectors_df = VectorAssembler(inputCols=list(habits), outputCol="point").transform(
        log_standardize(users_df, habits)
    )
    # Spark would choose the block solver, which fails if there are fewer distinct points than segments.
    k_means = KMeans(
        featuresCol="point",
        predictionCol="cluster",
        k=segments,
        maxIter=100,
        tol=0.003,
        seed=seed,
        solver="row",
    )
    clustered_df = k_means.fit(vectors_df).transform(vectors_df)

    centroid = F.array(*[F.avg(name) for name in habits]).alias("mean")
    stats_df = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("size"), F.min("tdid").alias("first"), centroid
    )
    sorted_clusters = sorted(
        stats_df.collect(), key=lambda cluster: (-cluster.size, cluster.first)
    )
    lookup_df = create_small_table(
        spark,
        [
            (cluster.cluster, segment_id, cluster.mean)
            for segment_id, cluster in enumerate(sorted_clusters)
        ],
        "cluster int, segment int, mean array<double>",
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col("mean")[i]) ** 2 for i, name in enumerate(habits))
    )
    # The lookup table has one row per segment, so it is safe to broadcast.
    return clustered_df.join(F.broadcast(lookup_df), "cluster").select(
        "tdid", "segment", distance.alias("distance")
    )
