"""Build a training mix from raw documents: quality filtering, line dedup, near-dedup, decontamination and mixing.

Every stage takes (spark, docs, sf_dir), where `sf_dir` contains the auxiliary tables `labels` and `benchmark`. All
stages but the last preserve the input columns, regardless of their names and including nulls. Every stage processes
full texts, handles duplicate rows consistently, treats null as a regular id, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.decontamination import drop_contaminated
from ebbtide.llm.line_dedup import without_repeated_chunks
from ebbtide.llm.mixing import mix_sources
from ebbtide.llm.quality import LikelihoodRatio, filter_quality_documents
from ebbtide.llm.queries import read_documents, read_trusted_ids
from ebbtide.llm.simhash import drop_near_duplicates
from ebbtide.sources.scratch import materialize_to_parquet
from ebbtide.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and resemble the trusted set. Null and empty texts are dropped."""
    return filter_quality_documents(
        docs, LikelihoodRatio.fit(docs, read_trusted_ids(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, drop documents that become empty, and recompute `n_chars`.

    The occurrence with the smallest document id is kept. Null and empty texts pass through unchanged.
    """
    return without_repeated_chunks(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Null and empty texts count as duplicates of each other."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance the sources, using the input token count as the budget.

    Returns one row per document and epoch. Null is a regular source. Null and empty texts are never sampled.
    """
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
