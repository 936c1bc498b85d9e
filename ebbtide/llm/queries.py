"""Queries that run the text operators with production settings, each taking (spark, data_dir).

`data_dir` contains the tables `documents`, `labels`, `benchmark` and `pages` as `<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.decontamination import contamination_report
from ebbtide.llm.html_extraction import (
    extract_main_text,
    labelled_blocks,
    train_block_tree,
)
from ebbtide.llm.language import LanguageModel
from ebbtide.llm.line_dedup import remove_repeated_chunks
from ebbtide.llm.mixing import mix_sources
from ebbtide.llm.quality import LikelihoodRatio, evaluate_quality
from ebbtide.llm.simhash import near_duplicate_groups
from ebbtide.llm.substring_dedup import remove_repeated_substrings
from ebbtide.llm.token_counts import count_tokens, tokenizer_path
from ebbtide.session import estimate_size_bytes
from ebbtide.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _repartition_for_parallelism(read_table(spark, data_dir, "documents"))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as good quality and not flagged as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. The third of the corpus marked `held_out` is excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix the same size as the corpus, with its sources rebalanced."""
    mixed = mix_sources(read_documents(spark, data_dir))
    return mixed.select(
        "doc_id", "source", "n_tokens", "source_weight", "epoch", "mix_position"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document counts and a digest of what remains."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("span_starts").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with a benchmark passage."""
    return contamination_report(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it is similar enough to the trusted documents to keep."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(
        docs, LikelihoodRatio.fit(docs, read_trusted_ids(spark, data_dir))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = _repartition_for_parallelism(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages, train_block_tree(labelled_blocks(spark))).drop(
        "html"
    )


def _repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table that may be a single Parquet row group, which would otherwise be processed by one task."""
    if estimate_size_bytes(df) > _ROW_GROUP_BYTES or len(df.inputFiles()) > 1:
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
    )
