"""Temperature sampling: upsample small sources and downsample large ones to fill a token budget.

A source's weight is its token share raised to an exponent and normalized: 1 preserves the original proportions and 0
makes them uniform. Its documents are hashed into blocks of bounded size. Each epoch reads the blocks in a new order
until the source's quota is reached, so only block totals are ranked, and documents are only sorted within blocks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.columns import (
    evaluate_once,
    unused_column_names,
    text_or_empty,
    word_count,
)
from ebbtide.operators.ordering import running_totals
from ebbtide.sources.schemas import require_columns
from ebbtide.sources.scratch import materialize_to_parquet
from ebbtide.sources.tables import create_small_table

_BISECTIONS = 60


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    * `target_entropy`: target entropy of the weights, as a fraction of the entropy of uniform weights
    * `max_epochs`: maximum number of passes over any source; takes precedence over `target_entropy`
    * `budget`: total tokens in the mix; defaults to the corpus token count
    * `block_documents`: average number of documents per block
    * `max_sources`: size limit for the broadcast weights table; exceeding it raises an error
    """

    target_entropy: float = 0.97
    max_epochs: float = 4.0
    budget: int | None = None
    block_documents: int = 256
    max_sources: int = 200_000
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("the target entropy must be between 0 and 1")
        if self.max_epochs <= 0 or self.block_documents < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "epochs and block size must be positive, and the budget must not be negative"
            )


def tempered_weights(tokens: np.ndarray, exponent: float) -> np.ndarray:
    raw_weights = (tokens / tokens.sum()) ** exponent
    return raw_weights / raw_weights.sum()


def solve_exponent(tokens: np.ndarray, budget: int, settings: MixSettings) -> float:
    """Return the largest exponent that meets the target entropy, increased if needed to respect `max_epochs`."""
    if budget > settings.max_epochs * tokens.sum():
        raise ValueError(
            f"{budget} tokens are more than {settings.max_epochs} epochs of the corpus"
        )

    def meets_target_entropy(exponent: float) -> bool:
        weights = tempered_weights(tokens, exponent)
        return -(weights * np.log(weights)).sum() >= settings.target_entropy * math.log(
            len(tokens)
        )

    def within_epoch_limit(exponent: float) -> bool:
        return (
            tempered_weights(tokens, exponent) * budget / tokens
        ).max() <= settings.max_epochs

    return max(
        _bisect(meets_target_entropy, holds_at=0.0, towards=1.0),
        _bisect(within_epoch_limit, holds_at=1.0, towards=0.0),
    )


def mix_sources(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Return a row for each time a document is sampled, keeping the input columns and adding or overwriting these:

    * `n_tokens`: the value of `tokens`; defaults to the word count
    * `source_weight`: the fraction of the budget allocated to the document's `source`
    * `epoch`: zero-based index of the pass over the source
    * `mix_position`: a value from 0 to 1; sorting by it interleaves the sources evenly

    A document is sampled if its midpoint falls within the source's quota, so each quota is met to within half a
    document. A null source is treated as its own source. Documents with no tokens, such as null and empty texts, are
    never sampled. Duplicate rows count separately. Rows with null or duplicate ids are distinguished by their text, or
    by `tokens` if given. Sampling depends on the seed and the data, not on row order. Empty input gives empty output.
    """
    require_columns(
        docs,
        ["doc_id", "source", *(["text"] if tokens is None else [])],
        "the documents",
    )
    temp_cols = unused_column_names(
        docs,
        *"document size name source blocks block epoch start quota weight end".split(),
    )
    (
        doc_hash_col,
        size_col,
        name_col,
        source_id_col,
        n_blocks_col,
        block_col,
        epoch_col,
        start_col,
        quota_col,
        weight_col,
        end_col,
    ) = temp_cols
    content = text_or_empty() if tokens is None else tokens.cast("long")
    tokens = word_count(content) if tokens is None else content

    sources = F.broadcast(
        _numbered_sources(docs, settings).toDF(name_col, source_id_col, n_blocks_col)
    )
    docs_with_blocks = (
        docs.withColumn(
            doc_hash_col, F.xxhash64(F.lit(settings.seed), "doc_id", content)
        )
        .withColumn(size_col, evaluate_once(tokens))
        .filter(F.col(size_col) > 0)
        .join(sources, F.col("source").cast("string").eqNullSafe(F.col(name_col)))
        .withColumn(block_col, F.pmod(F.col(doc_hash_col), F.col(n_blocks_col)))
    )
    block_sizes = (
        docs_with_blocks.groupBy(source_id_col, block_col)
        .agg(F.sum(size_col))
        .toDF("source", "block", "tokens")
    )
    schedule = _build_epoch_schedule(
        materialize_to_parquet(block_sizes, "mix-blocks"), settings
    )

    block_window = Window.partitionBy(source_id_col, block_col, epoch_col).orderBy(
        F.xxhash64(epoch_col, doc_hash_col), "doc_id", size_col
    )
    midpoint = F.col(end_col) - F.col(size_col) / 2
    return (
        docs_with_blocks.join(
            schedule.toDF(
                source_id_col, block_col, epoch_col, start_col, quota_col, weight_col
            ),
            [source_id_col, block_col],
        )
        .withColumn(
            end_col,
            F.col(start_col)
            + F.sum(size_col).over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(midpoint <= F.col(quota_col))
        .withColumns(
            {
                "n_tokens": F.col(size_col),
                "source_weight": F.col(weight_col),
                "epoch": F.col(epoch_col),
                "mix_position": midpoint / F.col(quota_col),
            }
        )
        .drop(*temp_cols)
    )


def _bisect(
    predicate: Callable[[float], bool], holds_at: float, towards: float
) -> float:
    """Binary search for the point closest to `towards` at which a monotonic predicate is still true."""
    if predicate(towards):
        return towards
    for _ in range(_BISECTIONS):
        midpoint = (holds_at + towards) / 2
        holds_at, towards = (
            (midpoint, towards) if predicate(midpoint) else (holds_at, midpoint)
        )
    return holds_at


def _numbered_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each source's name, numeric id and block count."""
    doc_counts = (
        docs.groupBy(F.col("source").cast("string"))
        .count()
        .limit(settings.max_sources + 1)
        .collect()
    )
    if len(doc_counts) > settings.max_sources:
        raise ValueError(
            f"there are more than {settings.max_sources} sources; group them or raise max_sources"
        )
    doc_counts.sort(key=lambda row: (row[0] is not None, row[0]))
    rows = [
        (name, source_id, math.ceil(count / settings.block_documents))
        for source_id, (name, count) in enumerate(doc_counts)
    ]
    return create_small_table(
        docs.sparkSession, rows, "name string, source int, blocks long"
    )


def _compute_quotas(block_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each source's token count, quota and weight. Cumulative rounding makes the quotas sum to the budget."""
    tokens_by_source = dict(
        sorted(block_sizes.groupBy("source").sum("tokens").collect())
    )
    rows = []
    if tokens_by_source:
        tokens = np.array(list(tokens_by_source.values()))
        budget = int(tokens.sum()) if settings.budget is None else settings.budget
        weights = tempered_weights(tokens, solve_exponent(tokens, budget, settings))
        quotas = np.diff(
            np.rint(np.cumsum(weights) * budget).astype(np.int64), prepend=0
        )
        rows = zip(tokens_by_source, tokens.tolist(), quotas.tolist(), weights.tolist())
    return create_small_table(
        block_sizes.sparkSession,
        rows,
        "source int, source_tokens long, quota long, weight double",
    )


def _build_epoch_schedule(block_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the blocks read in each epoch, with their starting token offsets into the source's quota."""
    last_epoch = ((F.col("quota") - 1) / F.col("source_tokens")).cast("int")
    epoch_blocks = (
        block_sizes.join(F.broadcast(_compute_quotas(block_sizes, settings)), "source")
        .filter(F.col("quota") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "turn", F.xxhash64(F.lit(settings.seed), "source", "epoch", "block")
        )
    )
    cumulative_tokens = running_totals(
        epoch_blocks, ["source"], ["epoch", "turn", "block"], ["tokens"]
    )
    start = (F.col("tokens_so_far") - F.col("tokens")).alias("start")
    return cumulative_tokens.select(
        "source", "block", "epoch", start, "quota", "weight"
    ).filter(F.col("start") < F.col("quota"))
