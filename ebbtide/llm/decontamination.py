"""Finding benchmark passages in training text, even with some words replaced, by spaced seeds.

A seed hashes the tokens under the ones of a mask and ignores those under its zeros (Ma, Tromp and Li, "PatternHunter",
2002). The masks are lossless: however the allowed substitutions fall in a window, some seed escapes them all. Every
seed of every document is looked up among the benchmark's, and the windows around a hit are compared token by token.
An item shorter than a window is cut into one piece more than it may have substitutions, and each piece is a seed.
The benchmark is broadcast in parts of a bounded size, so the corpus is only scanned, never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.columns import (
    index_range,
    extract_matches,
    evaluate_once,
    text_or_empty,
    total,
    exclude_documents,
)
from ebbtide.sources.schemas import require_columns
from ebbtide.sources.scratch import materialize_to_parquet

# Case, punctuation and line breaks do not hide a passage.
_TOKEN = r"[\p{L}\p{M}\p{N}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [step for step, sign in enumerate(mask) if sign == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item where `window` tokens of both align with at most `substitutions` differences.

    A shorter item must occur whole, with at most the same share of differences: by default one in 7 to 12 tokens, and
    none in fewer. So an item of a single word overlaps every document with that word.

    `seeds_per_pass` bounds the broadcast: a larger benchmark takes more scans of the corpus, with the same result.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")
    seeds_per_pass: int = 1_000_000

    def __post_init__(self):
        if len({len(mask) for mask in self.masks}) != 1 or not all(
            "1" in mask for mask in self.masks
        ):
            raise ValueError("masks must be equally long, and each must keep a token")
        for changed in combinations(range(self.window), self.substitutions):
            if not any(self._escapes(mask, set(changed)) for mask in self.masks):
                raise ValueError(
                    f"the masks miss a window with substitutions at {changed}"
                )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """How far a window that holds a seed can reach beyond it."""
        return self.window - self.span

    def _escapes(self, mask: str, changed: set[int]) -> bool:
        return any(
            changed.isdisjoint(start + step for step in _mask_offsets(mask))
            for start in range(self.margin + 1)
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """One row per `doc_id` and benchmark `item_id` that overlap.

    `first_token` is where the first matching window starts in the document, and `fewest_substitutions` tells how close
    the closest is. Items with equal tokens count as one, under the smallest id. Null and empty texts overlap nothing.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    items = (
        _tokenise(benchmark, "item_id")
        .groupBy("tokens")
        .agg(F.min("item_id").alias("item_id"))
    )
    size = F.size("tokens")
    long = items.filter(size >= rule.window)
    short = items.filter(size.between(1, rule.window - 1))
    texts = _tokenise(docs, "doc_id")
    scans = [
        *_window_overlaps(texts, long, rule),
        *_whole_item_overlaps(texts, short, rule),
    ]
    return _aggregate_by_pair(
        reduce(
            DataFrame.unionByName,
            [materialize_to_parquet(scan, "overlaps") for scan in scans],
        )
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Per input row: `doc_id`, `contaminated`, `n_items`, and the closest `item_id` with its `fewest_substitutions`.

    Ties go to the smallest item. Rows that share an id, null included, share their verdict. Other columns are ignored.
    An empty benchmark leaves every document clean, and no documents give no rows.
    """
    closest = F.min(F.struct("fewest_substitutions", "item_id")).alias("closest")
    leaks = find_overlaps(docs, benchmark, rule).groupBy(
        F.col("doc_id").alias("leaked_id")
    )
    leaks = leaks.agg(F.count("*").alias("n_items"), closest)
    return (
        docs.select("doc_id")
        .join(leaks, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "closest.item_id",
            "closest.fewest_substitutions",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The rows that `contamination_report` finds clean, with all their columns."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, rule))


def _tokenise(rows: DataFrame, key: str) -> DataFrame:
    """Tokens are held as 64-bit hashes."""
    tokens = F.transform(
        extract_matches(F.lower(text_or_empty()), _TOKEN),
        lambda token: F.xxhash64(token),
    )
    return rows.select(key, evaluate_once(tokens).alias("tokens"))


def _parts(known: DataFrame, rule: OverlapRule) -> list[DataFrame]:
    """The benchmark's seeds, in one broadcast for each scan of the corpus."""
    passes = max(math.ceil(known.count() / rule.seeds_per_pass), 1)
    part = F.pmod(F.xxhash64(*known.columns), F.lit(passes))
    return [F.broadcast(known.filter(part == number)) for number in range(passes)]


def _window_overlaps(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> Iterator[DataFrame]:
    """Per scan, the overlaps with items that fill a window."""
    known = _seeds(items, "item_id", rule).select(
        "seed", "item_id", _seed_context(rule).alias("item_context")
    )
    for part in _parts(
        materialize_to_parquet(known.distinct(), "benchmark-seeds"), rule
    ):
        yield _verify_hits(_seeds(texts, "doc_id", rule).join(part, "seed"), rule)


def _whole_item_overlaps(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> Iterator[DataFrame]:
    """Per scan, the overlaps with items shorter than a window. Without such items, nothing is scanned."""
    size = F.size("item_tokens")
    length = F.col("length")
    start = F.col("first_token")
    pieces = (
        items.withColumnRenamed("tokens", "item_tokens")
        .withColumn(
            "allowed", F.floor(size * rule.substitutions / rule.window).cast("int")
        )
        .withColumn("length", F.floor(size / (F.col("allowed") + 1)).cast("int"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("allowed") * length, length))
        )
        .withColumn(
            "seed", F.xxhash64(F.slice("item_tokens", F.col("offset") + 1, length))
        )
    )
    pieces = materialize_to_parquet(pieces, "benchmark-pieces")
    lengths = sorted(count for (count,) in pieces.select("length").distinct().collect())
    if not lengths:
        return
    hashes = [
        F.xxhash64(
            *[F.get("tokens", F.col("position") + step) for step in range(count)]
        )
        for count in lengths
    ]
    placed = texts.withColumn("position", F.explode(index_range(F.size("tokens"))))
    seeds = placed.withColumn("seed", F.explode(F.array(*hashes)))
    differs = F.zip_with(
        "window", "item_tokens", lambda ours, theirs: (ours != theirs).cast("int")
    )
    for part in _parts(pieces, rule):
        # A window that the end of the text cuts short sums to null and fails.
        yield _aggregate_by_pair(
            seeds.join(part, "seed")
            .withColumn("first_token", F.col("position") - F.col("offset"))
            .filter(start >= 0)
            .withColumn("window", evaluate_once(F.slice("tokens", start + 1, size)))
            .withColumn("fewest_substitutions", total(differs))
            .filter(F.col("fewest_substitutions") <= F.col("allowed"))
        )


def _seeds(tokenised: DataFrame, key: str, rule: OverlapRule) -> DataFrame:
    """A row for each position and mask. Generated code passes `tokens` along without copying it."""
    tokens = F.col("tokens")
    position = F.col("position")
    seeds = [
        F.xxhash64(
            F.lit(number), *[tokens[position + step] for step in _mask_offsets(mask)]
        )
        for number, mask in enumerate(rule.masks)
    ]
    placed = tokenised.select(
        key,
        tokens,
        F.explode(index_range(F.size(tokens) - (rule.span - 1))).alias("position"),
    )
    return placed.withColumn("seed", F.explode(F.array(*seeds)))


def _seed_context(rule: OverlapRule) -> Column:
    """The tokens of all windows that hold the seed; null beyond the ends of the text."""
    return F.array(
        *[
            F.get("tokens", F.col("position") + step)
            for step in range(-rule.margin, rule.window)
        ]
    )


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Count the differences in each window around a hit. One that leaves either text sums to null and fails."""
    differs = F.zip_with(
        _seed_context(rule),
        "item_context",
        lambda ours, theirs: (ours != theirs).cast("int"),
    )
    windows = (
        hits.select("doc_id", "item_id", "position", differs.alias("differs"))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(rule.margin))))
        .withColumn(
            "fewest_substitutions",
            total(F.slice("differs", F.col("shift") + 1, rule.window)),
        )
        .filter(F.col("fewest_substitutions") <= rule.substitutions)
        .withColumn("first_token", F.col("position") - rule.margin + F.col("shift"))
    )
    return _aggregate_by_pair(windows)


def _aggregate_by_pair(windows: DataFrame) -> DataFrame:
    smallest = [
        F.min(name).alias(name) for name in ("first_token", "fewest_substitutions")
    ]
    return windows.groupBy("doc_id", "item_id").agg(*smallest)
