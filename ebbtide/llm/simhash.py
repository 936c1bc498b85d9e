"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact Hamming-distance search.

Distinct fingerprints are ordered by popcount and split into tiles. A task compares all fingerprints of two tiles using
XOR and popcount. Tile pairs whose popcounts differ by more than the radius are pruned.

That alone is quadratic, so the fingerprints are first hash-partitioned into groups by bit blocks, such that any two
within the radius share a group (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007), and tiles are built
per group. No match is missed, and a skewed group just has more tiles, whose pairs are distributed across the cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.batches import (
    concat_ranges,
    to_flat_bytes,
    filter_bytes,
    slice_batches_by_bytes,
)
from ebbtide.llm.columns import text_or_empty, exclude_documents
from ebbtide.operators.components import connected_components
from ebbtide.operators.joins import join_skewed
from ebbtide.sources.schemas import require_columns
from ebbtide.sources.scratch import materialize_to_parquet

HASH_SEED = 42

_SLICE_BYTES = 1 << 20
_TILES_PER_GROUP = 4
_STRIP_ROWS = 64


@dataclass(frozen=True)
class SimHashSettings:
    """Words per shingle and maximum Hamming distance of a match. `tile_size` affects the plan, never the result."""

    shingle_words: int = 4
    radius: int = 4
    tile_size: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or self.tile_size < 1 or not 0 <= self.radius < 32:
            raise ValueError(
                "shingles and tiles must not be empty, and the radius must be 0 to 31"
            )


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed long) and `component_id` for each input row.

    `component_id` is the smallest id in the row's connected component. Null texts and texts with no words have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. A row with a null id connects its
    neighbours but never supplies the component id. Other columns are ignored, and empty input gives empty output.
    """
    hashed = materialize_to_parquet(
        compute_fingerprints(docs, settings.shingle_words), "fingerprints"
    )
    distinct = materialize_to_parquet(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-prints",
    )
    components = connected_components(fingerprint_links(distinct, settings)).toDF(
        "fingerprint", "component"
    )

    component = F.coalesce("component", "fingerprint").alias("component")
    members = join_skewed(distinct, components, ["fingerprint"]).select(
        "fingerprint", "first_id", component
    )
    members = materialize_to_parquet(members, "print-components")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = join_skewed(members, component_ids, ["component"], "inner").select(
        "fingerprint", "component_id"
    )
    return join_skewed(hashed, labelled, ["fingerprint"], "inner")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep each group's lowest-id document, with all its columns. Rows sharing an id are kept or dropped together."""
    groups = near_duplicate_groups(docs, settings)
    duplicate_ids = groups.filter(
        ~F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select("doc_id")
    return exclude_documents(
        docs, materialize_to_parquet(duplicate_ids, "near-duplicates")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id` and the SimHash `fingerprint` for each input row.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are space-joined word n-grams
    with A-Z lowercased, duplicates included. A text shorter than `shingle_words` words is a single shingle.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, _SLICE_BYTES):
            fingerprints = _majority_bits(
                *_shingle_hashes(batch["text"], shingle_words)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.concat(text_or_empty(), F.lit(" "))
    ).toDF("doc_id", "text")
    return texts.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def fingerprint_links(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within the radius.

    The `fingerprint` values must be distinct. A tile pair yields fewer edges than it has fingerprints, regardless of
    how many of them match.
    """
    radius = settings.radius

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                a, b = _spanning_links(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                if len(a):
                    yield pa.record_batch({"a": a, "b": b})

    return tile_pairs(fingerprints, settings).mapInArrow(
        compare_tiles, "a long, b long"
    )


def tile_pairs(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Split distinct fingerprints into tiles and return every tile pair (`left`, `right`) that may contain a match."""
    tile_size = settings.tile_size
    num_groups = max(
        math.ceil(fingerprints.count() / (tile_size * _TILES_PER_GROUP)), 1
    )
    fingerprint = F.col("fingerprint")
    group_ids = [
        F.pmod(F.xxhash64(fingerprint.bitwiseAND(F.lit(mask))), F.lit(num_groups))
        + mask_idx * num_groups
        for mask_idx, mask in enumerate(_block_masks(settings.radius, num_groups))
    ]
    exploded = fingerprints.select(
        fingerprint,
        F.bit_count(fingerprint).alias("ones"),
        F.explode(F.array(*group_ids)).alias("group"),
    )

    # A group has at most 65 distinct popcounts. Their cumulative counts position each fingerprint without a full sort.
    def cumulative_count(popcount_offset: int):
        popcount_window = Window.partitionBy("group").orderBy("ones")
        return F.sum("count").over(
            popcount_window.rangeBetween(Window.unboundedPreceding, popcount_offset)
        )

    bins = exploded.groupBy("group", "ones").count()
    bins = bins.withColumns(
        {
            "before": cumulative_count(0) - F.col("count"),
            "reach": cumulative_count(settings.radius) - 1,
        }
    )
    position = F.col("before") + F.pmod(
        F.xxhash64("group", fingerprint), F.col("count")
    )
    tiles = materialize_to_parquet(
        join_skewed(exploded, bins, ["group", "ones"], "inner")
        .groupBy("group", F.floor(position / tile_size).alias("tile"))
        .agg(
            F.collect_list(fingerprint).alias("prints"),
            F.floor(F.max("reach") / tile_size).alias("last_partner"),
        ),
        "tiles",
    )
    candidate_tiles = F.explode(F.sequence("tile", "last_partner"))
    left_tiles = tiles.select(
        "group", candidate_tiles.alias("tile"), F.col("prints").alias("left")
    )
    # Comparing costs far more than reading, so force a sort-merge join to distribute the pairs across tasks even when
    # one side could be broadcast.
    return (
        left_tiles.hint("merge")
        .join(tiles, ["group", "tile"])
        .select("left", F.col("prints").alias("right"))
    )


def _block_masks(radius: int, num_groups: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius are equal under at least one.

    Of `radius` + k blocks, at least k must match exactly. The smallest k is chosen that gives each mask enough distinct
    values to fill `num_groups` groups.
    """
    if num_groups == 1:
        return [0]
    num_matching = next(
        k for k in range(1, 65) if 64 * k // (radius + k) >= math.log2(num_groups)
    )
    num_blocks = radius + num_matching
    blocks = [
        (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, num_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text. Every text must end with a space."""
    data, offsets = to_flat_bytes(pc.ascii_lower(texts))
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    # Collapse whitespace to exactly one space after each word, so that every shingle is a contiguous slice.
    keep_mask = ~is_space
    keep_mask[1:] |= ~is_space[:-1]
    data, offsets = filter_bytes(
        np.where(is_space, np.uint8(32), data), offsets, keep_mask
    )
    word_starts = np.concatenate([[0], np.flatnonzero(data == 32) + 1])

    first_word_idx = np.searchsorted(word_starts, offsets)
    word_counts = np.diff(first_word_idx)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    start_idx = np.repeat(first_word_idx[:-1], shingle_counts) + concat_ranges(
        shingle_counts
    )
    starts = word_starts[start_idx]
    ends = word_starts[start_idx + np.repeat(widths, shingle_counts)] - 1
    shingles = map(
        data.tobytes().__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(start_idx),
        ),
        shingle_counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, multiplying per-byte histograms by a bit lookup table."""
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.int64
    )
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    fingerprints = np.empty((len(counts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        votes = (
            np.bincount(bin_offsets + values, minlength=256 * len(counts)).reshape(
                -1, 256
            )
            @ bit_table
        )
        fingerprints[:, byte_idx] = np.packbits(2 * votes > counts[:, None])
    return fingerprints.view("<i8").ravel()


def _spanning_links(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles and return edges from matched fingerprints to the roots of their local components."""
    is_match = np.empty((len(left), len(right)), bool)
    for row in range(0, len(left), _STRIP_ROWS):
        diff_bits = (left[row : row + _STRIP_ROWS, None] ^ right).view(np.uint64)
        np.less_equal(
            np.bitwise_count(diff_bits), radius, out=is_match[row : row + _STRIP_ROWS]
        )
    a, b = np.divmod(np.flatnonzero(is_match), len(right))
    b += len(left)

    nodes = np.concatenate([left, right])
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root[is_non_root]]
