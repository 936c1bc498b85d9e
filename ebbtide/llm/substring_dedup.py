"""Exact cross-document substring deduplication using suffix arrays.

A *window* is `min_length` consecutive bytes of one document. A byte is removed if it lies in a window that also occurs
in a document with a smaller id (after Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022).

No corpus-wide suffix array is built. Each window has an *anchor*, a content-defined substring chosen by a minimizer
(Schleimer et al., "Winnowing", 2003), so equal windows have equal anchors. Consecutive windows with the same anchor
form a *fragment*. Documents are shuffled into shards once, and the shards are processed in three passes:

1. Emit anchors and find those that occur in more than one document. Only their windows can be duplicates.
2. Partition the fragments of those anchors into buckets by anchor. Each bucket builds a suffix array of its fragments,
   finds equal windows from full-length adjacent common prefixes, and reports all but those of the lowest-id document.
3. Remove the reported spans.

Two measures keep frequent text from skewing the buckets. A shard sends the bytes of identical fragments only for the
lowest-id document, and the fragments of a hot anchor are split into single windows, partitioned by their own hashes.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ebbtide.llm.batches import (
    to_binary_array,
    run_start_mask,
    concat_ranges,
    sliding_uint64,
    to_flat_bytes,
    filter_bytes,
    find_runs,
)
from ebbtide.llm.columns import text_or_empty
from ebbtide.llm.parcels import ROUTING_SCHEMA, pack, unpack
from ebbtide.llm.suffix_array import adjacent_common_prefixes, suffix_array
from ebbtide.sources.schemas import require_columns

_ANCHORS_SCHEMA = f"{ROUTING_SCHEMA}, anchor array<int>, documents array<int>"
_SHARED_ANCHORS_SCHEMA = f"{ROUTING_SCHEMA}, anchor array<int>, hot array<boolean>"
_SPANS_SCHEMA = f"{ROUTING_SCHEMA}, start array<int>, length array<int>"
_FRAGMENTS_SCHEMA = f"{_SPANS_SCHEMA}, doc_id array<long>, settled array<boolean>, compressed_bytes binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, span_starts array<long>, span_ends array<long>, kept_bytes binary"

_MAX_ID = np.iinfo(np.int64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_WINDOW_BATCH_SIZE = 1 << 15


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    shard_bytes: int = 4 << 20,
    hot_documents: int = 10_000,
) -> DataFrame:
    """Remove substrings of at least `min_length` bytes that also occur in a document with a smaller id.

    Each input row yields `doc_id`, `n_bytes`, `n_removed`, the removed spans, and the remaining UTF-8 as `kept_bytes`.
    The spans are maximal, and given as byte offsets `span_starts` and `span_ends`. They can begin or end inside a
    character. Windows are matched against the original input and never cross documents; repeats that occur only within
    one document are kept.

    A null text is treated as empty, and a null id as the largest id. Rows with equal ids are all returned and are not
    deduplicated against each other. Other columns are ignored, and empty input gives empty output. `shard_bytes` (the
    target mean shard size) and `hot_documents` (the document count at which an anchor's fragments are split) affect the
    plan but never the result.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    if min_length < 16:
        raise ValueError("min_length must be at least 16 bytes")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary")
    ).toDF("doc_id", "text")
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    stages = _DedupStages(
        min_length, max(math.ceil(corpus_bytes / shard_bytes), 1), hot_documents
    )

    def shard_docs() -> GroupedData:
        """Group documents by shard. Each call builds the same plan, so Spark reuses one shuffle for all three passes."""
        shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(stages.groups))
        return (
            texts.select(shard, "doc_id", "text")
            .toDF("shard", "doc_id", "text")
            .groupBy("shard")
        )

    anchors = (
        shard_docs()
        .applyInArrow(lambda rows: stages.send_anchors(rows), _ANCHORS_SCHEMA)
        .groupBy("to")
    )
    shared = anchors.applyInArrow(
        lambda parcels: stages.find_shared(parcels), _SHARED_ANCHORS_SCHEMA
    ).groupBy("to")
    fragments = (
        shard_docs()
        .cogroup(shared)
        .applyInArrow(
            lambda rows, parcels: stages.send_fragments(rows, parcels),
            _FRAGMENTS_SCHEMA,
        )
    )
    spans = (
        fragments.groupBy("to")
        .applyInArrow(lambda parcels: stages.find_repeats(parcels), _SPANS_SCHEMA)
        .groupBy("to")
    )
    return shard_docs().cogroup(spans).applyInArrow(_remove_spans, _RESULT_SCHEMA)


class _Shard:
    """A shard's concatenated texts, sorted deterministically so that byte offsets are the same in every pass."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.given_ids = rows["doc_id"]
        self.ids = self.given_ids.fill_null(_MAX_ID).to_numpy()
        self.data, self.offsets = to_flat_bytes(rows["text"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each document."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_span_start = run_start_mask(self.row_at(starts))
        is_span_start[1:] |= starts[1:] > max_ends[:-1]
        return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side stages of the deduplication. `groups` is both the number of shards and the number of buckets.

    The methods are passed to Spark wrapped in lambdas. Otherwise it would count `self` as a parameter and pass the
    grouping key as well.
    """

    window: int
    groups: int
    hot_documents: int

    def send_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit each distinct anchor in a shard with its document count."""
        shard = _Shard(rows)
        starts, _, keys = self._fragments(shard)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        keys = keys[run_start_mask(keys) | run_start_mask(shard.row_at(starts)[order])]
        run_starts, doc_counts = find_runs(keys)
        keys = keys[run_starts]
        return pack(
            keys >> 32,
            shard.number,
            anchor=keys.astype(np.int32),
            documents=doc_counts.astype(np.int32),
        )

    def find_shared(self, parcels: pa.Table) -> pa.Table:
        """Return to each source shard its anchors that occur in multiple documents, flagging the hot ones."""
        source_shards, anchors, doc_counts = unpack(parcels)
        _, anchor_idx = np.unique(anchors, return_inverse=True)
        doc_counts = np.bincount(anchor_idx, doc_counts)[anchor_idx]
        is_shared = doc_counts > 1
        is_hot = doc_counts[is_shared] >= self.hot_documents
        return pack(
            source_shards[is_shared],
            parcels["to"][0].as_py(),
            anchor=anchors[is_shared],
            hot=is_hot,
        )

    def send_fragments(self, rows: pa.Table, parcels: pa.Table) -> pa.Table:
        """Emit the fragments of shared anchors. Duplicates already found within the shard are flagged as `settled`."""
        shard = _Shard(rows)
        starts, ends, keys = self._fragments(shard)
        buckets, anchors, is_hot_anchor = unpack(parcels)
        shared_keys = (buckets << 32) | anchors.view(np.uint32)
        candidate_idx = np.flatnonzero(_is_in(keys, shared_keys))
        is_duplicate = _is_duplicate_fragment(
            shard, starts[candidate_idx], ends[candidate_idx]
        )
        dup_idx = candidate_idx[is_duplicate]
        candidate_idx = candidate_idx[~is_duplicate]
        is_hot = _is_in(keys[candidate_idx], shared_keys[is_hot_anchor])
        hot_idx = candidate_idx[is_hot]
        cold_idx = candidate_idx[~is_hot]

        window_counts = ends[hot_idx] - starts[hot_idx] - (self.window - 1)
        hot_starts = np.repeat(starts[hot_idx], window_counts) + concat_ranges(
            window_counts
        )
        is_duplicate = _is_duplicate_fragment(
            shard, hot_starts, hot_starts + self.window
        )
        dup_starts = hot_starts[is_duplicate]
        hot_starts = hot_starts[~is_duplicate]
        dups = shard.merged(
            np.r_[starts[dup_idx], dup_starts],
            np.r_[ends[dup_idx], dup_starts + self.window],
        )
        window_keys = self._keys(sliding_uint64(shard.data), hot_starts, self.window)

        starts = np.r_[starts[cold_idx], hot_starts, dups[0]]
        ends = np.r_[ends[cold_idx], hot_starts + self.window, dups[1]]
        buckets = np.r_[
            keys[cold_idx] >> 32, window_keys >> 32, np.full(len(dups[0]), shard.number)
        ]
        return _pack_fragments(
            shard,
            buckets,
            starts,
            ends,
            np.arange(len(starts)) >= len(cold_idx) + len(hot_starts),
        )

    def find_repeats(self, parcels: pa.Table) -> pa.Table:
        """Return the spans of a bucket's fragments whose windows also occur in a document with a smaller id."""
        source_shards, starts, lengths, ids, is_local_duplicate = unpack(parcels)
        data = b"".join(
            map(
                zstandard.ZstdDecompressor().decompress,
                parcels["compressed_bytes"].to_pylist(),
            )
        )
        fragments = to_binary_array(
            np.frombuffer(data, np.uint8),
            np.append(0, np.cumsum(lengths * ~is_local_duplicate)),
        )
        full_dups = is_local_duplicate | (_min_id_by_content(fragments, ids) < ids)
        remaining = np.flatnonzero(~full_dups)
        full_dups = np.flatnonzero(full_dups)
        fragment_idx, offsets, span_lengths = _find_repeated_spans(
            fragments.take(remaining), ids[remaining], self.window
        )
        return pack(
            source_shards[np.r_[full_dups, remaining[fragment_idx]]],
            parcels["to"][0].as_py(),
            start=np.r_[
                starts[full_dups], starts[remaining[fragment_idx]] + offsets
            ].astype(np.int32),
            length=np.r_[lengths[full_dups], span_lengths].astype(np.int32),
        )

    def _fragments(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor key of each fragment. Every window belongs to exactly one fragment."""
        anchor_bytes = 4 * self.window // 7
        words = sliding_uint64(shard.data, self.window)
        anchor_positions = _minimizer_positions(
            words, len(shard.data), self.window - anchor_bytes + 1
        )
        is_boundary = np.append(run_start_mask(anchor_positions), False)
        is_boundary[shard.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        text_ends = shard.offsets[shard.row_at(starts) + 1]
        in_bounds = starts + self.window <= text_ends
        starts = starts[in_bounds]
        text_ends = text_ends[in_bounds]

        # In periodic text the anchor's position changes but its key does not. Merge runs to avoid a fragment per period.
        keys = self._keys(words, anchor_positions[starts], anchor_bytes)
        is_run_start = run_start_mask(keys) | run_start_mask(text_ends)
        starts = starts[is_run_start]
        text_ends = text_ends[is_run_start]
        keys = keys[is_run_start]
        next_starts = np.append(starts, len(shard.data))[1:]
        return starts, np.minimum(next_starts + (self.window - 1), text_ends), keys

    def _keys(
        self, words: np.ndarray, positions: np.ndarray, length: int
    ) -> np.ndarray:
        """Hash `length` bytes at each position into a bucket id (high 32 bits) and a hash (low 32 bits).

        Collisions add work but do not affect correctness.
        """
        hashes = np.zeros(len(positions), np.uint64)
        for offset in [*range(0, length - 8, 8), length - 8]:
            hashes = (hashes ^ words[positions + offset]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        hashes *= _HASH_MULTIPLIER
        bucket = (
            (hashes >> np.uint64(32)) * np.uint64(self.groups)
        ) & ~_LOW_32_BITS_MASK
        return (
            bucket | ((hashes ^ (hashes >> np.uint64(32))) & _LOW_32_BITS_MASK)
        ).view(np.int64)


def _minimizer_positions(
    words: np.ndarray, num_positions: int, num_candidates: int
) -> np.ndarray:
    """Return the leftmost position with the smallest 8-byte hash in each sliding window of `num_candidates` positions."""
    minimizers = np.empty(num_positions, np.int32)
    for start in range(0, num_positions, _WINDOW_BATCH_SIZE):
        end = min(start + _WINDOW_BATCH_SIZE, num_positions)
        keys = (
            words[start : end + num_candidates - 1] * _HASH_MULTIPLIER
        ) & ~_LOW_32_BITS_MASK
        keys |= np.arange(start, end + num_candidates - 1, dtype=np.uint64)
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        minimizers[start:end] = keys & _LOW_32_BITS_MASK
    return minimizers


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _min_id_by_content(fragments: pa.Array, ids: np.ndarray) -> np.ndarray:
    """Return, for each fragment, the smallest id among fragments with identical bytes."""
    content_idx = fragments.dictionary_encode().indices.to_numpy()
    min_ids = np.full(len(content_idx), _MAX_ID)
    np.minimum.at(min_ids, content_idx, ids)
    return min_ids[content_idx]


def _is_duplicate_fragment(
    shard: _Shard, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    ids = shard.ids[shard.row_at(starts)]
    return _min_id_by_content(shard.slices(starts, ends), ids) < ids


def _find_repeated_spans(
    fragments: pa.Array, ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment index, offset and length of each run of windows also found in a fragment with a smaller id."""
    data, offsets = to_flat_bytes(fragments)
    counts = np.diff(offsets) - (window - 1)
    window_to_fragment = np.full(len(data), -1, np.int32)
    window_to_fragment[np.repeat(offsets[:-1], counts) + concat_ranges(counts)] = (
        np.repeat(np.arange(len(counts)), counts)
    )

    suffixes = suffix_array(data, window)
    suffixes = suffixes[window_to_fragment[suffixes] >= 0]
    run_starts = np.flatnonzero(
        adjacent_common_prefixes(data, suffixes, window) < window
    )
    doc_ids = ids[window_to_fragment[suffixes]]
    min_ids = np.repeat(
        np.minimum.reduceat(doc_ids, run_starts),
        np.diff(run_starts, append=len(suffixes)),
    )

    dup_starts = np.sort(suffixes[min_ids < doc_ids])
    run_starts, counts = find_runs(dup_starts - np.arange(len(dup_starts)))
    fragment_idx = window_to_fragment[dup_starts[run_starts]]
    return (
        fragment_idx,
        dup_starts[run_starts] - offsets[fragment_idx],
        counts + (window - 1),
    )


def _remove_spans(rows: pa.Table, parcels: pa.Table) -> pa.Table:
    shard = _Shard(rows)
    _, starts, lengths = unpack(parcels)
    starts, ends = shard.merged(starts, starts + lengths)

    bounds = np.column_stack([starts, ends]).ravel()
    keep_mask = np.repeat(
        np.arange(len(bounds) + 1) % 2 == 0,
        np.diff(bounds, prepend=0, append=len(shard.data)),
    )
    kept_bytes, kept_offsets = filter_bytes(shard.data, shard.offsets, keep_mask)
    list_offsets = np.searchsorted(starts, shard.offsets).astype(np.int32)
    text_starts = shard.offsets[shard.row_at(starts)]
    return pa.table(
        {
            "doc_id": shard.given_ids,
            "n_bytes": np.diff(shard.offsets),
            "n_removed": np.diff(shard.offsets - kept_offsets),
            "span_starts": pa.ListArray.from_arrays(list_offsets, starts - text_starts),
            "span_ends": pa.ListArray.from_arrays(list_offsets, ends - text_starts),
            "kept_bytes": to_binary_array(kept_bytes, kept_offsets).cast(pa.binary()),
        }
    )


def _pack_fragments(
    shard: _Shard,
    buckets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_local_duplicate: np.ndarray,
) -> pa.Table:
    """Pack fragments by destination bucket and compress their bytes with zstd.

    Fragments overlap, so their bytes dominate shuffle traffic and warrant a stronger codec than the shuffle's own.
    """
    spans = {
        "start": starts.astype(np.int32),
        "length": (ends - starts).astype(np.int32),
    }
    parcels = pack(
        buckets,
        shard.number,
        **spans,
        doc_id=shard.ids[shard.row_at(starts)],
        settled=is_local_duplicate,
    )
    order = np.argsort(buckets, kind="stable")
    data, offsets = to_flat_bytes(
        shard.slices(starts[order], np.where(is_local_duplicate, starts, ends)[order])
    )
    bounds = np.append(offsets[find_runs(buckets[order])[0]], len(data))
    compress = zstandard.ZstdCompressor(level=1).compress
    blobs = [compress(data[start:end].tobytes()) for start, end in pairwise(bounds)]
    return parcels.append_column("compressed_bytes", pa.array(blobs, pa.binary()))
