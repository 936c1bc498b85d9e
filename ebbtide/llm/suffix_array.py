"""Task-local suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (those smaller than their successors) are sorted by comparing bytes. Each L-type suffix is its
first byte followed by a smaller suffix, so their order can be induced in one scan over the first-byte buckets.
"""

import numpy as np

from ebbtide.llm.batches import run_start_mask, concat_ranges, sliding_uint64, find_runs


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of `data`, sorted by at least the first `depth` bytes of their suffixes."""
    run_starts, run_lengths = find_runs(data)
    # All suffixes in a run of equal bytes have the same type. The last run is L-type, as it exceeds the empty suffix.
    run_bytes = data[run_starts]
    is_s_type = np.zeros(len(run_bytes), bool)
    is_s_type[:-1] = run_bytes[:-1] < run_bytes[1:]
    s_suffixes = _sort_directly(
        data, np.flatnonzero(np.repeat(is_s_type, run_lengths)), depth
    )

    prev_l_run_lengths = np.zeros(len(data) + 1, np.int32)
    prev_l_run_lengths[run_starts + run_lengths] = np.where(is_s_type, 0, run_lengths)
    return _induce(data, s_suffixes, prev_l_run_lengths)


def adjacent_common_prefixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the previous one, capped at `depth`."""
    words = sliding_uint64(data, depth)
    lcp = np.zeros(len(suffixes), np.int64)
    matching_idx = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        diff_bits = (
            words[suffixes[matching_idx] + offset]
            ^ words[suffixes[matching_idx - 1] + offset]
        )
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lcp[matching_idx] += trailing_zeros >> 3
        matching_idx = matching_idx[diff_bits == 0]
    return np.minimum(
        np.minimum(lcp, depth), len(data) - np.maximum(suffixes, np.roll(suffixes, 1))
    )


def _sort_directly(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their leading bytes, then iteratively break ties using the bytes that follow."""
    words = sliding_uint64(data, depth)
    suffixes = positions.copy()
    tied_idx = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied_idx) and offset < depth:
        # A sort key packs the group id, as many bytes as fit, and a 3-bit length so that shorter suffixes sort first.
        width = (61 - int(group_ids[-1]).bit_length()) // 8
        key_starts = suffixes[tied_idx] + offset
        keys = (group_ids << np.uint64(8 * width)) | (
            words[key_starts].byteswap() >> np.uint64(64 - 8 * width)
        )
        keys = (keys << np.uint64(3)) | np.clip(
            len(data) - key_starts, 0, width
        ).astype(np.uint64)
        order = np.argsort(keys)
        suffixes[tied_idx] = key_starts[order] - offset

        is_run_start = run_start_mask(keys[order])
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied_idx = tied_idx[still_tied]
        group_ids = np.cumsum(is_run_start[still_tied], dtype=np.uint64)
        offset += width
    return suffixes


def _induce(
    data: np.ndarray, s_suffixes: np.ndarray, prev_l_run_lengths: np.ndarray
) -> np.ndarray:
    """Induce the full suffix order from the sorted S-type suffixes.

    Buckets are scanned in ascending order. Each suffix's predecessor, if L-type, is appended to its first-byte bucket.
    """
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]

    def enqueue_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[prev_l_run_lengths[suffixes] > 0] - 1
        first_bytes = data[predecessors]
        order = np.argsort(first_bytes, kind="stable")
        predecessors = predecessors[order]
        for start, count in zip(*find_runs(first_bytes[order])):
            pending[data[predecessors[start]]].append(
                predecessors[start : start + count]
            )

    enqueue_predecessors(np.array([len(data)]))
    s_bounds = np.searchsorted(data[s_suffixes], np.arange(257))
    buckets = []
    for byte in range(256):
        # Pending entries are the last positions of L-type runs. The second-to-last positions follow them, and so on.
        run_ends = np.concatenate([s_suffixes[:0], *pending[byte]])
        remaining_lengths = prev_l_run_lengths[run_ends + 1] - 1
        distance = concat_ranges(remaining_lengths) + 1
        inner_suffixes = (np.repeat(run_ends, remaining_lengths) - distance)[
            np.argsort(distance, kind="stable")
        ]
        buckets.append(
            np.concatenate(
                [
                    run_ends,
                    inner_suffixes,
                    s_suffixes[s_bounds[byte] : s_bounds[byte + 1]],
                ]
            )
        )
        if len(buckets[-1]):
            enqueue_predecessors(buckets[-1])
    return np.concatenate(buckets)
