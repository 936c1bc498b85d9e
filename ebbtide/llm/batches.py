"""Helpers for processing Arrow text batches as flat NumPy arrays on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most `max_bytes` of `text` plus one row each, to bound task memory usage."""
    for batch in batches:
        _, offsets = to_flat_bytes(batch["text"])
        starts, counts = find_runs(offsets[:-1] // max_bytes)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def to_flat_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null texts into a byte buffer and offsets, where text i is `data[offsets[i]:offsets[i + 1]]`."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of `to_flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def filter_bytes(
    data: np.ndarray, offsets: np.ndarray, keep_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes selected by `keep_mask` and the adjusted offsets."""
    return data[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset and `padding` extra offsets, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
