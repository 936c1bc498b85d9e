"""Exact token counting, with caching to minimize tokenizer calls.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently, so a text's count is the sum over
its pre-tokens. Token counts of frequent pre-tokens are broadcast as a compact hash table and looked up in batches. The
rest are encoded once per worker and stored in a bounded cache. Counting is map-side, so no pre-token is shuffled. The
table and caches only affect performance: the counts always match the tokenizer's.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ebbtide.llm.batches import (
    to_binary_array,
    sliding_uint64,
    to_flat_bytes,
    slice_batches_by_bytes,
)
from ebbtide.llm.columns import text_or_empty
from ebbtide.sources.schemas import require_columns

_SLICE_BYTES = 1 << 20
_ENCODE_BATCH_SIZE = 4096
_CACHED_PIECE_BYTES = 64

# A key packs a piece of up to 15 bytes and its size into two 64-bit integers.
_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

# Character classes inferred from a single byte. Non-ASCII bytes may be whitespace unless their value rules it out.
_SPACE, _BREAK, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _VISIBLE, _UNKNOWN = range(8)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    table_entries: int = 1 << 17,
    cache_entries: int = 1 << 20,
    warm_up_bytes: int = 16 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (full text, no special tokens added) for each input row.

    The file, `.json` for tokenizers or `.model` for sentencepiece, is read on the driver. The lookup table holds up to
    `table_entries` of the most frequent pre-tokens in a hash-based sample of about `warm_up_bytes`, and each worker's
    cache holds up to `cache_entries`. Tokenizers without byte-level pre-tokens encode whole texts instead.

    A null text is treated as empty, and invalid UTF-8 as replacement characters. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    path = Path(tokenizer_file)
    definition = path.suffix, path.read_bytes()
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty())
    ).toDF("doc_id", "text")
    encoder = Encoder(*definition)
    top_pieces = (
        _frequent_pieces(texts, definition, table_entries, warm_up_bytes)
        if encoder.has_pre_tokens
        else []
    )
    table = LengthTable.of(top_pieces, encoder.lengths(top_pieces))
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition, "table": table.arrays}
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse a broadcast value across tasks, so storing the counter in it keeps the cache warm.
        state = broadcast_state.value
        if "counter" not in state:
            counter_args = Encoder(*state["definition"]), LengthTable(*state["table"])
            state["counter"] = TwoTierCounter(*counter_args, cache_entries)
        for batch in slice_batches_by_bytes(batches, _SLICE_BYTES):
            data, offsets = to_flat_bytes(batch["text"])
            n_tokens = state["counter"].count(data, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "n_tokens": n_tokens,
                }
            )

    return texts.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


class Encoder:
    """Wraps a tokenizer and finds where its input can be split without changing the token count."""

    def __init__(self, suffix: str, content: bytes):
        self._special: list[bytes] = []
        self.has_pre_tokens = False
        if suffix == ".model":
            processor = SentencePieceProcessor(model_proto=content)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
        elif suffix == ".json":
            # Spark already runs one worker per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            config = json.loads(content)
            self._special = [
                token["content"].encode() for token in config["added_tokens"]
            ]
            self.has_pre_tokens = _is_plain_byte_level(config)
        else:
            raise ValueError(
                f"a tokenizer file must end in .json or .model, not {suffix!r}"
            )

    def lengths(self, pieces: list[bytes]) -> list[int]:
        batches = (
            pieces[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(pieces), _ENCODE_BATCH_SIZE)
        )
        return [
            len(tokens)
            for batch in batches
            for tokens in self._encode([piece.decode() for piece in batch])
        ]

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that split the concatenated texts into pieces.

        Text is split only where the bytes guarantee a pre-token boundary, regardless of the tokenizer's Unicode version.
        A piece is therefore one pre-token, or several where apostrophes or non-ASCII characters are ambiguous.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.has_pre_tokens and len(data):
            raw = data.tobytes()
            kinds = np.frombuffer(
                (b"\x80" + raw + b"\x80").translate(_BYTE_CLASSES), np.uint8
            )
            is_boundary[:-1] = _PRE_TOKEN_BOUNDARIES.take(
                (kinds[:-2].astype(np.uint16) << 6) | (kinds[1:-1] << 3) | kinds[2:]
            )
            # Don't split a text's trailing whitespace based on the first byte of the next text.
            last_byte_idx = offsets[offsets > 0] - 1
            is_boundary[last_byte_idx] &= data[last_byte_idx] > ord(" ")
            for token in self._special:
                for match in (
                    re.finditer(b"(?=%s)" % re.escape(token), raw)
                    if token in raw
                    else ()
                ):
                    is_boundary[
                        max(match.start() - 1, 0) : match.start() + len(token) + 1
                    ] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


class LengthTable:
    """An open-addressing hash table from short pieces to token counts: 17 bytes per slot, load factor at most 0.5."""

    def __init__(self, low: np.ndarray, high: np.ndarray, lengths: np.ndarray):
        self.arrays = low, high, lengths

    @classmethod
    def of(cls, pieces: list[bytes], lengths: list[int]) -> "LengthTable":
        """Build a table from pieces and their token counts. The pieces must be distinct and 1 to 15 bytes long."""
        capacity = 1 << (2 * len(pieces) - 1).bit_length()
        table = cls(
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint8),
        )
        entries = (
            *_keys(*to_flat_bytes(pa.array(pieces, pa.binary()))),
            np.array(lengths, np.uint8),
        )
        slot = table._home(*entries[:2])
        while len(slot):
            _, insert_idx = np.unique(slot, return_index=True)
            insert_idx = insert_idx[table.arrays[2][slot[insert_idx]] == 0]
            for column, values in zip(table.arrays, entries):
                column[slot[insert_idx]] = values[insert_idx]
            entries, slot = [np.delete(values, insert_idx) for values in entries], (
                np.delete(slot, insert_idx) + 1
            ) % capacity
        return table

    def look_up(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the token count of each piece, or 0 if it is not in the table."""
        table_low, table_high, table_lengths = self.arrays
        low, high = _keys(data, bounds)
        token_counts = np.zeros(len(low), np.int64)
        pending_idx = np.arange(len(low))
        slot = self._home(low, high)
        while len(slot):
            lengths = table_lengths[slot]
            is_match = (table_low[slot] == low) & (table_high[slot] == high)
            token_counts[pending_idx] = lengths * is_match
            collision_idx = np.flatnonzero(~is_match & (lengths > 0))
            pending_idx = pending_idx[collision_idx]
            low = low[collision_idx]
            high = high[collision_idx]
            slot = (slot[collision_idx] + 1) % len(table_lengths)
        return token_counts

    def _home(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        shift = np.uint64(65 - len(self.arrays[0]).bit_length())
        return (
            (low * _HASH_MULTIPLIERS[0] + high * _HASH_MULTIPLIERS[1]) >> shift
        ).view(np.int64)


class TwoTierCounter:
    """Counts tokens using the lookup table, falling back to a cache that evicts its older half when full."""

    def __init__(self, encoder: Encoder, table: LengthTable, cache_entries: int):
        self._encoder = encoder
        self._table = table
        self._cache_entries = cache_entries
        self.cache: dict[bytes, int] = {}

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        bounds = self._encoder.cuts(data, offsets)
        lengths = self._table.look_up(data, bounds)
        miss_idx = np.flatnonzero(lengths == 0)
        misses = to_binary_array(data, bounds).take(miss_idx).dictionary_encode()
        lengths[miss_idx] = self._cached_lengths(
            misses.dictionary.to_numpy(False).tolist()
        )[misses.indices.to_numpy()]
        return np.diff(
            np.append(0, np.cumsum(lengths))[np.searchsorted(bounds, offsets)]
        )

    def _cached_lengths(self, pieces: list[bytes]) -> np.ndarray:
        lengths = np.array([self.cache.get(piece, -1) for piece in pieces], np.int64)
        miss_idx = np.flatnonzero(lengths < 0)
        misses = [pieces[i] for i in miss_idx.tolist()]
        lengths[miss_idx] = counts = self._encoder.lengths(misses)
        self.cache.update(
            entry
            for entry in zip(misses, counts)
            if len(entry[0]) <= _CACHED_PIECE_BYTES
        )
        if len(self.cache) > self._cache_entries:
            self.cache = dict(
                islice(
                    self.cache.items(), len(self.cache) - self._cache_entries // 2, None
                )
            )
        return lengths


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer applies the standard byte-level split pattern to unmodified text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    needs_context = any(
        token[key]
        for token in config["added_tokens"]
        for key in ("lstrip", "rstrip", "single_word")
    )
    return is_standard and not (
        pre_tokenizer["add_prefix_space"] or config["normalizer"] or needs_context
    )


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 127:
        # Non-ASCII whitespace has lead byte C2, E1, E2 or E3; bytes below C0 are UTF-8 continuation bytes.
        return _VISIBLE if byte > 0xC2 and not 0xE1 <= byte <= 0xE3 else _UNKNOWN
    if character.isalnum():
        return _DIGIT if character.isdigit() else _LETTER
    if character in " '":
        return _SPACE if character == " " else _APOSTROPHE
    if character in "\t\n\x0b\x0c\r":
        return _BREAK
    return _SIGN if character.isprintable() else _UNKNOWN


def _begins_pre_token(prev_kind: int, kind: int, next_kind: int) -> bool:
    non_whitespace = (_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _VISIBLE)
    if kind in (_SPACE, _BREAK):
        # A whitespace run starts a pre-token, and so does its last character when followed by non-whitespace.
        return prev_kind in non_whitespace or next_kind in non_whitespace
    if prev_kind == _BREAK:
        return kind in non_whitespace
    if kind == _APOSTROPHE:
        return prev_kind in (_LETTER, _DIGIT)
    return kind != prev_kind and {kind, prev_kind} <= {_LETTER, _DIGIT, _SIGN}


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
_PRE_TOKEN_BOUNDARIES = np.array(
    [_begins_pre_token(*kinds) for kinds in np.ndindex(8, 8, 8)]
)


def _keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the low and high words of each piece's key. Oversized pieces get a sentinel size that matches no entry."""
    words = sliding_uint64(data, 8)
    starts = bounds[:-1]
    sizes = np.minimum(np.diff(bounds), _KEY_BYTES + 1)
    high = words[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)], high | (
        sizes.astype(np.uint64) << np.uint64(56)
    )


def _frequent_pieces(
    texts: DataFrame, definition: tuple[str, bytes], limit: int, sample_bytes: int
) -> list[bytes]:
    """Return the most frequent short pieces that occur at least twice in a document sample, counted in a single task."""

    def select_top_pieces(sample: pa.Table) -> pa.Table:
        data, offsets = to_flat_bytes(sample["text"])
        bounds = Encoder(*definition).cuts(data, offsets)
        pieces, counts = (
            to_binary_array(data, bounds)
            .filter(np.diff(bounds) <= _KEY_BYTES)
            .value_counts()
            .flatten()
        )
        counts = counts.to_numpy()
        top_idx = np.argsort(-counts)[: min(limit, np.count_nonzero(counts > 1))]
        return pa.table({"piece": pieces.take(top_idx).cast(pa.binary())})

    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(corpus_bytes)) < sample_bytes
    )
    sample = (
        texts.filter(is_sampled & (F.octet_length("text") <= sample_bytes))
        .select("text")
        .distinct()
    )
    return (
        sample.groupBy()
        .applyInArrow(select_top_pieces, "piece binary")
        .toArrow()["piece"]
        .to_pylist()
    )
