"""Language identification by cross-parsing (Ziv and Merhav, "A Measure of Relative Entropy ...", 1993).

A text is greedily split into the longest phrases found in each language's reference sample (specimen). Each phrase
costs the bits needed for a pointer into that sample, which normalizes for sample length, and the language with the
lowest total cost is predicted. A suffix automaton of the sample finds the longest matches with one table lookup per
byte. The automata are built on the executors, one task per language, and broadcast. Prediction requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.batches import (
    concat_ranges,
    to_flat_bytes,
    filter_bytes,
    slice_batches_by_bytes,
)
from ebbtide.llm.columns import text_or_empty
from ebbtide.sources.schemas import require_columns
from ebbtide.sources.scratch import materialize_to_parquet

UNDETERMINED = "und"

# Texts are parsed in segments of this size, vectorized across thousands of segments. Phrases cannot span segments.
SEGMENT_BYTES = 256

_SLICE_BYTES = 4 << 20
_AUTOMATON_SCHEMA = (
    "lang string, specimen_bytes long, alphabet binary, transitions binary"
)
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, bits_per_byte double"
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """One compressed suffix automaton per language, as a table that can be stored with `pyarrow.parquet`."""

    automata: pa.Table

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_documents: int = 256,
        specimen_bytes: int = 1 << 16,
        max_model_bytes: int = 1 << 30,
    ) -> "LanguageModel":
        """Fit on rows with a non-null `lang` and at least one letter in `text`. Duplicate texts count once.

        Each language's reference sample takes up to `specimen_bytes` from up to `sample_documents` texts, sampled by
        hash. The sample size is reduced as needed to keep the automata of all languages within `max_model_bytes`.
        """
        require_columns(labelled_df, ["lang", "text"], "the labelled documents")
        valid_df = labelled_df.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        valid_df = valid_df.select(
            F.col("lang").cast("string"), F.xxhash64("text"), "text"
        ).toDF("lang", "draw", "text")
        # The minimum hash per bucket is aggregated map-side, so no task receives all the texts of a language.
        buckets = valid_df.groupBy(
            "lang", F.pmod("draw", F.lit(sample_documents)).alias("slot")
        )
        min_hashes_df = materialize_to_parquet(
            buckets.agg(F.min("draw").alias("draw")), "language-sample"
        )

        # An automaton has fewer than 2 states per byte, each with at most 257 transitions of 4 bytes.
        num_languages = max(min_hashes_df.select("lang").distinct().count(), 1)
        max_reference_bytes = min(
            specimen_bytes, max_model_bytes // (2 * 257 * 4 * num_languages)
        )
        if max_reference_bytes < min(specimen_bytes, SEGMENT_BYTES):
            raise ValueError(
                f"{num_languages} languages do not fit into {max_model_bytes} bytes"
            )

        def build_automaton(group: pa.Table) -> pa.Table:
            reference = _build_reference_sample(
                group.sort_by("draw")["text"], max_reference_bytes
            )
            alphabet, transitions = build_transition_table(reference)
            compressed = zstandard.compress(transitions.tobytes())
            row = {
                "specimen_bytes": len(reference),
                "alphabet": alphabet,
                "transitions": compressed,
            }
            return pa.Table.from_pylist([{"lang": group["lang"][0].as_py(), **row}])

        sample_df = (
            valid_df.join(F.broadcast(min_hashes_df), ["lang", "draw"], "left_semi")
            .distinct()
            .withColumn("text", _text_with_trailing_space())
        )
        return cls(
            sample_df.groupBy("lang")
            .applyInArrow(build_automaton, _AUTOMATON_SCHEMA)
            .toArrow()
            .sort_by("lang")
        )

    @property
    def languages(self) -> list[str]:
        return self.automata["lang"].to_pylist()

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, a `score` from 0 to 1, and the cost in `bits_per_byte` for each input row.

        Predictions use the full text and nothing else. The score is the predicted language's share of the total weight,
        where each extra phrase a language needs halves its weight. Ties go to the first language in sort order. Null
        texts and texts without letters get `und` with score 0, as do all texts if the model has no languages. Duplicate
        rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
        """
        require_columns(docs_df, ["doc_id", "text"], "the documents")
        broadcast_automata = docs_df.sparkSession.sparkContext.broadcast(
            self.automata.to_pylist()
        )

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            automata = [
                {**row, "transitions": zstandard.decompress(row["transitions"])}
                for row in broadcast_automata.value
            ]
            for batch in slice_batches_by_bytes(batches, _SLICE_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        **_predict_languages(batch["text"], automata),
                    }
                )

        texts_df = docs_df.select(
            F.col("doc_id").cast("long"), _text_with_trailing_space()
        ).toDF("doc_id", "text")
        return texts_df.mapInArrow(predict_batches, _PREDICTION_SCHEMA)


def build_transition_table(reference: bytes) -> tuple[bytes, np.ndarray]:
    """Build the reference sample's suffix automaton as a dense table in which a mismatched byte starts a new phrase.

    `alphabet` maps bytes to columns, with 0 for bytes absent from the sample. Each entry is the offset of the next
    row. The first rows, one per column, are reached only on the first byte of a phrase; parsing starts in row 0.
    """
    distinct_bytes = sorted(set(reference))
    alphabet = bytes(
        distinct_bytes.index(byte) + 1 if byte in distinct_bytes else 0
        for byte in range(256)
    )
    width = len(distinct_bytes) + 1
    edges = _build_suffix_automaton(reference.translate(alphabet))

    rows = np.tile(np.arange(width, dtype=np.int32), (width + len(edges), 1))
    states = np.repeat(np.arange(len(edges)), [len(out_edges) for out_edges in edges])
    symbols = [symbol for out_edges in edges for symbol in out_edges]
    rows[width + states, symbols] = [
        width + target for out_edges in edges for target in out_edges.values()
    ]
    for symbol, target in edges[0].items():
        rows[symbol] = rows[width + target]
    return alphabet, rows.ravel() * np.int32(width)


class Segments:
    """Text segments stored in column-major order: the first byte of every segment, then the second, and so on."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.texts = len(offsets) - 1
        segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
        text_indices = np.repeat(np.arange(self.texts), segment_counts)
        starts = offsets[text_indices] + SEGMENT_BYTES * concat_ranges(segment_counts)
        lengths = np.minimum(offsets[text_indices + 1] - starts, SEGMENT_BYTES)
        longest_first = np.argsort(-lengths, kind="stable")
        self.owners, starts = text_indices[longest_first], starts[longest_first]
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        self.steps = [
            data[step:].take(starts[:count]).tobytes()
            for step, count in enumerate(active_counts)
        ]

    def count_phrases(self, alphabet: bytes, transitions: np.ndarray) -> np.ndarray:
        """Count the phrases in each text using a table from `build_transition_table`."""
        phrase_rows_end = (max(alphabet) + 1) ** 2
        phrase_counts = np.zeros(len(self.owners), np.int16)
        row_offsets = np.zeros(len(self.owners), np.int32)
        for step in self.steps:
            row_offsets = transitions.take(
                row_offsets[: len(step)]
                + np.frombuffer(step.translate(alphabet), np.uint8)
            )
            phrase_counts[: len(step)] += row_offsets < phrase_rows_end
        return np.bincount(self.owners, phrase_counts, self.texts)


def _build_suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Build a suffix automaton and return each state's transitions, start state first (Blumer et al., 1985)."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(out_edges: dict[int, int], suffix_link: int, max_length: int) -> int:
        edges.append(out_edges)
        suffix_links.append(suffix_link)
        max_lengths.append(max_length)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges


def _text_with_trailing_space() -> Column:
    return F.concat(F.make_valid_utf8(text_or_empty()), F.lit(" "))


def _normalize_texts(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse runs of ASCII non-letters to one space after each word. Texts must end in a space."""
    data, offsets = to_flat_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(
        data.tobytes().translate(_ASCII_NON_LETTERS_TO_SPACE), np.uint8
    )
    keep_mask = data != 32
    keep_mask[1:] |= data[:-1] != 32
    return filter_bytes(data, offsets, keep_mask)


def _build_reference_sample(texts: pa.ChunkedArray, max_bytes: int) -> bytes:
    """Concatenate equal-sized chunks from the middle of each text, to avoid headers and footers.

    Any byte budget left unused by short texts is redistributed to longer ones.
    """
    data, offsets = _normalize_texts(texts)
    lengths = np.diff(offsets)
    reference = bytearray()
    for num_sampled, text_index in enumerate(np.argsort(lengths, kind="stable")):
        chunk_size = min(
            lengths[text_index],
            (max_bytes - len(reference)) // (len(lengths) - num_sampled),
        )
        start = offsets[text_index] + (lengths[text_index] - chunk_size) // 2
        reference += data[start : start + chunk_size].tobytes()
    return bytes(reference)


def _predict_languages(texts: pa.Array, automata: list[dict]) -> dict[str, pa.Array]:
    data, offsets = _normalize_texts(texts)
    segments = Segments(data, offsets)
    # A pointer can also encode any of the 256 literal bytes, which covers bytes absent from the reference sample.
    pointer_bits = np.array(
        [math.log2(automaton["specimen_bytes"] + 256) for automaton in automata]
        or [1.0]
    )
    bits = np.zeros((len(pointer_bits), len(texts)))
    for index, automaton in enumerate(automata):
        phrase_counts = segments.count_phrases(
            automaton["alphabet"], np.frombuffer(automaton["transitions"], np.int32)
        )
        bits[index] = phrase_counts * pointer_bits[index]

    best_indices = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    is_unknown = ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    ) | (not automata)
    labels = pa.array([automaton["lang"] for automaton in automata] + [UNDETERMINED])
    return {
        "lang_pred": labels.take(np.where(is_unknown, len(automata), best_indices)),
        "score": pa.array(
            np.where(
                is_unknown,
                0.0,
                1 / np.exp2((min_bits - bits) / pointer_bits[best_indices]).sum(axis=0),
            )
        ),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(np.diff(offsets), 1), mask=is_unknown
        ),
    }
