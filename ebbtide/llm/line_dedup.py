"""Corpus-wide deduplication of line-aligned passages using content-defined chunking.

Fixed-size blocks would stop matching once a line is inserted above them. Chunk boundaries are instead derived from
line content (Muthitacharoen et al., "A Low-bandwidth Network File System", 2001), so a copied passage is split the same
way wherever it appears. Short passages and the edges of longer ones still share chunks with surrounding text, so a
two-line sliding window is applied as well. Chunks and windows are counted by hash, and only those with a duplicate
hash are compared byte for byte.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.columns import (
    WORD,
    bind_value,
    index_range,
    evaluate_once,
    unused_column_names,
    total,
    word_count,
)
from ebbtide.operators.joins import join_skewed
from ebbtide.sources.schemas import require_columns
from ebbtide.sources.scratch import materialize_to_parquet

# The build side grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the documents.
_JOIN_HINT = "shuffle_hash"


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for content-defined chunking.

    A line is a boundary candidate if the rolling hash of the `window` lines ending at it is divisible by `divisor`.
    A chunk ends at the first of a run of candidates, unless that would leave a single line at either end of the text.
    Chunks therefore have at least two lines, and average four by default. Chunks under `min_bytes` are never removed.
    A line with more than `long_line_words` words counts as a passage, so it also forms a standalone chunk.
    """

    window: int = 2
    divisor: int = 2
    min_bytes: int = 16
    long_line_words: int = 50

    def __post_init__(self):
        if not 1 <= self.window <= 64 or self.divisor < 2:
            raise ValueError(
                "the window must be 1 to 64 lines and the divisor at least 2"
            )

    def borders(self, lines: Column) -> Column:
        """Return the chunk boundaries: zero-based start lines in ascending order, followed by the line count."""

        def flag_candidates(hashes: Column) -> Column:
            def is_candidate(_: Column, i: Column) -> Column:
                terms = [
                    _rotate_left(F.coalesce(F.get(hashes, i - lag), F.lit(0)), lag)
                    for lag in range(self.window)
                ]
                return (
                    F.pmod(
                        reduce(lambda a, b: a.bitwiseXOR(b), terms), F.lit(self.divisor)
                    )
                    == 0
                )

            return F.transform(hashes, is_candidate)

        def select_boundaries(flags: Column) -> Column:
            n_lines = F.size(flags)

            def is_boundary(i: Column) -> Column:
                interior_case = F.when(
                    i.between(2, n_lines - 2), flags[i - 1] & ~flags[i - 2]
                )
                return interior_case.otherwise((i == 0) | (i == n_lines))

            return F.filter(index_range(n_lines + 1), is_boundary)

        return bind_value(
            bind_value(
                F.transform(lines, lambda line: F.xxhash64(line)), flag_candidates
            ),
            select_boundaries,
        )

    def windows(self, lines: Column) -> Column:
        """Return sliding windows that span each line containing a word through the next such line.

        Windows under `min_bytes` are expanded backward and forward, so any passage with at least `min_bytes` and two
        lines containing words is covered by windows that lie entirely within it.
        """

        def build_windows(word_line_indices: Column) -> Column:
            def span_between(first: Column, last: Column) -> Column:
                return _span(word_line_indices[first], word_line_indices[last] + 1)

            def meets_min_bytes(span: Column) -> Column:
                line_indices = F.sequence(span["start"], span["end"] - 1)
                return (
                    total(
                        F.transform(
                            line_indices, lambda i: F.octet_length(lines[i]) + 1
                        )
                    )
                    > self.min_bytes
                )

            def windows_at(first: Column) -> Column:
                last = first + 1
                offsets = index_range(F.lit(self.min_bytes))
                backward = F.transform(
                    offsets,
                    lambda offset: span_between(
                        F.greatest(first - offset, F.lit(0)), last
                    ),
                )
                forward = F.transform(
                    offsets,
                    lambda offset: span_between(
                        first, F.least(last + offset, F.size(word_line_indices) - 1)
                    ),
                )
                expanded = F.concat(
                    *[
                        F.slice(F.filter(spans, meets_min_bytes), 1, 1)
                        for spans in (backward, forward)
                    ]
                )
                return F.when(
                    meets_min_bytes(span_between(first, last)),
                    F.array(span_between(first, last)),
                ).otherwise(expanded)

            return F.flatten(
                F.transform(index_range(F.size(word_line_indices) - 1), windows_at)
            )

        return bind_value(
            F.filter(index_range(F.size(lines)), lambda i: lines[i].rlike(WORD)),
            build_windows,
        )

    def spans(self, lines: Column) -> Column:
        """Return the distinct [start, end) line ranges of all chunks, windows and long lines to compare."""

        def build_chunk_spans(boundaries: Column) -> Column:
            spans = F.transform(
                index_range(F.size(boundaries) - 1),
                lambda i: _span(boundaries[i], boundaries[i + 1]),
            )
            return F.filter(spans, lambda span: span["end"] - span["start"] > 1)

        long_line_indices = F.filter(
            index_range(F.size(lines)),
            lambda i: word_count(lines[i]) > self.long_line_words,
        )
        long_line_spans = F.transform(long_line_indices, lambda i: _span(i, i + 1))
        return _deduplicate_spans(
            F.concat(
                bind_value(self.borders(lines), build_chunk_spans),
                self.windows(lines),
                long_line_spans,
            )
        )


def line_chunks(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return the chunks and windows eligible for removal, as `bytes` and `place` (document, start, exclusive end)."""
    doc_lines = docs.select(
        _document_key().alias("document"),
        evaluate_once(F.split("text", "\n")).alias("lines"),
    )
    chunks = _extract_chunks(
        doc_lines.withColumn("spans", evaluate_once(chunking.spans(F.col("lines"))))
    )
    return chunks.filter(
        (F.octet_length("bytes") >= chunking.min_bytes) & F.col("bytes").rlike(WORD)
    )


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return every input row with duplicate chunks removed from `text`, plus `n_removed_chunks` and `n_removed_lines`.

    Besides whole chunks, any long line, and any passage with at least `min_bytes` and two lines containing words, is
    removed if it occurs earlier, regardless of the surrounding text. Occurrences are ordered by `doc_id` (nulls first),
    then by line. Adjacent removed lines count as one chunk. A text with all its lines removed becomes empty. Null and
    empty texts, texts with a single short line, and blank chunks are left unchanged.

    Rows with the same id and text are treated as one document and get the same result. Other columns pass through,
    but the two counts overwrite existing columns of the same name. Empty input gives empty output.
    """
    deduplicated, removed_col = _strip_duplicate_spans(docs, chunking)
    spans = F.coalesce(F.col(removed_col), F.array())
    n_lines = total(F.transform(spans, lambda span: span["end"] - span["start"]))
    counts = {
        "n_removed_chunks": F.size(spans).cast("long"),
        "n_removed_lines": n_lines,
    }
    return deduplicated.withColumns(counts).drop(removed_col)


def without_repeated_chunks(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Like `remove_repeated_chunks`, but keep only the input columns and drop rows whose words were all removed."""
    deduplicated, removed_col = _strip_duplicate_spans(docs, chunking)
    return deduplicated.filter(
        F.col(removed_col).isNull() | F.col("text").rlike(WORD)
    ).drop(removed_col)


def _strip_duplicate_spans(
    docs: DataFrame, chunking: ChunkingSettings
) -> tuple[DataFrame, str]:
    """Return the rows with deduplicated text, and the name of an added column of removed spans (null if none)."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    doc_key_col, removed_col, new_text_col = unused_column_names(
        docs, "document", "removed", "rest"
    )
    duplicate_spans = _find_duplicate_spans(_duplicate_candidates(docs, chunking)).toDF(
        doc_key_col, removed_col
    )
    text = F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
        _remove_spans(F.col("text"), F.col(removed_col))
    )
    joined = docs.join(
        duplicate_spans.hint(_JOIN_HINT), _document_key() == F.col(doc_key_col), "left"
    ).withColumn(new_text_col, evaluate_once(text))
    return (
        joined.withColumn("text", F.col(new_text_col)).drop(doc_key_col, new_text_col),
        removed_col,
    )


def _document_key() -> Column:
    """Build a composite key that identifies a document even when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _deduplicate_spans(spans: Column) -> Column:
    """Deduplicate spans by sorting, since `array_distinct` compares structs pairwise."""

    def drop_adjacent_duplicates(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(F.get(sorted_spans, i - 1))
        )

    return bind_value(F.sort_array(spans), drop_adjacent_duplicates)


def _extract_chunks(docs: DataFrame) -> DataFrame:
    """Explode rows of (`document`, `lines`, `spans`) into one (`place`, `bytes`) row per span."""
    start = F.col("span.start")
    end = F.col("span.end")
    return docs.withColumn("span", F.explode("spans")).select(
        F.struct("document", start.alias("start"), end.alias("end")).alias("place"),
        evaluate_once(
            F.array_join(F.slice("lines", start + 1, end - start), "\n")
        ).alias("bytes"),
    )


def _duplicate_candidates(docs: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    """Return the `line_chunks` with a duplicate hash. Overlap multiplies their text, so only positions are shuffled."""
    chunk_hashes = materialize_to_parquet(
        line_chunks(docs, chunking).select("place", F.xxhash64("bytes").alias("hash")),
        "places",
    )
    duplicate_hashes = materialize_to_parquet(
        chunk_hashes.groupBy("hash").count().filter(F.col("count") > 1).select("hash"),
        "chunk-hashes",
    )
    candidate_spans = materialize_to_parquet(
        _group_spans_by_document(
            chunk_hashes.join(duplicate_hashes.hint(_JOIN_HINT), "hash", "left_semi")
        ),
        "repeated-places",
    )
    candidate_docs = docs.select(_document_key().alias("document"), "text").join(
        candidate_spans.hint(_JOIN_HINT), "document"
    )
    return materialize_to_parquet(
        _extract_chunks(
            candidate_docs.withColumn("lines", evaluate_once(F.split("text", "\n")))
        ),
        "chunks",
    )


def _group_spans_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("place.document").agg(
        F.collect_set(F.struct("place.start", "place.end")).alias("spans")
    )


def _find_duplicate_spans(chunks: DataFrame) -> DataFrame:
    """Return each document's sorted, merged spans of chunks that duplicate an earlier, non-overlapping chunk.

    The aggregations combine map-side and the join handles skew, so a chunk may occur in any number of documents.
    """
    first_occurrences = chunks.groupBy("bytes").agg(F.min("place").alias("first"))
    is_duplicate = (F.col("place.document") != F.col("first.document")) | (
        F.col("place.start") >= F.col("first.end")
    )
    duplicates = _group_spans_by_document(
        join_skewed(chunks, first_occurrences, ["bytes"], "inner").filter(is_duplicate)
    )
    return materialize_to_parquet(
        duplicates.withColumn("spans", _merge_spans(F.col("spans"))), "removed-chunks"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def find_contiguous_spans(line_indices: Column) -> Column:
        def find_endpoints(direction: int) -> Column:
            return F.filter(
                line_indices,
                lambda line_index, i: ~F.get(line_indices, i + direction).eqNullSafe(
                    line_index + direction
                ),
            )

        return F.zip_with(
            find_endpoints(-1),
            find_endpoints(1),
            lambda first, last: _span(first, last + 1),
        )

    covered_lines = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    return bind_value(
        F.sort_array(F.array_distinct(covered_lines)), find_contiguous_spans
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the lines covered by the sorted spans and rejoin the rest."""

    def gap_before(span_index: Column) -> Column:
        return F.struct(
            F.coalesce(F.get(spans, span_index - 1)["end"], F.lit(0)).alias("start"),
            F.get(spans, span_index)["start"].alias("end"),
        )

    def get_remaining_lines(lines: Column) -> Column:
        def slice_lines(gap: Column) -> Column:
            n_lines = F.coalesce(gap["end"], F.size(lines)) - gap["start"]
            return F.transform(
                index_range(n_lines), lambda offset: lines[gap["start"] + offset]
            )

        return F.flatten(
            F.transform(
                F.transform(index_range(F.size(spans) + 1), gap_before), slice_lines
            )
        )

    return F.array_join(bind_value(F.split(text, "\n"), get_remaining_lines), "\n")
