"""Tests for line-level deduplication using content-defined chunking."""

import math
import random
from itertools import accumulate, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from ebbtide.llm import line_dedup
from ebbtide.llm.line_dedup import (
    ChunkingSettings,
    remove_repeated_chunks,
    without_repeated_chunks,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_native,
    make_documents,
    generate_lines,
    generate_text,
    split_words,
)

RESULT_COLUMNS = "doc_id", "text", "n_removed_chunks", "n_removed_lines"


def split_into_chunks(text: str, chunking: ChunkingSettings) -> list[list[str]]:
    lines, boundary_flags = text.split("\n"), []
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    for i in range(len(lines)):
        rolling_hash = 0
        for line_hash in hashes[max(i + 1 - chunking.window, 0) : i + 1]:
            rolling_hash = (
                (rolling_hash << 1 | rolling_hash >> 63) % 2**64
            ) ^ line_hash
        boundary_flags.append(
            (rolling_hash - (rolling_hash >> 63 << 64)) % chunking.divisor == 0
        )
    boundaries = [
        0,
        *[
            i
            for i in range(2, len(lines) - 1)
            if boundary_flags[i - 1] and not boundary_flags[i - 2]
        ],
        len(lines),
    ]
    return [lines[start:end] for start, end in zip(boundaries, boundaries[1:])]


def get_candidate_spans(text: str, chunking: ChunkingSettings) -> set[tuple[int, int]]:
    """Return the line spans of multi-line chunks, long lines, and all passages of 2 to 20 non-blank lines.

    Longer passages are omitted because these spans already cover them.
    """
    lines = text.split("\n")
    boundaries = [0, *accumulate(map(len, split_into_chunks(text, chunking)))]
    nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
    spans = {(start, end) for start, end in pairwise(boundaries) if end - start > 1}
    spans |= {
        (i, i + 1)
        for i in nonblank_indices
        if len(split_words(lines[i])) > chunking.long_line_words
    }
    return spans | {
        (first, last + 1)
        for i, first in enumerate(nonblank_indices)
        for last in nonblank_indices[i + 1 : i + 20]
    }


def deduplicate_brute_force(
    rows: list[tuple], chunking: ChunkingSettings
) -> list[tuple]:
    seen, results = {}, {}
    for row in sorted(
        set(rows), key=lambda row: -math.inf if row[0] is None else row[0]
    ):
        doc_id, text = row
        lines, removed_indices = (text or "").split("\n"), set()
        for start, end in sorted(get_candidate_spans(text or "", chunking)):
            span_text = "\n".join(lines[start:end])
            first_row, first_end = seen.setdefault(span_text, (row, end))
            is_duplicate = first_row is not row or first_end <= start
            if (
                is_duplicate
                and split_words(span_text)
                and len(span_text.encode()) >= chunking.min_bytes
            ):
                removed_indices.update(range(start, end))
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[row] = (
            doc_id,
            deduped_text,
            sum(i - 1 not in removed_indices for i in removed_indices),
            len(removed_indices),
        )
    return [results[row] for row in rows]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    shared_lines = generate_lines(rng, 30)
    long_doc_lines = generate_lines(rng, 20_000)
    texts = [
        [
            *generate_lines(rng, rng.randint(0, 5)),
            *shared_lines[rng.randint(0, 9) :],
            "",
            "é\r",
        ]
        for _ in range(40)
    ]
    texts += [
        long_doc_lines,
        long_doc_lines[-50:],
        shared_lines * 3,
        ["yet again"] * 99,
        shared_lines[:1],
        shared_lines[:1],
        [" " * 20] * 9,
        ["a", "b"],
    ]
    rows = list(enumerate(map("\n".join, texts + texts[-2:])))
    return [
        *rows,
        rows[0],
        rows[7],
        (None, "\n".join(shared_lines[:8])),
        (100, None),
        (101, ""),
    ]


@pytest.mark.parametrize(
    "chunking", [ChunkingSettings(), ChunkingSettings(window=3, divisor=3, min_bytes=1)]
)
def test_deduplication_matches_brute_force(spark, rows, chunking):
    result_df = remove_repeated_chunks(make_documents(spark, rows), chunking).select(
        *RESULT_COLUMNS
    )
    assert_rows(result_df, deduplicate_brute_force(rows, chunking))
    assert_native(result_df)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, rows, monkeypatch):
    original_hash = F.xxhash64

    def hash_with_collisions(column):
        return (
            F.lit(0)
            if isinstance(column, str) and column == "bytes"
            else original_hash(column)
        )

    monkeypatch.setattr(line_dedup.F, "xxhash64", hash_with_collisions)
    result_df = remove_repeated_chunks(make_documents(spark, rows[:9])).select(
        *RESULT_COLUMNS
    )
    assert_rows(result_df, deduplicate_brute_force(rows[:9], ChunkingSettings()))


def test_removes_duplicate_passage_at_any_offset_and_keeps_unique_lines(spark):
    rng = random.Random(2)
    passage = generate_lines(rng, 100)
    unique_lines = [generate_lines(rng, offset) for offset in range(12)]
    docs_df = make_documents(
        spark,
        [
            (offset, "\n".join([*lines, *passage]))
            for offset, lines in enumerate(unique_lines)
        ],
    )
    first_row, *later_rows = remove_repeated_chunks(docs_df).orderBy("doc_id").collect()
    assert first_row.n_removed_lines == 0
    assert all(
        row.n_removed_lines > 85
        and row.text.startswith("\n".join(unique_lines[row.doc_id]))
        for row in later_rows
    )


def test_fully_removes_short_duplicate_passages_between_unique_lines(spark):
    rng, rows, expected = random.Random(4), [], []
    passages = [generate_lines(rng, count) for count in [*range(2, 9)] * 5]
    passages += [
        list("abcdefghijkl"),
        ["{", "(", *generate_lines(rng, 1), ")", "}"],
        ["One verse", "", "", "Another"],
    ]
    for passage in passages:
        for is_duplicate in (False, True, True):
            prefix = generate_lines(rng, rng.randint(1, 4))
            suffix = generate_lines(rng, rng.randint(1, 4))
            text = "\n".join([*prefix, *passage, *suffix])
            expected.append(
                (
                    len(rows),
                    *(
                        ("\n".join(prefix + suffix), 1, len(passage))
                        if is_duplicate
                        else (text, 0, 0)
                    ),
                )
            )
            rows.append((len(rows), text))
    assert_rows(
        remove_repeated_chunks(make_documents(spark, rows)).select(*RESULT_COLUMNS),
        expected,
    )


def test_removes_single_duplicate_line_only_above_word_threshold(spark):
    long_line, short_line = (
        generate_text(random.Random(num_words), num_words) for num_words in (51, 50)
    )
    texts = [
        long_line,
        short_line,
        f"above\n{long_line}\nbelow\n{short_line}",
        long_line,
        short_line,
    ]
    expected = [
        (0, long_line, 0, 0),
        (1, short_line, 0, 0),
        (2, f"above\nbelow\n{short_line}", 1, 1),
        (3, "", 1, 1),
        (4, short_line, 0, 0),
    ]
    assert_rows(
        remove_repeated_chunks(make_documents(spark, enumerate(texts))).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


def test_drops_fully_duplicated_documents_and_preserves_other_columns(spark):
    text = "\n".join(generate_lines(random.Random(3), 11))
    expected = [(1, text), (3, None), (4, "")]
    assert_rows(
        without_repeated_chunks(make_documents(spark, [*expected, (2, text)])),
        make_documents(spark, expected),
    )


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(make_documents(spark, [])).isEmpty()
