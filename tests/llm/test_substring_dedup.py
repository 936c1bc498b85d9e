"""Tests for suffix array construction and substring deduplication."""

import math
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.llm.substring_dedup import remove_repeated_substrings
from ebbtide.llm.suffix_array import adjacent_common_prefixes, suffix_array
from tests.compare import assert_rows
from tests.llm.corpus import make_documents, get_executed_plan, generate_text

BYTE_RUNS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(b"\x00\x01a\xff"), st.integers(1, 12)), max_size=25
)


def remove_duplicates_brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    encoded_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, data in sorted(encoded_docs, key=lambda doc: doc[1]):
        for start in range(len(data) - min_length + 1):
            first_seen_rank.setdefault(data[start : start + min_length], rank)
    results = []
    for doc_id, rank, data in encoded_docs:
        removal_mask = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if first_seen_rank[data[start : start + min_length]] < rank:
                removal_mask[start : start + min_length] = [True] * min_length
        spans = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                [s[0] for s in spans],
                [s[-1] + 1 for s in spans],
                deduped_bytes,
            )
        )
    return results


def generate_overlapping_documents(seed: int) -> list[tuple]:
    """Generate documents by concatenating fragments of unique text, shared passages, and periodic text."""
    rng = random.Random(seed)
    passages = [
        generate_text(rng, 40, "east"),
        generate_text(rng, 60),
        generate_text(rng, 60, "south"),
        "a" * 300,
        "ab" * 99,
        "xyz \0" * 50,
    ]

    def sample_fragment() -> str:
        passage = rng.choice([*passages, generate_text(rng, 9)])
        start = rng.randrange(len(passage))
        return passage[start : start + rng.choice([20, 49, 50, 51, 200])]

    rows = [
        (
            rng.randrange(-50, 500),
            "".join(sample_fragment() for _ in range(rng.randint(1, 6))),
        )
        for _ in range(120)
    ]
    return rows + [(600 + i, passages[1]) for i in range(60)]


@settings(deadline=None, max_examples=60)
@given(BYTE_RUNS_STRATEGY, st.integers(1, 3), st.sampled_from([3, 16, 1000]))
def test_suffix_array_is_sorted_and_lcp_matches_brute_force(runs, repeats, depth):
    text = b"".join(bytes([byte]) * count for byte, count in runs) * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_offsets = suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_offsets]
    assert sorted(suffix_offsets) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        adjacent_common_prefixes(data, suffix_offsets, depth).tolist() == expected_lcp
    )


@pytest.mark.parametrize(
    "length, plan",
    [
        (50, {}),
        (50, {"shard_bytes": 4000}),
        (50, {"shard_bytes": 9000, "hot_documents": 20}),
        (16, {"shard_bytes": 9000}),
    ],
    ids=["one shard", "many shards", "hot anchors", "short windows"],
)
def test_deduplication_matches_brute_force(spark, length, plan):
    rows = generate_overlapping_documents(seed=len(plan) + length)
    result_df = remove_repeated_substrings(make_documents(spark, rows), length, **plan)
    assert_rows(result_df, remove_duplicates_brute_force(rows, length))


def test_removes_fifty_byte_matches_but_not_shorter_boundary_spanning_or_intra_document_ones(
    spark,
):
    shared_text = "".join(map(chr, range(48, 98)))
    rows = [
        (1, shared_text * 2),
        (2, f"<{shared_text}>"),
        (3, shared_text[:49]),
        (4, "q" * 30),
        (5, "q" * 30),
        (6, "q" * 60),
    ]
    result_df = remove_repeated_substrings(make_documents(spark, rows))
    assert_rows(result_df.filter("n_removed > 0"), [(2, 52, 50, [1], [51], b"<>")])


def test_handles_edge_case_rows_and_long_text(spark):
    long_text = generate_text(random.Random(1), 40_000) + "z" * 100_000
    excerpt = long_text[-100_200:-99_000]
    rows = [
        (7, long_text),
        (1, None),
        (2, ""),
        (None, excerpt),
        (None, excerpt),
        (3, excerpt[:80]),
        (3, excerpt[:80]),
        (8, long_text[::-1]),
    ]
    result_df = remove_repeated_substrings(
        make_documents(spark, rows), shard_bytes=100_000
    )
    assert_rows(result_df, remove_duplicates_brute_force(rows, 50))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_rows(
        remove_repeated_substrings(make_documents(spark, rows)),
        remove_duplicates_brute_force(rows, 50),
    )


def test_shuffles_text_only_once(spark):
    assert (
        get_executed_plan(
            remove_repeated_substrings(
                make_documents(spark, generate_overlapping_documents(1))
            )
        ).count("ReusedExchange")
        == 2
    )
