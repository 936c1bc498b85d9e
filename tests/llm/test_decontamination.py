"""Tests for benchmark decontamination using spaced seeds."""

import random
import re

import pytest

from ebbtide.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from ebbtide.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpus import assert_native, make_documents, generate_text

QUESTION = (
    "Which of the three ferries leaves the northern pier first on a Sunday in winter?"
)


def make_benchmark(spark, texts):
    return create_small_table(spark, enumerate(texts), "item_id long, text string")


def brute_force_overlaps(texts: list[str], items: list[str]) -> list[tuple]:
    overlaps = []
    for doc_id, doc_words in enumerate(
        re.findall(r"\w+", text.lower()) for text in texts
    ):
        for item_id, item_words in enumerate(
            re.findall(r"\w+", text.lower()) for text in items
        ):
            width, max_mismatches = (
                (13, 2)
                if len(item_words) >= 13
                else (len(item_words), int(len(item_words) >= 7))
            )
            windows = [
                (
                    doc_start,
                    sum(
                        a != b
                        for a, b in zip(
                            doc_words[doc_start : doc_start + width],
                            item_words[item_start:],
                        )
                    ),
                )
                for doc_start in range(len(doc_words) - width + 1)
                for item_start in range(len(item_words) - width + 1)
            ]
            if width and (
                matches := [window for window in windows if window[1] <= max_mismatches]
            ):
                overlaps.append((doc_id, item_id, *map(min, zip(*matches))))
    return overlaps


@pytest.mark.parametrize(
    "rule",
    [OverlapRule(), OverlapRule(seeds_per_pass=40)],
    ids=["one pass", "several passes"],
)
def test_overlaps_match_brute_force(spark, rule):
    rng = random.Random(1)
    items = [generate_text(rng, num_words) for num_words in (7, 8, 12, 13, 14, 20, 30)]
    texts = []
    for item in items * 20:
        words = item.split()[rng.choice([0, 0, 3]) :]
        for i in rng.sample(range(len(words)), rng.randint(0, 4)):
            words[i] = "swapped"
        texts.append(
            f"{generate_text(rng, rng.randint(0, 9))} {' '.join(words)} {generate_text(rng, rng.randint(0, 3))}"
        )
    expected = brute_force_overlaps(texts, items)
    assert {row[-1] for row in expected} == {0, 1, 2} and len(expected) < 100
    assert_rows(
        find_overlaps(
            make_documents(spark, enumerate(texts)), make_benchmark(spark, items), rule
        ),
        expected,
    )


@pytest.mark.parametrize(
    "rule",
    [OverlapRule(), OverlapRule(seeds_per_pass=9)],
    ids=["one pass", "several passes"],
)
def test_detects_items_shorter_than_window(spark, rule):
    items, texts = [
        " ".join(f"w{size}x{i}" for i in range(size)) for size in range(1, 13)
    ], []
    for words in map(str.split, items):
        texts += [
            words,
            ["before", *words, "after"],
            words[1:],
            words[:-1],
            ["one", *words[1:-1], "two"],
        ]
        texts += [[*words[:i], "swapped", *words[i + 1 :]] for i in range(len(words))]
    texts = [" ".join(words) for words in texts]
    expected = brute_force_overlaps(texts, items)
    assert len(expected) == 2 * 12 + sum(range(7, 13))
    assert_rows(
        find_overlaps(
            make_documents(spark, enumerate(texts)), make_benchmark(spark, items), rule
        ),
        expected,
    )


def test_handles_edge_case_rows_fuzzy_matches_and_overlap_at_end_of_long_text(spark):
    perturbed_text = QUESTION.upper().replace(" ", ",\n").replace("PIER", "QUAY")
    long_text = generate_text(random.Random(2), 200_000)
    clean = [(1, None), (2, ""), (3, long_text), (4, QUESTION[:55])]
    contaminated = [
        (5, f"{long_text} {QUESTION}", 0),
        (6, perturbed_text, 1),
        (6, perturbed_text, 1),
        (None, QUESTION, 0),
    ]
    docs_df = make_documents(spark, [*clean, *[row[:2] for row in contaminated]])
    benchmark_df = make_benchmark(
        spark, [None, "", QUESTION, QUESTION, f"{QUESTION} Say why."]
    )

    report_df = contamination_report(docs_df, benchmark_df)
    expected = [(row[0], False, 0, None, None) for row in clean] + [
        (row[0], True, 2, 2, row[2]) for row in contaminated
    ]
    assert_rows(report_df, expected)
    assert_native(report_df)
    assert_rows(drop_contaminated(docs_df, benchmark_df), make_documents(spark, clean))


def test_rejects_masks_that_could_miss_a_window():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("11111111",))


def test_handles_empty_inputs(spark):
    assert contamination_report(
        make_documents(spark, []), make_benchmark(spark, [QUESTION])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, [(1, QUESTION)]), make_benchmark(spark, [])
        ).count()
        == 1
    )
