"""Tests for quality filtering. Low-quality examples are synthetic text with deliberately injected noise."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest

from ebbtide.llm.quality import (
    LikelihoodRatio,
    evaluate_quality,
    filter_quality_documents,
)
from ebbtide.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_native,
    make_documents,
    get_executed_plan,
    generate_text,
    split_words,
)

NEUTRAL_LIKELIHOOD_RATIO = LikelihoodRatio((0,))


def ids(spark, doc_ids):
    return create_small_table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        failed,
        not failed,
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(40)]
    fragments = ["a", "b", "é😀", "<#>", " ", " ", " ", " ", "\n", "\x0b", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=count)) for count in range(30)]
    texts += [" ".join(unique_words[:count]) for count in (9, 10)]
    texts += [
        " ".join([*"abcde", *unique_words[:count], *"abcde"]) for count in (39, 40)
    ]
    texts += [
        None,
        "",
        " \n \n",
        "x\r\nx\nx\n\n",
        "x " * 50_000,
        generate_text(rng, 100_000).replace("ka ", "\n"),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    result_df = evaluate_quality(
        make_documents(spark, rows), NEUTRAL_LIKELIHOOD_RATIO
    ).drop("log_ratio")
    assert_rows(
        result_df, [(doc_id, *compute_base_metrics(text)) for doc_id, text in rows]
    )


def test_score_is_mean_log_ratio_of_smoothed_counts(spark):
    texts = ["a b a b", "a c", "c c c !", ""]
    doc_ngrams = [
        [*words, *zip(words, [*words[1:], None])] for words in map(str.split, texts)
    ]
    trusted_counts = Counter(doc_ngrams[0] + doc_ngrams[1])
    corpus_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    trusted_fraction = trusted_counts.total() / corpus_counts.total()
    log_ratios = [
        [
            math.log(
                (trusted_counts[ngram] + 1)
                / (corpus_counts[ngram] * trusted_fraction + 1)
            )
            for ngram in ngrams
        ]
        for ngrams in doc_ngrams
    ]

    docs_df = make_documents(spark, enumerate(texts))
    model = LikelihoodRatio.fit(docs_df, ids(spark, [0, 1, 1, None, 77]), smoothing=1)
    scores = [
        row.log_ratio
        for row in evaluate_quality(docs_df, model).orderBy("doc_id").collect()
    ]
    assert scores == pytest.approx(
        [fmean(doc_ratios or [0]) for doc_ratios in log_ratios], abs=5e-4
    )


def test_filters_unlabelled_documents_by_quality_without_shuffle(spark):
    rng = random.Random(2)
    clean_rows = list(
        enumerate(
            generate_text(rng, rng.randint(10, 200), lang)
            for lang in ("north", "south") * 100
        )
    )
    noisy_rows = enumerate(
        (
            generate_text(rng, 90).replace(" ", separator)
            for separator in [" | ", "*** ", "!! "] * 6
        ),
        start=1000,
    )
    docs_df = make_documents(
        spark, [*clean_rows, *noisy_rows, (2000, None), (2001, "too short")]
    )
    model = LikelihoodRatio.fit(docs_df, ids(spark, range(100)), max_trusted=60)

    quality_df = evaluate_quality(docs_df, model)
    filtered_df = filter_quality_documents(docs_df, model)
    assert_rows(
        quality_df.filter("kept").select("doc_id"), [row[:1] for row in clean_rows]
    )
    assert_rows(filtered_df, make_documents(spark, clean_rows))
    assert_native(quality_df)
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_handles_empty_inputs(spark):
    for rows, trusted_ids in [([], [1]), ([(1, "some text")], [])]:
        assert (
            LikelihoodRatio.fit(
                make_documents(spark, rows), ids(spark, trusted_ids), buckets=4
            ).weights
            == (0,) * 4
        )
    assert evaluate_quality(
        make_documents(spark, []), NEUTRAL_LIKELIHOOD_RATIO
    ).isEmpty()
