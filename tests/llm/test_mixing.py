"""Tests for source mixing using temperature sampling."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm.mixing import (
    MixSettings,
    mix_sources,
    solve_exponent,
    tempered_weights,
)
from ebbtide.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpus import CLASHING_COLUMNS, with_clashing_columns

TOKEN_COUNTS = np.array([9000, 700, 200, 100])
SETTINGS = MixSettings(target_entropy=0.9, max_epochs=10, block_documents=8)


def corpus(spark, rows):
    return with_clashing_columns(
        create_small_table(spark, rows, "doc_id long, source string, text string")
    )


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(1)
    sources = ["hot"] * 900 + [None] * 70 + [""] * 30
    return corpus(
        spark,
        [
            (doc_id, source, "w " * rng.randint(1, 20))
            for doc_id, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def draws(uneven):
    return mix_sources(uneven, SETTINGS).collect()


def test_exponent_achieves_target_entropy():
    weights = tempered_weights(
        TOKEN_COUNTS,
        solve_exponent(TOKEN_COUNTS, 10_000, MixSettings(0.8, max_epochs=100)),
    )
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * math.log(4))


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = tempered_weights(
        TOKEN_COUNTS,
        solve_exponent(TOKEN_COUNTS, 10_000, MixSettings(1.0, max_epochs=3)),
    )
    assert (weights * 10_000 / TOKEN_COUNTS).max() == pytest.approx(3)
    with pytest.raises(ValueError, match="epochs"):
        solve_exponent(TOKEN_COUNTS, 30_001, MixSettings(max_epochs=3))


@pytest.mark.parametrize("tokens", [[5], [5, 5, 5], [50, 51]])
def test_balanced_sources_are_not_reweighted(tokens):
    assert solve_exponent(np.array(tokens), 5, MixSettings()) == 1


def test_each_source_meets_token_quota_within_half_a_document(uneven, draws):
    source_tokens = Counter()
    sampled_tokens = Counter()
    for row in uneven.collect():
        source_tokens[row.source] += len(row.text.split())
    for row in draws:
        sampled_tokens[row.source] += row.n_tokens
    token_counts = np.array(list(source_tokens.values()))
    weights = dict(
        zip(
            source_tokens,
            tempered_weights(
                token_counts, solve_exponent(token_counts, token_counts.sum(), SETTINGS)
            ),
        )
    )
    assert {row.source: row.source_weight for row in draws} == pytest.approx(weights)
    assert all(
        abs(sampled_tokens[source] - weight * token_counts.sum()) <= 11
        for source, weight in weights.items()
    )


def test_samples_without_replacement_within_each_epoch(draws):
    assert len({(row.doc_id, row.epoch) for row in draws}) == len(draws)
    assert {row.epoch for row in draws if row.source == "hot"} == {0}
    sorted_rows = sorted(
        (row for row in draws if row.source == ""), key=lambda row: row.mix_position
    )
    assert (
        len(sorted_rows) > 60
        and 0 < sorted_rows[0].mix_position < sorted_rows[-1].mix_position <= 1
    )
    assert [row.epoch for row in sorted_rows] == [
        i // 30 for i in range(len(sorted_rows))
    ]
    assert [row.doc_id for row in sorted_rows[:30]] != [
        row.doc_id for row in sorted_rows[30:60]
    ]
    assert {row[name] for row in draws for name in CLASHING_COLUMNS} == {"mine"}


def test_sampling_depends_on_seed_but_not_partitioning(uneven, draws):
    assert_rows(mix_sources(uneven.repartition(5), SETTINGS), draws)
    reseeded_rows = mix_sources(
        uneven, MixSettings(0.9, 10, block_documents=8, seed=1)
    ).collect()
    assert {row.doc_id for row in reseeded_rows} != {row.doc_id for row in draws}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "s", None),
        (2, "s", ""),
        (3, "blank", " "),
        *[(4, "s", "a b")] * 2,
        (None, "s", "w " * 10**6),
    ]
    mixed_df = mix_sources(
        corpus(spark, rows).withColumn("epoch", F.lit("old")),
        MixSettings(budget=2_000_008),
    )
    expected = [
        (doc_id, num_tokens, epoch)
        for doc_id, num_tokens in [(4, 2), (4, 2), (None, 10**6)]
        for epoch in (0, 1)
    ]
    assert_rows(mixed_df.select("doc_id", "n_tokens", "epoch"), expected)


def test_precomputed_token_counts_do_not_require_text_column(spark):
    docs_df = create_small_table(
        spark,
        [(1, "a", 5), (2, "a", None), (3, "a", -1)],
        "doc_id long, source string, n int",
    )
    assert_rows(mix_sources(docs_df, tokens=F.col("n")), [(1, "a", 5, 5, 1.0, 0, 0.5)])


def test_handles_empty_input_and_rejects_too_many_sources(spark, uneven):
    assert mix_sources(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(uneven, MixSettings(max_sources=2))


@pytest.mark.parametrize("doc_id", [None, 7])
def test_samples_documents_with_duplicate_ids_without_length_bias(spark, doc_id):
    docs_df = corpus(
        spark, [(doc_id, "only", "w " * num_words) for num_words in range(1, 401)]
    )
    lengths = [
        row.n_tokens
        for row in mix_sources(
            docs_df, MixSettings(budget=20_000, block_documents=8)
        ).collect()
    ]
    assert sum(lengths) == pytest.approx(20_000, abs=200)
    assert np.mean(lengths) == pytest.approx(200, abs=40)
