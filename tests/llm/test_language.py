"""Tests for language identification using cross-parsing."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.llm.batches import to_flat_bytes
from ebbtide.llm.language import (
    SEGMENT_BYTES,
    LanguageModel,
    Segments,
    build_transition_table,
)
from ebbtide.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpus import SYLLABLES, make_documents, get_executed_plan, generate_text


def make_labelled_texts(spark, rows):
    return create_small_table(spark, rows, "lang string, text string")


def brute_force_phrase_count(text: bytes, reference: bytes) -> int:
    count = 0
    for offset in range(0, len(text), SEGMENT_BYTES):
        remaining = text[offset : offset + SEGMENT_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in reference:
                length += 1
            count, remaining = count + 1, remaining[length:]
    return count


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [
        (language, generate_text(rng, 80, language))
        for language in SYLLABLES
        for _ in range(12)
    ]
    edge_cases = [(None, "no label"), ("north", None), ("digits", "123"), ("tiny", "z")]
    return make_labelled_texts(spark, [*rows, *[rows[0]] * 50, *edge_cases])


@pytest.fixture(scope="module")
def model(training) -> LanguageModel:
    return LanguageModel.fit(training, sample_documents=8, specimen_bytes=3000)


@settings(deadline=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=40), max_size=5),
    st.integers(1, 20),
)
def test_automaton_finds_longest_matches(reference, texts, repeats):
    texts = [text.encode() * repeats for text in texts]
    counts = Segments(*to_flat_bytes(pa.array(texts, pa.binary()))).count_phrases(
        *build_transition_table(reference.encode())
    )
    assert counts.tolist() == [
        brute_force_phrase_count(text, reference.encode()) for text in texts
    ]


def test_predicts_language_of_unseen_text_without_shuffle(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 30
    predictions_df = model.predict(
        make_documents(
            spark, enumerate(generate_text(rng, 8, lang).upper() for lang in languages)
        )
    )
    assert_rows(predictions_df.select("doc_id", "lang_pred"), enumerate(languages))
    assert all(0.5 < row.score <= 1 for row in predictions_df.collect())
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_model_respects_size_limits_and_is_independent_of_partitioning(training, model):
    assert model.languages == ["east", "north", "south", "tiny"]
    assert model.automata["specimen_bytes"].to_pylist() == [3000, 3000, 3000, 2]
    assert (
        LanguageModel.fit(
            training.repartition(5), sample_documents=8, specimen_bytes=3000
        )
        == model
    )
    with pytest.raises(ValueError, match="4 languages"):
        LanguageModel.fit(training, max_model_bytes=1000)


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_text(rng, 20_000, 'south')} {generate_text(rng, 200_000)}"
    south_text = generate_text(rng, 9, "south")
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 — ?! 😀"),
        (4, long_text),
        (5, south_text),
        (5, south_text),
        (None, south_text),
    ]
    predictions = model.predict(make_documents(spark, rows)).collect()
    expected = ["und", "und", "und", "north", "south", "south", "south"]
    assert_rows(
        [row[:2] for row in predictions],
        [(doc_id, lang) for (doc_id, _), lang in zip(rows, expected)],
    )
    assert {row[2:] for row in predictions if row.lang_pred == "und"} == {(0.0, None)}


def test_breaks_ties_alphabetically(spark):
    tied_model = LanguageModel.fit(
        make_labelled_texts(spark, [("b", "same text"), ("a", "same text")])
    )
    assert_rows(
        tied_model.predict(make_documents(spark, [(1, "text")])),
        [(1, "a", 0.5, float(np.log2(266) / 5))],
    )


def test_handles_empty_inputs(spark, model):
    assert model.predict(make_documents(spark, [])).isEmpty()
    assert_rows(
        LanguageModel.fit(make_labelled_texts(spark, [])).predict(
            make_documents(spark, [(1, "a")])
        ),
        [(1, "und", 0.0, None)],
    )
