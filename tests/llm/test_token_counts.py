"""Test token counts against the reference tokenizer libraries."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ebbtide.llm.batches import to_flat_bytes
from ebbtide.llm.token_counts import (
    Encoder,
    LengthTable,
    TwoTierCounter,
    count_tokens,
    tokenizer_path,
)
from tests.compare import assert_rows
from tests.llm.corpus import make_documents, get_executed_plan, generate_text

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x00'.,<|>sdt19é́я語😀\u0085  　",
    "  ",
    "\n\n",
    " the",
    "'re",
    "<|endoftext|>",
]


def flatten_texts(texts: list) -> tuple[np.ndarray, np.ndarray]:
    return to_flat_bytes(pa.array(texts, pa.binary()))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(".json", tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE).read_bytes())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_splitting_preserves_token_counts_and_cache_stays_bounded(
    library, encoder, texts
):
    frequent_pieces = [b" the", b".", b"s", b"\n\n"]
    counter = TwoTierCounter(
        encoder,
        LengthTable.of(frequent_pieces, encoder.lengths(frequent_pieces)),
        cache_entries=4,
    )
    for _ in range(2):
        assert counter.count(*flatten_texts(texts)).tolist() == [
            len(library.encode(text).ids) for text in texts
        ]
        assert len(counter.cache) <= 4


def test_plain_text_splits_at_pre_token_boundaries(library, encoder):
    text = "Ferry 12 leaves at noon,  rain or shine.\nAsk first!"
    start_offsets = [
        start for _, (start, _) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert encoder.cuts(*flatten_texts([text])).tolist() == [*start_offsets, len(text)]


@pytest.mark.parametrize("entries", [0, 1, 3000])
def test_length_table_returns_stored_lengths_and_zero_for_missing_keys(entries):
    pieces = [b"%d" % i + b"\0" * (i % 12) for i in range(entries)]
    lengths = [1 + i % 15 for i in range(entries)]
    missing_keys = [b"x", b"0\0", *[piece.ljust(16, b"\0") for piece in pieces]]
    assert LengthTable.of(pieces, lengths).look_up(
        *flatten_texts(pieces + missing_keys)
    ).tolist() == lengths + [0] * len(missing_keys)


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_edge_cases_without_shuffle(spark, name):
    rng = random.Random(1)
    path = str(tokenizer_path(name))
    texts = [
        generate_text(rng, 50, language) for language in ("north", "south", "east") * 5
    ]
    rows = [
        *enumerate(
            [*texts, None, "", " ", "a  <|endoftext|> b", generate_text(rng, 30_000)]
        ),
        (0, texts[0]),
        (None, "x"),
    ]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(
            [text or "" for _, text in rows]
        )
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            [text or "" for _, text in rows], add_special_tokens=False
        )

    counts_df = count_tokens(
        make_documents(spark, rows), path, table_entries=50, warm_up_bytes=100_000
    )
    assert_rows(
        counts_df,
        [
            (row[0], len((row[1] or "").encode()), len(ids))
            for row, ids in zip(rows, encoded)
        ],
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        make_documents(spark, []), tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE)
    ).isEmpty()
