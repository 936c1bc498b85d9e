"""Integration tests for the corpus queries and pipeline, using the sample tables."""

import hashlib
import os
import zlib
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ebbtide.llm import queries
from ebbtide.llm.__main__ import main
from ebbtide.sources.scratch import materialize_to_parquet
from ebbtide.sources.tables import read_table, create_small_table
from tests.compare import assert_rows
from tests.llm.corpus import with_clashing_columns
from tests.llm.test_quality import compute_base_metrics
from tests.llm.test_simhash import compute_reference_simhash
from tests.llm.test_substring_dedup import remove_duplicates_brute_force


@pytest.fixture(scope="module")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="module")
def docs(spark, data_dir) -> dict:
    return {
        row.doc_id: row for row in queries.read_documents(spark, data_dir).collect()
    }


def test_predicts_language_of_held_out_documents(spark, data_dir, docs):
    rows = queries.document_languages(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in docs],
    )
    assert (
        fmean(row.lang_pred == docs[row.doc_id].lang for row in rows if row.held_out)
        > 0.97
    )


def test_substring_dedup_digests_match_brute_force(spark, data_dir, docs):
    reference_rows = remove_duplicates_brute_force(
        [(doc_id, row.text) for doc_id, row in docs.items()], 50
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[5]).hexdigest())
        for row in reference_rows
    ]
    assert_rows(queries.repeated_substrings(spark, data_dir), expected)


def test_fingerprints_are_sixteen_hex_digits(spark, data_dir, docs):
    expected = [
        (doc_id, f"{compute_reference_simhash(row.text) % 2**64:016x}")
        for doc_id, row in docs.items()
    ]
    assert_rows(queries.near_duplicates(spark, data_dir).drop("component_id"), expected)


def test_quality_predictions_match_labels(spark, data_dir):
    quality_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_rows = quality_df.join(
        read_table(spark, data_dir, "labels").filter("toxic = 0"), "doc_id"
    ).collect()
    assert {row.kept for row in labelled_rows} == {True, False}
    assert all(row.kept == row.quality for row in labelled_rows)


def test_cli_writes_token_counts(spark, data_dir, docs, root):
    main(["token-counts", "--data", data_dir, "--output", root])
    rows = spark.read.parquet(root).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(doc_id, len(row.text.encode())) for doc_id, row in docs.items()],
    )
    assert {(row.over_limit, row.n_tokens > 512) for row in rows} == {
        (True, True),
        (False, False),
    }


def test_extracts_article_text_from_every_page(spark, data_dir):
    stripped_html = F.regexp_replace(
        F.regexp_extract("html", "(?s)<article>(.*)</article>", 1),
        r"(<[^>]*>|\s)+",
        " ",
    )
    text = F.trim(
        F.replace(
            F.replace(stripped_html, F.lit("&quot;"), F.lit('"')),
            F.lit("&amp;"),
            F.lit("&"),
        )
    )
    expected_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", text, F.length(text)
    )
    assert_rows(queries.page_texts(spark, data_dir), expected_df)


def test_pipeline_stages_drop_expected_rows_and_handle_edge_cases(
    spark, data_dir, docs
):
    clean_texts = [
        row.text
        for row in docs.values()
        if not set("*|!") & set(row.text) and compute_base_metrics(row.text)[-1]
    ]
    words = " ".join(clean_texts).split()[::-1]
    unique_texts = [" ".join(words[start::7][:400]) for start in range(3)]
    benchmark_text = (
        read_table(spark, data_dir, "benchmark").first().text.replace("\n", " ")
    )
    expected_drops = {
        "quality_rules": [
            (1001, None),
            (1002, ""),
            (1003, unique_texts[0].replace(" ", " | ")),
        ],
        "line_dedup": [
            (1004, next(text for text in clean_texts if text.count("\n") > 9))
        ],
        "simhash_near_dedup": [(1005, unique_texts[0].replace(" ", "  "))],
        "benchmark_decontamination": [(1006, f"{unique_texts[1]} {benchmark_text}")],
    }
    valid_rows = [
        (1000, unique_texts[0]),
        (1000, unique_texts[0]),
        (None, unique_texts[2]),
    ]
    injected_df = create_small_table(
        spark,
        [*valid_rows, *sum(expected_drops.values(), [])],
        "doc_id long, text string",
    )
    corpus_df = with_clashing_columns(
        queries.read_documents(spark, data_dir).unionByName(
            injected_df, allowMissingColumns=True
        )
    )

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize_to_parquet(stage(spark, corpus_df, data_dir), name)
        dropped_ids = {row.doc_id for row in corpus_df.collect()} - {
            row.doc_id for row in filtered_df.collect()
        }
        assert filtered_df.dtypes == corpus_df.dtypes
        assert dropped_ids - set(docs) == {doc_id for doc_id, _ in expected_drops[name]}
        corpus_df = filtered_df
    assert corpus_df.count() > 0.7 * len(docs)
    assert corpus_df.filter("n_chars <> length(text)").isEmpty()
    assert {row[:5] for row in mix_stage(spark, corpus_df, data_dir).collect()} <= {
        row[:5] for row in corpus_df.collect()
    }


def test_pipeline_handles_empty_corpus(spark, data_dir, root):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{root}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, root).isEmpty()
