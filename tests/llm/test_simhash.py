"""Tests for SimHash fingerprinting and exact near-duplicate search by Hamming distance."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from ebbtide.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
    tile_pairs,
)
from ebbtide.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpus import make_documents, generate_text, split_words

ALL_BITS = 2**64 - 1


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def compute_reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    binary_hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return to_signed_int64(
        int(
            "0"
            + "".join(
                str(int(2 * votes.count("1") > len(binary_hashes)))
                for votes in zip(*binary_hashes)
            ),
            2,
        )
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius: int = 4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) & ALL_BITS).bit_count() <= radius
    ]


def create_fingerprints_df(spark, fingerprints):
    return create_small_table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    originals = [generate_text(rng, 300).split() for _ in range(6)]
    near_duplicates = [" ".join(words[rng.randint(0, 9) :]) for words in originals * 6]
    short_texts = [
        None,
        "",
        " \n",
        "a",
        "A  b",
        "a\tB\x0bc",
        "a b c d",
        "a b c d e",
        "É é",
        "é é",
        "x " * 9,
    ]
    texts = [
        *near_duplicates,
        *short_texts,
        *["same text " * 5] * 40,
        generate_text(rng, 70_000),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (3, texts[3]), (None, texts[5]), (None, "all alone")]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    fingerprint_rows = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in fingerprint_rows}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )
    assert any(len(members) > 2 for members in components.values())
    rows_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in fingerprint_rows
        if doc_id is not None
    ]
    return [
        (
            *row,
            min(
                (
                    doc_id
                    for doc_id, fingerprint in rows_with_id
                    if fingerprint in components[row[1]]
                ),
                default=None,
            ),
        )
        for row in fingerprint_rows
    ]


def test_near_duplicate_groups_match_brute_force(spark, rows, expected):
    assert_rows(near_duplicate_groups(make_documents(spark, rows)), expected)


def test_keeps_lowest_doc_id_per_group_and_preserves_columns(spark, rows, expected):
    canonical_rows = [
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id and doc_id is not None
    ]
    assert_rows(
        drop_near_duplicates(make_documents(spark, rows), SimHashSettings(tile_size=4)),
        make_documents(spark, canonical_rows),
    )


@pytest.mark.parametrize("radius, tile_size", [(4, 1024), (4, 8), (0, 8), (9, 2)])
def test_tiling_preserves_connectivity_of_chains_and_dense_clusters(
    spark, radius, tile_size
):
    rng = random.Random(radius)
    fingerprints = {0, -1, 15, -16}
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(15):
            bits ^= sum(
                1 << bit
                for bit in rng.sample(range(64), radius + rng.choice([0, 0, 1]))
            )
            fingerprints.add(to_signed_int64(bits))
    fingerprints |= {
        to_signed_int64(bits ^ (rng.getrandbits(9) << 30)) for _ in range(100)
    }
    edges_df = fingerprint_links(
        create_fingerprints_df(spark, fingerprints),
        SimHashSettings(radius=radius, tile_size=tile_size),
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_prunes_tile_pairs_by_popcount_difference(spark):
    pairs_df = tile_pairs(
        create_fingerprints_df(spark, [0, 2**4 - 1, 2**9 - 1, -1]),
        SimHashSettings(tile_size=1),
    )
    assert_rows(pairs_df.filter(F.col("left") != F.col("right")), [([0], [15])])


def test_dense_cluster_produces_fewer_edges_than_nodes(spark):
    cluster_df = create_fingerprints_df(
        spark, [to_signed_int64(1 << a | 1 << b) for a in range(40) for b in range(a)]
    )
    assert fingerprint_links(cluster_df).distinct().count() == 40 * 39 // 2 - 1


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
