"""Tests for license detection. All files and copyright holders are fictional."""

import math
import random
from collections import Counter

import pytest

from ebbtide.llm.license_templates import NOTICES
from ebbtide.llm.licenses import UNRECOGNISED, scan_licenses
from ebbtide.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpus import assert_native, generate_text, with_clashing_columns

MIT = "Released under the MIT License."
APACHE_HEADER = """/*
 * Copyright 2020 Example Ltd.
 * All rights reserved.
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 */
int main() { return 0; }"""


def files(spark, rows):
    return with_clashing_columns(
        create_small_table(spark, rows, "doc_id long, path string, text string")
    )


def create_templates_df(spark, rows):
    return create_small_table(spark, rows, "license string, text string")


def test_files_use_own_notice_or_inherit_from_nearest_license_file(spark):
    long_text = "\n".join(
        generate_text(random.Random(seed), 50) for seed in range(2000)
    )
    cases_by_path = {
        "repo/LICENSE": (MIT, "MIT", "own", "repo/LICENSE"),
        "repo/a.c": (APACHE_HEADER, "Apache-2.0", "own", "repo/a.c"),
        "repo/b.c": (None, "MIT", "inherited", "repo/LICENSE"),
        "/repo//src/deep/c.c": ("", "MIT", "inherited", "repo/LICENSE"),
        "repo/long.txt": (
            f"{long_text}\nLicensed under CC BY-NC 4.0.\n{long_text}",
            "CC-BY-NC-4.0",
            "own",
            "repo/long.txt",
        ),
        "repo/vendor/COPYING": (
            "Ask us first.",
            UNRECOGNISED,
            "own",
            "repo/vendor/COPYING",
        ),
        "repo/vendor/lib/d.c": (
            "code",
            UNRECOGNISED,
            "inherited",
            "repo/vendor/COPYING",
        ),
        "repo/dual/COPYING": (None, UNRECOGNISED, "own", "repo/dual/COPYING"),
        "repo/dual/LICENSE-APACHE": (
            APACHE_HEADER,
            "Apache-2.0",
            "own",
            "repo/dual/LICENSE-APACHE",
        ),
        "repo/dual/LICENSE-MIT": (MIT, "MIT", "own", "repo/dual/LICENSE-MIT"),
        "repo/dual/e.c": (
            "code",
            "Apache-2.0",
            "inherited",
            "repo/dual/LICENSE-APACHE",
        ),
        "repository/f.c": (
            "The license of the car was under the seat.",
            None,
            "none",
            None,
        ),
        "": ("code", None, "none", None),
        None: (MIT, "MIT", "own", None),
    }
    cases = [
        (doc_id, path, *case)
        for doc_id, (path, case) in enumerate(cases_by_path.items())
    ]
    cases += [cases[2], (None, *cases[2][1:]), (99, None, None, None, "none", None)]
    result_df = scan_licenses(files(spark, [case[:3] for case in cases]))
    assert_rows(
        result_df.drop("similarity"), [(*case[:2], *case[3:]) for case in cases]
    )
    assert_native(result_df)


def test_detects_all_builtin_notices_and_inherits_root_license(spark):
    rows = [
        (doc_id, f"{doc_id}/LICENSE.md", text)
        for doc_id, (_, text) in enumerate(NOTICES)
    ]
    result_df = scan_licenses(
        files(spark, [*rows, (-1, "licence", MIT), (-2, "a/b/c.txt", "code")])
    )
    expected = [(doc_id, name, 1.0) for doc_id, (name, _) in enumerate(NOTICES)] + [
        (-1, "MIT", 1.0),
        (-2, "MIT", 1.0),
    ]
    assert_rows(result_df.select("doc_id", "license", "similarity"), expected)


def test_detects_inline_notices(spark):
    filler = generate_text(random.Random(1), 30)
    cases = {
        "Copyright 2020 Example Ltd. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Copyright 2020 Example Ltd. All rights reserved.\nLicensed under the MIT License.": "MIT",
        "// SPDX-License-Identifier: MIT": "MIT",
        "/* (c) Example Ltd, SPDX-License-Identifier: LGPL-2.1-or-later */": "LGPL-2.1",
        "SPDX-License-Identifier: MIT-0": None,
        "SPDX-License-Identifier: (Zlib OR BSD-3-Clause)": "BSD-3-Clause",
        f"{filler} licensed under CC BY-NC 4.0 {filler}": "CC-BY-NC-4.0",
        f"{filler} released under\n# the MIT license {filler}": "MIT",
        f"{filler}. Distributed under the Apache License, Version 2.0. {filler}": "Apache-2.0",
        f"{filler}. Mit. {filler}": None,
        f"{filler} all {filler} rights reserved {filler} under the MIT dome": None,
    }
    result_df = scan_licenses(
        files(
            spark, [(doc_id, f"{doc_id}.c", text) for doc_id, text in enumerate(cases)]
        )
    )
    assert_rows(result_df.select("doc_id", "license"), list(enumerate(cases.values())))


def test_results_match_dense_tfidf_cosine_similarity(spark):
    rng = random.Random(1)
    terms = [letter * 2 for letter in "abcdefghijklmnop"]
    templates = {f"L{i}": rng.choices(terms[:12], k=6) for i in range(6)}
    templates["Twin"] = templates["L0"]
    texts = [
        rng.choices(terms, k=rng.randint(0, 4)) + rng.sample(templates[name], 4)
        for name in list(templates) * 20
    ]

    def compute_tfidf(words: list[str]) -> list[float]:
        doc_freqs = [
            sum(term in template for template in templates.values()) for term in terms
        ]
        idfs = [1 + math.log((1 + len(templates)) / (1 + count)) for count in doc_freqs]
        return [math.sqrt(Counter(words)[term]) * idf for term, idf in zip(terms, idfs)]

    def find_best_match(words: list[str]) -> tuple:
        doc_vec, similarities = compute_tfidf(words), {}
        for name, template_vec in (
            (name, compute_tfidf(template)) for name, template in templates.items()
        ):
            similarities[name] = round(
                sum(a * b for a, b in zip(doc_vec, template_vec))
                / math.hypot(*doc_vec)
                / math.hypot(*template_vec),
                9,
            )
        name = max(similarities, key=similarities.get)
        return (
            (name, similarities[name]) if similarities[name] >= 0.75 else (None, None)
        )

    templates_df = create_templates_df(
        spark,
        [
            *[(name, " ".join(words)) for name, words in templates.items()],
            ("L1", None),
            (None, "aa"),
        ],
    )
    result_df = scan_licenses(
        files(
            spark,
            [
                (doc_id, f"{doc_id}.txt", " ".join(words))
                for doc_id, words in enumerate(texts)
            ],
        ),
        templates_df,
    )
    expected = [(doc_id, *find_best_match(words)) for doc_id, words in enumerate(texts)]
    assert {name for _, name, _ in expected} == {None, *templates} - {"Twin"}
    assert_rows(result_df.select("doc_id", "license", "similarity"), expected)


def test_handles_empty_inputs(spark):
    assert scan_licenses(files(spark, [])).isEmpty()
    result_df = scan_licenses(
        files(spark, [(1, "a.c", MIT)]), create_templates_df(spark, [])
    )
    assert_rows(result_df, [(1, "a.c", None, None, "none", None)])


def test_rejects_templates_exceeding_broadcast_limit(spark):
    with pytest.raises(ValueError, match="too many to broadcast"):
        scan_licenses(files(spark, []), max_postings=10)
