"""Detect each file's license from its own notice, or inherit it from the nearest license file up the directory tree.

Passages and templates are sparse TF-IDF vectors, weighted by sqrt(term frequency) times IDF over the templates.
Out-of-vocabulary terms get the highest IDF, so a passage's squared cosine similarity to any template is bounded by its
fraction of in-vocabulary terms. Passages where that fraction is too low are pruned during the scan without losing any
matches. The rest are joined to the broadcast template postings. Resolving inheritance does not touch the file text.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.columns import (
    bind_value,
    index_range,
    extract_matches,
    evaluate_once,
    text_or_empty,
)
from ebbtide.llm.license_templates import NOTICES, RIGHTS_RESERVED
from ebbtide.operators.joins import join_skewed
from ebbtide.sources.schemas import require_columns
from ebbtide.sources.scratch import materialize_to_parquet

# SPDX value for license terms that are present but could not be identified.
UNRECOGNISED = "NOASSERTION"
DEFAULT_THRESHOLD = 0.75

_TERM = r"\p{L}+|\d+(?:\.\d+)?"
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-.][^/]*)?$"
# A paragraph ends at a line with no letters or digits, such as a bare comment marker.
_PARAGRAPH_BREAK = r"\n[^\p{L}\d\n]*+\n"
_SENTENCE_BREAK = r"[.!?;]\s+|\s[-–—|]+\s"
_SPDX_TAG = (
    r"(?<=spdx-license-identifier:)[\t (]*[\w.+-]+(?:\)* (?:or|and) \(*[\w.+-]+)*+"
)
_SPDX_IDENTIFIER = r"[\w.-]*\w"
_SPDX_RANGE = r"-(only|or-later)\b"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    max_postings: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id`, `path`, `license`, `similarity`, `origin` and `license_path` for each row of `files`.

    `files` requires `doc_id`, `path` and `text`. Every sentence, line and paragraph, at any position, is compared with
    `templates` (`license`, `text`; defaults to common notices). License files are also compared as a whole. A template
    that appears term for term, or whose license is named in an SPDX tag, matches regardless of the surrounding text.
    Among matches that meet the threshold, the highest dot product wins, except that any license outranks the
    "All rights reserved" that often precedes it. Ties are broken by license name, then by highest similarity.

    `origin` is `own` for a file with a match, `inherited` for one covered by the license file in `license_path`, and
    `none` otherwise. An unmatched license file yields `UNRECOGNISED` and shadows those in ancestor directories. Within
    a directory, recognised license files take precedence, then the first by path. Paths are split on slashes, and
    empty segments are ignored.

    Null text is treated as empty, and a null path inherits nothing. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input gives empty output. Raises `ValueError` if the templates produce more than
    `max_postings` postings.
    """
    require_columns(files, ["doc_id", "path", "text"], "the files")
    if templates is None:
        notices = [
            F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
            for name, text in NOTICES
        ]
        templates = files.sparkSession.range(1, numPartitions=1).select(
            F.inline(F.array(*notices))
        )
    postings = materialize_to_parquet(_build_postings(templates), "license-postings")
    if postings.count() > max_postings:
        raise ValueError(
            f"the templates have more than {max_postings} terms, too many to broadcast"
        )

    is_license_file = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    vocabulary = [term for (term,) in postings.select("term").distinct().collect()]
    passages = _candidate_passages(
        text_or_empty(),
        is_license_file,
        vocabulary,
        _normalize_templates(templates),
        threshold,
    )
    candidates = files.select(
        "doc_id",
        "path",
        is_license_file.alias("is_license_file"),
        evaluate_once(passages).alias("passages"),
    )
    candidates = materialize_to_parquet(
        candidates.withColumn("content", F.xxhash64("passages")), "license-candidates"
    )

    matches = _best_matches(candidates, F.broadcast(postings), threshold)
    own_licenses = join_skewed(
        candidates.drop("passages"), matches, ["content"]
    ).withColumns(
        {
            "license": F.coalesce(
                "license", F.when(F.col("is_license_file"), UNRECOGNISED)
            ),
            "directory": _directory_segments(F.col("path")),
        }
    )
    own_licenses = materialize_to_parquet(own_licenses, "own-licenses")
    has_own_license = F.col("license").isNotNull()
    nearest = F.col("nearest")
    return join_skewed(
        own_licenses, _nearest_license_files(own_licenses), ["directory"]
    ).select(
        "doc_id",
        "path",
        F.coalesce("license", nearest["license"]).alias("license"),
        F.when(has_own_license, F.col("similarity"))
        .otherwise(nearest["similarity"])
        .alias("similarity"),
        F.when(has_own_license, "own")
        .when(nearest.isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        F.when(has_own_license, F.col("path"))
        .otherwise(nearest["path"])
        .alias("license_path"),
    )


def _build_postings(templates: DataFrame) -> DataFrame:
    """Return the L2-normalized `weight`, `idf` and out-of-vocabulary IDF (`top_idf`) for each template and term."""
    require_columns(templates, ["license", "text"], "the templates")
    distinct_templates = templates.select("license", "text").dropna().distinct()
    n_templates = distinct_templates.count()
    terms = distinct_templates.select(
        F.struct("license", F.xxhash64("text").alias("variant")).alias("template"),
        F.explode(extract_matches(F.lower("text"), _TERM)).alias("term"),
    )
    term_counts = terms.groupBy("template", "term").count()
    with_idf = term_counts.withColumn(
        "idf",
        1
        + F.ln((1 + n_templates) / (1 + F.count("*").over(Window.partitionBy("term")))),
    )
    squared_weight = F.col("count") * F.col("idf") ** 2
    weight = F.sqrt(
        squared_weight / F.sum(squared_weight).over(Window.partitionBy("template"))
    )
    return with_idf.withColumns(
        {"weight": weight, "top_idf": 1 + F.ln(F.lit(1 + n_templates))}
    ).drop("count")


def _normalize_templates(templates: DataFrame) -> list[tuple[str, str]]:
    """Return lowercase (license, space-joined and space-padded terms) pairs, longest template first."""
    terms = F.array_join(extract_matches(F.lower("text"), _TERM), " ")
    rows = (
        templates.select(F.lower("license").alias("name"), terms.alias("terms"))
        .dropna()
        .distinct()
        .collect()
    )
    return sorted(
        ((name, f" {terms} ") for name, terms in rows if terms),
        key=lambda pair: (-len(pair[1]), pair),
    )


def _candidate_passages(
    text: Column,
    is_license_file: Column,
    vocabulary: list[str],
    templates: list[tuple[str, str]],
    threshold: float,
) -> Column:
    """Return passages that could meet the threshold, as structs of `known` terms and the count of `unknown` terms."""

    def string_array(values: Iterable[str]) -> Column:
        return F.lit(list(values)).cast("array<string>")

    def find_exact_matches(terms: Column) -> Column:
        # Collapse each run of out-of-vocabulary terms to one: it still separates known terms, with far less to search.
        collapsed = F.filter(
            terms,
            lambda term, i: term.isin(vocabulary)
            | F.get(terms, i - 1).isin(vocabulary),
        )
        padded = F.concat(F.lit(" "), F.array_join(collapsed, " "), F.lit(" "))
        template_texts = [pair[1] for pair in templates]
        return bind_value(
            padded,
            lambda search_text: F.filter(
                string_array(template_texts),
                lambda template: search_text.contains(template),
            ),
        )

    def resolve_spdx_tags(lower_text: Column) -> Column:
        """Map each license named in an SPDX tag to its shortest template."""
        shortest_templates = F.map_from_arrays(
            string_array(dict(templates)), string_array(dict(templates).values())
        )
        tags = F.regexp_replace(
            F.array_join(extract_matches(lower_text, _SPDX_TAG), " "), _SPDX_RANGE, ""
        )
        return F.transform(
            extract_matches(tags, _SPDX_IDENTIFIER),
            lambda name: F.coalesce(shortest_templates[name], F.lit("")),
        )

    def split_sentences(passage: Column) -> Column:
        return F.array_remove(F.split(passage, _SENTENCE_BREAK), passage)

    def vectorize(terms: Column) -> Column:
        known_terms = F.filter(terms, lambda term: term.isin(vocabulary))
        return bind_value(
            known_terms,
            lambda known: F.struct(
                known.alias("known"), (F.size(terms) - F.size(known)).alias("unknown")
            ),
        )

    def can_match(passage: Column) -> Column:
        n_known = F.size(passage["known"])
        return (n_known > 0) & (
            n_known >= threshold**2 * (n_known + passage["unknown"])
        )

    def select_candidates(passages: Column) -> Column:
        vectors = F.transform(
            F.array_distinct(passages),
            lambda passage: bind_value(extract_matches(passage, _TERM), vectorize),
        )
        return F.filter(vectors, can_match)

    def extract_from_text(lower_text: Column) -> Column:
        paragraphs = F.filter(
            F.split(lower_text, _PARAGRAPH_BREAK),
            lambda paragraph: paragraph.contains("\n"),
        )
        full_text = F.array(F.when(is_license_file, lower_text).otherwise(""))
        file_passages = F.concat(
            full_text,
            bind_value(extract_matches(lower_text, _TERM), find_exact_matches),
            resolve_spdx_tags(lower_text),
        )
        return F.concat(
            select_candidates(file_passages),
            bind_value(
                F.concat(F.split(lower_text, "\n"), paragraphs), extract_from_segments
            ),
        )

    def extract_from_segments(segments: Column) -> Column:
        # Skip single-word sentences to avoid false positives, such as the German "Mit." matching the MIT notice.
        sentence_candidates = select_candidates(
            F.flatten(F.transform(segments, split_sentences))
        )
        return F.concat(
            select_candidates(segments),
            F.filter(
                sentence_candidates,
                lambda vector: F.size(F.array_distinct(vector["known"])) > 1,
            ),
        )

    return bind_value(F.lower(text), extract_from_text)


def _best_matches(
    candidates: DataFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """Return the best `license` and its `similarity` per `content` hash, scoring each distinct passage only once."""
    occurrences = candidates.select(
        "content", F.explode("passages").alias("vector")
    ).withColumn("passage", F.xxhash64("vector"))
    terms = (
        occurrences.select("passage", "vector")
        .distinct()
        .select("passage", "vector.unknown", F.explode("vector.known"))
    )
    term_counts = (
        terms.toDF("passage", "unknown", "term")
        .groupBy("passage", "unknown", "term")
        .count()
    )

    idfs = F.broadcast(postings.select("term", "idf", "top_idf").distinct())
    squared_norm = F.sum(F.col("count") * F.col("idf") ** 2) + F.max(
        F.col("unknown") * F.col("top_idf") ** 2
    )
    norms = (
        term_counts.join(idfs, "term")
        .groupBy("passage")
        .agg(F.sqrt(squared_norm).alias("norm"))
    )
    dot_product = F.sum(F.sqrt("count") * F.col("idf") * F.col("weight")).alias(
        "shared"
    )
    dot_products = (
        term_counts.join(postings, "term")
        .groupBy("passage", "template")
        .agg(dot_product)
    )

    # Round so that floating-point summation order cannot affect tie-breaking.
    similarity = F.round(F.col("shared") / F.col("norm"), 9)
    is_rights_reserved = F.col("template.license") == RIGHTS_RESERVED
    sort_key = F.struct(
        is_rights_reserved,
        -F.round("shared", 9),
        "template.license",
        (-similarity).alias("negated"),
    )
    matches = dot_products.join(norms, "passage").filter(similarity >= threshold)
    best_per_passage = matches.groupBy("passage").agg(F.min(sort_key).alias("match"))
    by_content = join_skewed(
        occurrences.drop("vector"), best_per_passage, ["passage"], "inner"
    ).groupBy("content")
    best_per_content = by_content.agg(F.min("match").alias("match"))
    return best_per_content.select(
        "content", "match.license", (-F.col("match.negated")).alias("similarity")
    )


def _directory_segments(path: Column) -> Column:
    """Return the non-empty path segments, excluding the file name."""
    segments = F.array_remove(F.split(path, "/"), "")
    return F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))


def _nearest_license_files(own_licenses: DataFrame) -> DataFrame:
    """Find the `nearest` license file in or above each `directory`, expanding ancestors per directory, not per file."""
    sort_key = F.struct(
        F.col("similarity").isNull().alias("is_unrecognised"),
        "path",
        "license",
        "similarity",
    )
    license_files = (
        own_licenses.filter("is_license_file")
        .groupBy("directory")
        .agg(F.min(sort_key))
        .toDF("ancestor", "file")
    )
    ancestors = (
        own_licenses.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(index_range(F.size("directory") + 1)))
        .withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
    )
    ancestor_licenses = join_skewed(ancestors, license_files, ["ancestor"], "inner")
    return ancestor_licenses.groupBy("directory").agg(
        F.max_by("file", "depth").alias("nearest")
    )
