"""Quality filtering using count-based heuristics for malformed text and a likelihood ratio against trusted text.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023): unigrams and
bigrams are hashed into buckets, and one multinomial over the buckets is estimated from trusted documents, another from
the whole corpus. Fitting takes one scan, in which each task emits one row per bucket. Scoring requires no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.columns import (
    WORD,
    bind_value,
    index_range,
    extract_matches,
    evaluate_once,
    drop_first,
    text_or_empty,
    total,
)
from ebbtide.sources.schemas import require_columns

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"

# In nats per n-gram. At 0 a text is equally likely under both multinomials; the margin avoids rejecting short texts
# with rare words, and languages with few trusted documents.
DEFAULT_THRESHOLD = -0.25

# Tokenize punctuation separately so that it counts the same regardless of the adjacent word.
_TOKEN = r"\p{javaLetterOrDigit}+|\p{Punct}+|\S"
_POSITION_BITS = (1 << 31) - 1


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket ln(trusted probability / corpus probability), stored as integer thousandths so that sums are exact."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        buckets: int = 1 << 16,
        smoothing: float = 5.0,
        max_trusted: int = 250_000,
    ) -> "LikelihoodRatio":
        """Fit the model from the n-gram counts of all `docs` and of those whose `doc_id` is in `trusted`.

        The trusted ids are broadcast, so at most `max_trusted` of them are used, sampled by hash. `smoothing` is added
        to each trusted count and proportionally to each corpus count, shrinking sparse buckets toward 0. Null and
        duplicate trusted ids are ignored. With no trusted text, all weights are 0 and only the base rules reject rows.
        """
        require_columns(docs, ["doc_id", "text"], "the documents")
        if buckets < 1 or buckets.bit_count() != 1 or smoothing <= 0:
            raise ValueError(
                "buckets must be a power of two, and smoothing must be positive"
            )
        trusted_ids = (
            trusted.select("doc_id")
            .dropna()
            .distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_trusted)
        )
        tokens, position = F.col("tokens"), F.col("place")
        ngram_buckets = _ngram_buckets(
            F.hash(tokens[position]), F.hash(F.get(tokens, position + 1)), buckets
        )
        counts = (
            docs.select("doc_id", "text")
            .join(
                F.broadcast(trusted_ids.withColumn("trusted", F.lit(True))),
                "doc_id",
                "left",
            )
            .select(
                "trusted",
                evaluate_once(extract_matches(text_or_empty(), _TOKEN)).alias("tokens"),
            )
            .select(
                "trusted",
                "tokens",
                F.explode(index_range(F.size(tokens))).alias("place"),
            )
            .select("trusted", F.explode(F.array(*ngram_buckets)).alias("bucket"))
            .groupBy("bucket")
            .agg(F.count("trusted").alias("trusted"), F.count("*").alias("corpus"))
            .collect()
        )
        trusted_fraction = sum(row.trusted for row in counts) / max(
            sum(row.corpus for row in counts), 1
        )
        weights = [0] * buckets
        for bucket, n_trusted, n_corpus in counts:
            weights[bucket] = round(
                1000
                * math.log(
                    (n_trusted + smoothing) / (n_corpus * trusted_fraction + smoothing)
                )
            )
        return cls(tuple(weights))

    def score(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio of the text's n-grams in nats, or 0 if it has none."""
        # Use one literal that Spark constant-folds into an array. A list would be sent to the JVM element by element.
        weight_table = F.split(F.lit(",".join(map(str, self.weights))), ",").cast(
            "array<long>"
        )

        def mean_weight(hashes: Column, weights: Column) -> Column:
            def lookup_weight(token_hash: Column, next_hash: Column) -> Column:
                unigram, bigram = _ngram_buckets(
                    token_hash, next_hash, len(self.weights)
                )
                return weights[unigram] + weights[bigram]

            next_hashes = F.array_append(drop_first(hashes, 1), F.hash(F.lit(None)))
            mean = total(F.zip_with(hashes, next_hashes, lookup_weight)) / (
                2000.0 * F.size(hashes)
            )
            return F.when(F.size(hashes) > 0, mean).otherwise(0.0)

        token_hashes = F.transform(
            extract_matches(text, _TOKEN), lambda token: F.hash(token)
        )
        # Spark filters local relations before constant folding, so bind the table to avoid rebuilding it per token.
        return bind_value(
            weight_table,
            lambda weights: bind_value(
                token_hashes, lambda hashes: mean_weight(hashes, weights)
            ),
        )


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return quality metrics and a pass/fail result for each input row.

    * `n_words`: word count; `word_chars`: code points in those words; `n_symbols`: occurrences of `SYMBOLS` characters
    * `n_dup_lines`: lines that contain a word and duplicate an earlier line
    * `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text
    * `base_failed`: the text has fewer than 10 words, or more than 20% of its words are repeated
    * `kept`: the base rules pass and the model score, `log_ratio`, meets the threshold

    Null text is treated as empty and fails. Each row is evaluated independently on its full text, so duplicate rows and
    null ids are preserved. Other columns are ignored, and empty input gives empty output.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    text = text_or_empty()
    metrics = F.struct(
        _base_counts(text).alias("counts"), model.score(text).alias("log_ratio")
    )
    failed = _fails_base_rules(
        F.col("figures.counts.n_words"), F.col("figures.counts.n_repeat_words")
    )
    return docs.select("doc_id", evaluate_once(metrics).alias("figures")).select(
        "doc_id",
        "figures.counts.*",
        failed.alias("base_failed"),
        (~failed & (F.col("figures.log_ratio") >= threshold)).alias("kept"),
        "figures.log_ratio",
    )


def filter_quality_documents(
    docs: DataFrame, model: LikelihoodRatio, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all input columns."""
    require_columns(docs, ["text"], "the documents")
    text = text_or_empty()
    failed = bind_value(
        extract_matches(text, WORD),
        lambda words: _fails_base_rules(
            F.size(words).cast("long"), _repeated_words(words)
        ),
    )
    return docs.filter(~failed & (model.score(text) >= threshold))


def _ngram_buckets(token_hash: Column, next_hash: Column, buckets: int) -> list[Column]:
    """Return the unigram and bigram buckets for a token. For the last token, `next_hash` is the hash of null."""
    bigram_hash = F.shiftrightunsigned(token_hash, 7).bitwiseXOR(next_hash)
    return [token_hash.bitwiseAND(buckets - 1), bigram_hash.bitwiseAND(buckets - 1)]


def _fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _base_counts(text: Column) -> Column:
    def compute_counts(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": _duplicate_lines(text),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(
            *[metric.cast("long").alias(name) for name, metric in metrics.items()]
        )

    return bind_value(extract_matches(text, WORD), compute_counts)


def _duplicate_lines(text: Column) -> Column:
    """Count duplicate lines by sorting, since `array_distinct` compares strings pairwise."""
    lines = F.sort_array(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))
    return bind_value(
        lines,
        lambda sorted_lines: F.size(
            F.filter(sorted_lines, lambda line, i: line == F.get(sorted_lines, i - 1))
        ),
    )


def _repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. Hashes rule out most windows cheaply; the rest are compared as strings."""

    def build_window(start: Column) -> Column:
        window = F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )
        return F.struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        distances = F.zip_with(
            starts, drop_first(starts, 1), lambda start, next_start: next_start - start
        )
        return total(
            F.transform(
                distances, lambda distance: F.least(distance, F.lit(REPEAT_WINDOW))
            )
        )

    candidates = F.transform(
        bind_value(_window_hashes(words), _duplicate_hash_positions), build_window
    )
    duplicates = _entries_with_duplicate_keys(candidates, lambda entry: entry["window"])
    return bind_value(F.sort_array(duplicates["start"]), count_covered_words)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by combining the hashes of progressively longer n-grams."""

    def extend_hashes(hashes: Column, offset: int, shift: int) -> Column:
        def combine(left: Column, right: Column) -> Column:
            return left.bitwiseXOR(F.shiftleft(right, shift))

        return bind_value(
            hashes,
            lambda values: F.zip_with(values, drop_first(values, offset), combine),
        )

    hashes, ngram_size = F.transform(words, lambda word: F.xxhash64(word)), 1
    while ngram_size < REPEAT_WINDOW:
        offset = min(ngram_size, REPEAT_WINDOW - ngram_size)
        hashes, ngram_size = (
            extend_hashes(hashes, offset, shift=ngram_size),
            ngram_size + offset,
        )
    return F.slice(hashes, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0)))


def _duplicate_hash_positions(hashes: Column) -> Column:
    """Return the positions of all hashes that occur more than once, possibly with a few false positives."""
    packed = F.transform(
        hashes, lambda value, position: value.bitwiseAND(~_POSITION_BITS) + position
    )
    duplicates = _entries_with_duplicate_keys(
        packed, lambda entry: entry.bitwiseAND(~_POSITION_BITS)
    )
    positions = F.transform(
        duplicates, lambda entry: entry.bitwiseAND(_POSITION_BITS).cast("int")
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), positions
    ).otherwise(F.array())


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries with equal keys must be adjacent when sorted."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                *[key(F.get(sorted_entries, i + offset)) for offset in (-1, 1)]
            ),
        )

    return bind_value(F.sort_array(entries), find_adjacent_duplicates)
