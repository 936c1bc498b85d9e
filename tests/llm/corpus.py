"""Helpers for building small test corpora. All text, languages and noise are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.sources.tables import create_small_table

SYLLABLES = {
    "north": "ka ri sto vel mun thi ar eg sk ø".split(),
    "south": "la mi ño que ar ro ción ve ta u".split(),
    "east": "до ра ми ск ов на же ли ту я".split(),
}

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    "_document __removed _source _size block bytes component fingerprint figures group hash kept license lines "
    "position score seed shard tokens trusted a.b"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_lines(rng: random.Random, num_lines: int) -> list[str]:
    return [generate_text(rng, rng.randint(6, 12)) for _ in range(num_lines)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, with extra columns that operators must ignore and not modify."""
    return with_clashing_columns(
        create_small_table(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CLASHING_COLUMNS])


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_native(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
