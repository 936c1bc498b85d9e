"""Column expressions and DataFrame helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of non-whitespace characters. Java regex whitespace is ASCII only: space and \x09 to \x0D.
WORD = r"\S+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all regex matches, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` <= 0 (where `sequence` would count down)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(values: Column) -> Column:
    """Sum an array of integers. The result is null if any element is null."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def drop_first(values: Column, count: int) -> Column:
    """Drop the first `count` elements of an array."""
    return F.slice(values, count + 1, F.size(values))


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however often it is referenced. Use at most once per `select`.

    The optimizer inlines plain expressions into the filters and lambdas that reference them, which could split a
    text again for every word. Wrapping the expression in a generator prevents inlining.
    """
    return F.explode(F.array(expr))


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` as one expression that evaluates `value` once, even if it is used per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with existing columns."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in base_names]


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Remove documents with a null-safe anti join on `doc_id`, preserving column order."""
    (excluded_id_col,) = unused_column_names(docs_df, "doc_id")
    ids_df = excluded_df.select(F.col("doc_id").alias(excluded_id_col))
    return docs_df.join(
        ids_df, F.col("doc_id").eqNullSafe(F.col(excluded_id_col)), "left_anti"
    )
