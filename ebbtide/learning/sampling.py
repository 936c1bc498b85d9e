"""Downsampling and train/test splitting. Assignments hash the row or user key, so they are reproducible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.draws import DEFAULT_SEED, deterministic_uniform
from ebbtide.functions.metrics import has_churned
from ebbtide.operators.features import ROW_KEY
from ebbtide.sources.scratch import checkpoint

TRAIN = "train"
TEST = "test"
TEST_FRACTION = 0.3

# Splitting by this key keeps all of a user's rows in the same split.
USER_KEY = ("tdid",)


def with_sampled(
    df: DataFrame,
    retained_ratio: float,
    seed: int = DEFAULT_SEED,
    key_cols: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Add a `sampled` flag: always true for churned rows, and true with the given probability for retained rows."""
    _validate_fraction("the ratio of retained rows", retained_ratio)
    return df.withColumn(
        "sampled",
        has_churned()
        | (deterministic_uniform("sample", seed, *key_cols) < retained_ratio),
    )


def downsample(
    df: DataFrame, retained_ratio: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Downsample the majority (retained) class to reduce class imbalance."""
    return with_sampled(df, retained_ratio, seed).filter("sampled").drop("sampled")


def with_split(
    df: DataFrame,
    key_cols: Sequence[str] = ROW_KEY,
    seed: int = DEFAULT_SEED,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Add `split`, assigning each distinct key to 'test' with probability `test_fraction` and to 'train' otherwise."""
    _validate_fraction("the test share", test_fraction)
    return df.withColumn(
        "split",
        F.when(
            deterministic_uniform("split", seed, *key_cols) < test_fraction, TEST
        ).otherwise(TRAIN),
    )


def split_users(df: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Split by user into train and test DataFrames, checkpointed so that an experiment can reuse them."""
    split_df = checkpoint(with_split(df, USER_KEY, seed))
    return split_df.filter(F.col("split") == TRAIN), split_df.filter(
        F.col("split") == TEST
    )


def with_fold(df: DataFrame, num_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a zero-based cross-validation `fold`, keeping all of a user's rows in the same fold."""
    return df.withColumn(
        "fold",
        F.floor(deterministic_uniform("fold", seed, *USER_KEY) * num_folds).cast("int"),
    )


def _validate_fraction(name: str, value: float) -> None:
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, not {value}")
