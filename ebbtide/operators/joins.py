"""Join helpers for data with skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.session import fits_broadcast
from ebbtide.sources.schemas import quoted_col

_KEY_HASH = "_key_hash"
_SALT = "_salt"

# The number of hash buckets used to count keys, and the target fraction of all rows per salt value of a bucket.
_BUCKETS = 4096
_PIECE_SHARE = 0.001
_MIN_ROWS_PER_SALT = 1000

# The size of the prefilter bitmap in 64-bit words, regardless of the number of keys.
_BITMAP_WORDS = 2**17


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key of `left` across tasks.

    Spark broadcasts `right` if its runtime size allows, and otherwise splits skewed partitions, but
    only if both sides come directly from a shuffle and nothing downstream depends on the join's
    partitioning. Aggregating a side by the join key just before the join breaks the first condition, and
    grouping by it afterwards breaks the second. Adding a hash of the key to the join keys restores both.
    """
    key_hash = _key_hash(left, keys)
    joined = left.withColumn(_KEY_HASH, key_hash).join(
        right.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    column_names = dict.fromkeys(left.columns + joined.columns)
    return joined.select(
        *[quoted_col(name) for name in column_names if name != _KEY_HASH]
    )


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner or left `join_skewed` with salted hot keys.

    AQE detects skew by compressed size, so it underestimates a hot key whose rows are duplicates. Here hot
    keys are salted by row count, and their rows in `right` are replicated for each salt value. Counting the
    keys takes an extra scan, so `left` should be materialized.
    """
    if fits_broadcast(left) or fits_broadcast(right):
        return join_skewed(left, right, keys, how)
    num_salts = _salt_factor(left, keys)
    # Salt by input partition id, because a random salt could drop or duplicate rows when a task is retried.
    salted = left.withColumn(_SALT, F.spark_partition_id() % num_salts)
    replicated = right.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join_skewed(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def left_join_skewed_right(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a materialized `right` table that may have hot keys of its own.

    AQE cannot split the right side of a left join, so matched and unmatched rows are computed separately.
    """
    if fits_broadcast(right):
        return join_skewed(left, right, keys)
    unmatched = join_skewed(left, right.select(*keys).distinct(), keys, "left_anti")
    return unmatched.unionByName(
        join_salted(right, left, keys, "inner"), allowMissingColumns=True
    )


def prefilter_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `df` to rows whose key may be in `keys_df`, without shuffling it, ahead of an exact join.

    Only a bitmap of the key hashes is broadcast. As with a Bloom filter, there are no false negatives,
    and the false positive rate grows with the number of keys.
    """
    key_hash = _key_hash(df, keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    # With an inner join, Spark would push a subsequent semi join, and its shuffle, below this filter.
    return df.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    dtypes = dict(df.dtypes)
    return F.xxhash64(*[F.col(key).cast(dtypes[key]) for key in keys])


def _salt_factor(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt values for a row's key. Counting by hash bucket bounds the collected result."""
    bucket = F.pmod(_key_hash(df, keys), F.lit(_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = max(_PIECE_SHARE * sum(bucket_sizes.values()), _MIN_ROWS_PER_SALT)
    hot_entries = [
        f"{bucket_id}, {math.ceil(size / rows_per_salt)}"
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_salt
    ]
    return (
        F.coalesce(
            F.try_element_at(F.expr(f"map({', '.join(hot_entries)})"), bucket), F.lit(1)
        )
        if hot_entries
        else F.lit(1)
    )
