"""Deterministic pseudo-random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 2023


def deterministic_uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the salt, seed and key columns to a uniform value in [0, 1).

    Unlike `rand`, the result does not depend on partitioning or row order, so a task retried
    after executor loss produces the same values. Different salts give independent values.
    """
    hash_value = F.xxhash64(F.lit(f"{salt}/{seed}"), *key_cols)
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)
