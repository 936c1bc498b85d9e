"""Number parsing and name normalization for free-text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback for OS version strings that contain no digit.
DEFAULT_OS_NUMBER = 5.0

_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def os_number(version_col: str) -> Column:
    """Extract the first ASCII digit of an OS version ('Astrel 12.1' gives 1.0), falling back to the default."""
    return F.coalesce(
        F.regexp_substr(version_col, F.lit("[0-9]")).cast("double"),
        F.lit(DEFAULT_OS_NUMBER),
    )


def decimal_number(text_col: str) -> Column:
    """Parse a decimal number, returning null if invalid. A plain cast would also accept 'NaN' or '3d'."""
    return F.when(
        F.col(text_col).rlike(_DECIMAL_NUMBER), F.col(text_col).try_cast("double")
    )


def normalize_spelling(text_col: str) -> Column:
    """Lowercase text and remove all whitespace so that spelling variants of a name match."""
    return F.lower(F.regexp_replace(text_col, r"[\s\p{Z}]", ""))
