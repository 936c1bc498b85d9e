"""Input schema definitions and schema validation helpers."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ebbtide.errors import SchemaError


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A raw event as written by a collector. Timestamps are epoch milliseconds.
RAW_EVENT = _struct(
    tdid=StringType(),
    receive_time=LongType(),
    platform=IntegerType(),
    app=_struct(app_key=StringType(), install_time=LongType()),
    device=_struct(brand=StringType(), standard_model=StringType()),
    os=_struct(os_standard_version=StringType()),
)

# A row in the daily usage store. `freq` is the event count for one install on one day.
DAILY_USAGE = _struct(
    tdid=StringType(),
    app_key=StringType(),
    receive_day=DateType(),
    platform=IntegerType(),
    install_day=DateType(),
    brand=StringType(),
    standard_model=StringType(),
    os_standard_version=StringType(),
    freq=LongType(),
)

# Sentinel values that the store uses in place of a null platform or install day.
UNKNOWN_PLATFORM = 0
UNKNOWN_INSTALL_DAY = date(1970, 1, 1)

# A prediction from a scoring run. The watch day is derived from the partition path.
SCORE = _struct(
    tdid=StringType(),
    run_id=LongType(),
    predicted_label=StringType(),
    churn_probability=DoubleType(),
)

# Legacy stores reused the raw timestamp column names for the derived date columns.
_LEGACY_COLUMN_NAMES = {"receive_day": "receive_time", "install_day": "install_time"}


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


def resolve_stored_schema(
    declared: StructType, actual: StructType, source: str, prefix: str = ""
) -> StructType:
    """Validate `actual` and return the declared schema with the stored column names (snake_case or camelCase).

    Missing columns raise SchemaError, because the Parquet reader would silently fill them with nulls.
    """
    fields_by_name = {_normalize_name(field.name): field for field in actual}
    fields = []
    for field in declared:
        name = prefix + field.name
        legacy_name = _LEGACY_COLUMN_NAMES.get(field.name, field.name)
        stored = fields_by_name.get(_normalize_name(field.name)) or fields_by_name.get(
            _normalize_name(legacy_name)
        )
        if stored is None:
            raise SchemaError(f"{source} lacks the column {name}")
        expected_type = field.dataType
        actual_type = stored.dataType
        if isinstance(expected_type, StructType) and isinstance(
            actual_type, StructType
        ):
            expected_type = resolve_stored_schema(
                expected_type, actual_type, source, f"{name}."
            )
        elif actual_type != expected_type and (actual_type, expected_type) != (
            IntegerType(),
            LongType(),
        ):
            raise SchemaError(
                f"{source} holds {name} as {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
        fields.append(StructField(stored.name, expected_type))
    return StructType(fields)


def alias_to_declared_names(
    declared: StructType, stored: StructType, prefix: str = ""
) -> list[Column]:
    """Return expressions that alias the columns of a `resolve_stored_schema` result to their declared names."""
    return [
        (
            F.col(prefix + source.name).alias(field.name)
            if source.dataType == field.dataType
            else F.struct(
                *alias_to_declared_names(
                    field.dataType, source.dataType, f"{prefix}{source.name}."
                )
            ).alias(field.name)
        )
        for field, source in zip(declared, stored)
    ]


def normalize_column_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rename columns to their match in `names`, ignoring case and underscores."""
    canonical_names = {_normalize_name(name): name for name in names}
    return df.toDF(
        *[canonical_names.get(_normalize_name(column), column) for column in df.columns]
    )


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in the name are not parsed as struct field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing)}")
