"""Label and feature encoding for random forest training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import StringIndexerModel, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.errors import SingleClassError, UntrainableError
from ebbtide.functions.metrics import CHURNED, RETAINED, has_churned
from ebbtide.sources.tables import create_small_table

# Numeric features with at most this many distinct values are treated as categorical.
MAX_CATEGORIES = 4

# Number of bins for discretizing continuous features; increased if a string feature has more categories.
MIN_BINS = 32

# Replaces infinity, which Spark ML rejects. The mean of two such values stays finite, as a split threshold requires.
_LARGEST_NUMBER = 1e307

VECTOR = "_vector"
INDEXED_VECTOR = "_indexed_vector"
INDEXED_LABEL = "_indexed_label"


@dataclass(frozen=True)
class Encoding:
    """Fitted stages that encode features as an indexed vector, with class counts and the required number of bins."""

    features: tuple[str, ...]
    stages: tuple[Transformer, ...]
    class_rows: dict[str, int]
    bins: int

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, features: Sequence[str], max_text_values: int
    ) -> Encoding:
        """Fit the label and feature encoding. String columns are categorical, with an extra category for unseen values.

        Raises `UntrainableError` if a feature has more categories than there are rows, which a random forest does not
        support, or if a string column has more than `max_text_values` distinct values, since the model stores them all.
        """
        churned_count, row_count = labelled_df.select(
            F.count_if(has_churned()), F.count("*")
        ).first()
        if row_count == 0:
            raise SingleClassError("there are no rows to train on")
        string_cols = [
            name
            for name, dtype in labelled_df.select(*features).dtypes
            if dtype == "string"
        ]
        input_cols = [
            f"_{name}_index" if name in string_cols else name for name in features
        ]
        stages: list[Transformer] = [
            _text_indexer(labelled_df, name, max_text_values) for name in string_cols
        ]
        stages.append(VectorAssembler(inputCols=input_cols, outputCol=VECTOR))
        assembled_df = PipelineModel(stages).transform(
            clip_infinite_values(labelled_df, features)
        )
        indexer = VectorIndexer(
            inputCol=VECTOR,
            outputCol=INDEXED_VECTOR,
            maxCategories=MAX_CATEGORIES,
            handleInvalid="keep",
        ).fit(assembled_df)

        attributes = (
            indexer.transform(assembled_df)
            .schema[INDEXED_VECTOR]
            .metadata["ml_attr"]["attrs"]
        )
        cardinalities = {
            features[nominal["idx"]]: len(nominal["vals"])
            for nominal in attributes.get("nominal", [])
        }
        for name, count in cardinalities.items():
            if count > row_count:
                raise UntrainableError(
                    f"{row_count} training rows are too few for the {count} categories of {name}"
                )
        class_counts = {
            str(RETAINED): row_count - churned_count,
            str(CHURNED): churned_count,
        }
        return cls(
            tuple(features),
            (*stages, indexer),
            class_counts,
            max([MIN_BINS, *cardinalities.values()]),
        )

    @property
    def labels(self) -> list[str]:
        """The labels in index order: most frequent first, with '0.0' first on a tie."""
        return _sort_labels_by_frequency(self.class_rows)

    def require_both_classes(self) -> None:
        if 0 in self.class_rows.values():
            raise SingleClassError(
                f"all {max(self.class_rows.values())} training rows have label {self.labels[0]}"
            )

    def transform(self, labelled_df: DataFrame) -> DataFrame:
        label_indexer = StringIndexerModel.from_labels(
            self.labels, inputCol="label", outputCol=INDEXED_LABEL
        )
        return PipelineModel([*self.stages, label_indexer]).transform(
            clip_infinite_values(labelled_df, self.features)
        )


def clip_infinite_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Clip infinite feature values to extreme finite values, which decision trees treat the same way."""
    float_cols = {
        name: F.col(name)
        for name, dtype in df.dtypes
        if name in features and dtype in ("float", "double")
    }
    return df.withColumns(
        {
            name: F.when(
                F.abs(value) > _LARGEST_NUMBER, F.signum(value) * _LARGEST_NUMBER
            ).otherwise(value)
            for name, value in float_cols.items()
        }
    )


def label_index(labelled_df: DataFrame) -> DataFrame:
    """Return the class distribution by rows and users, with the index that `Encoding` assigns to each label."""
    stats = (
        labelled_df.groupBy(F.col("label").cast("string"))
        .agg(F.count("*"), F.count_distinct("tdid"))
        .collect()
    )
    class_counts = {label: num_rows for label, num_rows, _ in stats}
    labels = _sort_labels_by_frequency(class_counts)
    total = sum(class_counts.values())
    return create_small_table(
        labelled_df.sparkSession,
        [
            (label, labels.index(label), num_rows, num_users, num_rows / total)
            for label, num_rows, num_users in stats
        ],
        "label string, label_index int, row_count bigint, users bigint, share double",
    )


def index_categories(
    df: DataFrame, features: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> tuple[DataFrame, DataFrame]:
    """Index low-cardinality features as categorical. Return the feature catalogue and the encoded DataFrame.

    A value is encoded as its index in `categories`: 0.0 first, to preserve vector sparsity, then in ascending order.
    """
    # Adding zero normalizes -0.0 to 0.0; the indexer would otherwise count them as distinct values.
    numeric_cols = {f"_{name}": F.col(name) + 0.0 for name in features}
    assembled_df = VectorAssembler(
        inputCols=list(numeric_cols), outputCol=VECTOR
    ).transform(df.withColumns(numeric_cols))
    if df.isEmpty():
        categories, encoded_df = dict.fromkeys(range(len(features)), []), df
    else:
        indexer = VectorIndexer(
            inputCol=VECTOR, outputCol=INDEXED_VECTOR, maxCategories=max_categories
        ).fit(assembled_df)
        categories = {
            index: sorted(mapping, key=mapping.get)
            for index, mapping in indexer.categoryMaps.items()
        }
        encoded_cols = {
            features[index]: vector_to_array(F.col(INDEXED_VECTOR))[index]
            for index in categories
        }
        encoded_df = (
            indexer.transform(assembled_df).withColumns(encoded_cols).select(df.columns)
        )
    catalogue_df = create_small_table(
        df.sparkSession,
        [
            (name, index, index in categories, categories.get(index))
            for index, name in enumerate(features)
        ],
        "feature string, position int, is_categorical boolean, categories array<double>",
    )
    return catalogue_df, encoded_df


def _sort_labels_by_frequency(class_counts: dict[str, int]) -> list[str]:
    return sorted(class_counts, key=lambda label: (-class_counts[label], label))


def _text_indexer(df: DataFrame, column: str, max_values: int) -> StringIndexerModel:
    """Build an indexer for all values of a string column, ordered by descending frequency."""
    counts_df = (
        df.select(F.col(column).alias("value")).dropna().groupBy("value").count()
    )
    values = [
        row.value
        for row in counts_df.orderBy(F.desc("count"), "value").take(max_values + 1)
    ]
    if len(values) > max_values:
        raise UntrainableError(
            f"{column} has more than {max_values} values; group them or raise max_text_values"
        )
    return StringIndexerModel.from_labels(
        values, column, f"_{column}_index", handleInvalid="keep"
    )
