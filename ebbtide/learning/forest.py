"""Random forest churn model, bundled with its feature order and label encoding."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.draws import DEFAULT_SEED
from ebbtide.functions.metrics import CHURNED
from ebbtide.learning.encoding import (
    INDEXED_LABEL,
    INDEXED_VECTOR,
    Encoding,
    clip_infinite_values,
)
from ebbtide.operators.features import MODEL_FEATURES, ROW_KEY
from ebbtide.sources.schemas import require_columns
from ebbtide.sources.scratch import cached


@dataclass(frozen=True)
class ForestSettings:
    """Training settings. The same data and settings produce the same model in any session.

    The seed also controls sampling and splitting in the training job. `partitions` is the number of training data
    partitions; keep each to a few million rows at most. `max_text_values` limits the cardinality of string features.
    """

    num_trees: int = 20
    max_depth: int = 5
    features: tuple[str, ...] = MODEL_FEATURES
    seed: int = DEFAULT_SEED
    partitions: int = 8
    max_text_values: int = 100_000


class ChurnForest:
    """A fitted Spark ML pipeline that predicts a churn probability and a decoded label from feature columns."""

    def __init__(self, model: PipelineModel):
        self.model = model

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        settings: ForestSettings = ForestSettings(),
        allow_single_class: bool = False,
    ) -> ChurnForest:
        """Train on all input rows.

        Single-class data is rejected by default because it suggests a labelling error.
        """
        require_columns(labelled_df, [*settings.features, "label"], "the training set")
        with cached_training_rows(
            labelled_df, [*settings.features, "label"], settings.partitions
        ) as train_df:
            encoding = Encoding.fit(
                train_df, settings.features, settings.max_text_values
            )
            if not allow_single_class:
                encoding.require_both_classes()
            return cls.grow(encoding.transform(train_df), encoding, settings)

    @classmethod
    def grow(
        cls, encoded_df: DataFrame, encoding: Encoding, settings: ForestSettings
    ) -> ChurnForest:
        """Train on pre-encoded data, so that multiple models can share one encoding."""
        classifier = RandomForestClassifier(
            featuresCol=INDEXED_VECTOR,
            labelCol=INDEXED_LABEL,
            predictionCol="_prediction",
            probabilityCol="_probability",
            rawPredictionCol="_votes",
            numTrees=settings.num_trees,
            maxDepth=settings.max_depth,
            maxBins=encoding.bins,
            seed=settings.seed,
        ).fit(encoded_df)
        label_decoder = IndexToString(
            inputCol="_prediction", outputCol="predicted_label", labels=encoding.labels
        )
        return cls(PipelineModel([*encoding.stages, classifier, label_decoder]))

    @classmethod
    def load(cls, path: str) -> ChurnForest:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save to a new directory. Existing models are never overwritten, since stored scores may come from them."""
        self.model.save(path)

    @property
    def classifier(self) -> RandomForestClassificationModel:
        return self.model.stages[-2]

    @property
    def churn_index(self) -> int:
        """The index of the churn class, which depends on the class frequencies in the training data."""
        return list(self.model.stages[-1].getLabels()).index(str(CHURNED))

    @property
    def features(self) -> list[str]:
        """The feature column names, in feature vector order."""
        stages = self.model.stages
        source_cols = {
            s.getOutputCol(): s.getInputCol()
            for s in stages
            if isinstance(s, StringIndexerModel)
        }
        assembler = next(s for s in stages if isinstance(s, VectorAssembler))
        return [source_cols.get(name, name) for name in assembler.getInputCols()]

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_label` ('1.0' for churn) and `churn_probability`."""
        probability = vector_to_array(F.col("_probability"))[self.churn_index].alias(
            "churn_probability"
        )
        return self.model.transform(self.inputs(df)).select(
            "_row.*", "predicted_label", probability
        )

    def inputs(self, df: DataFrame) -> DataFrame:
        """Prepare the feature columns for the pipeline, preserving each original row in a `_row` struct."""
        features = self.features
        require_columns(df, features, "the rows to score")
        return clip_infinite_values(
            df.select(F.struct("*").alias("_row"), *features), features
        )


def cached_training_rows(
    df: DataFrame, columns: Sequence[str], num_partitions: int
) -> AbstractContextManager[DataFrame]:
    """Cache the given columns in balanced partitions with a deterministic row order.

    Spark ML draws each tree's bootstrap sample by row position. With this layout, the same data and seed produce
    the same model regardless of input partitioning or executor failures.
    """
    key_cols = [name for name in ROW_KEY if name in df.columns]
    return cached(
        df.repartition(num_partitions, *key_cols, *columns)
        .select(*columns)
        .sortWithinPartitions(*columns)
    )
