"""Logistic regression churn model with interpretable coefficients."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.statistics import log_standardize
from ebbtide.sources.scratch import checkpoint
from ebbtide.sources.tables import create_small_table


def logistic_coefficients(
    labelled_df: DataFrame, features: Sequence[str], l2_penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression on z-scores of ln(1+x) and return its coefficients.

    The objective is the mean log loss plus `l2_penalty` times the sum of squared weights; the intercept is not
    penalised. Features share one scale, so coefficient magnitudes show their relative effect on the churn odds.
    Single-class data cannot be fitted and returns an empty DataFrame.
    """
    train_df = checkpoint(labelled_df.select(*features, "label"))
    terms = []
    if train_df.select(F.min("label") < F.max("label")).first()[0]:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        vectors_df = assembler.transform(log_standardize(train_df, features))
        # Double the penalty because Spark ML scales its L2 term by 1/2.
        model = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, maxIter=500, tol=1e-12
        ).fit(vectors_df)
        terms = [
            *zip(features, map(float, model.coefficients.toArray())),
            ("intercept", model.intercept),
        ]
    return create_small_table(
        labelled_df.sparkSession, terms, "term string, coefficient double"
    )
