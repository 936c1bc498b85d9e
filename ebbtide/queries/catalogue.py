"""Registry of the standard queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbtide.queries import (
    churn,
    engagement,
    features,
    identity,
    ingest,
    merge,
    scores,
    stability,
    statistics,
    streams,
    training,
)

TOPICS = (
    ingest,
    identity,
    features,
    merge,
    churn,
    engagement,
    stability,
    statistics,
    training,
    scores,
    streams,
)


def get_standard_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name and in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
