"""Query discovery and lookup by name."""

from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from bookmart.queries import (
    anomalies,
    health,
    loads,
    models,
    predictions,
    reports,
    streams,
)

type Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every function in the query modules that takes `(spark, data_dir)`, keyed by name."""
    return {
        name: member
        for module in (loads, models, health, anomalies, reports, streams, predictions)
        for name, member in vars(module).items()
        if isfunction(member)
        and list(signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
