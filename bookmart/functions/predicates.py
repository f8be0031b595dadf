"""Multi-column predicates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from bookmart.functions.names import quoted


def all_of(conditions: Iterable[str]) -> Column:
    """Combine SQL conditions with AND."""
    return expr(" AND ".join(f"({condition})" for condition in conditions) or "true")


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null."""
    return all_of(f"{quoted(name)} IS NOT NULL" for name in columns)


def all_finite(*columns: str) -> Column:
    """Return true where all columns are finite. NaN fails because Spark orders it above infinity."""
    return all_of(f"abs({quoted(name)}) < double('infinity')" for name in columns)
