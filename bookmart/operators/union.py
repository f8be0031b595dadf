"""Union of multiple DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns. Spark computes the inputs in parallel."""
    return reduce(DataFrame.unionByName, dfs)
