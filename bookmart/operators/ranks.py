"""Ranks and exact percentiles computed from histograms, to avoid sorting entire groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from bookmart.operators.joins import lookup
from bookmart.scratch import materialize


def rank_by_count(
    df: DataFrame, group_cols: Sequence[str], count_col: str, name: str
) -> DataFrame:
    """Add each row's rank in its group: 1 plus the number of rows with a greater count.

    Counts that sum to N have fewer than sqrt(2N) + 1 distinct values, so the window over the
    histogram stays small even if one group holds most rows.
    """
    df = materialize(df)
    histogram_df = df.groupBy(*group_cols, count_col).agg(count("*").alias("_rows"))
    descending_window = Window.partitionBy(*group_cols).orderBy(desc(count_col))
    rank = F.sum("_rows").over(descending_window) - col("_rows") + 1
    ranks_df = histogram_df.select(*group_cols, count_col, rank.alias(name))
    return lookup(df, ranks_df, [*group_cols, count_col], match_nulls=True)


def cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, including null.

    `frequency` is the number of rows with the value, `reached` the cumulative count of non-null
    values, and `population` the group's total non-null count. Intended for low-cardinality values
    such as whole minutes.
    """
    histogram_df = df.groupBy(*group_cols, value_col).agg(count("*").alias("frequency"))
    non_null_count = when(col(value_col).isNotNull(), col("frequency")).otherwise(0)
    group_window = Window.partitionBy(*group_cols)
    return histogram_df.withColumns(
        {
            "reached": F.sum(non_null_count).over(group_window.orderBy(value_col)),
            "population": F.sum(non_null_count).over(group_window),
        }
    )


def nearest_rank_percentiles(
    value_col: str, percentiles: Mapping[str, int]
) -> list[Column]:
    """Build aggregates that select the value at rank ceil(p * n / 100) of a cumulative histogram."""
    return [
        F.min(
            when(col("reached") * 100 >= col("population") * p, col(value_col))
        ).alias(name)
        for name, p in percentiles.items()
    ]
