"""Single-pass aggregation at multiple levels of granularity using grouping sets."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

from bookmart.functions.names import quoted
from bookmart.functions.predicates import all_of


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by each named grouping set. `level_name` distinguishes subtotals from real nulls."""
    group_cols = list(dict.fromkeys(chain.from_iterable(grouping_sets.values())))

    def is_grouped_by(cols: Sequence[str]) -> Column:
        return all_of(
            f"grouping({quoted(name)}) = {int(name not in cols)}" for name in group_cols
        )

    level_name = coalesce(
        *[when(is_grouped_by(cols), name) for name, cols in grouping_sets.items()]
    )
    grouped = df.groupingSets(list(grouping_sets.values()), *group_cols)
    return grouped.agg(level_name.alias("level_name"), *aggregates)
