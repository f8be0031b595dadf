"""Joins that let Spark split skewed keys across tasks.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
a shuffle made for that join. A side that was just aggregated by the join key keeps its partitioning
and skips that shuffle, which silently disables skew handling. That is common here, since dimensions
are deduplicated by id. Null-safe equality hashes the keys differently, which forces a shuffle on
both sides. Spark still broadcasts a table that it knows to be small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bookmart.functions.names import quoted
from bookmart.functions.predicates import all_of, all_not_null


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    how: str = "left",
    where: str = "true",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` to the non-key columns of `table`, which should have few rows per key.

    `where` is an additional join condition. Null keys never match unless `match_nulls` is set.
    """
    right_key_aliases = {key: f"_their_{key}" for key in keys}
    if not match_nulls:
        table = table.where(all_not_null(*keys))
    key_conditions = [
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_key_aliases.items()
    ]
    joined_df = rows.join(
        table.withColumnsRenamed(right_key_aliases),
        all_of([*key_conditions, where]),
        how,
    )
    return joined_df.drop(*right_key_aliases.values())


def semi_join(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Return the rows whose key exists in `others`. Either side may be skewed."""
    return lookup(
        rows, others.select(*keys).distinct(), keys, how="semi", match_nulls=match_nulls
    )


def unmatched(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Return the rows whose key is not in `others` (anti join). Either side may be skewed."""
    return lookup(
        rows, others.select(*keys).distinct(), keys, how="anti", match_nulls=match_nulls
    )


def fan_out(rows: DataFrame, details_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `rows`, aggregated by `keys`, to `details_df`, which may have many rows per key.

    Spark never splits the right side of a left join, so this unions an inner join, which it can
    split, with an anti join. Both reuse the same shuffle of the aggregate.
    """
    matched_df = lookup(
        details_df.where(all_not_null(*keys)), rows, keys, how="inner", match_nulls=True
    )
    return unmatched(rows, details_df, keys).unionByName(
        matched_df, allowMissingColumns=True
    )
