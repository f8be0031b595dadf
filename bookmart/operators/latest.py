"""Deterministic deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bookmart.functions.names import quote_identifiers, quoted
from bookmart.operators.sieve import BloomFilter
from bookmart.scratch import Materializer


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("updated_at",),
    store: Materializer | None = None,
) -> DataFrame:
    """Return each key's latest row by `order_by`, breaking ties on all other columns, nulls lowest.

    Null is treated as a regular key, and each output row is a complete input row. Hot keys are
    safe: Spark plans the `row_number() = 1` filter as a partial limit before the shuffle, so each
    task emits one row per key. For a stream, the result is an aggregate to read in update mode.

    With a `store`, duplicate keys are deduplicated eagerly and the other rows skip the shuffle. This
    scans the input three times, and suits a persisted table in which most keys are unique.
    """
    sort_cols = tie_break_columns(df.columns, keys, order_by)
    if not sort_cols:
        return df.distinct()
    if df.isStreaming:
        latest_df = df.groupBy(*keys).agg(
            expr(f"max(struct({quote_identifiers(sort_cols)})) AS _winner")
        )
        return latest_df.select(*keys, "_winner.*").select(*df.columns)
    if store:
        possible_duplicates_df, unique_df = BloomFilter.of_repeats(
            df, keys, store
        ).split(df)
        return unique_df.unionByName(
            store(latest_per_key(possible_duplicates_df, keys, order_by))
        )

    # Spark's sort prefix is the first eight bytes of the first column, which ids often share.
    # Leading with a hash avoids most full row comparisons.
    order_sql = ", ".join(f"{quoted(name)} DESC NULLS LAST" for name in sort_cols)
    window = f"PARTITION BY _hash, {quote_identifiers(keys)} ORDER BY {order_sql}"
    return (
        df.selectExpr("*", f"xxhash64({quote_identifiers(keys)}) AS _hash")
        .selectExpr("*", f"row_number() OVER ({window}) AS _place")
        .where("_place = 1")
        .drop("_hash", "_place")
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Use update mode.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregate combines them
    before the shuffle. `current_timestamp()` is constant within a micro-batch, even on retry.
    """
    timestamped_df = stream_df.selectExpr("*", "current_timestamp() AS _increment")
    distinct_df = timestamped_df.groupBy(*stream_df.columns).agg(
        expr("min(_increment) = max(_increment) AS _new")
    )
    return distinct_df.where("_new").drop("_new")


def tie_break_columns(
    columns: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str] = ("updated_at",),
) -> list[str]:
    """Return the columns used to rank rows with the same key, in order of precedence."""
    return [name for name in dict.fromkeys([*order_by, *columns]) if name not in keys]
