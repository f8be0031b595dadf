"""Convert new row versions into signed changelog rows, so sums can be maintained incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bookmart.functions.names import quote_identifiers, quoted
from bookmart.operators.latest import tie_break_columns


def corrections(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes to the latest row per key when `incoming_df` is merged into `existing_df`.

    For each key with a new latest row, emit that row with `sign` 1 and the row it supersedes, if
    any, with `sign` -1. Stale and duplicate versions emit nothing. For streaming inputs, the result
    is an aggregation to be read in update mode, and each row with `sign` 1 must be added to
    `existing_df` in the very next micro-batch.
    """
    select_exprs = [
        *map(quoted, keys),
        f"struct({quote_identifiers(tie_break_columns(existing_df.columns, keys))}) AS _row",
    ]
    flagged_existing_df = existing_df.selectExpr(*select_exprs, "true AS _was_known")
    latest_df = (
        flagged_existing_df.union(incoming_df.selectExpr(*select_exprs, "false"))
        .groupBy(*keys)
        .agg(
            expr("max(if(_was_known, _row, NULL)) AS _old"),
            expr("max(if(_was_known, NULL, _row)) AS _new"),
        )
    )
    return (
        latest_df.where("_old IS NULL OR _new > _old")
        .selectExpr(*map(quoted, keys), "stack(2, _old, -1, _new, 1) AS (_row, sign)")
        .where("_row IS NOT NULL")
        .select(*keys, "_row.*", "sign")
    )


def to_insert_corrections(df: DataFrame) -> DataFrame:
    """Represent every row as an insert, i.e. a correction with `sign` 1."""
    return df.selectExpr("*", "1 AS sign")
