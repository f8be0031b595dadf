"""Preview what the conditional upsert in `operators.merge` would do with each row of a batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, expr

from bookmart.functions.names import quoted
from bookmart.operators.joins import lookup, semi_join
from bookmart.operators.timeline import Timeline, running_max, total

_ACTION_SQL = """
    CASE WHEN _all_rows IS NULL THEN 'insert'
         WHEN would_update > 0 THEN 'update'
         WHEN _at IS NULL OR _oldest IS NULL THEN 'blocked'
         ELSE 'stale'
    END
"""
# Any change ordered after an update is also an update. An earlier change is an update only if its
# version is at least the oldest target version.
_HAS_CONFLICT_SQL = "_changes_before + 1 < _changes OR _change_before >= _oldest"


def dry_run(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    sequence_col: str,
) -> DataFrame:
    """Evaluate each batch row, identified by `sequence_col`, independently against the target.

    `stored_rows` counts the target rows with the same key and `would_update` those it would replace.
    `action` is insert, update, stale (the target rows are newer) or blocked (a version is null).
    `is_conflict` flags updates that compete with another update. Both sides may be skewed on the
    same key, so they are unioned into one timeline and matches are counted with a running sum
    instead of a many-to-many join.
    """
    event_version = col(version_col).alias("_at")
    matched_df = semi_join(target_df, batch_df, keys)
    version_counts_df = matched_df.groupBy(*keys, event_version).agg(
        expr("count(*) AS _stored")
    )
    events_df = batch_df.select(*keys, event_version, sequence_col).unionByName(
        version_counts_df, allowMissingColumns=True
    )
    timeline = Timeline.of(events_df, keys, ["_at", asc_nulls_first(sequence_col)])

    change_time_sql = "if(_stored IS NULL, _at, NULL)"
    key_stats_df = timeline.rows.groupBy(*keys).agg(
        expr("sum(_stored) AS _all_rows"),
        expr(f"count({change_time_sql}) AS _changes"),
        expr("min(if(_stored IS NULL, NULL, _at)) AS _oldest"),
    )
    changes_df = timeline.with_earlier(
        would_update=total("if(_at IS NULL, NULL, _stored)"),
        _changes_before=total(f"int({change_time_sql} IS NOT NULL)"),
        _change_before=running_max(change_time_sql),
    ).rows.where("_stored IS NULL")
    return lookup(changes_df, key_stats_df.where("_all_rows > 0"), keys).selectExpr(
        *map(quoted, [sequence_col, *keys]),
        "zeroifnull(_all_rows) AS stored_rows",
        "would_update",
        f"{_ACTION_SQL} AS action",
        f"coalesce(would_update > 0 AND ({_HAS_CONFLICT_SQL}), false) AS is_conflict",
    )
