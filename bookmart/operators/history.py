"""SCD Type 2 history: one row per version, valid over the interval [`valid_from`, `valid_to`)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from bookmart.functions.names import quoted
from bookmart.functions.predicates import all_not_null
from bookmart.operators.latest import latest_per_key
from bookmart.operators.timeline import Timeline, running_min
from bookmart.scratch import Materializer, materialize


def apply_scd2_extracts(
    history_df: DataFrame | None,
    extracts_df: DataFrame,
    key: str,
    version: str,
    run: str,
) -> DataFrame:
    """Create or extend an SCD Type 2 history from the extracts of one or more numbered runs.

    Each run is deduplicated to its latest row per key. That row opens a new version, and closes the
    current one, only if its version timestamp is later than all previous ones. Keys missing from a
    run stay open, and rows with a null key or version are skipped. Deduplication leaves one row per
    key and run, so the window stays small even for a hot key.
    """
    data_cols = [quoted(name) for name in extracts_df.columns if name != run]
    candidates_df = latest_per_key(
        extracts_df.where(all_not_null(key, version)), [key, run], [version]
    )
    if history_df is not None:
        current_df = history_df.where("valid_to IS NULL").selectExpr(*data_cols)
        candidates_df = candidates_df.unionByName(current_df, allowMissingColumns=True)

    key, version, run = map(quoted, [key, version, run])
    run_window = f"PARTITION BY {key} ORDER BY {run} NULLS FIRST"
    preceding_window = f"{run_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    versions_df = (
        candidates_df.selectExpr(
            "*", f"max({version}) OVER ({preceding_window}) AS _newest_before"
        )
        .where(f"_newest_before IS NULL OR {version} > _newest_before")
        .selectExpr(
            *data_cols,
            f"{version} AS valid_from",
            f"lead({version}) OVER ({run_window}) AS valid_to",
            f"md5(concat_ws('|', {key}, string({version}))) AS version_id",
        )
    )
    if history_df is None:
        return versions_df
    return versions_df.unionByName(history_df.where("valid_to IS NOT NULL"))


def set_valid_to(
    versions_df: DataFrame, key: str, store: Materializer = materialize
) -> DataFrame:
    """Set `valid_to` to the key's next `valid_from`, for any number of versions per key."""
    descending_timeline = Timeline.of(versions_df, [key], [desc("valid_from")], store)
    return descending_timeline.with_earlier(valid_to=running_min("valid_from")).rows
