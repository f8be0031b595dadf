"""Conditional upsert built from DataFrame operations, since plain Parquet has no MERGE statement.

Merge semantics:

- Rows match if all key columns are equal. A null key never matches, so its row is inserted.
- A target row is updated from the latest batch row for its key if that row's version is equal or
  later. A null version on either side blocks the update. Without a version column, matched rows
  are always updated.
- Only the batch's columns are set. The others keep their value, or are null in inserted rows.
- Nothing is deleted, and existing duplicates in the target are preserved.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from bookmart.functions.names import quote_identifiers, quoted
from bookmart.functions.predicates import all_not_null
from bookmart.operators.joins import lookup, semi_join
from bookmart.operators.latest import latest_per_key

# Columns added by `ChangeSet.against`. Both are null for rows to be inserted.
UPDATED_ROWS = "_updated_rows"
UPDATED_PARTITIONS = "_updated_places"
# Columns added by `backlog_row_history`.
ADDED_IN_BATCH = "_added_in"
REPLACED_IN_BATCH = "_replaced_in"


@dataclass(frozen=True)
class ChangeSet:
    """A batch's candidate changes: at most one update per key, and rows to insert for new keys.

    `offers` holds the candidates, with the batch's persisted columns and the flags `_updates` and
    `_inserts`.
    """

    batch: DataFrame
    offers: DataFrame
    keys: Sequence[str]
    version: str | None

    def against(self, target_df: DataFrame, partition_col: str) -> DataFrame:
        """Return the changes that apply to the target, matching only on its keys and versions.

        Each update includes the number of target rows it affects and their distinct values of
        `partition_col`, which need not be an actual partition column. The batch is aggregated to
        one row per key before it is joined to the target, as is the target before it is joined to
        the candidates. This avoids a many-to-many join when both sides are skewed on the same key.
        """
        rank_sql = _version_rank_sql(self.version)
        max_versions_df = self.batch.groupBy(*self.keys).agg(
            expr(f"max({rank_sql}) AS _offered")
        )
        should_update = f"_offered >= {rank_sql}" if self._values() else "false"
        match_stats_df = (
            lookup(target_df, max_versions_df, self.keys, how="inner")
            .groupBy(*self.keys)
            .agg(
                expr(f"count_if({should_update}) AS {UPDATED_ROWS}"),
                expr(
                    f"collect_set(if({should_update}, {quoted(partition_col)}, NULL)) AS {UPDATED_PARTITIONS}"
                ),
            )
        )
        should_apply = (
            f"if({UPDATED_ROWS} IS NULL, _inserts, _updates AND {UPDATED_ROWS} > 0)"
        )
        return (
            lookup(self.offers, match_stats_df, self.keys)
            .where(should_apply)
            .drop("_updates", "_inserts")
        )

    def insertions(self) -> DataFrame:
        """Return the rows to insert when the target is empty."""
        return self.offers.where("_inserts").drop("_updates", "_inserts")

    def update(self, target_df: DataFrame, updates: DataFrame) -> DataFrame:
        """Apply `updates`, which has one row per key, to the target rows."""
        rank_sql = _version_rank_sql(self.version)
        value_cols = list(map(quoted, self._values()))
        source_df = updates.selectExpr(
            *map(quoted, self.keys),
            f"{rank_sql} AS _offered",
            f"struct({', '.join(value_cols)}) AS _new",
        )
        merge_exprs = [
            (
                f"if(_offered >= {rank_sql}, _new.{name}, {name}) AS {name}"
                if name in value_cols
                else name
            )
            for name in map(quoted, target_df.columns)
        ]
        return lookup(target_df, source_df, self.keys).selectExpr(*merge_exprs)

    def _values(self) -> list[str]:
        return [
            name
            for name in self.offers.columns
            if name not in (*self.keys, "_updates", "_inserts")
        ]


def align_to_schema(
    batch_df: DataFrame, schema: StructType, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Rename, reorder and cast a batch's columns to `schema`, matching names case-insensitively.

    Missing columns are allowed. Unknown columns are rejected unless listed in `extra_cols`.
    """
    canonical_names = {name.lower(): name for name in [*schema.names, *extra_cols]}
    batch_cols = [name.lower() for name in batch_df.columns]
    if len(set(batch_cols)) < len(batch_cols):
        raise ValueError(f"The batch names a column twice: {batch_df.columns}")
    if unknown_cols := [name for name in batch_cols if name not in canonical_names]:
        raise ValueError(f"The table has no column named {', '.join(unknown_cols)}")
    renamed_df = batch_df.toDF(*[canonical_names[name] for name in batch_cols])
    casts = {
        field.name: col(field.name).cast(schema[field.name].dataType)
        for field in renamed_df.schema
        if field.name not in extra_cols
        and field.dataType != schema[field.name].dataType
    }
    ordered_cols = [
        quoted(name)
        for lower_name, name in canonical_names.items()
        if lower_name in batch_cols
    ]
    return renamed_df.withColumns(casts).selectExpr(*ordered_cols)


def build_batch_changes(
    batch_df: DataFrame,
    keys: Sequence[str],
    version_col: str | None,
    sequence_cols: Sequence[str] = (),
    keep_duplicates: bool = False,
) -> ChangeSet:
    """Build the change set for a single batch.

    `sequence_cols` break ties on the version and are not persisted. A new key with several rows
    is deduplicated to its latest row before insertion, unless `keep_duplicates` is set.
    """
    has_key = all_not_null(*keys)
    order_by = [version_col, *sequence_cols] if version_col else sequence_cols
    latest_df = latest_per_key(batch_df.where(has_key), keys, order_by)
    insert_only_df = batch_df if keep_duplicates else batch_df.where(~has_key)
    changes_df = _with_merge_flags(
        latest_df, updates=True, inserts=not keep_duplicates
    ).unionByName(_with_merge_flags(insert_only_df))
    return ChangeSet(batch_df, changes_df.drop(*sequence_cols), keys, version_col)


def build_backlog_changes(
    batches_df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    batch_col: str,
    sequence_cols: Sequence[str] = (),
) -> ChangeSet:
    """Build one change set equivalent to merging the numbered batches in order.

    The version check makes the result independent of intermediate states: each key ends at its
    highest version, and later batches win ties. The only exception is a key whose first batch
    inserts it with a null version, because that row can never be updated.
    """
    has_key = all_not_null(*keys)
    value_cols = [
        name
        for name in batches_df.columns
        if name not in (*keys, batch_col, *sequence_cols)
    ]
    keyed_df = batches_df.where(has_key).selectExpr(
        "*",
        f"struct({quote_identifiers(value_cols)}) AS _row",
        f"-bigint({quoted(batch_col)}) AS _earliness",
        f"{quoted(version_col)} IS NULL AS _undated",
    )
    latest_sort_key = (
        f"struct({quote_identifiers([version_col, batch_col, *sequence_cols, '_row'])})"
    )
    earliest_sort_key = (
        f"struct({quote_identifiers(['_earliness', *sequence_cols, '_row'])})"
    )
    candidates_df = keyed_df.groupBy(*keys).agg(
        expr(f"max({latest_sort_key})._row AS _last"),
        expr(f"max(if(_undated, {earliest_sort_key}, NULL)) AS _first_undated"),
        expr("max(if(_undated, NULL, _earliness)) AS _first_dated"),
    )
    is_first_version_null = (
        "coalesce(_first_undated._earliness > _first_dated, _first_dated IS NULL)"
    )
    # For such a key, use the latest row for updates and the first null-version row for inserts.
    changes_sql = f"""
        if({is_first_version_null},
           array(struct(_last AS _row, true, false), struct(_first_undated._row, false, true)),
           array(struct(_last AS _row, true, true)))
    """
    changes_df = (
        candidates_df.selectExpr(
            *map(quoted, keys), f"inline({changes_sql}) AS (_row, _updates, _inserts)"
        )
        .select(*keys, "_row.*", "_updates", "_inserts")
        .unionByName(
            _with_merge_flags(
                batches_df.where(~has_key).drop(batch_col, *sequence_cols)
            )
        )
    )
    return ChangeSet(batches_df, changes_df, keys, version_col)


def backlog_row_history(
    target_df: DataFrame,
    batches_df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    batch_col: str,
    sequence_cols: Sequence[str] = (),
) -> DataFrame:
    """Return every row the target holds at any point while numbered batches are merged in order.

    `ADDED_IN_BATCH` is the batch that writes the row, or null if it was already in the target.
    `REPLACED_IN_BATCH` is the batch that overwrites it, or null if none does. A batch row that
    overwrites several target rows is listed once. Windows and collected arrays hold at most one
    row per batch.
    """
    has_key = all_not_null(*keys)
    latest_df = latest_per_key(
        batches_df.where(has_key), [*keys, batch_col], [version_col, *sequence_cols]
    )
    version_col = quoted(version_col)
    batch_col = quoted(batch_col)
    target_cols = list(map(quoted, target_df.columns))
    min_versions_df = target_df.groupBy(*keys).agg(
        expr(f"struct(min({version_col}) AS version) AS _oldest")
    )

    window = f"PARTITION BY {quote_identifiers(keys)} ORDER BY {batch_col}"
    is_insert = f"_oldest IS NULL AND row_number() OVER ({window}) = 1"
    initial_version = (
        f"if(_oldest IS NULL, first({version_col}) OVER ({window}), _oldest.version)"
    )
    is_update = f"{version_col} >= {initial_version} AND {version_col} = max({version_col}) OVER ({window})"
    added_df = (
        latest_df.join(min_versions_df, list(keys), "left")
        .selectExpr("*", f"{is_insert} OR {is_update} AS _enters")
        .where("_enters")
        .selectExpr(
            *target_cols,
            f"{batch_col} AS {ADDED_IN_BATCH}",
            f"lead({batch_col}) OVER ({window}) AS {REPLACED_IN_BATCH}",
        )
    )
    change_struct = f"struct({ADDED_IN_BATCH} AS batch, {version_col} AS version)"
    change_log_df = added_df.groupBy(*keys).agg(
        expr(f"collect_list({change_struct}) AS _steps")
    )
    replacing_batch = expr(
        f"array_min(filter(_steps, step -> step.version >= {version_col}).batch)"
    )
    existing_df = (
        lookup(target_df, change_log_df, keys)
        .withColumn(REPLACED_IN_BATCH, replacing_batch)
        .drop("_steps")
    )
    null_key_df = batches_df.where(~has_key).selectExpr(
        *target_cols, f"{batch_col} AS {ADDED_IN_BATCH}"
    )
    return added_df.unionByName(existing_df, True).unionByName(null_key_df, True)


def find_ambiguous_keys(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_col: str | None,
) -> DataFrame:
    """Return the keys where several batch rows could update one target row, with their `count`."""
    rank_sql = _version_rank_sql(version_col)
    min_versions_df = (
        semi_join(target_df, batch_df, keys)
        .groupBy(*keys)
        .agg(expr(f"min({rank_sql}) AS _oldest"))
    )
    candidates_df = lookup(
        batch_df, min_versions_df, keys, how="semi", where=f"{rank_sql} >= _oldest"
    )
    return candidates_df.groupBy(*keys).count().where("count > 1")


def _version_rank_sql(version_col: str | None) -> str:
    """Return the SQL the version check compares. Without a version, a constant that always passes."""
    return quoted(version_col) if version_col else "0"


def _with_merge_flags(
    df: DataFrame, updates: bool = False, inserts: bool = True
) -> DataFrame:
    return df.selectExpr("*", f"{updates} AS _updates", f"{inserts} AS _inserts")
