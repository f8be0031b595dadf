"""Upsert batches into stored tables, rewriting only the affected partitions."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from bookmart.functions.names import quoted
from bookmart.operators import merge
from bookmart.operators.joins import semi_join
from bookmart.operators.merge import UPDATED_PARTITIONS, UPDATED_ROWS
from bookmart.operators.sieve import BloomFilter
from bookmart.scratch import materialize, workspace
from bookmart.sources.frames import empty_frame
from bookmart.sources.warehouse import (
    PARTITION_COLUMN,
    IdempotencyToken,
    TableVersion,
    Warehouse,
)

# Updates up to this in-memory size are broadcast to avoid shuffling the target table.
BROADCAST_BYTES = 128 * 2**20
# For tables of at least this size, Bloom filtering the keys is cheaper than shuffling them all.
SIEVE_BYTES = 32 * 2**20

_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct", "variant")

log = logging.getLogger(__name__)


class AmbiguousMergeError(ValueError):
    """Raised by a strict upsert when multiple batch rows could update the same target row."""


class MergeCounts(NamedTuple):
    inserted: int = 0
    updated: int = 0


class BatchResult(NamedTuple):
    """Result of one batch. If rejected, `conflicts` holds each ambiguous key and its row `count`."""

    batch: int
    counts: MergeCounts
    conflicts: DataFrame | None = None


class _MergeStats(NamedTuple):
    counts: MergeCounts
    partitions: set[str]
    update_bytes: int


def upsert(
    warehouse: Warehouse,
    table: str,
    batch: DataFrame | None,
    keys: Sequence[str],
    *,
    version: str | None = "updated_at",
    sequence: Sequence[str] = (),
    keep_repeats: bool = False,
    strict: bool = False,
    receipt: IdempotencyToken | None = None,
) -> MergeCounts:
    """Upsert a batch using the merge semantics of `bookmart.operators.merge`.

    The batch may omit table columns, including the version column, and column names are matched
    case-insensitively. If multiple batch rows could update the same target row, the one that sorts
    highest is used, or `AmbiguousMergeError` is raised if `strict` is set. See
    `merge.build_batch_changes` for `sequence` and `keep_repeats`. The batch is evaluated more than
    once, so materialize it first if it is expensive to compute.
    """
    if batch is None:
        return MergeCounts()
    batch = merge.align_to_schema(batch, warehouse.require(table).schema, sequence)
    columns_by_lowercase = {name.lower(): name for name in batch.columns}
    if missing := [key for key in keys if key.lower() not in columns_by_lowercase]:
        raise ValueError(f"The batch lacks the key {', '.join(missing)}")
    keys = [columns_by_lowercase[key.lower()] for key in keys]
    version = columns_by_lowercase.get(version.lower()) if version else None
    if strict and len(batch.columns) > len(keys) + len(sequence):
        conflict = merge.find_ambiguous_keys(
            warehouse.read(table), batch, keys, version
        ).first()
        if conflict:
            raise AmbiguousMergeError(
                f"Several rows would update {conflict.asDict()} in {table}"
            )
    changes = merge.build_batch_changes(batch, keys, version, sequence, keep_repeats)
    return _apply_changes(warehouse, table, changes, receipt)


def upsert_backlog(
    warehouse: Warehouse,
    table: str,
    batches_df: DataFrame,
    keys: Sequence[str],
    *,
    batch: str,
    version: str = "updated_at",
    sequence: Sequence[str] = (),
    receipt: IdempotencyToken | None = None,
) -> MergeCounts:
    """Upsert batches numbered by the `batch` column in a single pass, as if applied in order."""
    batches_df = merge.align_to_schema(
        batches_df, warehouse.require(table).schema, [batch, *sequence]
    )
    changes = merge.build_backlog_changes(batches_df, keys, version, batch, sequence)
    return _apply_changes(warehouse, table, changes, receipt)


def upsert_batches_strict(
    warehouse: Warehouse,
    table: str,
    batches_df: DataFrame,
    keys: Sequence[str],
    *,
    batch: str,
    version: str = "updated_at",
) -> list[BatchResult]:
    """Upsert numbered batches in order, rejecting in full any batch with an ambiguous update.

    An accepted batch inserts all rows with a new key, including duplicates. Conflict detection
    uses only the target keys present in the backlog, which are re-read only after a batch has
    been applied.
    """
    batch_numbers = sorted(
        batch_number
        for (batch_number,) in batches_df.select(batch).distinct().collect()
    )
    results, target_keys_df = [], None
    with workspace(warehouse.spark) as store:
        batches_df = store(batches_df, partition_by=batch)
        for batch_number in batch_numbers:
            if target_keys_df is None:
                target_keys_df = store(
                    semi_join(
                        warehouse.read(table).select(*keys, version), batches_df, keys
                    )
                )
            batch_df = batches_df.where(col(batch) == batch_number).drop(batch)
            conflicts_df = materialize(
                merge.find_ambiguous_keys(target_keys_df, batch_df, keys, version)
            )
            if conflict_count := conflicts_df.count():
                log.warning(
                    "Batch %s is refused for %d keys of %s",
                    batch_number,
                    conflict_count,
                    table,
                )
                results.append(BatchResult(batch_number, MergeCounts(), conflicts_df))
            else:
                counts = upsert(
                    warehouse, table, batch_df, keys, version=version, keep_repeats=True
                )
                results.append(BatchResult(batch_number, counts))
                target_keys_df = None
    return results


def _apply_changes(
    warehouse: Warehouse,
    table: str,
    changes: merge.ChangeSet,
    receipt: IdempotencyToken | None,
) -> MergeCounts:
    """Apply the changes and commit the table. Nothing is committed if no change takes effect.

    A single scan of the key and version columns finds both the partitions to rewrite and the new
    keys. The remaining columns are read only from those partitions.
    """
    base = warehouse.require(table)
    if base.has(receipt):
        return MergeCounts()
    if not base.paths:
        return _write_initial_rows(warehouse, base, changes.insertions(), receipt)
    with workspace(warehouse.spark) as store:
        target_df = warehouse.read(base).select("*", base.layout.partition())
        if sum(map(warehouse.files.size, base.paths)) >= SIEVE_BYTES:
            target_df, _ = BloomFilter.of(changes.batch, changes.keys, store).split(
                target_df
            )
        effective_changes_df = store(changes.against(target_df, PARTITION_COLUMN))
        counts, partitions, update_bytes = _collect_merge_stats(
            effective_changes_df, base
        )
        if any(counts):
            updates_df = effective_changes_df.where(f"{UPDATED_ROWS} > 0")
            inserts_df = effective_changes_df.where(f"{UPDATED_ROWS} IS NULL").drop(
                UPDATED_ROWS, UPDATED_PARTITIONS
            )
            folders = base.folders(partitions)
            existing_df = warehouse.read(base, folders)
            if update_bytes <= BROADCAST_BYTES:
                rows = changes.update(existing_df, broadcast(updates_df))
            else:
                candidates_df, unchanged_df = BloomFilter.of(
                    updates_df, changes.keys, store
                ).split(existing_df)
                rows = unchanged_df.unionByName(
                    changes.update(candidates_df, updates_df)
                )
            merged_df = rows.unionByName(inserts_df, allowMissingColumns=True)
            warehouse.change(base, merged_df, folders, receipt)
    return counts


def _write_initial_rows(
    warehouse: Warehouse,
    base: TableVersion,
    rows: DataFrame,
    receipt: IdempotencyToken | None,
) -> MergeCounts:
    """Write rows to an empty table. With no existing keys to match, they need no materialization."""
    if inserted := rows.count():
        empty_df = empty_frame(warehouse.spark, base.schema)
        warehouse.change(
            base, rows.unionByName(empty_df, allowMissingColumns=True), (), receipt
        )
    return MergeCounts(inserted)


def _collect_merge_stats(
    effective_changes_df: DataFrame, base: TableVersion
) -> _MergeStats:
    """Compute the merge counts, the affected partitions and the estimated size of the updates.

    Collects one row to the driver for each partition that gains a row or has one updated.
    """
    size_exprs = [
        (
            f"8L + zeroifnull(octet_length(string({quoted(field.name)})))"
            if field.dataType.typeName() in _VARIABLE_WIDTH_TYPES
            and field.name != UPDATED_PARTITIONS
            else "8L"
        )
        for field in effective_changes_df.schema
    ]
    empty_df = empty_frame(effective_changes_df.sparkSession, base.schema)
    partitions_expr = (
        f"concat(array({PARTITION_COLUMN}), coalesce({UPDATED_PARTITIONS}, array()))"
    )
    partition_stats = (
        effective_changes_df.unionByName(empty_df, allowMissingColumns=True)
        .select("*", base.layout.partition())
        .selectExpr("*", f"posexplode({partitions_expr}) AS (_nth, _place)")
        .groupBy("_place")
        .agg(
            expr(f"count_if({UPDATED_ROWS} IS NULL)"),
            expr(f"sum(if(_nth = 1, {UPDATED_ROWS}, 0))"),
            expr(f"sum(if(_nth = 1, {' + '.join(size_exprs)}, 0))"),
        )
        .collect()
    )
    inserted, updated, update_bytes = (
        sum(row[index] for row in partition_stats) for index in (1, 2, 3)
    )
    return _MergeStats(
        MergeCounts(inserted, updated),
        {row[0] for row in partition_stats},
        update_bytes,
    )
