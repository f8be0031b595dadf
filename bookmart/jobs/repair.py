"""Enforce unique, non-null keys in raw tables. Removed rows go to `<warehouse>/archive/<table>/`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from bookmart.functions.names import quote_identifiers
from bookmart.functions.predicates import all_not_null
from bookmart.operators.joins import lookup, semi_join, unmatched
from bookmart.operators.latest import latest_per_key
from bookmart.plans import staging
from bookmart.schemas import RAW_KEYS
from bookmart.scratch import workspace
from bookmart.sources.warehouse import Warehouse


def repair_keys(warehouse: Warehouse, table: str) -> DataFrame:
    """Deduplicate the table by key and return the archived rows with their removal `reason`.

    Keeps the row that staging would select, so staging output does not change. The reason is
    `repeat` for exact duplicates of that row, `superseded` for other rows with the same key, and
    `null_key` for rows with a null key column. The archive is written before the table is
    modified, and a table with no rows to remove is left unchanged.
    """
    base = warehouse.require(table)
    keys = list(RAW_KEYS[table])
    df = warehouse.read(base)
    columns = base.schema.names
    keyed_df = df.where(all_not_null(*keys))
    row_struct = f"struct({quote_identifiers(columns)})"
    with workspace(warehouse.spark) as store:
        duplicate_keys_df = store(
            keyed_df.groupBy(*keys).count().where("count > 1").select(*keys)
        )
        with_row_id_df = semi_join(keyed_df, duplicate_keys_df, keys).withColumn(
            "_row", monotonically_increasing_id()
        )
        duplicates_df = store(with_row_id_df)
        candidates_df = duplicates_df.withColumn(
            "_cleaned", staging.cleaned_row_struct(df, table)
        )
        latest_df = store(
            latest_per_key(candidates_df, keys, ["updated_at", "_cleaned"]).drop(
                "_cleaned"
            )
        )

        retained_df = latest_df.selectExpr(
            *keys, "_row AS _kept_row", f"{row_struct} AS _kept"
        )
        reason_expr = f"if({row_struct} = _kept, 'repeat', 'superseded') AS reason"
        dropped_df = (
            lookup(duplicates_df, retained_df, keys)
            .where("_row != _kept_row")
            .selectExpr(*columns, reason_expr)
        )
        null_key_df = df.where(~all_not_null(*keys)).selectExpr(
            "*", "'null_key' AS reason"
        )
        archived_df = warehouse.keep(
            f"archive/{table}/{base.number:08d}", dropped_df.union(null_key_df)
        )
        if not archived_df.isEmpty():
            repaired_df = unmatched(keyed_df, duplicate_keys_df, keys).union(
                latest_df.select(*columns)
            )
            warehouse.change(base, repaired_df, base.paths)
    return archived_df
