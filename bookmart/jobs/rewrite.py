"""Merge incoming rows into a stored table by rewriting the affected partitions."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bookmart.functions.names import quoted
from bookmart.scratch import workspace
from bookmart.sources.warehouse import TableLayout, IdempotencyToken, Warehouse


def merge_partitions(
    warehouse: Warehouse,
    table: str,
    incoming_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    receipt: IdempotencyToken | None = None,
    also: Collection[str] = (),
) -> None:
    """Overwrite the affected partitions with `merge_fn(existing_df, incoming_df)`.

    A row's partition must be determined by its merge keys. Partitions listed in `also` are
    rewritten even if they have no incoming rows.
    """
    base = warehouse.require(table)
    if base.has(receipt):
        return
    with workspace(warehouse.spark) as store:
        incoming_df = store(incoming_df)
        partitions = incoming_df.select(base.layout.partition()).distinct().collect()
        folders = base.folders({*also, *(name for (name,) in partitions)})
        warehouse.change(
            base, merge_fn(warehouse.read(base, folders), incoming_df), folders, receipt
        )


def add_totals(
    warehouse: Warehouse,
    table: str,
    deltas_df: DataFrame,
    keys: Sequence[str],
    receipt: IdempotencyToken | None = None,
    layout: TableLayout = TableLayout(),
) -> None:
    """Add signed deltas to an aggregate table, creating it if needed.

    Keys whose totals all reach 0 are deleted.
    """
    measure_columns = [quoted(name) for name in deltas_df.columns if name not in keys]

    def merge_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(incoming_df).groupBy(*keys)
        totals_df = grouped.agg(
            *[expr(f"sum({name}) AS {name}") for name in measure_columns]
        )
        return totals_df.where(" OR ".join(f"{name} != 0" for name in measure_columns))

    warehouse.create(table, deltas_df.schema, layout=layout)
    merge_partitions(warehouse, table, deltas_df, merge_totals, receipt)
