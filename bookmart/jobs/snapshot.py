"""Maintain worker history (SCD Type 2) in the `workers_snapshot` table.

Each run reads and rewrites only the open versions. The versions it closes are appended once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bookmart.plans import marts
from bookmart.scratch import workspace
from bookmart.sources.warehouse import TableLayout, Warehouse

TABLE = "workers_snapshot"

_LAYOUT = TableLayout("if(valid_to IS NULL, 'open', 'closed')")


def snapshot_workers(warehouse: Warehouse) -> None:
    """Snapshot the current state of `raw_workers`. This operation is idempotent."""
    apply_extracts(
        warehouse, warehouse.read("raw_workers").withColumn("run_no", lit(1))
    )


def apply_extracts(warehouse: Warehouse, extracts_df: DataFrame) -> None:
    """Merge all runs in `extracts_df` into the snapshot in one commit, creating it if needed."""
    base = warehouse.version(TABLE)
    if not base.number:
        warehouse.publish(TABLE, marts.workers_snapshot(extracts_df), _LAYOUT)
        return
    folders = base.folders(["open"])
    warehouse.change(
        base,
        marts.workers_snapshot(extracts_df, warehouse.read(base, folders)),
        folders,
    )


def apply_extracts_per_run(warehouse: Warehouse, extracts_df: DataFrame) -> None:
    """Like `apply_extracts`, but commit after each run so that a failure loses at most one run."""
    with workspace(warehouse.spark) as store:
        extracts_df = store(extracts_df, partition_by="run_no")
        run_numbers = sorted(
            run_no for (run_no,) in extracts_df.select("run_no").distinct().collect()
        )
        for run_df in [
            extracts_df.where(col("run_no") == run_no) for run_no in run_numbers
        ] or [extracts_df]:
            apply_extracts(warehouse, run_df)
