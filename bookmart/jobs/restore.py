"""Restore a warehouse from another warehouse's raw tables via a CSV export."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from bookmart.jobs.elt import LOAD_RETRY_SECONDS, RunResult, run_elt
from bookmart.jobs.export import export_csv
from bookmart.jobs.load import csv_paths
from bookmart.session import run_concurrently
from bookmart.sources.warehouse import Warehouse


def restore_from_export(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    delivery_folder: str,
    retry_seconds: float = LOAD_RETRY_SECONDS,
) -> RunResult:
    """Export `customers`, `workers` and `bookings` to a delivery folder and run the ELT on it.

    The folder must already contain the weather data. Rows are loaded as is, including duplicates,
    null ids and line breaks, except that empty strings and `NA` become null. The export is
    retained as a portable copy.
    """
    paths = csv_paths(delivery_folder)
    exports = [
        partial(export_csv, tables[source], path) for source, path in paths.items()
    ]
    run_concurrently(warehouse.spark, *exports)
    return run_elt(warehouse, delivery_folder, retry_seconds)
