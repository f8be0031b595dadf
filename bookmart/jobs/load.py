"""Load CSV deliveries and weather responses into the raw tables.

Invalid input is written to `<warehouse>/quarantine/<source>/` and does not fail the load. Each
table keeps a manifest of its loaded files, identified by path, size and modification time.
Reloading a folder after a failure or a late-arriving file processes only the new files.
"""

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from bookmart.jobs.upsert import MergeCounts, upsert
from bookmart.schemas import RAW_KEYS, RAW_TABLES, WATERMARKS, WEATHER, raw_table_name
from bookmart.scratch import workspace
from bookmart.session import run_concurrently
from bookmart.sources import delivery, weather
from bookmart.sources.files import literal_path
from bookmart.sources.warehouse import IdempotencyToken, Warehouse, partition_by_period

CSV_SOURCES = ("customers", "workers", "bookings")

# A load rewrites only the partitions that contain changed rows.
RAW_LAYOUTS = {
    "raw_customers": partition_by_period("created_at", "year"),
    "raw_workers": partition_by_period("created_at", "year"),
    "raw_bookings": partition_by_period("requested_at", "month"),
    "raw_weather": partition_by_period("date", "year"),
}

# Name of the idempotency token that tracks a table's loads. Its note points to the file manifest.
_LOADED_FILES = "loaded-files"

log = logging.getLogger(__name__)


class MissingInputError(FileNotFoundError):
    """Raised when required input files are missing."""


class NoWeatherError(RuntimeError):
    """Raised when no weather response contains a valid reading."""


class LoadReport(NamedTuple):
    """Record counts for the load of one source. Previously loaded files are not counted."""

    source_name: str
    records: int
    rejected: int
    inserted: int
    updated: int


class _PendingFiles(NamedTuple):
    """The files at a path that are not yet loaded, and the updated manifest that includes them."""

    paths: list[str]
    name: str
    loaded_before: bool
    register: DataFrame


def create_raw_tables(warehouse: Warehouse) -> None:
    """Create the raw tables and the watermark table if they do not exist."""
    for table in RAW_TABLES:
        _create_raw_table(warehouse, table)
    warehouse.create("ingestion_watermarks", WATERMARKS)


def require_inputs(warehouse: Warehouse, paths: Iterable[str]) -> None:
    """Raise `MissingInputError` listing every path that has no files."""
    if missing := [path for path in paths if not warehouse.files.has_arrived(path)]:
        raise MissingInputError(f"No input at {', '.join(missing)}")


def csv_paths(folder: str) -> dict[str, str]:
    """Return the path of each source in a delivery folder. Each may be a file or a directory."""
    return {source: f"{folder}/{source}.csv" for source in CSV_SOURCES}


def weather_path(folder: str) -> str:
    return f"{folder}/weather.json"


def load_csvs(
    warehouse: Warehouse, paths: Mapping[str, str], multi_line: bool = False
) -> list[LoadReport]:
    """Load the sources in the given order. A failure does not roll back earlier sources."""
    require_inputs(warehouse, paths.values())
    create_raw_tables(warehouse)
    return [
        load_csv(warehouse, source, path, multi_line) for source, path in paths.items()
    ]


def load_csv(
    warehouse: Warehouse, source: str, path: str, multi_line: bool = False
) -> LoadReport:
    """Upsert the valid records of one source. Records with a new id are not deduplicated.

    Quoted fields may contain line breaks if `multi_line` is set or the folder has a multi-line
    marker file.
    """
    require_inputs(warehouse, [path])
    table = raw_table_name(source)
    schema = RAW_TABLES[table]
    _create_raw_table(warehouse, table)
    pending = _find_pending_files(warehouse, table, path)
    if not pending.paths:
        return LoadReport(source, 0, 0, *MergeCounts())

    multi_line = multi_line or warehouse.files.exists(
        f"{path}/{delivery.MULTI_LINE_MARKER}"
    )
    with workspace(warehouse.spark) as store:
        validated_df = delivery.read_delivery(
            warehouse.spark, pending.paths, schema, store, multi_line
        )
        record_count, rejected_count = validated_df.selectExpr(
            "count(*)", "count(reason)"
        ).first()
        batch = delivery.filter_accepted(validated_df).select(*schema.names)
        write_quarantine = (
            partial(delivery.write_rejects, validated_df) if rejected_count else None
        )
        counts = (
            _commit_batch(warehouse, source, pending, batch, write_quarantine)
            if record_count
            else MergeCounts()
        )
    return LoadReport(source, record_count, rejected_count, *counts)


def load_weather(warehouse: Warehouse, path: str) -> LoadReport:
    """Upsert the latest reading per city and date. The report counts responses as records."""
    require_inputs(warehouse, [path])
    table = raw_table_name("weather")
    pending = _find_pending_files(warehouse, table, path)
    if pending.loaded_before and not pending.paths:
        return LoadReport("weather", 0, 0, *MergeCounts())

    with workspace(warehouse.spark) as store:
        responses_df = weather.read_responses(warehouse.spark.read, *pending.paths)
        parsed_df = store(weather.parse_responses(responses_df))
        response_count, rejected_count = parsed_df.selectExpr(
            "count(*)", "count_if(outcome != 'ok')"
        ).first()
        if rejected_count == response_count and not pending.loaded_before:
            raise NoWeatherError(
                f"None of the {response_count} responses at {path} gave a reading"
            )
        _create_raw_table(warehouse, table)
        readings_df = weather.explode_response_days(parsed_df).select(*WEATHER.names)
        write_quarantine = (
            partial(weather.write_unusable, parsed_df) if rejected_count else None
        )
        counts = _commit_batch(
            warehouse, "weather", pending, readings_df, write_quarantine
        )
    return LoadReport("weather", response_count, rejected_count, *counts)


def _create_raw_table(warehouse: Warehouse, table: str) -> None:
    warehouse.create(table, RAW_TABLES[table], layout=RAW_LAYOUTS[table])


def _find_pending_files(warehouse: Warehouse, table: str, path: str) -> _PendingFiles:
    """Find the files at `path` that are not in the table's manifest.

    Collects one row per file at `path` to the driver. Manifest entries from earlier deliveries
    are not collected.
    """
    listing_df = warehouse.files.listing(path)
    loaded_df = listing_df.limit(0)
    if manifest_path := warehouse.version(table).note(_LOADED_FILES):
        reader = warehouse.spark.read.schema(listing_df.schema)
        loaded_df = reader.parquet(literal_path(warehouse.path(table, manifest_path)))
    files = listing_df.join(
        loaded_df.selectExpr("*", "true AS known"), listing_df.columns, "left"
    ).collect()
    new_files = sorted(tuple(file) for file in files if not file.known)
    if len(new_files) < len(files):
        log.info("%d files at %s were loaded before", len(files) - len(new_files), path)
    delivery_name = (
        f"delivery-{hashlib.sha256(repr(new_files).encode()).hexdigest()[:16]}"
    )
    manifest_df = loaded_df.union(
        listing_df.join(loaded_df, listing_df.columns, "anti")
    )
    return _PendingFiles(
        [file[0] for file in new_files],
        delivery_name,
        len(new_files) < len(files),
        manifest_df,
    )


def _commit_batch(
    warehouse: Warehouse,
    source: str,
    pending: _PendingFiles,
    batch: DataFrame,
    write_quarantine: Callable[[str], None] | None,
) -> MergeCounts:
    """Quarantine invalid input, then commit the batch together with the updated file manifest."""
    table = raw_table_name(source)
    create_once = warehouse.files.create_once
    next_version = warehouse.require(table).number + 1
    token = IdempotencyToken(
        _LOADED_FILES, next_version, f"_loaded/{next_version:08d}-{pending.name}"
    )
    write_manifest = pending.register.coalesce(1).write.parquet
    writes = [partial(create_once, warehouse.path(table, token.note), write_manifest)]
    if write_quarantine:
        quarantine_path = warehouse.path("quarantine", source, pending.name)
        writes.append(partial(create_once, quarantine_path, write_quarantine))
        log.warning("Unusable input is set aside in %s", quarantine_path)
    run_concurrently(warehouse.spark, *writes)

    keys = RAW_KEYS[table]
    keep_duplicates = source in CSV_SOURCES
    counts = upsert(
        warehouse, table, batch, keys, keep_repeats=keep_duplicates, receipt=token
    )
    if not any(counts):
        warehouse.commit(warehouse.require(table).with_receipt(token))
    return counts
