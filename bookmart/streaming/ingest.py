"""Streaming ingestion for the CSV landing, raw bookings, weather and worker history tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from bookmart.functions.predicates import all_not_null
from bookmart.jobs.load import RAW_LAYOUTS
from bookmart.jobs.rewrite import merge_partitions
from bookmart.jobs.upsert import upsert
from bookmart.operators.history import set_valid_to
from bookmart.operators.joins import semi_join, unmatched
from bookmart.operators.latest import latest_per_key
from bookmart.plans import marts
from bookmart.schemas import (
    BOOKING_CHANGES,
    BOOKINGS,
    TEXT,
    TIMESTAMP,
    WEATHER,
    WORKER_ATTRIBUTES,
    WORKER_EXTRACTS,
)
from bookmart.sources import delivery, weather
from bookmart.sources.files import literal_path
from bookmart.sources.warehouse import TableLayout, Warehouse, partition_by_period
from bookmart.streaming.feeds import Feed, MicroBatch, write_once

LANDING_TABLE = "landed_bookings"
LATEST_WEATHER = "latest_weather"
WORKER_VERSIONS = "worker_versions"

_WORKER_BUCKET_LAYOUT = TableLayout("pmod(xxhash64(worker_id), 16)")


def land_bookings(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Append valid records from incoming booking CSV files to the landing table."""
    lines_df = delivery.read_lines(
        feed.reader(warehouse.spark), literal_path(feed.folder)
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_df, token, materialize = batch
        records_df = delivery.validate_lines(batch_df, BOOKINGS, materialize)
        write_quarantine = partial(delivery.write_rejects, records_df)
        write_once(warehouse, "quarantine/bookings", token, write_quarantine)
        valid_df = delivery.filter_accepted(records_df).select(
            delivery.file_name(), *BOOKINGS.names
        )
        warehouse.append(LANDING_TABLE, valid_df, token)

    warehouse.create(
        LANDING_TABLE, StructType([StructField("file_name", TEXT), *BOOKINGS])
    )
    return feed.start(warehouse, LANDING_TABLE, lines_df, process_batch)


def upsert_bookings(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Upsert the booking change feed into the raw bookings table.

    The raw table does not record which change wrote a row, so streaming state holds the latest
    change per booking. This lets `change_id` break ties on `updated_at` even across micro-batches.
    Changes with a null `booking_id` or `updated_at` bypass the state and are quarantined.
    """
    changes_df = feed.parquet(warehouse.spark, BOOKING_CHANGES)
    is_valid = all_not_null("booking_id", "updated_at")
    latest_df = latest_per_key(
        changes_df.where(is_valid), ["booking_id"], ["updated_at", "change_id"]
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.store(batch.rows)
        token = batch.receipt
        write_quarantine = batch_df.where(~is_valid).write.parquet
        write_once(warehouse, "quarantine/booking_changes", token, write_quarantine)
        valid_df = batch_df.where(is_valid).select(*BOOKINGS.names)
        upsert(warehouse, "raw_bookings", valid_df, ["booking_id"], receipt=token)

    warehouse.create("raw_bookings", BOOKINGS, layout=RAW_LAYOUTS["raw_bookings"])
    stream_df = latest_df.unionByName(changes_df.where(~is_valid))
    return feed.start(
        warehouse, "raw_bookings", stream_df, process_batch, mode="update"
    )


def keep_latest_weather(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Upsert the latest weather reading per city and date from incoming archive responses."""
    keys = ["city", "date"]
    responses_df = weather.read_responses(feed.reader(warehouse.spark), feed.folder)

    def merge_latest(existing_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        return latest_per_key(existing_df.unionByName(readings_df), keys)

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = batch.store(batch.rows)
        token = batch.receipt
        write_quarantine = partial(weather.write_unusable, parsed_df)
        write_once(warehouse, "quarantine/weather", token, write_quarantine)
        readings_df = (
            weather.explode_response_days(parsed_df)
            .select(*WEATHER.names)
            .where(all_not_null(*keys))
        )
        merge_partitions(warehouse, LATEST_WEATHER, readings_df, merge_latest, token)

    warehouse.create(
        LATEST_WEATHER, WEATHER, layout=partition_by_period("date", "month")
    )
    return feed.start(
        warehouse, LATEST_WEATHER, weather.parse_responses(responses_df), process_batch
    )


def keep_worker_history(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain SCD Type 2 worker history, inserting late-arriving versions in event-time order.

    If several extract runs contain the same version, the earliest run's values are kept.
    """
    extracts_df = feed.parquet(warehouse.spark, WORKER_EXTRACTS)
    versions_df = extracts_df.where(all_not_null("worker_id", "updated_at")).selectExpr(
        "worker_id",
        "updated_at AS valid_from",
        "-bigint(run_no) AS earliness",
        *WORKER_ATTRIBUTES
    )

    def process_batch(batch: MicroBatch) -> None:
        def merge_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            combined_df = (
                semi_join(existing_df, incoming_df, ["worker_id"])
                .drop("valid_to")
                .unionByName(incoming_df)
            )
            deduplicated_df = latest_per_key(
                combined_df, ["worker_id", "valid_from"], ["earliness"]
            )
            history_df = set_valid_to(deduplicated_df, "worker_id", batch.store)
            return unmatched(existing_df, incoming_df, ["worker_id"]).unionByName(
                history_df
            )

        batch_df, token, _ = batch
        merge_partitions(warehouse, WORKER_VERSIONS, batch_df, merge_versions, token)

    schema = StructType([*versions_df.schema, StructField("valid_to", TIMESTAMP)])
    warehouse.create(WORKER_VERSIONS, schema, layout=_WORKER_BUCKET_LAYOUT)
    return feed.start(warehouse, WORKER_VERSIONS, versions_df, process_batch)


def worker_history(warehouse: Warehouse) -> DataFrame:
    """Return the output of `keep_worker_history` in the worker history dimension's schema."""
    return marts.dim_worker_history(warehouse.read(WORKER_VERSIONS))
