"""Restate the stored daily counts after late-arriving changes."""

from pyspark.sql import DataFrame

from bookmart.jobs.rewrite import add_totals
from bookmart.operators.corrections import to_insert_corrections, corrections
from bookmart.operators.joins import semi_join
from bookmart.plans import staging, totals
from bookmart.schemas import BOOKINGS
from bookmart.sources.warehouse import IdempotencyToken, Warehouse, partition_by_period

DAILY_COUNTS_TABLE = "daily_counts"
# Booking versions included in the counts: the raw table's initial folders plus later changes.
COUNTED_BOOKINGS_TABLE = "counted_bookings"


def restate_counts(
    warehouse: Warehouse, changes_df: DataFrame, batch_name: str
) -> DataFrame:
    """Apply changes to `daily_counts` incrementally and return a report of the restated counts.

    The result matches a full rebuild. The first call builds the table from the raw bookings.
    Idempotent per `batch_name`: a replayed batch is not applied again and returns the same report.
    """
    warehouse.create(
        COUNTED_BOOKINGS_TABLE, BOOKINGS, warehouse.require("raw_bookings").paths
    )
    counted_df = warehouse.read(COUNTED_BOOKINGS_TABLE)
    if not warehouse.exists(DAILY_COUNTS_TABLE):
        initial_counts_df = totals.daily_counts(
            to_insert_corrections(staging.bookings(counted_df))
        )
        warehouse.publish(
            DAILY_COUNTS_TABLE, initial_counts_df, partition_by_period("date", "month")
        )

    incoming_df = staging.booking_versions(changes_df)
    keys = ["booking_id"]
    existing_df = semi_join(
        staging.booking_versions(counted_df), incoming_df, keys, match_nulls=True
    )
    folder = f"restatements/{batch_name}"
    token = IdempotencyToken(f"batch-{batch_name}")
    corrections_df = warehouse.keep(
        f"{folder}/corrections", corrections(existing_df, incoming_df, keys)
    )
    deltas_df = totals.daily_counts(corrections_df)
    report_df = warehouse.keep(
        f"{folder}/report",
        totals.restatements(warehouse.read(DAILY_COUNTS_TABLE), deltas_df),
    )
    add_totals(warehouse, DAILY_COUNTS_TABLE, deltas_df, totals.CITY_DAY_KEYS, token)
    warehouse.append(COUNTED_BOOKINGS_TABLE, corrections_df.where("sign = 1"), token)
    return report_df
