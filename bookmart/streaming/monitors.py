"""Streaming queries that monitor activity and data quality in the booking change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, trim
from pyspark.sql.streaming import StreamingQuery

from bookmart.functions.predicates import all_not_null
from bookmart.functions.times import floor_to_hour
from bookmart.jobs.rewrite import add_totals
from bookmart.operators.latest import deduplicate_stream
from bookmart.plans.feed import batch_failures
from bookmart.schemas import BOOKING_CHANGES
from bookmart.sources.frames import empty_frame
from bookmart.sources.warehouse import Warehouse, partition_by_period
from bookmart.streaming.feeds import Feed, MicroBatch

HOURLY_ACTIVITY = "hourly_activity"
FEED_FAILURES = "feed_failures"

MAX_LATENESS = timedelta(hours=72)

_HOUR = timedelta(hours=1)
_CITY_HOUR_KEYS = ("window_start", "window_end", "city")


def count_hourly_activity(
    warehouse: Warehouse, feed: Feed, max_disorder: timedelta | None = None
) -> StreamingQuery:
    """Count updates per city and hour, excluding redeliveries and updates over three days late.

    Each change is exploded into two events: one for its version and one, with a null version, for
    its booking. Events are deduplicated per city and hour, then added to the stored counts.

    Set `max_disorder` only if no file arrives more than that long after a file that was received
    later. It enables a watermark that evicts old state. Otherwise, state is kept indefinitely.
    """
    changes = feed.parquet(warehouse.spark, BOOKING_CHANGES)
    is_on_time = col("received_at") <= col("updated_at") + lit(MAX_LATENESS)
    events = changes.where(all_not_null("booking_id") & is_on_time).select(
        floor_to_hour("updated_at").alias("window_start"),
        "city",
        trim("booking_id").alias("booking_id"),
        expr(
            "explode(array(struct(updated_at, lower(status) AS status), NULL)) AS version"
        ),
    )
    if max_disorder is not None:
        watermark_delay = MAX_LATENESS + max_disorder + 2 * _HOUR
        timestamped = events.withColumn(
            "event_time", col("window_start").cast("timestamp")
        )
        events = timestamped.withWatermark(
            "event_time", f"{watermark_delay.total_seconds():.0f} seconds"
        )

    def aggregate_activity(new_events: DataFrame) -> DataFrame:
        windowed = new_events.withColumn("window_end", col("window_start") + lit(_HOUR))
        return windowed.groupBy(*_CITY_HOUR_KEYS).agg(
            expr("count(version) AS update_count"),
            expr("count_if(version.status = 'completed') AS completed_updates"),
            expr("count_if(version.status = 'canceled') AS canceled_updates"),
            expr("count_if(version IS NULL) AS booking_count"),
        )

    def process_batch(batch: MicroBatch) -> None:
        batch_df, commit_marker, _ = batch
        add_totals(
            warehouse,
            HOURLY_ACTIVITY,
            aggregate_activity(batch_df),
            _CITY_HOUR_KEYS,
            commit_marker,
        )

    weekly_layout = partition_by_period("window_start", "week")
    warehouse.create(
        HOURLY_ACTIVITY, aggregate_activity(events).schema, layout=weekly_layout
    )
    return feed.start(
        warehouse,
        HOURLY_ACTIVITY,
        deduplicate_stream(events),
        process_batch,
        mode="update",
    )


def count_feed_failures(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Count changes with a missing value or an unknown customer or worker, per daily batch."""

    def aggregate_failures(changes: DataFrame) -> DataFrame:
        customers, workers = map(warehouse.read, ["raw_customers", "raw_workers"])
        return batch_failures(changes, customers, workers)

    def process_batch(batch: MicroBatch) -> None:
        batch_df, commit_marker, _ = batch
        add_totals(
            warehouse,
            FEED_FAILURES,
            aggregate_failures(batch_df),
            ["batch_no"],
            commit_marker,
        )

    warehouse.create(
        FEED_FAILURES,
        aggregate_failures(empty_frame(warehouse.spark, BOOKING_CHANGES)).schema,
    )
    changes = feed.parquet(warehouse.spark, BOOKING_CHANGES)
    checked_columns = [
        "booking_id",
        "updated_at",
        "requested_at",
        "customer_id",
        "worker_id",
    ]
    return feed.start(
        warehouse,
        FEED_FAILURES,
        changes.select("batch_no", *checked_columns),
        process_batch,
    )
