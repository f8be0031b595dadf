"""Streams that incrementally maintain booking metrics and alerts from the change feed.

Each stream must retract the contribution of a superseded version. Streaming state therefore holds
the last applied and the latest received version of each booking, and emits signed correction rows
when they differ. Applied versions are read back from a second source, `_streams/<job>.counted`,
which is seeded from the raw bookings and extended by each micro-batch with the versions it applied.
After the initial load, a micro-batch reads only its own changes and those of the previous batch.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.streaming import StreamingQuery

from bookmart.functions.predicates import all_not_null
from bookmart.functions.times import timestamp_literal, whole_seconds_between
from bookmart.jobs.rewrite import add_totals, merge_partitions
from bookmart.operators.corrections import to_insert_corrections, corrections
from bookmart.plans import staging, totals
from bookmart.plans.anomalies import detect_anomalous_days
from bookmart.plans.kpis import ASSIGNMENT_LIMIT_MINUTES
from bookmart.plans.totals import CITY_DAY_KEYS
from bookmart.schemas import BOOKING_CHANGES, BOOKINGS
from bookmart.scratch import workspace
from bookmart.sources.warehouse import (
    TableLayout,
    IdempotencyToken,
    Warehouse,
    partition_by_period,
)
from bookmart.streaming.feeds import Feed, MicroBatch, has_started, write_once

DAILY_TOTALS = "live_daily_totals"
ALERT_COUNTS = "live_alert_counts"
ALERTS = "live_alerts"
OPEN_WAITS = "live_open_waits"
SLA_BREACHES = "live_breaches"

_MONTHLY_LAYOUT = partition_by_period("date", "month")
_DEADLINE_SQL = f"requested_at + INTERVAL {ASSIGNMENT_LIMIT_MINUTES} MINUTES"
_WAIT_COLUMNS = ("booking_id", "city", "requested_at", "ended_at")
_WAITING_PARTITION = "waiting"
_WEEK_PARTITION_SQL = partition_by_period("requested_at", "week").partition_by
_BREACH_LAYOUT = TableLayout(
    f"if(is_waiting, '{_WAITING_PARTITION}', string({_WEEK_PARTITION_SQL}))"
)

# Callback taking signed booking corrections, their idempotency token and the latest `received_at`.
type Follower = Callable[[DataFrame, IdempotencyToken, datetime | None], None]


def keep_daily_metrics(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain the aggregates behind the daily city metrics. Read them with `daily_metrics`."""

    def apply_corrections(
        corrections_df: DataFrame, token: IdempotencyToken, _: datetime | None
    ) -> None:
        deltas_df = totals.daily_totals(corrections_df)
        add_totals(
            warehouse, DAILY_TOTALS, deltas_df, CITY_DAY_KEYS, token, _MONTHLY_LAYOUT
        )

    return _start_bookings_stream(warehouse, feed, DAILY_TOTALS, apply_corrections)


def daily_metrics(warehouse: Warehouse) -> DataFrame:
    return totals.metrics(warehouse.read(DAILY_TOTALS))


def keep_anomaly_alerts(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain the anomalous city-days, and write raised and withdrawn alerts to the outbox.

    A late-arriving change also shifts the baselines of later days, so all days are rescored.
    """

    def apply_corrections(
        corrections_df: DataFrame, token: IdempotencyToken, _: datetime | None
    ) -> None:
        deltas_df = totals.daily_counts(corrections_df).where(
            all_not_null(*CITY_DAY_KEYS)
        )
        add_totals(
            warehouse, ALERT_COUNTS, deltas_df, CITY_DAY_KEYS, token, _MONTHLY_LAYOUT
        )
        with workspace(warehouse.spark) as materialize:
            alerts_df = materialize(detect_anomalous_days(warehouse.read(ALERT_COUNTS)))
            warehouse.create(ALERTS, alerts_df.schema)
            write_changes = partial(
                _write_alert_changes, warehouse.read(ALERTS), alerts_df
            )
            write_once(warehouse, f"outbox/{ALERTS}", token, write_changes)
            warehouse.publish(ALERTS, alerts_df, receipt=token)

    return _start_bookings_stream(warehouse, feed, ALERTS, apply_corrections)


def keep_assignment_breaches(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain the table of bookings that breached the eight-hour worker assignment SLA.

    A booking can breach the SLA without being updated, simply because time passes. The current time
    is the high-water mark of `received_at`, stored in the idempotency token's note. Open waits are
    therefore persisted and rechecked after each micro-batch. For ended waits, only the weekly
    partitions that changed are rewritten.
    """

    def merge_breaches(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        combined_df = to_insert_corrections(
            existing_df.where("NOT is_waiting")
        ).unionByName(incoming_df)
        return (
            combined_df.groupBy(*existing_df.columns)
            .agg(expr("sum(sign) AS sign"))
            .where("sign > 0")
        )

    def apply_corrections(
        corrections_df: DataFrame, token: IdempotencyToken, received_at: datetime | None
    ) -> None:
        previous_as_of = warehouse.version(SLA_BREACHES).note(token.source)
        timestamps = [
            received_at,
            previous_as_of and datetime.fromisoformat(previous_as_of),
        ]
        as_of = max(filter(None, timestamps), default=None)
        waits_df = corrections_df.where("requested_at IS NOT NULL").selectExpr(
            *_WAIT_COLUMNS[:-1],
            "least(assigned_at, completed_at, canceled_at) AS ended_at",
            "bigint(sign)",
        )
        add_totals(
            warehouse,
            OPEN_WAITS,
            waits_df.where("ended_at IS NULL"),
            _WAIT_COLUMNS,
            token,
        )
        candidates_df = waits_df.where("ended_at IS NOT NULL").unionByName(
            warehouse.read(OPEN_WAITS)
        )
        breaches_df = _find_sla_breaches(candidates_df, as_of)
        warehouse.create(
            SLA_BREACHES, breaches_df.drop("sign").schema, layout=_BREACH_LAYOUT
        )
        updated_token = token._replace(note=as_of and as_of.isoformat())
        merge_partitions(
            warehouse,
            SLA_BREACHES,
            breaches_df,
            merge_breaches,
            updated_token,
            also=[_WAITING_PARTITION],
        )

    return _start_bookings_stream(warehouse, feed, SLA_BREACHES, apply_corrections)


def _start_bookings_stream(
    warehouse: Warehouse, feed: Feed, name: str, apply_corrections: Follower
) -> StreamingQuery:
    spark = warehouse.spark
    applied_dir = f"_streams/{name}.counted"
    applied_feed = replace(
        feed, folder=warehouse.path(applied_dir), bytes_per_increment=None
    )
    write_options = applied_feed.write_options()
    if not has_started(warehouse, name):
        input_bytes = sum(
            map(warehouse.files.size, warehouse.require("raw_bookings").paths)
        )
        bootstrap_warehouse = Warehouse(
            feed.session_for(spark, input_bytes), warehouse.root
        )
        with workspace(bootstrap_warehouse.spark) as materialize:
            current_df = staging.bookings(
                bootstrap_warehouse.read("raw_bookings"), materialize
            )
            snapshot_df = bootstrap_warehouse.keep(
                f"{applied_dir}/opening", current_df, **write_options
            )
        apply_corrections(
            to_insert_corrections(snapshot_df), IdempotencyToken("opening"), None
        )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.store(batch.rows)
        token = batch.receipt
        correction_count, received_at = batch_df.selectExpr(
            "count(sign)", "max(received_at)"
        ).first()
        if correction_count:
            current_df = batch_df.where("sign = 1").select(*BOOKINGS.names)
            write_once(
                warehouse,
                applied_dir,
                token,
                current_df.write.options(**write_options).parquet,
            )
        if correction_count or received_at:
            apply_corrections(
                batch_df.where("sign IS NOT NULL").drop("received_at"),
                token,
                received_at,
            )

    changes_df = feed.parquet(spark, BOOKING_CHANGES)
    applied_df = applied_feed.parquet(spark, BOOKINGS)
    corrections_df = corrections(
        applied_df, staging.booking_versions(changes_df), ["booking_id"]
    )
    stream_df = corrections_df.unionByName(
        changes_df.select("received_at"), allowMissingColumns=True
    )
    return feed.start(
        warehouse,
        name,
        stream_df,
        process_batch,
        mode="update",
        own_output=[applied_feed.folder],
    )


def _write_alert_changes(before: DataFrame, after: DataFrame, folder: str) -> None:
    raised_df = after.join(before, list(CITY_DAY_KEYS), "anti").selectExpr(
        "'raised' AS event", "*"
    )
    withdrawn_df = before.join(after, list(CITY_DAY_KEYS), "anti").selectExpr(
        "'withdrawn' AS event", "*"
    )
    raised_df.unionByName(withdrawn_df).write.json(folder)


def _find_sla_breaches(waits_df: DataFrame, as_of: datetime | None) -> DataFrame:
    with_end_time_df = waits_df.withColumn(
        "waited_until", coalesce("ended_at", timestamp_literal(as_of))
    )
    return with_end_time_df.where(f"waited_until > {_DEADLINE_SQL}").select(
        "booking_id",
        "city",
        "requested_at",
        expr(f"{_DEADLINE_SQL} AS deadline_at"),
        expr("ended_at IS NULL AS is_waiting"),
        whole_seconds_between("requested_at", "waited_until").alias("waited_seconds"),
        "sign",
    )
