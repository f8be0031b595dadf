"""Backfill missed daily runs, treating each batch of booking changes as one run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from bookmart.jobs.build import build_models, read_model
from bookmart.jobs.upsert import upsert_backlog
from bookmart.plans import alerts, hindsight
from bookmart.plans.registry import FACT_TABLE
from bookmart.scratch import workspace
from bookmart.sources.files import literal_path
from bookmart.sources.warehouse import IdempotencyToken, Warehouse

_RECEIPT_SOURCE = "catch-up"
_ALERTS_PATH = "_runs/catch-up-alerts"


def run_catch_up(
    warehouse: Warehouse,
    changes: DataFrame,
    outbox: str,
    lookback_days: int = alerts.LOOKBACK_DAYS,
) -> DataFrame:
    """Load a backlog, update the marts, and return the alerts that each run would have raised.

    Writes one payload per run to the outbox, partitioned as `batch_no=<n>`. The raw table is
    merged and the marts are built only once, however many runs were missed. An interrupted job is
    safe to rerun with the same backlog. If the backlog has grown, only new batches are processed.
    """
    token = IdempotencyToken(
        _RECEIPT_SOURCE, changes.agg(F.max("batch_no")).first()[0] or 0
    )
    run_id = f"{_RECEIPT_SOURCE}-until-{token.position}"
    if last_token := warehouse.require("raw_bookings").receipts.get(_RECEIPT_SOURCE):
        changes = changes.where(col("batch_no") > last_token.position)

    with workspace(warehouse.spark) as store:
        run_date = to_date(F.max("received_at")).alias("run_date")
        runs = store(changes.groupBy("batch_no").agg(run_date))
        batches = sorted(batch_no for (batch_no,) in runs.select("batch_no").collect())

        raw = warehouse.read("raw_bookings")
        weather = read_model(warehouse, "stg_weather")
        anomalies = store(
            hindsight.anomalies_per_run(raw, changes, weather, batches, store)
        )
        alerts_df = alerts.alerts_per_run(
            anomalies, runs, token.position, lookback_days
        )
        if last_token:
            reader = warehouse.spark.read.schema(alerts_df.schema).option(
                "recursiveFileLookup", True
            )
            previous_df = reader.parquet(literal_path(warehouse.path(_ALERTS_PATH)))
            alerts_df = alerts.mark_previously_raised(
                alerts_df, previous_df.where(col("batch_no") <= last_token.position)
            )
        alerts_df = warehouse.keep(f"{_ALERTS_PATH}/{run_id}", alerts_df)
        payloads = alerts.message_per_run(alerts_df, runs, lookback_days).select(
            "batch_no", "payload"
        )
        warehouse.files.create_once(
            f"{outbox}/{run_id}", payloads.write.partitionBy("batch_no").text
        )

    ordering = {"batch": "batch_no", "sequence": ["change_id"]}
    backlog = changes.drop("received_at")
    upsert_backlog(
        warehouse, "raw_bookings", backlog, ["booking_id"], **ordering, receipt=token
    )
    if batches and not (merged_version := warehouse.require("raw_bookings")).has(token):
        warehouse.commit(merged_version.with_receipt(token))
    build_models(warehouse, [FACT_TABLE, "metrics_daily", "anomalies_daily"])
    return alerts_df
