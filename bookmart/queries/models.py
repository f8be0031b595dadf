"""Queries that build the staging views and marts, individually or through the full ELT run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bookmart.jobs import build, load, snapshot
from bookmart.jobs.catch_up import run_catch_up
from bookmart.jobs.drill import run_with_crashes
from bookmart.jobs.elt import StepError, run_elt
from bookmart.jobs.fact import merge_fact
from bookmart.jobs.load import CSV_SOURCES
from bookmart.jobs.restate import restate_counts
from bookmart.operators.union import union_all
from bookmart.plans import alerts, marts, staging
from bookmart.plans.registry import FACT_TABLE, MODELS
from bookmart.queries.inputs import DataFolder
from bookmart.schemas import RAW_TABLES
from bookmart.sources.warehouse import Warehouse


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view with the latest cleaned record for each customer."""
    return _build_and_read(
        DataFolder(spark, data_dir).warehouse("raw_customers"), "stg_customers"
    )


def stg_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view with the latest cleaned record for each worker."""
    return _build_and_read(
        DataFolder(spark, data_dir).warehouse("raw_workers"), "stg_workers"
    )


def stg_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view with the latest cleaned record for each booking."""
    return _build_and_read(
        DataFolder(spark, data_dir).warehouse("raw_bookings"), "stg_bookings"
    )


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view that casts raw weather data to its declared types."""
    return _build_and_read(
        DataFolder(spark, data_dir).warehouse("raw_weather"), "stg_weather"
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    warehouse = DataFolder(spark, data_dir).warehouse("raw_customers")
    return _build_and_read(warehouse, "stg_customers", "dim_customer")


def dim_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the worker dimension."""
    warehouse = DataFolder(spark, data_dir).warehouse("raw_workers")
    return _build_and_read(warehouse, "stg_workers", "dim_worker")


def workers_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the worker extracts one run at a time and return the resulting snapshot."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    snapshot.apply_extracts_per_run(warehouse, data.table("worker_extracts"))
    return warehouse.read(snapshot.TABLE)


def dim_worker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 worker dimension, with a validity interval for each version."""
    return _build_and_read(
        _build_snapshot_warehouse(DataFolder(spark, data_dir)), "dim_worker_history"
    )


def dim_worker_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each worker from the history dimension."""
    warehouse = _build_snapshot_warehouse(DataFolder(spark, data_dir))
    return _build_and_read(warehouse, "dim_worker_history", "dim_worker_current")


def fact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the booking fact table, stored sorted by date and city."""
    return _build_and_read(
        DataFolder(spark, data_dir).warehouse("raw_bookings"), FACT_TABLE
    )


def fact_bookings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged booking changes into the booking fact table and return it."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    for source in ["raw_bookings", "booking_changes"]:
        merge_fact(warehouse, marts.fact_bookings(staging.bookings(data.table(source))))
    return warehouse.read(FACT_TABLE)


def fact_bookings_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, load the booking CSV files, rebuild, and return the fact table."""
    data = DataFolder(spark, data_dir)
    warehouse = build_full_warehouse(data)
    load.load_csv(
        warehouse, "bookings", load.csv_paths(data.delivery("bookings"))["bookings"]
    )
    build.build_models(warehouse)
    return warehouse.read(FACT_TABLE)


def metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build booking metrics per date and city, joined with that day's weather."""
    return _build_metrics_warehouse(DataFolder(spark, data_dir)).read("metrics_daily")


def metrics_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate daily counts from the booking changes and return the city-days that changed."""
    data = DataFolder(spark, data_dir)
    changes = data.table("booking_changes")
    return restate_counts(data.warehouse("raw_bookings"), changes, "booking_changes")


def anomalies_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city's daily booking count against its recent baseline."""
    return build_anomalies_warehouse(DataFolder(spark, data_dir)).read(
        "anomalies_daily"
    )


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every model and report its materialization type and size."""
    return build.model_sizes(build_full_warehouse(DataFolder(spark, data_dir)))


def elt_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ELT pipeline and return the daily metrics, even if data tests fail."""
    data = DataFolder(spark, data_dir)
    warehouse = _build_snapshot_warehouse(data, *RAW_TABLES)
    run_elt(warehouse, data.delivery(*CSV_SOURCES, "weather"), retry_seconds=0)
    return warehouse.read("metrics_daily")


def elt_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts after an ELT run that is interrupted and resumed twice."""
    data = DataFolder(spark, data_dir)
    warehouse = _build_snapshot_warehouse(data, *RAW_TABLES)
    run_with_crashes(spark, warehouse.root, data.delivery(*CSV_SOURCES, "weather"))
    return _table_row_counts(warehouse)


def elt_weather_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts after an ELT run without weather data and after a rerun with it."""
    data = DataFolder(spark, data_dir)
    warehouse = build_full_warehouse(data)
    delivery = data.delivery(*CSV_SOURCES)

    def run_attempt(attempt_no: int) -> DataFrame:
        try:
            failed_step = (
                None
                if run_elt(warehouse, delivery, retry_seconds=0).passed
                else "tests"
            )
        except StepError as error:
            if error.step != "load_weather":
                raise
            failed_step = "weather"
        failed_step_col = lit(failed_step).cast("string").alias("failed_step")
        return _table_row_counts(warehouse).select(
            lit(attempt_no).alias("attempt_no"), "*", failed_step_col
        )

    outage_counts_df = run_attempt(1)
    data.deliver("weather", delivery)
    return outage_counts_df.union(run_attempt(2))


def elt_catch_up(
    spark: SparkSession, data_dir: str, lookback_days: int = alerts.LOOKBACK_DAYS
) -> DataFrame:
    """Backfill the daily batches and return the alerts that each missed run would have raised."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_bookings", "raw_weather")
    outbox = warehouse.path("outbox", "alerts")
    return run_catch_up(warehouse, data.table("booking_changes"), outbox, lookback_days)


def build_anomalies_warehouse(data: DataFolder) -> Warehouse:
    """Create a warehouse from a data folder and build the daily metrics and anomalies."""
    warehouse = _build_metrics_warehouse(data)
    build.build_models(warehouse, ["anomalies_daily"])
    return warehouse


def build_full_warehouse(data: DataFolder) -> Warehouse:
    """Create a warehouse from a data folder and build every model."""
    warehouse = _build_snapshot_warehouse(data, *RAW_TABLES)
    build.build_models(warehouse)
    return warehouse


def _build_metrics_warehouse(data: DataFolder) -> Warehouse:
    warehouse = data.warehouse()
    warehouse.publish("metrics_daily", marts.metrics_daily(data.fact(), data.weather()))
    return warehouse


def _build_snapshot_warehouse(data: DataFolder, *tables: str) -> Warehouse:
    warehouse = data.warehouse(*tables)
    snapshot.apply_extracts(warehouse, data.table("worker_extracts"))
    return warehouse


def _table_row_counts(warehouse: Warehouse) -> DataFrame:
    materialized_models = [
        name for name, model in MODELS.items() if model.kind != "view"
    ]
    return union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for name in [*RAW_TABLES, *materialized_models]
    )


def _build_and_read(warehouse: Warehouse, *models: str) -> DataFrame:
    """Build the given models and return the last one as a DataFrame."""
    build.build_models(warehouse, models)
    return build.read_model(warehouse, models[-1])
