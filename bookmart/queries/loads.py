"""Ingestion and export queries: CSV and weather loads, upserts, watermarks and exports."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from bookmart.functions.predicates import all_not_null
from bookmart.jobs import export, load, watermarks
from bookmart.jobs.repair import repair_keys
from bookmart.jobs.upsert import upsert, upsert_backlog, upsert_batches_strict
from bookmart.operators.dry_run import dry_run
from bookmart.operators.union import union_all
from bookmart.plans import marts, staging
from bookmart.queries.inputs import STORED_ON, DataFolder
from bookmart.schemas import BOOKINGS, CUSTOMERS, RAW_KEYS, RAW_TABLES, raw_table_name
from bookmart.scratch import create_scratch_folder
from bookmart.sources import delivery, synthetic, weather
from bookmart.sources.files import literal_path

OUTCOME_COLUMNS = ("booking_id", "status", "completed_at", "canceled_at", "updated_at")


def load_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers CSV delivery and return the updated raw table."""
    return _load_source(DataFolder(spark, data_dir), "customers")


def load_workers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workers CSV delivery and return the updated raw table."""
    return _load_source(DataFolder(spark, data_dir), "workers")


def load_bookings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bookings CSV delivery and return the updated raw table."""
    return _load_source(DataFolder(spark, data_dir), "bookings")


def load_all_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers, workers and bookings in order, and return the statistics of each load."""
    data = DataFolder(spark, data_dir)
    tables = [raw_table_name(source) for source in load.CSV_SOURCES]
    warehouse = data.warehouse(*tables)
    reports = load.load_csvs(
        warehouse, load.csv_paths(data.delivery(*load.CSV_SOURCES))
    )

    def summarize_load(table: str, report: load.LoadReport) -> DataFrame:
        before_df = data.table(table).selectExpr("false AS is_after")
        return before_df.union(warehouse.read(table).selectExpr("true")).selectExpr(
            f"'{report.source_name}' AS source_name",
            *[f"{getattr(report, name)}L AS {name}" for name in report._fields[1:]],
            "count_if(NOT is_after) AS rows_before",
            "count_if(is_after) AS rows_after",
        )

    return union_all(map(summarize_load, tables, reports))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the logged CSV delivery without loading it, and quarantine malformed lines."""
    data = DataFolder(spark, data_dir)

    def find_rejected_lines(source: str) -> DataFrame:
        lines = data.table(f"{source}_csv")
        schema = RAW_TABLES[raw_table_name(source)]
        return delivery.rejected_lines(lines, schema).selectExpr(
            f"'{source}' AS source_name", "*"
        )

    rejected_df = union_all(map(find_rejected_lines, load.CSV_SOURCES))
    quarantine_path = f"{create_scratch_folder(spark)}/quarantine"
    rejected_df.write.parquet(quarantine_path)
    return spark.read.schema(rejected_df.schema).parquet(literal_path(quarantine_path))


def load_weather_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather archive responses and return the updated raw table."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_weather")
    load.load_weather(warehouse, load.weather_path(data.delivery("weather")))
    return warehouse.read("raw_weather")


def weather_response_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every valid weather response into one typed row per day."""
    return weather.explode_response_days(DataFolder(spark, data_dir).parsed_responses())


def weather_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each weather request, with the reason if it returned no data."""
    return weather.fetch_outcomes(DataFolder(spark, data_dir).parsed_responses())


def upsert_batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog of daily batches in order and return the updated raw bookings."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_bookings")
    batches = data.table("booking_changes").drop("received_at")
    upsert_backlog(
        warehouse,
        "raw_bookings",
        batches,
        ["booking_id"],
        batch="batch_no",
        sequence=["change_id"],
    )
    return warehouse.read("raw_bookings")


def upsert_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch with only the outcome columns and return the updated raw bookings."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_bookings")
    batch = data.table("booking_changes").select(*OUTCOME_COLUMNS, "change_id")
    upsert(warehouse, "raw_bookings", batch, ["booking_id"], sequence=["change_id"])
    return warehouse.read("raw_bookings")


def upsert_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customers with a placeholder row for each new ID in the incoming bookings."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_customers")
    ids = staging.staged_ids(data.table("booking_changes"), "customer_id")
    upsert(
        warehouse,
        "raw_customers",
        ids.where(all_not_null("customer_id")),
        ["customer_id"],
    )
    return warehouse.read("raw_customers")


def upsert_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the upsert action for each booking change and flag conflicting changes."""
    data = DataFolder(spark, data_dir)
    target = data.table("raw_bookings")
    changes = data.table("booking_changes")
    return dry_run(target, changes, ["booking_id"], "updated_at", "change_id")


def upsert_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily batch in strict mode; report row counts and rejected batches' conflicts."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_bookings")
    batches = data.table("booking_changes").select("batch_no", *BOOKINGS.names)
    no_conflict = spark.range(1, numPartitions=1).selectExpr("string(NULL)", "0L")

    def build_report(
        batch_no: int, conflicts: DataFrame | None, rows_updated: int, row_count: int
    ) -> DataFrame:
        outcome, keys = (
            ("applied", no_conflict) if conflicts is None else ("refused", conflicts)
        )
        return keys.toDF("booking_id", "conflicting_changes").selectExpr(
            f"{batch_no} AS batch_no",
            "booking_id",
            f"'{outcome}' AS outcome",
            "conflicting_changes",
            f"{rows_updated}L AS rows_updated",
            f"{row_count}L AS rows_after",
        )

    row_count, reports = data.table("raw_bookings").count(), [
        build_report(0, None, 0, 0).limit(0)
    ]
    for batch_no, counts, conflicts in upsert_batches_strict(
        warehouse, "raw_bookings", batches, ["booking_id"], batch="batch_no"
    ):
        row_count += counts.inserted
        reports.append(build_report(batch_no, conflicts, counts.updated, row_count))
    return union_all(reports)


def repair_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair key constraint violations in the raw tables and return the archived rows."""
    warehouse = DataFolder(spark, data_dir).warehouse(*RAW_TABLES)
    return union_all(
        repair_keys(warehouse, table).selectExpr(
            f"'{table}' AS table_name",
            f"{keys[0]} AS key_value",
            f"{'date' if 'date' in keys else 'date(NULL)'} AS key_date",
            "updated_at",
            "reason",
        )
        for table, keys in RAW_KEYS.items()
    )


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each source's watermark and return the old and new values."""
    warehouse = DataFolder(spark, data_dir).warehouse(*RAW_TABLES, watermarks.TABLE)
    return watermarks.advance_marks(warehouse)


def watermark_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the changes past the watermark and return the updated raw bookings."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_bookings", watermarks.TABLE)
    changes = data.table("booking_changes").select(*BOOKINGS.names, "change_id")
    watermarks.load_increment(warehouse, "bookings", changes, sequence=["change_id"])
    return warehouse.read("raw_bookings")


def export_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer dimension as CSV files, and read them back."""
    data = DataFolder(spark, data_dir)
    folder = create_scratch_folder(spark)
    export.export_csv(marts.dim_customer(data.customers()), folder)
    return export.read_export(spark, folder, CUSTOMERS)


def synthetic_bookings(
    spark: SparkSession, data_dir: str, today: date = STORED_ON
) -> DataFrame:
    """Generate as many synthetic bookings as are stored, using existing customers and workers."""
    data = DataFolder(spark, data_dir)
    row_count = data.table("raw_bookings").count()
    now = datetime.combine(today, time())
    return synthetic.bookings(data.customers(), data.workers(), row_count, now)


def _load_source(data: DataFolder, source: str) -> DataFrame:
    warehouse = data.warehouse(raw_table_name(source))
    load.load_csv(warehouse, source, load.csv_paths(data.delivery(source))[source])
    return warehouse.read(raw_table_name(source))
