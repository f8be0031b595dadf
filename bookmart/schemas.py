"""Explicit schemas for the raw tables and their source inputs. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)

# Accepted values. Stored data may contain others, which the data quality checks report.
CHANNELS = ("app", "web", "call_center")
WORKER_TYPES = ("live_in", "live_out")
STATUSES = ("pending", "completed", "canceled")


def table_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


CUSTOMERS = table_schema(
    customer_id=TEXT,
    full_name=TEXT,
    email=TEXT,
    phone=TEXT,
    city=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

WORKERS = table_schema(
    worker_id=TEXT,
    worker_name=TEXT,
    worker_type=TEXT,
    city=TEXT,
    is_active=BooleanType(),
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
WORKER_ATTRIBUTES = ("worker_name", "worker_type", "city", "is_active")

BOOKINGS = table_schema(
    booking_id=TEXT,
    customer_id=TEXT,
    worker_id=TEXT,
    city=TEXT,
    channel=TEXT,
    status=TEXT,
    price=MONEY,
    requested_at=TIMESTAMP,
    assigned_at=TIMESTAMP,
    completed_at=TIMESTAMP,
    canceled_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

WEATHER = table_schema(
    city=TEXT,
    date=DateType(),
    temp_max=DoubleType(),
    temp_min=DoubleType(),
    precipitation=DoubleType(),
    windspeed_max=DoubleType(),
    updated_at=TIMESTAMP,
)
WEATHER_MEASURES = ("temp_max", "temp_min", "precipitation", "windspeed_max")

WATERMARKS = table_schema(source_name=TEXT, last_updated_at=TIMESTAMP)

BOOKING_CHANGES = table_schema(
    change_id=LongType(),
    batch_no=IntegerType(),
    received_at=TIMESTAMP,
    **_column_types(BOOKINGS),
)

WORKER_EXTRACTS = table_schema(run_no=IntegerType(), **_column_types(WORKERS))

WEATHER_RESPONSES = table_schema(
    response_id=LongType(),
    city=TEXT,
    fetched_at=TIMESTAMP,
    http_status=IntegerType(),
    body=TEXT,
)

SERVICE_CITIES = table_schema(
    city=TEXT, latitude=DoubleType(), longitude=DoubleType(), time_zone=TEXT
)

CSV_LINES = table_schema(
    line_id=LongType(), file_name=TEXT, line_no=IntegerType(), line_text=TEXT
)

# Raw tables and the merge keys used to upsert into them.
RAW_TABLES = {
    "raw_customers": CUSTOMERS,
    "raw_workers": WORKERS,
    "raw_bookings": BOOKINGS,
    "raw_weather": WEATHER,
}
RAW_KEYS = {
    "raw_customers": ("customer_id",),
    "raw_workers": ("worker_id",),
    "raw_bookings": ("booking_id",),
    "raw_weather": ("city", "date"),
}

# All tables in a data folder: existing warehouse state and source data not yet loaded.
INPUT_TABLES = {
    **RAW_TABLES,
    "customers_csv": CSV_LINES,
    "workers_csv": CSV_LINES,
    "bookings_csv": CSV_LINES,
    "weather_responses": WEATHER_RESPONSES,
    "booking_changes": BOOKING_CHANGES,
    "worker_extracts": WORKER_EXTRACTS,
    "service_cities": SERVICE_CITIES,
    "ingestion_watermarks": WATERMARKS,
}


def raw_table_name(source: str) -> str:
    """Return the raw table name for a source such as `bookings`."""
    return f"raw_{source}"
