"""Staging models: raw tables cast to their declared schemas, cleaned and deduplicated by ID.

IDs are trimmed of spaces; tabs and case are preserved. `status` and `email` are lowercased but
not trimmed. Cleaning runs before deduplication, so IDs that differ only in padding share a key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from bookmart.operators.latest import latest_per_key
from bookmart.schemas import RAW_TABLES
from bookmart.scratch import Materializer

_TRIMMED_COLUMNS = ("booking_id", "customer_id", "worker_id")
_LOWERCASED_COLUMNS = ("status", "email")


def customers(raw: DataFrame) -> DataFrame:
    return latest_per_key(
        raw.selectExpr(*_cleaned_column_exprs(raw, "raw_customers")), ["customer_id"]
    )


def workers(raw: DataFrame) -> DataFrame:
    return latest_per_key(
        raw.selectExpr(*_cleaned_column_exprs(raw, "raw_workers")), ["worker_id"]
    )


def bookings(raw: DataFrame, store: Materializer | None = None) -> DataFrame:
    """Return the latest version of each booking.

    With a `store`, single-version bookings skip the shuffle. See `latest_per_key`.
    """
    return latest_per_key(booking_versions(raw), ["booking_id"], store=store)


def booking_requests(raw: DataFrame, store: Materializer | None = None) -> DataFrame:
    """Return the same rows as `bookings`, without reading the assignment and outcome timestamps.

    These columns come last in the tie-break order, so pruning them never changes another column.
    """
    versions = booking_versions(raw).drop("assigned_at", "completed_at", "canceled_at")
    return latest_per_key(versions, ["booking_id"], store=store)


def booking_versions(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Clean every booking row, keeping superseded versions and duplicates."""
    return raw.selectExpr(
        *_cleaned_column_exprs(raw, "raw_bookings"), *passthrough_columns
    )


def weather(raw: DataFrame) -> DataFrame:
    """Cast to the declared schema only. Duplicate days are kept so data tests can detect them."""
    return raw.selectExpr(*_cleaned_column_exprs(raw, "raw_weather"))


def staged_ids(raw: DataFrame, column: str) -> DataFrame:
    """Return IDs as cleaned by staging, for callers that do not need deduplicated rows."""
    return raw.selectExpr(f"trim({column}) AS {column}")


def cleaned_row_struct(raw: DataFrame, table: str) -> Column:
    """Return the cleaned columns of a raw table as a single struct column."""
    return F.expr(f"struct({', '.join(_cleaned_column_exprs(raw, table))})")


def _cleaned_column_exprs(raw: DataFrame, table: str) -> list[str]:
    source_types = dict(raw.dtypes)

    def build_expr(field: StructField) -> str:
        expr = field.name
        target_type = field.dataType.simpleString()
        if source_types.get(field.name) != target_type:
            expr = f"CAST({expr} AS {target_type})"
        if field.name in _TRIMMED_COLUMNS:
            expr = f"trim({expr})"
        if field.name in _LOWERCASED_COLUMNS:
            expr = f"lower({expr})"
        # A redundant alias would prevent shuffle exchange reuse between two reads of a model.
        return expr if expr == field.name else f"{expr} AS {field.name}"

    return list(map(build_expr, RAW_TABLES[table]))
