"""Data quality queries: tests, failing rows, freshness, profiling and change feed latency."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from bookmart.plans import assertions, estimates, feed, quality, staging
from bookmart.plans.assertions import Relationship
from bookmart.queries.inputs import STORED_ON, DataFolder
from bookmart.queries.models import build_full_warehouse

RELATIONSHIPS = (
    Relationship("orders", "o_custkey", "customer", "c_custkey"),
    Relationship("orders", "o_orderkey", "lineitem", "l_orderkey"),
    Relationship("lineitem", "l_orderkey", "orders", "o_orderkey"),
    Relationship("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    Relationship("events", "user_id", "customer", "c_custkey"),
    Relationship("raw_bookings", "city", "service_cities"),
)


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every data test on the raw tables and return the results."""
    return assertions.outcomes(
        assertions.SOURCE_TESTS, DataFolder(spark, data_dir).table
    )


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, run every data test on them and return the results."""
    warehouse = build_full_warehouse(DataFolder(spark, data_dir))
    return assertions.outcomes(assertions.MART_TESTS, warehouse.read)


def relationship_tests_by_field(
    spark: SparkSession, data_dir: str, tests: Sequence[Relationship] = RELATIONSHIPS
) -> DataFrame:
    """Run referential integrity tests between arbitrary columns of the input tables."""
    return assertions.run_relationship_tests(tests, DataFolder(spark, data_dir).table)


def duplicate_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each raw table."""
    return quality.find_duplicate_keys(DataFolder(spark, data_dir).raw_tables())


def orphan_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings whose customer or worker is missing from its dimension."""
    data = DataFolder(spark, data_dir)
    customer_ids = staging.staged_ids(data.table("raw_customers"), "customer_id")
    worker_ids = staging.staged_ids(data.table("raw_workers"), "worker_id")
    return quality.orphan_bookings(data.requests(), customer_ids, worker_ids)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime = datetime.combine(STORED_ON, time()),
    warn_after: timedelta = quality.WARN_AFTER,
    error_after: timedelta = quality.ERROR_AFTER,
) -> DataFrame:
    """Return the age of each raw table's latest row and the table's freshness status."""
    raw_tables = DataFolder(spark, data_dir).raw_tables()
    return quality.check_freshness(raw_tables, checked_at, warn_after, error_after)


def booking_timeline_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings with an inconsistent status or timestamps."""
    return quality.timeline_violations(DataFolder(spark, data_dir).fact())


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null, blank and approximate distinct counts for every raw column."""
    return estimates.column_profile(DataFolder(spark, data_dir).raw_tables())


def approx_dominant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers, workers and cities with about 1% or more of raw bookings."""
    raw_bookings = DataFolder(spark, data_dir).table("raw_bookings")
    return estimates.dominant_accounts(staging.booking_versions(raw_bookings))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late, duplicate and out-of-order records in each batch of booking changes."""
    return feed.arrival_profile(DataFolder(spark, data_dir).table("booking_changes"))
