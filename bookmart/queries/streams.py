"""Queries that run each streaming job until it has processed all of its recorded input."""

from pyspark.sql import DataFrame, SparkSession

from bookmart.jobs import load
from bookmart.queries.inputs import DataFolder
from bookmart.streaming import ingest, live, monitors
from bookmart.streaming.feeds import SHUFFLE_PARTITIONS_SETTING, Feed, await_stream


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking CSV files into the landing table and return it."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    feed = _create_feed(
        spark, load.csv_paths(data.delivery("bookings", whole_files=True))["bookings"]
    )
    await_stream(ingest.land_bookings(warehouse, feed))
    return warehouse.read(ingest.LANDING_TABLE)


def stream_bookings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the raw bookings table and return it."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_bookings")
    await_stream(ingest.upsert_bookings(warehouse, _booking_changes_feed(data)))
    return warehouse.read("raw_bookings")


def stream_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive API responses and return the latest weather per city and date."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    feed = _create_feed(spark, load.weather_path(data.delivery("weather")))
    await_stream(ingest.keep_latest_weather(warehouse, feed))
    return warehouse.read(ingest.LATEST_WEATHER)


def stream_worker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the extracts into the worker history, inserting late-arriving versions in order."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    await_stream(
        ingest.keep_worker_history(
            warehouse, _create_feed(spark, data.path("worker_extracts"))
        )
    )
    return ingest.worker_history(warehouse)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily city metrics from the change feed and return them."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_bookings")
    await_stream(live.keep_daily_metrics(warehouse, _booking_changes_feed(data)))
    return live.daily_metrics(warehouse)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the anomalous city-days from the change feed and return them."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_bookings")
    await_stream(live.keep_anomaly_alerts(warehouse, _booking_changes_feed(data)))
    return warehouse.read(live.ALERTS)


def stream_assignment_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and return the bookings that breach the eight-hour assignment SLA."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_bookings")
    await_stream(live.keep_assignment_breaches(warehouse, _booking_changes_feed(data)))
    return warehouse.read(live.SLA_BREACHES)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the booking updates in the change feed per city and hour."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    await_stream(monitors.count_hourly_activity(warehouse, _booking_changes_feed(data)))
    return warehouse.read(monitors.HOURLY_ACTIVITY)


def stream_feed_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and relationship test failures in the change feed per daily batch."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse("raw_customers", "raw_workers")
    await_stream(monitors.count_feed_failures(warehouse, _booking_changes_feed(data)))
    return warehouse.read(monitors.FEED_FAILURES)


def _booking_changes_feed(data: DataFolder) -> Feed:
    return _create_feed(data.spark, data.path("booking_changes"))


def _create_feed(spark: SparkSession, folder: str) -> Feed:
    """Create a feed with one state partition per core, unless the session sets shuffle partitions."""
    num_partitions = int(
        spark.conf.get(
            SHUFFLE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
        )
    )
    return Feed(folder, state_partitions=num_partitions)
