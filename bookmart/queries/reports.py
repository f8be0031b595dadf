"""Dashboard reports on bookings, customers, workers and weather."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bookmart.plans import customers, estimates, feed, kpis, weather, workers
from bookmart.queries.inputs import RUN_DATE, DataFolder


def booking_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized table of bookings with their customer and worker attributes."""
    data = DataFolder(spark, data_dir)
    details_df = kpis.booking_details(data.requests(), data.customers(), data.workers())
    return _publish_and_read(data, "booking_details", details_df)


def kpis_daily_city_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, rates, durations and revenue by date, city and channel."""
    return kpis.daily_by_channel(DataFolder(spark, data_dir).fact())


def kpi_monthly_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly KPIs by city and channel, with subtotals and exact customer counts."""
    return kpis.monthly_subtotals(DataFolder(spark, data_dir).requests())


def weekly_city_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly bookings and revenue per city, with change, cumulative revenue and rank."""
    return kpis.weekly_trends(DataFolder(spark, data_dir).requests())


def assignment_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of time to assignment by city and channel."""
    return kpis.assignment_percentiles(DataFolder(spark, data_dir).fact())


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of assignment and completion times by channel."""
    return estimates.duration_percentiles(DataFolder(spark, data_dir).fact())


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bookings opened, closed and still open per city and day."""
    return kpis.open_backlog(DataFolder(spark, data_dir).fact())


def booking_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize booking status transitions in the change feed and their durations."""
    return feed.status_transitions(DataFolder(spark, data_dir).table("booking_changes"))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's bookings, spend, recency and most frequent channel."""
    data = DataFolder(spark, data_dir)
    return customers.lifetime_summary(data.customers(), data.requests())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers retained in each month after their first booking."""
    return customers.cohort_retention(DataFolder(spark, data_dir).requests())


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer IDs that resolve to the same person."""
    return customers.identity_groups(DataFolder(spark, data_dir).customers())


def rebooking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each canceled booking to the final booking in its rebooking chain."""
    return customers.rebooking_chains(DataFolder(spark, data_dir).fact())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, per month and overall from persisted daily sketches."""
    data = DataFolder(spark, data_dir)
    sketches = estimates.customer_sketches(data.requests())
    return estimates.active_customers(
        _publish_and_read(data, "customer_sketches", sketches)
    )


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per city over a trailing 30-day window."""
    sketches = estimates.customer_sketches(DataFolder(spark, data_dir).requests())
    return estimates.rolling_customers(sketches)


def worker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's performance metrics, ranked within their home city."""
    data = DataFolder(spark, data_dir)
    return workers.scorecard(data.workers(), data.fact())


def worker_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each worker's overlapping job intervals to show working time and double bookings."""
    return workers.busy_spells(DataFolder(spark, data_dir).fact())


def bookings_with_worker_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking to its worker's attributes as of the assignment time."""
    data = DataFolder(spark, data_dir)
    return workers.versions_at_assignment(data.fact(), data.worker_history())


def worker_supply_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily demand with its number of active workers."""
    data = DataFolder(spark, data_dir)
    return workers.supply_daily(data.requests(), data.worker_history())


def worker_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes between consecutive versions of each worker."""
    return workers.change_log(DataFolder(spark, data_dir).worker_history())


def weather_window_gaps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the date ranges in the fetch window where a service city has no weather data."""
    data = DataFolder(spark, data_dir)
    return weather.find_weather_gaps(
        data.table("service_cities"), data.weather(), run_date
    )


def weather_requests(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the archive API requests needed to backfill missing weather data, one per city."""
    data = DataFolder(spark, data_dir)
    return weather.archive_requests(
        data.table("service_cities"), run_date, data.weather()
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every city-day that has bookings, forward-filling missing weather data."""
    data = DataFolder(spark, data_dir)
    return weather.gap_fill(data.requests(), data.weather())


def weather_impact_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's demand and cancellations by precipitation level."""
    data = DataFolder(spark, data_dir)
    return weather.impact_by_rain(data.requests(), data.weather())


def weather_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each city's daily bookings on temperature, precipitation and wind speed."""
    data = DataFolder(spark, data_dir)
    return weather.demand_regression(data.requests(), data.weather())


def _publish_and_read(data: DataFolder, table: str, rows: DataFrame) -> DataFrame:
    warehouse = data.warehouse()
    warehouse.publish(table, rows)
    return warehouse.read(table)
