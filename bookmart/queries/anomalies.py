"""Demand anomaly queries: alerts, alternative baselines, incidents and channel attribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bookmart.jobs.alert import write_alert
from bookmart.plans import alerts, anomalies
from bookmart.queries.inputs import RUN_DATE, DataFolder
from bookmart.queries.models import build_anomalies_warehouse


def anomaly_alert_rows(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback_days: int = alerts.LOOKBACK_DAYS,
) -> DataFrame:
    """Return the recent anomalies included in the alert, newest and most severe first."""
    anomalies_df = build_anomalies_warehouse(DataFolder(spark, data_dir)).read(
        "anomalies_daily"
    )
    return alerts.alert_rows(anomalies_df, run_date, lookback_days)


def anomaly_alert_message(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback_days: int = alerts.LOOKBACK_DAYS,
) -> DataFrame:
    """Write the alert to the outbox and return its chat message and payload."""
    warehouse = build_anomalies_warehouse(DataFolder(spark, data_dir))
    return write_alert(
        warehouse, warehouse.path("outbox", "alerts"), run_date, lookback_days
    )


def anomalies_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies against a 30-calendar-day baseline, zero-filling days without bookings."""
    return anomalies.by_calendar_days(DataFolder(spark, data_dir).requests())


def anomalies_clean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every city-day against a baseline that excludes earlier anomalies."""
    return anomalies.against_clean_baseline(DataFolder(spark, data_dir).requests())


def anomalies_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect booking and cancellation anomalies for each city and channel."""
    return anomalies.by_channel(DataFolder(spark, data_dir).requests())


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous days into incidents."""
    return anomalies.episodes(DataFolder(spark, data_dir).requests())


def anomaly_channel_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's contribution to each demand spike or drop."""
    return anomalies.channel_contributions(DataFolder(spark, data_dir).requests())
