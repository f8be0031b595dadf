"""Demand anomaly reports: alternative baselines, per-channel series, episodes and attribution.

All windows run over daily aggregates, so each window partition has at most one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_sub,
    explode,
    max_by,
    row_number,
    when,
)

from bookmart.functions import measures
from bookmart.functions.predicates import all_not_null
from bookmart.operators.joins import lookup
from bookmart.operators.zscore import BASELINE_ROWS, with_clean_zscore, with_zscore
from bookmart.plans.marts import city_day_counts
from bookmart.scratch import materialize

SCORE_COLUMNS = ("ma30", "sd30", "zscore")
MIN_CLEAN_DAYS = 7


def detect_anomalous_days(daily_counts: DataFrame) -> DataFrame:
    """Return city-days that are anomalous against the city's previous 30 days in the input."""
    scored = with_zscore(daily_counts, "bookings_total", ["city"])
    return scored.where("is_anomaly").select(
        "date", "city", "bookings_total", *SCORE_COLUMNS
    )


def fill_date_gaps(daily_counts: DataFrame) -> DataFrame:
    """Zero-fill `bookings_total` for the first 30 days of each gap in a city's dates.

    Later days in a gap have an all-zero baseline and affect no other baseline. Skipping them
    prevents a mistyped year from generating centuries of rows.
    """
    gap_days_sql = "zeroifnull(datediff(lead(date) OVER (PARTITION BY city ORDER BY date), date) - 1)"
    return (
        daily_counts.selectExpr(
            "*", f"least({gap_days_sql}, {BASELINE_ROWS}) AS empty_days"
        )
        .selectExpr("*", "explode(sequence(0, empty_days)) AS step")
        .selectExpr(
            "date + step AS date",
            "city",
            "if(step = 0, bookings_total, 0) AS bookings_total",
        )
    )


def by_calendar_days(fact: DataFrame) -> DataFrame:
    """Detect anomalies against the previous 30 calendar days, including days with no bookings."""
    return detect_anomalous_days(fill_date_gaps(city_day_counts(fact))).select(
        "*", _anomaly_direction()
    )


def against_clean_baseline(fact: DataFrame) -> DataFrame:
    """Score every city-day against a baseline that excludes earlier anomalies."""
    scored = with_clean_zscore(
        city_day_counts(fact), "bookings_total", "city", MIN_CLEAN_DAYS
    )
    return scored.select(
        "date", "city", "bookings_total", "baseline_days", *SCORE_COLUMNS, "is_anomaly"
    )


def by_channel(fact: DataFrame) -> DataFrame:
    """Detect anomalies in daily booking and cancellation counts per city and channel."""
    group_keys = ["date", "city", "channel"]
    series = (
        fact.where(all_not_null("requested_date"))
        .withColumnRenamed("requested_date", "date")
        .groupBy(*group_keys)
        .agg(*measures.outcome_counts())
        .unpivot(
            group_keys,
            ["bookings_total", "bookings_canceled"],
            "metric_name",
            "metric_value",
        )
    )
    scored = with_zscore(series, "metric_value", ["city", "channel", "metric_name"])
    return scored.where("is_anomaly").select(*series.columns, *SCORE_COLUMNS)


def episodes(fact: DataFrame) -> DataFrame:
    """Group consecutive anomalous days with the same city and direction into episodes."""
    anomalies = detect_anomalous_days(city_day_counts(fact)).select(
        "*", _anomaly_direction()
    )
    date_window = Window.partitionBy("city", "direction").orderBy("date")
    islands = anomalies.withColumn(
        "run", date_sub("date", row_number().over(date_window))
    )
    episode_stats = islands.groupBy("city", "direction", "run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("day_count"),
        F.sum("bookings_total").alias("bookings_total"),
        F.sum(col("bookings_total") - col("ma30")).alias("excess_bookings"),
        max_by("zscore", F.abs("zscore")).alias("peak_zscore"),
    )
    metric_columns = ["day_count", "bookings_total", "excess_bookings", "peak_zscore"]
    return episode_stats.select(
        "city", "start_date", "end_date", "direction", *metric_columns
    )


def channel_contributions(fact: DataFrame) -> DataFrame:
    """Compute each channel's deviation from its own baseline mean on every anomalous city-day."""
    channel_counts = materialize(
        city_day_counts(fact, "channel").select(
            "date", "city", "channel", "bookings_total"
        )
    )
    daily_totals = channel_counts.groupBy("date", "city").agg(
        F.sum("bookings_total").alias("day_total")
    )
    trailing_window = (
        Window.partitionBy("city").orderBy("date").rowsBetween(-BASELINE_ROWS, 0)
    )
    scored = with_zscore(daily_totals, "day_total", ["city"]).withColumn(
        "dates", collect_list("date").over(trailing_window)
    )
    anomaly_columns = ["date", "city", "baseline_days", "zscore"]
    window_dates = scored.where("is_anomaly").select(
        *anomaly_columns, explode("dates").alias("seen_on")
    )
    window_counts = lookup(
        channel_counts.withColumnRenamed("date", "seen_on"),
        window_dates,
        ["city", "seen_on"],
        how="inner",
    )

    def sum_bookings_if(condition: Column) -> Column:
        return F.sum(when(condition, col("bookings_total")).otherwise(0))

    is_anomaly_date = col("seen_on") == col("date")
    channel_stats = window_counts.groupBy(*anomaly_columns, "channel").agg(
        sum_bookings_if(is_anomaly_date).alias("channel_bookings"),
        (sum_bookings_if(~is_anomaly_date) / col("baseline_days")).alias(
            "channel_baseline"
        ),
    )
    excess = (col("channel_bookings") - col("channel_baseline")).alias(
        "excess_bookings"
    )
    return channel_stats.select(
        "date",
        "city",
        "channel",
        "channel_bookings",
        "channel_baseline",
        excess,
        "zscore",
    )


def _anomaly_direction() -> Column:
    return when(col("zscore") > 0, "surge").otherwise("drop").alias("direction")
