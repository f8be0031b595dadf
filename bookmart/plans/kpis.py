"""KPI reports on the booking fact table for the operations dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    lag,
    least,
    posexplode,
    to_date,
    trunc,
    try_divide,
    when,
)

from bookmart.functions import measures
from bookmart.functions.predicates import all_not_null
from bookmart.operators.joins import lookup
from bookmart.operators.levels import aggregate_grouping_sets
from bookmart.operators.ranks import (
    cumulative_histogram,
    nearest_rank_percentiles,
    rank_by_count,
)

ASSIGNMENT_LIMIT_MINUTES = 480

_SUBTOTAL_LEVELS = {
    "month_city_channel": ("month_start", "city", "channel"),
    "month_city": ("month_start", "city"),
    "month_channel": ("month_start", "channel"),
    "month": ("month_start",),
    "all": (),
}


def booking_details(
    fact: DataFrame, customers: DataFrame, workers: DataFrame
) -> DataFrame:
    """Left join bookings to their customer and worker attributes, which are null if unmatched."""
    id_columns = ["booking_id", "customer_id", "worker_id"]
    bookings = fact.select(
        *id_columns, "city", "channel", "status", "price", "requested_date"
    )
    customer_dim = customers.select(
        "customer_id",
        col("full_name").alias("customer_name"),
        col("email").alias("customer_email"),
        col("city").alias("customer_city"),
    )
    worker_dim = workers.select(
        "worker_id",
        "worker_name",
        "worker_type",
        col("city").alias("worker_city"),
        col("is_active").alias("worker_is_active"),
    )
    enriched = lookup(
        lookup(bookings, worker_dim, ["worker_id"]), customer_dim, ["customer_id"]
    )
    return enriched.select(
        *dict.fromkeys([*bookings.columns, *customer_dim.columns, *worker_dim.columns])
    )


def daily_by_channel(fact: DataFrame) -> DataFrame:
    """Compute counts, rates, mean durations and revenue per date, city and channel."""
    daily_metrics = fact.groupBy(
        col("requested_date").alias("date"), "city", "channel"
    ).agg(*measures.outcome_counts(), *measures.average_durations(), measures.revenue())
    return daily_metrics.select(
        "date",
        "city",
        "channel",
        *measures.OUTCOME_COUNT_COLUMNS,
        measures.fill_rate(),
        measures.cancellation_rate(),
        "avg_minutes_to_assign",
        "avg_minutes_to_complete",
        "revenue",
    )


def monthly_subtotals(fact: DataFrame) -> DataFrame:
    """Compute monthly metrics by city and channel, with subtotals and a grand total.

    Distinct customer counts are exact. Spark partitions that aggregation by customer, so the grand
    total causes no more skew than any other level.
    """
    subtotals = aggregate_grouping_sets(
        fact.withColumn("month_start", trunc("requested_date", "month")),
        _SUBTOTAL_LEVELS,
        *measures.outcome_counts(),
        count_distinct("customer_id").alias("customer_count"),
        measures.revenue(),
    )
    metric_columns = [
        *measures.OUTCOME_COUNT_COLUMNS,
        "customer_count",
        measures.fill_rate(),
        "revenue",
    ]
    return subtotals.select(
        "level_name", "month_start", "city", "channel", *metric_columns
    )


def weekly_trends(fact: DataFrame) -> DataFrame:
    """Compute weekly totals per city, with week-over-week change, running revenue and rank."""
    weekly_totals = (
        fact.where(all_not_null("requested_date", "city"))
        .groupBy("city", trunc("requested_date", "week").alias("week_start"))
        .agg(count("*").alias("bookings_total"), measures.revenue())
    )
    city_window = Window.partitionBy("city").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(city_window)) == 7
    )
    previous_total = when(
        is_consecutive_week, lag("bookings_total").over(city_window)
    ).otherwise(0)
    return rank_by_count(
        weekly_totals, ["week_start"], "bookings_total", "city_rank"
    ).select(
        *weekly_totals.columns,
        previous_total.alias("previous_total"),
        try_divide(
            100 * (col("bookings_total") - previous_total), previous_total
        ).alias("change_pct"),
        measures.to_money(F.sum("revenue").over(city_window)).alias("running_revenue"),
        "city_rank",
    )


def assignment_percentiles(fact: DataFrame) -> DataFrame:
    """Compute exact time-to-assign percentiles and the percentage assigned within eight hours."""
    wait_minutes = col("minutes_to_assign")
    histogram = cumulative_histogram(fact, ["city", "channel"], "minutes_to_assign")
    on_time_count = F.sum(
        when(wait_minutes <= ASSIGNMENT_LIMIT_MINUTES, col("frequency")).otherwise(0)
    )
    return histogram.groupBy("city", "channel").agg(
        F.sum("frequency").alias("bookings_total"),
        F.max("population").alias("timed_bookings"),
        *nearest_rank_percentiles(
            "minutes_to_assign", {f"p{p}_minutes": p for p in (50, 90, 99)}
        ),
        try_divide(100 * on_time_count, F.max("population")).alias("within_8h_pct"),
    )


def open_backlog(fact: DataFrame) -> DataFrame:
    """Count opened, closed and still-open bookings per city, for each day with activity.

    A booking closes at the earlier of its completion and cancellation, but never before its
    request date. Its status is ignored.
    """
    outcome_date = to_date(least("completed_at", "canceled_at"))
    close_date = when(
        outcome_date.isNotNull(), greatest(outcome_date, "requested_date")
    )
    events = fact.where(all_not_null("requested_date")).select(
        "city",
        posexplode(array("requested_date", close_date)).alias("is_closing", "date"),
    )
    daily_counts = (
        events.where(all_not_null("date"))
        .groupBy("city", "date")
        .agg(
            F.sum(1 - col("is_closing")).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
    )
    running_window = Window.partitionBy("city").orderBy("date")
    return daily_counts.withColumn(
        "open_at_end", F.sum(col("opened") - col("closed")).over(running_window)
    )
