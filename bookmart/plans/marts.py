"""Data marts: dimensions, the booking fact table, daily metrics and daily anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bookmart.functions import measures
from bookmart.functions.predicates import all_not_null
from bookmart.functions.times import count_minute_boundaries
from bookmart.operators.history import apply_scd2_extracts
from bookmart.operators.joins import fan_out
from bookmart.operators.repeat import repeat_rows
from bookmart.operators.zscore import BASELINE_ROWS, with_zscore
from bookmart.schemas import CUSTOMERS, WEATHER_MEASURES, WORKER_ATTRIBUTES, WORKERS


def dim_customer(staged: DataFrame) -> DataFrame:
    """Return one row per customer id. Ids that share an email or a phone are not merged."""
    return staged.select(*CUSTOMERS.names)


def dim_worker(staged: DataFrame) -> DataFrame:
    """Return one row per worker id, including inactive workers."""
    return staged.select(*WORKERS.names)


def workers_snapshot(
    extracts: DataFrame, snapshot: DataFrame | None = None
) -> DataFrame:
    """Apply the runs in `extracts` to the SCD Type 2 snapshot. Ids are not trimmed."""
    return apply_scd2_extracts(
        snapshot, extracts, key="worker_id", version="updated_at", run="run_no"
    )


def dim_worker_history(snapshot: DataFrame) -> DataFrame:
    """Return all versions with their validity range. `is_current` is 1 if open-ended, else 0."""
    validity_columns = ["valid_from", "valid_to", "int(valid_to IS NULL) AS is_current"]
    return snapshot.selectExpr("worker_id", *WORKER_ATTRIBUTES, *validity_columns)


def dim_worker_current(history: DataFrame) -> DataFrame:
    """Return each worker's current version, including workers missing from later extracts."""
    return history.where("is_current = 1").select(
        "worker_id", *WORKER_ATTRIBUTES, "valid_from"
    )


def fact_bookings(staged: DataFrame) -> DataFrame:
    """Add durations, outcome flags and the request date to staged bookings.

    Durations count minute boundaries crossed. They do not depend on the status and may be negative.
    """
    durations = {
        "minutes_to_assign": count_minute_boundaries("requested_at", "assigned_at"),
        "minutes_to_complete": count_minute_boundaries("assigned_at", "completed_at"),
    }
    return with_outcomes(staged.withColumns(durations))


def with_outcomes(staged: DataFrame) -> DataFrame:
    """Add the fact columns that are derived only from `status` and `requested_at`."""
    return staged.selectExpr(
        "*",
        "int(status <=> 'completed') AS is_completed",
        "int(status <=> 'canceled') AS is_canceled",
        "to_date(requested_at) AS requested_date",
    )


def city_day_counts(fact: DataFrame, *also_by: str) -> DataFrame:
    """Count booking outcomes per date and city, excluding null dates and cities."""
    valid_bookings = fact.where(all_not_null("requested_date", "city"))
    grouped = valid_bookings.groupBy(
        col("requested_date").alias("date"), "city", *also_by
    )
    return grouped.agg(*measures.outcome_counts())


def city_day_metrics(
    fact: DataFrame, with_cancellation_rate: bool = False
) -> DataFrame:
    """Compute counts, fill rate and mean durations per date and city, keeping null keys."""
    daily_metrics = fact.groupBy(col("requested_date").alias("date"), "city").agg(
        *measures.outcome_counts(), *measures.average_durations()
    )
    return daily_metrics.select(
        "date",
        "city",
        *measures.OUTCOME_COUNT_COLUMNS,
        measures.fill_rate(),
        *([measures.cancellation_rate()] if with_cancellation_rate else []),
        "avg_minutes_to_assign",
        "avg_minutes_to_complete",
    )


def metrics_daily(
    fact: DataFrame, weather: DataFrame, with_cancellation_rate: bool = False
) -> DataFrame:
    """Left join `city_day_metrics` to daily weather. Duplicate weather rows fan out the result."""
    daily_metrics = city_day_metrics(fact, with_cancellation_rate)
    return fan_out(
        daily_metrics,
        weather.select("city", "date", *WEATHER_MEASURES),
        ["city", "date"],
    )


def anomalies_daily(metrics: DataFrame, *also_by: str, copies: str = "1") -> DataFrame:
    """Compute each metrics row's z-score against the preceding 30 rows for its city.

    The window is row-based: days without bookings are skipped, and duplicate rows are consecutive.
    From the 31st copy of a row on, the baseline contains only that row's copies, so no window is
    needed. Each city's window partition is therefore bounded by its number of dates, however many
    duplicate weather rows exist. `also_by` adds partition columns that identify separate series.
    `copies` is a SQL expression for the number of rows that each metrics row represents.
    """
    group_keys = [*also_by, "date", "city", "bookings_total"]
    copy_counts = metrics.groupBy(*group_keys).agg(expr(f"sum({copies}) AS copies"))
    capped_copies = copy_counts.selectExpr(
        *group_keys, f"explode(sequence(1, least(copies, {BASELINE_ROWS}))) AS copy"
    )
    partition_keys = [*also_by, "city"]
    scored = with_zscore(
        capped_copies, "bookings_total", partition_keys, "date NULLS LAST, copy"
    )
    excess_copies = repeat_rows(copy_counts, f"copies - {BASELINE_ROWS}").selectExpr(
        *group_keys,
        "double(bookings_total) AS ma30",
        "0D AS sd30",
        "0D AS zscore",
        "false AS is_anomaly",
    )
    return scored.select(*excess_copies.columns).union(excess_copies)
