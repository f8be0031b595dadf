"""Worker reports: performance, busy intervals, daily supply and change history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lag,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from bookmart.functions import measures
from bookmart.functions.predicates import all_not_null
from bookmart.functions.times import ceil_to_date
from bookmart.operators.joins import lookup
from bookmart.operators.ranks import rank_by_count
from bookmart.operators.timeline import Timeline, running_max, total
from bookmart.plans.marts import city_day_counts
from bookmart.schemas import WORKER_ATTRIBUTES


def scorecard(workers: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each worker's job counts, revenue, mean duration and home-city rank by completions."""
    worker_metrics = fact.groupBy("worker_id").agg(
        *measures.outcome_counts(), measures.revenue(), *measures.average_durations()
    )
    valid_workers = workers.where(all_not_null("worker_id"))
    scorecards = valid_workers.join(worker_metrics, "worker_id", "left").select(
        "worker_id",
        "city",
        "worker_type",
        *[zeroifnull(name).alias(name) for name in measures.OUTCOME_COUNT_COLUMNS],
        measures.fill_rate(),
        measures.to_money(col("revenue")).alias("revenue"),
        "avg_minutes_to_complete",
    )
    return rank_by_count(scorecards, ["city"], "bookings_completed", "city_rank")


def busy_spells(fact: DataFrame) -> DataFrame:
    """Merge each worker's overlapping or adjacent completed jobs into busy intervals (spells).

    A sweep line over start and end events counts concurrent jobs. A new interval begins at each
    event where no job was running.
    """
    events = (
        fact.where(
            "is_completed = 1 AND worker_id IS NOT NULL AND completed_at > assigned_at"
        )
        .selectExpr(
            "worker_id", "stack(2, assigned_at, 1, completed_at, -1) AS (moment, step)"
        )
        .groupBy("worker_id", "moment")
        .agg(expr("count_if(step = 1) AS started"), expr("sum(step) AS step"))
    )
    start_expr = "if(running = 0, moment, NULL)"
    timeline = (
        Timeline.of(events, ["worker_id"], ["moment"])
        .with_earlier(running=total("step"))
        .with_earlier(last_opening=running_max(start_expr))
    )
    spell_start = expr(f"coalesce({start_expr}, last_opening) AS spell_start")
    return timeline.rows.groupBy("worker_id", spell_start).agg(
        expr("max(moment) AS spell_end"),
        expr("sum(started) AS job_count"),
        expr("max(running + step) AS peak_jobs"),
    )


def versions_at_assignment(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Point-in-time join each booking to the worker version that was valid at assignment.

    A worker has at most one version per history run, so the join fan-out is small.
    """
    join_condition = (
        "valid_from <= assigned_at AND (valid_to IS NULL OR assigned_at < valid_to)"
    )
    bookings = fact.select("booking_id", "worker_id", "assigned_at")
    return lookup(bookings, history, ["worker_id"], where=join_condition).select(
        *bookings.columns,
        "valid_from",
        "worker_type",
        col("city").alias("worker_city"),
        col("is_active").alias("worker_is_active"),
    )


def supply_daily(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each city-day's bookings with the workers active there at the start of the day.

    Each version contributes +1 on its first date and -1 after its last. A running sum over the
    dates then gives the supply, avoiding a range join between days and versions.
    """
    boundaries = array(ceil_to_date("valid_to"), ceil_to_date("valid_from"))
    delta = 2 * col("is_start") - 1
    supply_deltas = (
        history.where(col("is_active") & all_not_null("city"))
        .select("city", "worker_type", posexplode(boundaries).alias("is_start", "date"))
        .where(all_not_null("date"))
        .groupBy("date", "city")
        .agg(
            F.sum(delta).alias("active_workers"),
            F.sum(when(col("worker_type") == "live_in", delta)).alias(
                "live_in_workers"
            ),
        )
    )
    demand = city_day_counts(fact).select("date", "city", "bookings_total")
    city_window = Window.partitionBy("city").orderBy("date")
    supply = {
        name: zeroifnull(F.sum(name).over(city_window))
        for name in ["active_workers", "live_in_workers"]
    }
    city_days = demand.unionByName(supply_deltas, allowMissingColumns=True).withColumns(
        supply
    )
    return city_days.where(all_not_null("bookings_total")).withColumn(
        "bookings_per_worker", try_divide("bookings_total", "active_workers")
    )


def change_log(history: DataFrame) -> DataFrame:
    """Return one row per worker version and attribute that changed from the previous version."""
    window = Window.partitionBy("worker_id").orderBy("valid_from")
    with_previous = history.withColumn(
        "before", lag(struct(*WORKER_ATTRIBUTES)).over(window)
    )
    stack_args = [
        f"'{name}', string(before.{name}), string({name})" for name in WORKER_ATTRIBUTES
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)})"
    unpivoted = with_previous.where(all_not_null("before")).selectExpr(
        "worker_id",
        "valid_from AS changed_at",
        f"{stack_expr} AS (column_name, old_value, new_value)",
    )
    return unpivoted.where("old_value IS DISTINCT FROM new_value")
