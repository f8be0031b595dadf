"""Model registry: each model's materialization, plan function and input tables.

Entries are in topological order, so every model comes after its dependencies.
"""

from collections.abc import Callable
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from bookmart.plans import (
    anomalies,
    customers,
    estimates,
    kpis,
    marts,
    quality,
    staging,
    weather,
    workers,
)

FACT_TABLE = "fact_bookings"


class Model(NamedTuple):
    kind: Literal["view", "table", "incremental"]
    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...]


def _view_model(plan: Callable[..., DataFrame], *inputs: str) -> Model:
    return Model("view", plan, inputs)


def _table_model(plan: Callable[..., DataFrame], *inputs: str) -> Model:
    return Model("table", plan, inputs)


# Core models, built on every run.
MODELS = {
    "stg_customers": _view_model(staging.customers, "raw_customers"),
    "stg_workers": _view_model(staging.workers, "raw_workers"),
    "stg_bookings": _view_model(staging.bookings, "raw_bookings"),
    "stg_weather": _view_model(staging.weather, "raw_weather"),
    "dim_customer": _table_model(marts.dim_customer, "stg_customers"),
    "dim_worker": _table_model(marts.dim_worker, "stg_workers"),
    "dim_worker_history": _table_model(marts.dim_worker_history, "workers_snapshot"),
    "dim_worker_current": _table_model(marts.dim_worker_current, "dim_worker_history"),
    FACT_TABLE: Model("incremental", marts.fact_bookings, ("stg_bookings",)),
    "metrics_daily": _table_model(marts.metrics_daily, FACT_TABLE, "stg_weather"),
    "anomalies_daily": _table_model(marts.anomalies_daily, "metrics_daily"),
}

# Dashboard tables, built on demand.
REPORTS = {
    "booking_details": _table_model(
        kpis.booking_details, FACT_TABLE, "dim_customer", "dim_worker"
    ),
    "kpis_daily_city_channel": _table_model(kpis.daily_by_channel, FACT_TABLE),
    "kpi_monthly_subtotals": _table_model(kpis.monthly_subtotals, FACT_TABLE),
    "weekly_city_trends": _table_model(kpis.weekly_trends, FACT_TABLE),
    "assignment_time_percentiles": _table_model(
        kpis.assignment_percentiles, FACT_TABLE
    ),
    "open_backlog_daily": _table_model(kpis.open_backlog, FACT_TABLE),
    "anomalies_calendar_days": _table_model(anomalies.by_calendar_days, FACT_TABLE),
    "anomalies_clean_baseline": _table_model(
        anomalies.against_clean_baseline, FACT_TABLE
    ),
    "anomalies_by_channel": _table_model(anomalies.by_channel, FACT_TABLE),
    "anomaly_episodes": _table_model(anomalies.episodes, FACT_TABLE),
    "anomaly_channel_contributions": _table_model(
        anomalies.channel_contributions, FACT_TABLE
    ),
    "customer_lifetime_summary": _table_model(
        customers.lifetime_summary, "dim_customer", FACT_TABLE
    ),
    "customer_cohort_retention": _table_model(customers.cohort_retention, FACT_TABLE),
    "customer_identity_groups": _table_model(customers.identity_groups, "dim_customer"),
    "rebooking_chains": _table_model(customers.rebooking_chains, FACT_TABLE),
    "worker_scorecard": _table_model(workers.scorecard, "dim_worker", FACT_TABLE),
    "worker_busy_spells": _table_model(workers.busy_spells, FACT_TABLE),
    "worker_supply_daily": _table_model(
        workers.supply_daily, FACT_TABLE, "dim_worker_history"
    ),
    "worker_change_log": _table_model(workers.change_log, "dim_worker_history"),
    "bookings_with_worker_version": _table_model(
        workers.versions_at_assignment, FACT_TABLE, "dim_worker_history"
    ),
    "weather_gap_fill": _table_model(weather.gap_fill, FACT_TABLE, "stg_weather"),
    "weather_impact_by_rain": _table_model(
        weather.impact_by_rain, FACT_TABLE, "stg_weather"
    ),
    "weather_demand_regression": _table_model(
        weather.demand_regression, FACT_TABLE, "stg_weather"
    ),
    "orphan_bookings": _table_model(
        quality.orphan_bookings, FACT_TABLE, "dim_customer", "dim_worker"
    ),
    "booking_timeline_checks": _table_model(quality.timeline_violations, FACT_TABLE),
    "customer_sketches": _table_model(estimates.customer_sketches, FACT_TABLE),
    "approx_active_customers": _table_model(
        estimates.active_customers, "customer_sketches"
    ),
    "approx_rolling_customers": _table_model(
        estimates.rolling_customers, "customer_sketches"
    ),
    "approx_duration_percentiles": _table_model(
        estimates.duration_percentiles, FACT_TABLE
    ),
}

BUILDABLE_MODELS = MODELS | REPORTS
