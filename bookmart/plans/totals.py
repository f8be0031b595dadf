"""Daily metrics as additive sums over signed bookings, so late changes apply incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from bookmart.functions import measures
from bookmart.functions.measures import DURATION_COLUMNS, OUTCOME_COUNT_COLUMNS
from bookmart.operators.joins import lookup
from bookmart.plans import marts

CITY_DAY_KEYS = ("date", "city")


def daily_totals(signed_bookings: DataFrame) -> DataFrame:
    """Aggregate signed bookings by date and city: outcome counts, and duration sums and counts."""
    exprs = {
        "bookings_total": "1",
        "bookings_completed": "is_completed",
        "bookings_canceled": "is_canceled",
        **{f"sum_{name}": f"zeroifnull({name})" for name in DURATION_COLUMNS},
        **{f"count_{name}": f"int({name} IS NOT NULL)" for name in DURATION_COLUMNS},
    }
    grouped = marts.fact_bookings(signed_bookings).groupBy(
        F.expr("requested_date AS date"), "city"
    )
    return grouped.agg(
        *[F.expr(f"sum(sign * {expr}) AS {name}") for name, expr in exprs.items()]
    )


def daily_counts(signed_bookings: DataFrame) -> DataFrame:
    """Return only the keys and outcome counts of `daily_totals`."""
    return daily_totals(signed_bookings).select(*CITY_DAY_KEYS, *OUTCOME_COUNT_COLUMNS)


def metrics(totals: DataFrame) -> DataFrame:
    """Derive the columns of `marts.city_day_metrics` from the daily totals."""
    means = [
        F.expr(f"try_divide(sum_{name}, count_{name}) AS avg_{name}")
        for name in DURATION_COLUMNS
    ]
    return totals.select(
        *CITY_DAY_KEYS, *OUTCOME_COUNT_COLUMNS, measures.fill_rate(), *means
    )


def restatements(stored_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the old and new counts for each city-day where `deltas` changes a count."""
    before = stored_totals.select(
        *CITY_DAY_KEYS, struct(*OUTCOME_COUNT_COLUMNS).alias("before")
    )
    changed = deltas.where(
        " OR ".join(f"{name} != 0" for name in OUTCOME_COUNT_COLUMNS)
    )
    columns = []
    for name in OUTCOME_COUNT_COLUMNS:
        old_count = f"zeroifnull(before.{name})"
        suffix = name.removeprefix("bookings_")
        columns += [
            f"{old_count} AS old_{suffix}",
            f"{old_count} + {name} AS new_{suffix}",
        ]
    return lookup(changed, before, CITY_DAY_KEYS, match_nulls=True).selectExpr(
        *CITY_DAY_KEYS, *columns
    )
