"""Business measures over the booking fact table, shared by all reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

OUTCOME_COUNT_COLUMNS = ("bookings_total", "bookings_completed", "bookings_canceled")
DURATION_COLUMNS = ("minutes_to_assign", "minutes_to_complete")


def outcome_counts() -> list[Column]:
    """Return aggregates that count total, completed and canceled bookings."""
    return [
        expr("count(*) AS bookings_total"),
        expr("sum(is_completed) AS bookings_completed"),
        expr("sum(is_canceled) AS bookings_canceled"),
    ]


def average_durations() -> list[Column]:
    """Return aggregates for the mean minutes to assignment and from assignment to completion."""
    return [expr(f"avg({name}) AS avg_{name}") for name in DURATION_COLUMNS]


def revenue() -> Column:
    """Sum the price of completed bookings, returning 0 if there are none."""
    return to_money(expr("sum(if(is_completed = 1, price, NULL))")).alias("revenue")


def to_money(amount: Column) -> Column:
    """Cast an amount to the decimal type used for revenue, treating null as 0."""
    return coalesce(amount, lit(0)).cast("decimal(20,2)")


def fill_rate() -> Column:
    return _percent("bookings_completed", "bookings_total").alias("fill_rate_pct")


def cancellation_rate() -> Column:
    return _percent("bookings_canceled", "bookings_total").alias(
        "cancellation_rate_pct"
    )


def _percent(part: str, total: str) -> Column:
    """Return a percentage rounded half up to two decimals. Integer math keeps ties exact."""
    return expr(f"((20000 * {part} + {total}) div nullif(2 * {total}, 0)) / 100")
