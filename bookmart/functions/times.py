"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

`date_trunc` and `timestampdiff` convert through the session time zone, so a daylight saving
transition can shift their results by an hour. Subtracting two TIMESTAMP_NTZ values avoids this.
Timestamps are passed as column names or SQL expression strings.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor


def timestamp_literal(value: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal. `lit` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value}'" if value else "CAST(NULL AS TIMESTAMP_NTZ)")


def count_minute_boundaries(start: str, end: str) -> Column:
    """Count the minute boundaries crossed from `start` to `end`: 00:00:59 to 00:01:00 is 1."""
    return expr(f"{_minute_index_sql(end)} - {_minute_index_sql(start)}")


def exact_seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end` as a decimal with microsecond precision."""
    return expr(f"CAST(({end}) - ({start}) AS DECIMAL(18, 6))")


def whole_seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end`, rounded down."""
    return floor(exact_seconds_between(start, end)).cast("bigint")


def floor_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(f"{_midnight_sql(timestamp)} + make_dt_interval(0, hour({timestamp}))")


def ceil_to_date(timestamp: str) -> Column:
    """Return the first date that starts at or after the timestamp."""
    return expr(
        f"date_add(to_date({timestamp}), int({timestamp} > {_midnight_sql(timestamp)}))"
    )


def _midnight_sql(timestamp: str) -> str:
    return f"CAST(to_date({timestamp}) AS TIMESTAMP_NTZ)"


def _minute_index_sql(timestamp: str) -> str:
    return f"bigint(CAST(({timestamp}) - TIMESTAMP_NTZ '{datetime.min}' AS INTERVAL MINUTE))"
