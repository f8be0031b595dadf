"""Generate synthetic customers, workers, bookings and weather for demos and load tests of any size.

Output is deterministic: the same arguments produce the same rows on any cluster.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    element_at,
    format_string,
    lit,
    sequence,
    struct,
    to_json,
    transform,
    when,
)

from bookmart.functions.draws import RandomSampler
from bookmart.functions.predicates import all_not_null
from bookmart.functions.times import timestamp_literal
from bookmart.operators.timeline import with_global_row_number
from bookmart.schemas import BOOKINGS, CHANNELS, MONEY, WORKER_TYPES
from bookmart.sources.weather import ARCHIVE_FIELD_NAMES

# The default seed and cities.
SEED = 42
CITIES = ("Dubai", "Abu Dhabi", "Sharjah")

# Distribution parameters for the generated data. Pairs are inclusive (min, max) ranges.
STATUS_PERCENT = {"completed": 70, "canceled": 20, "pending": 10}
ACTIVE_SHARE = 0.9
PRICE_CENTS = (8_000, 40_000)
CUSTOMER_AGE_DAYS = (180, 365)
WORKER_AGE_DAYS = (300, 365)
BOOKING_AGE_DAYS = (0, 180)
MINUTES_TO_ASSIGN = (0, 480)
MINUTES_TO_COMPLETE = (60, 480)
MINUTES_TO_CANCEL = (5, 120)
MINUTES_TO_UPDATE = (0, 4_320)
WEATHER_TENTHS = {
    "temp_max": (240, 450),
    "temp_min": (120, 240),
    "precipitation": (0, 20),
    "windspeed_max": (50, 400),
}

_GIVEN_NAMES = (
    "Amal",
    "Bela",
    "Chen",
    "Dara",
    "Eli",
    "Farah",
    "Gita",
    "Hani",
    "Ines",
    "Jun",
)
_FAMILY_NAMES = (
    "Arden",
    "Brook",
    "Cedar",
    "Dune",
    "Ember",
    "Frost",
    "Grove",
    "Heath",
    "Isle",
)
_SECOND = timedelta(seconds=1)
_MINUTE = timedelta(minutes=1)
_DAY = timedelta(days=1)


def customers(
    spark: SparkSession,
    count: int,
    now: datetime,
    cities: Sequence[str] = CITIES,
    seed: int = SEED,
) -> DataFrame:
    sampler = RandomSampler(seed, lit("customer"), col("id"))
    return spark.range(1, count + 1).select(
        format_string("C%05d", "id").alias("customer_id"),
        _random_name(sampler).alias("full_name"),
        format_string("customer%d@example.com", "id").alias("email"),
        format_string("%012d", sampler.integer("phone", 0, 10**12 - 1)).alias("phone"),
        sampler.choice("city", cities).alias("city"),
        *_random_audit_timestamps(sampler, now, CUSTOMER_AGE_DAYS),
    )


def workers(
    spark: SparkSession,
    count: int,
    now: datetime,
    cities: Sequence[str] = CITIES,
    seed: int = SEED,
) -> DataFrame:
    sampler = RandomSampler(seed, lit("worker"), col("id"))
    return spark.range(1, count + 1).select(
        format_string("W%05d", "id").alias("worker_id"),
        _random_name(sampler).alias("worker_name"),
        sampler.choice("type", WORKER_TYPES).alias("worker_type"),
        sampler.choice("city", cities).alias("city"),
        (sampler.fraction("active") < ACTIVE_SHARE).alias("is_active"),
        *_random_audit_timestamps(sampler, now, WORKER_AGE_DAYS),
    )


def bookings(
    customers_df: DataFrame,
    workers_df: DataFrame,
    count: int,
    now: datetime,
    seed: int = SEED,
) -> DataFrame:
    """Generate bookings for the given customers and workers, which may be synthetic or real.

    Each booking uses either the customer's city or the worker's.
    """
    sampler = RandomSampler(seed, lit("booking"), col("id"))
    bookings_df = customers_df.sparkSession.range(1, count + 1)
    for role, people_df in {"customer": customers_df, "worker": workers_df}.items():
        people_df = people_df.where(all_not_null(f"{role}_id"))
        indexed_df = with_global_row_number(
            people_df.select(f"{role}_id", "city"), [f"{role}_id", "city"], "seat"
        )
        people_count = indexed_df.count()
        if count and not people_count:
            raise ValueError(f"There is no {role} to book with")
        sampled_df = bookings_df.withColumn(
            "seat", sampler.integer(role, 1, max(people_count, 1))
        )
        bookings_df = sampled_df.join(
            indexed_df.withColumnRenamed("city", f"{role}_city"), "seat"
        ).drop("seat")

    def add_delay(start: Column, label: str, minutes: tuple[int, int]) -> Column:
        return start + sampler.integer(label, *minutes) * lit(_MINUTE)

    status = sampler.weighted("status", STATUS_PERCENT)
    requested_at = _random_timestamp(sampler, now, BOOKING_AGE_DAYS)
    assigned_at = add_delay(requested_at, "assign", MINUTES_TO_ASSIGN)
    use_customer_city = sampler.fraction("city") < 0.5
    columns = {
        "booking_id": format_string("B%06d", "id"),
        "city": when(use_customer_city, col("customer_city")).otherwise(
            col("worker_city")
        ),
        "channel": sampler.choice("channel", CHANNELS),
        "status": status,
        "price": (sampler.integer("price", *PRICE_CENTS) / 100).cast(MONEY),
        "requested_at": requested_at,
        "assigned_at": assigned_at,
        "completed_at": when(
            status == "completed", add_delay(assigned_at, "end", MINUTES_TO_COMPLETE)
        ),
        "canceled_at": when(
            status == "canceled", add_delay(assigned_at, "end", MINUTES_TO_CANCEL)
        ),
        "updated_at": add_delay(requested_at, "update", MINUTES_TO_UPDATE),
    }
    return bookings_df.withColumns(columns).select(*BOOKINGS.names)


def weather_responses(
    spark: SparkSession,
    date_range: tuple[date, date],
    now: datetime,
    cities: Sequence[str] = CITIES,
    seed: int = SEED,
) -> DataFrame:
    """Generate one successful archive API response per city, covering the date range."""
    dates = sequence(*map(lit, date_range))

    def build_series(measure: str) -> Column:
        def sample_value(day: Column) -> Column:
            return (
                RandomSampler(seed, col("id"), day).integer(
                    measure, *WEATHER_TENTHS[measure]
                )
                / 10
            )

        return transform(dates, sample_value).alias(ARCHIVE_FIELD_NAMES[measure])

    daily = struct(dates.alias("time"), *map(build_series, ARCHIVE_FIELD_NAMES))
    return spark.range(1, len(cities) + 1).select(
        col("id").alias("response_id"),
        element_at(lit(list(cities)), col("id").cast("int")).alias("city"),
        timestamp_literal(now).alias("fetched_at"),
        lit(200).alias("http_status"),
        to_json(struct(daily.alias("daily"))).alias("body"),
    )


def _random_name(sampler: RandomSampler) -> Column:
    given_name = sampler.choice("given", _GIVEN_NAMES)
    family_name = sampler.choice("family", _FAMILY_NAMES)
    return concat_ws(" ", given_name, family_name)


def _random_timestamp(
    sampler: RandomSampler, now: datetime, age_days: tuple[int, int]
) -> Column:
    age_seconds = (days * (_DAY // _SECOND) for days in age_days)
    return timestamp_literal(now) - sampler.integer("age", *age_seconds) * lit(_SECOND)


def _random_audit_timestamps(
    sampler: RandomSampler, now: datetime, age_days: tuple[int, int]
) -> list[Column]:
    """Return random `created_at` and `updated_at` columns. `updated_at` is never after `now`."""
    created_at = _random_timestamp(sampler, now, age_days)
    updated_at = created_at + sampler.integer("change", 0, min(age_days)) * lit(_DAY)
    return [created_at.alias("created_at"), updated_at.alias("updated_at")]
