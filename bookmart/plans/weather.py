"""Weather reports: archive requests, coverage gaps and the effect of weather on demand."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    last,
    lit,
    struct,
    when,
)

from bookmart.functions import measures
from bookmart.functions.predicates import all_finite, all_not_null
from bookmart.operators.joins import lookup
from bookmart.operators.latest import latest_per_key
from bookmart.operators.regression import fit_least_squares
from bookmart.plans.marts import city_day_counts
from bookmart.schemas import WEATHER, WEATHER_MEASURES
from bookmart.sources.frames import empty_frame
from bookmart.sources.weather import ARCHIVE_FIELD_NAMES

# The fetch window ends ARCHIVE_LAG_DAYS before the run date and starts FETCH_SPAN_DAYS earlier.
ARCHIVE_LAG_DAYS = 7
FETCH_SPAN_DAYS = 200

LIGHT_RAIN_MM = 1
HEAVY_RAIN_MM = 10
MIN_REGRESSION_DAYS = 30


def fetch_window(run_date: date) -> tuple[date, date]:
    """Return the inclusive date range to request from the archive, which lags by a week."""
    end = run_date - timedelta(days=ARCHIVE_LAG_DAYS)
    return end - timedelta(days=FETCH_SPAN_DAYS), end


def archive_requests(
    cities: DataFrame, run_date: date, stored_weather: DataFrame | None = None
) -> DataFrame:
    """Build the parameters of one archive request per service city, covering the fetch window.

    With `stored_weather`, a request spans only the city's gaps; cities without gaps are skipped.
    """
    if stored_weather is None:
        stored_weather = empty_frame(cities.sparkSession, WEATHER)
    date_ranges = (
        find_weather_gaps(cities, stored_weather, run_date)
        .groupBy("city")
        .agg(
            F.min("gap_start").alias("start_date"),
            F.max("gap_end").alias("end_date"),
            F.sum("missing_days").alias("missing_days"),
        )
    )
    return cities.join(date_ranges, "city").withColumn(
        "daily", lit(",".join(ARCHIVE_FIELD_NAMES.values()))
    )


def find_weather_gaps(
    cities: DataFrame, weather: DataFrame, run_date: date
) -> DataFrame:
    """Return the date ranges in the fetch window where a service city has no stored weather."""
    start, end = fetch_window(run_date)
    covered = (
        weather.where(col("date").between(start, end)).select("city", "date").distinct()
    )
    end_sentinels = cities.select("city", lit(end + timedelta(days=1)).alias("date"))
    prev_date = lag("date").over(Window.partitionBy("city").orderBy("date"))
    expected_date = coalesce(date_add(prev_date, 1), lit(start))
    candidate_gaps = covered.unionByName(end_sentinels).select(
        "city",
        expected_date.alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        datediff("date", expected_date).cast("bigint").alias("missing_days"),
    )
    gaps = candidate_gaps.where(col("missing_days") > 0)
    return gaps.join(cities.select("city", "latitude", "longitude"), "city")


def latest_readings(weather: DataFrame) -> DataFrame:
    """Return the most recently fetched weather measures for each city and date."""
    valid_df = weather.where(all_not_null("city", "date"))
    return latest_per_key(valid_df, ["city", "date"]).select(
        "city", "date", *WEATHER_MEASURES
    )


def with_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join the weather measures on `city` and `date`, without duplicating or dropping rows."""
    return lookup(df, latest_readings(weather), ["city", "date"])


def rain_band() -> Column:
    rain = col("precipitation")
    return (
        when(rain.isNull() | rain.isNaN(), "unknown")
        .when(rain < LIGHT_RAIN_MM, "dry")
        .when(rain < HEAVY_RAIN_MM, "light")
        .otherwise("heavy")
        .alias("rain_band")
    )


def gap_fill(
    fact: DataFrame, weather: DataFrame, max_stale: int = ARCHIVE_LAG_DAYS
) -> DataFrame:
    """Forward-fill each city-day with the latest weather reading up to `max_stale` days old."""
    reading = struct(col("date").alias("weather_date"), *WEATHER_MEASURES)
    readings = latest_readings(weather).select("date", "city", reading.alias("reading"))
    city_days = city_day_counts(fact).select("date", "city", "bookings_total")
    city_window = Window.partitionBy("city").orderBy("date")
    filled = city_days.unionByName(readings, allowMissingColumns=True).withColumn(
        "reading", last("reading", ignorenulls=True).over(city_window)
    )
    days_stale = datediff("date", "reading.weather_date")
    recent = filled.withColumn("reading", when(days_stale <= max_stale, col("reading")))
    return recent.where(all_not_null("bookings_total")).select(
        *city_days.columns,
        "reading.weather_date",
        days_stale.alias("days_stale"),
        *[f"reading.{name}" for name in WEATHER_MEASURES],
    )


def impact_by_rain(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare each city's demand and cancellations across dry, light-rain and heavy-rain days."""
    band_totals = (
        with_weather(city_day_counts(fact), weather)
        .groupBy("city", rain_band())
        .agg(
            count("*").alias("day_count"),
            F.sum("bookings_total").alias("bookings_total"),
            F.sum("bookings_canceled").alias("bookings_canceled"),
        )
    )
    daily_avg = col("bookings_total") / col("day_count")
    dry_avg = F.max(when(col("rain_band") == "dry", daily_avg)).over(
        Window.partitionBy("city")
    )
    return band_totals.select(
        "*",
        daily_avg.alias("bookings_per_day"),
        measures.cancellation_rate(),
        (daily_avg / dry_avg).alias("demand_vs_dry"),
    )


def demand_regression(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a linear regression of daily bookings on temperature, rain and wind for each city.

    Cities with fewer than `MIN_REGRESSION_DAYS` observations are excluded.
    """
    features = ["temp_max", "precipitation", "windspeed_max"]
    city_days = with_weather(city_day_counts(fact), weather).where(
        all_finite(*features)
    )
    fits = fit_least_squares(city_days, ["city"], "bookings_total", features)
    valid_fits = fits.where(col("observations") >= MIN_REGRESSION_DAYS)
    return valid_fits.withColumnRenamed("observations", "day_count")
