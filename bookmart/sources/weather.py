"""Read and parse weather archive API logs: one JSON line per call, with the raw response in `body`.

A response's `daily` object holds parallel arrays: the dates in `time`, and one for each measure.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    expr,
    from_json,
    isnull,
    lit,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DateType

from bookmart.functions.parsing import prevent_inlining, strict_cast
from bookmart.schemas import WEATHER_RESPONSES
from bookmart.sources.files import literal_path

# Maps each measure column to its field name in the archive API.
ARCHIVE_FIELD_NAMES = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precipitation": "precipitation_sum",
    "windspeed_max": "windspeed_10m_max",
}

# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_MEASURE_ARRAYS_DDL = ", ".join(
    f"{name}: array<double>" for name in ARCHIVE_FIELD_NAMES.values()
)
_FULL_RESPONSE_DDL = f"daily: struct<time: array<string>, {_MEASURE_ARRAYS_DDL}>"
_DATES_ONLY_DDL = "daily: struct<time: array<string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_responses(
    reader: DataFrameReader | DataStreamReader, *paths: str
) -> DataFrame:
    """Read responses from JSON files or directories. A corrupt line counts as a failed call."""
    escaped_paths = list(map(literal_path, paths))
    source = escaped_paths[0] if len(escaped_paths) == 1 else escaped_paths
    return reader.schema(WEATHER_RESPONSES).json(source, recursiveFileLookup=True)


def write_responses(responses: DataFrame, folder: str) -> None:
    responses.write.options(**JSON_OPTIONS).json(folder)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with the call's `outcome` and, if that is `ok`, its typed `daily` arrays.

    The other outcomes are `failed` (status is not 200), `malformed` (not a JSON object), `no_data`
    (no dates) and `incomplete` (a measure is missing, non-numeric or the wrong length). Only
    responses that are not `ok` are parsed again to classify the error.
    """
    is_http_ok = expr("http_status <=> 200")
    parsed_daily = when(is_http_ok, _parse_json_object(_FULL_RESPONSE_DDL)["daily"])
    is_complete = " AND ".join(
        f"array_size(daily.{name}) = array_size(daily.time)"
        for name in ARCHIVE_FIELD_NAMES.values()
    )
    outcome = (
        when(~is_http_ok, "failed")
        .when(expr(f"array_size(daily.time) > 0 AND {is_complete}"), "ok")
        .when(_parse_json_object(fields="").isNull(), "malformed")
        .when(
            array_size(_parse_json_object(_DATES_ONLY_DDL)["daily"]["time"]) > 0,
            "incomplete",
        )
        .otherwise("no_data")
    )
    result_cols = {"outcome": outcome, "daily": expr(f"if({is_complete}, daily, NULL)")}
    return (
        responses.withColumn("daily", prevent_inlining(parsed_daily))
        .withColumns(result_cols)
        .drop("body")
    )


def explode_response_days(parsed: DataFrame) -> DataFrame:
    """Explode valid responses to one row per array position. Invalid dates are kept as null."""
    arrays = ", ".join(
        f"daily.{name}" for name in ["time", *ARCHIVE_FIELD_NAMES.values()]
    )
    days_df = parsed.selectExpr(
        "*", f"posexplode(arrays_zip({arrays})) AS (place, day)"
    ).selectExpr(
        "response_id",
        "place + 1 AS day_no",
        "city",
        "day.time AS date",
        *[
            f"day.{api_field} AS {column}"
            for column, api_field in ARCHIVE_FIELD_NAMES.items()
        ],
        "fetched_at AS updated_at",
    )
    return days_df.withColumn("date", strict_cast(col("date"), DateType()))


def fetch_outcomes(parsed: DataFrame) -> DataFrame:
    """Summarize each API call with its outcome, total and invalid date counts, and date range."""
    dates = transform("daily.time", lambda date_str: strict_cast(date_str, DateType()))
    return parsed.withColumn("dates", dates).select(
        "response_id",
        "city",
        "fetched_at",
        "outcome",
        _array_size_or_zero(col("dates")).alias("day_count"),
        _array_size_or_zero(F.filter("dates", isnull)).alias("bad_dates"),
        array_min("dates").alias("first_date"),
        array_max("dates").alias("last_date"),
    )


def write_unusable(parsed: DataFrame, folder: str) -> None:
    """Quarantine the responses that have no usable data, along with their city and outcome."""
    write_responses(parsed.where("outcome != 'ok'").drop("daily"), folder)


def _parse_json_object(fields: str) -> Column:
    """Parse the given fields from `body`, or return null if it is not exactly one JSON object.

    Spark ignores content after the first JSON value, so the body is wrapped in an array to detect
    it. Spark may also skip errors inside a field, so only an empty schema catches all of them.
    """
    wrapped_body = expr("'[' || body || ',{}]'")
    parsed = from_json(wrapped_body, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)
    return transform(
        array(parsed), lambda items: when(array_size(items) == 2, items[0])
    )[0]


def _array_size_or_zero(values: Column) -> Column:
    return coalesce(array_size(values), lit(0)).cast("bigint")
