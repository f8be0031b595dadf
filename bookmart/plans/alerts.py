"""Build the rows, chat messages and JSON payloads for anomaly alerts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    date_sub,
    expr,
    format_string,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    unix_date,
    when,
)

from bookmart.operators.joins import lookup
from bookmart.operators.timeline import with_global_row_number

LOOKBACK_DAYS = 2

# Chat message templates.
ALERT_HEADER = "Anomalies detected:"
ALERT_LINE_FORMAT = "- %s | %s | bookings=%d | z=%.2f"
NO_ANOMALIES_MESSAGE = "No anomalies in the last {days} day(s)."
NULL_CITY_LABEL = "None"


def recent_anomalies(
    anomalies: DataFrame, run_date: date, lookback_days: int
) -> DataFrame:
    """Return anomalies dated on or after `run_date - lookback_days`, including future dates."""
    start_date = run_date - timedelta(days=lookback_days)
    recent = anomalies.where(col("is_anomaly") & (col("date") >= start_date))
    return recent.select("date", "city", "bookings_total", "zscore")


def alert_rows(
    anomalies: DataFrame, run_date: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Add `alert_rank` to recent anomalies, by date and then absolute z-score, both descending."""
    recent = recent_anomalies(anomalies, run_date, lookback_days)
    return with_global_row_number(recent, _alert_sort_keys(), "alert_rank").select(
        "alert_rank", *recent.columns
    )


def alert_message(
    anomalies: DataFrame, run_date: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return one row with the chat message and its JSON payload, even if there are no anomalies.

    Only anomalies within the lookback window are aggregated. If there are too many for one
    message, use `alert_pages`.
    """
    messages = recent_anomalies(anomalies, run_date, lookback_days).agg(*_listing())
    return _with_payload(_with_default_message(messages, lookback_days))


def alert_pages(
    anomalies: DataFrame,
    run_date: date,
    lines_per_page: int,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Paginate the lines of `alert_message` into numbered messages."""
    page = ceil(col("alert_rank") / lines_per_page).alias("page")
    ranked_alerts = alert_rows(anomalies, run_date, lookback_days)
    return _with_payload(ranked_alerts.groupBy(page).agg(*_listing()))


def alerts_per_run(
    anomalies: DataFrame,
    runs: DataFrame,
    last_batch: int,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build alert rows for each of the `runs` (`batch_no`, `run_date`) from its `anomalies`.

    An alert `is_new` if no earlier run raised it, and `is_confirmed` if the last run still flags
    its date and city. `runs` is safe to broadcast because it has only one row per run.
    """
    city_day_window = Window.partitionBy("date", "city")
    rank_window = Window.partitionBy("batch_no").orderBy(*_alert_sort_keys())
    return (
        anomalies.withColumn(
            "is_confirmed", F.max("batch_no").over(city_day_window) == last_batch
        )
        .join(broadcast(runs), "batch_no")
        .where(col("date") >= date_sub("run_date", lookback_days))
        .select(
            "batch_no",
            row_number().over(rank_window).cast("bigint").alias("alert_rank"),
            *["run_date", "date", "city", "bookings_total", "zscore"],
            (col("batch_no") == F.min("batch_no").over(city_day_window)).alias(
                "is_new"
            ),
            "is_confirmed",
        )
    )


def mark_previously_raised(alerts: DataFrame, previous_alerts: DataFrame) -> DataFrame:
    """Set `is_new` to false on `alerts_per_run` rows whose date and city match a previous alert."""
    previous_keys = previous_alerts.selectExpr(
        "date", "city", "true AS _known"
    ).distinct()
    joined = lookup(alerts, previous_keys, ["date", "city"], match_nulls=True)
    return joined.withColumn("is_new", expr("is_new AND _known IS NULL")).drop("_known")


def message_per_run(
    alerts: DataFrame, runs: DataFrame, lookback_days: int
) -> DataFrame:
    """Build an `alert_message` row for each `batch_no` in `runs` from `alerts_per_run` output."""
    messages = runs.join(
        alerts.groupBy("batch_no").agg(*_listing()), "batch_no", "left"
    )
    return _with_payload(_with_default_message(messages, lookback_days))


def _alert_sort_keys() -> list[Column]:
    """Return ascending sort keys for alerts. Z-scores are rounded so equal magnitudes tie."""
    return [
        -unix_date("date"),
        -F.round(F.abs("zscore"), 6),
        col("city").isNull(),
        col("city"),
        -col("zscore"),
    ]


def _listing() -> list[Column]:
    city = coalesce("city", lit(NULL_CITY_LABEL))
    # Round off floating-point error first so that half-even rounding sees exact halves.
    zscore = bround(F.round("zscore", 10), 2)
    line = format_string(
        ALERT_LINE_FORMAT, col("date").cast("string"), city, "bookings_total", zscore
    )
    lines = sort_array(collect_list(struct(*_alert_sort_keys(), line.alias("line"))))[
        "line"
    ]
    message = concat_ws("\n", lit(ALERT_HEADER), lines)
    return [count("*").alias("anomaly_count"), message.alias("message")]


def _with_default_message(messages: DataFrame, lookback_days: int) -> DataFrame:
    anomaly_message = when(col("anomaly_count") > 0, col("message"))
    return messages.withColumn(
        "message",
        anomaly_message.otherwise(NO_ANOMALIES_MESSAGE.format(days=lookback_days)),
    )


def _with_payload(messages: DataFrame) -> DataFrame:
    return messages.withColumn("payload", to_json(struct(col("message").alias("text"))))
