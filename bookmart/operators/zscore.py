"""Rolling z-score anomaly detection on time series of counts.

The series are daily aggregates, so a window holds one row per calendar day regardless of booking
volume. The threshold check uses integer arithmetic, so a count that is exactly three standard
deviations from the mean is flagged on every machine and under every partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bookmart.functions.names import quote_identifiers, quoted

# The baseline window size, and the anomaly threshold in standard deviations from its mean.
BASELINE_ROWS = 30
ZSCORE_THRESHOLD = 3


def with_zscore(
    series_df: DataFrame, value_col: str, keys: Sequence[str], order_by: str = "date"
) -> DataFrame:
    """Score each row against a trailing window of its key's rows, sorted by the SQL in `order_by`.

    Adds `baseline_days`, `ma30`, `sd30`, `zscore` and `is_anomaly`. If the sample standard
    deviation is undefined or zero, the z-score is 0 and the row is not flagged.
    """
    value_col = quoted(value_col)
    return _score_over_window(
        series_df,
        value_col,
        value_col,
        f"PARTITION BY {quote_identifiers(keys)} ORDER BY {order_by} ROWS",
    )


def with_clean_zscore(
    series_df: DataFrame, value_col: str, key: str, min_days: int
) -> DataFrame:
    """Like `with_zscore` for one row per key and `date`, excluding anomalies from later baselines.

    Each flag depends on the earlier ones, so a key's days are collected into an array and folded in
    order to find the anomalous dates; the number of calendar days bounds the array size. The
    baselines are then a regular window over the remaining days.
    """
    key, value_col = quoted(key), quoted(value_col)
    day_value = f"day.{value_col}"
    num_days = "size(state.recent)"
    scaled_deviation = _scaled_deviation_sql(day_value, num_days, "state.sum")
    scaled_variance = _scaled_variance_sql(num_days, "state.sum", "state.squares")
    evicted_value = f"zeroifnull(get(state.recent, {BASELINE_ROWS - 1}))"
    state_schema = "recent: ARRAY<BIGINT>, sum: BIGINT, squares: DECIMAL(38, 0), flagged: ARRAY<DATE>"
    anomaly_dates_sql = f"""
        aggregate(
            _days,
            CAST((array(), 0, 0, array()) AS STRUCT<{state_schema}>),
            (state, day) -> CASE
                WHEN {num_days} >= {min_days} AND {_is_anomaly_sql(num_days, scaled_deviation, scaled_variance)}
                THEN CAST((state.recent, state.sum, state.squares,
                           array_append(state.flagged, day.date)) AS STRUCT<{state_schema}>)
                ELSE CAST((slice(array({day_value}) || state.recent, 1, {BASELINE_ROWS}),
                           state.sum + {day_value} - {evicted_value},
                           state.squares + {_square_sql(day_value)} - {_square_sql(evicted_value)},
                           state.flagged) AS STRUCT<{state_schema}>)
            END
        ).flagged
    """
    preceding_window = f"PARTITION BY {key} ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    labeled_df = (
        series_df.groupBy(key)
        .agg(expr(f"sort_array(collect_list(struct(date, {value_col}))) AS _days"))
        .selectExpr("*", f"{anomaly_dates_sql} AS _flagged")
        .selectExpr(key, "_flagged", "inline(_days)")
        .selectExpr(
            key, "date", value_col, "NOT array_contains(_flagged, date) AS _is_clean"
        )
        .selectExpr(
            "*", f"count_if(_is_clean) OVER ({preceding_window}) AS _clean_before"
        )
    )
    baseline_window = f"PARTITION BY {key} ORDER BY _clean_before RANGE"
    scored_df = _score_over_window(
        labeled_df, value_col, f"if(_is_clean, {value_col}, NULL)", baseline_window
    )
    return scored_df.withColumn("is_anomaly", ~col("_is_clean")).drop(
        "_is_clean", "_clean_before"
    )


def _score_over_window(
    series_df: DataFrame, value_col: str, baseline_value: str, window: str
) -> DataFrame:
    """Add the baseline statistics, z-score and anomaly flag.

    `baseline_value` is the SQL for a row's contribution to later baselines. `window` must end in
    ROWS or RANGE.
    """

    def baseline_sum(term: str) -> str:
        """Subtract two running sums: two additions per row, where a sliding sum re-adds its frame."""
        running_sum = f"sum({term}) OVER ({window} BETWEEN UNBOUNDED PRECEDING AND {{}} PRECEDING)".format
        return f"{running_sum(1)} - coalesce({running_sum(BASELINE_ROWS + 1)}, 0)"

    num_days = "baseline_days"
    stddev = f"if({num_days} > 1, sqrt(double(_spread) / ({num_days} * ({num_days} - 1))), NULL)"
    return (
        series_df.selectExpr(
            "*",
            f"int(coalesce({baseline_sum(f'int({baseline_value} IS NOT NULL)')}, 0)) AS {num_days}",
            f"{baseline_sum(baseline_value)} AS _sum",
            f"{baseline_sum(_square_sql(baseline_value))} AS _squares",
        )
        .selectExpr(
            "*",
            f"{_scaled_deviation_sql(value_col, num_days, '_sum')} AS _gap",
            f"{_scaled_variance_sql(num_days, '_sum', '_squares')} AS _spread",
        )
        .selectExpr(
            "*",
            f"_sum / {num_days} AS ma30",
            f"{stddev} AS sd30",
            f"if(_spread > 0, double(_gap) / {num_days} / {stddev}, 0) AS zscore",
            f"coalesce({_is_anomaly_sql(num_days, '_gap', '_spread')}, false) AS is_anomaly",
        )
        .drop("_sum", "_squares", "_gap", "_spread")
    )


def _square_sql(value: str) -> str:
    """Square as a decimal, since the square of a count of a few billion overflows 64 bits."""
    return f"CAST({value} AS DECIMAL(38, 0)) * ({value})"


def _scaled_deviation_sql(value: str, num_days: str, value_sum: str) -> str:
    """Return SQL for the value's deviation from the mean, multiplied by `num_days`."""
    return f"(bigint({value}) * {num_days} - {value_sum})"


def _scaled_variance_sql(num_days: str, value_sum: str, sum_of_squares: str) -> str:
    """Return SQL for the sample variance multiplied by num_days * (num_days - 1)."""
    return f"({sum_of_squares} * {num_days} - {_square_sql(value_sum)})"


def _is_anomaly_sql(num_days: str, scaled_deviation: str, scaled_variance: str) -> str:
    meets_threshold = f"{_square_sql(scaled_deviation)} * ({num_days} - 1) >= {scaled_variance} * ({ZSCORE_THRESHOLD**2} * {num_days})"
    return f"({meets_threshold} AND {scaled_variance} > 0)"
