"""Model daily bookings as a per-city baseline multiplied by weekday, trend and weather effects.

Effects are pooled across cities, so small cities benefit from the data of large ones. Window
partitions in this module hold only one row per city and calendar day.
"""

from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    weekday,
    when,
    zeroifnull,
)

from bookmart.learning import features
from bookmart.operators.joins import lookup, semi_join
from bookmart.operators.zscore import ZSCORE_THRESHOLD, with_zscore
from bookmart.plans.marts import city_day_counts
from bookmart.plans.weather import rain_band, with_weather
from bookmart.scratch import materialize, workspace

# Weather features besides light and heavy rain. Spark treats NaN as greater than any number.
SEVERE_WEATHER_CONDITIONS = {
    "heat": "nanvl(temp_max, NULL) >= 40",
    "frost": "temp_max <= 0",
    "storm": "nanvl(windspeed_max, NULL) >= 50",
}

# A city is considered closed during a gap that exceeds both four weeks and 20 times its median gap.
_CLOSURE_CONDITION = "gap > greatest(28, 20 * median(gap) OVER (PARTITION BY city))"

# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
_MAD_SCALE_FACTOR = 1.4826


def fill_date_spine(daily_df: DataFrame, end_date: date) -> DataFrame:
    """Zero-fill `bookings_total` for missing dates from each city's opening through `end_date`.

    `is_open` is false during a closure and after `end_date`. It is also false for outlier dates
    before the opening, such as a mistyped year. A date counts as pre-opening if it and all earlier
    dates are each followed by a closure.
    """
    window_spec = "PARTITION BY city ORDER BY date"
    gap_end_expr = f"least(lead(date) OVER ({window_spec}) - 1, DATE '{end_date}')"
    return (
        daily_df.selectExpr("*", f"greatest(datediff({gap_end_expr}, date), 0) AS gap")
        .selectExpr("*", f"{_CLOSURE_CONDITION} AS closes")
        .selectExpr("*", f"NOT every(closes) OVER ({window_spec}) AS has_opened")
        .selectExpr("*", "explode(sequence(0, if(has_opened, gap, 0))) AS step")
        .selectExpr(
            "city",
            "date + step AS date",
            "if(step = 0, bookings_total, 0) AS bookings_total",
            f"has_opened AND (step = 0 OR NOT closes) AND date <= DATE '{end_date}' AS is_open",
        )
    )


def with_expected_bookings(daily_df: DataFrame, today: date) -> DataFrame:
    """Add `expected_bookings` and `adjusted_zscore` to city-day rows joined with weather.

    The model is trained on the days where `is_open` is true. It is fitted twice: the second fit
    downweights the days that the first found anomalous, so that spikes and outages do not bias
    the expected values.
    """
    initial_fit_df = _fit_and_predict(
        materialize(daily_df.selectExpr("*", "double(is_open) AS trust")), today
    )
    robust_weight = expr(
        f"trust / greatest(pow(adjusted_zscore / {ZSCORE_THRESHOLD}, 2), 1)"
    )
    reweighted_df = materialize(
        initial_fit_df.select(*daily_df.columns, robust_weight.alias("trust"))
    )
    return _fit_and_predict(reweighted_df, today).drop("trust")


def forecast(
    fact_df: DataFrame,
    weather_df: DataFrame,
    cities_df: DataFrame,
    baseline_start: date,
    start: date,
    end: date,
) -> DataFrame:
    """Forecast each served city's daily bookings from `start` to `end`, using all prior history.

    The result also includes the actual count and a baseline for comparison: the city's mean over
    the calendar days from `baseline_start` up to, but excluding, `start`.
    """
    counts_df = materialize(semi_join(city_day_counts(fact_df), cities_df, ["city"]))
    is_history = col("date") < start
    history_df = fill_date_spine(counts_df.where(is_history), start - timedelta(days=1))
    forecast_dates = explode(sequence(lit(start), lit(end))).alias("date")
    horizon_df = lookup(
        cities_df.select("city", forecast_dates), counts_df, ["city", "date"]
    ).selectExpr(
        "city",
        "date",
        "zeroifnull(bookings_total) AS bookings_total",
        "false AS is_open",
    )
    baseline_counts = when(
        is_history & (col("date") >= baseline_start), col("bookings_total")
    )
    baseline_total = zeroifnull(F.sum(baseline_counts).over(Window.partitionBy("city")))
    scored_df = with_expected_bookings(
        with_weather(history_df.union(horizon_df), weather_df), start
    ).select(
        "city",
        "date",
        col("bookings_total").alias("actual_bookings"),
        (baseline_total / (start - baseline_start).days).alias("baseline_bookings"),
        col("expected_bookings").alias("predicted_bookings"),
    )
    return scored_df.where(~is_history)


def score_adjusted_anomalies(
    fact_df: DataFrame, weather_df: DataFrame, today: date
) -> DataFrame:
    """Score each city-day against expected bookings, including zero-booking days before `today`.

    The unadjusted `rolling_zscore` is included for comparison.
    """
    daily_df = with_weather(
        fill_date_spine(city_day_counts(fact_df), today - timedelta(days=1)), weather_df
    )
    return with_zscore(
        with_expected_bookings(daily_df, today), "bookings_total", ["city"]
    ).select(
        "date",
        "city",
        rain_band(),
        "bookings_total",
        "expected_bookings",
        col("zscore").alias("rolling_zscore"),
        "adjusted_zscore",
        (F.abs("adjusted_zscore") >= ZSCORE_THRESHOLD).alias("is_anomaly"),
    )


def _fit_and_predict(daily_df: DataFrame, today: date) -> DataFrame:
    """Fit the model once, using `trust` as the sample weight, and score each day.

    Effects are estimated by Poisson regression, regularized so that rare weather conditions do not
    get large coefficients. Residuals use the Anscombe square-root transform to stabilize variance
    across count sizes. For an overdispersed city, they are scaled by the city's own MAD.
    """

    def weighted_city_ratio(numerator: str, denominator: str) -> Column:
        weighted_sum = "sum(trust * {}) OVER (PARTITION BY city)".format
        return expr(
            f"zeroifnull(try_divide({weighted_sum(numerator)}, {weighted_sum(denominator)}))"
        )

    feature_exprs = _build_features(today)
    aggregated_df = features.aggregate_by_features(
        daily_df.withColumn("usual", weighted_city_ratio("bookings_total", "1")).where(
            "trust * usual > 0"
        ),
        feature_exprs,
        expr("sum(trust * bookings_total) / sum(trust * usual) AS label"),
        expr("sum(trust * usual) AS weight"),
    )
    with workspace(daily_df.sparkSession) as store:
        training_df = store(
            features.with_prior(aggregated_df, len(feature_exprs), [1.0])
        )
        estimator = GeneralizedLinearRegression(
            family="poisson",
            weightCol="weight",
            predictionCol="effect",
            regParam=1e-3,
            tol=1e-3,
        )
        model = estimator.fit(training_df)

    scored_df = model.transform(
        daily_df.select("*", features.assemble_vector(feature_exprs))
    )
    expected = (weighted_city_ratio("bookings_total", "effect") * col("effect")).alias(
        "expected_bookings"
    )
    residual_expr = (
        "2 * (sqrt(bookings_total + 3 / 8) - sqrt(expected_bookings + 3 / 8))"
    )
    mad_expr = (
        f"median(if(trust > 0, abs({residual_expr}), NULL)) OVER (PARTITION BY city)"
    )
    zscore_expr = f"{residual_expr} / greatest({_MAD_SCALE_FACTOR} * {mad_expr}, 1) AS adjusted_zscore"
    return scored_df.select(*daily_df.columns, expected).selectExpr("*", zscore_expr)


def _build_features(today: date) -> list[Column]:
    """Build the weekday, trend and weather features.

    The trend is roughly linear within a year of `today` and flattens beyond that.
    """
    day_offset = datediff("date", lit(today))
    return [
        *features.one_hot_encode(weekday("date"), range(6)),
        asinh(day_offset / 365),
        *features.one_hot_encode(rain_band(), ["light", "heavy", "unknown"]),
        *map(expr, SEVERE_WEATHER_CONDITIONS.values()),
    ]
