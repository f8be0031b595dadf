"""Test the ML models for held-out accuracy, data leakage, known effects and edge-case input."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import lit

from bookmart.learning import cancellation, demand, duration
from bookmart.learning.storage import load_model, save_model
from bookmart.plans import marts
from bookmart.queries import predictions
from bookmart.queries.inputs import DataFolder
from bookmart.schemas import BOOKINGS, WEATHER
from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import run_reference_query
from tests.helpers import bag, create_df
from tests.planted import make_tables_with_known_effects

OUTPUT_COLUMNS = {
    predictions.cancellation_risk_model: "cancel_probability",
    predictions.job_duration_model: "predicted_minutes",
    predictions.open_booking_predictions: "cancel_probability",
    predictions.demand_forecast: "predicted_bookings",
    predictions.weather_adjusted_anomalies: "adjusted_zscore",
    predictions.customer_segments: "segment",
}


@pytest.fixture(scope="module", params=["sample", "planted"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("planted"), make_tables_with_known_effects()
    )


@pytest.fixture(scope="module")
def fact(data_dir) -> pd.DataFrame:
    bookings = run_reference_query(data_dir, "fact_bookings").to_pandas()
    bookings = bookings.dropna(subset=["requested_at"])
    return bookings.assign(held_out=bookings.requested_at >= "2025-06-01")


def make_constant_demand_fact(spark, *periods: tuple[str, str, str, int]):
    """Build a fact DataFrame from (city, first date, last date, bookings per day) periods."""
    daily_df = create_df(
        spark, "city string, first string, last string, daily int", periods
    ).selectExpr(
        "city", "daily", "explode(sequence(date(first), date(last))) AS requested_at"
    )
    return marts.with_outcomes(
        daily_df.selectExpr("*", "explode(sequence(1, daily))", "'' AS status")
    )


def test_saved_model_scores_bookings_without_outcome_columns(
    spark, data_root, warehouse
):
    data = DataFolder(spark, str(data_root / "sf0.001"))
    resolved = cancellation.filter_resolved_bookings(data.fact())
    model = cancellation.train(cancellation.build_examples(resolved, data.weather()))
    save_model(warehouse, cancellation.MODEL_NAME, model)
    loaded_model = load_model(
        warehouse, cancellation.MODEL_NAME, LogisticRegressionModel
    )

    outcome_columns = ["status", "completed_at", "canceled_at", "updated_at"]
    null_columns = {
        name: lit(None).cast(BOOKINGS[name].dataType) for name in outcome_columns
    }
    unresolved = marts.fact_bookings(
        resolved.select(*BOOKINGS.names).withColumns(null_columns)
    )

    def predict_probabilities(model, bookings) -> dict:
        scored = cancellation.score(
            model, cancellation.build_examples(bookings, data.weather())
        )
        return dict(scored.select("booking_id", "cancel_probability").collect())

    assert predict_probabilities(loaded_model, unresolved) == predict_probabilities(
        model, resolved
    )


def test_duration_model_fits_rare_high_prices_and_is_robust_to_outliers(spark):
    prices = [*range(80, 400)] * 3 + [610, 800, 990] * 8
    rows = [(price, price, "live_in") for price in prices] + [
        (99_999_999, 100, "live_in")
    ]
    examples = create_df(
        spark, "price long, minutes_to_complete long, worker_type string", rows
    )
    scored = duration.score(duration.train(examples), examples)
    predicted = dict(scored.select("price", "predicted_minutes").collect())
    for price in (100, 300, 610, 800, 990):
        assert predicted[price] == pytest.approx(price, rel=0.1)


def test_forecast_has_no_leakage_from_forecast_period(spark, data_root):
    data = DataFolder(spark, str(data_root / "sf0.001"))
    period = date(2025, 1, 1), date(2025, 6, 1), date(2025, 6, 30)

    def predict_bookings(fact) -> list[float]:
        forecast = demand.forecast(
            fact, data.weather(), data.table("service_cities"), *period
        )
        return [row.predicted_bookings for row in sorted(forecast.collect())]

    without_june = data.requests().where("requested_date < '2025-06-01'")
    assert predict_bookings(data.requests()) == pytest.approx(
        predict_bookings(without_june)
    )


def test_forecast_trains_on_each_city_history_since_launch(spark):
    fact = make_constant_demand_fact(
        spark,
        ("Ash", "2024-03-01", "2025-05-31", 30),
        ("Ash", "1925-05-01", "1925-05-01", 1),
        ("New", "2025-05-01", "2025-05-31", 50),
        ("Seasonal", "2024-06-01", "2024-09-30", 20),
    )
    baselines = {"Ash": 30, "New": 50, "Seasonal": 20, "Unseen": 0}
    cities = create_df(spark, "city string", [(city,) for city in baselines])
    period = date(2025, 1, 1), date(2025, 6, 1), date(2025, 6, 30)
    forecast = demand.forecast(
        fact, create_df(spark, WEATHER, []), cities, *period
    ).collect()
    assert len(forecast) == 30 * len(baselines)
    assert all(
        row.predicted_bookings == pytest.approx(baselines[row.city], rel=0.05)
        for row in forecast
    )


def test_flags_every_day_of_long_and_ongoing_outages(spark):
    fact = make_constant_demand_fact(
        spark,
        ("Ash", "2025-01-01", "2025-02-28", 40),
        ("Ash", "2025-04-15", "2025-06-30", 40),
        ("Birch", "2025-01-01", "2025-06-20", 30),
        ("Cedar", "2025-01-01", "2025-01-31", 30),
    )
    scored = demand.score_adjusted_anomalies(
        fact, create_df(spark, WEATHER, []), date(2025, 7, 1)
    )
    flagged = scored.where("is_anomaly").select("city", "bookings_total")
    assert bag(flagged) == {("Ash", 0): 45, ("Birch", 0): 10, ("Cedar", 0): 150}


def test_adjusted_anomalies_flag_incidents_but_not_rain_or_weekends(spark):
    rng = np.random.default_rng(5)
    bookings, weather = [], []
    for city, baseline in {"Ash": 60, "Birch": 30}.items():
        for day_index in range(120):
            timestamp = datetime(2025, 1, 1) + timedelta(days=day_index)
            rain = 25.0 if day_index % 19 == 18 else 0.0
            incident_factor = {("Ash", 60): 2.5, ("Birch", 80): 0}.get(
                (city, day_index), 1
            )
            mean_bookings = (
                baseline * (2 if rain else 1) * (1.3 if timestamp.weekday() == 5 else 1)
            )
            bookings += [{"city": city, "requested_at": timestamp}] * rng.poisson(
                mean_bookings * incident_factor
            )
            weather.append(
                {"city": city, "date": timestamp.date(), "precipitation": rain}
            )
    fact = marts.with_outcomes(create_df(spark, BOOKINGS, bookings))
    scored = demand.score_adjusted_anomalies(
        fact, create_df(spark, WEATHER, weather), date(2025, 5, 1)
    )
    scored = scored.toPandas()

    flagged = set(zip(scored[scored.is_anomaly].city, scored[scored.is_anomaly].date))
    assert flagged >= {("Ash", date(2025, 3, 2)), ("Birch", date(2025, 3, 22))}
    assert len(flagged) <= 4
    rainy_days = scored[scored.rain_band == "heavy"]
    assert (rainy_days.rolling_zscore >= 3).sum() >= 6
    assert rainy_days.is_anomaly.sum() <= 1


@pytest.mark.parametrize("query", OUTPUT_COLUMNS)
@pytest.mark.parametrize("data", ["awkward", "nothing to learn from"])
def test_predictions_are_finite_on_edge_case_input(spark, tmp_path, query, data):
    tables = generate_edge_case_tables()
    if data == "nothing to learn from":
        june_timestamp = datetime(2025, 6, 2)
        timestamps = dict.fromkeys(
            ["requested_at", "assigned_at", "completed_at"], june_timestamp
        )
        booking = {
            "booking_id": "B1",
            "customer_id": "C1",
            "city": "Ash",
            "price": 1,
            **timestamps,
        }
        bookings = [
            booking | {"status": "completed"},
            {"booking_id": "B2", "status": "pending"},
        ]
        tables |= {"raw_bookings": bookings, "raw_weather": []}
    values = query(spark, write_tables(tmp_path, tables)).toPandas()[
        OUTPUT_COLUMNS[query]
    ]
    assert len(values) > 0
    assert np.isfinite(values).all()
