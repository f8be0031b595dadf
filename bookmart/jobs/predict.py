"""Train the booking models on the stored marts and use the saved models to score open bookings."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from bookmart.jobs.build import read_model
from bookmart.learning import cancellation, duration
from bookmart.learning.storage import load_model, save_model
from bookmart.plans.registry import FACT_TABLE
from bookmart.sources.warehouse import Warehouse

PREDICTIONS_TABLE = "open_booking_predictions"

_INPUT_MODELS = (FACT_TABLE, "dim_worker", "stg_weather")


def train_models(warehouse: Warehouse) -> None:
    """Train and save the cancellation risk and job duration models on all historical bookings."""
    fact_df, workers_df, weather_df = (
        read_model(warehouse, name) for name in _INPUT_MODELS
    )
    risk_model = cancellation.train(
        cancellation.build_examples(
            cancellation.filter_resolved_bookings(fact_df), weather_df
        )
    )
    duration_model = duration.train(
        duration.examples(duration.filter_completed_bookings(fact_df), workers_df)
    )
    save_model(warehouse, cancellation.MODEL_NAME, risk_model)
    save_model(warehouse, duration.NAME, duration_model)


def score_open_bookings(warehouse: Warehouse) -> None:
    """Score every pending booking with the latest saved models and publish the predictions."""
    fact_df, workers_df, weather_df = (
        read_model(warehouse, name) for name in _INPUT_MODELS
    )
    pending_df = fact_df.where("status = 'pending' AND booking_id IS NOT NULL")
    risk_model = load_model(warehouse, cancellation.MODEL_NAME, LogisticRegressionModel)
    duration_model = load_model(warehouse, duration.NAME, LinearRegressionModel)
    risk_df = cancellation.score(
        risk_model, cancellation.build_examples(pending_df, weather_df)
    )
    scored_df = duration.score(duration_model, duration.examples(risk_df, workers_df))
    predictions_df = scored_df.select(
        "booking_id", "cancel_probability", "predicted_minutes"
    )
    warehouse.publish(PREDICTIONS_TABLE, predictions_df)
