"""Queries that train ML models on earlier bookings and apply them to later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bookmart.jobs import predict
from bookmart.jobs.build import build_models
from bookmart.learning import cancellation, demand, duration, segments
from bookmart.learning.storage import save_model
from bookmart.plans.registry import FACT_TABLE
from bookmart.queries.inputs import RUN_DATE, STORED_ON, DataFolder
from bookmart.scratch import materialize

BASELINE_START = date(2025, 1, 1)
HOLDOUT_START = date(2025, 6, 1)


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Return the predicted cancellation probability and actual outcome of each holdout booking."""
    data = DataFolder(spark, data_dir)
    examples_df = cancellation.build_examples(
        cancellation.filter_resolved_bookings(data.fact()), data.weather()
    )
    output_columns = ["booking_id", "is_canceled"]
    train_df, test_df = _train_test_split(
        examples_df, held_out_from, *output_columns, *cancellation.FEATURE_COLUMNS
    )
    model = cancellation.train(train_df)
    save_model(data.warehouse(), cancellation.MODEL_NAME, model)
    return cancellation.score(model, test_df).select(
        *output_columns, "cancel_probability"
    )


def job_duration_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Return the predicted and actual duration of each holdout job."""
    data = DataFolder(spark, data_dir)
    examples_df = duration.examples(
        duration.filter_completed_bookings(data.fact()), data.workers()
    )
    output_columns = ["booking_id", "minutes_to_complete"]
    train_df, test_df = _train_test_split(
        examples_df, held_out_from, *output_columns, *duration.COLUMNS
    )
    model = duration.train(train_df)
    save_model(data.warehouse(), duration.NAME, model)
    return duration.score(model, test_df).select(*output_columns, "predicted_minutes")


def open_booking_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, then predict cancellation risk and duration of pending bookings."""
    warehouse = DataFolder(spark, data_dir).warehouse(
        "raw_bookings", "raw_workers", "raw_weather"
    )
    build_models(warehouse, [FACT_TABLE, "dim_worker"])
    predict.train_models(warehouse)
    predict.score_open_bookings(warehouse)
    return warehouse.read(predict.PREDICTIONS_TABLE)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    baseline_start: date = BASELINE_START,
    start: date = HOLDOUT_START,
    end: date = RUN_DATE,
) -> DataFrame:
    """Return the forecast and actual daily booking counts for each service city."""
    data = DataFolder(spark, data_dir)
    cities = data.table("service_cities")
    return demand.forecast(
        data.requests(), data.weather(), cities, baseline_start, start, end
    )


def weather_adjusted_anomalies(
    spark: SparkSession, data_dir: str, today: date = STORED_ON
) -> DataFrame:
    """Return every city-day, flagging counts not explained by weekday, trend and weather."""
    data = DataFolder(spark, data_dir)
    return demand.score_adjusted_anomalies(data.requests(), data.weather(), today)


def customer_segments(
    spark: SparkSession, data_dir: str, today: date = STORED_ON
) -> DataFrame:
    """Segment customers by booking recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(DataFolder(spark, data_dir).requests(), today)


def _train_test_split(
    examples_df: DataFrame, held_out_from: date, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the given columns and split into train and test sets by `requested_date`."""
    materialized_df = materialize(examples_df.select("requested_date", *columns))
    is_train = col("requested_date") < held_out_from
    return materialized_df.where(is_train), materialized_df.where(~is_train)
