"""Predict a booking's cancellation risk from features available at worker assignment."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lower, posexplode

from bookmart.functions.predicates import all_not_null
from bookmart.learning import features
from bookmart.learning.features import BinnedModel, Edges
from bookmart.plans.weather import rain_band, with_weather
from bookmart.schemas import CHANNELS
from bookmart.scratch import workspace

MODEL_NAME = "cancellation_risk"

NUM_BINS = 8
FEATURE_COLUMNS = ("channel", "price", "minutes_to_assign", "precipitation")


def filter_resolved_bookings(fact_df: DataFrame) -> DataFrame:
    """Return the bookings that were completed or canceled."""
    has_outcome = col("status").isin("completed", "canceled")
    return fact_df.where(all_not_null("booking_id", "requested_at") & has_outcome)


def build_examples(fact_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Join bookings to the weather on their request `date`. The model uses only `FEATURE_COLUMNS`."""
    return with_weather(fact_df.withColumn("date", col("requested_date")), weather_df)


def train(examples_df: DataFrame) -> BinnedModel[LogisticRegressionModel]:
    """Fit a logistic regression on channel, price, time to assignment and precipitation."""
    edges = features.compute_bin_edges(
        examples_df, ["price", "minutes_to_assign"], NUM_BINS
    )
    feature_exprs = _build_features(edges)
    label_counts = array(*[count_if(col("is_canceled") == label) for label in (0, 1)])
    aggregated_df = features.aggregate_by_features(
        examples_df, feature_exprs, label_counts.alias("outcomes")
    )
    training_df = aggregated_df.select(
        "features", posexplode("outcomes").alias("label", "weight")
    )
    with workspace(examples_df.sparkSession) as store:
        training_df = store(
            features.with_prior(training_df, len(feature_exprs), [0.0, 1.0])
        )
        estimator = LogisticRegression(weightCol="weight", regParam=1e-2, tol=1e-4)
        return BinnedModel(estimator.fit(training_df), edges)


def score(
    binned_model: BinnedModel[LogisticRegressionModel], examples_df: DataFrame
) -> DataFrame:
    """Add a `cancel_probability` column."""
    scored_df = binned_model.model.transform(
        examples_df.select(
            "*", features.assemble_vector(_build_features(binned_model.edges))
        )
    )
    cancel_probability = vector_to_array("probability")[1].alias("cancel_probability")
    return scored_df.select(*examples_df.columns, cancel_probability)


def _build_features(edges: Edges) -> list[Column]:
    return [
        *features.one_hot_encode(lower("channel"), CHANNELS),
        *features.thermometer_encode(edges),
        *features.one_hot_encode(rain_band(), ["light", "heavy", "unknown"]),
    ]
