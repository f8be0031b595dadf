"""Predict job duration from price and worker type."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lower, percentile_approx

from bookmart.functions.predicates import all_not_null
from bookmart.learning import features
from bookmart.learning.features import BinnedModel, Edges
from bookmart.operators.joins import lookup
from bookmart.schemas import WORKER_TYPES
from bookmart.scratch import workspace

NAME = "job_duration"

NUM_BINS = 32
COLUMNS = ("price", "worker_type")


def filter_completed_bookings(fact_df: DataFrame) -> DataFrame:
    """Return the completed bookings that have a known duration."""
    has_required_fields = all_not_null(
        "booking_id", "requested_at", "minutes_to_complete"
    )
    return fact_df.where((col("is_completed") == 1) & has_required_fields)


def examples(fact_df: DataFrame, workers_df: DataFrame) -> DataFrame:
    """Join bookings to their worker type. The model uses only `COLUMNS`."""
    return lookup(fact_df, workers_df.select("worker_id", "worker_type"), ["worker_id"])


def train(examples_df: DataFrame) -> BinnedModel[LinearRegressionModel]:
    """Fit a linear regression to the median duration of each feature combination.

    The median is robust to outliers, such as jobs closed days late.
    """
    edges = features.compute_bin_edges(examples_df, ["price"], NUM_BINS)
    feature_exprs = _build_features(edges)
    median_duration = percentile_approx("minutes_to_complete", 0.5, 1_000).alias(
        "label"
    )
    aggregated_df = features.aggregate_by_features(
        examples_df, feature_exprs, median_duration, count("*").alias("weight")
    )
    with workspace(examples_df.sparkSession) as store:
        training_df = store(
            features.with_prior(aggregated_df, len(feature_exprs), [0.0, 1.0])
        )
        return BinnedModel(
            LinearRegression(weightCol="weight", regParam=1e-3).fit(training_df), edges
        )


def score(
    binned_model: BinnedModel[LinearRegressionModel], examples_df: DataFrame
) -> DataFrame:
    """Add a `predicted_minutes` column."""
    scored_df = binned_model.model.transform(
        examples_df.select(
            "*", features.assemble_vector(_build_features(binned_model.edges))
        )
    )
    return scored_df.select(
        *examples_df.columns, col("prediction").alias("predicted_minutes")
    )


def _build_features(edges: Edges) -> list[Column]:
    return [
        *features.thermometer_encode(edges),
        *features.one_hot_encode(lower("worker_type"), WORKER_TYPES),
    ]
