"""RFM-style customer segmentation by recency, frequency and average price."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    floor,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
    struct,
)

from bookmart.functions.predicates import all_not_null
from bookmart.learning import features
from bookmart.scratch import materialize, workspace
from bookmart.session import submit

NUM_SEGMENTS = 5

# K-means finds a local optimum, so it is run from several seeds and the best result is kept.
_SEEDS = (1, 2, 3)
# Customers are binned into a grid: cells per standard deviation, and the cap on the cell index.
_CELLS_PER_STDDEV = 5
_MAX_CELL_INDEX = 40


def segment_customers(
    fact_df: DataFrame, today: date, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each customer with completed bookings a zero-based, unordered `segment` label.

    K-means is trained on the centroids of grid cells, weighted by customer count. Each customer is
    then assigned to the cluster center nearest to their own feature vector.
    """
    is_valid_booking = (col("is_completed") == 1) & all_not_null(
        "customer_id", "requested_date", "price"
    )
    customers_df = materialize(
        fact_df.where(is_valid_booking)
        .groupBy("customer_id")
        .agg(
            datediff(lit(today), F.max("requested_date")).alias("recency_days"),
            count("*").alias("bookings_completed"),
            (F.sum("price").cast("double") / count("*")).alias("avg_price"),
        )
    )
    feature_cols = [col("recency_days"), log("bookings_completed"), col("avg_price")]
    stats = customers_df.select(
        *[struct(avg(c), stddev_pop(c)) for c in feature_cols]
    ).first()
    if not any(sd for _, sd in stats):
        return customers_df.withColumn("segment", lit(0))

    scaled_cols = [
        (c - mean) / sd if sd else lit(0.0)
        for c, (mean, sd) in zip(feature_cols, stats)
    ]
    grid_cols = {
        f"cell_{axis}": _grid_cell_index(value)
        for axis, value in enumerate(scaled_cols)
    }
    by_cell = customers_df.withColumns(grid_cols).groupBy(*grid_cols)
    centroids_df = by_cell.agg(
        features.assemble_vector(map(avg, scaled_cols)), count("*").alias("weight")
    )
    spark = fact_df.sparkSession
    with workspace(spark) as store, ThreadPoolExecutor(len(_SEEDS)) as pool:
        # The grid is bounded, so it fits in one partition. Sorting makes each seed deterministic.
        training_df = store(
            centroids_df.repartition(1).sortWithinPartitions(*grid_cols)
        )
        estimators = [
            KMeans(k=num_segments, seed=seed, weightCol="weight", tol=0.01)
            for seed in _SEEDS
        ]
        futures = [
            submit(pool, spark, estimator.fit, training_df) for estimator in estimators
        ]
        best_model = min(
            (future.result() for future in futures),
            key=lambda model: model.summary.trainingCost,
        )
    predictions_df = best_model.transform(
        customers_df.select("*", features.assemble_vector(scaled_cols))
    )
    return predictions_df.select(
        *customers_df.columns, col("prediction").alias("segment")
    )


def _grid_cell_index(value: Column) -> Column:
    cell = floor(value * _CELLS_PER_STDDEV)
    return greatest(lit(-_MAX_CELL_INDEX), least(cell, lit(_MAX_CELL_INDEX)))
