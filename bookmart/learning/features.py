"""Feature engineering helpers shared by the models."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit

type Edges = Mapping[str, Sequence[float]]

# Extra quantiles applied to both tails, so that rare extreme values get their own bins.
_TAIL_QUANTILES = (0.001, 0.0025, 0.005, 0.01, 0.02)
_PRIOR_WEIGHT = 1e-3


class BinnedModel[M](NamedTuple):
    """A fitted model and the bin edges used to discretize its numeric columns."""

    model: M
    edges: Edges


def assemble_vector(feature_exprs: Iterable[Column]) -> Column:
    """Assemble the expressions into a Spark ML `features` vector, replacing nulls with 0."""
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in feature_exprs]
    return array_to_vector(array(*values)).alias("features")


def one_hot_encode(column: Column, categories: Iterable) -> list[Column]:
    return [column.eqNullSafe(category) for category in categories]


def compute_bin_edges(
    examples_df: DataFrame, columns: Sequence[str], num_bins: int
) -> Edges:
    """Compute edges for `num_bins` equal-frequency bins per column, plus finer bins in the tails."""
    probabilities = [
        *(i / num_bins for i in range(1, num_bins)),
        *_TAIL_QUANTILES,
        *(1 - q for q in _TAIL_QUANTILES),
    ]
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    quantile_exprs = [
        f"percentile_approx(double({name}), array({probabilities_sql}))"
        for name in columns
    ]
    quantiles = examples_df.selectExpr(*quantile_exprs).first()
    return {name: sorted(set(edges or [])) for name, edges in zip(columns, quantiles)}


def thermometer_encode(edges: Edges) -> list[Column]:
    """Encode each column as a null indicator plus one greater-than indicator per bin edge.

    Each indicator gets its own coefficient, so outliers cannot distort the fit for typical values.
    """
    indicators = [f"{name} IS NULL" for name in edges]
    indicators += [
        f"double({name}) > {edge!r}D" for name in edges for edge in edges[name]
    ]
    return list(map(expr, indicators))


def aggregate_by_features(
    examples_df: DataFrame, feature_exprs: Sequence[Column], *aggregates: Column
) -> DataFrame:
    """Return one row of `features` and aggregates per distinct combination of feature values."""
    group_columns = {
        f"_input_{index}": feature for index, feature in enumerate(feature_exprs)
    }
    aggregated_df = (
        examples_df.withColumns(group_columns).groupBy(*group_columns).agg(*aggregates)
    )
    return aggregated_df.select(assemble_vector(map(col, group_columns)), "*").drop(
        *group_columns
    )


def with_prior(
    training_df: DataFrame, num_features: int, labels: Sequence[float]
) -> DataFrame:
    """Add a low-weight row per label, so that fitting succeeds even on empty or degenerate data."""
    prior_df = training_df.sparkSession.range(1, numPartitions=1).select(
        assemble_vector([lit(0)] * num_features),
        explode(lit(list(labels))).alias("label"),
        lit(_PRIOR_WEIGHT).alias("weight"),
    )
    return training_df.unionByName(prior_df)
