"""Gradient-boosted trees for binary classification, using only DataFrame operations.

Trees are fitted to the gradient and Hessian of the logistic loss (Friedman, 2001; Chen and
Guestrin, 2016). Features are binned by quantile, and each tree level runs one aggregation that
collects a fixed-size histogram to the driver. The trained model is a single SQL expression.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from bookmart.scratch import workspace


@dataclass(frozen=True)
class BoostingConfig:
    """`ridge` is the L2 penalty on leaf values; `min_gain` is the loss reduction needed to split."""

    trees: int = 8
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.6
    ridge: float = 1.0
    min_gain: float = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Trees as SQL expressions over the feature columns. Their sum is the log odds."""

    trees: Sequence[str] = ()

    def probability(self) -> Column:
        return expr(f"1 / (1 + exp(-({' + '.join(['0D', *self.trees])})))")


class _Split(NamedTuple):
    """A candidate split. `left` and `right` are the child values if they are not split further."""

    gain: float
    feature: str
    threshold: float
    left: float
    right: float


def train_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train a classifier for a boolean `label` on numeric `features`, dropping rows with nulls.

    With no training rows, the model predicts a probability of 0.5 for every row.
    """
    feature_cols = [col(name).cast("double") for name in features]
    with workspace(df.sparkSession) as store:
        training_df = store(
            df.select(*feature_cols, col(label).cast("int").alias("_label"))
        ).dropna()
        count_aggs = expr("count(*) AS _rows"), expr("sum(_label) AS _positives")
        binned_df = store(
            training_df.groupBy(*_bin_features(training_df, features, config.bins)).agg(
                *count_aggs
            )
        )
        model = BoostedTrees()
        for _ in range(config.trees):
            gradients_df = binned_df.withColumn(
                "_chance", model.probability()
            ).selectExpr(
                *features,
                "_rows * _chance - _positives AS _gradient",
                "_rows * _chance * (1 - _chance) AS _curvature",
            )
            model = BoostedTrees(
                (*model.trees, _grow_tree(gradients_df, features, config))
            )
    return model


def _bin_features(
    df: DataFrame, features: Sequence[str], num_bins: int
) -> list[Column]:
    """Round each feature up to its bin edge, so splits treat binned and raw values the same."""
    percentiles = ", ".join(f"{i / num_bins}D" for i in range(1, num_bins))
    quantiles_df = df.selectExpr(
        *[f"percentile_approx({f}, array({percentiles}))" for f in features]
    )
    binned_cols = []
    for name, edges in zip(features, quantiles_df.first()):
        when_clauses = " ".join(
            f"WHEN {name} <= {e!r}D THEN {e!r}D" for e in sorted(set(edges or [0]))
        )
        binned_cols.append(
            expr(f"CASE {when_clauses} ELSE double('inf') END AS {name}")
        )
    return binned_cols


def _grow_tree(
    gradients_df: DataFrame, features: Sequence[str], config: BoostingConfig
) -> str:
    """Grow one tree level by level and return it as a SQL expression.

    The root is node 1, and the children of node n are 2n and 2n + 1.
    """
    splits: dict[int, _Split] = {}
    node_values = {1: 0.0}
    for level in range(config.depth):
        assigned_df = gradients_df.withColumn(
            "_node", expr(_tree_sql(splits, {n: n for n in node_values}))
        )
        histogram = _collect_histogram(
            assigned_df.where(f"_node >= {2**level}"), features
        )
        for (node, feature_index), bins in groupby(
            histogram, lambda row: (int(row[0]), row[1])
        ):
            bins = list(bins)
            node_values[node] = _leaf_value(*_sum_bins(bins), config)
            for split in _iter_splits(features[feature_index], bins, config):
                if split.gain > (
                    splits[node].gain if node in splits else config.min_gain
                ):
                    splits[node] = split
                    node_values[2 * node], node_values[2 * node + 1] = (
                        split.left,
                        split.right,
                    )
        if max(splits, default=0) < 2**level:
            break
    return _tree_sql(splits, node_values)


def _collect_histogram(assigned_df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect gradient and Hessian sums, sorted by node, feature and bin.

    Values are summed as decimals so that the result is deterministic.
    """
    derivative_cols = "_gradient", "_curvature"
    exploded_df = assigned_df.selectExpr(
        "_node",
        *features,
        *[f"CAST({name} AS DECIMAL(18, 6)) AS {name}" for name in derivative_cols],
    ).selectExpr(
        "_node",
        f"posexplode(array({', '.join(features)})) AS (feature, edge)",
        *derivative_cols,
    )
    sum_aggs = [expr(f"double(sum({name}))") for name in derivative_cols]
    return sorted(
        exploded_df.groupBy("_node", "feature", "edge").agg(*sum_aggs).collect()
    )


def _iter_splits(
    feature: str, bins: Sequence[Row], config: BoostingConfig
) -> Iterator[_Split]:
    def score_node(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + config.ridge) / 2

    total, left = _sum_bins(bins), (0.0, 0.0)
    for *_, edge, gradient, hessian in bins[:-1]:
        left = left[0] + gradient, left[1] + hessian
        right = total[0] - left[0], total[1] - left[1]
        gain = score_node(*left) + score_node(*right) - score_node(*total)
        yield _Split(
            gain, feature, edge, _leaf_value(*left, config), _leaf_value(*right, config)
        )


def _sum_bins(bins: Sequence[Row]) -> tuple[float, float]:
    *_, gradients, hessians = zip(*bins)
    return math.fsum(gradients), math.fsum(hessians)


def _leaf_value(gradient: float, hessian: float, config: BoostingConfig) -> float:
    return round(-config.learning_rate * gradient / (hessian + config.ridge), 6)


def _tree_sql(
    splits: Mapping[int, _Split], node_values: Mapping[int, float], node: int = 1
) -> str:
    if node not in splits:
        return f"{node_values[node]!r}D"
    left, right = (_tree_sql(splits, node_values, 2 * node + side) for side in (0, 1))
    return f"if({splits[node].feature} <= {splits[node].threshold!r}D, {left}, {right})"
