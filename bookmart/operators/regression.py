"""Ordinary least squares regression per group."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bookmart.functions.names import quoted

# Features are treated as collinear if the determinant of their correlation matrix is below this.
_SINGULARITY_TOLERANCE = 1e-13


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Regress `target_col` on a few non-null features per key, via one aggregate and Cramer's rule.

    Returns `observations`, `intercept`, a `<feature>_coef` for each feature and `r_squared`.
    All but `observations` are null if there is no unique solution, and `r_squared` is also null
    for a constant target. Only centered moments are shuffled, which preserves precision when
    features are far from zero.
    """
    variables = [quoted(name) for name in [*feature_cols, target_col]]
    x_indices = range(len(feature_cols))
    y_index = len(feature_cols)
    aggregates = ["count(*) AS observations"]
    for i, name in enumerate(variables):
        # Compare min and max, as rounding can give a constant a nonzero variance across partitions.
        aggregates += [
            f"avg({name}) AS _mean_{i}",
            f"min({name}) < max({name}) AS _varies_{i}",
        ]
    for (i, left), (j, right) in combinations_with_replacement(enumerate(variables), 2):
        aggregates.append(f"covar_pop({left}, {right}) AS {_covariance_column(i, j)}")
    moments_df = df.groupBy(*keys).agg(*map(expr, aggregates))

    def determinant(col_indices: Sequence[int]) -> str:
        return _determinant_sql(
            [[_covariance_column(i, j) for j in col_indices] for i in x_indices]
        )

    all_features_vary = " AND ".join(f"_varies_{i}" for i in x_indices)
    variance_product = " * ".join(_covariance_column(i, i) for i in x_indices)
    is_nonsingular = f"{all_features_vary} AND {determinant(x_indices)} > {variance_product} * {_SINGULARITY_TOLERANCE}"
    coef_cols = [quoted(f"{name}_coef") for name in feature_cols]
    numerators = [
        determinant([y_index if j == i else j for j in x_indices]) for i in x_indices
    ]
    divisor_df = moments_df.selectExpr(
        "*", f"if({is_nonsingular}, {determinant(x_indices)}, NULL) AS _divisor"
    )
    coefs_df = divisor_df.selectExpr(
        "*", *[f"{numerators[i]} / _divisor AS {coef_cols[i]}" for i in x_indices]
    )
    weighted_mean_sum = " + ".join(f"{coef_cols[i]} * _mean_{i}" for i in x_indices)
    explained_variance = " + ".join(
        f"{coef_cols[i]} * {_covariance_column(i, y_index)}" for i in x_indices
    )
    return coefs_df.selectExpr(
        *map(quoted, keys),
        "observations",
        f"_mean_{y_index} - ({weighted_mean_sum}) AS intercept",
        *coef_cols,
        f"if(_varies_{y_index}, try_divide({explained_variance}, {_covariance_column(y_index, y_index)}), NULL) AS r_squared",
    )


def _covariance_column(i: int, j: int) -> str:
    return f"_covariance_{min(i, j)}_{max(i, j)}"


def _determinant_sql(matrix: list[list[str]]) -> str:
    if len(matrix) == 1:
        return matrix[0][0]
    terms = []
    for j, entry in enumerate(matrix[0]):
        minor = [row[:j] + row[j + 1 :] for row in matrix[1:]]
        terms.append(f"{'-' if j % 2 else '+'} {entry} * {_determinant_sql(minor)}")
    return f"({' '.join(terms)})"
