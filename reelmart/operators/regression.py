"""Least-squares regression using aggregates that Spark merges across partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

# Relative singular-value cutoff for the correlation matrix; smaller values indicate collinearity.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_trend_lines(
    df: DataFrame, group_col: str, x: str, y: str, count_col: str
) -> DataFrame:
    """Regress y on x per group; return the row count, ``correlation``, ``slope`` and ``intercept``.

    All three statistics are null if x is constant. The correlation is also null if y is constant.
    """
    x_varies = f"min({x}) < max({x})"
    y_varies = f"min({y}) < max({y})"
    pearson = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    return df.groupBy(group_col).agg(
        count("*").alias(count_col),
        expr(f"if({x_varies} AND {y_varies}, {pearson}, NULL) AS correlation"),
        expr(f"if({x_varies}, regr_slope({y}, {x}), NULL) AS slope"),
        expr(f"if({x_varies}, regr_intercept({y}, {x}), NULL) AS intercept"),
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        """Return a column expression for the predicted value."""
        terms = (col(name) * weight for name, weight in self.coefficients.items())
        return sum(terms, lit(self.intercept))


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearModel:
    """Fit ordinary least squares in a single pass. The input must not contain nulls.

    Spark aggregates the rows into means and covariances. Taking the minimum-norm solution of the
    normal equations then keeps the fit exact for constant or collinear features.
    """
    columns = [*feature_cols, target_col]
    mean_exprs = ", ".join(f"avg({name})" for name in columns)
    covariance_exprs = ", ".join(
        f"covar_pop({a}, {b})" for a in feature_cols for b in columns
    )
    means, covariances = df.selectExpr(
        f"array({mean_exprs})", f"array({covariance_exprs})"
    ).first()
    if means[-1] is None:
        return LinearModel(0.0, dict.fromkeys(feature_cols, 0.0))
    covariances = np.array(covariances).reshape(len(feature_cols), len(columns))
    stddevs = np.sqrt(covariances.diagonal())
    scale = np.where(stddevs > 0, stddevs, 1.0)
    correlations = covariances[:, :-1] / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(
            correlations, covariances[:, -1] / scale, rcond=_COLLINEARITY_TOLERANCE
        )[0]
        / scale
    )
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(intercept, dict(zip(feature_cols, weights.tolist())))
