"""Per-basin rainfall-discharge regression, used as a baseline for more complex models."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from basinflow.functions.stats import has_multiple_values
from basinflow.operators.hydrology import with_lagged_precipitation
from basinflow.settings import BASIN


def fit_basin_regressions(
    discharge: DataFrame,
    weather: DataFrame,
    max_lag: int = 3,
    penalty: float = 1.0,
    min_samples: int = 30,
) -> DataFrame:
    """Fit a ridge regression of discharge on same-day (`b0`) and lagged precipitation for each basin.

    The intercept is not penalised, and `nse` is the in-sample Nash-Sutcliffe efficiency. Spark aggregates
    each basin to a covariance matrix; only the resulting small linear systems are solved in NumPy.
    """

    @arrow_udf("array<double>")
    def solve(scatter_matrices: pa.Array) -> pa.Array:
        return _solve_ridge(scatter_matrices, max_lag + 1, penalty)

    lags = range(max_lag + 1)
    terms = [*(f"rain[{lag}]" for lag in lags), "q_obs"]
    covariances_sql = ", ".join(
        f"covar_pop({min(a, b)}, {max(a, b)})" for a, b in product(terms, repeat=2)
    )
    mean_contribution_sql = " + ".join(f"fit[{lag}] * means[{lag}]" for lag in lags)
    return (
        with_lagged_precipitation(discharge, weather, max_lag)
        .where("forall(rain, prcp -> prcp IS NOT NULL)")
        .groupBy(*BASIN)
        .agg(
            expr("count(*) AS n_samples"),
            has_multiple_values("q_obs").alias("q_varies"),
            expr(f"array({', '.join(f'avg({term})' for term in terms)}) AS means"),
            expr(f"array({covariances_sql}) AS covariances"),
        )
        .where(f"n_samples >= {min_samples} AND q_varies")
        .withColumn("fit", solve(expr("transform(covariances, c -> c * n_samples)")))
        .selectExpr(
            *BASIN,
            "n_samples",
            f"element_at(means, -1) - ({mean_contribution_sql}) AS intercept",
            *(f"fit[{lag}] AS b{lag}" for lag in lags),
            "element_at(fit, -1) AS nse",
        )
    )


def _solve_ridge(
    scatter_matrices: pa.ListArray, n_features: int, penalty: float
) -> pa.ListArray:
    """Return each basin's ridge coefficients followed by its NSE, given its scatter matrix with discharge last."""
    matrices = (
        scatter_matrices.flatten()
        .to_numpy()
        .reshape(-1, n_features + 1, n_features + 1)
    )
    xx = matrices[:, :-1, :-1]
    xy = matrices[:, :-1, -1]
    yy = matrices[:, -1, -1]
    coefficients = np.linalg.solve(xx + penalty * np.eye(n_features), xy[..., None])[
        ..., 0
    ]
    nse = (coefficients * (xy + penalty * coefficients)).sum(axis=1) / yy
    return pa.array(list(np.column_stack([coefficients, nse])), pa.list_(pa.float64()))
