"""Shared model utilities: the train/holdout basin split and lagged weather features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinflow.operators.hydrology import with_day_number
from basinflow.operators.weather import daily_weather


@dataclass(frozen=True)
class ModelOptions:
    """Input ranges and hyperparameters for model training. None of them filters out rows.

    Attributes:
        water_mm, warmth_c, demand_mm: Valid ranges for daily precipitation, mean temperature and potential
            evaporation. Out-of-range inputs are treated as missing.
        least_penalty, penalty_rows: The ridge penalty is `least_penalty + penalty_rows / training rows`, which
            regularises small training sets more strongly to avoid overfitting to a few basins.
        outlier_ratio: Runoff above this multiple of the training set's geometric mean suggests an incorrect area or
            unit. Such rows are weighted by the inverse square of their ratio to that threshold.
    """

    water_mm: tuple[float, float] = (0, 2000)
    warmth_c: tuple[float, float] = (-90, 60)
    demand_mm: tuple[float, float] = (-10, 50)
    least_penalty: float = 0.001
    penalty_rows: float = 1000
    outlier_ratio: float = 200


MODEL_DEFAULTS = ModelOptions()


def is_holdout_basin() -> Column:
    """Flag basins held out of training for evaluation: those whose station ID ends in 0 or 5."""
    return F.expr("right(station_id, 1) IN ('0', '5') AS held_out")


def null_if_out_of_range(expr: str, low: float, high: float) -> str:
    """Return SQL that replaces out-of-range values with null, so a single outlier cannot distort a fit."""
    return f"if({expr} BETWEEN {low} AND {high}, {expr}, NULL)"


def build_weather_features(
    daymet: DataFrame, options: ModelOptions = MODEL_DEFAULTS
) -> DataFrame:
    """Return daily weather with the model input columns.

    These are `water` (total precipitation), `rain` (liquid precipitation), `warmth` (mean temperature) and `demand`
    (potential evaporation).
    """
    return with_day_number(
        daily_weather(daymet, "prcp", "tmax", "tmin", "pet")
    ).selectExpr(
        "*",
        f"{null_if_out_of_range('prcp', *options.water_mm)} AS water",
        f"{null_if_out_of_range('(tmax + tmin) / 2', *options.warmth_c)} AS warmth",
        f"{null_if_out_of_range('pet', *options.demand_mm)} AS demand",
        "if(warmth < 0, 0, water) AS rain",
    )


def trailing_mean(expr: str, min_lag: int, max_lag: int) -> str:
    """Return SQL for the mean of `expr` from `max_lag` to `min_lag` calendar days ago, null if there are no values.

    The mean is computed from differences of running totals, so the cost is independent of the window length.
    """

    def cumulative_sql(agg_func: str, lag_days: int) -> str:
        return (
            f"coalesce({agg_func}({expr}) OVER (PARTITION BY country, station_id ORDER BY day_number "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {lag_days} PRECEDING), 0)"
        )

    sum_sql, count_sql = (
        f"{cumulative_sql(name, min_lag)} - {cumulative_sql(name, max_lag + 1)}"
        for name in ("sum", "count")
    )
    return f"try_divide({sum_sql}, {count_sql})"


SEASONAL_FEATURES = (
    "sin(2 * pi() * dayofyear(date) / 365.25)",
    "cos(2 * pi() * dayofyear(date) / 365.25)",
)


def feature_array(feature_exprs: Sequence[str]) -> Column:
    """Build the `features` array column from SQL expressions, imputing nulls with 0."""
    return F.expr(
        f"array({', '.join(f'coalesce(float({expr}), 0F)' for expr in feature_exprs)}) AS features"
    )


def with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
