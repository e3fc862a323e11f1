"""A regional daily runoff model that is shared across basins and also applies to unseen basins."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from basinflow.functions.columns import finite_or_null
from basinflow.models.features import (
    MODEL_DEFAULTS,
    ModelOptions,
    feature_array,
    is_holdout_basin,
    build_weather_features,
    trailing_mean,
    with_feature_vector,
)
from basinflow.operators.hydrology import runoff_mm
from basinflow.operators.joins import join_daily_tables
from basinflow.operators.selection import basin_attributes
from basinflow.settings import BASIN, BASIN_DAY
from basinflow.storage import Folder, materialize

# Lag windows, in days, over which past precipitation still contributes to runoff.
_RECENT_LAG_WINDOWS = ((0, 0), (1, 1), (2, 2), (3, 3), (4, 6))
_EARLIER_LAG_WINDOWS = ((7, 14), (15, 30), (31, 90))
# Basin attributes scaled to [-1, 1], with 0 for a typical basin.
STATIC_BASIN_FEATURES = ("tanh(ln(area_km2 / 1000) / 4)", "tanh(soil_depth_m - 1.5)")


def fit_and_predict_runoff(
    df: DataFrame, model_dir: str, options: ModelOptions = MODEL_DEFAULTS
) -> DataFrame:
    """Fit a ridge regression of `runoff_mm` on the `features` array, and add `predicted_mm` to every row.

    Training uses all rows with finite runoff that are not `held_out`, accumulating the normal equations in one pass.
    The model is saved to `model_dir` and reloaded for scoring.
    """
    df = materialize(df, "runoff-features")
    train_df = with_feature_vector(df).where(
        ~col("held_out") & finite_or_null("runoff_mm").isNotNull()
    )
    n_rows, geometric_mean = train_df.selectExpr(
        "count(*)", "coalesce(exp(avg(ln(runoff_mm))), 1)"
    ).first()
    if n_rows:
        excess_ratio = greatest(
            col("runoff_mm") / (options.outlier_ratio * geometric_mean), lit(1.0)
        )
        penalty = options.least_penalty + options.penalty_rows / n_rows
        regression = LinearRegression(
            labelCol="runoff_mm", weightCol="weight", regParam=penalty, solver="normal"
        )
        regression.fit(train_df.withColumn("weight", excess_ratio**-2)).save(model_dir)
    return predict_runoff(df, model_dir)


def predict_runoff(df: DataFrame, model_dir: str) -> DataFrame:
    """Replace `features` with `predicted_mm`. Predict 0 if no model was saved because the training set was empty."""
    if not Folder(df.sparkSession, model_dir).exists():
        return df.drop("features").withColumn("predicted_mm", lit(0.0))
    predictions = LinearRegressionModel.load(model_dir).transform(
        with_feature_vector(df)
    )
    return predictions.withColumn(
        "predicted_mm", expr("greatest(prediction, 0D)")
    ).drop("features", "prediction")


def fit_and_predict_regional_runoff(
    daymet: DataFrame,
    discharge: DataFrame,
    attributes: DataFrame,
    model_dir: str,
    options: ModelOptions = MODEL_DEFAULTS,
) -> DataFrame:
    """Return observed and predicted runoff for days with discharge and precipitation data, in basins of known area.

    The model is a unit hydrograph with one weight per lag window of total and liquid precipitation. Recent lags
    interact with basin area and soil depth, and temperature and evaporation terms account for losses.
    """
    basins = (
        basin_attributes(attributes)
        .select(*BASIN, "area_km2", "soil_depth_m")
        .where("area_km2 > 0")
    )
    feature_exprs = [
        *(
            trailing_mean(column, *window)
            for column in ("water", "rain")
            for window in _RECENT_LAG_WINDOWS + _EARLIER_LAG_WINDOWS
        ),
        *(
            f"{trailing_mean('water', *window)} * {feature}"
            for window in _RECENT_LAG_WINDOWS
            for feature in STATIC_BASIN_FEATURES
        ),
        *(
            trailing_mean(column, 0, days)
            for column in ("warmth", "demand")
            for days in (6, 30)
        ),
    ]
    features_df = (
        join_daily_tables(build_weather_features(daymet, options), discharge, "left")
        .join(basins, list(BASIN))
        .select(
            *BASIN_DAY,
            is_holdout_basin(),
            runoff_mm().alias("runoff_mm"),
            "prcp",
            feature_array(feature_exprs),
        )
        .where("runoff_mm IS NOT NULL AND prcp IS NOT NULL")
        .drop("prcp")
    )
    return fit_and_predict_runoff(features_df, model_dir, options)
