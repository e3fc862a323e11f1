"""Train a classifier for ice-affected gauge readings on labelled records, in order to score unlabelled ones."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from basinflow.models.features import (
    MODEL_DEFAULTS,
    SEASONAL_FEATURES,
    ModelOptions,
    feature_array,
    is_holdout_basin,
    build_weather_features,
    trailing_mean,
    with_feature_vector,
)
from basinflow.operators.joins import join_daily_tables
from basinflow.operators.observations import get_midnight_entries
from basinflow.settings import BASIN_DAY
from basinflow.storage import materialize

_ICE_FLAG_COLUMN = "q_obs_is_ice_affected"
# Ice forms and melts slowly, so temperature is also averaged over these lookback windows.
_LOOKBACK_DAYS = (0, 2, 6, 14, 30)


def ice_probability(
    daymet: DataFrame,
    observations: DataFrame,
    model_dir: str,
    options: ModelOptions = MODEL_DEFAULTS,
) -> DataFrame:
    """Return the `ice_probability` and `label` (null if unlabelled) for each observed day with temperature data.

    Fits a logistic regression on season and recent temperature, using the labelled days of non-holdout basins. The
    model is saved to `model_dir` and reloaded for scoring. If there is no training data, every row scores 0.5.
    """
    feature_exprs = [
        *(trailing_mean("warmth", 0, days) for days in _LOOKBACK_DAYS),
        *SEASONAL_FEATURES,
    ]
    labels = get_midnight_entries(observations, [_ICE_FLAG_COLUMN]).selectExpr(
        *BASIN_DAY,
        "true AS observed",
        f"if({_ICE_FLAG_COLUMN} IN (0, 1), {_ICE_FLAG_COLUMN}, NULL) AS label",
    )
    df = (
        join_daily_tables(build_weather_features(daymet, options), labels, "left")
        .select("*", feature_array(feature_exprs))
        .where("observed AND tmax IS NOT NULL AND tmin IS NOT NULL")
        .select(*BASIN_DAY, is_holdout_basin(), "label", "features")
    )
    df = with_feature_vector(materialize(df, "ice-features"))
    train_df = df.where("NOT held_out AND label IS NOT NULL")
    probability = lit(0.5)
    if not train_df.isEmpty():
        LogisticRegression(family="binomial", regParam=0.001, tol=1e-4).fit(
            train_df
        ).save(model_dir)
        df = LogisticRegressionModel.load(model_dir).transform(df)
        probability = vector_to_array("probability")[1]
    return df.select(
        *BASIN_DAY, "held_out", "label", probability.alias("ice_probability")
    )
