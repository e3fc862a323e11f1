"""Queries that fit the benchmark models. Each also saves its fitted model or parameters to `output_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinflow.models.basin_regression import fit_basin_regressions
from basinflow.models.clusters import cluster_basins
from basinflow.models.features import MODEL_DEFAULTS, ModelOptions
from basinflow.models.ice import ice_probability
from basinflow.models.recurrent import TABLE_SETTINGS, fit_and_predict_discharge
from basinflow.models.runoff import fit_and_predict_regional_runoff
from basinflow.operators.observations import daily_discharge
from basinflow.operators.weather import daily_weather
from basinflow.plans.training import training_data_from_tables
from basinflow.settings import DAYMET
from basinflow.sources.tables import read_table, read_tables
from basinflow.storage import scratch_path, write_table


def _model_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir or scratch_path(spark, 'models')}/{name}"


def basin_discharge_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a per-basin regression of discharge on the last four days of precipitation."""
    daymet, observations = read_tables(
        spark, data_dir, DAYMET.table, "flow_observations"
    )
    coefficients = fit_basin_regressions(
        daily_discharge(observations), daily_weather(daymet, "prcp")
    )
    return write_table(
        coefficients, _model_path(spark, output_dir, "basin_coefficients")
    )


def regional_runoff_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ModelOptions = MODEL_DEFAULTS,
) -> DataFrame:
    """Fit a single regional model and predict daily runoff for all basins, including held-out ones."""
    daymet, observations, attributes = read_tables(
        spark, data_dir, DAYMET.table, "flow_observations", "basin_attributes"
    )
    model_path = _model_path(spark, output_dir, "runoff_model")
    return fit_and_predict_regional_runoff(
        daymet, daily_discharge(observations), attributes, model_path, options
    )


def ice_flag_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ModelOptions = MODEL_DEFAULTS,
) -> DataFrame:
    """Predict the probability that each daily discharge observation is ice-affected."""
    daymet, observations = read_tables(
        spark, data_dir, DAYMET.table, "flow_observations"
    )
    return ice_probability(
        daymet, observations, _model_path(spark, output_dir, "ice_model"), options
    )


def basin_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group basins into six clusters by terrain, soil and land cover."""
    assignments, centres = cluster_basins(
        read_table(spark, data_dir, "basin_attributes")
    )
    write_table(centres, _model_path(spark, output_dir, "cluster_centres"))
    return assignments


def sequence_discharge_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ModelOptions = MODEL_DEFAULTS,
) -> DataFrame:
    """Fit a recurrent network and predict discharge for each day in the training table."""
    training_df = training_data_from_tables(spark, data_dir, TABLE_SETTINGS).table
    attributes = read_table(spark, data_dir, "basin_attributes")
    return fit_and_predict_discharge(
        training_df,
        attributes,
        _model_path(spark, output_dir, "recurrent_network"),
        options,
    )
