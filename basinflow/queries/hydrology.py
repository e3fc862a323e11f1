"""Queries for flow regimes, basin climatology, and consistency between weather and discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinflow.operators import hydrology, network, weather
from basinflow.operators.observations import daily_discharge
from basinflow.plans.reports import write_filled_records, write_worst_lists
from basinflow.settings import DAYMET, EM_EARTH, ERA5
from basinflow.sources.tables import read_forcing, read_samples, read_table, read_tables
from basinflow.storage import materialize, scratch_path


def _read_daily_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_discharge(read_table(spark, data_dir, "flow_observations"))


def _read_daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.daily_weather(read_samples(spark, data_dir, DAYMET), "prcp")


def flow_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard flow signatures for each basin."""
    return hydrology.compute_flow_signatures(_read_daily_discharge(spark, data_dir))


def flow_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine quantiles of each basin's flow duration curve."""
    return hydrology.compute_flow_duration_curve(_read_daily_discharge(spark, data_dir))


def annual_flow_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak flow and seven-day low flow per basin and water year."""
    return hydrology.compute_annual_extremes(_read_daily_discharge(spark, data_dir))


def baseflow_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseflow component of daily discharge."""
    return hydrology.separate_baseflow(_read_daily_discharge(spark, data_dir))


def monthly_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly runoff with precipitation for each basin."""
    attributes = read_table(spark, data_dir, "basin_attributes")
    return hydrology.compute_monthly_water_balance(
        _read_daily_discharge(spark, data_dir),
        _read_daily_precipitation(spark, data_dir),
        attributes,
    )


def rain_flow_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each basin's discharge with precipitation lagged by 0 to 10 days."""
    return hydrology.compute_lag_correlations(
        _read_daily_discharge(spark, data_dir),
        _read_daily_precipitation(spark, data_dir),
    )


def worst_basins_by_nse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank basins by how often a persistence forecast has negative NSE, and write the worst 20 overall and in the US to CSV."""
    failure_counts = hydrology.count_persistence_failures(
        _read_daily_discharge(spark, data_dir)
    )
    worst_basins = materialize(hydrology.rank_worst_basins(failure_counts), "worst")
    write_worst_lists(
        worst_basins,
        output_dir or scratch_path(spark, "flagged"),
        "worst_by_persistence",
    )
    return worst_basins


def river_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basin's river outlet, hop count to that outlet, and number of upstream gauges."""
    return network.find_river_outlets(read_table(spark, data_dir, "basin_attributes"))


def fill_discharge_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing days from the best-correlated neighbouring gauge, write the filled series, and return the imputed rows."""
    tables = read_tables(spark, data_dir, "flow_observations", "basin_attributes")
    filled_discharge = write_filled_records(
        *tables, f"{output_dir or scratch_path(spark, 'filled')}/filled_discharge"
    )
    return filled_discharge.where("estimated").drop("q_obs", "estimated")


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basin's mean weather by calendar month."""
    return weather.compute_monthly_climatology(read_samples(spark, data_dir, DAYMET))


def daily_wind_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily vector mean wind, along with the arithmetic mean direction used in the training table."""
    return weather.compute_daily_wind_vector(read_samples(spark, data_dir, ERA5))


def precipitation_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily precipitation between each pair of sources, per basin."""
    return weather.compare_precipitation_sources(read_forcing(spark, data_dir))


def temperature_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-basin linear bias correction from ERA5 to EM-Earth daily temperature."""
    return weather.fit_temperature_bias(
        *read_tables(spark, data_dir, ERA5.table, EM_EARTH.table)
    )
