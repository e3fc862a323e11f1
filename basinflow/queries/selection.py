"""Queries that filter basins and rows and select variables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basinflow.functions.columns import columns_containing, nan_to_null
from basinflow.operators import selection
from basinflow.settings import BASIN, DAYMET, DEFAULTS, RDRS, Source
from basinflow.sources.tables import read_raw_files, read_samples, read_table
from basinflow.sources.text_files import parse_id_lists, read_exclusion_list, write_csv
from basinflow.storage import scratch_path


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(
        read_table(spark, data_dir, "flow_observations").select(
            *BASIN, "seq", "ts", "q_obs"
        )
    )


def _read_input_samples(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    samples = selection.finished_samples(read_samples(spark, data_dir, source))
    return selection.select_variables(samples, DEFAULTS.inputs)


def unusable_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The stations that every other job leaves out, from the exclusion register in its CSV form."""
    path = f"{output_dir or scratch_path(spark, 'register')}/exclusion_register"
    write_csv(read_table(spark, data_dir, "exclusion_register"), path)
    return selection.summarize_exclusions(read_exclusion_list(spark, path))


def exclude_unusable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop discharge observations from stations marked unusable in the exclusion list."""
    exclusions = read_table(spark, data_dir, "exclusion_register")
    return selection.exclude_unusable(
        _read_observations(spark, data_dir), exclusions, spread_by="seq"
    )


def restrict_to_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter discharge observations to stations in any of the allow-list files."""
    allowed_stations = parse_id_lists(
        read_raw_files(spark, data_dir, r"lists/allow_[^/]*\.txt")
    )
    return selection.restrict_to_stations(
        _read_observations(spark, data_dir), allowed_stations, spread_by="seq"
    )


def filter_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter discharge observations to the countries included in the conversion."""
    return selection.filter_by_country(_read_observations(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each basin's discharge file."""
    return selection.first_n_per_group(
        _read_observations(spark, data_dir), "seq", count=5
    )


def select_columns_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the basin keys, timestamp and all discharge columns whose name contains `obs`."""
    observations = nan_to_null(read_table(spark, data_dir, "flow_observations"))
    return observations.select(*BASIN, "ts", *columns_containing(observations, "obs"))


def select_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RDRS samples with only the model input variables."""
    return _read_input_samples(spark, data_dir, RDRS)


def suffix_shared_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Daymet samples with a source suffix on variable names shared with other sources."""
    return selection.suffix_shared_variables(
        _read_input_samples(spark, data_dir, DAYMET), DAYMET
    )


def flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Daymet samples by date, dropping the spatial unit (`hru`) dimension."""
    return selection.flatten_series(_read_input_samples(spark, data_dir, DAYMET))


def basin_series(
    spark: SparkSession,
    data_dir: str,
    basin: tuple[str, str] | None = None,
    source: Source = DAYMET,
    variable: str = "pet",
) -> DataFrame:
    """Return one variable's time series for a basin. Defaults to Daymet PET for the basin with the most samples."""
    samples = read_samples(spark, data_dir, source)
    return selection.basin_series(
        samples, *(basin or selection.find_basin_with_most_samples(samples)), variable
    )


def basin_discharge_series(
    spark: SparkSession,
    data_dir: str,
    basin: tuple[str, str] | None = None,
    variables: Sequence[str] = (),
) -> DataFrame:
    """Return a basin's discharge and flag series. Defaults to all variables for the US basin with the lowest ID."""
    observations = read_table(spark, data_dir, "flow_observations")
    basin = (
        basin
        or selection.filter_by_country(observations, ["USA"])
        .select(*BASIN)
        .orderBy("station_id")
        .first()
    )
    return selection.discharge_series(
        observations, basin, variables or columns_containing(observations, "obs")
    )
