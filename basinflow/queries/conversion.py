"""Queries that build the per-basin training tables and import or export CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinflow.operators import validation
from basinflow.operators.catalog import (
    BASIN_FOLDER,
    basin_files,
    list_basins,
    path_pattern,
)
from basinflow.operators.daily import aggregate_basin_days
from basinflow.operators.observations import get_midnight_entries
from basinflow.plans.conversion import convert_archive
from basinflow.plans.ingest import unpack_raw_files
from basinflow.plans.training import training_data_from_tables
from basinflow.settings import BASIN, DAYMET, DEFAULTS, RDRS, Settings
from basinflow.sources import basin_csv
from basinflow.sources.tables import (
    SCHEMAS,
    read_forcing,
    read_samples,
    read_table,
    read_tables,
)
from basinflow.sources.text_files import copy_csv, read_csv, write_csv
from basinflow.storage import scratch_path, write_table

# Two sources, with input names as they appear in the files and two discharge flags as additional targets.
TWO_SOURCES = Settings(
    sources=(RDRS, DAYMET),
    inputs=(
        *("RDRS_v2.1_A_PR0_SFC", "RDRS_v2.1_P_TT_1.5m", "e", "phi", "pet", "latitude"),
        *("prcp", "tmax", "tmin", "pet", "latitude"),
    ),
    summed=("prcp",),
    targets=("q_obs", "q_obs_is_ice_affected", "q_obs_is_estimated_value"),
)
# Inputs for a basic rainfall-runoff model: precipitation from each source and one air temperature.
RAIN_AND_TEMPERATURE = Settings(
    inputs=("prcp", "tmean", "RDRS_v2.1_A_PR0_SFC", "prcp"), extremes={}
)


def training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daily forcing from all sources with observed discharge, and write one CSV per usable basin."""
    training = training_data_from_tables(spark, data_dir, settings)
    training.write(output_dir or scratch_path(spark, "training"), settings.output_label)
    return training.table


def training_table_two_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table from selected RDRS and Daymet inputs, with discharge flags as additional targets."""
    return training_table(spark, data_dir, output_dir, TWO_SOURCES)


def convert_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert raw NetCDF files to per-basin CSVs, skipping already converted basins, and read the CSVs back."""
    output_dir = output_dir or scratch_path(spark, "converted")
    root, listing = unpack_raw_files(
        spark, data_dir, path_pattern(settings.forcing_folder, settings.target_folder)
    )
    files = convert_archive(spark, root, output_dir, settings, listing=listing).where(
        "size_bytes IS NOT NULL"
    )
    columns = (
        basin_csv.get_common_columns(files, output_dir)
        if settings.sought_variables
        else settings.value_columns
    )
    return basin_csv.read_basin_csvs(files, output_dir, columns)


def convert_chosen_variables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert precipitation and temperature from raw NetCDF files without decoding other variables."""
    return convert_raw_files(spark, data_dir, output_dir, RAIN_AND_TEMPERATURE)


def convert_gauged_basins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert basins that have a discharge file, listing only their directories, and report each basin's status."""
    root, listing = unpack_raw_files(spark, data_dir, f"{BASIN_FOLDER}/.*")
    gauged_basins = basin_files(listing, settings).where("is_discharge").select(*BASIN)
    report = convert_archive(
        spark,
        root,
        output_dir or scratch_path(spark, "converted"),
        settings,
        basins=gauged_basins,
    )
    return report.drop("size_bytes")


def rejected_basins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the archive's basins without converting them, and write one row per failed check."""
    output_dir = output_dir or scratch_path(spark, "validation")
    listing, observations = read_tables(
        spark, data_dir, "archive_listing", "flow_observations"
    )
    forcing = read_forcing(spark, data_dir, settings.sources)
    rejected = validation.rejected_basins(
        forcing, observations, list_basins(listing, settings), settings
    )
    return write_table(rejected, f"{output_dir}/rejected_basins")


def basin_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export daily discharge as one CSV per basin, and read the files back."""
    output_dir = output_dir or scratch_path(spark, "discharge")
    daily_df = get_midnight_entries(read_table(spark, data_dir, "flow_observations"))
    return basin_csv.read_basin_csvs(
        basin_csv.write_basin_csvs(daily_df, output_dir, "discharge"),
        output_dir,
        ["q_obs"],
    )


def write_basin_csvs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export daily Daymet forcing as one CSV per basin, and list the files with their row counts."""
    daily_df = aggregate_basin_days(
        read_samples(spark, data_dir, DAYMET), DEFAULTS.rules(DAYMET)
    )
    return basin_csv.write_basin_csvs(
        daily_df, output_dir or scratch_path(spark, "daymet"), DAYMET.name
    ).drop("size_bytes")


def scan_basin_csvs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training CSVs, and read all their columns back as one table."""
    output_dir = output_dir or scratch_path(spark, "training")
    files = training_data_from_tables(spark, data_dir).write(
        output_dir, DEFAULTS.output_label
    )
    return basin_csv.read_basin_csvs(files, output_dir, DEFAULTS.value_columns)


def copy_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the basin attributes as CSV, copy it as text to another directory, and read the copy."""
    output_dir = output_dir or scratch_path(spark, "attributes")
    write_csv(read_table(spark, data_dir, "basin_attributes"), f"{output_dir}/source")
    copy_csv(spark, f"{output_dir}/source", f"{output_dir}/copy")
    return read_csv(spark, f"{output_dir}/copy", SCHEMAS["basin_attributes"])
