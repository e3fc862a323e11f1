"""Read the Parquet tables of a basin dataset with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basinflow.functions.columns import quoted
from basinflow.functions.geometry import RINGS_TYPE
from basinflow.settings import (
    COORDINATES,
    DAYMET,
    DISCHARGE_FLAGS,
    EM_EARTH,
    ERA5,
    EXTRA_VARIABLES,
    RDRS,
    SOURCES,
    Source,
)


def forcing_schema(variables: Sequence[str]) -> str:
    """Build the DDL schema for a weather sample table, with one row per file, spatial unit (`hru`) and timestamp."""
    keys = [
        "country string",
        "station_id string",
        "file_name string",
        "hru bigint",
        "ts timestamp_ntz",
    ]
    return ", ".join(
        [
            *keys,
            *(f"{quoted(name)} double" for name in variables),
            "loaded_at timestamp_ntz",
        ]
    )


SCHEMAS = {
    ERA5.table: forcing_schema(ERA5.variables),
    EM_EARTH.table: forcing_schema(EM_EARTH.variables),
    RDRS.table: forcing_schema(RDRS.variables + COORDINATES),
    DAYMET.table: forcing_schema(DAYMET.variables + COORDINATES),
    "flow_observations": (
        "country string, station_id string, seq bigint, ts timestamp_ntz, q_obs double, "
        + ", ".join(f"{flag} int" for flag in DISCHARGE_FLAGS)
    ),
    "archive_listing": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "raw_files": "file_path string, file_bytes binary, modified_at timestamp_ntz",
    "exclusion_register": "country string, station_id string, missing_kind string, reason string",
    "flagged_basins": "list_name string, basin string, fail_count int",
    "basin_attributes": (
        "row_id bigint, country string, station_id string, station_name string, gauge_lat double, "
        "gauge_lon double, area_km2 double, mean_elev_m double, mean_slope_deg double, forest_frac double, "
        "soil_depth_m double, utc_offset_min int, downstream_id string, remarks string"
    ),
    "basin_outlines": f"feature_id bigint, country string, station_id string, crs string, rings {RINGS_TYPE}",
    "border_outlines": (
        f"division_id bigint, country string, division_name string, crs string, rings {RINGS_TYPE}"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in `SCHEMAS`. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_samples(
    spark: SparkSession,
    data_dir: str,
    source: Source,
    optional_vars: Sequence[str] = (),
) -> DataFrame:
    """Read the weather samples of a built-in or custom source, including any `optional_vars` present in its table."""
    path = table_path(data_dir, source.table)
    present_vars = (
        [name for name in spark.read.parquet(path).columns if name in optional_vars]
        if optional_vars
        else []
    )
    variables = dict.fromkeys(
        [*source.variables, *EXTRA_VARIABLES.get(source.name, ()), *present_vars]
    )
    return spark.read.schema(forcing_schema(list(variables))).parquet(path)


def read_forcing(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[Source] = SOURCES,
    optional_vars: Sequence[str] = (),
) -> dict[Source, DataFrame]:
    """Read the weather samples of several sources, keyed by source."""
    return {
        source: read_samples(spark, data_dir, source, optional_vars)
        for source in sources
    }


def read_raw_files(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    """Read the `raw_files` rows whose entire path matches the regular expression `pattern`."""
    return read_table(spark, data_dir, "raw_files").where(
        col("file_path").rlike(rf"(?s)\A(?:{pattern})\z")
    )
