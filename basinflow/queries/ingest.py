"""Raw file ingestion queries. The `raw_files` table is unpacked to a directory tree and read from there."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    expr,
    regexp_replace,
    substring_index,
)

from basinflow.operators.catalog import BASIN_FOLDER, basin_files, path_pattern
from basinflow.operators.joins import union_tagged
from basinflow.operators.outlines import explode_vertices
from basinflow.operators.selection import build_usable_basin_list
from basinflow.plans.ingest import (
    DISCHARGE_SOURCE,
    decode_forcing,
    decode_observations,
    ingest_archive,
    inventory_headers,
    unpack_raw_files,
)
from basinflow.plans.series_store import SeriesStore
from basinflow.settings import BASIN, DEFAULTS, ERA5, SERIES
from basinflow.sources import netcdf
from basinflow.sources.files import unpack_files
from basinflow.sources.shapefiles import read_outlines
from basinflow.sources.tables import read_raw_files, read_forcing, read_table
from basinflow.sources.text_files import (
    read_id_lists,
    read_station_metadata,
    write_basin_lists,
)
from basinflow.storage import materialize, scratch_path, write_table

# Water balance variables, as named in the source files: precipitation, potential evaporation and discharge.
WATER_VARIABLES = ("prcp", "pet", "mtpr", "RDRS_v2.1_A_PR0_SFC", "q_obs")


def _write_with_quarantine(
    valid_df: DataFrame,
    quarantine_df: DataFrame,
    output_dir: str | None,
    table_name: str,
) -> DataFrame:
    output_dir = output_dir or scratch_path(valid_df.sparkSession, table_name)
    write_table(quarantine_df, f"{output_dir}/{table_name}_quarantine")
    return write_table(valid_df, f"{output_dir}/{table_name}")


def _read_folder(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    reader: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """Unpack a folder of raw files and load it with `reader`, replacing `file_name` with `file_path`.

    Spark ignores file names starting with `_` or `.` and rejects colons, so names are percent-encoded when unpacked.
    """
    escaped_name = substring_index("file_path", "/", -1)
    for pattern, replacement in (
        ("%", "%25"),
        (r"\+", "%2B"),
        (":", "%3A"),
        ("^_", "%5F"),
        (r"^\.", "%2E"),
    ):
        escaped_name = regexp_replace(escaped_name, pattern, replacement)
    root = scratch_path(spark, folder)
    unpack_files(
        read_raw_files(spark, data_dir, f"{folder}/[^/]+").withColumn(
            "file_path", escaped_name
        ),
        root,
    )
    path_expr = f"concat('{folder}/', url_decode(file_name)) AS file_path"
    return reader(spark, root).selectExpr(path_expr, "* EXCEPT (file_name)")


def scan_forcing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the NetCDF weather files into a table with one row per value, and quarantine unreadable files."""
    root, listing = unpack_raw_files(
        spark, data_dir, path_pattern(DEFAULTS.forcing_folder)
    )
    return _write_with_quarantine(
        *decode_forcing(listing, root), output_dir, "forcing_values"
    )


def scan_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the NetCDF discharge files into a table that preserves file order, and quarantine unusable files."""
    root, listing = unpack_raw_files(
        spark, data_dir, path_pattern(DEFAULTS.target_folder)
    )
    return _write_with_quarantine(
        *decode_observations(listing, root), output_dir, "flow_observations"
    )


def concat_time_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the samples from all readable ERA5 files without deduplicating overlapping timestamps."""
    files = basin_files(read_table(spark, data_dir, "raw_files"))
    era5_files = files.where(array_contains("sources", ERA5.name) & ~col("unfinished"))
    blocks = netcdf.decode_contents(era5_files, ERA5.variables)
    return netcdf.explode_weather_samples(
        basin_files(blocks), ERA5.variables, *BASIN, "file_name"
    )


def scan_outlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the polygon shapefiles into a table of outlines, and return their vertices."""
    root, listing = unpack_raw_files(spark, data_dir, "shapes/[^/]+")
    outlines = _write_with_quarantine(
        *read_outlines(listing, root), output_dir, "outlines"
    )
    vertices = explode_vertices(outlines, "stem", "record_no", *BASIN)
    return vertices.select(
        "stem", "record_no", "ring_no", "vertex_no", *BASIN, "x", "y"
    )


def scan_csv_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the station metadata CSV files, and quarantine malformed records with their file path and raw text."""
    records = materialize(
        _read_folder(spark, data_dir, "metadata", read_station_metadata), "records"
    )
    malformed = records.where("malformed IS NOT NULL").selectExpr(
        "file_path", "malformed AS text"
    )
    return _write_with_quarantine(
        records.where("malformed IS NULL").drop("malformed"),
        malformed,
        output_dir,
        "stations",
    )


def scan_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each station ID in each list file."""
    station_ids = _read_folder(spark, data_dir, "lists", read_id_lists)
    return station_ids.groupBy("file_path", "station_id").agg(
        count("*").alias("n_lines")
    )


def usable_basin_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    countries: Sequence[str] = DEFAULTS.countries,
) -> DataFrame:
    """Write per-country lists of the usable basins in the station metadata, as input for model runs."""
    records = materialize(
        _read_folder(spark, data_dir, "metadata", read_station_metadata), "records"
    )
    basin_list = build_usable_basin_list(
        records, read_table(spark, data_dir, "exclusion_register"), countries
    )
    basin_list = materialize(basin_list, "basin-lines")
    write_basin_lists(basin_list, output_dir or scratch_path(spark, "lists"), countries)
    return basin_list


def netcdf_header_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the names, dimensions, types and units declared in each source's files, to detect schema mismatches."""
    root, listing = unpack_raw_files(
        spark, data_dir, path_pattern(DEFAULTS.forcing_folder, DEFAULTS.target_folder)
    )
    return _write_with_quarantine(
        *inventory_headers(listing, root), output_dir, "header_inventory"
    )


def ingest_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the NetCDF files into tables clustered by basin, and return the row count and time range per series."""
    root, _ = unpack_raw_files(spark, data_dir, f"{BASIN_FOLDER}/.*")
    tables_dir = output_dir or scratch_path(spark, "tables")
    ingest_archive(spark, root, tables_dir)
    tables_by_source = {
        source.name: samples
        for source, samples in read_forcing(spark, tables_dir).items()
    }
    tables_by_source[DISCHARGE_SOURCE] = read_table(
        spark, tables_dir, "flow_observations"
    )
    timestamps = union_tagged(
        {name: df.select(*BASIN, "ts") for name, df in tables_by_source.items()},
        "source",
    )
    return timestamps.groupBy(*SERIES).agg(
        *map(expr, ["count(*) n_rows", "min(ts) first_ts", "max(ts) last_ts"])
    )


def build_series_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variables: Sequence[str] = WATER_VARIABLES,
) -> DataFrame:
    """Extract `variables` from the NetCDF files into a store for single-series lookups, and return its index."""
    root, listing = unpack_raw_files(
        spark, data_dir, path_pattern(DEFAULTS.forcing_folder, DEFAULTS.target_folder)
    )
    store = SeriesStore(spark, output_dir or scratch_path(spark, "series-store"))
    store.build(listing, root, variables)
    return store.index().drop("parts")
