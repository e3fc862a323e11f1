"""Decode archive files into tables and quarantine unreadable files."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    when,
)
from pyspark.sql.types import StructType

from basinflow.functions.columns import column_name
from basinflow.functions.projection import NORTH_AMERICA_ALBERS
from basinflow.operators.catalog import basin_files
from basinflow.operators.joins import union_all
from basinflow.plans.discovery import list_archive
from basinflow.settings import BASIN, DEFAULTS, DISCHARGE_FLAGS, Settings, Source
from basinflow.sources import netcdf
from basinflow.sources.files import UnreadableFileError, list_files, unpack_files
from basinflow.sources.shapefiles import IN_DEGREES, read_map_shapes, read_outlines
from basinflow.sources.tables import SCHEMAS, read_raw_files, table_path
from basinflow.storage import (
    Folder,
    cluster_by,
    intermediates,
    materialize,
    scratch_path,
    write_table,
)

DISCHARGE_SOURCE = "observations"
_SEVERAL = "several-sources"
FILE_SOURCES_SQL = f"explode(if(is_discharge, array('{DISCHARGE_SOURCE}'), sources))"
FINISHED_INPUT_FILTER = "(size(sources) > 0 OR is_discharge) AND NOT unfinished"


@dataclass(frozen=True)
class BasinData:
    """Input data for a conversion. `failures` lists basins that failed to load, with the source and reason."""

    forcing: dict[Source, DataFrame]
    observations: DataFrame
    failures: DataFrame | None = None


def unpack_raw_files(
    spark: SparkSession, data_dir: str, pattern: str
) -> tuple[str, DataFrame]:
    """Unpack `raw_files` whose full path matches `pattern` into a scratch folder. Return its path and listing."""
    root = scratch_path(spark, "delivery")
    return root, unpack_files(read_raw_files(spark, data_dir, pattern), root)


def _decode(
    listing: DataFrame,
    root: str,
    settings: Settings,
    file_filter: str,
    variables: Column | None,
    by_source: bool = False,
) -> DataFrame:
    """Decode `variables` from files matching `file_filter` into blocks, with metadata parsed from the file paths.

    Each unfinished file produces a placeholder row. With `by_source`, the blocks are partitioned by source so that
    each source can be read independently.
    """
    files = basin_files(listing, settings).where(file_filter)
    decoded = netcdf.decode_listed_files(files.where("NOT unfinished"), root, variables)
    blocks = basin_files(
        union_all([decoded, files.where("unfinished").select("file_path")]), settings
    )
    blocks = netcdf.require_variables(blocks, settings.targets, where="is_discharge")
    partition_expr = f"if(is_discharge, '{DISCHARGE_SOURCE}', if(size(sources) > 1, '{_SEVERAL}', sources[0]))"
    return materialize(
        blocks.withColumn("stored_as", expr(partition_expr)),
        "blocks",
        ["stored_as"] if by_source else [],
    )


def _variables_to_decode(
    variables_by_source: Mapping[Source, Sequence[str]], targets: Sequence[str]
) -> Column:
    """Return the variables to decode per file: the targets for discharge files, otherwise those of all its sources."""
    source_variables = (
        when(array_contains("sources", source.name), lit(list(names)))
        for source, names in variables_by_source.items()
    )
    return flatten(
        array_compact(
            array(when(col("is_discharge"), lit(list(targets))), *source_variables)
        )
    )


def _target_types(names: Sequence[str]) -> dict[str, str]:
    return {name: "int" if name in DISCHARGE_FLAGS else "double" for name in names}


def decode_forcing(
    listing: DataFrame, root: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Decode finished weather files. Return one row per value, and the unreadable files with failure reasons."""
    blocks = _decode(
        listing, root, settings, "size(sources) > 0 AND NOT unfinished", variables=None
    )
    values = netcdf.unit_values(
        blocks.withColumn("source", explode("sources")), "file_path", "source", *BASIN
    )
    forcing = values.select(
        "file_path", "source", "variable", "time_index", "hru", *BASIN, "ts", "value"
    )
    return forcing, netcdf.get_unreadable_files(blocks)


def decode_observations(
    listing: DataFrame, root: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Return discharge observations with their flags, and the files that are unreadable or missing a target."""
    types = _target_types([*settings.targets, *DISCHARGE_FLAGS])
    blocks = _decode(listing, root, settings, "is_discharge", lit(list(types)))
    return netcdf.explode_discharge_observations(
        blocks, types, *BASIN
    ), netcdf.get_unreadable_files(blocks)


def inventory_headers(
    listing: DataFrame, root: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct variable definitions in each source's finished files, and the unreadable files with reasons.

    Discharge files use the source name `observations`. `n_lacking` counts the source's files missing the variable.
    """
    input_files = basin_files(listing, settings).where(FINISHED_INPUT_FILTER)
    metadata = materialize(
        netcdf.read_variable_metadata(input_files, root), "declarations"
    )
    files = basin_files(metadata.where("reason IS NULL"), settings).withColumn(
        "source", expr(FILE_SOURCES_SQL)
    )
    group_keys = ["source", "variable", "dimensions", "stored_type", "units"]
    inventory = (
        files.select("source", "basin", "file_path", inline("variables"))
        .groupBy(*group_keys)
        .agg(
            *map(
                expr,
                [
                    "count(*) n_files",
                    "count(DISTINCT basin) n_basins",
                    "min(file_path) first_file",
                ],
            )
        )
        .join(broadcast(files.groupBy("source").count()), "source")
        .withColumn(
            "n_lacking",
            col("count")
            - F.sum("n_files").over(Window.partitionBy("source", "variable")),
        )
    )
    return inventory.drop("count"), metadata.where("reason IS NOT NULL").drop(
        "variables"
    )


def _resolve_source_variables(blocks: DataFrame, settings: Settings) -> Settings:
    """Return settings updated with the `sought_variables` found in each source's decoded blocks."""
    if not settings.sought_variables:
        return settings
    available_variables = (
        blocks.select("sources", explode("by_unit.variable").alias("variable"))
        .select(
            explode("sources").alias("source"),
            column_name("variable").alias("variable"),
        )
        .where(col("variable").isin(settings.sought_variables))
    )
    return settings.with_variables_of(
        dict(
            available_variables.groupBy("source").agg(collect_set("variable")).collect()
        )
    )


def _source_blocks(blocks: DataFrame, source: Source) -> DataFrame:
    return blocks.where(
        col("stored_as").isin(source.name, _SEVERAL)
        & array_contains("sources", source.name)
    )


def _discharge_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.where(col("stored_as") == DISCHARGE_SOURCE)


def decode_basins(
    listing: DataFrame, root: str, settings: Settings = DEFAULTS
) -> BasinData:
    """Decode only the data needed to convert the listed basins, reading each file once."""
    variables_by_source = {
        source: [*settings.used_variables(source), *settings.sought_variables]
        for source in settings.sources
    }
    variables = _variables_to_decode(variables_by_source, settings.targets)
    blocks = _decode(
        listing,
        root,
        settings,
        "size(sources) > 0 OR is_discharge",
        variables,
        by_source=True,
    )
    settings = _resolve_source_variables(blocks, settings)

    # Emit a placeholder row for each file without samples so that it is still validated.
    def extract_samples(source: Source) -> DataFrame:
        source_blocks = _source_blocks(blocks, source)
        return netcdf.explode_weather_samples(
            source_blocks,
            settings.used_variables(source),
            *BASIN,
            "file_name",
            blanks=True,
        )

    observations = netcdf.explode_discharge_observations(
        _discharge_blocks(blocks), _target_types(settings.targets), *BASIN, blanks=True
    )
    failures = netcdf.get_unreadable_files(
        blocks, *BASIN, "file_name", "is_discharge", "sources"
    ).selectExpr(
        *BASIN,
        f"{FILE_SOURCES_SQL} AS source",
        "concat(file_name, ': ', reason) AS reason",
    )
    return BasinData(
        {source: extract_samples(source) for source in settings.sources},
        observations,
        failures,
    )


def ingest_archive(
    spark: SparkSession,
    archive_dir: str,
    data_dir: str,
    settings: Settings = DEFAULTS,
    basins: DataFrame | None = None,
) -> DataFrame:
    """Decode an archive, or selected `basins`, once into the listing, weather and discharge tables used by queries.

    Tables are clustered by country, station and time to enable file skipping when filtering by country or basin.
    Sorting is applied to the compact blocks before they are exploded into samples. Unfinished files and rows with null
    timestamps are dropped. Returns the quarantine table, which is written alongside the other tables.
    """
    with intermediates():
        listing = list_archive(spark, archive_dir, basins, settings.countries)
        listing = write_table(listing, table_path(data_dir, "archive_listing"))
        types = _target_types([*settings.targets, *DISCHARGE_FLAGS])
        variables_by_source = {
            source: [*settings.variables(source), *settings.sought_variables]
            for source in settings.sources
        }
        variables = _variables_to_decode(variables_by_source, list(types))
        blocks = _decode(
            listing,
            archive_dir,
            settings,
            FINISHED_INPUT_FILTER,
            variables,
            by_source=True,
        )
        settings = _resolve_source_variables(blocks, settings)
        blocks = blocks.withColumnRenamed("modified_at", "loaded_at")
        discharge_blocks = cluster_by(_discharge_blocks(blocks), *BASIN, "first_step")
        tables = {
            "flow_observations": netcdf.explode_discharge_observations(
                discharge_blocks, types, *BASIN
            )
        }
        for source in settings.sources:
            source_blocks = cluster_by(
                _source_blocks(blocks, source),
                *BASIN,
                get("stamps", 0),
                "file_name",
                "first_step",
            )
            keys = (*BASIN, "file_name", "loaded_at")
            tables[source.table] = netcdf.explode_weather_samples(
                source_blocks, settings.variables(source), *keys
            )
        for name, df in tables.items():
            write_table(df.where("ts IS NOT NULL"), table_path(data_dir, name))
        return write_table(
            netcdf.get_unreadable_files(blocks), table_path(data_dir, "quarantine")
        )


def load_map_layer(
    listing: DataFrame, root: str, fields: Mapping[str, str], path: str
) -> DataFrame:
    """Write the listed shapefiles to one table in the map projection, and rejected files to a quarantine table."""
    shapes, quarantine = read_map_shapes(listing, root, fields)
    write_table(quarantine, f"{path}_quarantine")
    return write_table(shapes, path)


def list_shapefiles(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """List a `.shp` file and its sidecar files, or a folder of shapefiles. Return the listing and its root folder."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist")
    if not path.endswith(".shp"):
        return list_files(spark, path), path
    folder = posixpath.dirname(path) or "."
    stem = posixpath.basename(path).removesuffix(".shp")
    names = Folder(spark, folder).names(stem + ".{shp,dbf,prj}")
    return (
        spark.createDataFrame(
            [(name, 0) for name in names], "file_path string, size_bytes bigint"
        ),
        folder,
    )


def require_readable(quarantine: DataFrame) -> None:
    """Raise `UnreadableFileError` for the first quarantined file, if any."""
    if failure := quarantine.first():
        raise UnreadableFileError(f"{failure.file_path}: {failure.reason}")


def ingest_shapefile(
    spark: SparkSession, path: str, data_dir: str, table: str, fields: Mapping[str, str]
) -> None:
    """Ingest a `.shp` file into `basin_outlines` or `border_outlines`, using record numbers as shape IDs.

    `fields` maps each string column of the table to a shapefile field. The tables store coordinates in degrees, so
    files in the map projection are reprojected to degrees, and files in any other projection are rejected.
    """
    albers, (listing, folder) = NORTH_AMERICA_ALBERS, list_shapefiles(
        spark, path.removesuffix(".shp") + ".shp"
    )
    with intermediates():
        outlines, quarantine = read_outlines(
            listing, folder, fields, accept=(*IN_DEGREES, albers.crs)
        )
        require_readable(quarantine)
        key = (
            col("record_no")
            .cast("long")
            .alias(StructType.fromDDL(SCHEMAS[table]).names[0])
        )
        rings = when(col("declared") == albers.crs, albers.degrees("rings")).otherwise(
            col("rings")
        )
        write_table(
            outlines.select(key, *fields, rings.alias("rings")),
            table_path(data_dir, table),
        )
