"""Catalog an archive's basins, sources and completed or pending outputs from its file listing.

A listing has the columns `file_path`, `size_bytes` and `modified_at`, with paths laid out as

    basin_data/{country}_{station_id}/forcing/lumped/{a name that contains the source}
    basin_data/{country}_{station_id}/observations/{country}_{station_id}_daily_flow_observations.nc
    output/{country}_{n}sources/{station_id}.csv
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from basinflow.functions.ids import (
    basin_name,
    extract_country,
    is_temp_file,
    match_sources,
    extract_station_id,
)
from basinflow.operators.joins import lookup_join, union_tagged
from basinflow.operators.ranking import rank_within_groups
from basinflow.operators.selection import (
    exclude_unusable,
    filter_by_country,
    mark_unusable,
    drop_null_basin_keys,
)
from basinflow.operators.validation import has_enough_sources
from basinflow.settings import BASIN, DEFAULTS, SERIES, Settings

BASIN_FOLDER = "basin_data"
OUTPUT_PREFIX = "output/"
DISCHARGE_SUFFIX = "_daily_flow_observations.nc"

_COUNTRY_PATTERN = "[A-Z]{3}"
_STATION_PATTERN = "[A-Za-z0-9]+"


def path_pattern(*folders: str) -> str:
    """Build a regex matching files directly inside the given subfolders of any basin."""
    return f"{BASIN_FOLDER}/{_COUNTRY_PATTERN}_{_STATION_PATTERN}/({'|'.join(map(re.escape, folders))})/[^/]+"


def build_basin_folder_paths(basins: DataFrame) -> DataFrame:
    """Return each basin's folder as `file_path`, dropping keys that do not form a valid folder name."""
    valid_basins = basins.where(
        basin_name().rlike(rf"\A{_COUNTRY_PATTERN}_{_STATION_PATTERN}\z")
    )
    return valid_basins.select(
        concat(lit(f"{BASIN_FOLDER}/"), basin_name()).alias("file_path")
    )


def parse_basin_folder_paths(folders: DataFrame) -> DataFrame:
    """Parse the basin key from each `file_path`, dropping paths that are not basin folders."""
    basin = regexp_extract(
        "file_path", rf"\A{BASIN_FOLDER}/({_COUNTRY_PATTERN}_{_STATION_PATTERN})\z", 1
    )
    return folders.where(basin != "").select(
        extract_country(basin).alias("country"),
        extract_station_id(basin).alias("station_id"),
    )


def basin_files(listing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the files under basin folders, with metadata parsed from their paths.

    Adds `basin`, `country`, `station_id`, `file_name`, the flags `in_forcing`, `in_target`, `is_discharge`
    and `unfinished`, and `sources`, which is empty unless the file is a forcing file.
    """
    basin = regexp_extract(
        "file_path", f"^{BASIN_FOLDER}/({_COUNTRY_PATTERN}_{_STATION_PATTERN})/", 1
    )
    parsed = listing.withColumns(
        {"basin": basin, "file_name": substring_index("file_path", "/", -1)}
    )

    def is_in_folder(folder: str) -> Column:
        return col("file_path") == concat_ws(
            "/", lit(BASIN_FOLDER), "basin", lit(folder), "file_name"
        )

    in_forcing = is_in_folder(settings.forcing_folder)
    in_target = is_in_folder(settings.target_folder)
    sources = match_sources("file_name", settings.source_names)
    return parsed.where("basin <> ''").withColumns(
        {
            "country": extract_country("basin"),
            "station_id": extract_station_id("basin"),
            "in_forcing": in_forcing,
            "in_target": in_target,
            "is_discharge": in_target
            & expr(f"file_name = concat(basin, '{DISCHARGE_SUFFIX}')"),
            "unfinished": is_temp_file(),
            "sources": when(in_forcing, sources).otherwise(array()),
        }
    )


def list_completed_outputs(
    listing: DataFrame, settings: Settings = DEFAULTS, prefix: str = OUTPUT_PREFIX
) -> DataFrame:
    """List the per-basin CSV outputs of a conversion with these settings, along with their basin keys."""
    pattern = rf"^{re.escape(prefix)}({_COUNTRY_PATTERN})_{settings.output_label}/({_STATION_PATTERN})\.csv\z"
    key_columns = {
        key: regexp_extract("file_path", pattern, group)
        for group, key in enumerate(BASIN, 1)
    }
    return (
        listing.where(col("file_path").startswith(prefix))
        .withColumns(key_columns)
        .where("country <> ''")
    )


def list_basins(listing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """List the basins in the configured countries that have at least one file."""
    return (
        filter_by_country(basin_files(listing, settings), settings.countries)
        .select(*BASIN)
        .distinct()
    )


def build_basin_catalog(listing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize each basin folder by file count, total size and latest modification time."""
    return (
        basin_files(listing, settings)
        .groupBy(*BASIN, "basin")
        .agg(
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
            bool_or("is_discharge").alias("has_discharge"),
        )
    )


def source_files(listing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per forcing file and matching `source`, including unfinished files."""
    return basin_files(listing, settings).withColumn("source", explode("sources"))


def build_forcing_manifest(
    listing: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the files a conversion loads for each basin and source, numbered in file name order."""
    files = filter_by_country(
        source_files(listing, settings), settings.countries
    ).where("NOT unfinished")
    files = files.select("file_path", "source", *BASIN, "file_name", "size_bytes")
    return rank_within_groups(files, SERIES, "file_name", "load_order").selectExpr(
        "file_path",
        "source",
        *BASIN,
        "file_name",
        "int(load_order) AS load_order",
        "size_bytes",
    )


def count_files_per_source(
    listing: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count files per basin and source, including zero counts, and flag basins that have enough sources."""
    matches_source = "array_contains(sources, source)"
    n_sources = count_if(col("n_files") > 0).over(Window.partitionBy(*BASIN))
    return (
        basin_files(listing, settings)
        .withColumn("source", explode(lit(settings.source_names)))
        .groupBy(*SERIES)
        .agg(
            expr(f"count_if({matches_source}) AS n_files"),
            expr(f"count_if({matches_source} AND unfinished) AS n_tmp"),
            expr(f"min(file_name) FILTER (WHERE {matches_source}) AS first_file"),
        )
        .withColumn("accepted", has_enough_sources(n_sources, settings))
    )


def find_pending_basins(
    listing: DataFrame, register: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find usable basins that have no output yet, with the count and total size of their forcing files."""
    is_loadable = "size(sources) > 0 AND NOT unfinished"
    basins = (
        filter_by_country(basin_files(listing, settings), settings.countries)
        .groupBy(*BASIN)
        .agg(
            expr(f"count_if({is_loadable}) AS n_files"),
            expr(f"sum(if({is_loadable}, size_bytes, 0)) AS input_bytes"),
        )
    )
    pending = basins.join(
        list_completed_outputs(listing, settings), list(BASIN), "left_anti"
    )
    return exclude_unusable(pending, register)


def find_stale_outputs(
    listing: DataFrame, register: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find outputs whose basin is `unusable` or that are `outdated` by a newer input. Nothing is deleted."""
    return (
        mark_unusable(
            count_newer_inputs(
                list_completed_outputs(listing, settings), listing, settings
            ),
            register,
        )
        .where("unusable OR n_newer > 0")
        .selectExpr(
            "file_path",
            *BASIN,
            "if(unusable, 'unusable', 'outdated') AS reason",
            "n_newer",
        )
    )


def count_newer_inputs(
    outputs: DataFrame, listing: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each output's basin, `file_path` and count of finished inputs modified after it (`n_newer`)."""
    outputs = outputs.selectExpr(*BASIN, "file_path", "modified_at AS written_at")
    inputs = basin_files(listing, settings).where(
        "(in_forcing OR in_target) AND NOT unfinished"
    )
    newer_counts = (
        lookup_join(inputs, outputs.drop("file_path"), BASIN, spread_by="file_name")
        .where("modified_at > written_at")
        .groupBy(*BASIN)
        .agg(count("*").alias("n_newer"))
    )
    return (
        outputs.join(newer_counts, list(BASIN), "left")
        .fillna({"n_newer": 0})
        .drop("written_at")
    )


def reconcile_basins(
    listing: DataFrame,
    observations: DataFrame,
    attributes: DataFrame,
    outlines: DataFrame,
) -> DataFrame:
    """Count each basin's rows in the four tables to detect missing or duplicate entries."""
    tables = {
        "n_files": basin_files(listing),
        "n_observations": observations,
        "n_attribute_rows": attributes,
        "n_outlines": outlines,
    }
    tagged_keys = union_tagged(
        {count_col: df.select(*BASIN) for count_col, df in tables.items()}, "counts_as"
    )
    return (
        drop_null_basin_keys(tagged_keys)
        .groupBy(*BASIN)
        .agg(
            *(
                expr(f"count_if(counts_as = '{count_col}') AS {count_col}")
                for count_col in tables
            )
        )
        .selectExpr(
            *BASIN,
            "n_files > 0 AS in_archive",
            "n_observations",
            "n_attribute_rows",
            "n_outlines",
            "n_files > 0 AND n_observations > 0 AND n_attribute_rows = 1 AND n_outlines = 1 AS consistent",
        )
    )
