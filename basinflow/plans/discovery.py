"""Archive file discovery, scoped to the basins a job needs.

A file system lists a directory sequentially, so listing `basin_data` runs in a single task regardless of the number of
basins. Given a table of basins, the folder paths can be derived up front and listed in parallel.

Each basin has thousands of files, so a job that skips most basins should call `find_basins` first, which does not list
the contents of basin folders, and then list only the basins that remain after filtering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, when

from basinflow.operators.catalog import (
    BASIN_FOLDER,
    basin_files,
    build_basin_folder_paths,
    parse_basin_folder_paths,
)
from basinflow.operators.joins import lookup_join
from basinflow.settings import DEFAULTS
from basinflow.sources.files import (
    filter_existing_folders,
    list_files,
    list_folders,
    list_subfolders,
)


def list_archive(
    spark: SparkSession,
    archive_dir: str,
    basins: DataFrame | None = None,
    countries: Sequence[str] | None = DEFAULTS.countries,
) -> DataFrame:
    """List all files in an archive, or only those in the folders of the given `basins`.

    `basins` has a `station_id` column and an optional `country` column; duplicates and unknown basins are ignored.
    An ID without a country is looked up in each of `countries`. If `countries` is None (any country), such an ID
    triggers a full archive listing.
    """
    if basins is None:
        return list_files(spark, archive_dir)
    if (folders := _candidate_folders(basins, countries)) is None:
        return filter_listing_by_basins(list_files(spark, archive_dir), basins)
    return list_folders(folders, archive_dir)


def find_basins(
    spark: SparkSession,
    archive_dir: str,
    basins: DataFrame | None = None,
    countries: Sequence[str] | None = DEFAULTS.countries,
) -> DataFrame:
    """Return the distinct basins that `list_archive` would cover, without listing the contents of their folders."""
    if (
        basins is not None
        and (folders := _candidate_folders(basins, countries)) is not None
    ):
        return parse_basin_folder_paths(filter_existing_folders(folders, archive_dir))
    all_basins = parse_basin_folder_paths(
        list_subfolders(spark, archive_dir, BASIN_FOLDER)
    )
    return (
        all_basins
        if basins is None
        else _filter_by_basins(all_basins, basins, "country").select(
            *all_basins.columns
        )
    )


def filter_listing_by_basins(listing: DataFrame, basins: DataFrame) -> DataFrame:
    """Filter a listing to the folders of the given basins. An ID without a country matches any country."""
    return _filter_by_basins(basin_files(listing), basins, "file_path").select(
        *listing.columns
    )


def _candidate_folders(
    basins: DataFrame, countries: Sequence[str] | None
) -> DataFrame | None:
    """Return candidate folder paths for the basins, or None if an ID has no country and `countries` is None."""
    basins = _ensure_country_column(basins)
    if countries is None and not basins.where("country IS NULL").isEmpty():
        return None
    candidate_countries = when(
        col("country").isNull(), lit(list(countries or ()))
    ).otherwise(array("country"))
    return build_basin_folder_paths(
        basins.withColumn("country", explode(candidate_countries))
    )


def _filter_by_basins(rows: DataFrame, basins: DataFrame, spread_by: str) -> DataFrame:
    stations = (
        _ensure_country_column(basins)
        .groupBy("station_id")
        .agg(
            expr("bool_or(country IS NULL) AS anywhere"),
            expr("collect_set(country) AS countries"),
        )
    )
    matched_rows = lookup_join(rows, stations, ["station_id"], spread_by=spread_by)
    return matched_rows.where("anywhere OR array_contains(countries, country)")


def _ensure_country_column(basins: DataFrame) -> DataFrame:
    return (
        basins
        if "country" in basins.columns
        else basins.withColumn("country", lit(None).cast("string"))
    )
