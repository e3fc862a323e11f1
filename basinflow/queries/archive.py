"""Metadata queries that use the archive's file listing without opening the archived files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.operators import catalog
from basinflow.settings import BASIN, SERIES
from basinflow.sources.tables import read_table, read_tables


def basin_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive's basins with their file count, total size and last modification time."""
    return catalog.build_basin_catalog(read_table(spark, data_dir, "archive_listing"))


def parse_basin_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived file's basin directory name into country and station id."""
    return catalog.basin_files(read_table(spark, data_dir, "archive_listing")).select(
        "file_path", "basin", *BASIN
    )


def forcing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the forcing files for each basin and source, with their load order."""
    return catalog.build_forcing_manifest(
        read_table(spark, data_dir, "archive_listing")
    )


def files_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per basin and source, including sources with no files."""
    return catalog.count_files_per_source(
        read_table(spark, data_dir, "archive_listing")
    )


def first_file_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first file by name for each basin and source, as an example to inspect."""
    files = catalog.source_files(read_table(spark, data_dir, "archive_listing"))
    return files.groupBy(*SERIES).agg(F.min("file_name").alias("first_file"))


def pending_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the usable basins with no output yet, with their input file count and size."""
    return catalog.find_pending_basins(
        *read_tables(spark, data_dir, "archive_listing", "exclusion_register")
    )


def stale_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the finished outputs that should be removed or rebuilt."""
    return catalog.find_stale_outputs(
        *read_tables(spark, data_dir, "archive_listing", "exclusion_register")
    )


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile basins across the archive listing, discharge records, attributes and outlines."""
    table_names = (
        "archive_listing",
        "flow_observations",
        "basin_attributes",
        "basin_outlines",
    )
    return catalog.reconcile_basins(*read_tables(spark, data_dir, *table_names))
