"""Temporal coverage queries, per basin and across the dataset.

The `countries` parameter defaults to the converted countries, USA and CAN. Pass None to include all countries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basinflow.functions.ids import basin_name
from basinflow.operators import coverage
from basinflow.operators.selection import filter_by_country
from basinflow.plans import reports
from basinflow.plans.training import training_data_from_tables
from basinflow.settings import BASIN, DEFAULTS, Settings
from basinflow.sources.tables import read_table
from basinflow.sources.text_files import source_file_name
from basinflow.storage import scratch_path

Countries = Sequence[str] | None


def _discharge_report(
    spark: SparkSession, data_dir: str, countries: Countries
) -> DataFrame:
    return coverage.compute_record_spans(
        filter_by_country(read_table(spark, data_dir, "flow_observations"), countries),
        "ts",
    )


def coverage_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each converted basin's dates as CSV, read the files back, and write a report of their date ranges."""
    output_dir = output_dir or scratch_path(spark, "coverage")
    training = training_data_from_tables(
        spark, data_dir, settings.without_weather_columns()
    )
    report = reports.build_output_coverage_report(
        training.write(output_dir, settings.output_label), output_dir, settings
    )
    return reports.read_coverage_report(
        spark, reports.write_coverage_report(report, output_dir)
    )


def coverage_atlas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write histograms, a legend and a map from `coverage_report`, and return each basin's class and bins."""
    output_dir = output_dir or scratch_path(spark, "atlas")
    report = coverage_report(spark, data_dir, output_dir, settings)
    return reports.write_atlas(
        report, read_table(spark, data_dir, "basin_outlines"), output_dir
    )


def write_coverage_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    countries: Countries = DEFAULTS.countries,
) -> DataFrame:
    """Write the discharge coverage report as a single CSV, and read it back with a `file_name` column."""
    output_dir = output_dir or scratch_path(spark, "coverage")
    path = reports.write_coverage_report(
        _discharge_report(spark, data_dir, countries), output_dir
    )
    return reports.read_coverage_report(spark, path).withColumn(
        "file_name", source_file_name()
    )


def sort_report(
    spark: SparkSession, data_dir: str, countries: Countries = DEFAULTS.countries
) -> DataFrame:
    """Return the discharge coverage report sorted by country and station id."""
    return coverage.sort_report(_discharge_report(spark, data_dir, countries))


def union_countries(
    spark: SparkSession, data_dir: str, countries: Countries = DEFAULTS.countries
) -> DataFrame:
    """Return the union of the per-country discharge coverage reports, with a `country` column."""
    # Country is part of the basin key, so a single aggregation covers all countries without an explicit union.
    return _discharge_report(spark, data_dir, countries)


def span_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each discharge record in years."""
    return _discharge_report(spark, data_dir, None).drop(*coverage.DECADE_COLUMNS)


def decade_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end decade of each discharge record."""
    return _discharge_report(spark, data_dir, None).drop("total_years")


def coverage_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length and completeness of each basin's discharge record."""
    return coverage.compute_record_completeness(
        read_table(spark, data_dir, "flow_observations")
    )


def coverage_histogram(
    spark: SparkSession, data_dir: str, countries: Countries = DEFAULTS.countries
) -> DataFrame:
    """Compute per-country histograms of record start date, end date and length."""
    return coverage.coverage_histogram(_discharge_report(spark, data_dir, countries))


def global_extent(
    spark: SparkSession, data_dir: str, countries: Countries = DEFAULTS.countries
) -> DataFrame:
    """Return the earliest and latest date across all basins."""
    return coverage.global_extent(_discharge_report(spark, data_dir, countries))


def decades_covered(
    spark: SparkSession, data_dir: str, countries: Countries = DEFAULTS.countries
) -> DataFrame:
    """List the years in the overall date range, in ten-year steps from the first year."""
    return coverage.decades_covered(_discharge_report(spark, data_dir, countries))


def distinct_decades(
    spark: SparkSession, data_dir: str, countries: Countries = DEFAULTS.countries
) -> DataFrame:
    """List the distinct start decades and distinct end decades."""
    return coverage.distinct_decades(_discharge_report(spark, data_dir, countries))


def decade_pair_counts(
    spark: SparkSession, data_dir: str, countries: Countries = DEFAULTS.countries
) -> DataFrame:
    """Count basins for each observed pair of start and end decade."""
    return coverage.decade_pair_counts(_discharge_report(spark, data_dir, countries))


def decade_grid(
    spark: SparkSession, data_dir: str, countries: Countries = DEFAULTS.countries
) -> DataFrame:
    """Build the map legend: every pair of start and end decade with its basin count, class indices and label."""
    return coverage.build_decade_grid(_discharge_report(spark, data_dir, countries))


def decade_class_index(
    spark: SparkSession, data_dir: str, countries: Countries = DEFAULTS.countries
) -> DataFrame:
    """Return each basin's class index in the full decade grid and among the observed classes."""
    classified = coverage.with_decade_class(
        _discharge_report(spark, data_dir, countries)
    )
    return classified.select(
        *BASIN, *coverage.DECADE_COLUMNS, "grid_index", "observed_index"
    )


def format_labels(
    spark: SparkSession, data_dir: str, countries: Countries = DEFAULTS.countries
) -> DataFrame:
    """Return each basin's name and legend label."""
    classified = coverage.with_decade_class(
        _discharge_report(spark, data_dir, countries)
    )
    return classified.select(basin_name().alias("basin"), "label")


def active_basins_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active gauges per country and year, to help choose a study period."""
    return coverage.active_basins_per_year(
        read_table(spark, data_dir, "flow_observations")
    )
