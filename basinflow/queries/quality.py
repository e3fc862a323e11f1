"""Data quality queries for missing, duplicate and out-of-range weather and discharge records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinflow.operators import observations, quality
from basinflow.operators.cadence import find_series_gaps
from basinflow.operators.layers import with_flagged_station_id
from basinflow.operators.selection import union_sources
from basinflow.plans.reports import quarantine_out_of_range_samples
from basinflow.settings import ERA5
from basinflow.sources.tables import read_forcing, read_samples, read_table
from basinflow.storage import scratch_path


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate discharge observations, keeping the first row per basin and timestamp."""
    return observations.first_entries(read_table(spark, data_dir, "flow_observations"))


def missing_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations with missing discharge after deduplication."""
    return observations.find_missing_entries(
        read_table(spark, data_dir, "flow_observations")
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per basin and discharge variable."""
    return observations.count_nulls(read_table(spark, data_dir, "flow_observations"))


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate discharge observations by whether keeping only the first row loses data."""
    return observations.classify_duplicate_entries(
        read_table(spark, data_dir, "flow_observations")
    )


def discharge_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days with missing discharge within each basin's period of record."""
    return observations.find_gap_runs(read_table(spark, data_dir, "flow_observations"))


def flagged_basin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of missing, zero and estimated discharge values for poorly modelled basins."""
    flagged = with_flagged_station_id(read_table(spark, data_dir, "flagged_basins"))
    return observations.profile_flagged(
        flagged, read_table(spark, data_dir, "flow_observations")
    )


def target_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the discharge observations and weather days dropped by the target join, per basin."""
    flow_observations = read_table(spark, data_dir, "flow_observations")
    return quality.audit_target_join(read_forcing(spark, data_dir), flow_observations)


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each basin's weather sources and check whether the count is valid for conversion."""
    return quality.check_source_completeness(read_forcing(spark, data_dir))


def variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's variables, their coverage, and whether their names need a source suffix."""
    return quality.build_variable_catalog(read_forcing(spark, data_dir))


def forcing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each basin's weather time series."""
    return find_series_gaps(union_sources(read_forcing(spark, data_dir), "ts"))


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of weather files with overlapping timestamps."""
    return quality.find_overlapping_files(read_forcing(spark, data_dir))


def partial_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with fewer than 24 hours of precipitation data."""
    return quality.find_partial_days(read_forcing(spark, data_dir))


def forcing_range_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split ERA5 into clean and quarantine tables by physical limits, and return the out-of-range values."""
    output_path = f"{output_dir or scratch_path(spark, 'screened')}/{ERA5.table}"
    return quarantine_out_of_range_samples(
        read_samples(spark, data_dir, ERA5), output_path
    )


def forcing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each ERA5 variable by country and month."""
    return quality.compute_monthly_quantiles(
        read_samples(spark, data_dir, ERA5), ERA5.variables
    )


def basin_days_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate basin and daily row counts per source and decade, for sizing a conversion."""
    return quality.estimate_basin_days(read_forcing(spark, data_dir))
