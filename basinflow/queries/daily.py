"""Daily weather queries: cadence inference, daily resampling, and joins across sources and with discharge."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from basinflow.operators import cadence, daily, observations
from basinflow.operators.selection import union_sources
from basinflow.settings import BASIN, DAYMET, DEFAULTS, EM_EARTH, ERA5, RDRS, Rule
from basinflow.sources.tables import read_forcing, read_samples, read_table


def _aggregate_hourly_sources(
    spark: SparkSession, data_dir: str, *statistics: str
) -> DataFrame:
    rules = {
        source: matching_rules
        for source in (ERA5, EM_EARTH, RDRS)
        if (
            matching_rules := [
                rule for rule in DEFAULTS.rules(source) if rule.statistic in statistics
            ]
        )
    }
    return daily.align_sources(read_forcing(spark, data_dir, list(rules)), rules).drop(
        "n_sources"
    )


def time_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct timestamp per series with the interval since the previous one."""
    return cadence.compute_time_steps(
        union_sources(read_forcing(spark, data_dir), "ts")
    )


def infer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the sampling interval for each basin and source."""
    return cadence.infer_cadence(union_sources(read_forcing(spark, data_dir), "ts"))


def floor_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return EM-Earth samples with the calendar date used for daily aggregation."""
    samples = daily.finished_samples_with_date(read_samples(spark, data_dir, EM_EARTH))
    return samples.select(*BASIN, "hru", "ts", "date", *EM_EARTH.variables)


def daily_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals for the hourly variables that have a sum rule."""
    return _aggregate_hourly_sources(spark, data_dir, "sum")


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means for the hourly variables that have a mean rule."""
    return _aggregate_hourly_sources(spark, data_dir, "mean")


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily maximum and minimum temperatures from the hourly sources."""
    return _aggregate_hourly_sources(spark, data_dir, "max", "min")


def reduce_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ERA5 to daily values using per-variable aggregation rules."""
    return daily.resample_to_daily(
        read_samples(spark, data_dir, ERA5), DEFAULTS.rules(ERA5), ERA5
    )


def daily_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Daymet values by date, resampling only the basins whose cadence is not daily."""
    return daily.resample_unless_daily(
        read_samples(spark, data_dir, DAYMET), DEFAULTS.rules(DAYMET), DAYMET
    )


def declared_daily_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Daymet values by date in one scan with no shuffle, assuming every basin has a daily cadence."""
    regular_source = replace(DAYMET, regular=True)
    return daily.resample_unless_daily(
        read_samples(spark, data_dir, regular_source),
        DEFAULTS.rules(DAYMET),
        regular_source,
    )


def local_day_forcing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate EM-Earth by day in each gauge's local standard time."""
    rules = [Rule("prcp", "sum", "prcp"), *DEFAULTS.rules(EM_EARTH, "tmean")]
    attributes = read_table(spark, data_dir, "basin_attributes")
    return daily.aggregate_local_days(
        read_samples(spark, data_dir, EM_EARTH), attributes, rules
    )


def align_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align daily precipitation and temperature from all four sources, keeping dates present in any source."""
    rules = {
        ERA5: DEFAULTS.rules(ERA5, "mtpr") + daily.mean_rules("t"),
        EM_EARTH: DEFAULTS.rules(EM_EARTH, "prcp") + daily.mean_rules("tmean"),
        RDRS: daily.mean_rules("rdrs_v2_1_a_pr0_sfc", "rdrs_v2_1_p_tt_1_5m"),
        DAYMET: [
            Rule("prcp", "mean", "prcp_daymet"),
            *daily.mean_rules("tmax", "tmin"),
        ],
    }
    return daily.align_sources(read_forcing(spark, data_dir), rules)


def align_sources_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align daily precipitation and temperature from ERA5 and EM-Earth, keeping dates present in both."""
    rules = {
        ERA5: DEFAULTS.rules(ERA5, "mtpr", "t"),
        EM_EARTH: DEFAULTS.rules(EM_EARTH),
    }
    return daily.align_sources(
        read_forcing(spark, data_dir, list(rules)), rules, how="inner"
    )


def attach_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily Daymet weather to observed discharge, keeping only dates with an observation record."""
    daily_weather = daily.aggregate_basin_days(
        read_samples(spark, data_dir, DAYMET), daily.mean_rules(*DAYMET.variables)
    )
    return observations.join_targets(
        daily_weather, read_table(spark, data_dir, "flow_observations")
    )
