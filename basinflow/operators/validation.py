"""Validation of basins for conversion, based on daily summary statistics rather than raw samples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lag,
    when,
)

from basinflow.functions.dates import DAY_US, floor_to_day, micros_between
from basinflow.functions.ids import is_temp_file
from basinflow.operators.cadence import infer_cadence
from basinflow.operators.joins import lookup_join, union_all, union_tagged
from basinflow.operators.selection import union_sources
from basinflow.settings import BASIN, DEFAULTS, SERIES, Settings, Source
from basinflow.storage import materialize

# Daily statistics needed to validate a series.
_DAILY_STATS_SQL = (
    "struct(count(ts) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, "
    "min(hru) AS min_hru, max(hru) AS max_hru)"
)


def has_enough_sources(n_sources: Column, settings: Settings = DEFAULTS) -> Column:
    """Return a predicate that is true if a basin has either all configured sources or exactly one."""
    return n_sources.isin(1, len(settings.sources))


def aggregate_days_with_stats(samples: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate samples by basin and date into the `_facts` statistics struct and any additional aggregates.

    Samples from temp files go into a row with a null date, which only records that the basin has the source.
    """
    is_complete_file = ~is_temp_file()
    return (
        samples.withColumns(
            {name: when(is_complete_file, col(name)) for name in ("ts", "hru")}
        )
        .groupBy(*BASIN, floor_to_day().alias("date"))
        .agg(expr(f"{_DAILY_STATS_SQL} AS _facts"), *aggregates)
    )


def rejected_basins(
    forcing: Mapping[Source, DataFrame],
    observations: DataFrame,
    basins: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate basins without converting them. Return one row per failure, with its `source` and `reason`."""
    daily_stats = union_tagged(
        {
            source.name: aggregate_days_with_stats(samples)
            for source, samples in forcing.items()
        },
        "source",
    )
    results = validate_basins(daily_stats, observations, basins, forcing, settings)
    return results.select(*BASIN, inline("failures"))


def validate_basins(
    daily_stats: DataFrame,
    observed_basins: DataFrame,
    basins: DataFrame | None,
    forcing: Mapping[Source, DataFrame],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one validation result per basin, with its `failures` (source and reason) and `daily_sources`.

    Args:
        daily_stats: The `_facts` struct for each basin, source and day, from `aggregate_days_with_stats`.
        observed_basins: The basins that have discharge observations. May contain multiple rows per basin.
        basins: The basins to validate, whether or not they have data. If None, all basins with data are validated.
        forcing: The raw samples, rescanned only for the rare series whose cadence is neither determined by the
            daily statistics nor declared by its source.
    """
    profiles = _profile_series(daily_stats.select(*SERIES, "_facts.*"))
    for source in (source for source in settings.sources if source.regular):
        declared_is_daily = when(col("source") == source.name, source.is_daily)
        profiles = profiles.withColumn(
            "is_daily", coalesce(declared_is_daily, "is_daily")
        )
    basin_flags = observed_basins.selectExpr(
        *BASIN, "true AS observed", "false AS listed"
    ).distinct()
    if basins is not None:
        basin_flags = union_all(
            [basin_flags, basins.selectExpr(*BASIN, "true AS listed")]
        )

    def run_checks(profiles: DataFrame) -> DataFrame:
        results = _judge(profiles, basin_flags, settings)
        return materialize(
            results if basins is None else results.where("listed"), "verdicts"
        )

    results = run_checks(profiles)
    unresolved_series = results.selectExpr(
        *BASIN, "explode(undecided_sources) AS source"
    )
    if source_names := unresolved_series.selectExpr("collect_set(source)").first()[0]:
        sources_to_rescan = {
            source: samples
            for source, samples in forcing.items()
            if source.name in source_names
        }
        timestamps = union_sources(sources_to_rescan, "ts").where("ts IS NOT NULL")
        cadence = infer_cadence(
            lookup_join(
                timestamps, unresolved_series, SERIES, "left_semi", spread_by="ts"
            )
        )
        profiles = profiles.join(
            cadence.selectExpr(*SERIES, "is_daily AS exact"), list(SERIES), "left"
        )
        results = run_checks(
            profiles.withColumn("is_daily", coalesce("is_daily", "exact"))
        )
    return results.drop("listed", "undecided_sources")


def _profile_series(daily_stats: DataFrame) -> DataFrame:
    """Profile each series. `is_daily` is null if it cannot be determined from each day's first and last timestamps.

    A 24-hour interval always runs from one day's last timestamp to the next day's first, so all of them are counted
    here. Unobserved intraday intervals matter only if they could make another interval length at least as frequent.
    """
    previous_ts = lag("last_ts").over(Window.partitionBy(*SERIES).orderBy("first_ts"))
    has_one_interval = "n_rows = 2 AND first_ts < last_ts"
    interval_counts = (
        daily_stats.withColumn("into", micros_between(previous_ts, "first_ts"))
        .withColumn("across", micros_between("first_ts", "last_ts"))
        .selectExpr(
            "*",
            f"explode(if({has_one_interval}, array(into, across), array(into))) AS step",
        )
        .groupBy(*SERIES, "step")
        .agg(
            expr("count(step) AS n"),
            expr(
                "sum(if(n_rows > 2 AND first_ts < last_ts, n_rows - 1, 0)) AS n_hidden"
            ),
            expr("max(n_rows) AS n_rows"),
            expr("min(min_hru) AS min_hru"),
            expr("max(max_hru) AS max_hru"),
        )
    )
    # Ties go to the shorter interval, so subtract one from the counts of intervals longer than a day.
    max_other_count = f"max(CASE WHEN step < {DAY_US} THEN n WHEN step > {DAY_US} THEN n - 1 ELSE 0 END)"
    margin = f"max(if(step = {DAY_US}, n, 0)) - {max_other_count}"
    return interval_counts.groupBy(*SERIES).agg(
        expr("max(n_rows) AS most_rows_on_a_day"),
        expr("min(min_hru) < max(max_hru) AS several_hru"),
        expr("sum(n + n_hidden) = 0 AS no_step"),
        expr(
            f"CASE WHEN {margin} <= 0 THEN false WHEN {margin} > sum(n_hidden) THEN true END AS is_daily"
        ),
    )


def _judge(
    profiles: DataFrame, basin_flags: DataFrame, settings: Settings
) -> DataFrame:
    series_results = profiles.selectExpr(
        *SERIES,
        "is_daily",
        """CASE WHEN most_rows_on_a_day = 0 THEN 'only_tmp'
                WHEN several_hru THEN 'several_hru'
                WHEN no_step THEN 'one_sample'
                WHEN is_daily AND most_rows_on_a_day > 1 THEN 'repeated_day'
           END AS reason""",
    )

    def build_check(condition: Column, reason: str) -> Column:
        return when(~condition, expr(f"struct('all' AS source, '{reason}' AS reason)"))

    basin_failures = array(
        build_check(has_enough_sources(count("source"), settings), "source_count"),
        build_check(expr("count_if(observed) > 0"), "no_observations"),
    )
    source_failures = expr(
        "collect_list(struct(source, reason)) FILTER (WHERE reason IS NOT NULL)"
    )
    return (
        union_all([series_results, basin_flags])
        .groupBy(*BASIN)
        .agg(
            expr("bool_or(listed) AS listed"),
            concat(array_compact(basin_failures), source_failures).alias("failures"),
            expr("collect_list(source) FILTER (WHERE is_daily) AS daily_sources"),
            expr(
                "collect_list(source) FILTER (WHERE is_daily IS NULL AND reason IS NULL) AS undecided_sources"
            ),
        )
    )
