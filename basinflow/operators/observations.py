"""Observed discharge: timestamp deduplication and missing-data profiling.

A discharge file may contain duplicate timestamps. The first entry in file order (`seq`) is kept, even if its
value is missing. Deduplication uses an aggregation, so duplicates are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    date_sub,
    datediff,
    expr,
    lead,
    max_by,
    min_by,
    when,
)

from basinflow.functions.columns import columns_containing, nan_to_null, quoted
from basinflow.functions.dates import floor_to_day, is_midnight
from basinflow.functions.stats import share
from basinflow.operators.joins import join_daily_tables
from basinflow.operators.partitions import repartition_by_key
from basinflow.operators.selection import filter_by_country, restrict_to_stations
from basinflow.settings import BASIN, BASIN_DAY


def first_values(columns: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for a group's minimum `seq` and that entry's value in each of `columns`."""
    value_exprs = (
        expr(f"min_by({name}, seq) AS {name}") for name in map(quoted, columns)
    )
    return [expr("min(seq) AS seq"), *value_exprs]


def _group_by_timestamp(observations: DataFrame) -> GroupedData:
    return nan_to_null(observations).groupBy(*BASIN, "ts")


def first_entries(observations: DataFrame) -> DataFrame:
    """Return the first entry per basin and exact timestamp, with every column whose name contains `obs`."""
    return _group_by_timestamp(observations).agg(
        *first_values(columns_containing(observations, "obs"))
    )


def get_midnight_entries(
    observations: DataFrame, columns: Sequence[str] = ("q_obs",)
) -> DataFrame:
    """Return the first entry timestamped exactly at midnight for each basin and `date`."""
    midnight_rows = nan_to_null(observations.where(is_midnight())).withColumn(
        "date", floor_to_day()
    )
    return midnight_rows.groupBy(*BASIN_DAY).agg(*first_values(columns)).drop("seq")


def daily_discharge(observations: DataFrame) -> DataFrame:
    """Return daily discharge for analysis, excluding missing and negative values."""
    return get_midnight_entries(observations).where("q_obs >= 0")


def join_targets(
    days: DataFrame, observations: DataFrame, targets: Sequence[str] = ("q_obs",)
) -> DataFrame:
    """Inner join daily rows to the target columns of their midnight entries, keeping null values."""
    return join_daily_tables(days, get_midnight_entries(observations, targets))


def find_missing_entries(observations: DataFrame) -> DataFrame:
    """Find timestamps whose first entry has null discharge, marked `recoverable` if a later duplicate has a value."""
    deduped = _group_by_timestamp(observations).agg(
        *first_values(["q_obs"]), expr("count(q_obs) > 0 AS recoverable")
    )
    return deduped.where("q_obs IS NULL").drop("q_obs")


def count_nulls(observations: DataFrame) -> DataFrame:
    """Count nulls per basin and discharge variable after deduplicating timestamps."""
    variables = [quoted(name) for name in columns_containing(observations, "obs")]
    null_counts = (expr(f"count_if({name} IS NULL) AS {name}") for name in variables)
    return (
        first_entries(observations)
        .groupBy(*BASIN)
        .agg(expr("count(*) AS n_rows"), *null_counts)
        .unpivot([*BASIN, "n_rows"], variables, "variable", "n_missing")
        .selectExpr(
            *BASIN,
            "variable",
            "n_rows",
            "n_missing",
            "n_missing / n_rows AS missing_share",
        )
    )


def classify_duplicate_entries(observations: DataFrame) -> DataFrame:
    """Classify duplicate timestamps by whether deduplication loses a value, hides a conflict or is harmless."""
    kind = (
        when(expr("kept_q IS NULL AND max_q IS NOT NULL"), "lost_value")
        .when(expr("min_q < max_q"), "conflict")
        .otherwise("harmless")
    )
    return (
        _group_by_timestamp(observations)
        .agg(
            count("*").alias("n_rows"),
            min_by("q_obs", "seq").alias("kept_q"),
            max_by("q_obs", "seq").alias("last_q"),
            F.min("q_obs").alias("min_q"),
            F.max("q_obs").alias("max_q"),
        )
        .where("n_rows > 1")
        .withColumn("kind", kind)
    )


def find_gap_runs(observations: DataFrame) -> DataFrame:
    """Find each basin's maximal runs of consecutive days whose midnight entry is absent or null.

    Uses gaps-and-islands grouping, without generating rows for absent days. Each non-null day starts a group that
    includes the null entries after it, and the group's gap ends the day before the next entry. Entries are shuffled
    once, by basin, so more basins mean more tasks rather than larger ones; the date range bounds the state per basin.
    """
    window = Window.partitionBy(*BASIN).orderBy("date")
    entries = get_midnight_entries(repartition_by_key(observations, BASIN)).withColumns(
        {
            "n_valued_so_far": count("q_obs").over(window),
            "covers_until": coalesce(date_sub(lead("date").over(window), 1), "date"),
        }
    )
    return (
        entries.where("q_obs IS NULL OR covers_until > date")
        .groupBy(*BASIN, "n_valued_so_far")
        .agg(
            expr("min(if(q_obs IS NULL, date, date_add(date, 1))) AS gap_start"),
            expr("max(covers_until) AS gap_end"),
            expr("int(count_if(q_obs IS NULL)) AS n_null"),
        )
        .withColumn("n_days", datediff("gap_end", "gap_start") + 1)
        .selectExpr(
            *BASIN,
            "gap_start",
            "gap_end",
            "n_days",
            "n_null",
            "n_days - n_null AS n_absent",
        )
    )


def profile_flagged(
    flagged: DataFrame, observations: DataFrame, country: str = "USA"
) -> DataFrame:
    """Report how often each station is flagged as poorly modelled, and its missing, zero and estimated value rates."""
    flag_stats = (
        flagged.where("station_id IS NOT NULL")
        .groupBy("station_id")
        .agg(
            count_distinct("list_name").alias("n_lists"),
            F.max("fail_count").alias("max_fail_count"),
        )
    )
    flagged_observations = restrict_to_stations(
        filter_by_country(observations, [country]), flagged, spread_by="ts"
    )
    observation_stats = (
        first_entries(flagged_observations)
        .groupBy("station_id")
        .agg(
            count("*").alias("n_stamps"),
            share(expr("q_obs IS NULL")).alias("missing_share"),
            share(expr("q_obs = 0")).alias("zero_share"),
            share(expr("q_obs_is_estimated_value = 1")).alias("estimated_share"),
        )
    )
    return flag_stats.join(observation_stats, "station_id", "left").fillna(
        {"n_stamps": 0}
    )
