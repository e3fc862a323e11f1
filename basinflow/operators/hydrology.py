"""Compute hydrological signatures and check consistency between weather and discharge.

`discharge` comes from `observations.daily_discharge` and `weather` from `weather.daily_weather`. Both have one
row per basin and date, so every per-basin window and array here is bounded by the number of days in the record.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    trunc,
    try_divide,
    unix_date,
    when,
)

from basinflow.functions.dates import water_year
from basinflow.functions.stats import (
    correlation,
    nearest_rank_percentile,
    share,
    has_multiple_values,
)
from basinflow.operators.joins import join_daily_tables, union_all
from basinflow.operators.ranking import rank_small_table, rank_within_groups
from basinflow.operators.selection import basin_attributes
from basinflow.settings import BASIN, BASIN_DAY
from basinflow.storage import materialize

FLOW_DURATION_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)
# Runoff depth in mm/day equivalent to a discharge of 1 m^3/s from an area of 1 km^2.
MM_PER_DISCHARGE = 86.4
# Lyne-Hollick filter coefficients for the previous day's baseflow and for the last two days' discharge.
_RECESSION, _INFLOW = 0.925, 0.0375


def _basin_day_window() -> WindowSpec:
    """Return a per-basin window ordered by day. Range frames count calendar days, so gaps never extend them."""
    return Window.partitionBy(*BASIN).orderBy("day_number")


def with_day_number(df: DataFrame) -> DataFrame:
    """Add `day_number` (days since the Unix epoch), the sort key for per-basin windows."""
    return df.withColumn("day_number", unix_date("date"))


def runoff_mm(discharge_col: str = "q_obs") -> Column:
    """Convert daily discharge to runoff depth in mm. The result is null unless `area_km2` is positive."""
    return expr(
        f"if(area_km2 > 0, {discharge_col} * {MM_PER_DISCHARGE}D / area_km2, NULL)"
    )


def _lag_days(value_col: str, days: int) -> Column:
    return F.max(value_col).over(_basin_day_window().rangeBetween(-days, -days))


def _with_previous_day_discharge(discharge: DataFrame) -> DataFrame:
    is_consecutive = (
        F.lag("day_number").over(_basin_day_window()) == col("day_number") - 1
    )
    return with_day_number(discharge).withColumn(
        "yesterday", when(is_consecutive, F.lag("q_obs").over(_basin_day_window()))
    )


def compute_flow_signatures(discharge: DataFrame) -> DataFrame:
    """Compute each basin's mean flow, 5th/50th/95th percentiles, zero-flow fraction and Richards-Baker flashiness."""
    return (
        _with_previous_day_discharge(discharge)
        .groupBy(*BASIN)
        .agg(
            expr("count(*) AS n_days"),
            expr("avg(q_obs) AS mean_q"),
            expr("sort_array(collect_list(q_obs)) AS ascending"),
            share(col("q_obs") == 0).alias("zero_share"),
            expr("sum(abs(q_obs - yesterday)) AS change"),
            expr("sum(q_obs) FILTER (WHERE yesterday IS NOT NULL) AS volume"),
        )
        .select(
            *BASIN,
            "n_days",
            "mean_q",
            *(
                nearest_rank_percentile("ascending", percent).alias(f"q{percent:02d}")
                for percent in (5, 50, 95)
            ),
            "zero_share",
            try_divide("change", "volume").alias("flashiness"),
        )
    )


def compute_flow_duration_curve(
    discharge: DataFrame, percentiles: Sequence[int] = FLOW_DURATION_PERCENTILES
) -> DataFrame:
    """Compute exact nearest-rank percentiles of daily discharge per basin."""
    return (
        discharge.groupBy(*BASIN)
        .agg(
            expr("count(*) AS n_days"),
            expr("sort_array(collect_list(q_obs)) AS ascending"),
        )
        .withColumn("percentile", explode(lit(list(percentiles))))
        .select(
            *BASIN,
            "percentile",
            "n_days",
            nearest_rank_percentile("ascending", col("percentile")).alias("discharge"),
        )
    )


def compute_annual_extremes(discharge: DataFrame) -> DataFrame:
    """Compute peak flow and 7-day low flow per basin and water year.

    Only complete 7-day windows are used, and each belongs to the water year in which it ends.
    """
    week_window = _basin_day_window().rangeBetween(-6, 0)
    return (
        with_day_number(discharge)
        .withColumn(
            "week_mean",
            when(count("*").over(week_window) == 7, avg("q_obs").over(week_window)),
        )
        .groupBy(*BASIN, water_year("date").alias("water_year"))
        .agg(
            expr("int(count(*)) AS n_days"),
            expr("max(q_obs) AS peak_q"),
            expr("min(struct(-q_obs, date)).date AS peak_date"),
            expr("min(week_mean) AS low_7day_q"),
        )
    )


def separate_baseflow(discharge: DataFrame) -> DataFrame:
    """Compute daily baseflow with a three-pass Lyne-Hollick filter (forward, backward, forward).

    Each run of consecutive days is filtered independently.
    """
    baseflow_udf = arrow_udf(_filter_runs, "array<double>")
    return (
        with_day_number(discharge)
        .withColumn("run", col("day_number") - row_number().over(_basin_day_window()))
        .groupBy(*BASIN, "run")
        .agg(
            expr("min(date) AS run_start"),
            expr("sort_array(collect_list(struct(date, q_obs))).q_obs AS q_obs"),
        )
        .withColumn("baseflow", baseflow_udf("q_obs"))
        .selectExpr(
            *BASIN,
            "run_start",
            "posexplode(arrays_zip(q_obs, baseflow)) AS (place, day)",
        )
        .selectExpr(*BASIN, "date_add(run_start, place) AS date", "run_start", "day.*")
    )


def _filter_runs(runs: pa.Array) -> pa.Array:
    """Apply the three filter passes to a batch of runs, flattened into a single array."""
    flow = runs.flatten().to_numpy()
    run_ids = runs.value_parent_indices().to_numpy()
    flow = _filter_forward(flow, run_ids)
    flow = _filter_forward(flow[::-1], run_ids[::-1])[::-1]
    offsets = runs.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        offsets - offsets[0], _filter_forward(flow, run_ids)
    )


def _filter_forward(flow: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Apply one forward filter pass, stepping one day at a time and vectorized across runs."""
    baseflow = flow.copy()
    has_next = np.append(run_ids[1:] == run_ids[:-1], False)
    indices = np.flatnonzero(np.diff(run_ids, prepend=-1))
    while len(indices := indices[has_next[indices]] + 1):
        filtered = _RECESSION * baseflow[indices - 1] + _INFLOW * (
            flow[indices] + flow[indices - 1]
        )
        baseflow[indices] = np.minimum(flow[indices], filtered)
    return baseflow


def compute_monthly_water_balance(
    discharge: DataFrame, weather: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Compute monthly runoff, precipitation and runoff ratio, using only days that have both measurements."""
    monthly = (
        join_daily_tables(discharge, weather.where("prcp IS NOT NULL"))
        .groupBy(*BASIN, trunc("date", "month").alias("month_start"))
        .agg(
            expr("int(count(*)) AS n_days"),
            expr("sum(prcp) AS prcp_mm"),
            expr("sum(q_obs) AS volume"),
        )
    )
    return (
        monthly.join(
            basin_attributes(attributes).select(*BASIN, "area_km2"), list(BASIN), "left"
        )
        .withColumn("runoff_mm", runoff_mm("volume"))
        .withColumn("runoff_ratio", expr("if(prcp_mm > 0, runoff_mm / prcp_mm, NULL)"))
        .drop("volume", "area_km2")
    )


def with_lagged_precipitation(
    discharge: DataFrame, weather: DataFrame, max_lag: int
) -> DataFrame:
    """Return daily discharge with a `rain` array of precipitation at lags of 0 to `max_lag` days."""
    daily = with_day_number(join_daily_tables(discharge, weather, "full"))
    lagged_prcp = array(
        "prcp", *(_lag_days("prcp", lag) for lag in range(1, max_lag + 1))
    )
    return daily.select(*BASIN_DAY, "q_obs", lagged_prcp.alias("rain")).where(
        "q_obs IS NOT NULL"
    )


def compute_lag_correlations(
    discharge: DataFrame, weather: DataFrame, max_lag: int = 10, min_pairs: int = 30
) -> DataFrame:
    """Correlate each basin's discharge with precipitation lagged by 0 to `max_lag` days."""
    return (
        with_lagged_precipitation(discharge, weather, max_lag)
        .selectExpr(*BASIN, "q_obs", "posexplode(rain) AS (lag_days, prcp)")
        .where("prcp IS NOT NULL")
        .groupBy(*BASIN, "lag_days")
        .agg(
            count("*").alias("n_pairs"),
            correlation("prcp", "q_obs").alias("correlation"),
        )
        .where(col("n_pairs") >= min_pairs)
    )


def count_persistence_failures(discharge: DataFrame, min_days: int = 10) -> DataFrame:
    """Score a one-day persistence forecast by month and count each basin's months with negative skill.

    The Nash-Sutcliffe efficiency is negative where the squared errors exceed the squared deviations from the
    monthly mean. Months with fewer than `min_days` forecasts or with constant discharge are not scored.
    """
    monthly = (
        _with_previous_day_discharge(discharge)
        .where("yesterday IS NOT NULL")
        .groupBy(*BASIN, trunc("date", "month").alias("month_start"))
        .agg(
            ((count("*") >= min_days) & has_multiple_values("q_obs")).alias("scored"),
            expr(
                "sum(pow(q_obs - yesterday, 2)) > var_pop(q_obs) * count(*) AS failed"
            ),
        )
    )
    return (
        monthly.where("scored")
        .groupBy(*BASIN)
        .agg(
            expr("int(count(*)) AS n_cases"),
            expr("int(count_if(failed)) AS fail_count"),
        )
    )


def rank_worst_basins(
    failures: DataFrame, top_n: int = 20, map_country: str = "USA"
) -> DataFrame:
    """Return the `top_n` basins by failure count overall, plus the `top_n` in `map_country` for the marker map.

    `position` is the overall rank and `map_position` the rank within `map_country`. Both are 1-based.
    """
    keyed = failures.selectExpr(
        "*", "0 AS everyone", "struct(-fail_count, country, station_id) AS key"
    )
    keyed = materialize(keyed, "failures")
    ranked = materialize(
        rank_within_groups(keyed, ["everyone"], "key", "place").drop("key"), "ranked"
    )
    map_basins = rank_small_table(
        ranked.where(col("country") == map_country).orderBy("place").limit(top_n),
        "place",
    )
    other_basins = ranked.where(
        (col("country") != map_country) & (col("place") <= top_n)
    )
    return union_all([map_basins, other_basins]).selectExpr(
        *BASIN,
        "int(place) AS position",
        "position AS map_position",
        "n_cases",
        "fail_count",
    )
