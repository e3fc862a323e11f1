"""Basin climatology and comparisons between weather sources."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    count,
    degrees,
    expr,
    hypot,
    month,
    pmod,
    when,
)

from basinflow.functions.columns import quoted
from basinflow.functions.stats import correlation, has_multiple_values
from basinflow.operators.daily import (
    outer_join_daily_tables,
    finished_samples_with_date,
    mean_rules,
    aggregate_basin_days,
)
from basinflow.operators.joins import join_daily_tables
from basinflow.settings import BASIN, BASIN_DAY, DAYMET, EM_EARTH, ERA5, RDRS, Source

WET_DAY_MM = 1.0
ZERO_CELSIUS_K = 273.15

# Daily precipitation in mm for each source, converted from mm/s, mm per sample, m/h and mm/day respectively.
DAILY_PRECIPITATION_MM = {
    ERA5: "avg(mtpr) * 86400",
    EM_EARTH: "sum(prcp)",
    RDRS: "avg(rdrs_v2_1_a_pr0_sfc) * 24000",
    DAYMET: "avg(prcp)",
}


def daily_weather(samples: DataFrame, *variables: str) -> DataFrame:
    """Average each variable by basin and date, so that duplicate days get no extra weight."""
    return aggregate_basin_days(samples, mean_rules(*variables))


def compute_monthly_climatology(daymet: DataFrame) -> DataFrame:
    """Compute each basin's weather averages and share of wet days by calendar month, across all years."""
    variables = ("prcp", "pet", "tmax", "tmin")
    return (
        daily_weather(daymet, *variables)
        .groupBy(*BASIN, month("date").alias("month"))
        .agg(
            expr("count(*) AS n_days"),
            *(expr(f"avg({name}) AS mean_{name}") for name in variables),
            expr(f"avg(int(prcp >= {WET_DAY_MM})) AS wet_day_share"),
        )
    )


def compute_daily_wind_vector(era5: DataFrame) -> DataFrame:
    """Compute the daily mean wind vector, plus the naive mean angle, which averages 350 and 10 degrees to 180."""
    wind_from_direction = pmod(degrees(atan2("mean_u", "mean_v")) + 180, 360)
    return (
        finished_samples_with_date(era5)
        .where("u IS NOT NULL AND v IS NOT NULL")
        .groupBy(*BASIN_DAY)
        .agg(
            count("*").alias("n_samples"),
            avg("u").alias("mean_u"),
            avg("v").alias("mean_v"),
            avg("phi").alias("plain_phi"),
        )
        .withColumn("speed", hypot("mean_u", "mean_v"))
        .withColumn("direction", when(col("speed") != 0, wind_from_direction))
        .select(
            *BASIN_DAY,
            "n_samples",
            "mean_u",
            "mean_v",
            "speed",
            "direction",
            "plain_phi",
        )
    )


def compare_precipitation_sources(forcing: Mapping[Source, DataFrame]) -> DataFrame:
    """Compute precipitation means, RMSE and correlation per basin and source pair with at least five days in common."""
    daily_tables = [
        finished_samples_with_date(forcing[source])
        .groupBy(*BASIN_DAY)
        .agg(expr(total_sql).alias(source.name))
        for source, total_sql in DAILY_PRECIPITATION_MM.items()
    ]
    source_pairs = [
        f"'{a.name}', '{b.name}', {quoted(a.name)}, {quoted(b.name)}"
        for a, b in combinations(DAILY_PRECIPITATION_MM, 2)
    ]
    return (
        outer_join_daily_tables(daily_tables)
        .selectExpr(
            *BASIN,
            f"stack({len(source_pairs)}, {', '.join(source_pairs)}) AS (source_a, source_b, a, b)",
        )
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy(*BASIN, "source_a", "source_b")
        .agg(
            expr("count(*) AS n_days"),
            expr("avg(a) AS mean_a"),
            expr("avg(b) AS mean_b"),
            expr("sqrt(avg((a - b) * (a - b))) AS rmse"),
            correlation("a", "b").alias("correlation"),
        )
        .where("n_days >= 5")
    )


def fit_temperature_bias(era5: DataFrame, em_earth: DataFrame) -> DataFrame:
    """Fit a linear regression of EM-Earth on ERA5 temperature for each basin with at least five days in common."""
    daily_bias = (
        join_daily_tables(daily_weather(era5, "t"), daily_weather(em_earth, "tmean"))
        .selectExpr(*BASIN, f"t - {ZERO_CELSIUS_K}D AS x", "tmean - x AS bias")
        .where("bias IS NOT NULL")
    )
    # Fit the small difference between sources, not the temperature itself, to preserve precision in the residual.
    return (
        daily_bias.groupBy(*BASIN)
        .agg(
            expr("count(*) AS n_days"),
            has_multiple_values("x").alias("x_varies"),
            expr("regr_slope(bias, x) + 1 AS slope"),
            expr("regr_intercept(bias, x) AS intercept"),
            expr("sqrt(avg(bias * bias)) AS rmse_before"),
            expr(
                "var_pop(bias) - regr_slope(bias, x) * covar_pop(bias, x) AS residual_variance"
            ),
        )
        .where("n_days >= 5 AND x_varies")
        .withColumn(
            "rmse_after",
            expr("least(sqrt(greatest(residual_variance, 0)), rmse_before)"),
        )
        .drop("x_varies", "residual_variance")
    )
