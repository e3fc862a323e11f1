"""Compute record length and completeness per basin, and summarize them across the dataset.

The summaries group by calendar values first, so the data ranked or binned in a single task is bounded by the
date range, regardless of the number of basins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lead,
    when,
    year,
)

from basinflow.functions.columns import nan_to_null
from basinflow.functions.dates import (
    decade_of,
    floor_to_day,
    span_years,
    ten_year_ticks,
)
from basinflow.functions.ids import decade_label
from basinflow.functions.stats import histogram_bin, histogram_edges
from basinflow.operators.joins import lookup_join
from basinflow.settings import BASIN

DECADE_COLUMNS = ("start_decade", "end_decade")
REPORT_COLUMNS = (*BASIN, "start_date", "end_date", "total_years", *DECADE_COLUMNS)
REPORT_SCHEMA = (
    "country string, station_id string, start_date date, end_date date, total_years double, "
    "start_decade int, end_decade int"
)
HISTOGRAM_BINS = 20


def compute_record_spans(
    df: DataFrame, time_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build the coverage report: each basin's first and last date, their decades, and the span in years.

    Gaps and missing values do not affect the span. `extra_aggs` are computed in the same aggregation.
    """
    spans = df.groupBy(*BASIN).agg(
        floor_to_day(F.min(time_col)).alias("start_date"),
        floor_to_day(F.max(time_col)).alias("end_date"),
        *extra_aggs,
    )
    report = spans.withColumns(
        {
            "total_years": span_years("start_date", "end_date"),
            "start_decade": decade_of("start_date"),
            "end_decade": decade_of("end_date"),
        }
    )
    return report.select(
        *REPORT_COLUMNS, *(name for name in spans.columns if name not in REPORT_COLUMNS)
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Select the report columns and sort by country, then lexicographically by station id."""
    return report.select(*REPORT_COLUMNS).orderBy(*BASIN)


def _observed_days(observations: DataFrame) -> DataFrame:
    grouped = nan_to_null(observations).groupBy(*BASIN, floor_to_day().alias("date"))
    return grouped.agg(F.expr("count(q_obs) > 0 AS valued"))


def compute_record_completeness(observations: DataFrame) -> DataFrame:
    """Compute each discharge record's span and the fraction of its days that have a value."""
    counts = F.expr("count(*) AS n_days"), F.expr("count_if(valued) AS n_valued_days")
    spans = compute_record_spans(_observed_days(observations), "date", *counts).drop(
        *DECADE_COLUMNS
    )
    return spans.withColumn(
        "completeness", F.expr("n_valued_days / (datediff(end_date, start_date) + 1)")
    )


def global_extent(report: DataFrame) -> DataFrame:
    """Return one row with the earliest start and latest end date, or no rows if the report is empty."""
    extent = report.agg(
        F.min("start_date").alias("first_date"), F.max("end_date").alias("last_date")
    )
    return extent.where("first_date IS NOT NULL")


def decades_covered(report: DataFrame) -> DataFrame:
    """Return the dataset's first year and every tenth year after it within the dataset's date range."""
    ticks = explode(ten_year_ticks("first_date", "last_date")).alias("decade_year")
    return global_extent(report).select(ticks, "first_date", "last_date")


def coverage_histogram(report: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build equal-width histograms of start date, end date and record length per country.

    Dates are expressed as days since the Unix epoch. Empty bins are included.
    """
    measures = report.selectExpr(
        "country",
        "double(unix_date(start_date)) AS start_date",
        "double(unix_date(end_date)) AS end_date",
        "total_years",
    ).unpivot("country", None, "measure", "value")
    measure_window = Window.partitionBy("country", "measure")
    edges = histogram_edges(
        F.min("value").over(measure_window), F.max("value").over(measure_window), n_bins
    )
    counts = ", ".join(
        f"sum(if(bin = {bin_index}, count, 0))" for bin_index in range(n_bins)
    )
    return (
        measures.groupBy("country", "measure", "value")
        .count()
        .withColumn("edges", edges)
        .withColumn("bin", histogram_bin(col("value"), col("edges")))
        .groupBy("country", "measure", "edges")
        .agg(F.expr(f"array({counts}) AS counts"))
        .selectExpr(
            "country", "measure", "edges", "posexplode(counts) AS (bin, n_basins)"
        )
        .selectExpr(
            "country",
            "measure",
            "bin",
            "edges[bin] AS bin_low",
            "edges[bin + 1] AS bin_high",
            "n_basins",
        )
    )


def with_histogram_bins(report: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Add each basin's bin indices in its country's histograms: `start_bin`, `end_bin` and `years_bin`."""
    measures = {
        "start_bin": "unix_date(start_date)",
        "end_bin": "unix_date(end_date)",
        "years_bin": "total_years",
    }
    bounds = (
        f"double({agg}({expr})) AS {agg}_{name}"
        for name, expr in measures.items()
        for agg in ("min", "max")
    )
    ranges = report.groupBy("country").agg(*map(F.expr, bounds))

    def assign_bin(name: str) -> Column:
        min_value = col(f"min_{name}")
        max_value = col(f"max_{name}")
        bin_index = histogram_bin(
            F.expr(measures[name]), histogram_edges(min_value, max_value, n_bins)
        )
        return when(min_value < max_value, bin_index).otherwise(n_bins // 2).alias(name)

    with_ranges = lookup_join(report, ranges, ["country"], spread_by="station_id")
    return with_ranges.select(*report.columns, *map(assign_bin, measures))


def decade_pair_counts(report: DataFrame) -> DataFrame:
    return report.groupBy(*DECADE_COLUMNS).agg(count("*").alias("n_basins"))


def distinct_decades(report: DataFrame) -> DataFrame:
    """Return the distinct start decades and end decades, each in ascending order."""
    return (
        report.unpivot([], list(DECADE_COLUMNS), "kind", "decade")
        .distinct()
        .orderBy("kind", "decade")
    )


def build_decade_grid(report: DataFrame) -> DataFrame:
    """Build the map legend: the cross product of start and end decades, including pairs with no basins.

    `grid_index` numbers all cells in row-major order, and `observed_index` only those with basins.
    """
    legend = decade_pair_counts(report).selectExpr(
        "sort_array(collect_set(start_decade)) AS starts",
        "sort_array(collect_set(end_decade)) AS ends",
        "sort_array(collect_list(struct(array(start_decade, end_decade) AS pair, n_basins))) AS observed",
    )
    return (
        legend.selectExpr("*", "posexplode(starts) AS (i, start_decade)")
        .selectExpr("*", "posexplode(ends) AS (j, end_decade)")
        .selectExpr(
            "*",
            "int(array_position(observed.pair, array(start_decade, end_decade))) - 1 AS found",
        )
        .selectExpr(
            *DECADE_COLUMNS,
            "coalesce(get(observed, found).n_basins, 0) AS n_basins",
            "i * size(ends) + j AS grid_index",
            "nullif(found, -1) AS observed_index",
        )
        .withColumn("label", decade_label())
    )


def with_decade_class(report: DataFrame) -> DataFrame:
    """Add each basin's legend entry. The legend has only one row per decade pair, so it is broadcast."""
    legend = build_decade_grid(report).where("n_basins > 0").drop("n_basins")
    classified = report.join(broadcast(legend), list(DECADE_COLUMNS))
    return classified.select(*report.columns, "grid_index", "observed_index", "label")


def _forward_fill_years(df: DataFrame, *keys: str) -> DataFrame:
    """Forward-fill the missing years between each key's rows, flagging the filled rows as `skipped`."""
    next_year = lead("year").over(Window.partitionBy(*keys).orderBy("year"))
    return (
        df.withColumn("until", coalesce(next_year - 1, "year"))
        .withColumn("ahead", F.expr("explode(sequence(0, until - year))"))
        .withColumns({"year": F.expr("year + ahead"), "skipped": F.expr("ahead > 0")})
    )


def active_basins_per_year(observations: DataFrame) -> DataFrame:
    """Per country and year, count basins whose record spans the year, basins with data, and basin-days with data."""
    basin_years = (
        _observed_days(observations)
        .groupBy(*BASIN, year("date").alias("year"))
        .agg(F.expr("count_if(valued) AS n_valued"))
    )
    counts = {
        "n_spanning": "count(*)",
        "n_reporting": "count_if(NOT skipped AND n_valued > 0)",
        "n_basin_days": "sum(if(skipped, 0, n_valued))",
    }
    country_years = (
        _forward_fill_years(basin_years, *BASIN)
        .groupBy("country", "year")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in counts.items()))
    )
    return _forward_fill_years(country_years, "country").selectExpr(
        "country", "year", *(f"if(skipped, 0, {name}) AS {name}" for name in counts)
    )
