"""Write report files for users and downstream tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, when

from basinflow.functions.ids import is_temp_file
from basinflow.operators.coverage import (
    DECADE_COLUMNS,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    coverage_histogram,
    build_decade_grid,
    compute_record_spans,
    with_histogram_bins,
)
from basinflow.operators.gap_filling import (
    estimate_gaps,
    union_observed_and_estimated,
    find_donors,
)
from basinflow.operators.layers import coverage_layer
from basinflow.operators.observations import daily_discharge
from basinflow.operators.outlines import project_outlines
from basinflow.operators.overlay import compute_area_shares
from basinflow.operators.quality import ERA5_LIMITS, out_of_range, find_range_violations
from basinflow.operators.selection import filter_by_country
from basinflow.plans.ingest import require_readable
from basinflow.settings import BASIN, DEFAULTS, Settings
from basinflow.sources.basin_csv import read_basin_csvs
from basinflow.sources.shapefiles import read_map_shapes
from basinflow.sources.text_files import read_csv, write_single_csv
from basinflow.storage import intermediates, materialize, write_partitioned, write_table


def build_output_coverage_report(
    files: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a coverage report for the CSV files in a manifest or listing. Only the date column is parsed."""
    return compute_record_spans(
        filter_by_country(read_basin_csvs(files, output_dir, []), settings.countries),
        "date",
    )


def write_coverage_report(report: DataFrame, folder: str) -> str:
    """Write the report to a single sorted CSV with the basin count in its file name, and return its path."""
    report = materialize(report, "coverage")
    select_exprs = [f"{name} AS {name.capitalize()}" for name in REPORT_COLUMNS]
    return write_single_csv(
        report, folder, f"coverage_{report.count()}_basins.csv", BASIN, select_exprs
    )


def read_coverage_report(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, REPORT_SCHEMA)


def write_atlas(report: DataFrame, outlines: DataFrame, folder: str) -> DataFrame:
    """Write the `histograms`, `legend` and map `layer` tables for a coverage report to `folder`.

    Returns each basin's label, class, histogram bins and number of outlines on the map.
    """
    report = materialize(report.hint("rebalance"), "coverage")
    write_table(coverage_histogram(report), f"{folder}/histograms")
    legend = (
        build_decade_grid(report)
        .where("n_basins > 0")
        .withColumnRenamed("grid_index", "class_index")
    )
    legend = write_table(legend.drop("observed_index"), f"{folder}/legend")
    outline_counts = (
        write_table(coverage_layer(outlines, report), f"{folder}/layer")
        .groupBy(*BASIN)
        .count()
    )
    return (
        with_histogram_bins(report)
        .join(broadcast(legend), list(DECADE_COLUMNS))
        .join(outline_counts, list(BASIN), "left")
        .selectExpr(
            *(
                *BASIN,
                "start_date",
                "end_date",
                "label",
                "class_index",
                "start_bin",
                "end_bin",
                "years_bin",
            ),
            "coalesce(count, 0) AS n_outlines",
        )
    )


def write_division_shares(
    outlines: DataFrame,
    borders: DataFrame,
    root: str,
    fields: Mapping[str, str],
    path: str,
) -> DataFrame:
    """Write the share of each basin outline's area that falls within each division of a border layer.

    `outlines` must be in degrees. `borders` lists the layer's shapefiles under `root`. Shapefiles in degrees are
    projected like the basins, those already in the map projection are used as is, and any other CRS raises an error.
    `fields` maps each division attribute column to a shapefile field.
    """
    with intermediates():
        divisions, quarantine = read_map_shapes(borders, root, fields)
        require_readable(quarantine)
        basins = project_outlines(outlines).select("feature_id", *BASIN, "rings")
        return write_table(
            compute_area_shares(basins, divisions.drop("declared", "crs")), path
        )


def write_filled_records(
    observations: DataFrame, attributes: DataFrame, path: str, **criteria
) -> DataFrame:
    """Write each basin's observed daily discharge with estimates for its gaps. `criteria` are passed to `find_donors`."""
    with intermediates():
        discharge = materialize(daily_discharge(observations), "discharge")
        estimates = estimate_gaps(
            discharge, find_donors(discharge, attributes, **criteria)
        )
        return write_table(union_observed_and_estimated(discharge, estimates), path)


def write_worst_lists(
    ranked: DataFrame, folder: str, list_name: str, top_n: int = 20
) -> None:
    """Write the `top_n` basins overall to `ranking/{list_name}.csv`, and the map's `top_n` for `read_flagged_lists`."""
    columns = ("station_id AS basin", "fail_count AS count")
    top_overall, top_mapped = (
        ranked.where(col(rank_column) <= top_n)
        for rank_column in ("position", "map_position")
    )
    write_single_csv(
        top_overall,
        f"{folder}/ranking",
        f"{list_name}.csv",
        ["position"],
        ("country", *columns),
    )
    write_single_csv(top_mapped, folder, f"{list_name}.csv", ["map_position"], columns)


def quarantine_out_of_range_samples(
    samples: DataFrame,
    folder: str,
    limits: Mapping[str, tuple[float, float]] = ERA5_LIMITS,
) -> DataFrame:
    """Validate finished samples against physical limits, partition them in a single pass, and return the violations.

    The output partitions are `{folder}/verdict=clean` and `{folder}/verdict=quarantine`.
    """
    validation_status = when(out_of_range(limits), "quarantine").otherwise("clean")
    labeled_samples = samples.where(~is_temp_file()).withColumn(
        "verdict", validation_status
    )
    write_partitioned(labeled_samples, folder, "verdict", n_values=2)
    written = samples.sparkSession.read.schema(labeled_samples.schema).parquet(folder)
    return find_range_violations(written.where("verdict = 'quarantine'"), limits)
