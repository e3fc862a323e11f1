"""Queries for map layers and the geometry of basin and border outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from basinflow.functions import ids
from basinflow.functions.geometry import BOUNDS, bounds, line_length, vertex_count
from basinflow.operators import layers, outlines, spatial
from basinflow.operators.coverage import (
    DECADE_COLUMNS,
    REPORT_COLUMNS,
    compute_record_spans,
)
from basinflow.operators.selection import exclude_unusable, filter_by_country
from basinflow.settings import BASIN
from basinflow.sources.tables import read_table, read_tables
from basinflow.storage import materialize, scratch_path, write_table


def _write_layer(layer: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    return write_table(
        layer, f"{output_dir or scratch_path(layer.sparkSession, 'map')}/{name}"
    )


def _read_flagged_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.with_flagged_station_id(read_table(spark, data_dir, "flagged_basins"))


def coverage_map_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the projected basins, classified by record start and end decade, and return their classes and bounds."""
    basin_outlines, observations = read_tables(
        spark, data_dir, "basin_outlines", "flow_observations"
    )
    exclusions = read_table(spark, data_dir, "exclusion_register")
    coverage = materialize(
        exclude_unusable(
            compute_record_spans(filter_by_country(observations), "ts"), exclusions
        ),
        "coverage",
    )
    layer = _write_layer(
        layers.coverage_layer(basin_outlines, coverage), output_dir, "coverage_layer"
    )
    return layer.withColumns(bounds()).select(
        "feature_id", *BASIN, *DECADE_COLUMNS, "class_index", "label", *BOUNDS
    )


def country_map_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the projected basins, coloured by country, with background borders, and return colours and bounds."""
    tables = read_tables(
        spark, data_dir, "basin_outlines", "border_outlines", "exclusion_register"
    )
    layer = _write_layer(layers.country_layer(*tables), output_dir, "country_layer")
    layer_with_metrics = layer.withColumns({"n_vertices": vertex_count(), **bounds()})
    return layer_with_metrics.withColumn("in_view", layers.in_view()).drop(
        "rings", "crs"
    )


def flagged_marker_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a marker and label anchor for each flagged (poorly modelled) basin, shaded by failure count."""
    tables = read_tables(spark, data_dir, "basin_outlines", "exclusion_register")
    return layers.build_marker_layer(_read_flagged_stations(spark, data_dir), *tables)


def flagged_outline_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the base map of usable US basins with flagged basins in black, and return each outline's colour."""
    basin_outlines, exclusions = read_tables(
        spark, data_dir, "basin_outlines", "exclusion_register"
    )
    layer = layers.build_flagged_outline_layer(
        basin_outlines, _read_flagged_stations(spark, data_dir), exclusions
    )
    saved_layer = _write_layer(layer, output_dir, "flagged_layer")
    return saved_layer.select(
        "feature_id", "station_id", "flagged", "colour", "n_shown"
    )


def basins_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable outlines and basins per country and overall."""
    return layers.count_basins_per_country(
        *read_tables(spark, data_dir, "basin_outlines", "exclusion_register")
    )


def pad_station_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged basins with leading zeros restored in their station IDs."""
    return read_table(spark, data_dir, "flagged_basins").withColumn(
        "station_id", ids.pad_station_id("basin")
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the failure counts of flagged basins to [0, 1] within each list."""
    scaled = layers.scale_fail_counts(_read_flagged_stations(spark, data_dir))
    return scaled.select("list_name", "station_id", "fail_count", "scaled_count")


def locate_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each flagged basin's first outline and its centroid, returning nulls if it has no outline."""
    flagged = _read_flagged_stations(spark, data_dir)
    centroids = layers.get_station_centroids(
        read_table(spark, data_dir, "basin_outlines"), flagged
    )
    flagged_locations = layers.locate_flagged(flagged, centroids)
    return flagged_locations.select(
        "list_name", "station_id", "fail_count", "feature_id", "lon", "lat"
    )


def outlines_with_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each outline to the time span of its basin's discharge record."""
    basin_outlines, observations = read_tables(
        spark, data_dir, "basin_outlines", "flow_observations"
    )
    coverage = materialize(compute_record_spans(observations, "ts"), "coverage")
    return layers.outlines_with_coverage(basin_outlines, coverage).select(
        "feature_id", *REPORT_COLUMNS
    )


def assign_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basin outline vertices with the CRS set to NAD83, without reprojecting them."""
    basin_outlines = outlines.assign_crs(
        read_table(spark, data_dir, "basin_outlines"), outlines.NAD83
    )
    return outlines.explode_vertices(
        outlines.drop_empty_outlines(basin_outlines), "feature_id", "crs"
    )


def reproject_albers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the basin outline vertices to North America Albers Equal Area Conic."""
    return outlines.project_vertices(
        read_table(spark, data_dir, "basin_outlines"), "feature_id"
    )


def outline_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and centroid of each basin outline, accounting for holes and multipart polygons."""
    return outlines.with_centroid(read_table(spark, data_dir, "basin_outlines")).drop(
        "crs", "rings"
    )


def outline_boundary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write basin and division boundary lines, and return each line's vertex count, length and start point."""
    polygons = layers.union_layers(
        *read_tables(spark, data_dir, "basin_outlines", "border_outlines")
    )
    lines = outlines.assign_crs(
        outlines.boundary_lines(polygons, "layer", "shape_id"), outlines.NAD83
    )
    line_metrics = {
        "n_vertices": size("line"),
        "length_deg": line_length("line"),
        "start_x": expr("line[0].x"),
        "start_y": expr("line[0].y"),
    }
    return (
        _write_layer(lines, output_dir, "boundary_lines")
        .withColumns(line_metrics)
        .drop("line", "crs")
    )


def outline_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each outline's computed area with the reported area to detect incorrect outlines or units."""
    return outlines.check_areas(
        *read_tables(spark, data_dir, "basin_outlines", "basin_attributes")
    )


def simplify_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the basin outlines for a continental-scale map, and return the retained vertices."""
    return outlines.simplify_outlines(
        read_table(spark, data_dir, "basin_outlines"), "feature_id"
    )


def nested_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gauges that lie within another basin's outline."""
    return spatial.find_nested_gauges(
        *read_tables(spark, data_dir, "basin_outlines", "basin_attributes")
    )


def gauges_per_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gauges in each state or province."""
    return spatial.count_gauges_per_division(
        *read_tables(spark, data_dir, "border_outlines", "basin_attributes")
    )


def gauged_area_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each state or province that drains to a gauge, counting nested basins once."""
    return spatial.estimate_gauged_area_share(
        *read_tables(spark, data_dir, "border_outlines", "basin_outlines")
    )
