"""Map layers: tables of shapes with the class, colour or label needed for plotting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, when

from basinflow.functions.ids import pad_station_id
from basinflow.functions.stats import minmax_scale
from basinflow.operators.coverage import with_decade_class
from basinflow.operators.joins import lookup_join, union_all, union_tagged
from basinflow.operators.outlines import (
    NAD83,
    assign_crs,
    project_outlines,
    with_centroid,
)
from basinflow.operators.ranking import rank_small_table
from basinflow.operators.selection import (
    exclude_unusable,
    first_n_per_group,
    filter_by_country,
)
from basinflow.settings import BASIN
from basinflow.storage import materialize

# Matplotlib colour names, and the extent of the continental map in projected metres.
COUNTRY_COLOURS = {"CAN": "r", "USA": "b"}
BORDER_COLOUR = "0.4"
FLAGGED_COLOUR = "black"
UNFLAGGED_COLOUR = "lightgray"
VIEW_X = (-2_500_000, 3_100_000)
VIEW_Y = (-1_600_000, 3_700_000)
LABEL_OFFSET_DEGREES = 1.0


class MissingOutlineError(LookupError):
    """Raised when a flagged basin has no usable outline to position its marker."""


def count_basins_per_country(outlines: DataFrame, register: DataFrame) -> DataFrame:
    """Count usable outlines and basins per country, ranked by outline count (`position`), plus a `TOTAL` row."""
    counts = (
        exclude_unusable(
            outlines.where("country IS NOT NULL").groupBy(*BASIN).count(), register
        )
        .groupBy("country")
        .agg(expr("sum(count) AS n_outlines"), expr("count(station_id) AS n_basins"))
    )
    total = counts.selectExpr(
        "'TOTAL' AS country",
        "coalesce(sum(n_outlines), 0) AS n_outlines",
        "coalesce(sum(n_basins), 0) AS n_basins",
    )
    return union_all([rank_small_table(counts, "-n_outlines", "country"), total])


def union_layers(basins: DataFrame, borders: DataFrame) -> DataFrame:
    """Union basin and border outlines into one table keyed by `layer` and `shape_id`."""
    return union_tagged(
        {
            "basin": basins.withColumnRenamed("feature_id", "shape_id"),
            "border": borders.withColumnRenamed("division_id", "shape_id"),
        },
        "layer",
    )


def in_view() -> Column:
    """Return a predicate that checks whether a projected bounding box intersects the continental map extent."""
    return expr(
        f"max_x >= {VIEW_X[0]} AND min_x <= {VIEW_X[1]} AND max_y >= {VIEW_Y[0]} AND min_y <= {VIEW_Y[1]}"
    )


def country_layer(
    outlines: DataFrame, borders: DataFrame, register: DataFrame
) -> DataFrame:
    """Build a projected layer of usable basins coloured by country, with political divisions as the background."""
    palette = create_map(
        *(lit(text) for entry in COUNTRY_COLOURS.items() for text in entry)
    )
    basins = exclude_unusable(
        filter_by_country(outlines, list(COUNTRY_COLOURS)),
        register,
        spread_by="feature_id",
    )
    shapes = union_layers(
        basins.withColumn("colour", palette[col("country")]),
        borders.withColumn("colour", lit(BORDER_COLOUR)),
    )
    return project_outlines(
        shapes.select("layer", "shape_id", "country", "colour", "rings")
    )


def outlines_with_coverage(outlines: DataFrame, report: DataFrame) -> DataFrame:
    """Join outlines to the coverage report on the basin key, never on row position."""
    return lookup_join(outlines, report, BASIN, spread_by="feature_id")


def coverage_layer(outlines: DataFrame, report: DataFrame) -> DataFrame:
    """Build a projected layer of the reported basins, classified by the start and end decades of their records."""
    classified = with_decade_class(report).withColumnRenamed(
        "grid_index", "class_index"
    )
    return project_outlines(outlines_with_coverage(outlines, classified))


def with_flagged_station_id(flagged: DataFrame) -> DataFrame:
    """Replace the numeric `basin` column in the lists of poorly modelled basins with a padded `station_id`."""
    return flagged.withColumn("station_id", pad_station_id("basin")).drop("basin")


def scale_fail_counts(flagged: DataFrame) -> DataFrame:
    """Add `scaled_count`, the `fail_count` min-max scaled to [0, 1] within each list."""
    count_ranges = flagged.groupBy("list_name").agg(
        F.min("fail_count").alias("_least"), F.max("fail_count").alias("_greatest")
    )
    return (
        lookup_join(flagged, count_ranges, ["list_name"], spread_by=None)
        .withColumn("scaled_count", minmax_scale("fail_count", "_least", "_greatest"))
        .drop("_least", "_greatest")
    )


def get_station_centroids(
    outlines: DataFrame, stations: DataFrame, country: str = "USA"
) -> DataFrame:
    """Return the `feature_id` and centroid of each given station's first outline in `country`."""
    matched = lookup_join(
        filter_by_country(outlines, [country]),
        stations.select("station_id"),
        ["station_id"],
        "semi",
        spread_by="feature_id",
    )
    centroids = with_centroid(matched).select("station_id", "feature_id", "lon", "lat")
    return first_n_per_group(centroids, "feature_id", keys=["station_id"])


def locate_flagged(flagged: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join flagged rows to their station locations, which are materialized to avoid recomputation."""
    return lookup_join(
        flagged,
        materialize(locations, "places"),
        ["station_id"],
        "left",
        spread_by=None,
    )


def build_marker_layer(
    flagged: DataFrame, outlines: DataFrame, register: DataFrame, strict: bool = False
) -> DataFrame:
    """Build a marker and label anchor for each flagged basin, shaded by its fail count relative to the full list.

    Basins that are unusable or have no outline with an area are dropped, or raise `MissingOutlineError` if `strict`.
    """
    locations = exclude_unusable(get_station_centroids(outlines, flagged), register)
    located = locate_flagged(scale_fail_counts(flagged), locations)
    if strict and (unmatched := located.where("lon IS NULL").first()):
        raise MissingOutlineError(
            f"Flagged basin {unmatched.station_id} has no usable outline"
        )
    return located.where("lon IS NOT NULL").selectExpr(
        "list_name",
        "station_id",
        "fail_count",
        "scaled_count",
        "lon",
        "lat",
        f"lat + {LABEL_OFFSET_DEGREES}D AS label_lat",
    )


def build_flagged_outline_layer(
    outlines: DataFrame, flagged: DataFrame, register: DataFrame, country: str = "USA"
) -> DataFrame:
    """Return a country's usable outlines, with flagged ones highlighted and the total (`n_shown`) for the title."""
    usable = exclude_unusable(
        filter_by_country(outlines, [country]), register, spread_by="feature_id"
    )
    flagged_ids = (
        flagged.select("station_id").distinct().withColumn("flagged", lit(True))
    )
    layer = (
        lookup_join(usable, flagged_ids, ["station_id"], "left", spread_by="feature_id")
        .fillna({"flagged": False})
        .withColumn(
            "colour", when(col("flagged"), FLAGGED_COLOUR).otherwise(UNFLAGGED_COLOUR)
        )
        .withColumn("n_shown", usable.selectExpr("count(*)").scalar())
    )
    return assign_crs(layer, NAD83)
