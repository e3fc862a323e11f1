"""Point-in-polygon joins of gauges to outlines, and estimates of basin coverage per region.

Spatial joins are implemented as equi-joins on grid cells to avoid a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    inline,
    lead,
    lit,
    row_number,
    xxhash64,
)

from basinflow.functions.columns import finite_or_null
from basinflow.functions.geometry import BOUNDS, bounds, edge_x_at, upward_edges
from basinflow.operators.joins import lookup_join, many_to_many_join, union_all
from basinflow.operators.outlines import drop_empty_outlines
from basinflow.operators.selection import basin_attributes, drop_null_basin_keys
from basinflow.settings import BASIN
from basinflow.storage import materialize

# Target number of edges per cell of an outline's grid, subject to these limits on cell size and count.
_EDGES_PER_BAND = 8
_MIN_CELL_DEGREES, _MAX_BAND_DEGREES = 1e-4, 0.25
_MAX_BANDS = 4096
_GRID_CELL_KEYS = ("cell_width", "cell_height", "row", "column")

# Cell size for joining basins to divisions, and rows per division bounding box (frame) for joining edges to scanlines.
_REGION_CELL_DEGREES = 4
_FRAME_ROWS = 1024
_FRAME_ROW_KEYS = ("division_id", "frame_row")
_SCANLINE_KEYS = ("division_id", "band", "line")
# An estimate has converged when this many standard errors are within the tolerance.
_STANDARD_ERROR_MULTIPLIER = 5
# Sampling density for a share equal to the tolerance: initial number of scanlines, and points along a scanline.
_LINES_PER_TOLERANCE = 8
_POINTS_PER_TOLERANCE = 128


def gauge_points(attributes: DataFrame) -> DataFrame:
    """Return the `x` (longitude) and `y` (latitude) of each basin's gauge, dropping gauges that lack either."""
    x = finite_or_null("gauge_lon").alias("x")
    y = finite_or_null("gauge_lat").alias("y")
    return basin_attributes(attributes).select(*BASIN, x, y).dropna()


def _with_bounding_box(outlines: DataFrame) -> DataFrame:
    """Add bounding box columns, dropping outlines that are empty or have a degenerate box."""
    with_bbox = drop_empty_outlines(outlines).withColumns(bounds())
    return with_bbox.where("(max_x - min_x) * (max_y - min_y) BETWEEN 1e-300 AND 1e300")


def _cell_index_sql(coordinate: str, cell_size: str | float) -> str:
    """Return SQL for a coordinate's grid cell index. Coordinates are clamped to [-360, 360]."""
    return f"floor(greatest(least({coordinate}, 360), -360) / {cell_size})"


def _explode_cell_range(low: str, high: str, cell_size: str | float) -> Column:
    """Generate one row per grid cell from coordinate `low` to `high`, inclusive."""
    return expr(
        f"explode(sequence({_cell_index_sql(low, cell_size)}, {_cell_index_sql(high, cell_size)}))"
    )


def _ceil_power_of_four_sql(size: str) -> str:
    return f"pow(4, ceil(log(4, greatest({size}, {_MIN_CELL_DEGREES}))))"


def join_points_in_outlines(
    points: DataFrame,
    point_keys: Sequence[str],
    outlines: DataFrame,
    outline_keys: Sequence[str],
) -> DataFrame:
    """Join each outline to the points (`x`, `y`) it contains and return the keys of both.

    Uses ray casting: a point is inside if a ray cast due east crosses an odd number of edges. Each outline gets
    a grid with cells about as wide as the outline and short enough that only a few of its edges pass through
    each one. Edges and points are joined on those cells and the crossings are counted. This spreads dense clusters
    of small outlines over fine cells and compares each point with only a small part of a long ring.
    """
    edges = materialize(_explode_edges_by_cell(outlines, outline_keys), "edges")
    # Cell sizes are powers of four, so only a few dozen grids can be in use.
    cell_sizes = edges.selectExpr(
        "collect_set(struct(cell_width, cell_height))"
    ).scalar()
    indexed_points = (
        points.withColumn("grids", cell_sizes)
        .selectExpr(*point_keys, "x", "y", "inline(grids)")
        .selectExpr(
            "*",
            f"{_cell_index_sql('y', 'cell_height')} AS row",
            f"{_cell_index_sql('x', 'cell_width')} AS column",
        )
        .withColumn("point", xxhash64(*point_keys))
    )
    return (
        many_to_many_join(
            indexed_points, edges, _GRID_CELL_KEYS, spread_by=("point", outline_keys[0])
        )
        .where("x >= min_x AND south_y <= y AND y < north_y")
        .where(col("x") < edge_x_at("y"))
        .groupBy(*outline_keys, *point_keys)
        .count()
        .where("count % 2 = 1")
        .drop("count")
    )


def _explode_edges_by_cell(outlines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each edge to one row per cell of its outline's grid from which an eastward ray could cross it."""
    height = "(max_y - min_y)"
    band_height = f"least({height} * {_EDGES_PER_BAND} / size(flatten(rings)), {_MAX_BAND_DEGREES})"
    cell_sizes = {
        "cell_width": "max_x - min_x",
        "cell_height": f"greatest({band_height}, {height} / {_MAX_BANDS})",
    }
    return (
        _with_bounding_box(outlines)
        .withColumns(
            {
                name: expr(_ceil_power_of_four_sql(size))
                for name, size in cell_sizes.items()
            }
        )
        .select(*keys, "min_x", *cell_sizes, inline(upward_edges()))
        .withColumn("row", _explode_cell_range("south_y", "north_y", "cell_height"))
        .withColumn(
            "column",
            _explode_cell_range("min_x", "greatest(south_x, north_x)", "cell_width"),
        )
    )


def find_nested_gauges(outlines: DataFrame, attributes: DataFrame) -> DataFrame:
    """Pair each outline with the gauges of other basins inside it. Records of nested basins are not independent."""
    inner_keys = ("inner_country", "inner_station_id")
    gauges = gauge_points(attributes).toDF(*inner_keys, "x", "y")
    pairs = join_points_in_outlines(
        gauges, inner_keys, drop_null_basin_keys(outlines), ("feature_id", *BASIN)
    )
    return pairs.where("country <> inner_country OR station_id <> inner_station_id")


def count_gauges_per_division(divisions: DataFrame, attributes: DataFrame) -> DataFrame:
    """Count the gauges in each state or province, excluding holes (lakes) but including islands within them."""
    pairs = join_points_in_outlines(
        gauge_points(attributes), BASIN, divisions, ["division_id"]
    )
    counts = pairs.groupBy("division_id").agg(count("*").alias("n_gauges"))
    division_names = divisions.select("division_id", "country", "division_name")
    return division_names.join(counts, "division_id", "left").fillna({"n_gauges": 0})


def estimate_gauged_area_share(
    divisions: DataFrame, outlines: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Estimate the share of each division covered by at least one basin, or null if the division has no area.

    Each division is split into bands at the latitudes of its vertices, and horizontal scanlines are allocated to
    bands in proportion to their area, so none are spent on the sea between islands. Each scanline is jittered within
    its strip by a hash to avoid aliasing with regular shapes, and adjacent scanlines give the standard error. A
    division is resampled with eight times as many scanlines until five standard errors are within `tolerance`.
    """
    bbox_exprs = [f"{side} AS frame_{side}" for side in BOUNDS]
    division_shapes = _with_bounding_box(divisions).selectExpr(
        "division_id", "rings", *bbox_exprs
    )
    basins = _join_on_bbox_overlap(
        _with_bounding_box(outlines).select("feature_id", "rings", *BOUNDS),
        division_shapes.drop("rings"),
    )
    bands = materialize(_bands_with_area(division_shapes), "bands")
    n_pairs = _LINES_PER_TOLERANCE / tolerance / 2
    n_points = round(_POINTS_PER_TOLERANCE / tolerance)
    results = []
    while True:
        scanlines = _build_scanlines(
            division_shapes,
            bands.withColumn("n_pairs", ceil(col("area_share") * n_pairs)),
        )
        shares = materialize(
            _estimate_covered_shares(materialize(scanlines, "lines"), basins, n_points),
            "shares",
        )
        has_converged = col("variance") <= (tolerance / _STANDARD_ERROR_MULTIPLIER) ** 2
        results.append(shares.where(has_converged).drop("variance"))
        if shares.where(~has_converged).isEmpty():
            return divisions.select("division_id", "division_name").join(
                union_all(results), "division_id", "left"
            )
        bands = bands.join(shares.where(~has_converged), "division_id", "left_semi")
        n_pairs = 8 * n_pairs


def _bands_with_area(division_shapes: DataFrame) -> DataFrame:
    """Return each division's non-empty latitude bands, with a rough area share from two scanlines per band."""
    bands = (
        division_shapes.selectExpr(
            "* EXCEPT (rings)", "array_sort(array_distinct(flatten(rings).y)) AS ys"
        )
        .selectExpr(
            "* EXCEPT (ys)",
            "posexplode(arrays_zip(ys, slice(ys, 2, size(ys)))) AS (band, sides)",
        )
        .selectExpr(
            "* EXCEPT (sides)", "sides.ys AS south", "sides.`1` - sides.ys AS height"
        )
        .where("height > 0")
    )
    scanlines = _build_scanlines(division_shapes, bands.withColumn("n_pairs", lit(1)))
    areas = scanlines.groupBy("division_id", "band").agg(F.sum("area").alias("area"))
    share = col("area") / F.sum("area").over(Window.partitionBy("division_id"))
    return bands.join(
        areas.select("division_id", "band", share.alias("area_share")),
        ["division_id", "band"],
    )


def _build_scanlines(division_shapes: DataFrame, bands: DataFrame) -> DataFrame:
    """Build the scanlines that intersect each division, with sorted `crossings`, interior `width` and strip `area`."""
    scanlines = (
        bands.selectExpr(
            "*",
            "explode(sequence(0L, 2 * n_pairs - 1)) AS line",
            "height / (2 * n_pairs) AS strip",
        )
        .withColumn("y", expr(f"south + (line + {_jitter_sql('y')}) * strip"))
        .selectExpr(
            *_SCANLINE_KEYS, "strip", "y", f"{_frame_row_sql('y')} AS frame_row"
        )
    )
    return (
        _find_scanline_crossings(division_shapes, scanlines)
        .groupBy(*scanlines.columns)
        .agg(expr("sort_array(collect_list(x)) AS crossings"))
        .withColumn("width", expr(_length_west_of_sql("double('inf')")))
        # Smaller widths are floating-point error from coincident edges.
        .where(
            "width > 1e-14 * greatest(abs(array_min(crossings)), abs(array_max(crossings))) * size(crossings)"
        )
        .selectExpr("* EXCEPT (strip)", "strip * width AS area")
    )


def _estimate_covered_shares(
    scanlines: DataFrame, basins: DataFrame, n_points: int
) -> DataFrame:
    """Estimate each division's `gauged_share` and its `variance` from the scanlines.

    Each basin emits +1 where a scanline enters it and -1 where it exits. A running sum gives the coverage depth of
    each segment, so overlaps count once without computing polygon intersections. Events are snapped to `n_points`
    positions along the parts of the scanline inside the division and summed, which bounds the rows per scanline
    regardless of how many basins overlap it.
    """
    point_sql = f"floor(greatest(least({_length_west_of_sql('x')} / width, 1), 0) * {n_points} + {_jitter_sql('x')})"
    # Along a scanline, the crossings of a closed shape alternate between entry and exit.
    crossing_number = row_number().over(
        Window.partitionBy("line", "band", "division_id", "feature_id").orderBy("point")
    )
    sweep_window = Window.partitionBy(*reversed(_SCANLINE_KEYS)).orderBy("point")
    covered_segments = (
        _find_scanline_crossings(basins, scanlines)
        .selectExpr(*_SCANLINE_KEYS, "feature_id", "area", f"{point_sql} AS point")
        .withColumn("turn", 2 * (crossing_number % 2) - 1)
        .groupBy(*_SCANLINE_KEYS, "area", "point")
        .agg(F.sum("turn").alias("turn"))
        .withColumns(
            {
                "depth": F.sum("turn").over(sweep_window),
                "next_point": lead("point").over(sweep_window),
            }
        )
        .where("depth > 0")
        .selectExpr(
            *_SCANLINE_KEYS,
            f"area * (next_point - point) / {n_points} AS covered",
            "0D AS area",
        )
    )
    scanline_pairs = (
        union_all(
            [
                covered_segments,
                scanlines.selectExpr(*_SCANLINE_KEYS, "0D AS covered", "area"),
            ]
        )
        .groupBy("division_id", "band", expr("line div 2"))
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in ("covered", "area")),
            *(
                expr(f"sum(if(line % 2 = 0, {name}, -{name})) AS {name}_gap")
                for name in ("covered", "area")
            ),
        )
    )
    share = "least(sum(covered) / sum(area), 1)"
    sum_of_squares = f"""sum(covered_gap * covered_gap) - 2 * {share} * sum(covered_gap * area_gap)
                  + pow({share}, 2) * sum(area_gap * area_gap)"""
    return scanline_pairs.groupBy("division_id").agg(
        expr(f"{share} AS gauged_share"),
        expr(f"nanvl(({sum_of_squares}) / sum(area) / sum(area), 0D) AS variance"),
    )


def _jitter_sql(axis: str) -> str:
    """Return SQL for a pseudorandom number in [0, 1) that is deterministic for each scanline and axis."""
    return f"shiftrightunsigned(xxhash64('{axis}', {', '.join(_SCANLINE_KEYS)}), 11) / {2**53}D"


def _length_west_of_sql(x: str) -> str:
    """Return SQL for a scanline's interior length west of `x`: the alternating sum of its crossings, capped at `x`."""
    return (
        f"aggregate(crossings, 0D, (total, crossing) -> least(crossing, {x}) - total)"
    )


def _frame_row_sql(y: str) -> str:
    return f"floor(greatest(least(({y} - frame_min_y) / (frame_max_y - frame_min_y), 1), 0) * {_FRAME_ROWS})"


def _explode_boxes_by_cell(boxes: DataFrame, prefix: str = "") -> DataFrame:
    for axis in "xy":
        cells = _explode_cell_range(
            f"{prefix}min_{axis}", f"{prefix}max_{axis}", _REGION_CELL_DEGREES
        )
        boxes = boxes.withColumn(f"cell_{axis}", cells)
    return boxes


def _join_on_bbox_overlap(basins: DataFrame, division_boxes: DataFrame) -> DataFrame:
    """Join basins to divisions whose bounding boxes overlap theirs.

    Pairs are deduplicated by keeping only the match in the cell that contains the overlap's south-west corner.
    """
    pairs = lookup_join(
        _explode_boxes_by_cell(basins),
        _explode_boxes_by_cell(division_boxes, "frame_"),
        ["cell_x", "cell_y"],
        spread_by="min_x",
    )
    for axis in "xy":
        corner = f"greatest(min_{axis}, frame_min_{axis})"
        pairs = pairs.where(
            f"{corner} < least(max_{axis}, frame_max_{axis}) AND cell_{axis} = {_cell_index_sql(corner, _REGION_CELL_DEGREES)}"
        )
    return pairs


def _find_scanline_crossings(shapes: DataFrame, scanlines: DataFrame) -> DataFrame:
    """Return one row, with its `x`, per intersection of a shape's edge with a scanline of the matching division."""
    edges = (
        shapes.select("*", inline(upward_edges()))
        .drop("rings")
        .where("north_y > frame_min_y AND south_y < frame_max_y")
        .withColumn(
            "frame_row",
            expr(
                f"explode(sequence({_frame_row_sql('south_y')}, {_frame_row_sql('north_y')}))"
            ),
        )
    )
    candidates = many_to_many_join(
        edges, scanlines, _FRAME_ROW_KEYS, spread_by=("south_x", "line")
    )
    return candidates.where("south_y <= y AND y < north_y").withColumn(
        "x", edge_x_at("y")
    )
