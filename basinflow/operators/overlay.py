"""Exact intersection areas between two layers of outlines, computed as a join and a sum without polygon clipping.

An outline's interior follows the even-odd rule. Along a horizontal scanline, its edges therefore alternate between a
western `side` (-1) and an eastern one (+1). The overlap length of two outlines on that scanline is the sum, over all
pairs with one edge from each, of the product of their sides and the smaller of their x coordinates. Integrating over
the y range that two edges share gives that pair's contribution to the intersection area.

Shapes are joined on grid cells, and edges on the division's horizontal bands (`row`), so distant ones are never
compared. Holes, islands, unclosed rings, either winding order and intersecting rings are all supported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    inline,
    monotonically_increasing_id,
)

from basinflow.functions.geometry import BOUNDS, bounds, upward_edges
from basinflow.operators.joins import lookup_join, many_to_many_join
from basinflow.operators.outlines import drop_empty_outlines
from basinflow.storage import materialize

# Outlines smaller than this area, in square metres, are excluded.
MIN_AREA = 1.0

_EDGE = ("south_x", "south_y", "north_x", "north_y", "side")
# In metres: grid cell size, maximum absolute coordinate, and rounding tolerance for edge crossings.
_CELL, _REACH, _HAIR = 250_000, 50_000_000, 1e-6
_EDGES_PER_ROW = 4
_PIECES_AT_ONCE = 2**20
# An intersection area this small relative to the sum of its absolute terms is floating-point cancellation error.
_CANCELLATION = 1e-12


def compute_area_shares(basins: DataFrame, divisions: DataFrame) -> DataFrame:
    """Return each overlapping basin-division pair, with the intersection's `share` of the basin's area.

    Both tables must have `rings` in metres in the same equal-area projection, with straight edges between vertices.
    Other columns are passed through and must have distinct names. Duplicate rows and overlapping divisions are handled
    independently. Outlines that are empty, out of bounds or smaller than `MIN_AREA` are dropped.
    """
    basins = materialize(_prepare_shapes(basins), "basin-edges")
    divisions = materialize(_prepare_shapes(divisions), "division-edges")
    divisions = divisions.selectExpr(
        "shape AS division",
        "edges",
        "given AS given_division",
        *(f"{name} AS frame_{name}" for name in BOUNDS),
        f"(max_y - min_y) / ceil(size(edges) / {_EDGES_PER_ROW}) AS row_height",
    )
    pairs = _join_on_bbox_overlap(
        basins.drop("given"), divisions.drop("edges", "given_division")
    )
    division_edges = _explode_edges_by_row(divisions).selectExpr(
        "division", "row", *(f"{name} AS its_{name}" for name in _EDGE)
    )
    overlaps = (
        many_to_many_join(
            _explode_edges_by_row(pairs),
            division_edges,
            ["division", "row"],
            spread_by=("shape", "its_south_x"),
        )
        .transform(_compute_area_terms)
        .groupBy("shape", "division", "area")
        .agg(expr("sum(term) AS common"), expr("sum(abs(term)) AS gross"))
        .where(f"common > {_CANCELLATION} * gross")
        .selectExpr("shape", "division", "least(common / area, 1) AS share")
    )
    basin_shares = overlaps.join(basins, "shape").selectExpr(
        "division AS _division", "shape AS _shape", "given.*", "share"
    )
    division_attributes = divisions.selectExpr(
        "division AS _division", "given_division.*"
    )
    shares = lookup_join(
        basin_shares, division_attributes, ["_division"], spread_by="_shape"
    )
    return shares.selectExpr("* EXCEPT (_division, _shape, share)", "share")


def _prepare_shapes(outlines: DataFrame) -> DataFrame:
    """Compute each outline's ID (`shape`), bounds, signed `edges` and area, packing its other columns into `given`."""

    @arrow_udf(f"array<struct<{', '.join(f'{name}: double' for name in _EDGE)}>>")
    def assign_sides(shapes: pa.Array) -> pa.Array:
        edges = np.column_stack(
            [np.asarray(column) for column in shapes.flatten().flatten()]
        )
        signed_edges = list(
            map(
                _assign_edge_sides,
                np.split(edges, np.cumsum(shapes.value_lengths())[:-1]),
            )
        )
        offsets = np.cumsum([0, *map(len, signed_edges)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(np.vstack(signed_edges).T), _EDGE)
        )

    in_bounds = " AND ".join(f"abs({name}) < {_REACH}" for name in BOUNDS)
    trapezoid_area = "edge.side * ((edge.south_x + edge.north_x) / 2 - min_x) * (edge.north_y - edge.south_y)"
    return (
        drop_empty_outlines(outlines)
        .selectExpr("struct(* EXCEPT (rings)) AS given", "rings")
        .withColumns(bounds())
        .where(in_bounds)
        .select("given", *BOUNDS, assign_sides(upward_edges()).alias("edges"))
        .withColumn("shape", monotonically_increasing_id())
        .withColumn(
            "area",
            expr(f"aggregate(edges, 0D, (total, edge) -> total + {trapezoid_area})"),
        )
        .where(col("area") >= MIN_AREA)
    )


def _join_on_bbox_overlap(basins: DataFrame, division_boxes: DataFrame) -> DataFrame:
    """Grid join on bounding box overlap, emitting each pair once, in the cell of the overlap's south-west corner."""

    def explode_grid_cells(boxes: DataFrame, prefix: str) -> DataFrame:
        for axis in "xy":
            first, last = (
                f"floor({prefix}{bound}_{axis} / {_CELL})" for bound in ("min", "max")
            )
            boxes = boxes.withColumn(
                f"cell_{axis}", expr(f"explode(sequence({first}, {last}))")
            )
        return boxes

    cells = explode_grid_cells(basins, ""), explode_grid_cells(division_boxes, "frame_")
    pairs = many_to_many_join(
        *cells, ["cell_x", "cell_y"], spread_by=("shape", "division")
    )
    for axis in "xy":
        overlap_min = f"greatest(min_{axis}, frame_min_{axis})"
        overlap_max = f"least(max_{axis}, frame_max_{axis})"
        pairs = pairs.where(
            f"{overlap_min} < {overlap_max} AND cell_{axis} = floor({overlap_min} / {_CELL})"
        )
    return pairs


def _row_index_sql(y: str) -> str:
    return f"floor((least(greatest({y}, frame_min_y), frame_max_y) - frame_min_y) / row_height)"


def _explode_edges_by_row(shapes: DataFrame) -> DataFrame:
    """Emit each edge once per horizontal band (`row`) that it spans in the division's bounding box."""
    edges = (
        shapes.select("*", inline("edges"))
        .drop("edges")
        .where("north_y > frame_min_y AND south_y < frame_max_y")
    )
    return edges.withColumn(
        "row",
        expr(
            f"explode(sequence({_row_index_sql('south_y')}, {_row_index_sql('north_y')}))"
        ),
    )


def _compute_area_terms(meetings: DataFrame) -> DataFrame:
    """Compute the area `term` for each edge pair with overlapping y ranges, in their first shared band only.

    Division edges entirely west of the basin are skipped, since their terms would sum to zero.
    """

    def interpolate_x_sql(y: str, prefix: str) -> str:
        slope = (
            f"({prefix}north_x - {prefix}south_x) / ({prefix}north_y - {prefix}south_y)"
        )
        return f"({prefix}south_x - min_x + ({y} - {prefix}south_y) * {slope})"

    # Mean horizontal distance between the edges. If they cross, the region between them is two triangles.
    mean_gap = """if(gap_low * gap_high >= 0, abs(gap_low + gap_high) / 2,
                  (gap_low * gap_low + gap_high * gap_high) / abs(gap_low - gap_high) / 2)"""
    endpoints = [
        (y, interpolate_x_sql(y, ""), interpolate_x_sql(y, "its_"))
        for y in ("low", "high")
    ]
    return (
        meetings.selectExpr(
            "*",
            "greatest(south_y, its_south_y) AS low",
            "least(north_y, its_north_y) AS high",
        )
        .where(
            f"low < high AND row = {_row_index_sql('low')} AND greatest(its_south_x, its_north_x) > min_x"
        )
        .selectExpr(
            "*",
            *(
                f"{basin_x} - {division_x} AS gap_{y}"
                for y, basin_x, division_x in endpoints
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{basin_x} + {division_x} AS sum_{y}"
                for y, basin_x, division_x in endpoints
            ),
        )
        .withColumn(
            "term",
            expr(
                f"side * its_side * (high - low) * ((sum_low + sum_high) / 4 - {mean_gap} / 2)"
            ),
        )
    )


def _interpolate_x(edges: np.ndarray, y: np.ndarray) -> np.ndarray:
    south_x, south_y, north_x, north_y = edges.T
    return np.where(
        y == north_y,
        north_x,
        south_x + (y - south_y) / (north_y - south_y) * (north_x - south_x),
    )


def _clip_edges(
    edges: np.ndarray, south: np.ndarray | float, north: np.ndarray | float
) -> np.ndarray:
    """Clip edges to the y range from `south` to `north`, dropping those outside it."""
    low = np.maximum(edges[:, 1], south)
    high = np.minimum(edges[:, 3], north)
    return np.column_stack(
        [_interpolate_x(edges, low), low, _interpolate_x(edges, high), high]
    )[low < high]


def _assign_edge_sides(
    edges: np.ndarray, crossings: np.ndarray = np.empty(0)
) -> np.ndarray:
    """Assign a side to each upward edge of one outline, splitting edges wherever the side changes.

    The outline is split into bands at the y coordinates of its vertices and known `crossings`, and each band's edges
    are sorted from west to east. Two edges that swap order within a band indicate another crossing.
    """
    if not len(edges):
        return np.empty((0, len(_EDGE)))
    levels = np.union1d(edges[:, 1::2], crossings)
    start, end = np.searchsorted(levels, edges[:, 1::2]).T
    counts = end - start
    if counts.sum() > _PIECES_AT_ONCE and len(levels) > 2:
        mid_y = levels[len(levels) // 2]
        return np.vstack(
            [
                _assign_edge_sides(_clip_edges(edges, -np.inf, mid_y)),
                _assign_edge_sides(_clip_edges(edges, mid_y, np.inf)),
            ]
        )
    edge_idx = np.repeat(np.arange(len(edges)), counts)
    band = np.arange(len(edge_idx)) + (end - counts.cumsum())[edge_idx]
    south, north = (
        _interpolate_x(edges[edge_idx], levels[band + step]) for step in (0, 1)
    )
    order = np.lexsort((south + north, band))

    gap_south = np.diff(south[order])
    gap_north = np.diff(north[order])
    pair_band = band[order][1:]
    swapped = (np.diff(band[order]) == 0) & (np.minimum(gap_south, gap_north) < -_HAIR)
    new_crossings = (
        levels[pair_band[swapped]]
        + np.diff(levels)[pair_band[swapped]]
        * gap_south[swapped]
        / (gap_south - gap_north)[swapped]
    )
    if np.setdiff1d(new_crossings, levels).size:
        return _assign_edge_sides(edges, np.append(crossings, new_crossings))

    sides = np.empty(len(order))
    sides[order] = np.arange(len(order)) % 2 * 2 - 1
    starts = np.flatnonzero(
        (np.diff(edge_idx, prepend=-1) != 0) | (np.diff(sides, prepend=0) != 0)
    )
    low = levels[band[starts]]
    high = levels[band[np.append(starts[1:], len(edge_idx)) - 1] + 1]
    return np.column_stack(
        [_clip_edges(edges[edge_idx[starts]], low, high), sides[starts]]
    )
