"""Planar geometry on polygons stored as `array<array<struct<x, y>>>`, an array of rings.

Exterior rings are clockwise and holes are counterclockwise. Each function operates row by row, without a shuffle,
and takes the name of the column that holds the rings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from basinflow.functions.columns import quoted

RINGS_TYPE = "array<array<struct<x: double, y: double>>>"
BOUNDS = ("min_x", "min_y", "max_x", "max_y")

# A net area this small relative to the sum of the absolute triangle areas is treated as rounding error.
_CANCELLATION_TOLERANCE = 1e-12


def is_empty(rings: str = "rings") -> Column:
    """Check whether a polygon has no vertices, or has a null ring, a null vertex or a missing coordinate."""
    # `flatten` returns null if any ring is null; `array_contains` returns null if nothing matches and an element is null.
    vertices = f"flatten({quoted(rings)})"
    has_nan = " OR ".join(
        f"array_contains({vertices}.{axis}, double('NaN'))" for axis in "xy"
    )
    return expr(f"coalesce(array_size({vertices}) = 0 OR {has_nan}, true)")


def close_rings(rings: str = "rings") -> Column:
    """Close each open ring by appending its first vertex."""
    return expr(
        f"""
        transform({quoted(rings)}, ring ->
            if(get(ring, 0) <=> try_element_at(ring, -1), ring, concat(ring, slice(ring, 1, 1))))"""
    )


def vertex_count(rings: str = "rings") -> Column:
    return expr(f"bigint(array_size(flatten({quoted(rings)})))")


def bounds(rings: str = "rings") -> dict[str, Column]:
    """Return a polygon's four bounding box columns, for use with `withColumns`."""
    return {
        f"{bound}_{axis}": expr(f"array_{bound}(flatten({quoted(rings)}).{axis})")
        for bound in ("min", "max")
        for axis in "xy"
    }


def line_length(line: str) -> Column:
    """Return the length of a polyline stored as an array of vertices."""
    line = quoted(line)
    return expr(f"""
        aggregate(
            transform({line}, (p, i) -> if(i = 0, 0D, hypot(p.x - {line}[i - 1].x, p.y - {line}[i - 1].y))),
            0D, (total, step) -> total + step)""")


def area_and_centroid(rings: str = "rings") -> Column:
    """Return a struct of the signed `area` and the centroid's `x` and `y`. The centroid is null if the area is zero.

    Each ring is fan-triangulated from its first vertex. This implicitly closes open rings, subtracts holes,
    and avoids precision loss for small basins far from the origin.
    """
    return expr(f"""
        aggregate(
            flatten(transform(filter({quoted(rings)}, ring -> size(ring) > 2), ring ->
                zip_with(slice(ring, 2, size(ring) - 2), slice(ring, 3, size(ring) - 2), (a, b) -> struct(
                    ((b.x - ring[0].x) * (a.y - ring[0].y) - (a.x - ring[0].x) * (b.y - ring[0].y)) / 2
                        AS area,
                    (ring[0].x + a.x + b.x) / 3 AS x,
                    (ring[0].y + a.y + b.y) / 3 AS y)))),
            struct(0D AS area, 0D AS gross, 0D AS x, 0D AS y),
            (total, triangle) -> struct(
                total.area + triangle.area AS area,
                total.gross + abs(triangle.area) AS gross,
                total.x + triangle.area * triangle.x AS x,
                total.y + triangle.area * triangle.y AS y),
            total -> if(
                abs(total.area) > {_CANCELLATION_TOLERANCE} * total.gross,
                struct(total.area AS area, total.x / total.area AS x, total.y / total.area AS y),
                struct(0D AS area, double(NULL) AS x, double(NULL) AS y)))""")


def upward_edges(rings: str = "rings") -> Column:
    """Return the non-horizontal edges as structs of `south_x`, `south_y`, `north_x` and `north_y`.

    Open rings are closed. Orienting all edges south to north gives adjacent polygons identical results on a shared edge.
    """
    edge_template = (
        "struct({0}.x AS south_x, {0}.y AS south_y, {1}.x AS north_x, {1}.y AS north_y)"
    )
    return expr(f"""
        flatten(transform(filter({quoted(rings)}, ring -> size(ring) > 1), ring -> filter(
            zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)), (a, b) ->
                if(a.y < b.y, {edge_template.format("a", "b")}, {edge_template.format("b", "a")})),
            edge -> edge.south_y < edge.north_y)))""")


def edge_x_at(y: str) -> Column:
    """Interpolate x at the latitude in column `y`, along the upward edge given by the row's four endpoint columns."""
    return expr(
        f"south_x + ({quoted(y)} - south_y) * (north_x - south_x) / (north_y - south_y)"
    )
