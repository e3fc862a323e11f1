"""Per-outline geometry operations: CRS assignment, projection, measurement and simplification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, when

from basinflow.functions.geometry import area_and_centroid, close_rings, is_empty
from basinflow.functions.projection import NORTH_AMERICA_ALBERS, Albers
from basinflow.operators.joins import lookup_join
from basinflow.operators.selection import basin_attributes
from basinflow.settings import BASIN

NAD83 = "EPSG:4269"
# Accepted range for the ratio of outline area to reported area.
PLAUSIBLE_AREA_RATIO = (0.8, 1.25)
# Vertex distances within this tolerance are treated as ties.
_DISTANCE_TIE_TOLERANCE = 1e-12


def drop_empty_outlines(outlines: DataFrame) -> DataFrame:
    return outlines.where(~is_empty())


def assign_crs(shapes: DataFrame, crs: str) -> DataFrame:
    """Label shapes with a coordinate system, whatever label they had. No point moves."""
    return shapes.withColumn("crs", lit(crs))


def project_outlines(
    outlines: DataFrame, projection: Albers = NORTH_AMERICA_ALBERS
) -> DataFrame:
    """Project non-empty outlines from longitude and latitude to metres. No datum shift is applied."""
    return assign_crs(
        drop_empty_outlines(outlines).withColumn("rings", projection.rings("rings")),
        projection.crs,
    )


def explode_rings(outlines: DataFrame, *keep_cols: str) -> DataFrame:
    return outlines.selectExpr(*keep_cols, "posexplode(rings) AS (ring_no, ring)")


def explode_vertices(outlines: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode outlines into one row per stored vertex, with its 0-based `ring_no` and `vertex_no`."""
    return (
        explode_rings(outlines, *keep_cols)
        .selectExpr(*keep_cols, "ring_no", "posexplode(ring) AS (vertex_no, vertex)")
        .select(*keep_cols, "ring_no", "vertex_no", "vertex.x", "vertex.y")
    )


def project_vertices(
    outlines: DataFrame, *keep_cols: str, projection: Albers = NORTH_AMERICA_ALBERS
) -> DataFrame:
    """Project the vertices of non-empty outlines to metres, returning one row per vertex."""
    point = projection.point(col("x"), col("y"))
    vertices = explode_vertices(drop_empty_outlines(outlines), *keep_cols).withColumn(
        "point", point
    )
    return assign_crs(
        vertices.select(*keep_cols, "ring_no", "vertex_no", "point.x", "point.y"),
        projection.crs,
    )


def with_centroid(outlines: DataFrame) -> DataFrame:
    """Add the planar `area_deg2` and centroid (`lon`, `lat`), which are null for an empty outline."""
    measured = outlines.withColumn("_shape", when(~is_empty(), area_and_centroid()))
    return measured.selectExpr(
        "*", "_shape.area AS area_deg2", "_shape.x AS lon", "_shape.y AS lat"
    ).drop("_shape")


def boundary_lines(outlines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each ring of the non-empty outlines, including holes, as a closed `line`."""
    rings = explode_rings(
        drop_empty_outlines(outlines).withColumn("rings", close_rings()), *keep_cols
    )
    return rings.where("size(ring) > 0").withColumnRenamed("ring", "line")


def check_areas(outlines: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compare each non-empty outline's area in the equal-area projection with its basin's reported area."""
    measured = project_outlines(outlines).select(
        "feature_id",
        *BASIN,
        (F.abs(area_and_centroid().area) / 1e6).alias("outline_km2"),
    )
    reported = basin_attributes(attributes).selectExpr(
        *BASIN, "area_km2 AS reported_km2"
    )
    return (
        lookup_join(measured, reported, BASIN, "left", spread_by="feature_id")
        .select("feature_id", *BASIN, "outline_km2", "reported_km2")
        .withColumn(
            "ratio", expr("if(reported_km2 > 0, outline_km2 / reported_km2, NULL)")
        )
        .withColumn("suspect", ~col("ratio").between(*PLAUSIBLE_AREA_RATIO))
    )


def simplify_outlines(
    outlines: DataFrame, *keep_cols: str, tolerance: float = 0.01
) -> DataFrame:
    """Simplify each ring with Douglas-Peucker, returning the retained vertices with their original indices."""

    @arrow_udf("array<int>")
    def get_retained_indices(rings: pa.Array) -> pa.Array:
        return _douglas_peucker_indices(rings, tolerance)

    return (
        explode_rings(drop_empty_outlines(outlines), *keep_cols)
        .withColumn("vertex_no", explode(get_retained_indices("ring")))
        .selectExpr(
            *keep_cols,
            "ring_no",
            "vertex_no",
            "ring[vertex_no].x AS x",
            "ring[vertex_no].y AS y",
        )
    )


def _douglas_peucker_indices(rings: pa.ListArray, tolerance: float) -> pa.ListArray:
    """Return the vertex indices to keep per ring. Each pass splits all pending segments at their farthest vertex."""
    offsets = rings.offsets.to_numpy() - rings.offsets[0].as_py()
    x, y = (axis.to_numpy() for axis in rings.flatten().flatten())
    points = x + 1j * y
    non_empty = offsets[:-1] < offsets[1:]
    first = offsets[:-1][non_empty]
    last = offsets[1:][non_empty] - 1
    keep_mask = np.zeros(len(points), bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        farthest, distance = _find_farthest_vertices(points, first, last)
        split = distance > tolerance
        keep_mask[farthest[split]] = True
        first = np.append(first[split], farthest[split])
        last = np.append(farthest[split], last[split])
    flat_indices = np.flatnonzero(keep_mask)
    new_offsets = np.searchsorted(flat_indices, offsets)
    vertex_indices = flat_indices - np.repeat(offsets[:-1], np.diff(new_offsets))
    return pa.ListArray.from_arrays(
        new_offsets.astype(np.int32), vertex_indices.astype(np.int32)
    )


def _find_farthest_vertices(
    points: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the interior vertex farthest from each segment. Ties go to the lowest index."""
    sizes = last - first - 1
    starts = np.cumsum(sizes) - sizes
    segment_idx = np.repeat(np.arange(len(first)), sizes)
    interior_idx = np.arange(sizes.sum()) + (first + 1 - starts)[segment_idx]
    segment = (points[last] - points[first])[segment_idx]
    offset = points[interior_idx] - points[first][segment_idx]
    length_squared = np.where(segment == 0, 1.0, (segment * segment.conj()).real)
    fraction = np.clip((offset * segment.conj()).real / length_squared, 0, 1)
    distance = np.nan_to_num(np.abs(offset - fraction * segment))
    tied = np.flatnonzero(
        distance
        >= np.maximum.reduceat(distance, starts)[segment_idx] - _DISTANCE_TIE_TOLERANCE
    )
    farthest = tied[np.searchsorted(tied, starts)]
    return interior_idx[farthest], distance[farthest]
