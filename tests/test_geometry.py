"""Test centroids, simplification and spatial joins against hand-computed and brute-force results."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from basinflow.operators import outlines, spatial
from basinflow.queries import maps
from tests.support import box, ring, collect_sorted_rows, table


def shapes(spark, *polygons, name="basin_outlines"):
    return table(spark, name, [{"rings": rings} for rings in polygons])


def read_outline_rings(data_dir, name, key_column):
    """Return the rings of each valid, non-empty outline as lists of (x, y), keyed by `key_column`."""
    rings_by_key = {}
    for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist():
        rings = row["rings"] or []
        points = [
            point
            for vertices in rings
            for point in ([None] if vertices is None else vertices)
        ]
        if points and all(
            p and None not in p.values() and not math.isnan(p["x"] + p["y"])
            for p in points
        ):
            rings_by_key[row[key_column]] = [
                [(p["x"], p["y"]) for p in vertices] for vertices in rings
            ]
    return rings_by_key


def contains_point(rings, x, y):
    inside = np.zeros(np.broadcast(x, y).shape, bool)
    for vertices in rings:
        for (x1, y1), (x2, y2) in zip(vertices, vertices[1:] + vertices[:1]):
            if y1 != y2:
                inside ^= ((y1 > y) != (y2 > y)) & (
                    x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                )
    return inside


def random_star_polygon(rng, x, y, radius, n_points):
    radii = [radius * rng.uniform(0.3, 1) for _ in range(n_points)]
    angles = [-2 * math.pi * step / n_points for step in range(n_points)]
    return [
        (x + r * math.cos(angle), y + r * math.sin(angle))
        for r, angle in zip(radii, angles)
    ]


def test_centroids_handle_holes_multipolygons_and_winding_order(spark):
    square = box(0, 0, 4, 4)
    hole = box(1, 1, 2, 2)[::-1]
    irregular = ring((0.1, 0.3), (0.2, 1.7), (1.9, 1.3), (2.3, 0.7), (1.1, 0.1))
    cases = [
        ([square], (16, 2, 2)),
        ([square, hole], (15, 61 / 30, 61 / 30)),
        ([hole, square[2:] + square[1:2]], (15, 61 / 30, 61 / 30)),
        ([box(0, 0, 1, 1), box(4, 0, 5, 3)], (4, 3.5, 1.25)),
        ([square[::-1]], (-16, 2, 2)),
        (
            [box(-120, 60, -120 + 2**-30, 60 + 2**-30)],
            (2**-60, -120 + 2**-31, 60 + 2**-31),
        ),
        ([irregular, irregular[::-1]], (0, None, None)),
        ([square, None], (None, None, None)),
    ]
    actual = outlines.with_centroid(shapes(spark, *(rings for rings, _ in cases)))
    for row, (_, expected) in zip(
        collect_sorted_rows(actual, "feature_id", "area_deg2", "lon", "lat"), cases
    ):
        assert list(row[1:]) == [
            value and pytest.approx(value, rel=1e-14, abs=0) for value in expected
        ]


def douglas_peucker(points, first, last):
    (ax, ay), (bx, by) = points[first], points[last]

    def distance_to_segment(x, y):
        length_sq = (bx - ax) ** 2 + (by - ay) ** 2
        fraction = (
            min(1, max(0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length_sq))
            if length_sq
            else 0
        )
        return math.hypot(x - ax - fraction * (bx - ax), y - ay - fraction * (by - ay))

    distances = {
        index: distance_to_segment(*points[index]) for index in range(first + 1, last)
    }
    max_distance = max(distances.values(), default=0)
    farthest = next(
        (
            index
            for index, distance in distances.items()
            if distance >= max_distance - 1e-12
        ),
        None,
    )
    if farthest is None or distances[farthest] <= 0.01:
        return {first, last}
    return douglas_peucker(points, first, farthest) | douglas_peucker(
        points, farthest, last
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_simplification_matches_recursive_douglas_peucker(request, spark, folder):
    folder = request.getfixturevalue(folder)
    expected = [
        (feature_id, ring_no, vertex_no, *points[vertex_no])
        for feature_id, rings in read_outline_rings(
            folder, "basin_outlines", "feature_id"
        ).items()
        for ring_no, points in enumerate(rings)
        if points
        for vertex_no in douglas_peucker(points, 0, len(points) - 1)
    ]
    assert collect_sorted_rows(maps.simplify_outlines(spark, folder)) == sorted(
        expected
    )


def test_simplification_breaks_ties_by_first_vertex_and_uses_segment_distance(spark):
    tied = ring((0, 0), (1, 0.011), (2, 0.011 + 1e-13), (30, 0))
    overshoot = ring((0, 0), (2, 0), (1, 0))
    simplified = outlines.simplify_outlines(shapes(spark, [tied, overshoot]))
    assert collect_sorted_rows(simplified, "ring_no", "vertex_no") == [
        (0, 0),
        (0, 1),
        (0, 3),
        (1, 0),
        (1, 1),
        (1, 2),
    ]


def test_point_in_polygon_join_matches_brute_force_across_scales(spark):
    rng = random.Random(0)
    sizes = [10 ** rng.uniform(-5, 2) for _ in range(80)] + [1e6]
    polygons = [
        [
            random_star_polygon(
                rng,
                rng.gauss(-96, size),
                rng.gauss(0, size),
                size,
                rng.choice([3, 9, 400]),
            )
            for _ in range(2)
        ]
        for size in sizes
    ]
    points = [
        (n, rng.gauss(-96, size), rng.gauss(0, size))
        for n, size in enumerate(sizes * 10)
    ]
    _, x, y = np.array(points).T
    expected = [
        (feature_id, int(n))
        for feature_id, rings in enumerate(polygons)
        for n in np.flatnonzero(contains_point(rings, x, y))
    ]

    actual = spatial.join_points_in_outlines(
        spark.createDataFrame(points, "n int, x double, y double"),
        ["n"],
        shapes(spark, *([ring(*vertices) for vertices in rings] for rings in polygons)),
        ["feature_id"],
    )
    assert len(expected) > 1000
    assert collect_sorted_rows(actual) == expected


def test_gauged_share_counts_overlaps_once_and_excludes_holes(spark):
    divisions = shapes(
        spark,
        [box(0, 0, 10, 10), box(0.5, 0.5, 2.5, 2.5)[::-1]],
        [box(10, 0, 20, 10)],
        [box(3, 3, 3.001, 3.001)],
        [box(50, 50, 51, 51)],
        [ring((0, 0), (5, 5), (0, 0))],
        None,
        name="border_outlines",
    )
    nested = [box(0, 0, 5, 5)]
    straddling = [box(8, -5, 14, 5)[:-1], box(11, 1, 13, 3)]
    basins = shapes(
        spark, nested, nested, [box(1, 1, 4, 4)], straddling, [box(0, 0, 9, 9), None]
    )
    shares = [
        share
        for *_, share in collect_sorted_rows(
            spatial.estimate_gauged_area_share(divisions, basins)
        )
    ]
    assert shares == pytest.approx(
        [(25 - 4 + 10) / 96, 0.16, 1, 0, None, None], abs=0.0005
    )


def test_gauged_share_handles_distant_islands_slivers_and_stripes(spark):
    stripes = [box(39, step / 2000, 42, (step + 0.2) / 2000) for step in range(2000)]
    cases = [
        ([box(0, 0, 1, 1), box(0, 20, 0.01, 20.01)], [box(0, 0, 1, 0.503)], 0.50295),
        ([box(10, 0, 11, 0.004), box(10, 20, 11, 20.004)], [box(9, -1, 12, 1)], 0.5),
        (
            [box(-170, 30, -169.9999, 31), box(170, 30, 170.0003, 31)],
            [box(-171, 29, -169, 32)],
            0.25,
        ),
        ([ring((20, 0), (22, 2), (20, 2), (22, 0))], [box(19, -1, 23, 0.5)], 0.375),
        ([box(40, 0, 41, 1)], stripes, 0.2),
        ([ring((50, 0), (50.1, 0.1), (50.3, 0.3))], [box(49, -1, 51, 1)], None),
    ]
    divisions, basins, expected = zip(*cases)
    actual = spatial.estimate_gauged_area_share(
        shapes(spark, *divisions, name="border_outlines"), shapes(spark, *basins)
    )
    assert tuple(share for *_, share in collect_sorted_rows(actual)) == pytest.approx(
        expected, abs=0.002
    )


def test_gauged_share_matches_grid_estimate_on_sample_data(spark, data_dir):
    basins = [
        (rings, np.concatenate(rings))
        for rings in read_outline_rings(
            data_dir, "basin_outlines", "feature_id"
        ).values()
    ]
    shares = dict(
        collect_sorted_rows(
            maps.gauged_area_share(spark, data_dir), "division_id", "gauged_share"
        )
    )
    for division_id, rings in read_outline_rings(
        data_dir, "border_outlines", "division_id"
    ).items():
        bbox_min = np.concatenate(rings).min(axis=0)
        bbox_max = np.concatenate(rings).max(axis=0)
        x, y = np.ogrid[
            bbox_min[0] : bbox_max[0] : 500j, bbox_min[1] : bbox_max[1] : 500j
        ]
        inside = contains_point(rings, x, y)
        gauged = np.zeros((500, 500), bool)
        for basin, vertices in basins:
            if (vertices.max(axis=0) > bbox_min).all() and (
                vertices.min(axis=0) < bbox_max
            ).all():
                gauged |= contains_point(basin, x, y)
        assert shares[division_id] == pytest.approx(gauged[inside].mean(), abs=0.0005)
    assert max(shares.values()) > 0.02
