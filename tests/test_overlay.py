"""Tests for polygon intersection areas against hand-computed values and a scanline approximation."""

import random

import numpy as np
import pytest

from basinflow.cli import main
from basinflow.functions.geometry import RINGS_TYPE
from basinflow.operators import overlay
from basinflow.operators.outlines import project_outlines
from basinflow.operators.overlay import compute_area_shares
from tests.file_formats import dbf_bytes, shp_bytes
from tests.support import (
    NAN,
    box,
    ring,
    collect_sorted_rows,
    table,
    write_data_set,
    write_files,
)
from tests.test_shapefiles import ALBERS_WKT


def shares_of(spark, basins, divisions):
    dfs = (
        spark.createDataFrame(list(shapes.items()), f"{key} string, rings {RINGS_TYPE}")
        for key, shapes in {"shape": basins, "division": divisions}.items()
    )
    return {
        (basin, division): share
        for basin, division, share in compute_area_shares(*dfs).collect()
    }


def stretches(rings, ys):
    """Return the start and end x of the polygon's interior intervals per scanline, padded with empty intervals."""
    edges = [
        (a["x"], a["y"], b["x"], b["y"])
        for points in rings
        for a, b in zip(points, points[1:] + points[:1])
    ]
    x0, y0, x1, y1 = (
        np.array([edge for edge in edges if edge[1] != edge[3]]).reshape(-1, 4).T
    )
    y = ys[:, None]
    xs = np.sort(
        np.where((y0 <= y) != (y1 <= y), x0 + (y - y0) / (y1 - y0) * (x1 - x0), 1e9),
        axis=1,
    )
    xs = xs[:, : (xs < 1e9).sum(axis=1).max()]
    return xs[:, ::2], xs[:, 1::2]


def scanline_area_share(basin, division, n_lines=4000):
    vertex_ys = [point["y"] for points in basin for point in points]
    ys = min(vertex_ys) + (np.arange(n_lines) + 0.5) / n_lines * np.ptp(vertex_ys)
    (west, east), (division_west, division_east) = stretches(basin, ys), stretches(
        division, ys
    )
    overlap = np.minimum(east[:, :, None], division_east[:, None]) - np.maximum(
        west[:, :, None], division_west[:, None]
    )
    return (
        overlap.clip(0).sum() / (east - west).sum()
        if (east - west).sum() * np.ptp(vertex_ys) >= n_lines
        else 0
    )


def test_area_shares_match_hand_computed_values(spark):
    divisions = {
        "west": [box(0, 0, 10, 10), box(2, 2, 4, 4)],
        "east": [box(10, 0, 20, 10)[::-1]],
        "wedge": [ring((10, 10), (20, 10), (20, 0))],
        "none": [],
    }
    basins = {
        "across": [box(7, 0, 11, 2)],
        "in the lake": [box(2, 2, 3, 3)],
        "around the lake": [box(1, 1, 5, 5)[:-1]],
        "bow tie": [ring((8, 0), (12, 4), (12, 0), (8, 4))],
        "crossing rings": [box(6, 0, 10, 2), box(8, 1, 12, 3)],
        "island at sea": [box(5, 5, 6, 6), box(900_000, 900_000, 900_003, 900_001)],
        "diagonal": [box(14, 4, 16, 6)],
        "tiny": [box(5, 5, 5.5, 5.5)],
        "twice the same ring": [box(5, 5, 8, 8)] * 2,
        "flat": [ring((0, 1), (9, 1))],
        "broken": [ring((0, 0), (NAN, 5), (5, 5))],
        "off the map": [box(0, 0, float("inf"), 5)],
        "null": None,
    }
    expected = {
        ("across", "west"): 0.75,
        ("across", "east"): 0.25,
        ("around the lake", "west"): 0.75,
        ("bow tie", "west"): 0.5,
        ("bow tie", "east"): 0.5,
        ("crossing rings", "west"): 8 / 12,
        ("crossing rings", "east"): 4 / 12,
        ("island at sea", "west"): 0.25,
        ("diagonal", "east"): 1,
        ("diagonal", "wedge"): 0.5,
    }
    assert shares_of(spark, basins, divisions) == pytest.approx(expected, abs=1e-9)


def random_rings(rng, size):
    x = rng.uniform(-4e5, 4e5)
    y = rng.uniform(-4e5, 4e5)
    vertex_counts = [rng.randint(3, 12) for _ in range(rng.randint(1, 3))]
    return [
        ring(*((x + rng.uniform(0, size), y + rng.uniform(0, size)) for _ in range(n)))
        for n in vertex_counts
    ]


def test_self_intersecting_polygons_match_scanline_with_large_data_plans(
    spark, as_if_large
):
    rng = random.Random(3)
    basins, divisions = (
        {str(n): random_rings(rng, size) for n in range(count)}
        for count, size in ((60, 2e5), (6, 6e5))
    )
    shares = shares_of(spark, basins, divisions)
    assert len(shares) > 30
    for basin, division in (
        (basin, division) for basin in basins for division in divisions
    ):
        expected = scanline_area_share(basins[basin], divisions[division])
        assert shares.get((basin, division), 0) == pytest.approx(expected, abs=1e-4)


def test_batching_preserves_area_of_complex_polygon(monkeypatch):
    vertices = np.random.default_rng(0).uniform(0, 1000, (60, 2))
    endpoints = np.stack([vertices, np.roll(vertices, 1, axis=0)], axis=1)
    edges = np.where(
        endpoints[:, :1, 1:] < endpoints[:, 1:, 1:], endpoints, endpoints[:, ::-1]
    ).reshape(-1, 4)

    def compute_area():
        south_x, south_y, north_x, north_y, side = overlay._assign_edge_sides(edges).T
        return (side * (south_x + north_x) / 2 * (north_y - south_y)).sum()

    unbatched_area = compute_area()
    monkeypatch.setattr(overlay, "_PIECES_AT_ONCE", 200)
    assert compute_area() == pytest.approx(unbatched_area) and unbatched_area > 0


def test_cli_accepts_geographic_and_projected_borders(spark, tmp_path):
    tables_dir = write_data_set(
        tmp_path / "tables", basin_outlines=[{"rings": [box(-97, 40, -95, 41)]}]
    )
    geographic_rings = [box(-96, 30, -80, 50)]
    projected_rings = (
        project_outlines(table(spark, "border_outlines", [{"rings": geographic_rings}]))
        .first()
        .rings
    )
    dbf_content = dbf_bytes([{"NAME": "Eastland"}], fields=[("NAME", 20)])
    files = {
        "a.shp": shp_bytes([[[(p["x"], p["y"]) for p in geographic_rings[0]]]]),
        "a.dbf": dbf_content,
    }
    for stem, prj in {
        "map/b": ALBERS_WKT,
        "c": ALBERS_WKT.replace("-96", "-90"),
    }.items():
        files |= {
            f"{stem}.shp": shp_bytes([projected_rings]),
            f"{stem}.dbf": dbf_content,
            f"{stem}.prj": prj.encode(),
        }
    write_files(tmp_path, files)

    for borders in ("a.shp", "map"):
        main(
            ["shares", tables_dir, f"{tmp_path}/{borders}", f"{tmp_path}/{borders}.out"]
        )
        shares_df = spark.read.parquet(f"{tmp_path}/{borders}.out")
        assert collect_sorted_rows(
            shares_df, "station_id", "division_name", "share"
        ) == [("01", "Eastland", pytest.approx(0.5))]
    with pytest.raises(SystemExit, match="coordinate system"):
        main(["shares", tables_dir, f"{tmp_path}/c.shp", f"{tmp_path}/refused"])
