"""Tests for shapefile decoding. All corrupt files used here are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, size

from basinflow.functions.geometry import area_and_centroid, close_rings
from basinflow.operators.outlines import project_outlines
from basinflow.plans.ingest import ingest_shapefile, load_map_layer
from basinflow.queries.ingest import scan_outlines
from basinflow.sources.files import UnreadableFileError, list_files
from basinflow.sources.shapefiles import (
    BASIN_FIELDS,
    RECORDS_PER_SPLIT,
    classify_crs,
    read_outlines,
)
from basinflow.sources.tables import read_table
from tests.file_formats import dbf_bytes, shp_bytes
from tests.support import ring, collect_sorted_rows, table, write_data_set, write_files

TRIANGLE = [(0.1, 0.2), (0.0, 4.0), (4.0, 0.0), (0.1, 0.2)]
HOLE = [(1.0, 1.0), (2.0, 1.0), (1.0, 2.0)]
RECORD = {"Country": "USA", "Station_id": "00123"}
GEOGRAPHIC_WKT = (
    'GEOGCS["NAD83",DATUM["NAD83",SPHEROID["GRS_1980",6378137.0,298.257222101]],PRIMEM["Greenwich",0.0],'
    'UNIT["Degree",0.0174532925199433]]'
)
ALBERS_WKT = (
    f'PROJCS["Any name",{GEOGRAPHIC_WKT},PROJECTION["Albers"],PARAMETER["False_Easting",0.0],'
    'PARAMETER["Central_Meridian",-96.0],PARAMETER["Standard_Parallel_1",20.0],PARAMETER["Standard_Parallel_2",60.0],'
    'PARAMETER["Latitude_Of_Origin",40.0],UNIT["Meter",1.0]]'
)


def test_decodes_valid_shapefile_pairs_and_quarantines_invalid_ones(spark, tmp_path):
    valid_shp = shp_bytes([[TRIANGLE]])
    valid_dbf = dbf_bytes([RECORD])
    mixed_dbf = dbf_bytes(
        [RECORD, RECORD, {"Station_id": "  07é"}, RECORD], deleted=[2]
    )
    cases = {
        "mixed.v2": (
            shp_bytes([None, [TRIANGLE], [TRIANGLE, HOLE], []]),
            mixed_dbf,
            None,
        ),
        "none": (shp_bytes([]), dbf_bytes([]), None),
        "lone_shp": (valid_shp, None, "no .dbf file"),
        "lone_dbf": (None, valid_dbf, "no .shp file"),
        "short_shp": (valid_shp[:-1], valid_dbf, ".shp file cut off"),
        "short_dbf": (valid_shp, valid_dbf[:-2], ".dbf file cut off"),
        "empty": (b"", valid_dbf, "not a .shp file"),
        "foreign": (valid_shp, b"<html>" * 20, "not a .dbf file"),
        "lines": (shp_bytes([[TRIANGLE]], shape_type=3), valid_dbf, "not polygons"),
        "uneven": (valid_shp, dbf_bytes([RECORD] * 2), "1 shapes but 2 records"),
        "garbled": (
            valid_shp[:148] + b"\xff" * (len(valid_shp) - 148),
            valid_dbf,
            "damaged record",
        ),
    }
    files = [
        {
            "file_path": f"shapes/{stem}.{extension}",
            "file_bytes": content,
            "reason": reason,
        }
        for stem, (shp, dbf, reason) in cases.items()
        for extension, content in (("shp", shp), ("dbf", dbf))
        if content is not None
    ]
    vertices_df = scan_outlines(
        spark, write_data_set(tmp_path / "in", raw_files=files), f"{tmp_path}/out"
    )

    assert collect_sorted_rows(vertices_df) == [
        ("mixed.v2", 3, ring_no, vertex_no, None, "07é", *point)
        for ring_no, ring in enumerate([TRIANGLE, HOLE])
        for vertex_no, point in enumerate(ring)
    ]
    outlines_df = spark.read.parquet(f"{tmp_path}/out/outlines")
    assert collect_sorted_rows(
        outlines_df, "record_no", "station_id", size("rings")
    ) == [(3, "07é", 2), (4, "00123", 0)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/outlines_quarantine")
    assert collect_sorted_rows(quarantine_df) == sorted(
        (file["file_path"], file["reason"]) for file in files if file["reason"]
    )


def test_borders_round_trip_exactly_with_custom_fields(spark, data_dir, tmp_path):
    borders = pq.read_table(
        f"{data_dir}/border_outlines.parquet", columns=["division_name", "rings"]
    ).to_pylist()
    shapes = [
        [[(p["x"], p["y"]) for p in ring] for ring in border["rings"]]
        for border in borders
    ]
    records = [{"NAME": border["division_name"] or ""} for border in borders]
    files = {
        "states.shp": shp_bytes(shapes),
        "states.dbf": dbf_bytes(records, fields=[("NAME", 60)]),
    }
    root = write_files(tmp_path, files)
    assert len(borders) > RECORDS_PER_SPLIT

    outlines_df, quarantine_df = read_outlines(
        list_files(spark, root), root, {"division_name": "NAME"}
    )
    assert (
        outlines_df.orderBy("record_no")
        .select("division_name", "rings")
        .toArrow()
        .to_pylist()
        == borders
    )
    assert quarantine_df.isEmpty()


@pytest.mark.parametrize(
    ("prj", "declared"),
    [
        ("\ufeff" + GEOGRAPHIC_WKT, "geographic"),
        (ALBERS_WKT, "ESRI:102008"),
        (
            ALBERS_WKT.replace("Central_Meridian", "longitude_of_center").replace(
                ",", ", "
            ),
            "ESRI:102008",
        ),
        (ALBERS_WKT.replace("20.0", "29.5"), "other"),
        (ALBERS_WKT.replace('"Meter",1.0', '"Foot",0.3048'), "other"),
        (ALBERS_WKT.replace('"False_Easting",0.0', '"False_Easting",1000.0'), "other"),
        (ALBERS_WKT.replace('["Albers"]', '["Lambert_Conformal_Conic"]'), "other"),
        (GEOGRAPHIC_WKT.replace('"Greenwich",0.0', '"Paris",2.337'), "other"),
        ("", "other"),
    ],
    ids=range(9),
)
def test_crs_is_classified_by_parameters_not_name(prj, declared):
    assert classify_crs(prj) == declared


def test_projects_geographic_crs_preserves_albers_and_rejects_others(spark, tmp_path):
    shapefile = {
        "shp": shp_bytes([[[(-96.0, 40.0), (-96.0, 41.0)], []]]),
        "dbf": dbf_bytes([{"Station_id": " 07"}]),
    }
    files = {
        f"{stem}.{extension}": content
        for stem in "abcd"
        for extension, content in shapefile.items()
    }
    prj_files = {
        "b.prj": GEOGRAPHIC_WKT,
        "c.prj": ALBERS_WKT,
        "d.prj": ALBERS_WKT.replace("-96", "-90"),
    }
    root = write_files(
        tmp_path / "in", files | {path: wkt.encode() for path, wkt in prj_files.items()}
    )

    layer_df = load_map_layer(
        list_files(spark, root), root, {"name": "Station_id"}, f"{tmp_path}/layer"
    )
    assert collect_sorted_rows(
        layer_df.selectExpr(
            "stem",
            "declared",
            "name",
            "transform(rings, r -> size(r))",
            "rings[0][0].x",
        )
    ) == [
        ("a", "none", " 07", [3], 0),
        ("b", "geographic", " 07", [3], 0),
        ("c", "ESRI:102008", " 07", [3], -96),
    ]
    assert {
        path
        for path, _ in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/layer_*"))
    } == {"d.dbf", "d.prj", "d.shp"}
    with pytest.raises(UnreadableFileError, match="coordinate system"):
        ingest_shapefile(
            spark, f"{root}/d.shp", f"{tmp_path}/tables", "basin_outlines", BASIN_FIELDS
        )


def test_ingest_converts_albers_borders_to_degrees(spark, tmp_path):
    corners = [
        (-96.0, 40.0),
        (-141.0, 69.5),
        (172.5, 52.9),
        (-52.6, 47.5),
        (-87.0, 14.5),
        (-70.0, 83.0),
    ]
    (projected_ring,) = (
        project_outlines(table(spark, "border_outlines", [{"rings": [ring(*corners)]}]))
        .first()
        .rings
    )
    files = {
        "b.shp": shp_bytes([[projected_ring]]),
        "b.dbf": dbf_bytes([{}]),
        "b.prj": ALBERS_WKT.encode(),
    }
    ingest_shapefile(
        spark,
        f"{write_files(tmp_path, files)}/b.shp",
        str(tmp_path),
        "border_outlines",
        {},
    )
    (stored_ring,) = read_table(spark, str(tmp_path), "border_outlines").first().rings
    assert list(map(tuple, stored_ring)) == [
        pytest.approx(corner, abs=1e-7) for corner in corners
    ]


def test_sample_data_has_closed_clockwise_outlines(spark, data_dir, tmp_path):
    vertices_df = scan_outlines(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(
        vertices_df.selectExpr(
            "x BETWEEN -130 AND -60 AND y BETWEEN 20 AND 70"
        ).distinct()
    ) == [(True,)]
    outlines_df = spark.read.parquet(f"{tmp_path}/outlines")
    is_valid = (close_rings() == col("rings")) & (area_and_centroid().area > 0)
    assert collect_sorted_rows(outlines_df.select(is_valid).distinct()) == [(True,)]
