"""Tests for directory trees, CSV I/O and scratch storage."""

import csv
import io
import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import expr

from basinflow.plans.reports import quarantine_out_of_range_samples
from basinflow.queries import coverage, hydrology, ingest, maps, quality
from basinflow.sources.files import list_files, unpack_files
from basinflow.sources.text_files import copy_csv, read_flagged_lists
from basinflow.storage import materialize, scratch_root, write_table
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    table,
    write_data_set,
    write_files,
    require_incremental_writes,
)

HEADER = b"Country,Station_id,Station_name,Station_lat,Station_lon"


def read_csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_lists_all_unpacked_files_including_empty_and_hidden(spark, tmp_path):
    files = {
        "top.txt": b"1",
        "a/empty.nc": b"",
        "a/b/.hidden": b"123",
        "a/b/c/d/50% é.gz": b"12",
    }
    root = f"{tmp_path}/new folder"
    raw_files = table(
        spark,
        "raw_files",
        [{"file_path": path, "file_bytes": content} for path, content in files.items()],
    )
    sizes = sorted((path, len(content)) for path, content in files.items())
    assert collect_sorted_rows(unpack_files(raw_files, root)) == sizes
    assert (
        collect_sorted_rows(list_files(spark, root), "file_path", "size_bytes") == sizes
    )
    assert list_files(spark, f"{tmp_path}/absent").isEmpty()
    with pytest.raises(FileExistsError):
        unpack_files(raw_files, root)


@pytest.mark.parametrize("path", ["../outside", "/outside"])
def test_unpack_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(PythonException, match="not a plain relative path"):
        unpack_files(
            table(spark, "raw_files", [{"file_path": path, "file_bytes": b""}]),
            f"{tmp_path}/inside",
        )
    assert not (tmp_path / "outside").exists()


def test_malformed_metadata_records_are_quarantined(spark, tmp_path):
    # The malformed records are synthetic test data.
    valid = [
        b'USA,001,"a, ""b""\r\nc",1.5,-2',
        b"CAN,, blank \\,,",
        b'#,02,"",+.5,"3."',
        b"",
        b"CAN,, blank \\,,",
    ]
    malformed = [
        b"USA,03,short",
        b"USA,04,long,1,2,",
        b"USA,05,word,north,2",
        b"USA,06,x,NaN,2",
        b"USA,07,x,1,2d",
    ]
    files = {
        "metadata/crlf é.csv": b"\r\n".join([HEADER, *valid, *malformed, b""]),
        "metadata/lf.csv": b"\n".join([HEADER, *malformed, *valid]),
        "metadata/bare.csv": HEADER,
        "metadata/empty.csv": b"",
        "metadata/notes.txt": HEADER + b"\nUSA,08,x,1,2",
    }
    input_dir = write_data_set(
        tmp_path / "in",
        raw_files=[{"file_path": p, "file_bytes": b} for p, b in files.items()],
    )
    stations = ingest.scan_csv_table(spark, input_dir, f"{tmp_path}/out")

    sparse_record = ("CAN", None, " blank \\", None, None)
    records = [
        ("#", "02", None, 0.5, 3),
        sparse_record,
        sparse_record,
        ("USA", "001", 'a, "b"\r\nc', 1.5, -2),
    ]
    paths = list(files)[:2]
    assert collect_sorted_rows(stations) == [
        (path, *record) for path in paths for record in records
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/out/stations_quarantine")
    assert collect_sorted_rows(quarantine) == [
        (path, text.decode()) for path in paths for text in malformed
    ]


def test_reads_metadata_files_with_hidden_or_special_names(spark, tmp_path):
    paths = sorted(
        f"metadata/{name}.csv" for name in ("a", "_b", ".c", "%5Fb", "d:e+f", "[g]")
    )
    files = [
        {"file_path": path, "file_bytes": HEADER + b"\nUSA,01,x,1,2"} for path in paths
    ]
    stations = ingest.scan_csv_table(spark, write_data_set(tmp_path, raw_files=files))
    assert collect_sorted_rows(stations, "file_path") == [(path,) for path in paths]


def test_writes_sorted_usable_basin_list_per_country(spark, tmp_path):
    records = [
        b"USA,10,x,1,2",
        b"USA,02",
        b"USA,",
        b'"USA"," 3","a\r\nb",north,2,3',
        b"CAN,02,",
        b"USA,10",
        b"USA,04",
    ]
    input_dir = write_data_set(
        tmp_path / "in",
        raw_files=[
            {
                "file_path": "metadata/a.csv",
                "file_bytes": b"\r\n".join([HEADER, *records, b"FRA,05", b""]),
            }
        ],
        exclusion_register=[
            {
                "country": "CAN",
                "station_id": "04",
                "reason": "no discharge values AVAILABLE",
            }
        ],
    )
    lines = ingest.usable_basin_lists(
        spark, input_dir, f"{tmp_path}/out", ["USA", "CAN", "MEX"]
    )
    assert collect_sorted_rows(lines, "line", "position") == [
        ("CAN_02", 1),
        ("USA_ 3", 1),
        ("USA_02", 2),
        ("USA_10", 3),
    ]
    written = {path.name: path.read_text() for path in tmp_path.glob("out/*.txt")}
    assert written == {
        "allow_USA.txt": "USA_ 3\nUSA_02\nUSA_10\n",
        "allow_CAN.txt": "CAN_02\n",
        "allow_MEX.txt": "",
    }


def test_sample_metadata_parsing_matches_csv_module(spark, data_dir):
    actual = ingest.scan_csv_table(spark, data_dir).toArrow()
    expected = []
    for file in pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist():
        if file["file_path"].startswith("metadata/"):
            for record in list(
                csv.reader(io.StringIO(file["file_bytes"].decode(), newline=""))
            )[1:]:
                if len(record) == 5 and all(
                    re.fullmatch(r"(-?[\d.]+)?", field) for field in record[3:]
                ):
                    fields = [text or None for text in record[:3]] + [
                        float(n) if n else None for n in record[3:]
                    ]
                    expected.append(
                        dict(zip(actual.column_names, [file["file_path"], *fields]))
                    )
    assert_same_table(actual, pa.Table.from_pylist(expected, actual.schema))


def test_copy_csv_preserves_header_and_values_verbatim(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in.csv": b'Station id,area.km2,note\r\n007,1.500,n/a\r\n1e3,NaN," a,""b"" "\r\n'
        },
    )
    copy_csv(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out")
    (output_path,) = (tmp_path / "out").glob("*.csv")
    assert read_csv_rows(output_path) == read_csv_rows(tmp_path / "in.csv")


def test_coverage_report_is_single_sorted_file_named_by_basin_count(
    spark, awkward_dir, tmp_path
):
    report = collect_sorted_rows(
        coverage.coverage_report(spark, awkward_dir, str(tmp_path))
    )
    header, *records = read_csv_rows(tmp_path / f"coverage_{len(report)}_basins.csv")
    assert (
        ",".join(header)
        == "Country,Station_id,Start_date,End_date,Total_years,Start_decade,End_decade"
    )
    assert records == [list(map(str, row)) for row in report]
    assert all(
        Path(tmp_path, f"{row[0]}_4sources", f"{row[1]}.csv").exists() for row in report
    )


def test_worst_basins_are_written_as_flagged_list(spark, data_dir, tmp_path):
    ranked = hydrology.worst_basins_by_nse(spark, data_dir, str(tmp_path))
    ranking_rows = collect_sorted_rows(
        ranked.where("position <= 20"),
        "position",
        "country",
        "station_id",
        "fail_count",
    )
    header, *records = read_csv_rows(*tmp_path.glob("ranking/*.csv"))
    assert header == ["country", "basin", "count"] and records == [
        list(map(str, row[1:])) for row in ranking_rows
    ]
    flagged_rows = collect_sorted_rows(
        ranked.where("map_position <= 20"), "map_position", "station_id", "fail_count"
    )
    (path,) = tmp_path.glob("*.csv")
    assert read_csv_rows(path) == [
        ["basin", "count"],
        *([station, str(count)] for _, station, count in flagged_rows),
    ]
    assert collect_sorted_rows(read_flagged_lists(spark, str(tmp_path))) == sorted(
        (path.stem, *row[1:]) for row in flagged_rows
    )


def test_range_check_writes_samples_incrementally(spark, tmp_path):
    sample = table(spark, "era5_forcing", [{"ts": datetime(2000, 1, 1)}])
    samples = sample.withColumn(
        "t", expr("explode(flatten(array_repeat(array(290D, 0D), 25000)))")
    )
    violations = quarantine_out_of_range_samples(
        require_incremental_writes(samples, tmp_path, 2), f"{tmp_path}/screened"
    )
    assert (
        violations.count()
        == spark.read.parquet(f"{tmp_path}/screened/verdict=clean").count()
        == 25_000
    )


def test_every_checked_sample_is_either_clean_or_quarantined(spark, data_dir, tmp_path):
    violations = quality.forcing_range_check(spark, data_dir, str(tmp_path))
    clean, quarantine = (
        spark.read.parquet(f"{tmp_path}/era5_forcing/verdict={v}")
        for v in ("clean", "quarantine")
    )
    checked = spark.read.parquet(f"{data_dir}/era5_forcing.parquet").where(
        "NOT contains(file_name, '.tmp')"
    )
    assert_same_table(clean.union(quarantine).toArrow(), checked.toArrow())
    key_columns = violations.columns[:5]
    assert (
        set(collect_sorted_rows(quarantine, *key_columns))
        == set(collect_sorted_rows(violations, *key_columns))
        != set()
    )


@pytest.mark.parametrize(
    ("query", "crs", "first_x", "in_metres"),
    [
        (maps.coverage_map_layer, "ESRI:102008", "rings[0][0].x", True),
        (maps.country_map_layer, "ESRI:102008", "rings[0][0].x", True),
        (maps.flagged_outline_layer, "EPSG:4269", "get(get(rings, 0), 0).x", False),
        (maps.outline_boundary, "EPSG:4269", "line[0].x", False),
    ],
)
def test_layers_are_written_with_geometry_and_crs(
    spark, data_dir, tmp_path, query, crs, first_x, in_metres
):
    n_rows = query(spark, data_dir, str(tmp_path)).count()
    layer = spark.read.parquet(f"{tmp_path}/*")
    summary = layer.selectExpr(
        "count(*)", "collect_set(crs)", f"max(abs({first_x})) > 180"
    ).first()
    assert tuple(summary) == (n_rows, [crs], in_metres)


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    write_table(spark.range(1), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(2), f"{tmp_path}/table")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(1), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))
