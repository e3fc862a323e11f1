"""Test that conversions and refreshes list only the directories they need. All files are synthetic."""

import os

import pytest
from pyarrow import fs

from basinflow.plans import conversion, discovery
from basinflow.plans.conversion import (
    ConversionInputs,
    convert_archive,
    list_converted,
    refresh_outputs,
)
from basinflow.plans.discovery import find_basins
from basinflow.sources import files
from basinflow.sources.files import list_files, list_folders
from basinflow.sources.tables import SCHEMAS
from tests.support import collect_sorted_rows, write_files
from tests.test_pruned_reads import HOURS, basin, make_weather_file

STATUS_COLUMNS = ("country", "station_id", "status", "n_rows")


@pytest.fixture
def archive(tmp_path):
    """Build an archive: USA 01 is converted, 02 excluded, 03 both, 04 valid, 05 corrupt, 06 empty, 09 output only."""
    contents = {"basin_data/USA_07": b"no folder", "basin_data/notes/USA_08/file": b"x"}
    for name in ("USA_01", "USA_02", "USA_03", "USA_04", "MEX_04"):
        contents |= basin(name, {"ERA5.nc": make_weather_file(HOURS[:48], ["t"])})
    contents |= basin("USA_05", {"ERA5.nc": b"CDF"})
    contents |= {
        f"output/USA_4sources/{station}.csv": b"date\n"
        for station in ("01", "03", "09")
    }
    root = write_files(tmp_path / "archive", contents)
    os.makedirs(f"{root}/basin_data/USA_06/forcing")
    return root


@pytest.fixture
def register(spark):
    exclusions = [
        ("USA", station, "dv", "No discharge values available")
        for station in ("02", "03", "09")
    ]
    return spark.createDataFrame(exclusions, SCHEMAS["exclusion_register"])


@pytest.fixture
def listed(monkeypatch):
    """Record the directories a conversion passes to each `list_folders` call. Listing the whole archive fails."""
    calls = []

    def spy_list_folders(folders, root):
        calls.append([path for (path,) in collect_sorted_rows(folders, "file_path")])
        return list_folders(folders, root)

    monkeypatch.setattr(conversion, "list_folders", spy_list_folders)
    monkeypatch.delattr(conversion, "list_files")
    monkeypatch.delattr(discovery, "list_files")
    return calls


def test_basins_are_discovered_from_directories_only(
    spark, archive, tmp_path, monkeypatch
):
    basin_keys = [
        (None, "04"),
        ("USA", "04"),
        ("USA", "07"),
        ("CAN", "01"),
        ("USA", "06"),
        ("USA", "01/.."),
        (None, None),
    ]
    basins = spark.createDataFrame(basin_keys, "country string, station_id string")
    assert collect_sorted_rows(find_basins(spark, archive)) == [
        ("MEX", "04"),
        *(("USA", f"0{n}") for n in range(1, 7)),
    ]
    assert collect_sorted_rows(find_basins(spark, archive, basins, None)) == [
        ("MEX", "04"),
        ("USA", "04"),
        ("USA", "06"),
    ]
    assert collect_sorted_rows(find_basins(spark, f"{tmp_path}/nowhere")) == []
    monkeypatch.delattr(discovery, "list_subfolders")
    assert collect_sorted_rows(find_basins(spark, archive, basins)) == [
        ("USA", "04"),
        ("USA", "06"),
    ]


def test_mounted_and_unmounted_filesystems_list_same_subfolders(archive):
    mounted_fs = fs.SubTreeFileSystem(archive, fs.LocalFileSystem())
    parent, name = os.path.split(archive)
    unmounted_fs = fs.SubTreeFileSystem(
        name, fs.SubTreeFileSystem(parent, fs.LocalFileSystem())
    )
    mounted_paths, unmounted_paths = (
        {row["file_path"] for row in files._list_subfolders(filesystem, "basin_data")}
        for filesystem in (mounted_fs, unmounted_fs)
    )
    assert mounted_paths == unmounted_paths and len(mounted_paths) == 8


def test_resumed_conversion_lists_only_pending_basins(
    spark, archive, register, tmp_path, listed
):
    existing_files = {
        f"USA_4sources/{station}.csv": b"date\n" for station in ("01", "03")
    }
    output, baseline_output = (
        write_files(tmp_path / name, existing_files) for name in ("output", "other")
    )
    statuses = collect_sorted_rows(
        convert_archive(spark, archive, output, register=register), *STATUS_COLUMNS
    )
    assert [row[2] for row in statuses] == [
        "kept",
        "skipped",
        "obsolete",
        "written",
        "rejected",
    ]
    assert listed == [["basin_data/USA_04", "basin_data/USA_05", "basin_data/USA_06"]]

    baseline = convert_archive(
        spark,
        archive,
        baseline_output,
        register=register,
        listing=list_files(spark, archive),
    )
    assert collect_sorted_rows(baseline, *STATUS_COLUMNS) == statuses


def test_refresh_lists_only_converted_basins(spark, archive, register, listed):
    output = f"{archive}/output"
    os.utime(f"{output}/USA_4sources/01.csv", (0, 0))
    inputs = ConversionInputs.of_archive(
        spark, archive, register, list_converted(spark, archive, output)
    )
    report, _ = refresh_outputs(inputs, output)
    assert collect_sorted_rows(report, "station_id", "action") == [
        ("01", "rebuild"),
        ("03", "remove"),
        ("09", "remove"),
    ]

    list_converted(
        spark,
        archive,
        output,
        basins=spark.createDataFrame([("03",), ("04",)], "station_id string"),
    )
    assert listed == [
        ["basin_data/USA_01", "basin_data/USA_03", "output"],
        ["basin_data/USA_03"],
    ]
