"""Tests that jobs read, decode, list and store only the data they need. The corrupt files are synthetic."""

import io
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from basinflow.cli import main
from basinflow.plans import discovery
from basinflow.plans.conversion import convert_archive, read_rejections
from basinflow.plans.discovery import list_archive
from basinflow.plans.ingest import decode_basins, ingest_archive
from basinflow.plans.series_store import SeriesStore
from basinflow.settings import DAYMET, ERA5, Settings
from basinflow.sources import netcdf
from basinflow.sources.basin_csv import read_basin_csvs
from basinflow.sources.files import list_files
from basinflow.sources.netcdf_format import (
    HEADER_BYTES,
    MAX_READ_GAP_BYTES,
    read_timestamps,
    read_variables,
)
from tests.file_formats import netcdf_bytes, make_series_file
from tests.support import (
    at,
    configured,
    get_physical_plan,
    collect_sorted_rows,
    write_files,
)

HOURS = [at("2000-01-01") + timedelta(hours=hour) for hour in range(3000)]
DAYS = HOURS[:96:24]


class ReadTrackingFile(io.BytesIO):
    """In-memory file that records the size of every read."""

    def __init__(self, content):
        super().__init__(content)
        self.reads = []

    def read(self, size=-1):
        self.reads.append(len(content := super().read(size)))
        return content

    def open_input_file(self, _):
        return pa.PythonFile(self, "r")


def make_weather_file(timestamps, variable_names, n_hru=1, **options):
    values = np.arange(len(timestamps) * n_hru, dtype=float)
    return make_series_file(
        timestamps,
        {name: values + 0.25 * i for i, name in enumerate(variable_names)},
        n_hru,
        **options,
    )


def basin(name, weather_files=None):
    weather_files = weather_files or {
        "ERA5.nc": make_weather_file(HOURS[:48], ERA5.variables)
    }
    discharge = make_series_file(
        DAYS, {"q_obs": [1.0, None, 3.0, 4.0], "stage": [0.0] * 4}
    )
    files = {
        f"basin_data/{name}/forcing/lumped/{file_name}": content
        for file_name, content in weather_files.items()
    }
    return files | {
        f"basin_data/{name}/observations/{name}_daily_flow_observations.nc": discharge
    }


@pytest.mark.parametrize("cut_off", [0, 1])
def test_inventory_reads_only_header_and_detects_truncation(cut_off):
    content = make_weather_file(HOURS, ERA5.variables)
    file = ReadTrackingFile(content[: len(content) - cut_off])
    (metadata,) = netcdf._read_file_metadata(file, "a.nc")
    assert file.reads == [HEADER_BYTES] and len(content) > 90 * HEADER_BYTES
    assert (
        metadata["reason"] == "cut off" if cut_off else len(metadata["variables"]) == 16
    )


def test_long_header_is_read_incrementally_in_few_reads():
    variables = {
        f"v{i}": (("time",), "d", [0.0] * 999, {"units": "m" * 99}) for i in range(200)
    }
    file = ReadTrackingFile(netcdf_bytes({"time": 999}, variables))
    assert len(read_variables(file.open_input_file(""))) == 200
    assert len(file.reads) <= 5 and sum(file.reads) < 70_000


@pytest.mark.parametrize(
    ("unlimited", "n_steps", "n_hru", "n_reads", "n_variables_read"),
    [
        (False, 3000, 1, 2, 1),
        (True, 3000, 1, 1, 15),
        (True, 5, MAX_READ_GAP_BYTES // 64, 10, 1),
    ],
    ids=["variables apart", "narrow records in one read", "wide records row by row"],
)
def test_read_ranges_depend_on_file_layout(
    unlimited, n_steps, n_hru, n_reads, n_variables_read
):
    file = ReadTrackingFile(
        make_weather_file(HOURS[:n_steps], ERA5.variables, n_hru, unlimited=unlimited)
    )
    variables = read_variables(file.open_input_file(""))
    assert read_timestamps(variables).tolist() == HOURS[:n_steps]
    np.testing.assert_array_equal(
        variables["t"].values(), np.arange(n_steps * n_hru) + 1.5
    )
    assert (len(file.reads[1:]), sum(file.reads[1:])) == (
        n_reads,
        8 * n_steps * (1 + n_variables_read * n_hru),
    )
    np.testing.assert_array_equal(
        variables["t"].values(slice(2, 4)), np.arange(2 * n_hru, 4 * n_hru) + 1.5
    )


def test_large_file_is_split_across_tasks_and_yields_all_rows_or_none(spark, tmp_path):
    invalid_last_timestamp = {
        "time": (
            ("time",),
            "d",
            [*range(2999), 1e30],
            {"units": "hours since 2000-01-01"},
        )
    }
    files = {
        "records.nc": make_weather_file(HOURS, ["t", "u"], 2),
        "fixed.nc": make_weather_file(HOURS, ["t", "u"], unlimited=False),
        "small.nc": make_weather_file(DAYS, ["t"]),
        "cut.nc": make_weather_file(HOURS, ["t", "u"], unlimited=False)[:-1],
        "late.nc": netcdf_bytes({"time": 3000}, invalid_last_timestamp),
    }
    root = write_files(tmp_path, files)
    listing_df = list_files(spark, root)
    unsplit_df = netcdf.decode_listed_files(listing_df, root, lit(["T"]))
    with configured(spark, {netcdf.PART_BYTES_OPTION: 10_000}):
        split_df = netcdf.decode_listed_files(listing_df, root, lit(["T"]))
    values = collect_sorted_rows(netcdf.unit_values(split_df, "file_path"))
    assert (
        values == collect_sorted_rows(netcdf.unit_values(unsplit_df, "file_path"))
        and len(values) == 9004
    )
    assert collect_sorted_rows(netcdf.get_unreadable_files(split_df)) == [
        ("cut.nc", "cut off"),
        ("late.nc", "time out of range"),
    ]
    assert (
        split_df.where("file_path = 'records.nc'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_conversion_prunes_variables_without_changing_rows_or_rejections(
    spark, tmp_path
):
    weather_files = {
        "ERA5.nc": make_weather_file(HOURS[:48], ERA5.variables),
        "daymet.nc": make_weather_file(DAYS, ["tmax", "tmin", "u"]),
    }
    files = basin("USA_01", weather_files) | basin(
        "USA_02", {"ERA5.nc": make_weather_file(HOURS[:48], ["v"])}
    )
    files |= basin("USA_03", {"ERA5.nc": make_weather_file(HOURS[:48], ["v"], n_hru=2)})
    files |= basin(
        "USA_04",
        {"ERA5.nc": make_weather_file(HOURS[:48], ["u", "v"], unlimited=False)[:-1]},
    )
    archive = write_files(tmp_path / "archive", files)
    pruned_settings = Settings(
        sources=(ERA5, DAYMET), inputs=("u", "tmax"), summed=(), extremes={}
    )

    decoded_df = spark.read.parquet(
        *decode_basins(
            list_files(spark, archive), archive, pruned_settings
        ).failures.inputFiles()
    )
    variables_df = decoded_df.selectExpr(
        "file_name", "explode(concat(by_unit.variable, by_time.variable))"
    )
    assert collect_sorted_rows(variables_df.where("station_id = '01'")) == [
        ("ERA5.nc", "u"),
        ("USA_01_daily_flow_observations.nc", "q_obs"),
        ("daymet.nc", "tmax"),
    ]

    timestamps_df = decode_basins(
        list_files(spark, archive), archive, pruned_settings.without_weather_columns()
    ).forcing[DAYMET]
    assert collect_sorted_rows(timestamps_df) == [
        ("USA", "01", "daymet.nc", 0, ts) for ts in DAYS
    ]

    def run_conversion(settings, output_dir):
        written_df = convert_archive(spark, archive, output_dir, settings).where(
            "status = 'written'"
        )
        daily_df = read_basin_csvs(
            written_df, output_dir, pruned_settings.value_columns
        )
        return collect_sorted_rows(daily_df), collect_sorted_rows(
            read_rejections(spark, output_dir), "station_id", "reason"
        )

    rows, rejections = run_conversion(pruned_settings, f"{tmp_path}/narrow")
    assert (rows, rejections) == run_conversion(
        Settings(sources=pruned_settings.sources), f"{tmp_path}/wide"
    )
    assert len(rows) == 6 and rejections == [
        ("03", "several_hru"),
        ("04", "ERA5.nc: cut off"),
    ]


def test_lists_only_directories_of_requested_basins(spark, tmp_path, monkeypatch):
    files = {
        f"basin_data/{name}/deep/file": b"x"
        for name in ("USA_01", "CAN_01", "MEX_01", "USA_02", "MEX_02")
    }
    archive = write_files(
        tmp_path, files | {"basin_data/USA_03": b"no folder", "outside/file": b""}
    )
    basin_keys = [
        (None, "01"),
        ("USA", "01"),
        ("MEX", "02"),
        (None, "03"),
        ("USA", "02/../../outside"),
        ("USA", None),
    ]
    basins_df = spark.createDataFrame(basin_keys, "country string, station_id string")

    def list_basin_dirs(*args):
        return [
            path.split("/")[1]
            for (path,) in collect_sorted_rows(
                list_archive(spark, archive, *args), "file_path"
            )
        ]

    assert list_basin_dirs(basins_df, None) == ["CAN_01", "MEX_01", "MEX_02", "USA_01"]
    monkeypatch.delattr(discovery, "list_files")
    assert list_basin_dirs(basins_df) == ["CAN_01", "MEX_02", "USA_01"]
    assert list_basin_dirs(basins_df.dropna(), None) == ["MEX_02", "USA_01"]


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """Create an archive whose forcing file names sort in reverse chronological order within each basin."""
    files = {}
    for name in (
        f"{country}_{i:02d}" for country in ("USA", "CAN", "MEX") for i in range(12)
    ):
        weather_files = {
            "ERA5_a.nc": make_weather_file(HOURS[2:4], ["t", "u"]),
            "ERA5_b.nc": make_weather_file(HOURS[:3], ["t", "T"]),
        }
        files |= basin(name, weather_files)
    return write_files(
        tmp_path_factory.mktemp("archive"),
        files | basin("USA_bad", {"ERA5.nc": b"CDF"}),
    )


def count_unpruned_files(table_path, **filters):
    """Return the number of files whose min/max statistics may match the filters, and the total file count."""
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in Path(table_path).glob("*.parquet")
    ]
    column_stats = [
        {c["path_in_schema"]: c["statistics"] for c in group.to_dict()["columns"]}
        for group in row_groups
    ]
    return sum(
        all(stats[k]["min"] <= v <= stats[k]["max"] for k, v in filters.items())
        for stats in column_stats
    ), len(row_groups)


def test_single_basin_query_skips_most_files_of_ingested_table(
    spark, archive, tmp_path, as_if_large, capsys
):
    ingest_archive(spark, archive, str(tmp_path))
    for name in ("era5_forcing", "flow_observations"):
        n_read, n_files = count_unpruned_files(
            tmp_path / f"{name}.parquet", country="MEX", station_id="05"
        )
        assert n_files == 8 and n_read <= 3
        assert count_unpruned_files(tmp_path / f"{name}.parquet", country="CAN")[0] <= 4

    main(["series", str(tmp_path), "MEX_05", "ERA5", "u"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(",")[-1] for line in lines] == [
        "value",
        "",
        "",
        "",
        "0.25",
        "1.25",
    ]
    main(
        [
            "series",
            str(tmp_path),
            "MEX_05",
            "observations",
            "q_obs",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/saved"), "position", "value"
    ) == [(1, 1), (2, None), (3, 3), (4, 4)]
    with pytest.raises(SystemExit, match="no variable snow"):
        main(["series", str(tmp_path), "MEX_05", "ERA5", "snow"])


def test_series_store_uses_index_to_prune_files(
    spark, archive, tmp_path, as_if_large, capsys
):
    main(["store", archive, str(tmp_path), "--variables", "t", "q_obs"])
    assert capsys.readouterr().out == "series: 73\nunreadable files: 1\n"
    series_df = SeriesStore(spark, str(tmp_path)).series(
        "MEX", "05", "observations", "q_obs"
    )
    assert (
        len(series_df.inputFiles()) == 1
        and len(list(tmp_path.glob("samples/*.parquet"))) == 8
    )
    assert [(row.ts, row.hru, row.value) for row in series_df.collect()] == list(
        zip(DAYS, [None] * 4, [1, None, 3, 4])
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "EqualTo(station_id,05)" in get_physical_plan(series_df.select("*"))

    main(["series", str(tmp_path), "CAN_11", "ERA5", "t"])
    assert capsys.readouterr().out.splitlines() == [
        "ts,hru,value,file_name,time_index",
        "2000-01-01 00:00:00,0,0.0,ERA5_b.nc,0",
        "2000-01-01 01:00:00,0,1.0,ERA5_b.nc,1",
        "2000-01-01 02:00:00,0,0.0,ERA5_a.nc,0",
        "2000-01-01 02:00:00,0,2.0,ERA5_b.nc,2",
        "2000-01-01 03:00:00,0,1.0,ERA5_a.nc,1",
    ]
    for expected_error, args in {
        "no basin CAN_99": ["CAN_99", "ERA5", "t"],
        "no ERA5 u": ["CAN_11", "ERA5", "u"],
    }.items():
        with pytest.raises(SystemExit, match=expected_error):
            main(["series", str(tmp_path), *args])


def test_series_store_contains_only_requested_basins(
    spark, archive, tmp_path, monkeypatch
):
    monkeypatch.delattr(discovery, "list_files")
    write_files(
        tmp_path, {"basins.txt": "\ufeffMEX_01 \r\n\nMEX_01\n02\nUSA_none".encode()}
    )
    main(
        [
            "store",
            archive,
            f"{tmp_path}/store",
            "--variables",
            "u",
            "--basins",
            f"{tmp_path}/basins.txt",
        ]
    )
    index_df = SeriesStore(spark, f"{tmp_path}/store").index()
    assert collect_sorted_rows(index_df, "country", "station_id") == [
        ("CAN", "02"),
        ("MEX", "01"),
        ("USA", "02"),
    ]
    with pytest.raises(SystemExit, match="not a finished series store"):
        main(["series", str(tmp_path), "MEX_01", "ERA5", "u"])
