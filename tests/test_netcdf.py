"""Tests for NetCDF decoding. All corrupt files here are synthetic."""

import random
import re
import sys
from collections import Counter, defaultdict
from contextlib import nullcontext
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basinflow.queries import conversion, conversion_sql, ingest, updates
from basinflow.settings import BASIN, DISCHARGE_FLAGS, ERA5, SOURCES
from basinflow.sources import netcdf
from basinflow.sources.files import UnreadableFileError
from basinflow.sources.netcdf_format import read_timestamps, read_variables
from basinflow.streaming.arrivals import IngestStore
from tests.file_formats import netcdf_bytes, read_netcdf, make_series_file
from tests.support import (
    NAN,
    assert_same_table,
    at,
    collect_sorted_rows,
    run_sql,
    table,
    write_data_set,
)

START = at("1950-01-01")
HOURS = [START + timedelta(hours=hour) for hour in range(3)]
HDF5_SIGNATURE = b"\x89HDF\r\n\x1a\n"


def make_packed_file(**options):
    packing = {"scale_factor": 0.5, "add_offset": 10.0, "_FillValue": -9}
    variables = {
        "time": (
            ("time",),
            "i",
            [0, 1, 1],
            {"units": "hours since 1950-01-01 06:00:00"},
        ),
        "latitude": (("hru",), "d", [45.0, 46.0], {}),
        "time_bnds": (("time", "bounds"), "d", [0.0] * 6, {}),
        "flag": (("time",), "b", [0, 1, -1], {"_FillValue": -1}),
        "T_1.5m": (("time", "hru"), "h", [1, 2, -9, 4, 5, 6], packing),
        "mtpr": (
            ("time", "hru"),
            "f",
            [0.25, 1e20, NAN, 0, 0, 0],
            {"_FillValue": 1e20},
        ),
    }
    return netcdf_bytes({"time": 3, "hru": 2, "bounds": 2}, variables, **options)


def make_time_only_file(offsets, units, kind="d", **attributes):
    time = (("time",), kind, offsets, {"units": units, **attributes})
    return netcdf_bytes({"time": len(offsets)}, {"time": time}, unlimited=True)


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("unlimited", [False, True])
def test_applies_fill_value_scale_and_offset_in_every_layout(version, unlimited):
    variables = read_variables(make_packed_file(version=version, unlimited=unlimited))
    assert read_timestamps(variables).tolist() == [
        at("1950-01-01 06:00"),
        *[at("1950-01-01 07:00")] * 2,
    ]
    np.testing.assert_array_equal(
        variables["T_1.5m"].values(), [10.5, 11, NAN, 12, 12.5, 13]
    )
    np.testing.assert_array_equal(variables["mtpr"].values(), [0.25, NAN, NAN, 0, 0, 0])
    np.testing.assert_array_equal(variables["flag"].values(), [0, 1, NAN])


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (
            make_time_only_file(
                [45000 + 1 / 24, -0.5], "days since 1900-01-01 00:00:00"
            ),
            ["2023-03-17 01:00", "1899-12-31 12:00"],
        ),
        (
            make_time_only_file([1.0000006], "seconds since 2000-01-01 00:00:59"),
            ["2000-01-01 00:01:00.000001"],
        ),
        (
            make_time_only_file([1, 2, 3], "minutes since 1980-1-1", kind="h"),
            [f"1980-01-01 00:0{m}" for m in "123"],
        ),
        (
            make_time_only_file(
                [2, -1], "hours since 1980-01-01T00:00:00Z", _FillValue=-1
            ),
            ["1980-01-01 02:00", None],
        ),
        (make_time_only_file([], "days since 1980-01-01 00:00:00"), []),
    ],
    ids=["days", "seconds", "lone unpadded variable", "missing time", "no steps"],
)
def test_decodes_timestamps_using_time_units(content, expected):
    assert read_timestamps(read_variables(content)).tolist() == [
        text and at(text) for text in expected
    ]


@pytest.mark.parametrize(
    ("reason", "content"),
    {
        "empty": b"",
        "not NetCDF": b"<html>Not found</html>",
        "NetCDF-4": HDF5_SIGNATURE + bytes(99),
        "no time": netcdf_bytes({"hru": 1}, {"latitude": (("hru",), "d", [45.0], {})}),
        "units": make_time_only_file([1], "moons since 1980-01-01"),
        "calendar": make_time_only_file(
            [1], "days since 1980-01-01", calendar="360_day"
        ),
        "out of range": make_time_only_file([9.97e36], "days since 1980-01-01"),
    }.items(),
    ids=lambda value: value if isinstance(value, str) else "file",
)
def test_unreadable_file_raises_with_reason(reason, content):
    with pytest.raises(UnreadableFileError, match=reason):
        read_timestamps(read_variables(content))


@pytest.mark.parametrize("unlimited", [False, True])
def test_file_truncated_at_any_offset_is_unreadable(unlimited):
    content = make_packed_file(unlimited=unlimited)
    for length in range(len(content)):
        with pytest.raises(UnreadableFileError):
            read_variables(content[:length])


def test_randomly_corrupted_files_do_not_fail_job(spark):
    rng, files = random.Random(0), []
    for i in range(3000):
        content = bytearray(make_packed_file(unlimited=i % 2 == 0))
        for _ in range(rng.randint(1, 3)):
            content[rng.randrange(len(content))] = rng.choice([0, 1, 2, 6, 127, 255])
        files.append({"file_path": str(i), "file_bytes": bytes(content)})
    blocks_df = netcdf.decode_contents(table(spark, "raw_files", files))
    assert netcdf.summarize_files(blocks_df).toArrow().num_rows == len(files)
    assert netcdf.unit_values(blocks_df).toArrow().num_rows > 0


def test_reads_netcdf4_with_optional_dependency(monkeypatch):
    class FakeVariable:
        """Test double for the subset of the netCDF4.Variable interface that the reader uses."""

        def __init__(self, dimensions, raw_values, **attributes):
            self.dimensions = dimensions
            self.ncattrs = attributes.keys
            self.getncattr = attributes.get
            self.stored = np.array(raw_values)
            self.shape, self.dtype = self.stored.shape, self.stored.dtype

        def __getitem__(self, index):
            return self.stored[index]

    variables = {
        "time": FakeVariable(("time",), [0, 1, 2], units="hours since 1950-01-01"),
        "t": FakeVariable(
            ("time", "hru"), [[1], [-9], [3]], _FillValue=np.int16(-9), scale_factor=0.5
        ),
    }
    dataset = SimpleNamespace(
        variables=variables, set_auto_maskandscale=lambda enabled: None
    )
    monkeypatch.setitem(
        sys.modules,
        "netCDF4",
        SimpleNamespace(Dataset=lambda name, memory: nullcontext(dataset)),
    )
    decoded = read_variables(HDF5_SIGNATURE)
    assert read_timestamps(decoded).tolist() == HOURS
    np.testing.assert_array_equal(decoded["t"].values(), [0.5, NAN, 1.5])


@pytest.fixture(scope="module")
def made_up_dir(spark, tmp_path_factory):
    timestamps = [
        START + timedelta(hours=hour) for hour in range(netcdf.CELLS_PER_BLOCK + 30)
    ]
    values = [float(step) for step in range(len(timestamps))]
    weather = make_series_file(
        HOURS, {"mtpr": [None] * 3, "RDRS_v2.1_P_TT_1.5m": [1.0, 2.0, NAN]}, n_hru=1
    )
    discharge = make_series_file(
        [START, HOURS[1], START],
        {"q_obs": [None, 1.0, 2.0], DISCHARGE_FLAGS[2]: [1.0, None, 0.0]},
    )
    no_steps = make_series_file([], {"t": []}, n_hru=1)
    three_hrus = make_series_file(timestamps, {"t": values * 3}, n_hru=3)
    basins = {
        "USA_01": (
            {
                "ERA5_EM_Earth_RDRS_daymet (é).nc": weather,
                "ERA5.nc.tmp": b"half",
                "era5.nc": b"",
            },
            discharge,
        ),
        "USA_02": (
            {"ERA5_long.nc": make_series_file(timestamps, {"t": values}, n_hru=1)},
            make_series_file(timestamps[::-1], {"q_obs": values}),
        ),
        "USA_03": (
            {"ERA5_a.nc": weather, "ERA5_b.nc": weather, "ERA5_c.nc": no_steps},
            discharge,
        ),
        "USA_04": ({"ERA5_a.nc": weather, "ERA5_b.nc": b""}, discharge),
        "USA_05": ({"ERA5.nc": weather, "RDRS.nc.tmp": weather}, discharge),
        "USA_06": (
            {"ERA5.nc": weather},
            make_series_file(timestamps, {"stage": values}),
        ),
        "USA_07": ({"ERA5.nc": weather}, discharge[:-1]),
        "CAN_01": (
            {"ERA5.nc": make_packed_file(version=2), "ERA5_long.nc": three_hrus},
            discharge,
        ),
        "MEX_01": ({"ERA5.nc": weather, "old/ERA5.nc": weather}, discharge),
    }
    files = {
        "basin_data/USA_01/observations/notes.nc": discharge,
        "basin_data/usa_01/forcing/lumped/ERA5.nc": weather,
    }
    for basin, (forcing, observations) in basins.items():
        files |= {
            f"basin_data/{basin}/forcing/lumped/{name}": content
            for name, content in forcing.items()
        }
        files[f"basin_data/{basin}/observations/{basin}_daily_flow_observations.nc"] = (
            observations
        )
    rows = [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]
    return write_data_set(tmp_path_factory.mktemp("delivery"), raw_files=rows)


@pytest.fixture(scope="module", params=["data_dir", "made_up_dir"])
def delivery(request):
    """Return a dataset directory and its NetCDF files as decoded by the reference reader."""
    input_dir = request.getfixturevalue(request.param)
    files = []
    for row in pq.read_table(f"{input_dir}/raw_files.parquet").to_pylist():
        pattern = r"basin_data/([A-Z]{3})_([A-Za-z0-9]+)/(forcing/lumped|observations)/([^/]+)"
        if match := re.fullmatch(pattern, row["file_path"]):
            country, station_id, subdir, name = match.groups()
            timestamps, variables = read_netcdf(row["file_bytes"]) or ([], {})
            file = SimpleNamespace(
                keys={
                    "file_path": row["file_path"],
                    "file_name": name,
                    "country": country,
                    "station_id": station_id,
                },
                sources=[
                    source
                    for source in SOURCES
                    if source.name in name and subdir != "observations"
                ],
                is_discharge=match[0].endswith(
                    f"observations/{country}_{station_id}_daily_flow_observations.nc"
                ),
                finished=".tmp" not in name,
                stamps=timestamps,
                variables=variables,
            )
            files.append(file)
    return input_dir, files


def expected_cells(file):
    for variable, (dimensions, rows) in file.variables.items():
        for step, row in enumerate(
            rows if dimensions == ("time", "hru") and file.finished else []
        ):
            common_fields = {
                **file.keys,
                "variable": variable,
                "time_index": step,
                "ts": file.stamps[step],
            }
            for hru, value in enumerate(row):
                yield {**common_fields, "hru": hru, "value": value}


def expected_samples(file):
    samples = {}
    for cell in expected_cells(file):
        sample = samples.setdefault((cell["time_index"], cell["hru"]), cell)
        sample[cell["variable"].lower().replace(".", "_")] = cell["value"]
    return list(samples.values())


def expected_entries(file):
    if not (file.is_discharge and "q_obs" in file.variables):
        return []
    series = {
        name: rows
        for name, (_, rows) in file.variables.items()
        if name.startswith("q_obs")
    }
    return [
        {
            **file.keys,
            "seq": seq,
            "ts": ts,
            **{name: rows[seq][0] for name, rows in series.items()},
        }
        for seq, ts in enumerate(file.stamps)
    ]


def assert_rows(result_df, expected):
    actual = result_df.toArrow()
    assert expected
    assert_same_table(actual, pa.Table.from_pylist(expected, actual.schema))


def sorted_file_paths(files):
    return sorted((file.keys["file_path"],) for file in files)


def test_scan_forcing(spark, delivery, tmp_path):
    input_dir, files = delivery
    expected = [
        {**cell, "source": s.name}
        for file in files
        for s in file.sources
        for cell in expected_cells(file)
    ]
    assert_rows(ingest.scan_forcing(spark, input_dir, str(tmp_path)), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/forcing_values_quarantine").where(
        "reason <> ''"
    )
    unreadable = [
        file for file in files if file.sources and file.finished and not file.variables
    ]
    assert collect_sorted_rows(quarantine_df, "file_path") == sorted_file_paths(
        unreadable
    )


def test_scan_observations(spark, delivery, tmp_path):
    input_dir, files = delivery
    assert_rows(
        ingest.scan_observations(spark, input_dir, str(tmp_path)),
        [e for f in files for e in expected_entries(f)],
    )
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/flow_observations_quarantine"
    ).where("reason <> ''")
    unusable = [
        file for file in files if file.is_discharge and "q_obs" not in file.variables
    ]
    assert collect_sorted_rows(quarantine_df, "file_path") == sorted_file_paths(
        unusable
    )


def test_concat_time_chunks(spark, delivery):
    input_dir, files = delivery
    expected = [
        sample
        for file in files
        if ERA5 in file.sources
        for sample in expected_samples(file)
    ]
    assert_rows(ingest.concat_time_chunks(spark, input_dir), expected)


def test_convert_raw_files(spark, delivery, tmp_path):
    input_dir, files = delivery
    input_files = [file for file in files if file.sources or file.is_discharge]
    failed_basins = {
        file.keys["file_path"].split("/")[1]
        for file in input_files
        if file.finished and not file.variables
    }
    tables = {source.table: [] for source in SOURCES} | {"flow_observations": []}
    for file in (
        file
        for file in input_files
        if file.keys["file_path"].split("/")[1] not in failed_basins
    ):
        tables["flow_observations"] += expected_entries(file)
        for source in file.sources:
            tables[source.table] += (
                expected_samples(file)
                if file.finished
                else [{**file.keys, "ts": START}]
            )
    expected = run_sql(
        conversion_sql.TRAINING_TABLE, write_data_set(tmp_path, **tables)
    )
    assert_rows(conversion.convert_raw_files(spark, input_dir), expected.to_pylist())

    selected_df = conversion.convert_chosen_variables(spark, input_dir)
    assert selected_df.columns[3:] == [
        "mtpr",
        "prcp_em_earth",
        "tmean",
        "rdrs_v2_1_a_pr0_sfc",
        "prcp_daymet",
        "q_obs",
    ]
    assert_rows(selected_df, expected.to_pylist())

    n_days = Counter(zip(*(expected[key].to_pylist() for key in BASIN)))
    gauged_basins = sorted(
        tuple(map(file.keys.get, BASIN)) for file in files if file.is_discharge
    )
    row_counts_df = conversion.convert_gauged_basins(spark, input_dir).selectExpr(
        *BASIN, "if(status = 'rejected', 0, n_rows)"
    )
    assert collect_sorted_rows(row_counts_df) == [
        (*basin, n_days[basin]) for basin in gauged_basins if basin[0] != "MEX"
    ]


def test_ingest_raw_files(spark, delivery):
    input_dir, files = delivery
    series = defaultdict(list)
    for file in files:
        rows_by_source = {
            source.name: expected_samples(file) for source in file.sources
        } | {"observations": expected_entries(file)}
        for source, row in (
            (source, row) for source, rows in rows_by_source.items() for row in rows
        ):
            series[row["country"], row["station_id"], source].append(row["ts"])
    expected = sorted(
        (*key, len(timestamps), min(timestamps), max(timestamps))
        for key, timestamps in series.items()
    )
    assert collect_sorted_rows(ingest.ingest_raw_files(spark, input_dir)) == expected


def test_build_series_store(spark, delivery, tmp_path):
    input_dir, files = delivery
    series = defaultdict(list)
    keys = ("country", "station_id", "source", "variable")
    for file in (file for file in files if file.finished):
        for source in (
            ["observations"]
            if file.is_discharge
            else [source.name for source in file.sources]
        ):
            for name in set(ingest.WATER_VARIABLES) & set(file.variables):
                dimensions, rows = file.variables[name]
                for step, (ts, row) in enumerate(zip(file.stamps, rows)):
                    common_fields = {
                        **file.keys,
                        "source": source,
                        "variable": name,
                        "time_index": step,
                        "ts": ts,
                    }
                    step_samples = (
                        {
                            **common_fields,
                            "hru": n if "hru" in dimensions else None,
                            "value": v,
                        }
                        for n, v in enumerate(row)
                    )
                    series[tuple(map(common_fields.get, keys))] += step_samples

    def build_index_row(samples):
        values = [s["value"] for s in samples if s["value"] is not None]
        timestamps = [s["ts"] for s in samples]
        counts = {
            "n_files": len({s["file_name"] for s in samples}),
            "n_missing": len(samples) - len(values),
        }
        value_range = {
            "min_value": min(values, default=None),
            "max_value": max(values, default=None),
        }
        return (
            samples[0]
            | counts
            | value_range
            | {
                "n_samples": len(samples),
                "first_ts": min(timestamps),
                "last_ts": max(timestamps),
            }
        )

    assert_rows(
        ingest.build_series_store(spark, input_dir, str(tmp_path)),
        list(map(build_index_row, series.values())),
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/samples"),
        [sample for samples in series.values() for sample in samples],
    )
    unreadable = [
        f
        for f in files
        if (f.sources or f.is_discharge) and f.finished and not f.variables
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "file_path"
    ) == sorted_file_paths(unreadable)


def test_stream_raw_ingest(spark, delivery, tmp_path):
    input_dir, files = delivery
    expected_log = []
    for file in files:
        status = (
            "skipped"
            if not file.finished
            else "loaded" if file.variables else "unreadable"
        )
        file_stats = {
            "n_steps": len(file.stamps),
            "first_ts": min(file.stamps, default=None),
            "last_ts": max(file.stamps, default=None),
            "n_variables": len(file.variables),
        }
        expected_log.append(
            {
                **file.keys,
                "status": status,
                **(file_stats if status == "loaded" else {}),
            }
        )
    assert_rows(
        updates.stream_raw_ingest(spark, input_dir, str(tmp_path)), expected_log
    )

    store = IngestStore(spark, f"{tmp_path}/table")
    assert_rows(
        store.values.read().where("hru IS NOT NULL"),
        [cell for file in files for cell in expected_cells(file)],
    )
    n_observations = sum(
        len(file.stamps)
        for file in files
        if file.finished and "q_obs" in file.variables
    )
    assert store.values.read().where("variable = 'q_obs'").count() == n_observations
    assert collect_sorted_rows(
        store.quarantine.read(), "file_path"
    ) == sorted_file_paths(f for f in files if f.finished and not f.variables)


def test_header_inventory_reports_schema_differences_between_files(spark, tmp_path):
    other_units_file = make_time_only_file([1], " days since 1980-01-01", kind="i")
    files = {
        "USA_01/forcing/lumped/ERA5_a.nc": make_packed_file(),
        "USA_01/forcing/lumped/ERA5_b.nc": make_packed_file(version=2),
        "USA_01/forcing/lumped/ERA5_c.nc.tmp": other_units_file,
        "USA_01/forcing/lumped/ERA5_d.nc": make_packed_file()[:-9],
        "MEX_02/forcing/lumped/ERA5_RDRS.nc": other_units_file,
        "MEX_02/observations/MEX_02_daily_flow_observations.nc": other_units_file,
    }
    rows = [
        {"file_path": f"basin_data/{path}", "file_bytes": content}
        for path, content in files.items()
    ]
    inventory_df = ingest.netcdf_header_inventory(
        spark, write_data_set(tmp_path / "in", raw_files=rows), str(tmp_path)
    )
    time_variant = ("time", "time", "int", " days since 1980-01-01", 1, 1, 0)
    assert collect_sorted_rows(inventory_df.drop("first_file")) == [
        ("ERA5", "T_1.5m", "time,hru", "short", "", 2, 1, 1),
        ("ERA5", "flag", "time", "byte", "", 2, 1, 1),
        ("ERA5", "latitude", "hru", "double", "", 2, 1, 1),
        ("ERA5", "mtpr", "time,hru", "float", "", 2, 1, 1),
        ("ERA5", *time_variant),
        ("ERA5", "time", "time", "int", "hours since 1950-01-01 06:00:00", 2, 1, 0),
        ("ERA5", "time_bnds", "time,bounds", "double", "", 2, 1, 1),
        ("RDRS", *time_variant),
        ("observations", *time_variant),
    ]
    assert collect_sorted_rows(
        inventory_df.where("variable = 'flag'"), "first_file"
    ) == [(rows[0]["file_path"],)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/*_quarantine")) == [
        (rows[3]["file_path"], "cut off")
    ]
