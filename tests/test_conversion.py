"""End-to-end tests for converting an archive and resuming an interrupted conversion."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pytest

from basinflow.cli import main
from basinflow.plans.conversion import convert_archive, convert_tables, read_rejections
from basinflow.plans.ingest import ingest_archive
from basinflow.plans.training import RejectedBasinError
from basinflow.queries import conversion_sql
from basinflow.queries.conversion import convert_raw_files, training_table
from basinflow.queries.maps import flagged_marker_layer, gauges_per_division
from basinflow.settings import DEFAULTS, RDRS, Settings
from basinflow.sources.basin_csv import read_basin_csvs
from basinflow.sources.tables import read_table
from basinflow.sources.text_files import read_csv
from basinflow.storage import scratch_root
from tests.file_formats import dbf_bytes, make_series_file, shp_bytes
from tests.support import (
    assert_same_table,
    at,
    box,
    collect_sorted_rows,
    run_sql,
    snapshot_files,
    table,
    write_data_set,
    write_files,
)

DAYS = [at("1999-12-30") + timedelta(days=offset) for offset in range(4)]
STATUS_COLUMNS = ("country", "station_id", "status", "n_rows")
REGISTER_CSV = (
    b"Country,Station_id,Missing,Reason\nCAN,02,dv,No discharge values available\n"
)


def basin_files(basin, weather=None, observed=DAYS):
    if weather is None:
        weather = make_series_file(DAYS, {"prcp": [1.0, None, 3.0, 4.0]}, n_hru=1)
    discharge = make_series_file(observed, {"q_obs": [0.5] * len(observed)})
    return {
        f"basin_data/{basin}/forcing/lumped/daymet_1999.nc": weather,
        f"basin_data/{basin}/observations/{basin}_daily_flow_observations.nc": discharge,
    }


@pytest.fixture
def archive(tmp_path):
    files = {"basin_data/USA_08/readme.txt": b""}
    for basin in ("USA_01", "CAN_01", "USA_02", "USA_03", "USA_04", "MEX_05"):
        files |= basin_files(basin)
    files |= basin_files("USA_06", weather=b"") | basin_files(
        "USA_07", observed=[at("1950-01-01")]
    )
    return write_files(tmp_path / "archive", files)


def test_conversion_is_resumable_and_idempotent(spark, archive, tmp_path):
    existing_files = {
        "USA_4sources/02.csv": b"kept",
        "USA_4sources/03.csv": b"old",
        "USA_4sources/01.csv.1a.tmp": b"half",
    }
    output = write_files(tmp_path / "output", existing_files)
    before = snapshot_files(output)
    exclusions = [
        {"station_id": station, "reason": "No discharge values available"}
        for station in ("03", "04")
    ]
    register = table(spark, "exclusion_register", exclusions)

    assert collect_sorted_rows(
        convert_archive(spark, archive, output, register=register), *STATUS_COLUMNS
    ) == [
        ("CAN", "01", "written", 4),
        ("USA", "01", "written", 4),
        ("USA", "02", "kept", None),
        ("USA", "03", "obsolete", None),
        ("USA", "04", "skipped", None),
        ("USA", "06", "rejected", None),
        ("USA", "07", "written", 0),
        ("USA", "08", "rejected", None),
    ]
    assert collect_sorted_rows(
        read_rejections(spark, output), "station_id", "source", "reason"
    ) == [
        ("06", "daymet", "daymet_1999.nc: empty file"),
        ("08", "all", "no_observations"),
        ("08", "all", "source_count"),
    ]
    after = snapshot_files(output)
    assert before.items() <= after.items()

    removal_requests = []

    def record_removals(outputs):
        removal_requests.extend(collect_sorted_rows(outputs, "file_path"))

    rerun = convert_archive(
        spark, archive, output, register=register, remove_outputs=record_removals
    )
    assert collect_sorted_rows(rerun.groupBy("status").count()) == [
        ("kept", 4),
        ("obsolete", 1),
        ("rejected", 2),
        ("skipped", 1),
    ]
    assert removal_requests == [("USA_4sources/03.csv",)]
    assert snapshot_files(output) == after

    write_files(archive, basin_files("USA_06"))
    obsolete_path = tmp_path / "output/USA_4sources/03.csv"
    repaired = convert_archive(
        spark,
        archive,
        output,
        register=register,
        remove_outputs=lambda _: obsolete_path.unlink(),
    )
    changed = collect_sorted_rows(
        repaired.where("status IN ('written', 'removed')"), *STATUS_COLUMNS
    )
    assert changed == [("USA", "03", "removed", None), ("USA", "06", "written", 4)]


def test_converted_and_excluded_basins_are_not_materialized(
    spark, tmp_path, as_if_large
):
    stations = ("done", "barred", "pending")
    tables_dir = write_data_set(
        tmp_path / "tables",
        archive_listing=[
            {"file_path": f"basin_data/USA_{station}/notes.txt"} for station in stations
        ],
        daymet_forcing=[
            {"station_id": station, "ts": ts} for station in stations for ts in DAYS
        ],
        flow_observations=[
            {"station_id": station, "ts": ts} for station in stations for ts in DAYS
        ],
        exclusion_register=[
            {"station_id": "barred", "reason": "No discharge values available"}
        ],
    )
    output = write_files(tmp_path / "output", {"USA_4sources/done.csv": b"date\n"})
    scratch_dir = Path(scratch_root(spark))
    existing_dirs = set(scratch_dir.glob("aligned-days-*"))
    materialized_stations = []

    def capture_materialized_stations(_):
        days = spark.read.parquet(
            *map(str, set(scratch_dir.glob("aligned-days-*")) - existing_dirs)
        )
        materialized_stations.extend(collect_sorted_rows(days, "station_id"))

    convert_tables(
        spark, tables_dir, output, remove_outputs=capture_materialized_stations
    )
    assert materialized_stations == [("pending",)] * len(DAYS)


def test_configured_variables_resolve_in_raw_files_and_tables(spark, tmp_path):
    weather = make_series_file(
        DAYS,
        {
            "RDRS_v2.1_P_TT_1.5m": [1.0] * 4,
            "latitude": [2.0] * 4,
            "Snow.Depth": [3.0] * 4,
        },
        1,
    )
    files = {
        path.replace("daymet", "RDRS"): content
        for path, content in basin_files("USA_01", weather).items()
    }
    settings = Settings(
        sources=(RDRS,),
        inputs=("RDRS_v2.1_P_TT_1.5m", "latitude", "Snow.Depth", "absent"),
    )
    raw_dir = write_data_set(
        tmp_path / "in",
        raw_files=[{"file_path": p, "file_bytes": b} for p, b in files.items()],
    )
    ingest_archive(
        spark, write_files(tmp_path / "archive", files), f"{tmp_path}/tables", settings
    )
    table(spark, "exclusion_register", []).write.parquet(
        f"{tmp_path}/tables/exclusion_register.parquet"
    )

    for query, input_dir in (convert_raw_files, raw_dir), (
        training_table,
        f"{tmp_path}/tables",
    ):
        days = query(spark, input_dir, settings=settings)
        assert days.columns[3:] == [
            "rdrs_v2_1_p_tt_1_5m",
            "latitude",
            "snow_depth",
            "q_obs",
        ]
        assert collect_sorted_rows(days) == [
            ("USA", "01", ts.date(), 1, 2, 3, 0.5) for ts in DAYS
        ]


def test_cli_refresh_rebuilds_stale_outputs_and_keeps_superseded_files(
    spark, archive, tmp_path, capsys
):
    names = (
        "USA_4sources/01.csv",
        "USA_4sources/03.csv",
        "USA_4sources/06.csv",
        "MEX_4sources/05.csv",
    )
    output = write_files(
        tmp_path / "output", dict.fromkeys([*names, "USA_4sources/02.csv"], b"old")
    )
    for name in names:
        os.utime(f"{output}/{name}", (0, 0))
    write_files(tmp_path, {"register.csv": REGISTER_CSV.replace(b"02", b"03")})
    command = ["refresh", archive, output, "--register", f"{tmp_path}/register.csv"]
    main(command)

    *counts, report_path_line = capsys.readouterr().out.splitlines()
    assert counts == ["keep: 1", "rebuild: 2", "reject: 1", "remove: 1"]
    assert collect_sorted_rows(read_csv(spark, report_path_line.split()[-1])) == [
        (names[1], "remove", "barred by the exclusion register"),
        (names[2], "reject", "daymet: empty file"),
    ]
    files = {
        path: content
        for path, (content, _) in snapshot_files(output).items()
        if "_4sources" in path
    }
    assert sorted(path for path, content in files.items() if content != b"old") == [
        names[3],
        names[0],
    ]
    assert (
        files[names[0]].count(b"\n") == 5
        and sum(path.startswith("superseded/") for path in files) == 2
    )
    main(command)
    assert capsys.readouterr().out.splitlines()[:-1] == [
        "keep: 3",
        "reject: 1",
        "remove: 1",
    ]
    main(
        [
            *command,
            "--basins",
            f"{write_files(tmp_path, {'basins.txt': b'MEX_05'})}/basins.txt",
        ]
    )
    assert capsys.readouterr().out == "keep: 1\n"


def test_strict_conversion_writes_nothing_if_a_file_is_unreadable(
    spark, archive, tmp_path
):
    with pytest.raises(RejectedBasinError, match="empty file"):
        convert_archive(spark, archive, f"{tmp_path}/output", Settings(strict=True))
    assert not (tmp_path / "output").exists()


def test_convert_tables_matches_training_table_for_listed_basins(
    spark, awkward_dir, tmp_path
):
    written = convert_tables(spark, awkward_dir, str(tmp_path)).where(
        "status = 'written'"
    )
    assert len(list(tmp_path.rglob("*.csv"))) == written.count()
    listing_filter = "country || '_' || station_id IN (SELECT split_part(file_path, '/', 2) FROM archive_listing)"
    expected = run_sql(
        f"FROM ({conversion_sql.TRAINING_TABLE}) WHERE {listing_filter}", awkward_dir
    )
    assert_same_table(
        read_basin_csvs(written, str(tmp_path), DEFAULTS.value_columns).toArrow(),
        expected,
    )


def test_cli_converts_archive_and_writes_reports(spark, archive, tmp_path, capsys):
    settings = {"countries": ["USA", "MEX"], "sources": ["daymet"], "inputs": ["prcp"]}
    inputs = {
        "settings.json": json.dumps(settings).encode(),
        "register.csv": REGISTER_CSV,
        "out/USA_1sources/02.csv": b"date,prcp,q_obs\n",
        "lists/allow_study.txt": b"USA_01\nUSA_02\nMEX_05\n",
    }
    write_files(tmp_path, inputs)
    settings_args = ["--settings", f"{tmp_path}/settings.json"]
    filter_args = [
        "--register",
        f"{tmp_path}/register.csv",
        "--lists",
        f"{tmp_path}/lists",
    ]
    main(
        [
            "convert",
            archive,
            f"{tmp_path}/out",
            *filter_args,
            *settings_args,
            "--save",
            f"{tmp_path}/manifest",
        ]
    )
    main(["coverage", f"{tmp_path}/out", f"{tmp_path}/reports", *settings_args])

    stdout_lines = capsys.readouterr().out.splitlines()
    assert collect_sorted_rows(
        read_csv(spark, stdout_lines.pop(2).split()[-1]), "file_path"
    ) == [("USA_1sources/02.csv",)]
    assert stdout_lines == [
        "obsolete: 1",
        "written: 2",
        f"{tmp_path}/reports/coverage_2_basins.csv",
    ]
    lines = (tmp_path / "out/MEX_1sources/05.csv").read_text().splitlines()
    assert lines[:3] == ["date,prcp,q_obs", "1999-12-30,1.0,0.5", "1999-12-31,,0.5"]
    report = (tmp_path / "reports/coverage_2_basins.csv").read_text().splitlines()
    assert report[1:] == [
        f"{basin},1999-12-30,2000-01-02,0.0,1990,2000" for basin in ("MEX,05", "USA,01")
    ]

    main(
        [
            "coverage",
            f"{tmp_path}/out",
            f"{tmp_path}/again",
            *settings_args,
            "--manifest",
            f"{tmp_path}/manifest",
        ]
    )
    assert (tmp_path / "again/coverage_2_basins.csv").read_text().splitlines() == report
    tables_dir = write_data_set(
        tmp_path / "tables",
        basin_outlines=[{"rings": [box(-97, 39, -95, 41)]}, {"rings": []}],
    )
    main(["atlas", stdout_lines[-1], tables_dir, f"{tmp_path}/atlas"])
    histograms, legend, layer = (
        spark.read.parquet(f"{tmp_path}/atlas/{n}")
        for n in ("histograms", "legend", "layer")
    )
    assert collect_sorted_rows(histograms.groupBy("n_basins").count()) == [
        (0, 114),
        (1, 6),
    ]
    assert collect_sorted_rows(legend) == [(1990, 2000, 2, 0, "1990-2000 (2)")]
    assert collect_sorted_rows(layer, "station_id", "class_index", "label", "crs") == [
        ("01", 0, "1990-2000 (2)", "ESRI:102008")
    ]


def test_ingested_archive_is_queryable(spark, archive, tmp_path, capsys):
    square = shp_bytes([[[(-98, 38), (-98, 42), (-94, 42), (-94, 38), (-98, 38)]]])
    aux_files = {
        "basins.shp": square,
        "basins.dbf": dbf_bytes([{"Country": "USA", "Station_id": "00000001"}]),
        "states.shp": square,
        "states.dbf": dbf_bytes([{"NAME": "Midland"}], fields=[("NAME", 20)]),
        "attributes.csv": b"Station_id,Country,geology,gauge_lon,gauge_lat\n007,USA,chalk,-96,40.5\n007,USA,,0,0\n",
        "worst.csv": b"basin,count\n1,50\n2,10\n",
    }
    aux_dir = write_files(tmp_path / "side", aux_files)
    tables_dir = f"{tmp_path}/tables"
    shapefile_args = [
        "--outlines",
        f"{aux_dir}/basins.shp",
        "--borders",
        f"{aux_dir}/states.shp",
    ]
    csv_args = [
        "--flagged",
        f"{aux_dir}/worst.csv",
        "--attributes",
        f"{aux_dir}/attributes.csv",
    ]
    main(["ingest", archive, tables_dir, *csv_args, *shapefile_args])

    assert capsys.readouterr().out == "unreadable files: 1\n"
    basins = [
        ("CAN", "01"),
        *(("USA", station) for station in ("01", "02", "03", "04")),
    ]
    days = [(ts.date(), prcp, 0.5) for ts, prcp in zip(DAYS, [1, None, 3, 4])]
    rows = collect_sorted_rows(
        training_table(spark, tables_dir),
        "country",
        "station_id",
        "date",
        "prcp_daymet",
        "q_obs",
    )
    assert rows == [(*basin, *day) for basin in basins for day in days]
    assert (
        read_table(spark, tables_dir, "daymet_forcing")
        .where("loaded_at IS NULL")
        .isEmpty()
    )
    assert collect_sorted_rows(flagged_marker_layer(spark, tables_dir)) == [
        ("worst", "00000001", 50, 1, -96, 40, 41)
    ]
    assert collect_sorted_rows(
        read_table(spark, tables_dir, "basin_attributes"), "row_id", "area_km2"
    ) == [(0, None), (1, None)]
    assert collect_sorted_rows(gauges_per_division(spark, tables_dir)) == [
        (1, None, "Midland", 1)
    ]


def test_cli_rejects_non_archive_directory(spark, tmp_path):
    with pytest.raises(SystemExit, match="no folder basin_data"):
        main(["convert", str(tmp_path), f"{tmp_path}/out"])


def test_cli_lists_and_runs_queries(spark, data_dir, tmp_path, capsys):
    main(["queries"])
    assert "training_table" in capsys.readouterr().out
    main(["query", "global_extent", data_dir, "--save", f"{tmp_path}/extent"])
    assert spark.read.parquet(f"{tmp_path}/extent").count() == 1
