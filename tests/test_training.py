from dataclasses import replace
from pathlib import Path

import pytest

from basinflow.plans.training import RejectedBasinError, build_training_data
from basinflow.settings import DAYMET, ERA5, Settings, Source
from basinflow.sources.basin_csv import (
    list_basin_csvs,
    read_basin_csvs,
    write_basin_csvs,
)
from tests.support import (
    NAN,
    at,
    day,
    collect_sorted_rows,
    snapshot_files,
    table,
    write_files,
)

SETTINGS = Settings(sources=(ERA5, DAYMET), inputs=("t", "e", "e", "prcp", "prcp"))


@pytest.fixture(scope="module")
def forcing(spark):
    hourly = [
        ("1980-01-01 00:00", 1, 270, 1),
        ("1980-01-01 01:00", 2, 274, 3),
        ("1980-01-01 02:00", NAN, NAN, NAN),
        ("1980-01-02 00:00", NAN, 280, NAN),
        ("1980-01-02 01:00", NAN, 282, NAN),
    ]
    daily = [
        ("1980-01-02 12:00", NAN),
        ("1980-01-03 12:00", 5),
        ("1980-01-04 12:00", 7),
    ]
    single_sample = {"station_id": "02", "ts": at("1980-01-01")}
    return {
        ERA5: table(
            spark,
            ERA5.table,
            [{"ts": at(ts), "mtpr": p, "t": t, "e": e} for ts, p, t, e in hourly],
        ),
        DAYMET: table(
            spark,
            DAYMET.table,
            [*({"ts": at(ts), "prcp": p} for ts, p in daily), single_sample],
        ),
    }


@pytest.fixture(scope="module")
def observations(spark):
    readings = [
        ("1979-12-31", 9),
        ("1980-01-01", NAN),
        ("1980-01-01", 4),
        ("1980-01-02", 1.5),
        ("1980-01-03", 2.5),
        ("1980-01-04 05:00", 3.5),
    ]
    rows = [
        {"ts": at(ts), "q_obs": q_obs, "q_obs_is_dry_day": 0} for ts, q_obs in readings
    ]
    return table(spark, "flow_observations", rows)


@pytest.fixture(scope="module")
def training(forcing, observations):
    return build_training_data(forcing, observations, SETTINGS)


def test_training_table_matches_hand_computed_values(training):
    df = training.table.drop("country", "station_id")
    assert df.columns == [
        "date",
        "mtpr",
        "t",
        "t_max_era5",
        "t_min_era5",
        "e_era5",
        "prcp_daymet",
        "q_obs",
    ]
    assert collect_sorted_rows(df) == [
        (day("1980-01-01"), 3, 272, 274, 270, 2, None, None),
        (day("1980-01-02"), 0, 281, 282, 280, None, None, 1.5),
        (day("1980-01-03"), None, None, None, None, None, 5, 2.5),
    ]


def test_invalid_basin_is_rejected_with_all_reasons(training):
    assert collect_sorted_rows(training.accepted) == [("USA", "01")]
    assert collect_sorted_rows(training.rejected) == [
        ("USA", "02", "all", "no_observations"),
        ("USA", "02", "daymet", "one_sample"),
    ]


def test_strict_mode_raises_on_rejected_basin(forcing, observations):
    with pytest.raises(RejectedBasinError, match="USA_02"):
        build_training_data(forcing, observations, replace(SETTINGS, strict=True))


def test_supports_multiple_targets_joined_by_date(forcing, observations):
    settings = replace(
        SETTINGS, floor_targets=True, targets=("q_obs", "q_obs_is_dry_day")
    )
    rows = collect_sorted_rows(
        build_training_data(forcing, observations, settings).table,
        "date",
        *settings.targets,
    )
    assert rows[-1] == (day("1980-01-04"), 3.5, 0)


def test_missing_target_column_raises(forcing, observations):
    with pytest.raises(ValueError, match="stage"):
        build_training_data(
            forcing, observations, replace(SETTINGS, targets=("stage",))
        )


def test_custom_source_allows_dotted_names_and_missing_variables(forcing, observations):
    custom_source = Source("Own v2.1", ("TT_1.5m", "absent"))
    samples_df = forcing[ERA5].withColumnRenamed("t", "TT_1.5m")
    daily_df = build_training_data(
        {custom_source: samples_df},
        observations,
        Settings(sources=(custom_source,), inputs=custom_source.variables),
    ).table
    assert daily_df.columns[3:] == ["TT_1.5m", "q_obs"]
    assert [row[3] for row in collect_sorted_rows(daily_df)] == [272, 281]


def test_writes_one_date_sorted_csv_with_header_per_basin(spark, training, tmp_path):
    daily_df = training.table.select(
        "country", "station_id", "date", "t", "q_obs"
    ).orderBy("t")
    basins_df = spark.createDataFrame(
        [("USA", "01"), ("CAN", "01")], "country string, station_id string"
    )
    manifest_df = write_basin_csvs(
        daily_df, str(tmp_path), "2sources", basins=basins_df
    )

    assert collect_sorted_rows(manifest_df, "file_path", "n_rows") == [
        ("CAN_2sources/01.csv", 0),
        ("USA_2sources/01.csv", 3),
    ]
    assert len(list(tmp_path.rglob("*.*"))) == 2
    assert Path(tmp_path, "CAN_2sources/01.csv").read_text() == "date,t,q_obs\n"
    lines = Path(tmp_path, "USA_2sources/01.csv").read_text().splitlines()
    assert lines == [
        "date,t,q_obs",
        "1980-01-01,272.0,",
        "1980-01-02,281.0,1.5",
        "1980-01-03,,2.5",
    ]
    with pytest.raises(FileExistsError):
        write_basin_csvs(daily_df, str(tmp_path), "2sources")


def test_resumed_csv_write_is_idempotent(training, tmp_path):
    first_manifest = collect_sorted_rows(
        write_basin_csvs(training.table, str(tmp_path), "2sources")
    )
    snapshot = snapshot_files(tmp_path)
    assert (
        collect_sorted_rows(
            write_basin_csvs(training.table, str(tmp_path), "2sources", resume=True)
        )
        == first_manifest
    )
    assert snapshot_files(tmp_path) == snapshot


def test_arbitrary_basin_keys_round_trip_through_file_paths(spark, tmp_path):
    keys = sorted(["", "..", "_hidden", "a/b", "a_b.csv", "50%25 é+", "x:*[y]"])
    rows = [(key, key, day("1950-01-01")) for key in keys]
    write_basin_csvs(
        spark.createDataFrame(rows, "country string, station_id string, date date"),
        str(tmp_path),
        "x",
    )
    assert (
        collect_sorted_rows(
            read_basin_csvs(
                list_basin_csvs(spark, str(tmp_path), "x"), str(tmp_path), []
            )
        )
        == rows
    )


def test_station_id_is_parsed_after_last_underscore_in_file_name(spark, tmp_path):
    content = b"t,date\n1.5,1950-01-01\n"
    root = write_files(
        tmp_path,
        {
            "USA_x/USA_01013500.csv": content,
            "CAN_x/a_b_02.v2.csv": content,
            "US_y/3.csv": b"",
        },
    )
    daily_df = read_basin_csvs(list_basin_csvs(spark, root, "x"), root, ["t"])
    assert collect_sorted_rows(daily_df) == [
        ("CAN", "02", day("1950-01-01"), 1.5),
        ("USA", "01013500", day("1950-01-01"), 1.5),
    ]


def test_doubles_round_trip_through_csv_without_precision_loss(spark, tmp_path):
    values = [
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
        1e22,
        float("inf"),
        float("-inf"),
        None,
    ]
    rows = [
        ("USA", f"00{index}", day("1950-01-01"), value)
        for index, value in enumerate(values)
    ]
    daily_df = spark.createDataFrame(
        rows, "country string, station_id string, date date, q_obs double"
    )
    output_dir = f"{tmp_path}/with blank é"
    manifest_df = write_basin_csvs(daily_df, output_dir, "export")
    assert (
        collect_sorted_rows(read_basin_csvs(manifest_df, output_dir, ["q_obs"])) == rows
    )
    with pytest.raises(Exception, match="header"):
        read_basin_csvs(manifest_df, output_dir, ["other"]).collect()
