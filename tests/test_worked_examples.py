"""Query tests with hand-computed expected results, covering tie-breaking and boundaries without reference SQL."""

from datetime import timedelta

import pytest

from basinflow.queries import (
    archive,
    conversion,
    coverage,
    daily,
    hydrology,
    maps,
    quality,
    selection,
)
from tests.support import NAN, at, box, day, collect_sorted_rows, write_data_set

EXCLUDED_STATIONS = [
    {
        "country": "MEX",
        "station_id": "03",
        "reason": "Alas, NO DISCHARGE VALUES AVAILABLE.",
    }
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_data_set(tmp_path, **tables))


def entries(*observations, **basin):
    return [{"ts": at(ts), "q_obs": q_obs, **basin} for ts, q_obs in observations]


def series(start, values, column="q_obs", **basin):
    """Build one row per day from `start`, skipping days whose value is an ellipsis."""
    daily_values = (
        (at(start) + timedelta(days=offset), value)
        for offset, value in enumerate(values)
    )
    return [
        {"ts": ts, column: value, **basin}
        for ts, value in daily_values
        if value is not ...
    ]


def make_weather_file_row(basin_id, name, **extra_fields):
    return {"file_path": f"basin_data/{basin_id}/forcing/lumped/{name}", **extra_fields}


def test_passthrough_requires_daily_time_step_and_ties_use_shorter_step(run):
    daily_rows = series("1980-01-01 12:00", [1, NAN], "prcp") * 2 + series(
        "1980-01-01 12:00", [5], "prcp"
    )
    tied_samples = [
        ("1980-01-01 00:00", 1),
        ("1980-01-01 12:00", 2),
        ("1980-01-02 12:00", NAN),
    ]
    subdaily_rows = [
        {"station_id": "02", "ts": at(ts), "prcp": value, "tmax": value}
        for ts, value in tied_samples
    ]
    daily_df = run(daily.daily_passthrough, daymet_forcing=daily_rows + subdaily_rows)
    assert collect_sorted_rows(
        daily_df.selectExpr(
            "station_id", "day(date)", "passed_through", "prcp_daymet", "tmax"
        )
    ) == [
        *(("01", 1, True, prcp, None) for prcp in (1, 1, 5)),
        *[("01", 2, True, None, None)] * 2,
        ("02", 1, False, 3, 1.5),
        ("02", 2, False, 0, None),
    ]


def test_basin_is_pending_until_its_completed_output_exists(run):
    listing = [
        make_weather_file_row("USA_01", "ERA5_RDRS.nc", size_bytes=10),
        *(
            make_weather_file_row("USA_01", name)
            for name in ("daymet.nc", "ERA5.nc.tmp", "era5.nc", "sub/ERA5.nc")
        ),
        *(
            make_weather_file_row(basin, "notes.txt")
            for basin in ("CAN_01", "USA_02", "USA_03", "MEX_04")
        ),
        *(
            {"file_path": f"output/{path}"}
            for path in ("CAN_4sources/01.csv", "USA_4sources/01.csv.tmp")
        ),
        {"file_path": "output/USA_testing/02.csv"},
    ]
    pending_df = run(
        archive.pending_basins,
        archive_listing=listing,
        exclusion_register=EXCLUDED_STATIONS,
    )
    assert collect_sorted_rows(pending_df) == [
        ("USA", "01", 2, 11),
        ("USA", "02", 0, 0),
    ]


def test_output_is_outdated_only_if_a_completed_input_is_strictly_newer(run):
    newer_mtime = {"modified_at": at("2024-01-01 00:00:00.000001")}
    listing = [
        {"file_path": f"output/USA_4sources/{station}.csv"}
        for station in ("01", "02", "03")
    ]
    listing += [
        make_weather_file_row("USA_01", "same.nc"),
        make_weather_file_row("USA_01", "a.tmp", **newer_mtime),
    ]
    listing += [
        make_weather_file_row(basin, "any.txt", **newer_mtime)
        for basin in ("CAN_01", "USA_02", "USA_03")
    ]
    stale_df = run(
        archive.stale_outputs,
        archive_listing=listing,
        exclusion_register=EXCLUDED_STATIONS,
    )
    assert collect_sorted_rows(stale_df, "station_id", "reason", "n_newer") == [
        ("02", "outdated", 1),
        ("03", "unusable", 1),
    ]


def test_file_counts_include_temp_files_and_every_source_in_the_file_name(run):
    listing = [
        make_weather_file_row("USA_01", name)
        for name in ("b_ERA5_RDRS.nc", "a_ERA5.tmp", "DAYMET.nc")
    ]
    counts_df = run(
        archive.files_per_source,
        archive_listing=[*listing, make_weather_file_row("MEX_01", "daymet.tmp")],
    )
    assert [row[2:] for row in collect_sorted_rows(counts_df)][3:] == [
        ("daymet", 1, 1, "daymet.tmp", True),
        ("EM_Earth", 0, 0, None, False),
        ("ERA5", 2, 1, "a_ERA5.tmp", False),
        ("RDRS", 1, 0, "b_ERA5_RDRS.nc", False),
        ("daymet", 0, 0, None, False),
    ]


def test_missing_value_checks_use_first_record_per_timestamp(run):
    rows = series("1950-01-01", [NAN, None, 0, -1]) + series(
        "1950-01-01", [5, NAN, NAN], q_obs_is_dry_day=1
    )
    missing_df = run(quality.missing_target_rows, flow_observations=rows)
    assert collect_sorted_rows(missing_df, "seq", "recoverable") == [
        (0, True),
        (1, False),
    ]
    counts = [
        row[2:]
        for row in collect_sorted_rows(run(quality.null_counts, flow_observations=rows))
    ]
    assert len(counts) == 5 and counts[:2] == [
        ("q_obs", 4, 2, 0.5),
        ("q_obs_is_dry_day", 4, 4, 1),
    ]


def test_discharge_series_keeps_duplicate_timestamps_in_file_order(run):
    rows = entries(("1950-01-02", NAN), ("1950-01-01 06:00", -1), ("1950-01-02", 3))
    other_basin_rows = entries(("1950-01-01", 9), station_id="1") + entries(
        ("1950-01-01", 9), country="CAN"
    )
    discharge_df = run(
        selection.basin_discharge_series, flow_observations=rows + other_basin_rows
    )
    assert collect_sorted_rows(
        discharge_df.where("variable = 'q_obs'"), "position", "value"
    ) == [(1, -1), (2, None), (3, 3)]
    assert discharge_df.count() == 15


def test_decade_grid_cross_joins_start_and_end_decades(run):
    rows = entries(("1959-12-31 23:59", NAN), ("1960-01-01", 1)) + entries(
        ("1990-01-01", 1), country="MEX"
    )
    rows += entries(("2000-01-01", 1), country="CAN") + entries(
        ("2009-12-31", 1), station_id="02"
    )
    assert collect_sorted_rows(run(coverage.decade_grid, flow_observations=rows)) == [
        (1950, 1960, 1, 0, 0, "1950-1960 (1)"),
        (1950, 2000, 0, 1, None, "1950-2000 (0)"),
        (2000, 1960, 0, 2, None, "2000-1960 (0)"),
        (2000, 2000, 2, 3, 1, "2000-2000 (2)"),
    ]


def test_report_sorts_lexicographically_and_covers_requested_countries(spark, tmp_path):
    basins = [
        ("USA", "9"),
        ("CAN", "a"),
        ("MEX", "5"),
        ("USA", "10"),
        ("CAN", "B"),
        ("USA", "09"),
    ]
    rows = [
        {"country": country, "station_id": station, "ts": at("1950-01-01")}
        for country, station in basins
    ]
    data_dir = write_data_set(tmp_path, flow_observations=rows)
    assert [
        row.station_id for row in coverage.sort_report(spark, data_dir).collect()
    ] == ["B", "a", "09", "10", "9"]
    assert collect_sorted_rows(
        coverage.union_countries(spark, data_dir, ["MEX"]), "station_id"
    ) == [("5",)]
    assert (
        coverage.span_years(spark, data_dir).count()
        == coverage.decade_of(spark, data_dir).count()
        == 6
    )


def test_gap_runs_merge_null_and_absent_days_including_series_boundaries(run):
    rows = series("1950-01-01", [NAN, 0, ..., None, ..., -1, ..., NAN])
    rows += entries(("1950-01-03 01:00", 1), ("1950-01-04", 1))
    gaps_df = run(quality.discharge_gap_runs, flow_observations=rows)
    actual = collect_sorted_rows(
        gaps_df.selectExpr(
            "day(gap_start)", "day(gap_end)", "n_days", "n_null", "n_absent"
        )
    )
    assert actual == [(1, 1, 1, 1, 0), (3, 5, 3, 1, 2), (7, 8, 2, 1, 1)]


def test_target_join_audit_counts_dropped_rows_under_first_matching_reason(run):
    rows = series("1950-01-01", [1, NAN, 2]) + entries(
        ("1950-01-02", 7), *[("1950-01-04 06:00", 1)] * 2
    )
    audit_df = run(
        quality.target_join_losses,
        flow_observations=rows,
        era5_forcing=series("1950-01-02 23:00", [1, 1, 1], "t"),
        daymet_forcing=series("1950-01-01", [1], "prcp", file_name="a.tmp")
        + series("1950-01-05", [1], "prcp"),
    )
    assert collect_sorted_rows(audit_df) == [("USA", "01", 6, 2, 1, 1, 2, 1, 2)]


def test_files_overlap_only_on_matching_hru_and_timestamp(run):
    hours_by_file_hru = {
        ("a", 0): [0, 2, 4, 4],
        ("b", 0): [1, 3],
        ("B", 0): [2, 4, 6],
        ("c", 1): [0, 2],
        ("d.tmp", 0): [0],
    }
    rows = [
        {"file_name": name, "hru": hru, "ts": at(f"1950-01-01 0{hour}:00")}
        for (name, hru), hours in hours_by_file_hru.items()
        for hour in hours
    ]
    pairs = collect_sorted_rows(run(quality.overlapping_files, rdrs_forcing=rows))
    assert pairs == [
        (
            "USA",
            "01",
            "RDRS",
            "B",
            "a",
            2,
            at("1950-01-01 02:00"),
            at("1950-01-01 04:00"),
        )
    ]


def test_shared_timestamps_are_counted_per_file_pair_regardless_of_other_files(
    run, as_if_large
):
    hours_by_file_hru = {
        ("a", 0): [0, 1, 2],
        ("b", 0): [0, 1, 2, 3],
        ("c", 0): [1, 3],
        ("a", 1): [0],
        ("b", 1): [0],
    }
    rows = [
        {"file_name": name, "hru": hru, "ts": at(f"1950-01-01 0{hour}:00")}
        for (name, hru), hours in hours_by_file_hru.items()
        for hour in hours
    ]
    pairs = collect_sorted_rows(run(quality.overlapping_files, rdrs_forcing=rows))
    actual = [
        (a, b, n_shared, first_ts.hour, last_ts.hour)
        for *_, a, b, n_shared, first_ts, last_ts in pairs
    ]
    assert actual == [("a", "b", 4, 0, 2), ("a", "c", 1, 1, 1), ("b", "c", 2, 1, 3)]


def test_day_is_partial_unless_all_24_hours_have_a_value(run):
    rows = [
        {
            "ts": at("1950-01-01") + timedelta(hours=hour),
            "prcp": NAN if hour == 47 else 0,
        }
        for hour in range(48)
    ]
    rows += [
        {"ts": at(f"1950-01-03 05:{minute}"), "prcp": 1} for minute in range(30, 60)
    ]
    partial_days = collect_sorted_rows(run(quality.partial_days, em_earth_forcing=rows))
    assert [row[3:] for row in partial_days] == [
        (day("1950-01-02"), 24, 24, 23),
        (day("1950-01-03"), 30, 1, 1),
    ]


def test_basin_counts_as_spanning_but_not_reporting_in_years_without_values(run):
    rows = entries(
        ("1950-12-31", 1),
        ("1950-12-31 12:00", 2),
        ("1950-01-01", -1),
        ("1952-01-01", NAN),
    )
    yearly_df = run(
        coverage.active_basins_per_year,
        flow_observations=rows + entries(("1954-01-01", 0), station_id="02"),
    )
    expected = [
        (1950, 1, 1, 2),
        (1951, 1, 0, 0),
        (1952, 1, 0, 0),
        (1953, 0, 0, 0),
        (1954, 1, 1, 1),
    ]
    assert collect_sorted_rows(yearly_df.drop("country")) == expected


def test_flow_signatures_round_quantile_ranks_up_and_skip_differences_across_gaps(run):
    signatures_df = run(
        hydrology.flow_signatures,
        flow_observations=series("1950-01-01", [0, 4, -1, 10, 6]),
    )
    assert collect_sorted_rows(signatures_df) == [
        ("USA", "01", 4, 5, 0, 4, 10, 0.25, 0.8)
    ]


def test_water_year_starts_in_october_and_7_day_low_flow_window_can_start_earlier(run):
    extremes_df = run(
        hydrology.annual_flow_extremes,
        flow_observations=series("1950-09-25", [9, 1, 1, 1, 9, 1, 6, 2, 6]),
    )
    assert [row[2:] for row in collect_sorted_rows(extremes_df)] == [
        (1950, 6, 9, day("1950-09-25"), None),
        (1951, 3, 6, day("1950-10-01"), 3),
    ]


def test_lag_correlation_detects_two_day_delay_between_precipitation_and_flow(run):
    precipitation = [i * i % 7 for i in range(31)]
    forcing_rows = series("1950-01-01 12:00", precipitation, "prcp")
    flow_rows = series("1950-01-03", precipitation)
    lags = collect_sorted_rows(
        run(
            hydrology.rain_flow_lag,
            daymet_forcing=forcing_rows,
            flow_observations=flow_rows,
        )
    )
    assert [(lag, n_pairs, r > 0.999) for _, _, lag, n_pairs, r in lags] == [
        (1, 30, 0),
        (2, 31, 1),
        (3, 30, 0),
    ]


def test_daily_wind_uses_vector_mean_and_meteorological_direction(run):
    samples = [
        (1, 1, -2, 350),
        (1, -1, -2, 10),
        (2, 3, 0, NAN),
        (2, NAN, 9, 5),
        (3, 1, 1, 1),
        (3, -1, -1, 3),
    ]
    rows = [
        {"ts": at(f"1950-01-0{day_num}"), "u": u, "v": v, "phi": phi}
        for day_num, u, v, phi in samples
    ]
    winds = [
        row[3:]
        for row in collect_sorted_rows(
            run(hydrology.daily_wind_vector, era5_forcing=rows)
        )
    ]
    assert winds == [
        (2, 0, -2, 2, 0, 180),
        (1, 3, 0, 3, 270, None),
        (2, 0, 0, 0, None, 2),
    ]


def test_basin_selected_for_map_keeps_its_overall_nse_rank(run):
    alternating_rows = [
        row
        for n in range(25)
        for row in series("1950-01-01", [1, 3] * 6, country="CAN", station_id=str(n))
    ]
    worst_df = run(
        hydrology.worst_basins_by_nse,
        flow_observations=alternating_rows + series("1950-01-01", range(12)),
    )
    expected = [*((rank, None, 1) for rank in range(1, 21)), (26, 1, 0)]
    assert (
        collect_sorted_rows(worst_df, "position", "map_position", "fail_count")
        == expected
    )


def test_catalog_counts_files_recursively_and_matches_discharge_by_exact_path(run):
    listing = [
        make_weather_file_row(
            "MEX_01", "old/ERA5.nc.tmp", size_bytes=5, modified_at=at("2024-02-01")
        ),
        {
            "file_path": "basin_data/MEX_01/observations/MEX_01_daily_flow_observations.nc"
        },
        {
            "file_path": "basin_data/USA_02/observations/USA_01_daily_flow_observations.nc"
        },
        {"file_path": "basin_data/USA_03"},
        {"file_path": "basin_data/usa_04/notes.txt"},
    ]
    assert collect_sorted_rows(run(archive.basin_catalog, archive_listing=listing)) == [
        ("MEX", "01", "MEX_01", 2, 6, at("2024-02-01"), True),
        ("USA", "02", "USA_02", 1, 1, at("2024-01-01"), False),
    ]


def test_manifest_orders_files_by_code_point_for_each_matching_source(run):
    names = ("a_ERA5.nc", "Z_ERA5_RDRS.nc", "ERA5.tmp.nc", "era5.nc", "old/ERA5.nc")
    listing = [make_weather_file_row("USA_01", name) for name in names] + [
        make_weather_file_row("MEX_01", "ERA5.nc")
    ]
    manifest_df = run(archive.forcing_manifest, archive_listing=listing)
    expected = [("ERA5", 1, names[1]), ("ERA5", 2, names[0]), ("RDRS", 1, names[1])]
    assert (
        collect_sorted_rows(manifest_df, "source", "load_order", "file_name")
        == expected
    )


def test_completeness_uses_inclusive_date_range_and_counts_days_with_any_value(run):
    rows = entries(
        ("2000-01-01 23:00", None),
        ("2000-01-02", NAN),
        ("2000-01-02 05:00", -1),
        ("2000-01-20", 0),
    )
    (span,) = collect_sorted_rows(run(coverage.coverage_span, flow_observations=rows))
    assert span[2:] == (day("2000-01-01"), day("2000-01-20"), 0.1, 3, 2, 0.1)


def test_decades_covered_steps_from_first_year_to_last_year_inclusive(run):
    rows = entries(("1987-12-31", None), ("2007-01-01", 1)) + entries(
        ("2023-01-01", 1), country="MEX"
    )
    decades_df = run(coverage.decades_covered, flow_observations=rows)
    assert collect_sorted_rows(decades_df, "decade_year") == [(1987,), (1997,), (2007,)]


def test_countries_rank_by_outline_count_then_name(run):
    basins = [
        ("USA", "01"),
        ("USA", "01"),
        ("CAN", "01"),
        ("CAN", None),
        ("MEX", "02"),
        ("USA", "03"),
        (None, "04"),
    ]
    outlines = [
        {"country": country, "station_id": station} for country, station in basins
    ]
    counts_df = run(
        maps.basins_per_country,
        basin_outlines=outlines,
        exclusion_register=EXCLUDED_STATIONS,
    )
    assert collect_sorted_rows(counts_df) == [
        ("CAN", 2, 1, 1),
        ("MEX", 1, 1, 3),
        ("TOTAL", 5, 3, None),
        ("USA", 2, 1, 2),
    ]


def test_variable_catalog_flags_shared_names_even_without_values(run):
    samples = series("2000-01-01", [2, 2, NAN, -1], "prcp") + series(
        "2000-01-01", [None], "prcp", station_id="02"
    )
    samples += series("2000-01-01", [99], "prcp", file_name="a.tmp")
    catalog_df = run(quality.variable_catalog, daymet_forcing=samples)
    assert catalog_df.count() == 38
    assert collect_sorted_rows(catalog_df.where("variable IN ('prcp', 'tmax')")) == [
        ("EM_Earth", "prcp", 0, 0, None, None, True, "prcp_em_earth"),
        ("daymet", "prcp", 3, 1, -1, 2, True, "prcp_daymet"),
        ("daymet", "tmax", 0, 0, None, None, False, "tmax"),
    ]


def test_unusable_stations_match_exact_phrase_case_insensitively(run):
    reasons = [
        ("03", None),
        ("04", "No  discharge values available"),
        ("", EXCLUDED_STATIONS[0]["reason"]),
    ]
    register = EXCLUDED_STATIONS * 2 + [
        {"station_id": station, "reason": reason} for station, reason in reasons
    ]
    assert collect_sorted_rows(
        run(selection.unusable_stations, exclusion_register=register)
    ) == [("03", 2, 3)]


def test_allowlist_matches_full_ids_in_any_country_without_duplicating_rows(run):
    content_by_path = {
        "lists/allow_a.txt": b"CAN_01 \r\nUSA_01\n\nUSA_2",
        "lists/ids_a.txt": b"02",
    }
    files = [
        {"file_path": path, "file_bytes": content}
        for path, content in content_by_path.items()
    ]
    rows = entries(("2000-01-01", NAN), ("2000-01-01", 1)) + entries(
        ("2000-01-01", 2), station_id="02"
    )
    filtered_df = run(
        selection.restrict_to_list, raw_files=files, flow_observations=rows
    )
    assert collect_sorted_rows(filtered_df, "station_id", "q_obs") == [
        ("01", None),
        ("01", 1),
    ]


def test_basin_is_consistent_only_if_present_in_every_table_without_duplicates(run):
    reconciled_df = run(
        archive.catalog_reconciliation,
        archive_listing=[
            make_weather_file_row(basin, "x") for basin in ("USA_01", "USA_02")
        ],
        flow_observations=series("2000-01-01", [1, 2])
        + series("2000-01-01", [1], station_id="02"),
        basin_attributes=[
            {},
            {"station_id": "02"},
            {"country": "CAN"},
            {"country": None},
        ],
        basin_outlines=[{}, {"station_id": "02"}, {"station_id": "02"}],
    )
    assert collect_sorted_rows(reconciled_df) == [
        ("CAN", "01", False, 0, 1, 0, False),
        ("USA", "01", True, 2, 1, 1, True),
        ("USA", "02", True, 1, 1, 2, False),
    ]


def test_lost_value_takes_precedence_over_conflict(run):
    values_by_day = {
        1: [NAN, 2, 3],
        2: [5, 4, None],
        3: [7, None, 7],
        4: [None, None],
        5: [1],
    }
    rows = entries(
        *(
            (f"2000-01-0{day_num}", q_obs)
            for day_num, values in values_by_day.items()
            for q_obs in values
        )
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(
            run(quality.conflicting_observations, flow_observations=rows)
        )
    ] == [
        (3, None, 3, 2, 3, "lost_value"),
        (3, 5, None, 4, 5, "conflict"),
        (3, 7, 7, 7, 7, "harmless"),
        (2, None, None, None, None, "harmless"),
    ]


def test_flagged_basin_profile_uses_first_usa_record_per_timestamp(run):
    list_entries = [
        ("a", "7", 3),
        ("a", "007", None),
        ("b", "7", 9),
        ("b", "123456789", None),
        ("b", None, 1),
    ]
    flagged_rows = [
        dict(zip(("list_name", "basin", "fail_count"), row)) for row in list_entries
    ]
    flow_rows = series("2000-01-01", [NAN, 0, 0], station_id="00000007")
    flow_rows += series(
        "2000-01-01",
        [5, ..., ..., 5],
        station_id="00000007",
        q_obs_is_estimated_value=1,
    )
    flow_rows += series("2000-01-01", [1], country="CAN", station_id="123456789")
    profile_df = run(
        quality.flagged_basin_profile,
        flagged_basins=flagged_rows,
        flow_observations=flow_rows,
    )
    assert collect_sorted_rows(profile_df) == [
        ("00000007", 2, 9, 4, 0.25, 0.5, 0.25),
        ("123456789", 1, None, 0, None, None, None),
    ]


def test_flow_duration_quantiles_for_uniformly_distributed_flows(run):
    rows = series("2000-01-01", [*range(200, 0, -1), -5, NAN])
    quantiles_df = run(hydrology.flow_duration_quantiles, flow_observations=rows)
    percentiles = (1, 5, 10, 25, 50, 75, 90, 95, 99)
    assert [row[2:] for row in collect_sorted_rows(quantiles_df)] == [
        (p, 200, pytest.approx(2 * p, abs=3)) for p in percentiles
    ]


def test_water_balance_uses_first_area_and_days_with_both_flow_and_precipitation(run):
    balance_df = run(
        hydrology.monthly_water_balance,
        flow_observations=series("2000-01-28", [1, -1, 9, 2, 5]),
        daymet_forcing=series("2000-01-28 12:00", [4, 50, NAN, 8, 0], "prcp"),
        basin_attributes=[{"area_km2": 43.2}, {"area_km2": 1}],
    )
    expected = [(day("2000-01-01"), 2, 12, 6, 0.5), (day("2000-02-01"), 1, 0, 10, None)]
    assert [row[2:] for row in collect_sorted_rows(balance_df)] == list(
        map(pytest.approx, expected)
    )


def test_climatology_weights_dates_equally_and_counts_1_mm_as_wet_day(run):
    samples = series("2000-03-01", [0, 5, NAN], "prcp") + series(
        "2000-03-01", [2], "prcp"
    )
    monthly_df = run(
        hydrology.monthly_climatology,
        daymet_forcing=samples + series("2001-03-30", [0, 0.8], "prcp"),
    )
    assert [row[2:] for row in collect_sorted_rows(monthly_df)] == [
        (3, 5, pytest.approx(1.7), None, None, None, 0.5)
    ]


def test_precipitation_comparison_converts_to_mm_and_requires_five_shared_days(run):
    agreement_df = run(
        hydrology.precipitation_agreement,
        era5_forcing=series(
            "2000-01-01", [mm / 86_400 for mm in (1, 2, 3, 4, 5)], "mtpr"
        ),
        em_earth_forcing=series("2000-01-01", [1.5] * 5, "prcp") * 2,
        rdrs_forcing=series(
            "2000-01-01", [mm / 24_000 for mm in (5, 4, 3, 2, 1)], "rdrs_v2_1_a_pr0_sfc"
        ),
        daymet_forcing=series("2000-01-01", [1, 2, 3, 4, NAN], "prcp"),
    )
    expected = [
        ("EM_Earth", "RDRS", 2**0.5, None),
        ("ERA5", "EM_Earth", 2**0.5, None),
        ("ERA5", "RDRS", 8**0.5, -1),
    ]
    assert [row[2:] for row in collect_sorted_rows(agreement_df)] == [
        pytest.approx((*row[:2], 5, 3, 3, *row[2:])) for row in expected
    ]


def test_temperature_bias_fit_uses_celsius_and_requires_five_days_with_nonzero_variance(
    run,
):
    kelvin = {
        "01": [273.15 + n for n in range(5)],
        "flat": [280] * 5,
        "short": [270, 271, 272, 273],
    }
    era5 = [
        row
        for station, values in kelvin.items()
        for row in series("2000-01-01", values, "t", station_id=station)
    ]
    em_earth = [
        row
        for station in kelvin
        for row in series("2000-01-01", [1, 3, 5, 7, 9], "tmean", station_id=station)
    ]
    (fit,) = collect_sorted_rows(
        run(
            hydrology.temperature_bias_fit, era5_forcing=era5, em_earth_forcing=em_earth
        )
    )
    assert fit == pytest.approx(("USA", "01", 5, 2, 1, 11**0.5, 0), abs=1e-6)


def test_outline_is_suspect_beyond_25_percent_above_or_20_percent_below_reported_area(
    run,
):
    # At 40 degrees north, a tenth of a degree is 8.539 km of longitude and 11.103 km of latitude.
    cell = box(-96.05, 39.95, -95.95, 40.05)
    area = 8.539 * 11.103
    ratios = {"a": 0.79, "b": 0.81, "c": 1.24, "d": 1.26}
    attributes = [
        {"station_id": station, "area_km2": area / ratio}
        for station, ratio in ratios.items()
    ]
    outlines = [{"station_id": station, "rings": [cell]} for station in ratios]
    outlines.append(
        {"station_id": "e", "rings": [cell[:-1], box(-96.05, 39.95, -96, 40.05)[::-1]]}
    )
    area_check_df = run(
        maps.outline_area_check, basin_outlines=outlines, basin_attributes=attributes
    )
    expected = [(station, area, station in "ad") for station in ratios] + [
        ("e", area / 2, None)
    ]
    rows = collect_sorted_rows(area_check_df, "station_id", "outline_km2", "suspect")
    assert rows == [
        (station, pytest.approx(km2, 1e-3), suspect)
        for station, km2, suspect in expected
    ]


def test_two_source_config_changes_columns_and_requires_all_target_flags(run):
    flags = {"q_obs_is_ice_affected": 1, "q_obs_is_estimated_value": 0}
    rdrs_rows = [
        {"ts": at(f"2000-01-01 0{hour}:00"), "pet": hour, "latitude": 45, "e": NAN}
        for hour in (1, 3)
    ]
    daymet_rows = [
        row
        for station in ("01", "02")
        for row in series("2000-01-01", [2, NAN], "prcp", station_id=station)
    ]
    flow_rows = series("2000-01-01", [None]) + series("2000-01-01", [5, 6, 7], **flags)
    flow_rows += series("2000-01-01", [1], station_id="02", q_obs_is_ice_affected=0)
    tables = {
        "rdrs_forcing": rdrs_rows,
        "daymet_forcing": daymet_rows,
        "flow_observations": flow_rows,
    }
    training_df = run(conversion.training_table_two_sources, **tables)
    assert collect_sorted_rows(
        training_df,
        "station_id",
        "date",
        "pet_rdrs",
        "latitude_rdrs",
        "e",
        "prcp",
        "q_obs",
        *flags,
    ) == [
        ("01", day("2000-01-01"), 2, 45, None, 2, None, None, None),
        ("01", day("2000-01-02"), None, None, None, None, 6, 1, 0),
    ]
