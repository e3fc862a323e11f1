"""A small synthetic test dataset covering the edge cases and data quality issues found in real archives."""

import random
from datetime import datetime, timedelta

from basinflow.settings import DISCHARGE_FLAGS, SOURCES
from tests.support import NAN, box, ring

HOUR, DAY = timedelta(hours=1), timedelta(days=1)

BASINS = [
    *(("USA", f"{number:08d}") for number in range(1, 25)),
    *(("CAN", f"{number:02d}AB{number:03d}") for number in range(1, 13)),
    ("CAN", "00000001"),
    ("USA", "1234567890"),
    ("MEX", "00000003"),
]

# Intervals between consecutive timestamps in a series.
_VALID_TIME_STEPS = [
    [HOUR] * 170,
    [HOUR] * 30 + [DAY] + [HOUR] * 5 + [4 * HOUR] + [HOUR] * 100,
    [3 * HOUR] * 60,
    [DAY] * 70,
    [DAY] * 20 + [400 * DAY] + [DAY] * 20,
    [2 * DAY] * 9 + [DAY] * 8,
    [2 * DAY, DAY] * 4,
    [HOUR, DAY],
    [HOUR, HOUR, DAY, DAY],
    [HOUR / 6] * 40 + [DAY] + [HOUR] * 30,
    [HOUR / 2, HOUR / 2, timedelta(0), HOUR] * 20,
    [timedelta(microseconds=7), timedelta(seconds=3599), HOUR] * 15,
]
_INVALID_TIME_STEPS = [
    [],
    [timedelta(0)] * 3,
    [DAY] * 5 + [timedelta(0)] + [DAY] * 5,
    [DAY] * 5 + [HOUR] + [DAY] * 5,
    [HOUR, 2 * HOUR, 3 * HOUR, DAY, DAY],
]


def tables(seed=0):
    """Generate the rows for each table, keyed by table name."""
    rng = random.Random(seed)
    years = [1955, 1969, 1979, 2007, 2019]
    month_days = [(3, 9), (9, 20), (12, 28)]
    start_dates = {
        basin: datetime(rng.choice(years), *rng.choice(month_days)) for basin in BASINS
    }
    table_rows = {
        **_forcing(rng, start_dates),
        "flow_observations": [
            row
            for basin in BASINS[1:]
            for row in _make_observations(rng, basin, start_dates[basin])
        ],
        "archive_listing": _make_listing(rng),
        "raw_files": _make_id_lists(),
        "exclusion_register": _register(),
        "flagged_basins": _make_flagged_basins(rng),
        "basin_attributes": _make_attributes(rng),
        "basin_outlines": _make_outlines(rng),
        "border_outlines": _make_borders(),
    }
    _add_tributaries(rng, table_rows)
    return table_rows


def _add_tributaries(rng, table_rows):
    """Add upstream gauges to a few basins, each with roughly half the downstream discharge and different gaps."""
    for i, (country, station) in enumerate(BASINS[1:7] * 2):
        key = _basin_key((country, f"T{i}"))
        table_rows["basin_attributes"].append(
            {**key, "row_id": 10**6 + i, "downstream_id": station}
        )
        downstream_rows = [
            row
            for row in table_rows["flow_observations"]
            if (row["country"], row["station_id"]) == (country, station)
        ]
        for row in (row for row in downstream_rows if rng.random() < 0.9):
            table_rows["flow_observations"].append(
                {**row, **key, "q_obs": (row["q_obs"] or 0) / 2 + rng.randrange(4) / 4}
            )


def _basin_key(basin):
    return {"country": basin[0], "station_id": basin[1]}


def _forcing(rng, start_dates):
    table_rows = {source.table: [] for source in SOURCES}
    for i, basin in enumerate(BASINS):
        for source in rng.sample(
            SOURCES, [4, 1, 4, 4, 2, 4, 4, 1, 4, 3, 4, 4, 0][i % 13]
        ):
            table_rows[source.table] += _make_series(
                rng, basin, source, start_dates[basin]
            )
    return table_rows


def _make_series(rng, basin, source, start_date):
    timestamps = [start_date + rng.choice([0, 0, 12, 5.5]) * HOUR]
    for step in rng.choice(
        _INVALID_TIME_STEPS if rng.random() < 0.1 else _VALID_TIME_STEPS
    ):
        timestamps.append(timestamps[-1] + step)
    missing_date = rng.choice(timestamps).date()
    hru_ids = [0, 1] if rng.random() < 0.03 else [rng.choice([0, 0, 7])]
    files = {
        "a.nc": timestamps[:20],
        "b.nc": timestamps[20:],
        "b.nc.tmp": [timestamps[-1] + 50 * DAY, *timestamps[:3]],
    }
    if rng.random() < 0.1:
        files |= {"B_v2.nc": timestamps[15:30], "é_v3.nc": timestamps[18:22] * 2}
    if rng.random() < 0.03:
        files = {"a.tmp.nc": timestamps}
    rows = []
    for name, file_timestamps in files.items():
        loaded_at = rng.choice(
            [datetime(2023, 12, 5), datetime(2024, 2, 29, 23, 59), datetime(2024, 3, 1)]
        )
        file_metadata = {
            **_basin_key(basin),
            "file_name": f"{source.name}_{name}",
            "loaded_at": loaded_at,
        }
        for ts in file_timestamps:
            for hru in hru_ids:
                values = {
                    variable: _make_measurement(rng, ts.date() == missing_date)
                    for variable in source.variables
                }
                rows.append({**file_metadata, "hru": hru, "ts": ts, **values})
    return rows


def _make_measurement(rng, is_missing):
    if is_missing:
        return rng.choice([None, NAN])
    return rng.choice(
        [None, NAN, 0.0, 0.0, 1.0, -2.5, 400.0] + [rng.randrange(999) / 8] * 5
    )


def _make_observations(rng, basin, start_date):
    first_ts = (
        start_date
        + rng.choice([-3, -3, -3, -3, 5000]) * DAY
        + rng.choice([0] * 15 + [6]) * HOUR
    )
    timestamps = [
        first_ts + offset * DAY
        for offset in range(rng.choice([1, 12, 80, 80, 80]))
        if rng.random() < 0.95
    ]
    timestamps += rng.choices(timestamps or [first_ts], k=4) + [
        first_ts + 7 * HOUR,
        first_ts + rng.choice([1, 1200]) * DAY,
    ]
    constant_flow = rng.choice([None] * 8 + [0.0, 0.1])
    rows = []
    for seq, ts in enumerate(timestamps):
        valid_flow = rng.randrange(40) / 4 if constant_flow is None else constant_flow
        q_obs = rng.choice([valid_flow] * 25 + [None, NAN, -1.0])
        flags = {flag: rng.choice([0, 0, 1, None]) for flag in DISCHARGE_FLAGS}
        rows.append(
            {**_basin_key(basin), "seq": 3 * seq - 5, "ts": ts, "q_obs": q_obs, **flags}
        )
    rng.shuffle(rows)
    return rows


def _make_listing(rng):
    paths = [
        "README",
        "basin_data/USA_index.txt",
        "basin_data/usa_01/forcing/lumped/ERA5.nc",
        "basin_data/USA_1_2/forcing/lumped/ERA5.nc",
        "basin_data/USA_/forcing/lumped/ERA5.nc",
        "old/basin_data/USA_77/forcing/lumped/ERA5.nc",
        "basin_data/USA_88/notes/deep/er.txt",
        "output/USA_4sources/99.csv",
        "output/USA_4sources/88.csv\n",
    ]
    for country, station in BASINS[:-3] + BASINS[-2:]:
        basin_dir = f"basin_data/{country}_{station}"
        standard_paths = [
            f"{basin_dir}/forcing/lumped/{source.name}_{part}.nc"
            for source in SOURCES
            for part in "aB"
        ]
        standard_paths.append(
            f"{basin_dir}/observations/{country}_{station}_daily_flow_observations.nc"
        )
        edge_case_paths = [
            f"{basin_dir}/forcing/lumped/ERA5_vs_RDRS (révisé).nc",
            f"{basin_dir}/forcing/lumped/era5_c.nc",
            f"{basin_dir}/forcing/lumped/.tmp_daymet",
            f"{basin_dir}/forcing/lumped/old/ERA5_a.nc",
            f"{basin_dir}/observations/USA_0_daily_flow_observations.nc",
            f"{basin_dir}/observations/ERA5.nc.tmp",
            f"output/{country}_4sources/{station}.csv",
            f"output/{country}_4sources/{station}.csv.tmp",
            f"output/{country}_testing/{station}.csv",
        ]
        keep_prob = rng.choice([0.2, 0.9, 0.9])
        paths += [path for path in standard_paths if rng.random() < keep_prob] + [
            path for path in edge_case_paths if rng.random() < 0.3
        ]
    return [
        {
            "file_path": path,
            "size_bytes": rng.randrange(2**33),
            "modified_at": datetime(2024, 1, rng.randint(1, 6)),
        }
        for path in paths
    ]


def _make_id_lists():
    files = {
        "lists/allow_a.txt": b"USA_00000001\r\nCAN_02AB002 \t\r\n\r\nUSA\nXXX_ 00000005\nUSA_00000001\nCAN_03ab003",
        "lists/allow_é +1%.txt": "ÉÉÉ_00000007\n    \n USA_00000009\n".encode(),
        "lists/allow_empty.txt": b"",
        "lists/ids_a.txt": b"00000011\n 00000011\r\n0000\r0012\n",
        "lists/other.txt": b"USA_00000013\n",
        "lists/old/allow_a.txt": b"USA_00000014\n",
    }
    return [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]


def _register():
    exclusions = [
        ("CAN", "00000003", "NO DISCHARGE VALUES AVAILABLE"),
        ("CAN", "00000003", "NO DISCHARGE VALUES AVAILABLE"),
        ("USA", "00000003", None),
        (None, "04AB004", 'Gauge "B",\r\nsince 1990: no discharge values available.'),
        ("USA", "00000006", "No discharge  values available"),
        ("USA", " 00000007", "No discharge values available"),
        ("USA", None, "No discharge values available"),
        (None, None, None),
        *(
            ("USA", f"000000{number}", "No discharge values available")
            for number in (19, 20, 21, 22)
        ),
    ]
    return [
        {"country": c, "station_id": s, "missing_kind": c and "n/a", "reason": r}
        for c, s, r in exclusions
    ]


def _make_flagged_basins(rng):
    basin_ids = [
        None,
        "",
        "1234567890",
        " 5",
        "404",
        "1",
        "1",
        *(str(number) for number in range(2, 20)),
    ]
    fail_counts = {
        "mixed": [None, -3, 11, 24, 50],
        "level": [7, None],
        "unknown": [None],
    }
    return [
        {"list_name": name, "basin": basin, "fail_count": rng.choice(choices)}
        for name, choices in fail_counts.items()
        for basin in rng.sample(basin_ids, 18)
    ]


def _make_attributes(rng):
    texts = [
        None,
        "",
        " both ends ",
        'a "b", c\\',
        "one\ntwo\r\nthree\rfour\n",
        "n/a",
        "#ñ\t",
        '""',
        "null",
    ]
    texts.append("long" * 8000)
    keys = [*BASINS[2:], *rng.sample(BASINS, 6), (None, "00000001"), ("USA", None)]
    rng.shuffle(keys)

    def inject_missing(value):
        return rng.choice([value] * 14 + [None, NAN])

    return [
        {
            **_basin_key(basin),
            "station_name": rng.choice(texts),
            "gauge_lon": inject_missing(-100 + rng.randrange(17) / 2),
            "gauge_lat": inject_missing(40 + rng.randrange(17) / 2),
            "area_km2": inject_missing(
                rng.choice([0.0, -4.0, 1e-7 / 3, 9000.0, 38000.0, 80000.0])
            ),
            "mean_elev_m": inject_missing(rng.uniform(0, 3000)),
            "mean_slope_deg": inject_missing(
                rng.choice([rng.uniform(0, 30)] * 9 + [float("inf")])
            ),
            "forest_frac": inject_missing(rng.random()),
            "soil_depth_m": inject_missing(0.1),
            "utc_offset_min": rng.choice([None, -210, -480, 60]),
            "downstream_id": rng.choice(
                [None, "nowhere", basin[1], *(s for c, s in BASINS if c == basin[0])]
            ),
            "remarks": rng.choice(texts),
        }
        for basin in keys
    ]


def _make_outlines(rng):
    def make_geometries():
        x, y = rng.randint(-101, -95), rng.randint(39, 45)
        square = box(x, y, x + 4, y + 4)
        return [
            [square],
            [square[:-1]],
            [square[::-1]],
            [
                [],
                square,
                box(x + 1, y + 1, x + 3, y + 3)[::-1],
                box(x + 1.5, y + 1.5, x + 2.5, y + 2.5),
            ],
            [box(x, y, x + 1, y + 1), box(x + 2, y + 2, x + 3, y + 5)],
            [ring((x, y), (x + 2, y + 4), (x + 4, y), (x + 2, y + 2))],
            [box(x - 1e-3, y - 1e-3, x + 1e-3, y + 1e-3)],
            [box(-170, 5, -20, 80)],
            [ring((x, y), (x + 1, y + 1), (x + 2, y + 2), (x, y))],
            [ring((x, y))],
            None,
            [],
            [[]],
            [square, None],
            [[*square, None]],
            [ring((x, y), (x, NAN), (x + 1, y))],
            [[*square, {"x": None, "y": 1.0}]],
        ]

    keys = [
        *BASINS[3:],
        *rng.sample(BASINS, 16),
        (None, "00000002"),
        ("USA", None),
        ("USA", None),
    ]
    rng.shuffle(keys)
    geometry_indices = [*range(17), *(i % 8 for i in range(len(keys)))]
    return [
        {
            **_basin_key(basin),
            "crs": rng.choice([None, "EPSG:4326"]),
            "rings": make_geometries()[geometry_index],
        }
        for basin, geometry_index in zip(keys, geometry_indices)
    ]


def _make_borders():
    lake = box(-99, 41, -97, 43)[::-1]
    island = box(-98.5, 41.5, -97.5, 42.5)
    return [
        {"division_name": "Lakeland", "rings": [box(-100, 40, -96, 44), lake, island]},
        {"division_name": None, "rings": [ring((-96, 40), (-96, 48), (-92, 40))]},
        {"division_name": "North", "country": "CAN", "rings": [box(-100, 44, -96, 48)]},
        {"division_name": "Abroad", "country": None, "rings": [box(-30, 0, -10, 10)]},
        {"division_name": "Unmapped", "rings": None},
        {"division_name": "Line", "rings": [ring((-99, 41), (-97, 43), (-99, 41))]},
    ]
