import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, transform

from basinflow.functions import dates, ids, stats
from basinflow.functions.columns import column_name, nan_to_null, text_literal
from basinflow.functions.projection import NORTH_AMERICA_ALBERS, Albers
from tests.support import NAN, day


def values(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_pad_station_id_adds_leading_zeros_without_truncating(spark):
    raw_ids = ["1234567", "01AB0012", "123456789", "", None]
    padded = values(
        spark, *(ids.pad_station_id(lit(raw_id).cast("string")) for raw_id in raw_ids)
    )
    assert padded == ["01234567", "01AB0012", "123456789", "00000000", None]


def test_basin_name_splits_into_country_and_station_id(spark):
    name = ids.basin_name(lit("CAN"), lit("01AD002"))
    assert values(
        spark, name, ids.extract_country(name), ids.extract_station_id(name)
    ) == ["CAN_01AD002", "CAN", "01AD002"]


def test_match_sources_returns_every_source_in_file_name(spark):
    matches = (
        ids.match_sources(lit(name), ["ERA5", "RDRS"])
        for name in ("RDRS_vs_ERA5.nc", "era5.nc")
    )
    assert values(spark, *matches) == [["ERA5", "RDRS"], []]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (
            "1950-01-01",
            "2019-12-31",
            [70.0, 1950, 2010, [1950, 1960, 1970, 1980, 1990, 2000, 2010]],
        ),
        ("1979-12-31", "1980-01-01", [0.0, 1970, 1980, [1979]]),
        ("1987-06-15", "2023-01-02", [35.6, 1980, 2020, [1987, 1997, 2007, 2017]]),
        ("2001-01-01", "2000-01-02", [-1.0, 2000, 2000, []]),
    ],
)
def test_spans_and_decades(spark, start, end, expected):
    start, end = lit(day(start)), lit(day(end))
    columns = dates.span_years(start, end), dates.decade_of(start), dates.decade_of(end)
    assert values(spark, *columns, dates.ten_year_ticks(start, end)) == expected


def test_microseconds_round_trip_before_epoch_and_in_dst_gap(spark):
    for text in ("1950-03-04 05:06:07.000009", "2019-03-10 02:30:00"):
        timestamp = lit(text).cast("timestamp_ntz")
        micros, restored = values(
            spark,
            dates.to_micros(timestamp),
            dates.from_micros(dates.to_micros(timestamp)),
        )
        assert (micros, str(restored)) == (np.datetime64(text, "us").astype(int), text)


@pytest.mark.parametrize(
    "numbers",
    [[5.0, 5.0], [tenths / 10 for tenths in range(3, 704, 7)], [-3.0, 0.0, 17.0]],
)
def test_histogram_bins_match_numpy(spark, numbers):
    edges = stats.histogram_edges(lit(min(numbers)), lit(max(numbers)), 20)
    actual_edges, bins = values(
        spark, edges, transform(lit(numbers), lambda x: stats.histogram_bin(x, edges))
    )
    counts, expected_edges = np.histogram(numbers, 20)
    assert actual_edges == expected_edges.tolist()
    assert np.bincount(bins, minlength=20).tolist() == counts.tolist()


def test_minmax_scale(spark):
    cases = [
        (11, 11, 50),
        (24, 11, 50),
        (7, 7, 7),
        (None, 7, 7),
        (2**31 - 1, -(2**31), 2**31 - 1),
    ]
    assert values(spark, *(stats.minmax_scale(*map(lit, case)) for case in cases)) == [
        0,
        1 / 3,
        0,
        None,
        1,
    ]


def test_column_helpers_handle_special_characters(spark):
    df = spark.createDataFrame([(NAN, 1.5)], ["RDRS_v2.1_P_TT_1.5m", "a`b"])
    assert nan_to_null(df).first().asDict() == {"RDRS_v2.1_P_TT_1.5m": None, "a`b": 1.5}
    assert values(spark, expr(text_literal("it's \\n"))) == ["it's \\n"]
    assert values(spark, column_name(lit("RDRS_v2.1_P_TT_1.5m"))) == [
        "rdrs_v2_1_p_tt_1_5m"
    ]


SNYDER_EXAMPLE_PROJECTION = Albers(
    "", (29.5, 45.5), -96.0, 23.0, axis=6_378_206.4, eccentricity_squared=0.00676866
)


@pytest.mark.parametrize(
    ("projection", "degrees", "metres", "precision"),
    [
        (NORTH_AMERICA_ALBERS, (-96.0, 40.0), (0, 0), 1e-6),
        (NORTH_AMERICA_ALBERS, (-75.0, 35.0), (1_803_307.67, -387_072.79), 0.005),
        (NORTH_AMERICA_ALBERS, (285.0, 35.0), (1_803_307.67, -387_072.79), 0.005),
        (SNYDER_EXAMPLE_PROJECTION, (-75.0, 35.0), (1_885_472.7, 1_535_925.0), 0.05),
    ],
)
def test_albers_projection(spark, projection, degrees, metres, precision):
    (point,) = values(spark, projection.point(*map(lit, degrees)))
    assert tuple(point) == pytest.approx(metres, abs=precision)
