"""Tests for the invariants of daily aggregation."""

import math
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basinflow.operators.daily import (
    align_sources,
    aggregate_local_days,
    resample_to_daily,
)
from basinflow.settings import DEFAULTS, EM_EARTH
from tests.support import NAN, assert_same_table, at, table

RULES = DEFAULTS.rules(EM_EARTH)
VALUES = st.one_of(
    st.sampled_from([None, NAN]),
    st.integers(-400, 400).map(lambda eighths: eighths / 8),
)
SAMPLES = st.lists(
    st.fixed_dictionaries(
        {
            "station_id": st.sampled_from(["01", "1"]),
            "hru": st.integers(0, 1),
            "ts": st.integers(-60, 60).map(
                lambda hours: at("1970-01-01") + timedelta(hours=hours)
            ),
            "prcp": VALUES,
            "tmean": VALUES,
        }
    ),
    min_size=60,
    max_size=120,
)


def total_precipitation(rows):
    return sum(
        row["prcp"]
        for row in rows
        if row["prcp"] is not None and not math.isnan(row["prcp"])
    )


@given(rows=SAMPLES)
def test_daily_resampling_preserves_total_and_ignores_row_order_and_file_splits(
    spark, rows
):
    days = resample_to_daily(table(spark, EM_EARTH.table, rows), RULES).toArrow()
    redistributed_rows = [
        {**row, "file_name": f"{index % 7}.nc"}
        for index, row in enumerate(reversed(rows))
    ]
    assert_same_table(
        resample_to_daily(
            table(spark, EM_EARTH.table, redistributed_rows).repartition(5), RULES
        ).toArrow(),
        days,
    )

    days = days.to_pandas()
    assert days.prcp_em_earth.sum() == total_precipitation(rows)
    days_with_tmean = days.dropna(subset="tmean")
    assert days_with_tmean.tmean.between(
        days_with_tmean.tmean_min, days_with_tmean.tmean_max
    ).all()


@given(rows=SAMPLES, offset=st.integers(-720, 840))
def test_local_day_aggregation_includes_all_samples_for_any_utc_offset(
    spark, rows, offset
):
    attributes = table(
        spark, "basin_attributes", [{"utc_offset_min": offset}, {"utc_offset_min": 1}]
    )
    days = aggregate_local_days(
        table(spark, EM_EARTH.table, rows), attributes, RULES
    ).toPandas()
    assert (days.n_samples.sum(), days.prcp_em_earth.sum()) == (
        len(rows),
        total_precipitation(rows),
    )


def test_align_sources_rejects_unsupported_join_type():
    with pytest.raises(ValueError, match="left"):
        align_sources({}, {}, how="left")
