"""Tests that daily samples pass through resampling without a shuffle, whether their cadence is inferred or declared."""

import re
from dataclasses import replace

import pytest

from basinflow.operators.daily import resample_unless_daily, resample_to_daily
from basinflow.plans.training import build_training_data
from basinflow.settings import DAYMET, Rule, Settings
from basinflow.sources.tables import read_samples
from tests.support import (
    at,
    day,
    get_physical_plan,
    collect_sorted_rows,
    table,
    write_data_set,
)

RULES = [Rule("prcp", "sum", "total")]
DECLARED_DAILY, DECLARED_HOURLY = (
    replace(DAYMET, step_hours=hours, regular=True) for hours in (24, 1)
)
SERIES = {
    "daily": {"2000-01-01 12:00": 1.0, "2000-01-02 12:00": None},
    "hourly": {
        "2000-01-01 01:00": 1.0,
        "2000-01-01 02:00": 2.0,
        "2000-01-02 03:00": None,
    },
}
EXPECTED = {"daily": [(True, 1), (True, None)], "hourly": [(False, 3), (False, 0)]}


def make_samples(spark, directory, *stations):
    rows = [
        {"station_id": station, "ts": at(ts), "prcp": prcp}
        for station in stations
        for ts, prcp in SERIES[station.rstrip("2")].items()
    ]
    return read_samples(spark, write_data_set(directory, daymet_forcing=rows), DAYMET)


def get_plan_operators(df):
    """Return the unions, hash exchanges and `prcp` scans in the physical plan, in top-down order."""
    return re.findall(
        r"Union|Exchange hash|(?<=FileScan parquet )\[[^]]*prcp", get_physical_plan(df)
    )


@pytest.mark.parametrize(
    "stations",
    [["daily"], ["daily", "daily2", "hourly"], ["daily", "hourly", "hourly2"]],
)
def test_daily_values_are_not_shuffled(spark, tmp_path, stations):
    daily_df = resample_unless_daily(
        make_samples(spark, tmp_path, *stations), RULES, DAYMET
    )
    operators = [
        "scan" if "prcp" in operator else operator
        for operator in get_plan_operators(daily_df)
    ]
    union_plans = [
        ["Union", "scan", "Exchange hash", "scan"],
        ["Union", "Exchange hash", "scan", "scan"],
    ]
    assert operators in ([["scan"]] if stations == ["daily"] else union_plans)
    assert len(get_plan_operators(daily_df.where("passed_through"))) == 1
    rows = collect_sorted_rows(
        daily_df, "station_id", "date", "passed_through", "total"
    )
    assert [row[2:] for row in rows] == [
        row for station in stations for row in EXPECTED[station.rstrip("2")]
    ]


def test_declared_cadence_skips_inference_from_timestamps(spark, tmp_path):
    samples_df = make_samples(spark, tmp_path, "hourly")
    n_jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup())
    daily_df = resample_unless_daily(samples_df, RULES, DECLARED_DAILY)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup()) == n_jobs
        and len(get_plan_operators(daily_df)) == 1
    )
    assert collect_sorted_rows(daily_df, "passed_through", "total") == [
        (True, None),
        (True, 1),
        (True, 2),
    ]
    assert collect_sorted_rows(
        resample_unless_daily(samples_df, RULES, DECLARED_HOURLY), "total"
    ) == [(0,), (3,)]


@pytest.mark.parametrize(
    ("source", "missing"), [(DECLARED_DAILY, None), (DECLARED_HOURLY, 0), (DAYMET, 0)]
)
def test_declared_cadence_determines_whether_missing_total_is_null_or_zero(
    spark, source, missing
):
    every_other_day = [{"ts": at("2000-01-01"), "prcp": 1.0}, {"ts": at("2000-01-03")}]
    samples_df, observations_df = (
        table(spark, name, every_other_day)
        for name in (DAYMET.table, "flow_observations")
    )
    expected = [(day("2000-01-01"), 1), (day("2000-01-03"), missing)]
    assert (
        collect_sorted_rows(
            resample_to_daily(samples_df, RULES, source), "date", "total"
        )
        == expected
    )
    training = build_training_data(
        {source: samples_df},
        observations_df,
        Settings(sources=(source,), inputs=("prcp",)),
    )
    assert collect_sorted_rows(training.table, "date", "prcp") == expected
