"""Test cadence inference, gap detection and validation against a reference that sorts each full series."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate, pairwise

from hypothesis import given
from hypothesis import strategies as st

from basinflow.operators.cadence import (
    infer_cadence,
    find_series_gaps,
    compute_time_steps,
)
from basinflow.plans.training import build_training_data
from basinflow.settings import BASIN, EM_EARTH, Settings
from tests.support import at, collect_sorted_rows, table

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
STEPS = [
    0 * HOUR,
    MICROSECOND,
    HOUR / 2,
    HOUR,
    HOUR,
    3 * HOUR,
    23 * HOUR,
    DAY,
    DAY,
    DAY,
    2 * DAY,
    900 * DAY,
]


@st.composite
def many_series(draw):
    """Generate timestamps by station. Each series uses only a few step lengths, so that ties are common."""
    rng = draw(st.randoms(use_true_random=True))
    series = {}
    for station in range(400):
        steps = rng.choices(rng.sample(STEPS, 3), k=rng.choice([0, 1, 2, 4, 6, 9, 40]))
        start = at(rng.choice(["1969-12-30 22:00", "2019-03-09 02:30"]))
        series[f"{station:03d}"] = list(accumulate(steps, initial=start))
    return series


def make_samples(spark, series):
    rows = [
        {"station_id": station, "ts": ts}
        for station, timestamps in series.items()
        for ts in timestamps
    ]
    return table(spark, EM_EARTH.table, rows).repartition(3)


def most_common_step(timestamps):
    counts = Counter(ts - prev_ts for prev_ts, ts in pairwise(sorted(set(timestamps))))
    return min(counts.items(), key=lambda item: (-item[1], item[0]), default=(None, 0))


@given(series=many_series())
def test_steps_cadence_and_gaps_match_reference(spark, series):
    steps, cadences, gaps = [], [], []
    for station, timestamps in series.items():
        cadence, count = most_common_step(timestamps)
        cadences.append(
            (
                station,
                len(set(timestamps)),
                cadence and cadence // MICROSECOND,
                count,
                cadence == DAY,
            )
        )
        steps.append(("USA", station, timestamps[0], None))
        for prev_ts, ts in pairwise(sorted(set(timestamps))):
            steps.append(("USA", station, ts, (ts - prev_ts) // MICROSECOND))
            if ts - prev_ts > cadence:
                gaps.append(
                    ("USA", station, prev_ts, ts, -((prev_ts - ts) // cadence) - 1)
                )

    samples = make_samples(spark, series)
    for expected_step in (HOUR, DAY, 7 * MICROSECOND):
        inferred = infer_cadence(samples, BASIN, expected_step // MICROSECOND)
        assert (
            collect_sorted_rows(
                inferred,
                "station_id",
                "n_stamps",
                "cadence_us",
                "n_at_cadence",
                "is_daily",
            )
            == cadences
        )
    assert collect_sorted_rows(compute_time_steps(samples, BASIN)) == steps
    assert collect_sorted_rows(find_series_gaps(samples, BASIN)) == gaps


@given(series=many_series())
def test_validation_detects_daily_series_without_computing_every_step(spark, series):
    rejections, totals = [], []
    for station, timestamps in series.items():
        is_daily = most_common_step(timestamps)[0] == DAY
        if len(set(timestamps)) == 1:
            rejections.append((station, "one_sample"))
        elif is_daily and len({ts.date() for ts in timestamps}) < len(timestamps):
            rejections.append((station, "repeated_day"))
        else:
            totals.append((station, None if is_daily else 0.0))

    flow_rows = [
        {"station_id": station, "ts": at(str(timestamps[0].date()))}
        for station, timestamps in series.items()
    ]
    training = build_training_data(
        {EM_EARTH: make_samples(spark, series)},
        table(spark, "flow_observations", flow_rows),
        Settings(sources=(EM_EARTH,)),
    )
    assert collect_sorted_rows(training.rejected, "station_id", "reason") == rejections
    assert collect_sorted_rows(training.table, "station_id", "prcp_em_earth") == totals
