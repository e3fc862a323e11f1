from datetime import timedelta

import pytest

from basinflow.queries.hydrology import fill_discharge_gaps
from basinflow.queries.hydrology_sql import FILL_DISCHARGE_GAPS
from tests.support import (
    NAN,
    assert_same_table,
    at,
    collect_sorted_rows,
    run_sql,
    write_data_set,
)

START = at("2000-01-01")
FLOW = [float(1 + day * day % 7) for day in range(40)]


def record(station_id, flows, country="USA"):
    days = ((day, flow) for day, flow in flows.items() if flow != "absent")
    return [
        {
            "country": country,
            "station_id": station_id,
            "ts": START + timedelta(n),
            "q_obs": q,
        }
        for n, q in days
    ]


def make_scaled_flows(factor, days=range(40), noise=0.0):
    return {day: factor * FLOW[day] + noise * (day % 2) for day in days}


def test_gaps_are_filled_from_best_available_donor(spark, tmp_path, as_if_large):
    observations = [
        *record(
            "main",
            make_scaled_flows(2)
            | {0: None, 5: None, 6: NAN, 7: -1.0, 8: "absent", 9: None, 39: "absent"},
        ),
        *record("twinB", make_scaled_flows(4) | {7: None, 8: None, 9: None}),
        *record(
            "twinA",
            make_scaled_flows(1) | {6: None, 7: None, 8: None, 9: None, 20: None},
        ),
        *record("noisy", make_scaled_flows(1, noise=0.5) | {9: None}),
        *record("short", make_scaled_flows(1, range(5, 39))),
        *record("flat", dict.fromkeys(range(40), 3.0)),
        *record("contrary", {day: 9 - flow for day, flow in enumerate(FLOW)}),
        *record("far", make_scaled_flows(1)),
        *record("abroad", make_scaled_flows(1), country="CAN"),
    ]
    links = [(name, "main") for name in ("twinA", "twinB", "short", "flat", "contrary")]
    links += [("main", "noisy"), ("noisy", "main"), ("far", "far"), ("far", "main")]
    attributes = [
        {"station_id": station, "downstream_id": downstream}
        for station, downstream in links
    ]
    attributes.append(
        {"country": "CAN", "station_id": "abroad", "downstream_id": "main"}
    )
    input_dir = write_data_set(
        tmp_path / "in", flow_observations=observations, basin_attributes=attributes
    )
    estimates = fill_discharge_gaps(spark, input_dir, str(tmp_path))

    shared_days = [day for day in range(1, 39) if not 5 <= day <= 9]
    ratio = sum(make_scaled_flows(2, shared_days).values()) / sum(
        make_scaled_flows(1, shared_days, noise=0.5).values()
    )
    assert collect_sorted_rows(
        estimates.selectExpr(
            "station_id", "day(date) - 1", "donor_id", "n_shared", "q_filled"
        )
    ) == [
        ("main", 5, "twinA", 32, 2 * FLOW[5]),
        ("main", 6, "twinB", 33, 2 * FLOW[6]),
        ("main", 7, "noisy", 33, pytest.approx(ratio * (FLOW[7] + 0.5))),
        ("main", 8, "noisy", 33, pytest.approx(ratio * FLOW[8])),
        ("twinA", 20, "main", 32, FLOW[20]),
    ]
    assert_same_table(estimates.toArrow(), run_sql(FILL_DISCHARGE_GAPS, input_dir))

    filled = spark.read.parquet(f"{tmp_path}/filled_discharge")
    observed = [
        (row["station_id"], row["ts"].date(), row["q_obs"])
        for row in observations
        if (row["q_obs"] or -1) > 0
    ]
    assert collect_sorted_rows(
        filled.where("NOT estimated"), "station_id", "date", "q_obs"
    ) == sorted(observed)
    assert filled.where(
        "estimated = (q_obs IS NOT NULL) OR estimated = (q_filled IS NULL)"
    ).isEmpty()
