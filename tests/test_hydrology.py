"""Test baseflow, river networks and sketches against reference implementations and exact counts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from basinflow.operators.network import find_river_outlets
from basinflow.queries import common_sql, hydrology, quality
from tests.support import assert_same_table, collect_sorted_rows, run_sql, table


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def reference_baseflow(flows):
    baseflow = flows[:1]
    for previous, current in zip(flows, flows[1:]):
        baseflow.append(
            min(current, 0.925 * baseflow[-1] + 0.0375 * (current + previous))
        )
    return baseflow


def test_baseflow(spark, folder):
    runs = {}
    daily_rows = run_sql(
        f"WITH {common_sql.ENTRIES} FROM discharge ORDER BY ALL", folder
    ).to_pylist()
    for index, row in enumerate(daily_rows):
        runs.setdefault(
            (row["country"], row["station_id"], row["date"].toordinal() - index), []
        ).append(row)
    expected = [
        {**row, "run_start": run[0]["date"], "baseflow": baseflow}
        for run in runs.values()
        for row, baseflow in zip(
            run,
            reference_baseflow(
                reference_baseflow(
                    reference_baseflow([row["q_obs"] for row in run])[::-1]
                )[::-1]
            ),
        )
    ]
    actual = hydrology.baseflow_separation(spark, folder).toArrow()
    assert_same_table(actual, pa.Table.from_pylist(expected, actual.schema))


def traverse_river_network(links):
    outlets, upstream_counts = {}, Counter()
    for start in links:
        path = [start]
        while links[path[-1]] in links and links[path[-1]] not in path:
            path.append(links[path[-1]])
        upstream_counts.update(path[1:])
        outlets[start] = (
            (None, None) if links[path[-1]] in links else (path[-1], len(path) - 1)
        )
    return sorted(
        ("USA", station, *outlets[station], upstream_counts[station])
        for station in links
    )


NETWORKS = {
    "only outlets": [None, 99],
    "one long river": [*range(1, 130), None],
    "a river as long as a power of two": [*range(1, 9), None],
    "one hub": [None, *[0] * 300],
    "a long loop": [*range(1, 37), 0],
    "a long way into a link to itself": [*range(1, 40), 39],
    "loops beside a longer river": [1, 0, 3, 4, 2, 2, *range(7, 50), None],
    "at random": random.Random(1).choices(range(410), k=400),
}


@pytest.mark.parametrize("targets", NETWORKS.values(), ids=NETWORKS)
def test_river_outlets(spark, targets):
    links = {
        str(station): None if target is None else str(target)
        for station, target in enumerate(targets)
    }
    rows = [
        {"station_id": station, "downstream_id": target}
        for station, target in links.items()
    ]
    assert collect_sorted_rows(
        find_river_outlets(table(spark, "basin_attributes", rows))
    ) == traverse_river_network(links)


def assert_quantiles_within_rank_error(rows, groups):
    assert len(rows) == len(groups)
    for country, variable, month, n_values, *quantiles in rows:
        values = np.sort(groups[country, variable, month])
        assert n_values == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = np.searchsorted(values, value, "left") + 1
            max_rank = np.searchsorted(values, value, "right")
            assert min_rank <= max_rank
            assert (
                max(
                    min_rank - probability * n_values, probability * n_values - max_rank
                )
                <= 0.002 * n_values + 1
            )


@pytest.mark.parametrize("size", ["awkward", "sf0.1"])
def test_approximate_quantiles(spark, data_root, awkward_dir, size):
    input_dir = awkward_dir if size == "awkward" else f"{data_root}/{size}"
    sql = f"""
        WITH {common_sql.FINISHED_SAMPLES} SELECT country, variable, month(ts), list(value)
        FROM (UNPIVOT era5 ON {", ".join(common_sql.ERA5_VARIABLES)} INTO NAME variable VALUE value) GROUP BY ALL"""
    groups = {
        row[:3]: row[3]
        for row in run_sql(sql, input_dir).to_pandas().itertuples(index=False)
    }
    assert_quantiles_within_rank_error(
        collect_sorted_rows(quality.forcing_quantiles(spark, input_dir)), groups
    )


def test_estimated_basin_days(spark, data_root):
    sql = f"""
        WITH {common_sql.SAMPLES}
        SELECT coalesce(source, 'all'), year(ts) // 10 * 10 AS decade, count(*),
               count(DISTINCT (country, station_id)), count(DISTINCT (country, station_id, date))
        FROM samples GROUP BY decade, ROLLUP (source) ORDER BY ALL"""
    exact = list(run_sql(sql, f"{data_root}/sf0.1").to_pandas().itertuples(index=False))
    estimated = collect_sorted_rows(
        quality.basin_days_estimate(spark, f"{data_root}/sf0.1")
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.02)
