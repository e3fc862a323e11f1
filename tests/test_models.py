"""Test the models against reference solutions and evaluate them on held-out basins."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basinflow.models.clusters import CLUSTER_FEATURES, cluster_basins
from basinflow.models.recurrent import TABLE_SETTINGS, Reservoir, predict_discharge
from basinflow.models.runoff import fit_and_predict_runoff
from basinflow.plans.training import training_data_from_tables
from basinflow.queries import common_sql, conversion_sql, models
from basinflow.settings import DEFAULTS
from basinflow.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_same_table,
    at,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    table,
    write_data_set,
)

DAY_KEYS = ["country", "station_id", "date"]
WITH = f"""
    WITH {common_sql.FINISHED_SAMPLES}, {common_sql.ENTRIES}, {common_sql.ATTRIBUTES},
    weather AS (
        SELECT country, station_id, date, station_id[-1] IN ('0', '5') AS held_out,
               {common_sql.avg_columns_sql("prcp", "tmax", "tmin")}
        FROM daymet GROUP BY ALL)"""


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def saved_network(spark, data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("model")
    predictions = models.sequence_discharge_model(
        spark, f"{data_root}/sf0.001", str(output_dir)
    )
    return f"{output_dir}/recurrent_network", predictions.toArrow()


def predict_with(spark, data_dir, model_dir):
    daily_df = training_data_from_tables(spark, data_dir, TABLE_SETTINGS).table
    return predict_discharge(
        daily_df, read_table(spark, data_dir, "basin_attributes"), model_dir
    )


def relative_squared_error(rows):
    """Return the held-out MSE divided by the MSE of a baseline that predicts the training mean."""
    rows = rows.dropna(subset="runoff_mm")
    held_out = rows[rows.held_out]
    train_mean = rows[~rows.held_out].runoff_mm.mean()
    return ((held_out.predicted_mm - held_out.runoff_mm) ** 2).mean() / (
        (train_mean - held_out.runoff_mm) ** 2
    ).mean()


def test_basin_regressions_match_ridge_solution(spark, folder):
    lags = " NATURAL JOIN ".join(
        f"(SELECT country, station_id, date + {lag} AS date, prcp AS b{lag} FROM weather)"
        for lag in range(4)
    )
    samples = (
        run_sql(f"{WITH} FROM discharge NATURAL JOIN {lags}", folder)
        .to_pandas()
        .dropna()
    )
    actual = models.basin_discharge_regression(spark, folder).toArrow()
    expected = []
    for basin, rows in samples.groupby(DAY_KEYS[:2]):
        if len(rows) >= 30 and rows.q_obs.nunique() > 1:
            x = np.column_stack([np.ones(len(rows)), rows[["b0", "b1", "b2", "b3"]]])
            y = rows.q_obs.to_numpy()
            coefficients = np.linalg.lstsq(
                np.vstack([x, np.eye(5)[1:]]), np.append(y, np.zeros(4)), rcond=None
            )[0]
            nse = 1 - ((y - x @ coefficients) ** 2).sum() / ((y - y.mean()) ** 2).sum()
            expected.append(
                dict(zip(actual.column_names, [*basin, len(rows), *coefficients, nse]))
            )
    assert_same_table(actual, pa.Table.from_pylist(expected, actual.schema))


def test_regional_runoff(spark, folder, data_dir, tmp_path):
    result = models.regional_runoff_model(spark, folder, str(tmp_path)).toArrow()
    sql = f"""{WITH}
        SELECT country, station_id, date, held_out, q_obs * 86.4 / area_km2 AS runoff_mm
        FROM discharge NATURAL JOIN weather NATURAL JOIN attributes WHERE prcp IS NOT NULL AND area_km2 > 0"""
    assert_same_table(result.drop_columns("predicted_mm"), run_sql(sql, folder))
    rows = result.to_pandas()
    assert np.isfinite(rows.predicted_mm).all() and (rows.predicted_mm >= 0).all()
    assert (tmp_path / "runoff_model/metadata").exists()
    if folder == data_dir:
        assert relative_squared_error(rows) < 0.5


def test_ice_classifier(spark, folder, data_dir, tmp_path):
    result = models.ice_flag_classifier(spark, folder, str(tmp_path)).toArrow()
    sql = f"""{WITH}
        SELECT country, station_id, date, held_out, q_obs_is_ice_affected AS label
        FROM first_entries JOIN weather USING (country, station_id)
        WHERE ts = date AND tmax IS NOT NULL AND tmin IS NOT NULL"""
    assert_same_table(result.drop_columns("ice_probability"), run_sql(sql, folder))
    rows = result.to_pandas()
    assert rows.ice_probability.between(0, 1).all()
    assert (tmp_path / "ice_model/metadata").exists()
    if folder == data_dir:
        held_out = rows[rows.held_out].dropna(subset="label")
        is_positive = held_out.label == 1
        auc = (
            held_out.ice_probability.rank()[is_positive].mean()
            - (is_positive.sum() + 1) / 2
        ) / (~is_positive).sum()
        assert auc > 0.95


def test_recurrent_network_predicts_every_day_in_training_table(
    spark, folder, data_dir
):
    result = models.sequence_discharge_model(spark, folder).toArrow()
    training_table = run_sql(conversion_sql.TRAINING_TABLE, folder)
    assert_same_table(
        result.select([*DAY_KEYS, "q_obs"]), training_table.select([*DAY_KEYS, "q_obs"])
    )
    rows = result.to_pandas()
    assert np.isfinite(rows.predicted_mm).all() and (rows.predicted_mm >= 0).all()
    observed = rows.dropna(subset="runoff_mm")
    np.testing.assert_allclose(
        observed.predicted_q * observed.runoff_mm,
        observed.predicted_mm * observed.q_obs,
    )
    if folder == data_dir:
        assert relative_squared_error(rows) < 0.5


def test_runoff_model_learns_from_large_floods_but_is_robust_to_extreme_outliers(
    spark, tmp_path
):
    def fit_and_predict(name, *floods):
        rows = [(False, 10.0 * rain, [float(rain)]) for rain in range(1, 41)] * 25
        rows += [(False, flood, [40.0]) for flood in floods] + [(True, None, [20.0])]
        daily_df = spark.createDataFrame(
            rows, "held_out boolean, runoff_mm double, features array<float>"
        )
        return (
            fit_and_predict_runoff(daily_df, f"{tmp_path}/{name}")
            .where("held_out")
            .first()
            .predicted_mm
        )

    baseline = fit_and_predict("usual")
    assert fit_and_predict("flood", 900.0) > baseline + 0.3
    assert fit_and_predict("absurd", 1e12, float("inf")) == pytest.approx(
        baseline, rel=0.01
    )


def test_vectorised_reservoir_states_match_per_basin_loop():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(2, 3))
    recurrent = rng.normal(size=(3, 3))
    leak = np.array([1, 0.5, 0.1])
    dates = [[0, 1, 2, 40, 45], [46], [3, 4]]
    inputs = [rng.normal(size=(len(days), 2)).tolist() for days in dates]
    expected = []
    for days, values in zip(dates, inputs):
        state = np.zeros(3)
        for gap, value in zip(np.diff(days, prepend=0), values):
            state = state * (gap <= 5)
            state = state + leak * (
                np.tanh(value @ weights + state @ recurrent) - state
            )
            expected.append(state)
    reservoir = Reservoir(
        [], [], [], weights.tolist(), recurrent.tolist(), leak.tolist(), max_gap_days=5
    )
    states = reservoir.states(pa.array(dates), pa.array(inputs))
    assert states.value_lengths().to_pylist() == [5, 1, 2]
    np.testing.assert_allclose(states.flatten().to_pylist(), expected, atol=1e-6)


@pytest.mark.parametrize("batch_size", [1, 7, 10])
def test_reservoir_streams_bounded_batches_of_complete_basins(batch_size):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(2, 3)).tolist()
    recurrent = rng.normal(size=(3, 3)).tolist()
    reservoir = Reservoir([], [], [], weights, recurrent, [1, 0.5, 0.1], max_gap_days=5)
    basins = [
        (country, station)
        for station in (None, "01", "02")
        for country in ("CAN", "USA")
    ]
    dates = [list(range(10))] * len(basins)
    inputs = rng.normal(size=(len(basins), 10, 2)).tolist()
    daily_table = pa.Table.from_pylist(
        [
            dict(zip([*DAY_KEYS, "features"], [*basin, date, features]))
            for basin, basin_inputs in zip(basins, inputs)
            for date, features in enumerate(basin_inputs)
        ]
    )
    batches = list(reservoir.run(daily_table.to_batches(batch_size), days_at_once=15))
    result = pa.Table.from_batches(batches)
    assert max(map(len, batches)) <= 20 and result.select(DAY_KEYS).equals(
        daily_table.select(DAY_KEYS)
    )
    expected = reservoir.states(pa.array(dates), pa.array(inputs)).flatten()
    np.testing.assert_allclose(
        result["features"].to_pylist(), expected.to_pylist(), atol=1e-6
    )


def test_network_prediction_plan_avoids_collect_list(spark, data_root, saved_network):
    plan = get_physical_plan(
        predict_with(spark, f"{data_root}/sf0.001", saved_network[0])
    )
    assert "collect_list" not in plan


def test_saved_network_reproduces_original_predictions(spark, data_root, saved_network):
    model_dir, expected = saved_network
    assert_same_table(
        predict_with(spark, f"{data_root}/sf0.001", model_dir).toArrow(), expected
    )
    assert (
        Reservoir.load(spark, f"{model_dir}/reservoir").columns
        == DEFAULTS.value_columns[:-1]
    )


def test_network_is_invariant_to_sampling_interval_but_sensitive_to_humidity(
    spark, tmp_path, saved_network
):
    start = at("1980-06-01")
    cases = {"hourly": (1, 0.1), "sparse": (3, 0.1), "humid": (1, 0.9)}
    samples = [
        {
            "station_id": name,
            "ts": start + timedelta(hours=hour),
            "mtpr": 2**-11,
            "t": 290,
            "rh": humidity,
        }
        for name, (step, humidity) in cases.items()
        for hour in range(0, 24, step)
    ]
    observations = [{"station_id": name, "ts": start} for name in cases]
    input_dir = write_data_set(
        tmp_path, era5_forcing=samples, flow_observations=observations
    )
    actual = dict(
        collect_sorted_rows(
            predict_with(spark, input_dir, saved_network[0]),
            "station_id",
            "predicted_mm",
        )
    )
    assert 0 < actual["hourly"] == actual["sparse"] != actual["humid"]


def with_observations(data_dir, output_dir, replacements):
    """Create a data set with the given `flow_observations` columns replaced and return its path."""
    observations = run_sql(
        f"SELECT * REPLACE ({replacements}) FROM flow_observations", data_dir
    )
    pq.write_table(observations, output_dir / "flow_observations.parquet")
    for name in SCHEMAS.keys() - {"flow_observations"}:
        (output_dir / f"{name}.parquet").symlink_to(
            Path(data_dir, f"{name}.parquet").resolve()
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "output"),
    [
        (models.regional_runoff_model, "predicted_mm"),
        (models.sequence_discharge_model, "predicted_mm"),
        (models.ice_flag_classifier, "ice_probability"),
    ],
)
def test_held_out_observations_do_not_leak_into_predictions(
    spark, data_root, tmp_path, query, output
):
    original_dir = f"{data_root}/sf0.001"
    held_out = "station_id[-1] IN ('0', '5')"
    replacements = f"""
        if({held_out}, if(seq % 3 = 0, NULL, 7 * q_obs + 1), q_obs) AS q_obs,
        if({held_out}, 1 - q_obs_is_ice_affected, q_obs_is_ice_affected) AS q_obs_is_ice_affected"""
    baseline = query(spark, original_dir).toPandas()
    joined = baseline.merge(
        query(
            spark, with_observations(original_dir, tmp_path, replacements)
        ).toPandas(),
        on=DAY_KEYS,
    )
    assert joined.held_out_x.any()
    np.testing.assert_allclose(joined[f"{output}_x"], joined[f"{output}_y"], atol=1e-8)


@pytest.mark.parametrize(("flag", "expected"), [("0", 0.0), ("1", 1.0), ("2", 0.5)])
def test_ice_classifier_handles_single_class_or_no_valid_labels(
    spark, data_root, tmp_path, flag, expected
):
    input_dir = with_observations(
        f"{data_root}/sf0.001", tmp_path, f"{flag} AS q_obs_is_ice_affected"
    )
    assert collect_sorted_rows(
        models.ice_flag_classifier(spark, input_dir)
        .select("ice_probability")
        .distinct()
    ) == [(expected,)]


def test_clusters_are_compact_and_basins_are_assigned_to_nearest_centre(
    spark, folder, tmp_path
):
    assignments = models.basin_clusters(spark, folder, str(tmp_path)).toPandas()
    finite_predicate = " AND ".join(f"isfinite({name})" for name in CLUSTER_FEATURES)
    basins = run_sql(
        f"{WITH} FROM attributes WHERE {finite_predicate}", folder
    ).to_pandas()
    rows = pd.merge(basins, assignments, on=DAY_KEYS[:2], validate="1:1")
    assert len(rows) == len(basins) == len(assignments)

    features = rows[list(CLUSTER_FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).loc[
        :, features.nunique() > 1
    ]
    centres = points.groupby(rows.cluster).mean()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centres.to_numpy(), axis=2)
    assert list(centres.index) == list(range(6))
    np.testing.assert_allclose(
        rows.distance, distances[np.arange(len(rows)), rows.cluster], atol=1e-9
    )
    assert (distances.argmin(axis=1) == rows.cluster).mean() >= 0.97
    assert (rows.distance**2).sum() <= 0.6 * (points**2).sum().sum()
    assert spark.read.parquet(f"{tmp_path}/cluster_centres").count() == 6


@pytest.mark.parametrize(
    "heights", [[5, 5], [1, 2, 2, 3], [0] * 200 + [1e-3, 2e-3, 3e-3, 4e-3, 1000]]
)
def test_up_to_six_distinct_points_get_separate_clusters(spark, heights):
    rows = [
        {
            "station_id": str(index),
            **dict.fromkeys(CLUSTER_FEATURES, 0.1),
            "mean_elev_m": elevation,
        }
        for index, elevation in enumerate(heights)
    ]
    assignments, _ = cluster_basins(table(spark, "basin_attributes", rows))
    assert {row.cluster for row in assignments.collect()} == set(
        range(len(set(heights)))
    )
    assert assignments.where("distance > 1e-9").isEmpty()
