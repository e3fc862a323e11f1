"""A recurrent network that predicts discharge from the daily training tables.

The model is an echo state network with leaky units (Jaeger, Lukoševičius, Popovici and Siewert, 2007). The recurrent
weights are random and fixed, and only the readout is trained. This distributes well: each basin's states are computed
independently, and training is a single least-squares pass rather than thousands of synchronised steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, when

from basinflow.functions.columns import finite_or_null, quoted
from basinflow.models.features import (
    MODEL_DEFAULTS,
    ModelOptions,
    feature_array,
    is_holdout_basin,
    null_if_out_of_range,
)
from basinflow.models.runoff import (
    STATIC_BASIN_FEATURES,
    fit_and_predict_runoff,
    predict_runoff,
)
from basinflow.operators.hydrology import MM_PER_DISCHARGE, runoff_mm
from basinflow.operators.partitions import repartition_by_key
from basinflow.operators.selection import basin_attributes
from basinflow.operators.weather import ZERO_CELSIUS_K
from basinflow.session import METHOD_LIMIT
from basinflow.settings import BASIN, BASIN_DAY, DEFAULTS
from basinflow.storage import session_option

# Settings for the network's training table. ERA5 precipitation is a rate, so its mean suits any sampling interval.
TABLE_SETTINGS = replace(DEFAULTS, summed=("prcp",))
# Daily precipitation in millimetres and temperature in °C, coalesced in source priority order.
_PRECIPITATION_EXPRS = (
    "prcp_daymet",
    "prcp_em_earth",
    "mtpr * 86400",
    "rdrs_v2_1_a_pr0_sfc * 24000",
)
_TEMPERATURE_EXPRS = (
    "(tmax + tmin) / 2",
    "tmean",
    f"t - {ZERO_CELSIUS_K}",
    "rdrs_v2_1_p_tt_1_5m",
)
# Inputs available from every source, scaled so that the units rarely saturate. The last is a constant bias.
_SHARED_INPUTS = (
    "water / 40",
    "if(warmth < 0, 0, water) / 40",
    "warmth / 60",
    *(f"{feature} / 8" for feature in STATIC_BASIN_FEATURES),
    "0.3",
)


@dataclass(frozen=True)
class Reservoir:
    """The recurrent layer, with the centre and scale used to normalise each weather column.

    The hidden state is stale after a gap of more than `max_gap_days` in a basin's time series, so it is reset.
    """

    columns: list[str]
    centres: list[float]
    spreads: list[float]
    input_weights: list[list[float]]
    recurrent_weights: list[list[float]]
    leak: list[float]
    max_gap_days: int

    @classmethod
    def draw(
        cls,
        daily_df: DataFrame,
        n_units: int = 32,
        column_gain: float = 0.02,
        max_gap_days: int = 30,
        seed: int = 0,
    ) -> Reservoir:
        """Initialise a random reservoir for all weather columns, with time constants from one day to two months.

        Many basins lack some sources, so per-column weights are scaled by `column_gain` relative to the shared inputs.
        """
        columns = [
            name
            for name in daily_df.columns
            if name not in BASIN_DAY and not name.startswith("q_obs")
        ]
        train_df = daily_df.where(~is_holdout_basin()).select(
            *(finite_or_null(name).alias(name) for name in columns)
        )
        deciles = (percentile_approx(quoted(name), [0.1, 0.9]) for name in columns)
        p10, p90 = np.array(
            [bounds or (0, 0) for bounds in train_df.select(*deciles).first()]
        ).T
        rng = np.random.default_rng(seed)
        shared_weights = rng.uniform(-1, 1, (len(_SHARED_INPUTS), n_units))
        recurrent_weights = rng.normal(size=(n_units, n_units))
        return cls(
            columns,
            ((p10 + p90) / 2).tolist(),
            np.where(p90 > p10, p90 - p10, 1.0).tolist(),
            np.vstack(
                [
                    shared_weights,
                    rng.uniform(-column_gain, column_gain, (len(columns), n_units)),
                ]
            ).tolist(),
            (
                0.3
                * recurrent_weights
                / np.abs(np.linalg.eigvals(recurrent_weights)).max()
            ).tolist(),
            np.geomspace(1, 1 / 60, n_units).tolist(),
            max_gap_days,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Reservoir:
        return cls(**spark.read.parquet(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(pa.Table.from_pylist([asdict(self)])).write.parquet(path)

    @property
    def inputs(self) -> list[str]:
        """SQL expressions for the inputs. Weather columns are bounded by tanh so that outliers cannot dominate."""
        scaling_params = zip(map(quoted, self.columns), self.centres, self.spreads)
        return [
            *_SHARED_INPUTS,
            *(
                f"tanh(({name} - {centre}D) / {scale}D)"
                for name, centre, scale in scaling_params
            ),
        ]

    def states(self, dates: pa.Array, inputs: pa.Array) -> pa.Array:
        """Compute the hidden state after each day from date-ordered inputs, vectorised across a batch of basins."""
        leak_rates = np.array(self.leak)
        recurrent_weights = np.array(self.recurrent_weights)
        weighted_inputs = (
            np.asarray(inputs.flatten().flatten()).reshape(-1, len(self.input_weights))
            @ self.input_weights
        )
        basin_indices = np.asarray(dates.value_parent_indices())
        day_numbers = np.asarray(dates.flatten().cast(pa.int32()))
        has_prev = np.append(
            False,
            (np.diff(basin_indices) == 0) & (np.diff(day_numbers) <= self.max_gap_days),
        )
        has_next = np.append(has_prev[1:], False)
        states = leak_rates * np.tanh(weighted_inputs)
        indices = np.flatnonzero(~has_prev)
        while len(indices := indices[has_next[indices]] + 1):
            prev_states = states[indices - 1]
            states[indices] = prev_states + leak_rates * (
                np.tanh(weighted_inputs[indices] + prev_states @ recurrent_weights)
                - prev_states
            )
        daily_states = pa.FixedSizeListArray.from_arrays(
            states.ravel(), len(leak_rates)
        ).cast(pa.list_(pa.float32()))
        return pa.ListArray.from_arrays(
            np.searchsorted(basin_indices, np.arange(len(dates) + 1)), daily_states
        )

    def run(
        self, batches: Iterable[pa.RecordBatch], days_at_once: int = 100_000
    ) -> Iterator[pa.RecordBatch]:
        """Replace the inputs in `features` with hidden states. Rows must be sorted by basin and date."""
        for batch in _rebatch_by_basin(batches, days_at_once):
            offsets = np.append(_basin_start_offsets(batch), len(batch))
            states = self.states(
                *(
                    pa.ListArray.from_arrays(offsets, batch[name])
                    for name in ("date", "features")
                )
            )
            columns = [
                states.flatten() if name == "features" else batch[name]
                for name in batch.schema.names
            ]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def _basin_start_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return the offset of each basin's first row."""
    codes = [
        np.asarray(batch[key].dictionary_encode(null_encoding="encode").indices)
        for key in BASIN
    ]
    return np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))


def _rebatch_by_basin(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a stream into batches of about `target_rows` rows without splitting a basin across batches."""

    def concat_batches(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        (result,) = pa.Table.from_batches(parts).combine_chunks().to_batches()
        return result

    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            combined = concat_batches(buffer)
            if last_basin_offset := int(_basin_start_offsets(combined)[-1]):
                yield combined[:last_basin_offset]
            buffer = [combined[last_basin_offset:]]
    if buffer:
        yield concat_batches(buffer)


def fit_and_predict_discharge(
    daily_df: DataFrame,
    attributes: DataFrame,
    model_dir: str,
    options: ModelOptions = MODEL_DEFAULTS,
    reservoir: Reservoir | None = None,
) -> DataFrame:
    """Train on non-holdout basins, save the full network, and score every row with the saved model.

    `daily_df` is a training table built with `TABLE_SETTINGS`. The network predicts runoff (`predicted_mm`), which is
    converted to discharge (`predicted_q`) using the basin area. Days without an observation are also scored.
    """
    with session_option(daily_df.sparkSession, *METHOD_LIMIT):
        reservoir = reservoir or Reservoir.draw(daily_df)
        reservoir.save(daily_df.sparkSession, f"{model_dir}/reservoir")
        states = _with_reservoir_states(daily_df, attributes, model_dir, options)
        return _runoff_to_discharge(
            fit_and_predict_runoff(states, f"{model_dir}/readout", options)
        )


def predict_discharge(
    daily_df: DataFrame,
    attributes: DataFrame,
    model_dir: str,
    options: ModelOptions = MODEL_DEFAULTS,
) -> DataFrame:
    """Predict discharge using the network saved by `fit_and_predict_discharge`."""
    return _runoff_to_discharge(
        predict_runoff(
            _with_reservoir_states(daily_df, attributes, model_dir, options),
            f"{model_dir}/readout",
        )
    )


def _with_reservoir_states(
    daily_df: DataFrame, attributes: DataFrame, model_dir: str, options: ModelOptions
) -> DataFrame:
    """Return each basin-day with its hidden state as `features`, streaming each partition through the reservoir."""
    reservoir = Reservoir.load(daily_df.sparkSession, f"{model_dir}/reservoir")
    inputs = (
        daily_df.join(basin_attributes(attributes), list(BASIN), "left")
        .selectExpr(
            "*",
            f"coalesce({', '.join(null_if_out_of_range(expr, *options.water_mm) for expr in _PRECIPITATION_EXPRS)}) AS water",
            f"coalesce({', '.join(null_if_out_of_range(expr, *options.warmth_c) for expr in _TEMPERATURE_EXPRS)}) AS warmth",
        )
        .select(*BASIN_DAY, "q_obs", "area_km2", feature_array(reservoir.inputs))
    )
    return (
        repartition_by_key(inputs, BASIN, daily_df.count())
        .sortWithinPartitions("station_id", "country", "date", "q_obs", "features")
        .mapInArrow(lambda batches: reservoir.run(batches), inputs.schema.toNullable())
        .select(
            "*",
            is_holdout_basin(),
            when(col("q_obs") >= 0, runoff_mm()).alias("runoff_mm"),
        )
    )


def _runoff_to_discharge(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        *BASIN_DAY,
        "held_out",
        "q_obs",
        f"if(area_km2 > 0, predicted_mm * area_km2 / {MM_PER_DISCHARGE}D, NULL) AS predicted_q",
        "runoff_mm",
        "predicted_mm",
    )
