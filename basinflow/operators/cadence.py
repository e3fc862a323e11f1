"""Infer sampling cadence and detect gaps from the time steps between consecutive timestamps.

Sorting each full series would shuffle every sample and put the longest series in a single task. Instead, time is
bucketed into *slots* of the expected time step, and before any shuffle the timestamps are aggregated into bitmasks
over *spans* of 24 slots: one day of an hourly series, or 24 days of a daily one. Steps are computed within *periods*
of seven spans, so the series-wide window sorts only one row per period.

Results are exact for any expected step. A series with a different cadence just compresses less efficiently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead

from basinflow.functions.columns import text_literal
from basinflow.functions.dates import DAY_US, HOUR_US, from_micros, to_micros
from basinflow.operators.joins import lookup_join
from basinflow.settings import SERIES, SOURCES
from basinflow.storage import materialize

_SLOTS_PER_SPAN, _SPANS_PER_PERIOD = 24, 7


def _slot_length_sql(keys: Sequence[str], expected_step_us: int | None) -> str:
    """Return SQL for the slot length in microseconds: the expected step, else the source's nominal step or one hour."""
    if expected_step_us or "source" not in keys:
        return f"{expected_step_us or HOUR_US:d}L"
    cases = " ".join(
        f"WHEN {text_literal(source.name)} THEN {source.step_us}L" for source in SOURCES
    )
    return f"CASE source {cases} ELSE {HOUR_US}L END"


def _build_slot_bitmasks(
    samples: DataFrame, keys: Sequence[str], slot_sql: str
) -> DataFrame:
    """Aggregate by series, `span` and `phase` (offset in a slot). Bit n of `slots` is set if slot n has a timestamp."""
    span_sql = f"{_SLOTS_PER_SPAN} * {slot_sql}"
    return (
        samples.select(*keys, to_micros("ts").alias("us"))
        .selectExpr(
            *keys,
            f"us - pmod(us, {span_sql}) AS span",
            f"pmod(us, {slot_sql}) AS phase",
            f"shiftleft(1, int(pmod(us, {span_sql}) div {slot_sql})) AS slot_bit",
        )
        .groupBy(*keys, "span", "phase")
        .agg(expr("bit_or(slot_bit) AS slots"))
        .selectExpr(
            "*",
            f"span - pmod(span, {_SPANS_PER_PERIOD} * {span_sql}) AS period",
            "bit_count((slots & -slots) - 1) AS first_slot",
            "length(bin(slots)) - 1 AS last_slot",
        )
    )


def _steps_across_periods(
    bitmasks: DataFrame, keys: Sequence[str], slot_sql: str
) -> DataFrame:
    period_bounds = bitmasks.groupBy("period", *keys).agg(
        expr(f"min(span + phase + first_slot * {slot_sql}) AS end_us"),
        expr(f"max(span + phase + last_slot * {slot_sql}) AS last_us"),
    )
    step = col("end_us") - lag("last_us").over(
        Window.partitionBy(*keys).orderBy("period")
    )
    return period_bounds.select(
        *keys, "end_us", step.alias("step_us"), expr("1 AS n_stamps")
    )


def _steps_within_periods(
    bitmasks: DataFrame, keys: Sequence[str], slot_sql: str
) -> DataFrame:
    period_window = Window.partitionBy("period", *keys)
    prev_span, next_span = (
        offset_func("span").over(period_window.orderBy("span"))
        for offset_func in (lag, lead)
    )
    # A single-phase span of contiguous slots (the common case) stays one block. Others explode to one per timestamp.
    is_single_phase = ~(
        prev_span.eqNullSafe(col("span")) | next_span.eqNullSafe(col("span"))
    )
    blocks = (
        bitmasks.withColumn(
            "unbroken",
            is_single_phase & expr("bit_count(slots) = last_slot - first_slot + 1"),
        )
        .selectExpr(
            "*",
            "explode(if(unbroken, array(first_slot), sequence(first_slot, last_slot))) AS place",
            "if(unbroken, last_slot - first_slot, 0) AS n_expected",
        )
        .where("getbit(slots, place) = 1")
        .selectExpr(
            "*",
            f"span + phase + place * {slot_sql} AS first_us",
            f"span + phase + (place + n_expected) * {slot_sql} AS last_us",
        )
    )
    return (
        blocks.withColumn(
            "previous_us", lag("last_us").over(period_window.orderBy("first_us"))
        )
        .selectExpr(
            *keys,
            f"""stack(2, first_us, first_us - previous_us, 1, last_us, {slot_sql}, n_expected)
                AS (end_us, step_us, n_stamps)""",
        )
        .where("step_us IS NOT NULL AND n_stamps > 0")
    )


def _run_length_encode_steps(
    samples: DataFrame, keys: Sequence[str], expected_step_us: int | None = None
) -> DataFrame:
    """Encode each series as runs of `n_stamps` timestamps ending at `end_us`, each `step_us` after its predecessor.

    Every distinct timestamp belongs to exactly one run. The first in a series forms its own run with a null step.
    """
    slot_sql = _slot_length_sql(keys, expected_step_us)
    bitmasks = _build_slot_bitmasks(samples, keys, slot_sql)
    return _steps_across_periods(bitmasks, keys, slot_sql).unionByName(
        _steps_within_periods(bitmasks, keys, slot_sql)
    )


def _explode_step_runs(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        "*", "explode(sequence(0, n_stamps - 1)) AS back"
    ).withColumn("end_us", expr("end_us - back * coalesce(step_us, 0)"))


def _infer_cadence_from_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        runs.groupBy(*keys, "step_us")
        .agg(expr("sum(n_stamps) AS n"))
        .groupBy(*keys)
        .agg(
            expr("sum(n) AS n_stamps"),
            expr(
                "min(struct(-n AS minus_n, step_us)) FILTER (WHERE step_us IS NOT NULL) AS commonest"
            ),
            expr("max(step_us) AS max_step_us"),
        )
        .selectExpr(
            *keys,
            "n_stamps",
            "commonest.step_us AS cadence_us",
            "coalesce(-commonest.minus_n, 0) AS n_at_cadence",
            "max_step_us",
            f"commonest.step_us <=> {DAY_US} AS is_daily",
        )
    )


def compute_time_steps(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Each distinct stamp of a series with the microseconds since the one before it, null for the first."""
    steps = _explode_step_runs(_run_length_encode_steps(samples, keys))
    return steps.select(*keys, from_micros("end_us").alias("ts"), "step_us")


def infer_cadence(
    samples: DataFrame,
    keys: Sequence[str] = SERIES,
    expected_step_us: int | None = None,
) -> DataFrame:
    """Return the most frequent step between distinct timestamps in each series, breaking ties by the shortest step."""
    return _infer_cadence_from_runs(
        _run_length_encode_steps(samples, keys, expected_step_us), keys
    )


def find_series_gaps(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Find consecutive timestamps further apart than their series' cadence, and count the missing samples."""
    runs = materialize(_run_length_encode_steps(samples, keys), "steps")
    cadence = materialize(
        _infer_cadence_from_runs(runs, keys).select(*keys, "cadence_us"), "cadence"
    )
    gap_runs = lookup_join(runs, cadence, keys, spread_by="end_us").where(
        "step_us > cadence_us"
    )
    return _explode_step_runs(gap_runs).select(
        *keys,
        from_micros(expr("end_us - step_us")).alias("last_before"),
        from_micros("end_us").alias("first_after"),
        expr("(step_us - 1) div cadence_us AS n_missing"),
    )
