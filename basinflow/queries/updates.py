"""Incremental table updates from monthly batches or streams. Each query returns the final table.

The streaming queries replay their input in several batches, restarting from their checkpoint for each one.
Rerunning any query with the same `output_dir` resumes from where it stopped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basinflow.operators.daily import mean_rules
from basinflow.plans.incremental import DailyStore, SampleStore, iter_monthly_batches
from basinflow.settings import BASIN, DAYMET, DEFAULTS, EM_EARTH, ERA5, Rule
from basinflow.sources.tables import read_samples, read_table
from basinflow.storage import scratch_path
from basinflow.streaming.arrivals import IngestStore, ReadinessStore
from basinflow.streaming.discharge import (
    CoverageStore,
    FirstObservationStore,
    JoinedDayStore,
)
from basinflow.streaming.runner import Replay, run_replays
from basinflow.streaming.storms import StormStore

# Weather data arrives one file at a time; discharge data arrives one row at a time.
_WEATHER_FILE_KEYS = (*BASIN, "file_name")
_OBSERVATION_KEYS = (*BASIN, "seq")


def _build_replay(
    spark: SparkSession, data_dir: str, table: str, base_dir: str, *group_keys: str
) -> Replay:
    return Replay(read_table(spark, data_dir, table), f"{base_dir}/{table}", group_keys)


def upsert_late_forcing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_before: date = date(2024, 3, 1),
) -> DataFrame:
    """Build daily EM-Earth aggregates from the initial load, then upsert each month's late-arriving files."""
    store = DailyStore(
        spark,
        output_dir or scratch_path(spark, "daily-store"),
        DEFAULTS.rules(EM_EARTH),
    )
    for batch_id, samples in iter_monthly_batches(
        read_samples(spark, data_dir, EM_EARTH), first_before, store.table.batches()
    ):
        store.add(batch_id, samples)
    return store.read()


def merge_reissued_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert EM-Earth samples in monthly batches, replacing earlier values with reissued ones."""
    store = SampleStore(
        spark, output_dir or scratch_path(spark, "sample-store"), EM_EARTH.variables
    )
    for batch_id, samples in iter_monthly_batches(
        read_samples(spark, data_dir, EM_EARTH), taken=store.table.batches()
    ):
        store.add(batch_id, samples)
    return store.read()


def stream_daily_forcing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily ERA5 aggregates from a stream of hourly samples."""
    base_dir = output_dir or scratch_path(spark, "stream")
    store = DailyStore(
        spark, f"{base_dir}/table", DEFAULTS.rules(ERA5, "mtpr", "t", "sp", "rh", "w")
    )
    samples = _build_replay(spark, data_dir, ERA5.table, base_dir, *_WEATHER_FILE_KEYS)
    run_replays([samples], samples.stream, store.add, f"{base_dir}/checkpoint")
    return store.read().drop("last_loaded_at", "n_batches")


def stream_storm_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each basin's storm events from a stream of EM-Earth precipitation samples."""
    base_dir = output_dir or scratch_path(spark, "stream")
    store = StormStore(spark, f"{base_dir}/table")
    samples = _build_replay(
        spark, data_dir, EM_EARTH.table, base_dir, *_WEATHER_FILE_KEYS
    )
    run_replays([samples], samples.stream, store.add, f"{base_dir}/checkpoint")
    return store.read()


def stream_dedup_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stream of discharge observations and corrections by basin and timestamp."""
    base_dir = output_dir or scratch_path(spark, "stream")
    store = FirstObservationStore(spark, f"{base_dir}/table")
    observations = _build_replay(
        spark, data_dir, "flow_observations", base_dir, *_OBSERVATION_KEYS
    )
    run_replays(
        [observations], observations.stream, store.add, f"{base_dir}/checkpoint"
    )
    return store.read()


def stream_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the coverage report from a stream of discharge observations."""
    base_dir = output_dir or scratch_path(spark, "stream")
    store = CoverageStore(spark, f"{base_dir}/table")
    observations = _build_replay(
        spark, data_dir, "flow_observations", base_dir, *_OBSERVATION_KEYS
    )
    num_partitions = spark.sparkContext.defaultParallelism
    run_replays(
        [observations],
        store.updates(observations.stream),
        store.add,
        f"{base_dir}/checkpoint",
        partitions=num_partitions,
    )
    return store.read()


def stream_attach_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the Daymet weather stream with the discharge stream, regardless of arrival order."""
    base_dir = output_dir or scratch_path(spark, "stream")
    rules = [
        Rule("prcp", "mean", "prcp_daymet"),
        *mean_rules("tmax", "tmin"),
        Rule("pet", "mean", "pet_daymet"),
    ]
    store = JoinedDayStore(
        spark,
        f"{base_dir}/table",
        rules,
        read_table(spark, data_dir, "exclusion_register"),
    )
    samples = _build_replay(
        spark, data_dir, DAYMET.table, base_dir, *_WEATHER_FILE_KEYS
    )
    observations = _build_replay(
        spark, data_dir, "flow_observations", base_dir, *_OBSERVATION_KEYS
    )
    run_replays(
        [samples, observations],
        store.arrivals(samples.stream, observations.stream),
        store.add,
        f"{base_dir}/checkpoint",
    )
    return store.read()


def stream_basin_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the file listing to track whether and when each basin received all files required for conversion."""
    base_dir = output_dir or scratch_path(spark, "stream")
    store = ReadinessStore(spark, f"{base_dir}/table")
    listing = _build_replay(spark, data_dir, "archive_listing", base_dir, "file_path")
    run_replays([listing], listing.stream, store.add, f"{base_dir}/checkpoint")
    return store.read()


def stream_raw_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each NetCDF file once on arrival and return the per-file ingestion log."""
    base_dir = output_dir or scratch_path(spark, "stream")
    store = IngestStore(spark, f"{base_dir}/table")
    files = _build_replay(spark, data_dir, "raw_files", base_dir, "file_path")
    run_replays([files], files.stream, store.add, f"{base_dir}/checkpoint")
    return store.read()
