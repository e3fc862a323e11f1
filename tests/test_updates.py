"""Stored tables under repeated batches, stops and restarts."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from basinflow.plans.incremental import SampleStore, iter_monthly_batches
from basinflow.queries import updates, updates_sql
from basinflow.settings import EM_EARTH
from basinflow.sources.batch_tables import (
    DELETED,
    LAYOUT_OPTIONS,
    AppendTable,
    KeyedTable,
)
from basinflow.sources.files import list_files
from basinflow.sources.tables import SCHEMAS, read_table
from basinflow.storage import Folder
from basinflow.streaming import runner
from basinflow.streaming.arrivals import IngestStore, watch_archive
from basinflow.streaming.discharge import FirstObservationStore
from basinflow.streaming.storms import StormStore
from tests.file_formats import make_series_file
from tests.support import (
    NAN,
    arrow_table,
    assert_same_table,
    at,
    configured,
    day,
    collect_sorted_rows,
    run_sql,
    snapshot_files,
    get_reference_sql,
    table,
    write_data_set,
    write_files,
    require_incremental_writes,
)

HOUR = timedelta(hours=1)


class Stopped(Exception):
    """Stands for the loss of the process."""


@pytest.fixture
def stops(monkeypatch, tmp_path):
    """Each job below `tmp_path` dies twice: just before its second marker is written, and just after its third."""
    touch, calls = Folder.touch, Counter()

    def failing(folder, name):
        job = (
            folder.uri.partition(f"{tmp_path}/")[2].split("/")[0]
            if folder.uri.endswith("/commits")
            else None
        )
        calls[job] += job is not None
        if calls[job] != 2:
            touch(folder, name)
        if calls[job] in (2, 3):
            raise Stopped

    monkeypatch.setattr(Folder, "touch", failing)


def run_with_interruptions(query, *arguments):
    for _ in range(2):
        with pytest.raises((Stopped, StreamingQueryException)) as failure:
            query(*arguments)
        assert "Stopped" in failure.exconly()
    return query(*arguments)


def test_a_keyed_table_follows_upserts_and_deletions_across_rewrites(spark, tmp_path):
    with configured(spark, dict.fromkeys(LAYOUT_OPTIONS, 1)):
        stored, expected = (
            KeyedTable(
                spark, str(tmp_path), "key int, value int", ["key"], max_changes=2
            ),
            {},
        )
    assert stored.read().isEmpty()
    batches = [
        {1: 1, 2: 2, 9: None},
        {2: 3, 3: 3},
        {1: None, 3: 4},
        {1: 5, 2: None},
        {},
        {2: 6, 3: None},
    ]
    for number, changes in enumerate(batches):
        rows = spark.createDataFrame(list(changes.items()), stored.schema)
        stored.upsert(str(number), rows.withColumn(DELETED, isnull("value")))
        expected |= changes
        assert collect_sorted_rows(stored.read()) == sorted(
            item for item in expected.items() if item[1] is not None
        )
    assert len(stored.superseded_folders()) == 3
    assert all(Path(folder).exists() for folder in stored.superseded_folders())


def test_a_merge_reads_and_rewrites_only_the_partitions_that_its_batch_touches(
    spark, tmp_path
):
    schema = "country string, station_id string, date date, n bigint"
    keys = ["country", "station_id", "date"]

    def days(stations, years):
        return spark.createDataFrame(
            [("USA", s, day(f"{year}-06-01"), 1) for s in stations for year in years],
            schema,
        )

    def partitions(paths):
        return {re.search(r"part=(\d+)-(\d+)", path).groups() for path in paths}

    with configured(spark, dict(zip(LAYOUT_OPTIONS, [1, 3]))):
        KeyedTable(spark, str(tmp_path), schema, keys, "date").upsert(
            "all", days("abcdefgh", [1950, 1951, 1987, 2023])
        )
    stored = KeyedTable(spark, str(tmp_path), schema, keys, "date", max_changes=1)
    late = days("a", [1950, 2023])
    touched = partitions(stored.counterparts(late).inputFiles())
    assert (
        sorted(year for year, _ in touched) == ["1950", "2023"]
        and len(partitions(stored.read().inputFiles())) == 12
    )
    for batch in ("late", "later"):
        stored.merge(
            batch, late, lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n"))
        )
    assert partitions(stored.superseded_folders()) == touched
    assert collect_sorted_rows(stored.read().groupBy("n").count()) == [(1, 30), (3, 2)]


@pytest.mark.parametrize(
    "query", [updates.upsert_late_forcing, updates.merge_reissued_samples]
)
def test_a_rerun_takes_in_the_rest_of_a_month_that_was_still_open(
    spark, tmp_path, query
):
    arrivals = [
        ("01", "02-10"),
        ("01", "04-02"),
        ("01", "04-20"),
        ("02", "04-20"),
        ("01", "05-01"),
    ]
    rows = [
        {"ts": at(f"1980-01-{date}"), "prcp": 1, "loaded_at": at(f"2024-{loaded}")}
        for date, loaded in arrivals
    ]
    query(
        spark,
        write_data_set(tmp_path / "early", em_earth_forcing=rows[:2]),
        f"{tmp_path}/store",
    )
    later = write_data_set(tmp_path / "later", em_earth_forcing=rows)
    assert_same_table(
        query(spark, later, f"{tmp_path}/store").toArrow(),
        run_sql(get_reference_sql(query), later),
    )


def test_an_append_table_takes_each_batch_once(spark, tmp_path):
    stored = AppendTable(spark, str(tmp_path), "id bigint")
    for batch in ("a-1", "a", "a-1"):
        stored.append(batch, spark.range(2))
    assert stored.read().count() == 4
    with pytest.raises(ValueError, match="file name"):
        stored.append("../a", spark.range(2))


def test_late_files_resume_after_a_stop_and_a_rerun_changes_nothing(
    spark, awkward_dir, tmp_path, stops
):
    run_with_interruptions(
        updates.upsert_late_forcing, spark, awkward_dir, str(tmp_path)
    )
    finished = snapshot_files(tmp_path)
    result = updates.upsert_late_forcing(spark, awkward_dir, str(tmp_path))
    assert snapshot_files(tmp_path) == finished
    assert_same_table(
        result.toArrow(), run_sql(updates_sql.UPSERT_LATE_FORCING, awkward_dir)
    )


def test_reissued_samples_merge_in_any_order_and_survive_a_stop(
    spark, awkward_dir, tmp_path, stops
):
    store = SampleStore(spark, str(tmp_path), EM_EARTH.variables)
    newest, *older = reversed(
        list(iter_monthly_batches(read_table(spark, awkward_dir, EM_EARTH.table)))
    )
    store.add(*newest)
    earlier = store.read().toArrow()
    with pytest.raises(Stopped):
        store.add(*older[0])
    assert_same_table(store.read().toArrow(), earlier)
    with pytest.raises(Stopped):
        store.add(*older[0])
    for name, samples in [*older, ("once-more", older[0][1])]:
        store.add(name, samples)
    assert_same_table(
        store.read().toArrow(), run_sql(updates_sql.MERGE_REISSUED_SAMPLES, awkward_dir)
    )


def test_restarted_streams_neither_lose_nor_double_rows(
    spark, awkward_dir, tmp_path, stops
):
    def check(query):
        result = run_with_interruptions(
            query, spark, awkward_dir, f"{tmp_path}/{query.__name__}"
        )
        assert_same_table(
            result.toArrow(), run_sql(get_reference_sql(query), awkward_dir)
        )

    streams = [
        updates.stream_daily_forcing,
        updates.stream_storm_events,
        updates.stream_dedup_observations,
        updates.stream_coverage,
        updates.stream_attach_target,
        updates.stream_basin_readiness,
    ]
    with ThreadPoolExecutor() as pool:
        list(pool.map(check, streams))


def test_a_restarted_ingest_loads_no_file_twice(spark, data_dir, tmp_path, stops):
    log = run_with_interruptions(
        updates.stream_raw_ingest, spark, data_dir, str(tmp_path)
    )
    store = IngestStore(spark, f"{tmp_path}/table")
    values = store.values.read()
    assert values.count() == values.distinct().count()
    assert collect_sorted_rows(
        values.select("file_path").distinct()
    ) == collect_sorted_rows(log.where("status = 'loaded'"), "file_path")
    assert collect_sorted_rows(
        store.quarantine.read(), "file_path"
    ) == collect_sorted_rows(log.where("status = 'unreadable'"), "file_path")


def test_a_late_sample_joins_two_storms(spark, tmp_path):
    start = at("1969-12-31 20:00")
    store = StormStore(spark, str(tmp_path))

    def add(batch, rain_by_hour):
        rows = [
            {"ts": start + hour * HOUR, "prcp": prcp}
            for hour, prcp in rain_by_hour.items()
        ]
        store.add(batch, table(spark, EM_EARTH.table, rows))
        storms = collect_sorted_rows(
            store.read(), "storm_start", "storm_end", "total_prcp"
        )
        return [
            ((first - start) / HOUR, (last - start) / HOUR, total)
            for first, last, total in storms
        ]

    assert add("first", {0: 1, 3: 0, 7: NAN, 12: 2, 18.25: 4}) == [
        (0, 0, 1),
        (12, 12, 2),
        (18.25, 18.25, 4),
    ]
    assert add("bridge", {6: 8}) == [(0, 12, 11), (18.25, 18.25, 4)]
    assert add("earlier", {-6: 16, 1: 32}) == [(-6, 12, 59), (18.25, 18.25, 4)]
    assert add("onward", {24.25: 64}) == [(-6, 12, 59), (18.25, 24.25, 68)]
    assert add("just-in-reach", {18: 128}) == [(-6, 24.25, 255)]


def test_a_running_stream_takes_an_earlier_entry_that_arrives_late(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    store = FirstObservationStore(spark, f"{tmp_path}/table")
    stream = runner.watch_parquet(
        spark, f"{tmp_path}/inbox", SCHEMAS["flow_observations"]
    )
    query = runner.start_foreach_batch(
        stream, store.add, f"{tmp_path}/checkpoint", every="100 milliseconds"
    )
    try:
        for seq, q_obs, expected in [
            (5, 1.0, (5, 1.0, 1)),
            (2, NAN, (2, None, 2)),
            (3, 7.0, (2, None, 3)),
        ]:
            entry = arrow_table(
                "flow_observations",
                [{"seq": seq, "ts": at("1950-01-01"), "q_obs": q_obs}],
            )
            pq.write_table(entry, tmp_path / "next.parquet")
            (tmp_path / "next.parquet").rename(tmp_path / f"inbox/{seq}.parquet")
            # The first wait can end with a look at the folder that began just before the file appeared.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(store.read(), "seq", "q_obs", "n_seen") == [
                expected
            ]
    finally:
        query.stop()


def test_a_watched_archive_is_ingested_as_files_appear(spark, tmp_path):
    store = IngestStore(spark, f"{tmp_path}/table")
    paths = []
    for name in ("ERA5 a%.nc", "ERA5_b.nc"):
        paths.append(f"basin_data/USA_01/forcing/lumped/{name}")
        root = write_files(
            tmp_path / "archive",
            {paths[-1]: make_series_file([at("1950-01-01")], {"t": [1.0]}, n_hru=1)},
        )
        runner.start_foreach_batch(
            watch_archive(spark, root), store.add, f"{tmp_path}/checkpoint"
        ).awaitTermination()
        assert collect_sorted_rows(store.read(), "file_path", "status") == [
            (path, "loaded") for path in paths
        ]


def test_empty_files_that_a_stream_passes_over_are_quarantined_once(spark, tmp_path):
    empty, unfinished, other = (
        f"basin_data/USA_01/forcing/lumped/ERA5_{name}"
        for name in ("a.nc", "b.tmp", "c.nc")
    )
    root = write_files(
        tmp_path / "archive",
        {empty: b"", unfinished: b"", other: b"left to the stream"},
    )
    store = IngestStore(spark, f"{tmp_path}/table")
    listing = list_files(spark, root)
    for batch in ("sweep-1", "sweep-2"):
        store.add_empty(batch, listing)
    assert collect_sorted_rows(store.read(), "file_path", "status") == [
        (empty, "unreadable"),
        (unfinished, "skipped"),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "file_path") == [(empty,)]


def test_a_replay_writes_its_deliveries_without_holding_their_rows(spark, tmp_path):
    options = spark.conf.getAll
    runner.Replay(
        require_incremental_writes(
            spark.range(50_000), tmp_path, runner.NUM_REPLAY_BATCHES
        ),
        str(tmp_path),
        ["id"],
    )
    (waiting,) = tmp_path.glob("waiting-*")
    assert collect_sorted_rows(
        spark.read.parquet(str(waiting)), "id"
    ) == collect_sorted_rows(spark.range(50_000))
    assert spark.conf.getAll == options
