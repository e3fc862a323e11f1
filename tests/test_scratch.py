"""Tests for intermediate table cleanup and recovery from an interrupted refresh."""

import os
from contextlib import suppress
from pathlib import Path

import pytest

from basinflow.plans.conversion import (
    ConversionInputs,
    convert_archive,
    refresh_outputs,
)
from basinflow.queries.conversion import training_table
from basinflow.sources.files import finish_replacements, replace_file
from basinflow.sources.tables import SCHEMAS
from basinflow.storage import (
    intermediates,
    materialize,
    open_folder,
    release,
    scratch_root,
    write_table,
)
from basinflow.streaming.runner import start_foreach_batch, watch_parquet
from basinflow.streaming.storms import StormStore
from tests.support import at, collect_sorted_rows, table, write_data_set, write_files
from tests.test_conversion import DAYS, basin_files

OUTPUT = "USA_4sources/01.csv"


@pytest.fixture
def new_tables(spark):
    """Return a function that lists the names of intermediate tables added since the test started."""
    scratch_dir = Path(scratch_root(spark))
    existing_paths = set(scratch_dir.iterdir())
    return lambda: sorted(
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.iterdir()) - existing_paths
    )


def test_scope_deletes_its_tables_and_promotes_kept_tables_to_parent(spark, new_tables):
    existing_df = materialize(spark.range(1), "before")
    with intermediates() as outer_scope:
        with intermediates() as inner_scope:
            result_df = inner_scope.keep(
                materialize(materialize(existing_df, "step"), "result")
            )
            inner_scope.keep(existing_df)
        assert new_tables() == ["before", "result"]
        final_df = outer_scope.keep(materialize(result_df, "final"))
    assert new_tables() == ["before", "final"] and final_df.count() == 1
    release(existing_df, final_df)
    assert new_tables() == []


def test_scope_deletes_partially_written_table_on_failure(spark, new_tables):
    with pytest.raises(Exception, match="on purpose"), intermediates():
        materialize(
            materialize(spark.range(1), "sound").selectExpr(
                "string(raise_error('on purpose')) x"
            ),
            "broken",
        )
    assert new_tables() == []


def test_release_rejects_dataframes_not_returned_by_materialize(spark, tmp_path):
    with intermediates():
        written_df = write_table(spark.range(1), f"{tmp_path}/mine")
        for untracked_df in (
            written_df,
            materialize(written_df, "own").where("id = 0"),
        ):
            with pytest.raises(ValueError, match="materialize"):
                release(untracked_df)
    assert written_df.count() == 1


def test_repeated_conversions_do_not_leak_intermediate_tables(
    spark, tmp_path, new_tables
):
    archive_dir = write_files(tmp_path / "archive", basin_files("USA_01"))
    report_df = convert_archive(spark, archive_dir, f"{tmp_path}/first")
    with intermediates():
        assert collect_sorted_rows(
            convert_archive(spark, archive_dir, f"{tmp_path}/second")
        ) == collect_sorted_rows(report_df)
    assert new_tables() == ["report"]


def test_scoped_query_keeps_outputs_only_with_explicit_output_dir(
    spark, tmp_path, new_tables
):
    rows = [{"ts": ts} for ts in DAYS]
    tables_dir = write_data_set(
        tmp_path / "tables", daymet_forcing=rows, flow_observations=rows
    )
    for output_dir in (None, f"{tmp_path}/output"):
        with intermediates():
            assert training_table(spark, tables_dir, output_dir).count() == len(DAYS)
        assert new_tables() == []
    assert (tmp_path / "output" / OUTPUT).exists()


def test_batches_do_not_leak_intermediate_tables(spark, tmp_path, new_tables):
    store = StormStore(spark, f"{tmp_path}/storms")
    first_df, second_df = (
        table(spark, "em_earth_forcing", [{"ts": at(f"2000-01-0{n}"), "prcp": 5.0}])
        for n in (1, 9)
    )
    store.add("by-hand", first_df)
    second_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = watch_parquet(spark, f"{tmp_path}/inbox", SCHEMAS["em_earth_forcing"])
    query = start_foreach_batch(
        stream_df,
        lambda name, batch_df: store.add(name, materialize(batch_df, "own")),
        f"{tmp_path}/progress",
    )
    query.awaitTermination()
    assert store.read().count() == 2 and new_tables() == []


class FaultInjectingFolder:
    """Folder wrapper that allows `max_writes` write operations and raises InterruptedError before the next one."""

    def __init__(self, root, max_writes):
        self._folder = open_folder(root)
        self._n_changes = max_writes

    def __getattr__(self, name):
        self._n_changes -= name in ("create_dir", "open_output_stream", "move")
        if self._n_changes < 0:
            raise InterruptedError
        return getattr(self._folder, name)


def run_interrupted_replacement(root, max_writes):
    root = write_files(root, {OUTPUT: b"old"})
    os.utime(f"{root}/{OUTPUT}", (0, 0))
    with suppress(InterruptedError):
        replace_file(
            FaultInjectingFolder(root, max_writes), OUTPUT, b"new", "superseded/run"
        )
    return Path(root)


@pytest.mark.parametrize("n_changes", range(7))
def test_file_replacement_recovers_from_interruption_at_any_step(
    spark, tmp_path, n_changes
):
    retry_dir = run_interrupted_replacement(tmp_path / "repeated", n_changes)
    replace_file(open_folder(str(retry_dir)), OUTPUT, b"new", "superseded/run")
    assert [
        (retry_dir / path / OUTPUT).read_bytes() for path in ("", "superseded/run")
    ] == [b"new", b"old"]

    # Before the third write the new file is incomplete; the old file stays in place and can still be detected as stale.
    recovery_dir = run_interrupted_replacement(tmp_path / "recovered", n_changes)
    assert finish_replacements(spark, str(recovery_dir)) == (3 <= n_changes < 6)
    assert (recovery_dir / OUTPUT).read_bytes() == (
        b"new" if n_changes >= 3 else b"old"
    )


def test_refresh_completes_replacement_interrupted_after_backup(spark, tmp_path):
    archive_dir = write_files(tmp_path / "archive", basin_files("USA_01"))
    output_dir = run_interrupted_replacement(tmp_path / "output", 5)
    assert not (output_dir / OUTPUT).exists()
    report_df, _ = refresh_outputs(
        ConversionInputs.of_archive(spark, archive_dir), str(output_dir)
    )
    assert (
        collect_sorted_rows(report_df, "file_path", "action") == [(OUTPUT, "keep")]
        and (output_dir / OUTPUT).read_bytes() == b"new"
    )
