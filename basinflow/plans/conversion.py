"""Resumable conversion of an archive into one training CSV per basin.

A basin is complete when its output file exists, and files are written atomically. A run can therefore be interrupted
and restarted at any point, and a run with no pending work modifies no files. A completed or excluded basin costs a
single lookup; its folder is never listed.

All intermediate tables except the returned report are removed from scratch storage after a run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from basinflow.operators.catalog import (
    OUTPUT_PREFIX,
    basin_files,
    build_basin_folder_paths,
    count_newer_inputs,
    list_completed_outputs,
    list_basins,
)
from basinflow.operators.joins import lookup_join, union_all
from basinflow.operators.selection import filter_by_country, mark_unusable
from basinflow.plans.discovery import find_basins
from basinflow.plans.ingest import BasinData, decode_basins
from basinflow.plans.training import build_training_data, raise_if_strict
from basinflow.settings import BASIN, DEFAULTS, Settings
from basinflow.sources.basin_csv import basin_csv_path
from basinflow.sources.files import (
    finish_replacements,
    list_files,
    list_folders,
    add_file_metadata,
)
from basinflow.sources.tables import read_forcing, read_table, read_tables
from basinflow.sources.text_files import write_csv
from basinflow.storage import Folder, empty_table, intermediates, materialize

REJECTIONS_FOLDER = "rejections"
REVIEW_FOLDER = "to_review"
SUPERSEDED_FOLDER = "superseded"
BARRED = "barred by the exclusion register"

OutputRemover = Callable[[DataFrame], None]


@dataclass(frozen=True)
class ConversionInputs:
    """Conversion inputs: the archive `listing`, a function to `load` basins, and an optional exclusion `register`."""

    listing: DataFrame
    load: Callable[[DataFrame, Settings], BasinData]
    register: DataFrame | None = None

    @classmethod
    def of_archive(
        cls,
        spark: SparkSession,
        archive_dir: str,
        register: DataFrame | None = None,
        listing: DataFrame | None = None,
    ) -> ConversionInputs:
        """Create inputs from a directory tree of NetCDF files. Only the requested basins' files are opened."""
        listing = list_files(spark, archive_dir) if listing is None else listing

        def load(basins: DataFrame, settings: Settings) -> BasinData:
            selected_files = lookup_join(
                basin_files(listing, settings),
                basins,
                BASIN,
                "left_semi",
                spread_by="file_path",
            )
            return decode_basins(
                selected_files.select("file_path", "size_bytes"), archive_dir, settings
            )

        return cls(listing, load, register)

    @classmethod
    def of_tables(cls, spark: SparkSession, data_dir: str) -> ConversionInputs:
        """Create inputs from an archive already decoded into tables. The training plan filters them by basin."""
        listing, register = read_tables(
            spark, data_dir, "archive_listing", "exclusion_register"
        )

        def load(_: DataFrame, settings: Settings) -> BasinData:
            forcing = read_forcing(
                spark, data_dir, settings.sources, settings.sought_variables
            )
            return BasinData(forcing, read_table(spark, data_dir, "flow_observations"))

        return cls(listing, load, register)


def convert_archive(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    *,
    register: DataFrame | None = None,
    basins: DataFrame | None = None,
    listing: DataFrame | None = None,
    remove_outputs: OutputRemover | None = None,
) -> DataFrame:
    """Convert a directory tree of NetCDF files and report each basin's `status` and `n_rows` written.

    The status is `written`, `rejected` (see `read_rejections`), `kept` (already converted), `skipped` (excluded by the
    register), or `obsolete` (already converted but now excluded). Only the folders of pending basins are listed. The
    report also includes each basin's `file_path` and, if the file exists, its `size_bytes`, for `read_basin_csvs`.

    Args:
        register: An exclusion register.
        basins: The basins to convert, in the format accepted by `list_archive`. Only their folders are listed.
            Defaults to all basins.
        listing: A precomputed listing with `file_path` and `size_bytes`. Skips file discovery and overrides `basins`.
        remove_outputs: Optional callback to delete obsolete outputs, which this job never deletes itself. It receives
            their `file_path` relative to `output_dir`, and files missing afterwards are reported as `removed`.
            The DataFrame passed to it is only valid during the call.
    """
    with intermediates() as scope:
        if listing is None:
            discovered_basins = filter_by_country(
                find_basins(spark, archive_dir, basins, settings.countries),
                settings.countries,
            )
            plan, listing = _list_pending(
                _plan_conversion(discovered_basins, register, output_dir, settings),
                archive_dir,
                settings,
            )
        else:
            plan = _plan_conversion(
                list_basins(listing, settings), register, output_dir, settings
            )
        inputs = ConversionInputs.of_archive(spark, archive_dir, register, listing)
        return scope.keep(
            materialize(
                _execute_plan(plan, inputs, output_dir, settings, remove_outputs),
                "report",
            )
        )


def convert_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    *,
    remove_outputs: OutputRemover | None = None,
) -> DataFrame:
    """Convert an archive already decoded into tables in `data_dir`. See `convert_archive` for details."""
    with intermediates() as scope:
        inputs = ConversionInputs.of_tables(spark, data_dir)
        plan = _plan_conversion(
            list_basins(inputs.listing, settings), inputs.register, output_dir, settings
        )
        return scope.keep(
            materialize(
                _execute_plan(plan, inputs, output_dir, settings, remove_outputs),
                "report",
            )
        )


def list_converted(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    basins: DataFrame | None = None,
) -> DataFrame:
    """List the archive files of basins that already have an output, for use by `refresh_outputs`.

    If `basins` is None, also list the archive's `output` folder, which may include basins whose inputs no longer exist.
    """
    outputs = _look_up_outputs(
        find_basins(spark, archive_dir, basins, settings.countries),
        output_dir,
        settings,
    )
    folders = build_basin_folder_paths(outputs.where("size_bytes IS NOT NULL"))
    if basins is None:
        folders = folders.union(
            spark.range(1, numPartitions=1).select(lit(OUTPUT_PREFIX.rstrip("/")))
        )
    return list_folders(folders, archive_dir)


def refresh_outputs(
    inputs: ConversionInputs, output_dir: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, str | None]:
    """Rebuild outputs that are older than any of their input files, ignoring the country filter.

    Returns a report with each output's `action` and new `n_rows`, and the result of `save_for_review`. The action is
    `remove` (now excluded, to be deleted by the user), `keep`, `reject` (stale but fails validation) or `rebuild`. Only
    rebuilt outputs are modified, and their previous versions are kept under `superseded`. Replacements left pending by
    an interrupted run are completed first, then checked like any other output.
    """
    with intermediates() as scope:
        finish_replacements(inputs.listing.sparkSession, output_dir)
        report = scope.keep(
            materialize(
                _refresh_stale_outputs(
                    inputs, output_dir, replace(settings, countries=None)
                ),
                "report",
            )
        )
    return report, save_for_review(report.where("reason IS NOT NULL"), output_dir)


def _refresh_stale_outputs(
    inputs: ConversionInputs, output_dir: str, settings: Settings
) -> DataFrame:
    known_basins = union_all(
        [
            list_basins(inputs.listing, settings),
            list_completed_outputs(inputs.listing, settings),
        ]
    )
    outputs = _look_up_outputs(
        known_basins.select(*BASIN).distinct(), output_dir, settings
    )
    outputs = materialize(outputs, "outputs").where("size_bytes IS NOT NULL")
    plan = materialize(
        _flag_excluded_basins(
            count_newer_inputs(outputs, inputs.listing, settings), inputs.register
        ),
        "plan",
    )
    stale_basins = plan.where("n_newer > 0 AND NOT unusable").select(*BASIN)
    written, rejected = _convert_basins(
        inputs,
        stale_basins,
        output_dir,
        settings,
        f"{SUPERSEDED_FOLDER}/{_generate_run_id()}",
    )

    failure_reasons = expr(
        "array_join(sort_array(collect_set(source || ': ' || substring_index(reason, ': ', -1))), '; ')"
    )
    return (
        plan.join(written.select(*BASIN, "n_rows"), list(BASIN), "left")
        .join(
            rejected.groupBy(*BASIN).agg(failure_reasons.alias("reason")),
            list(BASIN),
            "left",
        )
        .selectExpr(
            "file_path",
            *BASIN,
            "if(unusable, 'remove', if(n_newer = 0, 'keep', if(n_rows IS NULL, 'reject', 'rebuild'))) AS action",
            "n_rows",
            f"if(unusable, '{BARRED}', reason) AS reason",
        )
    )


def save_for_review(outputs: DataFrame, output_dir: str) -> str | None:
    """Write each output's `file_path`, `action` and `reason` to CSV. Return the new folder, or None for empty input."""
    if outputs.isEmpty():
        return None
    folder = f"{output_dir}/{REVIEW_FOLDER}/{_generate_run_id()}"
    write_csv(outputs.select("file_path", "action", "reason"), folder)
    return folder


def read_rejections(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the distinct rejections recorded in `output_dir` across all runs."""
    path = f"{output_dir}/{REJECTIONS_FOLDER}"
    schema = "country string, station_id string, source string, reason string"
    return (
        spark.read.schema(schema).parquet(path)
        if Folder(spark, path).exists()
        else empty_table(spark, schema)
    )


def _flag_excluded_basins(basins: DataFrame, register: DataFrame | None) -> DataFrame:
    return (
        basins.withColumn("unusable", lit(False))
        if register is None
        else mark_unusable(basins, register)
    )


def _plan_conversion(
    basins: DataFrame, register: DataFrame | None, output_dir: str, settings: Settings
) -> DataFrame:
    """Return each basin's output file and initial `status`, which is `pending` unless it is converted or excluded."""
    basins = _flag_excluded_basins(
        _look_up_outputs(basins, output_dir, settings), register
    )
    status = "if(size_bytes IS NULL, if(unusable, 'skipped', 'pending'), if(unusable, 'obsolete', 'kept')) AS status"
    return materialize(
        basins.selectExpr(*BASIN, status, "file_path", "size_bytes"), "plan"
    )


def _list_pending(
    plan: DataFrame, archive_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """List the files of pending basins and drop those basins that have none. Return the updated plan and the listing."""
    pending = plan.where("status = 'pending'")
    listing = list_folders(build_basin_folder_paths(pending), archive_dir)
    pending_with_files = pending.join(
        list_basins(listing, settings).hint("merge"), list(BASIN), "left_semi"
    )
    return (
        materialize(
            union_all([plan.where("status <> 'pending'"), pending_with_files]), "plan"
        ),
        listing,
    )


def _execute_plan(
    plan: DataFrame,
    inputs: ConversionInputs,
    output_dir: str,
    settings: Settings,
    remove_outputs: OutputRemover | None,
) -> DataFrame:
    written, _ = _convert_basins(
        inputs, plan.where("status = 'pending'").select(*BASIN), output_dir, settings
    )
    if remove_outputs:
        obsolete = plan.where("status = 'obsolete'").select(*BASIN, "file_path")
        remove_outputs(obsolete)
        removal_results = materialize(
            add_file_metadata(obsolete, output_dir), "obsolete"
        )
        removal_results = removal_results.withColumn(
            "status", expr("if(size_bytes IS NULL, 'removed', 'obsolete')")
        )
        plan = union_all([plan.where("status <> 'obsolete'"), removal_results])
    return plan.join(
        written.selectExpr(*BASIN, "n_rows", "size_bytes AS new_bytes"),
        list(BASIN),
        "left",
    ).selectExpr(
        *BASIN,
        "CASE WHEN status <> 'pending' THEN status WHEN n_rows IS NULL THEN 'rejected' ELSE 'written' END AS status",
        "n_rows",
        "file_path",
        "coalesce(new_bytes, size_bytes) AS size_bytes",
    )


def _look_up_outputs(
    basins: DataFrame, output_dir: str, settings: Settings
) -> DataFrame:
    """Look up file metadata at each basin's expected output path in parallel, avoiding a directory listing."""
    return add_file_metadata(
        basins.withColumn("file_path", basin_csv_path(settings.output_label)),
        output_dir,
    )


def _convert_basins(
    inputs: ConversionInputs,
    basins: DataFrame,
    output_dir: str,
    settings: Settings,
    keep_older_in: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write valid basins and record rejections for the rest. Return the written files and the rejections."""
    data, failures = inputs.load(basins, settings), []
    if data.failures is not None:
        raise_if_strict(data.failures, settings)
        failures.append(data.failures)
        basins = basins.join(data.failures, list(BASIN), "left_anti")
    training = build_training_data(
        data.forcing, data.observations, settings, basins=basins
    )
    rejected = union_all([*failures, training.rejected])
    _record_rejections(rejected, output_dir)
    return (
        training.write(
            output_dir, settings.output_label, resume=True, keep_older_in=keep_older_in
        ),
        rejected,
    )


def _generate_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _record_rejections(rejected: DataFrame, output_dir: str) -> None:
    existing_rejections = read_rejections(rejected.sparkSession, output_dir)
    new_rejections = rejected.join(
        existing_rejections, existing_rejections.columns, "left_anti"
    )
    if not new_rejections.isEmpty():
        new_rejections.write.mode("append").parquet(f"{output_dir}/{REJECTIONS_FOLDER}")
