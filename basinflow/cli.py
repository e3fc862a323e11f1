"""Command-line interface. Run `python -m basinflow --help` for usage."""

from __future__ import annotations

import argparse
import csv
import inspect
import json
import sys
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from basinflow.functions.columns import plain_name
from basinflow.operators.catalog import BASIN_FOLDER
from basinflow.operators.comparison import CHANGE_THRESHOLD
from basinflow.operators.selection import (
    UnknownBasinError,
    UnknownVariableError,
    basin_series,
    discharge_series,
)
from basinflow.plans.conversion import (
    BARRED,
    ConversionInputs,
    convert_archive,
    list_converted,
    refresh_outputs,
    save_for_review,
)
from basinflow.plans.discovery import list_archive, filter_listing_by_basins
from basinflow.plans.ingest import (
    DISCHARGE_SOURCE,
    ingest_archive,
    ingest_shapefile,
    list_shapefiles,
)
from basinflow.plans.outputs import compare_runs, import_outputs, read_run
from basinflow.plans.reports import (
    read_coverage_report,
    build_output_coverage_report,
    write_atlas,
    write_coverage_report,
    write_division_shares,
)
from basinflow.plans.series_store import SeriesStore
from basinflow.plans.training import RejectedBasinError
from basinflow.queries import all_queries
from basinflow.session import build_session
from basinflow.settings import DEFAULTS, Settings
from basinflow.sources.basin_csv import COUNTRY_PLACEHOLDER, find_basin_csvs
from basinflow.sources.files import UnreadableFileError
from basinflow.sources.shapefiles import BASIN_FIELDS
from basinflow.sources.tables import SCHEMAS, read_samples, read_table, table_path
from basinflow.sources.text_files import (
    copy_csv,
    read_attributes,
    read_basin_list,
    read_flagged_lists,
    read_id_lists,
    read_exclusion_list,
)
from basinflow.storage import Folder, empty_table, intermediates, write_table

_USER_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    RejectedBasinError,
    UnknownBasinError,
    UnknownVariableError,
    UnreadableFileError,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        with intermediates():
            options.run(options)
    except _USER_ERRORS as error:
        raise SystemExit(f"basinflow: {error}") from error


def _run_convert(options: argparse.Namespace) -> None:
    """Convert an archive of NetCDF files into one CSV per basin, resuming an earlier run."""
    spark = build_session()
    _require_basin_folder(spark, options.archive)
    exclusions = (
        read_exclusion_list(spark, options.register) if options.register else None
    )
    basins = _read_selected_basins(spark, options)
    report = convert_archive(
        spark,
        options.archive,
        options.output,
        options.settings,
        register=exclusions,
        basins=basins,
    )
    obsolete = report.where("status = 'obsolete'").selectExpr(
        "file_path", "'remove' action", f"'{BARRED}' reason"
    )
    _print_summary(report, "status", save_for_review(obsolete, options.output))
    if options.save:
        report.write.parquet(options.save)


def _read_selected_basins(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    if options.basins:
        return read_basin_list(spark, options.basins)
    return read_id_lists(spark, options.lists) if options.lists else None


def _run_refresh(options: argparse.Namespace) -> None:
    """Reconvert basins whose input files are newer than their CSV. The input is an archive or its ingested tables."""
    spark = build_session()
    basins = _read_selected_basins(spark, options)
    if Folder(spark, table_path(options.input, "archive_listing")).exists():
        inputs = ConversionInputs.of_tables(spark, options.input)
        inputs = (
            inputs
            if basins is None
            else replace(
                inputs, listing=filter_listing_by_basins(inputs.listing, basins)
            )
        )
    else:
        _require_basin_folder(spark, options.input)
        listing = list_converted(
            spark, options.input, options.output, options.settings, basins
        )
        inputs = ConversionInputs.of_archive(spark, options.input, listing=listing)
    if options.register:
        inputs = replace(inputs, register=read_exclusion_list(spark, options.register))
    report, review_path = refresh_outputs(inputs, options.output, options.settings)
    _print_summary(report, "action", review_path)


def _print_summary(
    report: DataFrame, group_col: str, review_path: str | None = None
) -> None:
    for name, count in sorted(report.groupBy(group_col).count().collect()):
        print(f"{name}: {count}")
    if review_path:
        print(f"outputs to remove or review are listed in {review_path}")


def _run_ingest(options: argparse.Namespace) -> None:
    """Ingest an archive and its auxiliary files into the Parquet tables that the queries read."""
    spark = build_session()
    data_dir = options.data_dir
    _require_basin_folder(spark, options.archive)
    quarantine = ingest_archive(
        spark,
        options.archive,
        data_dir,
        options.settings,
        _read_selected_basins(spark, options),
    )
    print(f"unreadable files: {quarantine.count()}")
    if options.register:
        exclusions = read_exclusion_list(spark, options.register)
    else:
        exclusions = empty_table(spark, SCHEMAS["exclusion_register"])
    write_table(exclusions, table_path(data_dir, "exclusion_register"))
    if options.flagged:
        write_table(
            read_flagged_lists(spark, options.flagged),
            table_path(data_dir, "flagged_basins"),
        )
    if options.attributes:
        write_table(
            read_attributes(spark, options.attributes),
            table_path(data_dir, "basin_attributes"),
        )
    if options.outlines:
        ingest_shapefile(
            spark, options.outlines, data_dir, "basin_outlines", BASIN_FIELDS
        )
    if options.borders:
        ingest_shapefile(
            spark,
            options.borders,
            data_dir,
            "border_outlines",
            {"division_name": options.name_field},
        )


def _run_store(options: argparse.Namespace) -> None:
    """Extract selected variables from an archive into an indexed store for the `series` command."""
    spark = build_session()
    _require_basin_folder(spark, options.archive)
    listing = list_archive(
        spark,
        options.archive,
        _read_selected_basins(spark, options),
        options.settings.countries,
    )
    store = SeriesStore(spark, options.store)
    store.build(listing, options.archive, options.variables, options.settings)
    print(f"series: {store.index().count()}")
    print(f"unreadable files: {store.quarantine().count()}")


def _run_series(options: argparse.Namespace) -> None:
    """Print a basin's time series for one variable as CSV, from a store or from the ingested tables."""
    spark, (country, _, station_id) = build_session(), options.basin.partition("_")
    if Folder(spark, table_path(options.store, "flow_observations")).exists():
        series = _read_series_from_tables(
            spark, options, (country, station_id)
        ).orderBy("position")
    else:
        series = SeriesStore(spark, options.store).series(
            country, station_id, options.source, options.variable
        )
    if options.save:
        series.write.parquet(options.save)
        return
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(series.columns)
    writer.writerows(series.toLocalIterator())


def _read_series_from_tables(
    spark: SparkSession, options: argparse.Namespace, basin: tuple[str, str]
) -> DataFrame:
    if options.source == DISCHARGE_SOURCE:
        return discharge_series(
            read_table(spark, options.store, "flow_observations"),
            basin,
            [options.variable],
        )
    for source in options.settings.sources:
        if source.name == options.source:
            variable = (
                options.variable
                if options.variable in source.variables
                else plain_name(options.variable)
            )
            return basin_series(
                read_samples(spark, options.store, source, [variable]), *basin, variable
            )
    raise UnknownVariableError(f"There is no source {options.source}")


def _run_import(options: argparse.Namespace) -> None:
    """Load an existing directory of per-basin CSV files into one table, quarantining corrupt files."""
    spark = build_session()
    if not Folder(spark, options.folder).exists():
        raise FileNotFoundError(f"{options.folder} does not exist")
    report = import_outputs(
        spark,
        options.folder,
        _get_folder_pattern(options),
        options.variables,
        options.target,
    )
    files = report.selectExpr(
        "file_path", "if(status = 'damaged', 'damaged files', 'loaded files') AS kind"
    )
    _print_summary(files.distinct(), "kind")


def _run_compare(options: argparse.Namespace) -> None:
    """Write a diff of two runs' outputs, given as directories of per-basin CSV files or as Parquet tables."""
    spark = build_session()
    pattern = _get_folder_pattern(options)
    old = read_run(
        spark, options.old, options.variables, options.old_pattern or pattern
    )
    new = read_run(spark, options.new, options.variables, pattern)
    summary = compare_runs(
        old, new, options.variables, options.target, options.threshold
    )
    totals = summary.selectExpr(
        *(
            f"sum(n_{status}) AS {status}"
            for status in ("added", "removed", "changed", "same")
        )
    )
    for status, total in totals.first().asDict().items():
        print(f"{status}: {total or 0}")


def _get_folder_pattern(options: argparse.Namespace) -> str:
    return options.pattern or f"{COUNTRY_PLACEHOLDER}_{options.settings.output_label}"


def _run_shares(options: argparse.Namespace) -> None:
    """Compute each ingested basin's area share per division of a boundary layer given in degrees or ESRI:102008."""
    spark = build_session()
    field_options = {
        "name": options.name_field,
        "id": options.id_field,
        "country": options.country_field,
    }
    fields = {
        f"division_{column}": field for column, field in field_options.items() if field
    }
    outlines = read_table(spark, options.data_dir, "basin_outlines")
    shares = write_division_shares(
        outlines, *list_shapefiles(spark, options.borders), fields, options.target
    )
    print(f"shares: {shares.count()}")


def _run_coverage(options: argparse.Namespace) -> None:
    """Write a coverage report for the converted CSV files."""
    spark = build_session()
    settings = options.settings
    if options.manifest:
        files = spark.read.parquet(options.manifest).where("size_bytes IS NOT NULL")
    else:
        files = find_basin_csvs(spark, options.output, _get_folder_pattern(options))
    print(
        write_coverage_report(
            build_output_coverage_report(files, options.output, settings),
            options.report_dir,
        )
    )


def _run_atlas(options: argparse.Namespace) -> None:
    """Build histograms, a legend and a map layer from a saved coverage report and the ingested basin outlines."""
    spark = build_session()
    outlines = read_table(spark, options.data_dir, "basin_outlines")
    write_atlas(read_coverage_report(spark, options.report), outlines, options.output)


def _run_copy_csv(options: argparse.Namespace) -> None:
    """Copy a CSV table, such as the basin attributes, without changing any value."""
    copy_csv(build_session(), options.source, options.target)


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    query = all_queries()[options.name]
    query_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    if not query_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"basinflow: {options.name} writes no files of its own; use --save"
        )
    result = query(build_session(), options.data_dir, **query_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:<28}{inspect.getdoc(query).splitlines()[0]}")


def _require_basin_folder(spark: SparkSession, archive: str) -> None:
    if not Folder(spark, f"{archive}/{BASIN_FOLDER}").exists():
        raise FileNotFoundError(f"{archive} has no folder {BASIN_FOLDER}")


def _load_settings_file(path: str) -> Settings:
    try:
        return Settings.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _validate_pattern(text: str) -> str:
    if text.count(COUNTRY_PLACEHOLDER) != 1:
        raise argparse.ArgumentTypeError(f"it must contain {COUNTRY_PLACEHOLDER} once")
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basinflow", description="Prepare river-basin records on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *positional: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    convert = add_command("convert", _run_convert, "archive", "output")
    convert.add_argument(
        "--register", help="CSV exclusion register whose barred stations are left out"
    )
    convert.add_argument(
        "--save", help="new folder for each basin's status and file, as Parquet"
    )
    refresh = add_command("refresh", _run_refresh, "input", "output")
    refresh.add_argument(
        "--register",
        help="CSV exclusion register, in place of any that the tables have",
    )
    ingest = add_command("ingest", _run_ingest, "archive", "data_dir")
    ingest.add_argument("--register", help="CSV exclusion register")
    ingest.add_argument(
        "--flagged",
        help="basin,count CSV of badly modelled basins, or a folder of them",
    )
    ingest.add_argument("--attributes", help="CSV with any columns of basin_attributes")
    ingest.add_argument(
        "--outlines", help="shapefile of basins, with fields Country and Station_id"
    )
    ingest.add_argument(
        "--borders", help="shapefile of states and provinces, in degrees or ESRI:102008"
    )
    ingest.add_argument(
        "--name-field",
        default="NAME",
        help="the field of --borders that names a division",
    )
    coverage = add_command("coverage", _run_coverage, "output", "report_dir")
    coverage.add_argument(
        "--manifest",
        help="what `convert --save` wrote; it spares listing the output folder",
    )
    add_command("atlas", _run_atlas, "report", "data_dir", "output")
    store = add_command("store", _run_store, "archive", "store")
    series = add_command("series", _run_series, "store", "basin", "source", "variable")
    series.add_argument(
        "--save", help="new folder for the series, as Parquet, instead of printing it"
    )
    import_ = add_command("import", _run_import, "folder", "target")
    compare = add_command("compare", _run_compare, "old", "new", "target")
    compare.add_argument(
        "--threshold",
        type=float,
        default=CHANGE_THRESHOLD,
        help="the greatest difference that is none",
    )
    compare.add_argument(
        "--old-pattern",
        type=_validate_pattern,
        help="as --pattern, for the old run alone",
    )
    shares = add_command("shares", _run_shares, "data_dir", "borders", "target")
    shares.add_argument(
        "--name-field",
        default="NAME",
        help="the field of the borders that names a division",
    )
    shares.add_argument(
        "--id-field", help="the field of the borders that identifies a division"
    )
    shares.add_argument(
        "--country-field",
        help="the field of the borders that holds a division's country",
    )
    for subparser in (convert, refresh, ingest, store):
        basin_filter = subparser.add_mutually_exclusive_group()
        basin_filter.add_argument(
            "--basins",
            help="text file of names such as USA_01013500; no other folder is looked into",
        )
        basin_filter.add_argument(
            "--lists",
            help="folder of allow_*.txt or ids_*.txt; the same, in the settings' countries",
        )
    for subparser in (store, import_, compare):
        subparser.add_argument(
            "--variables",
            nargs="+",
            required=True,
            help="the variables, spelt as in the files",
        )
    for subparser in (coverage, import_, compare):
        subparser.add_argument(
            "--pattern",
            type=_validate_pattern,
            help="how country folders are named, such as set_{country}_v2",
        )
    for subparser in (
        convert,
        refresh,
        ingest,
        coverage,
        store,
        series,
        import_,
        compare,
    ):
        subparser.add_argument(
            "--settings",
            type=_load_settings_file,
            default=DEFAULTS,
            help="JSON file of settings",
        )
    add_command("copy-csv", _run_copy_csv, "source", "target")
    query = add_command("query", _run_query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--save",
        help="new folder for the result, as Parquet; otherwise a few rows are shown",
    )
    query.add_argument(
        "--output-dir",
        help="where the query writes its own files, such as a layer or a model",
    )
    add_command("queries", _list_queries)
    return parser
