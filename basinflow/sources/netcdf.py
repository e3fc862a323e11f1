"""Decode NetCDF files into rows.

Tasks only decode each file into *blocks*: rows that hold a range of time steps, with one array per variable.
Blocks are compact to store, and Spark explodes them into the shape each job needs.

Spark cannot push a projection through a Python stage, so each job specifies the variables it needs, and tasks read
and decode only those. Large files are split along the time axis and distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    concat,
    expr,
    lit,
    size,
    transform,
    when,
)

from basinflow.functions.columns import (
    column_name,
    columns_containing,
    nan_to_null,
    plain_name,
    quoted,
    text_literal,
)
from basinflow.operators.joins import union_all
from basinflow.sources.files import (
    UnreadableFileError,
    map_files,
    compute_file_stats,
    repartition_by_size,
)
from basinflow.sources.netcdf_format import (
    supports_range_reads,
    read_timestamps,
    read_variables,
)
from basinflow.storage import materialize

CELLS_PER_BLOCK = 4096
# Default split size (bytes of one file that a task holds at a time), and the session option that overrides it.
PART_BYTES = 32 * 2**20
PART_BYTES_OPTION = "spark.basinflow.netcdf.partBytes"

_DECODE_ERRORS = (ValueError, TypeError, OverflowError)
_VARIABLES_TYPE = "array<struct<variable: string, cells: array<double>>>"
# `by_unit` holds the (time, hru) variables and `by_time` the time-only variables. Every file produces at least one
# block. An unreadable file produces exactly one, with only `file_path` and `error` set.
_BLOCK_SCHEMA = (
    "file_path string, error string, n_variables int, first_step int, n_hru int, "
    f"stamps array<timestamp_ntz>, by_unit {_VARIABLES_TYPE}, by_time {_VARIABLES_TYPE}"
)
_PART_SCHEMA = (
    "file_path string, wanted array<string>, modified_at timestamp_ntz, size_bytes bigint, error string, "
    "first_step int, end_step int"
)
_POSITIONS_SQL = """
    flatten(transform(stamps, (ts, step) ->
        transform(sequence(0L, n_hru - 1), hru -> struct(first_step + step AS time_index, hru, ts))))
    AS positions"""


def decode_listed_files(
    listing: DataFrame, root: str, wanted: Column | None = None, *, exact: bool = False
) -> DataFrame:
    """Decode the files in a listing of `root` into blocks, passing through `modified_at` if present.

    Args:
        wanted: Array column of variable names to decode, which may vary by row. Defaults to all variables.
            The selection does not affect a file's readability, timestamps or spatial units.
        exact: Match names exactly. Otherwise matching is case-insensitive, and a dot matches an underscore.
    """
    wanted = lit(wanted).cast("array<string>").alias("wanted")
    files = listing.select(
        "file_path", "size_bytes", wanted, *columns_containing(listing, "modified_at")
    )
    part_bytes = int(listing.sparkSession.conf.get(PART_BYTES_OPTION, str(PART_BYTES)))
    file_stats = compute_file_stats(files)
    if file_stats.largest > part_bytes:
        is_large = expr(f"coalesce(size_bytes, 0) > {part_bytes}")
        large_files = repartition_by_size(files.where(is_large))
        parts = materialize(
            map_files(
                large_files, root, partial(_split_file, part_bytes), _PART_SCHEMA
            ),
            "file-parts",
        )
        files = union_all([files.where(~is_large), parts])
        file_stats = None
    decode = partial(_decode_part, str if exact else plain_name)
    repartitioned = repartition_by_size(files, file_stats).drop("size_bytes")
    return map_files(
        repartitioned, root, decode, f"{_BLOCK_SCHEMA}, modified_at timestamp_ntz"
    )


def decode_contents(files: DataFrame, wanted: Sequence[str] | None = None) -> DataFrame:
    """Decode rows of `file_path` and `file_bytes` into blocks, optionally limited to the `wanted` variables."""
    decode = partial(_decode_part, plain_name, wanted=wanted)
    return map_files(
        files.select("file_path", "file_bytes"), None, decode, _BLOCK_SCHEMA
    )


def read_variable_metadata(listing: DataFrame, root: str) -> DataFrame:
    """Return one row per listed file, with its declared `variables` or the `reason` it is unreadable.

    Only headers are read. Truncation is detected from the file size.
    """
    variables_type = "array<struct<variable: string, dimensions: string, stored_type: string, units: string>>"
    schema = f"file_path string, reason string, variables {variables_type}"
    files = repartition_by_size(listing.selectExpr("file_path", "0 AS size_bytes"))
    return map_files(files.select("file_path"), root, _read_file_metadata, schema)


def _read_file_metadata(folder: fs.FileSystem, file_path: str) -> Iterator[dict]:
    try:
        with folder.open_input_file(file_path) as file:
            variables = read_variables(file)
        if "time" not in variables:
            raise UnreadableFileError("no time variable")
    except _DECODE_ERRORS as error:
        yield {"file_path": file_path, "reason": str(error)}
        return
    metadata = [
        (name, ",".join(var.dimensions), var.stored_type, var.units)
        for name, var in variables.items()
    ]
    yield {"file_path": file_path, "variables": metadata}


def _split_file(
    part_bytes: int, folder: fs.FileSystem, size_bytes: int, **listed
) -> list[dict]:
    """Split a large file into parts. The whole time axis is validated here so that a file is never partially loaded."""
    parts = []
    try:
        with folder.open_input_file(listed["file_path"]) as file:
            if not supports_range_reads(file):
                return [{**listed, "size_bytes": size_bytes}]
            variables = read_variables(file)
            n_steps = max(variables["time"].n_rows if "time" in variables else 0, 1)
            steps_per_part = max(n_steps * part_bytes // size_bytes, 1)
            for start in range(0, n_steps, steps_per_part):
                read_timestamps(variables, slice(start, start + steps_per_part))
                parts.append(
                    {
                        **listed,
                        "size_bytes": part_bytes,
                        "first_step": start,
                        "end_step": start + steps_per_part,
                    }
                )
    except _DECODE_ERRORS as error:
        return [{**listed, "size_bytes": 0, "error": str(error)}]
    return parts


def _decode_part(
    spelling: Callable[[str], str],
    folder: fs.FileSystem | None,
    *,
    wanted: Sequence[str] | None,
    file_bytes: bytes | None = None,
    first_step: int | None = None,
    end_step: int | None = None,
    **listed,
) -> Iterator[dict]:
    if listed.get("error"):
        yield listed
        return
    names = set(map(spelling, wanted or ()))
    # Let storage errors fail the task so that Spark retries it. Only invalid content is quarantined.
    with (
        folder.open_input_file(listed["file_path"])
        if file_bytes is None
        else pa.BufferReader(file_bytes)
    ) as file:
        blocks = _read_blocks(
            file,
            slice(first_step or 0, end_step),
            lambda name: wanted is None or spelling(name) in names,
        )
        try:
            # Any decode error is raised while reading the first block.
            first_block = next(blocks)
        except _DECODE_ERRORS as error:
            first_block = {"error": str(error)}
        for block in chain([first_block], blocks):
            yield {**listed, **block}


def _read_blocks(
    file: pa.NativeFile, steps: slice, is_selected: Callable[[str], bool]
) -> Iterator[dict]:
    variables = read_variables(file)
    timestamps = read_timestamps(variables, steps)
    numeric_vars = {
        name: var
        for name, var in variables.items()
        if name != "time" and var.kind.kind in "iuf"
    }

    def read_raw_arrays(*dimensions: str) -> dict:
        return {
            name: var.stored(steps)
            for name, var in numeric_vars.items()
            if var.dimensions == dimensions and is_selected(name)
        }

    by_unit = read_raw_arrays("time", "hru")
    by_time = read_raw_arrays("time")
    n_hru = max(
        (
            var.row_length
            for var in numeric_vars.values()
            if var.dimensions == ("time", "hru")
        ),
        default=0,
    )
    steps_per_block = max(CELLS_PER_BLOCK // max(n_hru, 1), 1)
    for start in range(0, max(len(timestamps), 1), steps_per_block):
        block_slice = slice(start, start + steps_per_block)
        yield {
            "n_variables": len(variables),
            "first_step": steps.start + start,
            "n_hru": n_hru,
            "stamps": timestamps[block_slice],
            "by_unit": [
                (name, numeric_vars[name].meaning(rows[block_slice]))
                for name, rows in by_unit.items()
            ],
            "by_time": [
                (name, numeric_vars[name].meaning(rows[block_slice]))
                for name, rows in by_time.items()
            ],
        }


def require_variables(blocks: DataFrame, names: Sequence[str], where: str) -> DataFrame:
    """Mark files matching `where` as unreadable if any of the named time-only variables is missing."""
    missing = array_except(lit(list(names)).cast("array<string>"), "by_time.variable")
    error_message = when(
        expr(where) & (size(missing) > 0), concat(lit("no "), array_join(missing, ", "))
    )
    return blocks.withColumn("error", coalesce("error", error_message))


def get_unreadable_files(blocks: DataFrame, *keep: str) -> DataFrame:
    """Return one row per unreadable file, with its `reason` and the `keep` columns."""
    first_blocks = blocks.where("error IS NOT NULL AND coalesce(first_step, 0) = 0")
    return first_blocks.selectExpr(*keep, "file_path", "error AS reason")


def summarize_files(blocks: DataFrame) -> DataFrame:
    """Return each file's status (`loaded` or `unreadable`), time range, and step and variable counts."""
    return blocks.groupBy("file_path").agg(
        expr("if(count(error) > 0, 'unreadable', 'loaded') AS status"),
        expr("int(sum(array_size(stamps))) AS n_steps"),
        expr("min(array_min(stamps)) AS first_ts"),
        expr("max(array_max(stamps)) AS last_ts"),
        expr("max(n_variables) AS n_variables"),
    )


def unit_values(blocks: DataFrame, *keep: str) -> DataFrame:
    """Return one row per (time, hru) variable, time step and spatial unit, with the `keep` columns."""
    values = (
        blocks.where("error IS NULL")
        .selectExpr(*keep, "by_unit", _POSITIONS_SQL)
        .selectExpr(*keep, "positions", "inline(by_unit)")
        .selectExpr(
            *keep,
            "variable",
            "inline(arrays_zip(positions, cells)) AS (position, value)",
        )
    )
    return nan_to_null(values.select(*keep, "variable", "position.*", "value"))


def time_values(blocks: DataFrame, *keep: str) -> DataFrame:
    """Return one row per time-only variable and time step, with the `keep` columns."""
    values = (
        blocks.where("error IS NULL")
        .selectExpr(*keep, "first_step", "stamps", "inline(by_time)")
        .selectExpr(
            *keep,
            "variable",
            "first_step",
            "posexplode(arrays_zip(stamps, cells)) AS (step, pair)",
        )
    )
    return nan_to_null(
        values.selectExpr(
            *keep,
            "variable",
            "first_step + step AS time_index",
            "pair.stamps AS ts",
            "pair.cells AS value",
        )
    )


def explode_variables(blocks: DataFrame, *keep: str) -> DataFrame:
    """Return one row per readable block and `variable`, with values as arrays. `n_hru` is null for time-only variables."""
    return (
        blocks.where("error IS NULL")
        .selectExpr(
            "*",
            "size(by_unit) AS n_by_unit",
            "posexplode(concat(by_unit, by_time)) AS (place, own)",
        )
        .selectExpr(
            *keep,
            "own.*",
            "first_step",
            "stamps",
            "if(place < n_by_unit, n_hru, NULL) AS n_hru",
        )
    )


def explode_variable_samples(blocks: DataFrame, *keep: str) -> DataFrame:
    """Explode the output of `explode_variables` into one row per value, preserving order."""
    step_sql = "int(cell div coalesce(n_hru, 1))"
    return blocks.selectExpr(
        *keep, "first_step", "stamps", "n_hru", "posexplode(cells) AS (cell, value)"
    ).selectExpr(
        *keep,
        f"first_step + {step_sql} AS time_index",
        "bigint(cell % n_hru) AS hru",
        f"stamps[{step_sql}] AS ts",
        "nanvl(value, NULL) AS value",
    )


def _add_variable_columns(
    blocks: DataFrame, variables_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add each column with the values of the matching variable in `variables_col`, or an empty array if absent.

    Matching is case-insensitive, and a dot matches an underscore.
    """

    def get_cells(column: str) -> Column:
        position_sql = f"array_position(_names, {text_literal(plain_name(column))})"
        return expr(
            f"coalesce(get({variables_col}, int({position_sql}) - 1).cells, array())"
        )

    blocks_with_names = blocks.withColumn(
        "_names", transform(f"{variables_col}.variable", column_name)
    )
    return blocks_with_names.withColumns(
        {column: get_cells(column) for column in columns}
    )


def _zip_explode_sql(
    generator: str, arrays: Sequence[str], condition: str, blanks: bool
) -> str:
    """Build SQL that zips and explodes `arrays` where `condition` holds. `blanks` selects an outer explode."""
    return f"{generator}{'_outer' if blanks else ''}(if({condition}, arrays_zip({', '.join(arrays)}), NULL))"


def explode_weather_samples(
    blocks: DataFrame, variables: Sequence[str], *keep: str, blanks: bool = False
) -> DataFrame:
    """Return one row per time step and spatial unit, with one column per variable (null if missing from the file).

    If `blanks` is set, a block with no samples produces one row with only the `keep` columns populated.
    """
    names = list(map(quoted, variables))
    return (
        _add_variable_columns(blocks, "by_unit", variables)
        .selectExpr(
            *keep, "error IS NULL AND n_hru > 0 AS _readable", _POSITIONS_SQL, *names
        )
        .selectExpr(
            *keep,
            _zip_explode_sql("inline", ["positions", *names], "_readable", blanks),
        )
        .selectExpr(
            *keep,
            "positions.hru",
            "positions.ts",
            *(f"nanvl({name}, NULL) AS {name}" for name in names),
        )
    )


def explode_discharge_observations(
    blocks: DataFrame, types: Mapping[str, str], *keep: str, blanks: bool = False
) -> DataFrame:
    """Return one row per time step, with its position in the file (`seq`) and the variables cast to `types`.

    If `blanks` is set, a block with no observations produces one row with only the `keep` columns populated.
    """
    names = list(map(quoted, types))
    explode_sql = _zip_explode_sql(
        "posexplode", ["stamps", *names], "error IS NULL", blanks
    )
    casts = (
        f"try_cast(nanvl(entry.{name}, NULL) AS {dtype}) AS {name}"
        for name, dtype in zip(names, types.values())
    )
    return (
        _add_variable_columns(blocks, "by_time", list(types))
        .selectExpr(*keep, "first_step", f"{explode_sql} AS (step, entry)")
        .selectExpr(
            *keep, "bigint(first_step + step) AS seq", "entry.stamps AS ts", *casts
        )
    )
