"""Read and write daily tables as one CSV file per basin: `{folder}/{country}_{label}/{station_id}.csv`.

Model trainers expect these exact file names. Spark's partitioned writer cannot produce them, and it publishes no
output until the whole job commits. Instead, Spark formats and sorts the lines, and each task writes its basins' files
atomically, one at a time. An interrupted run keeps its completed files, and task retries are idempotent.

Folders written by other tools can also be read. Their country folders may follow a different naming pattern, and
columns are resolved from each file's header.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.types import NumericType

from basinflow.functions.columns import nan_to_null, plain_name, quoted
from basinflow.operators.joins import union_all
from basinflow.settings import BASIN, BASIN_DAY
from basinflow.sources.files import (
    UnreadableFileError,
    list_files,
    map_files,
    compute_file_stats,
    read_bytes,
    replace_file,
    repartition_by_size,
    write_once,
)
from basinflow.storage import Folder, materialize, open_folder

COUNTRY_PLACEHOLDER = "{country}"

_MANIFEST_SCHEMA = "country string, station_id string, file_path string, n_rows bigint, size_bytes bigint"
_EMPTY_KEY = "%"
_HEADER_BYTES = 4096
_MAX_REASON_LENGTH = 300


def write_basin_csvs(
    days: DataFrame,
    folder: str,
    label: str,
    *,
    basins: DataFrame | None = None,
    resume: bool = False,
    keep_older_in: str | None = None,
) -> DataFrame:
    """Write one date-sorted CSV per basin and return a manifest with `file_path`, `n_rows` and `size_bytes`.

    `days` has numeric value columns and one row per basin and date, so file size is bounded by the date range.

    Args:
        basins: Basins that always get a file. Those with no rows get a header-only file.
        resume: Add to a previous run's output without overwriting it. If false, existing output raises an error.
        keep_older_in: When resuming, rewrite the basins' files and back up the old versions to this new subfolder.
    """
    value_fields = [field for field in days.schema if field.name not in BASIN_DAY]
    if non_numeric := [
        field.name
        for field in value_fields
        if not isinstance(field.dataType, NumericType)
    ]:
        raise ValueError(f"Columns {non_numeric} are not numeric")
    target = Folder(days.sparkSession, folder)
    if not resume and _list_country_folders(target, label):
        raise FileExistsError(f"{folder} already holds '{label}' outputs")
    target.create()

    columns = ["date", *(field.name for field in value_fields)]
    columns_sql = ", ".join(map(quoted, columns))
    lines_df = nan_to_null(days).selectExpr(
        *BASIN_DAY, rf"to_csv(struct({columns_sql})) || '\n' AS line"
    )
    if basins is not None:
        lines_df = union_all([lines_df, basins.selectExpr(*BASIN, "'' AS line")])
    sorted_df = (
        lines_df.repartition(*BASIN)
        .sortWithinPartitions("station_id", "country", "date")
        .drop("date")
    )
    write_partition = partial(
        _write_partition, target.uri, label, _encode_header(columns), keep_older_in
    )
    return materialize(
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA), "written-files"
    )


def read_basin_csvs(
    files_df: DataFrame,
    folder: str,
    columns: Sequence[str],
    *,
    allow_absent: bool = False,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the files listed in a manifest or by `find_basin_csvs` into one DataFrame, partitioned by total size.

    The result has the basin keys, `date` and the numeric `columns`; other columns are not parsed. Columns are matched
    against each file's header by exact name, then case-insensitively with dots treated as underscores. Empty fields
    are null. A file is corrupt if a line has the wrong number of fields, or a date or number cannot be parsed.

    Args:
        allow_absent: Fill missing columns with nulls instead of raising an error.
        skip_damaged: Skip corrupt files entirely instead of raising an error, and add a `file_path` column.
    """
    if len({name.lower() for name in (*BASIN_DAY, "file_path", *columns)}) < len(
        BASIN_DAY
    ) + 1 + len(columns):
        raise ValueError(f"The columns {list(columns)} repeat a name, or that of a key")
    keys = ["file_path", *BASIN] if skip_damaged else list(BASIN)
    schema = ", ".join(
        [
            *(f"{key} string" for key in keys),
            "date date",
            *(f"{quoted(c)} double" for c in columns),
        ]
    )
    uri = Folder(files_df.sparkSession, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_folder(uri)
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                table = _read_basin_csv(
                    filesystem, file["file_path"], columns, allow_absent
                )
            except UnreadableFileError as error:
                if skip_damaged:
                    continue
                raise UnreadableFileError(f"{file['file_path']}: {error}") from error
            key_arrays = [pa.repeat(file[key], len(table)) for key in keys]
            yield from pa.table(
                [*key_arrays, *table.columns], names=[*keys, "date", *columns]
            ).to_batches()

    return (
        repartition_by_size(files_df)
        .select("file_path", *BASIN)
        .mapInArrow(read_partition, schema)
    )


def inspect_basin_csvs(
    files_df: DataFrame, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Validate each file and return either a failure `reason` or the requested `columns` found in its header.

    Only the header is read for files whose `is_sound` column is true.
    """

    def inspect_file(
        filesystem: fs.FileSystem, is_sound: bool | None, **file
    ) -> list[dict]:
        try:
            if not is_sound:
                _read_basin_csv(
                    filesystem, file["file_path"], columns, allow_absent=True
                )
            with filesystem.open_input_file(file["file_path"]) as stream:
                return [
                    {
                        **file,
                        "columns": list(
                            _match_header_columns(_read_header(stream), columns)
                        ),
                    }
                ]
        except UnreadableFileError as error:
            return [{**file, "reason": str(error)}]

    sized_df = files_df.withColumn("size_bytes", expr("if(is_sound, 0, size_bytes)"))
    schema = "country string, station_id string, file_path string, reason string, columns array<string>"
    return map_files(
        repartition_by_size(sized_df).select(*BASIN, "file_path", "is_sound"),
        folder,
        inspect_file,
        schema,
    )


def get_common_columns(files_df: DataFrame, folder: str) -> list[str]:
    """Return the columns present in every listed file's header, excluding `date`."""

    def read_names(filesystem: fs.FileSystem, file_path: str) -> list[dict]:
        with filesystem.open_input_file(file_path) as stream:
            return [{"names": list(dict.fromkeys(_read_header(stream)))}]

    stats = compute_file_stats(files_df)
    headers_df = map_files(
        repartition_by_size(files_df, stats).select("file_path"),
        folder,
        read_names,
        "names array<string>",
    )
    counts_df = (
        headers_df.selectExpr("posexplode(names)")
        .groupBy("col")
        .agg(expr("count(*) n"), expr("min(pos) pos"))
    )
    common_df = counts_df.where((col("n") == stats.n_files) & (col("col") != "date"))
    return [name for _, name in sorted(common_df.select("pos", "col").collect())]


def find_basin_csvs(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List a folder's per-basin CSV files with their basin keys, for use when no manifest is available.

    `pattern` is the country folder name with a `{country}` placeholder. The station ID is the part of the file name
    between the last `_` and the next dot.
    """
    if pattern.count(COUNTRY_PLACEHOLDER) != 1:
        raise ValueError(
            f"The folder pattern {pattern!r} must contain {COUNTRY_PLACEHOLDER} once"
        )
    prefix, suffix = map(re.escape, pattern.split(COUNTRY_PLACEHOLDER))
    path_regex = rf"\A{prefix}([^/]*){suffix}/(?=[^/]*\.csv\z)(?:[^/]*_)?([^._]*)"
    keys = {
        key: _unescape_key(regexp_extract("file_path", path_regex, group))
        for group, key in enumerate(BASIN, 1)
    }
    return (
        list_files(spark, folder)
        .where(col("file_path").rlike(path_regex))
        .withColumns(keys)
    )


def list_basin_csvs(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Call `find_basin_csvs` with the folder pattern used by `write_basin_csvs`."""
    return find_basin_csvs(spark, folder, f"{COUNTRY_PLACEHOLDER}_{label}")


def basin_csv_path(label: str) -> Column:
    """Build the CSV path for an archive basin. Archive basin keys are alphanumeric and need no escaping."""
    return concat("country", lit(f"_{label}/"), "station_id", lit(".csv"))


def _read_header(file: pa.NativeFile) -> list[str]:
    """Parse the column names from the first line, reading only a small prefix of the file."""
    prefix = b""
    while not re.search(b"[\r\n]", prefix) and len(prefix) < file.size():
        prefix = file.read_at(min(max(4 * len(prefix), _HEADER_BYTES), file.size()), 0)
    try:
        return next(
            csv.reader(
                line.decode("utf-8-sig", "replace") for line in prefix.splitlines()[:1]
            ),
            [],
        )
    except csv.Error as error:
        raise UnreadableFileError(f"unreadable header: {error}") from error


def _match_header_columns(
    header: Sequence[str], columns: Sequence[str]
) -> dict[str, str]:
    """Map each requested column to its name in the header, omitting missing columns."""
    column_map = {}
    for column in columns:
        variants = (
            name
            for name in header
            if plain_name(name) == plain_name(column) and name not in columns
        )
        if (
            len(
                matches := [name for name in header if name == column] or list(variants)
            )
            > 1
        ):
            raise UnreadableFileError(f"the header has {column} twice")
        column_map |= dict(zip([column], matches))
    return column_map


def _read_basin_csv(
    filesystem: fs.FileSystem, path: str, columns: Sequence[str], allow_absent: bool
) -> pa.Table:
    """Read `date` and `columns`. Only invalid content raises `UnreadableFileError`; storage errors fail the task."""
    content = read_bytes(filesystem, path)
    schema = {"date": pa.date32(), **dict.fromkeys(columns, pa.float64())}
    column_map = _match_header_columns(
        _read_header(pa.BufferReader(content)), list(schema)
    )
    if missing := [
        name
        for name in (["date"] if allow_absent else schema)
        if name not in column_map
    ]:
        raise UnreadableFileError(
            f"the header lacks {', '.join(missing)}" if content else "empty file"
        )
    types = {header_name: schema[name] for name, header_name in column_map.items()}
    options = arrow_csv.ConvertOptions(
        column_types=types, include_columns=list(types), null_values=[""]
    )
    try:
        # Arrow does not recognise a header without a trailing newline.
        reader = pa.BufferReader(
            content if content.endswith(b"\n") else content + b"\n"
        )
        table = arrow_csv.read_csv(
            reader, arrow_csv.ReadOptions(use_threads=False), convert_options=options
        )
    except pa.ArrowInvalid as error:
        raise UnreadableFileError(
            f"malformed line: {error}"[:_MAX_REASON_LENGTH]
        ) from error
    if table[column_map["date"]].null_count:
        raise UnreadableFileError("a line has no date")
    arrays = (
        table[column_map[name]] if name in column_map else pa.nulls(len(table), dtype)
        for name, dtype in schema.items()
    )
    return pa.table(list(arrays), names=list(schema))


def _list_country_folders(folder: Folder, label: str) -> list[str]:
    return [name for name in folder.names() if name.endswith(f"_{label}")]


def _encode_header(columns: Sequence[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue().encode()


def _write_partition(
    uri: str,
    label: str,
    header: bytes,
    keep_older_in: str | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, manifest_rows = open_folder(uri), []
    chunks = (chunk for batch in batches for chunk in _group_lines_by_basin(batch))
    for (country, station_id), group in groupby(chunks, key=itemgetter(0, 1)):
        path = f"{_escape_key(country)}_{label}/{_escape_key(station_id)}.csv"
        body = b"".join(map(itemgetter(2), group))
        if keep_older_in:
            replace_file(filesystem, path, header + body, keep_older_in)
        else:
            write_once(filesystem, path, header + body)
        stats = {"n_rows": body.count(b"\n"), "size_bytes": len(header) + len(body)}
        manifest_rows.append(
            {"country": country, "station_id": station_id, "file_path": path, **stats}
        )
    if manifest_rows:
        yield pa.RecordBatch.from_pylist(manifest_rows)


def _group_lines_by_basin(batch: pa.RecordBatch) -> Iterator[tuple[str, str, bytes]]:
    """Concatenate the lines of each basin in a sorted batch. A basin may span multiple batches."""
    run_ends = np.union1d(*(pc.run_end_encode(batch[key]).run_ends for key in BASIN))
    offsets = np.append(0, run_ends)
    chunks = pc.binary_join(
        pa.ListArray.from_arrays(offsets, batch["line"].cast(pa.binary())), b""
    )
    return zip(
        *(batch[key].take(offsets[:-1]).to_pylist() for key in BASIN),
        chunks.to_pylist(),
    )


def _escape_key(key: str) -> str:
    """Percent-encode a key for use in a path. Typical keys are alphanumeric and stay unchanged."""
    return (
        re.sub(
            "[^A-Za-z0-9-]", lambda match: "%" + match[0].encode().hex("%").upper(), key
        )
        or _EMPTY_KEY
    )


def _unescape_key(encoded: Column) -> Column:
    decoded = try_url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded == _EMPTY_KEY, "").otherwise(coalesce(decoded, encoded))
