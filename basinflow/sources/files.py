"""List, read and write files in a folder tree from Spark tasks.

Spark's `binaryFile` source skips empty files, which a conversion has to reject, and it reads file contents before
a join can filter them out. This module exposes the listing as a separate DataFrame, so jobs can filter it first
and open only the remaining files.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import timezone
from functools import partial
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basinflow.functions.ids import TEMP_FILE_MARKER
from basinflow.sources.tables import SCHEMAS
from basinflow.storage import Folder, empty_table, materialize, open_folder

_ROWS_PER_BATCH = 128
_BYTES_PER_TASK = 128 * 2**20
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 64 * 2**10
_ENTRY_SCHEMA = f"{SCHEMAS['archive_listing']}, is_folder boolean"
# Fully written replacement files are staged here until the old file has been backed up.
_STAGING_FOLDER = "_waiting"


class UnreadableFileError(ValueError):
    """Raised when a file is corrupt or in an unexpected format. The message is used as the quarantine reason."""


class FileStats(NamedTuple):
    """File count, total size and largest file size for a listing. Sizes are in bytes."""

    n_files: int
    n_bytes: int
    largest: int


def map_files(
    df: DataFrame, root: str | None, handler: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Call `handler(folder, **row)` for each row on the executors and return the yielded rows as a DataFrame.

    `folder` is a file system rooted at `root`, or None if no root is given.
    """
    uri = Folder(df.sparkSession, root).uri if root else None
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folder = open_folder(uri) if uri else None
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in handler(folder, **row)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def read_bytes(folder: fs.FileSystem, path: str) -> bytes:
    with folder.open_input_file(path) as file:
        return file.read()


def write_once(folder: fs.FileSystem, path: str, content: bytes) -> None:
    """Write a file unless it exists, using a temporary file and a rename so task failures and retries are safe."""
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a plain relative path")
    if folder.get_file_info(path).is_file:
        return
    temp_path = posixpath.join(
        _ensure_parent_folder(folder, path), uuid.uuid4().hex + TEMP_FILE_MARKER
    )
    with folder.open_output_stream(temp_path) as file:
        file.write(content)
    folder.move(temp_path, path)


def replace_file(
    folder: fs.FileSystem, path: str, content: bytes, backup_folder: str
) -> None:
    """Write a file, moving any existing version to the same relative path under `backup_folder`.

    The new file is fully staged before the old one is moved. If the job is interrupted between the two moves,
    retrying the call or running `finish_replacements` completes the replacement.
    """
    if not folder.get_file_info(f"{backup_folder}/{path}").is_file:
        write_once(folder, _staging_path(backup_folder, path), content)
    _commit_staged_file(folder, backup_folder, path)


def finish_replacements(spark: SparkSession, root: str) -> int:
    """Commit files left staged under `root` by interrupted `replace_file` calls and return the number committed."""

    def commit_file(folder: fs.FileSystem, file_path: str) -> Iterator[dict]:
        backup_folder, _, path = file_path.partition("/")
        if _commit_staged_file(folder, unquote(backup_folder), path):
            yield {"file_path": path}

    if not Folder(spark, f"{root}/{_STAGING_FOLDER}").exists():
        return 0
    staged_df = list_files(spark, f"{root}/{_STAGING_FOLDER}").where(
        ~col("file_path").endswith(TEMP_FILE_MARKER)
    )
    return map_files(
        staged_df.select("file_path"), root, commit_file, "file_path string"
    ).count()


def _staging_path(backup_folder: str, path: str) -> str:
    return f"{_STAGING_FOLDER}/{quote(backup_folder, safe='')}/{path}"


def _commit_staged_file(folder: fs.FileSystem, backup_folder: str, path: str) -> bool:
    """Run any pending moves (target to backup, then staged to target) and return whether anything was moved."""
    staged = _staging_path(backup_folder, path)
    backup = f"{backup_folder}/{path}"
    has_staged, has_target, has_backup = (
        info.is_file for info in folder.get_file_info([staged, path, backup])
    )
    if not has_staged or (has_target and has_backup):
        return False
    _ensure_parent_folder(folder, backup if has_target else path)
    if has_target:
        folder.move(path, backup)
    folder.move(staged, path)
    return True


def _ensure_parent_folder(folder: fs.FileSystem, path: str) -> str:
    """Create the file's parent folder if needed and return its path."""
    if parent := posixpath.dirname(path):
        folder.create_dir(parent)
    return parent


def add_file_metadata(df: DataFrame, root: str) -> DataFrame:
    """Add `size_bytes` and `modified_at` for each `file_path` under `root`; both are null if it is not a file.

    Use this instead of a listing when the paths are known, since the lookups scale to any number of tasks.
    """
    uri = Folder(df.sparkSession, root).uri

    @arrow_udf("size_bytes bigint, modified_at timestamp_ntz")
    def get_metadata(paths: pa.Array) -> pa.Array:
        file_infos = (
            info if info.is_file else None
            for info in open_folder(uri).get_file_info(paths.to_pylist())
        )
        metadata_type = pa.struct(
            {"size_bytes": pa.int64(), "modified_at": pa.timestamp("us")}
        )
        return pa.array(
            [info and _to_listing_entry(info) for info in file_infos], metadata_type
        )

    partitioned_df = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    return partitioned_df.withColumn("_file", get_metadata("file_path")).select(
        *df.columns, "_file.*"
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files under `root` with their relative `file_path`, `size_bytes` and `modified_at` in UTC.

    First- and second-level folders are distributed across tasks. A single folder can only be listed sequentially,
    so prefer `list_folders` or `add_file_metadata` for folders with a very large number of children.
    """
    if not Folder(spark, root).exists():
        return empty_table(spark, SCHEMAS["archive_listing"])
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path", "true AS is_folder"
    )
    entries_df = map_files(
        root_df, root, partial(_list_folder_entries, False), _ENTRY_SCHEMA
    )
    for recursive in (False, True):
        partitioned_df = entries_df.repartition(spark.sparkContext.defaultParallelism)
        entries_df = map_files(
            partitioned_df,
            root,
            partial(_list_folder_entries, recursive),
            _ENTRY_SCHEMA,
        )
    return materialize(entries_df.where("NOT is_folder").drop("is_folder"), "listing")


def list_folders(folders_df: DataFrame, root: str) -> DataFrame:
    """List files like `list_files`, but only under the distinct folders in `file_path`, relative to `root`.

    Folders are listed in parallel without listing their parents. Missing folders produce no rows.
    """
    n_partitions = folders_df.sparkSession.sparkContext.defaultParallelism
    paths_df = (
        folders_df.selectExpr("file_path", "true AS is_folder")
        .repartition(n_partitions, "file_path")
        .distinct()
    )
    entries_df = map_files(
        paths_df, root, partial(_list_folder_entries, True), _ENTRY_SCHEMA
    )
    return materialize(entries_df.where("NOT is_folder").drop("is_folder"), "listing")


def list_subfolders(spark: SparkSession, root: str, parent: str) -> DataFrame:
    """Return the `file_path` of each immediate subfolder of `parent` under `root`, without recursing.

    The listing runs in a single task. On a mounted file system, names are streamed rather than all held in memory.
    """
    parent_df = spark.range(1, numPartitions=1).select(lit(parent).alias("parent"))
    return map_files(parent_df, root, _list_subfolders, "file_path string")


def filter_existing_folders(folders_df: DataFrame, root: str) -> DataFrame:
    """Return each distinct `file_path` that is a folder under `root`, checking paths in parallel without listing."""

    def keep_if_folder(folder: fs.FileSystem, file_path: str) -> list[dict]:
        return (
            [{"file_path": file_path}]
            if _is_folder(folder.get_file_info(file_path))
            else []
        )

    n_partitions = folders_df.sparkSession.sparkContext.defaultParallelism
    paths_df = (
        folders_df.select("file_path").repartition(n_partitions, "file_path").distinct()
    )
    return map_files(paths_df, root, keep_if_folder, "file_path string")


def _list_subfolders(folder: fs.SubTreeFileSystem, parent: str) -> Iterator[dict]:
    if not _is_folder(folder.get_file_info(parent)):
        return
    if folder.base_fs.type_name == "local":
        with os.scandir(posixpath.join(folder.base_path, parent)) as children:
            yield from (
                {"file_path": f"{parent}/{child.name}"}
                for child in children
                if child.is_dir()
            )
    else:
        children = folder.get_file_info(fs.FileSelector(parent))
        yield from (
            {"file_path": child.path} for child in children if _is_folder(child)
        )


def _is_folder(info: fs.FileInfo) -> bool:
    return info.type == fs.FileType.Directory


def _to_listing_entry(info: fs.FileInfo) -> dict:
    return {
        "file_path": info.path,
        "size_bytes": info.size,
        "modified_at": info.mtime
        and info.mtime.astimezone(timezone.utc).replace(tzinfo=None),
        "is_folder": _is_folder(info),
    }


def _list_folder_entries(
    recursive: bool, folder: fs.FileSystem, **entry
) -> Iterable[dict]:
    if not entry["is_folder"]:
        return [entry]
    try:
        infos = folder.get_file_info(
            fs.FileSelector(
                entry["file_path"], allow_not_found=True, recursive=recursive
            )
        )
    except NotADirectoryError:
        return []
    return map(_to_listing_entry, infos)


def compute_file_stats(listing_df: DataFrame) -> FileStats:
    size_exprs = (f"coalesce({agg_func}(size_bytes), 0)" for agg_func in ("sum", "max"))
    return FileStats(*listing_df.selectExpr("count(*)", *size_exprs).first())


def repartition_by_size(
    listing_df: DataFrame, stats: FileStats | None = None
) -> DataFrame:
    """Repartition a listing based on the total size of its files, since the listing itself is tiny."""
    n_files, n_bytes, _ = stats or compute_file_stats(listing_df)
    partitions_by_size = (n_bytes + n_files * _OPEN_COST_BYTES) // _BYTES_PER_TASK + 1
    partitions_by_cores = min(
        n_files, listing_df.sparkSession.sparkContext.defaultParallelism
    )
    return listing_df.repartition(max(partitions_by_size, partitions_by_cores))


def unpack_files(files_df: DataFrame, root: str) -> DataFrame:
    """Write each row's `file_bytes` to its `file_path` in a new folder tree and return the listing."""
    folder = Folder(files_df.sparkSession, root)
    if folder.names():
        raise FileExistsError(f"{root} is not empty")
    folder.create()
    listing_df = map_files(
        files_df.select("file_path", "file_bytes"),
        root,
        _write_file,
        "file_path string, size_bytes bigint",
    )
    return materialize(listing_df, "listing")


def _write_file(
    folder: fs.FileSystem, file_path: str, file_bytes: bytes
) -> Iterator[dict]:
    write_once(folder, file_path, file_bytes)
    yield {"file_path": file_path, "size_bytes": len(file_bytes)}
