"""Access to shared storage, and scratch space in the folder that `spark.checkpoint.dir` names.

Nothing here overwrites or deletes existing data: writing a table where one already lies is an error. Only scratch
folders that this application has named and made itself are removed again. Those of `materialize` go when they are
released, when the `intermediates` block that wrote them ends, or else when the application does.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession


class Folder:
    """A directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._new_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(location)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which tasks pass to `open_folder`."""
        return self._location.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of direct children matching a glob. Use `files.list_files` for large trees."""
        return sorted(
            child.getPath().getName()
            for child in self._fs.globStatus(self._child(pattern)) or []
        )

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._fs.create(self._child(name), False).close()

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a path inside the directory, failing if the target exists."""
        target = self._child(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.uri}/{new_name} already exists")
        if not self._fs.rename(self._child(old_name), target):
            raise OSError(f"Could not rename {old_name} to {new_name} in {self.uri}")

    def _child(self, name: str):
        return self._new_path(self._location, name)


def open_folder(uri: str) -> fs.FileSystem:
    """Return a PyArrow file system rooted at `uri`, for use inside a task."""
    filesystem, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return fs.SubTreeFileSystem(path, filesystem)


def scratch_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate tables. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basinflow-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path, which is deleted when the innermost `intermediates` block (if any) exits."""
    return _ScratchFolder(spark, name).path


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame, path: str, partition_col: str, n_values: int
) -> None:
    """Write a new Parquet table partitioned by a low-cardinality column, in one pass.

    Each task keeps one writer open per value. By default it would buffer all of its rows to sort them by partition.
    """
    # Spark falls back to sorting as soon as the writer limit is reached.
    with session_option(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", n_values + 1
    ):
        rows.write.partitionBy(partition_col).parquet(path)


@contextmanager
def session_option(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session config value for jobs started inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def cluster_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Range-partition and sort rows by `keys` before writing, so filters can skip files and row groups.

    The last key should vary within a basin, so a large basin can be split across tasks. Range boundaries are found by
    sampling, which evaluates `rows` an extra time.
    """
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


class _ScratchFolder(Folder):
    """A new, uniquely named scratch directory. These are the only directories this library deletes."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.path = f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if scope := _SCOPE.get():
            scope._folders.add(self)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)


class ScratchScope:
    """Tracks the intermediate tables written inside an `intermediates` block."""

    def __init__(self, outer: ScratchScope | None) -> None:
        self._outer = outer
        self._folders: set[_ScratchFolder] = set()

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a `materialize` result from this scope's cleanup and transfer it to the enclosing scope, if any."""
        folder = _folder_of(df)
        if folder in self._folders and self._outer:
            self._outer._folders.add(folder)
        self._folders.discard(folder)
        return df


_SCOPE: ContextVar[ScratchScope | None] = ContextVar("scope", default=None)
_FOLDERS: WeakKeyDictionary[DataFrame, _ScratchFolder] = WeakKeyDictionary()


def materialize(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a scratch table so downstream steps can reuse it without recomputation.

    Unlike a cache, a written table survives executor loss, truncates the lineage, supports column pruning and gives the
    planner accurate size statistics. It lasts until the innermost `intermediates` block, or else the application, exits.
    """
    folder = _ScratchFolder(rows.sparkSession, name)
    df = write_table(rows, folder.path, partition_by)
    folder.remove_on_exit()
    _FOLDERS[df] = folder
    return df


def release(*dfs: DataFrame) -> None:
    """Delete `materialize` results that are no longer needed. Raise ValueError for any other DataFrame."""
    for df in dfs:
        _folder_of(df).remove()


@contextmanager
def intermediates() -> Iterator[ScratchScope]:
    """Delete the intermediate tables this thread writes inside the block when it exits, even on failure.

    In a long-lived session, wrap each job in its own block, and write or `keep` the result before the block exits:

        with intermediates():
            build_training_data(forcing, observations).table.write.parquet(path)
    """
    scope = ScratchScope(_SCOPE.get())
    token = _SCOPE.set(scope)
    try:
        yield scope
    finally:
        _SCOPE.reset(token)
        for folder in scope._folders:
            folder.remove()


def _folder_of(df: DataFrame) -> _ScratchFolder:
    if df not in _FOLDERS:
        raise ValueError(
            "Only a table that materialize returned can be kept or released"
        )
    return _FOLDERS[df]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse by the actions inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
