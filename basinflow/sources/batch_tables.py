"""Parquet tables with atomic batch commits, for incremental and streaming jobs.

Each batch is written to its own folder and committed by creating an empty marker file. An interrupted write
therefore leaves the table unchanged, readers never see a partial batch, and replayed batches are skipped.
Files are never overwritten or deleted. Each table supports a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat, expr, lit, when
from pyspark.sql.types import StructType

from basinflow.functions.columns import quoted
from basinflow.operators.joins import fits_broadcast, lookup_join
from basinflow.operators.partitions import repartition_by_key
from basinflow.settings import BASIN
from basinflow.storage import Folder, intermediates, materialize, session_option

DELETED = "_deleted"
# Session options and defaults for partitioning a new keyed table. Existing tables keep their layout.
LAYOUT_OPTIONS = {
    "spark.basinflow.store.yearsPerPartition": "10",
    "spark.basinflow.store.buckets": "4",
}

_REWRITTEN_SUFFIX = "-rewritten"
# Target shuffle size for each write task to sort. Decompressed, the data takes over ten times as much memory.
_WRITE_TASK_SIZE = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")


class _Commit(NamedTuple):
    """Components of the name shared by a batch's data folder and commit marker. Names sort in commit order."""

    version: str
    attempt: str
    batch: str


class _BatchTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._columns = [quoted(name) for name in self.schema.names]
        self._markers = Folder(spark, f"{path}/commits")
        self._known: list[_Commit] = []

    def batches(self) -> list[str]:
        """Return the IDs of all committed batches."""
        return [commit.batch for commit in self._commits()]

    def has_batch(self, batch_id: str) -> bool:
        return batch_id in self.batches()

    def _commits(self) -> list[_Commit]:
        """Return all commits in order. Markers are append-only, so only those not yet cached are fetched."""
        commits = list(self._known)
        while names := self._markers.names(f"{len(commits):09d}-*" if commits else "*"):
            commits += [_Commit(*name.split("-", 2)) for name in names]
        self._known = commits
        return commits

    def _commit(self, batch_id: str, df: DataFrame, *partition_by: str) -> None:
        if not re.fullmatch(r"[\w.-]+", batch_id):
            raise ValueError(f"{batch_id!r} cannot be part of a file name")
        version = len(self._commits())
        commit = _Commit(f"{version:09d}", uuid.uuid4().hex, batch_id)
        df.selectExpr("*", f"{version} AS _version").write.partitionBy(
            *partition_by
        ).parquet(self._folder_of(commit))
        self._markers.touch("-".join(commit))

    def _folder_of(self, commit: _Commit) -> str:
        return f"{self.path}/data/{'-'.join(commit)}"


class AppendTable(_BatchTable):
    """An append-only table that writes each batch exactly once, based on its ID."""

    def append(self, batch_id: str, df: DataFrame) -> None:
        if not self.has_batch(batch_id):
            self._commit(batch_id, df.selectExpr(*self._columns))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder_of, self._commits())
        )


class KeyedTable(_BatchTable):
    """A table with one row per non-null key that upserts each batch exactly once, based on its ID.

    Rows are partitioned by basin hash and, if given, by year range of the time key column `along`. A merge reads only
    the affected partitions and, because files are sorted by time, only the batch's time range within them. It writes
    only changed rows. After `max_changes` updates, a partition is compacted as part of the next batch to keep reads
    cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        along: str | None = None,
        max_changes: int = 32,
    ) -> None:
        if along and along not in keys:
            raise ValueError(
                f"{along} must be part of the key, so that a row never changes its partition"
            )
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.along = along
        self.max_changes = max_changes
        self._layout_folder = Folder(spark, f"{path}/layout")
        configured_layout = "-".join(
            spark.conf.get(*option) for option in LAYOUT_OPTIONS.items()
        )
        (self._layout,) = self._layout_folder.names() or [configured_layout]
        self._years, n_buckets = map(int, self._layout.split("-"))
        self._bucket = (
            f"pmod(xxhash64({', '.join(self.keys[: len(BASIN)])}), {n_buckets})"
        )
        self._period = (
            f"year({along}) - pmod(year({along}), {self._years})" if along else "0"
        )
        self._live: dict[tuple[int, int], list[str]] = {}
        self._n_listed = 0

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(self._partitions())

    def lookup(self, basins_df: DataFrame, since: str | None = None) -> DataFrame:
        """Return the current rows for the given distinct basins, optionally filtered to `along` >= `since`."""
        buckets = {
            bucket
            for (bucket,) in basins_df.selectExpr(self._bucket).distinct().collect()
        }
        start_year = int(since.partition("-")[0]) if since else 0
        periods = {
            period
            for period, _ in self._partitions()
            if period + self._years > start_year
        }
        versions_df = self._versions(
            (period, bucket) for period in periods for bucket in buckets
        )
        if since:
            versions_df = versions_df.where(col(self.along) >= self._time(since))
        return self._newest(
            lookup_join(
                versions_df,
                basins_df,
                basins_df.columns,
                "left_semi",
                spread_by=self.keys[-1],
            )
        )

    def counterparts(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in `df`, which must have one row per key."""
        time_expr = self.along or "NULL"
        affected_spans = (
            df.selectExpr(
                f"{self._period} AS period",
                f"{self._bucket} AS bucket",
                f"{time_expr} AS time",
            )
            .groupBy("period")
            .agg(
                *map(
                    expr,
                    [
                        "collect_set(bucket) buckets",
                        "string(min(time)) first",
                        "string(max(time)) last",
                    ],
                )
            )
            .collect()
        )
        versions_df = self._versions(
            (span.period, bucket) for span in affected_spans for bucket in span.buckets
        )
        if self.along and affected_spans:
            filters = (
                col(self.along).between(self._time(span.first), self._time(span.last))
                for span in affected_spans
            )
            versions_df = versions_df.where(reduce(or_, filters))
        return self._newest(self._join(versions_df, df.select(*self.keys), "inner"))

    def upsert(self, batch_id: str, df: DataFrame) -> None:
        """Update or insert rows by key. A row whose optional `DELETED` column is true deletes its key."""
        if self.has_batch(batch_id):
            return
        if not self._layout_folder.names():
            self._layout_folder.touch(self._layout)
        output_df = df.selectExpr(
            *self._columns, DELETED if DELETED in df.columns else f"false AS {DELETED}"
        )
        partition_name = expr(f"concat({self._period}, '-', {self._bucket})")
        if to_compact := [
            part
            for part, folders in self._partitions().items()
            if len(folders) > self.max_changes
        ]:
            unchanged_df = self._unchanged(self._current(to_compact), output_df)
            output_df = output_df.unionByName(
                unchanged_df.withColumn(DELETED, lit(False))
            )
            needs_compaction = partition_name.isin(
                [f"{period}-{bucket}" for period, bucket in to_compact]
            )
            partition_name = concat(
                partition_name, when(needs_compaction, _REWRITTEN_SUFFIX).otherwise("")
            )
        # Rebalance so that small partitions produce one file each and large ones are split across tasks.
        rebalanced_df = output_df.withColumn("part", partition_name).hint(
            "rebalance", "part"
        )
        with session_option(rebalanced_df.sparkSession, *_WRITE_TASK_SIZE):
            self._commit(
                batch_id,
                rebalanced_df.sortWithinPartitions("part", self.along or self.keys[-1]),
                "part",
            )

    @intermediates()
    def merge(
        self, batch_id: str, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge `df` (one row per key) with the matching stored rows using `combine`, then upsert the result."""
        if self.has_batch(batch_id):
            return
        if self._commits():
            df = materialize(df, "batch")
            df = combine(
                repartition_by_key(
                    self.counterparts(df).unionByName(df), self.keys, df.count()
                )
            )
        self.upsert(batch_id, df)

    def superseded_folders(self) -> list[str]:
        """Return data folders that are no longer read and can be deleted. Commit markers must be kept."""
        active = {
            folder for folders in self._partitions().values() for folder in folders
        }
        return [
            folder
            for commit in self._commits()
            for folder in self._written_by(commit)
            if folder not in active
        ]

    def _time(self, time_str: str) -> Column:
        """Cast a string to the type of `along`. Times pass through Python as strings to avoid time zone shifts."""
        return lit(time_str).cast(self.schema[self.along].dataType)

    def _written_by(self, commit: _Commit) -> list[str]:
        folder = self._folder_of(commit)
        return [
            f"{folder}/{name}" for name in Folder(self.spark, folder).names("part=*")
        ]

    def _partitions(self) -> dict[tuple[int, int], list[str]]:
        """Map each (start year, bucket) partition to its latest base folder followed by its delta folders."""
        for commit in self._commits()[self._n_listed :]:
            for folder in self._written_by(commit):
                period, bucket = map(int, folder.rpartition("=")[2].split("-")[:2])
                previous_folders = (
                    []
                    if folder.endswith(_REWRITTEN_SUFFIX)
                    else self._live.get((period, bucket), [])
                )
                self._live[period, bucket] = [*previous_folders, folder]
            self._n_listed += 1
        return self._live

    def _current(self, partitions: Iterable[tuple[int, int]]) -> DataFrame:
        """Return the partitions' current rows. Only deltas are aggregated; base rows are filtered by the delta keys."""
        histories = [self._live[partition] for partition in partitions]
        base_df = (
            self._scan([folders[0] for folders in histories])
            .where(f"NOT {DELETED}")
            .selectExpr(*self._columns)
        )
        if not (
            delta_folders := [folder for folders in histories for folder in folders[1:]]
        ):
            return base_df
        delta_df = self._scan(delta_folders)
        return self._newest(repartition_by_key(delta_df, self.keys)).unionByName(
            self._unchanged(base_df, delta_df)
        )

    def _versions(self, partitions: Iterable[tuple[int, int]]) -> DataFrame:
        active_folders = self._partitions()
        return self._scan(
            [
                folder
                for partition in partitions
                for folder in active_folders.get(partition, [])
            ]
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(DELETED, "boolean")
            .add("_version", "integer")
        )
        return self.spark.read.schema(schema).parquet(*folders)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_cols = [
            quoted(name)
            for name in (*self.schema.names, DELETED)
            if name not in self.keys
        ]
        latest_df = versions_df.groupBy(*self.keys).agg(
            *(expr(f"max_by({c}, _version) AS {c}") for c in value_cols)
        )
        return latest_df.where(f"NOT {DELETED}").selectExpr(*self._columns)

    def _unchanged(self, current_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        changed_keys_df = delta_df.select(*self.keys, lit(True).alias("_changed"))
        return (
            self._join(current_df, changed_keys_df, "left")
            .where("_changed IS NULL")
            .drop("_changed")
        )

    def _join(self, stored_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Run an inner or left join, broadcasting `keys` if small, or else repartitioning to bound the task size.

        Semi and anti joins are unsuitable because the optimizer pushes them below the repartition.
        """
        if fits_broadcast(keys):
            return stored_df.join(broadcast(keys), self.keys, how)
        n_rows = max(stored_df.count(), keys.count())
        stored_df, keys = (
            repartition_by_key(df, self.keys, n_rows) for df in (stored_df, keys)
        )
        return stored_df.join(keys.hint("merge"), self.keys, how)
