"""Start streaming queries that write to stored tables, and replay a stored table as a stream.

Files arrive months late with event times that are decades old, so no watermark could bound the state without
dropping rows. Jobs with high-cardinality keys therefore keep no streaming state: they aggregate each micro-batch and
merge it into a table. The merge is idempotent, as the table detects batches that are retried after a restart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basinflow.storage import Folder, intermediates, write_partitioned

NUM_REPLAY_BATCHES = 3

BatchHandler = Callable[[str, DataFrame], None]


def watch_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Return a stream that reads new Parquet files under `path`, recursively."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    every: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to `handler` (a store's `add`), with a batch ID that is stable across retries.

    Always use a store with the same checkpoint, because batch IDs are numbered per checkpoint. Intermediate
    tables are deleted after each batch.

    Args:
        every: The trigger interval, such as `5 minutes`. If omitted, the query processes all available data and stops.
        partitions: The number of shuffle partitions for this query. A stateful query never coalesces its partitions,
            and each one writes files for every batch, so the session setting can be far too high.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with intermediates():
            handler(f"stream-{batch_id}", rows)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer = writer.foreachBatch(process_batch)
    if partitions is None:
        return writer.start()
    # The query copies the session config on start, so the setting can be restored right afterwards.
    conf = stream_df.sparkSession.conf
    conf_key = "spark.sql.shuffle.partitions"
    previous_value = conf.get(conf_key)
    conf.set(conf_key, partitions)
    try:
        return writer.start()
    finally:
        conf.set(conf_key, previous_value)


class Replay:
    """Splits a stored table into batches that can be released to a stream one at a time, e.g. for a backfill.

    Rows with the same `batch_keys` values land in the same batch; ordering is otherwise arbitrary. Given the path of
    an interrupted replay, it resumes with the pending batches.
    """

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        batch_keys: Sequence[str],
        n_batches: int = NUM_REPLAY_BATCHES,
    ) -> None:
        spark = rows.sparkSession
        self._folder = Folder(spark, path)
        commit_dir = Folder(spark, f"{path}/complete")
        if not commit_dir.names():
            attempt = f"waiting-{uuid.uuid4().hex}"
            batched_df = rows.withColumn(
                "delivery", pmod(xxhash64(*batch_keys), n_batches)
            )
            write_partitioned(batched_df, f"{path}/{attempt}", "delivery", n_batches)
            Folder(spark, f"{path}/inbox").create()
            commit_dir.touch(attempt)
        (self._attempt,) = commit_dir.names()
        self._waiting = [
            name
            for name in Folder(spark, f"{path}/{self._attempt}").names()
            if "=" in name
        ]
        self.stream = watch_parquet(spark, f"{path}/inbox", rows.schema)

    def release(self) -> bool:
        """Move the next pending batch, if any, into the stream's input directory and return whether more remain."""
        if self._waiting:
            name = self._waiting.pop(0)
            self._folder.rename(
                f"{self._attempt}/{name}", f"inbox/{name.replace('=', '-')}"
            )
        return bool(self._waiting)


def run_replays(
    replays: Sequence[Replay],
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    partitions: int | None = None,
) -> None:
    """Replay all batches. After each release, restart the query from its checkpoint and run it until caught up."""
    has_pending = [True]
    while any(has_pending):
        has_pending = [replay.release() for replay in replays]
        start_foreach_batch(
            stream_df, handler, checkpoint_dir, partitions=partitions
        ).awaitTermination()
