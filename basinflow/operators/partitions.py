"""Partition sizing based on row count.

Spark sizes partitions by compressed bytes. Time series take a few bytes per row in a file or shuffle, but over 100 in
a sort or hash table, so a stage that buffers most of its rows would need gigabytes per task at the default size.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
# Session config key that overrides ROWS_PER_TASK.
ROWS_PER_TASK_OPTION = "spark.basinflow.rowsPerTask"

# Below this row count a separate task is not worth the overhead, even if a core is idle.
_MIN_ROWS_PER_TASK = 20_000


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition by `keys`, sizing partitions by row count. Grouping by the same keys needs no further shuffle.

    Triggers a Spark job to count the rows unless `n_rows` provides an estimate.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    required_partitions = ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK_OPTION, str(ROWS_PER_TASK)))
    )
    min_parallelism = min(
        n_rows // _MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return df.repartition(max(required_partitions, min_parallelism, 1), *keys)
