"""Row numbering for small tables and for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)

from basinflow.storage import materialize


def rank_small_table(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a 1-based `position` in ascending sort order to a table known to be small, such as a top-20 report."""
    sorted_rows_sql = f"sort_array(collect_list(struct(struct({', '.join(order_by)}) AS key, struct(*) AS row))).row"
    return df.selectExpr(f"posexplode({sorted_rows_sql}) AS (place, row)").selectExpr(
        "row.*", "place + 1 AS position"
    )


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 1, like `row_number`, without shuffling a whole group to one task.

    Range partitioning splits a large group into ordered partitions. Rows are numbered within their partition and
    then offset by the group's row count in the preceding ones. Range boundaries come from sampling, so the
    partitioned data is materialized to ensure that both steps see the same partitions.
    """
    partitioned = df.repartitionByRange(*keys, order_by).withColumn(
        "_slice", spark_partition_id()
    )
    materialized = materialize(partitioned, "slices")
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("count")
    offsets = (
        materialized.groupBy(*keys, "_slice")
        .count()
        .select(*keys, "_slice", preceding_count.alias("_offset"))
    )
    local_row_number = row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(order_by)
    )
    # Only a group that continues from the previous partition has an offset, so there is at most one per partition.
    return (
        materialized.join(
            broadcast(offsets.where("_offset > 0")), [*keys, "_slice"], "left"
        )
        .withColumn(output_col, coalesce("_offset", lit(0)) + local_row_number)
        .drop("_slice", "_offset")
    )
