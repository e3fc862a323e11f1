"""Partition similarity search buckets into tiles of bounded size while preserving every candidate pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, lit

from basinflow.llm.components import NODE
from basinflow.operators.joins import lookup_join
from basinflow.storage import materialize

NO_CLIQUE = -1


def group_into_tiles(
    df: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> GroupedData:
    """Group by `bucket_cols`, `low_block` and `high_block`, limiting each group to roughly 2 * `block_rows` rows.

    A normal bucket is one block and one tile. A skewed bucket is hash-partitioned into blocks by `node`, with one tile
    per block and one per pair of blocks. The added `block` column identifies the block each row belongs to.

    The `clique` column is optional. Rows in the same clique, other than `NO_CLIQUE`, need not be compared with each
    other, so they get dedicated blocks that are paired only with blocks outside the clique.
    """
    if "clique" not in df.columns:
        df = df.withColumn("clique", lit(NO_CLIQUE))
    bucket_window = Window.partitionBy(*bucket_cols)
    skewed_buckets = (
        df.groupBy(*bucket_cols, "clique")
        .agg(ceil(count("*") / block_rows).alias("own_blocks"))
        .withColumn(
            "next_block", F.sum("own_blocks").over(bucket_window.orderBy("clique"))
        )
        .withColumn("all_blocks", F.sum("own_blocks").over(bucket_window))
        .where("all_blocks > 1")
    )
    return (
        lookup_join(
            df,
            materialize(skewed_buckets, "crowded-buckets"),
            [*bucket_cols, "clique"],
            "left",
            spread_by=NODE,
        )
        .fillna(1, ["own_blocks", "next_block", "all_blocks"])
        .withColumn(
            "block", expr(f"next_block - 1 - pmod(xxhash64({NODE}), own_blocks)")
        )
        .withColumn(
            "n_partners", expr(f"all_blocks - if(clique = {NO_CLIQUE}, 0, own_blocks)")
        )
        .where("n_partners > 0")
        .withColumn("step", expr("explode(sequence(0, n_partners - 1))"))
        .withColumn("partner", expr("(next_block + step) % all_blocks"))
        .selectExpr(
            *df.columns,
            "block",
            "least(block, partner) low_block",
            "greatest(block, partner) high_block",
        )
        .groupBy(*bucket_cols, "low_block", "high_block")
    )
