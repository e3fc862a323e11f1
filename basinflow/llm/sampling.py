"""Bounded, deterministic sampling of labeled rows for training classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    shiftrightunsigned,
    xxhash64,
)

from basinflow.storage import materialize


def uniform_hash(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def balanced_sample(
    df: DataFrame, class_columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Return a hash-based stratified sample of up to roughly `n_rows` distinct rows, with an equal quota per class.

    A class is a combination of values in `class_columns`; rows with a null in any of them are dropped. Rows are
    filtered map-side, so only the sample is shuffled. Each class's sampling rate is based on its approximate distinct
    count, so duplicates do not displace other rows. Sorting by the added `draw` column gives a random order in which
    any prefix is also balanced.
    """
    df = df.dropna(subset=list(class_columns))
    class_counts = df.groupBy(*class_columns).agg(
        approx_count_distinct(xxhash64(*df.columns)).alias("class_rows")
    )
    top_classes = (
        class_counts.orderBy(desc("class_rows"), *class_columns).limit(n_rows).toArrow()
    )
    downsampling_factor = col("class_rows") * top_classes.num_rows / n_rows
    return (
        df.join(
            broadcast(
                df.sparkSession.createDataFrame(top_classes, class_counts.schema)
            ),
            list(class_columns),
        )
        .select(
            *df.columns, (uniform_hash(*df.columns) * downsampling_factor).alias("draw")
        )
        .where("draw < 1")
        .distinct()
    )


def materialize_bounded_sample(
    sample: DataFrame, max_rows: int, max_characters: int
) -> DataFrame:
    """Materialize a sample and take up to `max_rows` rows by `draw`, until their total `text` reaches `max_characters`.

    Texts are never truncated. Only their lengths are sorted, to avoid collecting long texts in a single task.
    """
    materialized = materialize(sample, "training-sample")
    lengths = (
        materialized.selectExpr("draw", "coalesce(length(text), 0L) AS size")
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    is_selected = (
        np.cumsum(lengths["size"]) - np.asarray(lengths["size"]) < max_characters
    )
    return materialized.where(
        col("draw") <= float(np.asarray(lengths["draw"])[is_selected].max(initial=-1))
    )
