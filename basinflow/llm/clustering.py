"""Exact k-means on integer vectors, using dictionary-encoded subvectors.

The dimensions are split into narrow blocks. Quantised vectors have few distinct subvectors per block, so each chunk of
vectors is losslessly encoded once, as a dictionary per block and a code per vector. An iteration computes distances
only between dictionary entries and centroids, then looks up and sums each vector's partial distances by code.

Each chunk has its own dictionaries, like a Parquet row group, so their size is bounded regardless of the data.
Vectors are never shuffled: an iteration shuffles one partial sum per task, cluster and dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, sha2

from basinflow.llm.arrays import as_matrix, run_start_mask
from basinflow.storage import intermediates, materialize

_CODE_DTYPE = np.dtype("<u2")
_CENTROID_BATCH_SIZE = 64
_CHUNK_SCHEMA = "ids array<long>, entries array<array<long>>, codes array<binary>"


@dataclass(frozen=True)
class ClusteringResult:
    """The `assignments` (`vec_id`, `cluster`, squared `distance`) and the final `centroids`, one row per cluster."""

    assignments: DataFrame
    centroids: np.ndarray

    def clusters(self) -> DataFrame:
        """Return each `cluster` with its `centroid`, `n_vectors` and `inertia` (the sum of squared distances)."""
        centroid_table = pa.table(
            {"cluster": range(len(self.centroids)), "centroid": self.centroids.tolist()}
        )
        centroids = self.assignments.sparkSession.createDataFrame(
            centroid_table, "cluster int, centroid array<long>"
        )
        stats = self.assignments.groupBy("cluster").agg(
            F.count("*").alias("n"), exact_sum("distance").alias("total")
        )
        return centroids.join(stats, "cluster", "left").selectExpr(
            "cluster",
            "centroid",
            "coalesce(n, 0) AS n_vectors",
            "if(n IS NULL, 0, total) AS inertia",
        )


class EncodedBlock(NamedTuple):
    """A dictionary-encoded range of a chunk's dimensions. `entries[codes]` reconstructs the subvectors."""

    dimensions: slice
    entries: np.ndarray
    codes: np.ndarray


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    k: int = 16,
    *,
    rounds: int = 3,
    seed: int = 1,
    block_width: int = 2,
    chunk_rows: int = 2**15,
) -> ClusteringResult:
    """Run k-means on rows of `vec_id` and an integer `vector`. The result is exact and independent of partitioning.

    Centroids 0, 1, ... are initialised to the `k` vectors with the smallest SHA-256 of `{seed}:{vec_id}`. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and updates the centroid of
    each non-empty cluster to the floor of its mean. A final pass assigns the vectors to the resulting centroids.

    Vectors that are null, contain a null or do not have length `dimensions` are dropped. Duplicate rows are counted
    and returned individually. During initialisation, duplicate ids are ordered by vector and null ids sort last. With
    fewer than `k` vectors there is one centroid per vector, and empty input returns no rows. Other columns are
    ignored. A distance that overflows a long still determines the cluster but is returned as null. A sum of distances
    is null if it includes such a distance or itself overflows.

    `block_width` and `chunk_rows` control the dictionary layout and affect only performance.
    """
    if (
        min(dimensions, k, block_width, chunk_rows) < 1
        or rounds < 0
        or chunk_rows > np.iinfo(_CODE_DTYPE).max + 1
    ):
        raise ValueError(
            "dimensions, k and block_width must be positive, and a chunk has 1 to 65,536 rows"
        )
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_df = typed_df.where(
        f"size(vector) = {dimensions:d} AND forall(vector, x -> x IS NOT NULL)"
    )
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    seed_rows = valid_df.orderBy(id_hash.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([row.vector for row in seed_rows], np.int64).reshape(
        -1, dimensions
    )

    with intermediates() as scope:
        chunks = materialize(
            encode_chunks(valid_df, block_width, chunk_rows), "coded-vectors"
        )
        for _ in range(rounds):
            centroids = _update_centroids(chunks, block_width, centroids)
        assign = partial(_assign_clusters, block_width, centroids)
        assignments = materialize(
            chunks.mapInArrow(assign, "vec_id long, cluster int, distance long"),
            "assignments",
        )
        return ClusteringResult(scope.keep(assignments), centroids)


def exact_sum(name: str) -> Column:
    """Sum a long column, returning null if any value is null or the total overflows a long."""
    return expr(
        f"if(count({name}) = count(*), try_cast(sum(CAST({name} AS decimal(28, 0))) AS long), NULL)"
    )


def encode_chunks(vectors: DataFrame, block_width: int, chunk_rows: int) -> DataFrame:
    """Encode equal-length vectors as one row per chunk: `ids`, plus each block's flattened `entries` and `codes`."""

    def encode_chunk(chunk: pa.Table) -> pa.RecordBatch:
        matrix = as_matrix(chunk["vector"])
        blocks = (
            matrix[:, start : start + block_width]
            for start in range(0, matrix.shape[1], block_width)
        )
        entries, codes = zip(*map(_dictionary_encode, blocks))
        ids = pa.ListArray.from_arrays(
            [0, len(chunk)], chunk["vec_id"].combine_chunks()
        )
        return pa.record_batch(
            {"ids": ids, "entries": [list(entries)], "codes": [list(codes)]}
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = None
        for batch in batches:
            buffered = pa.Table.from_batches(
                [*(buffered.to_batches() if buffered else []), batch]
            )
            while len(buffered) >= chunk_rows:
                yield encode_chunk(buffered[:chunk_rows])
                buffered = buffered[chunk_rows:]
        if buffered:
            yield encode_chunk(buffered)

    return vectors.select("vec_id", "vector").mapInArrow(
        encode_partition, _CHUNK_SCHEMA
    )


def read_chunks(
    batches: Iterator[pa.RecordBatch], block_width: int
) -> Iterator[tuple[pa.Array, list[EncodedBlock]]]:
    """Yield the ids and encoded blocks of each row produced by `encode_chunks`."""
    for ids, all_entries, all_codes in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        blocks = []
        for block_idx, (entries, codes) in enumerate(
            zip(all_entries.values, all_codes.values)
        ):
            codes = np.frombuffer(codes.as_buffer(), _CODE_DTYPE).astype(np.intp)
            dimensions = slice(block_idx * block_width, (block_idx + 1) * block_width)
            blocks.append(
                EncodedBlock(
                    dimensions,
                    np.asarray(entries.values).reshape(codes.max() + 1, -1),
                    codes,
                )
            )
        yield ids.values, blocks


def _dictionary_encode(subvectors: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Return a flattened dictionary of the matrix's distinct rows, and each row's index into it."""
    row_type = pa.binary(subvectors[0].nbytes)
    rows = pa.FixedSizeBinaryArray.from_buffers(
        row_type, len(subvectors), [None, pa.py_buffer(subvectors.tobytes())]
    )
    codes = np.asarray(rows.dictionary_encode().indices)
    entries = np.empty((codes.max() + 1, subvectors.shape[1]), np.int64)
    entries[codes] = subvectors
    return entries.ravel(), codes.astype(_CODE_DTYPE).tobytes()


def _narrowest_exact_dtype(blocks: list[EncodedBlock], centroids: np.ndarray) -> type:
    """Return the narrowest dtype that fits every component and distance, falling back to `object` (Python ints)."""
    arrays = [centroids, *(block.entries for block in blocks)]
    max_abs = max(max(int(array.max()), -int(array.min())) for array in arrays)
    max_distance = centroids.shape[1] * (2 * max_abs) ** 2
    return (
        np.int32
        if max_distance < 2**31
        else np.int64 if max_distance < 2**63 else object
    )


def _find_nearest_centroids(
    blocks: list[EncodedBlock], centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the squared distance to it."""
    dtype = _narrowest_exact_dtype(blocks, centroids)
    n_rows = len(blocks[0].codes)
    nearest = np.zeros(n_rows, np.int32)
    min_distances = np.zeros(n_rows, dtype)
    for start in range(0, len(centroids), _CENTROID_BATCH_SIZE):
        centroid_batch = centroids[start : start + _CENTROID_BATCH_SIZE].astype(dtype)
        distances = np.zeros((n_rows, len(centroid_batch)), dtype)
        for dimensions, entries, codes in blocks:
            components = zip(entries.astype(dtype).T, centroid_batch[:, dimensions].T)
            distances += sum(np.subtract.outer(x, y) ** 2 for x, y in components).take(
                codes, axis=0
            )
        batch_nearest = distances.argmin(axis=1)
        batch_min = distances[np.arange(n_rows), batch_nearest]
        is_closer = (batch_min < min_distances) | (start == 0)
        nearest[is_closer], min_distances[is_closer] = (
            start + batch_nearest[is_closer],
            batch_min[is_closer],
        )
    return nearest, min_distances


def _assign_clusters(
    block_width: int, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, blocks in read_chunks(batches, block_width):
        nearest, min_distances = _find_nearest_centroids(blocks, centroids)
        overflow_mask = min_distances > np.iinfo(np.int64).max
        distances = pa.array(
            np.where(overflow_mask, 0, min_distances).astype(np.int64),
            mask=overflow_mask,
        )
        yield pa.record_batch(
            {"vec_id": ids, "cluster": nearest, "distance": distances}
        )


def _sum_clusters(
    block_width: int, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each cluster's vector count and element-wise sum for one partition."""
    counts = np.zeros(len(centroids), np.int64)
    sums = np.zeros(centroids.shape, object)
    for _, blocks in read_chunks(batches, block_width):
        nearest, min_distances = _find_nearest_centroids(blocks, centroids)
        counts += np.bincount(nearest, minlength=len(centroids))
        order = np.argsort(nearest)
        starts = np.flatnonzero(run_start_mask(nearest[order]))
        for dimensions, entries, codes in blocks:
            components = entries.astype(
                np.promote_types(min_distances.dtype, np.int64)
            ).take(codes[order], axis=0)
            sums[nearest[order[starts]], dimensions] += np.add.reduceat(
                components, starts
            ).astype(object)
    non_empty = np.flatnonzero(counts)
    totals = pa.array(sums[non_empty].tolist(), pa.list_(pa.decimal128(38)))
    yield pa.record_batch(
        {"cluster": non_empty, "n": counts[non_empty], "sums": totals}
    )


def _update_centroids(
    chunks: DataFrame, block_width: int, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    schema = "cluster long, n long, sums array<decimal(38, 0)>"
    totals = (
        chunks.mapInArrow(partial(_sum_clusters, block_width, centroids), schema)
        .selectExpr("cluster", "n", "posexplode(sums) AS (dimension, total)")
        .groupBy("cluster", "dimension")
        .agg(F.sum("total"), F.sum("n"))
    )
    new_centroids = centroids.copy()
    for cluster, dimension, total, count in totals.collect():
        new_centroids[cluster, dimension] = int(total) // count
    return new_centroids
