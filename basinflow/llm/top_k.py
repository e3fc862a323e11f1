"""Exact top-k search by distributed histogram selection.

Tasks score blocks of queries against blocks of candidates. Each pass scores every pair but returns only histograms,
which are summed to narrow the interval containing each query's k-th score. Once every interval is a single value, a
final pass returns the pairs at or above it. No scores are stored or shuffled before then, and nothing is broadcast or
collected.

Candidates are partitioned into files once. Each task holds one block of queries and streams those files from shared
storage, so shuffle size does not grow with the product of queries and candidates.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    expr,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    transform,
    when,
)

from basinflow.functions.columns import as_column
from basinflow.llm.arrays import as_matrix, run_positions
from basinflow.storage import materialize, open_folder, release

MIN_SCORE, MAX_SCORE = -(2**63), 2**63 - 1

_SCORE_BATCH_SIZE = 2**18
_NORM_SQL = "sqrt(aggregate(vector, 0d, (total, x) -> total + double(x) * x))"


def quantize(vector: Column | str, scale: float = 64) -> Column:
    """Quantize each component x to floor(`scale` * x), or to null if it is not finite."""
    components = as_column(vector).cast("array<double>")
    return transform(components, lambda x: when(F.abs(x) < math.inf, floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    *,
    bin_bits: int = 8,
    block_rows: int = 2**15,
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, `rank` (1-based), `vec_id` and `score`.

    `queries` has `query_id` and an integer `vector`; `candidates` has `vec_id` and `vector`. Other columns are
    ignored. Each query is scored against every candidate with the same dimension and a different id, and ties go to
    the smaller `vec_id`. A query with fewer than `k` candidates returns them all, and one with none returns no rows.
    Rows with a null id, vector or component are dropped. Queries are deduplicated, whereas duplicate candidates are
    ranked separately. Scores that fit in a long are exact. Others are clamped to that range, so they tie at its bounds.

    Each histogram has 2 ** `bin_bits` bins, and each task holds about `block_rows` vectors from each side.
    """
    if k < 1 or bin_bits < 1:
        raise ValueError("k and bin_bits must be positive")
    valid_df = materialize(_filter_valid_vectors(candidates, "vec_id"), "candidates")
    n_candidates, max_norm = valid_df.selectExpr(
        "count(*)", f"coalesce(max({_NORM_SQL}), 0)"
    ).first()
    # By the Cauchy-Schwarz inequality, a query's k-th score lies in [low, low + 2 ** bits).
    bounded_queries = (
        _filter_valid_vectors(queries, "query_id")
        .distinct()
        .withColumn("query", monotonically_increasing_id())
        .withColumn(
            "bits", length(F.bin(ceil(expr(_NORM_SQL) * max_norm * (1 + 1e-9)))) + 1
        )
        .withColumn("low", expr("shiftleft(-1L, bits - 1)"))
    )
    intervals = materialize(bounded_queries, "intervals")
    n_queries, max_bits = intervals.selectExpr(
        "count(*)", "coalesce(max(bits), 0)"
    ).first()
    query_blocks = max(1, math.ceil(n_queries / block_rows))
    # If there are too few query blocks to use every core, replicate each one and split the files among the replicas.
    n_shares = math.ceil(
        valid_df.sparkSession.sparkContext.defaultParallelism / query_blocks
    )
    partitioned_df = materialize(
        valid_df.repartition(n_shares * (n_candidates // (n_shares * block_rows) + 1)),
        "candidate-blocks",
    )
    release(valid_df)
    scan = partial(
        _scan,
        uri=posixpath.dirname(partitioned_df.inputFiles()[0]),
        query_blocks=query_blocks,
        n_shares=n_shares,
    )

    for _ in range(math.ceil(max_bits / bin_bits)):
        prev_intervals = intervals
        subdivided = prev_intervals.withColumn(
            "bits", greatest(col("bits") - bin_bits, lit(0))
        )
        counts = scan(
            subdivided,
            partial(_build_histograms, k=k, n_bins=2**bin_bits),
            ["query", "bin", "n"],
        )
        narrowed = subdivided.join(_find_kth_bin(counts, k).hint("merge"), "query")
        narrowed = narrowed.withColumn(
            "low", expr("shiftleft(shiftright(low, bits) + bin, bits)")
        ).drop("bin")
        intervals = materialize(narrowed, "intervals")
        release(prev_intervals)

    top_pairs = scan(
        intervals,
        partial(_select_top_candidates, k=k),
        ["query", "query_id", "vec_id", "score"],
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return (
        top_pairs.withColumn("rank", rank)
        .where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    typed_df = df.select(col(id_col).cast("long"), col("vector").cast("array<long>"))
    return typed_df.where(
        f"{id_col} IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )


def _find_kth_bin(counts: DataFrame, k: int) -> DataFrame:
    """Sum the per-task histograms and find each query's lowest bin with fewer than `k` scores above it."""
    descending_window = Window.partitionBy("query").orderBy(desc("bin"))
    histograms = counts.groupBy("query", "bin").agg(F.sum("n").alias("n"))
    cumulative = histograms.withColumn(
        "above", F.sum("n").over(descending_window) - col("n")
    )
    return (
        cumulative.where(col("above") < k)
        .groupBy("query")
        .agg(F.min("bin").alias("bin"))
    )


def _scan(
    queries: DataFrame,
    reduce: Callable[..., list[np.ndarray]],
    columns: list[str],
    *,
    uri: str,
    query_blocks: int,
    n_shares: int,
) -> DataFrame:
    """Score the queries against the candidates at `uri` and return the output of `reduce` as long-typed `columns`."""
    tiles = queries.selectExpr(
        "*",
        "size(vector) AS length",
        f"int(pmod(xxhash64(query), {query_blocks})) AS query_block",
        f"explode(sequence(0, {n_shares - 1})) AS share",
    ).withColumn("task", expr(f"query_block * {n_shares} + share"))

    def score_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (task, dim), query_table, folder = (
            (x.as_py() for x in key),
            pa.Table.from_batches(batches),
            open_folder(uri),
        )
        paths = sorted(
            file.path
            for file in folder.get_file_info(fs.FileSelector(""))
            if file.extension == "parquet"
        )
        for path in paths[task % n_shares :: n_shares]:
            with folder.open_input_file(path) as file:
                candidates = pq.ParquetFile(file).read(use_threads=False)
            candidates = candidates.filter(
                pc.equal(pc.list_value_length(candidates["vector"]), dim)
            ).sort_by("vec_id")
            if results := [
                np.stack(reduce(*scored))
                for scored in _score_batches(query_table, candidates)
            ]:
                yield pa.record_batch(list(np.hstack(results)), names=columns)

    partitioned_df = tiles.repartitionById(query_blocks * n_shares, "task")
    return partitioned_df.groupBy("task", "length").applyInArrow(
        score_tile, ", ".join(f"{name} long" for name in columns)
    )


def _score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield the query columns, candidate ids and score matrix for each batch of queries."""
    if not (queries.num_rows and candidates.num_rows):
        return
    left, right = as_matrix(queries["vector"]), as_matrix(candidates["vector"])
    bound = math.prod(
        max(1.0, np.linalg.norm(matrix, axis=1).max()) for matrix in (left, right)
    )
    # Use the fastest dtype that represents every partial sum exactly.
    dtype = (
        np.float32
        if bound < 2**23
        else np.float64 if bound < 2**52 else np.int64 if bound < 2**61 else object
    )
    left, right = left.astype(dtype), right.T.astype(dtype)
    columns = {
        name: queries[name].to_numpy() for name in ("query", "query_id", "low", "bits")
    }
    ids = candidates["vec_id"].to_numpy()
    step = max(1, _SCORE_BATCH_SIZE // len(ids))
    for start in range(0, len(left), step):
        scores = left[start : start + step] @ right
        scores = scores.clip(MIN_SCORE, MAX_SCORE) if dtype is object else scores
        yield {
            name: values[start : start + step] for name, values in columns.items()
        }, ids, scores.astype(np.int64)


def _build_histograms(
    queries: dict, ids: np.ndarray, scores: np.ndarray, k: int, n_bins: int
) -> list[np.ndarray]:
    """Count scores in bins of width 2 ** bits starting at `low`, plus an overflow bin for higher scores."""
    excluded = (scores < queries["low"][:, None]) | (
        queries["query_id"][:, None] == ids
    )
    # The difference between two longs needs all 64 bits, so treat it as unsigned.
    scores -= queries["low"][:, None]
    offsets = scores.view(np.uint64)
    offsets >>= queries["bits"][:, None].astype(np.uint64)
    bins = np.minimum(offsets, n_bins, out=offsets).view(np.int64)
    np.copyto(bins, -1, where=excluded)
    bins += 1 + (n_bins + 2) * np.arange(len(bins))[:, None]
    counts = np.bincount(bins.ravel(), minlength=len(bins) * (n_bins + 2)).reshape(
        len(bins), -1
    )[:, 1:]
    # A bin with k scores above it in this task alone cannot contain the global k-th score.
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    row, bin_ids = np.nonzero((counts > 0) & (n_above < k))
    return [queries["query"][row], bin_ids, counts[row, bin_ids]]


def _select_top_candidates(
    queries: dict, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Select the candidates above each query's k-th score, plus up to `k` ties with the smallest ids."""
    row, column = np.nonzero(
        (scores >= queries["low"][:, None]) & (queries["query_id"][:, None] != ids)
    )
    keep = scores[row, column] > queries["low"][row]
    keep[~keep] = run_positions(np.bincount(row[~keep])) < k
    row, column = row[keep], column[keep]
    return [
        queries["query"][row],
        queries["query_id"][row],
        ids[column],
        scores[row, column],
    ]
