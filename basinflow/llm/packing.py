"""Pack documents into training sequences of several allowed lengths using variable-size best-fit bin packing.

Documents are split only when they exceed the maximum sequence length (Ding et al., 2024). The pieces are
hash-partitioned into bounded shards, each representative of the overall length distribution, and each shard is packed
with variable-size best-fit decreasing (Crainic, Perboli, Rei and Tadei, 2011). Only ids and lengths are shuffled to
compute the placements; `fill_sequences` then moves the tokens into place. When the documents are ordered, for example
by a source mix, the shards are contiguous ranges of that order instead.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    expr,
    flatten,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from basinflow.functions.columns import as_column
from basinflow.llm.tokens import count_tokens, encode_tokens
from basinflow.operators.ranking import rank_within_groups
from basinflow.storage import materialize, open_folder

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_SCHEMA = "sequence_id long, capacity long, offset long, doc_id long, copy long, token_start long, n_tokens long"
_PIECE_KEY = ["doc_id", "copy", "token_start"]
_LOCATION_COLUMNS = ["file_path", "row_index"]
_ROWS_PER_BATCH = 128


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_length: float = 65_536,
) -> dict[int, float]:
    """Return the training cost, in tokens, of each sequence length.

    The cost is a fixed `overhead`, plus the token count, plus a quadratic attention term that doubles the per-token
    cost at `attention_length`.
    """
    return {
        length: overhead + length + length**2 / attention_length for length in lengths
    }


def packed_length(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return the token count of a text under `vocabulary`, plus one end-of-text token."""
    return (count_tokens(text, vocabulary) + 1).alias("n_tokens")


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    vocabulary: str | None = None,
    *,
    order: Column | str | None = None,
) -> DataFrame:
    """Apply `pack_sequences` to (`doc_id`, `text`) rows, using their `packed_length` under `vocabulary`.

    Every text is followed by one end-of-text token, so a null or empty text is packed as just that token.
    """
    lengths = docs.select(
        "doc_id", packed_length("text", vocabulary), *_sort_key(order)
    )
    return pack_sequences(lengths, costs, order=None if order is None else "sort_key")


def fill_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    vocabulary: str | None = None,
    padding: int = 0,
    *,
    order: Column | str | None = None,
) -> DataFrame:
    """Pack (`doc_id`, `text`) rows like `pack_documents` and return the tokenized training sequences.

    Each row has a `sequence_id`, its `input_ids` padded to an allowed length with `padding`, and its `pieces`
    (`offset`, `doc_id`, `token_start`, `n_tokens`), from which a trainer builds the attention mask. Texts are
    tokenized once, tokens are shuffled once, and no aggregation group is larger than one sequence.

    A null or empty text yields only the end-of-text token, and a long text is split into pieces. Duplicate rows and
    null ids are all packed. Ties in length are broken by row order. Other columns are ignored, and empty input
    produces empty output.
    """
    costs = training_costs() if costs is None else costs
    tokens = encode_tokens("text", vocabulary).alias("tokens")
    encoded = docs.select(col("doc_id").cast("long"), tokens, *_sort_key(order))
    with_row_ids = encoded.selectExpr(
        "*", "size(tokens) AS n_tokens", "monotonically_increasing_id() AS row"
    )
    token_table = materialize(with_row_ids, "tokens")
    lengths = token_table.withColumn("doc_id", col("row"))
    placements = pack_sequences(
        lengths, costs, order=None if order is None else "sort_key"
    )
    return (
        _with_tokens(placements.withColumnRenamed("doc_id", "row"), token_table)
        .withColumn("piece", struct("offset", "doc_id", "token_start", "n_tokens"))
        .groupBy("sequence_id", "capacity")
        .agg(
            expr("sort_array(collect_list(struct(piece, tokens))) AS held"),
            expr("int(capacity - sum(n_tokens)) AS room"),
        )
        .select(
            "sequence_id",
            concat(flatten("held.tokens"), array_repeat(lit(padding), "room")).alias(
                "input_ids"
            ),
            col("held.piece").alias("pieces"),
        )
    )


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    *,
    order: Column | str | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign every token of the documents (`doc_id`, `n_tokens`) to a sequence, returning one row per piece.

    `costs` maps each allowed sequence length to its cost and defaults to `training_costs()`. Each row places
    `n_tokens` tokens, starting at `token_start` in the document, at `offset` in sequence `sequence_id` of length
    `capacity`. A document over the maximum sequence length is split into full sequences and a remainder.

    If `order` is given, pieces are sorted by it (nulls first, ties broken by hash) and packed in shards of
    `shard_pieces` consecutive pieces. Sequences are numbered by their earliest piece, so reading them by
    `sequence_id` only reorders pieces within a shard.

    Rows with duplicate ids, including null, are all packed and distinguished by `copy` (1-based, shortest first).
    Rows with a null or non-positive length are dropped. Ties in length are broken by id, so the result does not depend
    on row order or partitioning. Other columns are ignored, and empty input produces empty output.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("There must be a permitted length, and all must be positive")
    max_length = max(costs)
    docs = lengths.select(
        col("doc_id").cast("long"), col("n_tokens").cast("long"), *_sort_key(order)
    )
    docs = materialize(docs, "lengths").where("n_tokens > 0")
    # Break ties between identical rows using their location in the materialized table.
    rank_key = struct(
        *docs.columns[1:], xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    keyed_docs = docs.select(
        "*", xxhash64("doc_id").alias("id_key"), rank_key.alias("place")
    )
    pieces = (
        rank_within_groups(keyed_docs, ["id_key"], "place", "copy")
        .withColumn(
            "token_start", expr(f"explode(sequence(0, n_tokens - 1, {max_length}))")
        )
        .withColumn("n_tokens", expr(f"least(n_tokens - token_start, {max_length})"))
        .drop("id_key", "place")
    )
    if order is None:
        (n_pieces,) = docs.selectExpr(
            f"coalesce(sum(ceil(n_tokens / {max_length})), 1)"
        ).first()
        pieces = pieces.withColumn(
            "shard", pmod(xxhash64(*_PIECE_KEY), math.ceil(n_pieces / shard_pieces))
        )
    else:
        pieces = _with_global_rank(pieces).withColumn(
            "shard", expr(f"(turn - 1) div {shard_pieces}")
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("n_tokens", "descending"), *((name, "ascending") for name in _PIECE_KEY)]
        )
        bins, offsets, capacities = map(
            np.array, pack_best_fit(shard["n_tokens"].to_pylist(), costs)
        )
        base_id = shard["shard"][0].as_py() << 32
        local_ids = (
            bins
            if order is None
            else _renumber_bins_by_rank(bins, shard["turn"].to_numpy())
        )
        placements = {
            "sequence_id": base_id + local_ids,
            "capacity": capacities[bins],
            "offset": offsets,
        }
        return pa.table(
            placements | {name: shard[name] for name in [*_PIECE_KEY, "n_tokens"]}
        )

    return pieces.groupBy("shard").applyInArrow(pack_shard, _SCHEMA)


def _with_tokens(placements: DataFrame, token_table: DataFrame) -> DataFrame:
    """Add `tokens` to each piece by reading the materialized files directly, as a join would shuffle every token."""
    locations = token_table.select(
        "row",
        "doc_id",
        *(col("_metadata")[name].alias(name) for name in _LOCATION_COLUMNS),
    )
    # The upper 31 bits of the row id identify the partition that wrote the row.
    partition_id = shiftright("row", 33).cast("int")
    return (
        placements.join(locations.hint("merge"), "row")
        .repartitionById(len(token_table.inputFiles()) or 1, partition_id)
        .sortWithinPartitions(*_LOCATION_COLUMNS)
        .select(
            "sequence_id",
            "capacity",
            "offset",
            *_PIECE_KEY,
            "n_tokens",
            *_LOCATION_COLUMNS,
        )
        .mapInArrow(_fetch_tokens, f"{_SCHEMA}, tokens array<int>")
    )


def _fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each piece's token slice in a single pass per file. Pieces must be sorted by file and row index."""
    current_path = None
    for batch in batches:
        for batch_offset in range(0, len(batch), _ROWS_PER_BATCH):
            pieces = batch.slice(batch_offset, _ROWS_PER_BATCH)
            token_slices = []
            for path, row_index, start, size in zip(
                *pieces.select([*_LOCATION_COLUMNS, "token_start", "n_tokens"])
                .to_pydict()
                .values()
            ):
                if path != current_path:
                    current_path = path
                    token_rows = enumerate(_read_stored_tokens(path))
                    current_index = -1
                while current_index < row_index:
                    current_index, tokens = next(token_rows)
                token_slices.append(tokens[start : start + size])
            yield pieces.drop_columns(_LOCATION_COLUMNS).append_column(
                "tokens", pa.array(token_slices, pa.list_(pa.int32()))
            )


def _read_stored_tokens(uri: str) -> Iterator[np.ndarray]:
    folder, _, file_name = uri.rpartition("/")
    with open_folder(folder).open_input_file(file_name) as source:
        parquet_file = pq.ParquetFile(source, buffer_size=2**20)
        for batch in parquet_file.iter_batches(
            _ROWS_PER_BATCH, columns=["tokens"], use_threads=False
        ):
            yield from (np.asarray(tokens.values) for tokens in batch["tokens"])


def _sort_key(order: Column | str | None) -> list[Column]:
    return [] if order is None else [as_column(order).alias("sort_key")]


def _with_global_rank(pieces: DataFrame) -> DataFrame:
    """Replace `sort_key` with a 1-based global rank, `turn`. Any number of pieces may share a sort key."""
    rank_key = struct("sort_key", xxhash64(*_PIECE_KEY).alias("lot"), *_PIECE_KEY)
    keyed_pieces = pieces.select(
        *_PIECE_KEY, "n_tokens", lit(0).alias("everyone"), rank_key.alias("key")
    )
    return rank_within_groups(keyed_pieces, ["everyone"], "key", "turn").drop(
        "everyone", "key"
    )


def _renumber_bins_by_rank(bins: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return each item's bin, with the bins renumbered in order of their minimum item rank."""
    _, first_seen = np.unique(bins[np.argsort(ranks)], return_index=True)
    return np.argsort(np.argsort(first_seen))[bins]


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack lengths sorted in descending order. Return each item's bin and offset, and each bin's capacity.

    Each item goes into the open bin, of any size, where it leaves the least free space. If none fits, a new bin is
    opened with the size that has the lowest cost per token, given how far the remaining items could fill it. Finally,
    each bin is resized to the cheapest size that holds its contents.
    """
    ascending_lengths = lengths[::-1]
    prefix_sums = [0, *accumulate(ascending_lengths)]

    def estimate_cost_per_token(size: int, length: int, n_remaining: int) -> float:
        filler_tokens = prefix_sums[bisect_right(ascending_lengths, size % length)]
        return costs[size] / min(
            size, size - size % length + filler_tokens, prefix_sums[n_remaining]
        )

    sizes = sorted(costs)
    bins, offsets, loads, open_bins = [], [], [], []
    for n_placed, length in enumerate(lengths):
        if (best_fit_index := bisect_left(open_bins, (length, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            feasible_sizes = sizes[bisect_left(sizes, length) :]
            free_space = min(
                feasible_sizes,
                key=lambda size: estimate_cost_per_token(
                    size, length, len(lengths) - n_placed
                ),
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        insort(open_bins, (free_space - length, bin_id))
    return (
        bins,
        offsets,
        [min(sizes[bisect_left(sizes, load) :], key=costs.get) for load in loads],
    )
