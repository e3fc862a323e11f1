"""Near-duplicate embedding detection by collision counting on sorted projections (Huang et al., VLDB 2015).

Unit vectors are projected onto random lines. Two collide on a line if one lies in a window centred on the other, and
cosine similarity is computed for pairs with enough collisions. Unrelated vectors almost surely collide on some line,
so counting over the whole dataset would be quadratic. Vectors are therefore first hashed into cells (buckets) in
several hash tables using cross-polytope LSH (Andoni et al., NeurIPS 2015), and collisions are counted within cells.
The number of hash tables and the collision threshold are both derived from the target recall. Anisotropic vectors,
which are common in text embeddings, share cells more often and so get finer ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from basinflow.llm.arrays import as_matrix
from basinflow.llm.components import NODE, UnionFind, assign_component_ids
from basinflow.llm.tiles import NO_CLIQUE, group_into_tiles
from basinflow.operators.joins import lookup_join, union_all
from basinflow.storage import materialize

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_VALID_VECTOR_SQL = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
_MIN_CELL_BITS, _MAX_CELL_BITS = 4, 56
# Each hash (a direction and its sign) contributes at most this many bits to a cell id.
_BITS_PER_HASH = 8
_QUERY_BATCH_SIZE = 64
# Sample size for cell sizing and clique detection, and the minimum number of sampled vectors in a clique.
_SAMPLE_ROWS, _CROWD_MIN_SAMPLED = 2048, 8


@dataclass(frozen=True)
class CollisionPlan:
    """LSH parameters and verification thresholds, derived by `calibrate`. `n_deals` is the number of hash tables."""

    min_cosine: float
    n_lines: int
    half_window: float
    min_collisions: int
    cell_bits: int
    n_deals: int
    seed: int

    @classmethod
    def calibrate(
        cls,
        min_cosine: float,
        recall: float,
        n_lines: int,
        cell_bits: int,
        seed: int = 0,
    ) -> CollisionPlan:
        """Build a plan for `recall` at `min_cosine`, splitting the miss rate evenly between hashing and counting."""
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        miss_rate = (1 - recall) / 2
        radius = math.sqrt(2 - 2 * min_cosine)
        # This window best separates pairs at distance `radius` from orthogonal pairs.
        half_window = radius * math.sqrt(-math.log(1 - min_cosine) / min_cosine)
        p_collision = math.erf(half_window / radius / math.sqrt(2))
        pmf = [
            math.comb(n_lines, n) * p_collision**n * (1 - p_collision) ** (n_lines - n)
            for n in range(n_lines)
        ]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), miss_rate, "right"))
        n_tables = math.ceil(
            math.log(miss_rate)
            / math.log1p(-_cell_collision_probability(min_cosine, cell_bits))
        )
        return cls(
            min_cosine, n_lines, half_window, min_collisions, cell_bits, n_tables, seed
        )

    def cells(
        self, unit_vectors: np.ndarray, table_ids: range | None = None
    ) -> np.ndarray:
        """Return each vector's cell per hash table (default: all). Rounding makes the sums exact, so tasks agree."""
        table_ids = range(self.n_deals) if table_ids is None else table_ids
        rounded = np.rint(unit_vectors * 2**20)
        cells = np.zeros((len(table_ids), len(unit_vectors)), np.int64)
        for table_id, cell in zip(table_ids, cells):
            rng = np.random.default_rng([self.seed, 0, table_id])
            for bits in _split_cell_bits(self.cell_bits):
                projections = rounded @ np.rint(
                    rng.normal(size=(unit_vectors.shape[1], 2 ** (bits - 1))) * 2**12
                )
                max_idx = np.abs(projections).argmax(axis=1)
                cell[:] = (
                    cell << bits
                    | max_idx << 1
                    | (projections[np.arange(len(unit_vectors)), max_idx] > 0)
                )
        return cells.T

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project the vectors onto the random lines, returning one row per line."""
        return (
            np.random.default_rng([self.seed, 1]).normal(
                size=(self.n_lines, unit_vectors.shape[1])
            )
            @ unit_vectors.T
        )


def select_cheapest_plan(
    sample: np.ndarray,
    n_vectors: int,
    block_rows: int,
    calibrate: Callable[[int], CollisionPlan],
) -> CollisionPlan:
    """Call `calibrate` with several cell bit counts and return the plan with the lowest estimated cost for `sample`.

    Finer cells contain fewer unrelated pairs but need more hash tables for the same recall. Bucketing a vector is
    assumed to cost as much as counting its collisions with a block. The sample of unit vectors affects only speed.
    """
    bits = max(_MIN_CELL_BITS, (2 * n_vectors // block_rows).bit_length())
    # Random directions produce uneven cell sizes, so add one bit per hash to compensate.
    plan = calibrate(bits + bits // _BITS_PER_HASH)
    cosines = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
    counts, bin_edges = np.histogram(cosines.clip(min=0), 12, (0, plan.min_cosine))
    histogram = [
        (low + bin_edges[1] / 2, count / len(cosines))
        for count, low in zip(counts, bin_edges)
        if count
    ]

    def estimate_cost(plan: CollisionPlan) -> float:
        n_candidates = n_vectors * sum(
            p * _cell_collision_probability(cosine, plan.cell_bits)
            for cosine, p in histogram
        )
        return plan.n_deals * (block_rows + n_candidates)

    candidate_bits = (
        range(plan.cell_bits // 4 * 4 + 4, _MAX_CELL_BITS + 1, 4) if histogram else ()
    )
    return min([plan, *map(calibrate, candidate_bits)], key=estimate_cost)


@cache
def same_choice_chance(cosine: float, bits: int) -> float:
    """Return the probability that two vectors get the same hash from 2 ** (`bits` - 1) Gaussian directions.

    The hash is the direction and sign of the largest absolute projection. In any dimension the projections are
    bivariate normal with correlation `cosine`. The integral over the largest pair is evaluated on a grid and counts
    ties as misses, so the result is an underestimate.
    """
    x, y = np.meshgrid(*[np.arange(0.005, 6, 0.01)] * 2)
    same_sign, opposite_sign = (
        np.exp(-((x - sign * cosine * y) ** 2 / (1 - cosine**2) + y**2) / 2)
        for sign in (1, -1)
    )
    cdf = (same_sign + opposite_sign).cumsum(axis=0).cumsum(axis=1)
    total, n_directions = cdf[-1, -1], 2 ** (bits - 1)
    return n_directions * float(
        (
            same_sign[1:, 1:] / total * (cdf[:-1, :-1] / total) ** (n_directions - 1)
        ).sum()
    )


def _cell_collision_probability(cosine: float, cell_bits: int) -> float:
    return math.prod(
        same_choice_chance(cosine, bits) for bits in _split_cell_bits(cell_bits)
    )


def _split_cell_bits(cell_bits: int) -> list[int]:
    return [
        min(remaining, _BITS_PER_HASH)
        for remaining in range(cell_bits, 0, -_BITS_PER_HASH)
    ]


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    *,
    recall: float = 0.999,
    n_lines: int = 32,
    block_rows: int = 8192,
    deals_per_pass: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for every row of (`vec_id`, `embedding`).

    A pair at `min_cosine` matches with probability `recall`, a more similar pair with higher probability, and a less
    similar pair never. `n_links` counts the row's direct matches, `component_id` is the minimum id in its connected
    component, and `kept` is true if that is the row's own id. Vectors that are null, empty or zero, or contain a null
    or non-finite value, never match, nor do vectors of different lengths. Duplicate rows are all returned and match
    each other. A row with a null id can match but is never kept. Other columns are ignored, and empty input returns
    no rows.

    Identical vectors are deduplicated before the search, and tasks return counts and spanning forests instead of
    pairs. A cell holds about half of `block_rows`, and oversized cells are split into blocks of `block_rows`. Each
    hash table shuffles the vectors once and larger inputs need more tables, so they are searched and materialised in
    batches of `deals_per_pass`.
    """
    # Keep floats in single precision for storage and shuffles, and upcast only to compute cosines.
    vector_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    hashed_df = embeddings.selectExpr(
        "cast(vec_id AS long)", f"cast(embedding AS {vector_type}) AS vector"
    ).selectExpr(
        "*",
        *(
            f"if({_VALID_VECTOR_SQL}, xxhash64({salt}, vector), NULL) AS {name}"
            for salt, name in enumerate(_DIGEST_COLUMNS)
        ),
    )
    distinct = hashed_df.dropna(subset=_DIGEST_COLUMNS).groupBy(*_DIGEST_COLUMNS)
    distinct = distinct.agg(
        *map(
            expr,
            [
                "first(vector) AS vector",
                "min(vec_id) AS least_id",
                "count(*) AS copies",
            ],
        )
    )
    nodes = materialize(
        distinct.withColumn(NODE, monotonically_increasing_id()), "vectors"
    )
    n_nodes = nodes.count()
    sample = (
        nodes.orderBy(*_DIGEST_COLUMNS)
        .limit(_SAMPLE_ROWS if n_nodes > block_rows else 0)
        .toArrow()["vector"]
    )
    samples = [unit_vectors for _, unit_vectors in _unit_vectors_by_dimension(sample)]
    calibrate = partial(CollisionPlan.calibrate, min_cosine, recall, n_lines, seed=seed)
    plan = select_cheapest_plan(
        max(samples, key=len, default=np.empty((0, 0))), n_nodes, block_rows, calibrate
    )

    centres = _find_clique_centres(samples, n_nodes, plan, block_rows)
    passes = [
        range(plan.n_deals)[start : start + deals_per_pass]
        for start in range(0, plan.n_deals, deals_per_pass)
    ]
    pass_edges = (
        _find_links(
            _assign_cells(nodes, tables, plan, centres), tables, plan, block_rows
        )
        for tables in passes
    )
    edges = union_all(materialize(df, "links") for df in pass_edges)
    if centres:
        edges = edges.unionByName(
            materialize(
                _link_cliques(_assign_cells(nodes, range(1), plan, centres)), "links"
            )
        )
    degrees = edges.groupBy(NODE).agg(F.sum("n_links").alias("n_links"))
    components = assign_component_ids(
        nodes.drop("vector"), edges.where("node != other").select(NODE, "other")
    )
    components = components.join(degrees, NODE, "left").selectExpr(
        *_DIGEST_COLUMNS, "component_id", "coalesce(n_links, 0) + copies - 1 AS n_links"
    )
    members = hashed_df.select(
        "vec_id",
        *_DIGEST_COLUMNS,
        xxhash64("vec_id", spark_partition_id()).alias("origin"),
    )
    return (
        lookup_join(
            members,
            materialize(components, "groups"),
            _DIGEST_COLUMNS,
            "left",
            spread_by="origin",
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
    )


def _assign_cells(
    nodes: DataFrame, table_ids: range, plan: CollisionPlan, centres: list[np.ndarray]
) -> DataFrame:
    """Add each vector's `cells`, one per hash table in `table_ids`, and the first `clique` it belongs to."""

    def assign_batch(vectors: pa.Array) -> pa.Array:
        cells = np.zeros((len(vectors), len(table_ids)), np.int64)
        cliques = np.full(len(vectors), NO_CLIQUE, np.int32)
        for idx, unit_vectors in _unit_vectors_by_dimension(vectors):
            cells[idx] = plan.cells(unit_vectors, table_ids)
            for clique, centre in enumerate(centres):
                if len(centre) == unit_vectors.shape[1]:
                    cliques[
                        idx[
                            (unit_vectors @ centre >= _clique_cosine(plan))
                            & (cliques[idx] == NO_CLIQUE)
                        ]
                    ] = clique
        cell_lists = pa.FixedSizeListArray.from_arrays(
            cells.ravel(), len(table_ids)
        ).cast(pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [cell_lists, pa.array(cliques)], ["cells", "clique"]
        )

    assignment_col = arrow_udf(assign_batch, "cells array<long>, clique int")("vector")
    return nodes.withColumn("route", assignment_col).select(
        NODE, "copies", "vector", "route.*"
    )


def _find_links(
    assigned_df: DataFrame, table_ids: range, plan: CollisionPlan, block_rows: int
) -> DataFrame:
    """Return rows of `node`, the `n_links` first found in these hash tables, and an `other` node connected to it."""
    exploded = assigned_df.selectExpr(
        "* EXCEPT (cells)",
        "size(vector) AS length",
        "posexplode_outer(cells) AS (deal, cell)",
    )
    exploded = exploded.withColumn("deal", col("deal") + table_ids.start)
    tiles = group_into_tiles(exploded, ["length", "deal", "cell"], block_rows)
    return tiles.applyInArrow(
        lambda tile: _link_tile(tile, plan), "node long, n_links long, other long"
    )


def _link_cliques(assigned_df: DataFrame) -> DataFrame:
    """Return (`node`, `n_links`, `other`) for edges within cliques. The sample size bounds the number of cliques."""
    members = assigned_df.where(col("clique") != NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min(NODE).alias("other")
    )
    return members.join(broadcast(cliques), "clique").selectExpr(
        NODE, "size - copies AS n_links", "other"
    )


def _find_clique_centres(
    samples: list[np.ndarray], n_nodes: int, plan: CollisionPlan, block_rows: int
) -> list[np.ndarray]:
    """Find the centres of near-duplicate groups that would exceed a block, estimated from a bounded sample.

    Vectors within half the threshold angle of a centre all match each other, so their pairs are counted without
    being enumerated. A clique missed by the sample affects only performance.
    """
    min_size = max(
        _CROWD_MIN_SAMPLED, block_rows * sum(map(len, samples)) / max(n_nodes, 1)
    )
    centres = []
    for unit_vectors in samples:
        adjacency = unit_vectors @ unit_vectors.T >= _clique_cosine(plan)
        while (
            in_clique := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= min_size:
            centres.append(
                unit_vectors[in_clique].sum(axis=0)
                / np.linalg.norm(unit_vectors[in_clique].sum(axis=0))
            )
            adjacency[:, in_clique] = False
    return centres


def _clique_cosine(plan: CollisionPlan) -> float:
    return math.cos(math.acos(plan.min_cosine) / 2) + 1e-9


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms as doubles, scaled by powers of two to avoid overflow and underflow."""
    matrix = as_matrix(vectors).astype(np.float64, copy=False)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _unit_vectors_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = np.asarray(pc.list_value_length(vectors))
    for length in np.unique(lengths):
        idx = np.flatnonzero(lengths == length)
        matrix, norms = _scale_vectors(vectors.take(idx))
        yield idx, matrix / norms[:, None]


def _link_tile(tile: pa.Table, plan: CollisionPlan) -> pa.Table:
    table_id, low_block, high_block = (
        tile[name][0].as_py() for name in ("deal", "low_block", "high_block")
    )
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in (NODE, "copies", "block")
    )
    vectors, norms = _scale_vectors(tile["vector"])
    queries = np.flatnonzero(blocks == low_block)
    targets = np.flatnonzero(blocks == high_block)
    matches = list(_verify_candidates(vectors, norms, queries, targets, plan))
    has_match = np.zeros(len(nodes), bool)
    for query_idx, target_idx, _ in matches:
        has_match[query_idx] = has_match[target_idx] = True
    earlier_cells = np.zeros((table_id, len(nodes)), np.int64)
    if matches:
        earlier_cells[:, has_match] = plan.cells(
            vectors[has_match] / norms[has_match, None], range(table_id)
        ).T

    union_find = UnionFind(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for query_idx, target_idx, match_bits in matches:
        row, column = np.nonzero(np.unpackbits(match_bits, axis=1))
        left, right = query_idx[row], target_idx[column]
        # Count each pair only in the first hash table where it shares a cell.
        for cells in earlier_cells:
            is_new = cells[left] != cells[right]
            left, right = left[is_new], right[is_new]
        union_find.link(left, right)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
    linked = n_links > 0
    return pa.table(
        {
            NODE: nodes[linked],
            "n_links": n_links[linked],
            "other": nodes[union_find.roots[linked]],
        }
    )


def _verify_candidates(
    vectors: np.ndarray,
    norms: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
    plan: CollisionPlan,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of matched queries, targets and a bitmask of pairs meeting the collision and cosine thresholds."""
    projections = plan.project(vectors / norms[:, None])
    is_self_join = np.array_equal(queries, targets)
    for query_idx, target_idx, collisions in count_collisions(
        projections, queries, targets, plan.half_window
    ):
        is_match = collisions >= plan.min_collisions
        if is_self_join:
            is_match &= query_idx[:, None] < target_idx
        is_candidate = is_match.any(axis=0)
        target_idx = target_idx[is_candidate]
        is_match = is_match[:, is_candidate]
        is_match &= (
            vectors[query_idx]
            @ vectors[target_idx].T
            / np.outer(norms[query_idx], norms[target_idx])
            >= plan.min_cosine
        )
        row_mask = is_match.any(axis=1)
        column_mask = is_match.any(axis=0)
        if row_mask.any():
            yield query_idx[row_mask], target_idx[column_mask], np.packbits(
                is_match[row_mask][:, column_mask], axis=1
            )


def count_collisions(
    projections: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
    half_window: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of queries, candidate targets and the number of lines where each target is in each query's window.

    On sorted projections a window is a range of ranks. If `queries` equals `targets`, targets before the current
    batch are skipped because they have already been processed as queries.
    """
    rank_dtype = np.min_scalar_type(len(targets))
    ranks = np.empty((len(projections), len(targets)), rank_dtype)
    window_starts, widths = np.empty((2, len(projections), len(queries), 1), rank_dtype)
    for line, values in enumerate(projections):
        order = np.argsort(values[targets])
        ranks[line, order] = np.arange(len(targets))
        low, high = np.searchsorted(
            values[targets[order]], values[queries] + [[-half_window], [half_window]]
        )
        window_starts[line, :, 0], widths[line, :, 0] = low, high - low
    is_self_join = np.array_equal(queries, targets)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        candidates = slice(start if is_self_join else 0, None)
        collisions = np.zeros(
            (len(queries[batch]), len(targets[candidates])),
            np.min_scalar_type(len(projections)),
        )
        for rank, low, width in zip(
            ranks[:, candidates], window_starts[:, batch], widths[:, batch]
        ):
            # Ranks are unsigned, so a rank before the window wraps around to a large value.
            collisions += (rank - low < width).view(np.uint8)
        yield queries[batch], targets[candidates], collisions
