"""Near-duplicate text detection with SimHash and the pigeonring principle (Qin and Xiao, VLDB 2018).

Split two fingerprints into a ring of m segments. If their Hamming distance is at most d, there is a starting segment
from which every chain of l consecutive segments differs in at most l * d / m bits. A segment that differs in at most
b bits matches exactly in one of b + 1 parts, so the chain's first segments provide shuffle keys, and its later ones
provide keys for splitting large buckets. The remaining candidate pairs must stay within the distance budget along the
whole chain before their full distance is computed. The search has no false negatives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from basinflow.llm.arrays import run_ids
from basinflow.llm.components import NODE, UnionFind, assign_component_ids
from basinflow.llm.text import CHUNK_BYTES, map_texts, to_utf8
from basinflow.llm.tiles import group_into_tiles
from basinflow.operators.joins import lookup_join
from basinflow.storage import materialize

_HASH_SEED = 42
_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % CHUNK_BYTES, re.DOTALL)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
# Number of leading chain segments that form the shuffle key.
_KEY_SEGMENTS = 2
_MIN_SHARDS = 4
# Sorting one fingerprint into a sub-bucket costs about as much as comparing this many pairs.
_PAIRS_PER_SORT = 16


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of
    more than half of the shingles, including duplicates. A text with fewer than `shingle_words` words is a single
    shingle. Null texts and texts without words hash to 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every (`doc_id`, `text`) row.

    Fingerprints within a Hamming distance of `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. Null and empty texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated, and duplicate rows are preserved. Rows with a null id are still linked; `component_id` is null if every
    id in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = docs.select(
        col("doc_id").cast("long"), fingerprint("text", shingle_words).alias(NODE)
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    return _join_components(fingerprints, max_distance, "left").select(
        "doc_id",
        col(NODE).alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest `doc_id` in each `group_near_duplicates` component.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept. The search uses only ids and
    hashes; `docs` is then read again and filtered.
    """
    doc_id = col("doc_id").cast("long")
    key_cols = [
        coalesce(doc_id, lit(0)).alias("id_key"),
        xxhash64(doc_id, to_utf8("text")).alias("row_hash"),
    ]
    keys = ["id_key", "row_hash"]
    hashed = materialize(
        docs.select(doc_id, *key_cols, fingerprint("text", shingle_words).alias(NODE)),
        "fingerprints",
    )
    grouped = materialize(_join_components(hashed, max_distance, "inner"), "grouped")
    first = expr("min(struct(doc_id IS NULL, id_key, row_hash)) AS first")
    canonical = (
        grouped.where("leads")
        .groupBy(NODE)
        .agg(first)
        .selectExpr("first.id_key", "first.row_hash", "true wins")
    )
    duplicates = (
        grouped.groupBy(*keys)
        .count()
        .join(canonical, keys, "left")
        .where("wins IS NULL OR count > 1")
    )
    duplicates = materialize(
        duplicates.selectExpr(*keys, "wins IS NOT NULL AS keep_one"), "verdicts"
    )

    keyed = docs.select(
        struct("*").alias("row"), *key_cols, spark_partition_id().alias("origin")
    )
    flagged = lookup_join(keyed, duplicates, keys, "left", spread_by="origin")
    deduplicated = flagged.where("keep_one IS NULL")
    if not duplicates.where("keep_one").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.where("keep_one").dropDuplicates(keys)
        )
    return deduplicated.select("row.*")


def link_fingerprints(
    nodes: DataFrame, max_distance: int = 4, block_rows: int = 2**16
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `nodes` holds distinct fingerprints in `node`. Each task processes at most two blocks of `block_rows` and returns
    a spanning forest, so a dense cluster never emits all of its pairs.
    """
    ring = SegmentRing(max_distance)
    masks = np.array([mask for _, mask in ring.keys], np.uint64).view(np.int64).tolist()
    n_shards = max(_MIN_SHARDS, math.ceil(2 * nodes.count() / block_rows))
    shards = [
        pmod(xxhash64(col(NODE).bitwiseAND(mask), lit(mask)), n_shards)
        for mask in masks
    ]
    keyed = nodes.select(NODE, posexplode(array(*shards)).alias("key", "shard"))

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        hashes = tile[NODE].to_numpy()
        forest = UnionFind(len(hashes))
        for left, right in ring.close_pairs(
            hashes.view(np.uint64), *ring.keys[tile["key"][0].as_py()]
        ):
            forest.link(left, right)
        roots = hashes[forest.roots]
        return pa.table(
            {NODE: hashes[hashes != roots], "other": roots[hashes != roots]}
        )

    tiles = group_into_tiles(keyed, ["key", "shard"], block_rows)
    return materialize(
        tiles.applyInArrow(build_spanning_forest, "node long, other long"), "links"
    )


class SegmentRing:
    """Splits a fingerprint's 64 bits into a ring of `max_distance` + 1 segments for pigeonring search."""

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance < 32:
            raise ValueError("max_distance must be from 0 to 31")
        self.max_distance = max_distance
        self.size = max_distance + 1
        self.keys = [
            (start, sum(part_masks))
            for start in range(self.size)
            for part_masks in product(
                *(
                    self._parts(start, step)
                    for step in range(min(_KEY_SEGMENTS, self.size))
                )
            )
        ]

    def budget(self, chain_length: int) -> int:
        return chain_length * self.max_distance // self.size

    def viable(self, xors: np.ndarray, start: int) -> np.ndarray:
        """Return the indices of XORs for which every chain from `start`, except the full ring, is within budget."""
        indices, chain_mask = np.arange(len(xors)), 0
        for step in range(self.size - 1):
            chain_mask |= sum(self._parts(start, step))
            indices = indices[
                np.bitwise_count(xors[indices] & chain_mask) <= self.budget(step + 1)
            ]
        return indices

    def close_pairs(
        self, hashes: np.ndarray, start: int, mask: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs within `max_distance` that match under `mask` and have a viable chain from `start`."""
        for left, right in self._candidates(
            hashes, np.arange(len(hashes)), start, mask, _KEY_SEGMENTS
        ):
            xors = hashes[left] ^ hashes[right]
            viable = self.viable(xors, start)
            matches = viable[np.bitwise_count(xors[viable]) <= self.max_distance]
            yield left[matches], right[matches]

    def _candidates(
        self, hashes: np.ndarray, indices: np.ndarray, start: int, mask: int, step: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each bucket's candidate pairs, recursively splitting it by the next segment when that is cheaper."""
        if step < self.size:
            split_masks = [mask | part_mask for part_mask in self._parts(start, step)]
            _, bucket_ids, sizes = np.unique(
                hashes[indices] & mask, return_inverse=True, return_counts=True
            )
            costs = sum(
                _bucket_sizes(hashes[indices] & split_mask) / 2 + _PAIRS_PER_SORT
                for split_mask in split_masks
            )
            should_split = (np.bincount(bucket_ids, costs) < sizes**2 / 2)[bucket_ids]
            for split_mask in split_masks if should_split.any() else ():
                yield from self._candidates(
                    hashes, indices[should_split], start, split_mask, step + 1
                )
            indices = indices[~should_split]
        indices = indices[np.argsort(hashes[indices] & mask)]
        keys = hashes[indices] & mask
        n_following = np.searchsorted(keys, keys, "right") - np.arange(len(keys)) - 1
        active = np.arange(len(keys))
        for offset in range(1, n_following.max(initial=0) + 1):
            active = active[n_following[active] >= offset]
            yield indices[active], indices[active + offset]

    def _parts(self, start: int, step: int) -> list[int]:
        """Return bitmasks that split a chain segment into b + 1 parts, where b is its budget of differing bits."""
        segment = (start + step) % self.size
        low = 64 * segment // self.size
        high = 64 * (segment + 1) // self.size
        n_parts = self.budget(step + 1) + 1
        boundaries = [
            low + (high - low) * part // n_parts for part in range(n_parts + 1)
        ]
        return [(1 << end) - (1 << begin) for begin, end in pairwise(boundaries)]


def _join_components(fingerprints: DataFrame, max_distance: int, how: str) -> DataFrame:
    """Join materialized fingerprints to `component_id` and `leads`. Only exact or near duplicates have a match."""
    distinct = fingerprints.groupBy(NODE).agg(
        F.min("doc_id").alias("least_id"), count("*").alias("copies")
    )
    nodes = materialize(distinct, "distinct-fingerprints")
    groups = assign_component_ids(nodes, link_fingerprints(nodes, max_distance)).select(
        NODE, "component_id", "leads"
    )
    indexed = fingerprints.withColumn("place", col("_metadata.row_index"))
    return lookup_join(indexed, groups, [NODE], how, spread_by="place").drop("place")


def _bucket_sizes(keys: np.ndarray) -> np.ndarray:
    _, bucket_ids, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    return sizes[bucket_ids]


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Hash shingles chunk by chunk to limit memory use, carrying trailing words over to the next chunk."""
    hashes, words = [], []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            hashes.append(_hash_word_ngrams(words, shingle_words))
            del words[: len(hashes[-1])]
    return np.concatenate(hashes) if hashes else _hash_word_ngrams(words, len(words))


def _hash_word_ngrams(words: list[bytes], ngram_size: int) -> np.ndarray:
    shingles = zip(*(islice(words, offset, None) for offset in range(ngram_size)))
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    hashes = [_shingle_hashes(text, shingle_words) for text in texts]
    n_shingles = np.array([len(text_hashes) for text_hashes in hashes])
    row_offsets = run_ids(n_shingles) * 256
    byte_counts = [
        np.bincount(row_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    bit_counts = np.hstack([counts @ _BITS_OF_BYTE for counts in byte_counts])
    return pa.array(np.packbits(2 * bit_counts > n_shingles[:, None]).view(np.int64))
