import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from basinflow.llm.queries import simhash_groups
from basinflow.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    collect_multiset,
    frame,
    find_component_min_ids,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

LONG = generate_text(1, 30_000)
EDGE_CASE_ROWS = [
    *[(9, None), (8, ""), (7, " \t\n\x0b\x0c\r")],
    *[
        (1, "One"),
        (2, "oNE"),
        (3, "É"),
        (4, "é"),
        (5, "no\xa0break\x1cspace"),
        (6, "no break space"),
    ],
    *[
        (12, LONG),
        (11, LONG + " end"),
        (13, LONG[: len(LONG) // 2] + generate_text(2, 15_000)),
    ],
    *[(20, "said twice over")] * 2,
    *[
        (None, "has no id"),
        (21, "has no id"),
        (None, "never has an id"),
        (None, "never has an id"),
    ],
    *[(22, "one id"), (22, "two texts")],
]


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    ).tolist()


def brute_force_clusters(rows):
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return list(
        zip(
            doc_ids,
            fingerprints,
            find_component_min_ids(doc_ids, close_pairs(fingerprints, 4)),
        )
    )


def generate_similar_fingerprints(n_fingerprints, varying_bits=64):
    """Generate fingerprints by flipping one to seven bits of an earlier one, then deduplicate them."""
    rng = np.random.default_rng(3)
    fingerprints = [0x0123456789ABCDEF]
    while len(fingerprints) < n_fingerprints:
        flipped_bits = rng.choice(
            varying_bits, rng.integers(1, 8), replace=False
        ).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << 63 - bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize(
    ("max_distance", "varying_bits"),
    [(0, 64), (1, 64), (3, 64), (4, 64), (4, 44), (7, 64)],
)
def test_segment_ring_pairs_match_brute_force(max_distance, varying_bits):
    fingerprints = generate_similar_fingerprints(2500, varying_bits)
    ring = SegmentRing(max_distance)
    actual = {
        frozenset(pair)
        for key in ring.keys
        for pairs in ring.close_pairs(fingerprints, *key)
        for pair in zip(*pairs)
    }
    assert actual == set(map(frozenset, close_pairs(fingerprints, max_distance)))


def test_prunes_chain_over_distance_budget_despite_matching_segment():
    spread_bits = 1 << 12 | 1 << 25 | 1 << 38 | 1 << 51
    second_segment_bits = 3 << 12
    xor_masks = np.array([spread_bits, second_segment_bits], np.uint64)
    assert SegmentRing(4).viable(xor_masks, start=0).tolist() == [0]
    assert SegmentRing(4).viable(xor_masks, start=2).tolist() == [1]


def test_splitting_skewed_buckets_preserves_connected_components(spark):
    fingerprints = generate_similar_fingerprints(1200, 30)
    nodes = fingerprints.view(np.int64).tolist()
    edges = link_fingerprints(
        frame(spark, zip(nodes), "node long"), block_rows=300
    ).collect()
    node_index = {node: i for i, node in enumerate(nodes)}
    actual = find_component_min_ids(
        nodes, [(node_index[left], node_index[right]) for left, right in edges]
    )
    assert actual == find_component_min_ids(nodes, close_pairs(fingerprints, 4))


def test_sample_corpus_matches_brute_force(spark, data_dir):
    expected = brute_force_clusters(read_rows(data_dir, "documents", "doc_id", "text"))
    actual = collect_multiset(simhash_groups(spark, data_dir))
    assert actual == Counter(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )


def test_edge_case_rows_match_brute_force(spark, as_if_large):
    groups = group_near_duplicates(
        with_conflicting_columns(frame(spark, EDGE_CASE_ROWS))
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ) == Counter(brute_force_clusters(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = with_conflicting_columns(frame(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs_df.dtypes and all(
        set(row[2:]) == {"mine"} and row[:2] in EDGE_CASE_ROWS for row in rows
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        [7, 1, 3, 4, 5, 6, 11, 13, 20, 21, None, 22, 22]
    )
