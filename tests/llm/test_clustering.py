import hashlib
import math
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from basinflow.llm.clustering import cluster_vectors, encode_chunks, read_chunks
from basinflow.llm.queries import centroid_clusters
from basinflow.llm.queries_sql import CENTROID_CLUSTERS
from tests.llm.support import (
    collect_multiset,
    frame,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, k, rounds, seed=1):
    """Run naive k-means with exact integer arithmetic and return the assignments and centroids."""
    shuffled = sorted(
        rows,
        key=lambda row: ("z" if row[0] is None else sha256(f"{seed}:{row[0]}"), row[1]),
    )
    centroids = [vector for _, vector in shuffled[:k]]

    def find_nearest_centroid(vector):
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(rounds):
        labels = [find_nearest_centroid(vector)[0] for _, vector in rows]
        for cluster in set(labels):
            members = [
                vector for (_, vector), label in zip(rows, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(components) // len(members) for components in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows
    ], centroids


def random_rows(n_rows, dimensions, max_abs):
    rng = random.Random(n_rows)
    return [
        (vec_id, [rng.randint(-max_abs, max_abs) for _ in range(dimensions)])
        for vec_id in range(n_rows)
    ]


def expected_report(embeddings):
    valid = [
        row
        for row in embeddings
        if len(row[1] or ()) == 64 and np.isfinite(np.array(row[1], float)).all()
    ]
    assignments, centroids = reference_kmeans(
        [(vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid],
        16,
        3,
    )
    inertia = Counter()
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    return Counter(
        (*row, inertia[row[1]], inertia.total(), digests[row[1]]) for row in assignments
    )


def test_query_matches_reference_kmeans_and_sql(spark, data_dir):
    expected = expected_report(read_rows(data_dir, "embeddings", "vec_id", "embedding"))
    result = centroid_clusters(spark, data_dir)
    assert collect_multiset(result) == expected
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        assert_same_table(
            result.toArrow(), connection.sql(CENTROID_CLUSTERS).to_arrow_table()
        )


def test_query_drops_invalid_vectors_and_handles_empty_input(spark, tmp_path_factory):
    invalid_vectors = [[0.5] * 63 + [last] for last in (None, math.nan, math.inf)]
    rows = list(
        enumerate(
            [
                None,
                [],
                [0.5] * 63,
                [0.5] * 65,
                *invalid_vectors,
                [0.0] * 64,
                [-0.25] * 64,
                [-0.25] * 64,
            ]
        )
    )
    result = collect_multiset(
        centroid_clusters(
            spark, write_corpus(tmp_path_factory.mktemp("odd"), embeddings=rows)
        )
    )
    assert result == expected_report(rows) and result.total() == 3
    assert (
        centroid_clusters(spark, write_corpus(tmp_path_factory.mktemp("empty"))).count()
        == 0
    )


@pytest.mark.parametrize(
    ("reach", "k", "block_width", "chunk_rows"),
    [(1, 70, 2, 37), (10**6, 5, 3, 1000), (10**9 // 2, 4, 9, 64)],
)
def test_result_is_exact_for_any_block_width_and_chunk_size(
    spark, reach, k, block_width, chunk_rows
):
    rows = random_rows(300, 5, reach)
    vectors = frame(spark, rows, VECTOR_SCHEMA).repartition(3)
    clustering = cluster_vectors(
        vectors, 5, k, rounds=2, seed=7, block_width=block_width, chunk_rows=chunk_rows
    )
    assignments, centroids = reference_kmeans(rows, k, 2, seed=7)
    assert collect_multiset(clustering.assignments) == Counter(assignments)
    assert clustering.centroids.tolist() == centroids


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, [4, 4])] * 40 + [(1, [-3, 0]), (None, [9, 9]), (None, [-9, 8])]
    vectors = with_conflicting_columns(
        frame(spark, [*rows, (5, None), (6, [1, None])], VECTOR_SCHEMA)
    )
    clustering = cluster_vectors(
        vectors.selectExpr("*", "1 AS cluster", "2 AS distance", "3 AS ids"),
        2,
        4,
        rounds=1,
    )
    assignments, centroids = reference_kmeans(rows, 4, 1)
    assert collect_multiset(clustering.assignments) == Counter(assignments)
    clusters = clustering.clusters().orderBy("cluster").collect()
    assert [row.centroid for row in clusters] == centroids
    assert (clusters[3].centroid, clusters[3].n_vectors, clusters[3].inertia) == (
        [4, 4],
        0,
        0,
    )


def test_distance_overflow_gives_correct_cluster_and_null_distance(spark):
    rows = [*random_rows(20, 2, 2**63 - 1), (20, [-(2**63), 2**63 - 1])]
    clustering = cluster_vectors(frame(spark, rows, VECTOR_SCHEMA), 2, 15, rounds=1)
    assignments, centroids = reference_kmeans(rows, 15, 1)
    assert clustering.centroids.tolist() == centroids
    assert collect_multiset(clustering.assignments) == Counter(
        (*row[:2], row[2] if row[2] < 2**63 else None) for row in assignments
    )
    assert {row.inertia for row in clustering.clusters().collect()} == {0, None}


def test_dictionary_encoding_is_lossless_and_deduplicates_subvectors(spark):
    rows = random_rows(500, 5, 2)
    chunks = encode_chunks(
        frame(spark, rows, VECTOR_SCHEMA).coalesce(1), block_width=2, chunk_rows=200
    ).toArrow()
    decoded = []
    for ids, blocks in read_chunks(chunks.to_batches(), 2):
        assert all(
            len(np.unique(block.entries, axis=0)) == len(block.entries) <= 25
            for block in blocks
        )
        decoded += zip(
            ids.to_pylist(),
            np.hstack([block.entries[block.codes] for block in blocks]).tolist(),
        )
    assert len(chunks) == 3 and sorted(decoded) == rows
