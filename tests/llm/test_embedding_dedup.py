import math
from collections import Counter
from functools import partial

import numpy as np
import pytest

from basinflow.llm.embedding_dedup import (
    CollisionPlan,
    select_cheapest_plan,
    count_collisions,
    group_similar_vectors,
    same_choice_chance,
)
from basinflow.llm.queries import embedding_groups
from tests.llm.support import (
    collect_multiset,
    frame,
    find_component_min_ids,
    with_conflicting_columns,
    write_corpus,
)

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


def brute_force(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    min_ids = find_component_min_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return Counter(
        (row, adjacency[row].sum() - 1, min_ids[row], min_ids[row] == row)
        for row in range(len(vectors))
    )


def test_rank_window_collision_counts_match_projected_distances():
    projections = np.random.default_rng(0).normal(size=(9, 555))
    queries = np.arange(300)
    candidates = np.arange(300, 555)
    counts = np.vstack(
        [
            collisions
            for _, _, collisions in count_collisions(
                projections, queries, candidates, 0.7
            )
        ]
    )
    assert (
        counts
        == (
            abs(projections[:, queries, None] - projections[:, None, candidates]) <= 0.7
        ).sum(axis=0)
    ).all()


@pytest.mark.parametrize(("recall", "cell_bits"), [(0.9, 4), (0.99, 4), (0.99, 16)])
def test_plan_meets_target_recall_at_threshold_with_few_false_positives(
    recall, cell_bits
):
    rng = np.random.default_rng(1)
    true_positives = []
    false_positives = []
    for seed in range(20):
        plan = CollisionPlan.calibrate(0.9, recall, 32, cell_bits, seed)
        left = unit(rng.normal(size=(300, 48)))
        for cosine, outcomes in (0.9, true_positives), (0.0, false_positives):
            right = rotate_vectors(left, cosine, rng)
            collisions = (
                abs(plan.project(left) - plan.project(right)) <= plan.half_window
            ).sum(axis=0)
            outcomes.extend(
                (collisions >= plan.min_collisions)
                & (plan.cells(left) == plan.cells(right)).any(axis=1)
            )
    assert np.mean(true_positives) >= recall and np.mean(false_positives) < 0.005


@pytest.mark.parametrize(
    ("length", "cosine", "bits"),
    [(2, 0.9, 8), (64, 0.9, 8), (64, 0.5, 1), (16, 0.9999, 4)],
)
def test_cell_collision_probability_matches_observed_rate_in_any_dimension(
    length, cosine, bits
):
    rng = np.random.default_rng(4)
    left = unit(rng.normal(size=(200, length)))
    plan = CollisionPlan.calibrate(cosine, 0.9, 32, bits)
    hash_tables = range(1000)
    observed_rate = (
        plan.cells(left, hash_tables)
        == plan.cells(rotate_vectors(left, cosine, rng), hash_tables)
    ).mean()
    assert (
        observed_rate - 0.025 < same_choice_chance(cosine, bits) < observed_rate + 0.005
    )


def test_skewed_vectors_get_finer_cells_and_fewer_candidate_pairs():
    uniform = unit(np.random.default_rng(6).normal(size=(2000, 64)))
    skewed = unit(uniform + np.eye(64)[0])
    calibrate = partial(CollisionPlan.calibrate, 0.9, 0.999, 32)

    def count_candidate_pairs(plan):
        sizes = np.concatenate(
            [
                np.unique(cell_ids, return_counts=True)[1]
                for cell_ids in plan.cells(skewed).T
            ]
        )
        return (sizes * (sizes - 1)).sum()

    uniform_plan, skewed_plan = (
        select_cheapest_plan(sample, 10**8, 8192, calibrate)
        for sample in (uniform, skewed)
    )
    assert uniform_plan == select_cheapest_plan(uniform[:0], 10**8, 8192, calibrate)
    assert count_candidate_pairs(uniform_plan) > 5 * count_candidate_pairs(skewed_plan)


def test_query_finds_near_duplicates_without_false_positives(spark, tmp_path):
    rng = np.random.default_rng(7)
    anchors = unit(unit(rng.normal(size=(1000, 64))) + np.eye(64)[0])
    vectors = np.vstack(
        [anchors, rotate_vectors(anchors, rng.uniform(0.89, 0.92, (1000, 1)), rng)]
    ).astype(np.float32)
    actual = sorted(
        embedding_groups(
            spark, write_corpus(tmp_path, embeddings=enumerate(vectors.tolist()))
        ).collect()
    )
    expected = sorted(brute_force(vectors.astype(np.float64)))
    degrees, expected_degrees = (
        np.array([row[1] for row in rows]) for rows in (actual, expected)
    )
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.99 * expected_degrees.sum() > 1000


def test_edges_are_counted_once_when_hash_tables_span_multiple_passes(spark):
    rng = np.random.default_rng(5)
    anchors = unit(rng.normal(size=(100, 24)))
    vectors = np.vstack([anchors, rotate_vectors(anchors, 0.93, rng)])
    df = frame(spark, enumerate(vectors.tolist()), SCHEMA)
    assert collect_multiset(
        group_similar_vectors(df, recall=1 - 1e-6, deals_per_pass=5)
    ) == brute_force(vectors)


@pytest.mark.parametrize("block_rows", [8192, 24])
def test_chains_near_misses_and_dense_cluster_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    anchors = unit(rng.normal(size=(150, 24)))
    neighbours = rotate_vectors(anchors, rng.uniform(0.88, 0.95, (150, 1)), rng)
    cluster = rotate_vectors(anchors[[0] * 250], rng.uniform(0.99, 1, (250, 1)), rng)
    border = rotate_vectors(anchors[[0] * 30], rng.uniform(0.89, 0.98, (30, 1)), rng)
    vectors = rng.permutation(
        np.vstack(
            [
                anchors,
                3 * neighbours,
                rotate_vectors(neighbours, 0.92, rng),
                cluster,
                border,
                cluster[:9],
            ]
        )
    )
    df = frame(spark, enumerate(vectors.tolist()), SCHEMA)
    assert collect_multiset(
        group_similar_vectors(df, recall=1 - 1e-6, block_rows=block_rows)
    ) == brute_force(vectors)


def test_floats_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(3)
    anchors = unit(rng.normal(size=(200, 24)))
    # Rounding to float32 leaves each cosine about 1e-8 above or below the threshold.
    vectors = (
        np.vstack([anchors, rotate_vectors(anchors, 0.9, rng)])
        .astype(np.float32)
        .astype(np.float64)
    )
    df = frame(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    assert collect_multiset(group_similar_vectors(df, recall=1 - 1e-6)) == brute_force(
        vectors
    )


def test_handles_edge_case_rows(spark, as_if_large):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*enumerate(singletons), (None, None), (20, [1.0] * 5000)]
    rows += [
        (12, [1.0, 1.0]),
        (12, [1.0, 1.0]),
        (11, [1e300, 1e300]),
        (13, [1e-300, 1.1e-300]),
        (None, [2.0, 2.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(singletons)), 20]
    ] + [(None, 0, None, False)]
    expected += [(vec_id, 4, 11, vec_id == 11) for vec_id in (12, 12, 11, 13, None)]
    assert collect_multiset(
        group_similar_vectors(with_conflicting_columns(frame(spark, rows, SCHEMA)))
    ) == Counter(expected)
