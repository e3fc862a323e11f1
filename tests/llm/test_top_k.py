import math
from collections import Counter

import duckdb
import numpy as np
import pytest

from basinflow.llm.queries import exact_top_k
from basinflow.llm.queries_sql import EXACT_TOP_K
from basinflow.llm.top_k import quantize, top_inner_products
from tests.llm.support import collect_multiset, frame, with_conflicting_columns
from tests.support import assert_same_table, get_physical_plan


def brute_force_top_k(queries, candidates, k):
    def filter_valid_rows(rows):
        return [
            (key, tuple(vector))
            for key, vector in rows
            if None not in (key, vector) and None not in vector
        ]

    expected = Counter()
    for query_id, query in set(filter_valid_rows(queries)):
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid_rows(candidates)
            if vec_id != query_id and len(vector) == len(query)
        )
        expected.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        )
    return expected


def search(spark, queries, candidates, k, **options):
    queries_df = with_conflicting_columns(
        frame(spark, queries, "query_id long, vector array<long>")
    )
    candidates_df = with_conflicting_columns(
        frame(spark, candidates, "vec_id long, vector array<long>")
    )
    return top_inner_products(queries_df, candidates_df, k, **options)


def test_top_k_matches_reference_sql_on_sample_vectors(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        assert_same_table(
            exact_top_k(spark, data_dir).toArrow(),
            connection.sql(EXACT_TOP_K).to_arrow_table(),
        )


def test_breaks_ties_by_lowest_id_across_blocks_and_passes(spark):
    vectors = np.random.default_rng(0).integers(-2, 3, (300, 4)).tolist()
    rows = [
        (1000 - i, vector if i % 3 else [2, 2, 1, 1])
        for i, vector in enumerate(vectors)
    ]
    result_df = search(spark, rows[:90], rows, 7, bin_bits=2, block_rows=40)
    assert collect_multiset(result_df) == brute_force_top_k(rows[:90], rows, 7)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Cartesian", "Broadcast", "CoGroup")
    )


def test_edge_case_rows_and_large_scores_match_brute_force(spark):
    rows = [
        *[
            (1, [1, 2]),
            (1, [1, 2]),
            (2, [0, 0]),
            (3, [-5, -5]),
            (3, [4, 1]),
            (4, [3, 3]),
        ],
        *[(None, [9, 9]), (5, None), (6, [1, None]), (7, []), (8, []), (9, [1] * 5000)],
        *[(10, [2**30 + 1, 1, 0]), (11, [2**30 + 1, 2, 0]), (12, [2**30 + 1, 3, 0])],
        *[(16, [4097, 0, 0, 1]), (17, [4097, 0, 0, 2])],
        *[(20, [2**31]), (21, [5 * 2**29]), (22, [3 * 2**30]), (23, [-(2**31) - 1])],
    ]
    assert collect_multiset(
        search(spark, rows, rows, 3, bin_bits=16)
    ) == brute_force_top_k(rows, rows, 3)


def test_clamps_overflowing_scores_to_long_range(spark):
    candidates = [
        (1, [2**62]),
        (2, [2**63 - 1]),
        (3, [2**62 - 1]),
        (4, [-(2**63)]),
        (5, [1 - 2**62]),
    ]
    actual = (
        search(spark, [(0, [2])], candidates, 5, bin_bits=16)
        .orderBy("rank")
        .select("vec_id", "score")
        .collect()
    )
    assert actual == [
        (1, 2**63 - 1),
        (2, 2**63 - 1),
        (3, 2**63 - 2),
        (5, 2 - 2**63),
        (4, -(2**63)),
    ]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = frame(
        spark,
        [([0.999, -0.001, 0.5, math.nan, -math.inf, None, 1e38],), (None,)],
        "v array<float>",
    )
    assert [row[0] for row in vectors_df.select(quantize("v")).collect()] == [
        [63, -1, 32, *[None] * 3, 2**63 - 1],
        None,
    ]


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError):
        search(spark, [], [], 0)
