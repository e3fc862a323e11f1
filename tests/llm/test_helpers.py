import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from basinflow.llm.arrays import KeySet
from basinflow.llm.components import UnionFind, connected_components
from basinflow.llm.sampling import balanced_sample, materialize_bounded_sample
from basinflow.llm.tables import row_salt
from basinflow.llm.text import Characters, Tokens, chunk_texts
from basinflow.llm.tiles import NO_CLIQUE, group_into_tiles
from tests.llm.support import collect_multiset, frame, find_component_min_ids


def test_key_set_finds_exactly_its_keys():
    values = np.random.default_rng(0).integers(0, 5000, 20_000).astype(np.uint64)
    keys = np.arange(0, 5000, 7, dtype=np.uint64)
    hits, key_indices = KeySet(keys).find(values)
    assert hits.tolist() == np.flatnonzero(values % 7 == 0).tolist()
    assert (keys[key_indices] == values[hits]).all()
    assert not len(KeySet(keys[:0]).find(values)[0])


def test_chunking_preserves_order_and_never_splits_a_text():
    texts = [b"a" * size for size in (0, 30, 500, 1, 99, 0)]
    assert list(chunk_texts(pa.array(texts), 100)) == [texts[:3], texts[3:5], texts[5:]]


def test_token_hash_ignores_case_and_position():
    tokens = Tokens(
        Characters(["Öl, water!".encode(), b"", b"\xff", "waters-öl WATER".encode()])
    )
    assert tokens.per_text.tolist() == [2, 0, 0, 3]
    oil, water, waters, oil_again, water_again = tokens.hashes()
    assert (oil, water) == (oil_again, water_again) and len({oil, water, waters}) == 3
    assert [part.tolist() for part in tokens.stems(5)] == [[2], [water]]


def test_union_find_root_is_minimum_node_in_component():
    edges = np.random.default_rng(1).integers(0, 400, (250, 2))
    union_find = UnionFind(400)
    for batch in np.array_split(edges, 7):
        union_find.link(*batch.T)
    assert union_find.roots.tolist() == find_component_min_ids(
        range(400), edges.tolist()
    )


def test_connected_components_handles_path_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(80)] + [
        (100, leaf) for leaf in range(101, 200)
    ]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(45)]
    expected = defaultdict(set)
    actual = defaultdict(set)
    for node, min_id in enumerate(find_component_min_ids(range(300), edges)):
        expected[min_id].add(node)
    for node, label in connected_components(
        frame(spark, edges, "node long, other long"), 20
    ).collect():
        actual[label].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(group) for group in expected.values() if len(group) > 1
    )
    assert all(label in group for label, group in actual.items())


def test_tiles_are_bounded_and_cover_all_non_clique_pairs(spark):
    rows = [(node, 0, NO_CLIQUE) for node in range(60)] + [
        (node, 0, 5) for node in range(60, 400)
    ]
    rows += [(400, 1, NO_CLIQUE), (401, 1, NO_CLIQUE), (402, 2, 5), (403, 2, 5)]
    grouped = group_into_tiles(
        frame(spark, rows, "node long, bucket int, clique int"), ["bucket"], 20
    )
    tiles = [
        sorted(tile[-1]) for tile in grouped.agg({"node": "collect_list"}).collect()
    ]
    covered_pairs = {pair for tile in tiles for pair in combinations(tile, 2)}
    assert covered_pairs >= {
        (left, right) for left in range(60) for right in range(left + 1, 400)
    } | {(400, 401)}
    assert max(map(len, tiles)) <= 70
    assert len(tiles) == 6 + 3 * 17 + 1


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(f"text {i}", "common" if i % 20 else "rare") for i in range(4000)] + [
        ("unlabelled", None)
    ]
    labelled_df = frame(spark, rows, "text string, kind string")
    sample = balanced_sample(labelled_df, ["kind"], 200)
    class_counts = Counter(kind for _, kind, _ in collect_multiset(sample))
    assert set(class_counts) == {"common", "rare"} and all(
        75 < count < 125 for count in class_counts.values()
    )
    assert collect_multiset(
        balanced_sample(labelled_df.repartition(3), ["kind"], 200)
    ) == collect_multiset(sample)
    assert (
        300
        <= sum(
            len(text)
            for text, *_ in collect_multiset(
                materialize_bounded_sample(sample, 200, 300)
            )
        )
        < 310
    )
    assert materialize_bounded_sample(sample, 50, 10**6).count() == 50


def test_row_salt_distinguishes_duplicates_in_files_and_works_without_file_metadata(
    spark, tmp_path
):
    duplicates_df = frame(spark, [(1, "same")] * 50)
    duplicates_df.write.parquet(f"{tmp_path}/copies")
    parquet_df = (
        spark.read.parquet(f"{tmp_path}/copies").select("doc_id").where("doc_id > 0")
    )
    dfs = (
        parquet_df,
        duplicates_df,
        parquet_df.union(parquet_df),
        parquet_df.selectExpr("*", "1 AS _metadata"),
    )
    assert [
        df.select(row_salt(df, "doc_id")).distinct().count() > 1 for df in dfs[:3]
    ] == [True, False, False]
    assert dfs[3].select(row_salt(dfs[3], "doc_id")).count() == 50
