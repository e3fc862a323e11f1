import math
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import expr

from basinflow.llm.mixing import MixtureConfig, mix_rows, mix_sources, solve_exponent
from tests.llm.support import (
    collect_multiset,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

SCHEMA = "doc_id long, text string, source string"
SHARES = np.array([0.8, 0.15, 0.04, 0.01])
SOURCES = ["web"] * 16 + ["books"] * 3 + [None]
DOCS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 31), SOURCES[doc_id % 20])
    for doc_id in range(2000)
]


def normalized_entropy(weights):
    return -(weights @ np.log(weights)) / math.log(len(weights))


def compute_weights(spark, target_entropy, max_boost):
    raw_weights = SHARES ** solve_exponent(
        frame(spark, zip(SHARES), "share double"), target_entropy, max_boost
    )
    return raw_weights / raw_weights.sum()


def test_exponent_stops_at_target_entropy_or_max_boost(spark):
    assert normalized_entropy(compute_weights(spark, 0.9, 100)) == pytest.approx(
        0.9, abs=1e-6
    )
    assert max(compute_weights(spark, 0.9, 3) / SHARES) == pytest.approx(3, abs=1e-5)
    assert compute_weights(spark, 0.1, 100) == pytest.approx(SHARES)
    assert compute_weights(spark, 1, 100) == pytest.approx([0.25] * 4, abs=1e-6)


def test_each_source_fills_token_budget_with_full_epochs_and_permuted_blocks(spark):
    config = MixtureConfig(target_entropy=0.95, max_epochs=10, token_budget=30_000)
    mixed_df = mix_sources(frame(spark, DOCS, SCHEMA), config)
    by_source = defaultdict(list)
    for row in sorted(mixed_df.collect(), key=lambda row: row.position):
        by_source[row.source].append(row)

    assert normalized_entropy(
        np.array([samples[0].weight for samples in by_source.values()])
    ) == pytest.approx(0.95, abs=1e-6)
    for source, samples in by_source.items():
        assert (
            -1
            < samples[0].weight * 30_000 - sum(len(row.text.split()) for row in samples)
            < 36
        )
        sample_counts = Counter(row.doc_id for row in samples)
        assert (
            np.ptp(
                [
                    sample_counts[doc_id]
                    for doc_id, _, doc_source in DOCS
                    if doc_source == source
                ]
            )
            == 1
        )
        block_keys = [
            key for key, _ in groupby((row.epoch, row.block) for row in samples)
        ]
        assert len(block_keys) == len(set(block_keys)) and block_keys == sorted(
            block_keys, key=lambda key: key[0]
        )
        assert 0 < samples[0].position and samples[-1].position <= 1
    first_epoch, second_epoch = (
        [row.block for row in by_source[None] if row.epoch == epoch] for epoch in (0, 1)
    )
    assert sorted(first_epoch) == sorted(second_epoch) and first_epoch != second_epoch
    assert not any(
        node in get_physical_plan(mixed_df)
        for node in ("Python", "Arrow", "Exchange hashpartitioning")
    )
    repartitioned_df = frame(spark, DOCS[::-1], SCHEMA).repartition(5)
    assert collect_multiset(mix_rows(repartitioned_df, config)) == collect_multiset(
        mixed_df.select("doc_id", "text", "source")
    )


def test_samples_match_sequential_scan_of_permuted_blocks_up_to_budget(spark):
    docs_df = frame(spark, DOCS[:400], SCHEMA)
    config = MixtureConfig(target_entropy=0.95, max_epochs=10, token_budget=9000)
    samples = mix_sources(docs_df, config).collect()
    weights = {row.source: row.weight for row in samples}
    expected = []
    candidates = docs_df.selectExpr(
        "*",
        "xxhash64(0, doc_id, text) AS key",
        "count(*) OVER (PARTITION BY source) AS n",
    )
    block_order = expr(
        "xxhash64(0, coalesce('=' || source, ''), epoch, pmod(key, ceil(sqrt(n)))) >>> 12"
    )
    candidates = (
        candidates.withColumn("epoch", expr("explode(sequence(0, 9))"))
        .orderBy("epoch", block_order, "key")
        .collect()
    )
    for source, weight in weights.items():
        source_rows = [row for row in candidates if row.source == source]
        cumulative_tokens = accumulate(len(row.text.split()) for row in source_rows)
        expected += [
            (row.doc_id, row.epoch)
            for row, total in zip(source_rows, cumulative_tokens)
            if total <= round(9000 * weight)
        ]
    assert sorted((row.doc_id, row.epoch) for row in samples) == sorted(expected)


def test_max_epochs_caps_repeats_regardless_of_budget(spark):
    mixed_df = mix_rows(
        frame(spark, DOCS[:200], SCHEMA),
        MixtureConfig(max_epochs=3, token_budget=10**9),
    )
    assert collect_multiset(mixed_df) == Counter(DOCS[:200] * 3)


def test_preserves_edge_case_rows_when_no_rebalancing_is_needed(spark, as_if_large):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "no id", "a"),
        (3, generate_text(0, 100_000), ""),
        (4, "no source", None),
    ]
    rows += [(5, "said twice", "a")] * 2
    docs_df = with_conflicting_columns(
        frame(spark, [*rows, (6, " ", "silent")], SCHEMA)
    )
    mixed_df = mix_rows(docs_df, MixtureConfig(target_entropy=0))
    assert mixed_df.dtypes == docs_df.dtypes and collect_multiset(
        mixed_df
    ) == collect_multiset(with_conflicting_columns(frame(spark, rows, SCHEMA)))


def test_accepts_length_column_and_overwrites_conflicting_columns(spark):
    rows = [
        (doc_id, "word", "ab"[doc_id % 2], 1 + 2 * (doc_id % 2)) for doc_id in range(60)
    ] + [(60, "word", "a", None)]
    docs_df = with_conflicting_columns(frame(spark, rows, f"{SCHEMA}, n_tokens int"))
    mixed_df = mix_sources(
        docs_df, MixtureConfig(target_entropy=1, max_epochs=5), "n_tokens"
    )
    assert (
        len(set(mixed_df.columns)) == len(mixed_df.columns)
        and "odd.name" in mixed_df.columns
    )
    assert dict(mixed_df.groupBy("source").sum("n_tokens").collect()) == {
        "a": 60,
        "b": 60,
    }


def test_rejects_invalid_mixture_config():
    for options in {"target_entropy": 1.1}, {"max_epochs": 0}, {"token_budget": -1}:
        with pytest.raises(ValueError):
            MixtureConfig(**options)
