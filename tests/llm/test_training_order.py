"""Tests that the order produced by source mixing is preserved in packed training sequences."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from basinflow.llm import queries
from basinflow.llm.mixing import MixtureConfig, mix_rows, mix_sources, restore_positions
from basinflow.llm.packing import (
    pack_best_fit,
    pack_documents,
    pack_sequences,
    training_costs,
)
from basinflow.llm.tables import read_corpus_table
from basinflow.llm.tokens import encode_tokens
from basinflow.storage import materialize
from tests.llm.support import (
    SCHEMAS,
    frame,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

COSTS = training_costs([16, 32, 64], overhead=2)
LENGTHS_SCHEMA = "doc_id long, n_tokens long, at double"
SKEWED_DOCS = [
    (
        doc_id,
        generate_text(doc_id, 60),
        "north",
        "web" if doc_id % 8 else "books" if doc_id % 16 else None,
    )
    for doc_id in range(320)
]


def earliest_by_sequence(pieces, sort_key):
    """Return the minimum `sort_key(piece)` for each sequence, ordered by sequence ID."""
    keys_by_sequence = defaultdict(list)
    for piece in pieces:
        keys_by_sequence[piece.sequence_id].append(sort_key(piece))
    return [
        min(keys_by_sequence[sequence_id]) for sequence_id in sorted(keys_by_sequence)
    ]


def test_ordered_shards_are_packed_independently(spark):
    rng = random.Random(1)
    rows = [(doc_id, rng.randint(1, 64), rng.random()) for doc_id in range(500)]
    pieces = pack_sequences(
        frame(spark, rows, LENGTHS_SCHEMA).repartition(5),
        COSTS,
        order="at",
        shard_pieces=60,
    ).collect()

    sorted_rows = sorted(rows, key=lambda row: row[2])
    expected = []
    for start in range(0, len(rows), 60):
        shard = sorted(
            sorted_rows[start : start + 60], key=lambda row: (-row[1], row[0])
        )
        docs_by_bin = defaultdict(set)
        for (doc_id, *_), bin_id in zip(
            shard, pack_best_fit([length for _, length, _ in shard], COSTS)[0]
        ):
            docs_by_bin[bin_id].add(doc_id)
        expected += sorted(
            docs_by_bin.values(),
            key=lambda doc_ids: min(rows[doc_id][2] for doc_id in doc_ids),
        )
    docs_by_sequence = defaultdict(set)
    for piece in pieces:
        docs_by_sequence[piece.sequence_id].add(piece.doc_id)
    assert [
        docs_by_sequence[sequence_id] for sequence_id in sorted(docs_by_sequence)
    ] == expected


def test_shards_with_ties_nulls_and_duplicates_are_bounded_and_independent_of_partitioning(
    spark, as_if_large
):
    rows = (
        [(doc_id, 10, 0.5) for doc_id in range(150)]
        + [(7, 10, 0.9)] * 40
        + [(None, 200, None), (900, 0, 0.1)]
    )
    lengths_df = frame(spark, rows, LENGTHS_SCHEMA).withColumns(
        {"sort_key": lit("x"), "turn": lit(1)}
    )
    pieces, repartitioned_pieces = (
        pack_sequences(
            lengths_df.repartition(n), COSTS, order="at", shard_pieces=25
        ).collect()
        for n in (1, 6)
    )
    assert Counter(pieces) == Counter(repartitioned_pieces)
    assert sum(piece.n_tokens for piece in pieces) == sum(
        length for _, length, _ in rows
    )
    assert (
        sorted(Counter(piece.sequence_id >> 32 for piece in pieces).values())
        == [19] + [25] * 7
    )
    assert {piece.sequence_id >> 32 for piece in pieces if piece.doc_id is None} == {0}


def test_pack_documents_orders_by_column_expression(spark):
    pieces = pack_documents(
        frame(spark, SKEWED_DOCS[:40], SCHEMAS["documents"]),
        COSTS,
        order=-col("doc_id"),
    ).collect()
    min_keys = earliest_by_sequence(pieces, lambda piece: -piece.doc_id)
    assert min_keys == sorted(min_keys) and len(set(min_keys)) > 10


@pytest.mark.parametrize("n_blocks", [1, 7, 4096])
def test_restores_positions_from_sampled_rows(spark, n_blocks):
    docs_df = frame(spark, SKEWED_DOCS, SCHEMAS["documents"])
    config = MixtureConfig(max_epochs=2.5, seed=3, n_blocks=n_blocks)
    samples = mix_sources(docs_df, config).collect()
    max_positions = {
        row.source: row.position
        for row in sorted(samples, key=lambda row: row.position)
    }
    expected = sorted(
        (row.doc_id, row.position / max_positions[row.source]) for row in samples
    )

    restored = sorted(
        restore_positions(
            mix_rows(docs_df, config).repartition(3), config, "doc_id"
        ).collect()
    )
    assert [doc_id for doc_id, _ in restored] == [doc_id for doc_id, _ in expected]
    assert [position for _, position in restored] == pytest.approx(
        [position for _, position in expected]
    )
    assert max(Counter(doc_id for doc_id, _ in restored).values()) == 3


def test_restore_positions_handles_edge_case_rows_and_requires_n_blocks(
    spark, as_if_large
):
    rows = [(None, None, None, None)] * 3 + [
        (1, "", "north", ""),
        (2, generate_text(2, 12_000), "north", "web"),
    ]
    sampled_df = with_conflicting_columns(
        frame(spark, rows, SCHEMAS["documents"])
    ).withColumn("position", lit("old"))
    restored = restore_positions(
        sampled_df, MixtureConfig(n_blocks=4), "doc_id", "position"
    ).collect()
    assert Counter(doc_id for doc_id, _ in restored) == {None: 3, 1: 1, 2: 1}
    assert all(0 < position <= 1 for _, position in restored)
    assert len({position for doc_id, position in restored if doc_id is None}) == 3
    with pytest.raises(ValueError, match="n_blocks"):
        restore_positions(sampled_df, MixtureConfig(), "doc_id")
    with pytest.raises(ValueError, match="n_blocks"):
        MixtureConfig(n_blocks=0)


def test_packing_stage_preserves_mixing_order(spark):
    docs_df = frame(
        spark,
        [
            (doc_id, generate_text(doc_id, 900), *rest)
            for doc_id, _, *rest in SKEWED_DOCS
        ],
        SCHEMAS["documents"],
    )
    mixed_df = materialize(corpus_pipeline.balance_sources(spark, docs_df, ""), "mixed")
    pieces = corpus_pipeline.pack(spark, mixed_df, "").collect()

    samples = sorted(
        mix_sources(docs_df, corpus_pipeline.MIXTURE).drop("text").collect(),
        key=lambda row: row.position,
    )
    max_positions = {row.source: row.position for row in samples}
    positions_by_doc = defaultdict(list)
    for row in samples:
        positions_by_doc[row.doc_id].append(
            round(row.position / max_positions[row.source], 12)
        )
    min_keys = earliest_by_sequence(
        pieces, lambda piece: positions_by_doc[piece.doc_id][piece["copy"] - 1]
    )
    assert min_keys == sorted(min_keys) and len(min_keys) > 20


def test_mixed_sequences_contain_tokens_of_every_sampled_row(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[*SKEWED_DOCS, (None, None, None, "books")]
    )
    sampled_df = mix_sources(read_corpus_table(spark, corpus_dir, "documents"))
    expected = Counter(
        (doc_id, tuple(token_ids))
        for doc_id, token_ids in sampled_df.select(
            "doc_id", encode_tokens("text")
        ).collect()
    )

    actual = Counter(
        (
            piece.doc_id,
            tuple(sequence.input_ids[piece.offset : piece.offset + piece.n_tokens]),
        )
        for sequence in queries.mixed_sequences(spark, corpus_dir).collect()
        for piece in sequence.pieces
    )
    assert actual == expected and max(actual.values()) == 2
