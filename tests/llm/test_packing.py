import base64
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from basinflow.llm.packing import (
    pack_best_fit,
    fill_sequences,
    pack_documents,
    pack_sequences,
    training_costs,
)
from basinflow.llm.tokens import (
    DEFAULT_VOCABULARY,
    SPLIT_PATTERN,
    count_tokens,
    encode_tokens,
)
from tests.llm.support import (
    collect_multiset,
    frame,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, n_tokens long"
COSTS = {4: 6, 8: 9, 16: 20}


def validate_packing(pieces, costs):
    """Assert that sequences and documents have no gaps or overlaps, and return counts of (doc_id, length)."""
    sequence_spans = defaultdict(list)
    doc_spans = defaultdict(list)
    for piece in pieces:
        sequence_spans[piece.sequence_id, piece.capacity].append(
            (piece.offset, piece.n_tokens)
        )
        doc_spans[piece.doc_id, piece.copy].append((piece.token_start, piece.n_tokens))
    totals = []
    for spans in *sequence_spans.values(), *doc_spans.values():
        starts, lengths = zip(*sorted(spans))
        assert starts == (0, *accumulate(lengths[:-1]))
        totals.append(sum(lengths))
    assert len(sequence_spans) == len(
        {sequence_id for sequence_id, _ in sequence_spans}
    )
    assert all(
        capacity == min(size for size in costs if size >= load)
        for (_, capacity), load in zip(sequence_spans, totals)
    )
    assert all(
        len(spans) == -(-total // max(costs))
        for spans, total in zip(doc_spans.values(), totals[len(sequence_spans) :])
    )
    return Counter(
        (doc_id, total)
        for (doc_id, _), total in zip(doc_spans, totals[len(sequence_spans) :])
    )


def test_uses_best_fit_rather_than_first_fit():
    assert pack_best_fit([7, 4, 4, 2], {10: 1}) == (
        [0, 1, 1, 1],
        [0, 0, 4, 8],
        [10, 10],
    )


def test_new_bin_size_minimizes_estimated_cost_per_token():
    assert pack_best_fit([4, 4, 4, 4], COSTS)[2] == [8, 8]
    assert pack_best_fit([5, 5, 5], COSTS)[2] == [16]


def test_downsizes_underfilled_bins():
    assert pack_best_fit([6, 5, 5], {6: 6, 10: 9, 11: 100})[2] == [6, 10]
    assert pack_best_fit([9, 4, 3], {4: 6, 8: 9, 12: 20}) == (
        [0, 1, 0],
        [0, 0, 9],
        [12, 4],
    )


@settings(max_examples=200)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_bins_use_smallest_sufficient_capacity(lengths):
    lengths.sort(reverse=True)
    bin_ids, offsets, capacities = pack_best_fit(lengths, COSTS)
    loads = Counter()
    for length, bin_id, offset in zip(lengths, bin_ids, offsets, strict=True):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert capacities == [
        min(size for size in COSTS if size >= loads[bin_id])
        for bin_id in range(len(loads))
    ]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_matches_brute_force(lengths):
    lengths.sort(reverse=True)
    free_space, expected_bins = [], []
    for n_placed, length in enumerate(lengths):
        if not any(space >= length for space in free_space):
            filler_tokens = {
                size: sum(n for n in lengths if n <= size % length)
                for size in COSTS
                if size >= length
            }
            estimated_loads = {
                size: min(
                    size,
                    size // length * length + filler_tokens[size],
                    sum(lengths[n_placed:]),
                )
                for size in filler_tokens
            }
            free_space.append(
                min(
                    estimated_loads,
                    key=lambda size: COSTS[size] / estimated_loads[size],
                )
            )
        expected_bins.append(
            min(
                (space, bin_id)
                for bin_id, space in enumerate(free_space)
                if space >= length
            )[1]
        )
        free_space[expected_bins[-1]] -= length
    assert pack_best_fit(lengths, COSTS)[0] == expected_bins


def test_sharded_packing_is_efficient_and_independent_of_partitioning(spark):
    rows = (
        list(
            enumerate(
                np.random.default_rng(0).lognormal(6.3, 1.1, 4000).astype(int).tolist()
            )
        )
        + [(7, 300)] * 2000
    )
    packed_df = pack_sequences(frame(spark, rows, SCHEMA), shard_pieces=1000)
    pieces = packed_df.collect()
    capacities = {piece.sequence_id: piece.capacity for piece in pieces}
    assert validate_packing(pieces, training_costs()) == Counter(rows)
    assert (
        sum(length for _, length in rows) / sum(capacities.values()) > 0.97
        and len(set(capacities.values())) > 2
    )
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 1100
    assert collect_multiset(
        pack_sequences(
            frame(spark, rows[::-1], SCHEMA).repartition(3), shard_pieces=1000
        )
    ) == collect_multiset(packed_df)


def test_packing_handles_edge_case_rows(spark):
    rows = [(None, 3), (None, 3), (1, 5), (1, 9), (2, 16), (3, 32), (4, 10_001)]
    docs_df = with_conflicting_columns(
        frame(spark, [*rows, (5, None), (6, 0), (7, -2)], SCHEMA)
    )
    assert validate_packing(pack_sequences(docs_df, COSTS).collect(), COSTS) == Counter(
        rows
    )


@pytest.fixture(scope="module")
def encoding():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_filled_sequences_decode_to_original_texts(spark, encoding):
    rows = [
        (doc_id, generate_text(doc_id, 3 * doc_id, "south")) for doc_id in range(40)
    ] + [(50, generate_text(50, 9000)), (51, None)]
    rows += [(None, "漢字 😀"), rows[1], rows[1], (1, "another text")]
    costs = training_costs([64, 256])
    pieces_by_doc = defaultdict(dict)
    for sequence_id, token_ids, pieces in fill_sequences(
        with_conflicting_columns(frame(spark, rows)), costs, padding=-1
    ).collect():
        assert len(token_ids) in costs and set(
            token_ids[sum(piece.n_tokens for piece in pieces) :]
        ) <= {-1}
        for offset, doc_id, start, n_tokens in pieces:
            # Rows sharing doc_id 1 are one piece each, so their sequence and offset distinguish them.
            pieces_by_doc[doc_id, doc_id == 1 and (sequence_id, offset)][start] = (
                token_ids[offset : offset + n_tokens]
            )
    decoded = []
    for (doc_id, _), doc_pieces in pieces_by_doc.items():
        *tokens, last_token = (
            token for start in sorted(doc_pieces) for token in doc_pieces[start]
        )
        assert last_token == encoding.n_vocab
        decoded.append((doc_id, encoding.decode(tokens)))
    assert Counter(decoded) == Counter((doc_id, text or "") for doc_id, text in rows)
    assert fill_sequences(frame(spark, [])).collect() == []


def test_token_counts_match_tokenizer_and_packing_adds_eos_token(spark, encoding):
    texts = [
        None,
        "",
        "Hello, world!  ",
        "<|endoftext|> 漢字 😀",
        generate_text(0, 20_000, "south").replace("a ", "a \n\n  "),
    ]
    expected = Counter(
        (doc_id, len(encoding.encode_ordinary(text or "")) + 1)
        for doc_id, text in enumerate(texts)
    )
    packed_df = pack_documents(with_conflicting_columns(frame(spark, enumerate(texts))))
    assert validate_packing(packed_df.collect(), training_costs()) == expected
    (n_whitespace_tokens,) = (
        frame(spark, [(0, " " * 2_000_000)]).select(count_tokens("text")).first()
    )
    assert n_whitespace_tokens == 200 * len(encoding.encode_ordinary(" " * 10_000))


def test_token_ids_match_tokenizer_for_long_texts_without_spaces(spark, encoding):
    rng = random.Random(0)
    texts = [
        "information\n" * 10_000,
        "information" * 3000 + "'s 12",
        "=" * 25_000 + "'ll",
        " \n" * 15_000 + "x",
    ]
    texts += [
        "".join(rng.choices(alphabet, k=30_000))
        for alphabet in ("ACGT", "漢字語。", "0123456789", "'st \x1c\u00a0\n7²é-")
    ]
    actual = (
        frame(spark, enumerate(texts)).select("doc_id", encode_tokens("text")).collect()
    )
    assert [token_ids[:-1] for _, token_ids in sorted(actual)] == list(
        map(encoding.encode_ordinary, texts)
    )
