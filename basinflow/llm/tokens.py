"""Tokenization and token counting with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from basinflow.llm.text import to_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Standard byte-level BPE pre-tokenization pattern, which splits text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Approximate number of characters per tokenizer call. Its merge step is quadratic in word length.
_CHUNK_CHARACTERS = 10_000
# Matches a character that always ends a SPLIT_PATTERN word, regardless of context.
_WORD_END = regex.compile(r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|\S(?=\s)|\Z")


def count_tokens(text: Column | str, vocabulary: str | None = None) -> Column:
    """Count the tokens in a text, returning 0 if it is null or empty.

    `vocabulary` is the path to a tiktoken ranks file. It defaults to `DEFAULT_VOCABULARY` in the directory given by
    the TOKENIZER_DIR environment variable. The file is read once and serialized with the tasks. The count matches the
    tokenizer's exactly for texts and words of any length.
    """
    return _map_tokens(
        text, vocabulary, lambda chunks, _: sum(map(len, chunks)), pa.int64()
    )


def encode_tokens(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return the ids of the tokens counted by `count_tokens`, followed by an end-of-text id (the first unused id)."""

    def concat_with_eot(chunks: Iterator[list[int]], eot_id: int) -> np.ndarray:
        return np.fromiter(chain(chain.from_iterable(chunks), [eot_id]), np.int32)

    return _map_tokens(text, vocabulary, concat_with_eot, pa.list_(pa.int32()))


def _map_tokens(
    text: Column | str, vocabulary: str | None, func: Callable, result_type: pa.DataType
) -> Column:
    """Tokenize each text and apply `func` to its chunks of token ids and the vocabulary's first unused id."""
    vocab_bytes = Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_bytes.splitlines())
        }
        encoding = tiktoken.Encoding(
            "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for batch in batches:
            docs = (value.as_py().decode(errors="replace") for value in batch)
            yield pa.array(
                [func(_encode(doc, encoding, ranks), encoding.n_vocab) for doc in docs],
                result_type,
            )

    return arrow_udf(tokenize_batches, from_arrow_type(result_type))(to_utf8(text))


def _encode(
    text: str, encoding: tiktoken.Encoding, ranks: Mapping[bytes, int]
) -> Iterator[list[int]]:
    """Yield a text's token ids in chunks split at word boundaries."""
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, min(start + _CHUNK_CHARACTERS, len(text))).end()
        if end - start <= 2 * _CHUNK_CHARACTERS:
            yield encoding.encode_ordinary(text[start:end])
        else:
            yield from (
                _bpe_merge(word.encode(), ranks)
                for word in regex.findall(SPLIT_PATTERN, text[start:end])
            )
        start = end


def _bpe_merge(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one word in O(n log n) time. The lowest-ranked pair merges first, with ties going to the leftmost."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Indexed by each token's first byte: its end offset and the previous token's start. Other bytes have an end of 0.
    ends = array("q", range(1, size + 1))
    prev_starts = array("q", range(-1, size))

    def get_merge_key(start: int) -> int | None:
        """Pack the rank and offset of the pair at `start` into one heap key, or return None if it cannot merge."""
        rank = (
            ranks.get(word[start : ends[ends[start]]])
            if start >= 0 and 0 < ends[start] < size
            else None
        )
        return None if rank is None else rank * size + start

    heap = sorted(key for key in map(get_merge_key, range(size)) if key is not None)
    while heap:
        if get_merge_key(start := (min_key := heapq.heappop(heap)) % size) == min_key:
            middle = ends[start]
            ends[start], prev_starts[ends[middle]] = ends[middle], start
            ends[middle] = 0
            for key in get_merge_key(prev_starts[start]), get_merge_key(start):
                if key is not None:
                    heapq.heappush(heap, key)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
