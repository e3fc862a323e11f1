"""NumPy text processing in small chunks, with long texts split into pieces, to limit memory use per task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from basinflow.functions.columns import as_column
from basinflow.llm.arrays import GOLDEN_RATIO_64, mix64

# Sized so that the arrays built from one chunk fit in the CPU cache.
CHUNK_BYTES = 2**17
CHUNK_TEXTS = 256


def to_utf8(text: Column | str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield chunks of whole texts in order, flushing each once it reaches `chunk_bytes` or `CHUNK_TEXTS` texts."""
    chunk, n_bytes = [], 0
    for text in texts:
        chunk.append(text.as_py())
        n_bytes += len(chunk[-1])
        if n_bytes >= chunk_bytes or len(chunk) == CHUNK_TEXTS:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def chunk_pieces(
    pieces: Iterable[tuple[object, bytes]],
) -> Iterator[tuple[list, list[bytes]]]:
    """Batch (tag, piece) pairs into parallel lists. Pieces from one chunk of short texts stay in the same batch."""
    tags, chunk, n_bytes = [], [], 0
    for tag, piece in pieces:
        tags.append(tag)
        chunk.append(piece)
        n_bytes += len(piece)
        if n_bytes >= 2 * CHUNK_BYTES:
            yield tags, chunk
            tags, chunk, n_bytes = [], [], 0
    if chunk:
        yield tags, chunk


def map_texts(
    text: Column | str, func: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply `func`, which returns one value per text, to chunks of UTF-8 texts. Null is treated as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([func(chunk) for chunk in chunk_texts(batch)])

    return arrow_udf(process_batches, result_type)(to_utf8(text))


class Characters:
    """The concatenated code points of several texts, each padded with one leading and `gap` trailing spaces."""

    def __init__(self, texts: Sequence[bytes], gap: int = 1) -> None:
        padded = [f" {text.decode(errors='replace')}{' ' * gap}" for text in texts]
        self.joined = "".join(padded)
        self.lengths = np.array([len(text) for text in padded])
        self.ends = np.cumsum(self.lengths)
        self._codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self._codes))

    def translate(self, encode_char: Callable[[str], int]) -> np.ndarray:
        """Map each character to an integer, calling `encode_char` once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, np.uint64)
        lookup[self._alphabet] = [
            encode_char(chr(code)) for code in self._alphabet.tolist()
        ]
        return lookup.take(self._codes)

    @property
    def powers(self) -> np.ndarray:
        """Successive powers of the polynomial hash's odd base, one per character position."""
        block_size = math.isqrt(len(self._codes)) + 1
        block = np.cumprod(np.full(block_size, GOLDEN_RATIO_64))
        return np.outer(
            np.cumprod(np.append(np.uint64(1), np.full(block_size, block[-1]))), block
        ).ravel()[: len(self._codes)]


def word_character(character: str) -> int:
    """Return the lowercase code point of an alphanumeric character, or 0 for any other character."""
    return ord(character.lower()[0]) if character.isalnum() else 0


class Tokens:
    """Runs of characters that `encode_char` maps to nonzero values. By default, these are words."""

    def __init__(
        self, characters: Characters, encode_char: Callable[[str], int] = word_character
    ) -> None:
        codes = characters.translate(encode_char)
        in_token = codes != 0
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.per_text = np.diff(
            np.searchsorted(self.starts, characters.ends), prepend=0
        )
        # A substring's polynomial hash is the difference of two prefix sums, divided by the power at its start.
        self._sums = np.cumsum(codes * characters.powers)
        self._before = self._sums[self.starts - 1]
        self._inverse_powers = characters.powers[::-1][self.starts] * np.uint64(
            pow(int(GOLDEN_RATIO_64), -len(codes), 2**64)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return mix64((self._sums[self.ends - 1] - self._before) * self._inverse_powers)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of tokens longer than `length` characters, and hashes of their prefixes of that length."""
        indices = np.flatnonzero(self.ends - self.starts > length)
        stem_sums = (
            self._sums[self.starts[indices] + length - 1] - self._before[indices]
        )
        return indices, mix64(stem_sums * self._inverse_powers[indices])
