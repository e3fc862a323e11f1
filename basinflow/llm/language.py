"""Language identification by kernel ridge regression on a string kernel (Ionescu, Popescu and Cahill, 2014).

The kernel of two texts is the number of distinct character n-grams, n from 1 to 4, that both contain, over the
geometric mean of their own numbers. Nyström's method expresses the classifier through a few landmark texts. With P
the presence matrix of a batch and L that of the landmarks, the scores are (P L') A, which is computed as P (L' A).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number

from basinflow.llm.arrays import run_start_mask, run_ids, sorted_distinct
from basinflow.llm.sampling import balanced_sample, materialize_bounded_sample
from basinflow.llm.text import (
    CHUNK_BYTES,
    Characters,
    map_texts,
    chunk_pieces,
    chunk_texts,
    to_utf8,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# An n-gram is packed into the low bits of a long, and the number of its text above them. Letters beyond the
# alphabetic scripts, which end at U+1FFD, share their symbols with others.
_SYMBOL_BITS = 13
_GRAM_BITS = MAX_NGRAM_LENGTH * _SYMBOL_BITS
_PADDING, _BLANK = 0, 1
# The outputs of a text like those learned from add up to about 1. Less than this is taken as lack of evidence.
_FULL_SUPPORT = 0.5
_WORD = re.compile(r"\b\w+")
_FITTING_TASKS, _FITTING_CHUNK_BYTES = 8, 2**19


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages, the landmarks' sorted n-grams, and each n-gram's weight for each language."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """A struct of `lang_pred` and `score`, as `identify_languages` describes them."""
        return map_texts(text, self._predict, "lang_pred string, score double")

    def outputs(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's regression output for each language, and whether it has a letter."""
        presence, columns, norms = _build_presence_matrix(texts, self.grams)
        return (
            presence @ self.weights[columns] / np.maximum(norms, 1)[:, None],
            norms > 0,
        )

    def _predict(self, texts: list[bytes]) -> pa.Array:
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            outputs, has_letter = self.outputs(texts)
            names[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ][has_letter]
            support = outputs.clip(min=0)
            # Rounding hides the last bits, which depend on the other texts of the batch.
            scores = (
                support.max(axis=1) / np.maximum(support.sum(axis=1), _FULL_SUPPORT)
            ).round(4)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 8000,
    max_characters: int = 64_000_000,
    n_landmarks: int = 384,
    penalty: float = 0.01,
) -> LanguageModel:
    """Learn the languages of (`text`, `lang`), each against the rest. Rows without a language or letter are ignored.

    The fit sees at most `max_rows` distinct whole texts, shared equally among the languages, and takes no more once
    they hold `max_characters`. The languages supply `n_landmarks` of them in turn. Tasks compute the kernel between
    texts and landmarks, and return only the normal equations.
    """
    labelled = docs.select(col("text").cast("string"), col("lang").cast("string"))
    sample = balanced_sample(labelled, ["lang"], max_rows).where(
        col("text").rlike(r"\p{L}")
    )
    sample = materialize_bounded_sample(
        sample.repartition(_FITTING_TASKS), max_rows, max_characters
    )
    turn = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    turns = (
        sample.select(turn.alias("turn"), "draw", "lang")
        .toArrow()
        .sort_by("draw")
        .sort_by("turn")
    )
    languages = tuple(sorted(set(turns["lang"].to_pylist())))
    if not languages:
        return LanguageModel((), np.empty(0, np.uint64), np.empty((0, 0), np.float32))

    chosen = docs.sparkSession.createDataFrame(turns.select(["draw"])[:n_landmarks])
    landmarks = sample.join(broadcast(chosen), "draw", "semi")
    listed = landmarks.select(
        "draw", map_texts("text", _ngram_lists, "array<long>").alias("grams")
    )
    lists = listed.toArrow().sort_by("draw")["grams"].combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    grams, rows = np.unique(
        np.asarray(lists.flatten()).view(np.uint64), return_inverse=True
    )
    owners = run_ids(sizes)

    coefficients = (
        _solve_kernel_ridge(sample, languages, grams, rows, owners, penalty)
        / np.sqrt(sizes)[:, None]
    )
    weights = [
        np.bincount(rows, of_language[owners], len(grams))
        for of_language in coefficients.T
    ]
    return LanguageModel(languages, grams, np.stack(weights, axis=1).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` to rows with a `text`, in place of any columns of those names.

    `score`, from 0 to 1, is the winning language's share of all positive outputs, lowered where these are all small,
    as for a text that is mostly in an unseen script. It is 0 for a text that has nothing in common with the landmarks,
    and ties go to the first language by name. A text that is null or has no letter, and any text if the model has
    learned nothing, gets `und` and 0. Long texts count whole, repeated rows each get their result, no other column is
    read, and no rows give no rows.
    """
    prediction = model.predict("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """The rows, unchanged, that `identify_languages` puts in one of `languages` with `min_score` at least.

    By default every learned language is wanted. A model that has learned none rejects only texts without a letter.
    """
    if not model.languages:
        return docs.where(col("text").cast("string").rlike(r"\p{L}"))
    prediction = model.predict("text")
    wanted = list(model.languages if languages is None else languages)
    return docs.where(
        prediction["lang_pred"].isin(wanted) & (prediction["score"] >= min_score)
    )


def _solve_kernel_ridge(
    sample: DataFrame,
    languages: Sequence[str],
    grams: np.ndarray,
    rows: np.ndarray,
    owners: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Solve (K'K + penalty * M) A = K'Y, with K the kernel of texts and landmarks and M that of the landmarks.

    Landmark `owners[i]` contains `grams[rows[i]]`.
    """
    norms = np.sqrt(np.bincount(owners))
    n_landmarks = len(norms)
    packed = np.zeros((len(grams), -(-n_landmarks // 8)), np.uint8)
    np.bitwise_or.at(packed, (rows, owners // 8), (128 >> owners % 8).astype(np.uint8))

    def contained(some: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(packed[some], axis=1, count=n_landmarks).astype(np.float32)

    def sum_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equations = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            chunks = (
                _build_presence_matrix(texts, grams)
                for texts in chunk_texts(batch["text"], _FITTING_CHUNK_BYTES)
            )
            kernel = np.vstack(
                [
                    shown @ contained(used) / own.clip(min=1)[:, None]
                    for shown, used, own in chunks
                ]
            )
            kernel /= norms
            targets = np.array(batch["lang"].to_pylist(), object)[:, None] == np.array(
                languages, object
            )
            equations += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"equations": [equations.tobytes()]})

    parts = sample.select(to_utf8("text").alias("text"), "lang").coalesce(
        _FITTING_TASKS
    )
    sums = parts.mapInArrow(sum_equations, "equations binary").collect()
    equations = sum(np.frombuffer(part.equations) for part in sums).reshape(
        n_landmarks, -1
    )
    slabs = (
        contained(slice(first, first + 4096)) for first in range(0, len(grams), 4096)
    )
    among_landmarks = sum(slab.T @ slab for slab in slabs) / np.outer(norms, norms)
    return np.linalg.lstsq(
        equations[:, :n_landmarks] + penalty * among_landmarks,
        equations[:, n_landmarks:],
    )[0]


def _encode_character(character: str) -> int:
    return (
        2 + ord(character.lower()[0]) % (2**_SYMBOL_BITS - 2)
        if character.isalpha()
        else _BLANK
    )


def _stretches(text: bytes) -> Iterator[bytes]:
    """Parts that each share a word with the next. No n-gram touches three words, so they have just the text's own."""
    decoded, start = text.decode(errors="replace"), 0
    while shared := next(
        (
            word
            for word in _WORD.finditer(decoded, start + CHUNK_BYTES)
            if word[0].isalpha()
        ),
        None,
    ):
        yield decoded[start : shared.end()].encode()
        start = shared.start()
    yield decoded[start:].encode() if start else text


def _longest_ngrams(numbers: list[int], texts: list[bytes]) -> np.ndarray:
    """The sorted, distinct keys of a text's number and one of its longest n-grams, which are padded at its end."""
    characters = Characters(texts, gap=MAX_NGRAM_LENGTH)
    symbols = characters.translate(_encode_character)
    for back in range(1, MAX_NGRAM_LENGTH):
        symbols[characters.ends - back] = _PADDING
    symbols = symbols.compress((symbols != _BLANK) | run_start_mask(symbols))
    ends = (
        np.flatnonzero(symbols == _PADDING)[
            MAX_NGRAM_LENGTH - 2 :: MAX_NGRAM_LENGTH - 1
        ]
        + 1
    )
    keys = np.array(numbers, np.uint64).repeat(np.diff(ends, prepend=0))[
        : 1 - MAX_NGRAM_LENGTH
    ]
    for skip in range(MAX_NGRAM_LENGTH):
        keys <<= _SYMBOL_BITS
        keys |= symbols[skip : skip + len(keys)]
    keys[symbols[: len(keys)] == _PADDING] = _PADDING
    return sorted_distinct(keys)


def _extract_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number once for every distinct n-gram in it, and those n-grams.

    Texts are in lower case, with one blank at each end and for every run of anything but letters. Only the longest
    n-grams need sorting, as the shorter ones are their beginnings.
    """
    chunks = chunk_pieces(
        (number, stretch)
        for number, text in enumerate(texts)
        for stretch in _stretches(text)
    )
    keys = reduce(
        lambda known, more: sorted_distinct(np.append(known, more)),
        starmap(_longest_ngrams, chunks),
    )
    found = []
    for dropped in range(0, _GRAM_BITS, _SYMBOL_BITS):
        alone = dropped == _GRAM_BITS - _SYMBOL_BITS
        found.append(
            keys.compress(
                keys & (2**_SYMBOL_BITS - 1) > (_BLANK if alone else _PADDING)
            )
            << dropped
        )
        keys >>= _SYMBOL_BITS
        keys = keys.compress(run_start_mask(keys))
    keys = np.concatenate(found)
    return (keys >> _GRAM_BITS).view(np.int64), keys & (2**_GRAM_BITS - 1)


def _ngram_lists(texts: list[bytes]) -> pa.Array:
    owners, grams = _extract_ngrams(texts)
    return pa.array(
        [grams[owners == text].view(np.int64) for text in range(len(texts))],
        pa.list_(pa.int64()),
    )


def _build_presence_matrix(
    texts: list[bytes], known: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 0/1 matrix of the texts by the known n-grams that they use, the places of those, and the texts' norms."""
    owners, grams = _extract_ngrams(texts)
    norms = np.sqrt(np.bincount(owners, minlength=len(texts)))
    keys = np.sort(grams << (64 - _GRAM_BITS) | owners.view(np.uint64))
    grams = keys >> (64 - _GRAM_BITS)
    owners = (keys & (2 ** (64 - _GRAM_BITS) - 1)).view(np.int64)
    firsts = np.flatnonzero(run_start_mask(grams))
    places = np.searchsorted(known, grams[firsts]).clip(max=len(known) - 1)
    is_known = known[places] == grams[firsts]
    # Unknown n-grams go to an extra first row.
    rows = np.repeat(np.cumsum(is_known) * is_known, np.diff(firsts, append=len(grams)))
    presence = np.zeros((is_known.sum() + 1, len(texts)), np.float32)
    presence.ravel()[rows * len(texts) + owners] = 1
    return presence[1:].T, places[is_known], norms
