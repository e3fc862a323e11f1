"""Toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2009).

Each category has a logistic regression model over the log counts of a text's words, word stems and symbol sequences,
the text's length, and the probabilities of the preceding categories. Training uses out-of-fold probabilities, so later
classifiers do not rely on them more than their accuracy on unseen texts warrants.

Count weights are sparse and non-negative. In both training and prediction, long texts are processed in pieces and
their counts are summed. To keep benign content from diluting a single toxic passage, overlapping windows are also
scored as separate texts, and the maximum probability is used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, broadcast, col, pmod, xxhash64

from basinflow.functions.columns import quoted
from basinflow.llm.arrays import KeySet, as_matrix
from basinflow.llm.logistic import ElasticNetParams, CsrMatrix, fit_logistic, sigmoid
from basinflow.llm.sampling import (
    balanced_sample,
    materialize_bounded_sample,
    uniform_hash,
)
from basinflow.llm.text import CHUNK_BYTES, Characters, Tokens, map_texts, chunk_pieces

STEM_LENGTHS = (3, 5, 7)
THRESHOLD = 0.5
WINDOW_WORDS = 500

_FEATURE_BITS = 31
# Text length has a negligible effect below roughly this many words.
_SHORT_TEXT_WORDS = 100
# Matches a character after which a text can be split without breaking a word or symbol sequence.
_TOKEN_END = re.compile(r"\s|[^\W_](?=[\W_])")
_EXAMPLE_SCHEMA = "features array<int>, values array<float>, inputs array<double>"
_LINK_SCHEMA = "features array<int>, weights array<double>, dense_weights array<double>"


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain.

    Each row of `dense_weights` holds one classifier's intercept and its weights for text length and earlier
    predictions. Windows of `window_words` words overlap by half, so any passage of up to half that length is fully
    contained in one window.
    """

    categories: tuple[str, ...]
    features: KeySet
    weights: np.ndarray
    dense_weights: np.ndarray
    window_words: int = WINDOW_WORDS

    def predict(self, text: Column | str) -> Column:
        """Return a struct with each category's maximum probability across the full text and its windows."""
        return map_texts(
            text,
            self._predict,
            ", ".join(f"{quoted(name)} double" for name in self.categories),
        )

    def _predict(self, texts: list[bytes]) -> pa.Array:
        matches = []
        n_words = np.zeros(len(texts), np.int64)
        for text_ids, features, positions, n_new_words in _extract_features(texts):
            hits, feature_ids = self.features.find(features)
            n_words += n_new_words
            matches.append(
                [
                    text_ids[hits],
                    feature_ids,
                    positions[hits] + (n_words - n_new_words.cumsum())[text_ids[hits]],
                ]
            )
        text_ids, feature_ids, positions = np.hstack(matches)
        max_probs = self._probabilities(text_ids, feature_ids, n_words)
        is_long = n_words[text_ids] > self.window_words
        for shift in (0, self.window_words // 2):
            windows, rows = np.unique_inverse(
                (text_ids << 32 | (positions + shift) // self.window_words)[is_long]
            )
            lengths = np.full(len(windows), self.window_words)
            np.maximum.at(
                max_probs,
                windows >> 32,
                self._probabilities(rows, feature_ids[is_long], lengths),
            )
        return pa.StructArray.from_arrays(list(max_probs.T.round(6)), self.categories)

    def _probabilities(
        self, rows: np.ndarray, feature_ids: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Compute category probabilities from each occurrence's row and feature index, and each text's word count."""
        keys, counts = np.unique(rows << 32 | feature_ids, return_counts=True)
        sparse_logits = np.zeros((len(n_words), len(self.categories)))
        inputs = _dense_inputs(n_words)
        np.add.at(
            sparse_logits,
            keys >> 32,
            np.log1p(counts)[:, None] * self.weights[keys % 2**32],
        )
        for category_logits, dense_weights in zip(sparse_logits.T, self.dense_weights):
            inputs = np.column_stack(
                [
                    inputs,
                    sigmoid(
                        category_logits + inputs @ dense_weights[: inputs.shape[1]]
                    ),
                ]
            )
        return inputs[:, -len(self.categories) :]


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_rows: int = 8000,
    max_characters: int = 40_000_000,
    n_folds: int = 3,
    net: ElasticNetParams = ElasticNetParams(),
    window_words: int = WINDOW_WORDS,
) -> ClassifierChain:
    """Fit a classifier chain over `categories`, in the given order.

    `docs` has `doc_id` and `text`; `labels` has `doc_id` and a 0/1 column per category. At most `max_rows` labels are
    sampled, balanced across label combinations, and no more whole texts are added once they total `max_characters`.
    A single task fits that sample. Labels with a null or without a matching document are ignored. Rows with the same
    text and labels are deduplicated, and identical texts share a fold. A category with no positive examples gets a
    probability near 0.
    """
    if not categories or n_folds < 2:
        raise ValueError("A chain needs a category and two folds at least")
    label_cols = [f"label_{i}" for i in range(len(categories))]
    flags = [
        (col(quoted(category)).cast("int") != 0).alias(name)
        for category, name in zip(categories, label_cols)
    ]
    sampled_labels = balanced_sample(
        labels.select("doc_id", *flags).dropna(), label_cols, max_rows
    )
    sampled_labels = broadcast(sampled_labels.orderBy("draw").limit(max_rows))
    texts = (
        docs.select("doc_id", col("text").cast("string"))
        .join(sampled_labels, "doc_id")
        .select("text", *label_cols)
        .distinct()
    )
    train_df = (
        materialize_bounded_sample(
            texts.withColumn("draw", uniform_hash("text")), max_rows, max_characters
        )
        .select(
            "*", map_texts("text", _build_examples, _EXAMPLE_SCHEMA).alias("example")
        )
        .withColumn("fold", pmod(xxhash64("draw"), n_folds))
        .select(
            "fold",
            "example.*",
            array(*label_cols).cast("array<double>").alias("labels"),
        )
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            examples = batches[0] if len(batches) == 1 else pa.concat_batches(batches)
            row_offsets = np.append(0, np.cumsum(examples["values"].value_lengths()))
            entries = (
                np.asarray(examples[name].flatten()) for name in ("features", "values")
            )
            matrix, features = CsrMatrix.of_features(row_offsets, *entries)
            inputs = as_matrix(examples["inputs"])
            targets = as_matrix(examples["labels"])
            weights, dense_weights = fit_links(
                matrix, inputs, targets, np.asarray(examples["fold"]), net
            )
            nonzero = weights.any(axis=1)
            model_arrays = {
                "features": features[nonzero],
                "weights": weights[nonzero],
                "dense_weights": dense_weights,
            }
            yield pa.record_batch(
                {name: [values.ravel()] for name, values in model_arrays.items()}
            )

    n_categories = len(categories)
    unfitted = [], [], [[-np.inf] + [0.0] * n_categories] * n_categories
    features, weights, dense_weights = (
        train_df.coalesce(1).mapInArrow(fit, _LINK_SCHEMA).collect() or [unfitted]
    )[0]
    return ClassifierChain(
        tuple(categories),
        KeySet(np.array(features, np.uint64)),
        np.reshape(weights, (-1, n_categories)),
        np.reshape(dense_weights, (n_categories, -1)),
        window_words,
    )


def fit_links(
    matrix: CsrMatrix,
    inputs: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    net: ElasticNetParams = ElasticNetParams(),
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one chained classifier per column of `labels`, and return the feature weights and dense weights."""
    n_rows, n_categories = labels.shape
    weights = np.zeros((matrix.n_columns, n_categories))
    dense_weights = np.zeros((n_categories, inputs.shape[1] + n_categories - 1))
    for i, targets in enumerate(labels.T):
        model = fit_logistic(matrix, inputs, targets, np.ones(n_rows, bool), net)
        weights[model.columns, i], dense_weights[i, : inputs.shape[1]] = (
            model.weights,
            model.dense_weights,
        )
        if i + 1 < n_categories:
            out_of_fold_probs = np.zeros(n_rows)
            for fold in np.unique(folds):
                held_out = folds == fold
                out_of_fold_probs[held_out] = fit_logistic(
                    matrix, inputs, targets, ~held_out, net
                ).fitted[held_out]
            inputs = np.column_stack([inputs, out_of_fold_probs])
    return weights, dense_weights


def score_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score `text` and add a `{category}_probability` column per category, replacing any columns of the same name.

    Null and empty texts have no features and get the chain's base rates. Long texts are not truncated, and duplicate
    rows are each scored. No other column is read, and empty input produces empty output.
    """
    prediction = chain.predict("text")
    return docs.withColumns(
        {f"{name}_probability": prediction[name] for name in chain.categories}
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] = ("toxic",),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop rows that `score_categories` scores above `threshold` for any `reject` category. The rest are unchanged."""
    prediction = chain.predict("text")
    return docs.where(
        array_max(array(*(prediction[name] for name in reject))) <= threshold
    )


def _pieces(text: bytes) -> Iterator[bytes]:
    """Split a text at token boundaries, keeping its words and symbol sequences intact."""
    decoded = text.decode(errors="replace") if len(text) > CHUNK_BYTES else ""
    start = 0
    while boundary := _TOKEN_END.search(decoded, start + CHUNK_BYTES):
        yield decoded[start : boundary.end()].encode()
        start = boundary.end()
    yield decoded[start:].encode() if start else text


def _symbol_character(character: str) -> int:
    return 0 if character.isalnum() or character.isspace() else ord(character)


def _extract_features(
    texts: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Extract a hashed feature for every occurrence of a word, stem or symbol sequence, one chunk at a time.

    Yields each occurrence's text index, hash and word offset in the chunk, plus each text's word count in the chunk.
    """
    for piece_text_ids, pieces in chunk_pieces(
        (i, piece) for i, text in enumerate(texts) for piece in _pieces(text)
    ):
        characters = Characters(pieces)
        words, symbols = Tokens(characters), Tokens(characters, _symbol_character)
        text_ids = [
            np.repeat(piece_text_ids, tokens.per_text) for tokens in (words, symbols)
        ]
        hashes = [words.hashes(), symbols.hashes()]
        positions = [
            np.arange(len(words.starts)),
            words.starts.searchsorted(symbols.starts),
        ]
        for length in STEM_LENGTHS:
            word_indices, stem_hashes = words.stems(length)
            text_ids.append(text_ids[0][word_indices])
            hashes.append(~stem_hashes)
            positions.append(word_indices)
        features = np.concatenate(hashes) & (2**_FEATURE_BITS - 1)
        n_words = np.bincount(text_ids[0], None, len(texts))
        yield np.concatenate(text_ids), features, np.concatenate(positions), n_words


def _dense_inputs(n_words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(n_words)), np.log1p(n_words / _SHORT_TEXT_WORDS)]
    )


def _build_examples(texts: list[bytes]) -> pa.Array:
    keys = np.empty(0, np.int64)
    counts = np.empty(0)
    n_words = np.zeros(len(texts))
    for text_ids, features, _, n_new_words in _extract_features(texts):
        new_keys, new_counts = np.unique(
            text_ids << _FEATURE_BITS | features.view(np.int64), return_counts=True
        )
        keys, inverse = np.unique(np.append(keys, new_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, new_counts))
        n_words = n_words + n_new_words
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS).astype(
        np.int32
    )
    entries = [
        (keys & (2**_FEATURE_BITS - 1)).astype(np.int32),
        np.log1p(counts, dtype=np.float32),
    ]
    list_arrays = [pa.ListArray.from_arrays(offsets, values) for values in entries]
    inputs = pa.array(list(_dense_inputs(n_words)))
    return pa.StructArray.from_arrays(
        [*list_arrays, inputs], ["features", "values", "inputs"]
    )
