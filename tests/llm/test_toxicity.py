import re
from collections import Counter

import numpy as np
import pytest

from basinflow.llm.logistic import CsrMatrix, fit_logistic
from basinflow.llm.tables import read_corpus_table
from basinflow.llm.toxicity import (
    _extract_features,
    drop_toxic,
    fit_classifier_chain,
    fit_links,
    score_categories,
)
from tests.llm.support import (
    collect_multiset,
    frame,
    generate_text,
    with_conflicting_columns,
)

# These insults and threats are made up for the test.
INSULT, THREAT = "blorgish zibbet", "quash yonder"
CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def chain(spark):
    category_flags = [
        (doc_id, int(doc_id % 5 == 0), int(doc_id % 7 == 0)) for doc_id in range(400)
    ]
    docs = [
        (
            doc_id,
            f"{INSULT * is_insult} {generate_text(doc_id, 5 + doc_id)} {THREAT * is_threat}",
        )
        for doc_id, is_insult, is_threat in category_flags
    ]
    labels = [
        (doc_id, is_insult, is_threat, is_insult | is_threat)
        for doc_id, is_insult, is_threat in category_flags
    ]
    docs += [(500, None), (501, ""), (None, INSULT), (502, INSULT), docs[0]]
    labels += [
        (500, 0, 0, 0),
        (501, 0, 0, 0),
        (None, 0, 0, 0),
        (502, None, 0, 0),
        (999, 1, 1, 1),
        labels[0],
    ]
    labels_df = frame(spark, labels, "doc_id long, insult int, threat int, toxic int")
    return fit_classifier_chain(
        with_conflicting_columns(frame(spark, docs)),
        with_conflicting_columns(labels_df),
        CATEGORIES,
    )


def sparse(matrix):
    rows, columns = np.nonzero(matrix)
    return CsrMatrix(
        matrix.shape[1],
        rows.searchsorted(range(len(matrix) + 1)),
        columns,
        1.0 * matrix[rows, columns],
    )


def test_logistic_regression_recovers_only_positive_weights():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.3
    targets = (
        rng.random(20_000) < 1 / (1 + np.exp(1.5 - features @ [2.0, 1.0, 0.0, -0.3]))
    ).astype(float)
    model = fit_logistic(
        sparse(features), np.ones((20_000, 1)), targets, np.ones(20_000, bool)
    )
    assert model.columns.tolist() == [0, 1]
    np.testing.assert_allclose(model.weights, [2, 1], atol=0.1)


def test_overfit_classifier_does_not_leak_labels_down_the_chain():
    random_labels = (np.random.default_rng(1).random(200) < 0.5).astype(float)
    labels = np.column_stack([random_labels, random_labels])
    folds = np.arange(200) % 5
    intercept = np.ones((200, 1))
    _, overfit_weights = fit_links(sparse(np.eye(200) * 5), intercept, labels, folds)
    _, predictive_weights = fit_links(
        sparse(random_labels[:, None]), intercept, labels, folds
    )
    assert overfit_weights[1, 1] < 0.5 and predictive_weights[1, 1] > 3


def test_detects_each_category_in_unseen_and_edge_case_rows(spark, chain):
    long_text = generate_text(900, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {INSULT} {INSULT}"),
        (5, f"{THREAT.upper()}, {generate_text(901, 50)}"),
    ]
    rows += [(None, f"{generate_text(902, 30)} {INSULT}; {THREAT}")] * 2
    docs_df = with_conflicting_columns(frame(spark, rows))
    scored_df = score_categories(
        docs_df.withColumn("toxic_probability", docs_df.text), chain
    )
    assert collect_multiset(
        scored_df.selectExpr(
            "doc_id", *(f"round({category}_probability)" for category in CATEGORIES)
        )
    ) == Counter(
        [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (3, 0, 0, 0),
            (4, 1, 0, 1),
            (5, 0, 1, 1),
            *[(None, 1, 1, 1)] * 2,
        ]
    )
    filtered_df = drop_toxic(docs_df, chain)
    assert filtered_df.dtypes == docs_df.dtypes and {
        row.doc_id for row in filtered_df.collect()
    } == {1, 2, 3}
    assert {row.doc_id for row in drop_toxic(docs_df, chain, ["threat"]).collect()} == {
        1,
        2,
        3,
        4,
    }


def test_probabilities_match_per_token_reference_implementation(spark, chain):
    texts = [
        "",
        f"{INSULT}, {INSULT}!! {generate_text(1, 40)}",
        f"{generate_text(2, 490)} {THREAT} ...",
    ]
    weights_by_feature = dict(zip(chain.features.keys.tolist(), chain.weights))
    expected = []
    for text in texts:
        tokens = re.findall(r"[^\W_]+|[^\w\s]+", text)
        counts = Counter(
            feature
            for token in tokens
            for feature in next(_extract_features([token.encode()]))[1].tolist()
        )
        inputs = [1, np.log1p(sum(map(str.isalnum, tokens)) / 100)]
        for category_index, dense_weights in enumerate(chain.dense_weights):
            sparse_logit = sum(
                np.log1p(counts[feature]) * weights[category_index]
                for feature, weights in weights_by_feature.items()
            )
            inputs.append(
                1
                / (
                    1
                    + np.exp(
                        -sparse_logit - np.dot(inputs, dense_weights[: len(inputs)])
                    )
                )
            )
        expected.append(inputs[2:])
    scored_rows = sorted(
        score_categories(frame(spark, enumerate(texts)), chain).collect()
    )
    np.testing.assert_allclose([row[2:] for row in scored_rows], expected, atol=1e-6)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 0)]])
def test_drops_no_rows_without_positive_examples(spark, labels):
    docs_df = frame(spark, [(1, None), (2, INSULT)])
    model = fit_classifier_chain(
        docs_df, frame(spark, labels, "doc_id long, toxic int"), ["toxic"]
    )
    assert drop_toxic(docs_df, model).count() == 2


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    docs_df, labels_df = (
        read_corpus_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr("*", "1 - quality AS spam")
    model = fit_classifier_chain(
        docs_df, labels_df.where("doc_id % 3 != 0"), ["spam", "toxic"]
    )
    held_out_df = score_categories(
        docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), model
    )
    predictions_df = held_out_df.selectExpr("toxic", "round(toxic_probability) AS flag")
    positive_rates = dict(predictions_df.groupBy("toxic").avg("flag").collect())
    assert positive_rates[1] >= 0.93 and positive_rates[0] <= 0.01
