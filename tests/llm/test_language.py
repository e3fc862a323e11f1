import re
import zlib
from collections import Counter

import numpy as np
import pytest

from basinflow.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from basinflow.llm.queries import language_id
from tests.llm.support import (
    SYLLABLES,
    collect_multiset,
    frame,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_physical_plan

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_text(seed, 10 + seed, lang).title() + "!", lang)
    for lang in SYLLABLES
    for seed in range(12)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "north"),
        ("", "void"),
        ("12 + 3", "void"),
        ("text without a label", None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            frame(spark, EXAMPLES * 2 + invalid_rows, LABELLED_SCHEMA)
        ),
        penalty=0.01,
    )


def ngrams(text):
    padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return {
        padded[start : start + n]
        for n in (1, 2, 3, 4)
        for start in range(len(padded) - n + 1)
    } - {" "}


def kernel(texts, landmarks):
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(ngrams, landmarks)]
            for a in map(ngrams, texts)
        ]
    )


def test_matches_full_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    texts = [text for text, _ in EXAMPLES]
    targets = np.array(
        [[lang == name for name in model.languages] for _, lang in EXAMPLES], float
    )
    unseen = [
        "a",
        "Sk-la, ЖА\x00ko 7",
        generate_text(99, 400, "south"),
        generate_text(98, 5) + generate_text(97, 9, "east"),
    ]
    expected = kernel(unseen, texts) @ np.linalg.solve(
        kernel(texts, texts) + 0.01 * np.eye(len(texts)), targets
    )
    assert model.languages == ("east", "north", "south")
    np.testing.assert_allclose(
        model.outputs([text.encode() for text in unseen])[0], expected, atol=1e-4
    )


def test_handles_edge_case_rows(spark, model):
    digit_prefixed = "1234 " * 100_000 + generate_text(50, 30, "east")
    rows = [
        (1, None),
        (2, ""),
        (3, "42 ?!"),
        (4, "漢字"),
        (5, digit_prefixed),
        *[(None, generate_text(51, 20, "south"))] * 2,
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    predictions = identify_languages(docs, model)
    assert collect_multiset(
        predictions.selectExpr("doc_id", "lang_pred", "round(score)")
    ) == Counter(
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (4, "east", 0),
            (5, "east", 1),
            *[(None, "south", 1)] * 2,
        ]
    )
    assert get_physical_plan(predictions).count("run(") == 1

    filtered_df = filter_by_language(docs, model)
    assert filtered_df.dtypes == docs.dtypes and collect_multiset(
        filtered_df.select("doc_id", "score")
    ) == {(5, "mine"): 1, (None, "mine"): 2}
    assert collect_multiset(
        filter_by_language(docs, model, ["east"]).select("doc_id")
    ) == {(5,): 1}
    assert get_physical_plan(filtered_df).count("run(") == 1


def test_rejects_unseen_script_with_few_known_letters(spark):
    latin_model = fit_language_model(
        frame(spark, [row for row in EXAMPLES if row[1] != "east"], LABELLED_SCHEMA)
    )
    docs = frame(
        spark,
        [(seed, f"{generate_text(seed, 30, 'east')} vor") for seed in range(50)]
        + [(99, generate_text(99, 30))],
    )
    assert collect_multiset(filter_by_language(docs, latin_model).select("doc_id")) == {
        (99,): 1
    }


def test_model_retains_language_dominated_by_duplicates(spark):
    examples = [row for row in EXAMPLES if row[1] != "east"] + EXAMPLES[-5:]
    duplicates_df = spark.range(100_000).selectExpr(f"'{examples[-1][0]}'", "'east'")
    assert fit_language_model(
        frame(spark, examples, LABELLED_SCHEMA).union(duplicates_df)
    ).languages == ("east", "north", "south")


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = frame(spark, [("some words", None), ("123", None)], LABELLED_SCHEMA)
    empty_model = fit_language_model(docs)
    assert collect_multiset(
        identify_languages(docs, empty_model).select("lang_pred", "score")
    ) == {("und", 0): 2}
    assert collect_multiset(filter_by_language(docs, empty_model)) == {
        ("some words", None): 1
    }


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in range(30)]
    languages = ["east" if is_held_out else "north" for is_held_out in held_out]
    docs = [(i, generate_text(i, 9, lang), lang) for i, lang in enumerate(languages)]
    predictions = language_id(spark, write_corpus(tmp_path, documents=docs))
    assert collect_multiset(predictions.drop("score")) == Counter(
        (i, is_held_out, "north") for i, is_held_out in enumerate(held_out)
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    true_labels = dict(read_rows(data_dir, "documents", "doc_id", "lang"))
    predictions = language_id(spark, data_dir).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
