"""All addresses, numbers and tokens in this module are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from basinflow.llm.boosting import calibrate, fit_trees, score, score_sql
from basinflow.llm.logistic import sigmoid
from basinflow.llm.pii import detect_pii, fit_span_model, redact
from basinflow.llm.pii_examples import generate_example_sentences
from basinflow.llm.queries import personal_data
from tests.llm.support import frame, read_rows, with_conflicting_columns, write_corpus
from tests.support import get_physical_plan

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Sentences that share no wording with the training examples, mapped to their expected redacted output.
REDACTED = {
    "Write to jane.roe [at] example [dot] org today": "Write to [EMAIL] today",
    "reach me: max at example dot com.": "reach me: [EMAIL].",
    "Her office line, (415) 555-0132, is busy": "Her office line, [PHONE], is busy",
    "Try 415-555-0132 or 415-555-0188.": "Try [PHONE] or [PHONE].",
    "Téléphone : 01 99 00 12 34": "Téléphone : [PHONE]",
    "My mobile is 4155550132 these days": "My mobile is [PHONE] these days",
    "😀 paid with 4111 1111 1111 1112 yesterday": "😀 paid with [CARD] yesterday",
    "Her Visa, 4111111111111112, was refused": "Her Visa, [CARD], was refused",
    "4111111111111111 5500000000000004": "[CARD] [CARD]",
    "seen from 2001:db8::8a2e:370:7334 twice": "seen from [IP] twice",
    "blocked 192[.]0[.]2[.]44 at once": "blocked [IP] at once",
    "Bitte an DE89 3704 0044 0532 0130 00 überweisen": "Bitte an [IBAN] überweisen",
    "applicant 078-05-1120 was born here": "applicant [SSN] was born here",
    "a@b.co,10.0.0.1;+1 (415) 555-0132": "[EMAIL],[IP];[PHONE]",
    "\ufeffx a@b.co\ufeff y": "\ufeffx [EMAIL]\ufeff y",
}
NON_PII_TEXTS = [
    "Your order 4155550132 has shipped",
    "Record 9807915762804490 was merged",
    "Tracking code 9400111899223198 was issued",
    "The city had 12 345 678 people",
    "It opened on 2019-03-14 at 12:30:45, and closed on 01.02.2021",
    "The war of 1914-1918 ended",
    "pi is 3.141592653589793 or so",
    "Have a look at example.com sometime",
    "ISBN 978-3-16-148410-1",
    "It cost $4155550 in all",
    'digest = "9f86d081884c7659102afeaa0c55ad015a3bf4f1b2"',
    "std::vector and 1700000000 seconds",
]


def reference_spans(text):
    """Yield (kind, start, end) for each match, using a plain Python implementation of the PII rules."""
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_example_sentences(spark))


def detect_and_redact(spark, model, texts):
    detected_df = detect_pii(
        with_conflicting_columns(frame(spark, list(enumerate(texts)))), model
    )
    return sorted(
        detected_df.select("doc_id", "spans", redact().alias("redacted")).collect()
    )


def test_query_preserves_rule_spans_without_flagging_prose(spark, data_dir):
    result_df = personal_data(spark, data_dir)
    rows = result_df.collect()
    texts = dict(read_rows(data_dir, "documents", "doc_id", "text"))
    assert len(rows) == len(texts) and not re.search(
        "Python|Arrow|Exchange|RDD", get_physical_plan(result_df)
    )
    for row in rows:
        expected = list(reference_spans(texts[row.doc_id]))
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_PATTERNS
        ]
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        # The card rule misses adjacent card numbers because it matches them as one number that is too long.
        matches = re.finditer(r"\b[0-9]{16}\b", texts[row.doc_id])
        card_spans = {
            f"card:{match.start()}:{match.end()}"
            for match in matches
            if any(reference_spans(match[0]))
        }
        assert set(filter(None, row.spans.split(","))) == {
            *serialized_spans,
            *card_spans,
        }
    assert sum(row.n_added for row in rows) > 0
    assert (
        sum(row.n_selected for row in rows)
        >= 0.95 * sum(sum(row[1:5]) for row in rows)
        > 0
    )


def test_query_merges_model_and_rule_spans(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, "Call 415-555-0132, or write to a@b.co"), (2, None)]
    )
    rows = [
        (*row[:5], *row[6:])
        for row in sorted(personal_data(spark, corpus_dir).collect())
    ]
    assert rows == [
        (1, 1, 0, 0, 0, "email:31:37,phone:5:17", 2, 1),
        (2, 0, 0, 0, 0, "", 0, 0),
    ]


def test_rules_match_reference_patterns_on_random_text(spark, model):
    fragments = [
        *"0129 .-+()@_aé😀\n",
        "255",
        "256",
        "007",
        ".1",
        "x.y",
        "4111111111111111",
        "+49 30 ",
        "1.2.3",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000255.0.0.0",
        "4111111111111111 4111111111111111",
    ]
    seen_kinds = set()
    for text, row in zip(texts, detect_and_redact(spark, model, texts), strict=True):
        assert sorted(span[:3] for span in row.spans if span.by_rule) == sorted(
            reference_spans(text)
        ), text
        redacted_offsets = {
            offset for span in row.spans for offset in range(span.start, span.end)
        }
        assert re.sub(r"\[[A-Z]+]", "", row.redacted) == "".join(
            c for i, c in enumerate(text) if i not in redacted_offsets
        )
        seen_kinds |= {span.kind for span in row.spans if span.by_rule}
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_redacts_unseen_sentences_by_format_and_context(spark, model):
    expected = REDACTED | {text: text for text in NON_PII_TEXTS}
    assert (
        dict(
            zip(
                expected,
                (row.redacted for row in detect_and_redact(spark, model, expected)),
            )
        )
        == expected
    )


def test_held_out_recall_and_false_positive_rate(spark, model):
    examples_df = generate_example_sentences(spark, 4000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = detect_pii(examples_df, model).collect()
    true_positives = [
        tuple(row.truth[0]) in {span[:3] for span in row.spans}
        for row in rows
        if row.truth
    ]
    false_positives = [
        any(not span.by_rule for span in row.spans) for row in rows if not row.truth
    ]
    assert np.mean(true_positives) > 0.97 and np.mean(false_positives) < 0.02
    assert all(
        model.thresholds(0.2)[kind] < threshold
        for kind, threshold in model.thresholds(0.9).items()
    )


def test_custom_annotations_change_selected_spans(spark):
    rows = [
        (f"order {number}", [("phone", 6, 16)])
        for number in range(4155550100, 4155550160)
    ]
    rows += [(f"phone {number}", None) for number in range(4155550100, 4155550160)] + [
        (None, [])
    ]
    custom_model = fit_span_model(frame(spark, rows, ANNOTATED_SCHEMA))
    texts = ["order 2125550199", "phone 2125550199", "max at example dot com"]
    assert list(custom_model.calibration) == ["phone"]
    assert [row.redacted for row in detect_and_redact(spark, custom_model, texts)] == [
        "order [PHONE]",
        *texts[1:],
    ]


def test_falls_back_to_rules_without_training_examples(spark):
    untrained_model = fit_span_model(frame(spark, [], ANNOTATED_SCHEMA))
    assert (
        detect_and_redact(spark, untrained_model, ["a@b.co 415-555-0132"])[0].redacted
        == "[EMAIL] 415-555-0132"
    )
    assert detect_and_redact(spark, untrained_model, []) == []


def test_handles_null_empty_duplicate_and_very_long_texts(spark, model):
    pathological_texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "+1" + "." * 300_000,
    ]
    texts = [
        None,
        "",
        *pathological_texts,
        "a@b.co",
        "a@b.co",
        "x@y" + ".z" * 100_000,
        "é a@b.co" * 20_000,
    ]
    rows = detect_and_redact(spark, model, texts)
    assert [len(row.spans) for row in rows] == [0] * 6 + [1, 1, 1, 20_000]
    assert [row.redacted for row in rows] == [
        *texts[:6],
        *["[EMAIL]"] * 3,
        "é [EMAIL]" * 20_000,
    ]


def test_invalid_utf8_bytes_count_as_one_character_each(spark, model):
    # The text is deliberately corrupted for the test.
    docs_df = spark.range(1).selectExpr(
        "string(X'FFFE') || ' a@b.co' AS text", "'mine' AS spans", "0 AS value"
    )
    result_df = detect_pii(docs_df, model).select("spans.start", redact())
    assert tuple(result_df.first()) == ([3], "\ufffd\ufffd [EMAIL]")


def test_trees_learn_feature_interaction_and_sql_scores_match(spark):
    features = np.array([(a, b) for a in range(6) for b in range(5)])
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 2)
    trees = fit_trees(features, 20.0 * labels, np.full(len(features), 20.0))
    assert ((score(trees, features) > 0) == labels).all()
    features_df = frame(
        spark, list(enumerate(features.tolist())), "n int, x array<int>"
    )
    sql_scores = [
        value
        for _, value in sorted(
            features_df.select("n", expr(score_sql(trees, "x"))).collect()
        )
    ]
    np.testing.assert_allclose(sql_scores, score(trees, features))


def test_calibration_corrects_overconfident_scores():
    scores = np.linspace(-8, 8, 33)
    totals = np.full(33, 1000.0)
    assert calibrate(
        scores, totals * sigmoid(0.25 * scores - 1), totals
    ) == pytest.approx((0.25, -1), abs=0.01)
    assert calibrate(*np.empty((3, 0))) == (1, 0)
