"""Detect and redact personally identifiable information (PII) using candidate generation and gradient boosting.

Strict rules match PII that is identifiable from its format alone. High-recall patterns generate additional, possibly
overlapping candidates, which boosted trees score on format and context. Candidates are then selected by a threshold
calibrated per kind on held-out examples. The trees are compiled to SQL, so scanning a corpus is a single projection
with no Python UDFs and no shuffle.

Supported kinds are email and IP addresses, and card, phone, bank account (IBAN) and US social security numbers. Names
and street addresses are not detected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from basinflow.functions.columns import quoted
from basinflow.llm.boosting import (
    BoostingParams,
    SplitNode,
    calibrate,
    fit_trees,
    score,
    score_sql,
)
from basinflow.llm.pii_candidates import (
    FEATURES,
    KINDS,
    PROPOSALS,
    RULES,
    features,
    find_candidates,
)
from basinflow.llm.sql_arrays import let, prefix_scan

_RUNNING_MAX_SQL = "greatest({earlier}, {later})"


@dataclass(frozen=True)
class SpanModel:
    """Boosted `trees`, with a slope and intercept per trained kind that convert their score to log odds."""

    trees: Sequence[SplitNode | float]
    calibration: Mapping[str, tuple[float, float]]

    def thresholds(self, min_probability: float) -> dict[str, float]:
        """Return the raw score at which a candidate of each kind reaches `min_probability`."""
        log_odds = math.log(min_probability / (1 - min_probability))
        return {
            kind: (log_odds - intercept) / slope
            for kind, (slope, intercept) in self.calibration.items()
        }

    def probability(self, candidate: str) -> str:
        """Return SQL for the calibrated probability that a candidate is PII, or 0 for an unknown kind."""
        if not self.calibration:
            return "0D"
        when_clauses = (
            f"WHEN '{kind}' THEN {coeffs[0]!r}D * score + {coeffs[1]!r}D"
            for kind, coeffs in self.calibration.items()
        )
        log_odds = f"CASE {candidate}.kind {' '.join(when_clauses)} END"
        return let(
            f"coalesce(1 / (1 + exp(-{log_odds})), 0D)",
            x=features(candidate),
            score=score_sql(self.trees, "x"),
        )


def fit_span_model(
    labeled_docs: DataFrame,
    *,
    max_patterns: int = 50_000,
    held_out_share: float = 0.25,
    boosting: BoostingParams = BoostingParams(),
) -> SpanModel:
    """Fit a model on rows with a `text` and its labeled PII `spans` (`kind`, `start`, `end`).

    A candidate is positive if it exactly matches a labeled span. Spark aggregates candidate counts by feature vector,
    and a hash-based sample of at most `max_patterns` aggregates is collected for fitting. Texts are split by hash, so
    duplicates land in the same split: `held_out_share` of them are used for calibration and the rest for training.

    Null texts and null spans are treated as empty. A kind with no positive examples is never selected.
    """
    match_condition = (
        "span.kind = found.kind AND span.start = found.start AND span.end = found.end"
    )
    counts = (
        labeled_docs.selectExpr(f"{_sanitize_text('text')} AS text", "spans")
        .selectExpr("*", f"explode({find_candidates(PROPOSALS, 'text')}) AS found")
        .selectExpr(
            f"pmod(xxhash64(text), 1000) < {1000 * held_out_share} AS held_out",
            "found.kind",
            f"{features('found')} AS features",
            f"exists(spans, span -> {match_condition}) AS positive",
        )
        .groupBy("held_out", "kind", "features")
        .agg(count_if("positive").alias("positives"), count("*").alias("total"))
    )
    rows = (
        counts.orderBy(xxhash64("features"), "held_out").limit(max_patterns).collect()
    )
    feature_matrix = np.array([row.features for row in rows], np.intp).reshape(
        -1, len(FEATURES)
    )
    dtypes = {"held_out": bool, "kind": object, "positives": float, "total": float}
    held_out, kinds, positives, totals = (
        np.array([row[name] for row in rows], dtype) for name, dtype in dtypes.items()
    )

    trees = fit_trees(
        feature_matrix[~held_out], positives[~held_out], totals[~held_out], boosting
    )
    scores = score(trees, feature_matrix)
    calibration_masks = {
        kind: held_out & (kinds == kind)
        for kind in KINDS
        if positives[~held_out & (kinds == kind)].any()
    }
    calibration = {
        kind: calibrate(scores[mask], positives[mask], totals[mask])
        for kind, mask in calibration_masks.items()
    }
    return SpanModel(trees, calibration)


def detect_pii(
    docs: DataFrame, model: SpanModel, *, min_probability: float = 1 / 3
) -> DataFrame:
    """Add or replace a `spans` column with the PII found in `text`, sorted by start offset.

    Each span has `kind`, `start`, `end` (0-based code point offsets, end exclusive), `by_rule` and `probability`. All
    rule matches are kept, even if they overlap, and have a probability only if the model also selects them. A candidate
    is added if it reaches `min_probability` and is not contained in another span. Among candidates with identical
    offsets, the highest probability wins, with ties broken by kind name. The default threshold assumes a false
    negative costs twice as much as a false positive.

    Null or empty texts have no spans, and long texts are not truncated. Invalid UTF-8 bytes are treated as replacement
    characters. Duplicate rows are preserved, no other columns are read, and empty input produces empty output.
    """

    def to_sort_keys(candidates: str, probability: str) -> str:
        fields = f"each.start, -each.end AS minus_end, -{probability} AS minus_probability, each.kind"
        return f"transform({candidates}, each -> struct({fields}))"

    # Nulls sort first, so a rule match precedes any model candidate with the same offsets.
    rule_spans = to_sort_keys(find_candidates(RULES, "whole"), "double(NULL)")
    scored_candidates = to_sort_keys(
        find_candidates(PROPOSALS, "whole"), model.probability("each")
    )
    model_spans = f"filter({scored_candidates}, each -> -each.minus_probability >= {float(min_probability)!r}D)"
    keep_condition = "each.minus_probability IS NULL OR -each.minus_end > coalesce(get(reach, n - 1), 0)"
    # If a model span has the same offsets as a rule match, it sorts directly after that match.
    next_span = "get(ordered, n + 1)"
    duplicate_minus_probability = f"if({next_span}.start = each.start AND {next_span}.minus_end = each.minus_end, {next_span}.minus_probability, NULL)"
    span = f"""named_struct(
        'kind', each.kind, 'start', each.start, 'end', -each.minus_end, 'by_rule', each.minus_probability IS NULL,
        'probability', round(-coalesce(each.minus_probability, {duplicate_minus_probability}), 6))"""
    spans = let(
        f"filter(transform(ordered, (each, n) -> if({keep_condition}, {span}, NULL)), each -> each IS NOT NULL)",
        whole=_sanitize_text("text"),
        ordered=f"sort_array(concat({rule_spans}, {model_spans}))",
        reach=prefix_scan(
            "transform(ordered, each -> -each.minus_end)", _RUNNING_MAX_SQL
        ),
    )
    return docs.withColumn("spans", expr(spans))


def redact(text: str = "text", spans: str = "spans") -> Column:
    """Replace each span in the text with a tag such as `[EMAIL]`. Overlapping spans share the first span's tag.

    Texts without spans, including null texts, are returned unchanged.
    """

    # UTF-32 is fixed-width, so slicing does not have to scan the preceding text. Prepend a byte order mark for the
    # decoder to strip; otherwise it would strip one that is part of the text.
    def slice_text(start: str, end: str) -> str:
        return f"decode(X'0000FEFF' || substr(wide, 4 * {start} + 1, 4 * ({end} - {start})), 'UTF-32')"

    previous_end = "coalesce(get(reach, n - 1), 0)"
    tagged_segment = f"if(span.start < {previous_end}, '', {slice_text(previous_end, 'span.start')} || '[' || upper(span.kind) || ']')"
    trailing_text = slice_text("element_at(reach, -1)", "int(length(wide) / 4)")
    redacted = let(
        f"array_join(transform(given.spans, (span, n) -> {tagged_segment}), '') || {trailing_text}",
        given=f"struct({_sanitize_text(quoted(text))} AS text, {quoted(spans)} AS spans)",
        wide="encode(given.text, 'UTF-32')",
        reach=prefix_scan("given.spans.end", _RUNNING_MAX_SQL),
    )
    return expr(f"if(size({quoted(spans)}) > 0, {redacted}, {quoted(text)})")


def format_spans(spans: Column | str = "spans") -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted by `KINDS` order and then by start offset."""

    def to_sort_key(span: Column) -> Column:
        formatted = concat_ws(":", span.kind, span.start, span.end)
        return struct(
            array_position(lit(list(KINDS)), span.kind),
            span.start,
            span.end,
            formatted.alias("spelt"),
        )

    return array_join(sort_array(transform(spans, to_sort_key)).spelt, ",")


def _sanitize_text(text: str) -> str:
    return f"make_valid_utf8(coalesce(string({text}), ''))"
