"""Finding and masking personal data by weak supervision, with DataFrame functions only.

Patterns propose spans, and regex, gazetteer and context labelers vote on them (``pii_labelers``).
One pass over all documents counts the patterns of votes. From these counts, expectation-
maximisation estimates how reliable each labeler is, and its soft labels train a logistic span
classifier (``label_model``). A second pass applies that classifier as a column expression. Texts
are never shuffled.

Emails, IP addresses, card numbers and international phone numbers are the base kinds. A fixed rule
decides on their matches, which thereby show how reliable the labelers are. The classifier adds the
other kinds.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import let, prefix_scan
from touchledger.llm.label_model import (
    BACKGROUND_RATE,
    estimate_reliabilities,
    fit_classifier,
    log_odds,
)
from touchledger.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    SHAPE_FEATURES,
    PiiKind,
)
from touchledger.llm.rows import text_or_empty

_CONTEXT_CHARS = 40
# Spark locates a character by scanning from the start, so long texts are indexed by page.
_PAGE_CHARS = 4096


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span classifier with a bias per kind and a weight per labeler and shape feature.

    Also holds each labeler's estimated reliability.
    """

    biases: dict[str, float]
    weights: dict[str, float]
    reliabilities: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        bias = F.array(*[F.lit(self.biases[kind.name]) for kind in KINDS])[
            candidate["kind"]
        ]
        terms = [
            candidate["evidence"][index] * self.weights[name]
            for index, name in enumerate([*LABELERS, *SHAPE_FEATURES])
        ]
        return 1 / (1 + F.exp(-reduce(operator.add, terms, bias)))


def train_span_classifier(
    documents: DataFrame, text_col: str = "text"
) -> SpanClassifier:
    """Train a classifier on the labeler votes for all candidate spans, without deduplicating rows.

    Labeler votes and shape features are binary, so at most 2**12 counts per kind are collected.
    If there are no candidates, as with empty input, all labelers get equal weight.
    """
    patterns = sorted(
        documents.select(F.inline(_find_candidate_spans(text_or_empty(text_col))))
        .groupBy("kind", "evidence", "ruled")
        .count()
        .collect()
    )
    feature_names = [*LABELERS, *SHAPE_FEATURES]
    evidence = np.array([row.evidence for row in patterns], float).reshape(
        -1, len(feature_names)
    )
    rule_labels = np.array([row.ruled for row in patterns], float)
    counts = np.array([row["count"] for row in patterns], float)
    reliabilities, labels = estimate_reliabilities(
        evidence[:, : len(LABELERS)], rule_labels, counts
    )

    features = np.hstack([np.eye(len(KINDS))[[row.kind for row in patterns]], evidence])
    prior = log_odds(
        np.array(
            [
                *[BACKGROUND_RATE] * len(KINDS),
                *reliabilities,
                *[0.5] * len(SHAPE_FEATURES),
            ]
        )
    )
    coefficients = fit_classifier(
        features, labels, counts * np.isnan(rule_labels), prior
    ).tolist()
    return SpanClassifier(
        biases={kind.name: bias for kind, bias in zip(KINDS, coefficients)},
        weights=dict(zip(feature_names, coefficients[len(KINDS) :])),
        reliabilities=dict(zip(LABELERS, reliabilities.tolist())),
    )


def find_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and PII ``spans``: ``kind``, ``start``, ``end`` and ``probability``.

    Positions are zero-based code point offsets, with ``end`` exclusive. Spans are sorted by start,
    then by the order of ``KINDS``. All base-kind matches that pass their rule are included with
    probability 1 and may overlap each other. Any other span needs a probability above 0.5 and must
    not be contained in an earlier span.

    Null and empty texts have no spans. Null ids and duplicate rows are processed as usual, other
    columns are ignored, and empty input returns no rows.
    """
    return documents.select(
        id_col, _detect_spans(text_or_empty(text_col), classifier).alias("spans")
    )


def mask_personal_data(
    documents: DataFrame, classifier: SpanClassifier, text_col: str = "text"
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with ``[KIND]``, keeping all rows and columns.

    Overlapping spans are merged into one mask with the first span's kind. Null texts stay null.
    """
    text = F.col(text_col)

    def apply_masks(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(text)

    return documents.withColumn(
        text_col, let(_detect_spans(text_or_empty(text), classifier), apply_masks)
    )


def _find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans, each with its rule-based label (if any) and ``evidence``."""
    triggers = list(dict.fromkeys(kind.trigger for kind in KINDS))

    def find_candidates(trigger_flags: Column) -> Column:
        spans_by_kind = [
            F.when(
                trigger_flags[triggers.index(kind.trigger)],
                _find_candidates_of_kind(text, kind),
            )
            for kind in KINDS
        ]
        return F.flatten(
            F.filter(F.array(*spans_by_kind), lambda spans: spans.isNotNull())
        )

    return let(F.array(*map(text.rlike, triggers)), find_candidates)


def _find_candidates_of_kind(text: Column, kind: PiiKind) -> Column:
    def build_candidate(span: Column) -> Column:
        votes = [labeler(kind, span) for labeler in LABELERS.values()]
        shapes = [
            span[part].rlike(pattern).cast("int")
            for part, pattern in SHAPE_FEATURES.values()
        ]
        return F.struct(
            (span["end"] - F.length(span["value"])).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            span["end"].alias("end"),
            (
                kind.rule(span["value"]) if kind.rule else F.lit(None).cast("boolean")
            ).alias("ruled"),
            F.array(*votes, *shapes).alias("evidence"),
        )

    return F.transform(_extract_matches(text, kind.pattern), build_candidate)


def _extract_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``end`` offset and the context ``before`` and ``after`` it.

    Returns null if there are no matches. Spark does not report match offsets, so they are computed
    as a cumulative sum of match and gap lengths.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: F.struct(
                values[i].alias("value"),
                end.alias("end"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches_or_null(values: Column) -> Column:
        gaps = F.split(text, pattern)
        return F.when(
            F.size(values) > 0,
            let(gaps, lambda bound_gaps: locate_matches(values, bound_gaps)),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches_or_null)


def _detect_spans(text: Column, classifier: SpanClassifier) -> Column:
    def score_candidate(candidate: Column) -> Column:
        rule_score = candidate["ruled"].cast("double")
        probability = F.coalesce(rule_score, classifier.probability(candidate))
        return F.struct(
            F.array(*[F.lit(kind.name) for kind in KINDS])[candidate["kind"]].alias(
                "kind"
            ),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            probability.alias("probability"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        return _with_running_max_end(
            spans,
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span["kind"].isin(*BASE_KINDS)
                | (span["end"] > max_ends[i]),
            ),
        )

    spans = F.transform(F.sort_array(_find_candidate_spans(text)), score_candidate)
    return let(
        F.filter(spans, lambda span: span["probability"] > 0.5), drop_nested_spans
    )


def _with_running_max_end(spans: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an array whose element i is the maximum end offset of the first i spans."""
    return let(prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest), func)


def _mask_spans(text: Column, spans: Column) -> Column:
    def slice_text(pages: Column, start: Column, end: Column) -> Column:
        first_page, last_page = (
            F.floor(pos / _PAGE_CHARS).cast("int") for pos in (start, end)
        )
        page_text = F.array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return F.substring(page_text, start % _PAGE_CHARS + 1, end - start)

    def rebuild_text(pages: Column, max_ends: Column) -> Column:
        def build_masked_segment(span: Column, i: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prefix = slice_text(pages, max_ends[i], span["start"])
            return F.when(span["start"] >= max_ends[i], F.concat(prefix, mask))

        suffix = slice_text(pages, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), suffix
        )

    paged_text = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return let(
        paged_text,
        lambda pages: _with_running_max_end(
            spans, lambda max_ends: rebuild_text(pages, max_ends)
        ),
    )
