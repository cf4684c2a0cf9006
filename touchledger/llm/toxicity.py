"""Sentence-level toxicity scoring, trained on document labels by multiple-instance learning.

A sentence's toxicity probability is a logistic function of its words and stems, rescaled so that a
sentence with no weighted features has probability 0. A leaky noisy-or combines the sentences: a
document is toxic if any sentence is, or with a small background probability. Clean text therefore
neither raises the score nor dilutes toxic content. Probabilities p are represented as hazards,
-log(1 - p), which are additive under a noisy-or.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.batches import byte_view, map_texts, chunk_ranges, run_starts
from touchledger.llm.rows import valid_utf8_or_empty
from touchledger.llm.sentences import SentenceBatch, iter_sentence_batches
from touchledger.workspace import stored

THRESHOLD = 0.3

# Intercept of the sentence-level logistic model, in log-odds.
_SENTENCE_BIAS = -5.0
# Minimum toxic document count, and minimum lift over the clean rate, for a candidate feature.
_LEAST_TOXIC_DOCUMENTS, _LEAST_LIFT = 2, 3
_STEPS, _LEARNING_RATE = 600, 0.1
_MAX_BATCH_BYTES = 1 << 20
_SCORE_SCHEMA = """struct<score: double,
    offending: array<struct<start: long, end: long, score: double, sentence: string>>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their positive weights, and the baseline document hazard."""

    features: np.ndarray
    weights: np.ndarray
    leak: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    max_bytes: int = 1 << 27,
    max_features: int = 20_000,
    penalty: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a sentence-level toxicity model on binary (0/1) document ``labels``.

    Training uses a sample of labelled documents, selected in id hash order and capped at
    ``max_documents`` documents and ``max_bytes`` of text. Texts are never truncated. Spark selects
    the ``max_features`` most discriminative features, and only their occurrences are collected to
    the driver. ``penalty`` is the L1 regularization strength.

    Null labels and ids are ignored, null text is treated as empty, and an id with conflicting
    labels is treated as toxic. Without toxic examples, the model scores every text near 0.
    """
    sample = _sample_labeled_documents(
        documents, labels, max_documents, max_bytes, id_col, text_col, label_col
    )
    n_toxic, n_clean = sample.select(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    features = _select_features(sample, n_toxic, n_clean, max_features)

    def extract_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, sentences in _iter_sentences(batches):
            sentence_idx, feature_idx = _match_features(sentences, features)
            doc_columns = {
                name: rows[name].take(sentences.text[sentence_idx])
                for name in ("bag", "toxic")
            }
            yield pa.record_batch(
                {
                    **doc_columns,
                    "start": sentences.start[sentence_idx],
                    "column": feature_idx,
                }
            )

    occurrences = sample.mapInArrow(
        extract_occurrences, "bag long, toxic boolean, start long, column long"
    )
    occurrences = occurrences.toArrow().sort_by(
        [(name, "ascending") for name in ("bag", "start", "column")]
    )
    weights, leak = _fit_noisy_or(occurrences, len(features), n_toxic, n_clean, penalty)
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, toxicity ``score`` (0 to 1) and ``offending`` sentences of each input row.

    ``offending`` lists the sentences whose own ``score`` is at least ``threshold``, with ``start``
    and exclusive ``end`` offsets in code points. Texts are scored in full, without a shuffle. Null
    and empty texts get the model's baseline score. Null ids and duplicate rows are preserved, extra
    columns are ignored, and empty input returns no rows.
    """
    scored = documents.select(
        id_col, _toxicity_column(model, threshold, text_col).alias("verdict")
    )
    return scored.select(id_col, "verdict.*")


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    return documents.where(
        _toxicity_column(model, threshold, text_col)["score"] < threshold
    )


def _sample_labeled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Return a deterministic sample of labelled texts, each identified by a ``bag`` hash."""
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"),
            (F.col(label_col).cast("int") == 1).alias("toxic"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"), F.xxhash64("id").alias("lot"))
        .orderBy("lot", "id")
        .limit(max_documents)
    )
    texts = documents.select(
        F.col(id_col).alias("id"), valid_utf8_or_empty(text_col).alias("text")
    )
    sample = stored(
        texts.join(F.broadcast(sampled_labels), "id")
        .selectExpr("xxhash64(id, text) AS bag", "lot", "toxic", "text")
        .distinct()
        .withColumn("bytes", F.octet_length("text"))
    )
    sizes = sorted(sample.groupBy("lot").sum("bytes").collect())
    totals = accumulate(size for _, size in sizes)
    cutoff = next(
        (id_hash for (id_hash, _), total in zip(sizes, totals) if total > max_bytes),
        None,
    )
    return sample if cutoff is None else sample.where(F.col("lot") < cutoff)


def _iter_sentences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, SentenceBatch]]:
    for batch in batches:
        for start, stop in chunk_ranges(byte_view(batch["text"])[1], _MAX_BATCH_BYTES):
            rows = batch[start:stop]
            for sentences in iter_sentence_batches(rows["text"].to_pylist()):
                yield rows, sentences


def _select_features(
    sample: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> np.ndarray:
    """Return the sorted hashes of the features most strongly associated with toxic documents."""

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sentences in _iter_sentences(batches):
            doc_idx = sentences.text[sentences.sentence]
            order = np.argsort(sentences.feature, kind="stable")
            distinct_idx = order[run_starts(sentences.feature[order], doc_idx[order])]
            features = sentences.feature[distinct_idx]
            labels = rows["toxic"].cast(pa.int64()).to_numpy()[doc_idx[distinct_idx]]
            feature_starts = run_starts(features)
            counts = {
                "toxic": np.add.reduceat(labels, feature_starts),
                "clean": np.add.reduceat(1 - labels, feature_starts),
            }
            yield pa.record_batch({"feature": features[feature_starts], **counts})

    top_features = (
        sample.mapInArrow(count_documents, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn(
            "lift", F.expr(f"toxic / {n_toxic + 1} * {n_clean + 1} / (clean + 0.5D)")
        )
        .where(f"toxic >= {_LEAST_TOXIC_DOCUMENTS} AND lift >= {_LEAST_LIFT}")
        .orderBy(F.expr("-toxic * ln(lift)"), "feature")
        .limit(limit)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _match_features(
    sentences: SentenceBatch, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and feature index of every occurrence of ``features``."""
    feature_idx = pc.index_in(sentences.feature, pa.array(features))
    is_match = feature_idx.is_valid().to_numpy(zero_copy_only=False)
    return sentences.sentence[is_match], feature_idx.drop_null().to_numpy().astype(
        np.int64
    )


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, _SENTENCE_BIAS + weight_sums) - np.logaddexp(
        0, _SENTENCE_BIAS
    )


def _fit_noisy_or(
    occurrences: pa.Table, n_features: int, n_toxic: int, n_clean: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights (using projected Adam) and the leak by penalized maximum likelihood.

    ``occurrences`` lists feature occurrences sorted by bag and sentence. Bags with no occurrences
    contribute only through the totals ``n_toxic`` and ``n_clean``.
    """
    bags = occurrences["bag"].to_numpy()
    feature_idx = occurrences["column"].to_numpy()
    starts = run_starts(bags, occurrences["start"].to_numpy())
    sentence_idx = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(bags)))
    bag_idx = np.unique(bags[starts], return_inverse=True)[1]
    is_toxic = occurrences["toxic"].to_numpy()[run_starts(bags)]

    weights, leak = np.full(n_features, 1.0), 0.01
    first_moment = np.zeros(n_features)
    second_moment = np.zeros(n_features)
    for step in range(_STEPS):
        weight_sums = np.bincount(sentence_idx, weights[feature_idx])
        bag_probs = -np.expm1(-leak - np.bincount(bag_idx, _hazard(weight_sums)))
        sentence_gradient = (1 - is_toxic / bag_probs)[bag_idx] / (
            1 + np.exp(-_SENTENCE_BIAS - weight_sums)
        )
        gradient = (
            np.bincount(feature_idx, sentence_gradient[sentence_idx], n_features)
            + penalty
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        step_size = _LEARNING_RATE * min(1, 2 - 2 * step / _STEPS)
        weights = np.maximum(
            weights - step_size * first_moment / (np.sqrt(second_moment) + 1), 0
        )
        # Update the leak from the smoothed fraction of documents with unexplained toxic labels.
        n_unexplained = (
            n_toxic - is_toxic.sum() + (-np.expm1(-leak) / bag_probs[is_toxic]).sum()
        )
        leak = -np.log1p(-(n_unexplained + 0.01) / (n_toxic + n_clean + 1))
    return weights, float(leak)


def _toxicity_column(model: ToxicityModel, threshold: float, text_col: str) -> Column:
    return map_texts(partial(_score_texts, model, threshold), _SCORE_SCHEMA, text_col)


def _score_texts(
    model: ToxicityModel, threshold: float, texts: list[str]
) -> Iterable[tuple]:
    doc_hazards = np.full(len(texts), model.leak)
    offending: list[list[tuple]] = [[] for _ in texts]
    for sentences in iter_sentence_batches(texts):
        sentence_idx, feature_idx = _match_features(sentences, model.features)
        hazards = _hazard(
            np.bincount(sentence_idx, model.weights[feature_idx], len(sentences.text))
        )
        doc_hazards += np.bincount(sentences.text, hazards, len(texts))
        scores = -np.expm1(-hazards)
        for index in np.flatnonzero((scores >= threshold) & (scores > 0)):
            raw = texts[sentences.text[index]][
                sentences.start[index] : sentences.end[index]
            ]
            start = sentences.start[index] + len(raw) - len(raw.lstrip())
            stripped = raw.strip()
            offending[sentences.text[index]].append(
                (start, start + len(stripped), scores[index], stripped)
            )
    return zip(-np.expm1(-doc_hazards), offending)
