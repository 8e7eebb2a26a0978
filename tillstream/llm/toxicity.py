"""Toxicity scoring with multiple-instance learning: train on document labels and score individual sentences.

A sentence's score is a logistic function of its selected word and stem features, or 0 if it has none. A document
is non-toxic only if all its sentences are, so scores combine by noisy-OR, with a leak term for toxicity that no
feature explains. Fitting this to document labels teaches the model which sentences are toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.sql import aliased_columns
from tillstream.llm.batches import (
    flatten_list_array,
    to_list_array,
    map_batches,
    apply_slice_udf,
    record,
    checkpoint_to_storage,
    iter_slices,
)
from tillstream.llm.columns import sanitize_text, with_struct_fields
from tillstream.llm.letters import TokenizedTexts

# Features are the full word and its prefixes, which act as stems shared by inflected forms.
_STEM_LENGTHS = (None, 4, 5, 6)
# G-test critical value at p = 0.001.
_MIN_EVIDENCE = 10.8
# Thresholds for high-confidence features. These and the bias were chosen by cross-validation on training data.
_CERTAIN_EVIDENCE, _CERTAIN_PRECISION = 18, 0.7
# Require varied contexts: every word of a heavily duplicated toxic text looks toxic, but has the same neighbors.
_MIN_CONTEXTS = 6
# Intercept of the sentence logit. It is fixed because the weights can compensate for any other value.
_BIAS = -8.0
_PULL, _STEPS, _STEP_SIZE = 0.1, 300, 0.2
_SENTENCES_TYPE = "array<struct<start: long, end: long, score: double>>"


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    """Return feature hashes with one row per feature type and one column per word."""
    return np.stack(
        [
            words.hashes(stem_length) + np.uint64(stem_length or 0)
            for stem_length in _STEM_LENGTHS
        ]
    ).view(np.int64)


class _SentenceBags:
    """A slice of texts as bags of sentences, with (sentence, feature) indices for each occurrence of a known feature.

    A sentence ends at a newline, or at `.`, `!` or `?` followed by a space. Sentences without words are skipped.
    """

    def __init__(self, texts: pa.Array, known: np.ndarray):
        words = self.words = TokenizedTexts(texts)
        code_points = words.points
        is_terminator = (
            (code_points[:-1] == ord("."))
            | (code_points[:-1] == ord("!"))
            | (code_points[:-1] == ord("?"))
        )
        boundaries = (
            np.flatnonzero(
                (code_points[1:] == ord("\n"))
                | is_terminator & (code_points[1:] == ord(" "))
            )
            + 1
        )
        next_boundary = np.searchsorted(boundaries, words.starts)
        is_sentence_start = np.diff(next_boundary, prepend=-1) != 0
        first_words = np.flatnonzero(is_sentence_start)
        self.starts = words.starts[first_words]
        self.ends = boundaries[next_boundary[first_words]]
        self.offsets = np.searchsorted(first_words, words.offsets)

        features = _extract_features(words)
        # A bitmap of the low hash bits filters out nearly all words before the binary search.
        bitmap = np.zeros(1 << 20, bool)
        bitmap[known & 0xFFFFF] = True
        feature_types, word_indices = np.nonzero(bitmap[features & 0xFFFFF])
        feature_indices = np.searchsorted(known, features[feature_types, word_indices])
        is_match = (
            known.take(feature_indices, mode="clip")
            == features[feature_types, word_indices]
        )
        order = np.argsort(word_indices[is_match], kind="stable")
        self.sentences = (np.cumsum(is_sentence_start) - 1)[
            word_indices[is_match][order]
        ]
        self.features = feature_indices[is_match][order]

    def owners(self) -> np.ndarray:
        """Return the document index of each sentence."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model parameters. `features` are sorted hashes; `leak` is -log P(non-toxic) for a text with no words."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the total and toxic documents that contain each feature.

    `contexts` is a bitmask of the feature's hashed neighbor pairs, so duplicate texts set the same bits.
    """
    for batch in batches:
        for row_offset, texts in iter_slices(batch["text"]):
            words = TokenizedTexts(texts)
            occurrences = _extract_features(words)
            features, feature_indices = np.unique(occurrences, return_inverse=True)
            context_hashes = np.roll(occurrences[0], 1) + np.roll(occurrences[0], -1)
            contexts = np.zeros(len(features), np.int64)
            np.bitwise_or.at(
                contexts,
                feature_indices.ravel(),
                np.tile(1 << (context_hashes & 63), len(feature_indices)),
            )
            feature_indices, doc_indices = np.divmod(
                np.unique(feature_indices * len(texts) + words.owners()), len(texts)
            )
            labels = batch["toxic"].to_numpy()[row_offset + doc_indices]
            toxic_counts = np.bincount(
                feature_indices[labels == 1], minlength=len(features)
            )
            yield pa.record_batch(
                {
                    "feature": features,
                    "documents": np.bincount(feature_indices),
                    "toxic": toxic_counts,
                    "contexts": contexts,
                }
            )


def _select_features(sample: DataFrame, toxic_rate: float) -> DataFrame:
    """Return (feature, evidence, precision) for features that occur mostly in toxic documents and pass a G-test.

    In a large sample even common words are statistically significant, but none could carry weight under noisy-OR.
    """
    counts = map_batches(
        sample,
        _count_document_frequencies,
        "feature long, documents long, toxic long, contexts long",
    )
    counts = counts.groupBy("feature").agg(
        *aliased_columns(
            documents="sum(documents)",
            toxic="sum(toxic)",
            contexts="bit_count(bit_or(contexts))",
        )
    )
    non_toxic_term = f"(documents - toxic) * ln(greatest(documents - toxic, 1) / (documents * {1 - toxic_rate!r}D))"
    g_statistic = (
        f"2 * (toxic * ln(toxic / (documents * {toxic_rate!r}D)) + {non_toxic_term})"
    )
    return (
        counts.filter(
            f"toxic > documents * {max(toxic_rate, 0.5)!r}D AND contexts >= {_MIN_CONTEXTS}"
        )
        .select(
            "feature",
            *aliased_columns(evidence=g_statistic, precision="toxic / (documents + 1)"),
        )
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )


def _featurize(texts: pa.Array, known: np.ndarray) -> pa.Array:
    bags = _SentenceBags(texts, known)
    offsets = np.searchsorted(bags.sentences, bags.offsets)
    sentences = bags.sentences - np.repeat(bags.offsets[:-1], np.diff(offsets))
    sentences, features = (
        to_list_array(values.astype(np.int32), offsets)
        for values in (sentences, bags.features)
    )
    return record(sentences=sentences, features=features)


class _TrainingSet(NamedTuple):
    """Training arrays: a label per document, a document index per sentence, and a sentence and feature per occurrence."""

    toxic: np.ndarray
    owners: np.ndarray
    sentences: np.ndarray
    features: np.ndarray

    def gradient(self, weights: np.ndarray, leak: float) -> np.ndarray:
        """Return the gradient of the negative log-likelihood with respect to each weight, followed by log(leak)."""
        logits = _BIAS + np.bincount(
            self.sentences, weights[self.features], len(self.owners)
        )
        hazard = leak + np.bincount(
            self.owners, np.logaddexp(0, logits), len(self.toxic)
        )
        hazard_grad = np.where(self.toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        logit_grad = hazard_grad[self.owners] * _sigmoid(logits)
        return np.append(
            np.bincount(self.features, logit_grad[self.sentences], len(weights)),
            hazard_grad.sum() * leak,
        )


def _fit_model(
    bags: pa.Table, selected_features: pa.Table, toxic_rate: float
) -> ToxicityModel:
    """Maximize the label likelihood with Adam. Weights are non-negative, and most are L1-regularized toward 0.

    Insults tend to co-occur, so the labels can be explained without most of them. A high-confidence feature
    is therefore regularized toward the weight at which its score alone equals its precision.
    """
    known = selected_features["feature"].to_numpy()
    precision = selected_features["precision"].to_numpy()
    is_high_confidence = (
        selected_features["evidence"].to_numpy() >= _CERTAIN_EVIDENCE
    ) & (precision > _CERTAIN_PRECISION)
    prior_weights = is_high_confidence * (np.log(precision / (1 - precision)) - _BIAS)
    sentences, offsets = flatten_list_array(bags["sentences"].combine_chunks())
    features = bags["features"].combine_chunks().flatten().to_numpy()
    doc_indices = np.repeat(np.arange(len(bags)), np.diff(offsets))
    _, first_indices, sentences = np.unique(
        doc_indices << 32 | sentences.to_numpy(), return_index=True, return_inverse=True
    )
    training_set = _TrainingSet(
        bags["toxic"].to_numpy() == 1, doc_indices[first_indices], sentences, features
    )

    parameters = np.append(np.full(len(known), 2.0), np.log(toxic_rate / 4))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        gradient = training_set.gradient(parameters[:-1], np.exp(parameters[-1]))
        gradient[:-1] += _PULL * np.sign(parameters[:-1] - prior_weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= _STEP_SIZE * min(1, 3 * (1 - step / _STEPS)) * update
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    is_active = parameters[:-1] > 0.01
    return ToxicityModel(
        known[is_active],
        parameters[:-1][is_active],
        _BIAS,
        float(np.exp(parameters[-1])),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 40_000,
    max_occurrences: int = 2_000_000,
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on the full text of the documents labeled 0 or 1 in `labels` (doc_id, toxic).

    At most `max_documents` are sampled by id hash. Spark counts their features and selects all informative ones.
    Only occurrences of those are collected to the driver, for as many documents as fit within `max_occurrences`;
    the sample is halved while it has more selected features than that. Other labels and null ids are skipped,
    and a document with both labels is treated as toxic. Without labels, every text scores near 0.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = docs.select("doc_id", sanitize_text(text_col).alias("text"))
    sample = checkpoint_to_storage(
        texts.join(F.broadcast(sampled_labels), "doc_id").selectExpr(
            "xxhash64(doc_id) AS lot", "text", "toxic"
        )
    )
    for halvings in count():
        sample = sample.filter(f"pmod(lot, {1 << halvings}) = 0")
        doc_count, toxic_count = sample.agg(
            *aliased_columns(documents="count(*)", toxic="coalesce(sum(toxic), 0)")
        ).first()
        toxic_rate = (toxic_count + 0.01) / (doc_count + 1)
        features_df = checkpoint_to_storage(
            _select_features(sample.drop("lot"), toxic_rate)
        )
        if features_df.count() <= max_occurrences:
            break
    selected_features = features_df.toArrow().sort_by("feature")

    featurize = partial(_featurize, known=selected_features["feature"].to_numpy())
    bag = apply_slice_udf(
        featurize, "sentences array<int>, features array<int>", F.col("text")
    )
    bags = checkpoint_to_storage(
        sample.select("lot", "toxic", bag.alias("bag")).select("lot", "toxic", "bag.*")
    )
    sizes = (
        bags.groupBy("lot")
        .agg(*aliased_columns(occurrences="sum(size(features))"))
        .toArrow()
        .sort_by("lot")
    )
    over_limit_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["occurrences"].to_numpy()) > max_occurrences
    ]
    training_bags = (
        bags.filter(F.col("lot") < int(over_limit_hashes[0]))
        if len(over_limit_hashes)
        else bags
    )
    return _fit_model(
        training_bags.toArrow().sort_by("lot"), selected_features, toxic_rate
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and `toxic_sentences`, those scoring at least `threshold`.

    Each sentence is (start, end, score), with code point offsets and an exclusive end. A text that is null or has no
    model features is scored by the leak term alone, regardless of length. Existing columns with these names are replaced.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        bags = _SentenceBags(texts, model.features)
        doc_indices = bags.owners()
        logits = model.bias + np.bincount(
            bags.sentences, model.weights[bags.features], len(doc_indices)
        )
        logits = np.where(
            np.bincount(bags.sentences, minlength=len(doc_indices)) > 0, logits, -np.inf
        )
        hazard = model.leak + np.bincount(
            doc_indices, np.logaddexp(0, logits), len(texts)
        )
        scores = _sigmoid(logits)
        toxic_indices = np.flatnonzero(scores >= threshold)
        doc_starts = bags.words.origins[doc_indices[toxic_indices]]
        spans = record(
            start=bags.starts[toxic_indices] - doc_starts,
            end=bags.ends[toxic_indices] - doc_starts,
            score=scores[toxic_indices],
        )
        return record(
            score=-np.expm1(-hazard),
            toxic_sentences=to_list_array(
                spans, np.searchsorted(toxic_indices, bags.offsets)
            ),
        )

    predictions = apply_slice_udf(
        score_texts,
        f"score double, toxic_sentences {_SENTENCES_TYPE}",
        sanitize_text(text_col),
    )
    return with_struct_fields(docs, predictions, "score", "toxic_sentences")
