"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Features are hashed words, prefixes and suffixes. A text's score is the maximum over its passages,
so abuse is neither diluted in a long text nor accumulated from isolated words far apart. Training
also swaps identity terms in labeled sentences and penalizes any change in score, which prevents
biased labels from making the mere mention of a group look toxic.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    iter_slices,
    segment_sums,
)
from changewarden.llm.frames import apply_text_udf
from changewarden.llm.identity_terms import IDENTITY_TERMS, swap_identity_terms
from changewarden.llm.training import Adam, Sample, collect_stratified_sample
from changewarden.llm.words import LETTERS, Words, normalize_texts, short_hashes

# Bucket 0 is reserved for affixes longer than the word and always has zero weight.
_BUCKET_BITS = 22
_PREFIX_BYTES = np.arange(3, 9)
_SUFFIX_BYTES = np.arange(4, 9, 2)
# A passage is two adjacent segments of this many words.
_SEGMENT_WORDS = 128

# Training uses only features that are significantly more frequent in toxic texts.
_MOST_FEATURES, _LEAST_G_SCORE = 1 << 14, 10.0
_STEPS, _LEARNING_RATE, _SPARSITY = 300, 0.2, 0.5


def _hash_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of feature buckets per distinct word, and the row index of every word."""
    distinct_idx, inverse_idx = words.distinct()
    starts = words.starts[distinct_idx, None]
    lengths = words.lengths[distinct_idx, None]
    suffix_starts = starts + np.maximum(lengths - _SUFFIX_BYTES, 0)
    hashes = (
        words.hashes[distinct_idx, None],
        short_hashes(words.data, starts, _PREFIX_BYTES, 1 << 63)
        * (lengths >= _PREFIX_BYTES),
        short_hashes(words.data, suffix_starts, _SUFFIX_BYTES, 1 << 62)
        * (lengths >= _SUFFIX_BYTES),
    )
    return (np.hstack(hashes) >> 64 - _BUCKET_BITS).view(np.int64), inverse_idx


def _segment_offsets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offsets of each segment and the segment offsets of each text.

    Every text ends with an empty segment so that passages never cross text boundaries.
    """
    counts = -(-np.diff(words.bounds) // _SEGMENT_WORDS) + 1
    text_idx = segment_ids(lengths_to_offsets(counts))
    starts = np.minimum(
        words.bounds[text_idx] + concat_ranges(0, counts) * _SEGMENT_WORDS,
        words.bounds[text_idx + 1],
    )
    return np.append(starts, len(words)), lengths_to_offsets(counts)


def _passage_scores(segment_scores: np.ndarray) -> np.ndarray:
    """Return the score of the passage ending at each segment."""
    scores = segment_scores.copy()
    scores[1:] += segment_scores[:-1]
    return scores


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _iter_word_slices(texts: pa.Array) -> Iterator[tuple[slice, Words]]:
    return (
        (rows, Words(normalize_texts(texts[rows]), LETTERS))
        for rows in iter_slices(texts)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic model: active feature buckets, their weights and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        weights = np.zeros(1 << _BUCKET_BITS, np.float32)
        weights[self.buckets] = self.weights
        words = Words(normalize_texts(texts), LETTERS)
        features, inverse_idx = _hash_features(words)
        segment_offsets, text_offsets = _segment_offsets(words)
        segment_scores = segment_sums(
            weights[features].sum(axis=1, dtype=float)[inverse_idx], segment_offsets
        )
        return _sigmoid(
            self.bias
            + np.maximum.reduceat(_passage_scores(segment_scores), text_offsets[:-1])
        )


def _select_toxic_buckets(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Select the buckets most associated with toxicity by G-test, counting words once per text."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    totals = np.ones(2)
    for rows, words in _iter_word_slices(texts):
        features, inverse_idx = _hash_features(words)
        text_word_keys = np.sort(segment_ids(words.bounds) << 32 | inverse_idx)
        text_word_keys = text_word_keys[np.diff(text_word_keys, prepend=-1) != 0]
        for label in (0, 1):
            word_ids = (
                text_word_keys[is_toxic[rows][text_word_keys >> 32] == label]
                & (1 << 32) - 1
            )
            doc_freqs = np.bincount(word_ids, minlength=len(features)).astype(np.int32)
            np.add.at(
                counts[label], features.ravel(), doc_freqs.repeat(features.shape[1])
            )
            totals[label] += len(word_ids)
    buckets = np.flatnonzero(counts[1, 1:] > 1) + 1
    observed = counts[:, buckets]
    expected = np.outer(totals / totals.sum(), observed.sum(axis=0))
    g_scores = (
        2
        * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
        * (observed > expected)[1]
    )
    top_idx = np.argsort(-g_scores, kind="stable")[:_MOST_FEATURES]
    return buckets[top_idx[g_scores[top_idx] >= _LEAST_G_SCORE]]


class _Occurrences(NamedTuple):
    """A sparse segment-by-feature matrix in COO format, with the segment offsets of each text."""

    stretch: np.ndarray
    feature: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, buckets: np.ndarray) -> "_Occurrences":
        bucket_to_feature = np.full(1 << _BUCKET_BITS, -1, np.int32)
        bucket_to_feature[buckets] = np.arange(len(buckets))
        coords = [np.empty((2, 0), np.int64)]
        all_offsets = [0]
        for _, words in _iter_word_slices(texts):
            features, inverse_idx = _hash_features(words)
            segment_offsets, text_offsets = _segment_offsets(words)
            feature_ids = bucket_to_feature[features]
            matched_idx = np.flatnonzero((feature_ids >= 0).any(axis=1)[inverse_idx])
            row, column = np.nonzero(feature_ids[inverse_idx[matched_idx]] >= 0)
            segment_idx = (
                all_offsets[-1]
                + segment_offsets.searchsorted(matched_idx[row], side="right")
                - 1
            )
            coords.append(
                np.stack(
                    [segment_idx, feature_ids[inverse_idx[matched_idx[row]], column]]
                )
            )
            all_offsets.extend(all_offsets[-1] + text_offsets[1:])
        return cls(*np.hstack(coords), np.array(all_offsets))

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights in each segment."""
        return np.bincount(self.stretch, weights[self.feature], self.bounds[-1]).astype(
            float
        )

    def gradient(self, segment_grad: np.ndarray, n_features: int) -> np.ndarray:
        """Backpropagate a gradient from the segment scores to the feature weights."""
        return np.bincount(self.feature, segment_grad[self.stretch], n_features)


def _label_gradient(
    features: _Occurrences,
    parameters: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Compute the logistic loss gradient, distributed over each text's top passages by softmax."""
    weights = parameters[:-1]
    bias = parameters[-1]
    text_idx = segment_ids(features.bounds)
    passage_scores = _passage_scores(features.evidence(weights))
    max_scores = np.maximum.reduceat(passage_scores, features.bounds[:-1])
    error = (_sigmoid(bias + max_scores) - is_toxic) * sample_weights
    passage_grad = np.exp(4 * (passage_scores - max_scores[text_idx]))
    passage_grad *= (error / segment_sums(passage_grad, features.bounds))[text_idx]
    return np.append(
        features.gradient(_passage_scores(passage_grad[::-1])[::-1], len(weights)),
        error.sum(),
    )


def _counterfactual_gradient(
    pair: Sequence[_Occurrences], weights: np.ndarray
) -> np.ndarray:
    """Compute the gradient of half the squared logit difference under identity term swaps."""
    original, swapped = (
        segment_sums(side.evidence(weights), side.bounds) for side in pair
    )
    logit_diff = original - swapped
    original_grad, swapped_grad = (
        side.gradient(logit_diff[segment_ids(side.bounds)], len(weights))
        for side in pair
    )
    return original_grad - swapped_grad


def fit_toxicity_model(
    sample: Sample, fairness_weight: float, identity_terms: Sequence[Sequence[str]]
) -> ToxicityModel:
    """Fit non-negative weights by minimizing logistic loss plus logit pairing and L1 penalties."""
    is_toxic = np.array(sample.labels, bool)[sample.classes]
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.empty(0, int), np.empty(0), -np.inf)
    buckets = _select_toxic_buckets(sample.texts, is_toxic)
    features = _Occurrences.of(sample.texts, buckets)
    sentences = swap_identity_terms(
        sample.texts, identity_terms, np.random.default_rng(0)
    )
    pair = [_Occurrences.of(pa.array(side, pa.string()), buckets) for side in sentences]
    # Reweight the class-balanced sample so probabilities reflect the corpus class distribution.
    sample_weights = (sample.population / np.bincount(sample.classes))[sample.classes]
    sample_weights /= sample_weights.mean()

    parameters = np.append(np.zeros(len(buckets)), -3.0)
    weights = parameters[:-1]
    optimizer = Adam(parameters)
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _STEPS, endpoint=False):
        gradient = _label_gradient(features, parameters, is_toxic, sample_weights)
        gradient[:-1] += _SPARSITY + fairness_weight * _counterfactual_gradient(
            pair, weights
        )
        optimizer.step(gradient, learning_rate)
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(buckets[weights > 0], weights[weights > 0], parameters[-1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 32 << 20,
    fairness_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on at most ``sample_rows`` labeled documents and ``sample_bytes`` bytes of text.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). ``fairness_weight`` scales the penalty
    for a score change when a term is swapped for another from its group in ``identity_terms``.

    Rows with a null id, a null label, or null or empty text are skipped, and duplicate rows count
    once. If either class has no examples, every text scores 0. Other columns are ignored.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("boolean").alias("label"))
    sample = collect_stratified_sample(docs, labels, sample_rows, sample_bytes)
    return fit_toxicity_model(sample, fairness_weight, identity_terms)


def predict_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that a text is toxic.

    A null or empty text gets the bias-only score, which is the lowest possible. Long texts are not
    truncated, and identical texts get identical scores.
    """
    return apply_text_udf(text, "double", model.predict)
