"""Language identification using averaged hashed subword embeddings (Joulin et al., 2017).

A word is embedded as the mean of its byte n-gram embeddings, and a text as the mean of its words.
A linear softmax classifier predicts the language. The model is trained on a bounded sample; texts
are scored in full, without a shuffle.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    softmax,
    segment_sums,
)
from changewarden.llm.frames import apply_text_udf
from changewarden.llm.training import Sample, collect_stratified_sample
from changewarden.llm.words import LETTERS, Words, normalize_texts, short_hashes

UNDETERMINED = "und"

_NGRAM_BYTES = (2, 3, 5)
_SLICE_BYTES = 2 << 20
_FRAGMENTS_PER_STEP, _FRAGMENT_WORDS = 128, 24
_LEARNING_RATE = 1.0
_SPARE_SHARE = 0.2
_SPARE_FRAGMENTS = 4000
_SPARE_WORDS = 400


class _Subwords(NamedTuple):
    """Embedding bucket indices for the n-grams of a batch of words, with per-word offsets."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, word_idx: np.ndarray, num_buckets: int) -> "_Subwords":
        """Hash the n-grams of the selected words into buckets.

        N-grams start at a word's leading space and at each byte, and never extend past its
        trailing space.
        """
        lengths = words.lengths[word_idx]
        offsets = lengths_to_offsets(lengths + 1)
        padded = np.full(offsets[-1] + 9, ord(" "), np.uint8)
        text_bytes = np.frombuffer(words.data, np.uint8)
        padded[: offsets[-1]] = text_bytes[
            concat_ranges(words.starts[word_idx] - 1, lengths + 1)
        ]
        padded[offsets] = ord(" ")
        starts = np.arange(offsets[-1])[:, None]
        max_lengths = np.repeat(offsets[1:] + 1, lengths + 1)[:, None] - starts
        hashes = short_hashes(
            padded.tobytes(), starts, np.minimum(max_lengths, _NGRAM_BYTES), 0
        )
        bucket_ids = (hashes >> 32) * num_buckets >> 32
        return cls(bucket_ids.view(np.int64).ravel(), offsets * len(_NGRAM_BYTES))


def _segment_means(
    matrix: np.ndarray, columns: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Average the selected matrix columns within each segment, one row at a time."""
    totals = np.stack([segment_sums(row.take(columns), bounds) for row in matrix])
    return totals / np.maximum(np.diff(bounds), 1, dtype=np.float32)


def _sample_fragments(
    words: Words, count: int, max_words: int, rng
) -> tuple[np.ndarray, ...]:
    """Sample word spans of widely varying length; return text indices, word indices and offsets."""
    sizes = np.diff(words.bounds)
    text_idx = rng.choice(np.flatnonzero(sizes), count)
    lengths = np.minimum(
        (max_words ** rng.random(count)).round().astype(int), sizes[text_idx]
    )
    starts = words.bounds[text_idx] + rng.integers(sizes[text_idx] - lengths + 1)
    return text_idx, concat_ranges(starts, lengths), lengths_to_offsets(lengths)


@dataclass(frozen=True)
class LanguageModel:
    """Embeddings (dimension by bucket), softmax weights (language by dimension) and calibration.

    Logits are scaled by ``sharpness`` (inverse temperature), and halved for a text of ``doubt``
    words. A text whose highest logit is below ``least_evidence`` is treated as out of distribution.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    doubt: float = 1.0
    least_evidence: float = 0.0

    def _logits(self, words: Words, word_idx, bounds: np.ndarray) -> np.ndarray:
        """Compute logits for word sequences, embedding each distinct word only once."""
        unique_idx, inverse = words.distinct()
        subwords = _Subwords.of(words, unique_idx, self.embeddings.shape[1])

        def mean_pool(matrix: np.ndarray) -> np.ndarray:
            return _segment_means(
                _segment_means(matrix, *subwords), inverse[word_idx], bounds
            )

        # The model is linear, so pool in logit or embedding space, whichever has fewer dimensions.
        if len(self.weights) < len(self.embeddings):
            return mean_pool(np.einsum("ld,db->lb", self.weights, self.embeddings))
        return self.weights @ mean_pool(self.embeddings)

    def _probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return softmax(logits * self.sharpness * lengths / (lengths + self.doubt))

    def learn(self, words: Words, classes: np.ndarray, steps: int, rng) -> None:
        """Train on text fragments with SGD, decaying the learning rate linearly to zero."""
        for lr in np.linspace(
            _LEARNING_RATE, 0, steps, endpoint=False, dtype=np.float32
        ):
            text_idx, word_idx, bounds = _sample_fragments(
                words, _FRAGMENTS_PER_STEP, _FRAGMENT_WORDS, rng
            )
            subwords = _Subwords.of(words, word_idx, self.embeddings.shape[1])
            means = _segment_means(
                _segment_means(self.embeddings, *subwords),
                np.arange(len(word_idx)),
                bounds,
            )
            error = softmax(self.weights @ means)
            error[classes[text_idx], np.arange(len(text_idx))] -= 1
            fragment = segment_ids(bounds)
            ngram_counts = np.diff(subwords.bounds)
            scale = (lr / np.diff(bounds)[fragment] / ngram_counts).astype(np.float32)
            for row, update in zip(
                self.embeddings, (self.weights.T @ error)[:, fragment] * scale
            ):
                np.subtract.at(row, subwords.buckets, update.repeat(ngram_counts))
            self.weights[:] -= lr * error @ means.T / len(text_idx)

    def calibrated(self, words: Words, classes: np.ndarray, rng) -> "LanguageModel":
        """Return a copy with confidence scaling and the minimum logit fitted on held-out texts."""
        text_idx, word_idx, bounds = _sample_fragments(
            words, _SPARE_FRAGMENTS, _SPARE_WORDS, rng
        )
        logits = self._logits(words, word_idx, bounds)
        lengths = np.diff(bounds)

        def log_loss(model: LanguageModel) -> float:
            label_probs = model._probabilities(logits, lengths)[
                classes[text_idx], np.arange(len(text_idx))
            ]
            return -np.log(label_probs + 1e-3).mean()

        grid = product(np.geomspace(0.25, 8, 16), np.geomspace(0.25, 16, 7))
        best = min((replace(self, sharpness=s, doubt=d) for s, d in grid), key=log_loss)
        return replace(best, least_evidence=np.median(logits.max(axis=0)) / 8)

    def predict(
        self, texts: pa.Array, least_confidence: float
    ) -> tuple[np.ndarray, ...]:
        """Return each text's predicted language, its probability, and whether it is accepted."""
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            )
        words = Words(normalize_texts(texts), LETTERS)
        logits = self._logits(words, slice(None), words.bounds)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.where(
            has_letters, np.array(self.languages)[logits.argmax(axis=0)], UNDETERMINED
        )
        score = (
            self._probabilities(logits, np.diff(words.bounds)).max(axis=0) * has_letters
        )
        is_known = has_letters & (logits.max(axis=0) >= self.least_evidence)
        return labels, score, is_known & (score >= least_confidence)


def fit_language_model(
    sample: Sample, dimension: int, buckets: int, steps: int
) -> LanguageModel:
    """Train on 80% of a sample and calibrate on the held-out remainder."""
    rng = np.random.default_rng(0)
    shape = (len(sample.labels), dimension)
    weights = rng.normal(0, 4 / dimension**0.5, shape).astype(np.float32)
    weights -= weights.sum(axis=0) / max(len(weights), 1)
    model = LanguageModel(
        sample.labels, np.zeros((dimension, buckets), np.float32), weights
    )

    is_holdout = np.zeros(len(sample.texts), bool)
    for language in range(len(sample.labels)):
        indices = np.flatnonzero(sample.classes == language)
        is_holdout[indices[: int(len(indices) * _SPARE_SHARE)]] = True
    train, holdout = (
        Words(normalize_texts(sample.texts.filter(mask)), LETTERS)
        for mask in (~is_holdout, is_holdout)
    )
    if not len(train):
        return replace(model, languages=[])
    model.learn(train, sample.classes[~is_holdout], steps * len(sample.labels), rng)
    return (
        model.calibrated(holdout, sample.classes[is_holdout], rng)
        if len(holdout)
        else model
    )


def train_language_model(
    labelled: DataFrame,
    label: str = "lang",
    sample_rows: int = 20_000,
    sample_bytes: int = 8 << 20,
    dimension: int = 16,
    buckets: int = 1 << 17,
    steps_per_language: int = 60,
) -> LanguageModel:
    """Train on the ``text`` and label of at most ``sample_rows`` rows and ``sample_bytes`` bytes.

    Rows with a null ID, a null label, or null or empty text are skipped, and duplicate rows count
    once. If no training data remains, the model has no languages. Other columns are ignored.
    """
    labels = labelled.select("doc_id", F.col(label).cast("string").alias("label"))
    sample = collect_stratified_sample(labelled, labels, sample_rows, sample_bytes)
    return fit_language_model(sample, dimension, buckets, steps_per_language)


def predict_language(
    text: Column | str, model: LanguageModel, least_confidence: float = 0.4
) -> Column:
    """Return a struct of the predicted ``lang``, its calibrated ``score`` and an ``accepted`` flag.

    A text is rejected if it resembles no known language, or if the score is below
    ``least_confidence``, whose default accepts an even mix of two known languages. A text that is
    null, empty or has no letters is labelled ``und`` with score 0 and rejected, as is every text if
    the model has no languages. Long texts are not truncated, identical texts get identical results,
    and ties go to the language that sorts first.
    """
    return_type = "struct<lang: string, score: double, accepted: boolean>"
    predict = partial(model.predict, least_confidence=least_confidence)
    return apply_text_udf(text, return_type, predict, _SLICE_BYTES)
