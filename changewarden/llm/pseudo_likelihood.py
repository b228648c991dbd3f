"""Document scoring by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context, and a document's score
is the sum of the log probabilities. A network predicts the token's class: the most frequent tokens
each have their own class, and the rest are bucketed by their last byte. Corpus counts give the
token's probability within its class. Counting and training both cover the full corpus, and every
token is scored with its exact count: frequent token counts are sent to the tasks, and rare token
counts are joined in.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.llm.arrays import lengths_to_offsets, segment_ids, segment_sums
from changewarden.llm.frames import (
    is_among_most_frequent,
    select_id_and_text,
    map_slices,
    stage,
    sum_task_vectors,
    sanitize_text,
)
from changewarden.llm.window_network import (
    CLASSES,
    INPUTS,
    CONTEXT_RADIUS,
    WindowNetwork,
    initial_parameters,
)
from changewarden.llm.words import WORDS_AND_PUNCTUATION, Words, short_hashes
from changewarden.operators.joins import lookup_join

_SUFFIX_CLASSES = 32
_DEDICATED_CLASSES = CLASSES - _SUFFIX_CLASSES
# Input id 0 pads text boundaries. Frequent tokens get dedicated ids; the rest are hashed by suffix.
_DEDICATED_INPUTS = INPUTS // 2
_COUNTING_SLICE_BYTES = 4 << 20


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lowercased word and punctuation tokens, and keys packing hash and suffix class."""
    words = Words(pc.utf8_lower(texts), WORDS_AND_PUNCTUATION)
    last_bytes = np.frombuffer(words.data, np.uint8)[words.starts + words.lengths - 1]
    return words, (words.hashes * _SUFFIX_CLASSES + last_bytes % _SUFFIX_CLASSES).view(
        np.int64
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return the ``key`` and ``occurrences`` of every distinct token."""

    def count_batches(batches):
        for batch in batches:
            yield pc.value_counts(_tokenize(batch["text"])[1]).flatten()

    return (
        map_slices(
            texts,
            count_batches,
            "key long, occurrences long",
            slice_bytes=_COUNTING_SLICE_BYTES,
        )
        .groupBy("key")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


@dataclass(frozen=True)
class Lexicon:
    """Frequent tokens by descending count, followed by one fallback entry per suffix class.

    A fallback entry holds the probability of one occurrence, to be multiplied by the token's count.
    """

    keys: pd.Index
    classes: np.ndarray
    log_shares: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, is_frequent: Column) -> "Lexicon":
        """Build a lexicon from frequent token counts and rare token totals per suffix class."""
        frequent = counts.where(is_frequent).toArrow()
        frequent = frequent.sort_by(
            [("occurrences", "descending"), ("key", "ascending")]
        )
        keys, occurrences = (column.to_numpy() for column in frequent.columns)
        # Add a pseudocount of one per suffix class for unseen tokens.
        suffix_counts = np.ones(_SUFFIX_CLASSES)
        rare_by_suffix = counts.where(~is_frequent).groupBy(
            F.pmod("key", F.lit(_SUFFIX_CLASSES))
        )
        for suffix_class, total in rare_by_suffix.agg(F.sum("occurrences")).collect():
            suffix_counts[suffix_class] += total

        classes = np.append(keys % _SUFFIX_CLASSES, np.arange(_SUFFIX_CLASSES))
        top_ranks = np.arange(min(_DEDICATED_CLASSES, len(keys)))
        classes[top_ranks] = _SUFFIX_CLASSES + top_ranks
        totals = np.maximum(
            np.bincount(classes, np.append(occurrences, suffix_counts), CLASSES), 1e-9
        )
        log_shares = np.log(
            np.append(occurrences, np.ones(_SUFFIX_CLASSES)) / totals[classes]
        )
        return cls(pd.Index(keys), classes, log_shares, totals / totals.sum())

    def read(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return network inputs and targets, per-token lexicon entry and key, and text offsets."""
        words, keys = _tokenize(texts)
        ranks = self.keys.get_indexer(keys)
        entries = np.where(
            ranks < 0, len(self.keys) + (keys & _SUFFIX_CLASSES - 1), ranks
        )
        input_ids = ranks + 1
        hashed_idx = np.flatnonzero((ranks < 0) | (input_ids >= _DEDICATED_INPUTS))
        suffix_lengths = np.minimum(words.lengths[hashed_idx], 3)
        ends = words.starts[hashed_idx] + words.lengths[hashed_idx]
        suffix_hashes = short_hashes(
            words.data, ends - suffix_lengths, suffix_lengths, 0
        )
        input_ids[hashed_idx] = _DEDICATED_INPUTS + suffix_hashes % (
            INPUTS - _DEDICATED_INPUTS
        )

        positions = np.arange(len(words)) + CONTEXT_RADIUS * segment_ids(words.bounds)
        targets = np.full(len(words) + CONTEXT_RADIUS * len(texts), -1)
        stream = np.zeros(len(targets) + 2 * CONTEXT_RADIUS, np.int64)
        targets[positions], stream[positions + CONTEXT_RADIUS] = (
            self.classes[entries],
            input_ids,
        )
        return stream, targets, entries, keys, words.bounds


def _score_in_task(
    lexicon: Lexicon, parameters: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return each text's token count, partial score and rare token keys.

    The caller completes the score by adding the log corpus count of each rare key.
    """
    stream, targets, entries, keys, offsets = lexicon.read(texts)
    class_log_probs = WindowNetwork(parameters).log_probabilities(stream, targets)
    is_rare = entries >= len(lexicon.keys)
    rare_keys = pa.ListArray.from_arrays(
        lengths_to_offsets(is_rare)[offsets].astype(np.int32), keys[is_rare]
    )
    return (
        np.diff(offsets),
        segment_sums(class_log_probs + lexicon.log_shares[entries], offsets),
        rare_keys,
    )


@dataclass(frozen=True)
class MaskedModel:
    """A size-bounded lexicon and network parameters, plus a DataFrame of rare token counts.

    ``rare_counts`` can omit tokens seen only once, since log(1) is 0.
    """

    lexicon: Lexicon
    parameters: np.ndarray
    rare_counts: DataFrame

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's token count, log pseudo-likelihood and pseudo-perplexity.

        Intended for small inputs on the driver; use ``score_documents`` for distributed scoring.
        """
        n_tokens, scores, rare_keys = _score_in_task(
            self.lexicon, self.parameters, texts
        )
        if len(rare_keys.values):
            keys_df = self.rare_counts.sparkSession.createDataFrame(
                pa.table({"key": rare_keys.values})
            )
            matched = self.rare_counts.join(keys_df, "key", "left_semi").toArrow()
            counts = (
                matched["occurrences"]
                .take(pc.index_in(rare_keys.values, matched["key"]))
                .fill_null(1)
            )
            scores += segment_sums(
                np.log(counts.to_numpy()), rare_keys.offsets.to_numpy()
            )
        return (
            n_tokens,
            scores,
            pa.array(np.exp(-scores / np.maximum(n_tokens, 1)), mask=n_tokens == 0),
        )

    def trained_on(self, texts: DataFrame, learning_rate: float) -> "MaskedModel":
        """Train one model replica per task and average the parameters, weighted by token count."""
        # Avoid capturing self in the closure: it holds a DataFrame, which cannot be serialized.
        lexicon = self.lexicon
        parameters = self.parameters

        def train_partition(batches: Iterator[pa.Array]) -> np.ndarray:
            network, n_tokens = WindowNetwork(parameters), 0
            for stream, targets, entries, *_ in map(lexicon.read, batches):
                network.learn(stream, targets, learning_rate)
                n_tokens += len(entries)
            return np.append(network.parameters.astype(float), 1) * n_tokens

        weighted_sum = sum_task_vectors(texts, len(parameters) + 1, train_partition)
        if not weighted_sum[-1]:
            return self
        return replace(
            self, parameters=(weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
        )


def train_masked_model(
    docs: DataFrame,
    lexicon_size: int = 1 << 17,
    rounds: int = 3,
    learning_rate: float = 0.02,
) -> MaskedModel:
    """Count tokens and train for one epoch, averaging parameters across tasks ``rounds`` times.

    Null and empty texts contribute nothing, and duplicate rows count each time. With no text, all
    suffix classes are equally likely. Other columns are ignored. The parameters vary slightly with
    the input partitioning. Tasks hold counts for at most ``lexicon_size`` tokens; the remaining
    counts stay in scratch storage.
    """
    texts = docs.select(sanitize_text().alias("text"))
    counts = stage(_count_tokens(texts))
    is_frequent = is_among_most_frequent(counts, lexicon_size)
    lexicon = Lexicon.of(counts, is_frequent)
    rare_counts = counts.where(~is_frequent).where("occurrences > 1")
    model = MaskedModel(lexicon, initial_parameters(lexicon.class_shares), rare_counts)
    for round_idx in range(rounds):
        shard = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_idx)
        model = model.trained_on(shard, learning_rate / (1 + round_idx))
    return model


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` (natural log, <= 0) and ``perplexity``.

    Lower perplexity means the text is more similar to the corpus. A null or empty text has zero
    tokens, a log likelihood of 0 and a null perplexity. Long texts are not truncated, and context
    never crosses document boundaries. Unseen tokens get a count of one. Every row is scored
    independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    lexicon = model.lexicon
    parameters = model.parameters

    def score_batches(batches):
        for batch in batches:
            yield batch["doc_id"], *_score_in_task(lexicon, parameters, batch["text"])

    schema = "doc_id long, n_tokens long, so_far double, rare array<long>"
    # Materialize the nondeterministic row ids so both sides of the final join see the same values.
    scored = stage(
        map_slices(select_id_and_text(docs), score_batches, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_keys = scored.select("row", F.explode("rare").alias("key"))
    rare_log_counts = (
        lookup_join(rare_keys, model.rare_counts, "key", "inner")
        .groupBy("row")
        .agg(F.sum(F.log("occurrences")).alias("of_counts"))
    )
    log_likelihood = F.col("so_far") + F.coalesce("of_counts", F.lit(0.0))
    return scored.join(rare_log_counts, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, "n_tokens")).alias("perplexity"),
    )
