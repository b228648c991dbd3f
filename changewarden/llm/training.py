"""Shared training utilities: holdout split, size-limited stratified sampling, and Adam."""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.errors import UsageError
from changewarden.llm.frames import select_id_and_text, stage

MAX_LABELS = 2000


def held_out(doc_id: Column | str = "doc_id", num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold. Null ids are always held out."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % num_folds == 0, F.lit(True))


class Sample(NamedTuple):
    """Shuffled full texts, their class indices, and each class's label and population size."""

    texts: pa.Array
    classes: np.ndarray
    labels: list
    population: np.ndarray


def _required_sampling_rounds(class_sizes: Collection[int], num_rows: int) -> int:
    """Return how many round-robin passes over the labels give ``num_rows`` plus a safety margin."""
    target_rows, rounds = min(2 * num_rows + 100, sum(class_sizes)), 1
    while sum(min(size, rounds) for size in class_sizes) < target_rows:
        rounds *= 2
    return rounds


def collect_stratified_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Collect a sample of labelled texts, as class-balanced as the row and byte limits allow.

    ``labels`` has the columns ``doc_id`` and ``label``. Texts are sampled by hash, so the sample
    is deterministic and duplicate texts count once. Rows missing an id, label or text are
    excluded. Only the sampled texts are shuffled or collected.
    """
    texts = select_id_and_text(docs).withColumn("key", F.xxhash64("text"))
    text_metadata = texts.select("doc_id", "key", F.octet_length("text").alias("bytes"))
    candidates = stage(
        text_metadata.filter("bytes > 0")
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .select("key", "label", "bytes")
        .distinct()
    )
    label_counts = candidates.groupBy("label").count()
    population = dict(sorted(label_counts.take(MAX_LABELS + 1)))
    if len(population) > MAX_LABELS:
        raise UsageError(f"a classifier can learn at most {MAX_LABELS} labels")

    approx_rank = F.shiftrightunsigned("key", 1) / 2.0**63 * F.col("count")
    # Without this prefilter, every task would send its own top ``max_rows`` to the final merge.
    within_cutoff = approx_rank <= _required_sampling_rounds(
        population.values(), max_rows
    )
    prefiltered = candidates.join(F.broadcast(label_counts), "label").filter(
        within_cutoff
    )
    top_candidates = prefiltered.orderBy(approx_rank, "key", "label").limit(max_rows)
    label_to_index = {label: index for index, label in enumerate(population)}
    sampled, remaining_bytes = [], max_bytes
    for key, label, size in top_candidates.select("key", "label", "bytes").collect():
        if size <= remaining_bytes:
            sampled.append((key, label_to_index[label]))
            remaining_bytes -= size

    keys, classes = (
        np.random.default_rng(0).permutation(np.int64(sampled).reshape(-1, 2)).T
    )
    sampled_keys = docs.sparkSession.createDataFrame(pa.table({"key": keys}))
    sampled_texts = texts.join(
        F.broadcast(sampled_keys), "key", "left_semi"
    ).dropDuplicates(["key"])
    table = sampled_texts.select("key", "text").toArrow()
    ordered_texts = table["text"].take(pc.index_in(keys, table["key"])).combine_chunks()
    return Sample(
        ordered_texts, classes, list(population), np.array(list(population.values()))
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a parameter array in place."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one update, changing each parameter by at most roughly ``learning_rate``."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._parameters -= learning_rate * self._mean / (np.sqrt(self._square) + 1e-8)
