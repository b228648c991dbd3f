"""Shared Spark helpers for batched text processing, staging and corpus-level aggregation."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from changewarden.llm.arrays import SLICE_BYTES, iter_slices
from changewarden.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SEGMENT_SIZE = 4096


def sanitize_text(text: Column | str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def apply_text_udf(
    text: Column | str, result_type: str, func: Callable, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` as an Arrow UDF over slices of a text column, never splitting a text.

    ``func`` returns one value per text, or one such sequence per field for a struct result.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def to_array(values) -> pa.Array:
        if not pa.types.is_struct(arrow_type):
            return pa.array(values, arrow_type)
        fields = [
            pa.array(column, field.type) for column, field in zip(values, arrow_type)
        ]
        return pa.StructArray.from_arrays(fields, fields=list(arrow_type))

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            to_array(func(texts[rows])) for rows in iter_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply_to_slices, spark_type)(sanitize_text(text))


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that takes size-limited batches and yields column lists."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch[sized_by], slice_bytes)
        )
        for columns in func(slices):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused, so release memory rather than idle at the last task's peak.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch space and let Spark clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def select_one_row_per_key(
    docs: DataFrame, text: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one unchanged row of ``docs`` for each selected ``doc_id`` and text ``checksum``.

    The checksum is ``xxhash64``. Rows are shuffled once, on a key that includes the id so duplicate
    texts do not cause skew. Repeated rows are deduplicated within each task before the shuffle.
    """
    # The join would cast a struct key, preventing it from reusing the aggregation's shuffle.
    join_keys = ["nameless", "number", "checksum"]
    doc_id = F.col("doc_id").cast("long")
    id_cols = doc_id.isNull().alias("nameless"), F.coalesce(doc_id, F.lit(0)).alias(
        "number"
    )
    rows = docs.select(
        *id_cols, F.xxhash64(text).alias("checksum"), F.struct("*").alias("row")
    )
    distinct_keys = selected_keys.select(*id_cols, "checksum").distinct()
    return rows.dropDuplicates(join_keys).join(distinct_keys, join_keys).select("row.*")


def sum_task_vectors(
    docs: DataFrame, size: int, func: Callable[[Iterator[pa.Array]], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size vectors that ``func`` computes from each partition's texts.

    Vectors are shuffled in segments and summed on the executors, so only the total is collected.
    """
    schema = "segment int, packed binary"

    def compress(values: np.ndarray) -> bytes:
        return pa.compress(values.astype(np.float64), "zstd", asbytes=True)

    def accumulate(total: np.ndarray, rows: pa.RecordBatch | pa.Table) -> list[int]:
        starts = rows["segment"].to_pylist()
        for start, values in zip(starts, rows["packed"].to_pylist()):
            segment = total[start : start + _SEGMENT_SIZE]
            segment += np.frombuffer(pa.decompress(values, segment.nbytes, "zstd"))
        return starts

    def to_segments(vector: np.ndarray, starts: list[int]) -> list[list]:
        return [
            starts,
            [compress(vector[start : start + _SEGMENT_SIZE]) for start in starts],
        ]

    def scatter(batches):
        yield to_segments(
            func(batch["text"] for batch in batches),
            list(range(0, size, _SEGMENT_SIZE)),
        )

    def gather(batches):
        subtotal = np.zeros(size)
        seen = {start for batch in batches for start in accumulate(subtotal, batch)}
        yield to_segments(subtotal, sorted(seen))

    partials = map_slices(docs.select(sanitize_text().alias("text")), scatter, schema)
    total = np.zeros(size)
    accumulate(
        total,
        map_slices(partials.repartition("segment"), gather, schema, "packed").toArrow(),
    )
    return total


def is_among_most_frequent(counts: DataFrame, limit: int) -> Column:
    """Return a predicate on ``occurrences`` that selects at most ``limit`` most frequent rows.

    The cutoff comes from a log-scale histogram, which avoids sorting rows and keeps ties together.
    """
    bucket = F.floor(8 * F.log2("occurrences"))
    cumulative_count = 0
    for bucket_id, row_count in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += row_count
        if cumulative_count > limit:
            return bucket > bucket_id
    return F.lit(True)
