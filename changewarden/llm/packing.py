"""Pack documents into training sequences with little padding.

Documents are split only if they exceed the sequence length. A cutting-stock problem is solved over
the histogram of chunk lengths; the chunks of each length are then ranked, and each rank maps to a
slot in a packing pattern. Only the histogram is collected to the driver.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewarden.errors import UsageError
from changewarden.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    segment_ids,
    concat_ranges,
)
from changewarden.llm.cutting_stock import solve_cutting_stock
from changewarden.llm.frames import select_id_and_text, map_slices, stage
from changewarden.llm.tokenizing import ID_TYPE, TextEncoder, Vocabulary

# Rank chunks within hash buckets to avoid skew: no single task sorts all chunks of a common size.
_MIN_BUCKETS = 64
_PIECES_PER_BUCKET = 1_000_000

_PLACEMENT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
)


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it every ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``. A null
    or empty text gives one chunk containing only ``eos_id``. Rows are chunked independently,
    including duplicates and rows with a null ID. Other columns are ignored, and empty input
    produces empty output.
    """
    vocabulary.require_word_tokens()
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def chunk_batches(batches):
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            encoded = pc.binary_join_element_wise(
                encoder.encode(batch["text"]), eos_bytes, b""
            )
            data, offsets = flatten_bytes(encoded)
            token_counts = np.diff(offsets) // ID_TYPE.itemsize
            chunk_counts = -(-token_counts // capacity)
            doc_idx = segment_ids(lengths_to_offsets(chunk_counts))
            start = concat_ranges(0, chunk_counts) * capacity
            length = np.minimum(token_counts[doc_idx] - start, capacity)
            ids = to_binary_array(data, lengths_to_offsets(length) * ID_TYPE.itemsize)
            yield batch["doc_id"].take(doc_idx), start, length, token_counts[
                doc_idx
            ], ids

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_slices(select_id_and_text(docs), chunk_batches, schema)


def _plan_placements(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Map each size's rank ranges to sequences, with one row per pattern and size it contains."""
    placements, first_sequence = [], 0
    if histogram:
        sizes, demand = np.array(sorted(histogram.items())).T
        first_ranks = np.zeros_like(demand)
        for pattern, count in solve_cutting_stock(sizes, demand, capacity):
            end_ranks = first_ranks + count * pattern
            for i in np.flatnonzero(pattern):
                placements += [
                    sizes[i],
                    first_ranks[i],
                    end_ranks[i],
                    pattern[i],
                    first_sequence,
                ]
            first_ranks = end_ranks
            first_sequence = first_sequence + count
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(dict(zip(_PLACEMENT_COLUMNS, columns)))


def _rank_within_size(sized_chunks: DataFrame, num_buckets: int) -> DataFrame:
    """Rank the chunks of each size from 0, in an order that depends only on their content."""
    row_hash = F.xxhash64("piece")
    bucketed = sized_chunks.withColumn("lane", F.pmod(row_hash, F.lit(num_buckets)))
    running_total = F.sum("count").over(Window.partitionBy("size").orderBy("lane"))
    bucket_offsets = (
        bucketed.groupBy("size", "lane")
        .count()
        .select("size", "lane", (running_total - F.col("count")).alias("ahead"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("size", "lane").orderBy(row_hash, "piece")
    )
    return bucketed.join(bucket_offsets, ["size", "lane"]).select(
        "piece", "size", (F.col("ahead") + local_rank - 1).alias("rank")
    )


def pack_pieces(
    chunks: DataFrame, capacity: int = 1024, num_sizes: int = 256
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequences are numbered from 0, have no gaps and hold at most ``capacity`` tokens. For planning,
    lengths are rounded up to one of ``num_sizes`` steps, which bounds the linear program and costs
    half a step of padding per chunk on average.

    Ties are broken by a hash of the row, and duplicate rows each get their own slot. Existing
    ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved. Empty input
    produces empty output. Raises ``UsageError`` if a length is null, below 1 or above the capacity.
    """
    step = -(-capacity // num_sizes)
    num_steps = capacity // step
    length = F.col("length")
    size = F.when(
        length.between(1, capacity), F.least(F.ceil(length / step), F.lit(num_steps))
    )
    sized_chunks = stage(chunks.drop("sequence_id", "offset")).select(
        F.struct("*").alias("piece"), size.alias("size")
    )
    histogram = dict(sized_chunks.groupBy("size").count().collect())
    if None in histogram:
        raise UsageError(f"every piece must have a length from 1 to {capacity}")

    placements = chunks.sparkSession.createDataFrame(
        _plan_placements(histogram, num_steps)
    )
    num_buckets = (
        _MIN_BUCKETS + max(histogram.values(), default=0) // _PIECES_PER_BUCKET
    )
    assignments = (
        _rank_within_size(sized_chunks, num_buckets)
        .join(F.broadcast(placements), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    offset = F.sum("piece.length").over(sequence_window) - F.col("piece.length")
    return assignments.select("piece.*", "sequence_id", offset.alias("offset"))


def pack_with_ids(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Apply ``pack_pieces`` to the output of ``chunk_documents``, shuffling ``ids`` only once.

    Chunks are packed with a digest in place of their token IDs, which are then joined back.
    """
    # Including the origin stops a chunk shared by many documents from becoming a hot key.
    join_key = {
        "origin": F.xxhash64("doc_id", "start"),
        "digest": F.unhex(F.sha2("ids", 256)),
    }
    keyed = stage(chunks.withColumns(join_key))
    ids = keyed.select(*join_key, "ids").dropDuplicates(list(join_key))
    return (
        pack_pieces(keyed.drop("ids"), capacity)
        .join(ids, list(join_key))
        .drop(*join_key)
    )


def build_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble packed chunks into sequences with padded ``ids``, ``length`` and ordered ``pieces``.

    The offsets in ``pieces`` mark where attention masks and position IDs reset during training.
    """
    pad_bytes = np.array([pad_id], ID_TYPE).tobytes()
    chunk = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(chunk)).alias("pieces"),
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk.ids))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, F.lit(capacity * len(pad_bytes)), F.lit(pad_bytes)).alias("ids"),
        "length",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
