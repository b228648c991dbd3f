"""File and tree checksums, and checksum-based incremental refresh of the content cache."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.paths import path_sort_key
from changewarden.functions.text import sha256, size_bytes, trim
from changewarden.functions.values import set_fingerprint
from changewarden.operators.rows import with_pushdown_barrier
from changewarden.operators.skew import split_by_size
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import create_scratch_folder
from changewarden.storage.tables import Table, resolve_output_folder

# Repositories above this size use a distributed sort instead of a single-task sort.
BYTES_PER_SORT = 256 << 20

_FILE_KEY = ["repo_id", "rel_path"]
_CHECKSUM_SCHEMA = (
    "repo_id bigint, tree_sha256 string, file_count bigint, total_bytes bigint"
)
_HASH_INPUT_COLUMNS = ["repo_id", "size", "entry"]
_ROWS_PER_BATCH = 1024


def _readable_files(repo_files: DataFrame) -> DataFrame:
    return repo_files.filter((F.col("kind") == "file") & F.col("content").isNotNull())


def _iter_repo_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, pa.Buffer, np.ndarray]]:
    """Yield the ID, concatenated entries and file sizes of each repository in a sorted batch."""
    repo_ids = batch["repo_id"].to_numpy()
    sizes = batch["size"].to_numpy()
    entries = batch["entry"].cast(pa.large_binary())
    _, offsets, data = entries.buffers()
    bounds = np.frombuffer(offsets, np.int64)[entries.offset :].tolist()
    _, start_indices = np.unique(repo_ids, return_index=True)
    for start, end in pairwise([*start_indices, len(batch)]):
        yield int(repo_ids[start]), data[bounds[start] : bounds[end]], sizes[start:end]


def _compute_checksum(repo_id: int, chunks: Iterable[tuple]) -> dict:
    digest = hashlib.sha256()
    counts = {"file_count": 0, "total_bytes": 0}
    for _, entries, sizes in chunks:
        digest.update(entries)
        counts["file_count"] += len(sizes)
        counts["total_bytes"] += int(sizes.sum())
    return {"repo_id": repo_id, "tree_sha256": digest.hexdigest()} | counts


def _hash_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk for batch in batches if len(batch) for chunk in _iter_repo_chunks(batch)
    )
    checksums = (_compute_checksum(*group) for group in groupby(chunks, itemgetter(0)))
    return map(pa.RecordBatch.from_pylist, batched(checksums, _ROWS_PER_BATCH))


def _hash_small_trees(files: DataFrame) -> DataFrame:
    sorted_files = files.repartition("repo_id").sortWithinPartitions("repo_id", "place")
    return sorted_files.select(*_HASH_INPUT_COLUMNS).mapInArrow(
        _hash_sorted, _CHECKSUM_SCHEMA
    )


def _hash_large_trees(files: DataFrame) -> DataFrame:
    spark = files.sparkSession
    sort_keys = ("repo_id", "place")
    staging = create_scratch_folder(spark, "trees") / "files"
    files.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).write.parquet(
        staging.path
    )
    repo_segments = (
        spark.read.parquet(staging.path)
        .select(*sort_keys, F.col("_metadata.file_name").alias("segment"))
        .groupBy("repo_id", "segment")
        .agg(F.min("place").alias("place"))
        .groupBy("repo_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "segment"))).segment.alias(
                "segments"
            )
        )
    )
    filesystem, folder = staging.open_in_tasks()

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for repo in (row for batch in batches for row in batch.to_pylist()):
            for segment in repo["segments"]:
                with pq.ParquetFile(
                    f"{folder}/{segment}", filesystem=filesystem
                ) as reader:
                    for file_batch in reader.iter_batches(
                        _ROWS_PER_BATCH, columns=_HASH_INPUT_COLUMNS
                    ):
                        yield file_batch.filter(
                            pc.equal(file_batch["repo_id"], repo["repo_id"])
                        )

    partitioned = repo_segments.repartition(spark.sparkContext.defaultParallelism)
    return partitioned.mapInArrow(
        lambda batches: _hash_sorted(read_segments(batches)), _CHECKSUM_SCHEMA
    )


def hash_trees(
    repo_files: DataFrame, bytes_per_sort: int = BYTES_PER_SORT
) -> DataFrame:
    """Compute one SHA-256 per repository over its file paths and contents, in traversal order.

    Partial SHA-256 digests cannot be merged, so one task must read all bytes of a repository. Large
    repositories are first written to a scratch table with a distributed sort, which the task then
    streams without sorting or buffering. If the value need not match that of other tools, use
    ``fingerprint_trees`` to avoid this serial step.
    """
    files = _readable_files(repo_files).select(
        "repo_id",
        path_sort_key("rel_path").alias("place"),
        size_bytes("content").alias("size"),
        F.concat("rel_path", "content").cast("binary").alias("entry"),
    )
    small, large = split_by_size(
        files, "repo_id", bytes_per_sort, size=F.length("entry")
    )
    checksums = _hash_small_trees(small)
    return (
        checksums if large is None else checksums.unionByName(_hash_large_trees(large))
    )


def fingerprint_trees(repo_files: DataFrame) -> DataFrame:
    """Aggregate file digests into one fingerprint per repository, without shuffling content."""
    file_digest = sha256(F.concat(sha256("content"), "rel_path"))
    return (
        with_pushdown_barrier(_readable_files(repo_files), "digest", file_digest)
        .groupBy("repo_id")
        .agg(
            set_fingerprint("digest").alias("fingerprint"),
            F.count("*").alias("file_count"),
            F.sum(size_bytes("content")).alias("total_bytes"),
        )
    )


def find_stale_files(
    repo_files: DataFrame, cached_files: DataFrame | None = None
) -> DataFrame:
    """Return the files whose cached checksum is missing or stale, including their content.

    A checksum in ``cached_files`` takes precedence over the one in ``repo_files``.
    """
    files = with_pushdown_barrier(
        _readable_files(repo_files), "sha256", sha256("content")
    )
    if cached_files is not None:
        checksums = cached_files.select(
            *_FILE_KEY, F.col("sha256").alias("stored_sha256")
        )
        files = files.join(checksums, _FILE_KEY, "left").withColumn(
            "cached_sha256", F.coalesce("stored_sha256", "cached_sha256")
        )
    return files.filter(~trim("cached_sha256").eqNullSafe(F.col("sha256"))).select(
        *_FILE_KEY,
        F.when(F.col("cached_sha256").isNull(), "absent")
        .otherwise("changed")
        .alias("reason"),
        "sha256",
        size_bytes("content").alias("size_bytes"),
        "content",
    )


def tree_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHA-256 of each repository's tree, equivalent to a sequential traversal."""
    return hash_trees(Estate(spark, data_dir).table("repo_files"))


def tree_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each repository's tree in parallel, to detect any edit, move or removal."""
    return fingerprint_trees(Estate(spark, data_dir).balanced("repo_files"))


def refresh_content_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert files with a missing or stale checksum into ``content_cache``, and list them.

    Each checksum is stored in the same row as its content, so the cache never holds a checksum for
    missing content. The refresh is idempotent.
    """
    cache = Table(
        resolve_output_folder(spark, output_dir) / "content_cache", key=_FILE_KEY
    )
    repo_files = Estate(spark, data_dir).table("repo_files")
    cache.upsert(find_stale_files(repo_files, cache.read() if cache.exists() else None))
    return cache.read_last_write().drop("content")
