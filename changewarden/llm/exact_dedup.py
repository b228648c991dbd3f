"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition (``holder``) produces a sorted run of digests. Every round merges runs up a
binomial tree, keeping one entry per distinct text. Even a text that makes up a third of the corpus
has just one entry per partition, so it never becomes a hot key. Runs are sharded by digest, so even
the final merge at the root is distributed across all tasks.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.errors import UsageError
from changewarden.llm.frames import select_one_row_per_key, stage, sanitize_text
from changewarden.operators.joins import lookup_join

_ENTRIES_PER_SHARD = 256


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # On pure ASCII, ``lower`` is equivalent to ``translate`` and many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _content_key(text: Column) -> Column:
    """Build a key from a text's SHA-256, plus a length and checksum to guard against collisions."""
    return F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("size"),
        F.xxhash64(text).alias("checksum"),
    )


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge and deduplicate the sorted runs of each group of ``fan_in`` partitions."""
    run, starts = F.col("run"), F.col("heads")

    def is_group_start(index: Column) -> Column:
        return ~F.get(run, index).identity.eqNullSafe(F.get(run, index - 1).identity)

    def merge_group(start: Column, group_index: Column) -> Column:
        group = F.slice(run, start + 1, starts[group_index + 1] - start)
        return F.struct(
            run[start].identity.alias("identity"),
            F.array_min(group.rank).alias("rank"),
            F.aggregate(group.copies, F.lit(0).cast("long"), lambda a, b: a + b).alias(
                "copies"
            ),
        )

    parent_id = F.floor(F.col("holder") / fan_in).alias("holder")
    return (
        runs.groupBy(parent_id, "shard")
        .agg(F.sort_array(F.flatten(F.collect_list(run))).alias("run"))
        .withColumn(
            "heads", F.filter(F.sequence(F.lit(0), F.size(run)), is_group_start)
        )
        .withColumn(
            "run", F.transform(F.slice(starts, 1, F.size(starts) - 1), merge_group)
        )
        .drop("heads")
    )


def tree_merge(entries: DataFrame, fan_in: int = 4) -> DataFrame:
    """Reduce rows of ``holder``, ``identity`` and ``rank`` to one row per ``identity``.

    Each output row has the minimum ``rank`` and the number of ``copies``. At every level, entries
    merge only if all ``identity`` fields match. A ``fan_in`` of 4 covers two levels of the binomial
    tree in one shuffle.
    """
    if fan_in < 2:
        raise UsageError("a merge needs a fan-in of at least 2")
    row_count, max_partition_id = entries.agg(F.count("*"), F.max("holder")).first()
    shard = F.pmod(
        F.xxhash64("identity.digest"), F.lit(1 + row_count // _ENTRIES_PER_SHARD)
    )
    runs = (
        entries.groupBy("holder", "identity")
        .agg(F.min("rank").alias("rank"), F.count("*").alias("copies"))
        .groupBy("holder", shard.alias("shard"))
        .agg(
            F.sort_array(F.collect_list(F.struct("identity", "rank", "copies"))).alias(
                "run"
            )
        )
    )
    while max_partition_id:
        runs = _merge_round(runs, fan_in)
        max_partition_id = max_partition_id // fan_in
    # Runs are never empty. With plain ``inline``, the optimizer adds a non-empty filter that
    # duplicates the last merge and recomputes a run's group starts for each of its entries.
    return runs.select(F.inline_outer("run"))


def _flag_duplicates(
    docs: DataFrame, text: Column, keep_largest: bool, fan_in: int
) -> DataFrame:
    def rank(value: Column) -> Column:
        return F.bitwise_not(value) if keep_largest else value

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )
    partition_id = F.spark_partition_id().alias("holder")
    entries = stage(
        texts.select(
            "doc_id", partition_id, _content_key(F.col("text")).alias("identity")
        )
    )
    groups = tree_merge(entries.withColumn("rank", rank(F.col("doc_id"))), fan_in)
    keep_id = F.coalesce(rank(F.col("rank")), "doc_id")
    return lookup_join(entries, groups.filter("copies > 1"), "identity").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "identity",
    )


def find_exact_duplicates(
    docs: DataFrame,
    text: Column | str = "text",
    keep_largest: bool = False,
    fan_in: int = 4,
) -> DataFrame:
    """Group rows with identical ``text`` and identify the one to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row. The
    smallest id is kept, or the largest with ``keep_largest``. ``text`` may be a normalizing
    expression.

    Null text is treated as empty, and long texts are compared in full. A null id is kept only if
    its group has no other id. Repeated rows are all counted and get the same result. Other columns
    are ignored. Empty input gives empty output.
    """
    flagged = _flag_duplicates(docs, sanitize_text(text), keep_largest, fan_in)
    return flagged.withColumn("text_sha256", F.lower(F.hex("identity.digest"))).drop(
        "identity"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    text: Column | str = "text",
    keep_largest: bool = False,
    fan_in: int = 4,
) -> DataFrame:
    """Return exactly one row per ``find_exact_duplicates`` group, with all columns unchanged.

    If several rows in a group share the retained id, one of them is returned.
    """
    text = sanitize_text(text)
    retained = _flag_duplicates(docs, text, keep_largest, fan_in).filter("kept")
    return select_one_row_per_key(
        docs, text, retained.select("doc_id", "identity.checksum")
    )
