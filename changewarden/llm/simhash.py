"""SimHash fingerprinting and Hamming distance search using only built-in DataFrame functions.

Fingerprints follow Charikar (2002); the block tables follow Manku, Jain and Das Sarma (2007).
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.errors import UsageError
from changewarden.llm.frames import stage, sanitize_text
from changewarden.operators.joins import lookup_join

BITS = 64

# Long words tend to be rare, so length is a proxy for IDF that needs no corpus-wide counts.
_MAX_TERM_WEIGHT = 12
# Each 64-bit sum packs the 32-bit counters for two bits; no text is large enough to overflow one.
_HALF = BITS // 2
_ONE_IN_EACH_HALF = 1 << _HALF | 1


def with_fingerprints(
    docs: DataFrame, keep_cols: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and the 64-bit SimHash ``fingerprint`` of each row's text.

    Each bit is a majority vote over the hashes of the distinct lowercased words, weighted by word
    length. A fingerprint depends only on its text, so it can be stored and compared across corpora.

    Ties clear the bit, so a text that is null, empty or has no letters or digits gets 0. Long texts
    are not truncated. Rows are deduplicated on the text and ``keep_cols``, treating nulls as equal.
    Other columns are ignored, and empty input produces empty output.
    """
    text = sanitize_text()
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"))
    tokenized = docs.select(
        *(F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep_cols)),
        F.xxhash64(text).alias("checksum"),
        words.alias("words"),
    )
    group_cols = tokenized.columns[:-1]
    terms = tokenized.select(
        *group_cols, F.explode_outer("words").alias("term")
    ).select(
        *group_cols,
        F.xxhash64("term").alias("hash"),
        F.least(F.length("term"), F.lit(_MAX_TERM_WEIGHT)).cast("long").alias("weight"),
    )
    sum_exprs = (
        f"sum((shiftrightunsigned(hash, {bit}) & {_ONE_IN_EACH_HALF}) * weight) AS ayes_{bit}"
        for bit in range(_HALF)
    )
    bit_sums = terms.groupBy(*group_cols).agg(
        F.sum("weight").alias("votes"), *map(F.expr, sum_exprs)
    )
    bit_exprs = (
        f"shiftleft(bigint(2 * (shiftright(ayes_{bit % _HALF}, {bit // _HALF * _HALF}) "
        f"& {(1 << _HALF) - 1}) > votes), {bit})"
        for bit in range(BITS)
    )
    return bit_sums.selectExpr(*group_cols[:-1], " | ".join(bit_exprs)).toDF(
        *keep_cols, "fingerprint"
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def _table_masks(radius: int, blocks: int) -> tuple[Column, Column]:
    """Return each table's mask for its leading blocks and masks for the blocks it skips.

    Nearby fingerprints differ in at most ``radius`` blocks, so they share a bucket in the table
    keyed on their first matching blocks. Grouping by the masked bits replaces sorting the permuted
    fingerprints.
    """

    def build_mask_literal(block_ids) -> str:
        spans = list(pairwise(BITS * block // blocks for block in range(blocks + 1)))
        bits = sum(
            (1 << spans[block][1]) - (1 << spans[block][0]) for block in block_ids
        )
        return f"{int.from_bytes(bits.to_bytes(8), signed=True)}L"

    key_masks, skipped_masks = [], []
    for key_blocks in combinations(range(blocks), blocks - radius):
        skipped = [
            build_mask_literal([block])
            for block in range(key_blocks[-1])
            if block not in key_blocks
        ]
        key_masks.append(build_mask_literal(key_blocks))
        skipped_masks.append(f"cast(array({', '.join(skipped)}) AS array<long>)")
    return F.expr(f"array({', '.join(key_masks)})"), F.expr(
        f"array({', '.join(skipped_masks)})"
    )


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    return (
        fingerprints.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )


def find_near_fingerprints(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, tile_size: int = 256
) -> DataFrame:
    """For each distinct ``fingerprint``, find all others within Hamming distance ``radius``.

    Matches are returned in ``near``, an array of (``fingerprint``, ``first_id``, ``copies``)
    structs. A fingerprint may have several rows, and each neighbor appears in exactly one of them.
    Raising ``blocks`` gives more tables with longer keys; six suits a few billion fingerprints.
    Hot keys are salted into tiles of about ``tile_size`` entries, all of which are searched. Null
    fingerprints are ignored.
    """
    if not 0 <= radius < blocks <= BITS:
        raise UsageError(
            f"the radius must be less than the blocks, of which there are 1 to {BITS}"
        )
    key_masks, skipped_masks = _table_masks(radius, blocks)
    fingerprint = F.col("fingerprint")
    bucket_cols = ["key", "table"]
    entries = (
        stage(_group_by_fingerprint(fingerprints))
        .select("*", F.posexplode(key_masks).alias("table", "key"))
        .withColumn("key", fingerprint.bitwiseAND(F.col("key")))
    )
    shared_buckets = entries.groupBy(*bucket_cols).count().filter("count > 1")
    # Spark's size estimates ignore the fan-out from explode, so without the merge hints it would
    # broadcast all entries and all probes whenever their staged inputs are small.
    candidates = stage(
        lookup_join(entries.hint("merge"), shared_buckets, bucket_cols, "inner")
    )
    tile_count = F.ceil(F.col("count") / tile_size)
    tiles = candidates.groupBy(
        *bucket_cols, F.pmod(F.xxhash64(fingerprint), tile_count).alias("tile")
    ).agg(F.collect_list(F.struct(fingerprint, "first_id", "copies")).alias("others"))
    probes = candidates.select(
        *bucket_cols,
        fingerprint,
        F.explode(F.sequence(F.lit(0), tile_count - 1)).alias("tile"),
    )

    def is_first_match(other: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(other.fingerprint)
        is_first_table = F.forall(
            skipped_masks[F.col("table")], lambda mask: diff_bits.bitwiseAND(mask) != 0
        )
        # Check the radius first because it rules out nearly all candidates on its own.
        return (F.bit_count(diff_bits) <= radius) & (diff_bits != 0) & is_first_table

    joined = probes.hint("merge").join(tiles, [*bucket_cols, "tile"])
    return joined.select(
        fingerprint, F.filter("others", is_first_match).alias("near")
    ).filter("size(near) > 0")


def with_neighbours(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits, and ``first_near_id``.

    ``first_near_id`` is the minimum ``doc_id`` within the radius, including the row's own.
    Duplicate rows count as neighbors of each other. Both columns are null for a null fingerprint.
    Existing columns with either name are overwritten.
    """
    near = F.col("near")
    neighbor_count = F.aggregate(
        near.copies, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    neighbors = find_near_fingerprints(fingerprints, radius, blocks).select(
        "fingerprint",
        F.array_min(near.first_id).alias("first_id"),
        neighbor_count.alias("copies"),
    )
    totals = (
        neighbors.unionByName(_group_by_fingerprint(fingerprints))
        .groupBy("fingerprint")
        .agg(
            (F.sum("copies") - 1).alias("n_near"),
            F.min("first_id").alias("first_near_id"),
        )
    )
    return lookup_join(
        fingerprints.drop("n_near", "first_near_id"), totals, "fingerprint"
    )
