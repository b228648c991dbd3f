"""Detect secrets from any run that have been committed to any repository.

Files and secrets both grow with the dataset, so neither is broadcast and they are never
cross-joined. Each secret is reduced to an *anchor*, a token that any file containing the secret
must also contain. An equi-join on anchors finds candidate files, the text around each anchor is
extracted, and a second equi-join checks that text against the known secrets.

For example, the anchor of ``p@ss-word_42!`` is ``word_42``, with five characters before it and one
after. Only files containing that word are searched, and only those 13 characters are compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.patterns import extract_all
from changewarden.functions.text import sha256
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import cached, with_pushdown_barrier
from changewarden.operators.skew import build_join_prefilter
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize

# Shorter secrets would produce too many false positives.
MIN_SECRET_BYTES = 8

# A secret only matches between non-word characters, so its words are also whole words in the file.
# A secret with no word characters must contain a long run of symbols or a non-ASCII character.
_ANCHOR_TOKEN = rf"\w+|\W(?=\W{{{MIN_SECRET_BYTES - 1}}})|[^\x00-\x7f]"
_ANCHOR_CONTEXT_TEMPLATE = r"(?s)(?<!\w)(?=(.{%d}%s.{%d})(?!\w))"

_ANCHOR_BUCKET_COUNT = 1 << 20
_FILE_KEY = ["repo_id", "rel_path"]


def _extract_anchors(secrets: DataFrame) -> DataFrame:
    """Extract each secret's longest token and the number of characters before and after it."""
    tokens = extract_all("secret", _ANCHOR_TOKEN, 0)
    longest = F.array_max(
        F.transform(tokens, lambda t: F.struct(F.length(t), t.alias("piece")))
    )
    prefix_length = F.position("anchor", "secret") - 1
    suffix_length = F.length("secret") - F.length("anchor") - prefix_length
    return (
        with_pushdown_barrier(secrets, "anchor", longest["piece"])
        .select("anchor", prefix_length.alias("before"), suffix_length.alias("after"))
        .dropna()
        .distinct()
    )


def _anchor_bucket() -> Column:
    """Hash an anchor's length and first two characters into a fixed number of buckets."""
    anchor_hash = F.hash(F.length("anchor"), F.substring("anchor", 1, 2))
    return F.pmod(anchor_hash, F.lit(_ANCHOR_BUCKET_COUNT)).alias("outline")


def _find_anchor_matches(files: DataFrame, anchors: DataFrame) -> DataFrame:
    """Find the anchors in each file. Broadcast buckets (at most 4 MB) prefilter common words."""
    buckets = F.broadcast(anchors.select(_anchor_bucket()).distinct())
    tokens = F.array_distinct(extract_all("content", _ANCHOR_TOKEN, 0))
    candidates = (
        files.select(*_FILE_KEY, F.explode(tokens).alias("anchor"))
        .select("*", _anchor_bucket())
        .join(buckets, "outline", "left_semi")
    )
    return lookup_join(candidates.drop("outline"), anchors, "anchor", "inner")


def _extract_candidates(files: DataFrame, anchor_matches: DataFrame) -> DataFrame:
    """Extract candidate secrets from each file. Most secrets are identical to their anchor.

    Longer secrets with the same prefix, anchor and suffix lengths are extracted in one pass, so a
    file listing thousands is not rescanned for each. Each anchor list holds only one file's tokens.
    """
    is_anchor_only = F.col("before") + F.col("after") == 0
    groups = (
        anchor_matches.filter(~is_anchor_only)
        .groupBy(*_FILE_KEY, "before", F.length("anchor").alias("length"), "after")
        .agg(F.collect_list("anchor").alias("anchors"))
    )
    anchor_pattern = F.when(
        F.array_size("anchors") == 1, F.format_string(r"\Q%s\E", F.get("anchors", 0))
    ).otherwise(F.format_string(".{%d}", "length"))
    pattern = F.format_string(
        _ANCHOR_CONTEXT_TEMPLATE, "before", anchor_pattern, "after"
    )
    texts = F.array_distinct(F.regexp_extract_all("content", pattern, 1))
    filtered = files.filter(
        build_join_prefilter(groups, "repo_id")
        & build_join_prefilter(groups, "rel_path")
    )
    extracted = groups.join(filtered, _FILE_KEY).select(
        *_FILE_KEY, F.explode(texts).alias("secret")
    )
    return extracted.union(
        anchor_matches.filter(is_anchor_only).select(*_FILE_KEY, "anchor")
    )


def _count_runs_by_cohort(run_secrets: DataFrame) -> DataFrame:
    """Count runs per cohort: a secret and the more frequently used secrets of the same run."""
    usage_counts = run_secrets.groupBy("digest").agg(F.count("*").alias("popularity"))
    ranked = F.sort_array(F.collect_list(F.struct("popularity", "digest")), asc=False)
    return (
        lookup_join(run_secrets, usage_counts, "digest")
        .groupBy("run_id", "started_at")
        .agg(ranked["digest"].alias("digests"))
        .select("*", F.posexplode("digests").alias("place", "digest"))
        .groupBy("digest", F.slice("digests", 1, F.col("place")).alias("more_popular"))
        .agg(F.count("*").alias("runs"), F.max("started_at").alias("last_used_at"))
    )


def _count_exposed_runs(leaks: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count the distinct runs that use each file's secrets, without joining files to runs.

    A run is attributed to its most frequently used secret present in the file. A cohort is
    therefore skipped if the file also contains one of its more frequent secrets, and a password
    shared by a third of all runs is a single cohort.
    """
    file_secrets = leaks.select(
        *_FILE_KEY, F.col("digest").alias("rival"), F.lit(True).alias("is_held")
    )
    file_cohorts = lookup_join(leaks, cohorts, "digest", "inner")
    return (
        lookup_join(
            file_cohorts.withColumn("rival", F.explode_outer("more_popular")),
            file_secrets,
            [*_FILE_KEY, "rival"],
        )
        .groupBy(*file_cohorts.columns)
        .agg((F.count("is_held") == 0).alias("is_counted"))
        .groupBy(*_FILE_KEY)
        .agg(
            F.count_distinct("digest").alias("secret_count"),
            F.sum(F.when(F.col("is_counted"), F.col("runs"))).alias("run_count"),
            F.max("last_used_at").alias("last_used_at"),
        )
    )


def find_committed_secrets(runs: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Find files containing known secrets, with their secret count, run count and last use."""
    run_secrets = runs.select(
        "run_id", "started_at", F.explode(F.array_distinct("secrets")).alias("secret")
    ).filter(F.octet_length("secret") >= MIN_SECRET_BYTES)
    secrets = run_secrets.select("secret").distinct()
    files = repo_files.select(*_FILE_KEY, "content").filter(
        F.col("content").isNotNull()
    )
    digest = sha256("secret").alias("digest")
    with cached(
        _find_anchor_matches(files, _extract_anchors(secrets))
    ) as anchor_matches:
        matched = lookup_join(
            _extract_candidates(files, anchor_matches), secrets, "secret", "left_semi"
        )
        # Write only digests to scratch storage, never plaintext secrets.
        leaks = materialize(matched.select(*_FILE_KEY, digest).distinct())
    leaked_digests = leaks.select("digest").distinct()
    exposed_runs = lookup_join(
        run_secrets.select("run_id", "started_at", digest),
        leaked_digests,
        "digest",
        "inner",
    )
    return _count_exposed_runs(leaks, _count_runs_by_cohort(exposed_runs))


def committed_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all repository files for secrets used by any run."""
    catalog = Estate(spark, data_dir)
    return find_committed_secrets(catalog.table("runs"), catalog.balanced("repo_files"))
