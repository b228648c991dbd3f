"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. The
first four preserve the input columns, regardless of their names, and every stage returns an empty
result for empty input. Long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.llm.exact_dedup import ascii_lower, drop_exact_duplicates
from changewarden.llm.frames import stage
from changewarden.llm.jaccard import Similarity, drop_near_duplicates
from changewarden.llm.language_id import predict_language
from changewarden.llm.packing import chunk_documents, pack_with_ids
from changewarden.llm.queries import (
    BYTE_VOCABULARY,
    TOXICITY_THRESHOLD,
    train_corpus_language_model,
    train_corpus_toxicity_model,
    read_table,
)
from changewarden.llm.tokenizing import Vocabulary
from changewarden.llm.toxicity import predict_toxicity
from changewarden.sources.estate import repartition_small_scan


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labeled languages.

    Texts that are null, empty or have no letters are dropped, as are all rows if none has a
    language label. A null ``lang`` or ID has no effect. Duplicate rows are kept or dropped together.
    """
    return repartition_small_scan(docs).filter(
        predict_language("text", train_corpus_language_model(docs))["accepted"]
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5, training on the ``labels`` table.

    All rows are kept if either class is missing from the labels. Null and empty texts have no
    features. A null ID has no effect. Duplicate rows are kept or dropped together.
    """
    model = train_corpus_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return repartition_small_scan(docs).filter(
        predict_toxicity("text", model) < TOXICITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID.

    Null and empty texts compare equal. Null IDs rank lowest. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs, ascii_lower(F.col("text")), keep_largest=True)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster.

    Documents match at a Jaccard similarity of at least 0.8 over five-word shingles. Null or empty
    texts and rows with a null ID never match. Identical rows are reduced to one.
    """
    return drop_near_duplicates(
        repartition_small_scan(docs), Similarity(words=5, threshold=0.8)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 1024-token sequences and return one row per document chunk.

    Each chunk has its token ``ids``, their checksum, a ``sequence_id`` and an ``offset`` within
    that sequence. A null or empty text yields one token. Duplicate rows and rows with a null ID
    are packed like any other.
    """
    chunks = chunk_documents(
        repartition_small_scan(docs), Vocabulary.load(BYTE_VOCABULARY)
    )
    return pack_with_ids(chunks).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_similar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
