"""Queries that run the operators on a corpus directory, returning digests for large outputs.

The directory holds ``documents``, ``labels`` and ``conversations`` as ``<name>.parquet``. The SQL
constants are equivalent DuckDB reference queries, written for clarity rather than scale.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.llm.bpe import encode_documents
from changewarden.llm.exact_dedup import ascii_lower, find_exact_duplicates
from changewarden.llm.jaccard import Similarity, find_near_duplicates
from changewarden.llm.language_id import (
    LanguageModel,
    predict_language,
    train_language_model,
)
from changewarden.llm.licenses import find_license_notices
from changewarden.llm.packing import chunk_documents, pack_pieces
from changewarden.llm.pseudo_likelihood import score_documents, train_masked_model
from changewarden.llm.tokenizing import ID_TYPE, Vocabulary
from changewarden.llm.toxicity import (
    ToxicityModel,
    predict_toxicity,
    train_toxicity_model,
)
from changewarden.llm.training import held_out
from changewarden.sources.estate import repartition_small_scan

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.5

EXACT_DUPLICATE_GROUPS_SQL = """
WITH normalized AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW equal AS (PARTITION BY text)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text
    ) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR place + 3 <= n
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), meetings AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id AND other <> doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's checksum and position in the packed 1024-token sequences."""
    chunks = chunk_documents(
        repartition_small_scan(docs), Vocabulary.load(BYTE_VOCABULARY)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the language labels of the training split."""
    return train_language_model(docs.filter(~held_out()))


def train_corpus_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the labels of the training split."""
    return train_toxicity_model(docs, labels.filter(~held_out()))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return build_packing_plan(_read_documents(spark, data_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return find_near_duplicates(
        repartition_small_scan(_read_documents(spark, data_dir)),
        Similarity(words=4, threshold=0.85),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice; a document with none gets a row of null notice fields."""
    docs = repartition_small_scan(_read_documents(spark, data_dir))
    notices = docs.select("doc_id", find_license_notices("text").alias("notices"))
    return notices.select("doc_id", F.inline_outer("notices"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a masked language model trained on the whole corpus."""
    docs = repartition_small_scan(_read_documents(spark, data_dir))
    return score_documents(docs, train_masked_model(docs))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(WORD_VOCABULARY)
    return encode_documents(
        repartition_small_scan(_read_documents(spark, data_dir)),
        vocabulary,
        decoded=True,
    ).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    return find_exact_duplicates(
        _read_documents(spark, data_dir), ascii_lower(F.col("text")), keep_largest=True
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = _read_documents(spark, data_dir)
    score = predict_toxicity(
        "text", train_corpus_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    scored = repartition_small_scan(docs).select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and flag whether the prediction is reliable."""
    docs = _read_documents(spark, data_dir)
    prediction = predict_language("text", train_corpus_language_model(docs))
    return (
        repartition_small_scan(docs)
        .select("doc_id", prediction.alias("found"))
        .select("doc_id", held_out().alias("held_out"), "found.*")
        .withColumnRenamed("lang", "lang_pred")
    )
