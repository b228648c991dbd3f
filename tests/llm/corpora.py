"""Small synthetic corpora with column names that collide with the operators' internal columns."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLASHING_COLUMNS = (
    *"key row label rank holder identity checksum digest ids word score fingerprint".split(),
    *"length sequence_id OFFSET piece size kept component_id count part".split(),
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's  TWO,  or  three?!\n\n  Café é ΟΔΟΣ İ 12.5",
    "<|endoftext|> a  <|startoftext|>b <|ENDOFTEXT|>",
    "\x00\x1f 🙂 漢字かな \\ </turn>",
    "x" * 5000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko li mu ne ri sa tu"
) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    """Create a three-partition DataFrame from the rows, adding ``CLASHING_COLUMNS``."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    clashing_cols = (
        F.lit("clash").alias(name) for name in CLASHING_COLUMNS if name not in types
    )
    return spark.createDataFrame(arrow_table).select("*", *clashing_cols).repartition(3)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang])`` tuples."""
    return table(
        spark, list(rows), doc_id=pa.int64(), text=pa.string(), lang=pa.string()
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000)]))
    return [*rows, rows[3], (4, "another text of four"), (None, "no id at all")]
