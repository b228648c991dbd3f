"""Tests for exact deduplication using a tree merge of digest runs."""

import hashlib

from pyspark.sql import functions as F

from changewarden.llm.exact_dedup import ascii_lower, find_exact_duplicates, tree_merge
from tests.comparing import rows
from tests.llm.corpora import documents, generate_text


def test_deduplicates_edge_case_rows_without_python_udfs(session):
    long_text = generate_text(0, 60_000)
    input_rows = [
        *(
            (1, None),
            (2, ""),
            (3, "Abç"),
            (4, "aBç"),
            (4, "aBç"),
            (5, "abÇ"),
            (None, "abç"),
        ),
        *(
            (6, long_text),
            (7, long_text.upper()),
            (8, long_text + "."),
            (None, "alone"),
        ),
    ]
    result_df = find_exact_duplicates(
        documents(session, input_rows), ascii_lower(F.col("text")), keep_largest=True
    )
    assert rows(result_df.drop("text_sha256")) == [
        *(
            (None, None, 1, True),
            (None, 4, 4, False),
            (1, 2, 2, False),
            (2, 2, 2, True),
        ),
        *((3, 4, 4, False), (4, 4, 4, True), (4, 4, 4, True), (5, 5, 1, True)),
        *((6, 7, 2, False), (7, 7, 2, True), (8, 8, 1, True)),
    ]
    digest = hashlib.sha256("abç".encode()).hexdigest()
    assert result_df.filter("doc_id = 3").first().text_sha256 == digest
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_tree_merge_keeps_min_rank_and_resolves_digest_collisions(session):
    entries_df = session.range(3000).selectExpr(
        "int(id % 37) AS holder",
        "struct(binary(string(id % 50)) AS digest, id % 100 AS checksum) AS identity",
        "id AS rank",
    )
    actual = rows(tree_merge(entries_df, fan_in=2), "rank", "copies")
    assert actual == [(rank, 30) for rank in range(100)]


def test_empty_input_returns_empty_output(session):
    assert find_exact_duplicates(documents(session, [])).isEmpty()
