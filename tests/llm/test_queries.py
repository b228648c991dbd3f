"""Tests for the operators on the sample corpus, using reference SQL and held-out accuracy."""

from hashlib import sha256

import duckdb
import numpy as np
import pytest

from changewarden.llm import queries
from changewarden.llm.tokenizing import Vocabulary
from tests.comparing import rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copy_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.near_copy_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact", "near"],
)
def test_duplicate_groups_match_reference_sql(session, medium_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        assert rows(query(session, medium_dir)) == sorted(
            connection.sql(statement).fetchall()
        )


def test_token_id_and_decoded_text_digests_match_tokenizer(session, small_dir):
    tokenizer = Vocabulary.load(queries.WORD_VOCABULARY).tokenizer()
    expected = []
    for doc_id, text in rows(
        queries.read_table(session, small_dir, "documents"), "doc_id", "text"
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.uint32(ids).tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert rows(queries.token_round_trips(session, small_dir)) == expected


def test_language_detection_is_accurate_on_held_out_documents(session, medium_dir):
    docs_df = queries.read_table(session, medium_dir, "documents")
    predictions_df = (
        queries.document_languages(session, medium_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        predictions_df.selectExpr("avg(int(lang = lang_pred AND accepted))").first()[0]
        > 0.98
    )


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(
    session, large_dir
):
    labels_df = queries.read_table(session, large_dir, "labels")
    predictions_df = (
        queries.document_toxicity(session, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    (_, false_positive_rate), (_, recall) = rows(
        predictions_df.groupBy("toxic").avg("predicted")
    )
    assert false_positive_rate < 0.02 and recall > 0.85
