"""Tests for BPE encoding (word lookup) and decoding (token lookup) against the tokenizer."""

import numpy as np

from changewarden.llm.bpe import decode_documents, encode_documents
from tests.comparing import rows
from tests.llm.corpora import documents, make_edge_case_rows


def test_ids_and_text_match_tokenizer_for_frequent_and_rare_words(session, vocabulary):
    many_words = " ".join(f"w{n}" for n in range(17_000))
    input_rows = [*make_edge_case_rows(), (20, many_words), (21, many_words)]
    tokenizer = vocabulary.tokenizer()
    encoded_df = encode_documents(
        documents(session, input_rows), vocabulary, 21_500, decoded=True
    )
    tokenized = [
        (doc_id, tokenizer.encode(text or "").ids) for doc_id, text in input_rows
    ]
    expected = [
        (doc_id, np.uint32(ids).tobytes(), tokenizer.decode(ids, False))
        for doc_id, ids in tokenized
    ]
    assert sorted(rows(encoded_df), key=repr) == sorted(expected, key=repr)


def test_round_trips_with_shuffle_join_only(session, byte_vocabulary):
    encoded_df = encode_documents(
        documents(session, make_edge_case_rows()), byte_vocabulary, frequent_words=0
    )
    actual = rows(decode_documents(encoded_df, byte_vocabulary), "text")
    assert actual == sorted((text or "",) for _, text in make_edge_case_rows())


def test_decode_handles_unknown_ids_nulls_and_truncated_utf8(session, byte_vocabulary):
    tokenizer = byte_vocabulary.tokenizer()
    ids = [10**9, *tokenizer.encode("a🙂").ids[:-1], 60_000, *tokenizer.encode("b").ids]
    input_df = session.createDataFrame(
        [(1, np.uint32(ids).tobytes()), (2, None)], ["doc_id", "ids"]
    )
    assert rows(decode_documents(input_df, byte_vocabulary), "text") == [
        ("",),
        ("a�b",),
    ]


def test_empty_input_returns_empty_output(session, byte_vocabulary):
    encoded_df = encode_documents(documents(session, []), byte_vocabulary)
    assert decode_documents(encoded_df, byte_vocabulary).isEmpty()
