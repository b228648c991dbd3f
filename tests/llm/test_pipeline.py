"""Tests for the corpus pipeline stages on a synthetic corpus with a placeholder toxic term."""

import numpy as np
import pyarrow as pa
import pytest

from changewarden.llm.frames import stage
from changewarden.llm.packing import build_sequences, chunk_documents
from changewarden.llm.tokenizing import ID_TYPE, TextEncoder
from corpus_pipeline import STAGES, run
from tests.comparing import rows
from tests.llm.corpora import documents, generate_text, table

CLEAN_DOCS = [(n, generate_text(n, 80), "south") for n in range(100, 160)]
TOXIC_DOCS = [(n, f"{generate_text(n, 80)} grumbox", "south") for n in range(200, 230)]
EDGE_CASE_DOCS = [
    *((1, None, "south"), (2, "", None), (3, "12345", None)),
    *(
        (4, CLEAN_DOCS[0][1].upper(), None),
        CLEAN_DOCS[1],
        (300, f"{CLEAN_DOCS[2][1]} ba", None),
    ),
    *((5, generate_text(5, 60_000), None), (None, generate_text(6, 80), None)),
]


def write_corpus(session, data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    documents(session, docs).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = table(session, labels, doc_id=pa.int64(), toxic=pa.int32())
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(session, tmp_path):
    labels = [
        *((row[0], 0) for row in CLEAN_DOCS),
        *((row[0], 1) for row in TOXIC_DOCS[5:]),
        (5, None),
    ]
    data_dir = write_corpus(
        session, tmp_path, CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS, labels * 2
    )
    docs_df, dropped_ids = session.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage_fn in STAGES[:-1]:
        filtered_df = stage(stage_fn(session, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            [doc_id for (doc_id,) in rows(docs_df.exceptAll(filtered_df), "doc_id")]
        )
        docs_df = filtered_df
    assert dropped_ids == [[1, 2, 3], list(range(200, 230)), [4, 101], [300]]
    pieces_df = STAGES[-1][1](session, docs_df, data_dir)
    assert rows(pieces_df.filter("start = 0"), "doc_id") == rows(docs_df, "doc_id")


def test_packing_stage_preserves_all_tokens(session, byte_vocabulary):
    texts = [generate_text(1, 80), generate_text(2, 3000), ""]
    packed_df = stage(
        STAGES[-1][1](session, documents(session, list(enumerate(texts))), "")
    )
    assert packed_df.filter("crc32(ids) <> ids_crc32").isEmpty()
    pieces = sorted(
        (piece.doc_id, piece.start, ids[piece.offset : piece.offset + piece.length])
        for sequence in build_sequences(packed_df).collect()
        for ids in [np.frombuffer(sequence.ids, ID_TYPE).tolist()]
        for piece in sequence.pieces
    )
    for doc_id, encoded in enumerate(
        TextEncoder(byte_vocabulary).encode(pa.array(texts))
    ):
        actual = [
            token
            for piece_doc_id, _, ids in pieces
            if piece_doc_id == doc_id
            for token in ids
        ]
        assert actual == [*np.frombuffer(encoded.as_py(), ID_TYPE), 0]


def test_packing_stage_packs_each_null_and_duplicate_row_once(session, byte_vocabulary):
    docs_df = documents(
        session, [(1, None), (3, "a"), (3, "a"), (3, "b"), (None, "a"), (None, "a")]
    )
    pieces_df = chunk_documents(docs_df, byte_vocabulary)
    packed_df = stage(STAGES[-1][1](session, docs_df, ""))
    assert rows(packed_df, *pieces_df.columns) == rows(pieces_df)
    assert len(set(rows(packed_df, "sequence_id", "offset"))) == 6


@pytest.mark.parametrize(
    ("name", "kept"), [("exact_dedup", [2, 3]), ("jaccard_join", [None, 1, 2, 3])]
)
def test_dedup_stages_handle_null_and_duplicate_rows(session, name, kept):
    docs_df = documents(
        session, [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "a"), (None, "a")]
    )
    assert rows(dict(STAGES)[name](session, docs_df, ""), "doc_id") == [
        (doc_id,) for doc_id in kept
    ]


def test_pipeline_handles_empty_corpus(session, tmp_path):
    assert run(session, write_corpus(session, tmp_path, [], [])).isEmpty()
