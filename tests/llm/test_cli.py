"""End-to-end tests for the corpus CLI, reading and writing synthetic text as Parquet."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from changewarden.llm.cli import END_OF_TEXT, main
from changewarden.llm.license_templates import TEMPLATES
from tests.llm.corpora import generate_text
from tests.side_by_side import side_by_side

TEXTS = [
    generate_text(1, 80),
    generate_text(1, 80),
    f"{generate_text(1, 80)} ba",
    TEMPLATES[0].wording,
    None,
]
ROWS_WRITTEN = {
    "known_languages": range(3, 5),
    "non_toxic --labels {table}": [5],
    "distinct": [4],
    "dissimilar --threshold 0.9": [3],
    "fingerprints": [5],
    "licenses": [1],
    "likelihoods": [5],
    "tokens": [5],
    "chats": [1],
}


@pytest.fixture(scope="module")
def table(spark, shared_folder) -> str:
    """Write one input table with document, label and chat turn columns, and return its path."""
    defaults = {"lang": "south", "toxic": 0, "conv_id": 1, "role": "user"}
    input_rows = [
        defaults | {"doc_id": n, "turn": n, "text": text}
        for n, text in enumerate(TEXTS)
    ]
    pq.write_table(pa.Table.from_pylist(input_rows), shared_folder / "given.parquet")
    return str(shared_folder / "given.parquet")


@pytest.mark.parametrize("command", ROWS_WRITTEN)
@side_by_side
def test_command_writes_expected_row_count(table, shared_folder, command):
    args = command.format(table=table).split()
    output_path = str(shared_folder / args[0])
    assert main([*args, "--input", table, "--output", output_path]) == 0
    assert len(pq.read_table(output_path)) in ROWS_WRITTEN[command]


def test_packed_sequences_preserve_document_tokens(table, output, byte_vocabulary):
    assert (
        main(["sequences", "--capacity", "64", "--input", table, "--output", output])
        == 0
    )
    pieces = sorted(
        (piece["doc_id"], piece["start"], ids[piece["offset"] :][: piece["length"]])
        for sequence in pq.read_table(output).to_pylist()
        for ids in [np.frombuffer(sequence["ids"], "<u4").reshape(64).tolist()]
        for piece in sequence["pieces"]
    )
    encode = byte_vocabulary.tokenizer().encode
    expected = [
        token for text in TEXTS for token in (*encode(text or "").ids, END_OF_TEXT)
    ]
    assert [token for _, _, ids in pieces for token in ids] == expected


def test_rejects_missing_input_and_existing_output(table, output):
    assert main(["distinct", "--input", output, "--output", output]) == 2
    assert main(["distinct", "--input", table, "--output", table]) == 2
