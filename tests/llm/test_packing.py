"""Tests for the cutting stock solver and the sequence packing round trip."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from changewarden.errors import UsageError
from changewarden.llm.cutting_stock import solve_cutting_stock, solve_lp_relaxation
from changewarden.llm.packing import build_sequences, chunk_documents, pack_pieces
from tests.comparing import rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, table


def test_column_generation_outperforms_greedy_packing():
    # First-fit decreasing needs 1100 bins; patterns 51 + 26 + 23 and 27 + 27 + 23 + 23 need 900.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([1200, 600, 600, 600])
    assert solve_lp_relaxation(sizes, demand, 100)[1].sum() == pytest.approx(900)
    assert sum(count for _, count in solve_cutting_stock(sizes, demand, 100)) == 900


@pytest.mark.parametrize("most", [2, 50, 10**11])
def test_plan_meets_demand_exactly_with_near_optimal_bin_count(most):
    sizes = np.arange(1, 129)
    demand = np.random.default_rng(most).integers(1, most, len(sizes))
    plan = solve_cutting_stock(sizes, demand, 128)
    assert (sum(pattern * count for pattern, count in plan) == demand).all()
    assert all(pattern @ sizes <= 128 for pattern, _ in plan)
    assert (
        sum(count for _, count in plan)
        <= solve_lp_relaxation(sizes, demand, 128)[1].sum() + 3
    )


def test_packing_round_trip_preserves_all_tokens(session, byte_vocabulary):
    input_rows = [
        *make_edge_case_rows(),
        *((100 + n, generate_text(n, 3 * n)) for n in range(150)),
    ]
    packed_df = pack_pieces(
        chunk_documents(documents(session, input_rows), byte_vocabulary)
    )
    sequences = build_sequences(packed_df, pad_id=7).collect()

    actual = Counter()
    tokenizer = byte_vocabulary.tokenizer()
    for sequence in sequences:
        ids, end_offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for offset, doc_id, start, length in sequence.pieces:
            assert offset == end_offset
            end_offset += length
            actual.update(
                (doc_id, *token) for token in enumerate(ids[offset:end_offset], start)
            )
        assert end_offset == sequence.length and ids[end_offset:] == [7] * (
            1024 - end_offset
        )
    tokens = (
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in input_rows
    )
    assert actual == Counter(
        (doc_id, *token) for doc_id, ids in tokens for token in enumerate(ids)
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert actual.total() > 0.99 * 1024 * len(sequences)


def test_equal_length_pieces_get_unique_positions_and_preserve_columns(session):
    packed_df = pack_pieces(table(session, [(5,)] * 4, length=pa.int64()), capacity=10)
    expected = [(sequence, offset, "clash") for sequence in (0, 1) for offset in (0, 5)]
    assert rows(packed_df, "sequence_id", "offset", "rank") == expected


def test_rejects_pieces_with_invalid_length(session):
    with pytest.raises(UsageError, match="from 1 to 10"):
        pack_pieces(table(session, [(11,), (None,)], length=pa.int64()), capacity=10)
