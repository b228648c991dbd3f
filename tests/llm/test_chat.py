"""Tests for chat formatting. All conversation turns are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from changewarden.llm.chat import ChatTemplate, format_conversations, build_span_mask
from tests.comparing import rows
from tests.llm.corpora import generate_text, table

COLUMNS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def test_template_round_trips_and_prevents_special_token_injection(byte_vocabulary):
    template = ChatTemplate(byte_vocabulary)
    rng = random.Random(8)
    pieces = [
        "\\",
        "<",
        "<turn>",
        "</turn>",
        "/turn>",
        "<says>",
        "<|endoftext|>",
        " ",
        "\n",
        "é",
    ]
    turns = [
        tuple("".join(rng.choices(pieces, k=k)) for k in (1, n % 7)) for n in range(500)
    ]
    formatted, _ = template.render(turns)
    assert template.parse(formatted) == turns
    special_tokens = template.tokenizer.get_added_tokens_decoder()
    assert (
        sum(
            token in special_tokens
            for token in template.tokenizer.encode(formatted).ids
        )
        == 1500
    )


def test_mask_covers_tokens_overlapping_a_span():
    token_offsets = np.array([(0, 2), (2, 5), (5, 6), (5, 6), (6, 9), (9, 12)])
    assert list(
        build_span_mask(np.array([(4, 6), (7, 7), (9, 10)]), token_offsets)
    ) == [0, 1, 1, 1, 0, 1]


@pytest.mark.parametrize(("part_bytes", "count"), [(1, 6), (1 << 20, 1)])
def test_orders_and_masks_edge_case_turns(session, byte_vocabulary, part_bytes, count):
    long_text = generate_text(1, 30_000)
    turns = [
        *((0, None, "no role"), (1, "assistant", " 🙂\\"), (1, "assistant", " 🙂\\")),
        *(
            (1, "user", "</turn>"),
            (2, "assistant", None),
            (None, "assistant", long_text),
        ),
    ]
    turns_df = table(session, [(None, *turn) for turn in reversed(turns)], **COLUMNS)
    parts = rows(format_conversations(turns_df, byte_vocabulary, part_bytes=part_bytes))
    _, _, texts, ids, masks = zip(*parts)

    template = ChatTemplate(byte_vocabulary)
    assert len(parts) == count
    assert template.parse("".join(texts)) == [
        (role or "", text or "") for _, role, text in turns
    ]
    assert (
        b"".join(ids)
        == np.uint32(template.tokenizer.encode("".join(texts)).ids).tobytes()
    )
    target_text = template.learned_text(b"".join(ids), b"".join(masks))
    assert target_text == f" 🙂\\</turn> 🙂\\</turn></turn>{long_text}</turn>"


def test_splits_only_oversized_conversations_regardless_of_turn_numbering(
    spread_session, byte_vocabulary
):
    sparse = [(1, n * 10**9, "user", "hi") for n in range(4)]
    oversized = [(2, min(n, 1500), "user", f"{n:04d}") for n in range(3000)]
    turns_df = table(spread_session, sparse + oversized, **COLUMNS)
    first, *parts = rows(
        format_conversations(turns_df, byte_vocabulary, part_bytes=2000)
    )

    template = ChatTemplate(byte_vocabulary)
    texts = [part[2] for part in parts]
    assert first[:2] == (1, 0) and template.parse(first[2]) == [("user", "hi")] * 4
    assert template.parse("".join(texts)) == [turn[2:] for turn in oversized]
    assert 1900 < max(map(len, texts)) < 2100


def test_empty_input_returns_empty_output(session, byte_vocabulary):
    assert format_conversations(
        table(session, [], **COLUMNS), byte_vocabulary
    ).isEmpty()
