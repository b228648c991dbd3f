"""Tests for word splitting, hashing and per-word encoding against plain Python references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from changewarden.errors import UsageError
from changewarden.llm.tokenizing import TextEncoder, Vocabulary
from changewarden.llm.words import NON_WHITESPACE, Words
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

PIECES = [*" \n\t.,:!'sSaé1€_ \u0085 　́\x1cΣ", "'ll", "  ", "<|endoftext|>"]


def test_shingle_hashes_are_equal_iff_words_are_equal():
    long_words = [
        "a" * n + suffix for n in (7, 8, 15, 47, 48, 99) for suffix in ("", "b", "\0")
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 400, "a b"),
        *long_words,
        "a b",
        "b a",
        "a b a",
    ]
    expected = []
    for words in (re.findall(r"[^ \t-\r]+", text) for text in texts):
        expected += [
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
    hashes = Words(pa.array(texts), NON_WHITESPACE).shingles(3).hashes.tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    rng = random.Random(2)
    encoder = TextEncoder(vocabulary)
    for _ in range(3):
        texts = ["".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(2000)]
        actual = [
            np.frombuffer(ids.as_py(), "<u4") for ids in encoder.encode(pa.array(texts))
        ]
        assert list(map(list, actual)) == [
            encoder.tokenizer.encode(text).ids for text in texts
        ]


def test_bpe_rank_merging_matches_tokenizer_on_all_tokens_and_latin_characters(
    byte_vocabulary,
):
    encoder = TextEncoder(byte_vocabulary)
    texts = [token.decode(errors="ignore") for token in byte_vocabulary.ranks]
    texts += [f"a{char}b 1{char}2 {char}!{char}" for char in map(chr, range(0x260))]
    expected = [
        np.uint32(encoder.tokenizer.encode(text).ids).tobytes() for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert encoder.encode(pa.array(["", texts[300]])).to_pylist() == [
        b"",
        expected[300],
    ]


def test_rejects_tokenizer_incompatible_with_per_word_encoding(byte_vocabulary):
    prefix_space_definition = re.sub(
        r'("add_prefix_space": ?)false', r"\1true", byte_vocabulary.definition
    )
    with pytest.raises(UsageError, match="word by word"):
        Vocabulary(prefix_space_definition).require_word_tokens()
