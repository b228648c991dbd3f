"""Tests for SimHash fingerprints and block table lookups against brute-force references."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from changewarden.llm.frames import stage
from changewarden.llm.simhash import (
    find_near_fingerprints,
    with_fingerprints,
    with_neighbours,
)
from tests.comparing import rows
from tests.llm.corpora import documents, generate_text, table

ALL_BITS = 2**64 - 1


def test_fingerprint_bits_match_weighted_majority_of_distinct_words(session):
    texts = [
        generate_text(1, 200),
        "ab cd",
        "x" * 40 + " é",
        generate_text(2, 60_000),
        "",
    ]
    words_df = documents(
        session, enumerate({word for text in texts for word in text.split()})
    )
    hashes = dict(words_df.select("text", F.xxhash64("text")).collect())

    def compute_simhash(text: str) -> int:
        weighted_hashes = [
            (hashes[word], min(len(word), 12)) for word in set(text.split())
        ]
        return sum(
            (sum(w if h >> b & 1 else -w for h, w in weighted_hashes) > 0) << b
            for b in range(64)
        )

    input_rows = [
        *enumerate(texts),
        (1, "ab cd"),
        (5, None),
        (6, "?!"),
        (None, "CD, ab; cd"),
    ]
    actual = rows(with_fingerprints(documents(session, input_rows)))
    expected = [
        (None, compute_simhash("ab cd")),
        *enumerate(map(compute_simhash, texts)),
        (5, 0),
        (6, 0),
    ]
    assert [(doc_id, bits & ALL_BITS) for doc_id, bits in actual] == expected


def test_block_tables_find_each_neighbour_once_even_in_dense_clusters(session):
    rng, fingerprints = random.Random(6), []
    for centre in [rng.getrandbits(64)] * 150 + [
        rng.getrandbits(64) for _ in range(30)
    ] * 3:
        bits = centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        fingerprints.append(int.from_bytes(bits.to_bytes(8), signed=True))
    input_rows = [*enumerate(fingerprints), (999, None)]
    input_df = table(session, input_rows, doc_id=pa.int64(), fingerprint=pa.int64())

    def find_neighbours(bits: int) -> list[int]:
        return [
            n
            for n, other in enumerate(fingerprints)
            if ((bits ^ other) & ALL_BITS).bit_count() <= 3
        ]

    neighbours_df = find_near_fingerprints(input_df, tile_size=8)
    pairs = {
        (bits, fingerprints[n])
        for bits in fingerprints
        for n in find_neighbours(bits)
        if fingerprints[n] != bits
    }
    assert rows(
        neighbours_df.select("fingerprint", F.explode("near.fingerprint"))
    ) == sorted(pairs)
    expected = [
        (n, len(find_neighbours(bits)) - 1, find_neighbours(bits)[0])
        for n, bits in enumerate(fingerprints)
    ]
    actual = rows(with_neighbours(input_df), "doc_id", "n_near", "first_near_id")
    assert actual == [*expected, (999, None, None)]


def test_block_tables_are_not_broadcast_for_small_staged_input(
    session, monkeypatch, capsys
):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr("changewarden.llm.simhash.stage", explain_and_stage)
    input_df = table(
        session, list(enumerate(range(40))), doc_id=pa.int64(), fingerprint=pa.int64()
    )
    find_near_fingerprints(input_df, radius=9, blocks=11).explain()
    plans = capsys.readouterr().out
    assert "Join" in plans
    assert "Broadcast" not in plans


def test_empty_input_produces_no_fingerprints(session):
    assert with_neighbours(with_fingerprints(documents(session, []))).isEmpty()
