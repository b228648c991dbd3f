"""Tests for the masked model on a synthetic language where each word determines its neighbours."""

import random

import numpy as np
import pyarrow as pa
import pytest

from changewarden.llm.pseudo_likelihood import score_documents, train_masked_model
from changewarden.llm.window_network import CLASSES, WindowNetwork
from tests.comparing import rows
from tests.llm.corpora import documents, make_edge_case_rows

WORD_CYCLE = "ka le mi no pu qa re si to vu".split()


def make_cyclic_words(start: int, num_words: int) -> list[str]:
    return [WORD_CYCLE[(start + n) % len(WORD_CYCLE)] for n in range(num_words)]


@pytest.fixture(scope="module")
def model(session):
    texts = (" ".join(make_cyclic_words(n, 9000 + n)) for n in range(60))
    return train_masked_model(
        documents(session, [*enumerate(texts), (None, None), (0, "")])
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(model):
    words = make_cyclic_words(3, 300)
    texts = pa.array(
        [" ".join(words), " ".join(random.Random(7).sample(words, len(words)))]
    )
    ordered_perplexity, shuffled_perplexity = model.score(texts)[2].to_pylist()
    assert ordered_perplexity < 2 and shuffled_perplexity > len(WORD_CYCLE)


def test_masked_token_distribution_depends_only_on_left_and_right_context(model):
    def predict_probs(*token_ids: int) -> np.ndarray:
        network = WindowNetwork(model.parameters)
        targets = np.arange(CLASSES)[:, None]
        return np.exp(
            [network.log_probabilities(np.array(token_ids), t)[0] for t in targets]
        )

    baseline = predict_probs(1, 2, 3, 4, 5)
    assert (
        baseline.sum() == pytest.approx(1)
        and (baseline == predict_probs(1, 2, 9, 4, 5)).all()
    )
    assert (baseline != predict_probs(1, 9, 3, 4, 5)).any() and (
        baseline != predict_probs(1, 2, 3, 9, 5)
    ).any()


def test_batch_scores_match_single_document_scores(session, model):
    texts = [
        text for (text,) in rows(documents(session, make_edge_case_rows()), "text")
    ]
    scored_df = score_documents(documents(session, list(enumerate(texts))), model)
    actual = [(texts[doc_id], *score) for doc_id, *score in rows(scored_df)]
    assert len(actual) == len(make_edge_case_rows()) and actual[:2] == [
        (None, 0, 0, None),
        ("", 0, 0, None),
    ]
    assert max(token_count for _, token_count, _, _ in actual) == 60_000
    for text, _, log_likelihood, _ in actual:
        assert log_likelihood == pytest.approx(
            model.score(pa.array([text or ""]))[1][0], rel=1e-4
        )


@pytest.fixture(scope="module")
def narrow_model(session):
    """Train a model with only WORD_CYCLE in its lexicon; out-of-vocabulary words share a suffix."""
    texts = [
        " ".join(make_cyclic_words(0, 2000)),
        "blorfing " * 40,
        "snarfing " * 3,
        "zwirfing",
    ]
    model = train_masked_model(
        documents(session, list(enumerate(texts))), len(WORD_CYCLE), rounds=1
    )
    assert len(model.lexicon.keys) == len(WORD_CYCLE)
    return model


def test_out_of_vocabulary_token_is_scored_by_frequency(session, narrow_model):
    texts = [
        f"ka {word} mi" for word in ("blorfing", "snarfing", "zwirfing", "unseeing")
    ]
    scored_df = score_documents(
        documents(session, list(enumerate(texts))), narrow_model
    )
    log_likelihoods = np.array(
        [score for _, score in rows(scored_df, "doc_id", "log_likelihood")]
    )
    assert np.exp(log_likelihoods - log_likelihoods[-1]) == pytest.approx(
        [40, 3, 1, 1], rel=1e-4
    )
    assert narrow_model.score(pa.array(texts))[1] == pytest.approx(
        log_likelihoods, rel=1e-5
    )


def test_rare_tokens_are_scored_per_row_with_null_or_duplicate_ids(
    session, narrow_model
):
    ids = [None, None, 1, 1, 1]
    texts = [
        "snarfing",
        "blorfing " * 2,
        "ka le mi",
        *["blorfing snarfing ka blorfing"] * 2,
    ]
    actual = rows(
        score_documents(documents(session, list(zip(ids, texts))), narrow_model)
    )
    token_counts, log_likelihoods, perplexities = narrow_model.score(pa.array(texts))
    assert [row[:2] for row in actual] == list(zip(ids, token_counts))
    assert [row[2] for row in actual] == pytest.approx(log_likelihoods, rel=1e-5)
    assert [row[3] for row in actual] == pytest.approx(
        perplexities.to_pylist(), rel=1e-4
    )


def test_empty_corpus_produces_uniform_model(session):
    untrained_model = train_masked_model(documents(session, []), rounds=1)
    assert untrained_model.score(pa.array(["any words"]))[2].to_pylist() == [
        pytest.approx(32, rel=1e-4)
    ]
