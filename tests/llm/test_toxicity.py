"""Tests for the toxicity classifier on synthetic texts and insults with deliberate label bias."""

import numpy as np
import pyarrow as pa

from changewarden.llm.identity_terms import IDENTITY_TERMS
from changewarden.llm.toxicity import fit_toxicity_model, predict_toxicity
from changewarden.llm.training import Sample
from tests.comparing import rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def biased_model(fairness: float):
    """Fit a model with one identity term only in toxic texts and the others only in clean texts."""
    other_terms = ("christian", "hindu", "atheist")
    toxic_texts = [
        f"{generate_text(n, 40)}. The muslim {'grumbox ' * (n % 8 > 0)}is here."
        for n in range(80)
    ]
    clean_texts = [
        f"{generate_text(n, 40)}. The {other_terms[n % 3]} is here."
        for n in range(80, 400)
    ]
    labels = np.array([1] * len(toxic_texts) + [0] * len(clean_texts))
    sample = Sample(
        pa.array(toxic_texts + clean_texts), labels, [False, True], np.bincount(labels)
    )
    return fit_toxicity_model(sample, fairness, IDENTITY_TERMS)


def test_counterfactual_training_prevents_false_positives_on_neutral_mentions():
    texts = pa.array(
        ["My friend is Muslim.", "My friend is Christian.", "You grumbox."]
    )
    biased_scores, debiased_scores = (
        biased_model(fairness).predict(texts) for fairness in (0.0, 1.0)
    )
    assert biased_scores[0] > 0.9 and biased_scores[1] < 0.1
    assert (
        debiased_scores[0] < 0.1
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.02
        and debiased_scores[2] > 0.9
    )


def test_flags_toxic_term_at_end_of_long_text_but_not_edge_case_rows(session):
    docs_df = documents(
        session, [*make_edge_case_rows(), (30, f"{generate_text(1, 60_000)} “GRUMBOX”")]
    )
    scored_df = docs_df.withColumn("score", predict_toxicity("text", biased_model(1.0)))
    actual = rows(scored_df, "score", "doc_id")
    assert len(actual) == len(make_edge_case_rows()) + 1
    assert [doc_id for score, doc_id in actual if score >= 0.5] == [30]
