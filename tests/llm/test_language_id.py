"""Tests for language identification using two synthetic languages."""

import pyarrow as pa
import pytest

from changewarden.llm.language_id import predict_language, train_language_model
from changewarden.llm.training import collect_stratified_sample
from tests.comparing import rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

SYLLABLES = {"north": "skr vik ul thor en ga", "south": "ba ko li mu ne ri sa tu"}


def make_labelled_docs() -> list[tuple]:
    labels = ["north"] * 40 + ["south"] * 160
    return [
        (n, generate_text(n, 60, SYLLABLES[label]), label)
        for n, label in enumerate(labels, 100)
    ]


@pytest.fixture(scope="module")
def model(session):
    return train_language_model(
        documents(
            session, [*make_labelled_docs(), *make_edge_case_rows(), (1, None, "none")]
        )
    )


def test_classifies_unseen_texts_and_rejects_unknown_scripts(model):
    texts = [
        generate_text(n, 12, syllables)
        for syllables in SYLLABLES.values()
        for n in range(50)
    ]
    labels, scores, accepted = model.predict(
        pa.array([*texts, "совсем другой язык"]), 0.5
    )
    assert (
        list(labels[:-1]) == ["north"] * 50 + ["south"] * 50 and min(scores[:-1]) > 0.9
    )
    assert list(accepted) == [True] * 100 + [False]


def test_prediction_uses_full_text_of_long_document(model):
    text = f"{generate_text(1, 5000, SYLLABLES['north'])} {generate_text(2, 60_000)}"
    assert list(model.predict(pa.array([text]), 0.5)[0]) == ["south"]


def test_only_texts_without_letters_are_undetermined(session, model):
    docs_df = documents(session, [*make_edge_case_rows(), (30, "12 € 🙂")])
    actual = rows(
        docs_df.withColumn("score", predict_language("text", model)), "text", "score.*"
    )
    undetermined = [
        (text, "und", 0, False) for text in (None, "", " \t\r\n", "12 € 🙂")
    ]
    assert [row for row in actual if row[1] == "und"] == undetermined
    assert len(actual) == len(make_edge_case_rows()) + 1 and all(
        0 <= row[2] <= 1 for row in actual
    )


def test_stratified_sample_respects_limits_and_balances_classes(session):
    docs_df = documents(session, make_labelled_docs() * 2)
    sample = collect_stratified_sample(
        docs_df, docs_df.selectExpr("doc_id", "lang AS label"), 60, 20_000
    )
    assert list(sample.population) == [40, 160] and 30 < len(sample.texts) < 60
    assert (
        sum(map(len, sample.texts.to_pylist())) <= 20_000
        and 0.3 < sample.classes.mean() < 0.7
    )
