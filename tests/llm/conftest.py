"""Shared Spark session and vocabulary fixtures for the corpus tests."""

import pytest

from changewarden.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from changewarden.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def session(spark):
    """Return a session with few shuffle partitions, as these tests run many stages on few rows."""
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", "3")
    return test_session


@pytest.fixture(scope="session")
def byte_vocabulary() -> Vocabulary:
    return Vocabulary.load(BYTE_VOCABULARY)


@pytest.fixture(scope="session", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def vocabulary(request) -> Vocabulary:
    return Vocabulary.load(request.param)
