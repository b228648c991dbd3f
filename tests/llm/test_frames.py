"""Tests for retrieving the full rows for the keys an operator selects."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewarden.llm.frames import select_one_row_per_key, stage, sanitize_text
from tests.comparing import rows
from tests.llm.corpora import documents


def drop_matching_text(docs_df: DataFrame, excluded_text: str) -> DataFrame:
    checksum = F.xxhash64(sanitize_text()).alias("checksum")
    keys_df = stage(
        docs_df.filter(sanitize_text() != excluded_text).select("doc_id", checksum)
    )
    return select_one_row_per_key(docs_df, sanitize_text(), keys_df)


def test_distinguishes_null_id_from_zero_and_removes_duplicates(session):
    input_rows = [(0, "a"), (None, "a"), (1, None), (1, "b"), (1, "c")] * 2
    docs_df = documents(session, input_rows)
    result_df = drop_matching_text(docs_df, "b")
    assert result_df.dtypes == docs_df.dtypes
    assert rows(result_df, "doc_id", "text") == [
        (None, "a"),
        (0, "a"),
        (1, None),
        (1, "c"),
    ]


def test_shuffles_rows_once_after_map_side_deduplication(spread_session, capsys):
    drop_matching_text(
        stage(documents(spread_session, [(1, "a"), (2, "b")])), "b"
    ).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    # After map-side deduplication, the row is shuffled as the partial aggregate's ``first``.
    assert re.findall(r"\b(row|first)#", " ".join(shuffle_inputs)) == ["first"]
