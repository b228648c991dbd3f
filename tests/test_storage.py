"""Tests for output tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from changewarden.errors import UsageError
from changewarden.storage import tables
from changewarden.storage.folders import Location
from changewarden.storage.scratch import materialize, create_scratch_folder
from changewarden.storage.tables import Table
from tests.comparing import rows
from tests.stopping import stopped_while_writing


@pytest.fixture
def table(spark, output):
    return Table(Location(spark, output), key=["id"])


@pytest.fixture
def frame(spark):
    return lambda *data: spark.createDataFrame(
        list(data), "id bigint, value string"
    ).coalesce(1)


def test_replace_overwrites_all_rows_without_affecting_existing_readers(table, frame):
    snapshot = table.replace(frame((1, "a"))).append(frame((2, "b"))).read()
    assert rows(table.replace(frame((3, "c"))).read()) == [(3, "c")]
    assert rows(snapshot) == [(1, "a"), (2, "b")]


def test_upsert_replaces_all_rows_with_matching_key(table, frame):
    table.upsert(frame((1, "a"), (1, "b"), (2, "c"))).upsert(frame((1, "x"), (3, "y")))
    assert rows(table.upsert(frame((3, "z"))).read()) == [(1, "x"), (2, "c"), (3, "z")]


def test_only_changed_or_new_rows_are_written(table, frame):
    table.upsert_changed(frame((1, None), (2, "b"))).upsert_changed(
        frame((1, None), (2, "x"))
    )
    assert rows(table.read_last_write()) == [(2, "x")]
    assert rows(table.insert_new(frame((2, "y"), (3, "z"))).read_last_write()) == [
        (3, "z")
    ]
    assert table.insert_new(frame()).read().count() == 3


def test_failed_write_leaves_table_unchanged(table, frame):
    table.replace(frame((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            frame((2, "b")).withColumn("value", F.raise_error("value").cast("string"))
        )
    assert rows(table.read()) == [(1, "a")]
    assert rows(table.append(frame((3, "c"))).read()) == [(1, "a"), (3, "c")]


def test_files_without_commit_marker_are_not_read(table, frame, output):
    table.append(frame((1, "a")))
    frame((1, "half written")).write.parquet(f"{output}/commit=000002")
    assert rows(table.append(frame((2, "b"))).read()) == [(1, "a"), (2, "b")]


def test_compaction_preserves_rows_and_does_not_delete_old_commits(
    spark, table, frame, output
):
    table.upsert(frame((1, "a"), (2, "b"))).upsert(frame((1, "x")))
    obsolete_folders = Table.open(spark, output).compact()
    assert [Path(folder).name for folder in obsolete_folders] == [
        "commit=000001",
        "commit=000002",
    ]
    assert all(Path(folder).exists() for folder in obsolete_folders)
    assert rows(table.read_last_write()) == [(1, "x"), (2, "b")]


def test_merged_upserts_keep_latest_rows_after_interruption(
    spark, frame, output, monkeypatch
):
    monkeypatch.setattr(tables, "COMMITS_PER_MERGE", 2)
    table = Table(Location(spark, output) / "merged", key=["id"])
    table.upsert(frame((1, "a"), (2, "b"), (3, "c"))).upsert(
        frame((1, "d"))
    ).merge_recent()
    table.upsert(frame((2, "e"))).upsert(frame((2, "f"), (4, "g")))
    with stopped_while_writing(output, "merged", after_commits=1):
        table.merge_recent()

    expected = [(1, "d"), (2, "f"), (3, "c"), (4, "g")]
    reopened = Table(table.location, ["id"])
    assert rows(reopened.read()) == expected and len(reopened.read().inputFiles()) == 2
    reopened.merge_recent()
    assert rows(table.read()) == expected and len(table.read().inputFiles()) == 1


def test_partitioned_table_handles_empty_input_and_null_partition_values(
    spark, frame, output
):
    table = Table(Location(spark, output), partition_by=["id"])
    assert table.append(frame()).read().dtypes == frame().dtypes
    assert rows(table.append(frame((None, "a"), (1, "b"))).read()) == [
        (None, "a"),
        (1, "b"),
    ]


def test_opening_missing_table_raises_usage_error(spark, output):
    with pytest.raises(UsageError, match="no table"):
        Table.open(spark, output)


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark, frame):
    (file,) = materialize(frame((1, "a"))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(UsageError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "stage")
