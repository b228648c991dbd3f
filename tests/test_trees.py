"""Tests for reading and writing directory trees."""

import tarfile
import zipfile
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from changewarden.plans.run_reports.ingest import ingest_run_reports
from changewarden.plans.run_reports.publish import (
    export_run_folders,
    publish_execution_logs,
)
from changewarden.plans.scripts.ingest import ingest_script_trees
from changewarden.plans.workspaces.archives import classify_entries
from changewarden.sources import folder_tables
from changewarden.sources.archives import load_archive_entries
from changewarden.sources.estate import SCHEMAS
from changewarden.sources.trees import list_tree, write_files
from tests.comparing import rows, read_output_table
from tests.estates import START, write_file_tree, repo, run, step


def test_ingests_scripts_byte_for_byte_from_hidden_and_nested_paths(
    spark, tmp_path, output
):
    scripts = {
        "1/.hidden/_a.sql": "\N{BYTE ORDER MARK}SELECT 'ñ';\r\n",
        "1/dir.sql/año 100%20 [x]*.SQL": "",
        "2/a/b/c/d/e/f.sql": "\x00",
    }
    root = tmp_path / "trees"
    write_file_tree(
        root, scripts | {"1/a.sql.txt": "x", "loose.sql": "x", "no-repo/a.sql": "x"}
    )
    (root / "1/link.sql").symlink_to(root / "loose.sql")
    (root / "1/loop").symlink_to(root)
    original_mtimes = {path: path.lstat().st_mtime_ns for path in root.rglob("*")}

    result = ingest_script_trees(spark, str(root), output)

    assert rows(result) == [
        (int(path[0]), path[2:], Path(path).name, len(content.encode()), content)
        for path, content in scripts.items()
    ]
    assert read_output_table(spark, output, "scripts").count() == 3
    assert {
        path: path.lstat().st_mtime_ns for path in root.rglob("*")
    } == original_mtimes


def test_missing_directory_returns_empty_result(spark, tmp_path):
    assert ingest_script_trees(spark, str(tmp_path / "absent")).isEmpty()


def test_scan_fails_on_non_utf8_filename(spark, tmp_path):
    with pytest.raises(Exception, match="is not UTF-8"):
        ingest_script_trees(spark, write_file_tree(tmp_path, {"1/caf\udce9.sql": ""}))


def test_scan_fails_on_unreadable_directory(spark, tmp_path):
    (tmp_path / "loop").symlink_to(tmp_path / "loop")
    with pytest.raises(Exception, match="OSError"):
        ingest_script_trees(spark, str(tmp_path / "loop"))


def test_distributed_listing_returns_all_entries(spark, tmp_path):
    write_file_tree(
        tmp_path, {f"1/{a}/{b}/{c}/x": "" for a in "ab" for b in "cde" for c in "fg"}
    )
    listing = list_tree(spark, tmp_path.as_uri(), folders_per_visit=2)
    expected_paths = [
        (str(path.relative_to(tmp_path)),) for path in tmp_path.rglob("*")
    ]
    assert rows(listing, "path") == sorted(expected_paths)


def test_loads_directories_as_source_tables(spark, tmp_path):
    files = {
        "7/.git/HEAD": "x",
        "7/day/report.json": "{\n}",
        "7/live.log": "a\r\n\nb\n",
    }
    root = write_file_tree(tmp_path, files)
    runs = spark.createDataFrame([(7, 3)], "run_id bigint, repo_id bigint")
    tables = {
        "repo_files": folder_tables.load_repo_files(spark, root),
        "input_files": folder_tables.load_input_files(spark, root),
        "rule_reports": folder_tables.load_rule_reports(spark, root, "day/report.json"),
        "run_reports": folder_tables.load_run_reports(spark, root),
        "log_lines": folder_tables.load_log_lines(spark, root, "live.log", runs),
    }
    for name, table in tables.items():
        assert (
            table.schema.simpleString()
            == StructType.fromDDL(SCHEMAS[name]).simpleString()
        )
    assert rows(tables["repo_files"], "rel_path", "kind") == [
        ("day", "dir"),
        ("day/report.json", "file"),
        ("live.log", "file"),
    ]
    assert rows(tables["rule_reports"], "run_id", "body") == [(7, "{\n}")]
    assert rows(tables["log_lines"], "line_no", "line") == [(1, "a"), (2, ""), (3, "b")]


def test_lists_and_classifies_tar_entries_without_extracting(spark, tmp_path):
    members = {
        "src": tarfile.DIRTYPE,
        "../../evil": tarfile.REGTYPE,
        "pipe": tarfile.FIFOTYPE,
    }
    (tmp_path / "7").mkdir()
    with tarfile.open(tmp_path / "7/back.tgz", "w:gz") as archive:
        for name, member_type in members.items():
            member = tarfile.TarInfo(name)
            member.type = member_type
            archive.addfile(member)

    entries = classify_entries(load_archive_entries(spark, str(tmp_path), "back.tgz"))

    assert rows(entries, "run_id", "entry_no", "entry_name", "kind", "decision") == [
        (7, 1, "src", "dir", "kept"),
        (7, 2, "../../evil", "file", "escapes"),
        (7, 3, "pipe", "fifo", "special_kind"),
    ]
    assert len(list(tmp_path.rglob("*"))) == 2


def test_lists_zip_entries_and_fails_on_corrupt_archive(spark, tmp_path):
    root = write_file_tree(tmp_path, {"7/cut.zip": "PK"})
    with zipfile.ZipFile(tmp_path / "7/back.zip", "w") as archive:
        archive.mkdir("src")
        archive.writestr("src/año.sql", "SELECT 1;")
    assert rows(load_archive_entries(spark, root, "back.zip")) == [
        (7, 1, "src/", "dir", 0),
        (7, 2, "src/año.sql", "file", 9),
    ]
    with pytest.raises(PythonException, match="cut.zip is damaged"):
        load_archive_entries(spark, root, "cut.zip").collect()


def test_exported_reports_round_trip(spark, estate, output, tmp_path):
    data_dir = estate(
        repos=[repo(base_branch="main")],
        runs=[run(1), run(2)],
        run_steps=[step(1, "sync", "FAILED", error="no", trace="a\nb")],
    )
    export_run_folders(spark, data_dir, output)
    manifest = rows(
        read_output_table(spark, output, "exported_files"), "path", "folder"
    )
    files = {f"1/{path}": Path(folder, path).read_text() for path, folder in manifest}
    assert [
        files[f"1/2025-03-04/2025-03-04_09-15-02_{n}/execution.log"] for n in (1, 2)
    ] == [
        row[1]
        for row in rows(publish_execution_logs(spark, data_dir), "run_id", "document")
    ]

    reports = folder_tables.load_run_reports(
        spark, write_file_tree(tmp_path / "delivered", files)
    )
    reports.write.parquet(str(tmp_path / "again/run_reports.parquet"))
    loaded = ingest_run_reports(spark, str(tmp_path / "again"))
    assert rows(
        loaded, "run_status", "started_at", "base_branch", "step_name", "trace"
    ) == [
        ("ABORTED", START, "main", None, None),
        ("FAILED", START, "main", "sync", "a\nb"),
    ]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files = spark.createDataFrame([("../escaped", "x")], "path string, content string")
    with pytest.raises(PythonException, match="unsafe path"):
        write_files(files, str(tmp_path / "root")).collect()
    assert not (tmp_path / "escaped").exists()
