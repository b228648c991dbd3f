"""Tests for the CLI commands that list entry points, import directories and print rows."""

import json
import re
from pathlib import Path

from changewarden import cli
from changewarden.entry_points import discover_entry_points
from changewarden.sources.estate import Estate
from tests.comparing import rows
from tests.estates import write_file_tree, run


def test_list_prints_every_entry_point_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {
        line[0] for line in lines if len(line) == 2
    } == discover_entry_points().keys()


def test_every_entry_point_is_documented():
    markdown = (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8")
    assert (
        set(re.findall(r"(?m)^\| `(\w+)`", markdown)) == discover_entry_points().keys()
    )


def test_import_reads_logs_only_from_specified_file(spark, estate, tmp_path):
    root = write_file_tree(
        tmp_path / "runs", {"1/live.log": "a\nb\n", "1/other.log": "c"}
    )
    data_dir = estate(runs=[run(repo_id=5)])
    command = ["import", "log_lines", "--root", root, "--into", data_dir, "--append"]
    assert cli.main(command) == 2
    assert cli.main([*command, "--file", "live.log"]) == 0
    log_lines_df = Estate(spark, data_dir).table("log_lines")
    assert rows(log_lines_df, "repo_id", "line_no", "line") == [
        (5, 1, "a"),
        (5, 2, "b"),
    ]
