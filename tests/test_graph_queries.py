"""Tests for commit, include and foreign key graph queries: join fallback and deep traversal."""

import pytest

from changewarden.operators.graphs import MAX_IN_TASK_ROWS
from changewarden.plans.branches.distances import branch_distances, measure_distances
from changewarden.plans.repositories.changelogs import (
    changelog_include_closure,
    resolve_includes,
)
from changewarden.plans.repositories.layout import MASTER_FOLDER
from changewarden.plans.scripts.dependencies import rank_tables, table_dependency_levels
from changewarden.sources.estate import Estate
from tests.comparing import assert_matches_sql, rows, values
from tests.estates import commit, repo, repo_file, run

DEPTH = 3000


def test_branch_distances_join_fallback_matches_sql(spark, awkward_dir):
    tables = map(Estate(spark, awkward_dir).table, ("runs", "git_commits"))
    assert_matches_sql(
        measure_distances(*tables, in_task_rows=28), awkward_dir, "branch_distances"
    )


def test_include_closure_join_fallback_matches_sql(spark, awkward_dir):
    tables = map(Estate(spark, awkward_dir).table, ("repos", "repo_files"))
    includes_df = resolve_includes(*tables, in_task_rows=5)
    assert_matches_sql(includes_df, awkward_dir, "changelog_include_closure")


def test_dependency_levels_join_fallback_matches_sql(spark, medium_dir):
    levels_df = rank_tables(
        Estate(spark, medium_dir).table("repo_files"), in_task_rows=3
    )
    assert_matches_sql(levels_df, medium_dir, "table_dependency_levels")


def test_merged_commits_are_counted_once_in_deep_history(spark, estate):
    tips = {10: ["origin/main"], 20: ["main", "qa"]}
    history = [commit(n, n - 1, n - 2, refs=tips.get(n)) for n in range(1, DEPTH + 1)]
    unrelated_commit = commit(-5, refs=["uat"])
    data_dir = estate(
        git_commits=[*history, unrelated_commit], runs=[run(head_commit_id=DEPTH)]
    )
    assert rows(branch_distances(spark, data_dir)) == [
        (1, "main", "origin/main", DEPTH - 10),
        (1, "qa", "qa", DEPTH - 20),
    ]


@pytest.mark.parametrize("depth", [30 * DEPTH, MAX_IN_TASK_ROWS + 1000])
def test_computes_distances_from_many_heads_to_old_branch_in_deep_history(
    spark, estate, depth
):
    tips = {5: ["prod"], depth: ["main"]}
    history = [commit(n, n - 1, n - 7, refs=tips.get(n)) for n in range(1, depth + 1)]
    heads = range(10, depth, 10)
    data_dir = estate(
        git_commits=history, runs=[run(n, head_commit_id=n) for n in heads]
    )
    assert rows(branch_distances(spark, data_dir), "run_id", "branch", "distance") == [
        row for n in heads for row in ((n, "main", 0), (n, "prod", n - 5))
    ]


def test_includes_are_traversed_to_any_depth(spark, estate):
    paths = [f"{MASTER_FOLDER}/master.xml", *(f"{n}.xml" for n in range(DEPTH))]
    files = [
        repo_file(parent, f'<log><include file="{child}"/></log>')
        for parent, child in zip(paths, paths[1:])
    ]
    includes_df = changelog_include_closure(
        spark, estate(repos=[repo()], repo_files=files)
    )
    assert values(includes_df, "rel_path", "depth") == paths


def test_foreign_keys_are_traversed_to_any_depth(spark, estate):
    ddl = "".join(
        f"CREATE TABLE t{n + 1} (id INT REFERENCES t{n});" for n in range(DEPTH)
    )
    levels_df = table_dependency_levels(
        spark, estate(repo_files=[repo_file("all.sql", ddl)])
    )
    assert rows(levels_df, "dep_level", "table_name") == [
        (n, f"t{n + 1}") for n in range(DEPTH)
    ]
