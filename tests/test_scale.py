"""Scalability tests: skewed keys, very large rows and physical plan checks."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from changewarden.entry_points import discover_entry_points, parameters
from changewarden.operators.joins import batch_range_filter
from changewarden.operators.sequences import BLOCK_SIZE
from changewarden.plans.repositories.checksums import hash_trees
from changewarden.sources.estate import Estate
from changewarden.storage.folders import Location
from changewarden.storage.tables import Table
from tests.awkward_estate import generate_edge_case_tables
from tests.comparing import assert_matches_sql, rows
from tests.estates import run_report, repo_file, run, step, write_estate
from tests.giant_estate import generate_large_tables
from tests.side_by_side import side_by_side

ENTRY_POINTS = discover_entry_points()
TABLE_ENTRY_POINTS = sorted(
    name for name, entry in ENTRY_POINTS.items() if "data_dir" in parameters(entry)
)

LARGE_INPUT_SIZE = 20_000


@pytest.fixture(scope="module")
def giant_dir(spark, tmp_path_factory) -> str:
    return write_estate(
        tmp_path_factory.mktemp("giant"), **generate_large_tables(LARGE_INPUT_SIZE)
    )


@pytest.fixture(scope="module")
def hot_run_dir(spark, tmp_path_factory) -> str:
    """Skew run 1: its steps and log lines each span several blocks and repeat one row thousands of times."""
    tables = generate_edge_case_tables(seed=3)
    for name, sequence_col in (("run_steps", "step_no"), ("log_lines", "line_no")):
        other_rows = [row for row in tables[name] if row["run_id"] != 1]
        skewed_rows = [
            row | {"run_id": 1, sequence_col: 5 * i}
            for i, row in enumerate(other_rows, -10)
        ]
        tables[name] = other_rows + skewed_rows + [skewed_rows[99]] * 2 * BLOCK_SIZE
    return write_estate(tmp_path_factory.mktemp("hot"), **tables)


def test_distributed_sort_produces_same_tree_checksums(spread_session, awkward_dir):
    checksums = hash_trees(
        Estate(spread_session, awkward_dir).table("repo_files"), bytes_per_sort=500
    )
    assert_matches_sql(checksums, awkward_dir, "tree_checksums")


def test_tree_with_few_large_files_uses_distributed_sort(spread_session, estate):
    files = [repo_file(f"{n}.sql", str(n) * 999) for n in range(3)]
    data_dir = estate(repo_files=[*files, repo_file("empty.sql", "", repo_id=2)])
    checksums = hash_trees(
        Estate(spread_session, data_dir).table("repo_files"), bytes_per_sort=500
    )
    assert sum("/trees-" in file for file in checksums.inputFiles()) == 3
    assert_matches_sql(checksums, data_dir, "tree_checksums")


def test_checks_every_column_in_large_script(spark, giant_dir):
    findings = ENTRY_POINTS["full_ruleset_check"](spark, giant_dir)
    uncommented = findings.filter("rule_id = 'HR201'").groupBy().sum("violation_count")
    assert uncommented.first()[0] == 2 * LARGE_INPUT_SIZE


def test_large_trace_round_trips_without_truncation(spark, estate):
    trace = "x" * 21_000_000
    data_dir = estate(runs=[run()], run_steps=[step(1, "sync", trace=trace)])
    report = ENTRY_POINTS["publish_run_reports"](spark, data_dir).first().report
    loaded = ENTRY_POINTS["ingest_run_reports"](
        spark, estate(run_reports=[run_report(report)])
    )
    assert rows(loaded.selectExpr("length(trace)")) == [(len(trace),)]


def get_physical_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, list[str]]:
    """Capture the physical plan of every write, keyed by the session's ``test.case`` setting."""
    plans = defaultdict(list)
    original_write = DataFrame.write.fget

    def write_spy(df: DataFrame):
        plans[df.sparkSession.conf.get("test.case", "")].append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write_spy))
    return plans


@pytest.mark.parametrize("name", TABLE_ENTRY_POINTS)
@side_by_side
def test_plans_avoid_cross_joins_row_udfs_and_partitioning_by_content(
    spark, small_dir, written_plans, name
):
    session = spark.newSession()
    session.conf.set("test.case", name)
    plans = [
        get_physical_plan(ENTRY_POINTS[name](session, small_dir)),
        *written_plans[name],
    ]
    forbidden_pattern = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|partitioning\([^()]*\bcontent#"
    assert not re.findall(forbidden_pattern, "\n".join(plans))


@pytest.mark.parametrize(
    ("name", "wide_column"),
    [
        ("master_changelog", "content"),
        ("missing_layout", "content"),
        ("rollback_pairs", "content"),
        ("script_name_parts", "content"),
        ("run_durations", "trace"),
    ],
)
def test_unused_wide_columns_are_pruned(spark, small_dir, name, wide_column):
    scans = re.findall(
        "ReadSchema: (.*)", get_physical_plan(ENTRY_POINTS[name](spark, small_dir))
    )
    assert scans and not [columns for columns in scans if f"{wide_column}:" in columns]


def test_repository_checks_share_two_repo_files_scans(spark, small_dir):
    plan = get_physical_plan(ENTRY_POINTS["outdated_passes"](spark, small_dir))
    assert len(re.findall(r"Location: .*repo_files\.parquet", plan)) == 2
    assert len(re.findall(r"PushedFilters: .*StringStartsWith\(rel_path", plan)) == 2


def test_batch_key_range_is_pushed_down_to_stored_table(spark, output):
    table = (
        Table(Location(spark, output), key=["id"])
        .upsert(spark.range(9))
        .upsert(spark.range(3))
    )
    new_rows = table.without_stored_keys(spark.range(7, 12))
    pushed_filters = re.findall("PushedFilters: (.*)", get_physical_plan(new_rows))
    assert len(pushed_filters) == 2 and all(
        "GreaterThanOrEqual(id,7)" in scan for scan in pushed_filters
    )


def test_outlier_key_does_not_widen_batch_range_filter(spark):
    batch = spark.range(99_000, 100_000).union(spark.range(5, 6))
    assert spark.range(100_000).filter(batch_range_filter(batch, "id")).count() == 1001
