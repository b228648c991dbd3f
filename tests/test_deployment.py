"""Tests for deployment plans and gap detection on synthetic changelogs."""

import pytest

from changewarden.operators.graphs import MAX_IN_TASK_ROWS
from changewarden.plans.repositories.deployment import deployment_gaps, plan_deployments
from changewarden.plans.repositories.layout import INPUT_FOLDER, MASTER_FOLDER
from changewarden.sources.estate import Estate
from tests.comparing import rows
from tests.estates import repo, repo_file

MASTER = f"{MASTER_FOLDER}/master.xml"
FILES_WITH_ALL_ENTRY_TYPES = (
    {
        MASTER: """<log><include file="db/one.xml"/><include file="db/two.xml"/>
        <includeAll path="db/all/"/><include file="N0006_TA_F.sql"/></log>""",
        "db/one.xml": """<log>
        <changeSet><sqlFile path="gone.sql"/><tagDatabase tag="v1"/></changeSet>
        <include file="two.xml" relativeToChangelogFile="true"/>
        <changeSet><sqlFile path="../N0002_TA_B.sql" relativeToChangelogFile="true"/>
            <rollback><sqlFile path="N0003_TA_C.sql"/></rollback></changeSet></log>""",
        "db/two.xml": """<log><include file="db/one.xml"/>
        <changeSet><sqlFile path="N0001_TA_A.sql"/><tagDatabase tag="v2"/></changeSet></log>""",
        "db/all/N0004_TA_D.sql": "",
        "db/all/deep/z.xml": """<log><changeSet>
        <sqlFile path="N0001_TA_A.sql"/><sqlFile path="N0005_TA_E.sql"/></changeSet></log>""",
        "db/all_not/N0007_TA_G.sql": "",
        "n0001_ta_a_rb.SQL": "",
    }
    | {f"N000{n}_TA_{'ABCDEF'[n - 1]}.sql": "" for n in (1, 2, 3, 5, 6)}
)


def changelog(*scripts: str, include: str = "") -> str:
    change_sets = "".join(
        f'<changeSet><sqlFile path="{path}"/></changeSet>' for path in scripts
    )
    return f'<log><include file="{include}"/>{change_sets}</log>'


def test_only_changelogs_reachable_from_master_run_scripts(spark, estate):
    files = {
        f"{MASTER_FOLDER}/master.xml": changelog(
            "sql\\N0001_TA_A.sql", include="one.xml"
        ),
        "one.xml": changelog(
            "gone.sql", "./gone.sql", "", "N0003_TA_LOST.sql", include="one.xml"
        ),
        "orphan.xml": changelog("N0002_TA_B.sql", "unnoticed.sql"),
        "sql/N0001_TA_A.sql": "",
        "sql/N0001_TA_A_RB.sql": "",
        "N0002_TA_B.sql": "",
        "N0003_TA_LOST.sql": None,
        f"{INPUT_FOLDER}N0004_TA_PENDING.sql": "",
        "notes.sql": "",
    }
    data_dir = estate(
        repos=[repo()], repo_files=[repo_file(*file) for file in files.items()]
    )
    assert rows(deployment_gaps(spark, data_dir), "rel_path", "gap") == [
        ("N0002_TA_B.sql", "never_run"),
        ("N0003_TA_LOST.sql", "missing"),
        ("gone.sql", "missing"),
    ]


@pytest.fixture
def varied_dir(estate) -> str:
    return estate(
        repos=[repo()],
        repo_files=[repo_file(*f) for f in FILES_WITH_ALL_ENTRY_TYPES.items()],
    )


def test_deploys_folders_relative_paths_and_included_scripts_but_not_rollbacks(
    spark, varied_dir
):
    assert rows(deployment_gaps(spark, varied_dir), "rel_path", "gap") == [
        ("N0003_TA_C.sql", "never_run"),
        ("db/all_not/N0007_TA_G.sql", "never_run"),
        ("gone.sql", "missing"),
    ]


@pytest.mark.parametrize("in_task_rows", [MAX_IN_TASK_ROWS, 1])
def test_scripts_are_ordered_by_first_reference(spark, varied_dir, in_task_rows):
    tables = map(Estate(spark, varied_dir).table, ("repos", "repo_files"))
    assert rows(plan_deployments(*tables, in_task_rows).drop("repo_id")) == [
        (1, "gone.sql", "db/one.xml", None, None, None),
        (2, "N0001_TA_A.sql", "db/two.xml", "v1", 5, "n0001_ta_a_rb.SQL"),
        (3, "N0002_TA_B.sql", "db/one.xml", "v2", 4, None),
        (4, "db/all/N0004_TA_D.sql", MASTER, "v2", 3, None),
        (5, "N0005_TA_E.sql", "db/all/deep/z.xml", "v2", 2, None),
        (6, "N0006_TA_F.sql", MASTER, "v2", 1, None),
    ]


def test_sample_repos_using_include_all_have_one_never_run_script(spark, large_dir):
    masters_df = (
        Estate(spark, large_dir)
        .table("repo_files")
        .filter("content LIKE '%<includeAll%'")
    )
    gaps_df = deployment_gaps(spark, large_dir).join(masters_df, "repo_id", "left_semi")
    assert gaps_df.filter("gap = 'never_run'").count() == 1
