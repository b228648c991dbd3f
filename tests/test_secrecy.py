"""Tests for masking secrets in job output and detecting leaks. All secrets here are fake."""

import pytest
from changewarden.plans.secrecy.committed import committed_secret_scan
from changewarden.sources.estate import Estate
from changewarden.storage.folders import Location
from changewarden.storage.tables import Table
from tests.comparing import rows, values
from tests.estates import at, log_line, repo_file, run


@pytest.mark.parametrize(
    "secret", ["tk_12345678", "a.b*c$1(x)\\d", "!@#$%^&*", "пароль", "-a b\nc-d-"]
)
def test_secret_matches_only_between_non_word_characters(spark, estate, secret):
    matching = {
        "alone": secret,
        "framed": f"x={secret};",
        "second": f"x{secret} é{secret}é",
    }
    non_matching = {
        "prefixed": f"_{secret}",
        "suffixed": f"{secret}9",
        "cut": secret[:-1],
    }
    files = [
        repo_file(path, content) for path, content in (matching | non_matching).items()
    ]
    data_dir = estate(runs=[run(repo_id=9, secrets=[secret])], repo_files=files)
    assert rows(committed_secret_scan(spark, data_dir), "rel_path") == [
        (path,) for path in matching
    ]


def test_secret_scan_counts_distinct_runs_per_file(spark, estate):
    runs = [
        run(
            run_id,
            started_at=at(days=run_id),
            secrets=["shared_pw", f"own_token_{run_id}"] * 2,
        )
        for run_id in range(1, 6)
    ]
    files = [
        repo_file("a", "shared_pw own_token_1"),
        repo_file("b", "own_token_1 own_token_2"),
    ]
    assert rows(committed_secret_scan(spark, estate(runs=runs, repo_files=files))) == [
        (1, "a", 2, 5, at(days=5)),
        (1, "b", 2, 2, at(days=2)),
    ]


def test_secret_columns_are_masked_on_write_after_rename_and_join(
    spark, estate, output
):
    runs = Estate(spark, estate(runs=[run(secrets=["made-up-token"])])).table("runs")
    unmasked = runs.withColumnRenamed("db_password", "login").join(
        runs.select("run_id"), "run_id"
    )
    written = Table(Location(spark, output)).replace(unmasked).read()
    assert rows(written, "login", "secrets", "db_user") == [
        ("***", "***", "scratch_admin")
    ]
    assert "made-up" not in str(rows(written))
