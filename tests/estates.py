"""Row factories and writers for small estates. All names, tokens and passwords are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changewarden.sources.estate import SCHEMAS

START = datetime(2025, 3, 4, 9, 15, 2, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from the start of the first run."""
    return START + timedelta(**offset)


def write_estate(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table and create other missing tables as empty."""
    for name, ddl in SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            pq.write_table(pa.Table.from_pylist(tables.get(name, []), schema), path)
    return str(folder)


def write_file_tree(root: Path, files: dict[str, str]) -> str:
    """Write files with the given contents under ``root``."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
    return str(root)


def repo(repo_id: int = 1, **fields) -> dict:
    return {"repo_id": repo_id, "repo_name": f"db-{repo_id}"} | fields


def repo_file(rel_path: str, content: str | None, repo_id: int = 1, **fields) -> dict:
    return {
        "repo_id": repo_id,
        "rel_path": rel_path,
        "kind": "file",
        "content": content,
    } | fields


def script(rel_path: str, content: str | None, run_id: int = 1, **fields) -> dict:
    return {
        "run_id": run_id,
        "rel_path": rel_path,
        "kind": "file",
        "content": content,
    } | fields


def run(run_id: int = 1, **fields) -> dict:
    return {
        "run_id": run_id,
        "repo_id": 1,
        "developer": "dev_a",
        "started_at": START,
        "ended_at": at(seconds=39),
        "keep_workspace": False,
        "db_host": "localhost",
        "db_port": 40001,
        "alias_port": 5432,
        "db_name": "scratchdb",
        "db_user": "scratch_admin",
        "db_password": "made-up-admin-password",
        "deploy_password": "made-up-deploy-password",
    } | fields


def step(step_no: int, step_name: str, status: str | None = "PASSED", **fields) -> dict:
    defaults = {"run_id": 1, "cancelled": False, "duration_ms": 0}
    return (
        defaults
        | {"step_no": step_no, "step_name": step_name, "status": status}
        | fields
    )


def commit(
    commit_id: int, *parent_ids: int | None, refs: list | None = None, repo_id: int = 1
) -> dict:
    parents = dict(zip(("parent_id", "merge_parent_id"), parent_ids))
    return {
        "commit_id": commit_id,
        "repo_id": repo_id,
        "committed_at": START,
        "refs": refs,
    } | parents


def log_line(line_no: int, line: str | None, **fields) -> dict:
    defaults = {"run_id": 1, "repo_id": 1, "arrived_at": START}
    return defaults | {"line_no": line_no, "line": line} | fields


def event(step_name: str, done: bool, event_at: datetime, **fields) -> dict:
    defaults = {"run_id": 1, "failed": False, "arrived_at": event_at}
    return (
        defaults | {"step_name": step_name, "done": done, "event_at": event_at} | fields
    )


def rule(rule_id: str, find_regex: str | None = None, **fields) -> dict:
    defaults = {"severity": "MAJOR", "title": f"Rule {rule_id}", "is_enabled": True}
    return defaults | {"rule_id": rule_id, "find_regex": find_regex} | fields


def _as_body(body: dict | str | None) -> str | None:
    return json.dumps(body) if isinstance(body, dict) else body


def rule_report(body: dict | str | None, run_id: int = 1, **fields) -> dict:
    return {"run_id": run_id, "received_at": START, "body": _as_body(body)} | fields


def run_report(body: dict | str | None, report_id: int = 1, **fields) -> dict:
    defaults = {"report_id": report_id, "repo_id": 1, "received_at": START}
    return defaults | {"body": _as_body(body)} | fields
