"""DuckDB reference queries for cross-checking the Spark plans on small datasets.

Each ``sql/<name>.sql`` file is one ``SELECT`` over the input tables, written for clarity rather
than scale. It may reference other query files by name.
"""

import re
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def duckdb_statements() -> dict[str, str]:
    """Return the reference queries by name, each with its dependencies inlined as CTEs."""
    queries = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def get_dependencies(name: str) -> list[str]:
        direct_deps = [
            table for table in _TABLE_NAME.findall(queries[name]) if table in queries
        ]
        return list(
            dict.fromkeys(
                n for table in direct_deps for n in (*get_dependencies(table), table)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{n} AS (\n{queries[n]})" for n in (*get_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(queries)}
