"""Helpers for converting query results to Python values and comparing them in tests."""

import os
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from changewarden.crosscheck import duckdb_statements
from changewarden.sources.estate import SCHEMAS
from changewarden.storage.tables import Table

STATEMENTS = duckdb_statements()


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    return repr(value) if isinstance(value, list | dict) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [tuple(map(_to_comparable, row.values())) for row in table.to_pylist()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = _to_tuples(df.select(*columns or "*").toArrow())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str, order_by: str) -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[-1] for row in rows(df, *dict.fromkeys((order_by, column)))]


def read_output_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table from a job's output directory."""
    return Table.open(spark, f"{output_dir}/{name}").read()


def query_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the estate tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that a DataFrame matches the named DuckDB query's result, ignoring row order."""
    expected = query_duckdb(data_dir, STATEMENTS[query_name])
    assert df.columns == expected.column_names
    actual_counts = Counter(_to_tuples(df.toArrow()))
    expected_counts = Counter(_to_tuples(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:3]}, lacking: {missing[:3]}"
