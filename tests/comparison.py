"""Compare a plan's output with the result of its reference SQL in DuckDB."""

from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from quadflow.plans import sql
from quadflow.schemas import INPUT_TABLES

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "TIMESTAMP[]": "array<timestamp_ntz>",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def create_database(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory database with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'"
        )
    return connection


def fetch_rows(tables_dir: str, query: str) -> list[tuple]:
    """Run a query against the input tables and the shared SQL definitions, and return its rows."""
    return create_database(tables_dir).sql(sql.prepend_definitions(query)).fetchall()


def assert_matches_sql(
    result_df: DataFrame, statement_name: str, tables_dir: str
) -> int:
    """Assert that the schema and rows match the reference SQL, ignoring row order. Return the row count."""
    connection = create_database(tables_dir)
    reference = connection.sql(sql.load_statement(statement_name))
    assert result_df.dtypes == [
        (column, _SPARK_TYPES[str(data_type)])
        for column, data_type in zip(reference.columns, reference.types)
    ]
    actual = Counter(map(_normalize_value, result_df.collect()))
    expected = Counter(map(_normalize_value, reference.fetchall()))
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:2]}\n{len(extra)} extra: {extra[:2]}"
    return expected.total()


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value
