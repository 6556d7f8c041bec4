"""Helpers for comparing Spark results with expected rows and DuckDB queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyloom.sources.schemas import TABLES

SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DECIMAL(38,0)": "decimal(38,0)",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a warehouse directory."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame has exactly these rows, in any order, within a float tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in result.description
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows(df, result.fetchall())


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of the part files in an output directory, without using Spark."""
    contents = (
        part_file.read_bytes().decode() for part_file in Path(output_dir).glob("part-*")
    )
    return sorted(line for text in contents for line in text.split("\n")[:-1])


def count_rows_written(table_path: Path | str, version: int) -> int:
    """Count the rows written by one commit to a stored table, without using Spark."""
    files = Path(table_path).glob(f"data/{version:010}-*/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def count_rows_scanned(df: DataFrame) -> int:
    """Execute a DataFrame and count the rows read by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    scans = (node for node in nodes if "parquet" in node.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_rows_shuffled(df: DataFrame) -> int:
    """Execute a DataFrame and count the rows written by its shuffles. AQE must be disabled."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        children = node.children()
        nodes += [children.apply(index) for index in range(children.size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total
