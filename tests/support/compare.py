"""Helpers for order-independent result comparison with a floating-point tolerance."""

import csv
import math
import re
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.csv
from pyspark.sql import DataFrame

from shelfscope.sources.tables import SCHEMAS


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(_to_tuples(table), key=_sort_key)


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, in the same order as `rows`."""
    return [dict(zip(df.columns, row)) for row in rows(df)]


def read_csv_records(*path_parts: str | Path) -> list[dict[str, str]]:
    """Read a directory of CSV files as dictionaries, independently of Spark's CSV reader."""
    csv_records = []
    for path in sorted(Path(*path_parts).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            csv_records.extend(csv.DictReader(csv_file))
    return csv_records


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        is_same = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_same, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in `input_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the query result."""
    actual = df.toArrow()
    expected = run_sql(sql, input_dir)
    assert _normalized_schema(actual) == _normalized_schema(
        expected
    ), f"{_normalized_schema(actual)} != {_normalized_schema(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_csv_matches_sql(csv_dir: str, sql: str, input_dir: str) -> None:
    """Assert that the rows in a directory of CSV files match the query result."""
    expected = run_sql(sql, input_dir)
    options = pyarrow.csv.ConvertOptions(column_types=expected.schema)
    paths = Path(csv_dir).glob("*.csv")
    tables = [pyarrow.csv.read_csv(path, convert_options=options) for path in paths]
    assert_same_rows(_to_tuples(pa.concat_tables(tables)), _to_tuples(expected))


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types without time zones or engine-specific list element names."""
    type_names = (
        re.sub(r"\[.*|(?<=<)\w+: ", "", str(field.type)) for field in table.schema
    )
    return list(zip(table.schema.names, type_names))


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in values
        ]
        for values in table.to_pydict().values()
    ]
    return list(zip(*columns))


def _sort_key(row: Sequence) -> tuple:
    exact = [
        (True, value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    floats = [round(value, 6) for value in row if isinstance(value, float)]
    return [value is None for value in row], exact, floats


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b
