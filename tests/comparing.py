"""Helpers for comparing Spark results against DuckDB or plain Python results."""

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stallbook.mart.build import UNMATCHED_CSV
from stallbook.mart.tables import MART_TABLES, SOURCE_NOTES, UNMATCHED_SKU
from stallbook.plans import sql
from stallbook.schemas import INPUT_SCHEMAS
from stallbook.storage.store import Store

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DECIMAL(28,6)": "decimal(28,6)",
}


class Expected:
    """Cached results of running the library's SQL queries in DuckDB over an input folder."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        self._evaluated = set()
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(f"CREATE TABLE {table} AS SELECT * FROM '{files}'")

    def need(self, *names: str) -> "Expected":
        """Materialize the named queries and their dependencies as tables."""
        for name in names:
            for query_name in [*sql.resolve_dependencies(name), name]:
                if query_name not in self._evaluated:
                    self.connection.execute(
                        f"CREATE TABLE {query_name} AS {sql.render_query(query_name)}"
                    )
                    self._evaluated.add(query_name)
        return self

    def rows(self, query: str) -> list[tuple]:
        """Run a SQL query against the input and materialized tables and return its rows."""
        return self.connection.sql(query).fetchall()

    def table(self, name: str) -> list[tuple]:
        """Return the rows of the named query."""
        return self.need(name).rows(f"SELECT * FROM {name}")

    def types(self, name: str) -> list[tuple[str, str]]:
        """Return the named query's schema as (column name, Spark type) pairs."""
        duckdb_schema = self.need(name).rows(f"DESCRIBE {name}")
        return [
            (column, _DUCKDB_TO_SPARK_TYPES[duckdb_type])
            for column, duckdb_type, *_ in duckdb_schema
        ]


def collect_sorted_rows(table: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = zip(
            *(column.to_pylist() for column in table.toArrow().columns), strict=True
        )

    def sort_key(row: tuple) -> list:
        exact_values_first = sorted(
            enumerate(row), key=lambda cell: isinstance(cell[1], float | None)
        )
        return [(index, value is None, value) for index, value in exact_values_first]

    return sorted(map(tuple, table), key=sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows are equal, ignoring order and allowing a small tolerance for doubles."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(map(_values_match, actual_row, expected_row)) and len(
            actual_row
        ) == len(expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_mart_equal(store: Store, expected: Expected) -> None:
    """Assert that all nine stored tables and the unmatched SKU CSV match the expected results."""
    for table in set(MART_TABLES) - {SOURCE_NOTES}:
        assert store.read(table).dtypes == expected.types(table.name)
        assert_rows_equal(store.read(table), expected.table(table.name))
    notes = store.read(SOURCE_NOTES).filter("rule != ''").drop("rule")
    assert_rows_equal(notes, expected.table("source_files"))
    with Path(store.root.path, UNMATCHED_CSV, "page-00001.csv").open(
        encoding="utf-8"
    ) as csv_file:
        expected_rows = sorted(
            expected.table(UNMATCHED_SKU.name), key=lambda row: row[-1]
        )
        assert list(csv.reader(csv_file)) == [
            UNMATCHED_SKU.columns,
            *([*map(str, r)] for r in expected_rows),
        ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
