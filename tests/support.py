"""Test helpers for comparing results and building small tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from decimal import Decimal
from functools import cache
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.plain_sql import build_standalone_sql
from ordermill.sources.marketplace import Marketplace
from ordermill.sources.schemas import TABLES, to_ddl
from ordermill.sources.small_tables import create_small_dataframe

Record = dict[str, Any]


def collect_records(df: DataFrame) -> list[Record]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(
    rows: DataFrame | Iterable[Record], *key_columns: str
) -> dict[Any, Record]:
    """Return the rows indexed by key, asserting that the key is unique."""
    records = collect_records(rows) if isinstance(rows, DataFrame) else list(rows)
    by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in records
    }
    assert len(by_key) == len(records)
    return by_key


def is_close(actual: Any, expected: Any, tolerance: float = 1e-9) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            is_close(actual[k], expected[k], tolerance) for k in actual
        )
    return actual == expected


def assert_same_rows(
    actual: Sequence[Record], expected: Sequence[Record], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within the tolerance."""

    def sort_key(row: Record) -> list[str]:
        return [
            repr(row[name]) for name in sorted(row) if isinstance(row[name], str | int)
        ]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def money(cents: int | None) -> Decimal | None:
    return None if cents is None else Decimal(cents).scaleb(-2)


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
    return connection


@cache
def stated(data_dir: str, query_name: str) -> list[Record]:
    """Run one of the library's standalone SQL queries in DuckDB and return its rows."""
    return (
        create_duckdb_connection(data_dir)
        .sql(build_standalone_sql(query_name))
        .to_arrow_table()
        .to_pylist()
    )


def create_source_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a source DataFrame from partial rows; omitted columns are null."""
    return create_small_dataframe(
        spark,
        [[row.get(column) for column in TABLES[name]] for row in rows],
        to_ddl(TABLES[name]),
    )


def create_marketplace(
    spark: SparkSession, **tables: Iterable[Mapping[str, Any]]
) -> Marketplace:
    """Create a Marketplace from partial rows; omitted tables are empty."""
    return Marketplace(
        spark,
        tables={
            name: create_source_df(spark, name, tables.get(name, [])) for name in TABLES
        },
    )
