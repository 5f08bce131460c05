"""Lazily read the tables of a marketplace export using their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from functools import wraps
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.folder import Folder
from ordermill.sources.schemas import (
    INGEST_TABLES,
    OPTIONAL_TABLES,
    SOURCE_TABLES,
    TABLES,
    to_ddl,
)
from ordermill.sources.small_tables import create_small_dataframe

Builder = TypeVar("Builder", bound=Callable[..., Any])


class Marketplace:
    """A catalog of tables stored at ``<folder>/<name>.parquet``. DataFrames in ``tables`` take precedence."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.derived: dict[Hashable, Any] = {}
        self._folder = Folder(spark, str(folder)) if folder else None
        self._tables = dict(tables or {})

    def has(self, name: str) -> bool:
        """Return whether the export contains the named table."""
        return name in self._tables or (
            self._folder is not None and self._folder.has_table(name)
        )

    def table(self, name: str) -> DataFrame:
        """Return the named table. Missing optional tables are empty; other missing tables raise FileNotFoundError."""
        if name in self._tables:
            return self._tables[name]
        if self.has(name):
            return self._folder.read_table(name, to_ddl((TABLES | INGEST_TABLES)[name]))
        if name in OPTIONAL_TABLES:
            return create_small_dataframe(self.spark, [], to_ddl(TABLES[name]))
        raise FileNotFoundError(f"table {name} not found in {self._location}")

    def source_tables(self) -> dict[str, DataFrame]:
        """Return the available source tables, raising FileNotFoundError if there are none."""
        available_tables = {
            name: self.table(name) for name in SOURCE_TABLES if self.has(name)
        }
        if not available_tables:
            raise FileNotFoundError(f"no marketplace table found in {self._location}")
        return available_tables

    @property
    def _location(self) -> str:
        return self._folder.path if self._folder else "the given tables"


def built_once(builder: Builder) -> Builder:
    """Memoise ``builder(market, *args)`` so that jobs using the same Marketplace share the result."""

    @wraps(builder)
    def wrapper(market: Marketplace, *args: Hashable) -> Any:
        cache_key = (builder, args)
        if cache_key not in market.derived:
            market.derived[cache_key] = builder(market, *args)
        return market.derived[cache_key]

    return wrapper
