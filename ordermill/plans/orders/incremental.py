"""Incrementally update the exploration table from loads of new and changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.reshape import union_all
from ordermill.operators.skew import split_by_keys
from ordermill.plans.orders.tables import exploration_table
from ordermill.session import run_concurrently
from ordermill.sources import versions
from ordermill.sources.folder import Folder
from ordermill.sources.keyed_table import COMPRESSION, KeyedTable
from ordermill.sources.marketplace import Marketplace
from ordermill.sources.schemas import SOURCE_TABLES, to_ddl
from ordermill.sources.scratch import stage
from ordermill.sources.small_tables import create_small_dataframe

LOADED_TABLES = ("market_orders", "order_items", "order_payments", "order_reviews")
_LOAD = "load_number"
_PARTITION_COLUMN = "part"
_MANIFEST_FILE = "loads.json"
MAX_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class _Load:
    """Manifest entry for an ingested load: its ID, version name and number of hash partitions (a power of two)."""

    load_id: str
    version: str
    parts: int


@dataclass(frozen=True)
class IncrementalOrderTable:
    """An incrementally maintained order table and its load history.

    Order rows are upserted; items, payments and reviews are appended. Only the
    orders affected by a load are recomputed and rewritten. All loads are retained,
    so a detail row may arrive long before or after its order. Loads are
    hash-partitioned by order ID into partitions of about ``rows_per_part`` rows,
    and a merge reads only the partitions that can contain the affected orders.
    """

    folder: Folder
    rows_per_part: int = 1_000_000

    def merge(self, load: Marketplace, load_id: str) -> None:
        """Merge a load into the table. The load must include the product catalogue.

        Merges are idempotent per ``load_id`` and safe to retry after an interruption.
        """
        products, loads = load.table("products"), self._received()
        if load_id not in (entry.load_id for entry in loads):
            loads = self._receive(load, load_id, loads)
        last_applied = self._table.position() or 0
        for load_number in range(last_applied + 1, len(loads) + 1):
            self._apply(loads[:load_number], products)

    def read(self) -> DataFrame:
        """Read the current table. ``change_kind`` indicates how the latest load affected each order."""
        change_kind = F.when(
            F.col(_LOAD) == self._table.position(), F.col("change_kind")
        ).otherwise("unchanged")
        return self._table.read().withColumn("change_kind", change_kind).drop(_LOAD)

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.folder / "table", "order_id")

    def _received(self) -> list[_Load]:
        latest = versions.latest_version(self.folder / "loads")
        return (
            [_Load(**entry) for entry in latest.read_json(_MANIFEST_FILE)]
            if latest
            else []
        )

    def _receive(
        self, load: Marketplace, load_id: str, previous_loads: list[_Load]
    ) -> list[_Load]:
        tables = {
            name: (
                load.table(name)
                if load.has(name)
                else create_small_dataframe(load.spark, [], to_ddl(SOURCE_TABLES[name]))
            )
            for name in LOADED_TABLES
        }
        row_count = union_all(df.select() for df in tables.values()).count()
        num_partitions = min(
            1 << (row_count // self.rows_per_part).bit_length(), MAX_PARTITIONS
        )
        with versions.publish(self.folder / "loads") as version:
            loads = [*previous_loads, _Load(load_id, version.name, num_partitions)]

            def write_partitioned_table(name: str) -> None:
                df = tables[name].withColumns(
                    {
                        _LOAD: F.lit(len(loads)),
                        _PARTITION_COLUMN: _order_partition(num_partitions),
                    }
                )
                version.write_table(
                    name,
                    (
                        df.hint("rebalance", _PARTITION_COLUMN)
                        if num_partitions > 1
                        else df
                    ),
                    [_PARTITION_COLUMN],
                    COMPRESSION,
                )

            run_concurrently(
                load.spark, *(partial(write_partitioned_table, name) for name in tables)
            )
            version.write_json(_MANIFEST_FILE, [asdict(entry) for entry in loads])
        return loads

    def _apply(self, loads: list[_Load], products: DataFrame) -> None:
        """Recompute and upsert the orders affected by the last load in ``loads``."""
        load_number = len(loads)
        tables = {
            name: self._read(loads[-1:], name, range(loads[-1].parts))
            for name in LOADED_TABLES
        }
        if load_number > 1:
            # Materialise the keys so their size is known and earlier loads can be filtered before the shuffle.
            affected_keys = stage(
                union_all(
                    table.select("order_id") for table in tables.values()
                ).distinct()
            )
            max_partition_count = max(load.parts for load in loads)
            partition_ids = [
                partition_id
                for (partition_id,) in affected_keys.select(
                    _order_partition(max_partition_count)
                )
                .distinct()
                .collect()
            ]
            key_count = affected_keys.count()
            for name in LOADED_TABLES:
                history_df, _ = split_by_keys(
                    self._read(loads[:-1], name, partition_ids),
                    affected_keys,
                    key_count,
                )
                tables[name] = history_df.union(
                    tables[name].filter("order_id IS NOT NULL")
                )
        value_columns = [
            name for name in SOURCE_TABLES["market_orders"] if name != "order_id"
        ]
        latest_record = F.max_by(F.struct(*value_columns), _LOAD).alias("row")
        change_kind = F.expr(
            f"if(min({_LOAD}) = {load_number}, 'inserted', 'updated') AS change_kind"
        )
        grouped_orders = (
            tables["market_orders"].filter("order_id IS NOT NULL").groupBy("order_id")
        )
        orders = grouped_orders.agg(latest_record, change_kind).select(
            "order_id", "row.*", "change_kind"
        )
        market = Marketplace(
            self.folder.spark,
            tables={**tables, "market_orders": orders, "products": products},
        )
        self._table.upsert(
            exploration_table(market, "change_kind").withColumn(
                _LOAD, F.lit(load_number)
            ),
            load_number,
        )

    def _read(
        self, loads: list[_Load], table_name: str, partition_ids: Sequence[int]
    ) -> DataFrame:
        """Read a table from ``loads``, pruned to partitions overlapping ``partition_ids`` of the finest partitioning."""
        paths = []
        for load in loads:
            partition_names = {
                f"{_PARTITION_COLUMN}={partition_id % load.parts}"
                for partition_id in partition_ids
            }
            table_dir = Folder(
                self.folder.spark,
                (self.folder / "loads" / load.version).table_path(table_name),
            )
            paths += [
                partition.path
                for partition in table_dir.children()
                if partition.name in partition_names
            ]
        return self.folder.spark.read.schema(
            to_ddl({**SOURCE_TABLES[table_name], _LOAD: "int"})
        ).parquet(*paths)


def _order_partition(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(num_partitions))
