"""A small synthetic export for the tests, with frequent data quality issues and skew of every kind."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import nan
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.sources.schemas import TABLES, to_ddl
from tests.support import Record, money

INVALID_TIMESTAMPS = (
    None,
    "",
    "unknown",
    "2023-02-30 10:00:00",
    "2023-05-01 25:00:00",
    "2023-05-01",
    " 2023-05-01 10:00:00",
)
STATES = ("SP", "SP", "sp", "RJ", "RJ ", "BA", "AM", "DF", "RS", "XX", None)
ZIP_PREFIXES = (
    "01037",
    "1037",
    "20000",
    "40000",
    "69000",
    "99999",
    "123456",
    "77777",
    None,
)
CATEGORIES = (
    "toys",
    "toys",
    "Toys",
    "móveis",
    "it's ${odd}\\",
    "\U0001f381",
    "Ａ",
    "__missing__",
    None,
)

# A third of the orders share this timestamp and straddle the train split boundary. It falls in New York's DST gap.
BURST_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def write_edge_case_export(folder: Path, num_orders: int = 420, seed: int = 7) -> None:
    write_export(folder, generate_edge_case_export(num_orders, Random(seed)))


def write_export(folder: Path, tables: dict[str, list[Record]]) -> None:
    for name, columns in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )


def generate_edge_case_export(num_orders: int, rng: Random) -> dict[str, list[Record]]:
    tables: dict[str, list[Record]] = {name: [] for name in TABLES}
    choice = rng.choice

    def add_row(table: str, *values: Any, copies: int = 1) -> None:
        tables[table] += [dict(zip(TABLES[table], values))] * copies

    def to_raw_timestamp(timestamp: datetime) -> str | None:
        return (
            choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.04
            else f"{timestamp:%Y-%m-%d %H:%M:%S}"
        )

    for i in range(30):
        measurements = [
            choice((None, nan, 0.0, 2.5, 10.0, 16.0, 35.0, 35.0, 60.0))
            for _ in range(4)
        ]
        add_row(
            "products", f"p{i}", choice(CATEGORIES), None, None, None, *measurements
        )
    for i in range(14):
        add_row("sellers", f"s{i}", choice(ZIP_PREFIXES), None, choice(STATES))
    for prefix in ZIP_PREFIXES[:-2] * 3:
        add_row(
            "geolocation",
            prefix,
            choice((None, nan, -3.0, -23.5, -12.25)),
            choice((-46.5, -60.0, -38.5)),
        )
    add_row("category_translation", "móveis", "furniture")

    for i in range(num_orders):
        order_id = f"o{rng.getrandbits(40):x}"
        purchase_ts = (
            BURST_TIMESTAMP
            if i % 3 == 0
            else datetime(2023, 6, 1) + timedelta(hours=6 * rng.randrange(1700))
        )
        # Steps of 432 seconds are 0.005 days, so many durations fall on a rounding tie.
        delivered_ts = purchase_ts + timedelta(
            seconds=432 * int(rng.lognormvariate(7.6, 0.9) - 300)
        )
        approved_ts = purchase_ts + timedelta(seconds=18 * rng.randrange(-20, 4000))
        estimated_ts = purchase_ts + timedelta(days=choice((-1, 10, 20, 30)))
        status = choice(
            ("delivered",) * 16 + ("Delivered", "shipped", "invoiced", "canceled", None)
        )
        if i % 50:
            add_row(
                "market_orders",
                order_id,
                f"c{i}",
                status,
                *map(
                    to_raw_timestamp,
                    (purchase_ts, approved_ts, purchase_ts, delivered_ts, estimated_ts),
                ),
            )
        if i % 20:
            add_row(
                "market_customers",
                f"c{i}",
                None,
                choice(ZIP_PREFIXES),
                None,
                choice(STATES),
            )
        for _ in range(choice((0, 1, 1, 1, 1, 2, 2, 3, 8))):
            product_id = choice((None, "p0", *(f"p{rng.randrange(32)}",) * 6))
            seller_id = choice(
                (None, "s0", "s0", "s0", *(f"s{rng.randrange(16)}",) * 6)
            )
            amounts = choice((None, 1000, rng.randrange(30000))), choice(
                (None, 0, 125, rng.randrange(3000))
            )
            line_item = (
                order_id,
                choice((1, 1, 2, 3)),
                product_id,
                seller_id,
                None,
                *map(money, amounts),
            )
            add_row("order_items", *line_item, copies=choice((1, 1, 1, 2)))
        for _ in range(choice((0, 1, 1, 1, 3))):
            payment_type = choice(
                (None, "boleto", "voucher", "credit_card", "Voucher ")
            )
            payment_value = money(
                choice((None, 0, -500, 4000, 4000, *(rng.randrange(40000),) * 6))
            )
            add_row(
                "order_payments",
                order_id,
                choice((1, 2)),
                payment_type,
                1,
                payment_value,
                copies=choice((1, 1, 1, 2)),
            )
        for _ in range(choice((0, 1, 1, 1, 1, 1, 2, 4))):
            score = choice(
                (
                    None,
                    0,
                    7,
                    *(1, 2, 3, 4, 5, 5) * 3,
                    *((1,) * 20 if delivered_ts > estimated_ts else ()),
                )
            )
            created_ts = to_raw_timestamp(estimated_ts + timedelta(days=choice((0, 1))))
            answered_ts = to_raw_timestamp(delivered_ts + timedelta(days=40))
            add_row(
                "order_reviews",
                f"r{rng.randrange(3)}",
                order_id,
                score,
                None,
                "",
                created_ts,
                answered_ts,
                copies=choice((1, 2)),
            )
    return tables
