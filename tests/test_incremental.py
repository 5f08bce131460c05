"""Tests that merging incremental batches produces the same table as a full rebuild."""

from pathlib import Path

import pytest

from ordermill.operators import skew
from ordermill.plans.orders.incremental import IncrementalOrderTable
from ordermill.plans.orders.tables import exploration_table
from ordermill.sources.keyed_table import KeyedTable
from tests.support import collect_by_key, create_marketplace, money, get_physical_plan

PRODUCTS = [
    {"product_id": name, "product_category_name": name} for name in ("toys", "tools")
]


def make_order(order_id, status):
    return {"order_id": order_id, "customer_id": "c", "order_status": status}


def make_order_item(order_id, product_id):
    return {
        "order_id": order_id,
        "order_item_id": 1,
        "product_id": product_id,
        "price": money(250),
    }


def make_review(order_id, score, day):
    return {
        "order_id": order_id,
        "review_id": "r",
        "review_score": score,
        "review_creation_date": f"2024-01-{day} 00:00:00",
    }


FIRST_BATCH = {
    "market_orders": [
        make_order("quiet", "delivered"),
        make_order("moving", "shipped"),
        make_order("growing", "delivered"),
    ],
    "order_items": [
        make_order_item("quiet", "toys"),
        make_order_item("growing", "toys"),
        make_order_item("announced", "tools"),
    ],
    "order_reviews": [make_review("growing", 5, 20)],
}
SECOND_BATCH = {
    "market_orders": [
        make_order("moving", "delivered"),
        make_order("announced", "created"),
    ],
    "order_items": [make_order_item("growing", "tools")] * 2,
    "order_reviews": [make_review("growing", 1, 10), make_review("unknown", 3, 10)],
}


def test_merge_is_atomic_and_idempotent_with_out_of_order_rows(
    spark, folder, monkeypatch
):
    table = IncrementalOrderTable(folder)
    table.merge(create_marketplace(spark, products=PRODUCTS, **FIRST_BATCH), "first")
    before = collect_by_key(table.read(), "order_id")
    second_batch = create_marketplace(spark, products=PRODUCTS, **SECOND_BATCH)

    def simulate_failure(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", simulate_failure)
        table.merge(second_batch, "second")
    assert collect_by_key(table.read(), "order_id") == before

    table.merge(second_batch, "second")
    table.merge(second_batch, "second")
    merged = collect_by_key(table.read(), "order_id")
    change_kinds = {
        order_id: row.pop("change_kind") for order_id, row in merged.items()
    }
    assert change_kinds == {
        "quiet": "unchanged",
        "moving": "updated",
        "growing": "updated",
        "announced": "inserted",
    }
    full_load = {name: FIRST_BATCH[name] + SECOND_BATCH[name] for name in FIRST_BATCH}
    full_load["market_orders"].remove(make_order("moving", "shipped"))
    assert merged == collect_by_key(
        exploration_table(create_marketplace(spark, products=PRODUCTS, **full_load)),
        "order_id",
    )
    assert [
        merged["growing"][name]
        for name in ("primary_category", "review_score", "review_count")
    ] == ["tools", 5, 2]


def test_single_order_batch_prunes_stored_partitions(spark, folder, monkeypatch):
    order_ids = [f"o{i}" for i in range(60)]
    orders = [make_order(order_id, "shipped") for order_id in order_ids]
    items = [make_order_item(order_id, "toys") for order_id in order_ids]
    table = IncrementalOrderTable(folder, rows_per_part=20)
    table.merge(
        create_marketplace(
            spark, products=PRODUCTS, market_orders=orders, order_items=items
        ),
        "large",
    )
    input_files = []
    original_upsert = KeyedTable.upsert
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda *args: input_files.extend(args[1].inputFiles())
        or original_upsert(*args),
    )
    table.merge(
        create_marketplace(
            spark, products=PRODUCTS, order_items=[make_order_item("o7", "toys")]
        ),
        "small",
    )
    stored_files = list(Path(folder.path).glob("loads/*1-*/*/*/*.parquet"))
    assert (
        len(stored_files) == 16
        and len([file for file in input_files if "/loads/00000001-" in file]) == 2
    )
    assert dict(table.read().select("order_id", "item_count").collect()) == {
        **dict.fromkeys(order_ids, 1),
        "o7": 2,
    }


@pytest.mark.usefixtures("no_broadcasts")
def test_batch_too_large_to_broadcast_prefilters_stored_rows_before_join(
    spark, folder, monkeypatch
):
    table = IncrementalOrderTable(folder)
    table.merge(create_marketplace(spark, products=PRODUCTS, **FIRST_BATCH), "first")
    plans, original_upsert = [], KeyedTable.upsert
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda *args: plans.append(get_physical_plan(args[1]))
        or original_upsert(*args),
    )
    table.merge(create_marketplace(spark, products=PRODUCTS, **SECOND_BATCH), "second")
    assert plans[0].count("BroadcastHashJoin LeftSemi") == 4
    assert sorted(
        table.read().select("order_id", "change_kind", "item_count").collect()
    ) == [
        ("announced", "inserted", 1),
        ("growing", "updated", 3),
        ("moving", "updated", 0),
        ("quiet", "unchanged", 1),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_split_by_keys_is_exact_despite_prefilter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SIEVE_WORDS", 1)
    df = spark.range(300, numPartitions=2).selectExpr(
        "id", "string(nullif(id % 100, 0)) AS key"
    )
    matched_df, unmatched_df = skew.split_by_keys(
        df, df.filter("id < 30").select("key"), 30
    )
    assert sorted(row.id for row in matched_df.collect()) == [
        i for i in range(300) if 0 < i % 100 < 30
    ]
    assert sorted(row.id for row in unmatched_df.collect()) == [
        i for i in range(300) if not 0 < i % 100 < 30
    ]
