"""Tests for tie-breaking, limits and column types on small synthetic cases with hand-computed results."""

import json
from datetime import datetime

import pytest

from ordermill.operators.distances import distribution_distances
from ordermill.plans.delivery.features import (
    HISTORY_FEATURES,
    seller_history_at_approval,
)
from ordermill.plans.orders.tables import exploration_table
from ordermill.sources.small_tables import create_small_dataframe
from tests.support import collect_by_key, create_marketplace, money

REVIEW_LIMITS = {
    "total_order_value": (0, 10_000_000),
    "freight_ratio": (0, 2),
    "approval_delay_hours": (0, 720),
    "delivery_delay_days": (None, None),
    "item_count": (0, 100),
    **dict.fromkeys(
        ["late_delivery_flag", "category_hist_dissatisfaction_rate"], (0, 1)
    ),
    **dict.fromkeys(["seller_hist_1star_rate", "seller_hist_5star_rate"], (0, 1)),
    **dict.fromkeys(["seller_hist_avg_review", "category_hist_avg_review"], (0, 5)),
    "primary_category": 128,
    "primary_seller_id": 64,
    **dict.fromkeys(["seller_state", "customer_state"], 8),
    "payment_type_primary": 32,
    **dict.fromkeys(
        ["order_value_bucket", "freight_ratio_bucket", "delivery_delay_bucket"], 32
    ),
}
DELIVERY_LIMITS = {
    **dict.fromkeys(["intra_state", "bulky_flag"], (0, 1)),
    "item_count": (0, 100),
    "freight_ratio": (0, 2),
    **dict.fromkeys(
        [
            "total_freight_value",
            "average_weight_per_item",
            "avg_item_price",
            "distance_km",
        ],
        (0, None),
    ),
    **dict.fromkeys(
        ["total_weight_g", "total_order_value", "total_volume_cm3"], (0, None)
    ),
    "primary_category": 128,
    "payment_type_primary": 32,
    **dict.fromkeys(
        ["seller_state", "customer_state", "customer_region", "seller_region"], 8
    ),
}


def test_exploration_table_tie_breaking_and_column_types(spark):
    def make_rows(columns, *values):
        return [{"order_id": "o", **dict(zip(columns.split(), row))} for row in values]

    timestamp_columns = "order_purchase_timestamp order_approved_at order_delivered_customer_date order_estimated_delivery_date"
    day = "2024-03-01 00:00:00"
    market = create_marketplace(
        spark,
        market_orders=make_rows(
            timestamp_columns,
            ("2024-02-28 10:00:00", "2024-02-28 10:00:18", "2024-03-01 00:07:12", day),
        ),
        products=[
            {"product_id": name, "product_category_name": name}
            for name in ("toys", "books")
        ],
        order_items=make_rows(
            "order_item_id product_id seller_id price freight_value",
            (1, "toys", None, money(1000), money(5)),
            (2, "books", "z", None, None),
            (2, "unknown", "m", money(10), money(0)),
            (3, None, "a", money(20), None),
        ),
        order_payments=make_rows(
            "payment_sequential payment_type payment_value",
            (1, None, money(100_000)),
            (2, "voucher", None),
            (2, "debit_card", money(0)),
            (3, "boleto", money(0)),
        ),
        order_reviews=make_rows(
            "review_id review_score review_creation_date",
            ("z", 5, "soon"),
            ("a", 4, day),
            ("b", 1, day),
            ("b", 2, day),
        ),
    )
    expected = {
        "purchase_ts": ("timestamp_ntz", datetime(2024, 2, 28, 10)),
        "item_count": ("bigint", 4),
        "total_items_price": ("double", 10.3),
        "total_order_value": ("double", 1000.0),
        "freight_ratio": ("double", 0.0001),
        "primary_category": ("string", "books"),
        "primary_seller_id": ("string", "m"),
        "payment_type_primary": ("string", "debit_card"),
        "payment_type_list": ("string", "boleto|debit_card|voucher"),
        "review_score": ("int", 2),
        "review_count": ("bigint", 4),
        "approval_delay_hours": ("double", 0.01),
        "delivery_delay_days": ("double", 0.01),
        "late_delivery_flag": ("int", 1),
    }
    result_df = exploration_table(market).select(*expected)
    assert {
        name: (dtype, value)
        for (name, dtype), value in zip(result_df.dtypes, result_df.first())
    } == expected


def test_seller_history_uses_only_orders_delivered_before_approval(spark):
    def compute_history(slow_order_days):
        orders = [
            ("quick", "s", 1, 3),
            ("slow", "s", 1, 1 + slow_order_days),
            ("other", "t", 1, 5),
        ]
        orders += [("asks", "s", 6, 9), ("new", "u", 5, 9), ("backwards", "v", 6, 4)]
        rows = [
            (
                order_id,
                "train",
                seller_id,
                datetime(2024, 1, purchase_day),
                None,
                datetime(2024, 1, delivery_day),
                float(delivery_day - purchase_day),
            )
            for order_id, seller_id, purchase_day, delivery_day in orders
        ]
        timestamp_fields = "purchase_ts timestamp_ntz, approved_ts timestamp_ntz, delivered_ts timestamp_ntz"
        schema = f"order_id string, split string, primary_seller_id string, {timestamp_fields}, delivery_duration_days double"
        history = collect_by_key(
            seller_history_at_approval(create_small_dataframe(spark, rows, schema)),
            "order_id",
        )
        return {
            order_id: tuple(row[name] for name in HISTORY_FEATURES[:2])
            for order_id, row in history.items()
        }

    no_history = dict.fromkeys(["quick", "slow", "other"], (0, None))
    assert (
        compute_history(5)
        == compute_history(25)
        == {**no_history, "asks": (1, 2.0), "new": (0, 0.0), "backwards": (0, 3.0)}
    )


def test_distances_between_distributions(spark):
    schema = "month string, x double, kind string"
    baseline_df = create_small_dataframe(
        spark, [("", 1.0, "a"), ("", 2.0, "a"), ("", 2.0, "a"), ("", 4.0, "b")], schema
    )
    df = create_small_dataframe(
        spark,
        [("low", 0.0, "a"), ("low", 2.0, "b"), ("high", 3.0, "c"), ("high", 4.0, "b")],
        schema,
    )
    assert sorted(
        map(
            tuple,
            distribution_distances(df, baseline_df, "month", ["x"], ["kind"]).collect(),
        )
    ) == [
        ("high", "kind", 2, 0.75, 0.5),
        ("high", "x", 2, 0.75, 0.0),
        ("low", "kind", 2, 0.25, 0.0),
        ("low", "x", 2, 0.5, 0.5),
    ]
    assert {
        row[3:]
        for row in distribution_distances(
            df, baseline_df.limit(0), "month", ["x"], ["kind"]
        ).collect()
    } == {(None, None)}
