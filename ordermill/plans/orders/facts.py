"""Order-level facts: the shared source of columns for every table, report and model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.geography import (
    distance_bucket,
    haversine_km,
    pad_zip_prefix,
    state_to_region,
    same_state,
)
from ordermill.functions.numbers import rounded_quotient
from ordermill.plans.orders import summaries
from ordermill.plans.orders.timeline import with_timeline
from ordermill.sources.marketplace import Marketplace

# Fact columns, grouped by the joins they require.
_ITEM_COLUMNS = {
    "item_count",
    "total_items_price",
    "total_freight_value",
    "primary_seller_id",
}
_PRODUCT_COLUMNS = {
    "primary_category",
    "total_weight_g",
    "total_volume_cm3",
    "average_weight_per_item",
}
_PAYMENT_COLUMNS = {
    "payment_type_list",
    "payment_type_primary",
    "total_order_value",
    "freight_ratio",
    "avg_item_price",
}
_REVIEW_COLUMNS = {"review_score", "review_id", "review_count", "mean_review_score"}
_LOCATION_COLUMNS = {"distance_km", "distance_km_bucket"}
_PARTY_COLUMNS = _LOCATION_COLUMNS | {
    *(
        f"{party}_{attribute}"
        for party in ("customer", "seller")
        for attribute in ("state", "region", "zip_code_prefix")
    ),
    "intra_state",
    "region_to_region",
}


def order_facts(
    market: Marketplace, columns: Sequence[str], where: str = "true"
) -> DataFrame:
    """Return the requested columns for orders matching ``where``, a SQL predicate on status and timeline columns.

    Only the tables required by ``columns`` are read and joined. The joins never
    add or remove orders. ``review_score`` comes from the latest review.
    """
    requested_columns = set(columns)
    orders = with_timeline(market.table("market_orders")).filter(where)
    if requested_columns & _PARTY_COLUMNS:
        orders = _with_party(
            orders, market.table("market_customers"), "customer", "customer_id"
        )
    if requested_columns & _REVIEW_COLUMNS:
        orders = _with_reviews(orders, market)
    if "review_answered_ts" in requested_columns:
        orders = orders.join(
            summaries.answer_times(market.table("order_reviews")), "order_id", "left"
        )
    if requested_columns & (
        _ITEM_COLUMNS | _PRODUCT_COLUMNS | _PAYMENT_COLUMNS | _PARTY_COLUMNS
    ):
        orders = _with_items(
            orders, market, with_products=bool(requested_columns & _PRODUCT_COLUMNS)
        )
    if requested_columns & _PAYMENT_COLUMNS:
        orders = _with_order_value(orders, market)
    if requested_columns & _PARTY_COLUMNS:
        orders = _with_regions(
            _with_party(orders, market.table("sellers"), "seller", "primary_seller_id")
        )
    if requested_columns & _LOCATION_COLUMNS:
        orders = _with_distance(orders, market)
    return cast_money_to_double(orders.selectExpr(*columns))


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for output. Monetary arithmetic is done in decimal beforehand."""
    select_exprs = (
        f"double({name}) AS {name}" if dtype.startswith("decimal") else name
        for name, dtype in df.dtypes
    )
    return df.selectExpr(*select_exprs)


def region_pair() -> Column:
    """Concatenate the seller region and customer region into a route label, such as 'SE_NE'."""
    return F.expr("concat(seller_region, '_', customer_region)")


def _with_party(
    orders: DataFrame, parties: DataFrame, role: str, join_key: str
) -> DataFrame:
    zip_column = f"{role}_zip_code_prefix"
    party_locations = parties.select(
        F.expr(f"{role}_id AS {join_key}"),
        f"{role}_state",
        pad_zip_prefix(zip_column).alias(zip_column),
    )
    return orders.join(party_locations, join_key, "left")


def _with_reviews(orders: DataFrame, market: Marketplace) -> DataFrame:
    column_mapping = {
        "latest_score": "review_score",
        "latest_review_id": "review_id",
        "mean_score": "mean_review_score",
    }
    reviews = summaries.summarise_reviews(
        market.table("order_reviews")
    ).withColumnsRenamed(column_mapping)
    return orders.join(reviews, "order_id", "left")


def _with_items(
    orders: DataFrame, market: Marketplace, with_products: bool
) -> DataFrame:
    line_items = market.table("order_items")
    if not with_products:
        return _join_totals(
            orders,
            summaries.summarise_lines(line_items),
            ["item_count", "total_freight_value"],
        )
    item_summary = summaries.summarise_items(line_items, market.table("products"))
    rounded_avg_weight = rounded_quotient(
        "try_cast(total_weight_g AS decimal(24,9))", "item_count", 2
    )
    avg_weight = F.coalesce(rounded_avg_weight, F.expr("total_weight_g / item_count"))
    total_columns = [
        "item_count",
        "total_freight_value",
        "total_weight_g",
        "total_volume_cm3",
    ]
    return _join_totals(
        orders,
        item_summary.withColumn("average_weight_per_item", avg_weight),
        total_columns,
    )


def _join_totals(
    orders: DataFrame, summary: DataFrame, total_columns: Sequence[str]
) -> DataFrame:
    """Left join a per-order summary and fill nulls in ``total_columns`` with 0."""
    return orders.join(summary, "order_id", "left").withColumns(
        {name: F.expr(f"nvl({name}, 0)") for name in total_columns}
    )


def _with_order_value(orders: DataFrame, market: Marketplace) -> DataFrame:
    """Add the order value and derived ratios, using the payment total or, without payments, the total item price."""
    value_sql = "coalesce(payment_total, total_items_price)"
    return orders.join(
        summaries.summarise_payments(market.table("order_payments")), "order_id", "left"
    ).withColumns(
        {
            "total_order_value": F.expr(value_sql),
            "freight_ratio": rounded_quotient(
                "total_freight_value", f"if({value_sql} > 0, {value_sql}, null)", 4
            ),
            "avg_item_price": rounded_quotient(value_sql, "nullif(item_count, 0)", 2),
        }
    )


def _with_regions(orders: DataFrame) -> DataFrame:
    orders_with_regions = orders.withColumns(
        {
            "customer_region": state_to_region("customer_state"),
            "seller_region": state_to_region("seller_state"),
            "intra_state": same_state("customer_state", "seller_state"),
        }
    )
    return orders_with_regions.withColumn("region_to_region", region_pair())


def _with_distance(orders: DataFrame, market: Marketplace) -> DataFrame:
    # The rebalance hint puts the centroids in their own query stage. Both joins then reuse the
    # same coordinates, and AQE chooses a broadcast or skew join based on their runtime size.
    centroids = (
        summaries.summarise_locations(market.table("geolocation"))
        .drop("n_points")
        .hint("rebalance")
    )
    for role in ("customer", "seller"):
        coordinates = centroids.toDF(*(f"{role}_{name}" for name in centroids.columns))
        orders = orders.join(coordinates, f"{role}_zip_code_prefix", "left")
    distance = haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    return orders.withColumn("distance_km", distance).withColumn(
        "distance_km_bucket", distance_bucket("distance_km")
    )
