"""Order-level queries that run directly against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.orders import summaries, tables
from ordermill.plans.orders.facts import cast_money_to_double, order_facts
from ordermill.plans.orders.timeline import with_timeline
from ordermill.sources.marketplace import Marketplace
from ordermill.sources.scratch import create_scratch_folder


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's parsed timestamps, delivery delay, late flag, approval delay, duration and date parts."""
    return with_timeline(Marketplace(spark, data_dir).table("market_orders")).drop(
        "customer_id", "order_status"
    )


def order_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's item count, price and freight totals, weight, volume, and primary category and seller."""
    market = Marketplace(spark, data_dir)
    return cast_money_to_double(
        summaries.summarise_items(market.table("order_items"), market.table("products"))
    )


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment total, distinct payment types and primary payment type."""
    return cast_money_to_double(
        summaries.summarise_payments(
            Marketplace(spark, data_dir).table("order_payments")
        )
    )


def order_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's review count, mean score and latest review."""
    return summaries.summarise_reviews(
        Marketplace(spark, data_dir).table("order_reviews")
    )


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of each zip prefix."""
    return summaries.summarise_locations(
        Marketplace(spark, data_dir).table("geolocation")
    )


def order_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's customer and seller states and regions, intra-state flag and route."""
    location_columns = (
        "customer_state",
        "seller_state",
        "customer_region",
        "seller_region",
    )
    return order_facts(
        Marketplace(spark, data_dir),
        ("order_id", *location_columns, "intra_state", "region_to_region"),
    )


def order_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's seller-to-customer distance and distance bucket."""
    return order_facts(
        Marketplace(spark, data_dir), ("order_id", "distance_km", "distance_km_bucket")
    )


def order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analytical base table to a scratch folder and read it back."""
    return tables.publish_base_table(
        Marketplace(spark, data_dir), create_scratch_folder(spark, "order-table")
    )


def eda_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exploration table, which includes each order's latest review."""
    return tables.exploration_table(Marketplace(spark, data_dir))
