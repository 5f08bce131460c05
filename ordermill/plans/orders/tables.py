"""The base and exploration order tables, which differ in how they handle multiple reviews per order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermill.plans.orders.facts import order_facts
from ordermill.plans.orders.timeline import RAW_TIMES
from ordermill.sources import versions
from ordermill.sources.folder import Folder
from ordermill.sources.marketplace import Marketplace

_IDENTITY = ("order_id", "customer_id", "order_status")
_BASKET = (
    "item_count",
    "total_items_price",
    "total_freight_value",
    "total_order_value",
    "freight_ratio",
    "payment_type_list",
    "payment_type_primary",
)
_PRIMARY = ("primary_category", "primary_seller_id")
_DELAYS = ("delivery_delay_days", "late_delivery_flag", "approval_delay_hours")
_CALENDAR = (
    "purchase_year",
    "purchase_month",
    "purchase_day_of_week",
    "purchase_hour",
    "purchase_ym",
)


def base_table(market: Marketplace) -> DataFrame:
    """Build one row per order with basket, customer, seller and time columns. ``review_score`` is the mean score."""
    columns = (
        *_IDENTITY,
        *RAW_TIMES,
        *_BASKET,
        "mean_review_score",
        "review_count",
        *_PRIMARY,
        "customer_zip_code_prefix",
        "seller_zip_code_prefix",
        *_DELAYS,
        "days_until_estimated_delivery",
        *_CALENDAR,
    )
    return order_facts(market, columns).withColumnRenamed(
        "mean_review_score", "review_score"
    )


def exploration_table(market: Marketplace, *extra_columns: str) -> DataFrame:
    """Build one row per order with its latest review, so scores remain integers for frequency counts.

    ``extra_columns`` are additional order columns appended to the output.
    """
    review_columns = ("review_score", "review_id", "review_count")
    columns = (
        *_IDENTITY,
        "purchase_ts",
        "purchase_ym",
        *_BASKET,
        *review_columns,
        *_PRIMARY,
        *_DELAYS,
    )
    return order_facts(market, (*columns, *extra_columns))


def publish_base_table(market: Marketplace, output: Folder) -> DataFrame:
    """Publish the base table as a new version of ``output`` and read it back."""
    base_df = base_table(market)
    with versions.publish(output) as version:
        return version.write_table("order_table", base_df)
