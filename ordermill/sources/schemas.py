"""Schemas for the marketplace export and the request logs.

Timestamps and zip prefixes are intentionally strings: exports contain malformed
timestamps and leading zeros, and both must reach the jobs unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

SOURCE_TABLES: dict[str, dict[str, str]] = {
    "market_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "string",
        "order_approved_at": "string",
        "order_delivered_carrier_date": "string",
        "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "decimal(18,2)",
        "freight_value": "decimal(18,2)",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "decimal(18,2)",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_length": "int",
        "product_description_length": "int",
        "product_photos_qty": "int",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "market_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

REQUEST_LOG_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}

TABLES = {
    **SOURCE_TABLES,
    "review_requests": REQUEST_LOG_SCHEMA,
    "delivery_requests": REQUEST_LOG_SCHEMA,
    "delivery_request_sellers": {"request_id": "bigint", "primary_seller_id": "string"},
}

# Extra table written by the CSV loader: the count of each raw review score string.
RAW_SCORES_TABLE = "review_scores_as_written"
INGEST_TABLES = {RAW_SCORES_TABLE: {"score_text": "string", "n": "bigint"}}

# Tables used only to enrich orders. If one is missing, its columns are null.
OPTIONAL_TABLES = frozenset(
    {"market_customers", "sellers", "geolocation", "category_translation"}
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
