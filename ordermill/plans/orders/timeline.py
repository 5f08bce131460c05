"""Order lifecycle timestamps and the durations between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import (
    DAY,
    HOUR,
    elapsed_time,
    parse_timestamp,
    year_month,
)

IS_DELIVERED = "order_status = 'delivered'"

RAW_TIMES = {
    "purchase_ts": "order_purchase_timestamp",
    "approved_ts": "order_approved_at",
    "carrier_ts": "order_delivered_carrier_date",
    "delivered_ts": "order_delivered_customer_date",
    "estimated_ts": "order_estimated_delivery_date",
}


def with_timeline(orders: DataFrame) -> DataFrame:
    """Replace raw timestamp strings in batch or streaming orders with timestamps, durations and date parts.

    Malformed timestamps become null, as do durations derived from them. Orders with a null delay are not flagged late.
    """
    delay_days = elapsed_time("estimated_ts", "delivered_ts", DAY, 2)
    parsed_df = orders.withColumns(
        {name: parse_timestamp(raw) for name, raw in RAW_TIMES.items()}
    ).drop(*RAW_TIMES.values())
    return parsed_df.withColumns(
        {
            "delivery_delay_days": delay_days,
            "late_delivery_flag": F.when(delay_days > 0, 1).otherwise(0),
            "approval_delay_hours": elapsed_time("purchase_ts", "approved_ts", HOUR, 2),
            "days_until_estimated_delivery": elapsed_time(
                "approved_ts", "estimated_ts", DAY, 1
            ),
            "delivery_duration_days": F.when(
                F.expr(IS_DELIVERED),
                elapsed_time("purchase_ts", "delivered_ts", DAY, 2),
            ),
            "purchase_year": F.year("purchase_ts"),
            "purchase_month": F.month("purchase_ts"),
            "purchase_day_of_week": F.weekday("purchase_ts"),
            "purchase_hour": F.hour("purchase_ts"),
            "purchase_ym": year_month("purchase_ts"),
        }
    )
