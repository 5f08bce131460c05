"""Delivery model datasets and features. No feature uses an order's own later timestamps, promised date or any review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import to_cents_sql
from ordermill.operators.asof import asof_join
from ordermill.operators.history import (
    POOLS_BY_SPLIT,
    TRAIN_POOL,
    HistorySpec,
    HistoryPool,
    PoolMeans,
    pool_means,
    with_history,
    with_point_in_time_history,
)
from ordermill.operators.order_statistics import column_quantiles
from ordermill.operators.reshape import union_all
from ordermill.operators.time_split import (
    DEFAULT_FRACTIONS,
    IS_TEST,
    IS_TRAIN,
    SplitFractions,
    with_time_split,
)
from ordermill.plans.delivery.config import IS_SLOW, TARGET, DeliveryConfig
from ordermill.plans.orders.facts import order_facts
from ordermill.plans.orders.timeline import IS_DELIVERED
from ordermill.sources.marketplace import Marketplace, built_once
from ordermill.sources.scratch import stage

BULKY_QUANTILE = 0.9
TAIL_QUANTILE = 0.99

IS_DELIVERED_WITH_DURATION = f"{IS_DELIVERED} AND {TARGET} IS NOT NULL"

NUMERIC_AT_APPROVAL = (
    "item_count",
    "total_order_value",
    "total_freight_value",
    "freight_ratio",
    "avg_item_price",
    "total_weight_g",
    "total_volume_cm3",
    "average_weight_per_item",
    "distance_km",
)
CATEGORICAL_AT_APPROVAL = (
    "primary_category",
    "primary_seller_id",
    "payment_type_primary",
    "seller_state",
    "customer_state",
    "customer_region",
    "seller_region",
    "region_to_region",
    "distance_km_bucket",
)
KNOWN_AT_APPROVAL = (*NUMERIC_AT_APPROVAL, "intra_state", *CATEGORICAL_AT_APPROVAL)

SELLER_HISTORY = HistorySpec(
    key="primary_seller_id",
    count="seller_hist_volume",
    means={"seller_hist_avg_delivery_days": TARGET, "seller_hist_late_rate": IS_SLOW},
)
HISTORY_FEATURES = (SELLER_HISTORY.count, *SELLER_HISTORY.means)
HAS_SELLER = f"{SELLER_HISTORY.key} IS NOT NULL"


def delivery_rows(
    market: Marketplace,
    fact_cols: Sequence[str] = (),
    fractions: SplitFractions = DEFAULT_FRACTIONS,
) -> DataFrame:
    """Return delivered orders with a known duration and ``fact_cols``, materialised and split by purchase time."""
    orders_df = stage(
        order_facts(
            market,
            ("order_id", "purchase_ts", TARGET, *fact_cols),
            IS_DELIVERED_WITH_DURATION,
        )
    )
    split_df = with_time_split(orders_df, "purchase_ts", "order_id", fractions)
    return split_df.selectExpr("order_id", "purchase_ts", TARGET, "split", *fact_cols)


@built_once
def approval_rows(market: Marketplace, fractions: SplitFractions) -> DataFrame:
    """Return the delivery dataset with all fact columns available at approval time."""
    return delivery_rows(market, KNOWN_AT_APPROVAL, fractions)


def fit_volume_threshold(rows: DataFrame) -> float | None:
    """Return the bulky-order threshold: the 0.9 quantile of volume in the training set, or None if it is empty."""
    return column_quantiles(
        rows.filter(IS_TRAIN), "total_volume_cm3", [BULKY_QUANTILE]
    )[0]


def fit_tail_threshold(rows: DataFrame) -> float | None:
    """Return the tail threshold: the 0.99 quantile of duration in the training set, or None if it is empty."""
    return column_quantiles(rows.filter(IS_TRAIN), TARGET, [TAIL_QUANTILE])[0]


def bulky_across_states() -> Column:
    """Return an indicator that is 1 for bulky interstate orders and 0 otherwise."""
    return F.expr("(1 - intra_state) * bulky_flag")


def with_bulky_features(rows: DataFrame, volume_threshold: float | None) -> DataFrame:
    """Add ``bulky_flag`` and its interstate interaction term. If the threshold is None, no order is flagged."""
    flagged_df = rows.withColumn(
        "bulky_flag",
        F.when(F.col("total_volume_cm3") >= volume_threshold, 1).otherwise(0),
    )
    return flagged_df.withColumn("inter_state_x_bulky_flag", bulky_across_states())


def with_seller_history(
    rows: DataFrame,
    pools: Sequence[HistoryPool] = POOLS_BY_SPLIT,
    first_pool_prefix: str | None = None,
) -> DataFrame:
    """Add the seller's order count, mean delivery duration and late rate over strictly earlier orders."""
    return with_history(
        rows,
        "purchase_ts",
        ["order_id"],
        [SELLER_HISTORY],
        pools,
        HAS_SELLER,
        first_pool_prefix=first_pool_prefix,
    )


def cold_start_history(rows: DataFrame) -> PoolMeans:
    """Return the fallback mean duration and late rate for training rows with no seller history."""
    return pool_means(rows, [SELLER_HISTORY], TRAIN_POOL, HAS_SELLER)[0]


def seller_history_at_approval(rows: DataFrame) -> DataFrame:
    """Add ``as_of_ts`` (approval time, or purchase time if null) and seller history over orders delivered by then."""
    as_of_df = rows.withColumn("as_of_ts", F.coalesce("approved_ts", "purchase_ts"))
    return with_point_in_time_history(
        as_of_df, "as_of_ts", "delivered_ts", ["order_id"], [SELLER_HISTORY], HAS_SELLER
    )


def feature_rows(
    market: Marketplace, config: DeliveryConfig, volume_threshold: float | None
) -> DataFrame:
    """Build the train, val and test rows for a configuration. Seller history is only computed if it is used."""
    features_df = with_bulky_features(
        approval_rows(market, config.fractions), volume_threshold
    )
    return (
        stage(with_seller_history(features_df)) if uses_history(config) else features_df
    )


def uses_history(config: DeliveryConfig) -> bool:
    """Return whether the configuration includes any seller history feature."""
    return not set(HISTORY_FEATURES).isdisjoint(config.features.columns)


def lagged_seller_snapshots(rows: DataFrame) -> DataFrame:
    """Return the seller history that a feature store of per-order snapshots would have served at purchase time.

    An order's snapshot covers the seller's preceding orders and excludes the order itself.
    Each row is as-of joined to the latest snapshot in its pool at or before its purchase time,
    so it lags one order behind ``with_seller_history``.
    """

    def join_snapshots(order_filter: str, pool_filter: str) -> DataFrame:
        orders_df = rows.filter(order_filter).select(
            "order_id", "split", "primary_seller_id", "purchase_ts"
        )
        pool_df = rows.filter(pool_filter).selectExpr(
            "primary_seller_id",
            "purchase_ts",
            "order_id",
            f"{to_cents_sql(TARGET)} AS hundredths",
        )
        running_totals = {"orders_through": "1", "hundredths_through": "hundredths"}
        return asof_join(
            orders_df,
            pool_df,
            ["primary_seller_id"],
            "purchase_ts",
            "order_id",
            running_totals,
        )

    joined_df = union_all(
        [
            join_snapshots(f"NOT {IS_TEST}", pool_filter=IS_TRAIN),
            join_snapshots(IS_TEST, pool_filter=f"NOT {IS_TEST}"),
        ]
    )
    return joined_df.selectExpr(
        "order_id",
        "split",
        "match.order_id AS snapshot_order_id",
        "match.purchase_ts AS snapshot_ts",
        "if(match IS NULL, null, orders_through - 1) AS past_orders",
        "try_divide(hundredths_through - match.hundredths, 100 * (orders_through - 1)) AS avg_delivery_days",
    )
