"""Feature engineering for the review model. To avoid target leakage, no feature uses an order's own review."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.buckets import bucket_label
from ordermill.functions.numbers import rounded_product
from ordermill.operators.history import (
    POOLS_BY_SPLIT,
    TRAIN_POOL,
    HistorySpec,
    PoolMeans,
    pool_means,
    with_history,
    with_point_in_time_history,
)
from ordermill.operators.order_statistics import quantiles
from ordermill.operators.reshape import unpivot_to_series
from ordermill.operators.time_split import (
    DEFAULT_FRACTIONS,
    IS_TRAIN,
    SplitFractions,
    with_time_split,
)
from ordermill.operators.validation import MISSING
from ordermill.plans.orders.facts import order_facts
from ordermill.plans.orders.summaries import LOW_SCORE_THRESHOLD, IS_VALID_SCORE
from ordermill.plans.orders.timeline import IS_DELIVERED
from ordermill.plans.review.config import STANDARD_FEATURES, TARGET, Edges, ReviewConfig
from ordermill.sources.marketplace import Marketplace, built_once
from ordermill.sources.scratch import stage

KNOWN_AT_DELIVERY = (
    "total_order_value",
    "total_freight_value",
    "freight_ratio",
    "item_count",
    "approval_delay_hours",
    "delivery_delay_days",
    "late_delivery_flag",
    "primary_category",
    "primary_seller_id",
    "seller_state",
    "customer_state",
    "payment_type_primary",
)

SELLER_HISTORY = HistorySpec(
    key="primary_seller_id",
    count="seller_orders",
    means={
        "seller_hist_avg_review": TARGET,
        "seller_hist_1star_rate": f"{TARGET} = 1",
        "seller_hist_5star_rate": f"{TARGET} = 5",
    },
)
CATEGORY_HISTORY = HistorySpec(
    key="primary_category",
    count="category_orders",
    means={
        "category_hist_avg_review": TARGET,
        "category_hist_dissatisfaction_rate": f"{TARGET} <= {LOW_SCORE_THRESHOLD}",
    },
)
HISTORIES = (SELLER_HISTORY, CATEGORY_HISTORY)
HISTORY_KEYS = tuple(spec.key for spec in HISTORIES)
IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in ("purchase_ts", *HISTORY_KEYS)
)


@dataclass(frozen=True)
class Bucketing:
    """Settings for binning a numeric column into labelled buckets, using training quantiles and fixed outer edges."""

    source: str
    bucket: str
    probabilities: tuple[float, ...]
    outer_edges: tuple[float, float]
    labels: str | tuple[str, ...]
    null_as_zero: bool = True
    cuts_without_values: tuple[float, ...] = ()

    def names(self, num_buckets: int) -> Sequence[str]:
        """Return the fixed labels, or ``num_buckets`` numbered labels if ``labels`` is a prefix."""
        return (
            [f"{self.labels}{index}" for index in range(num_buckets)]
            if isinstance(self.labels, str)
            else self.labels
        )


QUARTILES = (0.25, 0.5, 0.75)
BUCKETINGS = {
    "value_edges": Bucketing(
        "total_order_value",
        "order_value_bucket",
        QUARTILES,
        (0.0, inf),
        "val_q",
        null_as_zero=False,
    ),
    "freight_ratio_edges": Bucketing(
        "freight_ratio",
        "freight_ratio_bucket",
        (0.33, 0.66),
        (-0.01, 1.5),
        ("fr_low", "fr_mid", "fr_high"),
    ),
    "delivery_delay_edges": Bucketing(
        "delivery_delay_days",
        "delivery_delay_bucket",
        QUARTILES,
        (-inf, inf),
        "dd_q",
        cuts_without_values=(0.0,),
    ),
}
BUCKETED_COLUMNS = tuple(bucketing.source for bucketing in BUCKETINGS.values())
EDGE_PROBABILITIES = {
    bucketing.source: bucketing.probabilities for bucketing in BUCKETINGS.values()
}


def reviewed_orders(market: Marketplace, fact_cols: Sequence[str]) -> DataFrame:
    """Return delivered orders whose latest review has a valid score, with their purchase time and ``fact_cols``."""
    return order_facts(
        market, ("order_id", "purchase_ts", TARGET, *fact_cols), IS_DELIVERED
    ).filter(IS_VALID_SCORE)


def review_rows(
    market: Marketplace,
    fact_cols: Sequence[str] = KNOWN_AT_DELIVERY,
    fractions: SplitFractions = DEFAULT_FRACTIONS,
) -> DataFrame:
    """Materialise the reviewed orders and assign train, validation and test splits by purchase time."""
    split_df = with_time_split(
        stage(reviewed_orders(market, fact_cols)), "purchase_ts", "order_id", fractions
    )
    return split_df.selectExpr("order_id", "purchase_ts", "split", TARGET, *fact_cols)


def edge_values(df: DataFrame) -> DataFrame:
    """Unpivot the values used to fit bucket edges, taken from training rows with a non-null order value."""
    train_df = df.filter(f"{IS_TRAIN} AND total_order_value IS NOT NULL")
    return unpivot_to_series(train_df.fillna(0.0, ["freight_ratio"]), BUCKETED_COLUMNS)


def fit_edges(df: DataFrame) -> Edges:
    """Compute sorted, deduplicated bucket edges from exact quantiles of the training rows."""
    cut_points = quantiles(edge_values(df), EDGE_PROBABILITIES)
    return {
        name: sorted(
            {
                *bucketing.outer_edges,
                *cut_points.get(bucketing.source, bucketing.cuts_without_values),
            }
        )
        for name, bucketing in BUCKETINGS.items()
    }


def with_buckets(df: DataFrame, edges: Edges) -> DataFrame:
    """Add the order value, freight ratio and delivery delay buckets; out-of-range values get a null bucket."""
    buckets = {}
    for name, bucketing in BUCKETINGS.items():
        value_expr = (
            f"coalesce({bucketing.source}, 0)"
            if bucketing.null_as_zero
            else bucketing.source
        )
        buckets[bucketing.bucket] = bucket_label(
            value_expr, edges[name], bucketing.names(len(edges[name]) - 1)
        )
    return df.withColumns(buckets)


def with_interactions(df: DataFrame) -> DataFrame:
    """Add interactions of lateness and delays with freight, value and category; delays matter more on costly orders."""
    return df.withColumns(
        {
            "late_freight_ratio": F.expr(
                "round(late_delivery_flag * coalesce(freight_ratio, 0), 4)"
            ),
            "delivery_delay_times_value": rounded_product(
                "delivery_delay_days", "total_order_value"
            ),
            "approval_delay_times_value": rounded_product(
                "approval_delay_hours", "total_order_value"
            ),
            "category_late": F.expr(
                f"concat(coalesce(primary_category, '{MISSING}'), '_late', late_delivery_flag)"
            ),
        }
    )


def with_review_history(
    df: DataFrame, histories: Sequence[HistorySpec] = HISTORIES
) -> DataFrame:
    """Add review history features aggregated over strictly earlier orders.

    Training and validation rows use only the training split; all other rows use both of those splits.
    """
    return with_history(
        df, "purchase_ts", ["order_id"], histories, POOLS_BY_SPLIT, usable=IS_COMPLETE
    )


def review_history_at_delivery(df: DataFrame) -> DataFrame:
    """Add ``as_of_ts`` (delivery time, else purchase time) and point-in-time history from reviews answered by then."""
    as_of_df = df.withColumn("as_of_ts", F.coalesce("delivered_ts", "purchase_ts"))
    return with_point_in_time_history(
        as_of_df, "as_of_ts", "review_answered_ts", ["order_id"], HISTORIES, IS_COMPLETE
    )


def history_defaults(df: DataFrame) -> PoolMeans:
    """Return the default history values for training rows with no prior orders and requests that omit history."""
    return pool_means(df, HISTORIES, TRAIN_POOL, IS_COMPLETE)[0]


@built_once
def unbucketed_rows(market: Marketplace, fractions: SplitFractions) -> DataFrame:
    """Materialise the dataset with history and interaction features, which don't depend on bucket edges."""
    return stage(
        with_interactions(with_review_history(review_rows(market, fractions=fractions)))
    )


def feature_rows(market: Marketplace, config: ReviewConfig) -> DataFrame:
    """Build the feature rows for all splits, applying the configured bucket edges without refitting them."""
    return with_buckets(unbucketed_rows(market, config.fractions), config.edges)


def standard_config(
    market: Marketplace, fractions: SplitFractions = DEFAULT_FRACTIONS
) -> ReviewConfig:
    """Build a configuration with the standard features and bucket edges fitted on this export's training rows."""
    return ReviewConfig(
        STANDARD_FEATURES, fit_edges(unbucketed_rows(market, fractions)), fractions
    )
