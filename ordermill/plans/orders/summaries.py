"""Aggregate the detail tables to one row per order or zip prefix.

First, latest and most frequent values use min/max over structs instead of window
functions. This allows partial aggregation before the shuffle, so even a heavily
skewed order key shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.geography import pad_zip_prefix
from ordermill.functions.numbers import rounded_quotient
from ordermill.functions.times import EPOCH, parse_timestamp

SCORES = (1, 2, 3, 4, 5)
LOW_SCORE_THRESHOLD = 3
IS_VALID_SCORE = f"review_score IN {SCORES}"

_LINE_TOTALS = {
    "item_count": "1",
    "total_items_price": "coalesce(price, 0)",
    "total_freight_value": "coalesce(freight_value, 0)",
}
_SIZE_TOTALS = {
    "total_weight_g": "coalesce(weight, 0)",
    "total_volume_cm3": "coalesce(volume, 0)",
}
_FIRST_SELLER = "min(if(seller_id IS NULL, null, struct(order_item_id, seller_id)))"


def summarise_lines(items: DataFrame) -> DataFrame:
    """Aggregate line items per order: item count, exact price and freight totals, and the first non-null seller."""
    sum_exprs = (
        F.expr(f"sum({value_sql}) AS {name}")
        for name, value_sql in _LINE_TOTALS.items()
    )
    return items.groupBy("order_id").agg(
        *sum_exprs, F.expr(f"{_FIRST_SELLER}.seller_id AS primary_seller_id")
    )


def summarise_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Like ``summarise_lines``, plus weight, volume and the most frequent category (ties go to the smallest name)."""
    catalogue = products.selectExpr(
        "product_id",
        "product_category_name AS category",
        "nanvl(product_weight_g, 0D) AS weight",
        "nanvl(product_length_cm * product_height_cm * product_width_cm, 0D) AS volume",
    )
    measures = {**_LINE_TOTALS, **_SIZE_TOTALS}
    sum_exprs = (
        F.expr(f"sum({value_sql}) AS {name}") for name, value_sql in measures.items()
    )
    enriched_items = items.join(catalogue, "product_id", "left")
    category_totals = enriched_items.groupBy("order_id", "category").agg(
        *sum_exprs, F.expr(f"{_FIRST_SELLER} AS first_line")
    )
    return category_totals.groupBy("order_id").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures),
        F.expr(
            "min(if(category IS NULL, null, struct(-item_count AS rank, category))).category AS primary_category"
        ),
        F.expr("min(first_line).seller_id AS primary_seller_id"),
    )


def summarise_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order: exact total, distinct payment types and the first non-null payment type."""
    first_payment_sql = (
        "min(if(payment_type IS NULL, null, struct(payment_sequential, payment_type)))"
    )
    return payments.groupBy("order_id").agg(
        F.expr("sum(coalesce(payment_value, 0)) AS payment_total"),
        F.expr(
            "array_join(sort_array(collect_set(payment_type)), '|') AS payment_type_list"
        ),
        F.expr(f"{first_payment_sql}.payment_type AS payment_type_primary"),
    )


def summarise_reviews(reviews: DataFrame) -> DataFrame:
    """Aggregate batch or streaming reviews per order: review count, mean score and latest review.

    Invalid creation timestamps sort as oldest. Ties are broken by highest review ID, then highest score.
    """
    review_stats = (
        reviews.select("order_id", "review_score", _recency().alias("review"))
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS review_count"),
            F.expr("sum(review_score) AS score_total"),
            F.expr("count(review_score) AS scored"),
            F.expr("max(review) AS latest"),
        )
    )
    return review_stats.select(
        "order_id",
        "review_count",
        rounded_quotient("score_total", "nullif(scored, 0)", 1).alias("mean_score"),
        F.expr("latest.review_id AS latest_review_id"),
        F.expr("latest.review_score AS latest_score"),
        F.expr("latest.created AS latest_created_ts"),
    )


def answer_times(reviews: DataFrame) -> DataFrame:
    """Return the answer timestamp of each order's latest review. Ties use the earliest valid timestamp."""
    # Subtracting from the epoch reverses the sort order: max picks the earliest answer, and nulls still sort lowest.
    answers = reviews.withColumn(
        "until_epoch", F.expr(EPOCH) - parse_timestamp("review_answer_timestamp")
    )
    latest_review = F.max(F.struct(_recency(), "until_epoch"))
    return answers.groupBy("order_id").agg(
        (F.expr(EPOCH) - latest_review["until_epoch"]).alias("review_answered_ts")
    )


def _recency() -> Column:
    return F.struct(
        parse_timestamp("review_creation_date").alias("created"),
        "review_id",
        "review_score",
    )


def summarise_locations(geolocation: DataFrame) -> DataFrame:
    """Compute the point count and centroid per padded zip prefix. Centroids ignore null and NaN coordinates."""
    return geolocation.groupBy(
        pad_zip_prefix("geolocation_zip_code_prefix").alias("zip_code_prefix")
    ).agg(
        F.expr("count(*) AS n_points"),
        F.expr("avg(nanvl(geolocation_lat, null)) AS lat"),
        F.expr("avg(nanvl(geolocation_lng, null)) AS lng"),
    )
