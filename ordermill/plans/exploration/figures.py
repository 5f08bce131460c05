"""Metrics for the exploratory report. Most functions take the exploration table as input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import percent_where, ratio_or_zero, parse_integer_sql
from ordermill.operators.order_statistics import quantiles
from ordermill.operators.profile import describe
from ordermill.operators.reshape import (
    unpivot_to_segments,
    unpivot_to_series,
    constant_per_group,
)
from ordermill.plans.orders.summaries import LOW_SCORE_THRESHOLD, IS_VALID_SCORE, SCORES
from ordermill.plans.orders.timeline import IS_DELIVERED
from ordermill.sources import versions
from ordermill.sources.folder import Folder
from ordermill.sources.marketplace import Marketplace
from ordermill.sources.schemas import RAW_SCORES_TABLE
from ordermill.sources.scratch import checkpoint

TOP_CATEGORIES = 20
TOP_LATE_GROUPS = 25
MAX_INVALID_SCORES_IN_MESSAGE = 20

COUNTED_COLUMNS = ("order_status", "payment_type_primary", "primary_category")
PROFILED_COLUMNS = (
    "total_order_value",
    "total_freight_value",
    "freight_ratio",
    "item_count",
    "approval_delay_hours",
)


class InvalidReviewScores(ValueError):
    """Raised when raw review scores are not integers from 1 to 5. ``table`` is the path listing all invalid values."""

    def __init__(self, table: str, score_summary: str) -> None:
        super().__init__(
            f"review scores must be whole numbers from 1 to 5; {table} lists the rest; found {score_summary}"
        )
        self.table = table


def check_review_scores(reviews: DataFrame) -> DataFrame:
    """Count reviews per non-null score and flag whether each score is valid."""
    counts = (
        reviews.filter("review_score IS NOT NULL")
        .groupBy("review_score")
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn("valid", F.expr(IS_VALID_SCORE))


def check_raw_scores(market: Marketplace) -> DataFrame:
    """Return the count and validity of each raw CSV score string, including values that failed to load."""
    is_valid = F.expr(f"coalesce({parse_integer_sql('score_text')} IN {SCORES}, false)")
    return market.table(RAW_SCORES_TABLE).withColumn("valid", is_valid)


def require_valid_scores(market: Marketplace, output: Folder) -> None:
    """If any score is invalid, publish all invalid values and their counts to ``output``, then raise."""
    has_raw_scores = market.has(RAW_SCORES_TABLE)
    score_counts = (
        check_raw_scores(market)
        if has_raw_scores
        else check_review_scores(market.table("order_reviews"))
    )
    invalid_scores = score_counts.filter("NOT valid").drop("valid")
    if most_frequent := invalid_scores.orderBy(
        F.desc("n"), invalid_scores.columns[0]
    ).take(MAX_INVALID_SCORES_IN_MESSAGE):
        with versions.publish(output) as version:
            version.write_table("offenders", invalid_scores)
        score_summary = ", ".join(
            f"{score} ({count} rows)" for score, count in most_frequent
        )
        raise InvalidReviewScores(version.table_path("offenders"), score_summary)


def frequency_tables(orders: DataFrame) -> DataFrame:
    """Compute order counts and percentages by status, by primary payment type and for the top categories."""
    segments = unpivot_to_segments(orders, COUNTED_COLUMNS)
    counts = checkpoint(
        segments.groupBy("dimension", "segment").agg(F.count("*").alias("n"))
    )
    totals = counts.groupBy("dimension").agg(F.sum("n").alias("total"))
    is_category = F.col("dimension") == "primary_category"
    top_categories = (
        counts.filter(is_category).orderBy(F.desc("n"), "segment").limit(TOP_CATEGORIES)
    )
    reported_counts = counts.filter(~is_category).union(top_categories)
    return reported_counts.join(totals, "dimension").selectExpr(
        "dimension", "segment AS label", "n", "100D * n / total AS pct"
    )


def score_distribution(orders: DataFrame) -> DataFrame:
    """Count orders per valid score and per low/high score bucket. Always returns seven rows."""
    conditions = {str(score): f"review_score = {score}" for score in SCORES}
    conditions |= {
        "low": f"review_score <= {LOW_SCORE_THRESHOLD}",
        "high": f"review_score > {LOW_SCORE_THRESHOLD}",
    }
    structs_sql = ", ".join(
        f"struct('{label}' AS label, count_if({condition}) AS n)"
        for label, condition in conditions.items()
    )
    counts = orders.filter(IS_VALID_SCORE).selectExpr(
        f"array({structs_sql}) AS counts", "count(*) AS total"
    )
    pct = ratio_or_zero(F.expr("100D * n"), "total").alias("pct")
    return counts.selectExpr("inline(counts)", "total").select("label", "n", pct)


def delivered_summary(orders: DataFrame) -> DataFrame:
    """Summarise review coverage and delay for delivered orders in one row. ``orders`` should be materialised."""
    summary = describe(
        orders.filter(IS_DELIVERED),
        "delivery_delay_days",
        None,
        {"median_delay_days": 0.5},
        F.expr("count(*) AS n_delivered"),
        F.expr("count(review_score) AS n_reviewed"),
        ratio_or_zero(F.expr("100D * count(review_score)"), F.count("*")).alias(
            "review_coverage_pct"
        ),
        F.expr("count(delivery_delay_days) AS n_with_delay"),
        F.expr("avg(delivery_delay_days) AS mean_delay_days"),
        F.expr("stddev_samp(delivery_delay_days) AS std_delay_days"),
        percent_where("delivery_delay_days > 0").alias("late_rate_pct"),
    )
    delay_columns = (
        "n_with_delay",
        "mean_delay_days",
        "median_delay_days",
        "std_delay_days",
        "late_rate_pct",
    )
    return summary.select(
        "n_delivered", "n_reviewed", "review_coverage_pct", *delay_columns
    )


def numeric_profile(orders: DataFrame) -> DataFrame:
    """Compute count, mean, median, stddev, min and max per profiled column. ``orders`` should be materialised."""
    medians = {
        name: median
        for name, (median,) in quantiles(
            unpivot_to_series(orders, PROFILED_COLUMNS), [0.5]
        ).items()
    }
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS n, avg({name}) AS mean_value,"
        f" stddev_samp({name}) AS std_value, double(min({name})) AS min_value, double(max({name})) AS max_value)"
        for name in PROFILED_COLUMNS
    )
    stats = orders.selectExpr(f"array({structs_sql}) AS figures").selectExpr(
        "inline(figures)"
    )
    median = constant_per_group("column_name", medians).alias("median_value")
    return stats.select(
        "column_name", "n", "mean_value", median, "std_value", "min_value", "max_value"
    )


def scores_by_lateness(orders: DataFrame) -> DataFrame:
    """Compute the mean review score for on-time and late deliveries. Always returns two rows."""
    structs_sql = ", ".join(
        f"struct({flag} AS late_delivery_flag, count_if(late_delivery_flag = {flag}) AS n_orders,"
        f" count(review_score) FILTER (WHERE late_delivery_flag = {flag}) AS n_reviewed,"
        f" avg(review_score) FILTER (WHERE late_delivery_flag = {flag}) AS mean_score)"
        for flag in (0, 1)
    )
    return (
        orders.filter(IS_DELIVERED)
        .selectExpr(f"array({structs_sql}) AS groups")
        .selectExpr("inline(groups)")
    )


def late_rates(orders: DataFrame, group_column: str) -> DataFrame:
    """Compute the late-delivery rate for the ``group_column`` values with the most delivered orders."""
    counts = (
        orders.filter(f"{IS_DELIVERED} AND {group_column} IS NOT NULL")
        .groupBy(group_column)
        .agg(
            F.expr("count(*) AS n_orders"), F.expr("sum(late_delivery_flag) AS n_late")
        )
    )
    rates = counts.withColumn("late_rate", F.expr("n_late / n_orders"))
    return rates.orderBy(F.desc("n_orders"), group_column).limit(TOP_LATE_GROUPS)
