"""Exploratory queries that run directly against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ordermill.plans.exploration import figures
from ordermill.plans.exploration.report import publish_report
from ordermill.plans.orders.facts import order_facts
from ordermill.sources.marketplace import Marketplace
from ordermill.sources.scratch import checkpoint, create_scratch_folder


def review_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per raw score and flag whether each score is an integer from 1 to 5."""
    return figures.check_review_scores(
        Marketplace(spark, data_dir).table("order_reviews")
    )


def order_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status, by primary payment type and for the top 20 categories."""
    return figures.frequency_tables(_orders(spark, data_dir, *figures.COUNTED_COLUMNS))


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders by latest review score (1 to 5) and by low/high score bucket."""
    return figures.score_distribution(_orders(spark, data_dir, "review_score"))


def delivered_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise review coverage and delivery delay for delivered orders."""
    orders = _orders(
        spark, data_dir, "order_status", "review_score", "delivery_delay_days"
    )
    return figures.delivered_summary(checkpoint(orders))


def order_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for order value, freight, freight ratio, item count and approval delay."""
    return figures.numeric_profile(
        checkpoint(_orders(spark, data_dir, *figures.PROFILED_COLUMNS))
    )


def late_vs_on_time_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean review scores for late and on-time deliveries."""
    return figures.scores_by_lateness(
        _orders(spark, data_dir, "order_status", "late_delivery_flag", "review_score")
    )


def late_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-delivery rate for the top 25 categories by delivered order count."""
    orders = _orders(
        spark, data_dir, "order_status", "late_delivery_flag", "primary_category"
    )
    return figures.late_rates(orders, "primary_category")


def late_rate_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-delivery rate for the top 25 sellers by delivered order count."""
    orders = _orders(
        spark, data_dir, "order_status", "late_delivery_flag", "primary_seller_id"
    )
    return figures.late_rates(orders, "primary_seller_id")


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exploratory metrics in long format, using a single materialised order table."""
    return publish_report(
        Marketplace(spark, data_dir), create_scratch_folder(spark, "report")
    )


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return order_facts(Marketplace(spark, data_dir), columns)
