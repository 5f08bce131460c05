"""Job that builds and publishes the full exploratory report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.profile import missing_value_profile
from ordermill.operators.reshape import union_all
from ordermill.plans.exploration import figures
from ordermill.plans.orders.tables import exploration_table
from ordermill.session import run_concurrently
from ordermill.sources import versions
from ordermill.sources.folder import Folder
from ordermill.sources.marketplace import Marketplace

_NUMERIC_TYPES = ("int", "bigint", "double")


def publish_report(
    market: Marketplace, output: Folder, strict: bool = False
) -> DataFrame:
    """Publish the order table, one table per section and the long-format ``figures`` table, and return the last.

    In strict mode, raw review scores are validated first. If any are
    invalid, the job publishes only ``invalid_scores`` and raises.
    """
    tables = market.source_tables()
    if strict:
        figures.require_valid_scores(market, output / "invalid_scores")
    score_counts = figures.check_review_scores(market.table("order_reviews"))
    with versions.publish(output) as version:
        orders = version.write_table("orders", exploration_table(market))
        sections = {
            "raw_table_profile": (
                ["table_name", "column_name"],
                partial(missing_value_profile, tables),
            ),
            "review_score_check": (["review_score"], lambda: score_counts),
            "order_frequency_tables": (
                ["dimension", "label"],
                partial(figures.frequency_tables, orders),
            ),
            "review_score_distribution": (
                ["label"],
                partial(figures.score_distribution, orders),
            ),
            "delivered_order_summary": ([], partial(figures.delivered_summary, orders)),
            "order_numeric_profile": (
                ["column_name"],
                partial(figures.numeric_profile, orders),
            ),
            "late_vs_on_time_reviews": (
                ["late_delivery_flag"],
                partial(figures.scores_by_lateness, orders),
            ),
            "late_rate_by_category": (
                ["primary_category"],
                partial(figures.late_rates, orders, "primary_category"),
            ),
            "late_rate_by_seller": (
                ["primary_seller_id"],
                partial(figures.late_rates, orders, "primary_seller_id"),
            ),
        }
        write_tasks = (
            partial(_write_section, version, name, key, build_section)
            for name, (key, build_section) in sections.items()
        )
        return version.write_table(
            "figures",
            union_all(run_concurrently(market.spark, *write_tasks)).coalesce(1),
        )


def _write_section(
    version: Folder,
    name: str,
    key: Sequence[str],
    build_section: Callable[[], DataFrame],
) -> DataFrame:
    """Write a report section and return its numeric metrics unpivoted to long format."""
    section_df = version.write_table(name, build_section())
    metric_columns = [
        column
        for column, dtype in section_df.dtypes
        if dtype in _NUMERIC_TYPES and column not in key
    ]
    wide_df = section_df.select(
        F.lit(name).alias("section"),
        F.concat_ws("|", *(F.col(column).cast("string") for column in key)).alias(
            "item"
        ),
        *(F.col(column).cast("double") for column in metric_columns),
    )
    return wide_df.unpivot(
        ["section", "item"], metric_columns, "metric", "metric_value"
    )
