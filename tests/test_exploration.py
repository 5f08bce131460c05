"""End-to-end tests for the exploratory report."""

import pandas as pd
import pytest

from ordermill import Marketplace
from ordermill.plans.exploration.figures import InvalidReviewScores
from ordermill.plans.exploration.queries import eda_report
from ordermill.plans.exploration.report import publish_report
from ordermill.sources import versions
from tests.support import collect_by_key, create_marketplace

SECTION_KEYS = {
    "review_score_check": ["review_score"],
    "order_frequency_tables": ["dimension", "label"],
    "review_score_distribution": ["label"],
    "delivered_order_summary": [],
    "order_numeric_profile": ["column_name"],
    "late_vs_on_time_reviews": ["late_delivery_flag"],
    "late_rate_by_category": ["primary_category"],
    "late_rate_by_seller": ["primary_seller_id"],
}


def collect_report_metrics(report_df):
    return {
        key: row["metric_value"]
        for key, row in collect_by_key(report_df, "section", "item", "metric").items()
    }


def test_report_includes_fixed_rows_for_empty_export(spark, folder):
    metrics = collect_report_metrics(publish_report(create_marketplace(spark), folder))
    assert metrics["review_score_distribution", "low", "pct"] == 0
    assert metrics["late_vs_on_time_reviews", "1", "n_orders"] == 0
    assert metrics["order_numeric_profile", "item_count", "median_value"] is None
    assert metrics["delivered_order_summary", "", "review_coverage_pct"] == 0


def test_strict_report_lists_invalid_scores_and_publishes_no_version(
    spark, odd_dir, folder
):
    with pytest.raises(
        InvalidReviewScores, match=r"found [07] \(\d+ rows\), [07] \(\d+ rows\)$"
    ):
        publish_report(Marketplace(spark, odd_dir), folder, strict=True)
    assert versions.latest_version(folder) is None


def test_strict_report_saves_all_invalid_scores(spark, folder):
    market = create_marketplace(
        spark, order_reviews=[{"review_score": score} for score in range(1, 156)]
    )
    with pytest.raises(InvalidReviewScores) as exc_info:
        publish_report(market, folder, strict=True)
    assert exc_info.value.table in str(exc_info.value)
    assert dict(spark.read.parquet(exc_info.value.table).collect()) == dict.fromkeys(
        range(6, 156), 1
    )


def test_folder_without_tables_raises_file_not_found(spark, folder):
    with pytest.raises(FileNotFoundError, match="no marketplace table"):
        publish_report(Marketplace(spark, folder.path), folder)
