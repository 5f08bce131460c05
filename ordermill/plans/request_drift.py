"""Feature drift between prediction requests and each model's training data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.numbers import zero_filled
from ordermill.functions.times import year_month
from ordermill.ml.encoder import FeatureSet
from ordermill.operators.distances import distribution_distances
from ordermill.operators.reshape import union_all
from ordermill.operators.time_split import DEFAULT_FRACTIONS, IS_TRAIN
from ordermill.operators.validation import MISSING
from ordermill.plans.delivery import config as delivery_config
from ordermill.plans.delivery import features as delivery_features
from ordermill.plans.delivery import requests as delivery_requests
from ordermill.plans.request_log import deduplicate_and_validate
from ordermill.plans.review import config as review_config
from ordermill.plans.review import features as review_features
from ordermill.plans.review import requests as review_requests
from ordermill.session import run_concurrently
from ordermill.sources import versions
from ordermill.sources.folder import Folder
from ordermill.sources.marketplace import Marketplace
from ordermill.sources.scratch import create_scratch_folder, stage


def publish_request_drift(market: Marketplace, output: Folder) -> DataFrame:
    """Publish the drift between valid requests and training rows per model, month and standard feature."""
    reports = run_concurrently(
        market.spark, partial(_review_drift, market), partial(_delivery_drift, market)
    )
    with versions.publish(output) as version:
        return version.write_table("by_month", union_all(reports))


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request drift report for both services in a new scratch folder."""
    return publish_request_drift(
        Marketplace(spark, data_dir), create_scratch_folder(spark, "request-drift")
    )


def _review_drift(market: Marketplace) -> DataFrame:
    """Compute drift for the review model, excluding history features because most callers don't send them."""
    df = review_features.with_interactions(review_features.review_rows(market))
    train_df = review_features.with_buckets(df, review_features.fit_edges(df)).filter(
        IS_TRAIN
    )
    validated_df = deduplicate_and_validate(
        market.table("review_requests"), review_requests.REQUEST_FIELDS
    )
    history_cols = [name for spec in review_features.HISTORIES for name in spec.means]
    features = review_config.STANDARD_FEATURES.without(history_cols)
    return _compute_drift(
        review_config.TARGET,
        review_requests.request_features(validated_df, {}),
        train_df,
        features,
    )


def _delivery_drift(market: Marketplace) -> DataFrame:
    df = delivery_features.approval_rows(market, DEFAULT_FRACTIONS)
    train_df = delivery_features.with_bulky_features(
        df, delivery_features.fit_volume_threshold(df)
    ).filter(IS_TRAIN)
    validated_df = deduplicate_and_validate(
        market.table("delivery_requests"), delivery_requests.REQUEST_FIELDS
    )
    requests_df = delivery_requests.request_features(validated_df)
    return _compute_drift(
        delivery_config.TARGET, requests_df, train_df, delivery_config.STANDARD_FEATURES
    )


def _compute_drift(
    target: str, requests_df: DataFrame, train_df: DataFrame, features: FeatureSet
) -> DataFrame:
    fill_exprs = [
        *map(zero_filled, features.numeric),
        *(f"nvl({name}, '{MISSING}') AS {name}" for name in features.onehot),
    ]
    valid_df = requests_df.filter("valid").withColumn(
        "request_ym", year_month("received_at")
    )
    staged_df = stage(valid_df.selectExpr("request_ym", *fill_exprs))
    drift_df = distribution_distances(
        staged_df,
        train_df.selectExpr(*fill_exprs),
        "request_ym",
        features.numeric,
        features.onehot,
    )
    return drift_df.selectExpr(f"'{target}' AS target", "*")
