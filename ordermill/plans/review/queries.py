"""Review model queries, each computed directly from a folder of source tables.

Queries that persist output write it to a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.literals import doubles_sql
from ordermill.ml.boosting import BOOSTED
from ordermill.ml.encoder import FeatureEncoder, FrequencyCodes
from ordermill.ml.forest import FOREST, fit_forests
from ordermill.ml.linear import fit_logistic
from ordermill.ml.model import balanced_weight, count_rows_by_class
from ordermill.ml.store import CONFIG
from ordermill.operators.history import HistorySpec
from ordermill.operators.time_split import IS_TRAIN, TEST, TRAIN, VAL, split_sizes
from ordermill.plans.request_log import (
    deduplicate_and_validate,
    publish_outcomes,
    validate_log,
)
from ordermill.plans.review import features, training
from ordermill.plans.review.config import (
    BUCKET_FEATURES,
    NUMERIC_CANDIDATES,
    STANDARD_FEATURES,
    TARGET,
    ReviewConfig,
)
from ordermill.plans.review.training import OVERALL_METRICS, ReviewMatrix
from ordermill.session import run_concurrently
from ordermill.sources.marketplace import Marketplace
from ordermill.sources.scratch import checkpoint, create_scratch_folder
from ordermill.sources.small_tables import create_small_dataframe


def review_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with a valid latest score, their time split and the facts known at delivery."""
    return features.review_rows(Marketplace(spark, data_dir))


def review_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket edges fitted on training rows, after a round trip through the JSON configuration."""
    edges = features.fit_edges(
        features.review_rows(Marketplace(spark, data_dir), features.BUCKETED_COLUMNS)
    )
    folder = create_scratch_folder(spark, "edges")
    folder.write_json(CONFIG, ReviewConfig(STANDARD_FEATURES, edges).to_document())
    stored_edges = folder.read_json(CONFIG)["quantile_edges"]
    rows = [
        (name, index, edge)
        for name, values in stored_edges.items()
        for index, edge in enumerate(values)
    ]
    return create_small_dataframe(
        spark, rows, "edge_set string, edge_index int, edge double"
    )


def review_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's value, freight ratio and delay buckets, using edges fitted on training rows."""
    df = features.review_rows(Marketplace(spark, data_dir), features.BUCKETED_COLUMNS)
    return features.with_buckets(df, features.fit_edges(df)).select(
        "order_id", "split", *BUCKET_FEATURES
    )


def review_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interactions of lateness, delivery delay and approval delay with freight, order value and category."""
    input_cols = (
        *features.BUCKETED_COLUMNS,
        "approval_delay_hours",
        "late_delivery_flag",
        "primary_category",
    )
    orders = features.reviewed_orders(Marketplace(spark, data_dir), input_cols)
    return features.with_interactions(orders).drop("purchase_ts", TARGET, *input_cols)


def seller_review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller's review history for each order, aggregated over strictly earlier orders."""
    return _history(Marketplace(spark, data_dir), features.SELLER_HISTORY)


def category_review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category's review history for each order, aggregated over strictly earlier orders."""
    return _history(Marketplace(spark, data_dir), features.CATEGORY_HISTORY)


def review_history_at_answer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's point-in-time seller and category history, using only reviews answered by its delivery."""
    fact_cols = (*features.HISTORY_KEYS, "delivered_ts", "review_answered_ts")
    df = features.review_rows(Marketplace(spark, data_dir), fact_cols)
    return features.review_history_at_delivery(df).drop(
        "purchase_ts", TARGET, *fact_cols
    )


def seller_frequency_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers in the training split, indexed from 0 by descending order count."""
    train_df = features.review_rows(
        Marketplace(spark, data_dir), ["primary_seller_id"]
    ).filter(IS_TRAIN)
    codes = FrequencyCodes.fit(train_df, "primary_seller_id")
    return codes.table.withColumnsRenamed({"n": "train_orders", "code": "seller_code"})


def review_encoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder on training rows, save and reload it, and return its feature slots."""
    folder = create_scratch_folder(spark, "encoder")
    _standard_matrix(Marketplace(spark, data_dir)).encoder.save(folder)
    return FeatureEncoder.load(folder).slot_table(spark)


def review_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded features of every row, with balanced class weights for training rows."""
    matrix = _standard_matrix(Marketplace(spark, data_dir))
    weight = balanced_weight(
        TARGET, count_rows_by_class(matrix.rows.filter(IS_TRAIN), TARGET)
    )
    return matrix.encoded.select(
        "order_id",
        "split",
        TARGET,
        matrix.encoder.scaled_numbers().alias("scaled"),
        matrix.encoder.hot_slots().alias("hot_indexes"),
        matrix.encoder.value_of("primary_seller_id")
        .cast("bigint")
        .alias("seller_code"),
        F.when(F.expr(IS_TRAIN), weight).alias("class_weight"),
    )


def review_logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline, save its coefficients by score and feature, and return predictions for every row."""
    matrix = _standard_matrix(Marketplace(spark, data_dir))
    model = fit_logistic(matrix.examples)
    create_scratch_folder(spark, "logistic").write_json(
        "coefficients.json", model.weights()
    )
    predictions = training.predict_scores(model, matrix.encoded)
    return predictions.select(
        "order_id", "split", TARGET, "predicted_score", "probabilities"
    )


def review_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forest grid search and return each trial's validation macro F1."""
    matrix = _standard_matrix(Marketplace(spark, data_dir))
    sizes = split_sizes(matrix.rows)
    trials = training.try_forests(matrix)
    best_trial = training.best_of(trials)
    common_values = (training.TREE_DEPTH, sizes[TRAIN], sizes[VAL])
    return create_small_dataframe(
        spark,
        [
            (
                FOREST,
                trial.model.n_trees,
                *common_values,
                trial.val["macro_f1"],
                trial is best_trial,
            )
            for trial in trials
        ],
        "family string, n_trees int, max_depth int, train_rows bigint, val_rows bigint,"
        " val_macro_f1 double, best boolean",
    )


def review_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training stage on the standard features and compare its two candidate models."""
    market = Marketplace(spark, data_dir)
    workspace = create_scratch_folder(spark, "workspace")
    workspace.write_json(CONFIG, features.standard_config(market).to_document())
    record = training.train(market, workspace, (workspace / CONFIG).path).record
    sizes = [record["rows"][split] for split in (TRAIN, VAL, TEST)]
    metric_keys = [
        (split, metric) for split in (VAL, TEST) for metric in OVERALL_METRICS
    ]
    rows = [
        (
            name,
            *sizes,
            name == record["chosen"],
            *(metrics.get(split, {}).get(metric) for split, metric in metric_keys),
        )
        for name, metrics in record["metrics"].items()
    ]
    schema = "model string, train_rows bigint, val_rows bigint, test_rows bigint, chosen boolean, "
    return create_small_dataframe(
        spark,
        rows,
        schema + ", ".join(f"{split}_{metric} double" for split, metric in metric_keys),
    )


def review_boosted_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search class-balanced boosted trees, save and reload the best model, and predict every order's score."""
    market = Marketplace(spark, data_dir)
    workspace = create_scratch_folder(spark, "workspace")
    config = features.standard_config(market)
    workspace.write_json(CONFIG, config.to_document())
    run = training.train_boosted(market, workspace, (workspace / CONFIG).path)
    predictions = training.predict_scores(
        run.model, run.encoder.encode(features.feature_rows(market, config))
    )
    param_exprs = (
        f"{run.record['settings'][name]} AS {name}" for name in ("n_trees", "max_depth")
    )
    f1_expr = f"{doubles_sql(run.record['val_macro_f1s'][BOOSTED])} AS val_macro_f1s"
    return predictions.selectExpr(
        "order_id",
        "split",
        TARGET,
        "predicted_score",
        "probabilities",
        *param_exprs,
        f1_expr,
    )


def _history(market: Marketplace, spec: HistorySpec) -> DataFrame:
    df = features.with_review_history(
        features.review_rows(market, features.HISTORY_KEYS), [spec]
    )
    return df.selectExpr(
        "order_id", "split", f"{spec.count} AS past_orders", *spec.means
    )


def _standard_matrix(market: Marketplace) -> ReviewMatrix:
    config = features.standard_config(market)
    return ReviewMatrix.fit(features.feature_rows(market, config), config.features)
