"""Delivery model queries, each computed directly from a directory of source tables.

Queries that persist artifacts write them to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.literals import doubles_sql
from ordermill.ml.forest import FOREST
from ordermill.ml.model import IMPACTS, OUTPUTS
from ordermill.ml.store import CONFIG, ModelStore
from ordermill.operators.history import TRAIN_POOL
from ordermill.operators.time_split import TRAIN, VAL, split_sizes
from ordermill.plans.delivery import experiments, features, training
from ordermill.plans.delivery.config import (
    NUMERIC_CANDIDATES,
    STANDARD_FEATURES,
    TARGET,
    DeliveryConfig,
)
from ordermill.plans.delivery.training import (
    RIDGE_LOG,
    TREE_COUNTS,
    TREE_DEPTH,
    DeliveryMatrix,
    TargetTransform,
)
from ordermill.plans.request_log import (
    deduplicate_and_validate,
    publish_outcomes,
    validate_log,
)
from ordermill.session import run_concurrently
from ordermill.sources.marketplace import Marketplace
from ordermill.sources.scratch import checkpoint, create_scratch_folder
from ordermill.sources.small_tables import create_small_dataframe

_LOG_TRANSFORM = TargetTransform(log=True)


def delivery_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delivered orders exactly 70/15/15 by purchase time, so models train only on past data."""
    return _load_delivery_rows(spark, data_dir)


def delivery_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with their duration, split, and size, price and location features known at approval."""
    flag_cols = ("bulky_flag", "intra_state", "inter_state_x_bulky_flag")
    return _load_rows_with_bulky_features(
        spark, data_dir, *features.KNOWN_AT_APPROVAL
    ).select(
        "order_id",
        "purchase_ts",
        TARGET,
        "split",
        *features.NUMERIC_AT_APPROVAL,
        *flag_cols,
        *features.CATEGORICAL_AT_APPROVAL,
    )


def seller_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, return the seller's order count, mean duration and late rate over strictly earlier orders."""
    history_df = features.with_seller_history(
        _load_delivery_rows(spark, data_dir, "primary_seller_id")
    )
    return history_df.select("order_id", "split", *features.HISTORY_FEATURES)


def seller_history_at_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, return point-in-time seller history using only orders delivered by its approval time."""
    df = _load_delivery_rows(
        spark, data_dir, "primary_seller_id", "approved_ts", "delivered_ts"
    )
    return features.seller_history_at_approval(df).select(
        "order_id", "split", "as_of_ts", *features.HISTORY_FEATURES
    )


def seller_history_lagged_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, return the latest snapshot of the seller's delivery history as of purchase time."""
    return features.lagged_seller_snapshots(
        _load_delivery_rows(spark, data_dir, "primary_seller_id")
    )


def delivery_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded features and log-transformed target for each order."""
    matrix = _standard_matrix(Marketplace(spark, data_dir))
    return matrix.encoded.select(
        "order_id",
        "split",
        matrix.encoder.scaled_numbers().alias("scaled"),
        matrix.encoder.hot_slots().alias("hot_indexes"),
        F.lit(matrix.encoder.width).alias("n_slots"),
        _LOG_TRANSFORM.target().alias("log_target"),
    )


def delivery_ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's delivery days with ridge models fitted on the log-transformed and raw duration."""
    matrix = _standard_matrix(Marketplace(spark, data_dir))
    forecasters = matrix.ridges(
        {"log_model_days": _LOG_TRANSFORM, "raw_model_days": TargetTransform(log=False)}
    )
    df = matrix.encoded
    for name, forecaster in forecasters.items():
        df = forecaster.predict(df, name)
    return df.select("order_id", "split", TARGET, *forecasters)


def delivery_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the random forest grid search and return each trial's validation error."""
    matrix = _standard_matrix(Marketplace(spark, data_dir))
    sizes = split_sizes(matrix.rows)
    trials = training.grid_search_forests(matrix, _LOG_TRANSFORM)
    best = training.select_best_trial(trials)
    common_values = (TREE_DEPTH, sizes[TRAIN], sizes[VAL])
    return create_small_dataframe(
        spark,
        [
            (
                FOREST,
                trial.model.n_trees,
                *common_values,
                trial.target_mae,
                trial.mae_days,
                trial is best,
            )
            for trial in trials
        ],
        "family string, n_trees int, max_depth int, train_rows bigint, val_rows bigint,"
        " val_log_mae double, val_mae_days double, best boolean",
    )


def delivery_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encoded feature's log-target ridge coefficient and random forest importance."""
    matrix = _standard_matrix(Marketplace(spark, data_dir))
    ridges, (forest,) = run_concurrently(
        spark,
        lambda: matrix.ridges({RIDGE_LOG: _LOG_TRANSFORM}),
        lambda: matrix.forests(_LOG_TRANSFORM, TREE_COUNTS[:1]),
    )
    (coefficients,) = ridges[RIDGE_LOG].model.coefficients.tolist()
    rows = zip(
        range(matrix.encoder.width),
        matrix.encoder.slot_names,
        coefficients,
        forest.importances().tolist(),
    )
    schema = "feature_index int, feature string, ridge_coefficient double, tree_importance double"
    return create_small_dataframe(spark, rows, schema)


def delivery_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training stage on the standard features and compare its three candidate models on val and test."""
    workspace = create_scratch_folder(spark, "workspace")
    workspace.write_json(CONFIG, DeliveryConfig().to_document())
    record = training.train(
        Marketplace(spark, data_dir), workspace, (workspace / CONFIG).path
    ).record
    rows = [
        (
            name,
            split,
            metrics["n"],
            name == record["chosen"],
            *map(metrics.get, ("mae", "rmse", "mape_pred", "r2")),
        )
        for name, metrics_by_split in record["metrics"].items()
        for split, metrics in metrics_by_split.items()
    ]
    metrics_ddl = "mae double, rmse double, mape_pred double, r2 double"
    return create_small_dataframe(
        spark,
        rows,
        f"model string, split string, n bigint, chosen boolean, {metrics_ddl}",
    )


def delivery_boosted_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search boosted trees, save the best model, and score every order with the reloaded run."""
    market = Marketplace(spark, data_dir)
    workspace = create_scratch_folder(spark, "workspace")
    config = DeliveryConfig()
    workspace.write_json(CONFIG, config.to_document())
    run = training.train_boosted(
        market, workspace, (workspace / CONFIG).path, training.BOOSTING_GRID
    )
    features_df = features.feature_rows(market, config, run.record["volume_threshold"])
    predictions_df = training.Forecaster.of(run).predict(
        run.encoder.encode(features_df), "predicted_days"
    )
    best_param_exprs = (
        f"{run.record['settings'][name]} AS {name}" for name in ("n_trees", "max_depth")
    )
    val_maes_expr = f"{doubles_sql(run.record['val_target_maes'])} AS val_log_maes"
    return predictions_df.selectExpr(
        "order_id", "split", TARGET, "predicted_days", *best_param_exprs, val_maes_expr
    )


def delivery_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one ridge run per target transform and compare their metrics from the runs table."""
    workspace = create_scratch_folder(spark, "workspace")
    experiments.run_target_transform_experiments(
        Marketplace(spark, data_dir), workspace, DeliveryConfig()
    )
    return experiments.compare_runs(workspace).drop("run_id")


def delivery_monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly MAE of a retrained ridge model with that of the frozen baseline."""
    df = _load_rows_with_bulky_features(spark, data_dir, *features.KNOWN_AT_APPROVAL)
    return experiments.monthly_retraining(df, STANDARD_FEATURES)


def _load_delivery_rows(
    spark: SparkSession, data_dir: str, *fact_cols: str
) -> DataFrame:
    return features.delivery_rows(Marketplace(spark, data_dir), fact_cols)


def _load_rows_with_bulky_features(
    spark: SparkSession, data_dir: str, *fact_cols: str
) -> DataFrame:
    df = _load_delivery_rows(
        spark, data_dir, *dict.fromkeys((*fact_cols, "total_volume_cm3", "intra_state"))
    )
    return features.with_bulky_features(df, features.fit_volume_threshold(df))


def _standard_matrix(market: Marketplace) -> DeliveryMatrix:
    return DeliveryMatrix.build(market, DeliveryConfig())
