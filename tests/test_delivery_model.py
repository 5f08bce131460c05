"""Tests for the delivery model jobs, compared with in-memory reference models and metrics."""

from dataclasses import replace
from math import ceil, floor
from statistics import fmean

import numpy as np
import pytest

from ordermill import Folder, Marketplace
from ordermill.ml.store import CONFIG
from ordermill.plans.cut_points import approx_quantile_edges
from ordermill.plans.delivery import queries
from ordermill.plans.delivery.config import (
    NUMERIC_CANDIDATES,
    STANDARD_FEATURES,
    TARGET,
    DeliveryConfig,
)
from ordermill.plans.delivery.training import train
from tests.brute_force import encode, variance_inflation_factors, ridge
from tests.support import assert_same_rows, collect_by_key, collect_records, stated


def days(rows):
    return np.array([row[TARGET] for row in rows])


def log_transform(durations):
    return np.log1p(np.maximum(durations, 0))


def filter_by_splits(rows, *splits):
    return [row for row in rows if row["split"] in splits]


def fit_ridge_contributions(train_rows, rows, target):
    """Fit a ridge regression and return per-feature contributions for ``rows``, the intercept and the feature names."""
    columns = (STANDARD_FEATURES.numeric, STANDARD_FEATURES.onehot)
    coefficients, intercept = ridge(encode(train_rows, train_rows, *columns)[0], target)
    features, feature_names = encode(train_rows, rows, *columns)
    return features * coefficients, intercept, feature_names


def predict_with_ridge(train_rows, rows, log=True, cap=np.inf):
    target = np.minimum(days(train_rows), cap)
    contributions, intercept, _ = fit_ridge_contributions(
        train_rows, rows, log_transform(target) if log else target
    )
    predictions = contributions.sum(axis=1) + intercept
    return np.expm1(predictions) if log else predictions


@pytest.fixture(scope="module")
def orders(data_dir):
    return stated(data_dir, "delivery_order_table")


@pytest.fixture(scope="module")
def odd_orders(odd_dir):
    return stated(odd_dir, "delivery_order_table")


@pytest.fixture(scope="module")
def market(spark, data_dir):
    return Marketplace(spark, data_dir)


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    return Folder(spark, str(tmp_path_factory.mktemp("delivery")))


@pytest.fixture(scope="module")
def run(market, workspace):
    workspace.write_json(CONFIG, DeliveryConfig().to_document())
    return train(market, workspace, (workspace / CONFIG).path)


def test_ridge_predictions_match_exact_solution(spark, odd_dir, odd_orders):
    actual = collect_by_key(
        queries.delivery_ridge_predictions(spark, odd_dir), "order_id"
    )
    for column, log in (("log_model_days", True), ("raw_model_days", False)):
        expected = predict_with_ridge(
            filter_by_splits(odd_orders, "train"), odd_orders, log
        )
        assert [actual[row["order_id"]][column] for row in odd_orders] == pytest.approx(
            expected, abs=1e-8
        )


def test_monthly_retraining_equals_fitting_every_month_from_scratch(
    spark, odd_dir, odd_orders
):
    holdout_rows = filter_by_splits(odd_orders, "val", "test")
    expected = []
    for month in {f"{row['purchase_ts']:%Y-%m}" for row in holdout_rows}:
        month_rows = [
            row for row in holdout_rows if f"{row['purchase_ts']:%Y-%m}" == month
        ]
        prior_rows = [
            row for row in odd_orders if f"{row['purchase_ts']:%Y-%m}" < month
        ]
        errors = {
            name: fmean(
                np.abs(predict_with_ridge(train_rows, month_rows) - days(month_rows))
            )
            for name, train_rows in (
                ("retrained_mae", prior_rows),
                ("frozen_mae", filter_by_splits(odd_orders, "train")),
            )
        }
        expected.append(
            {
                "purchase_ym": month,
                "n": len(month_rows),
                "fit_rows": len(prior_rows),
                **errors,
            }
        )
    assert_same_rows(
        collect_records(queries.delivery_monthly_retraining(spark, odd_dir)), expected
    )


def test_target_transforms_are_evaluated_on_uncapped_days(spark, odd_dir, odd_orders):
    train_rows = filter_by_splits(odd_orders, "train")
    p99_days = float(np.quantile(days(train_rows), 0.99))
    expected = []
    for variant in ("raw", "log", "raw_capped", "log_capped"):
        row = {
            "variant": variant,
            "target_cap": p99_days if "capped" in variant else None,
        }
        for split in ("val", "test"):
            rows = filter_by_splits(odd_orders, split)
            residuals = days(rows) - predict_with_ridge(
                train_rows, rows, "log" in variant, row["target_cap"] or np.inf
            )
            row |= {
                f"{split}_mae": fmean(abs(residuals)),
                f"{split}_r2": 1 - fmean(residuals**2) / days(rows).var(),
            }
        expected.append(
            row
            | {
                f"gap_{name}": row[f"test_{name}"] - row[f"val_{name}"]
                for name in ("mae", "r2")
            }
        )
    assert_same_rows(
        collect_records(queries.delivery_run_comparison(spark, odd_dir)), expected
    )


def get_candidate_columns(export_dir):
    feature_rows = sorted(
        stated(export_dir, "delivery_numbers"), key=lambda row: row["order_id"]
    )
    return {
        name: [row["x"] or 0.0 for row in feature_rows if row["feature"] == name]
        for name in NUMERIC_CANDIDATES
    }


def compute_vif_by_column(columns, centered=False):
    return dict(
        zip(
            columns,
            variance_inflation_factors(
                np.column_stack(list(columns.values())), centered
            ),
        )
    )


def eliminate_features_by_vif(columns):
    """Return the last VIF of each dropped column, in elimination order, and the VIFs of the remaining columns."""
    dropped = {}
    while (
        max(
            (
                vifs := compute_vif_by_column(
                    {k: v for k, v in columns.items() if k not in dropped}
                )
            ).values()
        )
        >= 10
    ):
        dropped[max(vifs, key=vifs.get)] = max(vifs.values())
    return dropped, vifs


def test_feature_weights_cover_all_encoded_features(spark, odd_dir, odd_orders):
    train_rows = filter_by_splits(odd_orders, "train")
    features, feature_names = encode(
        train_rows, train_rows, STANDARD_FEATURES.numeric, STANDARD_FEATURES.onehot
    )
    actual = sorted(queries.delivery_feature_weights(spark, odd_dir).collect())
    assert [row.feature for row in actual] == feature_names
    assert [row.ridge_coefficient for row in actual] == pytest.approx(
        ridge(features, log_transform(days(train_rows)))[0]
    )
    assert sum(row.tree_importance for row in actual) == pytest.approx(1)


def test_all_grid_search_forests_beat_mean_baseline_on_validation_set(
    spark, data_dir, orders
):
    trials = sorted(
        queries.delivery_tree_search(spark, data_dir).collect(),
        key=lambda row: row.val_log_mae,
    )
    assert {(row.n_trees, row.max_depth) for row in trials} == {(100, 6), (150, 6)}
    assert [row.best for row in trials] == [True, False]
    train_mean = log_transform(days(filter_by_splits(orders, "train"))).mean()
    assert trials[-1].val_log_mae < fmean(
        abs(log_transform(days(filter_by_splits(orders, "val"))) - train_mean)
    )


def test_training_selects_lowest_validation_mae_and_beats_mean_baseline(run, orders):
    metrics = run.record["metrics"]
    train_rows = filter_by_splits(orders, "train")
    val_rows = filter_by_splits(orders, "val")
    best_metrics = metrics[run.record["chosen"]]
    assert best_metrics["val"]["mae"] == min(
        metrics[name]["val"]["mae"] for name in ("trees", "ridge_log")
    )
    assert metrics["trees"]["val"]["mae"] < fmean(
        abs(days(val_rows) - days(train_rows).mean())
    )
    raw_mae = fmean(
        abs(days(val_rows) - predict_with_ridge(train_rows, val_rows, log=False))
    )
    assert metrics["ridge_raw"]["val"]["mae"] == pytest.approx(raw_mae)
    assert (
        run.record["val_to_test_gaps"]["mae"]
        == best_metrics["test"]["mae"] - best_metrics["val"]["mae"]
    )


def is_within_rank_error(estimate, values, percentile):
    sorted_values = sorted(values)
    quantile = percentile / 100
    min_rank = floor((quantile - 0.001) * len(sorted_values))
    max_rank = ceil((quantile + 0.001) * len(sorted_values)) + 1
    return (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, len(sorted_values)) - 1]
    )


def test_approx_quantile_edges_are_within_rank_error(spark, odd_dir, odd_orders):
    review_train = filter_by_splits(stated(odd_dir, "review_order_table"), "train")
    valid_rows = [row for row in review_train if row["total_order_value"] is not None]
    values = {
        "total_order_value": [row["total_order_value"] for row in valid_rows],
        "freight_ratio": [row["freight_ratio"] or 0 for row in valid_rows],
        "delivery_delay_days": [
            r["delivery_delay_days"]
            for r in valid_rows
            if r["delivery_delay_days"] is not None
        ],
        "total_volume_cm3": [
            row["total_volume_cm3"] for row in filter_by_splits(odd_orders, "train")
        ],
        TARGET: days(filter_by_splits(odd_orders, "train")),
    }
    actual = collect_by_key(approx_quantile_edges(spark, odd_dir), "feature", "percent")
    assert len(actual) == 10
    for (feature, percentile), row in actual.items():
        assert row["n"] == len(values[feature]) and is_within_rank_error(
            row["estimate"], values[feature], percentile
        )
