"""Tests for model serving: history feature lookups, boosted trees, request drift and monitoring."""

from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from ordermill import Marketplace
from ordermill.plans.delivery import queries as delivery
from ordermill.plans.delivery import training as delivery_training
from ordermill.plans.delivery.config import STANDARD_FEATURES, TARGET
from ordermill.plans.delivery.features import HISTORY_FEATURES
from ordermill.plans.request_drift import request_drift_report
from ordermill.plans.review import queries as review
from ordermill.plans.review import training as review_training
from ordermill.sources import versions
from ordermill.streaming.monitoring import (
    start_review_monitoring,
    store_predictions,
    read_review_monitoring,
)
from tests.brute_force import macro_f1
from tests.support import collect_by_key, stated
from tests.test_streaming import run_stream_with_restart, split_into_thirds

SMALL_PARAM_GRID = ((2, 1), (4, 3))


def compute_history_features(orders):
    delivery_days = [order[TARGET] for order in orders]
    return (
        [
            len(delivery_days),
            fmean(delivery_days),
            fmean(days > 30 for days in delivery_days),
        ]
        if delivery_days
        else [0, None, None]
    )


def test_reloaded_boosted_regressor_reproduces_best_mae_and_beats_mean_baseline(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(delivery_training, "BOOSTING_GRID", SMALL_PARAM_GRID)
    pdf = delivery.delivery_boosted_training(spark, data_dir).toPandas()
    log_target = np.log1p(pdf[TARGET].clip(0))
    val_maes = pdf.val_log_maes[0]
    is_val = pdf["split"] == "val"
    assert abs(np.log1p(pdf.predicted_days) - log_target)[
        is_val
    ].mean() == pytest.approx(min(val_maes))
    assert (
        max(val_maes)
        < abs(log_target[pdf["split"] == "train"].mean() - log_target)[is_val].mean()
    )
    assert (pdf.n_trees[0], pdf.max_depth[0]) == SMALL_PARAM_GRID[np.argmin(val_maes)]


def test_reloaded_boosted_classifier_reproduces_best_macro_f1(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(review_training, "BOOSTING_GRID", SMALL_PARAM_GRID)
    pdf = review.review_boosted_training(spark, tiny_dir).toPandas()
    val_pdf = pdf[pdf["split"] == "val"]
    probabilities = np.stack(pdf.probabilities)
    assert macro_f1(
        list(val_pdf.review_score), list(val_pdf.predicted_score)
    ) == pytest.approx(max(pdf.val_macro_f1s[0]))
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert all(probabilities.argmax(axis=1) + 1 == pdf.predicted_score)


def test_monitoring_counts_each_order_once_using_latest_review_after_restart(
    spark, odd_dir, folder
):
    market = Marketplace(spark, odd_dir)
    store_predictions(
        market,
        review_training.latest_or_baseline_run(market, folder),
        folder / "output",
    )
    output = run_stream_with_restart(
        split_into_thirds(market.table("order_reviews")),
        start_review_monitoring,
        folder,
    )
    scores = {
        row["order_id"]: row["review_score"]
        for row in stated(odd_dir, "review_order_table")
    }
    predictions = (
        versions.latest_version(output / "predictions").read_table("rows").collect()
    )
    confusion_counts = Counter(
        (row.purchase_ym, scores[row.order_id], row.predicted_score)
        for row in predictions
    )
    actual = collect_by_key(
        read_review_monitoring(output), "purchase_ym", "review_score"
    )
    assert actual.keys() == {
        (month, score) for month, _, _ in confusion_counts for score in range(1, 6)
    }
    for (month, score), row in actual.items():
        assert row["predicted_as"] == [
            confusion_counts[month, score, predicted_score]
            for predicted_score in range(1, 6)
        ]
        y_true, y_pred = zip(
            *(cell[1:] for cell in confusion_counts.elements() if cell[0] == month)
        )
        assert (row["support"], row["macro_f1"]) == (
            y_true.count(score),
            pytest.approx(macro_f1(y_true, y_pred)),
        )
