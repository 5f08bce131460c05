"""Tests for the review model jobs, checked against in-memory reference implementations."""

from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from ordermill import Folder, Marketplace
from ordermill.plans.review import queries
from ordermill.plans.review.config import STANDARD_FEATURES, TARGET, ReviewConfig
from ordermill.plans.review.training import train
from tests.brute_force import fit_balanced_logistic, to_dense, encode, macro_f1, softmax
from tests.support import collect_by_key, stated


@pytest.fixture(scope="module")
def market(spark, data_dir):
    return Marketplace(spark, data_dir)


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    return Folder(spark, str(tmp_path_factory.mktemp("review")))


@pytest.fixture(scope="module")
def by_split(data_dir):
    rows = stated(data_dir, "review_feature_rows")
    return {
        split: [row for row in rows if row["split"] == split]
        for split in ("train", "val", "test")
    }


def get_review_scores(rows):
    return np.array([row[TARGET] for row in rows])


def compute_majority_baseline_f1(by_split, split):
    ((majority_class, _),) = Counter(get_review_scores(by_split["train"])).most_common(
        1
    )
    return macro_f1(
        get_review_scores(by_split[split]), [majority_class] * len(by_split[split])
    )


def compute_history_features(orders, default):
    """Compute the five history features, using ``default`` for each when there are no orders."""
    outcomes = {
        "seller_hist_avg_review": lambda score: score,
        "seller_hist_1star_rate": lambda score: score == 1,
        "seller_hist_5star_rate": lambda score: score == 5,
        "category_hist_avg_review": lambda score: score,
        "category_hist_dissatisfaction_rate": lambda score: score <= 3,
    }
    return {
        name: fmean(outcome(get_review_scores(orders))) if orders else default
        for name, outcome in outcomes.items()
    }


def test_config_json_round_trip_preserves_infinite_bin_edges():
    serialized = ReviewConfig(
        STANDARD_FEATURES, {"value_edges": [5, -1e9, 5, 3e9, 1]}
    ).to_document()
    config = ReviewConfig.from_document(serialized)
    assert (
        config.edges == {"value_edges": [-np.inf, 1, 5, np.inf]}
        and config.features == STANDARD_FEATURES
    )
    assert config.to_document()["quantile_edges"] == {
        "value_edges": [-1e10, 1, 5, 1e10]
    }
    with pytest.raises(ValueError, match="not review_score"):
        ReviewConfig.from_document({**serialized, "target": "something else"})


@pytest.mark.parametrize("export", ["data_dir", "odd_dir"])
def test_logistic_probabilities_are_close_to_reference_fit(spark, request, export):
    input_dir = request.getfixturevalue(export)
    matrix = stated(input_dir, "review_feature_matrix")
    features = to_dense(matrix, len(stated(input_dir, "review_encoder_fit")))
    is_train = np.array([row["split"] == "train" for row in matrix])
    coefficients, intercepts = fit_balanced_logistic(
        features[is_train], get_review_scores(matrix)[is_train]
    )
    predictions = collect_by_key(
        queries.review_logistic_predictions(spark, input_dir), "order_id"
    )
    probabilities = np.array(
        [predictions[row["order_id"]]["probabilities"] for row in matrix]
    )
    max_abs_errors = np.abs(
        probabilities - softmax(features @ coefficients.T + intercepts)
    ).max(axis=1)
    assert np.quantile(max_abs_errors, 0.99) < 0.005
    assert [predictions[row["order_id"]]["predicted_score"] for row in matrix] == (
        probabilities.argmax(axis=1) + 1
    ).tolist()


def test_grid_search_forests_beat_majority_baseline_on_validation_set(
    spark, data_dir, by_split
):
    trials = sorted(
        queries.review_tree_search(spark, data_dir).collect(),
        key=lambda row: -row.val_macro_f1,
    )
    assert {(row.n_trees, row.max_depth) for row in trials} == {(150, 12), (200, 12)}
    assert [row.best for row in trials] == [True, False]
    assert trials[-1].val_macro_f1 > compute_majority_baseline_f1(by_split, "val")
