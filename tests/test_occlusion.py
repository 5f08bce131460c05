"""Tests for occlusion impacts on hand-built trees, checked against predictions with each feature set to 0."""

import numpy as np
import pytest

from ordermill.ml import tree_explainer
from ordermill.ml.tree_explainer import TreeExplainer

# Three trees: one that splits on feature 0 twice along a path, a decision stump, and a single leaf.
ROOTS = np.array([0, 9, 12])
FEATURES = np.array([0, -1, 1, -1, 0, -1, 2, -1, -1, 1, -1, -1, -1])
THRESHOLDS = np.array([0.5, 0, -0.5, 0, 1.5, 0, 0.5, 0, 0, 0.5, 0, 0, 0])
CHILDREN = np.where(
    FEATURES[:, np.newaxis] < 0, -1, np.arange(13)[:, np.newaxis] + [1, 2]
)
VALUES = np.random.default_rng(3).random((13, 2))


def predicted(row, output_index):
    total = 0
    for node in ROOTS:
        while FEATURES[node] >= 0:
            node = CHILDREN[node, int(row[FEATURES[node]] > THRESHOLDS[node])]
        total += VALUES[node, output_index]
    return total / len(ROOTS)


@pytest.fixture
def explainer():
    return TreeExplainer(ROOTS, FEATURES, THRESHOLDS, CHILDREN, VALUES)


def test_impacts_equal_prediction_decrease_when_feature_is_zeroed(
    explainer, monkeypatch
):
    monkeypatch.setattr(tree_explainer, "WALKS_AT_ONCE", 20)
    rows = np.array(list(np.ndindex(4, 4, 4))) - 1.0
    output_indices = np.arange(64) % 3 % 2
    expected = [
        [
            predicted(row, output_index) - predicted(row * mask, output_index)
            for mask in 1 - np.eye(3)
        ]
        for row, output_index in zip(rows, output_indices)
    ]
    assert explainer.occlusion_impacts(rows, output_indices) == pytest.approx(
        np.array(expected), abs=1e-12
    )


def test_sums_one_term_per_feature_that_changes_decision_path(explainer, monkeypatch):
    term_indices, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda indices, *args: term_indices.extend(indices)
        or original_bincount(indices, *args),
    )
    explainer.occlusion_impacts(np.array([[2.0, 1.0, 1.0]]), np.array([0]))
    assert sorted(term_indices) == [0, 1, 2]


def test_trees_without_splits_have_zero_impacts():
    leaf_explainer = TreeExplainer(
        ROOTS[:1], FEATURES[12:], THRESHOLDS[12:], CHILDREN[12:], VALUES[12:]
    )
    assert (
        leaf_explainer.occlusion_impacts(np.ones((2, 3)), np.array([0, 1])).tolist()
        == [[0.0] * 3] * 2
    )
