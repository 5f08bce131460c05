"""Executor-side boosting operations on a block of rows: bin features, build residual histograms and update residuals.

Each row falls into one bin per source column: either a numeric range or a category level.
Nodes are numbered from 1 at the root, and the children of node ``n`` are ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

# Global bin IDs (column, row) and residuals (ensemble, row).
Block = tuple[np.ndarray, np.ndarray]
# Maps a node ID to (column, bin ID, is_categorical). A categorical split sends rows in that bin to the right child;
# a numeric split sends rows in higher bins there.
SplitRules = Mapping[int, tuple[int, int, bool]]


def bin_features(
    rows: pa.Table, slot_offsets: np.ndarray, bin_edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Convert sparse rows with ``slots`` and ``values`` columns to global bin IDs.

    Categories are binned by their one-based level index, or 0 if no level is set.
    """
    slots, values = (rows[name].combine_chunks() for name in ("slots", "values"))
    entries = (
        slots.value_parent_indices().to_numpy(),
        slots.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    row, slot, value = (array[entries[2] != 0] for array in entries)
    column = np.searchsorted(slot_offsets, slot, side="right") - 1
    dense = np.zeros((len(bin_edges), len(rows)))
    dense[column, row] = value * (slot - slot_offsets[column] + 1)
    bin_offsets = np.cumsum([0, *(len(edges) + 1 for edges in bin_edges)])
    binned = [
        offset + np.searchsorted(edges, feature)
        for offset, edges, feature in zip(bin_offsets, bin_edges, dense)
    ]
    return np.array(binned, dtype=np.min_scalar_type(bin_offsets[-1]))


def compute_histograms(
    block: Block, requests: Sequence[tuple[SplitRules, Sequence[int]]], size: int
) -> np.ndarray:
    """Compute the count, sum and sum of squares of the residuals per bin, for each ensemble's requested nodes."""
    binned, histograms = block[0], []
    for (rules, nodes), residuals in zip(requests, block[1]):
        node_masks = _group_rows_by_node(binned, rules) if nodes else {}
        for node in nodes:
            rows = np.flatnonzero(node_masks[node])
            node_bins, values = (
                binned.take(rows, axis=1).astype(np.intp),
                residuals[rows],
            )
            histograms.append(
                [
                    sum(np.bincount(bins, weights, size) for bins in node_bins)
                    for weights in (None, values, values**2)
                ]
            )
    return np.array(histograms, dtype=float)


def update_residuals(
    block: Block, trees: Sequence[tuple[SplitRules, Mapping[int, float]]]
) -> Block:
    """Return a block with the predictions of each ensemble's new tree subtracted from its residuals.

    Each tree is given as its split rules and leaf predictions.
    """
    binned, residuals = block[0], block[1].copy()
    for (rules, leaf_predictions), ensemble_residuals in zip(trees, residuals):
        node_masks = _group_rows_by_node(binned, rules)
        for leaf, prediction in leaf_predictions.items():
            ensemble_residuals[np.flatnonzero(node_masks[leaf])] -= prediction
    return binned, residuals


def _group_rows_by_node(binned: np.ndarray, rules: SplitRules) -> dict[int, np.ndarray]:
    node_masks = {1: np.ones(binned.shape[1], dtype=bool)}
    for node, (column, split_bin, is_categorical) in sorted(rules.items()):
        goes_right = (
            binned[column] == split_bin
            if is_categorical
            else binned[column] > split_bin
        )
        node_masks[2 * node], node_masks[2 * node + 1] = (
            node_masks[node] & ~goes_right,
            node_masks[node] & goes_right,
        )
    return node_masks
