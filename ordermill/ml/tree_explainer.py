"""Shapley values and occlusion impacts of a tree ensemble for a batch of rows, relative to an all-zero baseline.

A coalition is evaluated with the actual values in its slots and 0 elsewhere. When
traversing a tree, a slot's membership only matters at splits where the actual value
and 0 take different branches. A leaf reached with ``p`` slots required present and ``a``
required absent adds (p-1)! a! / (p+a)! of its value to each present slot
and subtracts p! (a-1)! / (p+a)! of it from each absent slot (Lundberg et al. 2020,
"From local explanations to global understanding with explainable AI for trees").
Occlusion needs only the row's decision path, plus one alternative path for each slot that changes it when zeroed.
"""

from __future__ import annotations

from collections.abc import Callable
from math import comb
from typing import NamedTuple

import numpy as np

WALKS_AT_ONCE = 8192
IMPACT_DECIMAL_PLACES = 13


class LeafPaths(NamedTuple):
    """The leaves each row can reach, with bitmasks of the slots that must be present and absent to reach them."""

    row: np.ndarray
    leaf: np.ndarray
    present: np.ndarray
    absent: np.ndarray


class TreeExplainer:
    """Computes feature attributions for a tree ensemble whose nodes are stored in flat arrays.

    Leaves have feature index -1, and ``values`` has one column per output.
    """

    def __init__(
        self,
        roots: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        children: np.ndarray,
        values: np.ndarray,
    ) -> None:
        self.roots = roots
        self.features = features
        self.thresholds = thresholds
        # A leaf is its own child, so that short paths can take as many steps as long ones.
        self.children = np.where(
            features[:, np.newaxis] < 0,
            np.arange(len(features))[:, np.newaxis],
            children,
        )
        self.values = values / len(roots)
        self.zero_child = np.where(
            thresholds >= 0, self.children[:, 0], self.children[:, 1]
        )
        levels, nodes = [], roots
        while (internal_nodes := nodes[features[nodes] >= 0]).size:
            levels.append(internal_nodes)
            nodes = children[internal_nodes].ravel()
        # Each slot on a path is assigned the bit of the level where it is first tested.
        self.tested = np.full((len(features), len(levels)), -1, dtype=np.int32)
        self.bits = np.zeros(len(features), dtype=np.int32)
        for level, internal_nodes in enumerate(levels):
            self.tested[internal_nodes, level] = features[internal_nodes]
            self.bits[internal_nodes] = 1 << (
                self.tested[internal_nodes] == features[internal_nodes, np.newaxis]
            ).argmax(axis=1)
            self.tested[children[internal_nodes]] = self.tested[
                internal_nodes, np.newaxis
            ]
        sizes = range(len(levels) + 1)
        self.shares = np.array(
            [[1 / (p * comb(p + a, p)) if p else 0.0 for a in sizes] for p in sizes]
        )

    def shapley_values(
        self, rows: np.ndarray, output_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the exact Shapley value of every slot in each dense row, for that row's selected output."""
        return self._impacts(rows, output_indices, self._shapley_totals)

    def occlusion_impacts(
        self, rows: np.ndarray, output_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the decrease in each dense row's selected output when one slot at a time is set to 0."""
        return self._impacts(rows, output_indices, self._occlusion_totals)

    def _impacts(
        self,
        rows: np.ndarray,
        output_indices: np.ndarray,
        impact_fn: Callable[..., np.ndarray],
    ) -> np.ndarray:
        """Apply ``impact_fn`` to the rows in chunks and return one impact per row and slot."""
        impacts = np.zeros(rows.shape)
        chunk_size = max(1, WALKS_AT_ONCE // len(self.roots))
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            impacts[chunk] = impact_fn(rows[chunk], output_indices[chunk]).reshape(
                -1, rows.shape[1]
            )
        # Contributions that cancel leave floating-point noise, which would break ties between equal impacts.
        return impacts.round(IMPACT_DECIMAL_PLACES)

    def _shapley_totals(
        self, rows: np.ndarray, output_indices: np.ndarray
    ) -> np.ndarray:
        """Add each leaf's Shapley-weighted value to its present slots and subtract it from its absent slots."""
        row, leaf, present, absent = self._walk(rows)
        value = self.values[leaf, output_indices[row]]
        totals = np.zeros(rows.size)
        n_present = np.bitwise_count(present)
        n_absent = np.bitwise_count(absent)
        present_weight = self.shares[n_present, n_absent]
        absent_weight = self.shares[n_absent, n_present]
        for bitmask, contribution in (
            (present, value * present_weight),
            (absent, -value * absent_weight),
        ):
            for level in range(self.tested.shape[1]):
                path_idx = np.flatnonzero(bitmask & (1 << level))
                flat_idx = (
                    row[path_idx] * rows.shape[1] + self.tested[leaf[path_idx], level]
                )
                totals += np.bincount(flat_idx, contribution[path_idx], len(totals))
        return totals

    def _occlusion_totals(
        self, rows: np.ndarray, output_indices: np.ndarray
    ) -> np.ndarray:
        """Attribute to each zeroed slot the difference between the row's actual leaf value and its alternative path's."""
        row = np.repeat(np.arange(len(rows)), len(self.roots))
        node = np.tile(self.roots, len(rows))
        row_offset = row * rows.shape[1]
        forked_bits = np.zeros(len(row), dtype=np.int32)
        path_idx = zeroed = alt_node = np.zeros(0, dtype=np.intp)
        for _ in range(self.tested.shape[1]):
            flat_idx = row_offset.take(path_idx) + self.features.take(alt_node)
            alt_node = self._child(
                alt_node, np.where(flat_idx == zeroed, 0, rows.take(flat_idx))
            )
            flat_idx = row_offset + self.features.take(node)
            zero_child = self.zero_child.take(node)
            bit = self.bits.take(node)
            node = self._child(node, rows.take(flat_idx))
            forks = np.flatnonzero((node != zero_child) & (forked_bits & bit == 0))
            forked_bits[forks] |= bit[forks]
            path_idx, zeroed, alt_node = map(
                np.append,
                (path_idx, zeroed, alt_node),
                (forks, flat_idx[forks], zero_child[forks]),
            )
        output = output_indices[row]
        return np.bincount(
            zeroed,
            self.values[node, output][path_idx]
            - self.values[alt_node, output[path_idx]],
            rows.size,
        )

    def _child(self, node: np.ndarray, value: np.ndarray) -> np.ndarray:
        return self.children.take(2 * node + (value > self.thresholds.take(node)))

    def _walk(self, rows: np.ndarray) -> LeafPaths:
        """Traverse all trees breadth-first for all rows.

        A path forks where the actual value and 0 take different branches, unless the slot is already
        marked present or absent.
        """
        row = np.repeat(np.arange(len(rows), dtype=np.int32), len(self.roots))
        node = np.tile(self.roots, len(rows))
        present = absent = np.zeros(len(row), dtype=np.int32)
        leaf_paths = []
        while node.size:
            at_leaf = self.features[node] < 0
            if at_leaf.any():
                leaf_paths.append(
                    [array[at_leaf] for array in (row, node, present, absent)]
                )
                row, node, present, absent = (
                    array[~at_leaf] for array in (row, node, present, absent)
                )
            actual_child = self.children[
                node,
                (rows[row, self.features[node]] > self.thresholds[node]).view(np.int8),
            ]
            zero_child = self.zero_child[node]
            bit = self.bits[node]
            forks = (actual_child != zero_child) & ((present | absent) & bit == 0)
            row = np.concatenate([row, row[forks]])
            node = np.concatenate(
                [np.where(absent & bit, zero_child, actual_child), zero_child[forks]]
            )
            present = np.concatenate([present | bit * forks, present[forks]])
            absent = np.concatenate([absent, (absent | bit)[forks]])
        return LeafPaths(*map(np.concatenate, zip(*leaf_paths)))
