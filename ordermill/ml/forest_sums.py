"""Executor-side operations for large forests: route rows to nodes, build histograms and evaluate splits.

Histograms hold per-class weights for classification, or the count, sum and sum of squares for regression.
Floating-point rounding breaks ties between equally good splits, so the histograms used for the final
selection are always accumulated in the same order: row by row, then partition by partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Number of entries aggregated per batch, sized to fit in the CPU cache.
_ENTRIES_PER_BATCH = 1 << 16
# Gains within this tolerance, relative to a node's mean squared label, may differ only by rounding error.
_ROUNDING_TOLERANCE = 1e-9

# One partition: global bin IDs (row, column), labels, bootstrap counts (tree, row),
# and each tree's node IDs for its sampled rows.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]


class SplitRequest(NamedTuple):
    """The ``nodes`` to split in a tree of ``size`` nodes, with their candidate slots and impurity (NaN if unknown)."""

    size: int
    nodes: np.ndarray
    slots: np.ndarray
    impurities: np.ndarray


class SplitSearch(NamedTuple):
    """Histogram-based split finder.

    For each slot, ``columns`` holds its source column, ``origins`` the global bin ID preceding that of
    its second bin, and ``splits`` its number of thresholds.
    """

    columns: np.ndarray
    origins: np.ndarray
    splits: np.ndarray
    n_cells: int
    class_weights: np.ndarray
    min_rows: int

    def moved(self, block: Block, rules: Mapping[int, np.ndarray]) -> Block:
        """Route rows one level down and return the updated block.

        For each tree, ``rules`` gives every node's split slot, last left bin and left child ID.
        """
        (binned, labels, bootstrap_counts), nodes_by_tree = block[:3], list(block[3])
        for tree_id, (slots, split_bins, left_children) in rules.items():
            node_ids = nodes_by_tree[tree_id].astype(np.intp)
            rows = np.flatnonzero(bootstrap_counts[tree_id] > 0)
            row_bins = binned.take(
                rows * binned.shape[1] + self.columns[slots].take(node_ids)
            )
            low, high = (
                (self.origins[slots] + bins).astype(binned.dtype)
                for bins in (split_bins, self.splits[slots])
            )
            goes_right = (row_bins > low.take(node_ids)) & (
                row_bins <= high.take(node_ids)
            )
            nodes_by_tree[tree_id] = (
                left_children.astype(np.min_scalar_type(len(left_children))).take(
                    node_ids
                )
                + goes_right
            )
        return binned, labels, bootstrap_counts, nodes_by_tree

    def exact_sums(
        self, block: Block, tree_id: int, request: SplitRequest
    ) -> np.ndarray:
        """Compute the exact histogram for each requested node and candidate slot."""
        offsets, n_bins = self._starts(request)
        columns, origins, splits = (
            lookup[request.slots]
            for lookup in (self.columns, self.origins, self.splits)
        )
        binned = block[0]
        n_classes = len(self.class_weights)
        n_candidates = request.slots.shape[1]
        sums = np.zeros((n_classes or 3, n_bins))
        offsets = np.concatenate(
            [offsets + label * n_bins for label in range(n_classes or 1)]
        )
        for rows, node_idx, counts, labels in _iter_node_rows(
            block, tree_id, request, n_candidates
        ):
            flat_idx = columns.take(node_idx, axis=0)
            flat_idx += (rows * binned.shape[1])[:, np.newaxis]
            # Bin IDs are unsigned, so IDs below the slot's range wrap around and also map to its first bin.
            bins = binned.take(flat_idx) - origins.take(node_idx, axis=0)
            bins *= bins <= splits.take(node_idx, axis=0)
            if n_classes:
                labels = labels.astype(np.intp)
                node_idx = node_idx + labels * len(request.nodes)
                terms = [counts * self.class_weights.take(labels)]
            else:
                terms = [counts, counts * labels, counts * labels * labels]
            flat_idx = offsets.take(node_idx, axis=0)
            flat_idx += bins
            for total, term in zip(sums.reshape(len(terms), -1), terms):
                np.add.at(total, flat_idx.ravel(), term.repeat(n_candidates))
        return sums

    def rough_sums(
        self, block: Block, tree_id: int, request: SplitRequest
    ) -> np.ndarray:
        """Compute approximate regression histograms, at a cost that scales with columns rather than slots.

        The entire sum of squares is assigned to each slot's first bin.
        """
        histogram = np.zeros((len(request.nodes), self.n_cells), dtype=complex)
        node_sums = np.zeros((3, len(request.nodes)))
        for rows, node_idx, counts, labels in _iter_node_rows(
            block, tree_id, request, block[0].shape[1]
        ):
            flat_idx = block[0].take(rows, axis=0).astype(np.intp)
            flat_idx += (node_idx * self.n_cells)[:, np.newaxis]
            # Pack the count and sum into a complex number to accumulate both in one operation.
            np.add.at(
                histogram.ravel(),
                flat_idx.ravel(),
                (counts + 1j * (counts * labels)).repeat(flat_idx.shape[1]),
            )
            node_sums += [
                np.bincount(node_idx, counts * labels**power, len(request.nodes))
                for power in range(3)
            ]
        bin_nodes, slot_idx, bin_idx = np.nonzero(self._used(request))
        bin_sums = histogram[
            bin_nodes, self.origins[request.slots][bin_nodes, slot_idx] + bin_idx
        ]
        sums = np.array([bin_sums.real, bin_sums.imag, np.zeros(len(bin_sums))])
        offsets = np.flatnonzero(bin_idx == 0)
        sums[:, offsets] += node_sums[:, bin_nodes[offsets]] - np.add.reduceat(
            sums, offsets, axis=1
        )
        return sums

    def finalists(self, request: SplitRequest, sums: np.ndarray) -> np.ndarray:
        """Prune each node's candidate slots whose gain is clearly below the best.

        A root node always keeps its first usable slot, which is needed to compute its impurity.
        """
        gains, _, _, node_sums = self._gains(request, sums)
        slot_gains = gains.max(axis=2)
        tolerance = _ROUNDING_TOLERANCE * node_sums[2] / np.maximum(node_sums[0], 1)
        keep_mask = (
            slot_gains >= (slot_gains.max(axis=1) - tolerance)[:, np.newaxis]
        ) & (slot_gains > -np.inf)
        keep_mask[np.arange(len(keep_mask)), self._first_usable(request)] |= np.isnan(
            request.impurities
        )
        slot_idx = np.argsort(~keep_mask, axis=1, kind="stable")[
            :, : max(keep_mask.sum(axis=1).max(), 1)
        ]
        return np.take_along_axis(request.slots, slot_idx, axis=1)

    def best_splits(
        self, request: SplitRequest, sums: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the best split for each node, taking the first on ties.

        Returns the slot, bin and gain, followed by the sums and impurities of the node and its left and right children.
        """
        gains, left, right, node_sums = self._gains(request, sums)
        best_idx = (
            np.arange(len(gains)),
            *np.divmod(gains.reshape(len(gains), -1).argmax(axis=1), gains.shape[2]),
        )
        stats = np.stack([node_sums, left[:, *best_idx], right[:, *best_idx]], axis=2)
        return (
            request.slots[best_idx[:2]],
            best_idx[2],
            gains[best_idx],
            stats.transpose(1, 2, 0),
            self._impurity(stats),
        )

    def added(
        self, request: SplitRequest, parts: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Merge the per-partition outputs of ``compress_histogram`` into one dense histogram."""
        sums = np.zeros((len(self.class_weights) or 3, self._starts(request)[1]))
        for bitmap, values in parts:
            sums.ravel()[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += values
        return sums

    def rows_in(self, sums: np.ndarray) -> np.ndarray:
        """Return the number of sampled rows aggregated in ``sums``."""
        if not len(self.class_weights):
            return sums[0]
        return np.rint(
            sum(total / weight for total, weight in zip(sums, self.class_weights))
        )

    def _weight(self, sums: np.ndarray) -> np.ndarray:
        return sum(sums) if len(self.class_weights) else sums[0]

    def _impurity(self, sums: np.ndarray) -> np.ndarray:
        weight = self._weight(sums)
        divisor = np.where(weight == 0, 1, weight)
        if not len(self.class_weights):
            return (sums[2] - sums[1] * sums[1] / divisor) / divisor
        gini = (weight != 0).astype(float)
        for total in sums:
            gini -= (total / divisor) ** 2
        return gini

    def _gains(self, request: SplitRequest, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Compute the gain and the left and right sums for each (node, slot, last left bin), plus per-node totals."""
        valid = self._used(request)
        left = np.zeros((len(sums), *valid.shape))
        left[:, valid] = sums
        left = left.cumsum(axis=3)
        right = left[..., -1:] - left
        first_split = (np.arange(len(valid)), self._first_usable(request), 0)
        node_sums = left[:, *first_split] + right[:, *first_split]
        parent_impurity = np.where(
            np.isnan(request.impurities), self._impurity(node_sums), request.impurities
        )
        valid[valid] = (
            np.minimum(self.rows_in(left[:, valid]), self.rows_in(right[:, valid]))
            >= self.min_rows
        )
        child_sums = (left[:, valid], right[:, valid])
        gains = np.full(valid.shape, -np.inf)
        weights = [self._weight(child) for child in child_sums]
        weighted_impurities = [
            weight / sum(weights) * self._impurity(child)
            for weight, child in zip(weights, child_sums)
        ]
        gains[valid] = (
            parent_impurity[np.nonzero(valid)[0]]
            - weighted_impurities[0]
            - weighted_impurities[1]
        )
        return gains, left, right, node_sums

    def _first_usable(self, request: SplitRequest) -> np.ndarray:
        return (self.splits[request.slots] > 0).argmax(axis=1)

    def _used(self, request: SplitRequest) -> np.ndarray:
        splits = self.splits[request.slots]
        return np.arange(int(splits.max()) + 1) <= splits[..., np.newaxis]

    def _starts(self, request: SplitRequest) -> tuple[np.ndarray, int]:
        bins_per_slot = self.splits[request.slots].astype(np.intp) + 1
        return bins_per_slot.cumsum().reshape(bins_per_slot.shape) - bins_per_slot, int(
            bins_per_slot.sum()
        )


def compress_histogram(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compress a histogram into a bitmap and its non-zero values, since deep nodes have many empty bins."""
    nonzero_mask = sums.ravel() != 0
    return np.packbits(nonzero_mask), sums.take(np.flatnonzero(nonzero_mask))


def _iter_node_rows(
    block: Block, tree_id: int, request: SplitRequest, entries_per_row: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the requested nodes' rows in batches of (row indices, indices into ``request.nodes``, bootstrap counts, labels)."""
    _, labels, bootstrap_counts, nodes_by_tree = block
    node_to_idx = np.full(request.size, -1)
    node_to_idx[request.nodes] = np.arange(len(request.nodes))
    sampled_rows = np.flatnonzero(bootstrap_counts[tree_id] > 0)
    batch_size = max(_ENTRIES_PER_BATCH // entries_per_row, 1)
    for start in range(0, len(sampled_rows), batch_size):
        node_idx = node_to_idx.take(nodes_by_tree[tree_id][start : start + batch_size])
        rows = sampled_rows[start : start + batch_size][node_idx >= 0]
        yield rows, node_idx[node_idx >= 0], bootstrap_counts[tree_id].take(
            rows
        ).astype(float), labels.take(rows)
