"""DartMinHash (Christiani, 2020): weighted MinHash with runtime nearly independent of the signature length.

Each element seeds a Poisson process that generates points ("darts") in a weight-rank plane. A dart
hits a weighted set if its weight is below the weight of its element. Every dart is hashed to one
coordinate of the signature, which keeps the dart with the minimum rank. Two sets then agree in a
coordinate with probability equal to their weighted Jaccard similarity, and only low-rank darts
need to be generated.
"""

from __future__ import annotations

import math

import numpy as np

from ordermill.llm.arrays import combine_hashes, enumerate_lists, mix64

# Thresholds that map a uniform 64-bit hash to a Poisson(1) count.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(15)]) * 2.0**64
).astype(np.uint64)
_DARTS_PER_BATCH = 1 << 15


def dart_minhash(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute one weighted MinHash signature per set.

    Set i consists of the distinct element hashes ``elements[offsets[i]:offsets[i + 1]]``. Weights must be
    positive, and the algorithm is fastest when they are close to 1. An empty set gets an all-zero signature.
    """
    signatures = np.zeros((len(offsets) - 1, num_hashes), np.uint64)
    # By the coupon collector's bound, this many darts fill every coordinate for about 7 in 8 sets.
    expected_darts = num_hashes * (math.log(num_hashes) + 2)
    batch_size = max(1, int(_DARTS_PER_BATCH / expected_darts))
    pending = np.flatnonzero(np.diff(offsets))
    while len(pending):
        incomplete = []
        for start in range(0, len(pending), batch_size):
            set_ids = pending[start : start + batch_size]
            set_idx, positions = enumerate_lists(
                offsets[set_ids + 1] - offsets[set_ids]
            )
            element_idx = offsets[set_ids][set_idx] + positions
            rank_limits = expected_darts / np.bincount(set_idx, weights[element_idx])
            hit_idx, ranks, dart_hashes = _generate_darts(
                elements[element_idx], weights[element_idx], rank_limits[set_idx]
            )
            signatures[set_ids], is_complete = _select_min_rank_darts(
                set_idx[hit_idx], ranks, dart_hashes, len(set_ids), num_hashes
            )
            incomplete.append(set_ids[~is_complete])
        pending = np.concatenate(incomplete)
        expected_darts = 2 * expected_darts
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and hash of every dart within its element's weight and rank limit.

    Region (v, r) of the plane covers weights [2**v - 1, 2**(v + 1) - 1) and ranks [2**r - 1, 2**(r + 1) - 1).
    It is split into 2**r columns and 2**v rows of unit areas, so a few areas cover the target
    rectangle regardless of its aspect ratio.
    """
    num_rank_levels = np.frexp(1 + rank_limits)[1]
    element_idx, region_idx = enumerate_lists(
        np.ceil(np.log2(1 + weights)).astype(np.int64).clip(1) * num_rank_levels
    )
    weight_level, rank_level = np.divmod(
        region_idx.astype(np.int32), num_rank_levels[element_idx]
    )
    num_rows = np.ldexp(1.0, weight_level)
    num_columns = np.ldexp(1.0, rank_level)
    area_height = num_columns / num_rows
    # Upper bounds of the target rectangle within each region, in grid units.
    column_limit = np.minimum(
        (weights[element_idx] - num_rows + 1) * area_height, num_columns
    )
    row_limit = np.minimum(
        (rank_limits[element_idx] - num_columns + 1) / area_height, num_rows
    )
    used_columns = np.ceil(column_limit)
    region_hashes = combine_hashes(
        elements[element_idx], weight_level * 2048 + rank_level
    )

    area_region, area_idx = enumerate_lists(
        (used_columns * np.ceil(row_limit)).astype(np.int64)
    )
    row = np.floor(area_idx / used_columns[area_region])
    column = area_idx - row * used_columns[area_region]
    area_hashes = combine_hashes(
        region_hashes[area_region],
        (row.astype(np.int64) << 32) + column.astype(np.int64),
    )

    dart_area, dart_idx = enumerate_lists(np.searchsorted(_POISSON_CDF, area_hashes))
    dart_hashes = combine_hashes(area_hashes[dart_area], dart_idx)
    dart_region = area_region[dart_area]
    local_coords = dart_hashes.view(np.uint32).reshape(-1, 2) * 2.0**-32
    x = column[dart_area] + local_coords[:, 0]
    y = row[dart_area] + local_coords[:, 1]
    hit_idx = np.flatnonzero(
        (x < column_limit[dart_region]) & (y < row_limit[dart_region])
    )
    hit_region = dart_region[hit_idx]
    return (
        element_idx[hit_region],
        num_columns[hit_region] - 1 + y[hit_idx] * area_height[hit_region],
        mix64(dart_hashes[hit_idx]),
    )


def _select_min_rank_darts(
    set_idx: np.ndarray,
    ranks: np.ndarray,
    dart_hashes: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-rank dart per set and coordinate, and a mask of the sets with every coordinate filled."""
    slots = set_idx * num_hashes + (
        (dart_hashes >> np.uint64(32)).astype(np.int64) * num_hashes >> 32
    )
    min_ranks = np.full(num_sets * num_hashes, np.inf)
    np.minimum.at(min_ranks, slots, ranks)
    is_min_rank = ranks == min_ranks[slots]
    signatures = np.zeros(num_sets * num_hashes, np.uint64)
    np.maximum.at(signatures, slots[is_min_rank], dart_hashes[is_min_rank])
    return signatures.reshape(num_sets, num_hashes), np.isfinite(min_ranks).reshape(
        num_sets, num_hashes
    ).all(axis=1)
