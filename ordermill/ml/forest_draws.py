"""Random forest sampling: rows for split thresholds, bootstrap samples per tree and feature subsets per node.

For a given seed the samples match those of Spark ML's estimators, so either trainer produces the same model.
Rows are sampled through Spark's Java API because PySpark's samplers use different random number generators.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from math import ceil

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

# A decrease in the pair index marks a new round. Detection fails only if a full round's worth of
# consecutive pairs goes unsampled, which has a probability of about 1e-86.
_MIN_PAIRS_PER_ROUND = 200
_DRAWS_PER_BATCH = 1 << 14
_ROW_INDEX_MASK = (1 << 33) - 1
_HASH_SEED = 0x3C074A61


def sample_threshold_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows used to compute candidate split thresholds."""
    if fraction >= 1:
        return df
    sample_seed = int(_next_bits(_hash_seeds([seed]), 32).astype(np.int32)[0])
    spark = df.sparkSession
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def compute_bootstrap_counts(df: DataFrame, n_trees: int, seed: int) -> RDD:
    """Return one (tree, row) array of bootstrap counts per partition. The array may extend past the last row.

    Spark samples (row, tree) pairs in rounds of a few rows. Pair indices restart in each round because
    small integers are cheaper to transfer.
    """
    sc = df.sparkSession.sparkContext
    rows_per_round = ceil(_MIN_PAIRS_PER_ROUND / n_trees)
    round_size = rows_per_round * n_trees

    def count_samples(samples: Iterator[int]) -> Iterator[np.ndarray]:
        counts, last_index = bytearray(2 * round_size), 0
        while len(indices := np.fromiter(islice(samples, _DRAWS_PER_BATCH), np.int64)):
            offsets = (
                indices
                + round_size * (np.diff(indices, prepend=last_index) < 0).cumsum()
            )
            start = len(counts) - 2 * round_size
            last_index = indices[-1]
            counts.extend(bytes(int(offsets[-1] - last_index)))
            np.frombuffer(counts, np.uint8)[
                start : start + offsets[-1] + 1
            ] += np.bincount(offsets).astype(np.uint8)
        yield np.frombuffer(counts, np.uint8).reshape(-1, n_trees).T

    rounds_df = df.filter(
        f"(monotonically_increasing_id() & {_ROW_INDEX_MASK}) % {rows_per_round} = 0"
    ).selectExpr("0")
    keys_rdd = getattr(rounds_df._jdf, "as")(
        sc._jvm.org.apache.spark.sql.Encoders.INT()
    ).javaRDD()
    sampled_rdd = keys_rdd.cartesian(
        sc._jsc.parallelize(list(range(round_size)), 1)
    ).sampleByKey(True, {0: 1.0}, seed + 1)
    return RDD(sc._jvm.SerDeUtil.javaToPython(sampled_rdd.values()), sc).mapPartitions(
        count_samples
    )


def generate_node_seeds(seed: int) -> Iterator[int]:
    """Yield the ``java.util.Random.nextLong`` sequence for ``seed`` as unsigned integers."""
    state = seed ^ 0x5DEECE66D
    while True:
        halves = [
            (state := (state * 0x5DEECE66D + 11) % (1 << 48)) >> 16 for _ in range(2)
        ]
        yield (((halves[0] - (halves[1] >> 31)) << 32) + halves[1]) % (1 << 64)


def sample_feature_subsets(
    seeds: list[int], n_slots: int, subset_size: int
) -> np.ndarray:
    """Return a reservoir sample of ``subset_size`` feature slots for each seed."""
    states = _hash_seeds(seeds)
    subsets = np.tile(np.arange(subset_size, dtype=np.int32), (len(seeds), 1))
    for slot in range(subset_size, n_slots):
        uniform = ((_next_bits(states, 26) << 27) + _next_bits(states, 27)) / (1 << 53)
        indices = (uniform * (slot + 1)).astype(int)
        subsets[indices < subset_size, indices[indices < subset_size]] = slot
    return subsets


def get_tree_iteration_order(spark: SparkSession, tree_ids: Iterable[int]) -> list[int]:
    """Return the tree IDs in Scala map iteration order, which determines the order in which new nodes are seeded."""
    keys = spark._jvm.PythonUtils.toScalaMap(
        dict.fromkeys(sorted(tree_ids), 0)
    ).keysIterator()
    return [int(tree_id) for tree_id in keys.mkString(" ").split()]


def _hash_seeds(seeds: list[int]) -> np.ndarray:
    """Compute initial xorshift states by concatenating two MurmurHash3 hashes of each seed's bytes."""
    words = np.array(seeds, dtype=">u8").view("<u4").reshape(-1, 2).T

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (32 - bits)

    def murmur3_hash(state: np.ndarray) -> np.ndarray:
        for word in words:
            state = (
                rotate_left(state ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13)
                * 5
                + 0xE6546B64
            )
        state = state ^ 8
        for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> bits) * factor
        return state

    low_bits = murmur3_hash(np.full(len(seeds), _HASH_SEED, dtype=np.uint32))
    return murmur3_hash(low_bits).astype(np.uint64) << 32 | low_bits


def _next_bits(states: np.ndarray, bits: int) -> np.ndarray:
    states ^= states << 21
    states ^= states >> 35
    states ^= states << 4
    return states & ((1 << bits) - 1)
