"""Random forest training that matches Spark ML's result with less compute and memory per row.

Spark ML caches four bytes per one-hot slot and processes every row for every tree, even when it is out of bag.
Here a row is stored as one small bin index per source column, and each task builds histograms one tree at a
time, over in-bag rows only. A shuffle by tree merges the per-partition histograms and selects the splits. The
result is a standard Spark ML model with identical trees.
"""

from __future__ import annotations

import json
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from math import ceil, nan, sqrt
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.ml import forest_draws, forest_sums, histograms
from ordermill.ml.forest_sums import (
    Block,
    SplitRequest,
    SplitSearch,
    compress_histogram,
)
from ordermill.ml.model import MAX_ROWS_PER_TASK, TrainingSet
from ordermill.ml.trees import NODE_SCHEMA
from ordermill.sources.scratch import create_scratch_folder
from ordermill.sources.small_tables import create_small_dataframe

Estimator = RandomForestClassifier | RandomForestRegressor
Subforest = RandomForestClassificationModel | RandomForestRegressionModel

_THRESHOLD_SAMPLE_SIZE = 10_000
_FEATURE_SUBSET_STRATEGIES = {
    "sqrt": sqrt,
    "onethird": lambda n_features: n_features / 3,
}
_EPSILON = np.finfo(float).eps

cloudpickle.register_pickle_by_value(forest_sums)
cloudpickle.register_pickle_by_value(histograms)


@dataclass(slots=True)
class _Node:
    """A node in a tree's flat node list. Its children are at ``left`` and ``left + 1``; ``left`` is 0 for a leaf."""

    sums: Sequence[float] = ()
    impurity: float = nan
    depth: int = 0
    left: int = 0
    slot: int = 0
    last_left: int = 0
    gain: float = -1.0


def fit_large_forest(estimator: Estimator, train_set: TrainingSet) -> Subforest:
    """Fit the equivalent of ``estimator.fit(train_set.rows)``.

    Supports bootstrapped trees with the "onethird" or "sqrt" feature subset strategy.
    """
    weight_rows = (
        sorted(train_set.rows.select("label", "weight").distinct().collect())
        if train_set.classes
        else []
    )
    thresholds = _find_split_thresholds(estimator, train_set)
    encoder = train_set.encoder
    bin_edges = []
    columns = []
    bin_offsets = []
    n_bins = 0
    for column, name in enumerate(encoder.columns):
        n_slots = len(encoder.levels.get(name, [name]))
        bin_edges.append(
            np.arange(n_slots)
            if name in encoder.levels
            else np.array(thresholds[len(columns)])
        )
        columns += [column] * n_slots
        bin_offsets += range(n_bins, n_bins + n_slots)
        n_bins += len(bin_edges[-1]) + 1
    bin_layout = np.array(
        [bin_offsets, [*map(len, thresholds)]], dtype=np.min_scalar_type(n_bins)
    )
    class_weights = np.array([row.weight for row in weight_rows])
    search = SplitSearch(
        np.array(columns),
        *bin_layout,
        n_bins,
        class_weights,
        estimator.getMinInstancesPerNode(),
    )
    blocks = _build_blocks(
        estimator, train_set, np.unique(columns, return_index=True)[1], bin_edges
    )
    spark = train_set.rows.sparkSession
    return _build_spark_model(
        spark,
        estimator,
        _grow_trees(spark, estimator, blocks, search),
        search,
        thresholds,
    )


def _to_sparse_rows(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.unwrap_udt("features").alias("vector"), column).selectExpr(
        "coalesce(vector.indices, sequence(0, size(vector.values) - 1)) AS slots",
        "vector.values",
        column,
    )


def _find_split_thresholds(
    estimator: Estimator, train_set: TrainingSet
) -> list[list[float]]:
    """Return candidate split thresholds per slot. As in Spark ML, these are quantiles of a sample of about 10,000 rows."""
    n_bins = min(estimator.getMaxBins(), train_set.size)
    fraction = min(max(n_bins**2, _THRESHOLD_SAMPLE_SIZE) / train_set.size, 1.0)
    sample = _to_sparse_rows(
        forest_draws.sample_threshold_rows(
            train_set.rows, fraction, estimator.getSeed()
        ),
        "weight",
    ).toArrow()
    list_arrays = [sample[name].combine_chunks() for name in ("slots", "values")]
    weights = sample["weight"].to_numpy()[
        list_arrays[0].value_parent_indices().to_numpy()
    ]
    slots, values = (array.flatten().to_numpy() for array in list_arrays)
    nonzero_indices = (
        np.flatnonzero((slots == slot) & (values != 0))
        for slot in range(train_set.encoder.width)
    )
    return [
        _weighted_quantiles(
            values[idx], weights[idx], fraction * train_set.size, n_bins
        )
        for idx in nonzero_indices
    ]


def _weighted_quantiles(
    values: np.ndarray, weights: np.ndarray, total_weight: float, n_bins: int
) -> list[float]:
    """Return midpoints that split the values into bins of roughly equal weight.

    Any part of ``total_weight`` not covered by ``weights`` is assigned to the implicit zeros.
    """
    if (zero_weight := total_weight - weights.sum()) > 100 * _EPSILON * len(values):
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(midpoints) < n_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum().tolist()
    target = total_weight / n_bins
    thresholds = []
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            thresholds.append(midpoint)
            target += total_weight / n_bins
    return thresholds


def _build_blocks(
    estimator: Estimator,
    train_set: TrainingSet,
    first_slots: np.ndarray,
    bin_edges: Sequence[np.ndarray],
) -> RDD:
    """Return ``(partition index, block)`` for each non-empty training partition. Small blocks are coalesced."""

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False, writable=True)
            if not (
                np.isfinite(labels).all()
                and np.isfinite(batch["values"].flatten()).all()
            ):
                raise ValueError("a forest's labels and features must be finite")
            parts.append(
                (
                    histograms.bin_features(
                        pa.Table.from_batches([batch]), first_slots, bin_edges
                    ).T,
                    labels,
                )
            )
        yield pa.record_batch({"parts": [pickle.dumps(parts)]})

    def assemble_block(
        index: int, pairs: Iterator[tuple[Row, np.ndarray]]
    ) -> Iterator[tuple[int, Block]]:
        for row, counts in pairs:
            if parts := pickle.loads(row.parts):
                bins, labels = (
                    np.ascontiguousarray(np.concatenate(chunks))
                    for chunks in zip(*parts)
                )
                bag_counts = counts[:, : len(labels)].copy()
                yield index, (
                    bins,
                    labels,
                    bag_counts,
                    [np.zeros(np.count_nonzero(bag), np.uint8) for bag in bag_counts],
                )

    binned_rdd = (
        _to_sparse_rows(train_set.rows, "label")
        .mapInArrow(bin_rows, "parts binary")
        .rdd
    )
    counts_rdd = forest_draws.compute_bootstrap_counts(
        train_set.rows, estimator.getNumTrees(), estimator.getSeed()
    )
    n_cores = binned_rdd.context.defaultParallelism
    n_partitions = n_cores * ceil(train_set.size / (n_cores * MAX_ROWS_PER_TASK))
    return (
        binned_rdd.zip(counts_rdd)
        .mapPartitionsWithIndex(assemble_block)
        .coalesce(n_partitions)
    )


def _grow_trees(
    spark: SparkSession, estimator: Estimator, blocks: RDD, search: SplitSearch
) -> list[list[_Node]]:
    """Grow all trees. Each pass splits as many pending nodes, newest first, as the histogram memory budget allows."""
    trees = [[_Node()] for _ in range(estimator.getNumTrees())]
    n_features = len(search.columns)
    subset_size = ceil(
        _FEATURE_SUBSET_STRATEGIES[estimator.getFeatureSubsetStrategy()](n_features)
    )
    bin_budget = (estimator.getMaxMemoryInMB() << 20) // (
        8 * (len(search.class_weights) or 3)
    )
    seed_stream = forest_draws.generate_node_seeds(estimator.getSeed())
    seeds = []
    max_depth = estimator.getMaxDepth()
    pending, cached = [(tree_id, 0) for tree_id in range(len(trees))], []
    try:
        while pending:
            seeds += islice(seed_stream, max(len(pending) - len(seeds), 0))
            subsets = forest_draws.sample_feature_subsets(
                seeds[: len(pending)], n_features, subset_size
            )
            batch_size = max(
                np.count_nonzero(
                    (search.splits[subsets].sum(axis=1) + subset_size).cumsum()
                    <= bin_budget
                ),
                1,
            )
            # The first node that exceeds the memory budget still consumes its seed.
            del seeds[: batch_size + (batch_size < len(pending))]
            requests = _build_split_requests(
                trees, [pending.pop() for _ in range(batch_size)], subsets
            )
            cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if not len(search.class_weights):
                candidates = _evaluate_split_requests(
                    blocks, search, requests, search.rough_sums, search.finalists
                )
                requests = {
                    tree_id: requests[tree_id]._replace(slots=slots)
                    for tree_id, slots in candidates.items()
                }
            splits = _evaluate_split_requests(
                blocks, search, requests, search.exact_sums, search.best_splits
            )
            if len(cached) > 1:
                cached.pop(0).unpersist()
            for i in forest_draws.get_tree_iteration_order(spark, requests):
                pending += [
                    (i, child_id)
                    for child_id in _split_nodes(
                        trees[i], requests[i], splits[i], max_depth
                    )
                ]
            rules = {
                tree_id: _build_split_rules(trees[tree_id], search)
                for tree_id in requests
            }
            blocks = blocks.mapValues(partial(search.moved, rules=rules))
    finally:
        for rdd in cached:
            rdd.unpersist()
    return trees


def _build_split_requests(
    trees: Sequence[list[_Node]], nodes: Sequence[tuple[int, int]], subsets: np.ndarray
) -> dict[int, SplitRequest]:
    by_tree, requests = defaultdict(list), {}
    for subset_index, (tree_id, node_id) in enumerate(nodes):
        by_tree[tree_id].append(
            (node_id, subset_index, trees[tree_id][node_id].impurity)
        )
    for tree_id, entries in by_tree.items():
        node_ids, subset_indices, impurities = map(np.array, zip(*entries))
        requests[tree_id] = SplitRequest(
            len(trees[tree_id]), node_ids, subsets[subset_indices], impurities
        )
    return requests


def _evaluate_split_requests(
    blocks: RDD,
    search: SplitSearch,
    requests: Mapping[int, SplitRequest],
    hist_fn: Callable,
    evaluate_fn: Callable,
) -> dict[int, Any]:
    """Compute a histogram per block and requested tree, then shuffle by tree to merge and evaluate them."""

    def build_histograms(partition: Iterator[tuple[int, Block]]) -> Iterator[tuple]:
        return (
            ((t, index), compress_histogram(hist_fn(block, t, requests[t])))
            for index, block in partition
            for t in requests
        )

    def merge_and_evaluate(partition: Iterator[tuple]) -> Iterator[tuple]:
        for tree_id, group in groupby(partition, lambda record: record[0][0]):
            yield tree_id, evaluate_fn(
                requests[tree_id],
                search.added(requests[tree_id], map(itemgetter(1), group)),
            )

    n_partitions = min(
        len(requests),
        max(blocks.context.defaultParallelism, blocks.getNumPartitions() // 4),
    )
    by_tree = blocks.mapPartitions(build_histograms).repartitionAndSortWithinPartitions(
        n_partitions, itemgetter(0)
    )
    return dict(by_tree.mapPartitions(merge_and_evaluate).collect())


def _split_nodes(
    tree: list[_Node],
    request: SplitRequest,
    splits: Sequence[np.ndarray],
    max_depth: int,
) -> Iterator[int]:
    """Split the nodes with positive gain and yield the ids of children that can be split further."""
    for node_id, slot, last_left, gain, stats, impurities in zip(
        request.nodes, *(array.tolist() for array in splits)
    ):
        node = tree[node_id]
        if not node.depth:
            node.sums, node.impurity = stats[0], impurities[0]
        if gain > 0 and node.depth < max_depth:
            node.left, node.slot, node.last_left, node.gain = (
                len(tree),
                slot,
                last_left,
                gain,
            )
            for child_stats, impurity in zip(stats[1:], impurities[1:]):
                tree.append(_Node(child_stats, impurity, node.depth + 1))
                if node.depth + 1 < max_depth and abs(impurity) >= _EPSILON:
                    yield len(tree) - 1


def _build_split_rules(tree: Sequence[_Node], search: SplitSearch) -> np.ndarray:
    """Build each node's row routing rule. An unsplit node sends all bins left and is its own left child."""
    leaf_rule = (0, int(search.splits[0]))
    rules = [
        (node.slot, node.last_left, node.left) if node.left else (*leaf_rule, node_id)
        for node_id, node in enumerate(tree)
    ]
    return np.array(rules, dtype=np.int32).T


def _serialise_nodes(
    tree: Sequence[_Node], search: SplitSearch, thresholds: Sequence[Sequence[float]]
) -> list[tuple]:
    """Serialise nodes in Spark ML's format: in pre-order, with sibling leaves merged if their predictions match."""
    stats = np.array([node.sums for node in tree]).T
    row_counts = search.rows_in(stats).astype(int).tolist()
    predictions = (
        1.0 * stats.argmax(axis=0)
        if len(search.class_weights)
        else stats[1] / np.maximum(stats[0], 1)
    ).tolist()

    def serialise_subtree(node_id: int, preorder_id: int) -> list[tuple]:
        node = tree[node_id]
        prediction = predictions[node_id]
        node_stats = (node.impurity, node.sums, row_counts[node_id])
        if node.left:
            left = serialise_subtree(node.left, preorder_id + 1)
            right = serialise_subtree(node.left + 1, preorder_id + 1 + len(left))
            if len(left) + len(right) > 2 or left[0][1] != right[0][1]:
                split = (node.slot, [thresholds[node.slot][node.last_left]], -1)
                return [
                    (
                        preorder_id,
                        prediction,
                        *node_stats,
                        node.gain,
                        left[0][0],
                        right[0][0],
                        split,
                    ),
                    *left,
                    *right,
                ]
            prediction = left[0][1]
        return [(preorder_id, prediction, *node_stats, -1.0, -1, -1, (-1, [], -1))]

    return serialise_subtree(0, 0)


def _build_spark_model(
    spark: SparkSession,
    estimator: Estimator,
    trees: Sequence[list[_Node]],
    search: SplitSearch,
    thresholds: Sequence[list],
) -> Subforest:
    """Write the trees in Spark ML's persistence format and load them back, the only way it accepts prebuilt trees."""
    n_classes = len(search.class_weights)
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    task = "classification" if n_classes else "regression"
    tree_params = {
        name: params[name]
        for name in ("impurity", "maxDepth", "minInstancesPerNode", "seed")
    }

    def build_metadata(
        family: str, param_map: Mapping[str, object], **counts: int
    ) -> str:
        class_name = f"{family}{task.title()}Model"
        header = {
            "class": f"org.apache.spark.ml.{task}.{class_name}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        return json.dumps(
            {
                **header,
                "uid": class_name,
                "paramMap": param_map,
                "defaultParamMap": {},
                **counts,
            }
        )

    schema = to_arrow_schema(StructType.fromDDL(NODE_SCHEMA))
    folder = create_scratch_folder(spark, "ensemble")
    serialised = enumerate(_serialise_nodes(tree, search, thresholds) for tree in trees)
    table = pa.concat_tables(
        pa.table([[tree_id] * len(nodes), nodes], schema=schema)
        for tree_id, nodes in serialised
    )
    spark.createDataFrame(table).write.parquet((folder / "data").path)
    tree_metadata = build_metadata("DecisionTree", tree_params)
    tree_rows = [(tree_id, tree_metadata, 1.0) for tree_id in range(len(trees))]
    tree_metadata_df = create_small_dataframe(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.write.parquet((folder / "treesMetadata").path)
    metadata = build_metadata(
        "RandomForest",
        params,
        numFeatures=len(thresholds),
        numClasses=n_classes,
        numTrees=len(trees),
    )
    (folder / "metadata").write_text("part-00000", metadata)
    return (
        RandomForestClassificationModel if n_classes else RandomForestRegressionModel
    ).load(folder.path)
