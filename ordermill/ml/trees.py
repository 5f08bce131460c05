"""Shared persistence and explanation helpers for Spark ML random forests and gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.ml import tree_explainer
from ordermill.ml.encoder import SLOTS, VALUES
from ordermill.ml.model import IMPACTS, MODEL_METADATA_FILE
from ordermill.operators.reshape import union_all
from ordermill.session import run_concurrently, get_shuffle_parallelism
from ordermill.sources.folder import Folder

SEED = 42
# Reviews and delivery times are noisy, so smaller leaves overfit to individual orders.
MIN_ROWS_PER_LEAF = 20
NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
_MAX_DENSE_CELLS_PER_BATCH = 2_000_000

# Pickle the explainer module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tree_explainer)


def save_ensembles(
    folder: Folder, ensembles: Sequence[Any], classes: Sequence[int]
) -> None:
    """Save a model's ensembles to a new folder in Spark ML format."""
    run_concurrently(
        folder.spark,
        *(
            partial(model.save, _ensemble_folder(folder, index).path)
            for index, model in enumerate(ensembles)
        ),
    )
    folder.write_json(
        MODEL_METADATA_FILE, {"classes": classes, "instalments": len(ensembles)}
    )


def load_ensembles(
    folder: Folder, classifier_cls: type, regressor_cls: type
) -> tuple[tuple[Any, ...], tuple[int, ...]]:
    """Load the saved ensembles and their class labels."""
    metadata = folder.read_json(MODEL_METADATA_FILE)
    model_cls = classifier_cls if metadata["classes"] else regressor_cls
    loaders = (
        partial(model_cls.load, _ensemble_folder(folder, index).path)
        for index in range(metadata["instalments"])
    )
    return tuple(run_concurrently(folder.spark, *loaders)), tuple(metadata["classes"])


def read_explainer(folder: Folder, outputs_sql: str) -> tree_explainer.TreeExplainer:
    """Build an explainer from saved tree nodes, since Spark ML does not otherwise expose them to Python.

    ``outputs_sql`` maps a saved node, with its ``part`` and ``treeID``, to the array that the model averages to predict.
    """
    nodes_df = union_all(
        folder.spark.read.parquet(
            (_ensemble_folder(folder, index) / "data").path
        ).selectExpr(f"{index} part", "*", "nodeData.*")
        for index in range(folder.read_json(MODEL_METADATA_FILE)["instalments"])
    )
    flattened_df = nodes_df.selectExpr(
        "part",
        "treeID",
        "id",
        "if(leftChild < 0, -1, split.featureIndex) AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "array(leftChild - id, rightChild - id) AS steps",
        f"{outputs_sql} AS value",
    )
    sorted_nodes = flattened_df.toArrow().sort_by(
        [(name, "ascending") for name in ("part", "treeID", "id")]
    )

    def to_matrix(name: str) -> np.ndarray:
        return (
            sorted_nodes[name]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(sorted_nodes), -1)
        )

    return tree_explainer.TreeExplainer(
        roots=np.flatnonzero(sorted_nodes["id"].to_numpy() == 0),
        features=sorted_nodes["feature"].to_numpy(),
        thresholds=sorted_nodes["threshold"].to_numpy(),
        children=to_matrix("steps") + np.arange(len(sorted_nodes))[:, np.newaxis],
        values=to_matrix("value"),
    )


def with_impacts(
    encoded_df: DataFrame,
    num_features: int,
    output_index_sql: str,
    explain_fn: Callable[..., np.ndarray],
) -> DataFrame:
    """Add an ``impacts`` column using an explainer method. The explainer's size depends on the trees, not the data.

    Rows where ``output_index_sql`` evaluates to null get null impacts.
    """
    batch_size = max(_MAX_DENSE_CELLS_PER_BATCH // num_features, 1)

    @F.pandas_udf("array<double>")
    def compute_impacts(
        slots: pd.Series, values: pd.Series, output_indices: pd.Series
    ) -> pd.Series:
        impacts_by_row = {}
        row_indices = np.flatnonzero(output_indices.notna())
        for start in range(0, len(row_indices), batch_size):
            batch = row_indices[start : start + batch_size]
            feature_indices = np.stack(slots.iloc[batch])
            dense = np.zeros((len(batch), num_features))
            np.put_along_axis(
                dense, feature_indices, np.stack(values.iloc[batch]), axis=1
            )
            impacts_by_row.update(
                zip(
                    batch,
                    np.take_along_axis(
                        explain_fn(dense, output_indices.iloc[batch].to_numpy(int)),
                        feature_indices,
                        axis=1,
                    ),
                )
            )
        return pd.Series(
            [impacts_by_row.get(row) for row in range(len(output_indices))],
            dtype=object,
        )

    # Repartition explicitly: these rows are small but expensive to process, and Spark sizes partitions by bytes alone.
    repartitioned_df = encoded_df.repartition(
        get_shuffle_parallelism(encoded_df.sparkSession)
    )
    return repartitioned_df.withColumn(
        IMPACTS, compute_impacts(SLOTS, VALUES, F.expr(output_index_sql))
    )


def _ensemble_folder(folder: Folder, index: int) -> Folder:
    return folder / f"trees-{index}"
