"""Spark ML random forests, trained as subforests so that a grid search over the tree count reuses fitted trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import Any

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.literals import double_sql
from ordermill.ml import trees
from ordermill.ml.encoder import FeatureEncoder
from ordermill.ml.large_forest import Subforest, fit_large_forest
from ordermill.ml.model import OUTPUTS, TrainingSet
from ordermill.ml.tree_explainer import TreeExplainer
from ordermill.ml.trees import MIN_ROWS_PER_LEAF, SEED
from ordermill.session import run_concurrently
from ordermill.sources.folder import Folder
from ordermill.sources.scratch import create_scratch_folder

FOREST = "forest"
# Fitting several small forests concurrently gives better CPU utilisation than fitting one large forest.
TREES_PER_SUBFOREST = 50
# Limits concurrency: each fit caches its own dense copy of the data (four bytes per slot), and disk spill is slow.
MAX_CACHED_SLOTS = 500_000_000

# Up to this depth, traversing from the root is cheaper than an extra full scan per level to cache node IDs.
MAX_WALKED_DEPTH = 8

# From this row count, training the same trees on compact blocks is worth the extra passes needed to build the blocks.
MIN_LARGE_ROWS = 100_000
# While one subforest selects its splits, the other keeps the cores busy.
MAX_CONCURRENT_LARGE_SUBFORESTS = 2


@dataclass(frozen=True)
class Forest:
    """A random forest that averages all trees from one or more independently seeded Spark ML forests."""

    encoder: FeatureEncoder
    instalments: tuple[Subforest, ...]
    classes: tuple[int, ...] = ()
    saved_in: Folder | None = None

    @cached_property
    def n_trees(self) -> int:
        """The total number of trees."""
        return sum(subforest.getNumTrees for subforest in self.instalments)

    @property
    def max_depth(self) -> int:
        """The configured maximum tree depth."""
        return self.instalments[0].getMaxDepth()

    @property
    def description(self) -> dict[str, Any]:
        """The model type and hyperparameters."""
        params = {
            "n_trees": self.n_trees,
            "max_depth": self.max_depth,
            "min_rows_per_leaf": MIN_ROWS_PER_LEAF,
        }
        return {"model_type": FOREST, "settings": {**params, "seed": SEED}}

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add an ``outputs`` array column with the class probabilities or the single regression prediction."""
        df = self.encoder.with_vector(encoded_df)
        for index, subforest in enumerate(self.instalments):
            scores = (
                vector_to_array("probability")
                if self.classes
                else F.array("prediction")
            )
            df = subforest.transform(df).withColumn(f"_part{index}", scores)
            df = df.drop("rawPrediction", "probability", "prediction")
        weights = [
            double_sql(subforest.getNumTrees / self.n_trees)
            for subforest in self.instalments
        ]
        mean_exprs = (
            " + ".join(
                f"_part{index}[{output_index}] * {weight}"
                for index, weight in enumerate(weights)
            )
            for output_index in range(max(len(self.classes), 1))
        )
        return df.selectExpr(
            *encoded_df.drop(OUTPUTS).columns,
            f"array({', '.join(mean_exprs)}) AS {OUTPUTS}",
        )

    def explain(self, encoded_df: DataFrame, output_index: str = "0") -> DataFrame:
        """Add ``impacts``: each encoded entry's exact Shapley value for the given output."""
        explainer = self._explainer(encoded_df.sparkSession)
        return trees.with_impacts(
            encoded_df, self.encoder.width, output_index, explainer.shapley_values
        )

    def occlude(self, encoded_df: DataFrame, output_index: str = "0") -> DataFrame:
        """Add ``impacts``: the decrease in the given output when each encoded entry is individually set to 0."""
        explainer = self._explainer(encoded_df.sparkSession)
        return trees.with_impacts(
            encoded_df, self.encoder.width, output_index, explainer.occlusion_impacts
        )

    def importances(self) -> np.ndarray:
        """Return the normalised mean decrease in impurity per slot, or all zeros if no tree has a split."""
        total = sum(
            subforest.featureImportances.toArray() * subforest.getNumTrees
            for subforest in self.instalments
        )
        return total / total.sum() if total.any() else total

    def weights(self) -> dict[str, Any]:
        """Return feature importances, keyed by slot name."""
        return {
            "importances": dict(
                zip(self.encoder.slot_names, self.importances().tolist())
            )
        }

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder in Spark ML format."""
        trees.save_ensembles(folder, self.instalments, self.classes)

    @classmethod
    def load(cls, folder: Folder, encoder: FeatureEncoder) -> Forest:
        """Load a saved forest."""
        saved = trees.load_ensembles(
            folder, RandomForestClassificationModel, RandomForestRegressionModel
        )
        return cls(encoder, *saved, folder)

    def _explainer(self, spark: SparkSession) -> TreeExplainer:
        folder = self.saved_in
        if folder is None:
            folder = create_scratch_folder(spark, FOREST)
            self.save(folder)
        probs_sql = "transform(impurityStats, weight -> weight / aggregate(impurityStats, 0D, (sum, term) -> sum + term))"
        return trees.read_explainer(
            folder, probs_sql if self.classes else "array(prediction)"
        )


def fit_forests(
    train_set: TrainingSet, tree_counts: Sequence[int], max_depth: int
) -> list[Forest]:
    """Fit one forest per tree count. Trees are independent, so larger forests reuse the trees of smaller ones."""
    is_large = train_set.size >= MIN_LARGE_ROWS

    def fit_subforest(start: int, end: int) -> Subforest:
        if train_set.classes:
            estimator = RandomForestClassifier(
                weightCol="weight", featureSubsetStrategy="sqrt"
            )
        else:
            estimator = RandomForestRegressor(featureSubsetStrategy="onethird")
        estimator.setParams(
            numTrees=end - start,
            maxDepth=max_depth,
            minInstancesPerNode=MIN_ROWS_PER_LEAF,
        )
        # Cache node IDs for deep trees. The lineage is bounded by the tree depth, so checkpointing is unnecessary.
        estimator.setParams(
            cacheNodeIds=max_depth > MAX_WALKED_DEPTH, checkpointInterval=-1
        )
        # Spark adds the partition index to the seed, so space the subforest seeds far apart to avoid overlap.
        estimator.setSeed(SEED + (start << 32))
        if is_large:
            return fit_large_forest(estimator, train_set)
        # Copy to drop the training summary, which can reference the session and break task serialisation.
        return estimator.fit(train_set.rows).copy()

    ends = sorted(
        {
            *range(TREES_PER_SUBFOREST, max(tree_counts), TREES_PER_SUBFOREST),
            *tree_counts,
        }
    )
    fit_jobs = (
        partial(fit_subforest, *tree_range) for tree_range in pairwise([0, *ends])
    )
    max_copies = max(MAX_CACHED_SLOTS // (train_set.size * train_set.encoder.width), 1)
    subforests = run_concurrently(
        train_set.rows.sparkSession,
        *fit_jobs,
        at_once=MAX_CONCURRENT_LARGE_SUBFORESTS if is_large else max_copies,
    )
    return [
        Forest(
            train_set.encoder,
            tuple(subforests[: ends.index(count) + 1]),
            train_set.classes,
        )
        for count in tree_counts
    ]
