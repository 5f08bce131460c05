"""Gradient-boosted trees as Spark ML models: a single ensemble for regression, one-vs-rest for classification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.literals import doubles_sql
from ordermill.ml import trees
from ordermill.ml.boosted_regression import boost_regression
from ordermill.ml.encoder import FeatureEncoder
from ordermill.ml.model import OUTPUTS, TrainingSet
from ordermill.ml.trees import MIN_ROWS_PER_LEAF, SEED
from ordermill.session import run_concurrently
from ordermill.sources.folder import Folder
from ordermill.sources.scratch import create_scratch_folder

BOOSTED = "boosted"
LEARNING_RATE = 0.05

Ensemble = GBTClassificationModel | GBTRegressionModel
# Hyperparameter candidates as (boosting iterations, maximum tree depth) pairs.
ParamGrid = Sequence[tuple[int, int]]


@dataclass(frozen=True)
class BoostedTrees:
    """A single regression ensemble, or one ensemble per class with probabilities normalised to sum to 1."""

    encoder: FeatureEncoder
    ensembles: tuple[Ensemble, ...]
    classes: tuple[int, ...] = ()
    saved_in: Folder | None = None

    @property
    def description(self) -> dict[str, Any]:
        """The model type and hyperparameters."""
        tuned_params = {
            "n_trees": self.ensembles[0].getMaxIter(),
            "max_depth": self.ensembles[0].getMaxDepth(),
        }
        fixed_params = {
            "learning_rate": LEARNING_RATE,
            "min_rows_per_leaf": MIN_ROWS_PER_LEAF,
            "seed": SEED,
        }
        return {"model_type": BOOSTED, "settings": {**tuned_params, **fixed_params}}

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add an ``outputs`` array column with the class probabilities or the single regression prediction."""
        df = self.encoder.with_vector(encoded_df)
        score_cols = [f"_part{index}" for index in range(len(self.ensembles))]
        for name, ensemble in zip(score_cols, self.ensembles):
            score = (
                vector_to_array("probability")[1]
                if self.classes
                else F.col("prediction")
            )
            df = (
                ensemble.transform(df)
                .withColumn(name, score)
                .drop("rawPrediction", "probability", "prediction")
            )
        output_exprs = (
            [f"{name} / ({' + '.join(score_cols)})" for name in score_cols]
            if self.classes
            else score_cols
        )
        return df.selectExpr(
            *encoded_df.drop(OUTPUTS).columns,
            f"array({', '.join(output_exprs)}) AS {OUTPUTS}",
        )

    def explain(self, encoded_df: DataFrame, output_index: str = "0") -> DataFrame:
        """Add ``impacts``: each encoded entry's exact Shapley value for the prediction or the given class's margin."""
        folder = self.saved_in
        if folder is None:
            folder = create_scratch_folder(encoded_df.sparkSession, BOOSTED)
            self.save(folder)
        ensemble_ids = range(len(self.ensembles))
        tree_weights = self.ensembles[0].treeWeights
        contribution_sql = f"prediction * {doubles_sql(tree_weights)}[treeID] * {len(ensemble_ids) * len(tree_weights)}"
        outputs_sql = f"transform(sequence(0, {ensemble_ids[-1]}), output -> if(output = part, {contribution_sql}, 0D))"
        explainer = trees.read_explainer(folder, outputs_sql)
        return trees.with_impacts(
            encoded_df, self.encoder.width, output_index, explainer.shapley_values
        )

    def weights(self) -> dict[str, Any]:
        """Return normalised impurity-based feature importances, keyed by slot name."""
        total = sum(
            ensemble.featureImportances.toArray() for ensemble in self.ensembles
        )
        return {
            "importances": dict(
                zip(self.encoder.slot_names, (total / (total.sum() or 1)).tolist())
            )
        }

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder in Spark ML format."""
        trees.save_ensembles(folder, self.ensembles, self.classes)

    @classmethod
    def load(cls, folder: Folder, encoder: FeatureEncoder) -> BoostedTrees:
        """Load a saved model."""
        return cls(
            encoder,
            *trees.load_ensembles(folder, GBTClassificationModel, GBTRegressionModel),
            folder,
        )


def fit_boosted_trees(train_set: TrainingSet, grid: ParamGrid) -> list[BoostedTrees]:
    """Fit one model per grid entry. Boosting is sequential within an ensemble, so ensembles are fitted concurrently."""
    if not train_set.classes:
        return [
            BoostedTrees(train_set.encoder, (model,))
            for model in boost_regression(train_set, grid, LEARNING_RATE)
        ]

    def fit_one_vs_rest(n_trees: int, max_depth: int, label: int) -> Ensemble:
        train_df = train_set.rows.withColumn(
            "label", F.expr(f"double(label = {label})")
        )
        estimator = GBTClassifier()
        estimator.setParams(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=LEARNING_RATE,
            weightCol="weight",
        )
        return estimator.setParams(
            minInstancesPerNode=MIN_ROWS_PER_LEAF, seed=SEED
        ).fit(train_df)

    labels = range(len(train_set.classes))
    fit_jobs = (
        partial(fit_one_vs_rest, *params, label) for params in grid for label in labels
    )
    models = iter(run_concurrently(train_set.rows.sparkSession, *fit_jobs))
    return [
        BoostedTrees(
            train_set.encoder, tuple(next(models) for _ in labels), train_set.classes
        )
        for _ in grid
    ]
