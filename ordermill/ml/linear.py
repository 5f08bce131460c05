"""Linear models stored as plain coefficients and scored with a SQL expression over each row's active slots."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.literals import double_sql, doubles_sql
from ordermill.ml.encoder import SLOTS, VALUES, FeatureEncoder
from ordermill.ml.model import IMPACTS, MODEL_METADATA_FILE, OUTPUTS, TrainingSet
from ordermill.sources.folder import Folder

# L2 regularisation strength, relative to the summed (not the mean) loss.
L2_PENALTY = 1.0
MAX_ITERATIONS = 2000
# Probabilities converge long before the coefficients of correlated features do.
TOLERANCE_FOR_PREDICTIONS = 1e-5
TOLERANCE_FOR_COEFFICIENTS = 1e-12
# Each iteration does little work per row. Up to this many tasks, Spark aggregates gradients in a single stage.
SINGLE_STAGE_TASKS = 5
MIN_ROWS_PER_EXTRA_TASK = 100_000


@dataclass(frozen=True)
class LinearModel:
    """A ridge regression (one row of coefficients) or a multinomial logistic model (one row per class)."""

    encoder: FeatureEncoder
    coefficients: np.ndarray
    intercepts: np.ndarray
    classes: tuple[int, ...] = ()

    @property
    def description(self) -> dict[str, Any]:
        """The model's type and settings."""
        if self.classes:
            return {
                "model_type": "logistic",
                "settings": {"penalty": L2_PENALTY, "class_weight": "balanced"},
            }
        return {"model_type": "ridge", "settings": {"penalty": L2_PENALTY}}

    def predict(self, encoded: DataFrame) -> DataFrame:
        """Add an ``outputs`` column with the class probabilities, or the single prediction of a regression."""
        margin_cols = map(
            linear_output,
            map(doubles_sql, self.coefficients),
            map(double_sql, self.intercepts),
        )
        margins_df = encoded.withColumn(OUTPUTS, F.array(*margin_cols))
        if not self.classes:
            return margins_df
        exp_margins = F.expr(
            f"transform({OUTPUTS}, margin -> nanvl(exp(margin - array_max({OUTPUTS})), 1D))"
        )
        probabilities = F.expr(
            f"transform({OUTPUTS}, odds -> odds / aggregate({OUTPUTS}, 0D, (sum, term) -> sum + term))"
        )
        return margins_df.withColumn(OUTPUTS, exp_margins).withColumn(
            OUTPUTS, probabilities
        )

    def explain(self, encoded: DataFrame, output_index: str = "0") -> DataFrame:
        """Add an ``impacts`` column with each active slot's value times its coefficient for the given output."""
        matrix_sql = f"array({', '.join(map(doubles_sql, self.coefficients))})"
        impacts_sql = f"zip_with({SLOTS}, {VALUES}, (slot, value) -> value * {matrix_sql}[{output_index}][slot])"
        return encoded.withColumn(IMPACTS, F.expr(impacts_sql))

    def weights(self) -> dict[str, Any]:
        """Return the coefficients keyed by slot name, nested under each class for a logistic model."""
        by_slot_name = [
            dict(zip(self.encoder.slot_names, row.tolist()))
            for row in self.coefficients
        ]
        return {
            "coefficients": (
                dict(zip(map(str, self.classes), by_slot_name))
                if self.classes
                else by_slot_name[0]
            )
        }

    def save(self, folder: Folder) -> None:
        """Write the coefficients to a new folder."""
        parameters = {
            "coefficients": self.coefficients.tolist(),
            "intercepts": self.intercepts.tolist(),
        }
        folder.write_json(MODEL_METADATA_FILE, {"classes": self.classes, **parameters})

    @classmethod
    def load(cls, folder: Folder, encoder: FeatureEncoder) -> LinearModel:
        """Load a saved model."""
        metadata = folder.read_json(MODEL_METADATA_FILE)
        return cls(
            encoder,
            np.array(metadata["coefficients"]),
            np.array(metadata["intercepts"]),
            tuple(metadata["classes"]),
        )


def linear_output(coefficients: str, intercept: str) -> Column:
    """Build the linear predictor for an encoded row. Takes SQL for a per-slot coefficient array and the intercept."""
    terms = (
        f"zip_with({SLOTS}, {VALUES}, (slot, value) -> value * {coefficients}[slot])"
    )
    return F.expr(f"aggregate({terms}, {intercept}, (sum, term) -> sum + term)")


def fit_logistic(
    train_set: TrainingSet, tolerance: float = TOLERANCE_FOR_PREDICTIONS
) -> LinearModel:
    """Fit a multinomial logistic regression, minimising the summed weighted log loss plus half the squared L2 norm."""
    if len(train_set.classes) == 1:
        return LinearModel(
            train_set.encoder,
            np.zeros((1, train_set.encoder.width)),
            np.zeros(1),
            train_set.classes,
        )
    model = _fit(train_set, "multinomial", tolerance)
    coefficients = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    return LinearModel(train_set.encoder, coefficients, intercepts, train_set.classes)


def binary_logistic_coefficients(train_set: TrainingSet) -> np.ndarray:
    """Fit a binomial logistic regression with the same L2 penalty and return its coefficient vector."""
    return _fit(
        train_set, "binomial", TOLERANCE_FOR_COEFFICIENTS
    ).coefficients.toArray()


def _fit(
    train_set: TrainingSet, family: str, tolerance: float
) -> LogisticRegressionModel:
    # Spark minimises the mean loss. The weights sum to the row count, so the penalty is divided by it.
    estimator = LogisticRegression(
        family=family,
        weightCol="weight",
        regParam=L2_PENALTY / train_set.size,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
    )
    model = estimator.fit(
        train_set.rows.coalesce(
            max(SINGLE_STAGE_TASKS, train_set.size // MIN_ROWS_PER_EXTRA_TASK)
        )
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ValueError(
            f"the logistic fit has not converged after {MAX_ITERATIONS} iterations"
        )
    return model
