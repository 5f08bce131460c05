"""The second stage of the review model: fit the candidates, select by validation macro F1 and save the run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.ml.boosting import BOOSTED, fit_boosted_trees
from ordermill.ml.encoder import FeatureEncoder, FeatureSet
from ordermill.ml.forest import fit_forests
from ordermill.ml.linear import fit_logistic
from ordermill.ml.model import OUTPUTS, TrainingSet, Model
from ordermill.ml.store import CONFIG, PREPARED_ROWS_TABLE, ModelStore, Run
from ordermill.operators.classification import ClassificationMetrics, argmax_class
from ordermill.operators.time_split import IS_TRAIN, TEST, VAL, split_sizes
from ordermill.plans.orders.summaries import SCORES
from ordermill.plans.review.config import TARGET, ReviewConfig
from ordermill.plans.review.features import (
    feature_rows,
    history_defaults,
    standard_config,
)
from ordermill.session import run_concurrently
from ordermill.sources.folder import Folder
from ordermill.sources.marketplace import Marketplace

LOGISTIC, TREES = "logistic", "trees"
CANDIDATES = (LOGISTIC, TREES)

# Forest hyperparameter grid: tree counts at a fixed maximum depth.
TREE_COUNTS = (150, 200)
TREE_DEPTH = 12
# Boosting hyperparameter grid: (trees per class, maximum depth).
BOOSTING_GRID = ((150, 6), (200, 8), (250, 6))

SCORE_METRICS = ClassificationMetrics(
    truth=TARGET, predicted="predicted_score", classes=SCORES
)
OVERALL_METRICS = ("accuracy", "macro_f1", "weighted_f1")


@dataclass(frozen=True)
class Trial:
    """A fitted model and its validation metrics."""

    model: Model
    val: dict[str, float]


@dataclass(frozen=True)
class ReviewMatrix:
    """Feature rows for all splits, with an encoder fitted on the training split."""

    rows: DataFrame
    encoder: FeatureEncoder

    @classmethod
    def fit(cls, rows: DataFrame, features: FeatureSet) -> ReviewMatrix:
        """Build the matrix, fitting its encoder on the training rows."""
        return cls(rows, FeatureEncoder.fit(rows.filter(IS_TRAIN), features))

    @cached_property
    def encoded(self) -> DataFrame:
        """All rows with their encoded features."""
        return self.encoder.encode(self.rows)

    @cached_property
    def examples(self) -> TrainingSet:
        """The class-balanced training set."""
        return TrainingSet.balanced(
            self.rows.filter(IS_TRAIN), self.encoder, TARGET, "order_id"
        )

    def measure(self, model: Model, split: str) -> dict[str, float]:
        """Compute accuracy, macro F1 and weighted F1 on one split; all are 0 if the split is empty."""
        predictions = predict_scores(
            model, self.encoded.filter(F.col("split") == split)
        )
        report = (
            SCORE_METRICS.class_report(predictions, ["split"])
            .select(*OVERALL_METRICS)
            .first()
        )
        return report.asDict() if report else dict.fromkeys(OVERALL_METRICS, 0.0)


def predict_scores(model: Model, encoded_df: DataFrame) -> DataFrame:
    """Add ``probabilities`` for scores 1 to 5 (0 if unseen in training) and the most likely ``predicted_score``."""
    prob_exprs = (
        f"{OUTPUTS}[{model.classes.index(score)}]" if score in model.classes else "0D"
        for score in SCORES
    )
    predictions = model.predict(encoded_df).withColumn(
        "probabilities", F.expr(f"array({', '.join(prob_exprs)})")
    )
    return predictions.withColumn(
        "predicted_score", argmax_class("probabilities", SCORES)
    )


def try_logistic(matrix: ReviewMatrix) -> list[Trial]:
    """Fit and evaluate the multinomial logistic baseline."""
    model = fit_logistic(matrix.examples)
    return [Trial(model, matrix.measure(model, VAL))]


def try_forests(matrix: ReviewMatrix) -> list[Trial]:
    """Fit and evaluate a forest for each setting in the hyperparameter grid."""
    return _evaluate_models(
        matrix, fit_forests(matrix.examples, TREE_COUNTS, TREE_DEPTH)
    )


def try_boosting(matrix: ReviewMatrix) -> list[Trial]:
    """Fit and evaluate boosted trees for each setting in the hyperparameter grid."""
    return _evaluate_models(matrix, fit_boosted_trees(matrix.examples, BOOSTING_GRID))


def _evaluate_models(matrix: ReviewMatrix, models: Sequence[Model]) -> list[Trial]:
    metrics = run_concurrently(
        matrix.rows.sparkSession,
        *(partial(matrix.measure, model, VAL) for model in models),
    )
    return list(map(Trial, models, metrics))


def best_of(trials: Sequence[Trial]) -> Trial:
    """Return the first trial with the highest validation macro F1, which weights rare and common classes equally."""
    return max(trials, key=lambda trial: trial.val["macro_f1"])


def train(
    market: Marketplace,
    workspace: Folder,
    config_path: str | None = None,
    candidates: Sequence[str] = CANDIDATES,
) -> Run:
    """Train on the latest prepared features, or on rows rebuilt from the configuration at ``config_path``."""
    prepared_version = None if config_path else ModelStore(workspace, TARGET).prepared()
    config = ReviewConfig.read(
        market.spark, config_path or (prepared_version / CONFIG).path
    )
    rows = (
        prepared_version.read_table(PREPARED_ROWS_TABLE)
        if prepared_version
        else feature_rows(market, config)
    )
    return train_and_save_best(rows, config, workspace, candidates, prepared_version)


def train_boosted(
    market: Marketplace, workspace: Folder, config_path: str | None = None
) -> Run:
    """Run ``train`` with a grid search over boosted trees only."""
    return train(market, workspace, config_path, [BOOSTED])


def train_and_save_best(
    rows: DataFrame,
    config: ReviewConfig,
    workspace: Folder,
    candidates: Sequence[str] = CANDIDATES,
    prepared_version: Folder | None = None,
) -> Run:
    """Fit the candidates and save the best, preferring the forest on ties. Only the best is evaluated on test rows."""
    matrix = ReviewMatrix.fit(rows, config.features)
    metadata = {
        "prepared_version": prepared_version and prepared_version.name,
        "rows": split_sizes(rows),
        "classes": matrix.examples.classes,
        "history_defaults": history_defaults(rows),
    }
    search_fns = {LOGISTIC: try_logistic, TREES: try_forests, BOOSTED: try_boosting}
    results = run_concurrently(
        rows.sparkSession, *(partial(search_fns[name], matrix) for name in candidates)
    )
    metadata["val_macro_f1s"] = {
        name: [trial.val["macro_f1"] for trial in trials]
        for name, trials in zip(candidates, results)
    }
    best_trials = dict(zip(candidates, map(best_of, results)))
    best_name = max(
        best_trials, key=lambda name: (best_trials[name].val["macro_f1"], name == TREES)
    )
    metrics = {name: {VAL: trial.val} for name, trial in best_trials.items()}
    metrics[best_name][TEST] = matrix.measure(best_trials[best_name].model, TEST)
    return ModelStore(workspace, TARGET).save_run(
        best_trials[best_name].model, best_name, metrics, config.to_document(), metadata
    )


def latest_or_baseline_run(market: Marketplace, workspace: Folder) -> Run:
    """Return the workspace's latest run, or train the logistic baseline on the standard features if there is none."""
    run = ModelStore(workspace, TARGET).latest_run()
    if run is None:
        config = standard_config(market)
        run = train_and_save_best(
            feature_rows(market, config), config, workspace, [LOGISTIC]
        )
    return run
