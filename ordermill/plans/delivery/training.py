"""Delivery model training stage: fit candidate models, select by validation MAE in days, and save the run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.ml.boosting import BOOSTED, ParamGrid, fit_boosted_trees
from ordermill.ml.encoder import FeatureEncoder, FeatureSet
from ordermill.ml.forest import Forest, fit_forests
from ordermill.ml.model import OUTPUTS, TrainingSet, Model
from ordermill.ml.ridge import fit_ridges
from ordermill.ml.store import (
    CONFIG,
    PREPARED_ROWS_TABLE,
    SUMMARY,
    Metrics,
    ModelStore,
    Run,
)
from ordermill.operators.history import PoolMeans
from ordermill.operators.regression import error_metrics
from ordermill.operators.reshape import unpivot_to_series
from ordermill.operators.time_split import IS_TRAIN, IS_VAL, TEST, VAL, split_sizes
from ordermill.plans.delivery.config import TARGET, DeliveryConfig
from ordermill.plans.delivery.features import (
    approval_rows,
    cold_start_history,
    feature_rows,
    fit_tail_threshold,
    fit_volume_threshold,
)
from ordermill.session import run_concurrently
from ordermill.sources.folder import Folder
from ordermill.sources.marketplace import Marketplace

RIDGE_LOG = "ridge_log"
RIDGE_RAW = "ridge_raw"
TREES = "trees"

# Random forest search grid: tree counts and maximum depth.
TREE_COUNTS = (100, 150)
TREE_DEPTH = 6
# Boosted tree search grid: (tree count, maximum depth) pairs.
BOOSTING_GRID = ((150, 4), (200, 5), (150, 5))


@dataclass(frozen=True)
class TargetTransform:
    """Optional cap and log transform for the heavy-tailed target. Reported errors always use untransformed days."""

    log: bool = True
    cap: float | None = None

    def target(self) -> Column:
        """Return the transformed target. The log transform clips negative durations to 0."""
        days = F.col(TARGET) if self.cap is None else F.least(TARGET, F.lit(self.cap))
        return F.log1p(F.greatest(days, F.lit(0.0))) if self.log else days

    def days(self, output: Column) -> Column:
        """Convert a model output back to days."""
        return F.expm1(output) if self.log else output


@dataclass(frozen=True)
class Forecaster:
    """A fitted model and its target transform."""

    model: Model
    treatment: TargetTransform

    @classmethod
    def of(cls, run: Run) -> Forecaster:
        """Create a forecaster from a saved run."""
        return cls(
            run.model,
            TargetTransform(
                DeliveryConfig.from_document(run.config).log_target,
                run.record["target_cap"],
            ),
        )

    def predict(self, encoded_df: DataFrame, name: str = "predicted") -> DataFrame:
        """Add the model's ``outputs`` and its prediction in days, without rounding or clipping."""
        return self.model.predict(encoded_df).withColumn(
            name, self.treatment.days(F.col(OUTPUTS)[0])
        )


@dataclass(frozen=True)
class Trial:
    """A tree model and its validation MAE, both on the transformed target scale and in days."""

    model: Model
    target_mae: float | None
    mae_days: float | None


@dataclass(frozen=True)
class DeliveryMatrix:
    """Feature rows for all splits, with the encoder and volume threshold fitted on the training split."""

    rows: DataFrame
    encoder: FeatureEncoder
    volume_threshold: float | None

    @classmethod
    def fit(
        cls, rows: DataFrame, features: FeatureSet, volume_threshold: float | None
    ) -> DeliveryMatrix:
        """Fit the encoder on the training split. ``rows`` must already include the bulky flags."""
        return cls(
            rows, FeatureEncoder.fit(rows.filter(IS_TRAIN), features), volume_threshold
        )

    @classmethod
    def build(cls, market: Marketplace, config: DeliveryConfig) -> DeliveryMatrix:
        """Build the feature matrix for ``config`` from the source tables."""
        volume_threshold = fit_volume_threshold(approval_rows(market, config.fractions))
        return cls.fit(
            feature_rows(market, config, volume_threshold),
            config.features,
            volume_threshold,
        )

    @cached_property
    def encoded(self) -> DataFrame:
        """The rows with their encoded features."""
        return self.encoder.encode(self.rows)

    @cached_property
    def history_defaults(self) -> PoolMeans:
        """Cold-start defaults for requests whose seller has no history."""
        return cold_start_history(self.rows)

    def examples(self, transform: TargetTransform) -> TrainingSet:
        """Build the unweighted training set for tree models."""
        return TrainingSet.unweighted(
            self.rows.filter(IS_TRAIN), self.encoder, transform.target(), "order_id"
        )

    def ridges(
        self, transforms: Mapping[str, TargetTransform]
    ) -> dict[str, Forecaster]:
        """Fit one ridge regression per target transform in a single pass over the training split."""
        targets = {name: transform.target() for name, transform in transforms.items()}
        models = fit_ridges(self.encoded.filter(IS_TRAIN), self.encoder, targets)
        return {
            name: Forecaster(models[name], transform)
            for name, transform in transforms.items()
        }

    def forests(
        self, transform: TargetTransform, tree_counts: Sequence[int] = TREE_COUNTS
    ) -> list[Forest]:
        """Fit one random forest per tree count on the training split."""
        return fit_forests(self.examples(transform), tree_counts, TREE_DEPTH)

    def measure(self, forecasters: Mapping[str, Forecaster]) -> Metrics:
        """Compute validation and test error metrics for all forecasters in one pass. Empty splits are omitted."""
        holdout_df = self.encoded.filter(f"NOT {IS_TRAIN}")
        for name, forecaster in forecasters.items():
            holdout_df = forecaster.predict(holdout_df, name)
        predictions = unpivot_to_series(
            holdout_df, list(forecasters), keep=["split", TARGET]
        ).withColumnRenamed("value", "predicted")
        metrics = {name: {} for name in forecasters}
        for row in error_metrics(
            with_residual(predictions), ["series", "split"]
        ).collect():
            split_metrics = row.asDict()
            name, split = split_metrics.pop("series"), split_metrics.pop("split")
            metrics[name][split] = split_metrics
        return metrics


def with_residual(predictions: DataFrame) -> DataFrame:
    """Add ``actual`` and ``residual`` columns. Expects a ``predicted`` column in days."""
    return predictions.selectExpr(
        "*", f"{TARGET} AS actual", f"{TARGET} - predicted AS residual"
    )


def grid_search_forests(
    matrix: DeliveryMatrix, transform: TargetTransform
) -> list[Trial]:
    """Fit and evaluate every random forest in the search grid."""
    return _evaluate_models(matrix, matrix.forests(transform), transform)


def _evaluate_models(
    matrix: DeliveryMatrix, models: Sequence[Model], transform: TargetTransform
) -> list[Trial]:
    """Evaluate all models in one pass over the validation split."""
    val_df, mae_exprs = matrix.encoded.filter(IS_VAL), []
    for index, model in enumerate(models):
        val_df = model.predict(val_df).withColumn(f"output_{index}", F.col(OUTPUTS)[0])
        output = F.col(f"output_{index}")
        errors = (output - transform.target(), transform.days(output) - F.col(TARGET))
        mae_exprs.append(F.array(*(F.avg(F.abs(error)) for error in errors)))
    return [
        Trial(model, *maes)
        for model, maes in zip(models, val_df.agg(*mae_exprs).first())
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest validation MAE on the transformed target scale; ties go to the first."""
    return min(trials, key=lambda trial: trial.target_mae or 0.0)


def train(
    market: Marketplace,
    workspace: Folder,
    config_path: str | None = None,
    with_trees: bool = True,
) -> Run:
    """Train on the latest prepared features, or on features rebuilt from the configuration at ``config_path``."""
    matrix, config, prepared_version = _training_data(market, workspace, config_path)
    return train_and_save_best(matrix, config, workspace, with_trees, prepared_version)


def train_boosted(
    market: Marketplace,
    workspace: Folder,
    config_path: str | None = None,
    grid: ParamGrid = BOOSTING_GRID,
) -> Run:
    """Like ``train``, but grid search boosted trees. Each trial's validation MAE is recorded in ``val_target_maes``."""
    matrix, config, prepared_version = _training_data(market, workspace, config_path)
    transform = TargetTransform(
        config.log_target,
        fit_tail_threshold(matrix.rows) if config.cap_target else None,
    )
    trials = _evaluate_models(
        matrix, fit_boosted_trees(matrix.examples(transform), grid), transform
    )
    best_forecaster = Forecaster(select_best_trial(trials).model, transform)
    metadata = {
        "prepared_version": prepared_version and prepared_version.name,
        "rows": split_sizes(matrix.rows),
        "val_target_maes": [trial.target_mae for trial in trials],
    }
    return save_run(
        workspace,
        matrix,
        config,
        best_forecaster,
        BOOSTED,
        matrix.measure({BOOSTED: best_forecaster}),
        metadata,
    )


def _training_data(
    market: Marketplace, workspace: Folder, config_path: str | None
) -> tuple[DeliveryMatrix, DeliveryConfig, Folder | None]:
    if config_path:
        config = DeliveryConfig.read(market.spark, config_path)
        return DeliveryMatrix.build(market, config), config, None
    prepared_version = ModelStore(workspace, TARGET).prepared()
    config = DeliveryConfig.from_document(prepared_version.read_json(CONFIG))
    volume_threshold = prepared_version.read_json(SUMMARY)["volume_threshold"]
    return (
        DeliveryMatrix.fit(
            prepared_version.read_table(PREPARED_ROWS_TABLE),
            config.features,
            volume_threshold,
        ),
        config,
        prepared_version,
    )


def train_and_save_best(
    matrix: DeliveryMatrix,
    config: DeliveryConfig,
    workspace: Folder,
    with_trees: bool = True,
    prepared_version: Folder | None = None,
) -> Run:
    """Fit both ridge models and the forests, then save the best forest or the configured ridge by validation MAE.

    Ties go to the forest. The other ridge model is evaluated only to show the effect of the log transform.
    """
    cap = fit_tail_threshold(matrix.rows) if config.cap_target else None
    configured_transform = TargetTransform(config.log_target, cap)
    forecasters, trials, split_counts, _ = run_concurrently(
        matrix.rows.sparkSession,
        lambda: matrix.ridges(
            {
                RIDGE_LOG: TargetTransform(True, cap),
                RIDGE_RAW: TargetTransform(False, cap),
            }
        ),
        lambda: grid_search_forests(matrix, configured_transform) if with_trees else [],
        lambda: split_sizes(matrix.rows),
        lambda: matrix.history_defaults,
    )
    if trials:
        forecasters = {
            TREES: Forecaster(select_best_trial(trials).model, configured_transform),
            **forecasters,
        }
    metrics = matrix.measure(forecasters)
    candidate_names = [
        name
        for name, forecaster in forecasters.items()
        if forecaster.treatment == configured_transform
    ]
    best_name = min(
        candidate_names, key=lambda name: metrics[name].get(VAL, {}).get("mae", inf)
    )
    metadata = {
        "prepared_version": prepared_version and prepared_version.name,
        "rows": split_counts,
    }
    return save_run(
        workspace, matrix, config, forecasters[best_name], best_name, metrics, metadata
    )


def save_run(
    workspace: Folder,
    matrix: DeliveryMatrix,
    config: DeliveryConfig,
    forecaster: Forecaster,
    name: str,
    metrics: Metrics,
    metadata: Mapping[str, object],
) -> Run:
    """Save a forecaster with its fitted thresholds and validation-to-test gaps. ``name`` is its key in ``metrics``."""
    val_metrics, test_metrics = (metrics[name].get(split, {}) for split in (VAL, TEST))
    gaps = {
        key: test_metrics[key] - val_metrics[key]
        for key in ("mae", "r2")
        if None not in (val_metrics.get(key), test_metrics.get(key))
    }
    thresholds = {
        "volume_threshold": matrix.volume_threshold,
        "target_cap": forecaster.treatment.cap,
    }
    record = {
        **metadata,
        **thresholds,
        "history_defaults": matrix.history_defaults,
        "val_to_test_gaps": gaps,
    }
    return ModelStore(workspace, TARGET).save_run(
        forecaster.model, name, metrics, config.to_document(), record
    )


def latest_or_baseline_run(market: Marketplace, workspace: Folder) -> Run:
    """Return the workspace's latest run, or train a log-target ridge baseline on the default features if none exists."""
    run = ModelStore(workspace, TARGET).latest_run()
    if run is None:
        config = DeliveryConfig()
        run = train_and_save_best(
            DeliveryMatrix.build(market, config), config, workspace, with_trees=False
        )
    return run
