"""Storage for the features, training runs and promoted model of one prediction target.

::

    <workspace>/<target>/features/<version>/        prepared rows, diagnostics and config.json
    <workspace>/<target>/runs/<run id>/             model/, encoder/, config.json, run.json, evaluation/
    <workspace>/<target>/run_metrics.parquet/       the runs table, one partition per run
    <workspace>/<target>/promoted/<version>/        the run promoted to production
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.ml.boosting import BOOSTED, BoostedTrees
from ordermill.ml.encoder import FeatureEncoder
from ordermill.ml.forest import FOREST, Forest
from ordermill.ml.linear import LinearModel
from ordermill.ml.model import Model
from ordermill.sources import versions
from ordermill.sources.folder import Folder
from ordermill.sources.small_tables import create_small_dataframe

CONFIG = "config.json"
SUMMARY = "summary.json"
PREPARED_ROWS_TABLE = "rows"

_RUN_METADATA_FILE = "run.json"
_MODEL = "model"
_ENCODER = "encoder"
_RUNS_TABLE = "run_metrics"
_RUNS_TABLE_SCHEMA = "settings string, model string, chosen boolean, split string, metric string, value double"

# Metric values keyed by model, split and metric name.
Metrics = Mapping[str, Mapping[str, Mapping[str, float | None]]]


@dataclass(frozen=True)
class Run:
    """A saved model with its encoder, feature configuration and run metadata."""

    folder: Folder
    config: dict[str, Any]
    record: dict[str, Any]

    @classmethod
    def load(cls, folder: Folder, target: str) -> Run:
        """Load a run or a promoted copy; raise if it is missing, incomplete or for a different target."""
        if not folder.exists():
            raise FileNotFoundError(f"there is no run at {folder.path}")
        artifacts = (
            _MODEL,
            _ENCODER,
            CONFIG,
            _RUN_METADATA_FILE,
            versions.COMMIT_MARKER,
        )
        if missing := [
            artifact for artifact in artifacts if not (folder / artifact).exists()
        ]:
            raise FileNotFoundError(
                f"the run at {folder.path} is incomplete: it lacks {', '.join(missing)}"
            )
        run = cls(
            folder, folder.read_json(CONFIG), folder.read_json(_RUN_METADATA_FILE)
        )
        if run.record["target"] != target:
            raise ValueError(
                f"the run at {folder.path} predicts {run.record['target']}, not {target}"
            )
        return run

    @property
    def run_id(self) -> str:
        """The id that the run was first saved under."""
        return self.record["run_id"]

    @property
    def evaluations(self) -> Folder:
        """The output folder for the run's evaluations."""
        return self.folder / "evaluation"

    @cached_property
    def encoder(self) -> FeatureEncoder:
        """The saved encoder."""
        return FeatureEncoder.load(self.folder / _ENCODER)

    @cached_property
    def model(self) -> Model:
        """The saved model."""
        model_cls = {FOREST: Forest, BOOSTED: BoostedTrees}.get(
            self.record["model_type"], LinearModel
        )
        return model_cls.load(self.folder / _MODEL, self.encoder)


@dataclass(frozen=True)
class ModelStore:
    """The prepared features, runs and promoted model of one target in a workspace."""

    workspace: Folder
    target: str

    @property
    def features(self) -> Folder:
        """The output folder for prepared features."""
        return self.workspace / self.target / "features"

    @property
    def runs(self) -> Folder:
        """The output folder for training runs."""
        return self.workspace / self.target / "runs"

    @property
    def promoted(self) -> Folder:
        """The output folder for promoted runs."""
        return self.workspace / self.target / "promoted"

    def prepared(self) -> Folder:
        """Return the latest version of the prepared features; raise if there is none."""
        version = versions.latest_version(self.features)
        if version is None:
            raise FileNotFoundError(
                f"no feature configuration in {self.features.path}; prepare the features first"
            )
        return version

    def save_run(
        self,
        model: Model,
        chosen_name: str,
        metrics: Metrics,
        config: dict[str, Any],
        details: Mapping[str, Any],
    ) -> Run:
        """Save the chosen model under a new run id, and append all candidates' metrics to the runs table."""
        with versions.publish(self.runs) as folder:
            run_info = {
                "run_id": folder.name,
                "target": self.target,
                "created_at": datetime.now(UTC).isoformat(),
            }
            settings = {**model.description, "config": config, **details}
            results = {"chosen": chosen_name, "metrics": metrics, **model.weights()}
            model.save(folder / _MODEL)
            model.encoder.save(folder / _ENCODER)
            folder.write_json(CONFIG, config)
            folder.write_json(_RUN_METADATA_FILE, {**run_info, **settings, **results})
            self._append_metrics(
                folder.name, json.dumps(settings), chosen_name, metrics
            )
        return Run.load(folder, self.target)

    def latest_run(self) -> Run | None:
        """Return the latest complete run, or None if there is none."""
        folder = versions.latest_version(self.runs)
        return Run.load(folder, self.target) if folder else None

    def run(self, run_id: str | None = None) -> Run:
        """Load the run with this id, defaulting to the latest complete run; raise if there is none."""
        run = Run.load(self.runs / run_id, self.target) if run_id else self.latest_run()
        if run is None:
            raise FileNotFoundError(
                f"no complete run in {self.runs.path}; train a model first"
            )
        return run

    def runs_table(self) -> DataFrame:
        """Return the settings and metrics of all complete runs, one row per run, model, split and metric."""
        complete_run_ids = [
            folder.name for folder in versions.iter_complete_versions(self.runs)
        ]
        runs_df = (self.workspace / self.target).read_table(
            _RUNS_TABLE, f"{_RUNS_TABLE_SCHEMA}, run_id string"
        )
        return runs_df.filter(F.col("run_id").isin(complete_run_ids))

    def promote(self, run: Run) -> Run:
        """Promote the run to production by publishing a self-contained copy."""
        with versions.publish(self.promoted) as folder:
            for artifact in (_MODEL, CONFIG, _RUN_METADATA_FILE):
                (run.folder / artifact).copy_to(folder / artifact)
            run.encoder.save(folder / _ENCODER)
        return Run.load(folder, self.target)

    def promoted_run(self) -> Run | None:
        """Return the run currently in production, or None if there is none."""
        folder = versions.latest_version(self.promoted)
        return Run.load(folder, self.target) if folder else None

    def _append_metrics(
        self, run_id: str, settings_json: str, chosen_name: str, metrics: Metrics
    ) -> None:
        rows = [
            (
                settings_json,
                model_name,
                model_name == chosen_name,
                split,
                metric,
                None if value is None else float(value),
            )
            for model_name, splits in metrics.items()
            for split, split_metrics in splits.items()
            for metric, value in split_metrics.items()
        ]
        partition = (
            f"{(self.workspace / self.target).table_path(_RUNS_TABLE)}/run_id={run_id}"
        )
        create_small_dataframe(self.workspace.spark, rows, _RUNS_TABLE_SCHEMA).coalesce(
            1
        ).write.mode("append").parquet(partition)
