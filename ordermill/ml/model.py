"""The common interface for fitted models, and the training set passed to Spark ML estimators."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.literals import doubles_sql, integers_sql
from ordermill.ml.encoder import FeatureEncoder
from ordermill.sources.folder import Folder
from ordermill.sources.scratch import checkpoint
from ordermill.sources.small_tables import collect_bounded

OUTPUTS = "outputs"
IMPACTS = "impacts"
MODEL_METADATA_FILE = "model.json"

MAX_CLASSES = 100
# Estimators make many passes over the training data, so partitions should be neither too small nor too large.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 500_000
MAX_SMALL_TASKS = 32


class Model(Protocol):
    """A fitted model together with the encoder that it was fitted with."""

    encoder: FeatureEncoder
    classes: tuple[int, ...]

    @property
    def description(self) -> dict[str, Any]:
        """The model's type and settings, for the run metadata."""

    def predict(self, encoded: DataFrame) -> DataFrame:
        """Add an ``outputs`` column with the class probabilities, or the single prediction of a regression."""

    def explain(self, encoded: DataFrame, output_index: str = "0") -> DataFrame:
        """Add an ``impacts`` column with each active slot's contribution to one output, relative to an all-zero baseline."""

    def weights(self) -> dict[str, Any]:
        """Return the coefficients or feature importances keyed by slot name."""

    def save(self, folder: Folder) -> None:
        """Write the model, without its encoder, to a new folder."""


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training data with ``features``, ``label`` and ``weight`` columns.

    The partition count depends only on the row count and each partition is sorted by key, so seeded
    estimators produce the same model on any cluster, regardless of input order or task retries.
    """

    rows: DataFrame
    encoder: FeatureEncoder
    size: int
    classes: tuple[int, ...] = ()

    @classmethod
    def balanced(
        cls, train_df: DataFrame, encoder: FeatureEncoder, label_col: str, key: str
    ) -> TrainingSet:
        """Build a classification training set. Labels index the observed classes, which all get equal total weight."""
        counts = count_rows_by_class(train_df, label_col)
        labelled_df = train_df.withColumns(
            {
                "label": _class_index(label_col, counts),
                "weight": balanced_weight(label_col, counts),
            }
        )
        return cls._arrange(
            labelled_df, encoder, key, sum(counts.values()), tuple(counts)
        )

    @classmethod
    def unweighted(
        cls, train_df: DataFrame, encoder: FeatureEncoder, target: Column, key: str
    ) -> TrainingSet:
        """Build a regression training set with unit weights."""
        labelled_df = train_df.withColumns({"label": target, "weight": F.lit(1.0)})
        return cls._arrange(labelled_df, encoder, key, train_df.count(), ())

    @classmethod
    def _arrange(
        cls,
        df: DataFrame,
        encoder: FeatureEncoder,
        key: str,
        n_rows: int,
        classes: tuple[int, ...],
    ) -> TrainingSet:
        if n_rows == 0:
            raise ValueError("there are no train rows to fit a model on")
        n_partitions = max(
            min(ceil(n_rows / MIN_ROWS_PER_TASK), MAX_SMALL_TASKS),
            ceil(n_rows / MAX_ROWS_PER_TASK),
        )
        sorted_df = (
            encoder.encode(df).repartition(n_partitions, key).sortWithinPartitions(key)
        )
        vectors_df = encoder.with_vector(sorted_df).selectExpr(
            "features", "double(label) AS label", "weight"
        )
        return cls(checkpoint(vectors_df), encoder, n_rows, classes)


def count_rows_by_class(df: DataFrame, label_col: str) -> dict[int, int]:
    """Return the row count per class, in ascending class order."""
    return dict(
        sorted(collect_bounded(df.groupBy(label_col).count(), MAX_CLASSES, "classes"))
    )


def balanced_weight(label_col: str, class_counts: dict[int, int]) -> Column:
    """Return the weight ``n_rows / (n_classes * class_count)``, which sums to the row count; null for unseen classes."""
    weights_sql = doubles_sql(
        sum(class_counts.values()) / (len(class_counts) * count)
        for count in class_counts.values()
    )
    return F.get(F.expr(weights_sql), _class_index(label_col, class_counts))


def _class_index(label_col: str, class_counts: dict[int, int]) -> Column:
    return F.expr(f"int(array_position({integers_sql(class_counts)}, {label_col})) - 1")
