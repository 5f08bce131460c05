"""The review model's feature configuration and its JSON serialisation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from math import copysign, inf, isinf
from typing import Any

from pyspark.sql import SparkSession

from ordermill.ml.encoder import FeatureSet
from ordermill.operators.time_split import DEFAULT_FRACTIONS, SplitFractions
from ordermill.sources.folder import read_json

TARGET = "review_score"

# JSON has no infinity, so a sentinel is stored. Magnitudes at or above the threshold are read back as infinite.
STORED_INFINITY = 1e10
INFINITY_THRESHOLD = 1e9

BUCKET_FEATURES = (
    "order_value_bucket",
    "freight_ratio_bucket",
    "delivery_delay_bucket",
)

# Candidate numeric features for selection during feature preparation.
NUMERIC_CANDIDATES = (
    "total_order_value",
    "total_freight_value",
    "freight_ratio",
    "item_count",
    "approval_delay_hours",
    "delivery_delay_days",
    "late_delivery_flag",
    "late_freight_ratio",
    "delivery_delay_times_value",
    "approval_delay_times_value",
    "seller_hist_avg_review",
    "seller_hist_1star_rate",
    "seller_hist_5star_rate",
    "category_hist_avg_review",
    "category_hist_dissatisfaction_rate",
)

# Candidates that may be dropped as redundant, least important first.
DROP_PRIORITY = (
    "total_freight_value",
    "delivery_delay_times_value",
    "approval_delay_times_value",
)

# Default features, used unless feature preparation selects a different set.
STANDARD_FEATURES = FeatureSet(
    numeric=tuple(name for name in NUMERIC_CANDIDATES if name not in DROP_PRIORITY),
    onehot=(
        "primary_category",
        "seller_state",
        "customer_state",
        "payment_type_primary",
        *BUCKET_FEATURES,
    ),
    ordinal=("primary_seller_id",),
)

Edges = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class ReviewConfig:
    """The features, bucket edges and split fractions needed to rebuild the model's dataset."""

    features: FeatureSet
    edges: Edges
    fractions: SplitFractions = DEFAULT_FRACTIONS

    def to_document(self) -> dict[str, Any]:
        """Return the configuration as a JSON-serialisable dict."""
        return {
            "target": TARGET,
            "numeric": list(self.features.numeric),
            "categorical_onehot": list(self.features.onehot),
            "categorical_ordinal": list(self.features.ordinal),
            "quantile_edges": {
                name: [
                    copysign(STORED_INFINITY, edge) if isinf(edge) else float(edge)
                    for edge in edges
                ]
                for name, edges in self.edges.items()
            },
            "split_fractions": asdict(self.fractions),
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> ReviewConfig:
        """Build a configuration from parsed JSON, sorting and deduplicating the bucket edges."""
        if document.get("target") != TARGET:
            raise ValueError(
                f"the configuration is for {document.get('target')}, not {TARGET}"
            )
        feature_lists = (
            document["numeric"],
            document["categorical_onehot"],
            document.get("categorical_ordinal", []),
        )
        edges = {
            name: _read_edges(stored_edges)
            for name, stored_edges in document["quantile_edges"].items()
        }
        return cls(
            FeatureSet(*map(tuple, feature_lists)),
            edges,
            SplitFractions(**document.get("split_fractions", {})),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> ReviewConfig:
        """Read a configuration file; raises FileNotFoundError if it is missing."""
        return cls.from_document(read_json(spark, path))


def _read_edges(stored_edges: Iterable[float]) -> list[float]:
    return sorted(
        {
            copysign(inf, edge) if abs(edge) >= INFINITY_THRESHOLD else float(edge)
            for edge in stored_edges
        }
    )
