"""Feature configuration for the delivery model, with JSON serialisation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from ordermill.ml.encoder import FeatureSet
from ordermill.operators.time_split import DEFAULT_FRACTIONS, SplitFractions
from ordermill.sources.folder import read_json

TARGET = "delivery_duration_days"

SLOW_DAYS = 30
IS_SLOW = f"{TARGET} > {SLOW_DAYS}"

# Candidates for feature selection in the preparation stage.
NUMERIC_CANDIDATES = (
    "item_count",
    "total_order_value",
    "total_freight_value",
    "freight_ratio",
    "avg_item_price",
    "total_weight_g",
    "total_volume_cm3",
    "average_weight_per_item",
    "bulky_flag",
    "distance_km",
    "intra_state",
    "seller_hist_avg_delivery_days",
    "seller_hist_late_rate",
    "seller_hist_volume",
)
CATEGORICAL_CANDIDATES = (
    "primary_category",
    "payment_type_primary",
    "seller_state",
    "customer_state",
    "customer_region",
    "seller_region",
)

# Default features, used unless the preparation stage selects others. All are available at request time.
STANDARD_FEATURES = FeatureSet(
    numeric=(
        "intra_state",
        "total_freight_value",
        "freight_ratio",
        "average_weight_per_item",
        "avg_item_price",
        "total_weight_g",
        "total_order_value",
        "total_volume_cm3",
        "bulky_flag",
        "item_count",
        "inter_state_x_bulky_flag",
    ),
    onehot=(*CATEGORICAL_CANDIDATES, "region_to_region", "distance_km_bucket"),
)


@dataclass(frozen=True)
class DeliveryConfig:
    """Features, split fractions, and whether the training target is log-transformed and capped at its 0.99 quantile."""

    features: FeatureSet = STANDARD_FEATURES
    log_target: bool = True
    cap_target: bool = False
    fractions: SplitFractions = DEFAULT_FRACTIONS
    diagnostics: Mapping[str, float | None] = field(default_factory=dict)

    def to_document(self) -> dict[str, Any]:
        """Return the configuration as a JSON-serialisable dict."""
        return {
            "target": TARGET,
            "numeric": list(self.features.numeric),
            "categorical": list(self.features.onehot),
            "target_log_transform": self.log_target,
            "target_winsorize_p99": self.cap_target,
            "split_fractions": asdict(self.fractions),
            "diagnostics": dict(self.diagnostics),
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> DeliveryConfig:
        """Build a configuration from parsed JSON. By default, the target is log-transformed and not capped."""
        if document.get("target") != TARGET:
            raise ValueError(
                f"the configuration is for {document.get('target')}, not {TARGET}"
            )
        return cls(
            FeatureSet(tuple(document["numeric"]), tuple(document["categorical"])),
            document.get("target_log_transform", True),
            document.get("target_winsorize_p99", False),
            SplitFractions(**document.get("split_fractions", {})),
            document.get("diagnostics", {}),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DeliveryConfig:
        """Read a configuration file; raises FileNotFoundError if it is missing."""
        return cls.from_document(read_json(spark, path))
