"""Single-pass approximations of all quantile cut points that the two models fit on the training set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.order_statistics import estimated_quantiles
from ordermill.operators.reshape import unpivot_to_series
from ordermill.operators.time_split import IS_TRAIN
from ordermill.plans.delivery.config import TARGET
from ordermill.plans.delivery.features import (
    BULKY_QUANTILE,
    TAIL_QUANTILE,
    delivery_rows,
)
from ordermill.plans.review.features import (
    BUCKETED_COLUMNS,
    EDGE_PROBABILITIES,
    edge_values,
    review_rows,
)
from ordermill.session import run_concurrently
from ordermill.sources.marketplace import Marketplace

DELIVERY_PROBABILITIES = {
    "total_volume_cm3": (BULKY_QUANTILE,),
    TARGET: (TAIL_QUANTILE,),
}


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the review model's bucket edges and the delivery model's volume and tail thresholds; counts are exact."""
    market = Marketplace(spark, data_dir)
    review_df, delivery_df = run_concurrently(
        spark,
        lambda: review_rows(market, BUCKETED_COLUMNS),
        lambda: delivery_rows(market, ["total_volume_cm3"]),
    )
    series_df = edge_values(review_df).union(
        unpivot_to_series(delivery_df.filter(IS_TRAIN), list(DELIVERY_PROBABILITIES))
    )

    def build_estimates(feature: str, probabilities: tuple[float, ...]) -> list[Column]:
        feature_value = F.when(F.col("series") == feature, F.col("value"))
        quantiles = estimated_quantiles(feature_value, probabilities)
        return [
            F.struct(
                F.lit(feature).alias("feature"),
                F.lit(round(100 * probability)).alias("percent"),
                F.count(feature_value).alias("n"),
                quantiles[index].alias("estimate"),
            )
            for index, probability in enumerate(probabilities)
        ]

    probs_by_feature = {**EDGE_PROBABILITIES, **DELIVERY_PROBABILITIES}
    cut_points = F.array(
        *(
            cut
            for feature, probs in probs_by_feature.items()
            for cut in build_estimates(feature, probs)
        )
    )
    return series_df.agg(cut_points.alias("cuts")).select(F.inline("cuts"))
