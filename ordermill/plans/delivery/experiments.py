"""Ridge model experiments: transforms for the heavy-tailed target, and a monthly retraining backtest."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import year_month
from ordermill.ml.encoder import FeatureEncoder, FeatureSet
from ordermill.ml.linear import linear_output
from ordermill.ml.ridge import compute_cross_products
from ordermill.ml.store import ModelStore, Run
from ordermill.operators.time_split import IS_TRAIN, TEST, VAL, split_sizes
from ordermill.plans.delivery.config import TARGET, DeliveryConfig
from ordermill.plans.delivery.features import fit_tail_threshold
from ordermill.plans.delivery.training import DeliveryMatrix, TargetTransform, save_run
from ordermill.session import run_concurrently
from ordermill.sources.folder import Folder
from ordermill.sources.marketplace import Marketplace
from ordermill.sources.small_tables import create_small_dataframe


def run_target_transform_experiments(
    market: Marketplace, workspace: Folder, config: DeliveryConfig
) -> list[Run]:
    """Train and save ridge runs on the raw and log-transformed target, with and without capping at the training p99."""
    matrix = DeliveryMatrix.build(market, config)
    cap, sizes = run_concurrently(
        market.spark,
        partial(fit_tail_threshold, matrix.rows),
        partial(split_sizes, matrix.rows),
    )
    transforms = {
        "raw": TargetTransform(log=False),
        "log": TargetTransform(log=True),
        "raw_capped": TargetTransform(log=False, cap=cap),
        "log_capped": TargetTransform(log=True, cap=cap),
    }
    forecasters = matrix.ridges(transforms)
    metrics = matrix.measure(forecasters)

    def save_variant(name: str) -> Run:
        variant_config = replace(
            config,
            log_target=transforms[name].log,
            cap_target=transforms[name].cap is not None,
        )
        metadata = {"prepared_version": None, "rows": sizes}
        return save_run(
            workspace,
            matrix,
            variant_config,
            forecasters[name],
            name,
            {name: metrics[name]},
            metadata,
        )

    return [save_variant(name) for name in transforms]


def compare_runs(workspace: Folder) -> DataFrame:
    """Return one row per saved run with the selected model's val and test metrics and the gap between them."""
    metric_cols = (
        F.expr(
            f"max(if(split = '{split}' AND metric = '{metric}', value, null)) AS {split}_{metric}"
        )
        for metric in ("mae", "r2")
        for split in (VAL, TEST)
    )
    cap = (
        F.get_json_object("settings", "$.target_cap").cast("double").alias("target_cap")
    )
    selected_df = ModelStore(workspace, TARGET).runs_table().filter("chosen")
    runs_df = selected_df.groupBy("run_id", F.col("model").alias("variant"), cap).agg(
        *metric_cols
    )
    return runs_df.selectExpr(
        "*", "test_mae - val_mae AS gap_mae", "test_r2 - val_r2 AS gap_r2"
    )


def monthly_retraining(df: DataFrame, features: FeatureSet) -> DataFrame:
    """For each holdout month, compare the MAE of the frozen log-target ridge with one retrained on all earlier months.

    One pass computes the cross products for every month. Each refit sums those of
    the earlier months and restandardises them, which is equivalent to fitting the
    encoder and ridge on those rows. A second pass evaluates all models.
    """
    transform = TargetTransform(log=True)
    with_month_df = df.withColumn("purchase_ym", year_month("purchase_ts"))
    encoder, (first_eval_month,) = run_concurrently(
        df.sparkSession,
        lambda: FeatureEncoder.fit(with_month_df, features),
        lambda: with_month_df.filter(f"NOT {IS_TRAIN}")
        .agg(F.min("purchase_ym"))
        .first(),
    )
    encoded_df = encoder.encode(with_month_df)
    # Every refit includes all months before the first evaluation month, so group them into a single period.
    pooled_month = F.when(
        F.col("purchase_ym") >= first_eval_month, F.col("purchase_ym")
    ).otherwise("")
    with_period_df = encoded_df.withColumns(
        {"month": pooled_month, "in_train": F.expr(IS_TRAIN)}
    )
    period_stats = compute_cross_products(
        with_period_df, encoder, {TARGET: transform.target()}, ["month", "in_train"]
    )

    def fit_ridge(
        period_keys: list[tuple[str, bool]],
    ) -> tuple[int, list[float] | None, float | None]:
        """Fit a ridge model on the given periods and return its row count, coefficients and intercept."""
        if not period_keys:
            return 0, None, None
        cross_products = reduce(add, (period_stats[key] for key in sorted(period_keys)))
        model = cross_products.ridge(TARGET, restandardise=True)
        return (
            cross_products.size,
            model.coefficients[0].tolist(),
            float(model.intercepts[0]),
        )

    _, *frozen_params = fit_ridge(
        [(month, in_train) for month, in_train in period_stats if in_train]
    )
    eval_months = sorted({month for month, in_train in period_stats if not in_train})
    models_df = create_small_dataframe(
        df.sparkSession,
        [
            (
                month,
                *fit_ridge([key for key in period_stats if key[0] < month]),
                *frozen_params,
            )
            for month in eval_months
        ],
        "purchase_ym string, fit_rows bigint, retrained array<double>, retrained_intercept double,"
        " frozen array<double>, frozen_intercept double",
    )
    mae_cols = (
        F.avg(
            F.abs(
                transform.days(linear_output(name, f"{name}_intercept")) - F.col(TARGET)
            )
        ).alias(f"{name}_mae")
        for name in ("retrained", "frozen")
    )
    holdout_df = encoded_df.filter(f"NOT {IS_TRAIN}").join(models_df, "purchase_ym")
    return holdout_df.groupBy("purchase_ym").agg(
        F.count("*").alias("n"), F.max("fit_rows").alias("fit_rows"), *mae_cols
    )
