"""Regression metrics and residual analysis.

All functions take a DataFrame with the columns ``actual``, ``predicted`` and
``residual`` (actual minus predicted). Decimal residuals with a scale of 2 are
handled exactly, so floating-point error does not affect ties or bin boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import percent_where
from ordermill.operators.order_statistics import order_statistics
from ordermill.operators.profile import describe
from ordermill.operators.reshape import (
    unpivot_to_segments,
    constant_per_group,
    top_per_group,
)
from ordermill.sources.small_tables import collect_bounded

MIN_PREDICTION = 1e-8
MAX_GROUPS = 100

_RESIDUAL_HUNDREDTHS = "cast(residual * 100 AS double)"
_ABS_ERROR = "abs(cast(residual AS double))"


def error_metrics(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, MAE, RMSE, MAPE (relative to predicted and to actual values) and R-squared per group."""
    clipped_prediction = f"greatest(predicted, {MIN_PREDICTION}D)"
    mse = f"avg({_ABS_ERROR} * {_ABS_ERROR})"
    return df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n"),
        F.expr(f"avg({_ABS_ERROR}) AS mae"),
        F.expr(f"greatest(sqrt({mse}), avg({_ABS_ERROR})) AS rmse"),
        F.expr(
            f"100 * avg(abs(actual - {clipped_prediction}) / {clipped_prediction}) AS mape_pred"
        ),
        F.expr(f"100 * avg(if(actual > 0, {_ABS_ERROR} / actual, null)) AS mape_true"),
        F.expr(
            f"CASE WHEN count(*) < 2 THEN null WHEN min(actual) = max(actual) THEN if({mse} = 0, 1D, 0D)"
            f" ELSE 1 - {mse} / var_pop(actual) END AS r2"
        ),
    )


def worst_segments(
    df: DataFrame, group_col: str, dimensions: Sequence[str], limit: int
) -> DataFrame:
    """Return the ``limit`` segments with the highest mean absolute error for each group and dimension."""
    errors = (
        unpivot_to_segments(df, dimensions, keep=[group_col, "residual"])
        .groupBy(group_col, "dimension", "segment")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"sum(abs({_RESIDUAL_HUNDREDTHS})) / (100 * count(*)) AS mae"),
        )
    )
    return top_per_group(
        errors,
        [group_col, "dimension"],
        [F.desc("mae"), F.asc("segment")],
        limit,
        "worst_rank",
    )


def residual_summary(df: DataFrame, group_col: str) -> DataFrame:
    """Summarise residual bias, spread and the correlation between absolute error and actual value per group."""
    both_vary = f"min({_ABS_ERROR}) < max({_ABS_ERROR}) AND min(actual) < max(actual)"
    correlation = f"try_divide(covar_pop({_ABS_ERROR}, actual), stddev_pop({_ABS_ERROR}) * stddev_pop(actual))"
    summary = describe(
        df,
        "residual",
        group_col,
        {"median_residual": 0.5},
        F.expr("count(*) AS n"),
        F.expr(f"avg({_RESIDUAL_HUNDREDTHS}) / 100 AS mean_residual"),
        F.expr(f"stddev_pop({_RESIDUAL_HUNDREDTHS}) / 100 AS std_residual"),
        percent_where("residual < 0").alias("pct_overpredicted"),
        percent_where("residual > 0").alias("pct_underpredicted"),
        F.expr(f"if({both_vary}, {correlation}, null) AS abs_residual_corr"),
    )
    stat_cols = ("mean_residual", "std_residual", "median_residual")
    return summary.select(
        group_col,
        "n",
        *stat_cols,
        "pct_overpredicted",
        "pct_underpredicted",
        "abs_residual_corr",
    )


def residual_histogram(df: DataFrame, group_col: str, num_bins: int) -> DataFrame:
    """Count each group's residuals in equal-width bins, including empty ones. The last bin includes its upper edge.

    If all residuals in a group are equal, its range is widened by 0.5 on each side.
    """
    scaled_df = df.selectExpr(group_col, f"{_RESIDUAL_HUNDREDTHS} AS value")
    extremes = collect_bounded(
        scaled_df.groupBy(group_col).agg(F.min("value"), F.max("value")),
        MAX_GROUPS,
        "groups",
    )
    ranges = {
        name: (low, high) if low < high else (low - 50, high + 50)
        for name, low, high in extremes
    }
    bounds = {
        "low": constant_per_group(
            group_col, {name: low for name, (low, _) in ranges.items()}
        ),
        "width": constant_per_group(
            group_col, {name: high - low for name, (low, high) in ranges.items()}
        ),
    }
    bin_sql = f"least(floor((value - low) * {num_bins} / width), {num_bins - 1}) AS bin"
    binned_df = scaled_df.withColumns(bounds).selectExpr(group_col, bin_sql)
    bin_counts_sql = ", ".join(f"count_if(bin = {index})" for index in range(num_bins))
    counts = (
        binned_df.groupBy(group_col)
        .agg(F.expr(f"array({bin_counts_sql}) AS counts"))
        .withColumns(bounds)
    )
    return counts.selectExpr("*", "posexplode(counts) AS (bin_index, n)").selectExpr(
        group_col,
        "bin_index",
        f"(low + width * bin_index / {num_bins}) / 100 AS bin_lo",
        f"(low + width * (bin_index + 1) / {num_bins}) / 100 AS bin_hi",
        "n",
    )


def largest_errors(df: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Return the rows whose ``error_rank`` within their group is at most ``limit``. Ties get their mean rank.

    The cutoff error is computed first, so fewer than ``2 * limit`` rows per group
    are sorted regardless of the number of ties. ``df`` should be materialised.
    """
    abs_error = F.expr(_ABS_ERROR)
    errors = df.select(F.col(group_col).alias("series"), abs_error.alias("value"))
    is_top_error = F.lit(False)
    for name, ranked in order_statistics(
        errors, lambda _, size: [max(size - limit, 0)]
    ).items():
        (cutoff,) = ranked.cells.values()
        mean_rank = ranked.size - cutoff.below - (cutoff.count - 1) / 2
        is_top_error |= (F.col(group_col) == name) & (
            abs_error >= cutoff.low if mean_rank <= limit else abs_error > cutoff.low
        )
    window = Window.partitionBy(group_col).orderBy(abs_error.desc())
    return df.filter(is_top_error).withColumn(
        "error_rank", (F.rank().over(window) + F.count("*").over(window)) / 2
    )
