"""Exact distances between each group's column distributions and a baseline.

Both inputs are pre-aggregated to counts per distinct value, and only values present in a group are looked up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ranking import with_counts_below
from ordermill.operators.reshape import unpivot_to_segments, unpivot_to_series
from ordermill.session import run_concurrently


def distribution_distances(
    df: DataFrame,
    baseline_df: DataFrame,
    group_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return the row count ``n``, ``distance`` and ``unseen_share`` for each group and ``feature``.

    Numeric features use the Kolmogorov-Smirnov distance and the share of rows outside the baseline's range.
    Categorical features use the total variation distance and the share of rows in unseen categories. Both metrics are
    null for an empty baseline. The inputs must not contain nulls, are read several times, and should be materialised.
    """
    group_sizes = df.groupBy(group_col).agg(F.count("*").alias("n"))
    group_counts = (
        unpivot_to_series(df, numeric_cols, keep=[group_col])
        .groupBy(group_col, "series", "value")
        .agg(F.count("*").alias("own"))
    )
    baseline_counts = (
        unpivot_to_series(baseline_df, numeric_cols)
        .groupBy("series", "value")
        .agg(F.count("*").alias("base"))
    )
    # Add values missing from the baseline with a count of 0 so that they also get a cumulative baseline count.
    all_values = baseline_counts.union(
        group_counts.selectExpr("series", "value", "0L")
    ).groupBy("series", "value")
    baseline_size, group_counts, baseline_counts = run_concurrently(
        df.sparkSession,
        baseline_df.count,
        lambda: with_counts_below(
            group_counts, [group_col, "series"], "value", ["own"]
        ),
        lambda: with_counts_below(
            all_values.agg(F.sum("base").alias("base")), ["series"], "value", ["base"]
        ),
    )

    def baseline_share_sql(count_sql: str) -> str:
        return f"try_divide({count_sql}, {baseline_size}L)"

    # Only the baseline CDF rises between consecutive group values, so the gap peaks at or just before a group value.
    d_plus = f"(own_below + own) / n - {baseline_share_sql('base_below + base')}"
    d_minus = f"{baseline_share_sql('base_below')} - own_below / n"
    numeric_stats = (
        group_counts.join(baseline_counts, ["series", "value"])
        .join(group_sizes, group_col)
        .groupBy(group_col, "series", "n")
    )
    numeric_stats = numeric_stats.agg(
        F.expr(f"max(greatest({d_plus}, {d_minus}))"),
        F.expr(
            f"sum(if(base_below + base = 0 OR base_below = {baseline_size}, own, 0))"
        ),
    )

    categories = unpivot_to_segments(df, categorical_cols, keep=[group_col]).groupBy(
        group_col, "dimension", "segment"
    )
    baseline_categories = (
        unpivot_to_segments(baseline_df, categorical_cols)
        .groupBy("dimension", "segment")
        .agg(F.count("*").alias("base"))
    )
    categories = (
        categories.agg(F.count("*").alias("own"))
        .join(baseline_categories, ["dimension", "segment"], "left")
        .join(group_sizes, group_col)
    )
    # Share differences sum to zero, so the positive ones add up to half the total absolute difference.
    categorical_stats = categories.groupBy(group_col, "dimension", "n").agg(
        F.expr(f"sum(greatest(own / n - {baseline_share_sql('nvl(base, 0)')}, 0))"),
        F.expr("sum(if(base IS NULL, own, 0))"),
    )
    distances = numeric_stats.union(categorical_stats).toDF(
        group_col, "feature", "n", "distance", "unseen"
    )
    metrics = {"distance": "distance", "unseen_share": "unseen / n"}
    return distances.selectExpr(
        group_col,
        "feature",
        "n",
        *(
            f"if({baseline_size} > 0, {sql}, null) AS {name}"
            for name, sql in metrics.items()
        ),
    )
