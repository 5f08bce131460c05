"""Pearson and Spearman correlations of many column pairs at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, isnan, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ranking import with_counts_below
from ordermill.operators.reshape import unpivot_to_series
from ordermill.operators.skew import SALT, SALTS, salted_join, with_salt, collect_salts
from ordermill.session import get_shuffle_parallelism
from ordermill.sources.scratch import checkpoint

HIGH_CORRELATION = 0.8
# Unpivoted values compress so well that sizing tasks by shuffle bytes would leave each sorting many millions of rows.
MAX_VALUES_PER_TASK = 500_000

Pair = tuple[str, str]


@dataclass(frozen=True)
class PairMoments:
    """Population moments of two columns over the ``n`` rows where both are non-null."""

    n: int = 0
    mean_a: float = 0.0
    mean_b: float = 0.0
    variance_a: float = 0.0
    variance_b: float = 0.0
    covariance: float = 0.0
    both_vary: bool = False

    @property
    def correlation(self) -> float | None:
        """The Pearson correlation, or None if either column is constant."""
        scale = sqrt(self.variance_a) * sqrt(self.variance_b)
        if not self.both_vary or scale == 0 or isnan(self.covariance / scale):
            return None
        return max(-1.0, min(1.0, self.covariance / scale))


def is_high_correlation(correlation: float | None) -> bool:
    """Return whether the correlation is defined and its absolute value is at least ``HIGH_CORRELATION``."""
    return correlation is not None and abs(correlation) >= HIGH_CORRELATION


def pair_moments(df: DataFrame, pairs: Sequence[Pair]) -> dict[Pair, PairMoments]:
    """Compute the moments of the given column pairs in one pass. Each task shuffles one row per pair."""
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    values_sql = ", ".join(f"cast({name} AS double)" for name in columns)
    a_indices, b_indices = (
        ", ".join(str(columns.index(pair[side])) for pair in pairs) for side in (0, 1)
    )
    pair_values = (
        df.selectExpr(f"array({values_sql}) AS values")
        .selectExpr("values", f"explode(sequence(0, {len(pairs) - 1})) AS pair")
        .selectExpr(
            "pair",
            f"values[array({a_indices})[pair]] AS a",
            f"values[array({b_indices})[pair]] AS b",
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
    agg_exprs = (
        "count(*)",
        "avg(a)",
        "avg(b)",
        "var_pop(a)",
        "var_pop(b)",
        "covar_pop(a, b)",
    )
    summary = pair_values.groupBy("pair").agg(
        *map(F.expr, agg_exprs), F.expr("min(a) < max(a) AND min(b) < max(b)")
    )
    moments_by_pair = {
        pairs[index]: PairMoments(*moments) for index, *moments in summary.collect()
    }
    return {pair: moments_by_pair.get(pair, PairMoments()) for pair in pairs}


def spearman(df: DataFrame, columns: Sequence[str]) -> dict[Pair, float | None]:
    """Compute the Spearman correlation of every column pair, ranking only rows where both columns are non-null.

    A column's ranks depend only on which rows are null in the other column. Each distinct
    value is therefore ranked once over all rows and once per column containing nulls,
    rather than once per pair. All columns are ranked together in long format, so the
    number of shuffles is independent of the column count. ``df`` should be materialised.
    """
    null_flags = df.selectExpr(*(f"any({name} IS NULL)" for name in columns)).first()
    subset_by_col = {
        name: f"with_{name}" if has_nulls else "all_rows"
        for name, has_nulls in zip(columns, null_flags)
    }
    ranked_df = mean_rank_columns(
        df,
        columns,
        {subset: f"{name} IS NOT NULL" for name, subset in subset_by_col.items()},
    )
    rank_pairs = {
        (a, b): (f"{a}_{subset_by_col[b]}", f"{b}_{subset_by_col[a]}")
        for a, b in combinations(columns, 2)
    }
    moments = pair_moments(ranked_df, list(rank_pairs.values()))
    return {
        pair: moments[rank_pair].correlation for pair, rank_pair in rank_pairs.items()
    }


def mean_rank_columns(
    df: DataFrame, columns: Sequence[str], subsets: dict[str, str]
) -> DataFrame:
    """Return ``<column>_<subset>`` columns with each value's mean rank among rows matching the subset's condition."""
    flags = (f"{condition} AS {subset}" for subset, condition in subsets.items())
    indexed_df = checkpoint(
        df.selectExpr(*columns, *flags, "monotonically_increasing_id() AS _row")
    )
    values = unpivot_to_series(
        with_salt(indexed_df, ["_row"]), columns, keep=["_row", SALT, *subsets]
    )
    counts = values.groupBy("series", "value").agg(
        collect_salts(), *(F.count_if(name).alias(name) for name in subsets)
    )
    ranks = with_counts_below(counts, ["series"], "value", list(subsets)).selectExpr(
        "series",
        "value",
        SALTS,
        *(f"{subset}_below + ({subset} + 1) / 2 AS {subset}" for subset in subsets),
    )
    num_partitions = max(
        ceil(indexed_df.count() * len(columns) / MAX_VALUES_PER_TASK),
        get_shuffle_parallelism(df.sparkSession),
    )
    # Joins on doubles ignore existing partitioning. XXH64 is collision-free on 64-bit inputs, so it is an exact join key.
    values, ranks = (
        side.withColumn("value", F.xxhash64("value"))
        for side in (values.drop(*subsets), ranks)
    )
    ranked_df = salted_join(
        values.repartition(num_partitions, "series", "value", SALT),
        ranks,
        ["series", "value"],
    )
    ranked_df = ranked_df.select(
        "_row",
        F.array_position(F.lit(list(columns)), F.col("series")).alias("column"),
        *subsets,
    )
    rank_map_sql = (
        f"map_from_entries(collect_list(struct(column, struct({', '.join(subsets)}))))"
    )
    pivot_exprs = (
        F.expr(f"{rank_map_sql}[{position}].{subset} AS {name}_{subset}")
        for position, name in enumerate(columns, start=1)
        for subset in subsets
    )
    # A row's values are in different partitions, so partial aggregation before the shuffle would only widen each record.
    return (
        ranked_df.repartition(num_partitions, "_row")
        .groupBy("_row")
        .agg(*pivot_exprs)
        .drop("_row")
    )
