"""Skew-resistant running aggregates per key that avoid processing a hot key in a single task.

A hot key's rows are range-partitioned into ordered blocks. One window runs within
each block, a second over the key's block totals, and the results are combined. Every
other key uses a single block. The input rows are shuffled only once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import inf

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.literals import integers_sql
from ordermill.session import get_shuffle_parallelism

BLOCK = "_block"
SALT = "_salt"
TICK = "_tick"

# Tick for rows with a null timestamp. It sorts first, so these rows have no preceding rows.
MIN_TICK_SENTINEL = -(10**15)

MAX_BLOCKS = 4096
SAMPLES_PER_BLOCK = 100


def with_time_blocks(
    df: DataFrame, id_cols: Sequence[str], groups: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Add ``_block`` and ``_salt`` columns that split rows with an integer ``_tick`` into balanced partitions.

    Block boundaries are approximate quantiles of the ticks, and each boundary tick gets
    its own block. A very frequent tick appears as a boundary several times. Rows with the same
    tick are excluded from each other's aggregates, so they are salted that many ways by
    ``id_cols``. For each of the ``groups`` to be aggregated, a flag marks the hot keys, those with
    at least half a block of rows. The estimates affect only partition balance, never the results.
    """
    num_blocks = min(2 * get_shuffle_parallelism(df.sparkSession), MAX_BLOCKS)
    hash_exprs = {heavy_flag(group): f"hash({', '.join(group)})" for group in groups}
    ticks, *key_samples = _sample_rows(
        df.selectExpr(TICK, *hash_exprs.values()), num_blocks * SAMPLES_PER_BLOCK
    )
    for (flag, key_hash), key_sample in zip(hash_exprs.items(), key_samples):
        values, counts = np.unique(key_sample, return_counts=True)
        hot_hashes = values[2 * num_blocks * counts >= len(key_sample)].tolist() or [0]
        df = df.withColumn(
            flag, F.expr(f"{key_hash} IN ({', '.join(map(str, hot_hashes))})")
        )
    bounds = Counter(
        np.sort(ticks)[np.arange(1, num_blocks) * len(ticks) // num_blocks].tolist()
        if len(ticks)
        else [0]
    )
    block_starts = sorted({-inf, *bounds, *(tick + 1 for tick in bounds)})
    salt_counts = integers_sql(max(bounds[start], 1) for start in block_starts)
    bucketed_df = Bucketizer(
        splits=[*block_starts, inf], inputCol=TICK, outputCol=BLOCK
    ).transform(df)
    salt_sql = f"int(pmod(xxhash64({', '.join(id_cols)}), {salt_counts}[int({BLOCK})]))"
    return bucketed_df.withColumns(
        {BLOCK: F.expr(f"int({BLOCK})"), SALT: F.expr(salt_sql)}
    )


def heavy_flag(group: Sequence[str]) -> str:
    """Return the name of the hot-key flag column that ``with_time_blocks`` adds for a group."""
    return f"_heavy_{'_'.join(group)}"


@dataclass(frozen=True)
class RunningAggregates:
    """Running sums and maxima of named SQL expressions over a group's preceding rows. Group keys must be non-null."""

    group: Sequence[str]
    sums: Mapping[str, str]
    maxima: Mapping[str, str] = field(default_factory=dict)

    def over_earlier_ticks(
        self, df: DataFrame, source: DataFrame | None = None
    ) -> DataFrame:
        """Add the aggregates over strictly earlier ticks to the output of ``with_time_blocks``.

        ``source`` optionally provides the same rows from a DataFrame that is cheaper to rescan.
        """
        hot_flag = heavy_flag(self.group)
        block_cols = {
            f"_own{name}": F.expr(f"if({hot_flag}, {name}, 0)")
            for name in (BLOCK, SALT)
        }
        source = (df if source is None else source).filter(hot_flag)
        return self._add(
            df.withColumns(block_cols),
            source.withColumns(block_cols),
            [*block_cols],
            f"{TICK} RANGE",
        ).drop(*block_cols)

    def over_smaller_values(self, df: DataFrame, order_col: str) -> DataFrame:
        """Add the aggregates ordered by a column that is unique per group. ``_block`` must follow the same order."""
        return self._add(df, df, [BLOCK], f"{order_col} ROWS")

    def _add(
        self,
        df: DataFrame,
        source: DataFrame,
        block_cols: Sequence[str],
        order_spec: str,
    ) -> DataFrame:
        partition_cols = [*self.group, *block_cols]
        block_totals_df = source.groupBy(*partition_cols).agg(
            *map(F.expr, self._aggregates())
        )
        preceding_blocks = _preceding_window_sql(self.group, f"{block_cols[0]} RANGE")
        offsets_df = block_totals_df.selectExpr(
            *partition_cols,
            *(f"sum({name}) {preceding_blocks} AS _{name}" for name in self.sums),
            *(f"max({name}) {preceding_blocks} AS _{name}" for name in self.maxima),
        )
        within_block_df = df.selectExpr(
            "*", *self._aggregates(_preceding_window_sql(partition_cols, order_spec))
        )
        return within_block_df.join(offsets_df, partition_cols, "left").selectExpr(
            *df.columns,
            *(
                f"coalesce(_{name}, 0) + coalesce({name}, 0) AS {name}"
                for name in self.sums
            ),
            *(f"greatest(_{name}, {name}) AS {name}" for name in self.maxima),
        )

    def _aggregates(self, over_clause: str = "") -> list[str]:
        return [
            *(
                f"sum({expr}) {over_clause} AS {name}"
                for name, expr in self.sums.items()
            ),
            *(
                f"max({expr}) {over_clause} AS {name}"
                for name, expr in self.maxima.items()
            ),
        ]


def _sample_rows(df: DataFrame, sample_size: int) -> list[np.ndarray]:
    """Collect a sample as one array per column. As in Spark's range partitioning, it is bounded for any task count."""
    sample_df = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
    return [column.to_numpy() for column in sample_df.toArrow().columns]


def _preceding_window_sql(keys: Sequence[str], order_spec: str) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_spec} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
