"""Global row numbers and ranks, computed in parallel using range partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.running import BLOCK, RunningAggregates
from ordermill.sources.scratch import checkpoint

# Positions up to this limit use a top-k scan; larger positions require numbering all rows.
MAX_TOP_K = 10_000

# monotonically_increasing_id() stores the row index within the partition in its lower 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def with_position(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row number following a total order, and return the DataFrame and its row count.

    Rows are range-partitioned, sorted and checkpointed. Only one count per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.selectExpr(
            "*",
            f"spark_partition_id() AS {BLOCK}",
            f"{_ROW_IN_PARTITION} AS {output_col}",
        )
    )
    partition_sizes = dict(indexed_df.groupBy(BLOCK).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset = f"array({', '.join(f'{offset}L' for offset in offsets)})[{BLOCK}]"
    return (
        indexed_df.withColumn(output_col, F.expr(f"{offset} + {output_col}")).drop(
            BLOCK
        ),
        offsets[-1],
    )


def value_at_position(df: DataFrame, column: str, position: int) -> Any:
    """Return the value at a zero-based position in a unique column, sorted ascending."""
    values = df.select(column)
    if position <= MAX_TOP_K:
        return values.orderBy(column).offset(position).first()[column]
    indexed_df, _ = with_position(values, [F.col(column)], "_position")
    return indexed_df.filter(F.col("_position") == position).first()[column]


def with_counts_below(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_below``, the cumulative sum of each weight over strictly smaller values in the row's group.

    ``counts`` must have one row per group and distinct value. Frequent values are
    then already aggregated, so the range partitions are balanced.
    """
    partitioned_df = checkpoint(
        counts.repartitionByRange(*group_cols, value_col).withColumn(
            BLOCK, F.spark_partition_id()
        )
    )
    return RunningAggregates(
        group_cols, {f"{weight}_below": weight for weight in weight_cols}
    ).over_smaller_values(partitioned_df, value_col)


def mean_ranks(values: Sequence[float]) -> list[float]:
    """Rank a short list in descending order, starting at 1. Ties get their mean rank."""
    return [
        sum(other > value for other in values) + (values.count(value) + 1) / 2
        for value in values
    ]
