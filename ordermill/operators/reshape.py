"""Reshaping helpers. Unpivoting lets one aggregation cover many columns in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.literals import doubles_sql, string_array_sql


def unpivot_to_series(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to (``series``, ``value``) rows, dropping nulls. ``series`` is the source column name."""
    return _stack(df, columns, keep, "series", "value", "double")


def unpivot_to_segments(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns to (``dimension``, ``segment``) rows, casting values to strings and dropping nulls."""
    return _stack(df, columns, keep, "dimension", "segment", "string")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def constant_per_group(group_col: str, values: Mapping[str, float | None]) -> Column:
    """Look up each row's group in a small map of numeric constants. Unmapped groups get null."""
    return F.expr(
        f"try_element_at(map_from_arrays({string_array_sql(values)}, {doubles_sql(values.values())}), {group_col})"
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def _stack(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    name_col: str,
    value_col: str,
    data_type: str,
) -> DataFrame:
    entries = ", ".join(
        f"struct('{column}' AS {name_col}, cast({column} AS {data_type}) AS {value_col})"
        for column in columns
    )
    return df.selectExpr(*keep, f"inline(array({entries}))").filter(
        f"{value_col} IS NOT NULL"
    )
