"""Exact chronological train/val/test split without a global sort."""

from __future__ import annotations

from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.literals import double_sql, text_sql
from ordermill.functions.times import DAY, EPOCH, seconds_between_sql
from ordermill.operators.order_statistics import Cell, order_statistics
from ordermill.operators.ranking import value_at_position

TRAIN, VAL, TEST = "train", "val", "test"
IS_TRAIN, IS_VAL, IS_TEST = (f"split = '{name}'" for name in (TRAIN, VAL, TEST))


@dataclass(frozen=True)
class SplitFractions:
    """Fractions of rows, oldest first, used for training and validation. The remainder is the test set."""

    train: float = 0.70
    val: float = 0.15

    def __post_init__(self) -> None:
        if not (self.train > 0 and self.val >= 0 and self.train + self.val <= 1):
            raise ValueError(
                f"train must be positive, val not negative, and their sum at most 1: {self}"
            )

    def borders(self, row_count: int) -> tuple[int, int]:
        """Return the zero-based positions where the val and test splits start, given ``row_count`` rows."""
        return int(row_count * self.train), int(row_count * (self.train + self.val))


DEFAULT_FRACTIONS = SplitFractions()


def with_time_split(
    rows: DataFrame,
    time_col: str,
    key_col: str,
    fractions: SplitFractions = DEFAULT_FRACTIONS,
) -> DataFrame:
    """Add ``split`` by row position, ordered by whole-second ``time_col`` (nulls last), then unique string ``key_col``.

    Only the two boundary rows are looked up. All other rows are labelled by
    comparison with them, so the input is never shuffled. It is scanned
    several times and should be materialised.
    """
    seconds_sql = (
        f"coalesce(double({seconds_between_sql(EPOCH, time_col)}), {double_sql(inf)})"
    )
    seconds_df = rows.selectExpr("'time' AS series", f"{seconds_sql} AS value")
    stats = order_statistics(
        seconds_df, lambda _, size: fractions.borders(size), f"floor(value / {DAY})"
    ).get("time")
    if stats is None:
        return rows.withColumn("split", F.lit(TEST))
    before_val, before_test = (
        _before_boundary_sql(
            rows, time_col, key_col, position, stats.cells.get(position)
        )
        for position in fractions.borders(stats.size)
    )
    split_sql = f"CASE WHEN {before_val} THEN '{TRAIN}' WHEN {before_test} THEN '{VAL}' ELSE '{TEST}' END"
    return rows.withColumn("split", F.expr(split_sql))


def split_sizes(rows: DataFrame) -> dict[str, int]:
    """Return the row count of each split."""
    count_exprs = (
        f"count_if(split = '{name}') AS {name}" for name in (TRAIN, VAL, TEST)
    )
    return rows.selectExpr(*count_exprs).first().asDict()


def _before_boundary_sql(
    rows: DataFrame, time_col: str, key_col: str, position: int, boundary: Cell | None
) -> str:
    """Build a SQL predicate for rows before ``position``, breaking ties at the ``boundary`` time by ``key_col``."""
    if boundary is None:
        return "true"
    if boundary.low == inf:
        is_earlier = f"{time_col} IS NOT NULL"
        is_tied = f"{time_col} IS NULL"
    else:
        boundary_ts = f"({EPOCH} + cast({int(boundary.low)}L AS interval second))"
        is_earlier = f"{time_col} < {boundary_ts}"
        is_tied = f"{time_col} = {boundary_ts}"
    if position == boundary.below:
        return is_earlier
    boundary_key = value_at_position(
        rows.filter(is_tied), key_col, position - boundary.below
    )
    return f"{is_earlier} OR {is_tied} AND {key_col} < {text_sql(boundary_key)}"
