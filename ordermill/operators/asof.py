"""A backward as-of join by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ordermill.functions.times import epoch_second_sql
from ordermill.operators.running import (
    MIN_TICK_SENTINEL,
    TICK,
    RunningAggregates,
    with_time_blocks,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    id_col: str,
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its time, at one-second precision.

    The right row is returned in the ``match`` struct, which is null if there is no match.
    Null keys and timestamps never match. Both sides must have ``id_col``; ties within
    a second go to the right row with the highest ID. ``running_sums`` maps output columns
    to SQL expressions summed over the right rows up to and including the match. Both
    sides are read several times and should be materialised.
    """
    running_sums = running_sums or {}
    match_fields = ", ".join(
        [
            time_col,
            id_col,
            *(
                name
                for name in right.columns
                if name not in (*join_keys, time_col, id_col)
            ),
        ]
    )
    epoch_seconds = epoch_second_sql(time_col)
    # Use two ticks per second so that left rows sort strictly after right rows in the same second.
    right_events = right.dropna(subset=[*join_keys, time_col]).selectExpr(
        *join_keys,
        id_col,
        f"2 * {epoch_seconds} AS {TICK}",
        f"struct({match_fields}) AS _offer",
        *(f"{sql} AS _own_{name}" for name, sql in running_sums.items()),
    )
    left_events = left.selectExpr(
        "*", f"coalesce(2 * {epoch_seconds} + 1, {MIN_TICK_SENTINEL}) AS {TICK}"
    )
    timeline = with_time_blocks(
        left_events.unionByName(right_events, allowMissingColumns=True),
        [id_col],
        [join_keys],
    )
    running_aggs = RunningAggregates(
        join_keys,
        sums={name: f"_own_{name}" for name in running_sums},
        maxima={"match": "_offer"},
    )
    return (
        running_aggs.over_earlier_ticks(timeline)
        .filter("_offer IS NULL")
        .selectExpr(*left.columns, "match", *running_sums)
    )
