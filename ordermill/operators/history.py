"""Leakage-safe history features: means of earlier outcomes per key, such as a seller's past review scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.literals import double_sql
from ordermill.functions.numbers import to_cents_sql
from ordermill.functions.times import epoch_second_sql
from ordermill.operators.running import (
    MIN_TICK_SENTINEL,
    BLOCK,
    SALT,
    TICK,
    RunningAggregates,
    heavy_flag,
    with_time_blocks,
)
from ordermill.operators.time_split import IS_TRAIN, IS_VAL
from ordermill.session import run_concurrently

PoolMeans = dict[str, float | None]


@dataclass(frozen=True)
class HistorySpec:
    """History features to compute per ``key``: the count column's name and the outcome SQL for each mean column.

    Outcomes are flags or amounts with at most two decimal places. They are summed
    as integers, so identical histories produce bit-identical means.
    """

    key: str
    count: str
    means: Mapping[str, str]


@dataclass(frozen=True)
class HistoryPool:
    """SQL predicates for the rows that contribute outcomes (``members``) and the rows that may use them (``readers``)."""

    members: str
    readers: str = "true"


# Each row uses the first pool whose readers predicate it matches, so validation outcomes are held out until testing.
POOLS_BY_SPLIT = (
    HistoryPool(IS_TRAIN, readers=f"{IS_TRAIN} OR {IS_VAL}"),
    HistoryPool(f"{IS_TRAIN} OR {IS_VAL}"),
)
TRAIN_POOL = (HistoryPool(IS_TRAIN),)


def pool_means(
    df: DataFrame,
    specs: Sequence[HistorySpec],
    pools: Sequence[HistoryPool],
    usable: str,
) -> list[PoolMeans]:
    """Return each pool's outcome means over its usable members. The means are None for an empty pool."""
    outcomes = {name: outcome for spec in specs for name, outcome in spec.means.items()}

    def means_sql(pool: HistoryPool) -> str:
        denominator = f"100 * count_if({pool.members})"
        fields = (
            f"try_divide(sum({_outcome_increment_sql(pool.members, sql)}), {denominator}) AS {name}"
            for name, sql in outcomes.items()
        )
        return f"struct({', '.join(fields)})"

    return [
        means.asDict()
        for means in df.filter(usable).selectExpr(*map(means_sql, pools)).first()
    ]


def with_history(
    df: DataFrame,
    time_col: str,
    id_cols: Sequence[str],
    specs: Sequence[HistorySpec],
    pools: Sequence[HistoryPool],
    usable: str = "true",
    fill_missing: bool = True,
    first_pool_prefix: str | None = None,
) -> DataFrame:
    """Add the historical count and mean columns defined by each spec.

    A row's history consists of the members of its pool with the same key and a strictly
    earlier timestamp. Member timestamps must be whole seconds. Rows that are not ``usable``
    neither have nor contribute history. Without history, means fall back to the pool means
    if ``fill_missing`` is set, and are null otherwise. ``id_cols`` uniquely identify a
    row. ``df`` is read several times and should be materialised. If ``first_pool_prefix``
    is set, every row also gets the first pool's features under that prefix.
    """
    tick = f"coalesce(if({usable}, {epoch_second_sql(time_col)}, null), {MIN_TICK_SENTINEL}) AS {TICK}"
    key_groups = [[spec.key] for spec in specs]
    blocks, fallbacks = run_concurrently(
        df.sparkSession,
        lambda: with_time_blocks(df.selectExpr("*", tick), id_cols, key_groups),
        lambda: (
            pool_means(df, specs, pools, usable)
            if fill_missing
            else [{} for _ in pools]
        ),
    )
    result = blocks
    for spec in specs:
        increments = _pool_increments_sql(spec, pools, f"{TICK} > {MIN_TICK_SENTINEL}")
        features = _history_feature_columns(spec, pools, fallbacks)
        if first_pool_prefix:
            first_pool_features = _history_feature_columns(
                spec, [HistoryPool(pools[0].members)], fallbacks
            )
            features.update(
                {
                    first_pool_prefix + name: feature
                    for name, feature in first_pool_features.items()
                }
            )
        totals = RunningAggregates([spec.key], increments).over_earlier_ticks(
            result, source=blocks
        )
        result = totals.withColumns(features).drop(*increments)
    return result.drop(TICK, BLOCK, SALT, *map(heavy_flag, key_groups))


def with_point_in_time_history(
    df: DataFrame,
    as_of_col: str,
    known_at_col: str,
    id_cols: Sequence[str],
    specs: Sequence[HistorySpec],
    usable: str,
    pools: Sequence[HistoryPool] = POOLS_BY_SPLIT,
) -> DataFrame:
    """Add each spec's count and mean columns using only outcomes known before the row's ``as_of_col`` time.

    A row sees the ``usable`` members of its pool whose ``known_at_col`` is strictly earlier, excluding
    itself. If none share its key, or the row is not usable, its count is 0 and its means fall back to the
    means over all visible rows, or null if there are none. ``df`` should be materialised.
    """
    outcomes = {name: sql for spec in specs for name, sql in spec.means.items()}
    global_spec = HistorySpec(
        "_everyone", "_known", {f"_all_{name}": sql for name, sql in outcomes.items()}
    )
    # Emit two events per row: a lookup at its as-of time and an update when its outcome becomes known.
    events = df.selectExpr(
        "*", f"0 AS {global_spec.key}", "explode(array(true, false)) AS _asks"
    )
    tick = F.expr(
        f"coalesce({epoch_second_sql(f'if(_asks, {as_of_col}, {known_at_col})')}, {MIN_TICK_SENTINEL})"
    )
    events = events.filter(
        f"_asks OR ({usable}) AND {known_at_col} IS NOT NULL"
    ).withColumn(TICK, tick)
    result = blocks = with_time_blocks(
        events, id_cols, [[spec.key] for spec in (*specs, global_spec)]
    )
    for spec in (*specs, global_spec):
        totals = RunningAggregates(
            [spec.key], _pool_increments_sql(spec, pools, "NOT _asks")
        ).over_earlier_ticks(result, blocks)
        own_increments = _pool_increments_sql(
            spec, pools, f"({usable}) AND {known_at_col} < {as_of_col}"
        )
        is_eligible = "true" if spec is global_spec else usable
        leave_one_out_totals = {
            name: F.expr(f"if({is_eligible}, {name} - {increment}, 0)")
            for name, increment in own_increments.items()
        }
        result = (
            totals.withColumns(leave_one_out_totals)
            .withColumns(_history_feature_columns(spec, pools, [{} for _ in pools]))
            .drop(*own_increments)
        )
    filled_df = result.filter("_asks").withColumns(
        {name: F.coalesce(name, f"_all_{name}") for name in outcomes}
    )
    return filled_df.select(
        *df.columns, *(name for spec in specs for name in (spec.count, *spec.means))
    )


def _pool_increments_sql(
    spec: HistorySpec, pools: Sequence[HistoryPool], condition: str
) -> dict[str, str]:
    """Build SQL for the amount that a row matching ``condition`` adds to each running total of each pool."""
    increments = {}
    for index, pool in enumerate(pools):
        is_included = f"({pool.members}) AND {condition} AND {spec.key} IS NOT NULL"
        increments[_total_column_name(index, spec.count)] = f"if({is_included}, 1L, 0L)"
        increments.update(
            {
                _total_column_name(index, name): _outcome_increment_sql(
                    is_included, sql
                )
                for name, sql in spec.means.items()
            }
        )
    return increments


def _history_feature_columns(
    spec: HistorySpec, pools: Sequence[HistoryPool], fallbacks: Sequence[PoolMeans]
) -> dict[str, Column]:
    """Build the count and mean columns from the running totals of the pool that each row uses."""

    def pool_case_sql(branches: Sequence[str]) -> str:
        return (
            "CASE "
            + " ".join(
                f"WHEN {pool.readers} THEN {sql}" for pool, sql in zip(pools, branches)
            )
            + " END"
        )

    def total_sql(name: str) -> str:
        return pool_case_sql(
            [_total_column_name(index, name) for index in range(len(pools))]
        )

    features = {spec.count: f"coalesce({total_sql(spec.count)}, 0)"}
    for name in spec.means:
        fallback = pool_case_sql([double_sql(means.get(name)) for means in fallbacks])
        features[name] = (
            f"coalesce(try_divide({total_sql(name)}, 100 * {total_sql(spec.count)}), {fallback})"
        )
    return {name: F.expr(sql) for name, sql in features.items()}


def _outcome_increment_sql(condition: str, outcome: str) -> str:
    return f"if({condition}, {to_cents_sql(outcome)}, 0L)"


def _total_column_name(pool_index: int, name: str) -> str:
    return f"_pool{pool_index}_{name}"
