"""Exact quantiles without sorting or shuffling the data.

The first pass builds a coarse histogram. Each later pass subdivides only the cells
containing a requested rank, until each of those holds a single distinct value.
Only per-cell aggregates are shuffled, so frequent values add no cost. Two passes are
enough for amounts and times; each additional pass adds about four digits of precision.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from math import ceil, floor
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.literals import double_sql, text_sql
from ordermill.sources.small_tables import collect_bounded

CELLS_PER_PASS = 2**18
MAX_COARSE_CELLS = 2**22
# The relative rank error is about 1 / SKETCH_ACCURACY. Each task emits a sketch of roughly this size.
SKETCH_ACCURACY = 4000

# Log-scale cells about 1.6% wide cover all doubles, which avoids an extra pass to find the value range.
_LOG_SCALE_CELL = "signum(value) * floor(64 * log1p(abs(value)))"


@dataclass(frozen=True)
class Cell:
    """A histogram cell with ``count`` values from ``low`` to ``high``, preceded by ``below`` smaller values."""

    low: float
    high: float
    below: int
    count: int


@dataclass(frozen=True)
class RankedSeries:
    """The size of a series and the single-valued cell containing each requested zero-based rank."""

    size: int
    cells: dict[int, Cell]


def order_statistics(
    values: DataFrame,
    get_ranks: Callable[[str, int], Iterable[int]],
    coarse_cell_sql: str = _LOG_SCALE_CELL,
) -> dict[str, RankedSeries]:
    """Find the values at ``get_ranks(series, size)`` for each of a small number of series.

    ``values`` has the columns ``series`` and ``value`` and is read several times, so it
    should be materialised. Nulls, NaNs and ranks beyond the end of a series are
    skipped. ``coarse_cell_sql`` must be monotonically non-decreasing in ``value``.
    """
    values = values.filter("value IS NOT NULL AND NOT isnan(value)")
    results = {}
    for series, cells in _count_cells(values, "series", coarse_cell_sql).items():
        size = cells[-1].below + cells[-1].count
        results[series] = RankedSeries(
            size,
            {
                rank: _find_cell_by_rank(cells, rank)
                for rank in get_ranks(series, size)
                if rank < size
            },
        )
    while unresolved := {
        (s, cell)
        for s, ranked in results.items()
        for cell in ranked.cells.values()
        if cell.low < cell.high
    }:
        subcells = _subdivide_cells(values, list(unresolved))
        for series, ranked in results.items():
            for rank, cell in ranked.cells.items():
                ranked.cells[rank] = _find_cell_by_rank(
                    subcells.get((series, cell), [cell]), rank
                )
    return results


def quantiles(
    values: DataFrame, probabilities: Sequence[float] | Mapping[str, Sequence[float]]
) -> dict[str, list[float]]:
    """Compute exact quantiles of each non-empty series, interpolating linearly at position q * (size - 1).

    ``probabilities`` is either a sequence shared by all series or a mapping keyed by series.
    """

    def get_positions(series: str, size: int) -> list[Fraction]:
        series_probabilities = (
            probabilities[series]
            if isinstance(probabilities, Mapping)
            else probabilities
        )
        return [Fraction(str(q)) * (size - 1) for q in series_probabilities]

    def get_adjacent_ranks(series: str, size: int) -> list[int]:
        return [
            rank
            for position in get_positions(series, size)
            for rank in (floor(position), ceil(position))
        ]

    return {
        series: [
            _interpolate(ranked, position)
            for position in get_positions(series, ranked.size)
        ]
        for series, ranked in order_statistics(values, get_adjacent_ranks).items()
    }


def column_quantiles(
    rows: DataFrame, value: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute exact quantiles of a SQL expression. Every quantile is None if there are no values."""
    results = quantiles(
        rows.selectExpr("'all' AS series", f"cast({value} AS double) AS value"),
        probabilities,
    )
    return results.get("all", [None] * len(probabilities))


def estimated_quantiles(value: Column | str, probabilities: Sequence[float]) -> Column:
    """Aggregate to an array of approximate quantiles using a mergeable sketch. Use for a single pass or many groups."""
    return F.percentile_approx(value, list(probabilities), SKETCH_ACCURACY)


def _interpolate(ranked: RankedSeries, position: Fraction) -> float:
    lower = ranked.cells[floor(position)].low
    upper = ranked.cells[ceil(position)].low
    return lower if lower == upper else lower + (upper - lower) * float(position % 1)


def _find_cell_by_rank(cells: Sequence[Cell], rank: int) -> Cell:
    return cells[bisect_right(cells, rank, key=lambda cell: cell.below) - 1]


def _subdivide_cells(
    values: DataFrame, parent_cells: Sequence[tuple[str, Cell]]
) -> dict[tuple[str, Cell], list[Cell]]:
    """Split all parent cells into equal-width subcells in a single pass."""
    subcells_per_parent = max(2, CELLS_PER_PASS // len(parent_cells))
    parents_sql = ", ".join(
        f"struct({index} AS parent, {text_sql(series)} AS of_series,"
        f" {double_sql(cell.low)} AS low, {double_sql(cell.high)} AS high)"
        for index, (series, cell) in enumerate(parent_cells)
    )
    candidates_df = values.selectExpr(
        "series", "value", f"inline(array({parents_sql}))"
    )
    matched_df = candidates_df.filter(
        "value >= low AND value <= high AND series = of_series"
    )
    subcells = _count_cells(
        matched_df,
        "parent",
        f"floor((value - low) / (high - low) * {subcells_per_parent})",
    )
    return {
        (series, cell): [
            replace(subcell, below=cell.below + subcell.below)
            for subcell in subcells[index]
        ]
        for index, (series, cell) in enumerate(parent_cells)
    }


def _count_cells(values: DataFrame, group_col: str, cell: str) -> dict[Any, list[Cell]]:
    """Return each group's non-empty histogram cells in ascending order."""
    counts = values.groupBy(group_col, F.expr(cell)).agg(
        *map(F.expr, ("min(value)", "max(value)", "count(*)"))
    )
    cells: dict[Any, list[Cell]] = defaultdict(list)
    cumulative_counts: dict[Any, int] = defaultdict(int)
    for key, _, low, high, count in sorted(
        collect_bounded(counts, MAX_COARSE_CELLS, "histogram cells")
    ):
        cells[key].append(Cell(low, high, cumulative_counts[key], count))
        cumulative_counts[key] += count
    return cells
