"""Ridge regression from cross products (the Gram matrix).

Cross products are additive over rows, so one aggregation serves any number of
targets and time periods, whereas fitting each model separately would rescan the
data every time. The matrix stays sparse, and the normal equations are solved by
conjugate gradients, so a model may have any number of one-hot levels.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.literals import integers_sql
from ordermill.ml.encoder import SLOTS, VALUES, FeatureEncoder
from ordermill.ml.linear import L2_PENALTY, LinearModel
from ordermill.sources.scratch import stage

# Above this limit, cross products are staged as a table instead of collected, and each solver iteration scans it.
MAX_COLLECTED_SUMS = 5_000_000
_NEGLIGIBLE_VARIANCE = 1e-12
_RELATIVE_RESIDUAL = 1e-15


@dataclass(frozen=True)
class CrossProducts:
    """The Gram matrix of the slots, a constant 1 and the targets, in that order.

    Each of the ``parts`` holds ``(row, column, total)`` entries for one triangle of the symmetric matrix.
    """

    encoder: FeatureEncoder
    targets: tuple[str, ...]
    parts: tuple[pa.Table | DataFrame, ...]

    def __add__(self, other: CrossProducts) -> CrossProducts:
        return replace(self, parts=self.parts + other.parts)

    @cached_property
    def size(self) -> int:
        """The number of rows aggregated."""
        return round(self._column(self.encoder.width)[self.encoder.width])

    def ridge(self, target: str, restandardise: bool = False) -> LinearModel:
        """Fit a ridge regression, minimising the sum of squared errors plus the L2 penalty. The intercept is not penalised.

        With ``restandardise`` the model predicts as if the encoder had been fitted
        on only these rows: dividing a slot by its standard deviation is equivalent to
        multiplying its penalty by its variance, and an unobserved level gets coefficient 0.
        """
        n_features, dim = self.encoder.width, self._order
        target_index = n_features + 1 + self.targets.index(target)
        means = self._column(n_features) / self.size
        sum_sq = self._summed(
            lambda rows, columns, totals: np.bincount(
                rows, totals * (rows == columns), dim
            )
        )
        centred_sum_sq = np.maximum(sum_sq - self.size * means**2, 0)
        penalties = np.full(n_features, L2_PENALTY)
        if restandardise:
            numeric = slice(len(self.encoder.scales))
            has_variance = (
                centred_sum_sq[numeric] > _NEGLIGIBLE_VARIANCE * sum_sq[numeric]
            )
            penalties[numeric] *= np.where(
                has_variance, centred_sum_sq[numeric] / self.size, 1.0
            )

        def multiply_penalised_scatter(vector: np.ndarray) -> np.ndarray:
            padded = np.pad(vector, (0, dim - n_features))
            return (self._times(padded) - self.size * means * (means @ padded))[
                :n_features
            ] + penalties * vector

        rhs = (self._column(target_index) - self.size * means * means[target_index])[
            :n_features
        ]
        coefficients = _conjugate_gradients(
            multiply_penalised_scatter, rhs, centred_sum_sq[:n_features] + penalties
        )
        intercept = means[target_index] - means[:n_features] @ coefficients
        return LinearModel(
            self.encoder, coefficients[np.newaxis], np.array([intercept])
        )

    @property
    def _order(self) -> int:
        return self.encoder.width + 1 + len(self.targets)

    def _column(self, index: int) -> np.ndarray:
        return self._times(np.arange(self._order) == index)

    def _times(self, vector: np.ndarray) -> np.ndarray:
        def multiply_part(
            rows: np.ndarray, columns: np.ndarray, totals: np.ndarray
        ) -> np.ndarray:
            transpose_product = np.bincount(
                columns, totals * vector[rows] * (rows != columns), len(vector)
            )
            return (
                np.bincount(rows, totals * vector[columns], len(vector))
                + transpose_product
            )

        return self._summed(multiply_part)

    def _summed(self, map_fn: Callable[..., np.ndarray]) -> np.ndarray:
        """Sum the vectors returned by ``map_fn(rows, columns, totals)`` over all parts, local or distributed."""

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vector = np.atleast_1d(
                sum((map_fn(*map(np.asarray, batch.columns)) for batch in batches), 0.0)
            )
            yield pa.record_batch(
                {"place": np.flatnonzero(vector), "value": vector[vector != 0]}
            )

        total = np.zeros(self._order)
        for part in self.parts:
            if isinstance(part, DataFrame):
                sums = (
                    part.mapInArrow(sum_partition, "place long, value double")
                    .groupBy("place")
                    .sum("value")
                    .toArrow()
                )
                total[sums[0].to_numpy()] += sums[1].to_numpy()
            else:
                total += map_fn(*(column.to_numpy() for column in part.columns))
        return total


def compute_cross_products(
    encoded: DataFrame,
    encoder: FeatureEncoder,
    targets: Mapping[str, Column],
    period_cols: Sequence[str] = (),
) -> dict[tuple, CrossProducts]:
    """Compute cross products grouped by ``period_cols``, using only each row's active slots."""
    sums_df = _aggregate_products(encoded, encoder, targets, period_cols)
    collected = sums_df.limit(MAX_COLLECTED_SUMS + 1).toArrow()
    if len(collected) <= MAX_COLLECTED_SUMS:
        indices_by_period = defaultdict(list)
        for index, *key in zip(
            range(len(collected)),
            *(collected[name].to_pylist() for name in period_cols),
        ):
            indices_by_period[tuple(key)].append(index)
        parts = {
            key: collected.drop_columns(period_cols).take(indices)
            for key, indices in indices_by_period.items()
        }
    else:
        staged_df = stage(sums_df)
        parts = {}
        for key in staged_df.select(*period_cols).distinct().collect():
            period_df = (
                staged_df.filter(F.struct(*period_cols) == F.struct(*map(F.lit, key)))
                if period_cols
                else staged_df
            )
            parts[tuple(key)] = period_df.drop(*period_cols)
    return {
        key: CrossProducts(encoder, tuple(targets), (part,))
        for key, part in parts.items()
    }


def fit_ridges(
    encoded: DataFrame, encoder: FeatureEncoder, targets: Mapping[str, Column]
) -> dict[str, LinearModel]:
    """Fit one ridge regression per target, reusing the same cross products of the encoded training data."""
    cross_products = compute_cross_products(encoded, encoder, targets)
    if not cross_products:
        raise ValueError("there are no train rows to fit a model on")
    return {name: cross_products[()].ridge(name) for name in targets}


def _aggregate_products(
    encoded: DataFrame,
    encoder: FeatureEncoder,
    targets: Mapping[str, Column],
    period_cols: Sequence[str],
) -> DataFrame:
    """Sum the pairwise products per period.

    Products with dense slots (active in every row) are aggregated as columns; only one-hot pairs are exploded
    to a row each.
    """
    extra_slots = range(encoder.width, encoder.width + 1 + len(targets))
    augmented_df = encoded.select(
        *period_cols,
        F.expr(f"concat({SLOTS}, {integers_sql(extra_slots)}) AS slots"),
        F.concat(VALUES, F.array(F.lit(1.0), *targets.values())).alias("values"),
    )
    one_hot_indices = range(
        len(encoder.scales), len(encoder.scales) + len(encoder.levels)
    )
    dense_indices = [
        index
        for index in range(len(encoder.columns) + len(extra_slots))
        if index not in one_hot_indices
    ]
    dense_slots = integers_sql(
        [
            *range(one_hot_indices.start),
            *range(encoder.width - len(encoder.codes), extra_slots.stop),
        ]
    )
    products = ", ".join(f"sum(value * values[{index}])" for index in dense_indices)
    dense_products_df = (
        augmented_df.selectExpr(
            "*", "inline(arrays_zip(slots, values)) AS (row, value)"
        )
        .groupBy(*period_cols, "row")
        .agg(F.expr(f"array({products}) AS totals"))
        .selectExpr(
            *period_cols,
            "row",
            f"inline(arrays_zip({dense_slots}, totals)) AS (column, total)",
        )
        .filter(f"row <= column OR NOT array_contains({dense_slots}, row)")
    )
    if not one_hot_indices:
        return dense_products_df
    first, second = map(
        integers_sql, zip(*combinations_with_replacement(one_hot_indices, 2))
    )
    one_hot_products_df = (
        augmented_df.selectExpr("*", f"inline(arrays_zip({first}, {second})) AS (i, j)")
        .groupBy(*period_cols, F.expr("slots[i]"), F.expr("slots[j]"))
        .agg(F.expr("sum(values[i] * values[j])"))
    )
    return dense_products_df.union(one_hot_products_df)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system to double precision, using a Jacobi (diagonal) preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > _RELATIVE_RESIDUAL**2 * initial_error:
        product = matvec(direction)
        step = error / (direction @ product)
        solution += step * direction
        residual -= step * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
