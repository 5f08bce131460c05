"""Brute-force, in-memory reference implementations used to verify the library's results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence
from itertools import combinations
from typing import Any

import numpy as np

from ordermill.operators.validation import Field, TextField
from tests.support import Record

WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)


def to_dense(rows: Sequence[Record], n_features: int) -> np.ndarray:
    """Convert the rows of a feature matrix query to a dense array."""
    matrix = np.zeros((len(rows), n_features))
    for index, row in enumerate(rows):
        matrix[index, : len(row["scaled"])] = row["scaled"]
        matrix[index, row["hot_indexes"]] = 1
        if "seller_code" in row:
            matrix[index, -1] = row["seller_code"]
    return matrix


def encode(
    fit_rows: Sequence[Record],
    rows: Sequence[Record],
    numeric: Sequence[str],
    onehot: Sequence[str],
):
    """Standardise and one-hot encode ``rows`` using ``fit_rows`` statistics; return the matrix and feature names."""
    columns = {}
    for name in numeric:
        fit_values = np.array([row[name] or 0.0 for row in fit_rows])
        columns[name] = (
            np.array([row[name] or 0.0 for row in rows]) - fit_values.mean()
        ) / (fit_values.std() or 1.0)
    for name in onehot:
        for level in sorted({row[name] or "__missing__" for row in fit_rows}):
            columns[f"{name}_{level}"] = [
                (row[name] or "__missing__") == level for row in rows
            ]
    return np.column_stack(list(columns.values())), list(columns)


def ridge(features: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit ridge regression by augmented least squares; return the coefficients and intercept."""
    n_features = features.shape[1]
    design = np.block(
        [
            [features, np.ones((len(features), 1))],
            [np.eye(n_features), np.zeros((n_features, 1))],
        ]
    )
    solution = np.linalg.lstsq(design, np.concatenate([target, np.zeros(n_features)]))[
        0
    ]
    return solution[:-1], solution[-1]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_balanced_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit class-balanced multinomial logistic regression by Newton's method; return coefficients and intercepts."""
    classes, class_ids, class_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    n_classes = len(classes)
    weights = (len(labels) / (n_classes * class_counts))[class_ids]
    design = np.column_stack([features, np.ones(len(labels))])
    penalties = np.append(np.full(features.shape[1], penalty), 1e-7)
    beta = np.zeros((n_classes, design.shape[1]))
    for _ in range(25):
        p = softmax(design @ beta.T)
        gradient = (
            (p - np.eye(n_classes)[class_ids]) * weights[:, None]
        ).T @ design + beta * penalties
        hessian_blocks = [
            [
                (design.T * (weights * p[:, a] * ((a == b) - p[:, b]))) @ design
                for b in range(n_classes)
            ]
            for a in range(n_classes)
        ]
        step = np.linalg.solve(
            np.block(hessian_blocks) + np.diag(np.tile(penalties, n_classes)),
            gradient.ravel(),
        )
        beta -= step.reshape(beta.shape) / max(1.0, np.abs(step).max())
        if np.abs(gradient).max() < 1e-7:
            return beta[:, :-1], beta[:, -1]
    raise AssertionError("Newton's method did not converge")


def variance_inflation_factors(
    matrix: np.ndarray, centered: bool = False
) -> list[float]:
    """Compute each column's VIF by regressing it on the other columns."""
    matrix = matrix - matrix.mean(axis=0) if centered else matrix
    matrix = matrix / np.linalg.norm(matrix, axis=0)
    factors = []
    for index, column in enumerate(matrix.T):
        predictors = np.delete(matrix, index, axis=1)
        residual_ss = float(
            np.sum((column - predictors @ np.linalg.lstsq(predictors, column)[0]) ** 2)
        )
        factors.append(1 / residual_ss if residual_ss > 1e-9 else math.inf)
    return factors


def shapley_values(
    value_fn: Callable[[frozenset[int]], float], n_players: int
) -> list[float]:
    """Compute exact Shapley values by enumerating all coalitions."""
    return [
        sum(
            (value_fn(frozenset(coalition) | {player}) - value_fn(frozenset(coalition)))
            / math.comb(n_players - 1, size)
            for size in range(n_players)
            for coalition in combinations(set(range(n_players)) - {player}, size)
        )
        / n_players
        for player in range(n_players)
    ]


def macro_f1(y_true: Sequence[int], y_pred: Sequence[int]) -> float:
    y_true, y_pred = np.array(y_true), np.array(y_pred)
    scores = [
        2
        * np.sum((y_true == c) & (y_pred == c))
        / (np.sum(y_true == c) + np.sum(y_pred == c))
        for c in {*y_true, *y_pred}
    ]
    return float(np.mean(scores))


def validate_request(
    body: str | None, fields: Sequence[Field]
) -> tuple[list[str], Record]:
    """Validate a request body using Python's JSON parser; return the invalid field names and parsed values."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        payload = json.loads(
            body or "", parse_constant=reject_constant, parse_int=float
        )
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return ["body"], {field.name: None for field in fields}
    values = {
        field.name: _read_field(payload.get(field.name), field) for field in fields
    }
    errors = [
        f.name
        for f in fields
        if values[f.name] is None and (f.required or payload.get(f.name) is not None)
    ]
    return sorted(errors), values


def _read_field(value: Any, field: Field) -> Any:
    if isinstance(field, TextField):
        if isinstance(value, str) and field.cleaned:
            value = value.strip(WHITE_SPACE) or "__missing__"
        return (
            value if isinstance(value, str) and len(value) <= field.max_length else None
        )
    if isinstance(value, str) and re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
    ):
        value = float(value)
    if not isinstance(value, float | bool) or not field.low <= value <= field.high:
        return None
    return (
        (int(value) if value == int(value) else None) if field.whole else float(value)
    )
