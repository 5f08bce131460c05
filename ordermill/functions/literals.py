"""SQL literals for fitted values. Arrays are sent to the JVM in a single call instead of one per element."""

from __future__ import annotations

from collections.abc import Iterable
from math import isfinite


def double_sql(value: float | None) -> str:
    """Build a SQL double literal with no loss of precision."""
    if value is None:
        return "double(null)"
    return f"{float(value)!r}D" if isfinite(value) else f"double('{float(value)}')"


def text_sql(value: str) -> str:
    """Build a hex-encoded SQL string literal, so quotes, escapes and ``${variable}`` are never interpreted."""
    return f"string(X'{value.encode().hex()}')"


def doubles_sql(values: Iterable[float]) -> str:
    """Build a SQL array literal of doubles."""
    return _array_sql(map(double_sql, values), "double")


def integers_sql(values: Iterable[int]) -> str:
    """Build a SQL array literal of 32-bit integers."""
    return _array_sql((f"{value:d}" for value in values), "int")


def string_array_sql(values: Iterable[str]) -> str:
    """Build a SQL array literal of strings."""
    return _array_sql(map(text_sql, values), "string")


def _array_sql(elements: Iterable[str], element_type: str) -> str:
    return f"cast(array({', '.join(elements)}) AS array<{element_type}>)"
