"""Bucketing of numeric values into labelled intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.literals import double_sql, text_sql


def bucket_label(value: str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the bucket label for a SQL expression, given ascending bucket edges.

    Buckets are right-closed, ``(lower, upper]``, and the first also includes
    its lower edge. Null and out-of-range values return null.
    """
    if len(labels) < len(edges) - 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) - 1} labels, but there are only {list(labels)}"
        )
    cases = (
        f"WHEN {value} <= {double_sql(upper)} THEN {text_sql(label)}"
        for upper, label in zip(edges[1:], labels)
    )
    return F.expr(
        f"CASE WHEN {value} < {double_sql(edges[0])} THEN string(null) {' '.join(cases)} END"
    )
