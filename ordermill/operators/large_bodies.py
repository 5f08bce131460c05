"""Prune the rare request bodies that exceed the depth or length limits of Spark's JSON parser."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Conservative check for the parser's limits: 1000 nesting levels, 1000-digit numbers and 50,000-character keys.
_MAY_EXCEED_PARSER_LIMITS = r"""octet_length(body) > 990 AND (
    octet_length(body) > 49000 OR regexp_count(body, r'[\[{]') > 990 OR body RLIKE r'\d{300}')"""
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shrink_oversized_body(keys: Sequence[str]) -> Column:
    """Return the ``body`` column with oversized bodies pruned to ``keys``. Only those bodies are sent to Python."""

    @F.arrow_udf("string")
    def prune_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [body and _prune_json_body(body, keys) for body in bodies.to_pylist()],
            pa.string(),
        )

    return F.coalesce(
        prune_bodies(
            F.when(F.expr(_MAY_EXCEED_PARSER_LIMITS), F.make_valid_utf8("body"))
        ),
        "body",
    )


def _prune_json_body(body: str, keys: Sequence[str]) -> str:
    """Keep only ``keys``, with nested values emptied and numbers as doubles. Return "" if not a valid JSON object."""
    # Validate and empty nested values iteratively, innermost first, so deep nesting cannot overflow the call stack.
    stack: list[list[str]] = [[]]
    try:
        for token in _TOKEN.findall(body):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                _parse("".join(stack.pop()))
                stack[-1].append("[]")
        request = (
            _parse("".join(token for level in stack for token in level))
            if len(stack) == 2
            else None
        )
    except ValueError:
        return ""
    if not isinstance(request, dict):
        return ""
    values = {key: json.dumps(request[key]) for key in keys if key in request}
    return (
        "{"
        + ",".join(
            f'"{key}":{re.sub("Infinity$", "1e999", value)}'
            for key, value in values.items()
        )
        + "}"
    )


def _parse(text: str) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_int=float, parse_constant=reject_constant)
