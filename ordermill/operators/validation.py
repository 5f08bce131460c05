"""Parse JSON request bodies and validate them against field rules. Only oversized bodies leave the JVM.

Spark's parser reads any value as a string without reporting its original type,
and it ignores trailing content after the first complete value. To handle both,
every JSON string in a body, key or value, is first prefixed with an underscore.
This distinguishes strings from other types and prevents a body from spoofing the
unprefixed sentinel element that is appended to detect trailing content.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.literals import double_sql
from ordermill.operators.large_bodies import shrink_oversized_body

MISSING = "__missing__"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_JSON_STRING = r'"((?:[^"\\]++|\\.?)*+"?)'
_JSON_NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
_OUTER_WHITE_SPACE = r"(?U)\A\s+|(?<!\s)\s++\z"

# SQL expressions that parse one field's raw ``text`` (strings are prefixed), returning null on failure.
_READ_NUMBER = rf"""CASE
    WHEN text RLIKE r'\A_?{_JSON_NUMBER}\z' THEN double(trim(LEADING '_' FROM text))
    WHEN text = 'true' THEN 1D
    WHEN text = 'false' THEN 0D
END"""
_STRIPPED = f"coalesce(nullif(regexp_replace(substr(text, 2), r'{_OUTER_WHITE_SPACE}', ''), ''), '{MISSING}')"
_READ_TEXT = f"if(startswith(text, '_'), struct(substr(text, 2) AS as_sent, {_STRIPPED} AS cleaned), null)"


@dataclass(frozen=True)
class NumberField:
    """A finite numeric field with inclusive bounds. Accepts a JSON number, a numeric string or a boolean."""

    name: str
    low: float = -sys.float_info.max
    high: float = sys.float_info.max
    whole: bool = False
    required: bool = True

    def accept(self, value: str) -> str:
        """Build SQL that returns the value in its output type if it is valid, otherwise null."""
        in_range = f"{value} BETWEEN {double_sql(self.low)} AND {double_sql(self.high)}"
        if self.whole:
            return f"if({in_range} AND {value} = rint({value}), try_cast({value} AS int), null)"
        return f"if({in_range}, {value}, null)"


@dataclass(frozen=True)
class TextField:
    """A string field with a maximum length. If ``cleaned``, it is trimmed first and blanks become '__missing__'."""

    name: str
    max_length: int
    cleaned: bool = True
    required: bool = True

    def accept(self, value: str) -> str:
        """Build SQL that returns the value if it is valid, otherwise null."""
        text = f"{value}.cleaned" if self.cleaned else f"{value}.as_sent"
        return f"if(length({text}) <= {self.max_length}, {text}, null)"


Field = NumberField | TextField


def validate_requests(requests_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate ``body`` in a batch or streaming DataFrame, adding a typed column per field, ``faults`` and ``valid``.

    ``faults`` is ['body'] unless the body is exactly one well-formed JSON object.
    Otherwise it is the sorted list of fields that are required but missing,
    unparseable or out of bounds; those fields are null. Only top-level keys
    are read, and duplicate keys resolve to the last value.
    """
    input_cols = requests_df.columns
    typed_df = _with_field_values(
        _evaluate_once(requests_df, input_cols, [_parse(fields)]), fields
    )
    checks_sql = ", ".join(
        f"if({field.name} IS NULL AND ({field.required} OR sent._{field.name} IS NOT NULL), '{field.name}', null)"
        for field in sorted(fields, key=lambda field: field.name)
    )
    faults_col = F.expr(
        f"if(well_formed, array_compact(array({checks_sql})), array('body')) AS faults"
    )
    validated_df = _evaluate_once(
        typed_df, input_cols, [*(F.col(field.name) for field in fields), faults_col]
    )
    return validated_df.withColumn("valid", F.expr("size(faults) = 0"))


def _with_field_values(parsed_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``well_formed``, the raw values in ``sent``, and each field's typed value (null if invalid)."""
    number_fields = [field for field in fields if isinstance(field, NumberField)]
    text_fields = [field for field in fields if isinstance(field, TextField)]
    extracted_df = parsed_df.withColumn(
        "sent", F.expr("get(json.items, 0)")
    ).selectExpr(
        "*",
        "sent IS NOT NULL AND json.broken IS NULL AND get(json.items, 1).ended IS NOT NULL AS well_formed",
        f"{_read_fields_sql(number_fields, _READ_NUMBER)} AS numbers",
        f"{_read_fields_sql(text_fields, _READ_TEXT)} AS strings",
    )
    exprs = {
        field.name: field.accept(f"numbers[{index}]")
        for index, field in enumerate(number_fields)
    }
    exprs |= {
        field.name: field.accept(f"strings[{index}]")
        for index, field in enumerate(text_fields)
    }
    return extracted_df.selectExpr(
        "*",
        *(f"if(well_formed, {expr}, null) AS {name}" for name, expr in exprs.items()),
    )


def _parse(fields: Sequence[Field]) -> Column:
    """Parse the prefixed body and its trailing sentinel into ``json.items``, reading every field as a string."""
    prefixed_body = F.regexp_replace(
        shrink_oversized_body([field.name for field in fields]), _JSON_STRING, '"_$1'
    )
    wrapped_body = F.concat(
        F.lit('{"items":['), prefixed_body, F.lit(',{"ended":true}]}')
    )
    fields_ddl = ", ".join(f"_{field.name}: string" for field in fields)
    schema = f"items array<struct<{fields_ddl}, ended: boolean>>, broken string"
    return F.from_json(wrapped_body, schema, _STRICT_JSON).alias("json")


def _read_fields_sql(fields: Sequence[Field], parse_sql: str) -> str:
    """Build SQL that parses the fields into an array. A single ``transform`` keeps the generated code small."""
    raw_cols = ", ".join(f"sent._{field.name}" for field in fields)
    return f"transform(cast(array({raw_cols}) AS array<string>), text -> {parse_sql})"


def _evaluate_once(
    df: DataFrame, passthrough_cols: Sequence[str], exprs: Sequence[Column]
) -> DataFrame:
    """Project through a single-row generator so downstream filters don't re-evaluate expensive expressions."""
    return df.select(*passthrough_cols, F.inline(F.array(F.struct(*exprs))))
