"""Exact rounding and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_quotient(dividend: str, divisor: str, decimals: int) -> Column:
    """Divide SQL integers or decimals, round exactly (half away from zero) and return a double.

    Integer division with one extra decimal place avoids the double rounding that
    floating-point or decimal division would introduce.
    """
    scale = 10 ** (decimals + 1)
    return F.expr(f"round(({dividend}) * {scale} div ({divisor}), -1) / {scale}D")


def rounded_product(left: str, right: str) -> Column:
    """Multiply two columns, treating null as 0, and round to two decimals. Exact for factors below 1e12."""
    factors = [f"coalesce({name}, 0)" for name in (left, right)]
    exact_product = " * ".join(
        f"try_cast({factor} AS decimal(18,6))" for factor in factors
    )
    return F.expr(
        f"coalesce(cast(round({exact_product}, 2) AS double), {' * '.join(factors)})"
    )


def to_cents_sql(amount: str) -> str:
    """Build SQL to convert a two-decimal amount to integer cents, so sums don't depend on row order."""
    return f"cast(rint(cast({amount} AS double) * 100) AS bigint)"


def parse_integer_sql(text: str) -> str:
    """Build SQL to parse a string such as '4' or '4.0' as an integer, or null if it is not an exact integer."""
    number = f"try_cast({text} AS decimal(38,28))"
    loses_precision = rf"{text} RLIKE r'\.\d{{28,}}[1-9]'"
    return f"if({number} = round({number}) AND NOT {loses_precision}, try_cast({number} AS int), null)"


def ratio_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two columns, returning 0 for null inputs or division by zero."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def zero_filled(name: str) -> str:
    """Build SQL to cast a column to double and fill nulls with 0, keeping its name."""
    return f"coalesce(cast({name} AS double), 0D) AS {name}"


def percent_where(condition: str) -> Column:
    """Aggregate the percentage (0 to 100) of rows matching a SQL condition, ignoring rows where it is null."""
    return F.expr(f"try_divide(100D * count_if({condition}), count({condition}))")
