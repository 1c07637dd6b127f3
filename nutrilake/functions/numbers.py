"""Numeric helpers: finite doubles, decimal-text parsing and exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed and with an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_MAX = 1.7976931348623157e308


def finite_or_null(value: Column) -> Column:
    """The double value, or null when it is NaN or infinite."""
    return F.when(value.between(-_MAX, _MAX), value)


def decimal_text_to_double(text: Column) -> Column:
    """Read text as a decimal number after trimming spaces; null otherwise."""
    t = F.trim(text)
    return finite_or_null(F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")))


def pct_half_up(count: str, total: str) -> Column:
    """100 * count / total rounded to 2 places, halves up, in exact integer arithmetic.

    ``count`` and ``total`` are column names or SQL expressions of integral
    type.  The quotient floor((20000 * c + n) / (2 * n)) is the percentage
    in hundredths, so no floating-point rounding is involved.
    """
    return F.expr(
        f"CAST((CAST({count} AS BIGINT) * 20000 + CAST({total} AS BIGINT)) "
        f"div (CAST({total} AS BIGINT) * 2) AS DOUBLE) / 100"
    )
