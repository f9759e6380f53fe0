"""Numeric casts with explicit rounding and strictness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"

# A decimal number as text: digits with an optional point, sign and exponent, between blanks.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_to_integer(col: Column | str, dtype: str = "bigint") -> Column:
    """A number, or numeric text such as ``1.0``, rounded half away from zero to an integer."""
    return F.round(_c(col).cast(MONEY), 0).cast(dtype)


def strict_integer(col: Column | str, name: str, dtype: str = "bigint") -> Column:
    """An integer that must be whole: a fractional value fails the query."""
    c = _c(col)
    return (
        F.when(c.isNull() | (c == F.floor(c)), c.cast(dtype))
        .otherwise(F.raise_error(F.concat(F.lit(f"fractional value in integer column {name}: "), c.cast("string"))))
        .cast(dtype)
    )


def whole_number_text(col: Column | str) -> Column:
    """A whole number as text of plain digits; NULL stays NULL."""
    return _c(col).cast("bigint").cast("string")


def decimal_text_to_double(col: Column | str) -> Column:
    """Text that reads as a decimal number, as the nearest double; any other text gives NULL."""
    return F.when(_c(col).rlike(DECIMAL_TEXT), _c(col).try_cast("double"))
