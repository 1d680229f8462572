"""Numeric rules: line revenue, text-to-number parsing and reporting rounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. Exponents,
# hex, 'NaN', 'Infinity' and suffixes such as '1d' are not numbers here.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Quantity times unit price; returns and adjustments stay negative."""
    return (_col(quantity) * _col(unit_price)).cast("double")


def to_number(text: str | Column) -> Column:
    """Text to double when it is a plain decimal number, else NULL (a lone space is NULL)."""
    t = _col(text).cast("string")
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def round_half_even(x: str | Column, digits: int = 2) -> Column:
    """Round to ``digits`` places with ties going to the even neighbour of the scaled value."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def truncate_toward_zero(x: str | Column) -> Column:
    """Drop the fraction toward zero, as a long."""
    c = _col(x)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("long")
