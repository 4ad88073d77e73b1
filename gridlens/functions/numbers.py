"""Numeric expressions: NaN handling, output rounding and number validation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number: optional sign, ASCII digits with an optional point, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so that both spellings of a missing value behave alike."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def round2(col: Column | str) -> Column:
    """Round to 2 decimals, halves away from zero, as every served value is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2)


def plain_number(col: Column | str) -> Column:
    """True where the text is a plain decimal number (no NaN, no grouping, ASCII digits)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(PLAIN_NUMBER)
