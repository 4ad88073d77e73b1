"""Date parsing and formatting for the date spellings found in meter exports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_SLASH = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
_DASH = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_strict_date(col: Column | str) -> Column:
    """``yyyy/M/d`` or ``yyyy-M-d`` (leading zeros optional) to DATE; anything else NULL.

    The text must be exactly a date: no time part, no mixed separators, and the day
    must exist on the calendar.
    """
    s = _c(col)
    ok = s.rlike(_SLASH) | s.rlike(_DASH)
    return F.when(ok, F.try_to_date(F.translate(s, "-", "/"), "yyyy/M/d"))


def parse_lenient_date(col: Column | str) -> Column:
    """Like :func:`parse_strict_date`, but a trailing time part is allowed and ignored."""
    s = F.regexp_replace(_c(col), r"^([0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2})[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$", "$1")
    return parse_strict_date(s)


def parse_slash_date(col: Column | str) -> Column:
    """Parse year/month/day text such as ``2017/5/1`` or ``2017/05/01``."""
    return F.try_to_date(_c(col), "yyyy/M/d")


def format_slash_date(col: Column | str) -> Column:
    """Write a date as zero-padded ``yyyy/MM/dd``."""
    return F.date_format(_c(col), "yyyy/MM/dd")


def parse_day_text(col: Column | str) -> Column:
    """A day column name such as ``v2020_05_01`` to its DATE."""
    return F.try_to_date(_c(col), "'v'yyyy_MM_dd")
