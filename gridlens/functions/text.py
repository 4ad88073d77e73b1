"""Text cleaning and matching expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, functions as F


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def blank_to_null(col: Column | str) -> Column:
    """Trim white space and turn the empty text that remains into NULL."""
    s = strip_ws(col)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def _ascii_lower(col: Column) -> Column:
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def contains_like(col: Column | str, keyword: str) -> Column:
    """True where ``col`` contains ``keyword``, ASCII letters compared without case.

    The keyword keeps SQL ``LIKE`` wildcards: ``%`` matches any run and ``_`` any one
    character.  A backslash in the keyword is taken literally.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = "%" + keyword.replace("\\", "\\\\").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) + "%"
    return _ascii_lower(c).like(pattern)
