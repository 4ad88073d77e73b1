"""Column expressions shared by the jobs: text cleaning, dates, rounding and labels."""

from gridlens.functions.dates import (format_slash_date, parse_day_text, parse_lenient_date,
                                      parse_slash_date, parse_strict_date)
from gridlens.functions.labels import segment_label
from gridlens.functions.numbers import nan_to_null, plain_number, round2
from gridlens.functions.text import blank_to_null, contains_like, strip_ws

__all__ = [
    "blank_to_null", "contains_like", "format_slash_date", "nan_to_null", "parse_day_text",
    "parse_lenient_date", "parse_slash_date", "parse_strict_date", "plain_number", "round2",
    "segment_label", "strip_ws",
]
