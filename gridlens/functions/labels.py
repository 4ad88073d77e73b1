"""Display labels of segment ids."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from gridlens.schema import SEGMENT_LABELS, UNCLASSIFIED


def segment_label(col: Column | str, labels: dict[int, str] | None = None,
                  default: str = UNCLASSIFIED) -> Column:
    """The label of a segment id; NULL or unknown ids get ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for seg, name in sorted((labels or SEGMENT_LABELS).items()):
        expr = (F.when(c == seg, F.lit(name)) if expr is None
                else expr.when(c == seg, F.lit(name)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
