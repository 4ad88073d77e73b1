"""Uploaded wide daily usage: import as long facts, pair smoothing and industry totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from gridlens.functions.numbers import nan_to_null, plain_number
from gridlens.functions.text import blank_to_null, strip_ws
from gridlens.schema import UNKNOWN_INDUSTRY, day_column_name, day_of_column

FACT_DIMENSIONS = ["elec_type_code", "level1", "trade_code", "cons_sort_code", "yc_id", "cons_id", "mp_id"]

# The two outage day pairs of the reporting year: each pair is smoothed to its mean.
OUTAGE_PAIRS = [(dt.date(2021, 1, 10), dt.date(2021, 1, 11)),
                (dt.date(2021, 1, 17), dt.date(2021, 1, 18))]


def stack_days(wide: DataFrame, day_cols: list[str], keep: list[Column | str],
               value_name: str = "cell") -> DataFrame:
    """Wide to long: one row per input row and day column, with the day as a DATE.

    The dates come from the column names at planning time, so no text is parsed per row.
    """
    pairs = ", ".join(f"DATE'{day_of_column(c).isoformat()}', `{c}`" for c in day_cols)
    gen = F.expr(f"stack({len(day_cols)}, {pairs}) AS (data_date, {value_name})")
    return wide.select(*keep, gen)


def pivot_days(long: DataFrame, ids: list[str], day_cols: list[str], value: str,
               date_col: str = "data_date") -> DataFrame:
    """Long to wide: one row per ``ids`` group, one column per day named ``vYYYY_MM_DD``.

    The day columns are passed in, in their output order, so Spark needs no job to find
    the pivot values; a cell takes the first value of its group and day, NULL if none.
    Grouping aggregates partially before the shuffle.
    """
    name = F.date_format(F.col(date_col), "'v'yyyy_MM_dd")
    wide = (long.select(*ids, name.alias("_day"), F.col(value).alias("_v"))
            .groupBy(*ids).pivot("_day", day_cols).agg(F.first("_v")))
    return wide.select(*ids, *day_cols)


def _usage_cells(wide: DataFrame, day_cols: list[str], trim: Callable[[str], Column] = strip_ws) -> DataFrame:
    """Trimmed dimensions, day and cell: one row per input row (repeats included) and day."""
    dims = []
    for c in FACT_DIMENSIONS:
        e = trim(c)
        if c == "level1":
            e = F.coalesce(e, F.lit(UNKNOWN_INDUSTRY))
        elif c == "yc_id":
            e = F.coalesce(e, F.lit("0"))
        dims.append(e.alias(c))
    return stack_days(wide.select(*dims, *day_cols), day_cols, FACT_DIMENSIONS)


def usage_facts(wide: DataFrame, day_cols: list[str]) -> DataFrame:
    """The ``industry_daily`` fact rows of a wide usage upload.

    One row per input row (repeats included) and day.  Dimensions are trimmed; a NULL
    ``level1`` becomes the unknown industry and a NULL ``yc_id`` becomes ``'0'``;
    ``start_date`` is dropped.  ``daily_usage`` is the cell with NULL or NaN as 0;
    negative values and spikes are kept as uploaded.
    """
    return _usage_cells(wide, day_cols).select(
        *FACT_DIMENSIONS, "data_date", F.coalesce(nan_to_null("cell"), F.lit(0.0)).alias("daily_usage"))


def validate_text_usage(wide: DataFrame, day_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Fact rows and rejected cells of an upload whose day cells are text.

    A cell that holds something other than a plain decimal number is rejected and gives no
    fact; a missing or blank one counts as 0.  Dimensions are trimmed and blank ones are
    missing.  Rejects carry the dimensions, the day and the ``cell`` as uploaded.
    """
    cells = _usage_cells(wide, day_cols, blank_to_null)
    text = blank_to_null("cell")
    bad = text.isNotNull() & ~plain_number(text)
    facts = cells.filter(~bad).select(
        *FACT_DIMENSIONS, "data_date", F.coalesce(text.try_cast("double"), F.lit(0.0)).alias("daily_usage"))
    return facts, cells.filter(bad)


def import_report(wide: DataFrame, day_cols: list[str], errors: int = 0) -> DataFrame:
    """Counts of an import: cells read, written and rejected, and the upload's day columns."""
    n = len(day_cols)
    rows = wide.agg(F.count(F.lit(1)).alias("rows"))
    return rows.select(
        (F.col("rows") * n).cast("bigint").alias("total"),
        (F.col("rows") * n - errors).cast("bigint").alias("success_count"),
        F.lit(errors).cast("bigint").alias("error_count"),
        F.lit(n).cast("int").alias("date_columns"),
    )


def smooth_day_pairs(wide: DataFrame, pairs: list[tuple[dt.date, dt.date]] = OUTAGE_PAIRS) -> DataFrame:
    """Set both cells of each listed day pair to their mean, per row.

    A pair with a NULL or NaN cell becomes NULL on both days, and a pair with a day
    missing from the upload is left alone.  Smoothing applies to every row, outage or not.
    """
    replace: dict[str, Column] = {}
    for a, b in pairs:
        ca, cb = day_column_name(a), day_column_name(b)
        if ca in wide.columns and cb in wide.columns:
            mean = (nan_to_null(ca) + nan_to_null(cb)) / 2
            replace[ca] = mean
            replace[cb] = mean
    return wide.withColumns(replace) if replace else wide


def usage_day_totals(wide: DataFrame, day_cols: list[str], group: list[str]) -> DataFrame:
    """Daily totals per ``group`` (stored text, NULL its own group) of wide usage cells.

    NULL, NaN and negative cells count as 0.  The cells of a row are exploded with their
    place among the days and summed map-side, so the plan has one sum whatever the days.
    """
    cells = F.array(*[F.greatest(F.coalesce(nan_to_null(c), F.lit(0.0)), F.lit(0.0)) for c in day_cols])
    dates = F.array(*[F.lit(day_of_column(c)) for c in day_cols])
    long = wide.select(*group, F.posexplode(cells).alias("day", "cell"))
    return (long.groupBy(*group, "day").agg(F.sum("cell").alias("total_power"))
            .select(*group, F.get(dates, F.col("day")).alias("data_date"), "total_power"))
