"""Cumulative meter readings to daily usage, industry totals and outage repair.

A wide export holds one row per meter with one cumulative register reading per day.
The jobs here turn it into daily usage:

* rows repeated in every column count once, and a meter whose key has two different
  rows is quarantined instead of guessed at;
* per meter in date order a reading that is 0, NULL or NaN is missing; the filled
  reading of a day is the latest non-missing reading on or before it (0 before the
  first); usage is the filled reading minus the previous day's, 0 on the first day of
  the export and 0 when negative (a register drop: bad low read or meter swap);
* usage is totalled per industry and day, and industry-wide collection outages (a day
  totalling 0) are spread over the outage day and the day after.

Each meter's whole year is already one wide row, so filling and differencing run
inside the row (a vectorised pass over each Arrow batch) and need no shuffle; a
window over the long form would instead shuffle 365 rows per meter.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from gridlens.functions.numbers import nan_to_null
from gridlens.schema import METER_KEY, day_of_column


# Cells (rows times days) worked on at once, so that a Python worker needs the same memory for any batch.
CELLS_AT_ONCE = 1 << 18


def distinct_row_copies(wide: DataFrame) -> DataFrame:
    """One row per distinct row of ``wide`` with ``copies`` = how often it occurs.

    Grouping on every column aggregates map-side first, so even a row repeated a
    third of the table collapses before the shuffle.  NaN equals NaN here.
    """
    return wide.groupBy(*wide.columns).agg(F.count(F.lit(1)).alias("copies"))


def meter_key_conflicts(wide: DataFrame, key: list[str] = METER_KEY) -> DataFrame:
    """Meters whose key has more than one distinct row: the rows excluded from usage.

    Returns the key, ``distinct_rows`` and ``total_rows`` (exact repeats included).
    NULL key parts compare equal.
    """
    per_row = distinct_row_copies(wide)
    return (per_row.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").alias("total_rows"))
            .filter(F.col("distinct_rows") >= 2))


def split_conflicting_meters(wide: DataFrame, key: list[str] = METER_KEY,
                             deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """Drop rows repeated in every column, then split off meters with conflicting rows.

    Returns ``(clean, quarantined)``: ``clean`` has exactly one row per meter;
    ``quarantined`` holds the distinct rows of meters whose key has several.  NULL key
    parts compare equal.  Pass ``deduplicated`` when ``wide`` already holds distinct rows.

    The conflicting keys are counted from the deduplicated rows (only key columns move
    in that shuffle) and joined back as a flag with a left join.  Both sides then start
    from the same deduplication, which adaptive execution shuffles once and reuses; an
    anti-join would instead be pushed below the deduplication and shuffle the full rows
    a second time.  The key set is small in practice and is broadcast when its measured
    size allows; otherwise the join runs by key with skew splitting.
    """
    distinct = wide if deduplicated else wide.dropDuplicates()
    keys = [F.col(k).alias(f"_key_{k}") for k in key]
    conflicting = (distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
                   .filter(F.col("_rows") > 1).select(*keys, F.lit(True).alias("_conflict")))
    match = reduce(lambda a, b: a & b, [distinct[k].eqNullSafe(conflicting[f"_key_{k}"]) for k in key])
    flagged = distinct.join(conflicting, match, "left")
    clean = flagged.filter(F.col("_conflict").isNull()).select(*distinct.columns)
    quarantined = flagged.filter(F.col("_conflict").isNotNull()).select(*distinct.columns)
    return clean, quarantined


def _usage_batches(day_cols: list[str], carry: list[str]):
    n = len(day_cols)
    positions = np.arange(n)
    at_once = max(1, CELLS_AT_ONCE // n)

    def run(batches):
        for batch in (b.slice(at, at_once) for b in batches for at in range(0, b.num_rows, at_once)):
            rows = batch.num_rows
            names = batch.schema.names
            m = np.empty((rows, n), dtype="float64")
            for j, c in enumerate(day_cols):
                m[:, j] = batch.column(names.index(c)).to_numpy(zero_copy_only=False)
            missing = np.isnan(m) | (m == 0.0)
            last = np.where(missing, -1, positions)
            np.maximum.accumulate(last, axis=1, out=last)
            filled = np.take_along_axis(np.where(missing, 0.0, m), np.maximum(last, 0), axis=1)
            filled[last < 0] = 0.0
            usage = np.diff(filled, axis=1, prepend=0.0)
            usage[:, 0] = 0.0
            np.maximum(usage, 0.0, out=usage)
            offsets = pa.array(np.arange(rows + 1, dtype="int32") * n)
            flat = m.ravel()
            readings = pa.ListArray.from_arrays(offsets, pa.array(flat, mask=np.isnan(flat)))
            used = pa.ListArray.from_arrays(offsets, pa.array(usage.ravel()))
            cols = [batch.column(names.index(c)) for c in carry] + [readings, used]
            yield pa.RecordBatch.from_arrays(cols, names=carry + ["readings", "usage"])

    return run


def usage_arrays(meters: DataFrame, day_cols: list[str], carry: list[str]) -> DataFrame:
    """Per meter row: ``readings`` (NaN as NULL) and daily ``usage`` arrays over ``day_cols``.

    ``meters`` must hold one row per meter.  ``carry`` columns are passed through.
    The work is a vectorised scan per Arrow batch: no shuffle and no per-row Python.
    """
    schema = T.StructType(
        [meters.schema[c] for c in carry]
        + [T.StructField("readings", T.ArrayType(T.DoubleType())),
           T.StructField("usage", T.ArrayType(T.DoubleType()))])
    return meters.select(*carry, *day_cols).mapInArrow(_usage_batches(day_cols, carry), schema)


def _missing_runs(carry: list[str], days: int):
    at_once = max(1, CELLS_AT_ONCE // days)

    def run(batches):
        for batch in (b.slice(at, at_once) for b in batches for at in range(0, b.num_rows, at_once)):
            readings, usage = (batch.column(c) for c in ("readings", "usage"))
            values = readings.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            used = usage.flatten().to_numpy().reshape(values.shape)
            missing = np.isnan(values) | (values == 0.0)
            # Every row's edges alternate: a run begins, a run has ended the day before.
            meter, day = np.nonzero(np.diff(missing, axis=1, prepend=False, append=False))
            first, after = day[::2], day[1::2]
            closed = after < values.shape[1]
            caught = used[meter[::2], np.where(closed, after, 0)]
            rows = pa.array(meter[::2])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in carry), pa.array(first, pa.int32()), pa.array(after - 1, pa.int32()),
                 pa.array(caught, mask=~closed)], names=[*carry, "first", "last", "catch_up"])

    return run


def outage_runs(arrays: DataFrame, day_cols: list[str], carry: list[str]) -> DataFrame:
    """Every longest run of days on which a meter has no reading (0, NULL or NaN).

    ``arrays`` holds one row per meter with its ``readings`` and ``usage``, so the runs are
    found inside the row, without a shuffle.  ``catch_up`` is the usage booked on the day
    after the run, NULL if the run lasts to the end.  Meters without a gap give no rows.
    """
    schema = T.StructType([*(arrays.schema[c] for c in carry), T.StructField("first", T.IntegerType()),
                           T.StructField("last", T.IntegerType()), T.StructField("catch_up", T.DoubleType())])
    dates = [day_of_column(c) for c in day_cols]
    runs = arrays.select(*carry, "readings", "usage").mapInArrow(_missing_runs(carry, len(day_cols)), schema)
    return runs.select(*carry, _date_at(dates, F.col("first")).alias("first_date"), _date_at(dates, F.col("last")).alias("last_date"),
                       (F.col("last") - F.col("first") + 1).alias("days"), "catch_up")


def _date_at(dates: list[dt.date], pos: Column) -> Column:
    first = dates[0]
    if all((d - first).days == i for i, d in enumerate(dates)):
        return F.date_add(F.lit(first), pos)
    return F.element_at(F.array(*[F.lit(d) for d in dates]), pos + 1)


def explode_usage(arrays: DataFrame, day_cols: list[str], carry: list[str]) -> DataFrame:
    """Long usage facts: one row per meter and day with ``reading`` and ``daily_usage``."""
    dates = [day_of_column(c) for c in day_cols]
    exploded = arrays.select(*carry, "readings", F.posexplode("usage").alias("pos", "daily_usage"))
    return exploded.select(
        *carry,
        _date_at(dates, F.col("pos")).alias("data_date"),
        nan_to_null(F.col("readings")[F.col("pos")]).alias("reading"),
        "daily_usage",
    )


def wide_usage(arrays: DataFrame, day_cols: list[str], carry: list[str]) -> DataFrame:
    """Back to wide: the ``carry`` columns and one daily usage column per day column.

    Each meter's usage array already sits in its row, so this is a projection with no
    shuffle.  The day columns keep their export names and order.
    """
    return arrays.select(*carry, *[F.col("usage")[i].alias(c) for i, c in enumerate(day_cols)])


def usage_totals(arrays: DataFrame, day_cols: list[str], group: list[str]) -> DataFrame:
    """Sum of daily usage per ``group`` and day.  Groups keep their stored text; NULL is a group.

    Every meter row contributes every day, so each group gets every day of the export.
    Aggregation is partial per task before the shuffle, which then carries at most one
    row per group and day from each task.
    """
    dates = [day_of_column(c) for c in day_cols]
    exploded = arrays.select(*group, F.posexplode("usage").alias("pos", "u"))
    totals = exploded.groupBy(*group, "pos").agg(F.sum("u").alias("total_power"))
    return totals.select(*group, _date_at(dates, F.col("pos")).alias("data_date"), "total_power")


def daily_totals(usage: DataFrame, group: list[str], value: str = "daily_usage") -> DataFrame:
    """Sum of ``value`` per ``group`` and ``data_date`` over long usage facts.

    Groups keep their stored text and NULL is a group of its own.  Only the group,
    date and value columns are read, and the sum is partial per task before the
    shuffle, so a group holding a large share of the facts costs one row per task.
    """
    return usage.groupBy(*group, "data_date").agg(F.sum(value).alias("total_power"))


def repair_outage_days(series: DataFrame, group: list[str], value: str = "total_power",
                       order: str = "data_date") -> DataFrame:
    """Spread a collection outage over the outage day and the day after.

    Per group in date order, reading unrepaired neighbours: a value of 0 becomes half of
    the next value (0 on the last day); otherwise a value right after a 0 is halved.
    ``0, 100, 0, 240, 110, 0`` becomes ``50, 50, 120, 120, 110, 0``.  The series are
    industry totals, a few hundred rows per group, so the window is cheap.
    """
    w = Window.partitionBy(*group).orderBy(order)
    t = F.col(value)
    nxt = F.lead(t).over(w)
    prv = F.lag(t).over(w)
    repaired = (F.when(t == 0, F.coalesce(nxt / 2, F.lit(0.0)))
                .when(prv == 0, t / 2)
                .otherwise(t))
    return series.withColumn(value, repaired)
