import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridlens.operators.readings import (CELLS_AT_ONCE, _usage_batches, explode_usage, outage_runs, repair_outage_days,
                                         split_conflicting_meters, usage_arrays, usage_totals)
from gridlens.schema import day_column_name

DAYS = [day_column_name(dt.date(2020, 5, 1) + dt.timedelta(days=i)) for i in range(6)]


def _wide(spark, rows):
    cols = "yc_id string, cons_id string, mp_id string, level1 string, trade_code string, " + \
        ", ".join(f"{d} double" for d in DAYS)
    return spark.createDataFrame(rows, cols)


def _usage(spark, readings):
    wide = _wide(spark, [("1", "a", "0", "X", "t") + tuple(readings)])
    carry = ["yc_id", "cons_id", "mp_id", "level1", "trade_code"]
    arrays = usage_arrays(wide, DAYS, carry)
    return [r.daily_usage for r in explode_usage(arrays, DAYS, carry).orderBy("data_date").collect()]


@pytest.mark.parametrize("readings, expected", [
    ((100.0, 110.0, 0.0, 130.0, 125.0, 140.0), [0, 10, 0, 20, 0, 15]),      # gap and rollback
    ((0.0, None, 500.0, 510.0, 510.0, 520.0), [0, 0, 500, 10, 0, 10]),      # late start counts in full
    ((100.0, 110.0, 5.0, 120.0, 130.0, 130.0), [0, 10, 0, 115, 10, 0]),     # rebound after a bad low read
    ((None, 0.0, None, float("nan"), 0.0, None), [0, 0, 0, 0, 0, 0]),      # dead meter
])
def test_daily_usage_worked_cases(spark, readings, expected):
    assert _usage(spark, readings) == expected


def test_usage_is_never_negative_and_sums_to_last_minus_first(spark):
    readings = (10.0, 12.0, 15.0, 15.0, 30.0, 31.5)
    got = _usage(spark, readings)
    assert min(got) >= 0
    assert sum(got) == pytest.approx(readings[-1] - readings[0])


def test_conflicting_meters_are_quarantined(spark):
    rows = [("1", "a", None, "X", "t", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0),
            ("1", "a", None, "X", "t", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0),   # exact repeat
            ("2", "b", "0", "X", "t", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0),
            ("2", "b", "0", "X", "t", 1.0, 2.0, 3.0, 4.0, 5.0, 7.0)]   # same meter, other cells
    clean, quarantined = split_conflicting_meters(_wide(spark, rows))
    assert [r.yc_id for r in clean.collect()] == ["1"]
    assert sorted(r.yc_id for r in quarantined.collect()) == ["2", "2"]


def test_repair_spreads_outages(spark):
    vals = [0.0, 100.0, 0.0, 240.0, 110.0, 0.0]
    df = spark.createDataFrame([("X", dt.date(2020, 5, 1) + dt.timedelta(days=i), v)
                                for i, v in enumerate(vals)], "level1 string, data_date date, total_power double")
    got = [r.total_power for r in repair_outage_days(df, ["level1"]).orderBy("data_date").collect()]
    assert got == [50, 50, 120, 120, 110, 0]
    runs = [10.0, 0.0, 0.0, 90.0, 30.0]
    df = spark.createDataFrame([("X", dt.date(2020, 5, 1) + dt.timedelta(days=i), v)
                                for i, v in enumerate(runs)], "level1 string, data_date date, total_power double")
    got = [r.total_power for r in repair_outage_days(df, ["level1"]).orderBy("data_date").collect()]
    assert got == [10, 0, 45, 45, 30]


def test_totals_cover_every_day_per_group(spark):
    rows = [("1", "a", "0", None, "t", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0),
            ("2", "a", "0", " X", "t", 1.0, 3.0, 3.0, 4.0, 5.0, 9.0)]
    wide = _wide(spark, rows)
    arrays = usage_arrays(wide, DAYS, ["level1"])
    totals = usage_totals(arrays, DAYS, ["level1"]).collect()
    assert len(totals) == 12
    assert sum(r.total_power for r in totals if r.level1 is None) == 5
    assert sum(r.total_power for r in totals if r.level1 == " X") == 8


def test_outage_runs_worked_cases(spark):
    rows = [("1", "a", "0", "X", "t", 100.0, 0.0, None, 130.0, 0.0, 135.0), ("2", "a", None, None, "t", *[None] * 3, 70.0, 60.0, 0.0),
            ("3", "a", "0", "X", "t", *[float("nan")] * 6), ("4", "a", "0", "X", "t", *[5.0] * 6)]
    carry = ["yc_id", "cons_id", "mp_id", "level1"]
    runs = outage_runs(usage_arrays(_wide(spark, rows), DAYS, carry), DAYS, carry)
    got = sorted((r.yc_id, r.first_date.day, r.last_date.day, r.days, r.catch_up) for r in runs.collect())
    assert got == [("1", 2, 3, 2, 30.0), ("1", 5, 5, 1, 5.0), ("2", 1, 3, 3, 70.0), ("2", 6, 6, 1, None), ("3", 1, 6, 6, None)]
    assert "Exchange" not in runs._jdf.queryExecution().executedPlan().toString()


def test_usage_is_worked_out_in_pieces_of_bounded_size():
    rows = 3 * CELLS_AT_ONCE // len(DAYS)
    batch = pa.RecordBatch.from_pydict({"yc_id": [str(i) for i in range(rows)]} | {d: [float(i + 1)] * rows for i, d in enumerate(DAYS)})
    pieces = list(_usage_batches(DAYS, ["yc_id"])(iter([batch])))
    assert max(p.num_rows for p in pieces) * len(DAYS) <= CELLS_AT_ONCE
    joined = pa.Table.from_batches(pieces)
    assert joined["yc_id"].to_pylist() == batch.column("yc_id").to_pylist()
    assert joined["usage"].to_pylist() == [[0.0] + [1.0] * 5] * rows
