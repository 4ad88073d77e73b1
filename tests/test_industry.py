import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridlens.operators import serving
from gridlens.operators.usage import smooth_day_pairs, usage_facts
from gridlens.plans import industry
from gridlens.schema import INDUSTRY_DAILY

SQL_CHECKED = ["industry_prosperity", "wide_usage_import", "wide_usage_import_report", "clear_industry_daily",
               "industry_daily_from_usage", "industry_annual_summary",
               "industry_categories_level1", "industry_categories_level2", "industry_share",
               "industry_timeseries", "multi_industry_timeseries", "sub_industry_drilldown",
               "stacked_series", "trade_share",
               "sub_industry_timeseries"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_counts_within_five_percent(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    exact = {r.name: r["count"] for r in industry.industry_categories_level1(spark, src).collect()}
    approx = {r.name: r.approx_count for r in industry.level1_customer_counts_approx(spark, src).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_import_fails_without_day_columns(spark):
    wide = spark.createDataFrame([("a", "b")], "level1 string, yc_id string")
    with pytest.raises(ValueError):
        industry.import_wide_usage(spark, wide, "/nonexistent/never-written")


def test_clear_keeps_schema_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "facts")
    spark.createDataFrame([("e", "X", "t", "c", "1", "2", "3", dt.date(2020, 5, 1), 1.0)],
                          INDUSTRY_DAILY).write.parquet(path)
    industry.clear_table(spark, path)
    industry.clear_table(spark, path)
    df = spark.read.parquet(path)
    assert df.count() == 0 and df.schema == INDUSTRY_DAILY


def test_pair_smoothing(spark):
    wide = spark.createDataFrame(
        [(0.0, 40.0, 10.0, 30.0), (None, 40.0, float("nan"), 1.0)],
        "v2021_01_10 double, v2021_01_11 double, v2021_01_17 double, v2021_01_18 double")
    got = [tuple(r) for r in smooth_day_pairs(wide).collect()]
    assert got[0] == (20.0, 20.0, 20.0, 20.0)
    assert got[1] == (None, None, None, None)


def test_alignment_fills_gaps_with_zero(spark):
    d1, d2, d4 = dt.date(2020, 5, 1), dt.date(2020, 5, 2), dt.date(2020, 5, 4)
    facts = spark.createDataFrame(
        [("A", "t", "1", d1, 1.0), ("A", "t", "1", d2, 2.0), ("B", "t", "2", d2, 5.0), ("B", "t", "2", d4, 7.0)],
        "level1 string, trade_code string, yc_id string, data_date date, daily_usage double")
    got = {(r.name, r.data_date): (r.position, r.value)
           for r in serving.align_industries(facts, ["A", "B", "C"]).collect()}
    assert got[("A", d4)] == (1, 0.0) and got[("B", d1)] == (2, 0.0)
    assert all(got[("C", d)] == (3, 0.0) for d in (d1, d2, d4))
    assert len(got) == 9


def test_csv_upload_rejects_cells_that_are_no_numbers(spark, tmp_path):
    # A made-up upload: one word among the numbers, one blank and one missing cell.
    (tmp_path / "up.csv").write_text("level1,yc_id,v2022_03_01,v2022_03_02\nA,1,abc,2.5\nA,2, ,\n", encoding="utf-8")
    table = str(tmp_path / "facts")
    report = industry.import_wide_csv(spark, str(tmp_path / "up.csv"), table).collect()[0]
    assert tuple(report) == (4, 3, 1, 2)
    facts = {(r.yc_id, r.data_date.day): r.daily_usage for r in spark.read.parquet(table).collect()}
    assert facts == {("1", 2): 2.5, ("2", 1): 0.0, ("2", 2): 0.0}
    error, = industry.first_import_errors(spark, table).collect()
    assert (error.yc_id, error.data_date, error.cell) == ("1", dt.date(2022, 3, 1), "abc")


def test_new_upload_in_the_same_folder_is_imported_anew(spark, tmp_path):
    def upload(day, value):
        row = spark.createDataFrame([("A", "1", value)], f"level1 string, yc_id string, {day} double")
        row.write.mode("overwrite").parquet(str(tmp_path / "meter_usage_wide.parquet"))
        return [(r.data_date, r.daily_usage) for r in industry.wide_usage_import(spark, str(tmp_path)).collect()]

    assert upload("v2021_05_01", 1.0) == [(dt.date(2021, 5, 1), 1.0)]
    assert upload("v2022_06_02", 7.0) == [(dt.date(2022, 6, 2), 7.0)]


def test_split_names():
    assert serving.split_names("制造业, 教育 ,,不存在的行业") == ["制造业", "教育", "不存在的行业"]


def test_csv_upload_imports_like_the_parquet_upload(spark, data_root, tmp_path):
    from gridlens.sources.csv_files import write_csv
    from gridlens.sources.wide import read_wide

    src = os.path.join(data_root, "odd", "meter_usage_wide.parquet")
    wide = read_wide(spark, src)
    write_csv(wide, str(tmp_path / "up"))
    from_csv = industry.import_wide_csv(spark, str(tmp_path / "up"), str(tmp_path / "a")).collect()[0]
    from_parquet = industry.import_wide_usage(spark, wide, str(tmp_path / "b")).collect()[0]
    assert from_csv == from_parquet
    a = spark.read.parquet(str(tmp_path / "a"))
    b = spark.read.parquet(str(tmp_path / "b"))
    assert a.schema == b.schema
    key = ["yc_id", "cons_id", "mp_id", "data_date"]

    def rows(df):
        out = [tuple(r) for r in df.groupBy(*key).agg(F.sum("daily_usage")).collect()]
        return sorted(out, key=lambda r: tuple("" if v is None else str(v) for v in r[:4]))

    got, want = rows(a), rows(b)
    assert len(got) == len(want)
    for x, y in zip(got, want):
        assert x[:4] == y[:4] and abs(x[4] - y[4]) <= 1e-9 * max(1.0, abs(y[4]))


def test_alignment_by_sub_industry_within_dates(spark):
    days = [dt.date(2020, 5, d) for d in (1, 2, 3, 4)]
    facts = spark.createDataFrame([(f"L{i % 2}", "t1", str(i), d, 1.0 + i) for i, d in enumerate(days)] + [("L0", "t2", "9", days[1], 5.0)],
                                  "level1 string, trade_code string, yc_id string, data_date date, daily_usage double")
    rows = serving.align_industries(facts, ["t2", "t1"], 2, days[1], days[2]).collect()
    assert {(r.name, r.data_date, r.value) for r in rows} == {
        ("t1", days[1], 2.0), ("t1", days[2], 3.0), ("t2", days[1], 5.0), ("t2", days[2], 0.0)}


def test_drilldown_keeps_codes_that_differ_in_case_apart(spark):
    day = dt.date(2020, 5, 1)
    facts = spark.createDataFrame([("A", "A1", "1", day, 1.0), ("A", "a1", "2", day, 10.0), ("B", "a1", "3", day, 100.0)],
                                  "level1 string, trade_code string, yc_id string, data_date date, daily_usage double")
    got = {r.trade_code: r.value for r in serving.sub_industry_drilldown(facts, "A").collect()}
    assert got == {"A1": 1.0, "a1": 110.0}
