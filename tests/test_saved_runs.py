"""Runs that outlive the application which made them, on series made up for the tests."""

import datetime as dt
import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

from gridlens.plans import customers, forecasting
from gridlens.schema import INDUSTRY_SERIES, USER_DAILY_RAW
from gridlens.session import materialize, named_folder, save_run, saved_run, source_tag, workspace
from gridlens.sources.tables import read_table, write_table

LAST = forecasting.BACKTEST_END
# The work folder may outlive the tests, so that their runs need names of their own.
NAME = f"test-{uuid.uuid4().hex}"


def in_new_application(spark, code):
    """Run code in a new Spark application that shares this one's work folder."""
    start = ("from pyspark.sql import SparkSession\n"
             "from gridlens.session import build_session\n"
             f"SparkSession.builder.master('local[4]').config('spark.checkpoint.dir', {workspace(spark)!r}).getOrCreate()\n"
             "spark = build_session('other', shuffle_partitions=4)\n")
    root = str(Path(__file__).resolve().parent.parent)
    return subprocess.run([sys.executable, "-c", start + code], cwd=root, env=os.environ | {"PYTHONPATH": root},
                          capture_output=True, text=True, check=True).stdout


def test_half_written_run_is_never_served(spark):
    def fail(path):
        write_table(spark.range(3), path)
        raise ValueError("stopped")

    with pytest.raises(ValueError):
        save_run(spark, NAME, fail)
    assert saved_run(spark, NAME) is None
    first = save_run(spark, NAME, lambda path: write_table(spark.range(3), path))
    second = save_run(spark, NAME, lambda path: write_table(spark.range(5), path))
    assert saved_run(spark, NAME) == second and read_table(spark, first).count() == 3


def test_kept_table_is_loaded_by_another_application(spark):
    in_new_application(spark, "from gridlens.session import materialize\n"
                              "materialize(spark, '%s-kept', lambda p: spark.range(7).write.parquet(p), keep=True)" % NAME)
    path = materialize(spark, f"{NAME}-kept", lambda p: pytest.fail("built again"), keep=True)
    assert read_table(spark, path).count() == 7


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Two long series with a gap and a NULL after the cut, and one with 40 dates of which 10 are late."""
    rows = []
    for level1, days, base in (("a", 200, 100.0), ("b", 190, 7.0), ("short", 40, 5.0)):
        first = LAST + dt.timedelta(days=20 if level1 != "short" else 10) - dt.timedelta(days=days - 1)
        for i in range(days):
            day = first + dt.timedelta(days=i)
            value = None if day == dt.date(2021, 4, 2) else base * (1 + day.weekday()) + i % 3 + 0.125
            if day != dt.date(2021, 4, 5):
                rows.append(("031", level1, day, value))
    folder = tmp_path_factory.mktemp("series")
    spark.createDataFrame(rows + rows[:5], INDUSTRY_SERIES).write.parquet(f"{folder}/industry_series.parquet")
    return str(folder)


def test_forecasters_saved_by_another_application(spark, source, monkeypatch):
    in_new_application(spark, "from gridlens.plans import forecasting\n"
                              f"forecasting.saved_forecaster_backtest(spark, {source!r}).count()")
    monkeypatch.setattr(forecasting, "save_forecasters", lambda *_: pytest.fail("trained again"))
    rows = forecasting.saved_forecaster_backtest(spark, source).collect()
    assert {(r["level1"], r["model_type"]) for r in rows} == {("a", "rf"), ("a", "lstm"), ("b", "rf"), ("b", "lstm"), ("short", "rf")}
    assert len(rows) == 5 * 30
    stored = {(r["level1"], r["data_date"]): r["total_power"] for r in forecasting.read_series(spark, source).collect()}
    for r in rows:
        assert r["data_date"] == LAST + dt.timedelta(days=r["step"]) and r["predicted"] == round(r["predicted"], 2)
        key = (r["level1"], r["data_date"])
        want = None if key not in stored else 0.0 if stored[key] is None else stored[key]
        assert r["actual"] == (want if want is None else pytest.approx(want, abs=0.0051))


def test_a_lost_model_is_an_error(spark, source, tmp_path):
    series = forecasting.read_series(spark, source).filter(f"data_date <= '{LAST}'")
    write_table(spark.createDataFrame([("031", "a", "rf")], "area_code string, level1 string, model_type string"),
                f"{tmp_path}/trained")
    write_table(spark.createDataFrame([], forecasting.FOREST_MODEL_SCHEMA + ", mean array<double>, scale array<double>"),
                f"{tmp_path}/rf")
    write_table(spark.createDataFrame([], forecasting.LSTM_MODEL_SCHEMA), f"{tmp_path}/lstm")
    with pytest.raises(Exception, match="no saved model for series"):
        forecasting.forecast_with_saved(series, str(tmp_path)).collect()


def test_lstm_queries_agree_with_each_other(spark, source):
    """One-step errors equal the training report, and the service's forecast the recursive one."""
    steps = forecasting.lstm_one_step(spark, source).collect()
    report = {r["level1"]: r for r in forecasting.lstm_training(spark, source).collect()}
    assert {r["level1"] for r in steps} == set(report)
    for level1, r in report.items():
        errors = [s["predicted"] - s["actual"] for s in steps if s["level1"] == level1]
        assert len(errors) == r["n_test_seq"] and sum(e * e for e in errors) / len(errors) == pytest.approx(r["mse"])
    served = {(r["level1"], r["data_date"]): r["value"] for r in forecasting.industry_forecast_lstm(spark, source).collect()
              if r["kind"] == "forecast"}
    recursive = forecasting.lstm_recursive_forecast(spark, source).collect()
    assert served == {(r["level1"], r["data_date"]): r["predicted"] for r in recursive} and len(served) == 30 * len(report)


def test_loads_and_streams_go_on_in_another_application(spark, tmp_path, monkeypatch):
    rows = [("1", "2020/5/1", 2.5, None, None), ("1", "2020/5/2", None, None, None), ("2", "bad", 1.0, None, None)]
    spark.createDataFrame(rows, USER_DAILY_RAW).write.parquet(f"{tmp_path}/user_daily.parquet")
    in_new_application(spark, "from gridlens.plans import customers\n"
                              f"customers.user_daily_load(spark, '{tmp_path}').count()\n"
                              f"customers.user_daily_stream_totals(spark, '{tmp_path}').count()")
    monkeypatch.setattr(customers, "load_user_daily", lambda *_: pytest.fail("loaded again"))
    assert customers.user_daily_load(spark, str(tmp_path)).count() == 2
    updates = f"{named_folder(spark, 'user_daily_totals/' + source_tag(str(tmp_path)))}/out/updates"
    before = spark.read.parquet(updates).count()
    total, = customers.user_daily_stream_totals(spark, str(tmp_path)).collect()
    assert (total["rows"], total["readings"], total["total"]) == (2, 1, 2.5) and spark.read.parquet(updates).count() == before
    spark.createDataFrame([("1", "2020/5/3", 1.0, None, None)], USER_DAILY_RAW).write.mode("append").parquet(f"{tmp_path}/user_daily.parquet")
    total, = customers.user_daily_stream_totals(spark, str(tmp_path)).collect()
    assert (total["rows"], total["readings"], total["total"]) == (3, 2, 3.5)
