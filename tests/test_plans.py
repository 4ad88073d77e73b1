"""Plan shapes the jobs rely on at scale: pruned scans, pushed filters and no extra shuffles."""

import contextlib
import io
import os
import re

from gridlens.plans import forecasting, industry


def _plan(df) -> str:
    spark = df.sparkSession
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()
    finally:
        spark.conf.set(key, before)


def test_serving_scan_reads_three_columns_and_pushes_filters(spark, data_root):
    plan = _plan(industry.industry_timeseries(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<level1:string,data_date:date,daily_usage:double>" in plan
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(level1" in pushed and "GreaterThanOrEqual(data_date" in pushed
    assert "LessThanOrEqual(data_date" in pushed


def test_forecasting_windows_reuse_the_series_partitioning(spark, data_root):
    plan = _plan(forecasting.forest_one_step(spark, os.path.join(data_root, "sf0.01")))
    assert "REPARTITION_BY_NUM" in plan
    series_only = re.compile(r"Exchange hashpartitioning\(area_code#\d+, level1#\d+, \d+\), ENSURE_REQUIREMENTS")
    assert not series_only.search(plan)


def test_fitted_forests_are_not_shuffled(spark, data_root):
    series = forecasting.read_series(spark, os.path.join(data_root, "sf0.001"))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    # As for scalers too large to broadcast.
    spark.conf.set(key, "-1")
    try:
        plan = _plan(forecasting.fitted_forests(series))
    finally:
        spark.conf.set(key, before)
    after_fit, fit, _ = plan.partition("FlatMapGroupsInPandas")
    assert fit and "Exchange" not in after_fit and "Join" not in after_fit
