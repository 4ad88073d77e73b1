import datetime as dt
import os

import numpy as np
import pytest

from gridlens.operators import series as S
from gridlens.plans import forecasting

SQL_CHECKED = ["series_gap_fill", "forest_feature_table", "series_time_split", "standardized_features",
               "series_minmax_scaled", "lstm_sequences", "series_split_summary", "forecastable_series",
               "future_date_axis", "latest_sequence_windows"]

D0 = dt.date(2020, 5, 1)


def _series(spark, values, area="a", name="X"):
    return spark.createDataFrame([(area, name, D0 + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                                 "area_code string, level1 string, data_date date, total_power double")


def test_gap_fill_worked_case(spark):
    got = [r.value for r in S.gap_fill(_series(spark, [0.0, 10.0, 0.0, None, 40.0, 0.0])).orderBy("data_date").collect()]
    assert got == [10, 10, 20, 30, 40, 40]


def test_forest_features_worked_case(spark):
    rows = S.forest_features(S.gap_fill(_series(spark, [float(v) for v in range(1, 9)]))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.data_date == dt.date(2020, 5, 8)
    assert (r.day_of_week, r.is_weekend, r.month, r.day_of_month) == (4, 0, 5, 8)
    assert (r.lag_1, r.lag_2, r.lag_3, r.lag_7) == (7, 6, 5, 1)
    assert r.rolling_mean_7 == pytest.approx(4) and r.rolling_std_7 == pytest.approx(2.160247, abs=1e-6)


def test_split_and_sequence_counts(spark):
    vals = [float(10 + (i % 7)) for i in range(365)]
    df = _series(spark, vals)
    split = S.time_split(df)
    assert split.filter("split = 'train'").count() == 292
    feats = S.time_split(S.forest_features(S.gap_fill(df)))
    assert feats.count() == 358 and feats.filter("split = 'train'").count() == 286
    seqs = S.sliding_sequences(S.time_split(S.minmax_scale(S.gap_fill(df))))
    assert seqs.filter("split = 'train'").count() == 262 and seqs.filter("split = 'test'").count() == 43


def test_minmax_constant_series(spark):
    got = [r.scaled for r in S.minmax_scale(S.gap_fill(_series(spark, [5.0, 5.0]))).collect()]
    assert got == [0.0, 0.0]


def test_serving_features_match_spark_features(spark):
    vals = [float(v) for v in np.random.default_rng(1).integers(1, 100, 40)]
    spark_rows = S.forest_features(S.gap_fill(_series(spark, vals))).orderBy("data_date").collect()
    dates = [D0 + dt.timedelta(days=i) for i in range(40)]
    for r, i in zip(spark_rows, range(7, 40)):
        got = forecasting._feature_rows(dates, vals, i)
        want = [r[f] for f in S.FEATURES]
        assert np.allclose(got, want)


def test_series_without_training_features_keeps_its_rows(spark):
    # Eight dates: the only day with all features is a test day, so there is nothing to scale by.
    rows = forecasting.standardized(_series(spark, [float(v) for v in range(1, 9)])).collect()
    assert len(rows) == 1 and rows[0].split == "test" and rows[0].target == 8.0
    assert all(rows[0][f] is None for f in S.FEATURES)


def test_short_and_all_zero_series_in_the_forecast_services(spark, tmp_path):
    short, zero = _series(spark, [5.0 + i % 7 for i in range(60)], name="short"), _series(spark, [0.0] * 200, name="zero")
    short.union(zero).write.parquet(f"{tmp_path}/industry_series.parquet")
    counts = {}
    for kind in ("rf", "lstm"):
        for r in getattr(forecasting, f"industry_forecast_{kind}")(spark, str(tmp_path)).collect():
            counts[kind, r.level1, r.kind] = counts.get((kind, r.level1, r.kind), 0) + 1
    # 60 dates are too few for an LSTM, and zeros are gaps, so that an all-zero series has nothing to learn from.
    assert counts == {("rf", "short", "actual"): 60, ("rf", "short", "fitted"): 53, ("rf", "short", "forecast"): 30,
                      ("rf", "zero", "actual"): 200, ("lstm", "short", "actual"): 60, ("lstm", "zero", "actual"): 200}
