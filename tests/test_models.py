import datetime as dt
import os

import numpy as np
import pytest
from gridlens.operators import series as S
from gridlens.plans import forecasting


def _plain_tree(x, y, depth=0):
    """A regression tree's prediction function, grown one node at a time."""
    best = None
    if depth < 10 and len(y) >= 5:
        for f in range(x.shape[1]):
            for cut in np.unique(x[:, f])[:-1]:
                left = x[:, f] <= cut
                error = sum(((part - part.mean()) ** 2).sum() for part in (y[left], y[~left]))
                if best is None or error < best[0] - 1e-9:
                    best = error, f, (cut + x[~left, f].min()) / 2
    if best is None or best[0] >= ((y - y.mean()) ** 2).sum() - 1e-9:
        return lambda q: y.mean()
    _, f, cut = best
    low, high = (_plain_tree(x[side], y[side], depth + 1) for side in (x[:, f] <= cut, x[:, f] > cut))
    return lambda q: low(q) if q[f] <= cut else high(q)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_forest_jobs_laws(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    training = {(r.area_code, r.level1): r for r in forecasting.forest_training(spark, src).collect()}
    assert training
    for r in training.values():
        assert r.mse >= r.mae * r.mae >= 0
    steps = forecasting.forest_one_step(spark, src).collect()
    for key, r in training.items():
        err = np.array([s.predicted - s.actual for s in steps if (s.area_code, s.level1) == key])
        assert len(err) == r.n_test
        assert np.mean(err ** 2) == pytest.approx(r.mse) and np.mean(np.abs(err)) == pytest.approx(r.mae)
    metrics = {(r.area_code, r.level1): r for r in S.regression_metrics(forecasting.forest_one_step(spark, src)).collect()}
    for key, r in training.items():
        assert metrics[key].n == r.n_test
        assert metrics[key].mse == pytest.approx(r.mse) and metrics[key].mae == pytest.approx(r.mae)
    imp = forecasting.forest_feature_importance(spark, src).collect()
    for key in training:
        rows = sorted((r for r in imp if (r.area_code, r.level1) == key), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, 11))
        assert sum(r.importance for r in rows) == pytest.approx(1)
        assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))
    service = forecasting.industry_forecast_rf(spark, src).collect()
    rec = forecasting.forest_recursive_forecast(spark, src).collect()
    for key in training:
        fc = sorted((r for r in rec if (r.area_code, r.level1) == key), key=lambda r: r.step)
        assert [r.step for r in fc] == list(range(1, 31))
        actual = [r for r in service if (r.area_code, r.level1) == key and r.kind == "actual"]
        last = max(r.data_date for r in actual)
        assert fc[0].data_date == last + dt.timedelta(days=1)
        assert all(np.isfinite(r.predicted) for r in fc)
        fitted = [r for r in service if (r.area_code, r.level1) == key and r.kind == "fitted"]
        assert len(fitted) == len(actual) - 7
    trend = forecasting.forecast_trend(spark, src).filter("model_type = 'rf'").collect()
    assert len(trend) == len(training)
    for t in trend:
        assert (t.trend == "上升") == (t.growth_rate > 0)
    avf = forecasting.actual_vs_forecast(spark, src).collect()
    assert all(r.actual is not None or r.predicted is not None for r in avf)


def test_partition_walk_keeps_each_series_whole_across_batches():
    import pandas as pd

    rng = np.random.RandomState(4)

    def rows(area, n_train, n_test):
        out = []
        for i in range(n_train + n_test):
            out.append({"area_code": area, "level1": "L", "split": "train" if i < n_train else "test",
                        "data_date": dt.date(2020, 5, 1) + dt.timedelta(days=i), "x": list(rng.uniform(size=3)),
                        "y": float(rng.uniform()), "min_value": 0.0, "max_value": 2.0})
        return out

    # Series A spans the first two batches; series C has no test rows and is skipped.
    every = rows("A", 6, 2) + rows("B", 5, 3) + rows("C", 4, 0) + rows("D", 3, 1)
    frame = pd.DataFrame(every)
    batches = [frame.iloc[:5], frame.iloc[5:11], frame.iloc[11:]]
    out = pd.concat(list(forecasting._train_lstm_partition(units=2, epochs=1, batch=4, per_call=2)(iter(batches))))
    got = {r.area_code: (r.n_train_seq, r.n_test_seq) for r in out.itertuples()}
    assert got == {"A": (6, 2), "B": (5, 3), "D": (3, 1)}


def test_model_comparison_agrees_with_each_training_report(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    rf = {(r.area_code, r.level1): r for r in forecasting.forest_training(spark, src).collect()}
    nn = {(r.area_code, r.level1): r for r in forecasting.lstm_training(spark, src).collect()}
    rows = forecasting.forecast_model_comparison(spark, src).collect()
    assert {(r.area_code, r.level1) for r in rows} == set(rf) | set(nn)
    for r in rows:
        key = (r.area_code, r.level1)
        assert r.rf_mse == (rf[key].mse if key in rf else None)
        assert r.lstm_mae == (nn[key].mae if key in nn else None)
        if key in rf and key in nn:
            assert r.better_model == ("lstm" if nn[key].mse < rf[key].mse else "rf")
        else:
            assert r.better_model is None
