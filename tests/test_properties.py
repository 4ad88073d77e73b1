"""Property tests: invariants of the meter, repair, smoothing, pivot and merge operators."""

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from hypothesis import HealthCheck, given, settings, strategies as st

from gridlens.operators.customers import merge_users
from gridlens.operators.readings import _usage_batches, repair_outage_days
from gridlens.operators.usage import pivot_days, smooth_day_pairs, stack_days
from gridlens.schema import USER_DATA, day_column_name

N_DAYS = 11
DAYS = [day_column_name(dt.date(2021, 1, 8) + dt.timedelta(days=i)) for i in range(N_DAYS)]
QUICK_RUNS = settings(max_examples=100, deadline=None)
SPARK_RUNS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

cell = st.one_of(st.none(), st.just(0.0), st.just(float("nan")),
                 st.floats(min_value=0.0, max_value=1e6, allow_nan=False))


def _usage(rows):
    batch = pa.RecordBatch.from_arrays(
        [pa.array(["m"] * len(rows))] + [pa.array([r[j] for r in rows], type=pa.float64()) for j in range(N_DAYS)],
        names=["yc_id", *DAYS])
    out = next(_usage_batches(DAYS, ["yc_id"])(iter([batch])))
    return [np.asarray(u, dtype="float64") for u in out.column("usage").to_pylist()]


@QUICK_RUNS
@given(st.lists(st.lists(cell, min_size=N_DAYS, max_size=N_DAYS), min_size=1, max_size=30))
def test_usage_is_never_negative_or_missing(rows):
    for usage in _usage(rows):
        assert usage[0] == 0.0
        assert np.all(usage >= 0) and np.all(np.isfinite(usage))


@QUICK_RUNS
@given(st.lists(st.floats(min_value=0.5, max_value=1e3), min_size=N_DAYS, max_size=N_DAYS))
def test_usage_of_rising_readings_sums_to_last_minus_first(steps):
    readings = list(np.cumsum(steps))
    usage = _usage([readings])[0]
    assert math.isclose(usage.sum(), readings[-1] - readings[0], rel_tol=1e-9)


@SPARK_RUNS
@given(st.lists(st.one_of(st.just(0.0), st.floats(min_value=1.0, max_value=1e4)), min_size=2, max_size=12))
def test_outage_repair_keeps_the_series_total(spark, values):
    df = spark.createDataFrame([("X", dt.date(2020, 5, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                               "level1 string, data_date date, total_power double")
    got = [r.total_power for r in repair_outage_days(df, ["level1"]).collect()]
    assert math.isclose(sum(got), sum(values), rel_tol=1e-9, abs_tol=1e-9)


@SPARK_RUNS
@given(st.lists(st.lists(st.one_of(st.none(), st.floats(min_value=-50, max_value=1e4)),
                         min_size=N_DAYS, max_size=N_DAYS), min_size=1, max_size=5))
def test_pair_smoothing_keeps_row_totals_where_no_cell_is_missing(spark, rows):
    schema = "k int, " + ", ".join(f"{d} double" for d in DAYS)
    wide = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    smoothed = {r.k: r for r in smooth_day_pairs(wide).collect()}
    for i, r in enumerate(rows):
        got = smoothed[i]
        for a, b in [(2, 3), (9, 10)]:
            x, y = r[a], r[b]
            ga, gb = got[DAYS[a]], got[DAYS[b]]
            if x is None or y is None:
                assert ga is None and gb is None
            else:
                assert ga == gb and math.isclose(ga + gb, x + y, rel_tol=1e-12, abs_tol=1e-9)


@SPARK_RUNS
@given(st.lists(st.lists(st.one_of(st.none(), st.floats(min_value=-1e3, max_value=1e3)),
                         min_size=N_DAYS, max_size=N_DAYS), min_size=1, max_size=5))
def test_pivot_undoes_unpivot(spark, rows):
    schema = "k int, " + ", ".join(f"{d} double" for d in DAYS)
    wide = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    back = pivot_days(stack_days(wide, DAYS, ["k"], value_name="v"), ["k"], DAYS, "v")
    assert sorted(tuple(r) for r in back.collect()) == sorted((i, *r) for i, r in enumerate(rows))


upload_row = st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.sampled_from(["M1", "M2"])),
                       st.one_of(st.none(), st.floats(min_value=0, max_value=100)))


@SPARK_RUNS
@given(st.lists(upload_row, min_size=1, max_size=8))
def test_merging_an_upload_twice_changes_nothing(spark, upload):
    users = spark.createDataFrame([("a", "M0", None, None, None, None, None, 5.0, None, None, 1, 9.0)], USER_DATA)
    accepted = spark.createDataFrame(
        [(i, k, m, None, None, None, None, None, cap, None, None) for i, (k, m, cap) in enumerate(upload)],
        "row_no bigint, yc_id string, meter_id string, build_date date, trade_code string, elec_type_code string, "
        "cons_sort_code string, volt_code string, contract_cap double, userpoint_x double, userpoint_y double")
    once = merge_users(users, accepted)
    twice = merge_users(once, accepted)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_cleaning_and_features_match_pandas(spark):
    import pandas as pd

    from gridlens.operators import series as S

    rng = np.random.RandomState(7)
    start = dt.date(2020, 5, 1)
    frames = {}
    for name, n in [("a", 40), ("b", 25), ("c", 12)]:
        v = rng.uniform(1, 100, n).round(2)
        v[rng.uniform(size=n) < 0.3] = 0.0
        if name == "b":
            v[:3] = 0.0
            v[-2:] = np.nan
        if name == "c":
            v[:] = 0.0
        frames[name] = v
    rows = [("x", k, start + dt.timedelta(days=i), None if np.isnan(x) else float(x))
            for k, v in frames.items() for i, x in enumerate(v)]
    df = spark.createDataFrame(rows, "area_code string, level1 string, data_date date, total_power double")
    cleaned = {(r.level1, r.data_date): r.value for r in S.gap_fill(df).collect()}
    feats = {(r.level1, r.data_date): r for r in S.forest_features(S.gap_fill(df)).collect()}
    for k, v in frames.items():
        dates = [start + dt.timedelta(days=i) for i in range(len(v))]
        s = pd.Series(v).replace(0, np.nan).interpolate().bfill().ffill()
        for d, want in zip(dates, s):
            got = cleaned[(k, d)]
            assert (got is None and np.isnan(want)) or math.isclose(got, want, rel_tol=1e-9)
        f = pd.DataFrame({"v": s, "d": pd.to_datetime(dates)})
        for lag in (1, 2, 3, 7):
            f[f"lag_{lag}"] = f["v"].shift(lag)
        f["mean"] = f["v"].shift(1).rolling(7).mean()
        f["std"] = f["v"].shift(1).rolling(7).std()
        f = f.dropna()
        assert len(f) == sum(1 for key in feats if key[0] == k)
        for _, r in f.iterrows():
            got = feats[(k, r["d"].date())]
            assert got.day_of_week == r["d"].dayofweek and got.month == r["d"].month
            assert math.isclose(got.lag_7, r["lag_7"]) and math.isclose(got.rolling_mean_7, r["mean"])
            assert math.isclose(got.rolling_std_7, r["std"], rel_tol=1e-9, abs_tol=1e-9)


def test_partitioning_does_not_change_totals(spark):
    from gridlens.operators.readings import split_conflicting_meters, usage_arrays, usage_totals

    rng = np.random.RandomState(9)
    rows = []
    for m in range(40):
        readings = np.cumsum(rng.uniform(0, 5, N_DAYS))
        readings[rng.uniform(size=N_DAYS) < 0.2] = 0.0
        rows.append((str(m % 7), str(m), "0", f"L{m % 3}", *map(float, readings)))
        if m % 5 == 0:
            rows.append(rows[-1])
    schema = "yc_id string, cons_id string, mp_id string, level1 string, " + \
        ", ".join(f"{d} double" for d in DAYS)
    wide = spark.createDataFrame(rows, schema)
    results = []
    for parts in (1, 5):
        clean, _ = split_conflicting_meters(wide.repartition(parts))
        totals = usage_totals(usage_arrays(clean, DAYS, ["level1"]), DAYS, ["level1"])
        results.append(sorted((r.level1, r.data_date, round(r.total_power, 9)) for r in totals.collect()))
    assert results[0] == results[1]


assignment_row = st.tuples(st.sampled_from(["1,001", " 1,001 ", "1,002", "", None, "  "]),
                           st.sampled_from(["0", "1", " 2", "7", "1.0", "-1", "x", "", None, "2 "]))


@SPARK_RUNS
@given(st.lists(assignment_row, min_size=1, max_size=10))
def test_latest_valid_assignment_wins(spark, rows):
    from gridlens.operators.customers import latest_assignments

    df = spark.createDataFrame([(i, k, c) for i, (k, c) in enumerate(rows)],
                               "row_no bigint, yc_id string, cluster string")
    want = {}
    for i, (k, c) in enumerate(rows):
        key, seg = (k or "").strip(), (c or "").strip()
        if key and seg and seg.isascii() and seg.isdigit():
            want[key] = int(seg)
    got = {r.yc_id: r.cluster for r in latest_assignments(df).collect()}
    assert got == want


def _like_contains(text, keyword):
    import re

    if text is None:
        return False
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    body = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in keyword.translate(table))
    return re.search(body, text.translate(table), re.S) is not None


@SPARK_RUNS
@given(st.lists(st.tuples(st.text("abAB8,_%\\É", max_size=6), st.one_of(st.none(), st.text("aB8%_", max_size=4))),
                min_size=1, max_size=8, unique_by=lambda r: r[0]),
       st.text("aAbB8,_%\\É", min_size=1, max_size=3))
def test_keyword_search_matches_like_semantics(spark, users, keyword):
    from gridlens.functions.text import contains_like

    df = spark.createDataFrame(users, "yc_id string, meter_id string")
    got = {r.yc_id for r in df.filter(contains_like("yc_id", keyword) | contains_like("meter_id", keyword)).collect()}
    want = {k for k, m in users if _like_contains(k, keyword) or _like_contains(m, keyword)}
    assert got == want


@SPARK_RUNS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.one_of(st.none(), st.sampled_from(["M1", "M2"])),
                          st.one_of(st.none(), st.floats(min_value=0, max_value=10))), min_size=1, max_size=8))
def test_merge_takes_newest_supplied_field_else_stored(spark, upload):
    stored = {"a": ("M0", 5.0), "b": (None, None)}
    users = spark.createDataFrame(
        [(k, m, None, None, None, None, None, cap, None, None, 1, 2.0) for k, (m, cap) in stored.items()], USER_DATA)
    accepted = spark.createDataFrame(
        [(i, k, m, None, None, None, None, None, cap, None, None) for i, (k, m, cap) in enumerate(upload)],
        "row_no bigint, yc_id string, meter_id string, build_date date, trade_code string, elec_type_code string, "
        "cons_sort_code string, volt_code string, contract_cap double, userpoint_x double, userpoint_y double")
    want = {k: list(v) for k, v in stored.items()}
    for k, m, cap in upload:
        row = want.setdefault(k, [None, None])
        if m is not None:
            row[0] = m
        if cap is not None:
            row[1] = cap
    got = {r.yc_id: [r.meter_id, r.contract_cap] for r in merge_users(users, accepted).collect()}
    assert got == want
    kept = {r.yc_id: (r.cluster_type, r.total_value) for r in merge_users(users, accepted).collect()}
    assert all(kept[k] == ((1, 2.0) if k in stored else (None, None)) for k in kept)
