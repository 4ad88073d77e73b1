import datetime as dt
import os

import numpy as np
import pytest

from gridlens.operators import center_docs, segments
from gridlens.plans import segmentation
from gridlens.plans.customers import loaded_daily_facts
from gridlens.schema import USER_DAILY

SQL_CHECKED = ["user_daily_date_axis", "customer_load_profiles", "scaled_load_profiles",
               "center_docs_long", "center_docs_sorted", "center_doc_stats"]


def test_scaling_is_per_day_across_customers(spark):
    prof = spark.createDataFrame([("a", [5.0, 1.0]), ("b", [5.0, 2.0]), ("c", [5.0, 3.0])],
                                 "yc_id string, profile array<double>")
    got = {r.yc_id: r.scaled for r in segments.scale_profiles(prof).collect()}
    assert got == {"a": [0.5, 0.0], "b": [0.5, 0.5], "c": [0.5, 1.0]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segmentation_laws(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    assign = {r.yc_id: r.cluster for r in segmentation.user_segmentation(spark, src).collect()}
    scaled = {r.yc_id: np.array(r.scaled) for r in segmentation.scaled_load_profiles(spark, src).collect()}
    assert assign.keys() == scaled.keys()
    groups = {c: np.mean([scaled[k] for k in assign if assign[k] == c], axis=0) for c in set(assign.values())}
    assert sorted(groups) == [0, 1, 2]
    for k, c in assign.items():
        d = {g: float(((scaled[k] - m) ** 2).sum()) for g, m in groups.items()}
        assert d[c] <= min(d.values()) * (1 + 1e-6) + 1e-12
    level = {g: m.mean() for g, m in groups.items()}
    assert level[1] < level[0] < level[2]
    centers = {}
    for r in segmentation.segment_centers(spark, src).collect():
        centers.setdefault(r.cluster, []).append((r.data_date, r.value))
    for g, pts in centers.items():
        assert np.allclose([v for _, v in sorted(pts)], groups[g])
    sizes = {r.cluster: r["count"] for r in segmentation.segment_sizes(spark, src).collect()}
    assert sum(sizes.values()) == len(assign) and all(v > 0 for v in sizes.values())
    doc = segmentation.segment_centers_doc(spark, src).collect()
    assert len(doc) == 1
    assert doc[0].counts == [sizes[0], sizes[1], sizes[2]]
    assert all(len(c) == len(doc[0].dates) for c in doc[0].centers)
    assert doc[0].dates == sorted(doc[0].dates)


def test_planted_tiers_are_recovered(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(60):
        tier = i % 3
        base = [10.0, 100.0, 1000.0][tier]
        rows.append((f"c{i}", tier, [float(v) for v in base + rng.normal(0, 1, 20)]))
    prof = spark.createDataFrame([(r[0], r[2]) for r in rows], "yc_id string, profile array<double>")
    scaled = segments.scale_profiles(prof)
    got = {r.yc_id: r.cluster for r in segments.assign_segments(scaled, segments.fit_segments(scaled)).collect()}
    want = {0: 1, 1: 0, 2: 2}
    assert all(got[r[0]] == want[r[1]] for r in rows)


def test_document_sorting_moves_curves_with_dates(spark):
    docs = spark.createDataFrame([("r", ["2017/10/1", "2017/5/1"], [[0.9, 0.1]], [3])],
                                 "run_id string, dates array<string>, centers array<array<double>>, counts array<bigint>")
    row = center_docs.documents_sorted(docs).collect()[0]
    assert row.dates == ["2017/05/01", "2017/10/01"] and row.centers == [[0.1, 0.9]]


def test_segment_backfill_takes_the_run_ids(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    ids = {r.yc_id: r.cluster for r in segmentation.user_segmentation(spark, src).collect()}
    before = {r.yc_id: r for r in spark.read.parquet(os.path.join(src, "user_data.parquet")).collect()}
    after = {r.yc_id: r for r in segmentation.user_segment_backfill(spark, src).collect()}
    assert after.keys() == before.keys()
    for k, r in after.items():
        want = ids.get(k, before[k].cluster_type)
        assert r.cluster_type == want
        assert r.total_value == before[k].total_value and r.meter_id == before[k].meter_id


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_customers_join_the_saved_segments(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    facts = loaded_daily_facts(spark, src).collect()
    known = {r.yc_id for r in spark.read.parquet(os.path.join(src, "user_data.parquet")).collect()}
    days = {d: i for i, d in enumerate(sorted({r.data_date for r in facts if r.yc_id in known}))}
    curves = {r.yc_id: np.zeros(len(days)) for r in facts}
    for r in facts:
        if r.data_date in days:
            curves[r.yc_id][days[r.data_date]] += r.pap_r or 0.0
    low, high = (f([c for k, c in curves.items() if k in known], axis=0) for f in (np.min, np.max))
    with np.errstate(invalid="ignore", divide="ignore"):
        scaled = {k: np.where(high == low, 0.5, (c - low) / (high - low)) for k, c in curves.items()}
    got = {r.yc_id: r for r in segmentation.segment_new_customers(spark, src).collect()}
    assert got.keys() == curves.keys() and all(r.is_new == (k not in known) for k, r in got.items())
    assert any(r.is_new for r in got.values())
    centers = [np.mean([scaled[k] for k, r in got.items() if r.cluster == s and not r.is_new], axis=0) for s in range(3)]
    for k, r in got.items():
        away = [float(((scaled[k] - c) ** 2).sum()) for c in centers]
        assert away[r.cluster] <= min(away) * (1 + 1e-6) + 1e-12
    assert centers[1].mean() < centers[0].mean() < centers[2].mean()


def test_saved_run_gives_its_own_customers_their_published_segments(spark, tmp_path):
    rng = np.random.default_rng(2)
    first = dt.date(2020, 1, 1)
    # Three made-up levels of use, one customer who starts late, and one known only on other days.
    rows = [(f"c{i}", first + dt.timedelta(days=d), float((i % 3 * 50 + 5) * rng.random()), None, None)
            for i in range(30) for d in range(20) if i != 7 or d > 15]
    facts = spark.createDataFrame(rows, USER_DAILY)
    segmentation.segment_customers(spark, facts, str(tmp_path))
    published = {r.yc_id: r.cluster for r in spark.read.parquet(f"{tmp_path}/assignments").collect()}
    late = spark.createDataFrame([("late", dt.date(2021, 1, 1), 9e9, None, None)] + [
        ("big", first + dt.timedelta(days=d), 300.0, None, None) for d in range(20)], USER_DAILY)
    placed = {r.yc_id: r.cluster for r in segmentation.place_customers(spark, facts.union(late), str(tmp_path)).collect()}
    assert placed["late"] == 1 and placed["big"] == 2
    assert {k: placed[k] for k in published} == published
