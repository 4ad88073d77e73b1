import datetime as dt
import os
import re
import tempfile

import pytest

from gridlens.plans import customers, reference_sql
from gridlens.schema import USER_DAILY_RAW
from gridlens.streaming.daily_totals import current_totals, rejected_rows, run_daily_totals
from tests.helpers import compare_with_sql

# Small made-up exports: blank and padded keys, bad dates, NULL and NaN readings,
# repeated rows and a row that arrives after later days.
FILES = [
    [("1,001", "2017/5/1", 2.0, 1.0, 1.0), ("1,001", "2017/5/2", None, None, None),
     (" 1,002 ", "2017-05-03", 4.0, 2.0, 2.0), ("", "2017/5/1", 9.0, 9.0, 9.0)],
    [("1,001", "2017/5/2", 3.0, 1.0, 2.0), ("1,001", "2017/5/2", 3.0, 1.0, 2.0),
     ("1,002", "2017/13/40", 5.0, 5.0, 5.0), ("1,003", "2017/5/9", float("nan"), None, None)],
    [("1,001", "2017/4/30", 1.5, 1.0, 0.5), (None, "2017/5/1", 1.0, 1.0, 1.0),
     ("1,002", "2017/5/1 08:00", 7.0, 7.0, 7.0), ("1,003", "2017/5/8", 6.0, 3.0, 3.0)],
]


def _brute_force(files):
    totals = {}
    for rows in files:
        for key, day, pap_r, _, _ in rows:
            key = key.strip() if key is not None else None
            m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})|(\d{4})-(\d{1,2})-(\d{1,2})", day.strip())
            try:
                date = dt.date(*[int(x) for x in m.groups() if x is not None]) if m else None
            except ValueError:
                date = None
            if not key or date is None:
                continue
            t = totals.setdefault(key, [0, 0, None, date, date])
            t[0] += 1
            if pap_r is not None and pap_r == pap_r:
                t[1] += 1
                t[2] = (t[2] or 0.0) + pap_r
            t[3], t[4] = min(t[3], date), max(t[4], date)
    return {k: tuple(v) for k, v in totals.items()}


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, USER_DAILY_RAW).coalesce(1).write.parquet(os.path.join(folder, name))


def _as_dict(df):
    return {r.yc_id: (r.rows, r.readings, r.total, r.first_date, r.last_date) for r in df.collect()}


@pytest.mark.parametrize("snapshot_every", [None, 1, 2])
def test_restart_neither_loses_nor_double_counts(spark, snapshot_every):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = (os.path.join(work, p) for p in ("in", "out", "ckpt"))
    os.makedirs(src)
    _write(spark, FILES[0], src, "a")
    _write(spark, FILES[1], src, "b")

    def run():
        return run_daily_totals(spark, src + "/*", out, ckpt, files_per_batch=1, snapshot_every=snapshot_every)

    first = _as_dict(run())
    assert first == _brute_force(FILES[:2])
    # A second run over the same files reads nothing new.
    again = _as_dict(run())
    assert again == first
    # A later file is added; the restarted run takes only it.
    _write(spark, FILES[2], src, "c")
    final = _as_dict(run())
    assert final == _brute_force(FILES)
    assert final == _as_dict(current_totals(spark, out))
    assert os.path.isdir(os.path.join(out, "snapshots")) == (snapshot_every is not None)
    reasons = sorted(r.reason for r in rejected_rows(spark, out).collect())
    assert reasons == ["bad_date", "bad_date", "missing_key", "missing_key"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_totals_match_reference_sql(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    compare_with_sql(customers.user_daily_stream_totals(spark, src), src,
                     reference_sql("user_daily_stream_totals"))


def test_totals_are_empty_before_any_file_arrives(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    os.makedirs(os.path.join(work, "in"))
    totals = run_daily_totals(spark, os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ck"))
    assert totals.count() == 0
    assert totals.columns == ["yc_id", "rows", "readings", "total", "first_date", "last_date"]
