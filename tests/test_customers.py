import datetime as dt
import math
import os

import pytest

from gridlens.operators import customers as ops
from gridlens.plans import customers
from gridlens.schema import USER_DATA
from gridlens.sources.tables import add_missing_columns

SQL_CHECKED = ["segment_peak_valley", "user_daily_load", "user_daily_export", "user_daily_rejects", "user_daily_load_report",
               "backfill_total_value", "backfill_cluster_type", "user_enrichment", "coverage_report",
               "user_reading_counts", "cluster_labels", "cluster_stats", "map_points",
               "map_points_filtered", "enriched_map_points", "user_search_page", "user_upsert",
               "user_upsert_rejects", "user_upsert_report"]


def _users(spark, rows):
    return spark.createDataFrame(rows, USER_DATA)


def test_upsert_keeps_stored_fields_and_takes_latest_supplied(spark):
    users = _users(spark, [("k", "M1", None, None, None, None, None, 3.0, None, None, 1, 9.0)])
    # A made-up upload batch: a repeated and a padded key, the text "nan" as a key,
    # dates with a time part and numbers that do not parse.
    upload = spark.createDataFrame(
        [(1, "k", "M2", None, None, None, None, None, None, None, None),
         (2, " k ", None, None, None, None, None, None, "8", None, None),
         (3, "nan", "x", None, None, None, None, None, None, None, None),
         (4, "n", None, "2015/3/7 08:30", None, None, None, None, "12,5", None, None),
         (5, "n", None, "2015-03-07", None, None, None, None, " 1e2 ", None, None)],
        "row_no bigint, yc_id string, meter_id string, build_date string, trade_code string, "
        "elec_type_code string, cons_sort_code string, volt_code string, contract_cap string, "
        "userpoint_x string, userpoint_y string")
    norm = ops.normalize_upload(upload)
    merged = {r.yc_id: r for r in ops.merge_users(users, ops.accepted_upload(norm)).collect()}
    assert merged["k"].meter_id == "M2" and merged["k"].contract_cap == 8.0
    assert merged["k"].cluster_type == 1 and merged["k"].total_value == 9.0
    assert merged["n"].contract_cap == 100.0 and merged["n"].build_date == dt.date(2015, 3, 7)
    assert merged["n"].cluster_type is None
    rejects = {r.row_no: r.reason for r in ops.upload_rejects(norm).collect()}
    assert rejects == {3: "missing_key", 4: "bad_number"}
    again = ops.merge_users(ops.merge_users(users, ops.accepted_upload(norm)), ops.accepted_upload(norm))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.values()))


def test_total_backfill_keeps_value_without_readings(spark):
    users = _users(spark, [("a", None, None, None, None, None, None, None, None, None, None, 9.0),
                           ("b", None, None, None, None, None, None, None, None, None, None, 9.0)])
    d = dt.date(2017, 5, 1)
    facts = spark.createDataFrame([("a", d, 1.0, None, None), ("a", d, None, None, None), ("a", d, 2.0, None, None),
                                   ("b", d, None, None, None), ("z", d, 5.0, None, None)],
                                  "yc_id string, data_date date, pap_r double, pap_r1 double, pap_r2 double")
    got = {r.yc_id: r.total_value for r in ops.backfill_total_value(users, facts).collect()}
    assert got == {"a": 3.0, "b": 9.0}


def test_search_pages(spark):
    users = _users(spark, [(f"{i:02d}", None, None, None, None, None, None, None, None, None, None, None)
                           for i in range(1, 24)])
    p3 = ops.search_page(users, None, 3, 10).collect()
    assert [r.id for r in p3] == [21, 22, 23] and p3[0].total == 23 and p3[0].total_pages == 3
    assert ops.search_page(users, None, 4, 10).count() == 0
    with pytest.raises(ValueError):
        ops.search_page(users, None, 0, 10)


def test_keyword_wildcards_and_ascii_case(spark):
    users = _users(spark, [("AB_1", "x", None, None, None, None, None, None, None, None, None, None),
                           ("ab%2", "y", None, None, None, None, None, None, None, None, None, None),
                           ("3,636", "z", None, None, None, None, None, None, None, None, None, None)])
    assert ops.search_page(users, "ab_", 1, 10).count() == 2
    assert ops.search_page(users, "3636", 1, 10).count() == 0


def test_bbox_needs_all_four_bounds(spark):
    users = _users(spark, [("a", None, None, None, None, None, None, None, 100.0, 10.0, 0, None)])
    assert ops.map_points(users, 10, 0, (121.5, 121.8, 31.0, None)).count() == 1
    assert ops.map_points(users, 10, 0, (121.5, 121.8, 31.0, 31.2)).count() == 0


def test_daily_load_skips_a_filled_target(spark, tmp_path):
    raw = spark.createDataFrame([("a", "2017/5/1", 1.0, 1.0, 0.0), (" ", "2017/5/1", 1.0, 1.0, 0.0),
                                 ("b", "2017/2/30", 1.0, 1.0, 0.0)],
                                "yc_id string, data_date string, pap_r double, pap_r1 double, pap_r2 double")
    target = str(tmp_path / "facts")
    report = customers.load_user_daily(spark, raw, target).collect()[0]
    assert (report.total, report.success_count, report.error_count) == (3, 1, 2)
    again = customers.load_user_daily(spark, raw, target).collect()[0]
    assert again.success_count == 0
    assert spark.read.parquet(target).count() == 1


def test_pages_of_the_sorted_table_equal_those_of_a_full_sort(spark, tmp_path, capsys):
    rows = [(f"{i * 7919 % 1000:04}", str(i % 13)) for i in range(1000)]
    users = add_missing_columns(spark.createDataFrame(rows, "yc_id string, meter_id string"), USER_DATA)
    ops.write_sorted_users(users, str(tmp_path), parts=9)
    table = spark.read.parquet(str(tmp_path))
    assert table.select("part").distinct().count() > 3
    for keyword, page, size in ((None, 1, 10), (None, 100, 10), (None, 7, 100), (None, 101, 10), ("12", 2, 10), ("12", 3, 100), ("x", 1, 10)):
        got = ops.search_sorted_page(table, keyword, page, size).collect()
        assert got == ops.search_page(users, keyword, page, size).collect()
    ops.search_sorted_page(table, None, 100, 10).explain("formatted")
    assert "PartitionFilters: [isnotnull(part" in capsys.readouterr().out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_map_tiles_match_a_plain_count(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    want = {}
    for r in customers.user_enrichment(spark, src).collect():
        lng, lat = r["userpoint_x"], r["userpoint_y"]
        if lng is None or lat is None or not (-180 <= lng < 180 and -85 <= lat <= 85):
            continue
        down = (1 - math.log(math.tan(math.radians(lat)) + 1 / math.cos(math.radians(lat))) / math.pi) / 2
        for zoom in range(3, 19):
            tile = (zoom, math.floor((lng + 180) / 360 * 2 ** zoom), math.floor(down * 2 ** zoom), r["cluster_type"])
            want.setdefault(tile, []).append((r["total_value"] or 0.0, lng, lat))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in customers.map_tile_pyramid(spark, src).collect()}
    assert got.keys() == want.keys() and want
    for tile, rows in want.items():
        value, lng, lat = map(sum, zip(*rows))
        assert got[tile] == pytest.approx((len(rows), value, lng / len(rows), lat / len(rows)))
