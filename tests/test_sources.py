import csv
import datetime as dt
import math
import os
import random
import tempfile

from pyspark.sql import functions as F, types as T

from gridlens.operators.customers import export_daily
from gridlens.operators.usage import pivot_days, stack_days
from gridlens.schema import day_column_name
from gridlens.sources.csv_files import csv_records, read_csv, write_csv

DAYS = [day_column_name(dt.date(2020, 5, 1) + dt.timedelta(days=i)) for i in range(3)]
SCHEMA = T.StructType([T.StructField("yc_id", T.StringType()), T.StructField("level1", T.StringType())]
                      + [T.StructField(d, T.DoubleType()) for d in DAYS])


def test_csv_round_trip_with_quotes_bad_numbers_and_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up upload rows: an id with commas, a quoted name, E-notation and a bad number.
    text = spark.createDataFrame(
        [("10,487,824", "住宿业, 餐饮", "1.5e2", "abc", None),
         ("7", "批发", "0", "-3", "2.25")],
        "yc_id string, level1 string, v2020_05_01 string, v2020_05_02 string, v2020_05_03 string")
    write_csv(text, os.path.join(folder, "up"), single_file=True)
    assert len([f for f in os.listdir(os.path.join(folder, "up")) if f.endswith(".csv")]) == 1
    back = read_csv(spark, os.path.join(folder, "up"), SCHEMA)
    assert back.schema == SCHEMA
    rows = sorted(back.collect(), key=lambda r: r.yc_id)
    assert rows[0].yc_id == "10,487,824" and rows[0].level1 == "住宿业, 餐饮"
    assert rows[0].v2020_05_01 == 150.0 and rows[0].v2020_05_02 is None and rows[0].v2020_05_03 is None
    assert (rows[1].v2020_05_01, rows[1].v2020_05_02, rows[1].v2020_05_03) == (0.0, -3.0, 2.25)


def test_csv_reader_fills_absent_columns_with_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    write_csv(spark.createDataFrame([("1", "9")], "yc_id string, v2020_05_02 string"), folder + "/p")
    row = read_csv(spark, folder + "/p", SCHEMA).collect()[0]
    assert row.level1 is None and row.v2020_05_01 is None and row.v2020_05_02 == 9.0


def test_pivot_undoes_unpivot(spark):
    wide = spark.createDataFrame(
        [("a", "x", 1.0, None, 3.0), ("b", None, float("nan"), 2.0, 0.0), ("c", "x", None, None, None)], SCHEMA)
    long = stack_days(wide, DAYS, ["yc_id", "level1"], value_name="cell")
    assert long.count() == 9
    back = pivot_days(long, ["yc_id", "level1"], DAYS, "cell")
    assert back.columns == ["yc_id", "level1", *DAYS]
    got = {r.yc_id: tuple(r) for r in back.collect()}
    for r in wide.collect():
        for x, y in zip(tuple(r), got[r.yc_id]):
            assert x == y or (isinstance(x, float) and math.isnan(x) and math.isnan(y))


def test_export_keeps_only_present_daily_columns(spark):
    df = spark.createDataFrame([("1", 2.0, "z")], "yc_id string, pap_r double, other string")
    assert export_daily(df).columns == ["yc_id", "pap_r"]
    full = df.select("yc_id", F.lit(None).cast("date").alias("data_date"), "pap_r",
                     F.lit(1.0).alias("pap_r1"), F.lit(1.0).alias("pap_r2"))
    assert export_daily(full).columns == ["yc_id", "data_date", "pap_r", "pap_r1", "pap_r2"]


def test_csv_files_keep_any_text_and_number_their_records(spark, tmp_path):
    r = random.Random(1)
    # Made-up fields with everything that CSV has to quote.
    texts = [None, " a ", '"', '""', ",", "\n", "\r\n", "x\r", "\r", "\n\n", 'say "hi"\nand, go', "\\", '\\"', "字\u2028", "\t", "NaN"]
    texts += ["".join(r.choice('a",\n\r \\') for _ in range(r.randint(1, 9))) for _ in range(200)]
    rows = [(i, t, r.choice([None, 0.1 + i, -1e-300, 1e300, float("nan")]), r.choice(texts)) for i, t in enumerate(texts)]
    schema = T.StructType().add("n", "integer").add("a", "string").add("x", "double").add("b, \"c\"", "string")
    want = sorted((n, a, None if x != x else x, b) for n, a, x, b in rows)
    write_csv(spark.createDataFrame(rows, schema).repartition(3), str(tmp_path / "parts"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "parts"), schema).collect())) == want

    with open(tmp_path / "one.csv", "w", encoding="utf-8-sig", newline="") as f:
        out = csv.writer(f)  # ends its lines with \r\n
        out.writerow(schema.names)
        out.writerows([n, a, None if x != x else x, b] for n, a, x, b in rows)
    # Blocks of a few hundred bytes, so that records run on from one to the next.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert csv_records(spark, str(tmp_path / "one.csv")).count() == len(rows) + 1
        got = read_csv(spark, str(tmp_path / "one.csv"), schema, row_no="at").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(tuple(g)[:4] for g in got) == want and all(g["at"] == g["n"] + 2 for g in got)


def test_csv_lines_that_are_whole_records_are_not_shuffled(spark, tmp_path):
    # Made-up fields: some hold line breaks, and small blocks cut the file within records.
    texts = [f"a{i}\n\"b\"\n" if i % 7 == 0 else f"row {i}, \"x\"" for i in range(400)]
    write_csv(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string").coalesce(1), str(tmp_path / "f"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        records = csv_records(spark, str(tmp_path / "f"))
        plan = records._jdf.queryExecution().optimizedPlan().toString()
        got = read_csv(spark, str(tmp_path / "f"), T.StructType.fromDDL("n int, t string"), row_no="row")
        assert sorted(map(tuple, got.collect())) == [(i, t, i + 2) for i, t in enumerate(texts)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert "[line#" not in plan, "a window sorts all lines"
