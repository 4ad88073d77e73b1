"""Table schemas, day-column naming and the fixed vocabularies of the meter data."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import types as T

# Dimension columns of the wide meter exports, in file order.
WIDE_DIMENSIONS = ["elec_type_code", "level1", "trade_code", "cons_sort_code",
                   "yc_id", "cons_id", "mp_id", "start_date"]
# A meter is identified by these three columns; one yc_id may own several meters.
METER_KEY = ["yc_id", "cons_id", "mp_id"]
# The reporting year of the meter exports.
FIRST_DAY = dt.date(2020, 5, 1)
DAYS_IN_YEAR = 365

DAY_COLUMN = re.compile(r"^v(\d{4})_(\d{2})_(\d{2})$")

# Segment ids and their display labels: medium/regular, low/steady, high/volatile.
SEGMENT_LABELS = {0: "中能耗常规型", 1: "低能耗平稳型", 2: "高能耗波动型"}
# Label for a missing or unknown segment id.
UNCLASSIFIED = "未分类"
# Industry name given to imported facts without one ("unknown").
UNKNOWN_INDUSTRY = "未知"
# Trend words of a forecast: rising, falling.
TREND_UP = "上升"
TREND_DOWN = "下降"


def day_column_name(day: dt.date) -> str:
    return f"v{day:%Y_%m_%d}"


def day_of_column(name: str) -> dt.date:
    m = DAY_COLUMN.match(name)
    if not m:
        raise ValueError(f"not a day column: {name}")
    return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))


def day_columns(columns: list[str]) -> list[str]:
    """The day columns among ``columns``, in their given order."""
    return [c for c in columns if DAY_COLUMN.match(c)]


def year_days(first: dt.date = FIRST_DAY, days: int = DAYS_IN_YEAR) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range(days)]


def wide_schema_of(days: list[str]) -> T.StructType:
    """Schema of a wide meter export: 8 text dimensions and one DOUBLE per given day column."""
    fields = [T.StructField(c, T.StringType()) for c in WIDE_DIMENSIONS]
    return T.StructType(fields + [T.StructField(name, T.DoubleType()) for name in days])


def wide_schema(first: dt.date = FIRST_DAY, days: int = DAYS_IN_YEAR) -> T.StructType:
    """Schema of a wide meter export over ``days`` days from ``first``."""
    return wide_schema_of([day_column_name(d) for d in year_days(first, days)])


INDUSTRY_DAILY = T.StructType([
    T.StructField("elec_type_code", T.StringType()),
    T.StructField("level1", T.StringType()),
    T.StructField("trade_code", T.StringType()),
    T.StructField("cons_sort_code", T.StringType()),
    T.StructField("yc_id", T.StringType()),
    T.StructField("cons_id", T.StringType()),
    T.StructField("mp_id", T.StringType()),
    T.StructField("data_date", T.DateType()),
    T.StructField("daily_usage", T.DoubleType()),
])

USER_DATA = T.StructType([
    T.StructField("yc_id", T.StringType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("build_date", T.DateType()),
    T.StructField("trade_code", T.StringType()),
    T.StructField("elec_type_code", T.StringType()),
    T.StructField("cons_sort_code", T.StringType()),
    T.StructField("volt_code", T.StringType()),
    T.StructField("contract_cap", T.DoubleType()),
    T.StructField("userpoint_x", T.DoubleType()),
    T.StructField("userpoint_y", T.DoubleType()),
    T.StructField("cluster_type", T.IntegerType()),
    T.StructField("total_value", T.DoubleType()),
])
USER_COLUMNS = [f.name for f in USER_DATA.fields]

USER_DAILY_RAW = T.StructType([
    T.StructField("yc_id", T.StringType()),
    T.StructField("data_date", T.StringType()),
    T.StructField("pap_r", T.DoubleType()),
    T.StructField("pap_r1", T.DoubleType()),
    T.StructField("pap_r2", T.DoubleType()),
])

USER_DAILY = T.StructType([
    T.StructField("yc_id", T.StringType()),
    T.StructField("data_date", T.DateType()),
    T.StructField("pap_r", T.DoubleType()),
    T.StructField("pap_r1", T.DoubleType()),
    T.StructField("pap_r2", T.DoubleType()),
])

USER_IMPORT_TEXT = ["yc_id", "meter_id", "build_date", "trade_code", "elec_type_code",
                    "cons_sort_code", "volt_code", "contract_cap", "userpoint_x", "userpoint_y"]

INDUSTRY_SERIES = T.StructType([
    T.StructField("area_code", T.StringType()),
    T.StructField("level1", T.StringType()),
    T.StructField("data_date", T.DateType()),
    T.StructField("total_power", T.DoubleType()),
])
SERIES_KEY = ["area_code", "level1"]
