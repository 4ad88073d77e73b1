"""Queries served to the dashboard over the ``industry_daily`` fact table.

All of them take the long fact table (``level1, trade_code, yc_id, data_date,
daily_usage`` and the other dimensions) and return small results.  Filters on
``level1``, ``trade_code`` and ``data_date`` reach the Parquet scan, and the fact
table is written sorted by industry and date so those filters skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from gridlens.functions.numbers import round2

ANNUAL_GROUP = ["elec_type_code", "level1", "trade_code", "cons_sort_code", "yc_id", "cons_id"]


def split_names(text: str) -> list[str]:
    """Split a comma-separated request parameter, trim each part and drop empty ones."""
    seen: list[str] = []
    for part in text.split(","):
        name = part.strip()
        if name and name not in seen:
            seen.append(name)
    return seen


def accounts_per_industry(facts: DataFrame) -> DataFrame:
    """Distinct collection accounts (``yc_id``, not meters) per first-level industry."""
    return facts.groupBy(F.col("level1").alias("name")).agg(F.count_distinct("yc_id").alias("count"))


def accounts_per_sub_industry(facts: DataFrame) -> DataFrame:
    """Distinct accounts per (sub-industry, parent industry), without NULL or empty codes."""
    kept = facts.filter(F.col("trade_code").isNotNull() & (F.col("trade_code") != ""))
    return (kept.groupBy(F.col("trade_code").alias("name"), F.col("level1").alias("parent"))
            .agg(F.count_distinct("yc_id").alias("count")))


def approx_accounts_per_industry(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per industry: fixed memory per group."""
    return (facts.groupBy(F.col("level1").alias("name"))
            .agg(F.approx_count_distinct("yc_id", rsd).cast("double").alias("approx_count")))


def with_share(counts: DataFrame, value: str = "count") -> DataFrame:
    """Add ``percent`` = 100 * value / sum of all values.

    The total is an uncorrelated scalar subquery: one partial sum per task and one
    value broadcast back, instead of moving every row into a single window partition.
    """
    total = counts.select(F.sum(value)).scalar()
    return counts.withColumn("percent", F.try_divide(F.col(value) * 100.0, total))


def with_share_of_parent(counts: DataFrame, value: str = "count", parent: str = "parent") -> DataFrame:
    """Add ``percent`` = 100 * value / sum of the values with the same ``parent``.

    Each parent holds a handful of sub-categories, so the window partitions stay small.
    """
    total = F.sum(value).over(Window.partitionBy(parent))
    return counts.withColumn("percent", F.try_divide(F.col(value) * 100.0, total))


def industry_timeseries(facts: DataFrame, name: str, level: int = 1,
                        start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Daily usage of one industry (level 1) or sub-industry (level 2), rounded to 2 dp.

    Date bounds are inclusive and each is optional; days without facts stay absent.
    """
    col = "level1" if level == 1 else "trade_code"
    cond = F.col(col) == name
    if start is not None:
        cond &= F.col("data_date") >= F.lit(start)
    if end is not None:
        cond &= F.col("data_date") <= F.lit(end)
    return (facts.filter(cond).groupBy("data_date")
            .agg(round2(F.coalesce(F.sum("daily_usage"), F.lit(0.0))).alias("value")))


def _on_one_axis(facts: DataFrame, names: DataFrame, by: str, carry: list[str] = []) -> DataFrame:
    """``name``, the ``carry`` columns, ``data_date, value``: the series of each of the ``names`` on all dates with facts.

    A name's daily sums are held in a map, in which every date of the axis is looked up; dates
    without facts, and names without any, get 0.
    """
    daily = facts.groupBy(F.col(by).alias("name"), "data_date").agg(F.sum("daily_usage").alias("value"))
    series = daily.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("data_date", "value"))).alias("days"))
    axis = facts.agg(F.array_sort(F.collect_set("data_date")).alias("axis"))
    return (names.join(series, "name", "left").join(F.broadcast(axis))
            .select("name", *carry, "days", F.explode("axis").alias("data_date"))
            .select("name", *carry, "data_date", round2(F.coalesce(F.col("days")[F.col("data_date")], F.lit(0.0))).alias("value")))


def align_industries(facts: DataFrame, names: list[str], level: int = 1, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Several industries on one date axis: every date with facts for any of them.

    An industry without facts on an axis date, or unknown altogether, gets 0.  ``level`` 2
    takes sub-industry codes, and the inclusive date bounds are optional.  ``position`` is
    each name's 1-based place in the request.
    """
    by = "level1" if level == 1 else "trade_code"
    selected = facts.filter(F.col(by).isin(names))
    if start is not None:
        selected = selected.filter(F.col("data_date") >= F.lit(start))
    if end is not None:
        selected = selected.filter(F.col("data_date") <= F.lit(end))
    asked = facts.sparkSession.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "name string, position int")
    return _on_one_axis(selected, asked, by, ["position"])


def sub_industry_drilldown(facts: DataFrame, parent: str) -> DataFrame:
    """The sub-industries of ``parent``, each as a daily series on a shared date axis.

    Children are the non-empty ``trade_code`` values among the parent's facts; each
    child's series sums every fact with that code, whatever its industry.  Missing
    child-days are 0.
    """
    children = (facts.filter((F.col("level1") == parent) & F.col("trade_code").isNotNull()
                             & (F.col("trade_code") != ""))
                .select("trade_code").distinct())
    selected = facts.join(children, "trade_code", "left_semi")
    return _on_one_axis(selected, children.toDF("name"), "trade_code").withColumnRenamed("name", "trade_code")


def stack_series(drill: DataFrame, key: str = "trade_code") -> DataFrame:
    """Running total across children (in binary text order) on each date."""
    w = (Window.partitionBy("data_date").orderBy(key)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return drill.withColumn("stacked", F.sum("value").over(w))


def annual_summary(facts: DataFrame, group: list[str] = ANNUAL_GROUP) -> DataFrame:
    """Per industry customer: total usage and the mean of its daily totals.

    Facts are first summed per customer and day, then the day totals are summed and
    averaged; grouping treats NULLs as equal.
    """
    daily = facts.groupBy(*group, "data_date").agg(F.sum("daily_usage").alias("day_total"))
    return daily.groupBy(*group).agg(F.sum("day_total").alias("sum"), F.avg("day_total").alias("avg"))


def monthly_growth(facts: DataFrame) -> DataFrame:
    """Monthly usage of every industry (level 1) and sub-industry (level 2) with its growth.

    Both levels are grouped in one pass over the facts.  ``growth_rate`` compares the daily
    mean of a month with that of the month before, in percent, so that a month's length does
    not matter: 0 after a month without usage, NULL for a name's first month.
    """
    month = facts.withColumn("month", F.trunc("data_date", "month").cast("date"))
    both = month.groupingSets([["level1", "month"], ["trade_code", "month"]], "level1", "trade_code", "month").agg(
        F.when(F.grouping("level1") == 0, 1).otherwise(2).cast("int").alias("level"), round2(F.sum("daily_usage")).alias("usage"))
    totals = (both.select("level", F.when(F.col("level") == 1, F.col("level1")).otherwise(F.col("trade_code")).alias("name"),
                          "month", "usage").filter((F.col("level") == 1) | (F.col("name") != "")))
    before = Window.partitionBy("level", "name").orderBy("month")
    mean = F.col("usage") / F.day(F.last_day("month"))
    last = F.lag(mean).over(before)
    growth = F.when(last == 0, F.lit(0.0)).otherwise((mean - last) / last * 100)
    return totals.select("level", "name", "month", "usage", growth.alias("growth_rate"))
