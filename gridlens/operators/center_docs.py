"""Stored segment-centre documents: ``{run_id, dates, centers, counts}`` rows.

Dates are text like ``2017/5/1`` and may have been sorted as text (October before
May); every operation here parses them and works in true date order.  Each document
is small (segments × days), so its arrays are handled within the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridlens.functions.dates import format_slash_date, parse_slash_date
from gridlens.functions.labels import segment_label


def documents_long(docs: DataFrame) -> DataFrame:
    """One row per document, segment position and date, with the date's rank in the document."""
    per_segment = docs.select("run_id", "dates", "counts", F.posexplode("centers").alias("cluster", "curve"))
    points = per_segment.select(
        "run_id", F.col("cluster").cast("int").alias("cluster"),
        F.try_element_at("counts", F.col("cluster") + 1).alias("size"),
        F.inline(F.arrays_zip(F.col("dates").alias("day"), F.col("curve").alias("value"))))
    dated = points.withColumn("data_date", parse_slash_date("day"))
    rank = F.row_number().over(Window.partitionBy("run_id", "cluster").orderBy("data_date")) - 1
    return dated.select("run_id", "cluster", "data_date", rank.cast("int").alias("day_index"),
                        "value", F.col("size").cast("bigint").alias("size"))


def documents_sorted(docs: DataFrame) -> DataFrame:
    """Reorder each document's dates and every centre curve together, chronologically."""
    order = F.array_sort(F.transform(
        "dates", lambda d, i: F.struct(parse_slash_date(d).alias("d"), i.alias("i"))))
    with_order = docs.withColumn("_order", order)
    return with_order.select(
        "run_id",
        F.transform("_order", lambda x: format_slash_date(x["d"])).alias("dates"),
        F.transform("centers", lambda c: F.transform("_order", lambda x: c[x["i"]])).alias("centers"),
        "counts")


def document_stats(docs: DataFrame) -> DataFrame:
    """Segment sizes and shares per document, named ``Class i - label``."""
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)
    per = docs.select("run_id", total.alias("_total"), F.posexplode("counts").alias("label_id", "value"))
    return per.select(
        "run_id", F.col("label_id").cast("int").alias("label_id"),
        F.concat(F.lit("Class "), F.col("label_id").cast("string"), F.lit(" - "),
                 segment_label("label_id")).alias("name"),
        F.col("value").cast("bigint").alias("value"),
        (F.col("value") * 100.0 / F.col("_total")).alias("percent"))
