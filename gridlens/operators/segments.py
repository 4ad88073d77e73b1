"""Customer segmentation by year-long load curves.

A customer's load profile has one element per day of the shared date axis (the
sorted distinct fact dates).  Each day is min-max scaled across customers, so segments
reflect consumption level rather than curve shape, and K-Means groups the scaled
curves.  Segment ids are renumbered by the mean level of their centre so that runs are
comparable: for three segments the lowest is 1, the middle 0 and the highest 2.

Only the date axis length and the k centre curves reach the driver; profiles,
assignments and sizes stay distributed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window, functions as F, types as T

from gridlens.functions.dates import format_slash_date
from gridlens.functions.labels import segment_label

# Segment ids by ascending centre level for a three-segment run: low, medium, high.
THREE_SEGMENT_IDS = [1, 0, 2]


def date_axis(facts: DataFrame) -> DataFrame:
    """Sorted distinct fact dates with ``day_index`` from 0.

    The axis is bounded by the calendar (a few hundred days), so numbering it in one
    window partition is cheap.
    """
    days = facts.select("data_date").distinct()
    return days.withColumn("day_index", (F.row_number().over(Window.orderBy("data_date")) - 1).cast("int"))


def load_profiles(facts: DataFrame, axis: DataFrame, value: str = "pap_r") -> DataFrame:
    """One profile per customer: element i = sum of non-NULL ``value`` on axis day i, else 0.

    The pivot has the axis as explicit values.  It sums per customer and day first, partly
    before the shuffle, which absorbs customers with many rows per day, and then builds each
    customer's row from at most one value per day.  Facts on
    other dates count for nothing, but their customers have a profile all the same.
    The axis has one row per calendar day, which bounds what is broadcast.
    """
    n = axis.count()
    dated = facts.select("yc_id", "data_date", value).join(F.broadcast(axis), "data_date", "left")
    wide = dated.groupBy("yc_id").pivot("day_index", list(range(n))).agg(F.sum(value))
    cells = [F.coalesce(F.col(f"`{i}`"), F.lit(0.0)) for i in range(n)]
    return wide.select("yc_id", F.array(*cells).alias("profile"))


def day_bounds(profiles: DataFrame) -> DataFrame:
    """One row with the lowest and the highest value of every day over all profiles."""
    day = F.posexplode("profile").alias("day", "v")
    bounds = profiles.select(day).groupBy("day").agg(F.min("v").alias("low"), F.max("v").alias("high"))
    return bounds.agg(F.sort_array(F.collect_list(F.struct("day", "low", "high"))).alias("b")).select(
        F.transform("b", lambda d: d["low"]).alias("low"), F.transform("b", lambda d: d["high"]).alias("high"))


def scale_profiles(profiles: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Scale each day by its lowest and highest value; a day equal for everyone becomes 0.5.

    The values are those of ``profiles`` or, for customers who come later, the saved
    ``bounds`` of the run they join; what lies outside is not clipped.
    """
    row = (day_bounds(profiles) if bounds is None else bounds).first()
    low, span = F.lit(row["low"]), F.lit([b - a for a, b in zip(row["low"], row["high"])])
    rise = F.zip_with("profile", low, lambda v, a: v - a)
    scaled = F.zip_with(rise, span, lambda r, s: F.when(s == 0, F.lit(0.5)).otherwise(r / s))
    return profiles.select("yc_id", scaled.alias("scaled"))


def _nearest(centers: np.ndarray):
    c = centers.astype("float64")
    c_sq = (c * c).sum(axis=1)

    @F.pandas_udf(T.IntegerType())
    def nearest(scaled: pd.Series) -> pd.Series:
        x = np.stack(scaled.to_numpy())
        d = (x * x).sum(axis=1)[:, None] - 2.0 * x @ c.T + c_sq[None, :]
        return pd.Series(np.argmin(d, axis=1).astype("int32"))

    return nearest


def assign_segments(scaled: DataFrame, centers: np.ndarray) -> DataFrame:
    """Each customer with the segment whose centre is nearest; row i of ``centers`` is segment i."""
    return scaled.select("yc_id", _nearest(centers)("scaled").alias("cluster"))


def fit_segments(scaled: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 20,
                 tol: float = 1e-4, polish_rounds: int = 50) -> np.ndarray:
    """Cluster scaled profiles and return the centres, row i for segment i.

    MLlib's K-Means (k-means|| initialisation, Lloyd iterations) finds the segments;
    further Lloyd rounds then run until no centre moves, so that every customer is
    nearest to the mean of its own segment and the returned centres are exactly those
    means.  Each round is one distributed pass over the cached profiles with the k
    centres shipped in the task closure.  Segments are numbered by centre level.
    """
    vec = scaled.select("scaled", array_to_vector("scaled").alias("features")).persist()
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                       predictionCol="raw_cluster").fit(vec)
        centers = np.array([np.asarray(c) for c in model.clusterCenters()])
        for _ in range(polish_rounds):
            rows = (vec.groupBy(_nearest(centers)("scaled").alias("raw_cluster"))
                    .agg(Summarizer.mean(F.col("features")).alias("m")).collect())
            new = centers.copy()
            for r in rows:
                new[r.raw_cluster] = r.m.toArray()
            moved = float(np.max(np.abs(new - centers)))
            centers = new
            if moved == 0.0:
                break
        else:
            raise RuntimeError(f"segments still move after {polish_rounds} rounds")
    finally:
        vec.unpersist()
    ids = THREE_SEGMENT_IDS if k == 3 else list(range(k))
    final = np.zeros_like(centers)
    final[ids] = centers[np.argsort(centers.mean(axis=1), kind="stable")]
    return final


def centers_long(spark, centers: np.ndarray, axis: DataFrame) -> DataFrame:
    """Centre curves as rows ``(cluster, data_date, value)`` over the date axis."""
    rows = [(int(s), int(i), float(v)) for s in range(centers.shape[0]) for i, v in enumerate(centers[s])]
    frame = spark.createDataFrame(rows, "cluster int, day_index int, value double")
    return frame.join(axis, "day_index").select("cluster", "data_date", "value")


def segment_sizes(assignments: DataFrame) -> DataFrame:
    """Customers per segment with the segment label."""
    return (assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("count"))
            .select("cluster", segment_label("cluster").alias("type"), "count"))


def centers_document(centers: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row ``{dates, centers, counts}``: dates as ``yyyy/MM/dd`` in date order, centre
    curves and sizes in segment id order, all aligned by position."""
    curves = (centers.groupBy("cluster")
              .agg(F.sort_array(F.collect_list(F.struct("data_date", "value"))).alias("pts")))
    per = curves.join(sizes, "cluster", "left")
    doc = per.agg(F.sort_array(F.collect_list(F.struct("cluster", "pts", "count"))).alias("segs"))
    return doc.select(
        F.transform(F.col("segs")[0]["pts"], lambda p: format_slash_date(p["data_date"])).alias("dates"),
        F.transform("segs", lambda s: F.transform(s["pts"], lambda p: p["value"])).alias("centers"),
        F.transform("segs", lambda s: F.coalesce(s["count"], F.lit(0)).cast("bigint")).alias("counts"))
