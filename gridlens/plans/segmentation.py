"""Segmentation job and its outputs, plus queries over stored centre documents.

One segmentation run per source and application: it loads the customer daily facts,
builds and scales load profiles, clusters them and writes the assignments, the centre
curves, the segment sizes, the centre document (one JSON file) and the fitted model,
which can place customers who join later.
Profiles and scaled profiles are written as tables of their own, so the queries on them
and the clustering all read the same run without recomputing the pivot.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from gridlens.operators import center_docs, segments
from gridlens.operators.customers import backfill_cluster_type
from gridlens.plans.customers import loaded_daily_facts
from gridlens.schema import USER_DATA
from gridlens.session import materialize, source_version
from gridlens.sources.tables import add_missing_columns, read_table, write_single_json, write_table

DOCUMENT = T.StructType([
    T.StructField("dates", T.ArrayType(T.StringType())),
    T.StructField("centers", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("counts", T.ArrayType(T.LongType())),
])


def write_profiles(spark: SparkSession, facts: DataFrame, out: str) -> None:
    """Write the date axis (``out/axis``) and one load curve per customer (``out/profiles``)."""
    axis = segments.date_axis(facts)
    write_table(axis, f"{out}/axis")
    write_table(segments.load_profiles(facts, read_table(spark, f"{out}/axis")), f"{out}/profiles")


def write_scaled(spark: SparkSession, profiles_dir: str, out: str) -> None:
    """Write the load curves scaled per day across customers (``out/scaled``) and each day's ``out/bounds``."""
    profiles = read_table(spark, f"{profiles_dir}/profiles")
    write_table(segments.day_bounds(profiles).coalesce(1), f"{out}/bounds")
    write_table(segments.scale_profiles(profiles, read_table(spark, f"{out}/bounds")), f"{out}/scaled")


def write_segments(spark: SparkSession, profiles_dir: str, scaled_dir: str, out: str,
                   k: int = 3, seed: int = 1) -> None:
    """Cluster the scaled curves and write ``model``, ``assignments``, ``centers``, ``sizes``
    and ``document`` (a single JSON file) below ``out``.

    The model is one row per segment with its published id and its centre; with the axis
    and the bounds it is all that is needed to place further customers.
    """
    axis, scaled = read_table(spark, f"{profiles_dir}/axis"), read_table(spark, f"{scaled_dir}/scaled")
    centers = segments.fit_segments(scaled, k=k, seed=seed)
    model = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centers)], "cluster int, center array<double>")
    write_table(model.coalesce(1), f"{out}/model")
    write_table(segments.assign_segments(scaled, centers), f"{out}/assignments")
    assignments = read_table(spark, f"{out}/assignments")
    write_table(segments.centers_long(spark, centers, axis), f"{out}/centers")
    write_table(segments.segment_sizes(assignments), f"{out}/sizes")
    doc = segments.centers_document(read_table(spark, f"{out}/centers"), read_table(spark, f"{out}/sizes"))
    write_single_json(doc, f"{out}/document")


def segment_customers(spark: SparkSession, facts: DataFrame, out: str, k: int = 3, seed: int = 1) -> None:
    """Segment customers by their scaled load profiles and write the whole run to ``out``.

    Each step writes its table and the next reads it back, so the profile pivot and
    the scaling run once, and a lost executor costs only the step it was in.
    """
    write_profiles(spark, facts, out)
    write_scaled(spark, out, out)
    write_segments(spark, out, out, out, k=k, seed=seed)


def place_customers(spark: SparkSession, facts: DataFrame, run: str) -> DataFrame:
    """Segments of further customers from the run saved at ``run``, which stays as it is.

    Their curves are taken on the run's date axis and scaled by its bounds; the nearest
    centre decides.  Customers without facts on the axis have an all-zero curve.
    """
    profiles = segments.load_profiles(facts, read_table(spark, f"{run}/axis"))
    model = read_table(spark, f"{run}/model").orderBy("cluster").collect()
    scaled = segments.scale_profiles(profiles, read_table(spark, f"{run}/bounds"))
    return segments.assign_segments(scaled, np.array([r["center"] for r in model]))


def segment_new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments of the customers in the customer table and of those who are not in it yet.

    The segmentation runs once over the known customers and is saved; later applications
    load it.  New customers are placed into it without moving anyone.
    """
    facts = loaded_daily_facts(spark, source_dir)
    users = spark.read.parquet(f"{source_dir}/user_data.parquet").select("yc_id")
    run = materialize(spark, f"known_segments/{source_version(spark, source_dir, 'user_data', 'user_daily')}",
                      lambda path: segment_customers(spark, facts.join(users, "yc_id", "left_semi"), path), keep=True)
    new = place_customers(spark, facts.join(users, "yc_id", "left_anti"), run)
    return (read_table(spark, f"{run}/assignments").withColumn("is_new", F.lit(False))
            .unionByName(new.withColumn("is_new", F.lit(True))))


def _profiles_dir(spark: SparkSession, source_dir: str) -> str:
    facts = loaded_daily_facts(spark, source_dir)
    return materialize(spark, f"load_profiles/{source_version(spark, source_dir, 'user_daily')}",
                       lambda path: write_profiles(spark, facts, path))


def _scaled_dir(spark: SparkSession, source_dir: str) -> str:
    profiles = _profiles_dir(spark, source_dir)
    return materialize(spark, f"scaled_profiles/{source_version(spark, source_dir, 'user_daily')}",
                       lambda path: write_scaled(spark, profiles, path))


def segmentation_run(spark: SparkSession, source_dir: str) -> str:
    """Folder of the segmentation run over ``source_dir``'s daily facts (built once)."""
    profiles, scaled = _profiles_dir(spark, source_dir), _scaled_dir(spark, source_dir)
    return materialize(spark, f"segmentation/{source_version(spark, source_dir, 'user_daily')}",
                       lambda path: write_segments(spark, profiles, scaled, path))


def user_daily_date_axis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct days of the customer daily facts with their position."""
    return segments.date_axis(loaded_daily_facts(spark, source_dir))


def customer_load_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One load curve per customer over the shared date axis."""
    return read_table(spark, f"{_profiles_dir(spark, source_dir)}/profiles")


def scaled_load_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load curves scaled per day across customers to [0, 1]."""
    return read_table(spark, f"{_scaled_dir(spark, source_dir)}/scaled")


def user_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment id of each customer with facts."""
    return read_table(spark, f"{segmentation_run(spark, source_dir)}/assignments")


def user_segment_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table with ``cluster_type`` set from this segmentation run.

    Customers the run segmented take its segment id; the others keep their stored
    value.  Written as a new version of the table, as the other backfills are.
    """
    users = add_missing_columns(spark.read.parquet(f"{source_dir}/user_data.parquet"), USER_DATA)
    out = f"{segmentation_run(spark, source_dir)}/customers"
    write_table(backfill_cluster_type(users, user_segmentation(spark, source_dir)), out)
    return read_table(spark, out, USER_DATA)


def segment_centers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each segment's centre curve in scaled units, day by day."""
    return read_table(spark, f"{segmentation_run(spark, source_dir)}/centers")


def segment_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per segment with labels."""
    return read_table(spark, f"{segmentation_run(spark, source_dir)}/sizes")


def segment_centers_doc(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run's centre document, read back from its single JSON file."""
    return spark.read.schema(DOCUMENT).json(f"{segmentation_run(spark, source_dir)}/document")


def _docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/center_docs.parquet")


def center_docs_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored centre documents as rows per document, segment and day, in date order."""
    return center_docs.documents_long(_docs(spark, source_dir))


def center_docs_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored centre documents with dates and curves reordered chronologically."""
    return center_docs.documents_sorted(_docs(spark, source_dir))


def center_doc_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment sizes and shares of each stored centre document."""
    return center_docs.document_stats(_docs(spark, source_dir))
