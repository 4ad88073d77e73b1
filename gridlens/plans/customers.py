"""Customer jobs: daily fact load, upload merge, migration backfills and customer queries.

The ``(spark, source_dir)`` functions read ``user_data``, ``user_import``,
``user_daily`` and ``user_cluster`` from ``source_dir``.  Jobs that change a table
write a new version into the session's work folder and never over their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from gridlens.operators import customers as ops
from gridlens.schema import USER_DAILY, USER_DAILY_RAW, USER_DATA, USER_IMPORT_TEXT
from gridlens.session import materialize, named_folder, run_folder, source_tag, source_version
from gridlens.sources.csv_files import read_csv, write_csv
from gridlens.sources.tables import add_missing_columns, has_rows, read_table, write_table
from gridlens.streaming.daily_totals import run_daily_totals, table_glob


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _users(spark: SparkSession, source_dir: str) -> DataFrame:
    return add_missing_columns(_read(spark, source_dir, "user_data"), USER_DATA)


# ---------------------------------------------------------------- daily facts load


def load_user_daily(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Load the daily readings export into the fact table at ``target`` if it is empty.

    The load is one Spark write: files become visible only when the job commits, so a
    stopped run leaves no rows and a restart loads exactly once.  Rejected rows go to
    ``target + '_rejects'``.  A target that already holds rows is left as it is and the
    report then counts nothing loaded.  Returns the load report.
    """
    if has_rows(spark, target, USER_DAILY):
        return spark.createDataFrame([(0, 0, 0)], "total bigint, success_count bigint, error_count bigint")
    facts, rejects = ops.validate_daily(raw)
    write_table(rejects, target + "_rejects")
    write_table(facts, target, sort_by=["yc_id", "data_date"])
    return ops.daily_load_report(raw)


def daily_facts_path(spark: SparkSession, source_dir: str) -> str:
    """Folder of the customer daily fact table loaded from ``source_dir``.

    It is loaded once and kept: a later application finds it filled and loads nothing.
    """
    def build(path: str) -> None:
        load_user_daily(spark, spark.read.schema(USER_DAILY_RAW).parquet(f"{source_dir}/user_daily.parquet"), path)
    return materialize(spark, f"user_daily_facts/{source_version(spark, source_dir, 'user_daily')}", build, keep=True)


def loaded_daily_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer daily fact table loaded from ``source_dir``, built once per application."""
    return read_table(spark, daily_facts_path(spark, source_dir), USER_DAILY)


def user_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer daily fact table after a load into an empty table."""
    return loaded_daily_facts(spark, source_dir)


def user_daily_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the daily export the load rejects, as given, with the reason."""
    return ops.validate_daily(_read(spark, source_dir, "user_daily"))[1]


def user_daily_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, loaded and rejected by a load into an empty table."""
    return ops.daily_load_report(_read(spark, source_dir, "user_daily"))


def user_daily_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily customer readings written as headered CSV files and read back.

    Every row goes out as it is.  Tasks write their part files side by side.
    """
    path = run_folder(spark, "user_daily_export", source_tag(source_dir))
    raw = spark.read.schema(USER_DAILY_RAW).parquet(f"{source_dir}/user_daily.parquet")
    write_csv(ops.export_daily(raw), path)
    return read_csv(spark, path, USER_DAILY_RAW)


# ---------------------------------------------------------------- migration


def enrich_users(spark: SparkSession, users: DataFrame, raw_daily: DataFrame,
                 user_cluster: DataFrame, facts_path: str, out_path: str) -> DataFrame:
    """Migration job: snapshot columns, fact load, total and segment backfill, coverage.

    Adds ``cluster_type`` and ``total_value`` when missing, loads the daily facts only
    if their table is empty, fills each customer's total and segment id, writes the
    customer table as a new version at ``out_path`` and returns the coverage report.
    Running it twice gives the same table.
    """
    users = add_missing_columns(users, USER_DATA)
    load_user_daily(spark, raw_daily, facts_path)
    facts = read_table(spark, facts_path, USER_DAILY)
    enriched = ops.backfill_cluster_type(ops.backfill_total_value(users, facts),
                                         ops.latest_assignments(user_cluster))
    write_table(enriched.select(*[f.name for f in USER_DATA.fields]), out_path)
    return ops.coverage_report(read_table(spark, out_path, USER_DATA), facts)


def enriched_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table after the migration, built once per application."""
    tag = source_version(spark, source_dir, "user_data", "user_daily", "user_cluster")

    def build(path: str) -> None:
        # The fact table this application already loaded is the migration's target: its
        # load step finds it filled and leaves it as it is.
        raw = spark.read.schema(USER_DAILY_RAW).parquet(f"{source_dir}/user_daily.parquet")
        enrich_users(spark, _users(spark, source_dir), raw, _read(spark, source_dir, "user_cluster"),
                     daily_facts_path(spark, source_dir), path)
    return read_table(spark, materialize(spark, f"user_enriched/{tag}", build), USER_DATA)


def user_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer table with totals and segment ids filled by the migration job."""
    return enriched_users(spark, source_dir)


def coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts verifying the migration: customers, coordinates, segments, totals, facts."""
    return ops.coverage_report(enriched_users(spark, source_dir), loaded_daily_facts(spark, source_dir))


def backfill_total_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer table with ``total_value`` copied from the daily facts, as a new version."""
    out = run_folder(spark, "backfill_total_value", source_tag(source_dir))
    write_table(ops.backfill_total_value(_users(spark, source_dir), loaded_daily_facts(spark, source_dir)), out)
    return read_table(spark, out, USER_DATA)


def backfill_cluster_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer table with ``cluster_type`` from the stored assignments, as a new version."""
    out = run_folder(spark, "backfill_cluster_type", source_tag(source_dir))
    assignments = ops.latest_assignments(_read(spark, source_dir, "user_cluster"))
    write_table(ops.backfill_cluster_type(_users(spark, source_dir), assignments), out)
    return read_table(spark, out, USER_DATA)


def user_reading_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each daily fact with its customer's non-NULL reading count and stored segment."""
    return ops.reading_counts(loaded_daily_facts(spark, source_dir),
                              ops.latest_assignments(_read(spark, source_dir, "user_cluster")))


def segment_peak_valley(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly peak and valley usage of each stored customer segment."""
    return ops.peak_valley(loaded_daily_facts(spark, source_dir),
                           ops.latest_assignments(_read(spark, source_dir, "user_cluster")))


# ---------------------------------------------------------------- labels, map, search


def cluster_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's stored segment id with its display label."""
    return ops.label_segments(_users(spark, source_dir))


def cluster_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and share per stored segment id, customers without one included."""
    return ops.segment_stats(_users(spark, source_dir))


def map_tile_pyramid(spark: SparkSession, source_dir: str) -> DataFrame:
    """All customers summed per map tile and zoom level, written with one folder per level."""
    out = run_folder(spark, "map_tile_pyramid", source_tag(source_dir))
    tiles = ops.map_tiles(enriched_users(spark, source_dir))
    tiles.write.mode("overwrite").partitionBy("zoom").parquet(out)
    return spark.read.schema(tiles.schema).parquet(out).select(tiles.columns)


# Map viewport and segment of the filtered map view.
MAP_SEGMENT = 0
MAP_BOX = (121.5, 121.8, 31.0, 31.2)
MAP_LIMIT = 1000
# Keyword and page of the customer search view.
SEARCH_KEYWORD = "8"
SEARCH_PAGE = 2
SEARCH_PAGE_SIZE = 10


def map_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 1000 customer points with segment label and total."""
    return ops.map_points(_users(spark, source_dir), MAP_LIMIT)


def map_points_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map points of segment 0 inside the current viewport."""
    return ops.map_points(_users(spark, source_dir), MAP_LIMIT, MAP_SEGMENT, MAP_BOX)


def enriched_map_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map points after the migration has filled totals and segment ids."""
    return ops.map_points(enriched_users(spark, source_dir), MAP_LIMIT)


def user_search_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page 2 of customers whose account or meter number contains '8'."""
    path = materialize(spark, f"sorted_users/{source_version(spark, source_dir, 'user_data')}",
                       lambda path: ops.write_sorted_users(_users(spark, source_dir), path))
    return ops.search_sorted_page(read_table(spark, path), SEARCH_KEYWORD, SEARCH_PAGE, SEARCH_PAGE_SIZE)


# ---------------------------------------------------------------- customer upload


def upsert_users(spark: SparkSession, users: DataFrame, upload: DataFrame, out_path: str) -> DataFrame:
    """Merge an upload into the customer table, writing the result to ``out_path``.

    Rejected rows are written beside it (``out_path + '_rejects'``).  Returns the report.
    """
    normalized = ops.normalize_upload(upload)
    write_table(ops.upload_rejects(normalized), out_path + "_rejects")
    merged = ops.merge_users(add_missing_columns(users, USER_DATA), ops.accepted_upload(normalized))
    write_table(merged, out_path)
    return ops.upsert_report(users, normalized)


def upload_users_csv(spark: SparkSession, users: DataFrame, csv_path: str, out_path: str) -> DataFrame:
    """Merge a customer CSV (headered, UTF-8) into the customer table and log what it changed.

    ``out_path`` receives the merged table as a new version, the rejected rows with their file
    row and reason (``_rejects``), the counts with the first ten rejected rows (``_report``)
    and the log (``_changes``), which is returned.  Rows further down the file are newer.
    """
    users = add_missing_columns(users, USER_DATA)
    text = T.StructType([T.StructField(c, T.StringType()) for c in USER_IMPORT_TEXT])
    write_table(read_csv(spark, csv_path, text, row_no="row_no"), out_path + "_upload")
    upload = read_table(spark, out_path + "_upload")
    write_table(upsert_users(spark, users, upload, out_path), out_path + "_report")
    accepted = ops.accepted_upload(ops.normalize_upload(upload))
    write_table(ops.upload_changes(users, accepted, read_table(spark, out_path, USER_DATA)), out_path + "_changes")
    return read_table(spark, out_path + "_changes")


def user_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer table after merging the upload batch, as a new version."""
    out = run_folder(spark, "user_upsert", source_tag(source_dir))
    upsert_users(spark, _users(spark, source_dir), _read(spark, source_dir, "user_import"), out)
    return read_table(spark, out, USER_DATA)


def user_upsert_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upload rows the merge rejects, with the reason."""
    return ops.upload_rejects(ops.normalize_upload(_read(spark, source_dir, "user_import")))


def user_upsert_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts report of the upload merge."""
    return ops.upsert_report(_users(spark, source_dir),
                             ops.normalize_upload(_read(spark, source_dir, "user_import")))



# ---------------------------------------------------------------- streaming totals


def user_daily_stream_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-customer totals over the daily export read as a file stream.

    The stream's checkpoint and outputs live in the shared work folder, keyed by the
    source, so running it again, also in another application, resumes where it stopped and
    reads nothing twice.  Rejected rows are kept beside the totals.
    """
    base = named_folder(spark, f"user_daily_totals/{source_tag(source_dir)}")
    return run_daily_totals(spark, table_glob(f"{source_dir}/user_daily.parquet"), f"{base}/out",
                            f"{base}/checkpoint")
