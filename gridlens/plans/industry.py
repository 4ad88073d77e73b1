"""Industry usage jobs: import of uploaded wide daily usage and the dashboard queries on it.

The import turns an uploaded wide file into the long ``industry_daily`` fact table,
replacing the table as a whole.  Dashboard queries (category counts, time series,
drill-down) read that table.  The ``(spark, source_dir)`` functions import
``source_dir/meter_usage_wide.parquet`` once per application into the work folder and
run the query on the imported table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.operators import serving
from gridlens.operators.usage import (import_report, smooth_day_pairs, usage_day_totals,
                                      usage_facts, validate_text_usage)
from gridlens.schema import INDUSTRY_DAILY, METER_KEY
from gridlens.session import materialize, run_folder, save_run, source_tag, source_version
from gridlens.sources.tables import read_table, truncate_table, write_table
from gridlens.sources.wide import read_wide, read_wide_csv, require_day_columns

USAGE = "meter_usage_wide.parquet"


def import_wide_usage(spark: SparkSession, wide: DataFrame, table_path: str) -> DataFrame:
    """Replace the fact table at ``table_path`` with the facts of an uploaded wide file.

    Fails before touching the table when the upload has no day columns.  Every cell is
    a number or NULL by schema, so validation rejects no cell; the table is written
    in one job, sorted by industry and date within files.  Returns the import report.
    """
    days = require_day_columns(wide)
    report = import_report(wide, days)
    write_table(usage_facts(wide, days), table_path, sort_by=["level1", "data_date"])
    return report


def import_wide_csv(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Import an uploaded wide daily-usage CSV (headered, UTF-8) into the fact table.

    Day cells that are not numbers are rejected: they give no fact, are counted in the
    report and are kept in ``table_path + '_rejects'``.  The file is parsed once, into
    ``table_path + '_upload'``.  Returns the import report.
    """
    wide = read_wide_csv(spark, csv_path)
    days = require_day_columns(wide)
    write_table(wide, table_path + "_upload")
    wide = read_table(spark, table_path + "_upload", wide.schema)
    facts, rejects = validate_text_usage(wide, days)
    write_table(rejects, table_path + "_rejects")
    errors = read_table(spark, table_path + "_rejects").count()
    write_table(facts, table_path, sort_by=["level1", "data_date"])
    return import_report(wide, days, errors)


def first_import_errors(spark: SparkSession, table_path: str, limit: int = 10) -> DataFrame:
    """The first rejected cells of the last CSV import, by meter and day, for the upload's reply."""
    return read_table(spark, table_path + "_rejects").orderBy(*METER_KEY, "data_date", "cell").limit(limit)


def replace_with_wide_csv(spark: SparkSession, csv_path: str, name: str) -> str:
    """Upload a wide CSV as the new version of the fact table saved under ``name``.

    The version holds ``facts``, the rejected cells (``facts_rejects``) and a one-row
    ``report`` with the first ten of them.  It replaces the version before only once all three
    are written; a file without day columns, or a stopped job, changes nothing.
    Returns the folder of the new version.
    """
    def build(path: str) -> None:
        report = import_wide_csv(spark, csv_path, f"{path}/facts")
        errors = first_import_errors(spark, f"{path}/facts").agg(
            F.collect_list(F.struct(*METER_KEY, "data_date", F.col("cell").alias("raw"))).alias("e"))
        write_table(report.withColumn("first_errors", errors.scalar()), f"{path}/report")

    return save_run(spark, name, build)


def clear_table(spark: SparkSession, table_path: str) -> None:
    """Delete every row of the fact table, keeping the table and its schema."""
    truncate_table(spark, table_path, INDUSTRY_DAILY)


def imported_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table imported from ``source_dir``'s upload, built once per application."""
    def build(path: str) -> None:
        import_wide_usage(spark, read_wide(spark, f"{source_dir}/{USAGE}"), path)
    path = materialize(spark, f"industry_daily/{source_version(spark, source_dir, 'meter_usage_wide')}", build)
    return read_table(spark, path, INDUSTRY_DAILY)


def wide_usage_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table as it stands after importing the upload (the application's import,
    which the dashboard queries read too)."""
    return imported_facts(spark, source_dir)


def wide_usage_import_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The counts report of the import: cells read, written and rejected, day columns."""
    wide = read_wide(spark, f"{source_dir}/{USAGE}")
    return import_report(wide, require_day_columns(wide))


def clear_industry_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the upload, then clear the table: zero rows, schema kept."""
    path = run_folder(spark, "clear_industry_daily", source_tag(source_dir))
    import_wide_usage(spark, read_wide(spark, f"{source_dir}/{USAGE}"), path)
    clear_table(spark, path)
    return read_table(spark, path, INDUSTRY_DAILY)


def industry_daily_from_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals per industry from uploaded usage after smoothing the outage pairs."""
    wide = read_wide(spark, f"{source_dir}/{USAGE}")
    days = require_day_columns(wide)
    totals = usage_day_totals(smooth_day_pairs(wide), days, ["level1"])
    path = run_folder(spark, "industry_daily_from_usage", source_tag(source_dir))
    write_table(totals, path)
    return read_table(spark, path)


def industry_annual_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual total and mean daily usage per industry customer."""
    return serving.annual_summary(imported_facts(spark, source_dir))


def industry_categories_level1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct collection accounts per first-level industry."""
    return serving.accounts_per_industry(imported_facts(spark, source_dir))


def industry_categories_level2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct collection accounts per sub-industry and parent industry."""
    return serving.accounts_per_sub_industry(imported_facts(spark, source_dir))


def level1_customer_counts_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct collection accounts per first-level industry."""
    return serving.approx_accounts_per_industry(imported_facts(spark, source_dir))


def industry_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each industry's share of all account counts, for the category pie chart."""
    return serving.with_share(serving.accounts_per_industry(imported_facts(spark, source_dir)))


def trade_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sub-industry's share of its parent industry's account counts, for the
    drill-down pie chart."""
    return serving.with_share_of_parent(serving.accounts_per_sub_industry(imported_facts(spark, source_dir)))


def industry_prosperity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every industry and sub-industry fares: monthly usage and its growth."""
    return serving.monthly_growth(imported_facts(spark, source_dir))


# Request parameters of the dashboard views served by the functions below.
TIMESERIES_INDUSTRY = "制造业"
TIMESERIES_START = dt.date(2020, 10, 1)
TIMESERIES_END = dt.date(2021, 3, 31)
TIMESERIES_SUB_INDUSTRY = "C1113"
COMPARED_INDUSTRIES = "制造业, 教育 ,,不存在的行业"
DRILLDOWN_PARENT = "制造业"


def industry_timeseries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily usage of manufacturing from October 2020 to March 2021."""
    return serving.industry_timeseries(imported_facts(spark, source_dir), TIMESERIES_INDUSTRY, 1,
                                       TIMESERIES_START, TIMESERIES_END)


def sub_industry_timeseries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily usage of one sub-industry (level 2, by ``trade_code``) over the same months."""
    return serving.industry_timeseries(imported_facts(spark, source_dir), TIMESERIES_SUB_INDUSTRY, 2,
                                       TIMESERIES_START, TIMESERIES_END)


def multi_industry_timeseries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Several industries' daily usage on one shared date axis, zeros for gaps."""
    return serving.align_industries(imported_facts(spark, source_dir),
                                    serving.split_names(COMPARED_INDUSTRIES))


def sub_industry_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manufacturing's sub-industries, each as a daily series on a shared axis."""
    return serving.sub_industry_drilldown(imported_facts(spark, source_dir), DRILLDOWN_PARENT)


def stacked_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative stack of manufacturing's sub-industry series on each date."""
    drill = serving.sub_industry_drilldown(imported_facts(spark, source_dir), DRILLDOWN_PARENT)
    return serving.stack_series(drill)
