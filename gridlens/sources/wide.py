"""Wide meter exports: one row per meter, one DOUBLE column per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from gridlens.schema import WIDE_DIMENSIONS, day_columns, wide_schema_of
from gridlens.sources.csv_files import csv_header, read_csv


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide Parquet export: the text dimensions and the day columns that the file has.

    The column names come from the file's footer; dimensions it lacks are NULL.
    """
    days = day_columns(spark.read.parquet(path).columns)
    return spark.read.schema(wide_schema_of(days)).parquet(path)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered wide CSV export with the day columns of its header.

    Day cells stay text, so that the import can tell a malformed number from a missing one.
    """
    days = day_columns(csv_header(spark, path))
    return read_csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in [*WIDE_DIMENSIONS, *days]]))


def require_day_columns(df: DataFrame) -> list[str]:
    """The day columns of a wide table; a table without any is rejected."""
    days = day_columns(df.columns)
    if not days:
        raise ValueError("the file has no day columns (vYYYY_MM_DD)")
    return days
