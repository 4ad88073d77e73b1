"""Parquet tables: versioned writes, truncation, schema evolution and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.errors import AnalysisException


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write ``df`` as the complete contents of the Parquet table at ``path``.

    Spark commits the files only when every task has finished, so a stopped job leaves
    no readable partial table.  ``sort_by`` orders rows within each file so that Parquet
    min/max statistics let later filters skip row groups; it costs no shuffle.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").parquet(path)


def has_rows(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """True when a committed table exists at ``path`` and holds at least one row."""
    try:
        return not spark.read.schema(schema).parquet(path).isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def truncate_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Delete every row of the table at ``path`` and keep its schema.

    Writing an empty frame with the table's schema leaves a valid, empty table; doing
    it again changes nothing.
    """
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def add_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add each column of ``schema`` that ``df`` lacks as a NULL column of its type."""
    have = set(df.columns)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in have]
    return df.select("*", *missing) if missing else df


def write_single_json(df: DataFrame, path: str) -> None:
    """Write a one-row document frame as a single JSON file in ``path``."""
    df.coalesce(1).write.mode("overwrite").json(path)
