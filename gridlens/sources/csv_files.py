"""CSV files read and written without loss: quotes, commas, white space and line breaks in fields.

A field may hold line breaks, so a line is not a record, and the file cannot be split at
any line end.  It is read as lines all the same, in parallel: a line goes on with the
record before it if the number of quotes before it is odd.  Quotes and records are counted per
block of the file first, so each block knows how it starts, and every record gets its row
number in the file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from gridlens.functions.numbers import nan_to_null
from gridlens.session import ship_package

_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _count_quotes(batches):
    """Number each block's lines and keep its running counts; a task reads a block's lines in order."""
    at, line, quotes, odd_lines = None, 0, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        files = pc.dictionary_encode(batch.column("file"))
        file, block, own = files.indices.to_numpy(), batch.column("block").to_numpy(), batch.column("quotes").to_numpy()
        cuts = np.flatnonzero((file[1:] != file[:-1]) | (block[1:] != block[:-1])) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(own)]):
            if at != (here := (files[lo].as_py(), block[lo])):
                at, line, quotes, odd_lines = here, 0, 0, 0
            after = quotes + np.cumsum(own[lo:hi], dtype="int64")
            odd = (after - own[lo:hi]) % 2 == 1
            lines, odds = line + np.arange(1, hi - lo + 1), odd_lines + np.cumsum(odd)
            line, quotes, odd_lines = int(lines[-1]), int(after[-1]), int(odds[-1])
            piece = batch.slice(lo, hi - lo)
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(lines), pa.array(odd), pa.array(odds)],
                                             names=[*batch.schema.names, "line", "odd", "odd_lines"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, row_no, record`` of the CSV files at ``path``; the header is row 1 of its file.

    A record is its text without the line end.  Empty lines count as rows and are left out.
    Only records with line breaks are put together in a shuffle; the others are passed on as read.
    """
    ship_package(spark)
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.regexp_count("value", F.lit('"')).cast("long").alias("quotes"), "value"))
    counted = "line long, odd boolean, odd_lines long"

    def count(df: DataFrame, columns: str) -> DataFrame:
        # ``odd``: whether a line would go on with a record if its block started outside of one.
        return df.mapInArrow(_count_quotes, f"{columns}, {counted}")

    earlier_blocks = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (count(lines.drop("value"), "file string, block long, quotes long").groupBy("file", "block")
              .agg(F.sum("quotes").alias("quotes"), F.max("odd_lines").alias("odd_lines"), F.max("line").alias("lines"))
              .withColumn("inside", F.coalesce(F.sum("quotes").over(earlier_blocks), F.lit(0)) % 2 == 1)
              .withColumn("rows", F.when(F.col("inside"), F.col("odd_lines")).otherwise(F.col("lines") - F.col("odd_lines")))
              .select("file", "block", "inside", F.coalesce(F.sum("rows").over(earlier_blocks), F.lit(0)).alias("rows_before")))
    started = F.when(F.col("inside"), F.col("odd_lines")).otherwise(F.col("line") - F.col("odd_lines"))
    # One row per block, so the broadcast is small.
    numbered = (count(lines, "file string, block long, quotes long, value string").join(F.broadcast(blocks), ["file", "block"])
                .withColumn("row_no", F.col("rows_before") + started))
    whole = (F.col("odd") == F.col("inside")) & (F.col("quotes") % 2 == 0)
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    joined = (numbered.filter(~whole).groupBy("file", "row_no")
              .agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value")))
    return (numbered.filter(whole).select("file", "row_no", "value").unionByName(joined)
            .select("file", "row_no", F.regexp_replace("value", r"\r\z", "").alias("record")).filter(F.col("record") != ""))


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """The column names of the CSV files at ``path``; Spark reads them from the start of one file."""
    return spark.read.options(**_FORMAT).option("header", True).option("multiLine", True).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: T.StructType, row_no: str | None = None) -> DataFrame:
    """Read a headered UTF-8 CSV file, or a folder of part files with the same header, into ``schema``.

    Fields are read as text and converted with ``try_cast``, so a malformed value
    becomes NULL instead of failing the job; an empty field is NULL, columns missing from the
    file are NULL and extra columns are ignored.  ``row_no`` names a further column for
    the record's row in its file, where the first one after the header is row 2.
    """
    names = csv_header(spark, path)
    cells = ", ".join(f"c{i} string" for i in range(len(names))) or "c0 string"
    parsed = F.from_csv("record", cells, _FORMAT | {"multiLine": "true"})
    cols = []
    for f in schema.fields:
        if f.name in names:
            cell = F.expr(f"nullif(c{names.index(f.name)}, '')")
            cols.append((cell if isinstance(f.dataType, T.StringType) else cell.try_cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    if row_no:
        cols.append(F.col("row_no").alias(row_no))
    # As a table of one row each, records are parsed once and not again for every column.
    return csv_records(spark, path).filter("row_no > 1").select("row_no", F.inline(F.array(parsed))).select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a headered CSV at ``path``; NULL, NaN and empty text become an empty field.

    By default every task writes its own part file in parallel.  ``single_file``
    funnels all rows through one task to produce one part file; use it only for small
    results such as reports.
    """
    out = df.select(*[nan_to_null(f"`{f.name}`").alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                      else F.col(f"`{f.name}`") for f in df.schema])
    out = out.coalesce(1) if single_file else out
    out.write.mode("overwrite").options(**_FORMAT).option("header", True).option("quoteAll", True).csv(path)
