"""Small helpers shared by the corpus operators: written intermediate tables and free column names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F, types as T

from gridlens.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    The files cut the lineage: later reads neither recompute the rows nor depend on the
    executors that made them, and values such as generated row ids stay fixed.
    """
    spark = df.sparkSession
    path = run_folder(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *bases: str) -> list[str]:
    """Column names starting with ``bases`` that ``df`` does not use, in any letter case."""
    taken = {c.lower() for c in df.columns}
    names = []
    for base in bases:
        while base.lower() in taken:
            base += "_"
        taken.add(base.lower())
        names.append(base)
    return names


def wider_schema(df: DataFrame, **types: T.DataType) -> T.StructType:
    """The schema of ``df`` followed by the given columns."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in types.items())])


# Bits that the hashes of a list share when it is sent to every task.
LIST_BITS = 1 << 25


def possibly_listed(df: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """The rows of ``df`` whose hash in ``column`` may be in the same column of ``listed``.

    No listed row is lost; a few others pass.  Before a join that drops most of the texts, this
    saves shuffling them: whatever the length of the list, each task gets ``LIST_BITS`` bits.
    """
    bits, place = free_names(df, "bits", "place")

    def split(rows: DataFrame) -> tuple[Column, Column]:
        slot = F.pmod(rows[column], F.lit(LIST_BITS))
        return F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")

    word, bit = split(listed)
    marks = listed.groupBy(word.alias(place)).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(bits))
    word, bit = split(df)
    return df.join(F.broadcast(marks), (word == marks[place]) & (F.getbit(marks[bits], bit) == 1), "left_semi")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))
