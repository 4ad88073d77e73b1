"""Exact deduplication of documents, with frequent texts taken out before the shuffle.

Two texts are equal when they are identical after all ASCII white space is deleted.  A
Misra-Gries pass names the digests that may be frequent; their groups are counted exactly
and the confirmed ones, at most ``1 / support`` rows, are broadcast, so copies of a text
that fills a large share of the corpus are settled where they are read.  All other digests
are grouped by an ordinary shuffle, in which no group can be larger than ``support`` of
the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.llm.tables import free_names, whole_text, written


def text_digest(column: str = "text") -> Column:
    """SHA-256 (lowercase hex) of the text without ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(whole_text(column), r"[\x20\x09-\x0D]+", "").cast("binary"), 256)


def find_copies(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """Decide for every document whether it stays.

    Of equal texts the row with the most code points stays, then the one with the smallest
    ``doc_id``; null ids come last, and of rows alike in both exactly one stays.  Null and
    empty texts are equal to each other.  An empty table gives no rows; other columns are
    not read.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, n_points``.
    """
    rows = written(docs.select(
        "doc_id", text_digest().alias("text_sha256"),
        F.char_length(whole_text()).cast("long").alias("n_points"),
        F.monotonically_increasing_id().alias("row_id")), "digests")
    rows = rows.withColumn("rank", F.struct(
        (-F.col("n_points")).alias("size"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id"))

    frequent = rows.stat.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = (rows.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256")
               .agg(F.count("*").alias("group_size"), F.min("rank").alias("best"))
               .where(F.col("group_size") >= support * rows.count()))
    marked = rows.join(F.broadcast(winners), "text_sha256", "left")
    group = Window.partitionBy("text_sha256")
    rest = (marked.where("group_size is null")
            .withColumn("group_size", F.count("*").over(group))
            .withColumn("best", F.min("rank").over(group)))
    return marked.where("group_size is not null").unionByName(rest).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("best.row_id") == F.col("row_id")).alias("kept"), "text_sha256", "n_points")


def remove_copies(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """The documents without exact copies, with the columns they came with.

    Rows meet their decision on digest, id and length together, so the copies of a frequent
    text spread over all tasks.
    """
    digest, points = free_names(docs, "text_digest", "text_points")
    keep = find_copies(docs, support).where("kept").select(
        F.col("text_sha256").alias("k_digest"), F.col("doc_id").alias("k_id"), F.col("n_points").alias("k_points"))
    keyed = docs.withColumn(digest, text_digest()).withColumn(points, F.char_length(whole_text()).cast("long"))
    keys = [digest, points, "doc_id"]
    return (keyed.join(keep, (F.col(digest) == F.col("k_digest")) & (F.col(points) == F.col("k_points"))
                       & F.col("doc_id").eqNullSafe(F.col("k_id")), "left_semi")
            .dropDuplicates(keys).select(*[F.col(f"`{c}`") for c in docs.columns]))
