"""Shards of near-equal size: indivisible groups of equal texts, packed best fit decreasing.

Groups larger than ``1 / grain`` of a shard are placed one by one; the many smaller ones
are first bundled by hash.  Both kinds together number at most ``2 * shards * grain``
whatever the corpus holds, so the packing itself is a small local step, and its result is a
small table that is broadcast to the rows.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window, functions as F

from gridlens.llm.tables import whole_text, written

# Bytes counted for every row besides its text.
ROW_OVERHEAD = 16


class BinTree:
    """A balanced search tree (treap) of bins by free capacity."""

    def __init__(self):
        self.root, self._random = None, random.Random(0)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b

    def add(self, free: int, bin_no: int) -> None:
        left, right = self._split(self.root, (free, bin_no))
        self.root = self._merge(self._merge(left, [(free, bin_no), self._random.random(), None, None]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free capacity that still holds ``size``."""
        node, best = self.root, None
        while node is not None:
            if node[0][0] >= size:
                best, node = node[0], node[2]
            else:
                node = node[3]
        if best is not None:
            left, right = self._split(self.root, best)
            _, right = self._split(right, (best[0], best[1] + 1))
            self.root = self._merge(left, right)
        return best


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item; items are taken by falling size, a new bin opens when none fits."""
    tree, bins, n = BinTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take_tightest(sizes[i])
        if found is None:
            found, n = (max(capacity, sizes[i]), n), n + 1
        bins[i] = found[1]
        tree.add(found[0] - sizes[i], found[1])
    return bins


def balanced_bins(sizes: list[int], shards: int) -> list[int]:
    """Pack into ``shards`` bins at the least capacity that suffices, to within 1 in 10,000.

    An item larger than an equal share of what is left gets a bin of its own.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    bins, left, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) > left:
        bins[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    if not rest:
        return bins
    few, items = shards - alone, [sizes[i] for i in rest]
    low, high, best = left / few, None, None
    step = low / 10_000
    while high is None or high - low > low / 10_000:
        capacity = low + step if high is None else (low + high) / 2
        packed = best_fit_decreasing(items, int(capacity) + 1)
        if max(packed) < few:
            high, best = capacity, packed
        else:
            low = capacity
            step *= 2
    for i, b in zip(rest, best):
        bins[i] = alone + b
    return bins


def shard_documents(docs: DataFrame, shards: int, grain: int = 128) -> DataFrame:
    """Assign every row to one of ``shards`` shards with near-equal bytes; equal texts share a shard.

    A row's size is the bytes of its text plus ``ROW_OVERHEAD``.  Null texts have no bytes and
    go with the empty ones.  A group of equal texts that is larger than an equal share fills a
    shard alone.  An empty table gives no rows.

    Returns ``doc_id, size, text_crc32, shard, slot``; slots count 0, 1, 2, ... in each shard.
    """
    spark = docs.sparkSession
    text = whole_text()
    rows = written(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"))
    bundle = F.pmod("text_key", F.lit(shards * grain))
    # Above this size a group is placed alone; no more than shards * grain groups can be.
    big = F.col("size") > total / (shards * grain)
    items = (groups.groupBy(F.when(big, F.col("text_key")).alias("big_key"), F.when(~big, bundle).alias("bundle"))
             .agg(F.sum("size").alias("size")).orderBy("size", "big_key", "bundle").collect())
    bins = balanced_bins([r["size"] for r in items], shards)
    schema = "key long, shard int"
    alone = spark.createDataFrame([(r["big_key"], b) for r, b in zip(items, bins) if r["big_key"] is not None], schema)
    small = spark.createDataFrame([(r["bundle"], b) for r, b in zip(items, bins) if r["big_key"] is None], schema)
    placed = (rows.join(F.broadcast(alone.toDF("text_key", "own_shard")), "text_key", "left")
              .withColumn("bundle", bundle)
              .join(F.broadcast(small.toDF("bundle", "bundle_shard")), "bundle", "left")
              .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard")))
    return _number_rows(placed, shards)


def _number_rows(placed: DataFrame, shards: int, parts: int = 256) -> DataFrame:
    """Number the rows of each shard: within hashed parts of it, after the rows of the parts before."""
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("n", F.row_number().over(within)).join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("n") - 1).alias("slot")))
