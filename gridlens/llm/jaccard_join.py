"""Similarity self-join of documents on the Jaccard index of their word 5-grams.

Two documents are linked when their sets of distinct 5-grams have a Jaccard index of at
least 3/4.  The join is exact.  Its steps:

1. A pass over all texts counts n-grams in a hashed table of fixed size, which fixes one
   order of all n-grams, rare ones first.
2. Documents with equal sets form a class.  A class is indexed under the first quarter of
   its n-grams in that order; linked sets must share one of them.
3. Classes that share an n-gram are compared by three bounds: set sizes (length filter), what
   can still follow the shared n-gram (positional filter) and the parities of how many
   n-grams fall in each of ``PARTS`` ranges (suffix filter).  A very common n-gram is split into
   cells of bounded size.
4. Inside a cell only a spanning forest of the possible links leaves the task, closest pairs
   first.  Those are verified on the full sets, once per pair.  A second pass
   then verifies every remaining possible link between different components, so no
   component is missed and a large group of near copies never becomes all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.sorted_groups import whole_groups
from gridlens.llm.tables import free_names, possibly_listed, whole_text, written
from gridlens.llm.text_blocks import blocks, mix, word_hashes, word_spans
from gridlens.session import ship_package

WIDTH = 5
# Cells of the hashed n-gram counts, sent in SLICES parts.
CELL_BITS, SLICES = 20, 64
# Ranges of the suffix filter.
PARTS = 1024
# Classes compared side by side; n-grams shared by more are split into pairs of such blocks.
CELL_CLASSES = 1000
_LOW_BITS = 64 - CELL_BITS


def shingles(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Per text, the hashes of its word 5-grams; a text of 1 to 4 words has one, of all its words."""
    starts, ends, bounds = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    spread = np.uint64(0x9E3779B97F4A7C15)
    grams = np.zeros(max(len(words) - WIDTH + 1, 0), np.uint64)
    for k in range(WIDTH):
        grams = grams * spread + words[k:k + len(grams)]
    grams = mix(grams + np.uint64(WIDTH))
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WIDTH:
            yield grams[a:b - WIDTH + 1]
        elif b > a:
            short = np.zeros(1, np.uint64)
            for word in words[a:b]:
                short = short * spread + word
            yield mix(short + np.uint64(b - a))
        else:
            yield grams[:0]


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        for _, _, data, offsets in blocks(batch.column("text")):
            grams = np.concatenate([np.zeros(0, np.uint64), *shingles(data, offsets)])
            counts += np.bincount((grams >> np.uint64(_LOW_BITS)).astype(np.int64), minlength=len(counts))
    yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()),
                                      "counts": [part.tobytes() for part in np.split(counts, SLICES)]})


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
    for part, counts in sums.items():
        yield pa.RecordBatch.from_pydict({"slice": pa.array([part], pa.int32()), "counts": [counts.tobytes()]})


def gram_order(docs: DataFrame) -> np.ndarray:
    """For each cell the high bits of its n-grams' place in the common order, rare cells first."""
    schema = "slice int, counts binary"
    rows = (docs.select("text").mapInArrow(_count_cells, schema).repartition(SLICES, "slice")
            .mapInArrow(_add_cells, schema).collect())
    counts = [np.frombuffer(r["counts"], np.int64) for r in sorted(rows)] or [np.zeros(1 << CELL_BITS, np.int64)]
    return (np.log2(1.0 + np.concatenate(counts)) * 8192).astype(np.int64) << _LOW_BITS


def ordered_set(grams: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The distinct n-grams as 64-bit keys that sort in the common order."""
    cells = (grams >> np.uint64(_LOW_BITS)).astype(np.int64)
    return np.unique(order[cells] | (grams & np.uint64((1 << _LOW_BITS) - 1)).astype(np.int64))


def _class_of(keys: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))


def _possible(n_a, n_b, at_a, at_b, apart) -> np.ndarray:
    """Whether two sets can reach the threshold, by their sizes, positions and differing ranges."""
    least, most = np.minimum(n_a, n_b), np.maximum(n_a, n_b)
    overlap = (3 * (n_a + n_b) + 6) // 7
    reach = np.minimum(at_a, at_b) + 1 + np.minimum(n_a - at_a, n_b - at_b) - 1
    return (4 * least >= 3 * most) & (reach >= overlap) & (apart <= n_a + n_b - 2 * overlap)


def _forest(near: np.ndarray, apart: np.ndarray) -> list[tuple[int, int]]:
    """Closest links that connect all that ``near`` connects (Boruvka's algorithm)."""
    n = len(near)
    label, edges = np.arange(n), []
    cost = np.where(near, apart, np.iinfo(apart.dtype).max)
    while True:
        cost[label[:, None] == label[None, :]] = np.iinfo(apart.dtype).max
        partner = cost.argmin(1)
        best = cost[np.arange(n), partner]
        found = False
        for i in np.lexsort((np.arange(n), best)):
            if best[i] == np.iinfo(apart.dtype).max:
                break
            a, b = label[i], label[partner[i]]
            if a != b:
                label[label == max(a, b)] = min(a, b)
                edges.append((int(i), int(partner[i])))
                found = True
        if not found:
            return edges


def _links(batches: Iterator[pa.RecordBatch], across: bool) -> Iterator[pa.RecordBatch]:
    """Possible links inside each cell: a spanning forest, or all between different components."""
    for table, bounds in whole_groups(batches, "cell"):
        classes, n, at = (table.column(c).to_numpy() for c in ("class", "n", "at"))
        label = table.column("component").to_numpy() if across else classes
        parity = np.frombuffer(b"".join(table.column("parity").to_pylist()), np.uint64).reshape(len(n), -1)
        sizes = np.diff(bounds)
        first = bounds[:-1][sizes == 2]
        apart = np.bitwise_count(parity[first] ^ parity[first + 1]).sum(1, dtype=np.int64)
        good = _possible(n[first], n[first + 1], at[first], at[first + 1], apart) & (label[first] != label[first + 1])
        cells = table.column("cell").to_numpy()
        pairs = [(cells[first[good]], classes[first[good]], classes[first[good] + 1])]
        for a, b in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2]):
            if (label[a:b] == label[a]).all():
                continue
            apart = np.zeros((b - a, b - a), np.int16)
            for word in parity[a:b].T:
                apart += np.bitwise_count(word[:, None] ^ word[None, :])
            size, place = n[a:b], at[a:b]
            near = _possible(size[:, None], size[None, :], place[:, None], place[None, :], apart)
            near &= label[a:b, None] != label[None, a:b]
            i, j = (np.nonzero(np.triu(near)) if across
                    else np.array(_forest(near, apart), np.int64).reshape(-1, 2).T)
            pairs.append((cells[a:b][i], classes[a:b][i], classes[a:b][j]))
        cell, x, y = (np.concatenate(side) for side in zip(*pairs))
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))],
                                         names=["cell", "a", "b"])


def _described(docs: DataFrame, order) -> DataFrame:
    """Per document its class, set size, range parities and index keys, written to a table.

    Only the first document of a class in each task carries index keys.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for low, high, data, offsets in blocks(batch.column("text")):
                classes, sizes, parities, prefixes = [], [], [], []
                for grams in shingles(data, offsets):
                    keys = ordered_set(grams, order.value)
                    n, name = len(keys), _class_of(keys) if len(keys) else None
                    fresh = n > 0 and name not in seen
                    seen.add(name)
                    classes.append(name)
                    sizes.append(n)
                    prefixes.append(keys[:n - (3 * n + 3) // 4 + 1] if fresh else keys[:0])
                    ranges = (mix(keys.astype(np.uint64)) % np.uint64(PARTS)).astype(np.int64) if fresh else None
                    parities.append(np.packbits(np.bincount(ranges, minlength=PARTS) & 1).tobytes() if fresh else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), batch.column("text_key").slice(low, high - low),
                     pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(parities, pa.binary()), _lists(prefixes)],
                    names=["doc_id", "text_key", "class", "n", "parity", "keys"])

    rows = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return written(rows.mapInArrow(describe, f"doc_id {kind}, text_key long, class long, n long, parity binary, "
                                             "keys array<long>"), "shingle-classes")


def _cells(described: DataFrame) -> DataFrame:
    """Classes that share an index key, in cells of bounded size; keys shared by the same classes count once."""
    leaders = described.where(F.size("keys") > 0)
    listed = leaders.select("class", F.posexplode("keys").alias("at", "key")).repartition("key")
    listed = listed.groupBy("key", "class").agg(F.min("at").alias("at"))
    sharing = Window.partitionBy("key")
    shared = listed.select(
        "class", "at", F.count("*").over(sharing).alias("sharers"),
        F.bit_xor(F.xxhash64("class")).over(sharing).alias("who"),
        F.bit_xor(F.xxhash64("class", F.lit(1))).over(sharing).alias("who_else")).where("sharers > 1")
    groups = shared.groupBy("who", "who_else", "sharers", "class").agg(F.min("at").alias("at"))
    parity = leaders.groupBy("class").agg(F.min("n").alias("n"), F.min("parity").alias("parity"))
    n_blocks = F.ceil(F.col("sharers") / CELL_CLASSES).cast("int")
    own = F.pmod(F.xxhash64("class", F.lit(2)), n_blocks).cast("int")
    spread = (groups.join(parity, "class").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1))))
    cell = F.xxhash64("who", "who_else", F.least("own", "other"), F.greatest("own", "other"))
    return written(spread.select(cell.alias("cell"), "class", "n", "at", "parity"), "cells")


def _whole_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in blocks(texts):
        yield from map(np.unique, shingles(data, offsets))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of texts whose sets reach the threshold: 100 |A & B| >= 75 |A | B|."""
    for batch in batches:
        sets = zip(_whole_sets(batch.column("text_a")), _whole_sets(batch.column("text_b")))
        good = [7 * len(np.intersect1d(x, y, assume_unique=True)) >= 3 * (len(x) + len(y)) for x, y in sets]
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _verified(docs: DataFrame, described: DataFrame, pairs: DataFrame) -> DataFrame:
    """The linked ones of the written ``pairs`` of classes, judged on one whole text of each class.

    Only narrow rows choose these texts.  The choice is written first, so that Spark knows its size
    when it plans how to fetch them.
    """
    classes = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    chosen = written(described.join(classes, "class").groupBy("class").agg(F.min(F.struct("text_key", "doc_id")).alias("one"))
                     .select("class", F.col("one.text_key").alias("text_key"), F.col("one.doc_id").alias("chosen_id")), "chosen-texts")
    keyed = docs.select("doc_id", "text", F.xxhash64(whole_text()).alias("text_key"))
    keyed = possibly_listed(keyed, "text_key", chosen)
    texts = (keyed.join(chosen, (keyed["text_key"] == chosen["text_key"]) & F.col("doc_id").eqNullSafe(F.col("chosen_id")))
             .groupBy("class").agg(F.first("text").alias("text")))
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return written(both.select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long"), "links")


def _grouped(docs: DataFrame) -> DataFrame:
    """Per row its set size and the first document of its component."""
    spark = docs.sparkSession
    ship_package(spark)
    order = spark.sparkContext.broadcast(gram_order(docs))
    described = _described(docs, order)
    cells = _cells(described)

    def links(rows: DataFrame, across: bool) -> DataFrame:
        return (rows.repartition("cell").sortWithinPartitions("cell")
                .mapInArrow(lambda batches: _links(batches, across), "cell long, a long, b long"))

    forest = written(links(cells, across=False), "forest")
    tried = written(forest.select("a", "b").distinct(), "tried-links")
    sure = _verified(docs, described, tried)
    parts = connected_components(sure)
    # Where every link of a cell's forest held, nothing in the cell is left to connect.
    failed = tried.join(sure, ["a", "b"], "left_anti")
    unsettled = written(forest.join(failed, ["a", "b"], "left_semi").select("cell").distinct(), "unsettled-cells")
    named = cells.join(unsettled, "cell", "left_semi").join(parts.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    more = written(links(named, across=True).select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"), "more-links")
    parts = connected_components(sure.union(_verified(docs, described, more)))

    rows = (described.select("doc_id", "text_key", "n", "class")
            .join(parts.withColumnRenamed("node", "class"), "class", "left")
            .withColumn("component", F.coalesce("component", "class")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    least = rows.where("component is not null").groupBy("component").agg(first)
    return rows.join(least, "component", "left").select("doc_id", "text_key", "n", "first")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the document's
    own included; null ids are passed over unless a component has no other.  A null, empty or
    blank text has no n-grams and is linked with nothing.  Repeated rows are linked like any
    other equal texts.  Columns besides ``doc_id`` and ``text`` are not read.
    """
    return _grouped(docs).select("doc_id", F.col("n").alias("n_shingles"), F.when(
        F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def remove_near_copies(docs: DataFrame) -> DataFrame:
    """Of each group of linked documents only the one with the smallest id stays.

    Documents without words always stay; rows that repeat both id and text are one document.
    All columns are passed on.
    """
    key, = free_names(docs, "text_key")
    same = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key"))
    dropped = (_grouped(docs).where((F.col("n") > 0) & ~same)
               .select(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_key")).distinct())
    keyed = docs.withColumn(key, F.xxhash64(whole_text()))
    return (keyed.join(dropped, F.col("doc_id").eqNullSafe(F.col("dropped_id"))
                       & (F.col(key) == F.col("dropped_key")), "left_anti")
            .dropDuplicates(["doc_id", key]).drop(key))
