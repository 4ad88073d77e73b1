"""Removal of long byte strings that occur more than once in the corpus.

Every string of ``LENGTH`` bytes that starts at two or more places is removed wherever it
stands.  Comparing all suffixes of a corpus with each other is out of reach, so suffixes are
first dealt to buckets by content: in each window of ``LENGTH`` bytes the ``GRAM``-byte
string with the lowest hash is its anchor, so equal windows have equal anchors at equal
offsets.  Neighbouring windows with one anchor form a run.

* Runs whose bytes are equal as a whole are repeated as a whole, and need no more work.
* Other runs whose anchor occurs again are sorted as suffixes, per anchor and offset, by a
  merge sort.  Two suffixes are compared by their common extension, which a binary search
  over prefix polynomial hashes finds in a logarithmic number of steps; neighbours that
  agree on ``LENGTH`` bytes are then checked byte by byte.
* An anchor with very many different runs, as in a passage that many texts quote, is first dealt
  to narrower buckets: by a range of offsets and by the bytes that all windows of that range have
  in common.  Stretches that are equal byte for byte are settled there at once, those with
  nothing like them are dropped, and a bucket that is still large is dealt again by ranges a
  quarter as long, down to single windows.  So no task has to hold all runs of a passage.

Texts that are equal as a whole are repeated as a whole and enter the search only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from gridlens.llm.sorted_groups import whole_groups
from gridlens.llm.tables import free_names, possibly_listed, whole_text, wider_schema, written
from gridlens.llm.text_blocks import blocks, mix, powers, prefix_hashes, span_hashes
from gridlens.session import ship_package

LENGTH = 200
GRAM = 32
# Cells with more different runs than this are dealt to narrower ones before they are sorted.
HOT_RUNS = 256
# Anchor offsets that share a cell after the first such deal.
WIDEST = 64
# Bytes searched and sorted at once; the arrays of one step take up to a hundred times as much memory.
SEARCH_BYTES, SORT_BYTES = 1 << 20, 2 << 20


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each window of ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    np.minimum.accumulate(table[:, ::-1], axis=1, out=table[:, ::-1])
    return np.minimum(padded[:n], ahead[width - 1:width - 1 + n])


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``text, start, windows, anchor offset, anchor hash, hash of all bytes`` of each run in a block."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),) * 2
    prefix = prefix_hashes(data)
    grams = mix((prefix[GRAM:] - prefix[:-GRAM]) * powers(len(prefix), inverse=True)[:len(prefix) - GRAM])
    # The position in the low half makes the leftmost of equal hashes the anchor.
    anchor = _sliding_least((grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1)
    anchor = (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(offsets)
    inside = np.ones(len(anchor), bool)
    ends = offsets[1:][sizes > 0]
    for low, high in zip(np.maximum(np.maximum(ends - LENGTH + 1, 0), offsets[:-1][sizes > 0]), ends):
        inside[low:high] = False
    if not inside.any():
        return window_runs(data[:0], offsets)
    # Windows of two texts are never neighbours, as those across the border are left out.
    joined = inside[1:] & inside[:-1] & (anchor[1:] == anchor[:-1])
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~joined
    last[:-1] &= ~joined
    begin = np.flatnonzero(first)
    windows = np.flatnonzero(last) - begin + 1
    text = np.searchsorted(offsets, begin, "right") - 1
    return (text, begin - offsets[text], windows, anchor[begin] - begin, grams[anchor[begin]],
            mix(span_hashes(prefix, begin, begin + windows - 1 + LENGTH)))


class SuffixSorter:
    """Merge sort of suffixes of one buffer, compared on at most ``LENGTH`` bytes."""

    def __init__(self, data: np.ndarray):
        self.data, self.prefix, self.powers = data, prefix_hashes(data), powers(len(data))

    def extension(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the common start of the suffixes at ``x`` and ``y``, by binary search."""
        common = np.zeros(len(x), np.int64)
        from_x, from_y = self.prefix[x], self.prefix[y]
        power_x, power_y = self.powers[x], self.powers[y]
        step = 1 << (LENGTH.bit_length() - 1)
        while step:
            longer = np.minimum(common + step, LENGTH)
            same = (self.prefix[x + longer] - from_x) * power_y == (self.prefix[y + longer] - from_y) * power_x
            common = np.where(same, longer, common)
            step >>= 1
        return common

    def before(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``x`` sorts before that at ``y``."""
        common = self.extension(x, y)
        last = np.minimum(common, LENGTH - 1)
        return (common < LENGTH) & (self.data[x + last] < self.data[y + last])

    def sort(self, suffixes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sort the suffixes of each bucket ``bounds[i]`` to ``bounds[i + 1]``; equal ones keep their order."""
        out = suffixes.copy()
        begin = np.repeat(bounds[:-1], np.diff(bounds))
        end = np.repeat(bounds[1:], np.diff(bounds))
        place = np.arange(len(out))
        width = 1
        while width < np.diff(bounds).max(initial=0):
            at = place[end - begin > width]
            own = (at - begin[at]) // width
            left = own % 2 == 0
            low = begin[at] + np.where(left, own + 1, own - 1) * width
            high = np.minimum(low + width, end[at])
            low = np.minimum(low, high)
            first = low.copy()
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                mine, other = out[at[open_]], out[middle]
                is_left = left[open_]
                # Right elements go after equal left ones.
                less = self.before(np.where(is_left, other, mine), np.where(is_left, mine, other)) == is_left
                low[open_] = np.where(less, middle + 1, low[open_])
                high[open_] = np.where(less, high[open_], middle)
            run = begin[at] + own // 2 * 2 * width
            target = run + (at - begin[at]) % width + (low - first)
            out[target] = out[at]
            width *= 2
        return out

    def equal(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Byte comparison of ``LENGTH`` bytes at ``x`` and ``y``."""
        out = np.zeros(len(x), bool)
        for i in range(0, len(x), 20_000):
            span = np.arange(LENGTH)
            out[i:i + 20_000] = (self.data[x[i:i + 20_000, None] + span] == self.data[y[i:i + 20_000, None] + span]).all(1)
        return out


def repeated_windows(data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Which suffixes share their first ``LENGTH`` bytes with another one of the same bucket."""
    order = np.argsort(buckets, kind="stable")
    named = buckets[order]
    bounds = np.concatenate([[0], np.flatnonzero(named[1:] != named[:-1]) + 1, [len(named)]])
    several = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    order, sizes = order[several], np.diff(bounds)[np.diff(bounds) > 1]
    found = np.zeros(len(suffixes), bool)
    if not len(order):
        return found
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    sorter = SuffixSorter(data)
    index = np.full(len(data), -1)
    index[suffixes[order]] = order
    ranked = sorter.sort(suffixes[order], bounds)
    inner = np.ones(len(ranked), bool)
    inner[bounds[1:-1]] = inner[0] = False
    second = np.flatnonzero(inner)
    x, y = ranked[second - 1], ranked[second]
    same = sorter.extension(x, y) == LENGTH
    x, y = x[same], y[same]
    # Where a pair continues the pair one byte before, only its last byte is new.
    by_place = np.lexsort((y, x))
    x, y = x[by_place], y[by_place]
    follows = np.zeros(len(x), bool)
    follows[1:] = (x[1:] == x[:-1] + 1) & (y[1:] == y[:-1] + 1)
    good = sorter.data[x + LENGTH - 1] == sorter.data[y + LENGTH - 1]
    good[~follows] = sorter.equal(x[~follows], y[~follows])
    found[index[x[good]]] = found[index[y[good]]] = True
    return found


def _runs(docs: DataFrame) -> DataFrame:
    """The runs of all texts; of equal texts in one task only the first is read."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            fresh = np.zeros(len(keys), bool)
            for i, key in enumerate(keys.tolist()):
                fresh[i] = key not in seen
                seen.add(key)
            keys = keys[fresh]
            for low, _, data, offsets in blocks(batch.column("text").filter(pa.array(fresh)), SEARCH_BYTES):
                text, start, windows, lead, anchor, whole = window_runs(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[low + text]), pa.array(start), pa.array(windows.astype(np.int32)),
                     pa.array(lead.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["text_key", "start", "windows", "lead", "cell", "whole"])

    return docs.select("text_key", "text").where(F.octet_length("text") >= LENGTH).mapInArrow(
        find, "text_key long, start long, windows int, lead int, cell long, whole long")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of each cell and return the repeated stretches."""
    for table, bounds in whole_groups(batches, "cell"):
        keys, starts, windows, lead = (table.column(c).to_numpy() for c in ("text_key", "start", "windows", "lead"))
        parts = table.column("bytes").to_pylist()
        cell = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        low = 0
        while low < len(keys):
            # Whole cells, up to a bounded number of bytes, are sorted together.
            size = np.cumsum([len(p) for p in parts[low:]])
            high = low + max(1, int(np.searchsorted(size, SORT_BYTES)))
            high = int(bounds[np.searchsorted(bounds, min(high, len(keys)), "left")])
            # One place may be listed twice when its text stands in the table twice.
            _, rows = np.unique(np.stack([cell[low:high], keys[low:high], starts[low:high]]), axis=1, return_index=True)
            rows = rows + low
            data = np.frombuffer(b"".join(parts[i] for i in rows), np.uint8)
            base = np.cumsum([0, *(len(parts[i]) for i in rows)])[:-1]
            count = windows[rows]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            row = np.repeat(np.arange(len(rows)), count)
            found = repeated_windows(data, base[row] + step, cell[rows][row] * (1 << 20) + lead[rows][row] - step)
            low, hit = high, np.flatnonzero(found)
            if not len(hit):
                continue
            new = np.ones(len(hit), bool)
            new[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(hit)) - 1
            begin = starts[rows][row[hit[first]]] + step[hit[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[rows][row[hit[first]]]), pa.array(begin),
                 pa.array(begin + step[hit[last]] - step[hit[first]] + LENGTH)], names=["text_key", "low", "high"])


PIECE = "cell long, text_key long, start long, windows int, lead int, bytes binary"


def _piece_batch(pieces: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    columns = zip(*pieces) if pieces else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                      names=["cell", "text_key", "start", "windows", "lead", "bytes"])


def _cut_out(key: str):
    """A function for the bytes of the wanted runs; of equal texts in one task only the first is cut."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            pieces, size = [], 0
            for name, text, runs in zip(*(batch.column(c) for c in (key, "text", "found_runs"))):
                name = name.as_py()
                if name in seen:
                    continue
                seen.add(name)
                data = text.as_py().encode("utf-8")
                for run in runs.as_py():
                    part = data[run["start"]:run["start"] + run["windows"] - 1 + LENGTH]
                    pieces.append((run["cell"], name, run["start"], run["windows"], run["lead"], part))
                    size += len(part)
                    if size > 16 << 20:
                        yield _piece_batch(pieces)
                        pieces, size = [], 0
            yield _piece_batch(pieces)
    return cut


def _deal(width: int):
    """A function that deals the windows of pieces to cells of ``width`` anchor offsets and equal common bytes."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for piece in batch.to_pylist():
                data, lead, end = piece["bytes"], piece["lead"], piece["lead"] - piece["windows"] + 1
                for low in range(end // width * width, lead + 1, width):
                    high = min(low + width - 1, LENGTH - GRAM)
                    # All windows with their anchor at an offset from low to high hold these bytes.
                    common = data[lead - low:lead - high + LENGTH]
                    cell = hashlib.blake2b(common, digest_size=8, salt=low.to_bytes(2, "little")).digest()
                    first, last = min(high, lead), max(low, end)
                    skip, windows = lead - first, first - last + 1
                    pieces.append((int.from_bytes(cell, "little", signed=True), piece["text_key"], piece["start"] + skip,
                                   windows, first, data[skip:skip + windows - 1 + LENGTH]))
            yield _piece_batch(pieces)
    return deal


def _kinds(pieces: DataFrame, content: str) -> tuple[DataFrame, DataFrame]:
    """The stretches of pieces that equal another one, and one piece of each kind in cells with several ``kinds``.

    Pieces of a cell are of one kind when ``content`` and their place around the anchor are equal.
    """
    alike = ["cell", "lead", "windows", content]
    kinds = written(pieces.groupBy(alike).agg(
        F.count("*").alias("same"), F.min(F.struct("text_key", "start")).alias("one")), "kinds")
    repeated = pieces.join(kinds.where("same > 1"), alike, "left_semi").select(
        "text_key", F.col("start").alias("low"), (F.col("start") + F.col("windows") - 1 + LENGTH).alias("high"))
    several = kinds.groupBy("cell").agg(F.count("*").alias("kinds")).where("kinds > 1")
    return repeated, kinds.join(several, "cell").select(*alike, "kinds", "one.text_key", "one.start")


def repeated_stretches(docs: DataFrame, key: str) -> DataFrame:
    """``text_key, low, high``: byte ranges covered by repeated strings, for texts that occur once.

    ``key`` is the column of ``docs`` with the hash of the text.
    """
    runs = written(_runs(docs.select(F.col(key).alias("text_key"), "text")), "runs")
    # A written list lets Spark split a frequent cell in the join, which it can't where the list is counted beside it.
    shared = written(runs.groupBy("cell").count().where("count > 1").select("cell"), "shared-cells")
    found, wanted = _kinds(written(runs.join(shared.hint("merge"), "cell", "left_semi"), "shared-runs"), "whole")
    crowded = F.col("kinds") > HOT_RUNS

    def listed(chosen: DataFrame) -> DataFrame:
        # Written first, so that Spark knows its size when it plans the join.
        return written(chosen.groupBy("text_key").agg(F.collect_list(F.struct("start", "windows", "lead", "cell")))
                       .toDF(key, "found_runs"), "listed-runs")

    def compared(pieces: DataFrame) -> DataFrame:
        return (pieces.select("cell", "text_key", "start", "windows", "lead", "bytes").repartition("cell")
                .sortWithinPartitions("cell").mapInArrow(_compare, "text_key long, low long, high long"))

    # Whole rows are shuffled for this join, which serves the last join of the texts too.
    cut_out = _cut_out(key)
    found = found.union(compared(docs.join(listed(wanted.where(~crowded)).hint("merge"), key).mapInArrow(cut_out, PIECE)))
    rest, width = wanted.where(crowded), WIDEST
    while not rest.isEmpty():
        deal = _deal(width)
        if width == WIDEST:
            crowds = listed(rest)
            pieces = possibly_listed(docs, key, crowds).join(crowds, key).mapInArrow(lambda batches, deal=deal: deal(cut_out(batches)), PIECE)
        else:
            pieces = rest.select("cell", "text_key", "start", "windows", "lead", "bytes").mapInArrow(deal, PIECE)
        repeated, wanted = _kinds(written(pieces, "pieces"), "bytes")
        found = found.union(repeated).union(compared(wanted.where(~crowded)))
        rest, width = wanted.where(crowded), width // 4
    return found


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Add ``kept_bytes``, the text without its repeated stretches, and ``removed_spans``.

    ``removed_spans`` is an array of ``low, high`` byte ranges, apart from each other and in
    order.  Texts are UTF-8 bytes; null counts as empty, and a text shorter than ``LENGTH``
    keeps all.  Of equal texts that long every copy is removed whole, repeated rows included.
    All other columns are passed on; the new ones get longer names if theirs are taken.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept, spans = free_names(docs, "kept_bytes", "removed_spans")
    key, ranges = free_names(docs, "text_key", "found_ranges")
    keyed = docs.withColumn(key, F.xxhash64(whole_text()))
    copies = (keyed.groupBy(key).count().where("count > 1")
              .select(key, F.lit(0).cast("long").alias("low"), F.lit(None).cast("long").alias("high")))
    found = (repeated_stretches(keyed, key).union(copies).groupBy("text_key")
             .agg(F.array_sort(F.collect_list(F.struct("low", "high"))).alias(ranges)))
    joined = keyed.join(found.withColumnRenamed("text_key", key).hint("merge"), key, "left")
    width = len(docs.columns)
    span = T.ArrayType(T.StructType([T.StructField("low", T.LongType()), T.StructField("high", T.LongType())]))
    arrow_span = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest, gone = [], []
            for text, spots in zip(batch.column("text").to_pylist(), batch.column(ranges).to_pylist()):
                data, merged = (text or "").encode("utf-8"), []
                for r in spots or []:
                    low, high = r["low"], len(data) if r["high"] is None else r["high"]
                    if high - low < LENGTH:
                        continue
                    if merged and low <= merged[-1]["high"]:
                        merged[-1]["high"] = max(merged[-1]["high"], high)
                    else:
                        merged.append({"low": low, "high": high})
                edges = [0, *(x for m in merged for x in (m["low"], m["high"])), len(data)]
                rest.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                gone.append(merged)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:width + 1], pa.array(rest, pa.binary()), pa.array(gone, arrow_span)],
                names=[*batch.schema.names[1:width + 1], kept, spans])

    return joined.mapInArrow(remove, wider_schema(docs, **{kept: T.BinaryType(), spans: span}))
