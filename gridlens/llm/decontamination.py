"""Benchmark decontamination: documents that hold a benchmark item, also a slightly edited one.

A text matches an item where some stretch of it turns into the item by at most ``TOLERANCE``
edits per item word (a word put in, left out or replaced).  Items of fewer than ``LEAST_WORDS``
words match only word for word.  Case, punctuation and line breaks do not count; in scripts
written without spaces, such as Chinese, each character is a word.  Every match is found, in three steps:

* An item that may have ``k`` edits is cut into ``k + 1`` pieces.  Each edit touches one piece
  at most, so every match holds some piece word for word; the pieces are looked up by hash.
* Around each piece found, the text must hold enough words of the item.
* The edit distance is then computed exactly, for all starts near the piece at once.

Items are broadcast in blocks of at most ``ITEMS_PER_PASS``, one pass over the texts for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridlens.llm.tables import free_names, whole_text, written
from gridlens.llm.text_blocks import blocks, spoken_word_spans, word_hashes
from gridlens.session import ship_package

TOLERANCE = 0.2
# Items with fewer words would match by chance if they could have edits.
LEAST_WORDS = 8
ITEMS_PER_PASS = 20_000
# Cells of the edit distance tables that are filled together.
TABLE_CELLS = 4_000_000


def allowed_edits(words: int) -> int:
    """How many edits a match of an item of so many words may have."""
    return int(TOLERANCE * words) if words >= LEAST_WORDS else 0


def _sequence_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words."""
    count = len(words) - size + 1
    keys = np.zeros(max(count, 0), np.uint64)
    for i in range(size if count > 0 else 0):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count].astype(np.uint64)
    return keys


class ItemIndex:
    """Benchmark items, each a sequence of word numbers, and the hashed pieces they are found by."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids, self.words = [], []
        for name, text in zip(ids, texts):
            hashes = _words(pa.array([text]))[0]
            if len(hashes):
                self.ids.append(name)
                self.words.append(hashes)
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.words]))
        self.words = [self.numbers(w) for w in self.words]
        self.edits = np.array([allowed_edits(len(w)) for w in self.words], np.int64)
        flat = np.concatenate([np.zeros(0, np.int64), *self.words])
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        begin = 0
        for item, (words, edits) in enumerate(zip(self.words, self.edits.tolist())):
            cuts = [i * len(words) // (edits + 1) for i in range(edits + 2)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                pieces.setdefault(high - low, []).append((begin + low, item, low))
            begin += len(words)
        # By number of words: the sorted keys of the pieces, their items and their places in them.
        self.pieces = {}
        for size, rows in pieces.items():
            at, items, places = np.array(rows, np.int64).T
            keys = _sequence_keys(flat, size)[at]
            order = np.argsort(keys, kind="stable")
            self.pieces[size] = keys[order], items[order], places[order]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Place in the vocabulary plus one; 0 for a word that no item has."""
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == hashes, at + 1, 0) if len(self.vocabulary) else np.zeros(len(hashes), int)

    def _near_pieces(self, words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """``item * len(words) + place``: matches start at most ``edits`` before and ``3 * edits`` after the place."""
        known = np.concatenate([[0], np.cumsum(words > 0)])
        out = [np.zeros(0, np.int64)]
        for size, (keys, items, places) in self.pieces.items():
            at = np.arange(max(len(words) - size + 1, 0))
            at = at[(known[at + size] - known[at] == size) & (at + size <= last[at])]
            looked = _sequence_keys(words, size)[at]
            low = np.searchsorted(keys, looked, "left")
            count = np.searchsorted(keys, looked, "right") - low
            hit = np.flatnonzero(count)
            total = count[hit]
            piece = np.repeat(low[hit] - np.cumsum(total) + total, total) + np.arange(total.sum())
            text, item = np.repeat(first[at[hit]], total), items[piece]
            begin = np.maximum(np.repeat(at[hit], total) - places[piece] - text, 0)
            # Pieces of one match lie close together; a common place spares computing it for each.
            reach = 2 * self.edits[item] + 1
            out.append(np.unique(item * len(words) + text + begin // reach * reach))
        return np.unique(np.concatenate(out))

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """``text, item, distance, start, end`` of the closest match of each item in each text.

        Text i has the words ``bounds[i]`` to ``bounds[i + 1]``.  Of equally close matches the first counts.
        """
        first, last = (np.repeat(b, np.diff(bounds)) for b in (bounds[:-1], bounds[1:]))
        near = self._near_pieces(words, first, last)
        items, places = near // max(len(words), 1), near % max(len(words), 1)
        cuts = np.flatnonzero(np.diff(items, prepend=-1, append=-1))
        for low, high in zip(cuts[:-1], cuts[1:]):
            item = int(items[low])
            starts, distance = self._closest_starts(item, words, places[low:high], first, last)
            text = np.searchsorted(bounds, starts, "right") - 1
            order = np.lexsort((starts, distance, text))
            best = order[np.diff(text[order], prepend=-1) != 0]
            for part in np.array_split(best, len(best) * 2 * len(self.words[item]) // TABLE_CELLS + 1):
                _, ends = edit_distances(self.words[item], words, starts[part], last[starts[part]])
                for match in zip(text[part], distance[part], starts[part], ends):
                    yield int(match[0]), item, *map(int, match[1:])

    def _closest_starts(self, item: int, words: np.ndarray, places: np.ndarray, first: np.ndarray,
                        last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start and the edit distance of the closest match near each place that has one."""
        wanted, edits = self.words[item], int(self.edits[item])
        own = np.zeros(len(self.vocabulary) + 1, bool)
        own[wanted] = True
        span = np.arange(len(wanted) + 5 * edits)[:, None] - edits
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for part in np.array_split(places, len(places) * len(span) // TABLE_CELLS + 1):
            at = part + span
            text = np.where((at >= first[part]) & (at < last[part]), words[np.clip(at, 0, len(words) - 1)], 0)
            enough = np.count_nonzero(own[text], axis=0) >= len(wanted) - edits
            part, at = part[enough], at[:4 * edits + 1, enough]
            if not len(part):
                continue
            distance = _distances_by_start(wanted, text[:, enough])[:4 * edits + 1]
            distance[(at < first[part]) | (at >= last[part])] = len(wanted) + 1
            best = distance.argmin(0), np.arange(len(part))
            good = distance[best] <= edits
            out.append((at[best][good], distance[best][good]))
        return np.concatenate([o[0] for o in out]), np.concatenate([o[1] for o in out])


def _distances_by_start(item: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Least edit distance of ``item`` to a stretch from each row of ``texts``, which has one text per column."""
    # Read backwards, a stretch may begin anywhere and the last line of the table has its start.
    texts = texts[::-1].astype(np.int32)
    line = np.arange(len(texts) + 1, dtype=np.int32)[:, None]
    row = np.zeros((len(texts) + 1, texts.shape[1]), np.int32)
    for i, word in enumerate(item[::-1]):
        new = np.empty_like(row)
        new[0] = i + 1
        new[1:] = np.minimum(row[:-1] + (texts != word), row[1:] + 1)
        row = np.minimum.accumulate(new - line, axis=0) + line
    return row[::-1]


def edit_distances(item: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edit distance of ``item`` to a stretch from each start, and the end of that stretch."""
    width = len(item) + int(TOLERANCE * len(item)) + 1
    column = np.arange(width + 1)
    at = starts[:, None] + column[:-1]
    text = np.where(at < ends[:, None], words[np.minimum(at, len(words) - 1)], -1)
    row = np.broadcast_to(column, (len(starts), width + 1)).copy()
    for i, word in enumerate(item):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(row[:, :-1] + ((text != word) | (word == 0)), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - column, axis=1) + column
    row[:, 1:][text < 0] = len(item) + width
    best = row.argmin(1)
    return row[np.arange(len(starts)), best], starts + best


def _words(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for _, _, data, offsets in blocks(texts):
        starts, ends, bounds = spoken_word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends)
        out += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    return out


def _best_per_text(index: ItemIndex, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """``text, item, distance, start, end`` of the closest match of each item in each text, in code points."""
    starts, ends, bounds = spoken_word_spans(data, offsets)
    words = index.numbers(word_hashes(data, starts, ends))
    for text, item, distance, start, end in index.search(words, bounds):
        low, high = starts[start], ends[max(end - 1, start)]
        leads = (data[offsets[text]:high] & 0xC0) != 0x80
        yield text, item, distance, int(leads[:low - offsets[text]].sum()), int(leads.sum())


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, distance, start, end, text_key``: the closest place of each item in each document.

    ``distance`` counts word edits; ``start`` and ``end`` are code points of the text.  Documents
    without a match give no row, nor do null or empty texts.  Items that are null or hold no
    word have nothing to search for; repeated items are reported one by one.
    Repeated documents give repeated rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.where("text is not null").select("item_id", "text")
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id "
              f"{benchmark.schema['item_id'].dataType.simpleString()}, distance int, start long, end long, text_key long")
    rows = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def search(number: int) -> DataFrame:
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["item_id"] for r in block], [r["text"] for r in block]))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, _, data, offsets in blocks(batch.column("text")):
                    found = list(_best_per_text(index.value, data, offsets))
                    text = pa.array([low + f[0] for f in found], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(text), pa.array([index.value.ids[f[1]] for f in found], id_type),
                         pa.array([f[2] for f in found], pa.int32()), pa.array([f[3] for f in found], pa.int64()),
                         pa.array([f[4] for f in found], pa.int64()), batch.column("text_key").take(text)],
                        names=["doc_id", "item_id", "distance", "start", "end", "text_key"])
        return rows.mapInArrow(scan, schema)

    id_type = pa.string() if benchmark.schema["item_id"].dataType.simpleString() == "string" else pa.int64()
    return reduce(DataFrame.union, map(search, range(passes)))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; null texts stay."""
    key, = free_names(docs, "text_key")
    found = written(find_benchmark_items(docs, benchmark).select("text_key").distinct(), "contaminated")
    return (docs.withColumn(key, F.xxhash64(whole_text()))
            .join(found.toDF("found_key"), F.col(key) == F.col("found_key"), "left_anti").drop(key))
