"""Packing of documents into token sequences along a space-filling curve.

Each document becomes token ids and a vector of hashed token counts, projected to
``DIMENSIONS`` numbers.  Their place on a Hilbert curve orders the documents, so that
neighbours have similar wording.  The documents then form one stream of tokens in that
order, cut every ``length`` tokens: only the last sequence has room left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from gridlens.llm.tables import written
from gridlens.session import ship_package

DIMENSIONS, CURVE_BITS = 4, 12
HASHED_COUNTS = 256
# Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with integer coordinates below ``2 ** bits``."""
    axes = points.astype(np.int64).T.copy()
    n = len(axes)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(n):
            up = (axes[i] & high) > 0
            swap = (axes[0] ^ axes[i]) & low
            axes[0] ^= np.where(up, low, swap)
            axes[i] ^= np.where(up, 0, swap)
    for i in range(1, n):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[n - 1] & (1 << level), (1 << level) - 1, 0)
    axes ^= turn
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (axes[i] >> level & 1)
    return key


class WordEncoder:
    """Token ids of whole texts, for tokenizers that never join words over white space.

    Each distinct word is encoded once and remembered; ids are bytes of ``dtype``.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        # A special token that separates words, so that many are encoded in one call.
        added = self.tokenizer.get_added_tokens_decoder()
        self.gap_id, self.gap = next(((i, t.content) for i, t in added.items() if t.special), (None, None))

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {}
            self._learn([w for w in set(words) if w not in self.known])
            return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        alone = [w for w in words if self.gap is None or "<" in w]
        for word, coded in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[word] = np.array(coded.ids, self.dtype).tobytes()
        if len(alone) < len(words):
            together = [w for w in words if "<" not in w]
            coded, = self.tokenizer.encode_batch_fast([self.gap.join(together)], add_special_tokens=False)
            ids = np.array(coded.ids, self.dtype)
            gaps = np.flatnonzero(ids == self.gap_id)
            coded, size = ids.tobytes(), self.dtype.itemsize
            starts, ends = [0, *((gaps + 1) * size).tolist()], [*(gaps * size).tolist(), len(coded)]
            self.known.update((w, coded[a:b]) for w, a, b in zip(together, starts, ends, strict=True))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, so that tasks share the words it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def _token_table(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        random = np.random.default_rng(11)
        bucket = random.integers(0, HASHED_COUNTS, 1 << 8 * encoder.dtype.itemsize if encoder.dtype.itemsize == 2
                                 else encoder.tokenizer.get_vocab_size())
        project = random.standard_normal((HASHED_COUNTS, DIMENSIONS))
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                ids = [encoder.encode(text or "") + end for text in part.column("text").to_pylist()]
                counts = np.array([np.bincount(bucket[np.frombuffer(i, encoder.dtype)], minlength=HASHED_COUNTS)
                                   for i in ids], float)
                vectors = counts / np.sqrt((counts ** 2).sum(1, keepdims=True)) @ project
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()),
                     pa.array([len(i) // encoder.dtype.itemsize for i in ids], pa.int64()),
                     *(pa.array(v) for v in vectors.T)],
                    names=["doc_id", "ids", "doc_tokens", *(f"v{i}" for i in range(DIMENSIONS))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "".join(f", v{i} double" for i in range(DIMENSIONS))
    tokens = docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, doc_tokens long{columns}")
    return written(tokens.withColumn("row_id", F.monotonically_increasing_id()), "tokens")


def _curve_offsets(tokens: DataFrame) -> DataFrame:
    """``row_id, first``: tokens before each document when all stand in order of the curve."""
    axes = [f"v{i}" for i in range(DIMENSIONS)]
    spread = tokens.agg(*[f(c).alias(f"{n}_{c}") for c in axes for n, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    mean, deviation = (np.array([spread[f"{n}_{c}"] or 0.0 for c in axes]) for n in ("mean", "dev"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.stack([batch.column(c).to_numpy() for c in axes], 1)
            # The logistic curve spreads the values of each axis nearly evenly over its cells.
            even = 1 / (1 + np.exp(-1.7 * np.clip((points - mean) / np.maximum(deviation, 1e-9), -20, 20)))
            cells = np.minimum((even * (1 << CURVE_BITS)).astype(np.int64), (1 << CURVE_BITS) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), batch.column("doc_tokens"),
                                              pa.array(hilbert_keys(cells))], names=["row_id", "doc_tokens", "place"])

    placed = (tokens.select("row_id", "doc_tokens", *axes).mapInArrow(place, "row_id long, doc_tokens long, place long")
              .repartitionByRange("place", "row_id").withColumn("part", F.spark_partition_id()))
    placed = written(placed, "curve")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("doc_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part").orderBy("place", "row_id").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumn("upto", F.sum("doc_tokens").over(within)).join(F.broadcast(parts), "part")
            .select("row_id", (F.col("earlier") + F.col("upto") - F.col("doc_tokens")).alias("first")))


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row per piece of a document.

    A document is its token ids followed by ``end_id``; null and empty texts are that id alone.
    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: ``start`` counts the
    document's tokens before the piece, ``offset`` the tokens before it in its sequence, and ``ids`` are
    little-endian unsigned 32-bit numbers.  The tokenizer file must be one that treats white
    space only as a gap between words.  Repeated rows are packed like any others; an empty table gives
    no rows.
    """
    ship_package(docs.sparkSession)
    tokens = _token_table(docs, tokenizer_path, end_id)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, size = batch.column("first").to_numpy(), batch.column("doc_tokens").to_numpy()
            pieces = (first + size - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(first)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[row] // length + number
            low = np.maximum(sequence * length, first[row])
            high = np.minimum((sequence + 1) * length, (first + size)[row])
            ids = [np.frombuffer(i, f"<u{len(i) // n}").astype("<u4") for i, n in
                   zip(batch.column("ids").to_pylist(), size.tolist())]
            start = low - first[row]
            parts = [ids[r][s:s + n].tobytes() for r, s, n in zip(row, start, high - low)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(high - low),
                 pa.array(parts, pa.binary()), pa.array(size[row]), pa.array(sequence), pa.array(low % length)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return (tokens.select("row_id", "doc_id", "ids", "doc_tokens").join(_curve_offsets(tokens), "row_id").drop("row_id")
            .mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long"))
