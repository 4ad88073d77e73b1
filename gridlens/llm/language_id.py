"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting is one pass over all labelled texts: every task adds up a dense table of hashed
n-grams per language and the tables are summed per language.  The log-probability matrix
has a fixed number of cells per language and is broadcast; texts are scored in batches with
NumPy, each touching only the cells of its own n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from gridlens.llm.tables import free_names, wider_schema
from gridlens.llm.text_blocks import BLOCK_BYTES, mix
from gridlens.session import ship_package

CELLS = 1 << 15
# More languages than this are taken as a sign that the column holds something else.
MAX_LANGUAGES = 500
UNKNOWN = "und"


def ngram_cells(text: str) -> np.ndarray:
    """Hashed cells of all character 2- and 3-grams of the lower-cased text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    pairs = codes[:-1] * np.uint64(0x110000) + codes[1:]
    triples = pairs[:-1] * np.uint64(0x110000) + codes[2:]
    grams = np.concatenate([pairs, triples | np.uint64(1 << 63)])
    return (mix(grams) >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


def _pieces(text: str) -> Iterator[str]:
    """The whole text in parts that keep memory bounded."""
    for i in range(0, max(len(text), 1), BLOCK_BYTES // 4):
        yield text[i:i + BLOCK_BYTES // 4]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables: dict[str, np.ndarray] = {}
    for batch in batches:
        by_lang: dict[str, list[str]] = {}
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            table = tables.setdefault(lang, np.zeros(CELLS, np.int64))
            part: list[str] = []
            size = 0
            for text in [*texts, None]:
                if part and (text is None or size + len(text) > BLOCK_BYTES // 8):
                    for piece in _pieces("\n".join(part)):
                        table += np.bincount(ngram_cells(piece), minlength=CELLS)
                    part, size = [], 0
                if text is not None:
                    part.append(text)
                    size += len(text)
    for lang, table in tables.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [table.tobytes()]})


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, counts in zip(batch.column("lang").to_pylist(), batch.column("counts").to_pylist()):
            tables[lang] = tables.get(lang, 0) + np.frombuffer(counts, np.int64)
    for lang, table in tables.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [table.tobytes()]})


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the ``CELLS x languages`` matrix of log-probabilities (add-one smoothing).

    Rows without text or language are passed over.  Every language is equally likely before
    its text is read, so a rare one is not drowned by a common one.
    """
    ship_package(labelled.sparkSession)
    schema = "lang string, counts binary"
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    found = (rows.mapInArrow(_count, schema).repartition("lang").mapInArrow(_add, schema)
             .limit(MAX_LANGUAGES + 1).collect())
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    found.sort(key=lambda r: r["lang"])
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in found], float).reshape(len(found), CELLS) + 1
    return [r["lang"] for r in found], np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language.

    A text that is null or has no letter gets ``und`` and 0, and so does every text if the
    model knows no language.  Of equally likely languages the first in order of name wins.
    Columns already called so are kept, and the new ones get longer names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pred, score = free_names(docs, "lang_pred", "score")
    shared = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, logs = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text").to_pylist():
                if not langs or not text or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = np.zeros(len(langs))
                for piece in _pieces(text):
                    cells = ngram_cells(piece)
                    if len(cells) > CELLS // 4:
                        total += np.bincount(cells, minlength=CELLS) @ logs
                    else:
                        total += logs[cells].sum(0)
                best = int(total.argmax())
                names.append(langs[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, pred, score])

    return docs.mapInArrow(judge, wider_schema(docs, **{pred: T.StringType(), score: T.DoubleType()}))
