"""Fill-in-the-middle: part of the documents is reordered so that a model learns to complete a gap.

A text is cut at two token boundaries into prefix, middle and suffix, and the middle moves to
the end.  Where a text is cut depends on its id and the seed alone, so a repeated run or a
retried task cuts alike.

The boundary of a given rank is looked up in a learned index: straight segments predict the
offset from the rank to within ``ERROR`` bytes, and a stored one-byte residual makes the
prediction exact.  One index covers all boundaries of a block of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from gridlens.llm.tables import free_names, whole_text, wider_schema
from gridlens.llm.text_blocks import SPACE, blocks, word_spans
from gridlens.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Orders of the parts: none, suffix first, prefix first.
PLAIN, SPM, PSM = "plain", "spm", "psm"
# Largest distance of a boundary from its segment; with rounding the residual fits one signed byte.
ERROR = 126


class RankIndex:
    """Offsets by rank: line segments and one residual byte per offset."""

    def __init__(self, offsets: np.ndarray):
        """Index rising ``offsets``; each segment reaches as far as one line stays within ``ERROR``."""
        firsts, slopes, low, reach = [], [], 0, 1024
        while low < len(offsets):
            rise = offsets[low + 1:low + reach] - offsets[low]
            run = np.arange(1, len(rise) + 1)
            least = np.maximum.accumulate((rise - ERROR) / run)
            most = np.minimum.accumulate((rise + ERROR) / run)
            fits = int(np.searchsorted(least > most, True))
            if fits == len(rise) and low + reach < len(offsets):
                reach *= 2
                continue
            firsts.append(low)
            slopes.append((least[fits - 1] + most[fits - 1]) / 2 if fits else 0.0)
            low += fits + 1
            reach = max(1024, 2 * fits)
        self.firsts, self.slopes = np.array(firsts, np.int64), np.array(slopes)
        self.starts = offsets[self.firsts]
        self.residuals = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int8)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.firsts, ranks, "right") - 1
        return self.starts[at] + np.rint(self.slopes[at] * (ranks - self.firsts[at])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks) + self.residuals[ranks]


def token_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token boundaries of a block of texts, and the rank of each text's first one.

    A token is a word with the white space before it; white space at the end of a text is
    one more.  Text i has the boundaries ``first[i]`` to ``first[i + 1]``, both included.
    """
    _, ends, words = word_spans(data, offsets)
    blank_end = np.diff(offsets) > 0
    blank_end[blank_end] = SPACE[data[offsets[1:][blank_end] - 1]]
    ends = np.insert(ends, words[1:][blank_end], offsets[1:][blank_end])
    first = words + np.concatenate([[0], np.cumsum(blank_end)])
    return np.concatenate([[0], ends]), first


def _points(text: bytes) -> int:
    return len(text) if text.isascii() else len(text.decode())


def _rearranged(text: bytes, form: str, a: int, b: int) -> str:
    prefix, middle, suffix = text[:a].decode(), text[a:b].decode(), text[b:].decode()
    if form == PSM:
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Add ``fim_text``, ``fim_form``, ``n_tokens``, ``prefix_chars`` and ``middle_chars`` to every row.

    About ``percent`` of the texts are rearranged, ``spm_percent`` of these with the suffix
    first.  Null and empty texts, and texts that hold one of the three marks, stay plain: their
    ``fim_text`` is the text (empty for null) and their last two columns are null.  Rows with
    the same ``doc_id`` share their random numbers, and so do those without one.  Columns
    already called like a new one are kept, and the new one gets a longer name.
    """
    ship_package(docs.sparkSession)
    columns = docs.columns
    names = free_names(docs, "fim_text", "fim_form", "n_tokens", "prefix_chars", "middle_chars")
    form, draws = names[1], free_names(docs, *names, "fim_draws")[-1]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = F.transform(F.sequence(F.lit(0), F.lit(3)),
                        lambda i: F.conv(F.substring(digest, i * 8 + 1, F.lit(8)), 16, 10).cast("long"))
    text = whole_text()
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    number = F.col(draws)
    work = docs.withColumn(draws, drawn).withColumn(form, (
        F.when((text == "") | marked | (number[2] % 100 >= percent), PLAIN)
        .when(number[3] % 100 < spm_percent, SPM).otherwise(PSM)))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in blocks(batch.column("text")):
                rows = batch.slice(low, high - low)
                bounds, first = token_bounds(data, offsets)
                index, n_tokens = RankIndex(bounds), np.diff(first)
                numbers = rows.column(draws).flatten().to_numpy().reshape(-1, 4)[:, :2]
                cuts = np.sort(numbers % (n_tokens[:, None] + 1), axis=1) + first[:-1, None]
                cuts = index[cuts] - offsets[:-1, None]
                texts, prefixes, middles = [], [], []
                forms = rows.column(form).to_pylist()
                for i, (a, b) in enumerate(cuts.tolist()):
                    whole = data[offsets[i]:offsets[i + 1]].tobytes()
                    plain = forms[i] == PLAIN
                    texts.append(whole.decode() if plain else _rearranged(whole, forms[i], a, b))
                    prefixes.append(None if plain else _points(whole[:a]))
                    middles.append(None if plain else _points(whole[a:b]))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in columns), pa.array(texts, pa.string()), rows.column(form),
                     pa.array(n_tokens, pa.int64()), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64())],
                    names=[*columns, *names])

    kinds = [T.StringType(), T.StringType(), T.LongType(), T.LongType(), T.LongType()]
    return work.mapInArrow(rearrange, wider_schema(docs, **dict(zip(names, kinds))))


def original_text(text: Column, form: Column) -> Column:
    """The text in its first order, rebuilt from a rearranged text and its form."""
    part = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == PSM, F.concat(part[1], part[3], part[2]))
            .when(form == SPM, F.concat(part[2], part[3], part[1])).otherwise(text))
