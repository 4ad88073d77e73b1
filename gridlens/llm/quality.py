"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is labelled good or bad.  A line is described by byte-class shares,
word statistics and repetition, each compared with fixed steps, together with the same
description of the line before and the line after.  Forward-backward gives the probability
that each line is good; their mean, weighted by line length, is the document's score.

The field is fitted on documents whose quality is known as a whole: all lines of a document
carry its label.  Fitting uses a bounded number of labelled documents; scoring reads every
line of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from gridlens.llm.tables import free_names, wider_schema
from gridlens.llm.text_blocks import blocks, word_hashes, word_spans
from gridlens.session import ship_package

# Labelled documents used for fitting, and the lines in one training chain.
MAX_TRAINING_DOCS = 4000
CHAIN_LINES = 64

_CODE = np.arange(256)
_CLASSES = [
    (_CODE >= 65) & (_CODE <= 90),                                   # capitals
    (_CODE >= 48) & (_CODE <= 57),                                   # digits
    np.isin(_CODE, list(b".,;:?'\"()-")),                            # punctuation of prose
    np.isin(_CODE, list(b"!#$%&*+/<=>@[\\]^_`{|}~")),                # other signs
]
SHARE_STEPS = np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7])
SIZE_STEPS = np.array([2.0, 4.0, 6.0, 8.0, 12.0, 30.0, 100.0])


def line_table(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``features, lengths, bounds`` of the non-blank lines of a block of texts.

    Features are 0/1, one row per line; text i has the lines ``bounds[i]`` to ``bounds[i + 1]``.
    """
    word_start, word_end, _ = word_spans(data, offsets)
    cuts = np.union1d(np.flatnonzero(data == 10), offsets)
    line_of_word = np.searchsorted(cuts, word_start, "right") - 1
    used, first_word = np.unique(line_of_word, return_index=True)
    starts, words = cuts[used], np.diff(np.append(first_word, len(word_start)))
    ends = word_end[np.append(first_word[1:], len(word_start)) - 1] if len(used) else starts
    lengths = np.maximum(ends - starts, 1)
    bounds = np.searchsorted(starts, offsets)
    shares = []
    for members in _CLASSES:
        total = np.zeros(len(data) + 1, np.int32)
        np.cumsum(members[data], out=total[1:])
        shares.append((total[ends] - total[starts]) / lengths)
    hashes = word_hashes(data, word_start, word_end)
    same = np.zeros(len(hashes) + 1, np.int32)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[first_word] = False
    np.cumsum(again, out=same[1:])
    shares.append((same[np.append(first_word[1:], len(hashes))] - same[first_word]) / np.maximum(words, 1)
                  if len(used) else np.zeros(0))
    signs = shares[3] * lengths / np.maximum(words, 1)
    steps = [s[:, None] > SHARE_STEPS for s in [*shares, signs]]
    steps += [s[:, None] > SIZE_STEPS for s in (lengths / np.maximum(words, 1), words)]
    return np.hstack(steps).astype(np.uint8), lengths, bounds


def with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features, a constant, and those of the lines before and after in the same text."""
    n, k = features.shape
    out = np.zeros((n, 3 * k + 1), np.float32)
    out[:, :k], out[:, -1] = features, 1
    out[1:, k:2 * k], out[:-1, 2 * k:3 * k] = features[:-1], features[1:]
    edges = bounds[(bounds > 0) & (bounds < n)]
    out[edges, k:2 * k] = 0
    out[edges - 1, 2 * k:3 * k] = 0
    return out


@dataclass
class LineField:
    """Weights of the label *good* per feature, and of each pair of neighbouring labels.

    ``blank`` is the score of a text without lines.
    """
    weights: np.ndarray
    moves: np.ndarray
    blank: float = 0.5

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected count of each label pair."""
        energy = np.zeros((len(features), 2))
        energy[:, 1] = features @ self.weights
        counts, starts = np.diff(bounds), bounds[:-1]
        order = np.argsort(-counts, kind="stable")
        starts, counts = starts[order], counts[order]
        # Chains stand by falling length: those that have a line t are the first active[t].
        active = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), "left")
        ahead, back = energy.copy(), np.zeros_like(energy)
        for t in range(1, len(active)):
            at = starts[:active[t]] + t
            ahead[at] += np.logaddexp(ahead[at - 1, :1] + self.moves[0], ahead[at - 1, 1:] + self.moves[1])
        for t in range(len(active) - 1, 0, -1):
            at = starts[:active[t]] + t
            after = back[at] + energy[at]
            back[at - 1] = np.logaddexp(after[:, :1] + self.moves[:, 0], after[:, 1:] + self.moves[:, 1])
        good = 1 / (1 + np.exp(np.clip((ahead + back) @ [1, -1], -500, 500)))
        inner = np.ones(len(features), bool)
        inner[bounds[:-1][np.diff(bounds) > 0]] = False
        at = np.flatnonzero(inner)
        pairs = ahead[at - 1][:, :, None] + self.moves + (energy[at] + back[at])[:, None, :]
        pairs = np.exp(pairs - pairs.max((1, 2), keepdims=True))
        return good, (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)

    def document_scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        features, lengths, bounds = line_table(data, offsets)
        good, _ = self.marginals(with_neighbours(features, bounds), bounds)
        total = np.concatenate([[0], np.cumsum(good * lengths)])
        size = np.concatenate([[0], np.cumsum(lengths)])
        size = size[bounds[1:]] - size[bounds[:-1]]
        scores = np.clip((total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(size, 1), 0, 1)
        return np.where(size > 0, scores, self.blank)


def fit_field(chains: list[tuple[np.ndarray, int]], steps: int = 250, rate: float = 0.05,
              penalty: float = 1e-3) -> LineField:
    """Fit by Adam on the penalised log-likelihood; a chain is ``line features, label``."""
    parts = [(f[i:i + CHAIN_LINES], y) for f, y in chains for i in range(0, len(f), CHAIN_LINES)]
    bounds = np.cumsum([0, *(len(f) for f, _ in parts)])
    features = with_neighbours(np.vstack([f for f, _ in parts]), bounds)
    truth = np.repeat([float(y) for _, y in parts], np.diff(bounds))
    pair_truth = np.zeros((2, 2))
    for f, y in parts:
        pair_truth[y, y] += len(f) - 1
    # A document counts the same however many lines it has.
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    mean, square = np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)
    for step in range(1, steps + 1):
        good, pairs = field.marginals(features, bounds)
        gradient = np.concatenate([(truth - good) @ features, (pair_truth - pairs).ravel()]) / len(truth)
        gradient -= penalty * np.concatenate([field.weights, field.moves.ravel()])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        move = rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        field.weights += move[:-4]
        field.moves += move[-4:].reshape(2, 2)
    return field


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, quality = batch.column("text"), batch.column("quality").to_pylist()
        for low, high, data, offsets in blocks(texts):
            features, _, bounds = line_table(data, offsets)
            yield pa.RecordBatch.from_pydict({
                "quality": pa.array(quality[low:high], pa.int32()),
                "width": pa.array([features.shape[1]] * (high - low), pa.int32()),
                "lines": pa.array([np.packbits(features[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])],
                                  pa.binary()),
                "n_lines": pa.array(np.diff(bounds), pa.int64())})


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LineField:
    """Fit on at most ``max_docs`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in either are passed
    over, and of several labels for one id the lowest counts.  Texts without lines are scored by
    the share of good ones among them, counted together with one text of average quality.
    Without any labelled text the field knows nothing and gives every text one half.
    """
    ship_package(docs.sparkSession)
    picked = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality")
            .mapInArrow(_describe, "quality int, width int, lines binary, n_lines long").collect())
    quality = [r["quality"] for r in rows]
    blank = [r["quality"] for r in rows if not r["n_lines"]]
    blank_score = (sum(blank) + (sum(quality) / len(quality) if quality else 0.5)) / (len(blank) + 1)
    chains = [(np.unpackbits(np.frombuffer(r["lines"], np.uint8))[:r["n_lines"] * r["width"]]
               .reshape(r["n_lines"], r["width"]), r["quality"]) for r in sorted(rows) if r["n_lines"]]
    if not chains:
        width = line_table(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].shape[1]
        return LineField(np.zeros(3 * width + 1), np.zeros((2, 2)), blank_score)
    field = fit_field(chains)
    field.blank = blank_score
    return field


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """Add ``quality_score``, 0 to 1, to every row; all other columns are passed on.

    Null, empty and blank texts all have the score that the field learned for texts without
    lines.  The column gets a longer name if it is taken.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name, = free_names(docs, "quality_score")
    shared = spark.sparkContext.broadcast(field)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.document_scores(data, offsets) for _, _, data, offsets in blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             names=[*batch.schema.names, name])

    return docs.mapInArrow(score, wider_schema(docs, **{name: T.DoubleType()}))
