"""License scan: which licenses a text names, and which license texts it contains, also edited ones.

All license texts and names are indexed word by word in one suffix automaton.  A document
streams through it, which gives for every word the longest passage ending there that also
stands in a license text (its matching statistic).  Long matches that follow each other in
the document as in a license text are chained; a chain that covers enough of the text is a
find.  The automaton has a fixed size, whatever the corpus.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from gridlens.llm.license_texts import NAMES, TEXTS
from gridlens.llm.tables import free_names, wider_schema
from gridlens.llm.text_blocks import NOT_WORD, blocks, word_hashes, word_spans
from gridlens.session import ship_package

# Words of the shortest match that can be part of a chain.
LEAST_MATCH = 4
# Words that may be inserted, left out or changed between two matches of a chain.
MOST_BETWEEN = 40
# Share of a license text's words that a chain must cover.
COVERED = 0.5
SPANS = T.ArrayType(T.StructType().add("label", "string").add("named", "boolean").add("start", "long")
                    .add("end", "long").add("coverage", "double"))


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), NOT_WORD)
    return word_hashes(data, starts, ends)


class LicenseIndex:
    """A generalised suffix automaton of license texts and names over word numbers."""

    def __init__(self, texts: dict[str, str] = TEXTS, names: dict[str, str] = NAMES):
        sources = [_words(t) for t in [*texts.values(), *names]]
        self.labels, self.names = list(texts), list(names.values())
        self.vocabulary = np.unique(np.concatenate(sources))
        self.follows = np.zeros((len(self.vocabulary) + 1,) * 2, bool)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        numbers = [self.number(s) for s in sources]
        paths = [self._add(n.tolist()) for n in numbers]
        self.sizes = [len(n) for n in numbers]
        for n in numbers:
            self.follows[n[:-1], n[1:]] = True
        # Where a state's passages end: in the license texts, and as whole names.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.next]
        self.whole: list[list[int]] = [[] for _ in self.next]
        for source, path in enumerate(paths[:len(texts)]):
            for end, state in enumerate(path, 1):
                while state > 0:
                    self.ends[state].append((source, end))
                    state = self.link[state]
        state_of = {path[-1]: i for i, path in enumerate(paths[len(texts):])}
        for state in range(len(self.next)):
            above = state
            while above > 0:
                if above in state_of:
                    self.whole[state].append(state_of[above])
                above = self.link[above]

    def number(self, words: np.ndarray) -> np.ndarray:
        """The vocabulary number of each word hash; unknown words have the number after the last."""
        at = np.searchsorted(self.vocabulary, words)
        return np.where(self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == words, at, len(self.vocabulary))

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(follow)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the passages of ``state`` plus ``word``, split off from longer ones if needed."""
        there = self.next[state][word]
        if self.length[there] == self.length[state] + 1:
            return there
        copy = self._state(self.length[state] + 1, self.link[there], dict(self.next[there]))
        self.link[there] = copy
        while state >= 0 and self.next[state].get(word) == there:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, words: list[int]) -> list[int]:
        """Index all passages of a text; the states of its beginnings."""
        last, path = 0, []
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                path.append(last)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new
            path.append(last)
        return path

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest indexed passage that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def scan(self, runs: list[tuple[int, list[int]]]) -> list[dict]:
        """Finds in one document, from its runs of words that neighbour each other in some license text."""
        found, matches = [], []
        for first, words in runs:
            passages = list(self.statistics(words))
            for at, (state, length) in enumerate(passages):
                end = first + at + 1
                for name in self.whole[state]:
                    size = self.sizes[len(self.labels) + name]
                    if length >= size:
                        found.append(_span(self.names[name], True, end - size, end, 1.0))
                grows = at + 1 < len(passages) and passages[at + 1][1] > length
                if length >= LEAST_MATCH and not grows:
                    matches.append((end, length, state))
        taken: list[tuple[int, int]] = []
        for covered, share, start, end, source in sorted(self._chains(matches), reverse=True):
            at = bisect_left(taken, (start, end))
            if (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or taken[at][0] >= end):
                taken.insert(at, (start, end))
                found.append(_span(self.labels[source], False, start, end, share))
        return sorted(found, key=lambda s: (s["start"], s["end"], s["label"]))

    def _chains(self, matches: list[tuple[int, int, int]]) -> Iterator[tuple[int, float, int, int, int]]:
        """Chains that cover enough of a license text: words covered, their share, start, end, text."""
        near: dict[int, list[tuple[int, int, int, int]]] = {}
        for end, length, state in matches:
            for source, place in self.ends[state]:
                size = self.sizes[source]
                # Chains that ended further back than this are out of reach for later matches too.
                chains = [c for c in near.get(source, ()) if end - c[0] <= size + MOST_BETWEEN]
                covered, start = length, end - length
                for last, last_place, words, begin in chains:
                    more = min(length, end - last, place - last_place)
                    if more > 0 and max(end - last, place - last_place) - length <= MOST_BETWEEN:
                        covered, start = max((covered, start), (words + more, begin))
                near[source] = [*chains, (end, place, covered, start)]
                if covered >= COVERED * size:
                    yield covered, min(covered / size, 1.0), start, end, source


def _span(label: str, named: bool, start: int, end: int, coverage: float) -> dict:
    return {"label": label, "named": named, "start": start, "end": end, "coverage": coverage}


def _runs(index: LicenseIndex, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
    """Text, first word and numbers of every run in which each two neighbours stand together in a license text."""
    numbers = index.number(words)
    linked = np.zeros(len(words) + 1, bool)
    linked[1:-1] = index.follows[numbers[:-1], numbers[1:]]
    linked[bounds] = False
    change = np.flatnonzero(linked[1:] != linked[:-1])
    starts, ends = change[::2], change[1::2] + 1
    texts = np.searchsorted(bounds, starts, "right") - 1
    for text, start, end in zip(texts.tolist(), starts.tolist(), ends.tolist()):
        yield text, start - int(bounds[text]), numbers[start:end].tolist()


def find_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Add ``license_spans`` and ``n_words`` to every row.

    A span has ``label, named, start, end, coverage``: the words ``start`` to ``end`` (end
    exclusive, counted from 0) name a license, or hold ``coverage`` of a license text.  Words are
    runs of letters, digits and characters beyond ASCII; A-Z count as a-z.  All names are listed,
    also those inside license texts; where texts of several licenses fit the same words, the
    best one is.  Null and empty texts have no words and no spans.  Columns already called like
    a new one are kept, and the new one gets a longer name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    columns, names = docs.columns, free_names(docs, "license_spans", "n_words")
    shared = spark.sparkContext.broadcast(index or LicenseIndex())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        licenses = shared.value
        for batch in batches:
            for low, high, data, offsets in blocks(batch.column("text")):
                starts, ends, bounds = word_spans(data, offsets, NOT_WORD)
                by_text: dict[int, list[tuple[int, list[int]]]] = {}
                for text, first, words in _runs(licenses, word_hashes(data, starts, ends), bounds):
                    by_text.setdefault(text, []).append((first, words))
                spans = [licenses.scan(by_text[i]) if i in by_text else [] for i in range(high - low)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(low, high - low).columns, pa.array(spans, pa_spans),
                     pa.array(np.diff(bounds), pa.int64())], names=[*columns, *names])

    pa_spans = pa.list_(pa.struct([("label", pa.string()), ("named", pa.bool_()), ("start", pa.int64()),
                                   ("end", pa.int64()), ("coverage", pa.float64())]))
    return docs.mapInArrow(scan, wider_schema(docs, **dict(zip(names, [SPANS, T.LongType()]))))
