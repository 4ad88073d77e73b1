"""Main text of web pages: boosted trees judge the nodes of a page, and one decoding keeps them consistent.

A page is read into a tree of block elements.  Each node is described by its subtree's text,
link density and tag density, the words in its class, id and role, its depth and its place
among its siblings.  The trees give each node the odds of being article text; decoding picks
the best set of nodes in which nothing is kept below a node that is dropped.

No page comes with its article marked, so the trees learn from pages that say it
themselves: elements such as ``article`` or ``nav``, and names such as ``post-body`` or ``sidebar``,
label what they enclose.  Copies of the same nodes without those cues, or with a cue moved from the
tag to the name, teach the trees to judge by the text where a page gives no such help.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from gridlens.llm.boosting import BoostedTrees
from gridlens.llm.tables import free_names, wider_schema
from gridlens.session import ship_package

MAX_TRAINING_PAGES = 1000

# Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|title|textarea|svg|iframe|select|button|object"
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<({SILENT})\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</\1\s*>|\Z)"""
                   r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
# Elements that run inside a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
# An opening tag ends an open element of these kinds.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}}
CLOSES_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
               "p pre section table ul".split())
# What the names of elements say about their content.
ARTICLE_TAGS = {"article", "main"}
OTHER_TAGS = set("aside dialog footer form header menu nav".split())
ARTICLE_WORDS = set("article articlebody body content entry main post prose story text".split())
OTHER_WORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs byline comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer form gdpr header legal links login "
    "masthead menu meta modal nav navbar navigation newsletter notice notification pagination pager popup promo promotion "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "tags toolbar topbar widget".split())
CUES = 5  # leading features that come from names


class Page:
    """The block elements of a page in order, and its text in blocks."""

    def __init__(self, source: str):
        self.tag, self.parent, self.depth, self.cue = ["html"], [-1], [0], [(0, 0, 0, 0)]
        self.blocks: list[tuple[int, str]] = []
        self.links = [0]
        stack, parts, linked, at = [(0, "html")], [], 0, 0

        def flush() -> None:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                self.blocks.append((stack[-1][0], text))

        def close(index: int) -> None:
            nonlocal linked
            if any(node is not None for node, _ in stack_names[index:]):
                flush()
            del stack_names[index:]
            while len(stack) > 1 and len(stack) > sum(node is not None for node, _ in stack_names):
                stack.pop()
            linked = sum(name == "a" for _, name in stack_names)

        stack_names: list[tuple[int | None, str]] = [(0, "html")]
        for token in TOKEN.finditer(source):
            piece = source[at:token.start()]
            at = token.end()
            if piece:
                parts.append(piece)
                if linked:
                    self.links[stack[-1][0]] += len(piece)
            if token[3] is None:
                continue
            name = token[3].lower()
            if token[2]:
                for index in range(len(stack_names) - 1, 0, -1):
                    if stack_names[index][1] == name:
                        close(index)
                        break
                continue
            if name == "br":
                parts.append(" ")
                continue
            ends = ENDS.get(name, set()) | ({"p"} if name in CLOSES_P else set())
            if ends:
                for index in range(len(stack_names) - 1, 0, -1):
                    if stack_names[index][1] in ends:
                        close(index)
                        break
                    if stack_names[index][1] in ("table", "ul", "ol", "dl", "div", "article", "section"):
                        break
            if name in EMPTY:
                if name == "hr":
                    flush()
                continue
            if name in INLINE:
                stack_names.append((None, name))
                linked += name == "a"
                continue
            if name in ("html", "body", "head"):
                continue
            flush()
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(
                "".join(m) for m in NAMES.findall(token[4]))).lower()) if token[4] else ()
            self.tag.append(name)
            self.parent.append(stack[-1][0])
            self.depth.append(len(stack))
            self.cue.append((name in ARTICLE_TAGS, name in OTHER_TAGS,
                             any(w in ARTICLE_WORDS for w in words), any(w in OTHER_WORDS for w in words)))
            self.links.append(0)
            stack.append((len(self.tag) - 1, name))
            stack_names.append((len(self.tag) - 1, name))
        parts.append(source[at:])
        flush()

    def nearest_cue(self) -> np.ndarray:
        """1 where the closest named ancestor (or the node) is an article, -1 where it is something else, else 0."""
        said = np.zeros(len(self.tag))
        for i, (article, other, article_word, other_word) in enumerate(self.cue):
            said[i] = -1 if other or other_word else 1 if article or article_word else said[self.parent[i]] if i else 0
            if i and said[self.parent[i]] < 0:
                said[i] = -1
        return said

    def features(self) -> np.ndarray:
        n = len(self.tag)
        own, stops, links = np.zeros(n), np.zeros(n), np.array(self.links, float)
        for node, text in self.blocks:
            own[node] += len(text)
            stops[node] += text.count(".") + text.count(",")
        text, tags, stop, link = own.copy(), np.ones(n), stops, links
        children = np.zeros(n)
        order = np.zeros(n)
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            for total in (text, tags, stop, link):
                total[up] += total[i]
        for i in range(1, n):
            order[i] = children[self.parent[i]]
            children[self.parent[i]] += 1
        up = np.maximum(np.array(self.parent), 0)
        heading = np.array([t[0] == "h" and t[1:].isdigit() for t in self.tag], float)
        listed = np.array([t in ("li", "td", "th", "dt", "dd") for t in self.tag], float)
        return np.column_stack([
            np.array(self.cue, float), self.nearest_cue(), self.depth, np.log1p(own), np.log1p(text), text / tags,
            np.minimum(link / np.maximum(text, 1), 1), text / max(text[0], 1), stop / np.maximum(text, 1),
            order / np.maximum(children[up], 1), children[up], text / np.maximum(text[up], 1), heading, listed,
            text[up] / max(text[0], 1), np.minimum(link[up] / np.maximum(text[up], 1), 1)])

    def text(self, log_odds: np.ndarray) -> str:
        """The text of the best set of nodes that has no node without its parent."""
        own = np.zeros(len(self.tag))
        for node, text in self.blocks:
            own[node] += len(text)
        gain = own * log_odds
        for i in range(len(self.tag) - 1, 0, -1):
            gain[self.parent[i]] += max(gain[i], 0.0)
        kept = gain > 0
        for i in range(1, len(self.tag)):
            kept[i] &= kept[self.parent[i]]
        return "\n".join(text for node, text in self.blocks if kept[node])


def _training_rows(source: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, truth and weights of a page's nodes, as they are and with their cues hidden or moved."""
    page = Page(source)
    features, truth = page.features(), page.nearest_cue() > 0
    own = np.expm1(features[:, CUES + 1])
    features, truth, own = features[own > 0], truth[own > 0], own[own > 0]
    hidden, moved = features.copy(), features.copy()
    hidden[:, :CUES] = 0
    moved[:, :2], moved[:, 2:4] = features[:, 2:4], features[:, :2]
    # Text of the article that stands under another name, as comments and adverts do.
    inside = features[truth].copy()
    inside[:, :CUES] = [0, 0, 0, 0, -1]
    parts = [(features, truth, 1.0), (moved, truth, 1.0), (hidden, truth, 0.3), (inside, np.zeros(len(inside), bool), 1.0)]
    return (np.vstack([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).astype(float),
            np.concatenate([np.full(len(p[0]), p[2]) * np.log1p(np.expm1(p[0][:, CUES + 1])) for p in parts]))


def train(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> BoostedTrees | None:
    """Fit on at most ``max_pages`` different pages, picked by a hash of their source; None if none has text.

    Only hashes meet in one task; the picked pages are then described where they are read.
    """
    ship_package(pages.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.column_stack(_training_rows(source)) for source in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({"width": pa.array([r.shape[1] for r in rows], pa.int32()),
                                              "rows": pa.array([r.tobytes() for r in rows], pa.binary())})

    hashed = pages.where("html is not null").select("html", F.xxhash64("html").alias("order"))
    first = hashed.select("order").distinct().orderBy("order").limit(max_pages)
    picked = hashed.join(F.broadcast(first), "order").dropDuplicates(["order"]).select("html")
    found = [np.frombuffer(r["rows"]).reshape(-1, r["width"]) for r in
             sorted(picked.mapInArrow(describe, "width int, rows binary").collect()) if r["rows"]]
    if not found:
        return None
    rows = np.vstack(found)
    return BoostedTrees().fit(rows[:, :-2], rows[:, -2], rows[:, -1])


def extract_main_text(pages: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Add ``main_text``: the article's blocks in page order, one per line.

    Character references are decoded and white space inside a block is one space.  Null and
    empty pages, and pages without an article, give an empty text.  All other columns are
    passed on; the new one gets a longer name if that is taken.
    """
    spark = pages.sparkSession
    ship_package(spark)
    name, = free_names(pages, "main_text")
    shared = spark.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for low in range(0, batch.num_rows, 256):
                read = [Page(source or "") for source in batch.column("html").slice(low, 256).to_pylist()]
                if shared.value is None:
                    texts += [""] * len(read)
                    continue
                odds = shared.value.log_odds(np.vstack([page.features() for page in read]))
                ends = np.cumsum([len(page.tag) for page in read])[:-1]
                texts += [page.text(part) for page, part in zip(read, np.split(odds, ends))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, name])

    return pages.mapInArrow(extract, wider_schema(pages, **{name: T.StringType()}))
