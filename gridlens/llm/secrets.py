"""Secret scan: credentials in texts, found by pattern and by sliding-window entropy.

All work is done by Spark's own string and array functions, row by row, without a shuffle.
Three patterns give the base spans.  Other long runs of key-like characters are judged by
the Shannon entropy of every window of ``WINDOW`` characters; an allow-list drops runs
that are random-looking but public, such as UUIDs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from gridlens.llm.tables import free_names, whole_text

# Kinds in the order in which spans with the same start are listed: pattern, group whose
# length counts, least length of that group.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Least entropy in bits of the best window, by the narrowest character class that holds the run.
# Fewer symbols repeat sooner, so random keys of a narrow class have less entropy in a window.
HEX_BITS, ONE_CASE_BITS, MIXED_BITS = 3.0, 3.4, 3.7
# Runs that look random and are no secrets: UUIDs, dates and plain numbers.
ALLOWED = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^[0-9_/=+-]+$"
# Words that mark a placeholder, and how many characters on either side belong to it.
PLACEHOLDER = "(?i:example|placeholder|changeme|xxxx|0123456|abcdef)"
PLACEHOLDER_REACH = 64
# Paths start with two lower-case segments.  Segments of plain names (words and numbers) are no secrets; what
# stands between them is judged by itself.
PATH = "^/?[a-z0-9_-]+/[a-z0-9_-]+/"
NAME = "^([A-Za-z]+[0-9]*|[0-9]+)$"
# Equals signs between a name and its value; those at the end of a run are padding.
ASSIGNED = "=+(?=[^=])"
# A long run is walked in pieces of this many characters.
PIECE = 100


def _spans(text: Column, found: Column, gaps: Column, judged: Column, least: int, kind: str, rank: int) -> Column:
    """Structs of the matches that are long enough, positions from the lengths of what lies between."""
    def total(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(0), lambda n, p: n + F.char_length(p))

    def span(match: Column, i: Column) -> Column:
        start = total(F.slice(gaps, F.lit(1), i + 1)) + total(F.slice(found, F.lit(1), i))
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.char_length(match)).alias("end"),
                        F.lit(kind).alias("kind"), F.char_length(F.get(judged, i)).alias("size"), match.alias("match"))
    return F.filter(F.transform(found, span), lambda s: s["size"] >= least)


def _pieces(run: Column, window: int) -> Column:
    """A run in pieces that together hold every window: one may begin in a piece and end in the next."""
    pieces = F.regexp_extract_all(run, F.lit(f".{{1,{PIECE}}}"), F.lit(0))
    return F.zip_with(pieces, F.slice(pieces, F.lit(2), F.size(pieces)), lambda piece, after: F.concat(
        piece, F.coalesce(F.left(after, F.lit(window - 1)), F.lit(""))))


def window_entropy(run: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` neighbouring ASCII characters of ``run``.

    The window slides by one character: the one that leaves lowers its count and the one that
    enters raises it, and only their terms change.  The time grows in proportion to the run.
    """
    return F.coalesce(F.array_max(F.transform(_pieces(run, window), lambda p: _piece_entropy(p, window))), F.lit(0.0))


def _given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out once, however often ``result`` uses it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _piece_entropy(run: Column, window: int) -> Column:
    """Two steps per character: the one that the window leaves behind, then the one that enters."""
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])

    def step(state: Column, i: Column) -> Column:
        enters = i % 2 == 1
        at = F.shiftright(i, 1) + 1 - F.when(enters, 0).otherwise(window)

        def counted(code: Column, n: Column) -> Column:
            after = n + F.when(enters, 1).otherwise(-1)
            total = state["total"] + F.get(terms, after) - F.get(terms, n)
            bits = F.when(enters & (at >= window), math.log2(window) - total / window).otherwise(0.0)
            return F.struct(F.overlay(state["counts"], F.char(after + 48), code, F.lit(1)).alias("counts"),
                            total.alias("total"), F.greatest(state["best"], bits).alias("best"))

        # The counts are a text with one character for each ASCII code.
        moved = _given(F.ascii(F.substring(run, at, F.lit(1))) + 1, lambda code: _given(
            F.ascii(F.substring(state["counts"], code, F.lit(1))) - 48, lambda n: counted(code, n)))
        return F.when(at >= 1, moved).otherwise(state)

    start = F.struct(F.lit("0" * 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(0), 2 * F.char_length(run) - 1), start, step, lambda s: s["best"])


def _suspicious(run: Column) -> Column:
    """Whether a value in a run, or what is no plain name in a path, looks like a secret."""
    def plain(segment: Column) -> Column:
        return F.forall(F.split(segment, "[_-]+"), lambda word: word.rlike(NAME))

    def parts(value: Column) -> Column:
        marked = F.transform(F.split(value, "/"), lambda s: F.when(plain(s), "\n").otherwise(s))
        return F.when(value.rlike(PATH), F.split(F.array_join(marked, "/"), "\n")).otherwise(F.array(value))

    return F.exists(F.flatten(F.transform(F.split(run, ASSIGNED), parts)), lambda p: _random(F.btrim(p, F.lit("/"))))


def _outside(run: Column, base: Column) -> Column:
    """What is left of a run between the base spans; they are in order of start."""
    cuts = F.filter(base, lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"]))

    def between(i: Column) -> Column:
        start = F.coalesce(F.array_max(F.transform(F.slice(cuts, F.lit(1), i), lambda b: b["end"])), run["start"])
        end = F.coalesce(F.get(cuts, i)["start"], run["end"])
        return F.struct(start.alias("start"), run["rank"].alias("rank"), end.alias("end"), run["kind"].alias("kind"),
                        (end - start).alias("size"),
                        F.substring(run["match"], start - run["start"] + 1, F.greatest(end - start, F.lit(0))).alias("match"))

    return F.when(F.size(cuts) == 0, F.array(run)).otherwise(F.transform(F.sequence(F.lit(0), F.size(cuts)), between))


def _random(run: Column) -> Column:
    """A run whose entropy is too high for its character class and that no rule allows."""
    mixed = run.rlike("[0-9]") & run.rlike("[A-Za-z]")
    parts = F.split(run, PLACEHOLDER, -1)

    def outside_placeholders(part: Column, i: Column) -> Column:
        first = F.when(i == 0, 0).otherwise(PLACEHOLDER_REACH)
        last = F.char_length(part) - F.when(i == F.size(parts) - 1, 0).otherwise(PLACEHOLDER_REACH)
        return F.substring(part, first + 1, F.greatest(last - first, F.lit(0)))

    def high(bits: float) -> Column:
        # The search ends with the first window that is random enough.
        return F.exists(F.transform(parts, outside_placeholders), lambda part: F.exists(
            _pieces(part, WINDOW), lambda piece: _piece_entropy(piece, WINDOW) >= bits))

    random = (F.when(run.rlike("^[0-9a-fA-F]+$"), high(HEX_BITS))
              .when(run.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), high(ONE_CASE_BITS)).otherwise(high(MIXED_BITS)))
    return F.when(mixed & ~run.rlike(ALLOWED), random).otherwise(False)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secret_spans`` to every row: ``array<struct<start, rank, end, kind, size, match>>``.

    Positions count code points, ends are exclusive, spans are in order of start.  Kinds are
    the keys of ``PATTERNS`` and ``entropy``; entropy spans never overlap the others.  A run of
    any length is judged whole, in time that grows with its length.  Null
    and empty texts give an empty array; every other column is passed on as it is.  The new
    column gets a longer name if the table already has one called ``secret_spans``.
    """
    spans, = free_names(docs, "secret_spans")
    names = [f"secret_{part}_{kind}" for kind in [*PATTERNS, "entropy"] for part in ("found", "gaps", "judged")]
    work = dict(zip(names, free_names(docs, *names)))
    text = whole_text()
    none = F.array().cast("array<string>")
    rules = PATTERNS | {"entropy": (CANDIDATE, 0, WINDOW)}
    out = docs.withColumns({work[f"secret_found_{k}"]: F.regexp_extract_all(text, F.lit(p), F.lit(0))
                            for k, (p, _, _) in rules.items()})
    later = {}
    for k, (p, group, _) in rules.items():
        found = F.col(work[f"secret_found_{k}"])
        later[work[f"secret_gaps_{k}"]] = F.when(F.size(found) > 0, F.split(text, p, -1)).otherwise(none)
        later[work[f"secret_judged_{k}"]] = (
            F.when(F.size(found) > 0, F.regexp_extract_all(text, F.lit(p), F.lit(group))).otherwise(none)
            if group else found)
    out = out.withColumns(later)
    each = {k: _spans(text, *(F.col(work[f"secret_{part}_{k}"]) for part in ("found", "gaps", "judged")), least, k, i)
            for i, (k, (_, _, least)) in enumerate(rules.items())}
    base = F.array_sort(F.concat(*[each[k] for k in PATTERNS]))
    out = out.withColumns({work["secret_found_assign"]: base, work["secret_found_entropy"]: each["entropy"]})
    base = F.col(work["secret_found_assign"])
    runs = F.flatten(F.transform(F.col(work["secret_found_entropy"]), lambda run: _outside(run, base)))
    extra = F.filter(runs, lambda run: F.when(run["size"] >= WINDOW, _suspicious(run["match"])).otherwise(False))
    return out.withColumn(spans, F.array_sort(F.concat(base, extra))).select(
        *[F.col(f"`{c}`") for c in docs.columns], spans)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
