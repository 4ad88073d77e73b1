"""Fill-in-the-middle against cuts made with a regular expression, on texts made up for the tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from gridlens.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(key, text, seed=42, percent=50, spm=80):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return text, "plain", len(tokens), None, None
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < spm:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(tokens), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(tokens), len(prefix), len(middle)


def test_texts_match_regular_expression_and_can_be_restored(spark):
    r = random.Random(5)
    texts = [None, "", " ", "\n\t x", "x \x0b", "one", "a<P>b c", "<S", "P> <", "ends with <", "字 漢字　x é", "a b c"]
    texts += ["".join(r.choice(["a", "é", "字", " ", "\n", "word", "<", "P>"]) for _ in range(r.randint(1, 60))) for _ in range(300)]
    texts += ["long " * 200_000 + "x" * 50_000 + " end" * 1000]
    rows = [(i, t, "kept") for i, t in enumerate(texts * 3)] + [(None, "no id here", "kept"), (5, "again", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, FIM_TEXT string").repartition(3)
    for settings in ({}, {"seed": 7, "percent": 100, "spm_percent": 30}):
        out = fim.fill_in_middle(docs, **settings)
        assert out.columns == [*docs.columns, "fim_text_", "fim_form", "n_tokens", "prefix_chars", "middle_chars"]
        want = [expected(k, t, settings.get("seed", 42), settings.get("percent", 50), settings.get("spm_percent", 80))
                for k, t, _ in rows]
        got = out.withColumn("back", fim.original_text(F.col("fim_text_"), F.col("fim_form"))).collect()
        assert sorted(map(repr, want)) == sorted(repr(tuple(r[3:8])) for r in got)
        assert all(r["back"] == (r["text"] or "") for r in got)


def test_index_is_exact_and_small():
    r = np.random.default_rng(1)
    for steps in (r.integers(1, 12, 100_000), np.ones(5000, int), np.array([1 << 40, 1, 1, 1 << 35]), 1 << r.integers(0, 20, 3000)):
        offsets = np.concatenate([[0], np.cumsum(steps)])
        index = fim.RankIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all()
    assert len(fim.RankIndex(np.cumsum(r.integers(1, 12, 100_000))).firsts) < 200


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
