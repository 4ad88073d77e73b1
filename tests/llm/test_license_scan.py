"""License scan on texts made up for the tests, and its automaton against a search in plain Python."""

import random
import re

import pytest

from gridlens.llm import license_scan
from gridlens.llm.license_texts import NAMES, TEXTS


@pytest.fixture(scope="module")
def index():
    return license_scan.LicenseIndex()


def test_statistics_match_brute_force():
    r = random.Random(3)
    texts = {str(i): " ".join(r.choice("abc") for _ in range(30)) for i in range(4)}
    index = license_scan.LicenseIndex(texts, {"a b": "x", "c a b": "y"})
    sources = [f" {t} " for t in [*texts.values(), "a b", "c a b"]]
    words = [r.choice("abcd") for _ in range(300)]
    numbers = index.number(license_scan._words(" ".join(words))).tolist()
    for i, (state, length) in enumerate(index.statistics(numbers)):
        want = next(n for n in range(i + 1, -1, -1) if n == 0 or any(f" {' '.join(words[i + 1 - n:i + 1])} " in s for s in sources))
        assert length == want
        ends = {(int(k), len(t[:m.start()].split()) + length) for k, t in texts.items() if length
                for m in re.finditer(f"(?=(?<![a-d]){' '.join(words[i + 1 - length:i + 1])}(?![a-d]))", t)}
        assert not length or set(index.ends[state]) == ends
        names = {n for n in range(2) if index.sizes[4 + n] <= length and n in index.whole[state]}
        assert names == {n for n, name in enumerate(["a b", "c a b"]) if " ".join(words[:i + 1]).endswith(name)}


def test_names_match_brute_force(spark):
    r = random.Random(4)
    parts = ["MIT", "license", "Apache", "general", "public", "the", "x", "é", "License,", "(mit)", "a-b"]
    rows = [(i, " ".join(r.choice(parts) for _ in range(r.randint(0, 80)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "İ mit license"), (203, "mit license " * 20_000)]
    out = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(out) == len(rows)
    for row in out:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        want = {(label, i, i + len(name.split())) for name, label in NAMES.items() for i in range(len(words))
                if words[i:i + len(name.split())] == name.split()}
        assert {(s["label"], s["start"], s["end"]) for s in row["license_spans"] if s["named"]} == want
        assert row["n_words"] == len(words)


def test_license_texts_are_found_also_edited(index, spark):
    r = random.Random(5)
    rows = []
    for label, text in TEXTS.items():
        edited = " ".join(w if r.random() > 0.06 else r.choice(["", "new", "two words"]) for w in text.split())
        rows.append((label, f"Some code of the program. {text} More text. {edited} And so on in the software."))
    rows.append(("", "The above copyright notice is not a license, and the software is provided to you. " * 5))
    out = license_scan.find_licenses(spark.createDataFrame(rows, "want string, text string")).collect()
    for row in out:
        spans = [s for s in row["license_spans"] if not s["named"]]
        assert [s["label"] for s in spans] == [row["want"]] * (2 if row["want"] else 0)
        if spans:
            assert spans[0]["coverage"] == 1 and spans[0]["start"] == 5 and spans[0]["end"] == 5 + len(license_scan._words(TEXTS[row["want"]]))


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([], "text string, License_Spans string, n_words int")
    out = license_scan.find_licenses(docs)
    assert out.count() == 0 and out.columns == [*docs.columns, "license_spans_", "n_words_"]
