"""Merkle manifest against a tree built in plain Python, on rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gridlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, ROW string, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def fold(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def rows(n):
    """One language with many rows, two small ones, rows without language, id or text, and repeated rows."""
    made = [(i * 7 % n, f"s{i % 3}", "en", i, f"text {i} Ü" * (i % 5)) for i in range(n)]
    made += [(i, None, "zh", None, "字" * i) for i in range(9)] + [(1, "s", "ab", 1, "alone")]
    made += [(None, None, None, None, None), (3, "s", None, 0, ""), (3, "s", None, 0, ""), (3, "s", None, 1, "x")]
    return [(*r, "kept", "kept") for r in made]


@pytest.mark.parametrize("n", [1, 600, 5000])
def test_proofs_match_a_tree_in_memory(spark, n):
    made = rows(n)
    got = manifest.build_manifest(spark.createDataFrame(made, SCHEMA).repartition(7), keep=("doc_id", "ROW", "digest"))
    groups = {}
    for r in made:
        groups.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf(r)))
    subroots = {g: fold([x[2] for x in sorted(nodes)]) for g, nodes in groups.items()}
    root = fold([subroots[g] for g in sorted(groups, key=lambda g: (g is not None, g or ""))])
    assert got.root() == root
    proofs = manifest.extract_proofs(got)
    out = proofs.select("row.*", "leaf", "subroot", "root", manifest.folded_root(F.col("leaf"), F.col("proof")).alias("to"),
                        manifest.folded_root(F.sha2(F.lit(b"other"), 256), F.col("proof")).alias("wrong")).collect()
    assert sorted((r["doc_id"] or 0, r["leaf"]) for r in out) == sorted((r[0] or 0, leaf(r)) for r in made)
    assert all(r["ROW"] == r["digest"] == "kept" and r["root"] == r["to"] == root != r["wrong"] for r in out)
    assert {r["subroot"] for r in out} == set(subroots.values())


def test_stored_levels_are_few(spark):
    got = manifest.build_manifest(spark.createDataFrame(rows(5000), SCHEMA))
    assert [level.count() for level in got.groups] == [5014, 13, 4]


def test_any_changed_field_changes_the_root(spark):
    docs = spark.createDataFrame(rows(20), SCHEMA)
    root = manifest.build_manifest(docs).root()
    for field in manifest.FIELDS:
        changed = docs.withColumn(field, F.when(F.col("text") == "alone", F.lit(None)).otherwise(F.col(field)))
        assert manifest.build_manifest(changed).root() != root
    assert manifest.build_manifest(docs.withColumn("ROW", F.lit("new"))).root() == root


def test_empty_table(spark):
    got = manifest.build_manifest(spark.createDataFrame([], SCHEMA))
    assert got.root() is None and manifest.extract_proofs(got).count() == 0
