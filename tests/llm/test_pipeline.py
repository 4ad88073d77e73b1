"""The corpus pipeline and the line field behind its first stage, on documents made up for the tests."""

import itertools
import random

import numpy as np
import pytest

import corpus_pipeline
from gridlens.llm import quality
from gridlens.llm.tables import written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, TEXT_KEY string"


def prose(seed, words):
    r = random.Random(seed)
    made = ["".join(r.choice(["ka", "lo", "mi", "ter", "un", "sa", "re", "dol"]) for _ in range(r.randint(1, 4))) for _ in range(words)]
    return ". ".join(" ".join(made[i:i + 9]).capitalize() for i in range(0, words, 9)) + "."


def junk(seed):
    r = random.Random(seed)
    return "\n".join("".join(r.choice("$#%&*@!0123456789|<>") for _ in range(30)) for _ in range(8))


ITEM = prose(999, 30)
CLEAN, JUNK = range(40), range(100, 140)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Clean and junk documents, copies, a benchmark leak, texts without words, repeated rows and null ids."""
    near = prose(3, 200).split(" ")
    near[100] = "changed"
    rows = [(i, prose(i, 200)) for i in CLEAN] + [(i, junk(i)) for i in JUNK]
    rows += [(50, prose(1, 200).replace(" ", "\t")), (51, " ".join(near)), (52, prose(60, 80) + " " + ITEM + " " + prose(61, 80)),
             (53, None), (54, ""), (55, " \n"), (None, prose(70, 150)), (2, prose(2, 200))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, None, "s", None, "kept") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in CLEAN), 0) for i in (*CLEAN, *JUNK)] + [(53, 1, 0), (54, 1, 0), (None, 0, 0)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_removes_what_it_is_for(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    removed = [{*JUNK}, {50, 53, 54}, {51}, {52}]
    before = [r["doc_id"] for r in docs.collect()]
    for (name, stage), gone in zip(corpus_pipeline.STAGES, removed):
        docs = written(stage(spark, docs, source), "stage")
        left = [r["doc_id"] for r in docs.collect()]
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")], name
        assert {*before} - {*left} == gone, name
        before = left
    assert sorted(before, key=str) == sorted([*CLEAN, 55, None], key=str)
    pieces = corpus_pipeline.run(spark, source).collect()
    assert {p["doc_id"] for p in pieces} == {*before}
    for doc_id in before:
        mine = [p for p in pieces if p["doc_id"] == doc_id]
        assert sum(p["length"] for p in mine) == mine[0]["doc_tokens"]


def test_stages_take_an_empty_table(spark, source):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, source).count() == 0


def test_marginals_equal_a_sum_over_all_labellings():
    r = np.random.default_rng(1)
    field = quality.LineField(r.normal(size=4), r.normal(size=(2, 2)))
    features, bounds = r.integers(0, 2, (12, 4)), np.array([0, 5, 5, 6, 12])
    good, pairs = field.marginals(features, bounds)
    want_pairs = np.zeros((2, 2))
    for a, b in zip(bounds[:-1], bounds[1:]):
        weight, want, moves = 0.0, np.zeros(b - a), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(b - a)):
            steps = list(zip(labels, labels[1:]))
            p = np.exp(sum(features[a + i] @ field.weights for i, y in enumerate(labels) if y) + sum(field.moves[s] for s in steps))
            weight += p
            want += p * np.array(labels)
            for s in steps:
                moves[s] += p
        if b > a:
            assert np.allclose(good[a:b], want / weight)
            want_pairs += moves / weight
    assert np.allclose(pairs, want_pairs)


def test_texts_without_lines_are_scored_by_their_labels(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    for label in (0, 1):
        labels = spark.createDataFrame([(i, int(i in CLEAN)) for i in (*CLEAN, *JUNK)] + [(53, label), (54, label), (55, label)],
                                       "doc_id long, quality int")
        scores = {r["doc_id"]: r["quality_score"] for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
        assert scores[53] == scores[54] == scores[55] and abs(scores[53] - label) < 0.2
