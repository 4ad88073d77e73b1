"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps, with their
columns; the last returns the packed sequences.  Between stages the documents are written to
the shared work folder, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import decontamination, exact_dedup, jaccard_join, packing, quality, queries
from gridlens.llm.tables import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose lines read like prose."""
    scored = quality.score_quality(docs, queries.fit_quality_field(docs, source_dir))
    score = scored.columns[-1]
    return scored.where(scored[score] >= queries.GOOD_QUALITY).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that is equal up to white space."""
    return exact_dedup.remove_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group linked by shared word 5-grams."""
    return jaccard_join.remove_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without items of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token sequences of 4096, similar documents next to each other."""
    return packing.pack_documents(docs, queries.word_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-").lower())
    return docs
