"""The corpus jobs over a folder of Parquet tables, each ``fn(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridlens.llm import (decontamination, exact_dedup, fill_in_middle, jaccard_join, language_id, license_scan,
                          main_text, manifest, packing, quality, secrets, sharding, substring_dedup)

# Score from which a document counts as good.
GOOD_QUALITY = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold from the CRC-32 of its id as text; null ids fall in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % folds


def fit_quality_field(docs: DataFrame, source_dir: str) -> quality.LineField:
    """The line field learned from the labelled documents outside the held-out fifth."""
    labels = _table(docs.sparkSession, source_dir, "labels").where(_fold(5) != 0)
    return quality.train(docs, labels)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, fit_quality_field(docs, source_dir))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern, and all spans with the entropy finds."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")
    base = F.filter(spans, lambda s: s["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.PATTERNS), F.sha2(secrets.span_list(base).cast("binary"), 256).alias("base_sha256"),
                        secrets.span_list(spans).alias("spans"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    model = language_id.train(docs.where(_fold(3) != 1).select("text", "lang"))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are copies of each other up to white space, and which of them stays."""
    return exact_dedup.find_copies(_table(spark, source_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty shards of near-equal bytes, with equal texts together."""
    placed = sharding.shard_documents(_table(spark, source_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard index of 3/4 or more on word 5-grams."""
    return jaccard_join.similar_documents(_table(spark, source_dir, "documents"))


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    out = substring_dedup.remove_repeated_strings(_table(spark, source_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return out.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      removed.alias("n_removed"), F.size("removed_spans").cast("long").alias("n_spans"),
                      F.sha2("kept_bytes", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold items of the benchmark, word for word or slightly edited."""
    return decontamination.find_benchmark_items(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")).drop("text_key")


def word_tokenizer() -> str:
    """The word BPE tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens along a curve of similar wording."""
    pieces = packing.pack_documents(_table(spark, source_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages, main_text.train(pages)).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses that every document names or contains; the score is the largest share found of any license text or name."""
    found = license_scan.find_licenses(_table(spark, source_dir, "documents").select("doc_id", "text"))
    named = F.filter("license_spans", lambda s: s["named"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(named, lambda s: s["start"])
    return found.select("doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"),
                        labels(F.col("license_spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("license_spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"))


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proof of every document against the root of the table, tried on a changed text for a third of them.

    The change lower-cases A-Z, so a document without capitals still leads to the root.
    """
    docs = _table(spark, source_dir, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    seen = manifest.row_digest(*[lower if c == "text" else F.col(c) for c in manifest.FIELDS])
    proofs = manifest.extract_proofs(manifest.build_manifest(
        docs.withColumn("seen_leaf", F.when(changed, seen)), keep=("doc_id", "seen_leaf")))
    beside = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    folded = manifest.folded_root(F.coalesce("row.seen_leaf", "leaf"), F.col("proof"))
    return (proofs.select("row.doc_id", "leaf", "subroot", "root", F.sha2(beside.cast("binary"), 256).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def middle_filling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Half of the documents rearranged for fill-in-the-middle training, with a check that each can be restored."""
    out = fill_in_middle.fill_in_middle(_table(spark, source_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.original_text(F.col("fim_text"), F.col("fim_form"))
    return out.select("doc_id", F.col("n_tokens").alias("n"), F.col("fim_form").alias("form"), "prefix_chars",
                      "middle_chars", F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"),
                      F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))
