"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns one
row per document (or per piece of it) with its results; long results, such as
texts, are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm import jaccard_join, language_id, quality_rules, secret_scan, sequence_packing, source_mix, substring_dedup, token_alignment, toxicity


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out() -> Column:
    """A fifth of all documents, kept from every training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return documents(spark, tables_dir).select("doc_id", "text").join(labels, "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model trained on the labelled ones."""
    model = toxicity.train(toxicity_training_rows(spark, tables_dir))
    scores = toxicity.toxicity_scores(documents(spark, tables_dir), model)
    return scores.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(documents(spark, tables_dir), jaccard_join.Similar(shingle=3, percent=90))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by profiles of the documents with a known one."""
    docs = documents(spark, tables_dir)
    profiles = language_id.language_profiles(docs.where(~held_out()))
    return language_id.identify_languages(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    out = substring_dedup.remove_repeats(documents(spark, tables_dir))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def mixture_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    return source_mix.mixture_plan(documents(spark, tables_dir))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    aligned, _ = token_alignment.align_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), pieces, digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return sequence_packing.pack_documents(documents(spark, tables_dir), tokenizer_file())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it passes the rules."""
    return quality_rules.quality_verdicts(documents(spark, tables_dir))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts of each known form, and all places."""
    found = secret_scan.secret_spans(documents(spark, tables_dir).select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    known = lambda s: s["kind"] != "entropy"
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), count("entropy"),
        F.sha2(places(F.filter("secrets", known)), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
    )
