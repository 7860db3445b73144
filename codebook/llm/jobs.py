"""Runnable corpus jobs: each takes a SparkSession and a folder with the input tables, and returns its result.

Tables: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), all Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codebook.llm import (collocations, decontamination, exact_dedup, language, language_model, line_dedup, packing,
                          quality, simhash, substring_dedup, toxicity, url_filters)
from codebook.llm.tables import table


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer's JSON file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the text it keeps."""
    kept = line_dedup.drop_shared_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repetition counts of every document and whether the quality rules keep it."""
    documents = table(spark, tables_dir, "documents")
    model = quality.fit_quality(documents, table(spark, tables_dir, "labels"))
    return quality.judge(documents, model, columns=["doc_id"]).select(
        "doc_id", *(f"quality.{c}" for c in [*quality.COUNTS, "base_failed", "kept", "score"]))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicate group it belongs to."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items these come from."""
    found = decontamination.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence."""
    return packing.pack(table(spark, tables_dir, "documents"), read_tokenizer())


URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is blocked or allowed, and by which rule."""
    return url_filters.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A calibrated toxicity score for every document; a quarter of the ids is held out from learning."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely language of every page, from its text, markup, address and host."""
    return language.page_languages(table(spark, tables_dir, "pages"), table(spark, tables_dir, "documents"))


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes each document loses to repeated strings of 200 bytes, and a digest of what it keeps."""
    kept = substring_dedup.remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 chance of every document under a Katz backoff model; a seventh of the ids is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = language_model.score(table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("training")))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def equal_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text, and how many these are."""
    groups = exact_dedup.equal_texts(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, tables_dir, "documents"))
