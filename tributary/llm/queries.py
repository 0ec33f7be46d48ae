"""The text-preparation operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (decontaminate, language_model, line_dedup, ngram_join, passage_chains, quality, repetition,
                           secret_scan, source_mix, token_alignment, toxicity, vector_topk)
from tributary.llm.training import id_remainder
from tributary.sources.tables import read_table


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, with linked weak parts."""
    return secret_scan.scan_secrets(read_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = toxicity.train(docs, labels, id_remainder("doc_id", 5) != 0)
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return ngram_join.near_duplicate_classes(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return passage_chains.repeated_passages(read_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector."""
    return vector_topk.top_inner_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return source_mix.mix_sources(read_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out of training."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = quality.train(docs, labels, id_remainder("doc_id", 4) != 2)
    scored = quality.with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontaminate.find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores; a fifth of the ids is held out of the counts."""
    scored = language_model.score_texts(read_table(spark, sf_dir, "documents"),
                                        F.coalesce(id_remainder("doc_id", 5) != 1, F.lit(True)))
    return scored.select("doc_id", F.coalesce(id_remainder("doc_id", 5) == 1, F.lit(False)).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without lines that repeat earlier ones."""
    return line_dedup.dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def document_repetition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much every document repeats itself, and whether it may stay."""
    found = repetition.with_repetition(read_table(spark, sf_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "covered_chars", "longest_repeat")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens under a byte-level BPE and a piece BPE, aligned.
    The tokenizers' folder is named by the environment variable TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    texts, _ = token_alignment.align_tokenizers(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                                os.path.join(folder, "piece_bpe_32k.model"))
    return texts
