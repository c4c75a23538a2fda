"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import bpe, decontaminate, filter_audit, lexical_search, line_dedup, ngram_model, personal_data, quality
from keyfold.llm import token_files, toxicity


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with an n-gram model of those not held out."""
    return ngram_model.score_documents(spark, documents(spark, data_dir)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, and describe what they hold."""
    return token_files.encoded_documents(spark, documents(spark, data_dir), vocabulary("word_bpe_49k.json"), end_id=2)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the line blocks that an earlier one has."""
    return line_dedup.remove_repeated_lines(spark, documents(spark, data_dir))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, rule bits and verdict of every document."""
    return quality.quality_verdicts(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_offensive", "failed", "n_abusive")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_leaks(
        spark, documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary."""
    return bpe.round_trip_digests(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from all documents in each order they can run in."""
    return filter_audit.audit_filters(spark, documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best of all documents for each benchmark item."""
    return lexical_search.rank_documents(
        spark, documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), k=50)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model of the labels not held out."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score_documents(spark, docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", F.expr("if(score >= 0.5, 1, 0)").alias("predicted"))
