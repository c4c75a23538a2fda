"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result as Parquet in the session's shared folder and reads it again, so
a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import bpe, decontaminate, line_dedup, quality, similar
from keyfold.llm.queries import vocabulary
from keyfold.session import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy."""
    return quality.drop_rejected(docs).select(COLUMNS)


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete line blocks that an earlier document has; documents left without text go."""
    kept = line_dedup.remove_repeated_lines(spark, docs).filter("n_lines_removed = 0 or text rlike '[^\\\\x09-\\\\x0D ]'")
    return kept.withColumn("n_chars", F.expr("if(n_lines_removed = 0, n_chars, cast(char_length(text) as long))")).select(
        COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the first by id, of each group with similar text."""
    groups = similar.similar_components(spark, docs, width=5, percent=80)
    copies = groups.filter("component_id <> doc_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("copy"), "left_anti").select(COLUMNS)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(
        spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents that are left: ``doc_id, token_ids``."""
    return bpe.encode_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    folder, docs = run_dir(spark, "pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
