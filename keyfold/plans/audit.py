"""Topic housekeeping: exactly-once ingest, partition audits and key skew.

* ``ingest_topic`` merges topic files into a table on ``(partition, offset)``:
  redelivered copies collapse, producer retries (new offsets) stay, and
  ingesting the same files again adds nothing.
* ``partition_summary`` audits each topic partition: records, redeliveries,
  offsets, null keys, tombstones, time range and late records (a timestamp
  below that of some earlier offset, found with the chunked running max).
* ``key_skew`` lists the heaviest keys of each topic with their share, to
  plan salting and trigger sizes for hot keys.  The top-k is a window limit,
  which Spark applies per task before the shuffle.
* ``reject_summary`` counts the records each decoder sets aside, per topic
  and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.aggregates import running_aggregate
from ..sources.sinks import path_exists
from ..sources.topics import ENVELOPE, ENVELOPE_COLUMNS, LOG_ORDER, TOPICS, read_topic, read_topics, topic_path
from . import bank, colors, pages, transactions, words


def merge_new_records(existing: DataFrame | None, incoming: DataFrame,
                      keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Records of ``incoming`` not yet in ``existing``, each once."""
    fresh = incoming.dropDuplicates(list(keys))
    if existing is None:
        return fresh
    return fresh.join(existing.select(*keys), list(keys), "left_anti")


def ingest_topic(spark: SparkSession, source: str, table_path: str) -> int:
    """Append the records of ``source`` missing from the table at
    ``table_path`` (created on first use); returns the number appended."""
    existing = spark.read.schema(ENVELOPE).parquet(table_path) if path_exists(spark, table_path) else None
    before = 0 if existing is None else existing.count()
    new = merge_new_records(existing, read_topic(spark, source)).select(*ENVELOPE_COLUMNS)
    new.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path).count() - before


def distinct_topic_records(all_records: DataFrame) -> DataFrame:
    """One row per (table, partition, offset) of a multi-topic frame."""
    return all_records.dropDuplicates(["table", "partition", "offset"])


def retried_messages(all_records: DataFrame, chunk_offsets: int | None = None) -> DataFrame:
    """Records that repeat an earlier one of their table: same key, value and time.

    Columns: table, partition, offset, and the place of the message's first record.
    Redelivered copies are no retries. Messages meet by digest, not by payload, and a
    message sent very often is scanned in chunks.
    """
    opts = {} if chunk_offsets is None else {"chunk_offsets": chunk_offsets}
    # null differs from zero bytes, and lengths keep key and value apart
    part = lambda c: F.coalesce(F.concat(F.hex(F.octet_length(c)), F.lit(":"), F.hex(c)), F.lit("null"))
    message = F.concat_ws("|", part("key"), part("value"), F.unix_micros("timestamp"))
    rows = all_records.select("table", "partition", "offset", F.unhex(F.left(F.sha2(message, 256), F.lit(32))).alias("_message"))
    run = running_aggregate(distinct_topic_records(rows), ["table", "_message"], LOG_ORDER,
                            {"_first": ("min", F.struct(*LOG_ORDER))}, inclusive=False, **opts)
    return run.where(F.col("_first").isNotNull()).select(
        "table", "partition", "offset", F.col("_first")["partition"].alias("first_partition"),
        F.col("_first")["offset"].alias("first_offset"))


def partition_summary(all_records: DataFrame, chunk_offsets: int | None = None) -> DataFrame:
    """One row per table and partition, as described in the module doc."""
    opts = {} if chunk_offsets is None else {"chunk_offsets": chunk_offsets}
    copies = (all_records.groupBy("table", "partition", "offset")
              .agg(F.count(F.lit(1)).alias("_copies"),
                   F.first(F.col("key").isNull()).alias("_null_key"),
                   F.first(F.col("value").isNull()).alias("_tombstone"),
                   F.first("timestamp").alias("timestamp")))
    scanned = running_aggregate(copies, ["table", "partition"], ["offset"],
                                {"_prev_max": ("max", F.col("timestamp"))},
                                inclusive=False, **opts)
    return (scanned.groupBy("table", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("_copies") - 1).alias("redelivered"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count_if(F.col("_null_key")).alias("null_keys"),
                 F.count_if(F.col("_tombstone")).alias("tombstones"),
                 F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"),
                 F.count_if(F.col("timestamp") < F.col("_prev_max")).alias("late"))
            .select("table", F.col("partition").cast("int"), "records",
                    F.col("redelivered").cast("bigint"), "min_offset", "max_offset",
                    "null_keys", "tombstones", "min_ts", "max_ts", "late"))


def key_skew(all_records: DataFrame, top: int = 10) -> DataFrame:
    """table, rank, key, records, share for the ``top`` heaviest keys."""
    records = distinct_topic_records(all_records.select("table", "partition", "offset", "key"))
    per_key = records.groupBy("table", "key").agg(F.count(F.lit(1)).alias("records"))
    # Totals come from the distinct records directly (null keys included),
    # sharing their dedupe shuffle, not from a second pass over per_key.
    totals = records.groupBy("table").agg(F.count(F.lit(1)).alias("_all"))
    rank = F.row_number().over(Window.partitionBy("table")
                               .orderBy(F.desc("records"), F.asc("key")))
    heavy = (per_key.where(F.col("key").isNotNull())
             .withColumn("rank", rank).where(F.col("rank") <= top))
    return (heavy.join(totals, "table")
            .select("table", F.col("rank").cast("int"), "key", "records",
                    (F.col("records") / F.col("_all")).alias("share")))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """table, reason, records, share: records each decoder sets aside, per
    topic and reason; share is of the topic's distinct records.  A report
    for watching input quality across all topics in one pass per topic."""
    def read(t):
        return read_topic(spark, topic_path(data_dir, t))

    rejects = [
        bank.decode_bank(read("bank_transactions")).where(F.col("reason").isNotNull())
        .select(F.lit("bank_transactions").alias("table"), "reason"),
        transactions.decode_trx(read("trx_events")).where(F.col("reason").isNotNull())
        .select(F.lit("trx_events").alias("table"), "reason"),
        pages.decode_views(read("page_views")).where(F.col("reason").isNotNull())
        .select(F.lit("page_views").alias("table"), "reason"),
        words.rejected_lines(read("text_lines")).select(F.lit("text_lines").alias("table"), "reason"),
        colors.parse_votes(read("color_votes")).where(F.col("status") == "rejected")
        .select(F.lit("color_votes").alias("table"), F.lit("bad_vote").alias("reason")),
        pages.decode_count_updates(read("count_updates")).where(F.col("status") == "rejected")
        .select(F.lit("count_updates").alias("table"), F.lit("bad_count").alias("reason")),
    ]
    counted = rejects[0]
    for more in rejects[1:]:
        counted = counted.unionByName(more)
    counted = counted.groupBy("table", "reason").agg(F.count(F.lit(1)).alias("records"))
    sizes = (distinct_topic_records(read_topics(spark, data_dir).select("table", "partition", "offset"))
             .groupBy("table").agg(F.count(F.lit(1)).alias("_all")))
    return (counted.join(sizes, "table")
            .select("table", "reason", "records", (F.col("records") / F.col("_all")).alias("share")))


# --- queries over a data folder -------------------------------------------

def topic_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """table, key, value, partition, offset, timestamp: every record of the
    seven topics exactly once."""
    return distinct_topic_records(read_topics(spark, data_dir))


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of every partition of the seven topics."""
    return partition_summary(read_topics(spark, data_dir))


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that a producer sent again, with the place of the first one."""
    return retried_messages(read_topics(spark, data_dir))


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest keys of each topic and their share."""
    return key_skew(read_topics(spark, data_dir))


def ingest_all(spark: SparkSession, data_dir: str, tables_dir: str,
               topics: tuple[str, ...] = TOPICS) -> dict[str, int]:
    """Ingest every topic of a data folder into one table per topic."""
    return {t: ingest_topic(spark, topic_path(data_dir, t), f"{tables_dir}/{t}") for t in topics}


# Oracle in DuckDB SQL: the seven topics' records, each once.
_ALL_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", key, value, partition, \"offset\", \"timestamp\" FROM {t}" for t in TOPICS)

TOPIC_DEDUPE_SQL = f"""
SELECT DISTINCT ON ("table", partition, "offset") "table", key, value, partition, "offset", "timestamp"
FROM ({_ALL_RECORDS_SQL})
"""

# Oracle in DuckDB SQL: the audit of each topic partition.
TOPIC_PARTITION_SUMMARY_SQL = f"""
WITH allrows AS ({_ALL_RECORDS_SQL}),
rec AS (
  SELECT "table", partition, "offset", count(*) AS copies, bool_or(key IS NULL) AS null_key,
         bool_or(value IS NULL) AS tombstone, min("timestamp") AS ts
  FROM allrows GROUP BY 1, 2, 3
), scan AS (
  SELECT *, max(ts) OVER (PARTITION BY "table", partition ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM rec
)
SELECT "table", partition, count(*) AS records, sum(copies - 1) AS redelivered,
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE null_key) AS null_keys, count(*) FILTER (WHERE tombstone) AS tombstones,
       min(ts) AS min_ts, max(ts) AS max_ts, count(*) FILTER (WHERE ts < prev) AS late
FROM scan GROUP BY 1, 2
"""

# Oracle in DuckDB SQL: the ten heaviest keys of each topic.
KEY_SKEW_REPORT_SQL = f"""
WITH rec AS (
  SELECT DISTINCT ON ("table", partition, "offset") "table", key FROM ({_ALL_RECORDS_SQL})
), per_key AS (
  SELECT "table", key, count(*) AS records FROM rec GROUP BY 1, 2
), totals AS (
  SELECT "table", sum(records) AS total FROM per_key GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "table" ORDER BY records DESC, key) AS rank
  FROM per_key WHERE key IS NOT NULL
)
SELECT r."table", CAST(rank AS INTEGER) AS rank, key, records, records / total AS share
FROM ranked r JOIN totals t ON r."table" = t."table" WHERE rank <= 10
"""
