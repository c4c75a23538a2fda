"""Word counting over a topic of text lines.

Each record's value is one line of text.  Lines are decoded as UTF-8 (invalid
bytes become U+FFFD), lower-cased without a locale and split into word tokens
as Java's ``split("\\W+")`` does (see ``keyfold.functions.text``).  A null
value is a rejected record: it is set aside and counts nothing.

Plan: redelivered copies are found from the record ids alone (a shuffle of
two narrow columns).  Lines with a single copy are tokenized where they are
scanned; only repeated lines are deduplicated by shuffle, so hardly any text
crosses one.  Tokens are counted with a map-side partial aggregate, so a hot
word costs one partial row per task before the shuffle on ``word``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codecs import long_to_bytes, text_to_bytes
from ..operators.aggregates import running_aggregate
from ..functions.text import lower_text, tokens
from ..sources.sinks import publish_topic, write_table
from ..sources.topics import distinct_records, drop_copies, read_topic, topic_path, utf8_text

TOPIC = "text_lines"


def decode_text(records: DataFrame) -> DataFrame:
    """One typed row per record: partition, offset, key_text, text,
    valid_utf8 (null for a tombstone) and ts."""
    return _once(records, True).select(
        "partition", "offset",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("text"),
        F.is_valid_utf8(F.col("value").cast("string")).alias("valid_utf8"),
        F.col("timestamp").alias("ts"),
    )


def _once(records: DataFrame, dedupe: bool) -> DataFrame:
    # Each record once: batch frames drop copies without shuffling the text
    # (see drop_copies); streaming frames keep a dedupe state.
    if not dedupe:
        return records
    return distinct_records(records) if records.isStreaming else drop_copies(records)


def rejected_lines(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records that cannot be counted (null value), each once."""
    nulls = records.where(F.col("value").isNull())
    return _once(nulls, dedupe).withColumn("reason", F.lit("null_value"))


def _line_tokens(records: DataFrame, dedupe: bool = True) -> DataFrame:
    lines = _once(records.where(F.col("value").isNotNull()).select("partition", "offset", "value"), dedupe)
    return lines.select("partition", "offset",
                        tokens(lower_text(utf8_text("value"))).alias("tokens"))


def _words(records: DataFrame, dedupe: bool = True) -> DataFrame:
    # explode_outer plus a null filter gives explode's rows; with a plain
    # explode the optimizer adds a "non-empty array" filter that evaluates
    # the whole tokenization a second time per line.
    exploded = _line_tokens(records, dedupe).select(F.explode_outer("tokens").alias("word"))
    return exploded.where(F.col("word").isNotNull())


def tokenize_lines(records: DataFrame) -> DataFrame:
    """One row per token: partition, offset, pos (0-based), token."""
    exploded = _line_tokens(records).select(
        "partition", "offset", F.posexplode_outer("tokens").alias("pos", "token"))
    return exploded.where(F.col("pos").isNotNull()).withColumn("pos", F.col("pos").cast("int"))


def count_words(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Occurrences of each lower-cased word, the empty word included."""
    return _words(records, dedupe).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words_of(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties by word (UTF-8 byte order).

    ``orderBy().limit()`` plans as a per-task top-k merged on one task, so
    only ``n`` rows per task move; the rank is numbered over those ``n``.
    """
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def distinct_word_estimate(records: DataFrame, lg_k: int = 16, fanout: int = 256) -> DataFrame:
    """HyperLogLog estimate of distinct tokens beside the exact token total.

    ``lg_k`` 16 gives a relative standard error of about 0.4%, well within
    2%.  The sketches merge as a tree: each task's sketch goes to one of
    ``fanout`` merge groups (by task id), and only the ``fanout`` merged
    sketches meet in the final task, so no single task receives one sketch
    per input split.  Words themselves are never shuffled.
    """
    weighted = _words(records).withColumn("weight", F.lit(1).cast("bigint"))
    level1 = (weighted.groupBy((F.spark_partition_id() % fanout).alias("_g"))
              .agg(F.hll_sketch_agg(F.concat(F.lit("="), "word"), lg_k).alias("_s"), F.sum("weight").alias("_n")))
    return level1.agg(F.hll_sketch_estimate(F.hll_union_agg("_s")).cast("double").alias("distinct_words"),
                      F.sum("_n").cast("bigint").alias("total_tokens"))


def word_changelog(records: DataFrame, chunk_offsets: int | None = None) -> DataFrame:
    """partition, offset, pos, word, count: each word's running count after
    every token, in log order (offset, partition, pos) -- the uncoalesced
    changelog of the word counts.  A hot word spreads over offset chunks."""
    opts = {} if chunk_offsets is None else {"chunk_offsets": chunk_offsets}
    toks = tokenize_lines(records).withColumnRenamed("token", "word")
    run = running_aggregate(toks, ["word"], ["offset", "partition", "pos"],
                            {"count": ("sum", F.lit(1))}, **opts)
    return run.select("partition", "offset", "pos", "word", F.col("count").cast("bigint"))


def word_count_records(counts: DataFrame) -> DataFrame:
    """Counts as topic records: key = the word's UTF-8 bytes (zero-length for
    the empty word), value = the count as 8 big-endian bytes."""
    return counts.select(text_to_bytes(F.col("word")).alias("key"),
                         long_to_bytes(F.col("count")).alias("value"))


# --- queries over a data folder -------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, topic_path(data_dir, TOPIC))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, count over all text lines of the folder."""
    return count_words(_lines(spark, data_dir))


def tokenized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """partition, offset, pos, token for every token of every line."""
    return tokenize_lines(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """rank, word, count of the hundred most frequent words."""
    return top_words_of(count_words(_lines(spark, data_dir)))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """distinct_words (estimate), total_tokens (exact)."""
    return distinct_word_estimate(_lines(spark, data_dir))


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """partition, offset, pos, word, count after every token in log order."""
    return word_changelog(_lines(spark, data_dir))


def word_count_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """key, value records of the final word counts."""
    return word_count_records(count_words(_lines(spark, data_dir)))


def text_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text topic decoded into typed rows."""
    return decode_text(_lines(spark, data_dir))


def run_word_count(spark: SparkSession, source: str, out_dir: str) -> None:
    """The batch word-count job: set rejects aside, write the count table
    keyed by word, and publish the counts as a topic."""
    records = read_topic(spark, source)
    write_table(rejected_lines(records), f"{out_dir}/rejects")
    write_table(count_words(records), f"{out_dir}/counts")
    counts = spark.read.parquet(f"{out_dir}/counts")
    publish_topic(word_count_records(counts), f"{out_dir}/topic")


# Oracle in DuckDB SQL: the tokens of every line (partition, offset,
# tokens), straight from the bytes.  Non-ASCII bytes are separators, except
# the two characters whose lower case is ASCII (U+0130 gives 'i' and a
# combining dot, which separates; U+212A KELVIN SIGN gives 'k').
LINE_TOKENS_SQL = r"""
WITH rec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", value FROM text_lines
  WHERE value IS NOT NULL
), txt AS (
  SELECT partition, "offset",
         lower(regexp_replace(regexp_replace(regexp_replace(
           replace(replace(CAST(value AS VARCHAR), '\xC4\xB0', 'i '), '\xE2\x84\xAA', 'k'),
           '\\x[0-9A-F][0-9A-F]', ' ', 'g'), '\\', ' ', 'g'), '[\x00-\x1F]', ' ', 'g')) AS t,
         octet_length(value) AS n
  FROM rec
), tok AS (
  SELECT partition, "offset",
         CASE WHEN n = 0 THEN ['']
              WHEN NOT regexp_matches(t, '[A-Za-z0-9_]') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(t, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+')
         END AS tokens
  FROM txt
)
"""

# Oracle in DuckDB SQL: occurrences of each word.
WORD_COUNT_SQL = LINE_TOKENS_SQL + """
SELECT word, count(*) AS count FROM (SELECT unnest(tokens) AS word FROM tok) GROUP BY word
"""

# Oracle in DuckDB SQL: one row per token with its position.
TOKENIZE_LINES_SQL = LINE_TOKENS_SQL + """
SELECT partition, "offset", CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS token
FROM (SELECT partition, "offset", tokens, unnest(range(1, len(tokens) + 1)) AS i FROM tok)
"""

# Oracle in DuckDB SQL: the hundred most frequent words.
TOP_WORDS_SQL = LINE_TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM (SELECT unnest(tokens) AS word FROM tok) GROUP BY word)
ORDER BY count DESC, word LIMIT 100
"""

# Oracle in DuckDB SQL: each word's running count after every token.
WORD_COUNT_CHANGELOG_SQL = LINE_TOKENS_SQL + """
SELECT partition, "offset", pos, word,
       count(*) OVER (PARTITION BY word ORDER BY "offset", partition, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM (SELECT partition, "offset", CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS word
      FROM (SELECT partition, "offset", tokens, unnest(range(1, len(tokens) + 1)) AS i FROM tok))
"""
