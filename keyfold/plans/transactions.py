"""Transaction statistics: count, sum, average, max, min and latest time per key.

Records are keyed by a transaction key; the value is JSON ``{"amount",
"time"}``.  The amount is read as a double (numbers as they are, numeric
strings parsed, ``true`` 1.0, ``false`` 0.0, null or other text 0.0).  Reasons,
first failing check first: ``bad_json``, ``no_amount``, ``no_time``,
``bad_time``, ``not_finite`` (NaN or infinite amount).

As in the statistics application, max and min start from a 0.0 seed, so min
is 0.0 whenever all amounts are positive; ``true_extrema`` gives the plain
largest and smallest amounts instead.

Plans mirror the bank job: decode before the dedupe shuffle, one
map-side-combined aggregation, chunked running scans for changelogs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import as_double, as_text, field, with_object
from ..functions.time import at_least_epoch, format_instant, parse_instant
from ..operators.aggregates import running_aggregate
from ..sources.sinks import publish_topic, write_table
from ..sources.topics import distinct_records, read_topic, topic_path, utf8_text

TOPIC = "trx_events"

STAT_COLUMNS = ["count", "sum", "avg", "max", "min"]


def decode_trx(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per record with a key and a value: trx_key, partition, offset,
    amount (double), event_time, reason; plus ``raw`` and ``timestamp``."""
    # Staged projections, as in the bank decoder: each step is a column.
    rows = records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    rows = rows.select(utf8_text("key").alias("trx_key"), "partition", "offset",
                       F.col("value").alias("raw"), "timestamp", utf8_text("value").alias("_text"))
    rows = with_object(rows, "_text", "_obj")
    rows = rows.withColumns({"_av": field(F.col("_obj"), "amount"), "_tv": field(F.col("_obj"), "time")})
    rows = rows.withColumns({"_a": as_double(F.col("_av")),
                             "_et": parse_instant(as_text(F.col("_tv")))})
    amount = F.col("_a")
    finite = ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    obj, amount_v, time_v, event_time = F.col("_obj"), F.col("_av"), F.col("_tv"), F.col("_et")
    reason = (F.when(obj.isNull(), "bad_json")
              .when(amount_v.isNull(), "no_amount")
              .when(time_v.isNull(), "no_time")
              .when(event_time.isNull(), "bad_time")
              .when(~finite, "not_finite"))
    decoded = rows.select(
        "trx_key", "partition", "offset",
        F.when(obj.isNotNull() & amount_v.isNotNull() & finite, amount).alias("amount"),
        F.when(obj.isNotNull(), event_time).alias("event_time"),
        reason.alias("reason"), "raw", "timestamp")
    return distinct_records(decoded) if dedupe else decoded


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected records with reason and raw value."""
    return decoded.where(F.col("reason").isNotNull()) \
        .select("trx_key", "partition", "offset", "timestamp", "reason", "raw")


def _stats(count: Column, total: Column, high: Column, low: Column, seeded: bool) -> list[Column]:
    if seeded:
        high, low = F.greatest(high, F.lit(0.0)), F.least(low, F.lit(0.0))
    return [count.cast("bigint").alias("count"), total.alias("sum"),
            (total / count).alias("avg"), high.alias("max"), low.alias("min")]


def statistics(decoded: DataFrame, seeded: bool = True) -> DataFrame:
    """trx_key, count, sum, avg, max, min, time per key."""
    agg = (accepted(decoded).groupBy("trx_key")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"),
                F.max("amount").alias("_hi"), F.min("amount").alias("_lo"),
                F.max("event_time").alias("_t")))
    return agg.select("trx_key", *_stats(F.col("_n"), F.col("_s"), F.col("_hi"), F.col("_lo"), seeded),
                      at_least_epoch(F.col("_t")).alias("time"))


def statistics_changelog(decoded: DataFrame, chunk_offsets: int | None = None) -> DataFrame:
    """Running statistics after every accepted record, per key in offset order."""
    opts = {} if chunk_offsets is None else {"chunk_offsets": chunk_offsets}
    run = running_aggregate(
        accepted(decoded), ["trx_key"], ["offset", "partition"],
        {"_n": ("sum", F.lit(1)), "_s": ("sum", F.col("amount")),
         "_hi": ("max", F.col("amount")), "_lo": ("min", F.col("amount")),
         "_t": ("max", F.col("event_time"))}, **opts)
    return run.select("trx_key", "partition", "offset",
                      *_stats(F.col("_n"), F.col("_s"), F.col("_hi"), F.col("_lo"), True),
                      at_least_epoch(F.col("_t")).alias("time"))


def hourly_statistics(decoded: DataFrame) -> DataFrame:
    """Statistics per key and epoch-aligned UTC hour of the event time."""
    agg = (accepted(decoded)
           .groupBy("trx_key", F.window("event_time", "1 hour").start.alias("window_start"))
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"),
                F.max("amount").alias("_hi"), F.min("amount").alias("_lo")))
    return agg.select("trx_key", "window_start",
                      *_stats(F.col("_n"), F.col("_s"), F.col("_hi"), F.col("_lo"), True))


def amount_quantiles(decoded: DataFrame, k: int = 2000, fanout: int = 256) -> DataFrame:
    """Approximate p50, p90, p99 of accepted amounts and the exact count n.

    KLL sketches with ``k`` 2000 keep the normalized rank error near 0.2%
    (99% confidence), far inside 1%, and return amounts that occur in the
    data.  The sketches merge as a tree -- per task, then in ``fanout``
    groups, then once -- so no single task receives one sketch per split.
    """
    level1 = (accepted(decoded).groupBy((F.spark_partition_id() % fanout).alias("_g"))
              .agg(F.kll_sketch_agg_double("amount", k).alias("_s")))
    merged = level1.agg(F.kll_merge_agg_double("_s").alias("_s"))
    merged = merged.withColumn("_n", F.kll_sketch_get_n_double("_s"))
    # an empty sketch has no quantiles
    quantile = [F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_s", F.lit(q))) for q in (0.5, 0.9, 0.99)]
    return merged.select(quantile[0].alias("p50"), quantile[1].alias("p90"), quantile[2].alias("p99"),
                         F.coalesce("_n", F.lit(0)).cast("bigint").alias("n"))


def statistics_records(stats: DataFrame) -> DataFrame:
    """Statistics as keyed JSON records with fields count, sum, avg, max,
    min, time in that order. A value that is not finite, as when a sum
    overflows, is the text "Infinity", "-Infinity" or "NaN". The source's
    ``partition`` and ``offset`` are kept where rows carry them."""
    body = F.to_json(F.struct(*[F.col(c) for c in STAT_COLUMNS],
                              format_instant(F.col("time")).alias("time")))
    return stats.select(*[c for c in ("partition", "offset") if c in stats.columns],
                        F.encode(F.col("trx_key"), "UTF-8").alias("key"),
                        F.encode(body, "UTF-8").alias("value"))


def read_statistics_records(topic: DataFrame) -> DataFrame:
    """trx_key, count, sum, avg, max, min, time, partition, offset of published statistics."""
    fields = "count bigint, sum double, avg double, max double, min double, time string"
    rows = topic.select(utf8_text("key").alias("trx_key"), F.from_json(utf8_text("value"), fields).alias("v"),
                        "partition", "offset")
    return rows.select("trx_key", *[F.col("v")[c].alias(c) for c in STAT_COLUMNS],
                       parse_instant(F.col("v")["time"]).alias("time"), "partition", "offset")


# --- queries over a data folder -------------------------------------------

def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_trx(read_topic(spark, topic_path(data_dir, TOPIC)))


def trx_events_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyed transaction record typed and validated, with its rejection reason."""
    return _decoded(spark, data_dir).select("trx_key", "partition", "offset", "amount",
                                            "event_time", "reason")


def transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, sum, avg, 0.0-seeded max and min, and latest time per key."""
    return statistics(_decoded(spark, data_dir))


def transaction_stats_true_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics with the true largest and smallest amount."""
    return statistics(_decoded(spark, data_dir), seeded=False)


def transaction_stats_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running statistics after every accepted record, per key in offset order."""
    return statistics_changelog(_decoded(spark, data_dir))


def transaction_stats_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per key and epoch-aligned UTC hour of the payload time."""
    return hourly_statistics(_decoded(spark, data_dir))


def transaction_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of accepted amounts, exact n."""
    return amount_quantiles(_decoded(spark, data_dir))


def transaction_stats_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final statistics as keyed JSON records."""
    return statistics_records(statistics(_decoded(spark, data_dir)))


def run_transaction_stats(spark: SparkSession, source: str, out_dir: str) -> None:
    """The batch statistics job: clean and quarantine tables, the statistics
    table keyed by trx_key, and statistics published as keyed JSON."""
    decoded = decode_trx(read_topic(spark, source))
    write_table(decoded.where(F.col("reason").isNull()).drop("raw"), f"{out_dir}/decoded")
    write_table(quarantine(decoded), f"{out_dir}/quarantine")
    clean = spark.read.parquet(f"{out_dir}/decoded")
    write_table(statistics(clean), f"{out_dir}/statistics")
    publish_topic(statistics_records(spark.read.parquet(f"{out_dir}/statistics")), f"{out_dir}/topic")


# Oracle in DuckDB SQL: the accepted transaction records (trx_key,
# partition, offset, amount, ms).
TRX_ACCEPTED_SQL = r"""
WITH rec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", decode(key) AS trx_key, decode(value) AS v
  FROM trx_events WHERE key IS NOT NULL AND value IS NOT NULL
), obj AS (
  SELECT * FROM rec WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), f AS (
  SELECT partition, "offset", trx_key,
         json_type(v, '$.amount') AS atype, json_extract(v, '$.amount') AS a,
         json_extract_string(v, '$.time') AS t, json_type(v, '$.time') AS tt
  FROM obj
), amt AS (
  SELECT partition, "offset", trx_key, t,
         CASE WHEN atype IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(a AS DOUBLE)
              WHEN atype = 'BOOLEAN' THEN CASE WHEN CAST(a AS VARCHAR) = 'true' THEN 1.0 ELSE 0.0 END
              WHEN atype = 'VARCHAR' THEN coalesce(TRY_CAST(trim(json_extract_string(a, '$')) AS DOUBLE), 0.0)
              ELSE 0.0 END AS amount
  FROM f
  WHERE atype IS NOT NULL AND tt = 'VARCHAR'
    AND regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$')
    AND TRY_CAST(replace(t, 'Z', '+00:00') AS TIMESTAMPTZ) IS NOT NULL
), ok AS (
  SELECT trx_key, partition, "offset", amount,
         CAST(floor(epoch_us(CAST(replace(t, 'Z', '+00:00') AS TIMESTAMPTZ)) / 1000.0) AS BIGINT) AS ms
  FROM amt WHERE NOT isnan(amount) AND NOT isinf(amount)
)
"""

# Oracle in DuckDB SQL: statistics per key with 0.0-seeded max and min.
TRANSACTION_STATS_SQL = TRX_ACCEPTED_SQL + """
SELECT trx_key, count(*) AS count, sum(amount) AS sum, sum(amount) / count(*) AS avg,
       greatest(max(amount), 0.0) AS max, least(min(amount), 0.0) AS min,
       make_timestamptz(greatest(max(ms), 0) * 1000) AS time
FROM ok GROUP BY trx_key
"""

# Oracle in DuckDB SQL: statistics per key with the true extrema.
TRANSACTION_STATS_TRUE_EXTREMA_SQL = TRX_ACCEPTED_SQL + """
SELECT trx_key, count(*) AS count, sum(amount) AS sum, sum(amount) / count(*) AS avg,
       max(amount) AS max, min(amount) AS min,
       make_timestamptz(greatest(max(ms), 0) * 1000) AS time
FROM ok GROUP BY trx_key
"""

# Oracle in DuckDB SQL: running statistics after every accepted record.
TRANSACTION_STATS_CHANGELOG_SQL = TRX_ACCEPTED_SQL + """
SELECT trx_key, partition, "offset", count(*) OVER w AS count, sum(amount) OVER w AS sum,
       sum(amount) OVER w / count(*) OVER w AS avg,
       greatest(max(amount) OVER w, 0.0) AS max, least(min(amount) OVER w, 0.0) AS min,
       make_timestamptz(greatest(max(ms) OVER w, 0) * 1000) AS time
FROM ok
WINDOW w AS (PARTITION BY trx_key ORDER BY "offset", partition
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Oracle in DuckDB SQL: statistics per key and UTC hour of the event time.
TRANSACTION_STATS_HOURLY_SQL = TRX_ACCEPTED_SQL + """
SELECT trx_key, make_timestamptz(CAST(floor(ms / 3600000.0) AS BIGINT) * 3600000 * 1000) AS window_start,
       count(*) AS count, sum(amount) AS sum, sum(amount) / count(*) AS avg,
       greatest(max(amount), 0.0) AS max, least(min(amount), 0.0) AS min
FROM ok GROUP BY 1, 2
"""
