"""Bank balances: count, integer balance and latest event time per account.

Records are keyed by account; the value is JSON ``{"name", "amount", "time"}``.
Decoding reads fields leniently, as a JSON tree reader's ``asInt`` does: an
integer as is, a decimal or numeric string truncated toward zero, ``true`` 1,
``false`` 0, null or other text 0.  Each record gets the first failing check
as its reason: ``bad_json``, ``no_amount``, ``no_time``, ``bad_time`` or
``amount_range`` (outside 32-bit int).  Grouping uses the record key; the
payload name is ignored.  The balance is an exact bigint sum (a wrapping
32-bit variant is offered), and the time is the greatest event time seen,
never before the epoch, so late records add to the balance without moving
the time back.

Plans: decoding happens before the dedupe shuffle, so only the narrow typed
columns cross it; the balance is one map-side-combined aggregation; the
changelog is the chunked running scan (a hot account spans many tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import as_double, as_text, field, with_object
from ..functions.time import at_least_epoch, format_instant, parse_instant, utc_day
from ..operators.aggregates import latest_per_key, running_aggregate
from ..session import run_dir
from ..sources.sinks import publish_topic, write_table
from ..sources.topics import distinct_records, read_topic, topic_path, utf8_text

TOPIC = "bank_transactions"
DEFAULT_CUTOFF = "2026-03-15T00:00:00Z"

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def decode_bank(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per record with a key and a value: account, partition, offset,
    amount (int), event_time, reason (null when accepted).  Fields failing
    their own check are null.  Also carries ``raw`` (the value bytes) and the
    record ``timestamp`` for quarantine and time filters."""
    # Staged projections: each intermediate is a column computed once, where
    # one nested expression would re-evaluate the parse in every branch.
    rows = records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    rows = rows.select(utf8_text("key").alias("account"), "partition", "offset",
                       F.col("value").alias("raw"), "timestamp", utf8_text("value").alias("_text"))
    rows = with_object(rows, "_text", "_obj")
    rows = rows.withColumns({"_av": field(F.col("_obj"), "amount"), "_tv": field(F.col("_obj"), "time")})
    rows = rows.withColumns({"_ad": as_double(F.col("_av")),
                             "_et": parse_instant(as_text(F.col("_tv")))})
    amount_d = F.when(F.isnan("_ad"), F.lit(0.0)).otherwise(F.col("_ad"))
    rows = rows.withColumn("_ad", amount_d)
    in_range = (F.col("_ad") > F.lit(INT_MIN - 1.0)) & (F.col("_ad") < F.lit(INT_MAX + 1.0))
    obj, amount_v, time_v, event_time = F.col("_obj"), F.col("_av"), F.col("_tv"), F.col("_et")
    reason = (F.when(obj.isNull(), "bad_json")
              .when(amount_v.isNull(), "no_amount")
              .when(time_v.isNull(), "no_time")
              .when(event_time.isNull(), "bad_time")
              .when(~in_range, "amount_range"))
    decoded = rows.select(
        "account", "partition", "offset",
        F.when(obj.isNotNull() & amount_v.isNotNull() & in_range,
               F.col("_ad").cast("int")).alias("amount"),
        F.when(obj.isNotNull(), event_time).alias("event_time"),
        reason.alias("reason"), "raw", "timestamp")
    return distinct_records(decoded) if dedupe else decoded


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected records with reason and raw value."""
    return decoded.where(F.col("reason").isNotNull()) \
        .select("account", "partition", "offset", "timestamp", "reason", "raw")


def balances(decoded: DataFrame) -> DataFrame:
    """account, count, balance (exact bigint), time."""
    return (accepted(decoded).groupBy("account")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum(F.col("amount").cast("bigint")).alias("balance"),
                 F.max("event_time").alias("_t"))
            .select("account", "count", "balance", at_least_epoch(F.col("_t")).alias("time")))


def wrap_int32(n) -> "F.Column":
    """Two's-complement 32-bit wrap of a bigint: ((n + 2^31) mod 2^32) - 2^31."""
    return (F.pmod(n + F.lit(2 ** 31), F.lit(2 ** 32)) - F.lit(2 ** 31)).cast("int")


def balance_changelog(decoded: DataFrame, chunk_offsets: int | None = None) -> DataFrame:
    """The balance after every accepted record, per account in offset order."""
    opts = {} if chunk_offsets is None else {"chunk_offsets": chunk_offsets}
    run = running_aggregate(
        accepted(decoded), ["account"], ["offset", "partition"],
        {"count": ("sum", F.lit(1)),
         "balance": ("sum", F.col("amount").cast("bigint")),
         "_t": ("max", F.col("event_time"))}, **opts)
    return run.select("account", "partition", "offset", F.col("count").cast("bigint"),
                      F.col("balance").cast("bigint"), at_least_epoch(F.col("_t")).alias("time"))


def overdrafts(changes: DataFrame) -> DataFrame:
    """The updates that take a balance from zero or more to below zero, from
    rows with the ``balance`` after each record and the record's ``amount``."""
    return (changes.where((F.col("balance") < 0) & (F.col("balance") - F.col("amount") >= 0))
            .select("account", "partition", "offset", "event_time", "balance"))


def late_records(decoded: DataFrame, chunk_offsets: int | None = None) -> DataFrame:
    """Accepted records whose event time is before the greatest event time of
    the account's earlier records, with the lag in milliseconds."""
    opts = {} if chunk_offsets is None else {"chunk_offsets": chunk_offsets}
    run = running_aggregate(accepted(decoded), ["account"], ["offset", "partition"],
                            {"_prev": ("max", F.col("event_time"))}, inclusive=False, **opts)
    lag = F.unix_millis(F.col("_prev")) - F.unix_millis(F.col("event_time"))
    return (run.where(F.col("event_time") < F.col("_prev"))
            .select("account", "partition", "offset", "event_time", lag.alias("lag_ms")))


def daily_activity(decoded: DataFrame) -> DataFrame:
    """account, day (UTC day of event time), count, net."""
    return (accepted(decoded).groupBy("account", utc_day(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum(F.col("amount").cast("bigint")).alias("net")))


def _balance_json(time_col: str = "time") -> "F.Column":
    # Field order count, balance, time; no white space; millisecond instant text.
    return F.to_json(F.struct(F.col("count"), F.col("balance"),
                              format_instant(F.col(time_col)).alias("time")))


def balance_records(bal: DataFrame) -> DataFrame:
    """Balances as keyed JSON records ``{"count","balance","time"}``."""
    return bal.select(F.encode(F.col("account"), "UTF-8").alias("key"),
                      F.encode(_balance_json(), "UTF-8").alias("value"))


def changelog_records(changes: DataFrame) -> DataFrame:
    """Each balance update as a keyed JSON record, with its source position."""
    return changes.select("partition", "offset",
                          F.encode(F.col("account"), "UTF-8").alias("key"),
                          F.encode(_balance_json(), "UTF-8").alias("value"))


def handover_offsets(records: DataFrame, cutoff: str) -> DataFrame:
    """partition, first_offset: where a live job takes over from a snapshot at ``cutoff``.

    That is the first record, good or bad, stamped at or after the cutoff. A
    partition without one lies before the handover as a whole; records that
    come later are the live job's.
    """
    late = F.when(F.col("timestamp") >= F.to_timestamp(F.lit(cutoff)), F.col("offset"))
    return records.groupBy("partition").agg(
        F.coalesce(F.min(late), F.max("offset") + 1).alias("first_offset"))


def merge_balances(state: DataFrame, new: DataFrame) -> DataFrame:
    """Balances of the accounts in ``new``, continued from ``state``, which also has
    ``snapshot_count``: the records that entered through the snapshot."""
    old = state.select(F.col("account").alias("_a"), *[F.col(c).alias(f"_{c}") for c in (
        "count", "balance", "time", "snapshot_count")])
    added = lambda c: (F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c)
    return new.join(old, F.col("account") == F.col("_a"), "left").select(
        "account", added("count"), added("balance"), F.greatest("time", "_time").alias("time"),
        F.coalesce("_snapshot_count", F.lit(0)).cast("bigint").alias("snapshot_count"))


# --- queries over a data folder -------------------------------------------

def _decoded(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    records = read_topic(spark, topic_path(data_dir, TOPIC))
    if cutoff is not None:
        records = records.where(F.col("timestamp") <= F.to_timestamp(F.lit(cutoff)))
    return decode_bank(records)


def bank_transactions_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyed bank record typed and validated, with the reason it was rejected (or null)."""
    return _decoded(spark, data_dir).select("account", "partition", "offset", "amount",
                                            "event_time", "reason")


def bank_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """account, count, balance, time over all accepted bank records."""
    return balances(_decoded(spark, data_dir))


def bank_balance_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Balances over the records whose envelope timestamp is at or before ``cutoff``."""
    return balances(_decoded(spark, data_dir, cutoff))


def bank_balance_int32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances with 32-bit two's-complement wrapping, as an int accumulator behaves."""
    return balances(_decoded(spark, data_dir)).withColumn("balance", wrap_int32(F.col("balance")))


def bank_balance_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance after every accepted record, per account in offset order."""
    return balance_changelog(_decoded(spark, data_dir))


def bank_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count and net amount per account and UTC day of the payload time."""
    return daily_activity(_decoded(spark, data_dir))


def bank_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records whose time is before an earlier record's of the same account."""
    return late_records(_decoded(spark, data_dir))


def bank_balance_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final balances as keyed JSON records ``{"count","balance","time"}``."""
    return balance_records(balances(_decoded(spark, data_dir)))


def bank_balance_compacted_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published balance changelog as a reader of the compacted topic sees
    it: each account's record that stands last."""
    path = run_dir(spark, "bank_balance_compacted_topic")
    publish_topic(changelog_records(balance_changelog(_decoded(spark, data_dir))), path)
    return latest_per_key(read_topic(spark, path), ["key"], ["value"]).select("key", "value")


def run_bank_balance(spark: SparkSession, source: str, out_dir: str) -> None:
    """The batch bank job: clean and quarantine tables, the balance table
    keyed by account, and balances published as keyed JSON records."""
    decoded = decode_bank(read_topic(spark, source))
    write_table(decoded.where(F.col("reason").isNull()).drop("raw"), f"{out_dir}/decoded")
    write_table(quarantine(decoded), f"{out_dir}/quarantine")
    clean = spark.read.parquet(f"{out_dir}/decoded")
    write_table(balances(clean), f"{out_dir}/balances")
    publish_topic(balance_records(spark.read.parquet(f"{out_dir}/balances")), f"{out_dir}/topic")
    publish_topic(changelog_records(balance_changelog(clean)), f"{out_dir}/changelog")


# Oracle in DuckDB SQL: the accepted bank records (account, partition,
# offset, ts, amount, ms), read with DuckDB's json functions; the lenient
# coercions are spelled out per JSON type.
BANK_ACCEPTED_SQL = r"""
WITH rec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp" AS ts,
         decode(key) AS account, decode(value) AS v
  FROM bank_transactions WHERE key IS NOT NULL AND value IS NOT NULL
), obj AS (
  SELECT * FROM rec WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), f AS (
  SELECT partition, "offset", ts, account,
         json_type(v, '$.amount') AS atype, json_extract(v, '$.amount') AS a,
         json_extract_string(v, '$.time') AS t, json_type(v, '$.time') AS tt
  FROM obj
), amt AS (
  SELECT partition, "offset", ts, account, t,
         CASE WHEN atype IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(a AS DOUBLE)
              WHEN atype = 'BOOLEAN' THEN CASE WHEN CAST(a AS VARCHAR) = 'true' THEN 1.0 ELSE 0.0 END
              WHEN atype = 'VARCHAR' THEN coalesce(TRY_CAST(trim(json_extract_string(a, '$')) AS DOUBLE), 0.0)
              ELSE 0.0 END AS d
  FROM f
  WHERE atype IS NOT NULL AND tt = 'VARCHAR'
    AND regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$')
    AND TRY_CAST(replace(t, 'Z', '+00:00') AS TIMESTAMPTZ) IS NOT NULL
), ok AS (
  SELECT account, partition, "offset", ts,
         CAST(trunc(CASE WHEN isnan(d) THEN 0.0 ELSE d END) AS BIGINT) AS amount,
         CAST(floor(epoch_us(CAST(replace(t, 'Z', '+00:00') AS TIMESTAMPTZ)) / 1000.0) AS BIGINT) AS ms
  FROM amt WHERE isnan(d) OR (d > -2147483649.0 AND d < 2147483648.0)
)
"""

# Oracle in DuckDB SQL: balance per account.
BANK_BALANCE_SQL = BANK_ACCEPTED_SQL + """
SELECT account, count(*) AS count, sum(amount) AS balance,
       make_timestamptz(greatest(max(ms), 0) * 1000) AS time
FROM ok GROUP BY account
"""

# Oracle in DuckDB SQL: balances over records stamped at or before the cutoff.
BANK_BALANCE_AS_OF_SQL = BANK_ACCEPTED_SQL + """
SELECT account, count(*) AS count, sum(amount) AS balance,
       make_timestamptz(greatest(max(ms), 0) * 1000) AS time
FROM ok WHERE ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00' GROUP BY account
"""

# Oracle in DuckDB SQL: balances wrapped to 32-bit two's complement.
BANK_BALANCE_INT32_SQL = BANK_ACCEPTED_SQL + """
SELECT account, count(*) AS count,
       CAST((((sum(amount) + 2147483648) % 4294967296) + 4294967296) % 4294967296 - 2147483648 AS INTEGER)
         AS balance,
       make_timestamptz(greatest(max(ms), 0) * 1000) AS time
FROM ok GROUP BY account
"""

# Oracle in DuckDB SQL: the running balance after every accepted record.
BANK_BALANCE_CHANGELOG_SQL = BANK_ACCEPTED_SQL + """
SELECT account, partition, "offset", count(*) OVER w AS count, sum(amount) OVER w AS balance,
       make_timestamptz(greatest(max(ms) OVER w, 0) * 1000) AS time
FROM ok
WINDOW w AS (PARTITION BY account ORDER BY "offset", partition
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Oracle in DuckDB SQL: count and net amount per account and UTC day.
BANK_BALANCE_DAILY_SQL = BANK_ACCEPTED_SQL + """
SELECT account, DATE '1970-01-01' + CAST(floor(ms / 86400000.0) AS INTEGER) AS day,
       count(*) AS count, sum(amount) AS net
FROM ok GROUP BY 1, 2
"""

# Oracle in DuckDB SQL: records whose time is before an earlier record's.
BANK_LATE_RECORDS_SQL = BANK_ACCEPTED_SQL + """
SELECT account, partition, "offset", make_timestamptz(ms * 1000) AS event_time, prev - ms AS lag_ms
FROM (SELECT *, max(ms) OVER (PARTITION BY account ORDER BY "offset", partition
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM ok)
WHERE ms < prev
"""
