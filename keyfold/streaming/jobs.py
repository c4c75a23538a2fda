"""Structured Streaming jobs of the applications.

Every job reads its topic as a stream from the earliest record (a broker via
``kafka=`` options, or a folder of envelope files), reuses the batch plans'
DataFrame functions unchanged, and writes exactly-once outputs:

* aggregates run in update mode and upsert their changed rows into an upsert
  table (``keyfold.sources.sinks``) through ``foreachBatch``; a replayed
  micro-batch overwrites its own changelog folder; the changed rows are also
  published as records keyed by the aggregate's key;
* changelogs, which want an update for every record, run each micro-batch as a
  batch plan (``streaming.live``) and publish every update as a topic record;
* other quarantines run in append mode into Spark's file sink, whose metadata
  log commits each micro-batch once.

All state lives in the checkpoint under ``out_dir/_checkpoints``; stopping a
job and starting it again on the same ``out_dir`` resumes where it stopped.
Redelivered copies of a record are dropped by the ranges of offsets seen so far
(``streaming.state.distinct_stream``; pass ``dedupe=False`` for a broker, which
delivers each offset once per checkpoint).  Nothing is dropped for lateness: only the
tumbling-window job declares a watermark.

Each ``*_stream(spark, data_dir)`` function runs its job over a data folder
to the end, restarts it once from the checkpoint (which must add nothing),
and returns the output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.codecs import long_to_bytes, text_to_bytes
from ..functions.time import at_least_epoch
from ..operators.aggregates import latest_per_key
from ..plans import bank, colors, pages, transactions, words
from ..session import python_workers, run_dir
from ..sources.sinks import (SOURCE_PARTITIONS, is_complete, read_batches, read_upsert_table,
                             snapshot_upsert_table, state_snapshot, to_envelope, write_batch, write_upserts)
from ..sources.topics import ENVELOPE, LOG_ORDER, read_topic, read_topic_stream, topic_path
from .live import SNAPSHOT_EVERY, BatchTables, last_update, publish, running_updates, start_live
from .state import COLOR_STATE_SCHEMA, MOVES_SCHEMA, color_moves, distinct_stream

AVAILABLE_NOW = {"availableNow": True}
HANDOVER_SCHEMA = "account string, count bigint, balance bigint, time timestamp, snapshot_count bigint"


def _source(spark, source, kafka, max_files_per_trigger, dedupe=False):
    records = read_topic_stream(spark, source, kafka=kafka, max_files_per_trigger=max_files_per_trigger)
    if not dedupe:
        return records
    python_workers(spark)
    return distinct_stream(records)


def _upsert(df: DataFrame, out_dir: str, name: str, keys: list[str], trigger: dict,
            records: Callable[[DataFrame], DataFrame] | None = None, topic: str = "topic") -> StreamingQuery:
    """Upsert each batch's changed rows into a table; with ``records``, which
    turns them into ``key``/``value`` records, also publish them as a topic.
    Every SNAPSHOT_EVERY batches the table is written as a whole, for readers."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_rows(batch, batch_id)
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            snapshot_upsert_table(batch.sparkSession, f"{out_dir}/{name}", keys, batch_id)

    def write_rows(batch: DataFrame, batch_id: int) -> None:
        if records is None:
            write_upserts(batch, f"{out_dir}/{name}", batch_id)
            return
        # Persisted so the batch's stateful plan runs once for both writes.
        batch.persist()
        try:
            write_upserts(batch, f"{out_dir}/{name}", batch_id)
            write_batch(to_envelope(records(batch), batch_id=batch_id), f"{out_dir}/{topic}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return (df.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .trigger(**trigger).start())


def _append(df: DataFrame, out_dir: str, name: str, trigger: dict) -> StreamingQuery:
    return (df.writeStream.outputMode("append").format("parquet")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .trigger(**trigger).start())


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for queries (e.g. ``availableNow`` runs) to finish; re-raise failures.

    Waits as long as they take, or stops a query after ``timeout_s`` seconds.
    """
    for q in queries:
        if timeout_s is None:
            q.awaitTermination()
            continue
        q.awaitTermination(timeout_s)
        if q.isActive:
            q.stop()
            raise TimeoutError(f"streaming query {q.name or q.id} did not finish in {timeout_s}s")


# --- jobs -----------------------------------------------------------------

def start_word_count(spark: SparkSession, source: str | None, out_dir: str, *,
                     kafka: dict | None = None, max_files_per_trigger: int | None = None,
                     dedupe: bool = True, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Word counts upserted into ``out_dir/counts``; null values to ``rejects``."""
    records = _source(spark, source, kafka, max_files_per_trigger, dedupe)
    counts = words.count_words(records, dedupe=False)
    rejects = words.rejected_lines(records, dedupe=False).select("partition", "offset", "timestamp", "reason")
    return [_upsert(counts, out_dir, "counts", ["word"], trigger, words.word_count_records),
            _append(rejects, out_dir, "rejects", trigger)]


def start_bank_balance(spark: SparkSession, source: str | None, out_dir: str, *,
                       kafka: dict | None = None, max_files_per_trigger: int | None = None,
                       dedupe: bool = True, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Balances upserted into ``out_dir/balances``; rejects to ``quarantine``."""
    decoded = bank.decode_bank(_source(spark, source, kafka, max_files_per_trigger, dedupe), dedupe=False)
    return [_upsert(bank.balances(decoded), out_dir, "balances", ["account"], trigger, bank.balance_records),
            _append(bank.quarantine(decoded), out_dir, "quarantine", trigger)]


def _bank_updates(tables: BatchTables, batch: DataFrame) -> DataFrame:
    """Write the batch's rejects and the balance after each accepted record; return the latter."""
    decoded = tables.fresh(bank.decode_bank(batch, dedupe=False))
    tables.written("quarantine", bank.quarantine(decoded))
    rows = bank.accepted(decoded).select("account", "partition", "offset", "amount", "event_time")
    run = running_updates(tables, rows, "account", {
        "count": ("sum", F.lit(1)), "balance": ("sum", F.col("amount").cast("bigint")), "time": ("max", F.col("event_time"))})
    changes = tables.written("changelog", run.select(
        "account", "partition", "offset", F.col("count").cast("bigint"), F.col("balance").cast("bigint"),
        at_least_epoch(F.col("time")).alias("time"), "amount", "event_time"))
    tables.update("state", ["account"], last_update(changes, "account", ["count", "balance", "time"]))
    return changes


def start_bank_changelog(spark: SparkSession, source: str | None, out_dir: str, *,
                         kafka: dict | None = None, max_files_per_trigger: int | None = None,
                         trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """The balance after every accepted record: rows in ``out_dir/changelog``,
    and each published to ``out_dir/topic``; rejects in ``out_dir/quarantine``."""
    def process(tables: BatchTables, batch: DataFrame) -> None:
        publish(tables, bank.changelog_records(_bank_updates(tables, batch)))

    return [start_live(_source(spark, source, kafka, max_files_per_trigger), out_dir, "changelog", process, trigger)]


def start_overdraft_alerts(spark: SparkSession, source: str | None, out_dir: str, *,
                           kafka: dict | None = None, max_files_per_trigger: int | None = None,
                           trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """One row in ``out_dir/alerts`` each time a record takes a balance below zero."""
    def process(tables: BatchTables, batch: DataFrame) -> None:
        tables.written("alerts", bank.overdrafts(_bank_updates(tables, batch)))

    return [start_live(_source(spark, source, kafka, max_files_per_trigger), out_dir, "alerts", process, trigger)]


def start_bank_balance_handover(spark: SparkSession, source: str | None, out_dir: str, *,
                                cutoff: str = bank.DEFAULT_CUTOFF, kafka: dict | None = None,
                                max_files_per_trigger: int | None = None,
                                trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Balances kept live from a snapshot on, without replaying the whole log.

    The first start computes the balances of all records below each partition's
    handover offset (``bank.handover_offsets``) as a batch and writes them as the
    first state of ``out_dir/balances``; later starts find them there. The stream
    reads only records from the handover offsets on. Rejected ones go to ``quarantine``.
    """
    offsets_dir, snapshot_dir = f"{out_dir}/handover", f"{out_dir}/balances/_snapshots/batch_id=-1"
    log = read_topic(spark, source, kafka=kafka)
    if not is_complete(spark, offsets_dir):
        write_batch(bank.handover_offsets(log, cutoff), offsets_dir)
    offsets = spark.read.schema("partition int, first_offset bigint").parquet(offsets_dir)
    if not is_complete(spark, snapshot_dir):
        before = log.join(offsets, "partition").where("offset < first_offset")
        write_batch(bank.balances(bank.decode_bank(before)).withColumn("snapshot_count", F.col("count")), snapshot_dir)
    live = (_source(spark, source, kafka, max_files_per_trigger).join(offsets, "partition", "left")
            .where("first_offset is null or offset >= first_offset").drop("first_offset"))

    def process(tables: BatchTables, batch: DataFrame) -> None:
        decoded = tables.fresh(bank.decode_bank(batch, dedupe=False))
        tables.written("quarantine", bank.quarantine(decoded))
        state = tables.state("balances", ["account"], HANDOVER_SCHEMA)
        tables.update("balances", ["account"], bank.merge_balances(state, bank.balances(decoded)))

    return [start_live(live, out_dir, "balances", process, trigger)]


def start_transaction_stats(spark: SparkSession, source: str | None, out_dir: str, *,
                            kafka: dict | None = None, max_files_per_trigger: int | None = None,
                            dedupe: bool = True, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Statistics upserted into ``out_dir/statistics``; rejects to ``quarantine``."""
    decoded = transactions.decode_trx(_source(spark, source, kafka, max_files_per_trigger, dedupe), dedupe=False)
    return [_upsert(transactions.statistics(decoded), out_dir, "statistics", ["trx_key"], trigger,
                    transactions.statistics_records),
            _append(transactions.quarantine(decoded), out_dir, "quarantine", trigger)]


def start_transaction_changelog(spark: SparkSession, source: str | None, out_dir: str, *,
                                kafka: dict | None = None, max_files_per_trigger: int | None = None,
                                trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """The statistics after every accepted record: rows in ``out_dir/changelog``,
    and each published to ``out_dir/topic``; rejects in ``out_dir/quarantine``."""
    def process(tables: BatchTables, batch: DataFrame) -> None:
        decoded = tables.fresh(transactions.decode_trx(batch, dedupe=False))
        tables.written("quarantine", transactions.quarantine(decoded))
        rows = transactions.accepted(decoded).select("trx_key", "partition", "offset", "amount", "event_time")
        amount = F.col("amount")
        run = running_updates(tables, rows, "trx_key", {
            "count": ("sum", F.lit(1)), "sum": ("sum", amount), "max": ("max", F.greatest(amount, F.lit(0.0))),
            "min": ("min", F.least(amount, F.lit(0.0))), "time": ("max", at_least_epoch(F.col("event_time")))})
        changes = tables.written("changelog", run.select(
            "trx_key", "partition", "offset", F.col("count").cast("bigint"), "sum",
            (F.col("sum") / F.col("count")).alias("avg"), "max", "min", "time"))
        tables.update("state", ["trx_key"], last_update(changes, "trx_key", ["count", "sum", "max", "min", "time"]))
        publish(tables, transactions.statistics_records(changes))

    return [start_live(_source(spark, source, kafka, max_files_per_trigger), out_dir, "changelog", process, trigger)]


def start_page_view_counts(spark: SparkSession, source: str | None, out_dir: str, *,
                           kafka: dict | None = None, max_files_per_trigger: int | None = None,
                           dedupe: bool = True, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Qualifying views per page upserted into ``out_dir/counts`` and
    published, as each batch's changed counts with 8-byte values, to
    ``out_dir/count_topic``; the live counts can be read at any time with
    ``page_count_snapshot(out_dir)``."""
    decoded = pages.decode_views(_source(spark, source, kafka, max_files_per_trigger, dedupe), dedupe=False)
    counts = pages.count_pages(pages.qualifying(decoded))
    records = lambda batch: batch.select(text_to_bytes(F.col("page")).alias("key"),
                                         long_to_bytes(F.col("count")).alias("value"))
    return [_upsert(counts, out_dir, "counts", ["page"], trigger, records, "count_topic"),
            _append(pages.quarantine(decoded), out_dir, "quarantine", trigger)]


def page_count_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """page, count of every page, read from the running job's state."""
    return state_snapshot(spark, f"{out_dir}/_checkpoints/counts").select("page", "count")


def start_page_views_tumbling(spark: SparkSession, source: str | None, out_dir: str, *,
                              kafka: dict | None = None, max_files_per_trigger: int | None = None,
                              trigger: dict = AVAILABLE_NOW, retention: str = "1 day") -> list[StreamingQuery]:
    """Per-page counts in 60-second windows, upserted into ``out_dir/windows``.

    A watermark of ``retention`` on the record time finalises and evicts
    windows older than that, bounding the state; records behind the
    watermark are discarded, as a windowed store with that retention does.
    The dedupe keys include the record time so its state is evicted too.
    """
    records = (_source(spark, source, kafka, max_files_per_trigger)
               .withWatermark("timestamp", retention)
               .dropDuplicates(["partition", "offset", "timestamp"]))
    views = pages.qualifying(pages.decode_views(records, dedupe=False))
    return [_upsert(pages.tumbling_counts(views), out_dir, "windows", ["page", "window_start"], trigger)]


def _page_table_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    updates = pages.decode_count_updates(batch).persist()
    try:
        write_batch(updates.where(F.col("status") == "rejected"), f"{out_dir}/rejects/batch_id={batch_id}")
        valid = updates.where(F.col("status") != "rejected")
        last = (valid.groupBy("page")
                .agg(F.max(F.struct("offset", "partition", "count", "status")).alias("_l"))
                .select("page", F.col("_l.count").alias("count"),
                        (F.col("_l.status") == "delete").alias("deleted"),
                        F.col("_l.offset").alias("offset"), F.col("_l.partition").alias("partition")))
        write_upserts(last, f"{out_dir}/table", batch_id)
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            snapshot_upsert_table(batch.sparkSession, f"{out_dir}/table", ["page"], batch_id, ["offset", "partition"])
    finally:
        updates.unpersist()


def start_page_count_table(spark: SparkSession, source: str | None, out_dir: str, *,
                           kafka: dict | None = None, max_files_per_trigger: int | None = None,
                           trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Latest count per page from the count changelog, upserted (deletes
    applied) into ``out_dir/table``; rejected values to ``out_dir/rejects``.

    Each update carries its log position, and the table keeps the highest one
    per page, so replays and redeliveries are harmless and no state is kept.
    """
    records = _source(spark, source, kafka, max_files_per_trigger)
    q = (records.writeStream.foreachBatch(lambda b, i: _page_table_batch(b, i, out_dir))
         .option("checkpointLocation", f"{out_dir}/_checkpoints/table")
         .trigger(**trigger).start())
    return [q]


def read_page_count_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upsert_table(spark, f"{out_dir}/table", ["page"],
                             "page string, count bigint, deleted boolean, offset bigint, partition int",
                             version=["offset", "partition"]).select("page", "count")


def start_favorite_color(spark: SparkSession, source: str | None, out_dir: str, *,
                         kafka: dict | None = None, max_files_per_trigger: int | None = None,
                         dedupe: bool = True, allowed: tuple[str, ...] = colors.ALLOWED_COLORS,
                         trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Colour counts upserted into ``out_dir/counts``, moved users retracted
    from their old colour; kept votes appended to the re-keyed user-to-colour
    topic ``out_dir/user_colors``; rejected votes to ``out_dir/rejects``.

    Votes may arrive in any order across micro-batches: the state keeps the
    log position of each user's current vote, and an older vote arriving
    later, or delivered again, leaves it unchanged.
    """
    python_workers(spark)
    parsed = lambda once: colors.parse_votes(
        _source(spark, source, kafka, max_files_per_trigger, once), allowed, dedupe=False)
    votes = parsed(dedupe)
    kept = colors.kept_votes(votes)
    moves = colors.kept_votes(parsed(False)).groupBy("user").applyInPandasWithState(
        color_moves, MOVES_SCHEMA, COLOR_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    counts = moves.groupBy("color").agg(F.sum("delta").alias("count"))
    return [_upsert(counts, out_dir, "counts", ["color"], trigger, colors.color_count_records),
            _append(to_envelope(colors.user_color_records(kept)), out_dir, "user_colors", trigger),
            _append(colors.rejected_votes(votes), out_dir, "rejects", trigger)]


def start_color_changelog(spark: SparkSession, source: str | None, out_dir: str, *,
                          kafka: dict | None = None, max_files_per_trigger: int | None = None,
                          allowed: tuple[str, ...] = colors.ALLOWED_COLORS,
                          trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Every colour-count update, uncoalesced: rows in ``out_dir/changelog``,
    published keyed by colour to ``out_dir/topic``; rejected votes in ``rejects``.

    Two states are linked: the users' colours tell what a vote moves, and the
    colours' counts continue from there. Votes apply one at a time in log order,
    so micro-batches must arrive in that order; a step back is an error.
    """
    def process(tables: BatchTables, batch: DataFrame) -> None:
        votes = tables.fresh(colors.parse_votes(batch, allowed, dedupe=False))
        tables.written("rejects", colors.rejected_votes(votes))
        kept = colors.kept_votes(votes)
        users = tables.state("users", ["user"], "user string, offset bigint, partition int, color string")
        deltas = colors.vote_deltas(kept, users)
        run = running_updates(tables, deltas, "color", {"count": ("sum", F.col("delta"))}, [*LOG_ORDER, "step"], "counts")
        changes = tables.written("changelog", run.select(
            "partition", "offset", F.col("step").cast("int"), "color", F.col("count").cast("bigint")))
        tables.update("users", ["user"], last_update(kept, "user", ["color"]))
        tables.update("counts", ["color"], last_update(changes, "color", ["count"], [*LOG_ORDER, "step"]))
        place = (F.col("offset") * SOURCE_PARTITIONS + F.col("partition")) * 2 + F.col("step")
        publish(tables, colors.color_count_records(changes), place)

    return [start_live(_source(spark, source, kafka, max_files_per_trigger), out_dir, "changelog", process, trigger)]


# --- queries over a data folder -------------------------------------------

def _run_twice(start, spark, source, out_dir) -> None:
    # The second run resumes from the checkpoint with nothing new to read.
    for _ in range(2):
        await_all(start(spark, source, out_dir))


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "word_count_stream")
    _run_twice(start_word_count, spark, topic_path(data_dir, words.TOPIC), out)
    return read_upsert_table(spark, f"{out}/counts", ["word"], "word string, count bigint")


def word_count_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live word-count job's output topic read as a table: each word's last record."""
    out = run_dir(spark, "word_count_topic_stream")
    _run_twice(start_word_count, spark, topic_path(data_dir, words.TOPIC), out)
    return latest_per_key(read_batches(spark, f"{out}/topic", ENVELOPE), ["key"], ["value"]).select("key", "value")


def bank_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "bank_balance_stream")
    _run_twice(start_bank_balance, spark, topic_path(data_dir, bank.TOPIC), out)
    return read_upsert_table(spark, f"{out}/balances", ["account"],
                             "account string, count bigint, balance bigint, time timestamp")


def bank_balance_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "bank_balance_changelog_stream")
    _run_twice(start_bank_changelog, spark, topic_path(data_dir, bank.TOPIC), out)
    return read_batches(spark, f"{out}/changelog", "account string, partition int, offset bigint, count bigint, "
                        "balance bigint, time timestamp")


def bank_balance_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live balance job's whole output topic: one record for every accepted transaction."""
    out = run_dir(spark, "bank_balance_topic_stream")
    _run_twice(start_bank_changelog, spark, topic_path(data_dir, bank.TOPIC), out)
    return read_batches(spark, f"{out}/topic", ENVELOPE).select("key", "value", "partition", "offset")


def bank_overdraft_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row each time an account's balance falls below zero."""
    out = run_dir(spark, "bank_overdraft_alerts")
    _run_twice(start_overdraft_alerts, spark, topic_path(data_dir, bank.TOPIC), out)
    return read_batches(spark, f"{out}/alerts", "account string, partition int, offset bigint, event_time timestamp, "
                        "balance bigint")


def bank_balance_handover(spark: SparkSession, data_dir: str, cutoff: str = bank.DEFAULT_CUTOFF) -> DataFrame:
    """Balances of a live job that started from a snapshot at ``cutoff``."""
    out = run_dir(spark, "bank_balance_handover")
    _run_twice(lambda *a: start_bank_balance_handover(*a, cutoff=cutoff), spark, topic_path(data_dir, bank.TOPIC), out)
    return read_upsert_table(spark, f"{out}/balances", ["account"], HANDOVER_SCHEMA)


def transaction_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "transaction_stats_stream")
    _run_twice(start_transaction_stats, spark, topic_path(data_dir, transactions.TOPIC), out)
    return read_upsert_table(spark, f"{out}/statistics", ["trx_key"],
                             "trx_key string, count bigint, sum double, avg double, max double, "
                             "min double, time timestamp")


def transaction_stats_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "transaction_stats_changelog_stream")
    _run_twice(start_transaction_changelog, spark, topic_path(data_dir, transactions.TOPIC), out)
    return read_batches(spark, f"{out}/changelog", "trx_key string, partition int, offset bigint, count bigint, "
                        "sum double, avg double, max double, min double, time timestamp")


def transaction_stats_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live statistics job's whole output topic, read back into columns."""
    out = run_dir(spark, "transaction_stats_topic_stream")
    _run_twice(start_transaction_changelog, spark, topic_path(data_dir, transactions.TOPIC), out)
    return transactions.read_statistics_records(read_batches(spark, f"{out}/topic", ENVELOPE))


def page_view_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "page_view_counts_stream")
    _run_twice(start_page_view_counts, spark, topic_path(data_dir, pages.TOPIC), out)
    return read_upsert_table(spark, f"{out}/counts", ["page"], "page string, count bigint")


def page_count_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two live jobs in a chain: one publishes page counts, the other keeps a
    table of them from that topic. Returns the table."""
    out = run_dir(spark, "page_count_topic_stream")
    _run_twice(start_page_view_counts, spark, topic_path(data_dir, pages.TOPIC), f"{out}/counts")
    _run_twice(start_page_count_table, spark, f"{out}/counts/count_topic", f"{out}/table")
    return read_page_count_table(spark, f"{out}/table")


def page_views_tumbling_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "page_views_tumbling_stream")
    _run_twice(start_page_views_tumbling, spark, topic_path(data_dir, pages.TOPIC), out)
    return read_upsert_table(spark, f"{out}/windows", ["page", "window_start"],
                             "page string, window_start timestamp, window_end timestamp, count bigint")


def page_count_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "page_count_table_stream")
    _run_twice(start_page_count_table, spark, topic_path(data_dir, pages.COUNT_TOPIC), out)
    return read_page_count_table(spark, out)


def favorite_color_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "favorite_color_stream")
    _run_twice(start_favorite_color, spark, topic_path(data_dir, colors.VOTES), out)
    return read_upsert_table(spark, f"{out}/counts", ["color"], "color string, count bigint")


def favorite_color_stream_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every colour-count update of the live vote stream."""
    out = run_dir(spark, "favorite_color_stream_changelog")
    _run_twice(start_color_changelog, spark, topic_path(data_dir, colors.VOTES), out)
    return read_batches(spark, f"{out}/changelog", "partition int, offset bigint, step int, color string, count bigint")
