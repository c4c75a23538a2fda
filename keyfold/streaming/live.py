"""Live changelogs: one published update for every record, in order, exactly once.

Spark's stateful operators hand all of a key's records in a micro-batch to one task.
These jobs run each micro-batch as a batch plan instead. The running values within the
batch come from the chunked scan (``operators.aggregates.running_aggregate``), so a
hot key's backlog spreads over many tasks; what the keys had before the batch comes
from a state table, joined to the batch.

State is kept in upsert tables, one folder for each batch (``sources.sinks``). Batch N
reads the state as it stood before N and writes its own folders, so a batch that is
replayed after a failure does the same work again and adds nothing. Every
``SNAPSHOT_EVERY`` batches the state is written as a whole, and later batches start there.

Records that were delivered before are known by their offsets. A topic's partition is
cut into blocks of offsets, and each block keeps the ranges seen so far: one range
for a log without gaps, however many records it has.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.aggregates import running_aggregate
from ..sources.sinks import is_complete, read_upsert_table, snapshot_upsert_table, to_envelope, write_batch, write_upserts
from ..sources.topics import LOG_ORDER, distinct_records

#: Offsets whose seen ranges are kept together.
BLOCK_OFFSETS = 1 << 16
SNAPSHOT_EVERY = 20
SEEN_SCHEMA = "partition int, block bigint, ranges array<struct<first: bigint, last: bigint>>"


def _block() -> Column:
    return F.floor(F.col("offset") / F.lit(BLOCK_OFFSETS)).alias("block")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Rows ``partition, block, first, last`` as one sorted list of disjoint ranges for each block.

    Ranges that overlap or touch become one. A block has at most BLOCK_OFFSETS offsets.
    """
    block = Window.partitionBy("partition", "block").orderBy("first", "last")
    reach = F.max("last").over(block.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("_new", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    return (marked.withColumn("_run", F.sum("_new").over(block.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("partition", "block", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("partition", "block").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges")))


def drop_seen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """The rows whose ``(partition, offset)`` lies in no range of ``seen``, each record once."""
    known = seen.select(F.col("partition").alias("_p"), F.col("block").alias("_b"), "ranges")
    fresh = rows.withColumn("_block", _block()).join(
        known, (F.col("partition") == F.col("_p")) & (F.col("_block") == F.col("_b")), "left")
    inside = F.exists("ranges", lambda r: F.col("offset").between(r["first"], r["last"]))
    return distinct_records(fresh.where(~F.coalesce(inside, F.lit(False))).drop("_block", "_p", "_b", "ranges"))


@dataclass
class BatchTables:
    """The tables of one live job as micro-batch ``batch_id`` sees them."""

    spark: SparkSession
    out_dir: str
    batch_id: int

    def state(self, name: str, keys: list[str], schema: str) -> DataFrame:
        """A state table as it stood before this batch."""
        return read_upsert_table(self.spark, f"{self.out_dir}/{name}", keys, schema, before=self.batch_id)

    def update(self, name: str, keys: list[str], rows: DataFrame) -> None:
        """Write the batch's new versions of state rows, and now and then the whole state."""
        write_upserts(rows, f"{self.out_dir}/{name}", self.batch_id)
        if self.batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            snapshot_upsert_table(self.spark, f"{self.out_dir}/{name}", keys, self.batch_id)

    def written(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the batch's rows of an output table, and return them as read back."""
        folder = f"{self.out_dir}/{name}/batch_id={self.batch_id}"
        if not is_complete(self.spark, folder):
            write_batch(rows, folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def fresh(self, rows: DataFrame) -> DataFrame:
        """The batch's records that no earlier batch had, each once; they count as seen from now on.

        ``rows`` has ``partition, offset`` and whatever the job decodes.
        """
        seen = self.state("seen", ["partition", "block"], SEEN_SCHEMA)
        records = self.written("records", drop_seen(rows, seen))
        new = records.select("partition", _block(), F.col("offset").alias("first"), F.col("offset").alias("last"))
        old = seen.join(new.select("partition", "block").distinct(), ["partition", "block"], "left_semi")
        self.update("seen", ["partition", "block"], merge_ranges(
            new.unionByName(old.select("partition", "block", F.inline("ranges")))))
        return records


def carried(run: DataFrame, state: DataFrame, key: str, spec: dict[str, str]) -> DataFrame:
    """Add what each key had before the batch to the batch's running values.

    ``run`` has ``key``, ``offset, partition`` and running columns, ``spec`` their
    operations (``sum``, ``max`` or ``min``); ``state`` has the same columns for each
    key's last record. A record that comes before its key's last one is an error: the
    updates after it are published already.
    """
    last = state.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_s_{c}") for c in [*LOG_ORDER, *spec]])
    joined = run.join(last, F.col(key) == F.col("_key"), "left")
    back = F.struct(*LOG_ORDER) < F.struct(*[F.col(f"_s_{c}").alias(c) for c in LOG_ORDER])
    message = F.concat(F.lit("record at partition "), F.col("partition"), F.lit(", offset "), F.col("offset"),
                       F.lit(" arrived after a later one of its key; updates would be out of order"))
    merge = {"sum": lambda a, b: a + F.coalesce(b, F.lit(0)), "max": F.greatest, "min": F.least}
    values = {c: merge[op](F.col(c), F.col(f"_s_{c}")) for c, op in spec.items()}
    first = next(iter(spec))
    values[first] = F.when(F.col("_key").isNotNull() & back, F.raise_error(message).cast(run.schema[first].dataType)).otherwise(
        values[first])
    return joined.withColumns(values).drop("_key", *[f"_s_{c}" for c in [*LOG_ORDER, *spec]])


def running_updates(tables: BatchTables, rows: DataFrame, key: str, aggs: dict[str, tuple[str, Column]],
                    order: list[str] = LOG_ORDER, name: str = "state") -> DataFrame:
    """The running aggregates of ``rows`` per ``key``, continued from the job's earlier batches."""
    run = running_aggregate(rows, [key], order, aggs)
    types = {f.name: f.dataType.simpleString() for f in run.schema.fields}
    columns = [key, *LOG_ORDER, *aggs]
    state = tables.state(name, [key], ", ".join(f"`{c}` {types[c]}" for c in columns))
    return carried(run, state, key, {c: op for c, (op, _) in aggs.items()})


def last_update(updates: DataFrame, key: str, columns: list[str], order: list[str] = LOG_ORDER) -> DataFrame:
    """Each key's last row, as the state that the next batch continues from."""
    return (updates.groupBy(key).agg(F.max_by(F.struct(*LOG_ORDER, *columns), F.struct(*order)).alias("_l"))
            .select(key, "_l.*"))


def start_live(records: DataFrame, out_dir: str, name: str, process: Callable[[BatchTables, DataFrame], None],
               trigger: dict) -> StreamingQuery:
    """Run ``process`` on each micro-batch of ``records`` with the job's tables."""
    def run(batch: DataFrame, batch_id: int) -> None:
        process(BatchTables(batch.sparkSession, out_dir, batch_id), batch)

    return (records.writeStream.foreachBatch(run).option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .trigger(**trigger).start())


def publish(tables: BatchTables, records: DataFrame, position: Column | None = None, topic: str = "topic") -> None:
    """Write the batch's ``key, value`` records in the topic envelope.

    They keep their source's order, from batch to batch too, as their offsets come
    from the source's.
    """
    write_batch(to_envelope(records, position=position), f"{tables.out_dir}/{topic}/batch_id={tables.batch_id}")
