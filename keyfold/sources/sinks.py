"""Writing results: tables, published topics, upsert tables and state snapshots.

Upsert tables
-------------
Streaming jobs keep an output table keyed by the aggregate's key.  Without a
transactional table format, the table is a folder of micro-batch changelogs,
``<path>/batch_id=<N>/``, each holding the changed rows of batch ``N`` (with a
``deleted`` flag where a key can disappear).  A batch replayed after a
failure finds its folder complete and leaves it, or finishes a partial one:
the table is exactly-once.  Reading takes each key's row from the highest batch id.

``snapshot_upsert_table`` writes the rows as they stand after a batch to
``<path>/_snapshots/batch_id=<N>/``.  Readers and the running job continue from the
newest snapshot: they touch it and the folders of later batches only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# More partitions than any source topic has: offsets derived from it stay apart.
SOURCE_PARTITIONS = 1 << 16


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result table as parquet; an existing table at ``path`` is an
    error unless ``mode`` says otherwise."""
    df.write.mode(mode).parquet(path)


def to_envelope(df: DataFrame, partitions: int = 6, batch_id: int = 0, position: Column | None = None) -> DataFrame:
    """Give ``key``/``value`` rows the record envelope of a topic.

    The partition is a hash of the key, so equal keys share a partition as a
    broker's default partitioner guarantees; keyless records spread by value.
    Timestamps are the write time.

    Records derived from a log carry their source's ``offset`` and
    ``partition``; their new offsets keep that order. Other rows, such as a
    table with one row per key, are numbered as they come, after all rows of
    smaller batch ids. ``position`` states the new offset outright, unique for
    each row. Offsets are unique but have gaps.
    """
    part = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(partitions)).cast("int")
    if position is not None:
        pass
    elif "offset" in df.columns:
        position = F.col("offset") * SOURCE_PARTITIONS + F.col("partition")
    else:
        # the task's number, then the row's number within it
        df = df.withColumn("_row", F.monotonically_increasing_id())
        task, row = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
        position = F.when((task < 1 << 15) & (row < 1 << 27), task * (1 << 27) + row + (batch_id << 42)).otherwise(
            F.raise_error(F.lit("too many records in one write to number them")).cast("long"))
    return df.select("key", "value", part.alias("partition"), position.alias("offset"),
                     F.current_timestamp().alias("timestamp"))


def publish_topic(df: DataFrame, path: str | None = None, *, partitions: int = 6,
                  kafka: dict[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Publish ``key``/``value`` records to a broker topic or a topic folder.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``topic``) the rows
    go to the broker, which assigns partitions and offsets.  Otherwise they
    are written as envelope parquet under ``path``. Either way, records that
    carry their source's ``offset`` and ``partition`` keep its order per key.
    """
    if kafka is not None:
        if "offset" in df.columns:
            df = df.repartition("key").sortWithinPartitions("offset", "partition")
        writer = df.select("key", "value").write.format("kafka")
        for key, value in kafka.items():
            writer = writer.option(key, value)
        writer.save()
        return
    to_envelope(df, partitions).write.mode(mode).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    """A path of the session's file systems, and the one that holds it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system the session knows."""
    found, files = _hadoop_path(spark, path)
    return files.exists(found)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into the folder has finished: it leaves a _SUCCESS marker."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def batch_ids(spark: SparkSession, path: str, after: int | None = None, before: int | None = None) -> list[int]:
    """The finished ``batch_id=<N>`` folders in ``path`` with ``after`` < N < ``before``, in order."""
    folder, files = _hadoop_path(spark, path)
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    ids = sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))
    return [n for n in ids if (after is None or n > after) and (before is None or n < before)
            and is_complete(spark, f"{path}/batch_id={n}")]


def write_batch(df: DataFrame, folder: str) -> None:
    """Write one micro-batch's rows into its own folder, exactly once.

    A folder already complete holds this batch from an earlier attempt (a
    replay after a failure computes the same rows), so it is kept as it is;
    the batch still runs, into the no-op sink, so that a streaming query's
    state for the batch is committed.  An incomplete folder is a failed
    attempt of this batch and is rewritten.
    """
    if is_complete(df.sparkSession, folder):
        df.write.format("noop").mode("overwrite").save()
    else:
        df.write.mode("overwrite").parquet(folder)


def read_batches(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All rows that finished micro-batches have written under ``path``."""
    folders = [f"{path}/batch_id={n}" for n in batch_ids(spark, path)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_upserts(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the changed rows of one micro-batch into an upsert table."""
    write_batch(df, f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def _latest_rows(spark: SparkSession, path: str, keys: list[str], schema: str | None,
                 version: list[str] | None, before: int | None) -> DataFrame | None:
    """Each key's latest row, deleted ones too; None if no batch is there."""
    path = path.rstrip("/")
    snapshots = batch_ids(spark, f"{path}/_snapshots", before=before)
    later = batch_ids(spark, path, after=snapshots[-1] if snapshots else None, before=before)
    parts = [(f"{path}/_snapshots", snapshots[-1:]), (path, later)]
    reader = spark.read if schema is None else spark.read.schema(f"{schema}, batch_id bigint")
    frames = [reader.option("basePath", base).parquet(*[f"{base}/batch_id={n}" for n in ids]) for base, ids in parts if ids]
    if not frames:
        return None
    raw = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    values = [c for c in raw.columns if c not in keys and c != "batch_id"]
    order = F.struct(*[F.col(c) for c in (version or ["batch_id"])])
    return (raw.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), order).alias("_v"))
            .select(*keys, *[F.col("_v")[c].alias(c) for c in values]))


def read_upsert_table(spark: SparkSession, path: str, keys: list[str],
                      schema: str | None = None, version: list[str] | None = None,
                      before: int | None = None) -> DataFrame:
    """Current rows of an upsert table: each key's latest version, deletes
    applied.  ``schema`` (DDL of the key and value columns, plus ``deleted``
    where used) makes an empty table readable before the first batch.  The
    version is the micro-batch id, or the ``version`` columns where rows
    carry their own log position.  With ``before``, the rows as they stood
    before that batch."""
    latest = _latest_rows(spark, path, keys, schema, version, before)
    if latest is None:
        if schema is None:
            raise FileNotFoundError(f"no batch in {path}; a schema makes an empty table readable")
        latest = spark.createDataFrame([], schema)
    if "deleted" in latest.columns:
        latest = latest.where(~F.col("deleted")).drop("deleted")
    return latest


def snapshot_upsert_table(spark: SparkSession, path: str, keys: list[str], batch_id: int,
                          version: list[str] | None = None) -> None:
    """Write the table's rows as they stand after ``batch_id``, for readers to continue from."""
    latest = _latest_rows(spark, path, keys, None, version, batch_id + 1)
    if latest is not None:
        write_batch(latest, f"{path.rstrip('/')}/_snapshots/batch_id={int(batch_id)}")


def compact_upsert_table(spark: SparkSession, path: str, keys: list[str], target: str) -> None:
    """Fold an upsert table's changelog into a plain snapshot table at a new
    ``target`` folder."""
    read_upsert_table(spark, path, keys).write.parquet(target)


def state_snapshot(spark: SparkSession, checkpoint: str, operator: str = "stateStoreSave") -> DataFrame:
    """Read the current state of a running aggregation from its checkpoint.

    This is the queryable view of a live aggregate: every key and its value
    across all state partitions, read without stopping the job.  The key and
    value structs of the state rows are flattened into columns.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    op_id = (meta.where(F.col("operatorName") == operator)
             .agg(F.max("operatorId")).first()[0])
    if op_id is None:
        raise ValueError(f"no {operator} operator in checkpoint {checkpoint}")
    state = (spark.read.format("statestore")
             .option("operatorId", int(op_id)).load(checkpoint))
    return state.select("key.*", "value.*")
