"""Reading keyed logs ("topics") as DataFrames, in batch or as a stream.

A topic is stored in the record envelope of the Kafka source, so a folder of
dumped records and a live broker give the same columns:

    key binary, value binary, partition int, offset bigint, timestamp timestamp

``(partition, offset)`` names one record.  Dumps may hold redelivered copies
of a record (byte-for-byte the same row); every job counts each record once.
A producer retry is a different record (a later offset) and counts again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# The seven topics of the applications, in the order reports list them.
TOPICS = ("page_views", "bank_transactions", "trx_events", "text_lines",
          "color_votes", "user_colors", "count_updates")

# Record identity and log order.  Offsets order one partition; across
# partitions the order is (offset, partition).
RECORD_ID = ["partition", "offset"]
LOG_ORDER = ["offset", "partition"]


def topic_path(data_dir: str, topic: str) -> str:
    """Location of a topic's files inside a data folder."""
    return f"{data_dir.rstrip('/')}/{topic}.parquet"


def read_topic(spark: SparkSession, path: str | None = None, *,
               kafka: dict[str, str] | None = None) -> DataFrame:
    """Batch scan of a topic stored as parquet, with the envelope schema.

    The schema is given, not inferred, so a folder of many files costs no
    schema merge and a file with a missing column still lines up.  With
    ``kafka`` options the topic is read from a broker, earliest to latest.
    """
    if kafka is not None:
        reader = (spark.read.format("kafka").option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        for key, value in kafka.items():
            reader = reader.option(key, value)
        return reader.load().select(*ENVELOPE_COLUMNS)
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)


def read_topics(spark: SparkSession, data_dir: str,
                topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """All topics of a data folder in one DataFrame with a ``table`` column."""
    frames = [read_topic(spark, topic_path(data_dir, t))
              .withColumn("table", F.lit(t)) for t in topics]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select("table", *ENVELOPE_COLUMNS)


def _stream_glob(path: str) -> str:
    # The file stream source lists a folder; a single file is turned into a
    # glob that matches exactly that file.
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic_stream(spark: SparkSession, path: str | None = None, *,
                      kafka: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a topic from its earliest record.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe``, ...)
    the broker is read with ``startingOffsets=earliest``; otherwise ``path``
    is a folder (or file) of envelope parquet files, read in file order.
    ``max_files_per_trigger`` bounds the size of a micro-batch, which in
    turn bounds how many records of one hot key a stateful step sees at once.
    """
    if kafka is not None:
        reader = (spark.readStream.format("kafka")
                  .option("startingOffsets", "earliest"))
        for key, value in kafka.items():
            reader = reader.option(key, value)
        return reader.load().select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(path)).select(*ENVELOPE_COLUMNS)


def distinct_records(df: DataFrame) -> DataFrame:
    """Collapse redelivered copies: one row per ``(partition, offset)``.

    Copies are identical, so any copy may stand for the record.  Callers that
    decode first and dedupe after shuffle only the decoded columns.  The
    shuffle is hashed on (partition, offset), which no hot key can skew.
    """
    return df.dropDuplicates(RECORD_ID)


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8, each maximal invalid subsequence replaced by
    one U+FFFD (Unicode's recommended practice); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def drop_copies(records: DataFrame) -> DataFrame:
    """``distinct_records`` for a batch of wide records (such as text lines)
    whose payload need not move when it has no copy.

    The redelivered ids come from the ids alone. Records with another id pass
    through; only those with a redelivered id are deduplicated by shuffle.
    Spark picks the joins by the ids' size at run time.
    """
    ids = (records.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
           .where(F.col("copies") > 1).select(*RECORD_ID))
    single = records.join(ids, RECORD_ID, "left_anti")
    repeated = distinct_records(records.join(ids, RECORD_ID, "left_semi"))
    return single.unionByName(repeated)
