"""Jobs built from user-supplied functions.

These show the operator surface that accepts user code -- filters,
projections, re-keying, one-to-many expansion and seeded folds -- applied to
the topics.  The functions here are the applications' own lambdas written
as column expressions (or, for the fold, as a Python step function).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import lower_text
from ..operators.fold import fold_by_key
from ..operators.transforms import (filter_records, flat_map_rows, flat_map_values, map_records, map_values,
                                    table_function)
from ..session import python_workers
from ..sources.topics import distinct_records, read_topic, topic_path, utf8_text
from . import bank, pages, transactions


def _text_records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    records = distinct_records(read_topic(spark, topic_path(data_dir, topic)))
    return records.select("partition", "offset", utf8_text("key").alias("key"),
                          utf8_text("value").alias("value"))


def custom_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three user mappings, one per topic, as (topic, partition, offset, key, value):

    * text lines: value lower-cased, key kept;
    * colour votes: keep values with a comma, key = the first field, value =
      the second (the favourite-colour application's first steps);
    * page views: each qualifying view re-keyed by page with value "0".
    """
    lines = map_values(filter_records(_text_records(spark, data_dir, "text_lines"),
                                      lambda k, v: v.isNotNull()),
                       lambda k, v: lower_text(v))
    votes = filter_records(_text_records(spark, data_dir, "color_votes"), lambda k, v: v.contains(","))
    votes = map_records(votes, lambda k, v: F.get(F.split(v, ","), 0), lambda k, v: F.get(F.split(v, ","), 1))
    views = pages.qualifying(pages.decode_views(read_topic(spark, topic_path(data_dir, pages.TOPIC))))
    views = map_records(views.select("partition", "offset", "page"),
                        lambda k, v: F.col("page"), lambda k, v: F.lit("0"))
    parts = [("text_lines", lines), ("color_votes", votes), ("page_views", views)]
    out = None
    for name, df in parts:
        df = df.select(F.lit(name).alias("topic"), "partition", "offset", "key", "value")
        out = df if out is None else out.unionByName(df)
    return out


def custom_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text line expanded into its whitespace-separated pieces, keeping
    the key: partition, offset, key, pos, value.  Null and blank lines give
    no records."""
    lines = _text_records(spark, data_dir, "text_lines")
    pieces = flat_map_values(lines, lambda k, v: F.filter(F.split(v, r"\s+"), lambda x: x != ""),
                             position="pos")
    return pieces.select("partition", "offset", "key", F.col("pos").cast("int"), "value")


def links(line: str | None) -> Iterator[tuple[int, int, str]]:
    """Each pair of neighbouring pieces of a line: position, first character (from 0), pair."""
    before = None
    for pos, piece in enumerate(re.finditer(r"\S+", line or "", re.ASCII)):
        if before:
            yield pos - 1, before.start(), f"{before[0]} {piece[0]}"
        before = piece


def custom_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text line expanded by a Python table function into its pairs of
    neighbouring pieces: partition, offset, key, pos, start, pair. Null lines
    and lines of fewer than two pieces give no records."""
    python_workers(spark)
    pairs = table_function(links, "pos int, start int, pair string")
    return flat_map_rows(_text_records(spark, data_dir, "text_lines"), pairs, "value").drop("value")


def balance_step(acc: dict, columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The bank application's fold over a run of records: count + 1, balance +
    amount, latest time (the extremes are not part of a balance and keep their seeds)."""
    n = len(columns["amount"])
    with np.errstate(over="ignore"):  # a sum beyond doubles is infinite
        total = acc["total"] + np.cumsum(columns["amount"], dtype=float)
    return {"count": acc["count"] + np.arange(1, n + 1), "total": total,
            "high": np.full(n, acc["high"]), "low": np.full(n, acc["low"]),
            "time_ms": np.maximum(acc["time_ms"], np.maximum.accumulate(columns["event_ms"]))}


def statistics_step(acc: dict, columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The statistics application's fold, with max and min seeded at 0.0."""
    amount = columns["amount"]
    return balance_step(acc, columns) | {"high": np.maximum(acc["high"], np.maximum.accumulate(amount)),
                                         "low": np.minimum(acc["low"], np.minimum.accumulate(amount))}


def merge_accumulators(earlier: dict, later: dict) -> dict:
    """Merge the accumulators of two consecutive runs of records: counts and
    totals add, extremes and latest times take the larger or smaller."""
    return {"count": earlier["count"] + later["count"], "total": earlier["total"] + later["total"],
            "high": np.maximum(earlier["high"], later["high"]), "low": np.minimum(earlier["low"], later["low"]),
            "time_ms": np.maximum(earlier["time_ms"], later["time_ms"])}


FOLD_SCHEMA = "count bigint, total double, high double, low double, time_ms bigint"
FOLD_SEED = {"count": 0, "total": 0.0, "high": 0.0, "low": 0.0, "time_ms": 0}


def custom_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two applications' seeded folds as user functions, emitted after
    every record: topic, key, partition, offset, count, total, high, low,
    time.  Bank records fold count, balance (total) and latest time; the
    transactions fold the full statistics.  The folds come with their merge
    function, so each key's log is folded in parallel chunks."""
    python_workers(spark)
    bank_rows = bank.accepted(bank.decode_bank(read_topic(spark, topic_path(data_dir, bank.TOPIC))))
    bank_rows = bank_rows.select(F.col("account").alias("key"), "partition", "offset", "amount",
                                 F.unix_millis("event_time").alias("event_ms"))
    trx_rows = transactions.accepted(
        transactions.decode_trx(read_topic(spark, topic_path(data_dir, transactions.TOPIC))))
    trx_rows = trx_rows.select(F.col("trx_key").alias("key"), "partition", "offset", "amount",
                               F.unix_millis("event_time").alias("event_ms"))
    order = ["offset", "partition"]
    # Both folds are monoids (merge_accumulators with the seed as identity),
    # so a hot key is folded chunk by chunk in parallel.
    folded_bank = fold_by_key(bank_rows, "key", order, FOLD_SEED, balance_step,
                              FOLD_SCHEMA, emit="each", combine=merge_accumulators, columns=True
                              ).withColumn("topic", F.lit(bank.TOPIC))
    folded_trx = fold_by_key(trx_rows, "key", order, FOLD_SEED, statistics_step,
                             FOLD_SCHEMA, emit="each", combine=merge_accumulators, columns=True
                             ).withColumn("topic", F.lit(transactions.TOPIC))
    both = folded_bank.unionByName(folded_trx)
    return both.select("topic", "key", "partition", "offset", "count", "total", "high", "low",
                       F.timestamp_millis("time_ms").alias("time"))
