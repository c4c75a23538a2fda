"""The complete batch jobs: every output they write, read back and checked,
and the merge-on-(partition, offset) ingest re-run without effect."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

import model
from keyfold.functions.codecs import bytes_to_long
from keyfold.plans import audit, bank, colors, pages, transactions, words
from keyfold.sources.sinks import compact_upsert_table, read_upsert_table, write_upserts
from keyfold.sources.topics import ENVELOPE_COLUMNS, topic_path
from test_queries_vs_model import assert_same, plain_rows, same_value


def out_dir() -> str:
    return tempfile.mkdtemp(prefix="keyfold-job-")


def test_word_count_job(spark, odd_dir):
    out = out_dir()
    words.run_word_count(spark, topic_path(odd_dir, "text_lines"), out)
    assert_same(plain_rows(spark.read.parquet(f"{out}/counts")), model.word_count(odd_dir), ["word"])
    topic = spark.read.parquet(f"{out}/topic")
    assert topic.columns == ENVELOPE_COLUMNS
    decoded = topic.select(F.decode("key", "UTF-8").alias("word"), bytes_to_long(F.col("value")).alias("count"))
    assert_same(plain_rows(decoded), model.word_count(odd_dir), ["word"])
    nulls = sum(1 for r in model.distinct(model.load(odd_dir, "text_lines")) if r["value"] is None)
    assert spark.read.parquet(f"{out}/rejects").count() == nulls


def test_bank_job(spark, odd_dir):
    out = out_dir()
    bank.run_bank_balance(spark, topic_path(odd_dir, "bank_transactions"), out)
    assert_same(plain_rows(spark.read.parquet(f"{out}/balances")), model.bank_balance(odd_dir), ["account"])
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == sum(1 for r in model.decode_bank(odd_dir) if r["reason"])
    assert quarantined.where(F.col("raw").isNull()).count() == 0
    published = {r.key.decode(): json.loads(r.value) for r in spark.read.parquet(f"{out}/topic").collect()}
    assert {k: (v["count"], v["balance"]) for k, v in published.items()} == \
        {r["account"]: (r["count"], r["balance"]) for r in model.bank_balance(odd_dir)}
    assert spark.read.parquet(f"{out}/changelog").count() == len(model.bank_balance_changelog(odd_dir))


def test_transaction_job(spark, odd_dir):
    out = out_dir()
    transactions.run_transaction_stats(spark, topic_path(odd_dir, "trx_events"), out)
    assert_same(plain_rows(spark.read.parquet(f"{out}/statistics")), model.transaction_stats(odd_dir),
                ["trx_key"])
    want = {r["trx_key"]: r for r in model.transaction_stats(odd_dir)}
    for r in spark.read.parquet(f"{out}/topic").collect():
        body = json.loads(r.value)
        assert list(body) == ["count", "sum", "avg", "max", "min", "time"]
        w = want[r.key.decode()]
        assert body["count"] == w["count"]
        for c in ("sum", "avg", "max", "min"):
            assert same_value(float(body[c]), w[c]), (c, body[c], w[c])
        assert body["time"] == model.fmt_instant(w["time"])


def test_favorite_color_job(spark, odd_dir):
    out = out_dir()
    colors.run_favorite_color(spark, topic_path(odd_dir, "color_votes"), out)
    assert_same(plain_rows(spark.read.parquet(f"{out}/counts")), model.favorite_color(odd_dir), ["color"])
    topic = spark.read.parquet(f"{out}/user_colors")
    assert topic.count() == len(model.user_color_topic(odd_dir))
    rejected = sum(1 for r in model.distinct(model.load(odd_dir, "color_votes"))
                   if model.parse_vote(r["value"], colors.ALLOWED_COLORS)[0] == "rejected")
    assert spark.read.parquet(f"{out}/rejects").count() == rejected
    counts = spark.read.parquet(f"{out}/topic").select(F.decode("key", "UTF-8").alias("color"),
                                                      bytes_to_long(F.col("value")).alias("count"))
    assert_same(plain_rows(counts), model.favorite_color(odd_dir), ["color"])


def test_page_jobs(spark, odd_dir):
    out = out_dir()
    pages.run_page_views(spark, topic_path(odd_dir, "page_views"), out)
    assert_same(plain_rows(spark.read.parquet(f"{out}/counts")), model.page_view_counts(odd_dir), ["page"])
    assert spark.read.parquet(f"{out}/count_topic").count() == len(model.page_count_changelog(odd_dir))
    assert spark.read.parquet(f"{out}/views_topic").count() == len(model.republish_page_views(odd_dir))
    table_out = out_dir()
    pages.run_page_count_table(spark, topic_path(odd_dir, "count_updates"), table_out)
    assert_same(plain_rows(spark.read.parquet(f"{table_out}/table")), model.page_count_table(odd_dir), ["page"])


def test_ingest_is_idempotent(spark, odd_dir):
    tables = out_dir()
    first = audit.ingest_all(spark, odd_dir, tables)
    again = audit.ingest_all(spark, odd_dir, tables)
    for t in audit.TOPICS:
        assert first[t] == len(model.distinct(model.load(odd_dir, t)))
        assert again[t] == 0
        stored = spark.read.parquet(os.path.join(tables, t))
        assert stored.count() == stored.dropDuplicates(["partition", "offset"]).count() == first[t]


def test_upsert_table_versions_deletes_and_compaction(spark):
    table = os.path.join(out_dir(), "t")
    schema = "k string, v bigint, deleted boolean"
    write_upserts(spark.createDataFrame([("a", 1, False), ("b", 2, False)], schema), table, 0)
    write_upserts(spark.createDataFrame([("a", 5, False), ("b", None, True), ("c", 7, False)], schema), table, 1)
    # Writing a complete batch again (a replay) leaves it as it was.
    write_upserts(spark.createDataFrame([("a", 99, False)], schema), table, 1)
    current = {r.k: r.v for r in read_upsert_table(spark, table, ["k"]).collect()}
    assert current == {"a": 5, "c": 7}
    target = os.path.join(out_dir(), "snapshot")
    compact_upsert_table(spark, table, ["k"], target)
    assert {r.k: r.v for r in spark.read.parquet(target).collect()} == current
    empty = read_upsert_table(spark, os.path.join(out_dir(), "missing"), ["k"], "k string, v bigint")
    assert empty.count() == 0
