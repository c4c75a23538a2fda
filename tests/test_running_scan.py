"""The chunked running scan with tiny chunks, so that every key spans many
chunks and the carry-in between chunks decides the result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import model
from keyfold.operators.aggregates import running_aggregate
from keyfold.plans import audit, bank, colors, pages, transactions, words
from keyfold.sources.topics import read_topic, read_topics, topic_path
from test_queries_vs_model import assert_same, plain_rows

WIDTHS = [1, 7, 64]


@pytest.mark.parametrize("width", WIDTHS)
def test_bank_changelog_chunks(spark, odd_dir, width):
    decoded = bank.decode_bank(read_topic(spark, topic_path(odd_dir, "bank_transactions")))
    got = bank.balance_changelog(decoded, chunk_offsets=width)
    assert_same(plain_rows(got), model.bank_balance_changelog(odd_dir), ["partition", "offset"])


@pytest.mark.parametrize("width", WIDTHS)
def test_bank_late_records_chunks(spark, odd_dir, width):
    decoded = bank.decode_bank(read_topic(spark, topic_path(odd_dir, "bank_transactions")))
    got = bank.late_records(decoded, chunk_offsets=width)
    assert_same(plain_rows(got), model.bank_late_records(odd_dir), ["partition", "offset"])


@pytest.mark.parametrize("width", WIDTHS)
def test_transaction_changelog_chunks(spark, odd_dir, width):
    decoded = transactions.decode_trx(read_topic(spark, topic_path(odd_dir, "trx_events")))
    got = transactions.statistics_changelog(decoded, chunk_offsets=width)
    assert_same(plain_rows(got), model.transaction_stats_changelog(odd_dir), ["partition", "offset"])


@pytest.mark.parametrize("width", WIDTHS)
def test_color_changelog_chunks(spark, odd_dir, width):
    votes = colors.parse_votes(read_topic(spark, topic_path(odd_dir, "color_votes")))
    got = colors.color_changelog(colors.kept_votes(votes), chunk_offsets=width)
    assert_same(plain_rows(got), model.favorite_color_changelog(odd_dir), ["partition", "offset", "step"])


@pytest.mark.parametrize("width", WIDTHS)
def test_page_changelog_chunks(spark, odd_dir, width):
    views = pages.qualifying(pages.decode_views(read_topic(spark, topic_path(odd_dir, "page_views"))))
    got = pages.page_changelog(views, chunk_offsets=width)
    assert_same(plain_rows(got), model.page_count_changelog(odd_dir), ["partition", "offset"])


@pytest.mark.parametrize("width", WIDTHS)
def test_partition_summary_chunks(spark, odd_dir, width):
    got = audit.partition_summary(read_topics(spark, odd_dir), chunk_offsets=width)
    assert_same(plain_rows(got), model.topic_partition_summary(odd_dir), ["table", "partition"])


@pytest.mark.parametrize("width", [1, 64])
def test_word_changelog_chunks(spark, odd_dir, width):
    got = words.word_changelog(read_topic(spark, topic_path(odd_dir, "text_lines")), chunk_offsets=width)
    assert_same(plain_rows(got), model.word_count_changelog(odd_dir), ["partition", "offset", "pos"])


def test_scan_on_hand_built_rows(spark):
    # A hot key "h" over many chunks, a cold key "c", and a null group key.
    rows = [("h", i, float(i % 5) - 2.0) for i in range(40)] + [("c", 3, 1.5), ("c", 90, -1.0), (None, 5, 4.0)]
    df = spark.createDataFrame(rows, "k string, offset long, x double")
    out = running_aggregate(df, ["k"], ["offset"],
                            {"n": ("sum", F.lit(1)), "s": ("sum", F.col("x")),
                             "hi": ("max", F.col("x")), "lo": ("min", F.col("x"))},
                            chunk_offsets=6)
    got = {(r.k, r.offset): (r.n, r.s, r.hi, r.lo) for r in out.collect()}
    want = {}
    for key in ("h", "c", None):
        seq = sorted((o, x) for k, o, x in rows if k == key)
        n, s, hi, lo = 0, 0.0, None, None
        for o, x in seq:
            n, s = n + 1, s + x
            hi = x if hi is None else max(hi, x)
            lo = x if lo is None else min(lo, x)
            want[(key, o)] = (n, s, hi, lo)
    assert got == want
    before = running_aggregate(df, ["k"], ["offset"], {"s": ("sum", F.col("x"))},
                               chunk_offsets=6, inclusive=False)
    first = {(r.k, r.offset): r.s for r in before.collect()}
    assert first[("h", 0)] == 0 and first[("c", 3)] == 0 and first[(None, 5)] == 0
    assert first[("h", 39)] == sum(x for k, o, x in rows if k == "h" and o < 39)
