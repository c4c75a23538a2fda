"""Streaming jobs: stream equals batch, exactly once across stops and
restarts, redelivered copies counted once, and the live state snapshot."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

import model
from keyfold.functions.codecs import bytes_to_long
from keyfold.sources.sinks import SOURCE_PARTITIONS, read_upsert_table
from keyfold.streaming import jobs
from test_queries_vs_model import assert_same, plain_rows

STREAMS = {
    "word_count_stream": (jobs.word_count_stream, model.word_count, ["word"]),
    "bank_balance_stream": (jobs.bank_balance_stream, model.bank_balance, ["account"]),
    "bank_balance_changelog_stream": (jobs.bank_balance_changelog_stream, model.bank_balance_changelog,
                                      ["partition", "offset"]),
    "transaction_stats_stream": (jobs.transaction_stats_stream, model.transaction_stats, ["trx_key"]),
    "transaction_stats_changelog_stream": (jobs.transaction_stats_changelog_stream,
                                           model.transaction_stats_changelog, ["partition", "offset"]),
    "page_view_counts_stream": (jobs.page_view_counts_stream, model.page_view_counts, ["page"]),
    "page_count_table_stream": (jobs.page_count_table_stream, model.page_count_table, ["page"]),
    "favorite_color_stream": (jobs.favorite_color_stream, model.favorite_color, ["color"]),
    "page_count_topic_stream": (jobs.page_count_topic_stream, model.page_view_counts, ["page"]),
    "word_count_topic_stream": (jobs.word_count_topic_stream, model.word_count_topic, ["key"]),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stream_equals_batch(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    query, brute_force, keys = STREAMS[name]
    assert_same(plain_rows(query(spark, data_dir)), brute_force(data_dir), keys)


def test_tumbling_stream_keeps_recent_windows(spark, sf_small):
    # The data has late records up to about a day, so windows within the
    # retention equal the batch windows.
    got = {(r["page"], r["window_start"]): r["count"]
           for r in plain_rows(jobs.page_views_tumbling_stream(spark, sf_small))}
    want = {(r["page"], r["window_start"]): r["count"] for r in model.page_views_tumbling(sf_small)}
    assert got and set(got) <= set(want)
    assert all(got[k] <= want[k] for k in got)
    assert sum(got.values()) >= 0.99 * sum(want.values())


def split_topic(src_dir: str, table: str, pieces: int, redeliver: int = 5) -> list[str]:
    """Write a topic as ``pieces`` files in log order into a new folder; the
    first ``redeliver`` records of the first file are copied into the last
    one, as a redelivery in a later micro-batch."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    t = t.sort_by([("offset", "ascending"), ("partition", "ascending")])
    step = -(-t.num_rows // pieces)
    chunks = [t.slice(i * step, step) for i in range(pieces)]
    chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, redeliver)])
    out = tempfile.mkdtemp(prefix="keyfold-files-")
    paths = []
    for i, chunk in enumerate(chunks):
        p = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        # Files stream in modification-time order; make it the log order.
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def test_favorite_color_ignores_arrival_order(spark, odd_dir):
    # Votes arrive newest file first; each user still ends on their last vote.
    paths = split_topic(odd_dir, "color_votes", 4, redeliver=0)
    for i, p in enumerate(reversed(paths)):
        os.utime(p, (1_800_000_000 + i, 1_800_000_000 + i))
    out = tempfile.mkdtemp(prefix="keyfold-out-")
    jobs.await_all(jobs.start_favorite_color(spark, os.path.dirname(paths[0]), out, max_files_per_trigger=1))
    got = plain_rows(read_upsert_table(spark, f"{out}/counts", ["color"]))
    assert_same(got, model.favorite_color(odd_dir), ["color"])


def staged_run(spark, start, paths, reader, stop_after: int = 2):
    """Run a job over the first files, stop, add the rest, restart."""
    source = tempfile.mkdtemp(prefix="keyfold-src-")
    out = tempfile.mkdtemp(prefix="keyfold-out-")
    for p in paths[:stop_after]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    jobs.await_all(start(spark, source, out, max_files_per_trigger=1))
    for p in paths[stop_after:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    jobs.await_all(start(spark, source, out, max_files_per_trigger=1))
    jobs.await_all(start(spark, source, out, max_files_per_trigger=1))
    return reader(out)


def test_bank_balance_resumes_exactly_once(spark, odd_dir):
    paths = split_topic(odd_dir, "bank_transactions", 4)
    got = staged_run(spark, jobs.start_bank_balance, paths,
                     lambda out: read_upsert_table(spark, f"{out}/balances", ["account"]))
    assert_same(plain_rows(got), model.bank_balance(odd_dir), ["account"])


def test_bank_changelog_resumes_without_repeats(spark, odd_dir):
    paths = split_topic(odd_dir, "bank_transactions", 4)
    got = staged_run(spark, jobs.start_bank_changelog, paths,
                     lambda out: spark.read.parquet(f"{out}/changelog"))
    assert_same(plain_rows(got), model.bank_balance_changelog(odd_dir), ["partition", "offset"])


def test_word_count_resumes_exactly_once(spark, odd_dir):
    paths = split_topic(odd_dir, "text_lines", 3)
    got = staged_run(spark, jobs.start_word_count, paths,
                     lambda out: read_upsert_table(spark, f"{out}/counts", ["word"]))
    assert_same(plain_rows(got), model.word_count(odd_dir), ["word"])


def test_favorite_color_resumes_with_retractions(spark, odd_dir):
    paths = split_topic(odd_dir, "color_votes", 5)
    got = staged_run(spark, jobs.start_favorite_color, paths,
                     lambda out: read_upsert_table(spark, f"{out}/counts", ["color"]), stop_after=3)
    rows = plain_rows(got)
    assert all(r["count"] >= 0 for r in rows)
    assert_same(rows, model.favorite_color(odd_dir), ["color"])


def test_favorite_color_stream_publishes_user_colors(spark, odd_dir):
    paths = split_topic(odd_dir, "color_votes", 3)
    topic = staged_run(spark, jobs.start_favorite_color, paths,
                       lambda out: spark.read.parquet(f"{out}/user_colors"))
    # a published record's offset tells its place in the source
    got = [{"partition": r.offset % SOURCE_PARTITIONS, "offset": r.offset // SOURCE_PARTITIONS,
            "user": bytes(r.key).decode(), "color": bytes(r.value).decode()} for r in topic.collect()]
    assert_same(got, model.user_color_topic(odd_dir), ["partition", "offset"])


def test_transaction_changelog_resumes_without_repeats(spark, odd_dir):
    paths = split_topic(odd_dir, "trx_events", 3)
    got = staged_run(spark, jobs.start_transaction_changelog, paths,
                     lambda out: spark.read.parquet(f"{out}/changelog"))
    assert_same(plain_rows(got), model.transaction_stats_changelog(odd_dir), ["partition", "offset"])


def test_page_count_table_resumes(spark, odd_dir):
    paths = split_topic(odd_dir, "count_updates", 3)
    got = staged_run(spark, jobs.start_page_count_table, paths,
                     lambda out: jobs.read_page_count_table(spark, out))
    assert_same(plain_rows(got), model.page_count_table(odd_dir), ["page"])


def test_page_view_snapshot_from_state(spark, odd_dir):
    paths = split_topic(odd_dir, "page_views", 3)
    out = tempfile.mkdtemp(prefix="keyfold-out-")
    source = os.path.dirname(paths[0])
    jobs.await_all(jobs.start_page_view_counts(spark, source, out, max_files_per_trigger=1))
    snapshot = jobs.page_count_snapshot(spark, out)
    assert_same(plain_rows(snapshot), model.page_view_counts(odd_dir), ["page"])
    table = read_upsert_table(spark, f"{out}/counts", ["page"])
    assert_same(plain_rows(table), model.page_view_counts(odd_dir), ["page"])
    # The count changelog topic: the last published count per page is final.
    topic = spark.read.parquet(f"{out}/count_topic").select(
        F.decode("key", "UTF-8").alias("page"), bytes_to_long(F.col("value")).alias("count"), "batch_id")
    final = {}
    for r in topic.collect():
        if r.page not in final or r.batch_id > final[r.page][0]:
            final[r.page] = (r.batch_id, r["count"])
    assert {p: c for p, (_, c) in final.items()} == {r["page"]: r["count"] for r in model.page_view_counts(odd_dir)}


def test_page_view_snapshot_while_running(spark, odd_dir):
    paths = split_topic(odd_dir, "page_views", 3, redeliver=0)
    source = tempfile.mkdtemp(prefix="keyfold-src-")
    out = tempfile.mkdtemp(prefix="keyfold-out-")
    os.link(paths[0], os.path.join(source, os.path.basename(paths[0])))
    queries = jobs.start_page_view_counts(spark, source, out, trigger={"processingTime": "1 second"})
    try:
        counts = queries[0]
        counts.processAllAvailable()
        first = {r.page: r["count"] for r in jobs.page_count_snapshot(spark, out).collect()}
        for p in paths[1:]:
            os.link(p, os.path.join(source, os.path.basename(p)))
        counts.processAllAvailable()
        assert counts.isActive
        live = plain_rows(jobs.page_count_snapshot(spark, out))
    finally:
        for q in queries:
            q.stop()
    assert sum(first.values()) < sum(r["count"] for r in live)
    assert_same(live, model.page_view_counts(odd_dir), ["page"])


def drop_last_commit(checkpoint: str) -> int:
    """Remove the newest commit marker, as a crash after the sink wrote but
    before the batch was committed would leave it; returns its batch id."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return last


def test_replayed_batch_changes_nothing(spark, odd_dir):
    paths = split_topic(odd_dir, "bank_transactions", 3)
    source = os.path.dirname(paths[0])
    out = tempfile.mkdtemp(prefix="keyfold-out-")
    jobs.await_all(jobs.start_bank_balance(spark, source, out, max_files_per_trigger=1))
    jobs.await_all(jobs.start_bank_changelog(spark, source, out, max_files_per_trigger=1))
    dropped = {name: drop_last_commit(os.path.join(out, "_checkpoints", name))
               for name in ("balances", "changelog")}
    jobs.await_all(jobs.start_bank_balance(spark, source, out, max_files_per_trigger=1))
    jobs.await_all(jobs.start_bank_changelog(spark, source, out, max_files_per_trigger=1))
    for name, batch in dropped.items():
        assert os.path.exists(os.path.join(out, "_checkpoints", name, "commits", str(batch)))
    balances = read_upsert_table(spark, f"{out}/balances", ["account"])
    assert_same(plain_rows(balances), model.bank_balance(odd_dir), ["account"])
    changelog = spark.read.parquet(f"{out}/changelog")
    assert_same(plain_rows(changelog), model.bank_balance_changelog(odd_dir), ["partition", "offset"])
