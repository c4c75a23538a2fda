"""Live changelogs: every update once and in order over micro-batches, restarts and replays."""

from __future__ import annotations

import json
import os
import tempfile
from collections import defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import model
from keyfold.plans import bank, colors, transactions
from keyfold.sources.sinks import batch_ids, read_batches, read_upsert_table
from keyfold.sources.topics import ENVELOPE
from keyfold.streaming import jobs, live
from keyfold.streaming.state import unseen_records
from test_queries_vs_model import assert_same, plain_rows
from test_streaming import drop_last_commit, split_topic, staged_run


def topic_of(spark, out):
    return read_batches(spark, f"{out}/topic", ENVELOPE)


def check_place(records):
    """Keys keep to one partition, and no two records share a place."""
    parts = defaultdict(set)
    for r in records:
        parts[bytes(r.key)].add(r.partition)
    assert all(len(p) == 1 for p in parts.values())
    assert len({(r.partition, r.offset) for r in records}) == len(records)


@pytest.mark.parametrize("every", [1, 20])
def test_every_balance_update_is_published_once(spark, odd_dir, monkeypatch, every):
    monkeypatch.setattr(live, "SNAPSHOT_EVERY", every)
    found = staged_run(spark, jobs.start_bank_changelog, split_topic(odd_dir, "bank_transactions", 4), lambda out: out)
    records = topic_of(spark, found).collect()
    check_place(records)
    want = defaultdict(list)
    for r in sorted(model.bank_balance_changelog(odd_dir), key=lambda r: r["count"]):
        want[r["account"]].append((r["count"], r["balance"]))
    got = defaultdict(list)
    for r in sorted(records, key=lambda r: r.offset):
        value = json.loads(bytes(r.value))
        got[bytes(r.key).decode()].append((value["count"], value["balance"]))
    assert got == want
    assert len(batch_ids(spark, f"{found}/state/_snapshots")) == (4 if every == 1 else 0)


def test_every_statistics_update_is_published_once(spark, odd_dir):
    out = staged_run(spark, jobs.start_transaction_changelog, split_topic(odd_dir, "trx_events", 3), lambda out: out)
    topic = topic_of(spark, out)
    check_place(topic.collect())
    rows = plain_rows(transactions.read_statistics_records(topic))
    want = sorted(model.transaction_stats_changelog(odd_dir), key=lambda r: (r["trx_key"], r["count"]))
    assert_same(rows, [{k: v for k, v in r.items() if k not in ("partition", "offset")} for r in want], ["trx_key", "count"])
    by_place = sorted(rows, key=lambda r: (r["trx_key"], r["offset"]))
    assert [(r["trx_key"], r["count"]) for r in by_place] == [(r["trx_key"], r["count"]) for r in want]


def test_every_color_update_survives_a_replay(spark, odd_dir):
    paths = split_topic(odd_dir, "color_votes", 4)
    out = tempfile.mkdtemp(prefix="keyfold-out-")
    start = lambda: jobs.await_all(jobs.start_color_changelog(spark, os.path.dirname(paths[0]), out, max_files_per_trigger=1))
    start()
    drop_last_commit(os.path.join(out, "_checkpoints", "changelog"))
    os.remove(f"{out}/topic/batch_id=3/_SUCCESS")  # as if the batch had stopped while it published
    start()
    changes = read_batches(spark, f"{out}/changelog", "partition int, offset bigint, step int, color string, count bigint")
    want = model.favorite_color_changelog(odd_dir)
    assert_same(plain_rows(changes), want, ["partition", "offset", "step"])
    records = topic_of(spark, out).collect()
    check_place(records)
    got = defaultdict(list)
    for r in sorted(records, key=lambda r: r.offset):
        got[bytes(r.key).decode()].append(int.from_bytes(bytes(r.value), "big"))
    expected = defaultdict(list)
    for r in sorted(want, key=lambda r: (r["offset"], r["partition"], r["step"])):
        expected[r["color"]].append(r["count"])
    assert got == expected


@pytest.mark.parametrize("cutoff", ["2026-03-15T00:00:00Z", "2026-03-05T12:00:00Z", "2020-01-01T00:00:00Z", "2030-01-01T00:00:00Z"])
def test_handover_equals_the_whole_log(spark, odd_dir, cutoff):
    rows = plain_rows(jobs.bank_balance_handover(spark, odd_dir, cutoff=cutoff))
    assert_same(rows, model.bank_balance(odd_dir), ["account"])
    log = {(r["partition"], r["offset"]): r for r in plain_rows(spark.read.parquet(f"{odd_dir}/bank_transactions.parquet"))}
    at = spark.sql(f"select unix_micros(timestamp '{cutoff}') as t").first().t
    first = {}
    for (p, o), r in log.items():
        if r["timestamp"] >= at:
            first[p] = min(first.get(p, o), o)
    before = defaultdict(int)
    for r in model.bank_balance_changelog(odd_dir):
        before[r["account"]] += r["partition"] not in first or r["offset"] < first[r["partition"]]
    assert {r["account"]: r["snapshot_count"] for r in rows} == before


def test_handover_continues_with_later_files(spark, odd_dir):
    start = lambda *a, **k: jobs.start_bank_balance_handover(*a, cutoff="2026-03-04T00:00:00Z", **k)
    got = staged_run(spark, start, split_topic(odd_dir, "bank_transactions", 4),
                     lambda out: read_upsert_table(spark, f"{out}/balances", ["account"], jobs.HANDOVER_SCHEMA))
    assert_same(plain_rows(got), model.bank_balance(odd_dir), ["account"])


def test_overdraft_alerts(spark, odd_dir):
    schema = "account string, partition int, offset bigint, event_time timestamp, balance bigint"
    got = staged_run(spark, jobs.start_overdraft_alerts, split_topic(odd_dir, "bank_transactions", 3),
                     lambda out: read_batches(spark, f"{out}/alerts", schema))
    want, held = [], defaultdict(int)
    for r in sorted(model.bank_balance_changelog(odd_dir), key=lambda r: (r["account"], r["count"])):
        if r["balance"] < 0 <= held[r["account"]]:
            want.append({k: r[k] for k in ("account", "partition", "offset", "balance")})
        held[r["account"]] = r["balance"]
    assert want
    assert_same(plain_rows(got), want, ["partition", "offset"])


def test_a_step_back_fails_loudly(spark, odd_dir):
    paths = split_topic(odd_dir, "bank_transactions", 3, redeliver=0)
    for i, p in enumerate(reversed(paths)):  # the newest file arrives first
        os.utime(p, (1_800_000_000 + i, 1_800_000_000 + i))
    out = tempfile.mkdtemp(prefix="keyfold-out-")
    with pytest.raises(Exception, match="arrived after a later one"):
        jobs.await_all(jobs.start_bank_changelog(spark, os.path.dirname(paths[0]), out, max_files_per_trigger=1))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.sets(st.integers(0, 60), max_size=25), min_size=1, max_size=4))
def test_seen_ranges_hold_exactly_the_seen_offsets(spark, batches):
    out, known = tempfile.mkdtemp(prefix="keyfold-out-"), set()
    size, live.BLOCK_OFFSETS = live.BLOCK_OFFSETS, 16
    try:
        for n, offsets in enumerate(batches):
            rows = spark.createDataFrame([(p, o) for o in offsets for p in (0, 1, 1)], "partition int, offset long")
            tables = live.BatchTables(spark, out, n)
            fresh = sorted(map(tuple, tables.fresh(rows).collect()))
            assert fresh == sorted((p, o) for o in offsets - known for p in (0, 1))
            known |= offsets
        state = live.BatchTables(spark, out, len(batches)).state("seen", ["partition", "block"], live.SEEN_SCHEMA).collect()
        held = [(r["first"], r["last"]) for row in state if row.partition == 0 for r in row.ranges]
        assert sorted(o for first, last in held for o in range(first, last + 1)) == sorted(known)
        runs = sum(o - 1 not in known or o % 16 == 0 for o in known)
        assert len(held) == runs
    finally:
        live.BLOCK_OFFSETS = size


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 40), min_size=1, max_size=15), max_size=5))
def test_offset_ranges_of_the_stream_dedupe(batches):
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, known = State(), set()
    for offsets in batches:
        frames = [pd.DataFrame({"offset": part, "value": part, "block": 0}) for part in (offsets, offsets[::2])]
        found = [o for pdf in unseen_records((0, 0), iter(frames), state) for o in pdf["offset"]]
        assert sorted(found) == sorted(set(offsets) - known)
        known |= set(offsets)
        first, last = state.get
        assert [o for a, b in zip(first, last) for o in range(a, b + 1)] == sorted(known)
        assert len(first) == sum(o - 1 not in known for o in known)


def test_stream_dedupe_keeps_ranges_not_records(spark, odd_dir):
    paths = split_topic(odd_dir, "bank_transactions", 3)
    out = tempfile.mkdtemp(prefix="keyfold-out-")
    jobs.await_all(jobs.start_bank_balance(spark, os.path.dirname(paths[0]), out, max_files_per_trigger=1))
    checkpoint = f"{out}/_checkpoints/balances"
    operators = spark.read.format("state-metadata").load(checkpoint).collect()
    dedupe = next(r.operatorId for r in operators if r.operatorName == "applyInPandasWithState")
    rows = spark.read.format("statestore").option("operatorId", dedupe).load(checkpoint).count()
    assert rows == 6  # one for each partition
