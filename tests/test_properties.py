"""Property tests on generated topics (all records are generated for the
tests): colour-count laws, the running scan against brute force for any
chunk width, and word-count laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from keyfold.operators.aggregates import running_aggregate
from keyfold.plans import colors, words
from keyfold.sources.topics import ENVELOPE, drop_copies

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

users = st.sampled_from(["ann", "bo", "", " cy", "dé"])
colours = st.sampled_from(["green", "red", "yellow", "blue", "RED", ""])
vote_text = st.one_of(
    st.builds(lambda u, c: f"{u},{c}", users, colours),
    st.builds(lambda u, c: f"{u},{c},x", users, colours),
    st.sampled_from(["nocomma", "a,", ",", "a,,red"]),
)


def envelope(spark, values, partitions=3):
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(None, None if v is None else v.encode(), i % partitions, i // partitions, ts)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


@SETTINGS
@given(st.lists(st.one_of(vote_text, st.none()), min_size=1, max_size=40))
def test_colour_counts_laws(spark, values):
    votes = colors.parse_votes(envelope(spark, values))
    kept = colors.kept_votes(votes)
    counts = {r.color: r["count"] for r in colors.count_colors(kept).collect()}
    ordered = sorted(enumerate(values), key=lambda iv: (iv[0] // 3, iv[0] % 3))
    cur, seen = {}, set()
    for _, v in ordered:
        status, u, c = model.parse_vote(None if v is None else v.encode(), colors.ALLOWED_COLORS)
        if status == "kept":
            cur[u] = c
            seen.add(c)
    assert set(counts) == seen
    assert all(n >= 0 for n in counts.values())
    assert sum(counts.values()) == len(cur)
    log = colors.color_changelog(kept, chunk_offsets=2).collect()
    last = {}
    for r in sorted(log, key=lambda r: (r.offset, r.partition, r.step)):
        assert r["count"] >= 0
        last[r.color] = r["count"]
    assert last == counts


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["h", "h", "h", "c", "d"]), st.integers(-50, 50)), min_size=1, max_size=60),
       st.integers(1, 9), st.booleans())
def test_running_scan_matches_brute_force(spark, rows, width, inclusive):
    data = [(k, i, x) for i, (k, x) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, offset long, x long")
    out = running_aggregate(df, ["k"], ["offset"],
                            {"s": ("sum", F.col("x")), "hi": ("max", F.col("x")), "n": ("sum", F.lit(1))},
                            chunk_offsets=width, inclusive=inclusive)
    got = {r.offset: (r.s, r.hi, r.n) for r in out.collect()}
    want = {}
    for k in {k for k, _, _ in data}:
        seen = []
        for _, o, x in sorted(d for d in data if d[0] == k):
            window = seen + [x] if inclusive else list(seen)
            want[o] = (sum(window), max(window) if window else None, len(window))
            seen.append(x)
    assert got == want


line = st.text(alphabet=st.sampled_from(list("abZ_9 .,'-\té\n")), max_size=20)


@SETTINGS
@given(st.lists(st.one_of(line, st.none()), min_size=1, max_size=25))
def test_word_count_laws(spark, lines):
    records = envelope(spark, lines)
    counts = {r.word: r["count"] for r in words.count_words(records).collect()}
    tokens = words.tokenize_lines(records).collect()
    assert sum(counts.values()) == len(tokens)
    want = {}
    for v in lines:
        if v is not None:
            for t in model.tokens_of(v):
                want[t] = want.get(t, 0) + 1
    assert counts == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 6), st.one_of(line, st.none()), st.integers(1, 3)),
                min_size=1, max_size=20))
def test_drop_copies_equals_distinct(spark, records):
    # Each (partition, offset) keeps one payload and is stored 1-3 times.
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    first = {}
    for p, o, v, n in records:
        first.setdefault((p, o), (v, n))
    rows = [(None, None if v is None else v.encode(), p, o, ts)
            for (p, o), (v, n) in first.items() for _ in range(n)]
    df = spark.createDataFrame(rows, ENVELOPE)
    got = sorted((r.partition, r.offset, None if r.value is None else bytes(r.value))
                 for r in drop_copies(df).collect())
    want = sorted((p, o, None if v is None else v.encode()) for (p, o), (v, _) in first.items())
    assert got == want
