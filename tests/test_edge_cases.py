"""Edge cases on small hand-built topics.  All records here are made up for
the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from keyfold.functions.codecs import bytes_to_long, long_to_bytes
from keyfold.functions.text import lower_text, tokens
from keyfold.functions.time import format_instant, parse_instant
from keyfold.plans import bank, colors, pages, transactions, words
from keyfold.sources.topics import ENVELOPE

UTC = dt.timezone.utc


def topic(spark, records):
    """Envelope rows from (key, value, partition, offset, timestamp ms);
    str keys and values are encoded as UTF-8."""
    def enc(x):
        return x.encode("utf-8") if isinstance(x, str) else x
    rows = [(enc(k), enc(v), p, o, dt.datetime.fromtimestamp(ms / 1000, UTC)) for k, v, p, o, ms in records]
    return spark.createDataFrame(rows, ENVELOPE)


def seq(values, key=None):
    return [(key, v, 0, i, 1_000 * i) for i, v in enumerate(values)]


@pytest.mark.parametrize("text,want", [
    ("Hello hello, World!", ["hello", "hello", "world"]),
    (" leading space", ["", "leading", "space"]),
    ("", [""]),
    ("...", []),
    ("it's café_1", ["it", "s", "caf", "_1"]),
    ("İstanbul", ["i", "stanbul"]),
    ("tab\tand\r\nbreaks\n", ["tab", "and", "breaks"]),
])
def test_tokens(spark, text, want):
    row = spark.createDataFrame([(text,)], "t string").select(tokens(lower_text(F.col("t"))).alias("x")).first()
    assert row.x == want


def test_word_count_fixture(spark):
    lines = ["Hello hello, World!", " leading space", "", "...", "it's café_1", None]
    counts = {r.word: r["count"] for r in words.count_words(topic(spark, seq(lines))).collect()}
    assert counts == {"hello": 2, "": 2, "world": 1, "leading": 1, "space": 1, "it": 1, "s": 1,
                      "caf": 1, "_1": 1}
    assert words.rejected_lines(topic(spark, seq(lines))).count() == 1


def test_invalid_utf8_is_replaced_and_flagged(spark):
    recs = topic(spark, seq([b"ok", b"bad \xff\xfe x", None]))
    rows = {r.offset: r for r in words.decode_text(recs).collect()}
    assert rows[0].valid_utf8 is True and rows[1].valid_utf8 is False and rows[2].valid_utf8 is None
    assert rows[1].text == "bad �� x"
    assert {r.word for r in words.count_words(recs).collect()} == {"ok", "bad", "x"}


VOTES = ["u1,green", "u2,red", "u1,red", "u2,blue", "u3, red", "u3,RED", "nocomma",
         "u4,yellow,extra", ",yellow", "u2,red"]


def test_favorite_color_fixture(spark):
    votes = colors.parse_votes(topic(spark, seq(VOTES)))
    counts = {r.color: r["count"] for r in colors.count_colors(colors.kept_votes(votes)).collect()}
    assert counts == {"green": 0, "red": 2, "yellow": 2}
    log = colors.color_changelog(colors.kept_votes(votes)).orderBy("offset", "step").collect()
    assert [(r.color, r["count"]) for r in log] == [
        ("green", 1), ("red", 1), ("green", 0), ("red", 2), ("yellow", 1), ("yellow", 2),
        ("red", 1), ("red", 2)]


def test_documented_colour_example(spark):
    recs = topic(spark, seq(["stephane,blue", "john,green", "stephane,red", "alice,red"]))
    code = {r.color: r["count"] for r in
            colors.count_colors(colors.kept_votes(colors.parse_votes(recs))).collect()}
    documented = {r.color: r["count"] for r in colors.count_colors(
        colors.kept_votes(colors.parse_votes(recs, colors.DOCUMENTED_COLORS))).collect()}
    assert code == {"green": 1, "red": 2}
    assert documented == {"blue": 0, "green": 1, "red": 2}


def test_vote_statuses(spark):
    values = [None, "a,", "a,,", ",", "a,,red", "u red", "u;red", "u,red,extra"]
    got = {r.offset: r.status for r in colors.parse_votes(topic(spark, seq(values))).collect()}
    assert [got[i] for i in range(len(values))] == [
        "rejected", "rejected", "rejected", "rejected", "disallowed", "dropped", "dropped", "kept"]


def test_compacted_table_deletes(spark):
    recs = topic(spark, [("a", "x", 0, 0, 0), ("b", "y", 0, 1, 0), ("a", None, 0, 2, 0),
                         (None, "z", 0, 3, 0), ("b", "w", 0, 4, 0), ("ghost", None, 0, 5, 0)])
    assert [(r.user, r.color) for r in colors.current_user_colors(recs).collect()] == [("b", "w")]
    counts = {r.color: r["count"] for r in colors.count_table_colors(recs).collect()}
    assert counts == {"x": 0, "y": 0, "w": 1}


def bank_topic(spark, rows):
    return topic(spark, [(k, v if v is None or isinstance(v, bytes) else json.dumps(v), 0, i, 0)
                         for i, (k, v) in enumerate(rows)])


def test_bank_fixture(spark):
    recs = bank_topic(spark, [
        ("a", {"name": "a", "amount": 10, "time": "2024-01-01T00:00:02Z"}),
        ("a", {"name": "zz", "amount": 12.7, "time": "2024-01-01T00:00:01Z"}),
        ("a", {"name": "a", "amount": "-2", "time": "2024-01-01T00:00:03.123456Z"}),
        ("b", {"name": "b", "amount": None, "time": "1969-12-31T23:59:59Z"}),
        (None, {"name": "a", "amount": 5, "time": "2024-01-01T00:00:09Z"}),
    ])
    log = bank.balance_changelog(bank.decode_bank(recs)).orderBy("offset").collect()
    assert [(r.account, r["count"], r.balance) for r in log] == [("a", 1, 10), ("a", 2, 22), ("a", 3, 20), ("b", 1, 0)]
    records = {r.key.decode(): json.loads(r.value) for r in
               bank.balance_records(bank.balances(bank.decode_bank(recs))).collect()}
    assert records == {"a": {"count": 3, "balance": 20, "time": "2024-01-01T00:00:03.123Z"},
                       "b": {"count": 1, "balance": 0, "time": "1970-01-01T00:00:00Z"}}
    raw = bank.balance_records(bank.balances(bank.decode_bank(recs))).where(F.col("key") == b"a").first()
    assert raw.value == b'{"count":3,"balance":20,"time":"2024-01-01T00:00:03.123Z"}'


def test_bank_reasons_and_wrap(spark):
    recs = bank_topic(spark, [
        ("a", b"{bad"), ("a", {"time": "2024-01-01T00:00:00Z"}), ("a", {"amount": 1}),
        ("a", {"amount": 1, "time": "2024-01-01"}), ("a", {"amount": 1, "time": "2024-01-01T00:00:00+01:00"}),
        ("a", {"amount": 5000000000, "time": "2024-01-01T00:00:00Z"}), ("a", [1, 2]),
        ("w", {"amount": 2147483647, "time": "2024-01-01T00:00:00Z"}),
        ("w", {"amount": 1, "time": "2024-01-01T00:00:00Z"}),
        ("t", {"amount": True, "time": "2024-01-01T00:00:00Z"}),
        ("t", {"amount": "n/a", "time": "2024-01-01T00:00:00Z"}),
        ("a", None),
    ])
    decoded = bank.decode_bank(recs)
    reasons = [r.reason for r in decoded.orderBy("offset").collect()]
    assert reasons == ["bad_json", "no_amount", "no_time", "bad_time", "bad_time", "amount_range",
                       "bad_json", None, None, None, None]
    bal = {r.account: r.balance for r in bank.balances(decoded).collect()}
    assert bal == {"w": 2147483648, "t": 1}
    wrapped = {r.account: r.balance for r in
               bank.balances(decoded).withColumn("balance", bank.wrap_int32(F.col("balance"))).collect()}
    assert wrapped["w"] == -2147483648


def test_statistics_seeds(spark):
    recs = bank_topic(spark, [(k, {"amount": a, "time": "2024-01-01T00:00:00Z"}) for k, a in
                              [("a", 10.5), ("a", 20.5), ("b", -4.0), ("b", -2.0), ("c", -1.0), ("c", 3.0),
                               ("d", "NaN"), ("e", 1e308), ("e", 1e308)]])
    decoded = transactions.decode_trx(recs)
    stats = {r.trx_key: (r["count"], r.sum, r.avg, r.max, r.min) for r in transactions.statistics(decoded).collect()}
    assert stats["a"] == (2, 31.0, 15.5, 20.5, 0.0)
    assert stats["b"] == (2, -6.0, -3.0, 0.0, -4.0)
    assert stats["c"] == (2, 2.0, 1.0, 3.0, -1.0)
    assert "d" not in stats and stats["e"][1] == float("inf")
    true = {r.trx_key: (r.max, r.min) for r in transactions.statistics(decoded, seeded=False).collect()}
    assert true["a"] == (20.5, 10.5) and true["b"] == (-2.0, -4.0)
    assert [r.reason for r in decoded.where("trx_key = 'd'").collect()] == ["not_finite"]


def test_page_view_fixture(spark):
    def view(page, duration):
        body = {"userId": "u"}
        if page is not None:
            body["page"] = page
        if duration is not None:
            body["duration"] = duration
        return json.dumps(body)
    recs = topic(spark, [("u", view("p1", 10), 0, 0, 0), ("u", view("p1", 11), 0, 1, 59_999),
                         ("u", view("p1", 1000), 0, 2, 60_000), ("u", view("p2", None), 0, 3, 60_001),
                         ("u", view(None, 1000), 0, 4, 60_002), ("u", None, 0, 5, 60_003),
                         ("u", "{trunc", 0, 6, 60_004)])
    decoded = pages.decode_views(recs)
    assert {r.page: r["count"] for r in pages.count_pages(pages.qualifying(decoded)).collect()} == {"p1": 2}
    windows = sorted((r.window_start.timestamp(), r["count"]) for r in
                     pages.tumbling_counts(pages.qualifying(decoded)).collect())
    assert windows == [(0.0, 1), (60.0, 1)]
    reasons = {r.offset: r.reason for r in decoded.collect()}
    assert reasons[5] == "tombstone" and reasons[6] == "bad_json" and reasons[3] is None
    assert decoded.where("offset = 3").first().duration == 0


def test_republished_view_json(spark):
    recs = topic(spark, [("k", json.dumps({"page": "/a\"b", "duration": 5, "x": 1}), 0, 0, 0)])
    row = pages.view_records(pages.decode_views(recs)).first()
    assert row.key is None
    assert row.value == b'{"userId":null,"page":"/a\\"b","duration":5}'


def eight(n: int) -> bytes:
    return n.to_bytes(8, "big", signed=True)


def test_count_updates(spark):
    recs = topic(spark, [("/", eight(1), 0, 0, 0), ("/", eight(2), 0, 1, 0), ("/", b"\x00\x00\x00\x03", 0, 2, 0),
                         ("/x", eight(-5), 0, 3, 0), ("/x", None, 0, 4, 0), ("/y", eight(7), 0, 5, 0),
                         ("/y", None, 0, 6, 0), ("/y", eight(1), 0, 7, 0), ("/z", b"12", 0, 8, 0),
                         (None, eight(9), 0, 9, 0)])
    got = {r.page: r["count"] for r in pages.latest_counts(pages.decode_count_updates(recs)).collect()}
    assert got == {"/": 2, "/y": 1}


@pytest.mark.parametrize("n", [0, 1, -1, 2 ** 63 - 1, -(2 ** 63), 123456789])
def test_long_codec_round_trip(spark, n):
    row = spark.createDataFrame([(n,)], "n bigint").select(
        long_to_bytes(F.col("n")).alias("b")).select("b", bytes_to_long(F.col("b")).alias("m")).first()
    assert bytes(row.b) == n.to_bytes(8, "big", signed=True) and row.m == n


@pytest.mark.parametrize("text,want", [
    ("2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z"),
    ("2024-01-01T00:00:00.5Z", "2024-01-01T00:00:00.500Z"),
    ("2024-01-01T00:00:00.123456789Z", "2024-01-01T00:00:00.123Z"),
    ("1969-12-31T23:59:59.9999Z", "1969-12-31T23:59:59.999Z"),
    ("2024-01-01 00:00:00Z", None), ("2024-01-01", None), ("2024-13-01T00:00:00Z", None),
])
def test_instant_round_trip(spark, text, want):
    row = spark.createDataFrame([(text,)], "t string").select(
        format_instant(parse_instant(F.col("t"))).alias("x")).first()
    assert row.x == want


def test_long_separator_runs_split_in_linear_time(spark):
    from keyfold.functions.text import tokens
    df = spark.range(1).select(F.concat(F.lit("a"), F.repeat(F.lit("é"), 2_000_000), F.lit("b")).alias("t"))
    assert df.select(tokens(F.col("t"))).first()[0] == ["a", "b"]


def test_instants_need_no_session_zone_and_end_with_z(spark):
    from keyfold.functions.time import format_instant, parse_instant
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2026-03-08T02:30:00Z",), ("2026-03-08T02:30:00.120Z",),
                                      ("2026-03-08T02:30:00Z\n",)], "t string")
        assert [r[0] for r in rows.select(format_instant(parse_instant(F.col("t")))).collect()] == [
            "2026-03-08T02:30:00Z", "2026-03-08T02:30:00.120Z", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_field_profile_tells_number_types_apart(spark):
    from keyfold.plans.profile import field_profile
    # made-up objects: odd numbers, a repeated name, an escaped name, and texts that are no objects
    values = ['{"n": 1, "m": 1.0, "x": 1e2, "long": ' + "9" * 60 + ', "ok": true}', '{"n": 1.50, "n": 7}', "{}",
              '{"n": -0.0, "m": null, "\\u0062 ": [], "o": {"n": 1}}', '{"n": 1} 2', "[1]", '{"n": NaN}', "", None]
    rows = spark.createDataFrame([("t", None if v is None else v.encode()) for v in [*values, '{"é": 1}']]
                                 + [("t", b'{"\xff": 1}'), ("empty", b"{}")], "table string, value binary")
    got = {(r.field, r.type): r.records for r in field_profile(rows.selectExpr("*", "timestamp_seconds(0) timestamp")).collect()
           if r.objects == 5 and r.table == "t"}
    assert got == {("n", "integer"): 2, ("n", "decimal"): 1, ("m", "decimal"): 1, ("m", "null"): 1, ("x", "decimal"): 1,
                   ("long", "integer"): 1, ("ok", "boolean"): 1, ("b ", "array"): 1, ("o", "object"): 1, ("é", "integer"): 1}
