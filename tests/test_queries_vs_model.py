"""Every batch job against the brute-force model, on the bundled tables and
on their dirty copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import model
from keyfold.operators import aggregates
from keyfold.plans import audit, bank, colors, custom, pages, profile, transactions, words

# query function, model function, key columns
EXACT = {
    "word_count": (words.word_count, model.word_count, ["word"]),
    "tokenize_lines": (words.tokenized_lines, model.tokenize_lines, ["partition", "offset", "pos"]),
    "top_words": (words.top_words, model.top_words, ["rank"]),
    "word_count_topic": (words.word_count_topic, model.word_count_topic, ["key"]),
    "word_count_changelog": (words.word_count_changelog, model.word_count_changelog, ["partition", "offset", "pos"]),
    "text_decode": (words.text_decoded, model.text_decode, ["partition", "offset"]),
    "favorite_color": (colors.favorite_color, model.favorite_color, ["color"]),
    "favorite_color_documented": (colors.favorite_color_documented, model.favorite_color_documented, ["color"]),
    "favorite_color_as_of": (colors.favorite_color_as_of, model.favorite_color_as_of, ["color"]),
    "favorite_color_changelog": (colors.favorite_color_changelog, model.favorite_color_changelog,
                                 ["partition", "offset", "step"]),
    "user_color_topic": (colors.user_color_topic, model.user_color_topic, ["partition", "offset"]),
    "latest_user_color": (colors.latest_user_color, model.latest_user_color, ["user"]),
    "color_count_from_table": (colors.color_count_from_table, model.color_count_from_table, ["color"]),
    "bank_transactions_decode": (bank.bank_transactions_decoded, model.bank_transactions_decode,
                                 ["partition", "offset"]),
    "bank_balance": (bank.bank_balance, model.bank_balance, ["account"]),
    "bank_balance_as_of": (bank.bank_balance_as_of, model.bank_balance_as_of, ["account"]),
    "bank_balance_int32": (bank.bank_balance_int32, model.bank_balance_int32, ["account"]),
    "bank_balance_changelog": (bank.bank_balance_changelog, model.bank_balance_changelog, ["partition", "offset"]),
    "bank_balance_daily": (bank.bank_balance_daily, model.bank_balance_daily, ["account", "day"]),
    "bank_late_records": (bank.bank_late_records, model.bank_late_records, ["partition", "offset"]),
    "bank_balance_topic": (bank.bank_balance_topic, model.bank_balance_topic, ["key"]),
    "trx_events_decode": (transactions.trx_events_decoded, model.trx_events_decode, ["partition", "offset"]),
    "transaction_stats": (transactions.transaction_stats, model.transaction_stats, ["trx_key"]),
    "transaction_stats_true_extrema": (transactions.transaction_stats_true_extrema,
                                       model.transaction_stats_true_extrema, ["trx_key"]),
    "transaction_stats_changelog": (transactions.transaction_stats_changelog, model.transaction_stats_changelog,
                                    ["partition", "offset"]),
    "transaction_stats_hourly": (transactions.transaction_stats_hourly, model.transaction_stats_hourly,
                                 ["trx_key", "window_start"]),
    "page_views_decode": (pages.page_views_decoded, model.page_views_decode, ["partition", "offset"]),
    "page_view_counts": (pages.page_view_counts, model.page_view_counts, ["page"]),
    "page_views_by_user": (pages.page_views_by_user, model.page_views_by_user, ["user_id"]),
    "page_views_tumbling": (pages.page_views_tumbling, model.page_views_tumbling, ["page", "window_start"]),
    "page_count_changelog": (pages.page_count_changelog, model.page_count_changelog, ["partition", "offset"]),
    "republish_page_views": (pages.republish_page_views, model.republish_page_views, ["partition", "offset"]),
    "page_count_table": (pages.page_count_table, model.page_count_table, ["page"]),
    "topic_dedupe": (audit.topic_dedupe, model.topic_dedupe, ["table", "partition", "offset"]),
    "topic_partition_summary": (audit.topic_partition_summary, model.topic_partition_summary,
                                ["table", "partition"]),
    "key_skew_report": (audit.key_skew_report, model.key_skew_report, ["table", "rank"]),
    "favorite_color_topic": (colors.favorite_color_topic, model.favorite_color_topic, ["key"]),
    "reject_summary": (audit.reject_summary, model.reject_summary, ["table", "reason"]),
    "producer_retries": (audit.producer_retries, model.producer_retries, ["table", "partition", "offset"]),
    "json_field_profile": (profile.json_field_profile, model.json_field_profile, ["table", "field", "type"]),
    "custom_table_function": (custom.custom_table_function, model.custom_table_function, ["partition", "offset", "pos"]),
    "bank_balance_compacted_topic": (bank.bank_balance_compacted_topic, model.bank_balance_topic, ["key"]),
    "page_count_reconciliation": (pages.page_count_reconciliation, model.page_count_reconciliation, ["page"]),
    "page_views_tumbling_topic": (pages.page_views_tumbling_topic, model.page_views_tumbling_topic, ["key"]),
}
# the same, for scans in time order
BY_TIME = {
    "page_views_with_count": (pages.page_views_with_count, model.page_views_with_count, ["partition", "offset"]),
    "page_view_sessions": (pages.page_view_sessions, model.page_view_sessions, ["user_id", "session_start"]),
    "user_color_history": (colors.user_color_history, model.user_color_history, ["user", "valid_from"]),
}


def plain_rows(df):
    """Collect with timestamps as epoch microseconds and dates as epoch days."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [r.asDict() for r in df.select(*cols).collect()]


def same_value(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (bytes, bytearray)) and isinstance(b, (bytes, bytearray)):
        return bytes(a) == bytes(b)
    return a == b


def assert_same(got, want, keys):
    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(bytes(r[c]) if isinstance(r[c], (bytes, bytearray)) else r[c] for c in keys)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out
    g, w = keyed(got), keyed(want)
    missing, extra = set(w) - set(g), set(g) - set(w)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = []
    for k, wr in w.items():
        for col, wv in wr.items():
            if not same_value(g[k][col], wv):
                bad.append((k, col, g[k][col], wv))
    assert not bad, f"{len(bad)} differences, first: {bad[:5]}"


@pytest.mark.parametrize("name", sorted(EXACT))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_query_matches_model(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    query, brute_force, keys = EXACT[name]
    df = query(spark, data_dir)
    got = plain_rows(df)
    want = brute_force(data_dir)
    assert set(got[0]) == set(want[0]) if got and want else True
    assert_same(got, want, keys)


@pytest.mark.parametrize("name", sorted(BY_TIME))
@pytest.mark.parametrize("folder, chunk", [("sf_small", None), ("odd_dir", None), ("odd_dir", 100)])
def test_query_by_time_matches_model(spark, request, monkeypatch, name, folder, chunk):
    data_dir = request.getfixturevalue(folder)
    if chunk:  # each user and page spans many chunks
        monkeypatch.setattr(aggregates, "CHUNK_OFFSETS", chunk)
    query, brute_force, keys = BY_TIME[name]
    assert_same(plain_rows(query(spark, data_dir)), brute_force(data_dir), keys)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_approx_distinct_words(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    row = words.approx_distinct_words(spark, data_dir).first()
    exact = model.word_count(data_dir)
    assert row.total_tokens == sum(r["count"] for r in exact)
    assert abs(row.distinct_words - len(exact)) <= 0.02 * len(exact)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_approx_page_visitors(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.page: r for r in pages.approx_page_visitors(spark, data_dir).collect()}
    want = {r["page"]: r for r in model.page_visitors_exact(data_dir)}
    assert set(got) == set(want)
    for page, w in want.items():
        assert got[page].views == w["views"]
        assert abs(got[page].visitors - w["visitors"]) <= 0.05 * w["visitors"]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_transaction_amount_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    row = transactions.transaction_amount_quantiles(spark, data_dir).first()
    amounts = model.transaction_amounts(data_dir)
    n = len(amounts)
    assert row.n == n
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [i + 1 for i, a in enumerate(amounts) if a == got]
        assert ranks, f"p{q} = {got} is not an amount"
        assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (q, got)


@pytest.mark.parametrize("table", ["text_lines", "page_views", "count_updates"])
def test_drop_copies(spark, odd_dir, table):
    from keyfold.sources.topics import drop_copies, read_topic, topic_path
    records = read_topic(spark, topic_path(odd_dir, table))
    got = plain_rows(drop_copies(records))
    assert_same(got, model.distinct(model.load(odd_dir, table)), ["partition", "offset"])
