"""The jobs against their DuckDB SQL statements of the same result."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from keyfold.plans import audit, bank, colors, pages, transactions, words
from keyfold.sources.topics import TOPICS
from test_queries_vs_model import assert_same, plain_rows

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

CASES = {
    "word_count": (words.word_count, words.WORD_COUNT_SQL, ["word"]),
    "tokenize_lines": (words.tokenized_lines, words.TOKENIZE_LINES_SQL, ["partition", "offset", "pos"]),
    "top_words": (words.top_words, words.TOP_WORDS_SQL, ["rank"]),
    "word_count_changelog": (words.word_count_changelog, words.WORD_COUNT_CHANGELOG_SQL,
                             ["partition", "offset", "pos"]),
    "favorite_color": (colors.favorite_color, colors.FAVORITE_COLOR_SQL, ["color"]),
    "favorite_color_documented": (colors.favorite_color_documented, colors.FAVORITE_COLOR_DOCUMENTED_SQL,
                                  ["color"]),
    "favorite_color_as_of": (colors.favorite_color_as_of, colors.FAVORITE_COLOR_AS_OF_SQL, ["color"]),
    "favorite_color_changelog": (colors.favorite_color_changelog, colors.FAVORITE_COLOR_CHANGELOG_SQL,
                                 ["partition", "offset", "step"]),
    "user_color_topic": (colors.user_color_topic, colors.USER_COLOR_TOPIC_SQL, ["partition", "offset"]),
    "latest_user_color": (colors.latest_user_color, colors.LATEST_USER_COLOR_SQL, ["user"]),
    "color_count_from_table": (colors.color_count_from_table, colors.COLOR_COUNT_FROM_TABLE_SQL, ["color"]),
    "bank_balance": (bank.bank_balance, bank.BANK_BALANCE_SQL, ["account"]),
    "bank_balance_as_of": (bank.bank_balance_as_of, bank.BANK_BALANCE_AS_OF_SQL, ["account"]),
    "bank_balance_int32": (bank.bank_balance_int32, bank.BANK_BALANCE_INT32_SQL, ["account"]),
    "bank_balance_changelog": (bank.bank_balance_changelog, bank.BANK_BALANCE_CHANGELOG_SQL,
                               ["partition", "offset"]),
    "bank_balance_daily": (bank.bank_balance_daily, bank.BANK_BALANCE_DAILY_SQL, ["account", "day"]),
    "bank_late_records": (bank.bank_late_records, bank.BANK_LATE_RECORDS_SQL, ["partition", "offset"]),
    "transaction_stats": (transactions.transaction_stats, transactions.TRANSACTION_STATS_SQL, ["trx_key"]),
    "transaction_stats_true_extrema": (transactions.transaction_stats_true_extrema,
                                       transactions.TRANSACTION_STATS_TRUE_EXTREMA_SQL, ["trx_key"]),
    "transaction_stats_changelog": (transactions.transaction_stats_changelog,
                                    transactions.TRANSACTION_STATS_CHANGELOG_SQL, ["partition", "offset"]),
    "transaction_stats_hourly": (transactions.transaction_stats_hourly, transactions.TRANSACTION_STATS_HOURLY_SQL,
                                 ["trx_key", "window_start"]),
    "page_view_counts": (pages.page_view_counts, pages.PAGE_VIEW_COUNTS_SQL, ["page"]),
    "page_views_by_user": (pages.page_views_by_user, pages.PAGE_VIEWS_BY_USER_SQL, ["user_id"]),
    "page_views_tumbling": (pages.page_views_tumbling, pages.PAGE_VIEWS_TUMBLING_SQL, ["page", "window_start"]),
    "page_count_changelog": (pages.page_count_changelog, pages.PAGE_COUNT_CHANGELOG_SQL, ["partition", "offset"]),
    "page_count_table": (pages.page_count_table, pages.PAGE_COUNT_TABLE_SQL, ["page"]),
    "topic_dedupe": (audit.topic_dedupe, audit.TOPIC_DEDUPE_SQL, ["table", "partition", "offset"]),
    "topic_partition_summary": (audit.topic_partition_summary, audit.TOPIC_PARTITION_SUMMARY_SQL,
                                ["table", "partition"]),
    "key_skew_report": (audit.key_skew_report, audit.KEY_SKEW_REPORT_SQL, ["table", "rank"]),
}


def duck_rows(data_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TOPICS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    cur = con.execute(f"SELECT * FROM ({sql})")
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime):
                r[k] = (v - EPOCH) // dt.timedelta(microseconds=1)
            elif isinstance(v, dt.date):
                r[k] = (v - EPOCH.date()).days
    return rows


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_query_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    query, sql, keys = CASES[name]
    assert_same(plain_rows(query(spark, data_dir)), duck_rows(data_dir, sql), keys)
