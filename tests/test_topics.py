"""Published topics read back as tables, and the decoding rules of payloads."""

import datetime
import json

from keyfold.plans import bank, colors, pages, transactions, words
from keyfold.sources.sinks import publish_topic
from keyfold.sources.topics import ENVELOPE, read_topic
from keyfold.streaming import jobs

DAY = datetime.datetime(2026, 3, 1)


def rows(df):
    return sorted(map(tuple, df.collect()))


def topic(spark, payloads):
    """Made-up records under one key."""
    return spark.createDataFrame([(b"k", p.encode(), 0, i, DAY) for i, p in enumerate(payloads)], ENVELOPE)


def test_published_colors_keep_log_order(spark, tmp_path, sf_small):
    colors.run_favorite_color(spark, f"{sf_small}/color_votes.parquet", str(tmp_path / "out"))
    published = read_topic(spark, str(tmp_path / "out/user_colors"))
    assert rows(colors.count_table_colors(published)) == rows(colors.favorite_color(spark, sf_small))


def test_published_page_counts_keep_log_order(spark, tmp_path, sf_small):
    views = pages.qualifying(pages.decode_views(read_topic(spark, f"{sf_small}/page_views.parquet")))
    publish_topic(pages.count_update_records(pages.page_changelog(views, chunk_offsets=100)), str(tmp_path / "out"))
    read = pages.latest_counts(pages.decode_count_updates(read_topic(spark, str(tmp_path / "out"))))
    assert rows(read) == rows(pages.count_pages(views))


def test_streamed_page_counts_feed_the_table_job(spark, tmp_path, sf_small):
    counts, table = str(tmp_path / "counts"), str(tmp_path / "table")
    source = tmp_path / "source"
    views = read_topic(spark, f"{sf_small}/page_views.parquet")
    for part in ("partition % 2 = 0", "partition % 2 = 1"):
        # the second part arrives after a restart of both jobs
        views.where(part).write.mode("append").parquet(str(source))
        jobs.await_all(jobs.start_page_view_counts(spark, str(source), counts))
        jobs.await_all(jobs.start_page_count_table(spark, f"{counts}/count_topic", table))
    assert rows(jobs.read_page_count_table(spark, table)) == rows(pages.page_view_counts(spark, sf_small))


def test_a_payload_is_one_object(spark):
    good = '{"amount": 3, "time": "2026-03-01T10:00:00Z"}'
    payloads = [good, f" {good}\n", good.replace("3", '1, "amount": 3', 1), good + " x", good + good, good + "] x",
                good + ", 1] x", f"[{good}]", "{", ""]
    found = bank.decode_bank(topic(spark, payloads)).orderBy("offset").select("amount", "reason").collect()
    assert [tuple(r) for r in found] == [(3, None)] * 3 + [(None, "bad_json")] * 7


def test_sums_beyond_doubles_are_json_text(spark):
    big = '{"amount": 1e308, "time": "2026-03-01T10:00:00Z"}'
    stats = transactions.statistics(transactions.decode_trx(topic(spark, [big, big])))
    published = transactions.statistics_records(stats)
    value = json.loads(bytes(published.first()["value"]))
    assert value["sum"] == value["avg"] == "Infinity" and value["max"] == 1e308
    placed = published.selectExpr("key", "value", "0 as partition", "7L as offset")
    read = transactions.read_statistics_records(placed).drop("partition", "offset")
    assert rows(read) == rows(stats)


def test_words_do_not_follow_the_jvm_locale(spark):
    text = "ÌNN I\u0307 TITLE \u0130x \u212Aey JÍ Į\u0301"
    locale = spark.sparkContext._jvm.java.util.Locale
    usual, found = locale.getDefault(), {}
    for name in ("en", "lt", "tr"):
        locale.setDefault(locale.forLanguageTag(name))
        try:
            found[name] = rows(words.count_words(topic(spark, [text])))
        finally:
            locale.setDefault(usual)
    assert found["en"] == found["lt"] == found["tr"]
    assert [w for w, _ in found["en"]] == ["", "i", "j", "key", "nn", "title", "x"]


def test_repeated_fields_count_in_running_values_too(spark):
    # the changelog reads its records twice; both times the last amount counts
    repeated = '{"amount": 1, "amount": %d, "time": "2026-03-01T10:00:00Z"}'
    decoded = bank.decode_bank(topic(spark, [repeated % n for n in (3, 4, 5)]))
    assert [r.balance for r in bank.balance_changelog(decoded, chunk_offsets=1).orderBy("offset").collect()] == [3, 7, 12]


def test_quantiles_of_no_records(spark):
    found = transactions.amount_quantiles(transactions.decode_trx(topic(spark, ["{"])))
    assert rows(found) == [(None, None, None, 0)]
