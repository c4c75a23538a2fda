"""Physical-plan properties the jobs rely on at scale: filters and column
pruning reach the parquet scan, aggregates combine map-side, the top-k is
limited per task, and no Python runs in the batch plans of the applications."""

from __future__ import annotations

import pytest

from keyfold.operators import fold
from keyfold.plans import audit, bank, colors, custom, pages, transactions, words


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_filter_reaches_the_scan(spark, sf_small):
    plan = plan_text(bank.bank_balance_as_of(spark, sf_small))
    assert "PushedFilters: [IsNotNull(timestamp), LessThanOrEqual(timestamp" in plan


def test_word_count_reads_text_without_shuffling_it(spark, sf_small):
    # Lines with a single copy leave the scan through a broadcast anti-join
    # on the few redelivered ids; only the repeated lines are shuffled.
    plan = plan_text(words.word_count(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan and "LeftSemi" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize("query", [bank.bank_balance, transactions.transaction_stats, pages.page_view_counts,
                                   colors.favorite_color])
def test_aggregates_combine_map_side(spark, sf_small, query):
    plan = plan_text(query(spark, sf_small))
    assert "partial_" in plan


def test_decoders_prune_columns(spark, sf_small):
    plan = plan_text(pages.page_view_counts(spark, sf_small))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan


def test_key_skew_limits_per_task(spark, sf_small):
    plan = plan_text(audit.key_skew_report(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("query", [bank.bank_balance_changelog, transactions.transaction_stats_changelog,
                                   colors.favorite_color_changelog, pages.page_count_changelog,
                                   words.top_words, audit.topic_partition_summary])
def test_batch_plans_stay_in_the_jvm(spark, sf_small, query):
    plan = plan_text(query(spark, sf_small))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_running_scan_shuffles_records_twice(spark, sf_small):
    # once to drop redelivered copies, once for the scan; the chunks' totals reuse the first
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name in settings:
            spark.conf.set(name, "-1")
        df = bank.bank_balance_changelog(spark, sf_small)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    lines = [line for line in plan.splitlines() if "Exchange" in line]
    by_record = [line for line in lines if "hashpartitioning(partition#" in line and "Reused" not in line]
    scans = plan.split("SortMergeJoin")[1].split("hashpartitioning(_r_key")[0]
    assert len(by_record) == 1 and sum("ReusedExchange" in line for line in lines) == 1
    assert scans.count("Exchange hashpartitioning(_key#") == 1


def test_custom_fold_folds_each_topic_once(spark, sf_small, monkeypatch):
    written = []
    run_dir = fold.run_dir
    monkeypatch.setattr(fold, "run_dir", lambda *a: written.append(run_dir(*a)) or written[-1])
    plan = plan_text(custom.custom_fold(spark, sf_small))
    # what is left reads the folded chunks; no record is decoded or folded again
    assert len(written) == 2 and "trx_events.parquet" not in plan and "bank_transactions.parquet" not in plan
