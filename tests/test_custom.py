"""User-function operators: maps, flat maps and seeded folds (batch and
stream), checked against brute force."""

from __future__ import annotations

import os
import re
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from keyfold.operators.fold import fold_by_key, fold_by_key_stream
from keyfold.operators.transforms import flat_map_rows, flat_map_values, map_values, select_key, table_function
from keyfold.plans import custom
from keyfold.session import python_workers
from keyfold.sources.topics import read_topic_stream
from test_queries_vs_model import assert_same, plain_rows


def test_custom_fold_equals_changelogs(spark, odd_dir):
    rows = plain_rows(custom.custom_fold(spark, odd_dir))
    bank = [dict(key=r["account"], partition=r["partition"], offset=r["offset"], count=r["count"],
                 total=float(r["balance"]), time=r["time"]) for r in model.bank_balance_changelog(odd_dir)]
    got_bank = [{k: r[k] for k in ("key", "partition", "offset", "count", "total", "time")}
                for r in rows if r["topic"] == "bank_transactions"]
    assert_same(got_bank, bank, ["partition", "offset"])
    trx = [dict(key=r["trx_key"], partition=r["partition"], offset=r["offset"], count=r["count"],
                total=r["sum"], high=r["max"], low=r["min"], time=r["time"])
           for r in model.transaction_stats_changelog(odd_dir)]
    got_trx = [{k: r[k] for k in ("key", "partition", "offset", "count", "total", "high", "low", "time")}
               for r in rows if r["topic"] == "trx_events"]
    assert_same(got_trx, trx, ["partition", "offset"])


def test_fold_final_on_hand_built_rows(spark):
    python_workers(spark)
    rows = [("a", 2, 5), ("a", 1, 3), ("b", 1, 7), ("a", 3, -1), ("c", 9, 0)]
    df = spark.createDataFrame(rows, "k string, offset long, x long")
    # The fold keeps the digits in record order, so any reordering shows.
    out = fold_by_key(df, "k", ["offset"], {"digits": ""},
                      lambda acc, r: {"digits": acc["digits"] + str(r["x"])}, "digits string")
    assert {r.k: r.digits for r in out.collect()} == {"a": "35-1", "b": "7", "c": "0"}
    each = fold_by_key(df, "k", ["offset"], {"n": 0}, lambda acc, r: {"n": acc["n"] + 1}, "n bigint",
                       emit="each")
    assert sorted((r.k, r.offset, r.n) for r in each.collect()) == \
        [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 1, 1), ("c", 9, 1)]


def test_fold_stream_keeps_state_across_batches(spark, odd_dir):
    python_workers(spark)
    src = tempfile.mkdtemp(prefix="keyfold-src-")
    t = pq.read_table(os.path.join(odd_dir, "trx_events.parquet"))
    t = t.sort_by([("offset", "ascending"), ("partition", "ascending")])
    half = t.num_rows // 2
    for i, piece in enumerate([t.slice(0, half), t.slice(half)]):
        pq.write_table(piece, os.path.join(src, f"part-{i}.parquet"))
    records = read_topic_stream(spark, src, max_files_per_trigger=1).dropDuplicates(["partition", "offset"])
    counted = fold_by_key_stream(records.select(F.col("key").cast("string").alias("k"), "offset", "partition"),
                                 "k", ["offset", "partition"], {"n": 0},
                                 lambda acc, r: {"n": acc["n"] + 1}, "n bigint", emit="each")
    out = tempfile.mkdtemp(prefix="keyfold-out-")
    q = (counted.writeStream.format("parquet").option("path", f"{out}/t")
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = spark.read.parquet(f"{out}/t").groupBy("k").agg(F.max("n").alias("n"), F.count("*").alias("rows"))
    want = {}
    for r in model.distinct(model.load(odd_dir, "trx_events")):
        k = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        want[k] = want.get(k, 0) + 1
    got = {r.k: (r.n, r.rows) for r in got.collect()}
    assert got == {k: (n, n) for k, n in want.items()}


def test_custom_flat_map_against_python_split(spark, odd_dir):
    got = plain_rows(custom.custom_flat_map(spark, odd_dir))
    want = []
    for r in model.distinct(model.load(odd_dir, "text_lines")):
        if r["value"] is None:
            continue
        pieces = [p for p in re.split(r"[ \t\n\x0b\f\r]+", model.text(r["value"])) if p != ""]
        for i, p in enumerate(pieces):
            want.append({"partition": r["partition"], "offset": r["offset"], "key": model.text(r["key"]),
                         "pos": i, "value": p})
    assert_same(got, want, ["partition", "offset", "pos"])


def test_custom_map_votes_rekeyed(spark, sf_small):
    rows = [r for r in plain_rows(custom.custom_map(spark, sf_small)) if r["topic"] == "color_votes"]
    want = []
    for r in model.distinct(model.load(sf_small, "color_votes")):
        v = model.text(r["value"])
        if v is not None and "," in v:
            f = v.split(",")
            want.append({"topic": "color_votes", "partition": r["partition"], "offset": r["offset"],
                         "key": f[0], "value": f[1]})
    assert_same(rows, want, ["partition", "offset"])


def test_operators_take_pandas_udfs(spark):
    python_workers(spark)

    @F.pandas_udf("string")
    def shout(s: pd.Series) -> pd.Series:
        return s.str.upper() + "!"

    @F.pandas_udf("array<string>")
    def letters(s: pd.Series) -> pd.Series:
        return s.map(lambda x: list(x))

    # Made-up records for the test.
    df = spark.createDataFrame([("k1", "ab"), ("k2", "")], "key string, value string")
    mapped = map_values(df, lambda k, v: shout(v)).collect()
    assert sorted((r.key, r.value) for r in mapped) == [("k1", "AB!"), ("k2", "!")]
    rekeyed = select_key(df, lambda k, v: F.concat(v, F.lit("#"))).collect()
    assert sorted(r.key for r in rekeyed) == ["#", "ab#"]
    flat = flat_map_values(df, lambda k, v: letters(v), position="i").collect()
    assert sorted((r.key, r.i, r.value) for r in flat) == [("k1", 0, "a"), ("k1", 1, "b")]


@pytest.mark.parametrize("emit", ["each", "final"])
def test_fold_rejects_unknown_emit(spark, emit):
    df = spark.createDataFrame([("a", 1)], "k string, offset long")
    fold_by_key(df, "k", ["offset"], {"n": 0}, lambda a, r: a, "n bigint", emit=emit)
    with pytest.raises(ValueError):
        fold_by_key(df, "k", ["offset"], {"n": 0}, lambda a, r: a, "n bigint", emit="sometimes")


@pytest.mark.parametrize("emit", ["each", "final"])
@pytest.mark.parametrize("width", [1, 3, 1000])
def test_chunked_fold_equals_sequential(spark, emit, width):
    python_workers(spark)
    rows = [("h", i, (i * 7) % 11 - 5) for i in range(30)] + [("c", 4, 2), ("c", 40, -3)]
    df = spark.createDataFrame(rows, "k string, offset long, x long")
    seed = {"n": 0, "s": 0, "hi": -100}

    def step(acc, r):
        return {"n": acc["n"] + 1, "s": acc["s"] + r["x"], "hi": max(acc["hi"], r["x"])}

    def combine(a, b):
        return {"n": a["n"] + b["n"], "s": a["s"] + b["s"], "hi": max(a["hi"], b["hi"])}

    schema = "n bigint, s bigint, hi bigint"
    plain = fold_by_key(df, "k", ["offset"], seed, step, schema, emit=emit).collect()
    chunked = fold_by_key(df, "k", ["offset"], seed, step, schema, emit=emit, combine=combine,
                          chunk_offsets=width).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, chunked))


def test_table_function_yields_rows_and_works_in_sql(spark):
    spell = table_function(lambda word, times: ((i, c) for i in range(times or 0) for c in word), "i int, c string")
    df = spark.createDataFrame([("ab", 2), ("x", 0), ("yz", None), ("", 3)], "w string, n int")
    assert sorted((r.w, r.i, r.c) for r in flat_map_rows(df, spell, "w", "n").collect()) == \
        [("ab", 0, "a"), ("ab", 0, "b"), ("ab", 1, "a"), ("ab", 1, "b")]
    kept = flat_map_rows(df, spell, "w", "n", keep_empty=True).where("i is null").collect()
    assert sorted(r.w for r in kept) == ["", "x", "yz"]
    spark.udtf.register("spell", spell)
    df.createOrReplaceTempView("spelled")
    assert spark.sql("select count(*) n from spelled, lateral spell(w, n)").first().n == 4
    many = table_function(lambda n: ((i,) for i in range(n)), "i int")
    assert flat_map_rows(spark.range(1).selectExpr("300000 n"), many, "n").count() == 300000
