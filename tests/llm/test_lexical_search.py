"""Ranked lexical search against scores computed for every document, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from keyfold.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score long, item_id string, terms string"
QUERIES = "item_id long, text string, doc_id string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def every_score(docs, queries, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for item_id, text in queries:
        asked.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, words in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in words}
        scores = []
        for doc_id, c in held:
            m = 50 + 50 * sum(c.values()) * n_docs // max(total, 1)
            scores.append((-sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in words if c[t]), doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)] + ["été", "ÉTÉ", "İx", "naïve", "漢字"]
    text = lambda n: draw.choice([" ", "-", "\n"]).join(
        draw.choice([str.upper, str])(vocabulary[min(int(draw.paretovariate(0.6)) - 1, len(vocabulary) - 1)]) for _ in range(n))
    docs = [(k * 3, text(draw.choice([1, 5, 40, 40, 200]))) for k in range(900)]
    docs += [(5001 + k, "same words w7 w8 w9 here") for k in range(80)]  # ties
    docs += [(9000, None), (9001, ""), (9002, " .,- "), (9003, text(20_000)), (9004, "x" * 100_000)]
    queries = [(k, text(draw.choice([1, 4, 30]))) for k in range(40)]
    queries += [(50, "same words"), (51, None), (52, ""), (53, "neverseen"), (None, "w1 w2"), (54, "w3"), (54, "w4 w3"), (55, "w1 w1 W1")]
    return docs, queries


@pytest.mark.parametrize("limits", [{}, {"SHARD_POSTINGS": 700, "SHORT": 2, "AT_ONCE": 3, "BLOCK_TERMS": 60}])
def test_equals_scores_of_all_documents(spark, rows, limits, monkeypatch):
    docs, queries = rows
    if limits:  # small shards, intervals and blocks, searched in this process
        search(docs, queries, limits, monkeypatch)
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", limits["BLOCK_TERMS"])
    got = lexical_search.rank_documents(
        spark, spark.createDataFrame([(*r, 1, "x", "y") for r in docs], DOCS).repartition(5),
        spark.createDataFrame([(*r, "x") for r in queries], QUERIES), k=50)
    assert sorted((tuple(r) for r in got.collect()), key=str) == every_score(docs, queries, 50)


def search(docs, queries, limits, monkeypatch):
    """The search of several shards without Spark, under small limits."""
    import pyarrow as pa

    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    docs = [(k, t) for k, t in docs if terms(t)]
    batch = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows])],
                                                    names=["doc_id", "text"])
    index = list(lexical_search.term_counts(iter([batch(docs[:500]), batch(docs[500:])])))
    df = Counter(t for b in index for found in b.column("terms").to_pylist() for t in found)
    total = sum(sum(b.column("n_terms").to_pylist()) for b in index)

    class Row:
        def __init__(self, item_id, found):
            self.item_id, self.terms = item_id, [t for t in found if t in df]
            self.dfs = [df[t] for t in self.terms]

    asked = [q for q in queries[:40]]
    hashes = next(lexical_search.term_counts(iter([batch(asked)]))).column("terms").to_pylist()
    block = lexical_search.query_block([Row(q[0], h) for q, h in zip(asked, hashes)], len(docs))
    best = [lexical_search.Best(50) for _ in asked]
    n_shards = 0
    for columns in lexical_search.shards(iter(index)):
        shard = lexical_search.build_shard(*columns, block, len(docs), total)
        n_shards += 1
        for i, found in enumerate(best):
            lexical_search.search_shard(shard, block.terms[block.offsets[i]:block.offsets[i + 1]], found)
    got = [(q[0], r, d, s) for q, b in zip(asked, best) for r, (d, s) in enumerate(zip(b.docs.tolist(), b.scores.tolist()), 1)]
    assert n_shards > 5 and sorted(got, key=str) == every_score(docs, asked, 50)


def test_no_rows(spark, rows):
    docs, queries = (spark.createDataFrame([(*r, *more) for r in x], schema)
                     for x, more, schema in zip(rows, ((1, "", ""), ("",)), (DOCS, QUERIES)))
    assert lexical_search.rank_documents(spark, docs.limit(0), queries).count() == 0
    assert lexical_search.rank_documents(spark, docs, queries.limit(0)).count() == 0
