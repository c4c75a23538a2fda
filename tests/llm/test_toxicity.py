"""Toxicity scores on made-up texts: accuracy on held-out and misspelt words, and odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from keyfold.llm import toxicity

INSULTS = ["blockhead", "numbskull", "dimwitted", "scoundrel"]
SCHEMA = "doc_id long, text string, label string, score double, source string"


def text(draw, n, insults):
    words = ["".join(draw.choice(["ba", "ko", "li", "ru", "te", "mo"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]
    for _ in range(max(2, n // 30) if insults else 0):
        words[draw.randrange(n)] = draw.choice(insults)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(4)
    rows = [(k, text(draw, draw.choice([30, 100, 600]), INSULTS if k % 5 == 0 else []), "x", 0.0, "") for k in range(1000)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(1000)] + [(5, 1), (7, None), (8, 3)], "doc_id long, label int")
    return toxicity.train(spark.createDataFrame(rows, SCHEMA), labels.filter("doc_id <> 8 or label = 0"))


def scores(model, texts):
    return model.scores(pa.array(texts, pa.string()))


def test_held_out_texts(model):
    draw = random.Random(9)
    toxic = scores(model, [text(draw, 100, INSULTS) for _ in range(200)])
    clean = scores(model, [text(draw, 100, []) for _ in range(200)])
    assert (toxic >= 0.5).mean() > 0.95 and (clean < 0.5).mean() > 0.99


def test_unseen_misspellings_share_vectors(model):
    draw = random.Random(10)
    misspelt = ["blockheadd", "bblockhead", "numbskul", "dimwittedd", "Scoundrell"]
    assert (scores(model, [text(draw, 60, misspelt) for _ in range(100)]) >= 0.5).mean() > 0.9


def test_odd_rows(spark, model):
    draw = random.Random(11)
    texts = [None, "", " \n\t", "one", text(draw, 40_000, []), text(draw, 40_000, INSULTS), "x" * 300_000, "İÉ 漢字 \U0001F600"]
    rows = [(k, t, "kept", 5.0, "s") for k, t in enumerate(texts + texts[3:6])]
    got = toxicity.score_documents(spark, spark.createDataFrame(rows, SCHEMA), model).orderBy("doc_id").collect()
    assert [(r.doc_id, r.label, r.source) for r in got] == [(r[0], "kept", "s") for r in rows]
    found = [r.score for r in got]
    assert found[0] == found[1] == found[2] < 0.5 and found[4] < 0.5 <= found[5]
    assert np.allclose(found[8:], found[3:6]) and np.allclose(found[:8], scores(model, texts))
    assert toxicity.score_documents(spark, spark.createDataFrame([], SCHEMA), model).count() == 0


def test_without_two_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "", 0.0, ""), (2, None, "", 0.0, "")], SCHEMA)
    for labels, share in (([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4), ([(1, 1), (9, 0)], 2 / 3)):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        assert math.isclose(scores(model, ["whatever"])[0], share)


def test_bags_are_all_grams_of_all_words():
    texts = ["Ab ab abcd", None, "naïve x", "İx"]
    bags = toxicity.text_bags(pa.array(texts))
    grams = defaultdict(Counter)
    for i, t in enumerate(texts):
        for word in {w.lower() for w in (t or "").split()}:
            padded = f" {word} "
            grams[i].update(n for n in toxicity.SIZES for _ in range(len(padded) - n + 1))
    for i in range(len(texts)):
        words = bags.words[bags.offsets[i]:bags.offsets[i + 1]]
        got = Counter({n: int(sum((word == w).sum() for w in words)) for n, (word, _) in zip(toxicity.SIZES, bags.grams)})
        assert +got == grams[i]
    assert sorted(bags.weights) == pytest.approx([1, 1, 1, 1, 2 ** toxicity.REPEAT])
