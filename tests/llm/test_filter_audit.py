"""The filter audit against a plain run of all 120 orders over small made-up rows."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict

from keyfold.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, mask int, part string, n long"
LABELS = "doc_id long, quality int, toxic int, lang string"


def failures(rows, labels):
    """Each row's failed filters, whether it is good and whether it is toxic, by part."""
    first, parts = {}, defaultdict(list)
    for doc_id, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": first[text] < doc_id}
        good, toxic = labels.get(doc_id, (0, 0))
        parts[lang or ""].append(("".join(k for k, v in fails.items() if v), good == 1, toxic == 1))
    return parts


def every_order(parts):
    out = set()
    for part, rows in parts.items():
        steps, shapley = {}, Counter()
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone, left = [r for r in left if letter in r[0]], [r for r in left if letter not in r[0]]
                shapley[letter] += len(gone)
                steps["".join(order), step] = (
                    len(left), len(gone), sum(letter in r[0] for r in rows) - len(gone), sum(r[0] == letter for r in rows),
                    sum(r[1] for r in gone), sum(r[2] for r in gone))
        out |= {(part, order, step, *v, shapley[order[step - 1]]) for (order, step), v in steps.items()}
    return out


def test_all_orders_match_plain_runs(spark):
    varied = " ".join(f"w{k}" for k in range(250))
    texts = [varied, varied, "same " * 300, "", None, " \t\x0b\r\n ", "SHOUT", "a|b", varied + " #", varied.upper(), "é" * 9,
             "same " * 300, varied, "word joined " * 120, varied + " x" * 400]
    rows = [(k, t, ("en", None, "", "fr")[k % 4], 1, "x", 2) for k, t in enumerate(texts)]
    labels = {k: (k % 2, int(k % 3 == 0)) for k in range(10)} | {10: (None, None)}
    got = filter_audit.audit_filters(
        spark, spark.createDataFrame(rows, DOCS), spark.createDataFrame([(k, *v, "x") for k, v in labels.items()], LABELS))
    found = [tuple(r) for r in got.collect()]
    assert len(found) == 3 * 600 and set(found) == every_order(failures(rows, labels))


def test_no_rows_and_repeated_rows(spark):
    none = spark.createDataFrame([], LABELS)
    assert filter_audit.audit_filters(spark, spark.createDataFrame([], DOCS), none).count() == 0
    twice = spark.createDataFrame([(1, "a b", "en", 0, "", 0)] * 2, DOCS)
    got = filter_audit.audit_filters(spark, twice, none).filter("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed, r.redundant, r.unique_fails) for r in got] == [(1, 1, 0, 0)]


def test_intervals_cover_each_order_once():
    for mask in range(1, 32):
        ranks = sorted(r for _, start, end in filter_audit.removal_intervals(mask) for r in range(start, end))
        assert ranks == list(range(120))
    assert not list(filter_audit.removal_intervals(0))
