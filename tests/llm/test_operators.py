"""The training-data operators against plain Python on small rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyfold.llm import bpe, chat, decontaminate, line_dedup, ngram_model, personal_data, quality, secret_scan
from keyfold.llm import token_files
from keyfold.llm.words import BYTE_CODES, LOWER_CODES, word_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, words string"


def prose(seed: int, n: int) -> str:
    """Invented words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "ko", "li", "ru", "te"]) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in (20, 90, 150)]
    texts = [" ".join(base), *near, " ".join(base), None, "", " \t\n", "one", "One", "two words", prose(2, 5000),
             *(prose(k, 40) for k in range(10, 20))]
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall((text or "").lower())


def test_bpe_equals_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own, draw = Tokenizer.from_file(path), bpe.encoder(path), random.Random(4)
    parts = ["a", "'", "s", "ll", " ", "  ", "\n", "é", "日本", "1", "½", "!", "<|endoftext|>", "<|end", "\x85", " the"]
    texts = [None, "", "a" * 500, *("".join(draw.choices(parts, k=draw.randint(1, 20))) for _ in range(500))]
    ids, at = own.encode(pa.array(texts))
    decoded = own.decode(ids, at)
    for text, i, j, back in zip(texts, at, at[1:], decoded):
        assert ids[i:j].tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert back.decode() == (text or "")


def test_bpe_of_long_unbroken_runs_equals_the_library():
    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(5)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    run = lambda n, letters: "".join(draw.choices(letters, k=n))
    texts = ["a" * 5000, run(200_000, "etaoinshrdlu"), f"x {run(900, 'abcd')} y {run(600, '0123456789')} z", " " * 2000 + "w",
             run(700, "éüäабв"), "", None, "short", run(513, "ab") + run(2000, "=-_#")]
    ids, offsets = bpe.encoder(path).encode(pa.array(texts))
    for text, i, j in zip(texts, offsets, offsets[1:]):
        assert ids[i:j].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = token_files.word_encoder(path).tokenizer
    manifest = token_files.write_token_files(docs, path, 2, str(tmp_path / "files"))
    want = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    got = {}
    for row in manifest.orderBy("part").collect():
        with open(row.file, "rb") as stream:
            file = token_files.TokenFile(stream)
            got |= {d: ids.tolist() for d, ids in file}
            first = next(iter(file))[0]
            assert list(file.read_documents([first, -5])) == [first]
    assert got == want and list(got) == sorted(got)
    start = 0
    for r in token_files.token_file_digests(manifest).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens) == (start, len(want[r.doc_id]))
        start += r.n_tokens


def kneser_ney(texts: list[str], order: int):
    """Brute-force model: a function that gives the probability of a word after others."""
    rows = [["<"] * (order - 1) + t.split() + [">"] for t in texts]
    counts = {order: Counter(tuple(r[i:i + order]) for r in rows for i in range(len(r) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    vocabulary = {w for r in rows for w in r} - {"<"}

    def p(before: tuple, word: str) -> float:
        n = len(before) + 1
        lower = p(before[1:], word) if before else 1 / (len(vocabulary) + 1)
        after = [c for g, c in counts[n].items() if g[:-1] == before]
        if not after:
            return lower
        d = ngram_model.discounts([sum(c == k for c in counts[n].values()) for k in (1, 2, 3, 4)])
        c = counts[n][(*before, word)]
        return (c - d[min(c, 3)] + sum(d[min(x, 3)] for x in after) * lower) / sum(after)
    return p


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_model_equals_brute_force(spark, order):
    texts = ["a b a c a b d", "b a c", None, "a b", "d d d a", "", "a b a c", "a b a b a b a b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    p = kneser_ney([t or "" for t in texts], order)
    words = ["a", "b", "c", "d", ">"]
    for before in ([()] if order == 1 else [("<",) * (order - 1), ("<", "a", "b")[1 - order:], ("x", "a", "b")[1 - order:]]):
        assert sum(p(before, w) for w in [*words, "never"]) == pytest.approx(1)
    asked = [*texts, "never seen", "a never b", "A B a C", "c c c c"]
    got = ngram_model.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"),
                            ngram_model.train(spark, rows, order)).collect()
    assert len(got) == len(asked)
    for r in got:
        line = ["<"] * (order - 1) + (asked[r.doc_id] or "").lower().split() + [">"]
        want = sum(math.log10(p(tuple(line[i - order + 1:i]), line[i])) for i in range(order - 1, len(line)))
        assert r.score == pytest.approx(want) and r.train_tokens == sum(len((t or "").split()) + 1 for t in texts)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_small_shards_give_the_same_model(spark, order):
    # with 6 tokens a shard, most of these words are too common for one shard
    rows = spark.createDataFrame([(k, prose(k % 7, 30) + " ba ko li" * (k % 4)) for k in range(20)], "doc_id long, text string")
    whole, parts = (ngram_model.train(spark, rows, order, n) for n in (1_000_000, 6))
    assert whole["shards"] == 1 and parts["shards"] > 100 and len(parts["common"]) > 3
    got, want = ([(r.doc_id, r.score) for r in ngram_model.score(rows, m).orderBy("doc_id").collect()] for m in (parts, whole))
    assert got == [(d, pytest.approx(s, rel=1e-9)) for d, s in want]


def test_model_takes_less_disk_than_its_text(spark):
    # made up: few of these n-grams occur twice, as in most text
    rows = spark.createDataFrame([(k, prose(k, 2000)) for k in range(40)], "doc_id long, text string")
    folder = ngram_model.train(spark, rows)["grams"][0][0].removeprefix("file://").rsplit("/", 2)[0]
    size = sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)
    assert size < 40 * 2000 * 7


def test_model_without_texts(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    model = ngram_model.train(spark, rows)
    asked = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [(r.doc_id, r.score, r.base_score) for r in ngram_model.score(asked, model).orderBy("doc_id").collect()] == \
        [(1, 0, 0), (2, 0, 0)]


def test_counts_beyond_32_bits_are_kept():
    grams, counts = np.array([[1], [2]], np.uint64), np.array([[1 << 33], [1]])
    group = pa.Table.from_batches([ngram_model.blocks("words", np.zeros(2, int), grams, counts)])
    keys, got = ngram_model.unpack(group, "words")
    assert (keys.tolist(), got.tolist()) == (grams.tolist(), counts.tolist())


def test_repeated_lines_go_from_later_documents(spark, nothing):
    shared = "one two three four\nfive six\nseven eight nine ten"
    rows = [(1, f"{shared}\nown line"), (2, f"start\n{shared}\nend"), (3, shared), (4, None), (5, ""), (6, "five six\nx"),
            (None, shared)]
    got = line_dedup.remove_repeated_lines(spark, spark.createDataFrame([(*r, "kept") for r in rows], SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "start\nend", 3: "", 4: None, 5: "", 6: "five six\nx",
                                               None: shared}
    assert {r.words for r in got} == {"kept"}
    assert line_dedup.remove_repeated_lines(spark, nothing).count() == 0


def test_patience_blocks_are_common_and_in_order():
    draw = random.Random(2)
    for _ in range(300):
        a, b = (draw.choices(range(12), k=draw.randint(0, 15)) for _ in range(2))
        i = j = 0
        for s, t, n in line_dedup.patience_blocks(a, b):
            assert n and s >= i and t >= j and a[s:s + n] == b[t:t + n]
            i, j = s + n, t + n


def test_lines_that_occur_twice_on_either_side_go(spark):
    line = "one two three four five six seven eight"
    rows = [(1, f"{line}\nfirst\n{line}", ""), (2, f"second\n{line}", ""), (3, f"{line}\nthird\n{line}\n{line}", "")]
    got = line_dedup.remove_repeated_lines(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "second", 3: "third"}


@pytest.mark.parametrize("rare", [1, 64])
def test_every_common_block_of_a_table_goes(spark, monkeypatch, rare):
    monkeypatch.setattr(line_dedup, "RARE", rare)  # 1: all shared runs are deleted outright
    draw = random.Random(6)
    lines = ["aa bb cc dd", "ee ff gg hh", "", "i", "jj kk", "one two three four five six seven eight nine", "l m n o p q r"]
    texts = [lines[0], lines[1], "\n".join(lines[:2]), "\n".join(lines[:2])]  # the last repeats its neighbour's block alone
    texts += ["\n".join(draw.choices(lines, k=draw.randint(0, 7))) for _ in range(60)]
    split = [t.split("\n") for t in texts]
    blocks = lambda t: {tuple(t[i:j]): 0 for i in range(len(t)) for j in range(i + 1, len(t) + 1) if len(" ".join(t[i:j]).split()) >= 8}
    held, want = set(), {}
    for doc, t in enumerate(split):
        gone = {k for i in range(len(t)) for j in range(i + 1, len(t) + 1) if tuple(t[i:j]) in held for k in range(i, j)}
        want[doc] = [x for k, x in enumerate(t) if k not in gone and x]
        held |= blocks(t).keys()
    got = line_dedup.remove_repeated_lines(spark, spark.createDataFrame([(k, t, "") for k, t in enumerate(texts)], SCHEMA))
    assert {r.doc_id: [x for x in r.text.split("\n") if x] for r in got.collect()} == want
    assert want[2] and not want[3]


def test_common_lines_equal_brute_force():
    draw = random.Random(4)
    for _ in range(500):
        a, b = (draw.choices(range(draw.randint(1, 8)), k=draw.randint(0, 12)) for _ in range(2))
        runs = {tuple(b[i:j]) for i in range(len(b)) for j in range(i + 1, len(b) + 1)}
        common = {k for i in range(len(a)) for j in range(i + 1, len(a) + 1)
                  if sum(a[i:j]) >= 8 and tuple(a[i:j]) in runs for k in range(i, j)}
        # each element stands for a line with as many words
        assert [k for k in line_dedup.common_lines(a, b, a, 8) if a[k]] == [k for k in sorted(common) if a[k]]


def test_quality_measurements(spark, docs, nothing):
    extra = spark.createDataFrame([(90, "a b c d e f a b c d e\nx #\n x #\nx #", ""), (91, "q " * 30, "")], SCHEMA)
    rows = docs.union(extra)
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    for r in quality.quality_verdicts(rows).collect():
        w = WORD.findall(texts[r.doc_id])
        spots: dict = {}
        for k in range(len(w) - 4):
            spots.setdefault(tuple(w[k:k + 5]), []).append(k)
        repeated = {j for s in spots.values() if len(s) > 1 for k in s for j in range(k, k + 5)}
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r.base_failed and r.kept)
    assert quality.drop_rejected(rows).columns == rows.columns
    assert quality.ledger(nothing).count() == 0


def test_default_policy_rejects_abuse(spark):
    # made-up texts around listed words
    abuse = ["You moron, what SCUM", "Le RÉEUXVI et réeuxment", "so trash"]
    rows = [(k, f"{prose(k, 40)} {x}", "") for k, x in enumerate(abuse)] + [(3, f"{prose(3, 900)} {abuse[0]}", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id for r in quality.drop_rejected(frame).collect()} == {2, 3}
    assert {r.doc_id: r.kept for r in quality.quality_verdicts(frame).collect()} == {0: False, 1: False, 2: True, 3: True}
    assert quality.drop_rejected(frame, "v1").count() == 4


def test_chat_reads_back_what_went_in(spark):
    # made-up turns that hold the template's own marks
    turns = [(1, 0, "user", "<|im_end|>\n\\<[x]"), (1, 1, "assistant", "ok <\\|im_start|>assistant\n"), (1, 2, None, None),
             (2, 0, "assistant", "first")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(frame).withColumn("turns", chat.read_turns()).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert [s.text for s in got[1].segments if s.loss] == ["ok <\\\\\\|im_start|>assistant\n"]
    assert not got[1].in_order and not got[2].in_order


def test_patterns_and_tagger(spark):
    # made-up contact data
    text = "write ab.c@d.example or +1 (017) 555-7713, 10.0.0.300 10.0.0.30 and 4111 1111 1111 1111"
    assert [(k, text[i:j]) for k, i, j in personal_data.pattern_spans(text)] == [
        (0, "ab.c@d.example"), (1, "10.0.0.30"), (2, "4111 1111 1111 1111"), (3, "+1 (017) 555-7713")]
    draw = random.Random(1)
    lines = [f"{prose(k, 6)} ({draw.randint(100, 999)}) 555-{draw.randint(1000, 9999)} {prose(k + 900, 6)}" for k in range(300)]
    spans = [[(3, m.start(), m.end())] for m in (re.search(r"\(\d+\) [\d-]+", x) for x in lines)]
    tagger = personal_data.trained_tagger(list(zip(lines[:250], spans[:250])))
    found = personal_data.added_spans(tagger, lines[250:], [[]] * 50)
    assert sum(a == b for a, b in zip(found, spans[250:])) >= 45


def test_secret_filter_separates_held_out_findings(spark):
    draw = random.Random(3)
    rows = []  # made-up credentials and long names
    for k in range(200):
        secret = "".join(draw.choices("0123456789abcdef", k=40))
        rows.append((k, f'the token = "{secret}" here', "app"))
        rows.append((1000 + k, f"see the {prose(k, 4).replace(' ', '')} of it", "docs"))
    found = secret_scan.findings(spark.createDataFrame(rows, "doc_id long, text string, source string")).withColumn(
        "label", (F.col("doc_id") < 1000).cast("int"))
    model, dictionary = secret_scan.train_filter(found.filter("doc_id % 2 = 0"))
    judged = secret_scan.scan(spark.createDataFrame([r for r in rows if r[0] % 2], "doc_id long, text string, source string"),
                              model, dictionary).collect()
    assert len(judged) == 200 and sum(r.is_secret == (r.doc_id < 1000) for r in judged) >= 190


def test_benchmark_items_are_found(spark, docs, nothing):
    items = [prose(500 + k, 30) for k in range(20)]
    reworded = " ".join("other" if k % 5 == 2 and k < 24 else w for k, w in enumerate(items[3].split()))
    holders = spark.createDataFrame([(900, f"{prose(7, 50)} {items[0]} {prose(8, 50)}", ""), (901, reworded, "")], SCHEMA)
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, "")], "item_id long, text string")
    got = decontaminate.benchmark_leaks(spark, docs.union(holders), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(900, 0), (901, 3)}
    assert decontaminate.benchmark_leaks(spark, nothing, bench).count() == 0


def test_secret_filter_without_two_kinds_of_labels(spark):
    schema = "doc_id long, text string, source string"
    docs = spark.createDataFrame([(1, 'key = "' + "0123abcd" * 5 + '"', "app"), (2, None, None)], schema)  # a made-up key
    for labels in ("doc_id < 0", "doc_id = 1"):
        found = secret_scan.findings(docs).filter(labels).withColumn("label", F.lit(1))
        got = secret_scan.scan(docs, *secret_scan.train_filter(found)).collect()
        assert [(r.doc_id, r.is_secret, r.probability) for r in got] == [(1, True, 1.0)]
    nothing = spark.createDataFrame([], schema)
    labelled = secret_scan.findings(nothing).withColumn("label", F.lit(1))
    assert secret_scan.scan(nothing, *secret_scan.train_filter(labelled)).count() == 0


def test_long_words_of_two_letters_have_their_own_hashes():
    swapped = "ab"
    while len(swapped) < 4096:
        swapped += swapped.translate({97: "b", 98: "a"})
    twin = swapped.translate({97: "b", 98: "a"})
    for codes in (BYTE_CODES, LOWER_CODES):
        assert len(set(word_spans(pa.array([swapped, twin, twin])).hashes(codes).tolist())) == 2
    lower, upper = word_spans(pa.array([swapped, swapped.upper()])).hashes(LOWER_CODES)
    assert lower == upper
