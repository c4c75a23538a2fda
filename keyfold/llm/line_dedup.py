"""Line deduplication by pairwise alignment.

Lines are compared by hash. Documents overlap where they share a run of lines with
enough words; the shortest such runs from each line on, and up to each line, are
looked up, and each points from a document to the first one that has it, so a run in
n documents makes n - 1 pairs, never all pairs. Pairs that share rare runs are aligned
with patience diff: lines that occur once in both anchor the alignment, blocks grow
from the anchors, and the gaps between blocks are aligned again. An alignment uses each
line once and in order, so the lines it leaves are then looked up in the whole earlier
document. Blocks long enough are deleted from the later document, however often either
one has them. A run that very many documents share is such a block itself and goes
without an alignment of each.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.words import INVERSE, IS_SPACE, MULTIPLIER, U64, line_spans, lists, mix, powers, slices
from keyfold.session import run_dir

#: A common block with fewer words stays: short lines repeat by chance.
BLOCK_WORDS = 8
#: Runs that occur more often are deleted outright.
RARE = 64
TABLE = "doc_id long, lines array<long>, words array<int>, runs array<long>, starts array<int>, sizes array<int>"


def shortest_runs(words: np.ndarray, doc: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the shortest runs of lines with ``least_words`` that begin or end at a filled line.

    ``words`` has all documents' lines; those of document i are ``doc[i]:doc[i + 1]``. Any
    block with enough words consists of such runs: each of its lines lies in one.
    """
    upto, filled = np.append(0, np.cumsum(words)), np.flatnonzero(words)
    owner = np.searchsorted(doc, filled, "right") - 1
    ends = np.searchsorted(upto, upto[filled] + least_words)
    starts = np.searchsorted(upto, upto[filled + 1] - least_words, "right") - 1
    forth, back = ends <= doc[owner + 1], starts >= doc[owner]
    both = np.unique(np.concatenate([filled[forth] * len(upto) + ends[forth], starts[back] * len(upto) + filled[back] + 1]))
    return both // len(upto), both % len(upto)


def line_table(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """Each document's line hashes, words per line, and shortest runs of enough words."""
    for batch in slices(batches):
        lines = line_spans(batch.column("text"))
        space = IS_SPACE[lines.data]
        begins = np.concatenate([[0], np.cumsum(~space & np.concatenate([[True], space[:-1]]))])
        # a word begins after a space, or where its line does
        words = begins[lines.end] - begins[lines.start]
        filled = np.flatnonzero(lines.end > lines.start)
        at = lines.start[filled]
        words[filled] += ~space[at] & (at > 0) & ~space[np.maximum(at - 1, 0)]
        h = lines.hashes()
        start, end = shortest_runs(words, lines.doc, least_words)
        sums = np.append(U64(0), np.cumsum(h * powers(MULTIPLIER, len(h)), dtype=U64))
        runs = mix((sums[end] - sums[start]) * powers(INVERSE, len(h))[start])
        at = np.searchsorted(start, lines.doc)
        place = start - np.repeat(lines.doc[:-1], np.diff(at))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), lists(h.view(np.int64), lines.doc), lists(words.astype(np.int32), lines.doc),
             lists(runs.view(np.int64), at), lists(place.astype(np.int32), at), lists((end - start).astype(np.int32), at)],
            names=["doc_id", "lines", "words", "runs", "starts", "sizes"])


def anchored_blocks(a: list, b: list) -> list[tuple[int, int, int]]:
    """Common blocks ``(start in a, start in b, length)`` around unique elements, in order.

    Elements that occur once in both anchor the alignment, along their longest
    increasing run; each anchor's block grows both ways over equal elements.
    """
    once_a, once_b = Counter(a), Counter(b)
    where = {x: j for j, x in enumerate(b) if once_b[x] == 1}
    anchors = [(i, where[x]) for i, x in enumerate(a) if once_a[x] == 1 and x in where]
    tops: list[int] = []
    at: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(anchors):
        pile = bisect_left(tops, j)
        tops[pile:pile + 1] = [j]
        at[pile:pile + 1] = [k]
        back.append(at[pile - 1] if pile else -1)
    chain, k = [], at[-1] if at else -1
    while k >= 0:
        chain.append(anchors[k])
        k = back[k]
    blocks, done_a, done_b = [], 0, 0
    chain.reverse()
    for i, j in chain:
        if i < done_a:
            continue
        s, t = i, j
        while s > done_a and t > done_b and a[s - 1] == b[t - 1]:
            s, t = s - 1, t - 1
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        blocks.append((s, t, i - s))
        done_a, done_b = i, j
    return blocks


def patience_blocks(a: list, b: list) -> list[tuple[int, int, int]]:
    """Common blocks ``(start in a, start in b, length)`` of two sequences, in order.

    What lies between two blocks is aligned again, as more elements are unique there.
    """
    blocks, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, a_end, j, b_end = gaps.pop()
        found = [(i + s, j + t, n) for s, t, n in anchored_blocks(a[i:a_end], b[j:b_end])]
        blocks += found
        for s, t, n in [*found, (a_end, b_end, 0)] if found else []:
            if i < s and j < t:
                gaps.append((i, s, j, t))
            i, j = s + n, t + n
    return sorted(blocks)


def longest_runs(a: list, b: list) -> list[int]:
    """For each place in ``a``: the length of the longest run ending there that ``b`` has anywhere.

    Walks the suffix automaton of ``b``, so the cost follows the lengths however
    often elements repeat.
    """
    after, link, length, last = [{}], [-1], [0], 0
    for x in b:
        new, p = len(after), last
        after.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and x not in after[p]:
            after[p][x] = new
            p = link[p]
        if p >= 0:
            q = after[p][x]
            if length[q] > length[p] + 1:
                copy = len(after)
                after.append(dict(after[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = copy
                while p >= 0 and after[p].get(x) == q:
                    after[p][x] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    runs, state, n = [], 0, 0
    for x in a:
        while state and x not in after[state]:
            state = link[state]
            n = length[state]
        if x in after[state]:
            state, n = after[state][x], n + 1
        runs.append(n)
    return runs


def common_lines(a: list, b: list, words: list[int], least_words: int) -> list[int]:
    """Places in ``a`` inside blocks of enough words that ``b`` has too."""
    cut = {k for i, _, n in patience_blocks(a, b) if sum(words[i:i + n]) >= least_words for k in range(i, i + n)}
    known = set(b)
    if any(words[k] and k not in cut and x in known for k, x in enumerate(a)):
        upto = [0, *accumulate(words)]
        start = len(a)
        for k, n in reversed([*enumerate(longest_runs(a, b))]):
            if upto[k + 1] - upto[k + 1 - n] >= least_words:
                cut.update(range(k + 1 - n, min(k + 1, start)))
                start = min(start, k + 1 - n)
    return sorted(cut)


def aligned(least_words: int):
    """For each pair: the later document's lines in common blocks of enough words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, a, b, words in zip(*(batch.column(c).to_pylist() for c in ("later", "lines", "other", "words"))):
                cut = common_lines(a, b, words, least_words)
                if cut:
                    ids.append(doc)
                    found.append(cut)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.int32()))],
                                             names=["doc_id", "cut"])
    return run


def repeated_lines(spark: SparkSession, docs: DataFrame, least_words: int = BLOCK_WORDS) -> DataFrame:
    """Line numbers to delete, from 0: ``doc_id, cut`` for documents that have any."""
    folder = run_dir(spark, "lines")
    docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text").filter(
        "doc_id is not null").mapInArrow(lambda batches: line_table(batches, least_words), TABLE).write.parquet(
        f"{folder}/lines")
    table = spark.read.schema(TABLE).parquet(f"{folder}/lines")
    each = table.select("doc_id", F.inline(F.arrays_zip("runs", "starts", "sizes")))
    first = each.groupBy("runs").agg(F.min("doc_id").alias("earlier"), F.count("*").alias("n")).filter("n > 1")
    each.join(first, "runs").filter("doc_id > earlier").select("doc_id", "earlier", "starts", "sizes", "n").write.parquet(
        f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    frequent = shared.filter(F.col("n") > RARE).selectExpr("doc_id", "sequence(starts, starts + sizes - 1) as cut")
    pairs = shared.filter(F.col("n") <= RARE).select(F.col("doc_id").alias("later"), "earlier").distinct()
    # side by side in Python tasks, in small batches: sequences are line hashes, not text
    rare = pairs.join(table.selectExpr("doc_id as earlier", "lines as other"), "earlier").join(
        table.selectExpr("doc_id as later", "lines", "words"), "later").mapInArrow(
        aligned(least_words), "doc_id long, cut array<int>")
    return rare.union(frequent).groupBy("doc_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("cut")))).alias("cut"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, least_words: int = BLOCK_WORDS) -> DataFrame:
    """Delete from each document the line blocks that an earlier document has.

    "Earlier" is the smaller ``doc_id``. All columns and rows of ``docs`` stay;
    ``text`` loses the deleted lines (null stays null; a document made of
    repeated lines alone becomes empty), and ``n_lines_removed`` (long) is new.
    Rows without an id are left as they are; rows that repeat an id count as one
    document's. A column named ``n_lines_removed`` is replaced.
    """
    cut = repeated_lines(spark, docs, least_words).selectExpr("doc_id as __doc", "cut as __cut")
    return docs.join(cut, F.col("doc_id") == F.col("__doc"), "left").withColumn(
        "text", F.when(F.col("__cut").isNull(), F.col("text")).otherwise(without_lines("text", "__cut"))).withColumn(
        "n_lines_removed", F.coalesce(F.size("__cut"), F.lit(0)).cast("long")).drop("__doc", "__cut")


def without_lines(text: str, cut: str) -> Column:
    """Column ``text`` without the lines whose numbers, in order, are in ``cut``.

    Keeps the stretches between deleted lines, so the cost follows the text's
    length however many lines go.
    """
    return F.expr(rf"""transform(array(split({text}, '\n')), l -> array_join(flatten(zip_with(
        array_prepend({cut}, -1), array_append({cut}, size(l)), (a, b) -> slice(l, a + 2, b - a - 1))), '\n'))[0]""")
