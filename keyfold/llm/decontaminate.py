"""Benchmark decontamination by latent semantic retrieval.

Passages of all documents and the benchmark's items become TF-IDF vectors over
the items' words, reduced by a distributed randomised SVD. Each item looks for
passages with a close direction; a longest common subsequence and a check for
the item's answer then decide. The items are the queries: they are few, come in
blocks of bounded size, and meet every passage of every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.words import LOWER_CODES, Spans, slices, word_spans

#: Items compared in one pass over the documents.
BLOCK_ITEMS = 2000
#: A passage has two neighbouring strides of words.
STRIDE = 16
DIMENSIONS = 64
#: Cosine from which a passage is compared word by word.
CLOSE = 0.5
#: Share of a query's weight that such a passage has at least.
WEIGHT = 0.3
#: Share of an item's words found in order: enough alone, and enough beside the answer.
COPIED, REWORDED = 0.8, 0.5
#: A word in a larger share of the items is no search term, unless an item has no other.
COMMON = 0.02
#: Words at an item's end that count as its answer.
ANSWER = 5
SLICE = 1 << 20
CHUNKS = 16


@dataclass
class Items:
    """A block of benchmark items as word hashes, with the words that tell them apart."""

    ids: list[int]
    words: list[np.ndarray]
    vocabulary: np.ndarray

    @staticmethod
    def of(rows: list) -> Items:
        spans = word_spans(pa.array([r.text for r in rows], pa.string()))
        h = spans.hashes(LOWER_CODES)
        words = [h[i:j] for i, j in zip(spans.doc, spans.doc[1:])]
        terms, items = np.unique(np.concatenate([np.unique(w) for w in words]), return_counts=True)
        telling = terms[items <= max(1, COMMON * len(words))]
        plain = [w for w in words if not np.isin(w, telling).any()]
        return Items([r.item_id for r in rows], words, np.unique(np.concatenate([telling, *plain])))

    def terms(self, h: np.ndarray) -> np.ndarray:
        """Each word's place in the vocabulary; its length for other words."""
        at = np.searchsorted(self.vocabulary, h)
        return np.where(self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == h, at, len(self.vocabulary))

    def own_terms(self) -> list[np.ndarray]:
        """Each item's occurrences of vocabulary words."""
        return [t[t < len(self.vocabulary)] for t in map(self.terms, self.words)]


@dataclass
class Passages:
    """The passages that have search terms.

    A document's passages begin every STRIDE words and have twice as many.
    """

    sums: np.ndarray  #: the terms' vectors, summed
    doc: np.ndarray
    first: np.ndarray  #: first word
    term: np.ndarray  #: every occurrence of a term,
    at: np.ndarray  #: and the passage that begins with its stride

    @staticmethod
    def of(words: Spans, terms: np.ndarray, vectors: np.ndarray) -> Passages:
        strides = -(-np.diff(words.doc) // STRIDE)
        doc = np.repeat(np.arange(len(strides)), strides)
        first = words.doc[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(strides) - strides, strides)) * STRIDE
        inside = np.flatnonzero(terms < len(vectors))
        term = terms[inside]
        own, start, at = np.unique(np.searchsorted(first, inside, "right") - 1, return_index=True, return_inverse=True)
        if not len(own):
            return Passages(np.zeros((0, vectors.shape[1]), vectors.dtype), own, own, term, at)
        sums = np.add.reduceat(vectors[term], start, axis=0)
        # the stride before, which may have no term itself, begins a passage that reaches into this one
        before = own[(own > 0) & (doc[own - 1] == doc[own])] - 1
        every = np.union1d(own, before)
        total = np.zeros((len(every), vectors.shape[1]), vectors.dtype)
        total[np.searchsorted(every, own)] = sums
        total[np.searchsorted(every, before)] += sums[np.searchsorted(own, before + 1)]
        return Passages(total, doc[every], first[every], term, np.searchsorted(every, own)[at])


def sketch(items: Items, test: np.ndarray):
    """Per task: passages' counts of each term, and their Gram matrix times ``test``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(items.vocabulary), test.shape[1] + 1))
        for batch in slices(batches, limit=SLICE):
            words = word_spans(batch.column("text"))
            found = Passages.of(words, items.terms(words.hashes(LOWER_CODES)), test)
            if len(found.term):
                order = np.argsort(found.term, kind="stable")
                own, start = np.unique(found.term[order], return_index=True)
                total[own, 1:] += np.add.reduceat(found.sums[found.at[order]], start, axis=0)
                total[own, 0] += np.diff(np.append(start, len(order)))
        parts = np.array_split(total, CHUNKS)
        yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array([p.tobytes() for p in parts])],
                                         names=["chunk", "sums"])
    return run


def added(group: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x) for x in group.column("sums").to_pylist()], axis=0)
    return pa.table({"chunk": group.column("chunk")[:1], "sums": [total.tobytes()]})


def latent_vectors(docs: DataFrame, items: Items) -> np.ndarray:
    """A latent vector for each term, scaled by its inverse frequency.

    One pass over all documents multiplies the passages' Gram matrix by a random
    test matrix; its range holds the leading singular vectors.
    """
    size = len(items.vocabulary)
    k = min(DIMENSIONS, size)
    test = np.random.default_rng(7).standard_normal((size, k)).astype(np.float32)
    rows = docs.mapInArrow(sketch(items, test), "chunk int, sums binary").groupBy("chunk").applyInArrow(
        added, "chunk int, sums binary").collect()  # the vocabulary's size, whatever the documents'
    total = np.concatenate([np.frombuffer(r.sums).reshape(-1, k + 1) for r in sorted(rows, key=lambda r: r.chunk)]
                           ) if rows else np.zeros((size, k + 1))
    weight = np.log1p((total[:, 0].sum() + 1) / (total[:, 0] + 1))
    # the items' own span comes first: what they ask for must survive the reduction
    asked = np.zeros((len(items.words), size))
    for i, terms in enumerate(items.own_terms()):
        np.add.at(asked[i], terms, 1)
    gram = weight[:, None] * total[:, 1:] / (total[:, 0].sum() + 1) + (asked * weight).T @ ((asked * weight) @ test)
    basis, _ = np.linalg.qr(gram)
    return (basis * weight[:, None]).astype(np.float32)


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a row of bits at a time."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        hit = row & where.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def has_run(a: list[int], b: list[int]) -> bool:
    """Whether ``a`` occurs in ``b`` without gaps."""
    return any(b[i:i + len(a)] == a for i, x in enumerate(b) if x == a[0])


def search(items: Items, vectors: np.ndarray):
    """Compare all passages with all items of the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a long item asks in parts as long as a passage
        parts = [(i, vectors[t[t < len(vectors)]].sum(axis=0)) for i, w in enumerate(items.words)
                 for k in range(0, len(w), 2 * STRIDE) for t in [items.terms(w[k:k + 2 * STRIDE])] if (t < len(vectors)).any()]
        asked_by, queries = np.array([i for i, _ in parts]), np.stack([q for _, q in parts])
        weights = np.linalg.norm(queries, axis=1)
        queries = (queries / weights[:, None]).T
        lists = [w.tolist() for w in items.words]
        counts = [Counter(w) for w in lists]
        for batch in slices(batches, limit=SLICE):
            words = word_spans(batch.column("text"))
            h = words.hashes(LOWER_CODES)
            found = Passages.of(words, items.terms(h), vectors)
            best: dict[tuple[int, int], tuple] = {}
            norms = np.linalg.norm(found.sums, axis=1)
            heavy = np.flatnonzero(norms >= WEIGHT * weights.min())
            close = (found.sums[heavy] / norms[heavy, None]) @ queries
            p, q = np.nonzero(close >= CLOSE)
            enough = close[p, q] * norms[heavy[p]] >= WEIGHT * weights[q]
            cosines = close[p, q][enough]
            for p, i, cosine in zip(heavy[p[enough]].tolist(), asked_by[q[enough]].tolist(), cosines.tolist()):
                item, reach = lists[i], len(lists[i])
                doc, first = int(found.doc[p]), found.first[p]
                around = h[max(words.doc[doc], first - reach):min(words.doc[doc + 1], first + 2 * STRIDE + reach)].tolist()
                if sum(counts[i][x] for x in counts[i].keys() & around) < REWORDED * reach:
                    continue  # too few common words in any order
                share = common_length(item, around) / reach
                answer = share >= REWORDED and has_run(item[-ANSWER:], around)
                leaked = answer or share >= COPIED
                if reach < 2 * ANSWER:  # a few words meet by chance unless they stand together
                    leaked = share == 1 and has_run(item, around)
                if leaked:
                    best[doc, i] = max(best.get((doc, i), (0.0,)), (share, answer, cosine))
            ids = batch.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[d] for d, _ in best], pa.int64()), pa.array([items.ids[i] for _, i in best], pa.int64()),
                pa.array([x[0] for x in best.values()], pa.float64()), pa.array([x[1] for x in best.values()], pa.bool_()),
                pa.array([x[2] for x in best.values()], pa.float64())],
                names=["doc_id", "item_id", "share", "answer", "cosine"])
    return run


def benchmark_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark items inside documents.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; null texts
    and items without words match nothing. Returns one row for each document and
    item found in it: ``doc_id, item_id``, the ``share`` of the item's words that
    occur in order, whether its ``answer`` does, and the passage's ``cosine``.
    """
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    asked = benchmark.selectExpr("cast(item_id as long) as item_id", "cast(text as string) as text").filter(
        "text rlike '[^\\\\x09-\\\\x0D ]'")
    blocks = -(-asked.count() // BLOCK_ITEMS)
    found = spark.createDataFrame([], "doc_id long, item_id long, share double, answer boolean, cosine double")
    for k in range(blocks):
        items = Items.of(asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect())
        if items.ids:
            vectors = latent_vectors(docs, items)
            found = found.union(docs.mapInArrow(search(items, vectors), found.schema))
    return found


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found, with all columns."""
    leaks = benchmark_leaks(spark, docs, benchmark).select(F.col("doc_id").alias("__leak")).distinct()
    return docs.join(leaks, F.col("doc_id") == F.col("__leak"), "left_anti")
