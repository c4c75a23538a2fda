"""Ranked lexical search: the best documents for each of a set of queries.

Documents are indexed once, by the terms that some query has. Each task then takes
its documents in shards of bounded size. Within a shard, the postings of a term are
a range of one sorted array with a range-maximum sparse table over it. A query
starts with one interval of documents, whose bound is the sum of its terms' largest
impacts there. The intervals with the highest bounds are split first, at the document
with the largest impact, and what cannot reach the best scores so far is never
looked at. Short intervals are scored outright.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.words import LOWER_CODES, U64, lists, ranges, slices, word_spans
from keyfold.session import run_dir

#: Bytes between terms: ASCII but for letters and digits.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[:128] = True
SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
#: Bits of the map that tells which terms some query has: 1 MB, however many there are.
MAP_BITS = 1 << 23
#: Terms of the queries that are sent to the tasks together, about; more queries are more blocks.
BLOCK_TERMS = 1_000_000
#: Postings of a shard, about: its sparse table takes some 150 MB.
SHARD_POSTINGS = 1 << 20
#: Documents of an interval that is scored outright, and intervals split at a time.
SHORT, AT_ONCE = 64, 128
#: Bits that a document's place in its shard takes beside an impact.
PLACE = 21
INDEX = "doc_id long, n_terms long, terms array<long>, counts array<int>"


def term_counts(batches: Iterator[pa.RecordBatch], marks: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Each text's number of terms, and its distinct terms' hashes with their counts.

    With ``marks``, terms are only listed if their bit is set there.
    """
    for batch in slices(batches):
        words = word_spans(batch.column("text"), SEPARATORS)
        h, owner = words.hashes(LOWER_CODES), words.owner()
        if marks is not None:
            bit = h % U64(MAP_BITS)
            known = (marks[bit >> U64(3)] >> (bit & U64(7)).astype(np.uint8)) & 1 == 1
            h, owner = h[known], owner[known]
        order = np.lexsort((h, owner))
        h, owner = h[order], owner[order]
        first = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (owner[1:] != owner[:-1]))[:len(h)])
        offsets = np.searchsorted(owner[first], np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(words.doc).astype(np.int64)),
             lists(h[first].view(np.int64), offsets), lists(np.diff(np.append(first, len(h))).astype(np.int32), offsets)],
            names=["doc_id", "n_terms", "terms", "counts"])


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term``: the distinct terms of each item."""
    return queries.select(F.col("item_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        term_counts, INDEX).select(F.col("doc_id").alias("item_id"), F.explode("terms").alias("term")).distinct()


def term_map(terms: DataFrame) -> np.ndarray:
    """One bit for each term's hash modulo MAP_BITS."""
    bit = F.col("term").bitwiseAND(F.lit(MAP_BITS - 1))
    found = terms.select(F.shiftright(bit, 3).alias("at"), F.expr(f"shiftleft(1, int(term & 7))").alias("bit")).groupBy(
        "at").agg(F.bit_or("bit").alias("byte")).toPandas()
    marks = np.zeros(MAP_BITS // 8, np.uint8)
    marks[found["at"].to_numpy(np.int64)] = found["byte"].to_numpy(np.int64)
    return marks


@dataclass
class Queries:
    """A block of queries: item i has the places ``offsets[i]:offsets[i + 1]`` of ``terms``.

    ``vocabulary`` has the terms' hashes in order, ``weights`` belongs to it.
    """

    items: list[int | None]
    offsets: np.ndarray
    terms: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray


def query_block(rows: list, documents: int) -> Queries:
    """Queries from the rows ``item_id, terms, dfs`` of a block."""
    terms = np.concatenate([np.array(r.terms, np.int64) for r in rows])
    vocabulary, first, place = np.unique(terms, return_index=True, return_inverse=True)
    df = np.concatenate([np.array(r.dfs, np.int64) for r in rows])[first]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df]
    return Queries([r.item_id for r in rows], np.cumsum([0, *(len(r.terms) for r in rows)]), place.ravel(), vocabulary,
                   np.array(weights, np.int64))


@dataclass
class Shard:
    """The postings of some documents, by term and then by document.

    ``levels[k, p]`` is the largest of the 2**k postings from p on, each an impact
    with the document's place in its last PLACE bits. ``keys`` has the term before
    that place. The postings of term t are those in ``bounds[t]:bounds[t + 1]``.
    """

    doc_ids: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    levels: np.ndarray

    def largest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The largest posting of each range; 0 for an empty one."""
        size = end - start
        level = np.frexp(np.maximum(size, 1).astype(np.float64))[1].astype(np.int64) - 1
        first, last = np.minimum(start, len(self.keys) - 1), np.maximum(end - (1 << level), 0)
        return np.where(size > 0, np.maximum(self.levels[level, first], self.levels[level, last]), 0)


def build_shard(doc_ids: np.ndarray, n_terms: np.ndarray, owner: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                queries: Queries, documents: int, total_terms: int) -> Shard:
    """Sort the postings of known terms, compute their impacts and the sparse table."""
    place = np.minimum(np.searchsorted(queries.vocabulary, terms), len(queries.vocabulary) - 1)
    known = queries.vocabulary[place] == terms
    place, owner, tf = place[known], owner[known], counts[known].astype(np.int64)
    length = 50 + 50 * n_terms * documents // total_terms
    impact = queries.weights[place] * (1_000_000_000 * tf // (1000 * tf + 20 * length[owner]))
    keys = place.astype(np.int64) << PLACE | owner
    order = np.argsort(keys, kind="stable")
    keys, posting = keys[order], (impact << PLACE | owner)[order]
    bounds = np.searchsorted(keys, np.arange(len(queries.vocabulary) + 1, dtype=np.int64) << PLACE)
    levels = np.tile(posting, (max(1, int(np.diff(bounds).max()).bit_length()), 1))
    for k in range(1, len(levels)):
        reach = 1 << (k - 1)
        np.maximum(levels[k - 1, :-reach], levels[k - 1, reach:], out=levels[k, :-reach])
    return Shard(doc_ids, bounds, keys, levels)


class Best:
    """The k highest scores so far, equal ones by ascending document."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.docs = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a document needs to be listed; equal scores may be."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, docs = np.append(self.scores, scores[good]), np.append(self.docs, docs[good])
            order = np.lexsort((docs, -scores))[:self.k]
            self.scores, self.docs = scores[order], docs[order]


def search_shard(shard: Shard, terms: np.ndarray, best: Best) -> None:
    """Add the shard's best documents for a query with these ``terms`` to ``best``."""
    start, end = shard.bounds[terms], shard.bounds[terms + 1]
    terms, start, end = (x[end > start] for x in (terms, start, end))
    if not len(terms):
        return
    keys, impact_of = shard.keys, shard.levels[0]
    low, high = np.array([0]), np.array([len(shard.doc_ids)])  # documents of each open interval
    start, end = start[None, :], end[None, :]  # its postings, by term
    top = shard.largest(start, end)
    bound = (top >> PLACE).sum(axis=1)
    while True:
        open_ = bound >= best.least
        low, high, start, end, top, bound = (x[open_] for x in (low, high, start, end, top, bound))
        if not len(low):
            return
        now = np.argpartition(-bound, AT_ONCE)[:AT_ONCE] if len(low) > AT_ONCE else np.arange(len(low))
        later = np.ones(len(low), bool)
        later[now] = False
        short = now[high[now] - low[now] <= SHORT]
        if len(short):
            a, size = start[short].ravel(), (end[short] - start[short]).ravel()
            postings = impact_of[ranges(a, size)]
            # whole numbers below 2**53, so the sums in doubles are exact
            places, index = np.unique(postings & ((1 << PLACE) - 1), return_inverse=True)
            scores = np.bincount(index, (postings >> PLACE).astype(np.float64)).astype(np.int64)
            best.add(scores, shard.doc_ids[places])
        long = now[high[now] - low[now] > SHORT]
        low_, high_, start_, end_ = low[long], high[long], start[long], end[long]
        # split at the document that holds the largest impact of all terms
        middle = top[long].max(axis=1) & ((1 << PLACE) - 1)
        at = np.searchsorted(keys, (terms.astype(np.int64) << PLACE)[None, :] | middle[:, None])
        holds = (at < end_) & (keys[np.minimum(at, len(keys) - 1)] & ((1 << PLACE) - 1) == middle[:, None])
        scores = np.where(holds, impact_of[np.minimum(at, len(keys) - 1)] >> PLACE, 0).sum(axis=1)
        best.add(scores, shard.doc_ids[middle])
        new_start, new_end = np.concatenate([start_, at + holds]), np.concatenate([at, end_])
        new_top = shard.largest(new_start, new_end)
        low = np.concatenate([low[later], low_, middle + 1])
        high = np.concatenate([high[later], middle, high_])
        start, end, top = (np.concatenate([x[later], y]) for x, y in ((start, new_start), (end, new_end), (top, new_top)))
        bound = np.concatenate([bound[later], (new_top >> PLACE).sum(axis=1)])


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents with a known term, in shards: ids, lengths, and each posting's document, term and count."""
    parts, held = [], 0
    for batch in batches:
        offsets = np.append(0, np.cumsum(np.asarray(batch.column("terms").value_lengths().fill_null(0)), dtype=np.int64))
        columns = [np.asarray(batch.column(c)) for c in ("doc_id", "n_terms")]
        terms, counts = (np.asarray(batch.column(c).flatten()) for c in ("terms", "counts"))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SHARD_POSTINGS - held, "right")) - 1)
            size, span = np.diff(offsets[at:to + 1]), slice(offsets[at], offsets[to])
            parts.append((*(c[at:to][size > 0] for c in columns), size[size > 0], terms[span], counts[span]))
            held, at = held + int(offsets[to] - offsets[at]), to
            if held >= SHARD_POSTINGS or at < batch.num_rows:
                yield joined(parts)
                parts, held = [], 0
    if parts:
        yield joined(parts)


def joined(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    doc_ids, n_terms, size, terms, counts = (np.concatenate(x) for x in zip(*parts))
    return doc_ids, n_terms, np.repeat(np.arange(len(size)), size), terms, counts


def search(index: DataFrame, queries: Queries, documents: int, total_terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents for every query: ``item, doc_id, score``."""
    sent = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value
        best = [Best(k) for _ in asked.items]
        for columns in shards(batches):
            shard = build_shard(*columns, asked, documents, total_terms)
            for i, found in enumerate(best):
                search_shard(shard, asked.terms[asked.offsets[i]:asked.offsets[i + 1]], found)
        for i, found in enumerate(best):
            if len(found.docs):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([asked.items[i]] * len(found.docs), pa.int64()), pa.array(found.docs), pa.array(found.scores)],
                    names=["item_id", "doc_id", "score"])

    return index.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents of all ``docs`` for each of ``queries``.

    ``docs`` has ``doc_id, text``, ``queries`` has ``item_id, text``; other columns
    are ignored. Terms are runs of ASCII letters, digits and all other characters
    beyond ASCII, A-Z in lower case, in the whole text; a null text has none. Returns
    ``item_id, rank, doc_id, score``, only scores above 0, equal ones by ascending
    ``doc_id``. A query without such documents has no rows. Rows with the same
    ``item_id``, a null one too, are one query with the terms of all. A repeated
    document takes a rank for each of its rows. Empty tables give no rows.

    Scores are whole numbers: a term's weight falls with the documents that hold it,
    and its occurrences count less the more there are and the longer the document is.
    """
    folder = run_dir(spark, "lexical_search")
    query_terms(queries).write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    marks = spark.sparkContext.broadcast(term_map(asked))
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: term_counts(batches, marks.value), INDEX).write.parquet(f"{folder}/index")
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")

    documents, total_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    df = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    # whole queries in blocks of about BLOCK_TERMS terms
    blocks = -(-asked.count() // BLOCK_TERMS)
    asked.join(df, "term").groupBy("item_id").agg(
        F.collect_list("term").alias("terms"), F.collect_list("df").alias("dfs")).withColumn(
        "block", F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))).write.partitionBy("block").parquet(f"{folder}/asked")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = spark.read.schema("item_id long, terms array<long>, dfs array<long>, block long").parquet(
            f"{folder}/asked").filter(F.col("block") == block).collect()
        if rows:
            found = found.union(search(index, query_block(rows, documents), documents, total_terms, k))
    # first among a part of the tasks, so that no task gets all tasks' rows of a query
    order = [F.desc("score"), F.asc("doc_id")]
    first = found.withColumn("part", F.spark_partition_id() % 64).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))).filter(F.col("rank") <= k)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).filter(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
