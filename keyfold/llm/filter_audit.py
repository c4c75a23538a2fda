"""Audit of how filters interact: what each removes in every order they can run in.

Each document's failures form a bit mask, so all documents shrink to one row of
counts for each mask. The orders of the filters are numbered lexicographically
(their Lehmer rank). All orders with the same beginning are neighbours in that
numbering, so the orders in which a mask is removed at a given step are a few
intervals. The mask's count is added where an interval begins and taken off where
it ends; running sums over the ranks then give every order's totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.session import run_dir

#: ASCII white space, as a class of characters in a pattern.
SPACES = r"[\x09-\x0D\x20]"
#: Filter letter: condition that a failing document meets. The position is the bit.
CONDITIONS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbol",
}
#: The filter against copies; it needs the whole table.
COPY = "E"
LETTERS = "".join(CONDITIONS) + COPY
COUNTED = ("removed", "good_lost", "toxic_lost")


def removal_intervals(mask: int, left: str = LETTERS, step: int = 1, rank: int = 0) -> Iterator[tuple[int, int, int]]:
    """``step, start, end``: the ranks of orders that remove a document with ``mask`` at ``step``.

    ``left`` are the filters that have not run yet in the orders from ``rank`` on.
    """
    width = math.factorial(len(left) - 1) if left else 0
    for digit, letter in enumerate(left):
        start = rank + digit * width
        if mask >> LETTERS.index(letter) & 1:
            yield step, start, start + width
        else:
            yield from removal_intervals(mask, left.replace(letter, ""), step + 1, start)


def document_masks(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest, mask``: each row's failures, but for copies, and a digest of its text."""
    text = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = text.withColumn("words", F.expr(
        f"filter(split(text, r'{SPACES}+'), x -> x <> '')"))
    measured = words.selectExpr(
        "doc_id", "part", "unhex(left(sha2(text, 256), 32)) as digest", "size(words) as n_words",
        "size(array_distinct(words)) as n_distinct", "regexp_count(text, '[A-Z]') as n_capitals",
        "char_length(text) as n_chars", "text rlike '[#$%&*|]' as has_symbol")
    bits = [f"if({sql}, {1 << k}, 0)" for k, sql in enumerate(CONDITIONS.values())]
    return measured.selectExpr("doc_id", "part", "digest", f"{' + '.join(bits)} as mask")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, removed, good_lost, toxic_lost``: documents, good ones and toxic ones with each mask.

    Copies are counted by text before they meet, so a text that fills a third
    of the table is a few rows.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"),
                                         F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    texts = (document_masks(docs).join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
             .groupBy("digest", "part", "mask", "good", "toxic")
             .agg(F.count("*").alias("n"), F.min("doc_id").alias("first")))
    first = F.row_number().over(Window.partitionBy("digest").orderBy("first", "part", "good", "toxic")) == 1
    copy = 1 << LETTERS.index(COPY)
    split = texts.withColumn("kept", first.cast("long")).selectExpr(
        "part", "good", "toxic", f"inline(array(struct(mask, kept as n), struct(mask + {copy} as mask, n - kept as n)))")
    return split.filter("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("removed"), F.sum(F.expr("n * good")).alias("good_lost"),
        F.sum(F.expr("n * toxic")).alias("toxic_lost"))


def filter_orders(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Totals of every order and step from the counts of masks; see ``audit_filters``."""
    size = math.factorial(len(LETTERS))
    intervals = spark.createDataFrame(
        [(mask, *i) for mask in range(1 << len(LETTERS)) for i in removal_intervals(mask)],
        "mask int, step int, start int, stop int")
    ends = counts.join(F.broadcast(intervals), "mask").selectExpr(
        "part", "step", "inline(array(struct(start as rank, 1 as sign), struct(stop as rank, -1 as sign)))", *COUNTED)
    points = ends.filter(f"rank < {size}").selectExpr("part", "step", "rank", *[f"sign * {c} as {c}" for c in COUNTED])
    zeros = counts.select("part").distinct().selectExpr(
        "part", f"explode(sequence(1, {len(LETTERS)})) as step").selectExpr(
        "part", "step", f"explode(sequence(0, {size - 1})) as rank", *[f"0L as {c}" for c in COUNTED])
    ranks = Window.partitionBy("part", "step").orderBy("rank")
    summed = points.union(zeros).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTED]).select(
        "part", "step", "rank", *[F.sum(c).over(ranks).alias(c) for c in COUNTED])

    orders = F.array(*[F.lit("".join(p)) for p in permutations(LETTERS)])
    named = summed.withColumn("filter_order", F.get(orders, F.col("rank"))).withColumn(
        "letter", F.expr("substr(filter_order, step, 1)"))
    each = counts.selectExpr("part", "mask", "removed", f"explode(sequence(0, {len(LETTERS) - 1})) as bit").groupBy(
        "part", F.expr(f"substr('{LETTERS}', bit + 1, 1)").alias("letter")).agg(
        F.sum("removed").alias("documents"),
        F.sum(F.expr("if(getbit(mask, bit) = 1, removed, 0L)")).alias("failing"),
        F.sum(F.expr("if(mask = shiftleft(1, bit), removed, 0L)")).alias("unique_fails"))
    so_far = F.sum("removed").over(Window.partitionBy("part", "rank").orderBy("step"))
    return named.withColumn("so_far", so_far).join(each, ["part", "letter"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("so_far")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley"))


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the five filters remove from ``docs`` at every step of all 120 orders.

    ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, quality, toxic``;
    other columns are ignored. Each language is a part of its own; a null language
    is the empty string, a null text an empty one. One row for each part, order
    and step: ``kept`` after it, ``removed`` by it, ``redundant`` (would fail here,
    but went earlier), ``unique_fails`` (fail this filter alone), ``good_lost`` and
    ``toxic_lost`` (removed here), and ``shapley``, the filter's removals over all orders.

    Of equal texts in the whole table only the smallest ``doc_id`` is no copy; of
    rows that repeat it, one. Several labels of one document count as good or toxic if one
    says so. A table without rows has no parts and gives no rows.
    """
    path = run_dir(spark, "filter_audit")  # small from here on: written once, as several sums read it
    mask_counts(docs, labels).selectExpr("part", "int(mask) as mask", *COUNTED).write.parquet(path)
    return filter_orders(spark, spark.read.parquet(path))
