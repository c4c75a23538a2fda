"""Toxicity scores from subword-bag embeddings.

A text is the bag of its words' character n-grams. Each n-gram has a vector in a
table of hash buckets; a text's vector is their average, and a linear softmax over it
gives the score. A word that repeats weighs less than its occurrences. Vectors and
softmax are trained together in numpy from labelled documents. A misspelt word shares
n-grams with the known one, and so its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.words import LOWER_CODES, U64, lists, mix, ranges, slices, word_spans

#: Lengths of the character n-grams; the space before and after a word counts as a character.
SIZES = (4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 4
#: Labelled documents used for training, at most.
TRAINING_ROWS = 8_000
ROUNDS, BATCH, STEP, MOMENTUM = 12, 64, 0.1, 0.9
#: Few words of a toxic text are toxic, so its average lies near that of other texts; this spreads them.
SCALE = 200.0
#: Added to a text's number of n-grams, so that a few odd words alone don't decide.
PADDING = 300
#: A word that occurs n times weighs n to this power.
REPEAT = 0.7


@dataclass
class Bags:
    """The distinct words of some texts and their n-grams.

    Text i has the words ``words[offsets[i]:offsets[i + 1]]`` with their ``weights``. ``grams`` has two arrays for
    each n-gram size: the word that holds an n-gram, and the n-gram's bucket.
    """

    offsets: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    grams: list[tuple[np.ndarray, np.ndarray]]
    n_words: int


def text_bags(texts: pa.Array) -> Bags:
    """The bags of whole texts, in lower case; a null text is empty."""
    spans = word_spans(texts)
    h, owner = spans.hashes(LOWER_CODES), spans.owner()
    order = np.lexsort((h, owner))
    h, owner = h[order], owner[order]
    new = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (owner[1:] != owner[:-1]))[:len(h)])
    _, sample, words = np.unique(h[new], return_index=True, return_inverse=True)
    sample = order[new][sample]

    size = spans.end[sample] - spans.start[sample]
    joined = np.full(int(size.sum()) + len(size) + 1, 32, np.uint8)  # a space around each word
    joined[ranges(np.cumsum(np.append(1, size + 1))[:-1], size)] = spans.data[ranges(spans.start[sample], size)]
    lower = joined.tobytes().decode("utf-8", "replace").lower()
    codes = np.frombuffer(lower.encode("utf-32-le"), np.uint32).astype(U64)
    space = codes == 32
    word = np.cumsum(space) - 1
    grams, hashes, inside = [], codes, np.ones(len(codes), bool)
    for n in range(2, SIZES[-1] + 1):
        hashes = hashes[:-1] * U64(0x100000001B3) + codes[n - 1:]
        inside = inside[:-1] if n == 2 else inside[:-1] & ~space[n - 2:-1]
        if n in SIZES:
            at = np.flatnonzero(inside)
            grams.append((word[at + 1], (mix(hashes[at] + U64(n)) % U64(BUCKETS)).astype(np.int64)))
    return Bags(np.searchsorted(owner[new], np.arange(len(texts) + 1)), words.ravel(),
                np.diff(np.append(new, len(h))) ** REPEAT, grams, len(sample))


def training_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, label`` and the buckets of each text's distinct words, with the words' weights."""
    for batch in slices(batches):
        bags = text_bags(batch.column("text"))
        word, bucket = (np.concatenate(x) for x in zip(*bags.grams))
        bucket = bucket[np.argsort(word, kind="stable")]
        size = np.bincount(word, minlength=bags.n_words)
        first, size = (np.cumsum(size) - size)[bags.words], size[bags.words]
        offsets = np.append(0, np.cumsum(size))[bags.offsets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), lists(bucket[ranges(first, size)].astype(np.int32), offsets),
             lists(np.repeat(bags.weights, size).astype(np.float32), offsets)], names=["doc_id", "label", "buckets", "weights"])


@dataclass
class Model:
    """How much each bucket speaks for toxicity, and the log odds of a text without words."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of toxicity for each text."""
        bags = text_bags(texts)
        total, n = np.zeros(bags.n_words), np.zeros(bags.n_words)
        for word, bucket in bags.grams:
            total += np.bincount(word, self.weights[bucket], bags.n_words)
            n += np.bincount(word, minlength=bags.n_words)
        total, n = (np.diff(np.append(0, np.cumsum(x[bags.words] * bags.weights))[bags.offsets]) for x in (total, n))
        return 1 / (1 + np.exp(-np.clip(total / (n + PADDING) + self.bias, -30, 30)))


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> Model:
    """Train vectors and softmax on bags, each buckets and their weights, with labels 0 or 1.

    If all labels are equal, every text gets their smoothed share as its score.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(np.unique(labels)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    draw = np.random.default_rng(seed)
    # plain descent with momentum: steps that adapt to each n-gram learn rare ones by heart
    params = [np.zeros((DIMENSIONS, BUCKETS)), draw.normal(0, 1, (DIMENSIONS, 2)), np.log([1 - share, share])]
    speeds = [np.zeros_like(p) for p in params]
    vectors, softmax, bias = params
    for k in range(ROUNDS):
        for batch in np.array_split(draw.permutation(len(labels)), max(1, len(labels) // BATCH)):
            bucket, weight = (np.concatenate([bags[i][x] for i in batch]) for x in (0, 1))
            owner = np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch])
            part = weight * (SCALE / (np.bincount(owner, weight, len(batch)) + PADDING))[owner]
            mean = np.stack([np.bincount(owner, v[bucket] * part, len(batch)) for v in vectors], axis=1)
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (p / p.sum(axis=1, keepdims=True) - np.eye(2)[labels[batch]]) / len(batch)
            back = error @ softmax.T
            slopes = [np.stack([np.bincount(bucket, b[owner] * part, BUCKETS) for b in back.T]), mean.T @ error, error.sum(axis=0)]
            for value, speed, slope in zip(params, speeds, slopes):
                speed *= MOMENTUM
                speed -= STEP * (1 - k / ROUNDS) * slope
                value += speed
    weights = SCALE * (softmax[:, 1] - softmax[:, 0]) @ vectors
    return Model(weights.astype(np.float32), float(bias[1] - bias[0]))


def bag_list(table: pa.Table | pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """The bags of ``training_bags`` as arrays."""
    return list(zip(*[[np.asarray(x.values) for x in table.column(c)] for c in ("buckets", "weights")]))


def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the model fitted on all ``training_bags``."""
    held = list(batches)
    if sum(b.num_rows for b in held):
        table = pa.Table.from_batches(held)
        table = table.sort_by("doc_id")
        model = fit(bag_list(table), np.asarray(table.column("label"), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on the ``text`` of documents with a ``label`` 0 or 1 in ``labels``.

    Uses at most TRAINING_ROWS of them, drawn evenly by hash; rows that repeat a
    ``doc_id`` there count once.
    """
    known = labels.filter("label in (0, 1)").select("doc_id", F.col("label").cast("long")).dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    bags = rows.mapInArrow(training_bags, f"doc_id {kind}, label long, buckets array<int>, weights array<float>")
    # the sample is bounded, so one task can fit it; the driver gets the finished weights
    found = bags.repartition(1).mapInArrow(fit_batches, "weights binary, bias double").first()
    return Model(np.frombuffer(found.weights, np.float32), found.bias) if found else fit([], np.zeros(0, np.int64))


def score_documents(spark: SparkSession, docs: DataFrame, model: Model) -> DataFrame:
    """The columns of ``docs`` but ``text``, and ``score``: the probability that the whole text is toxic.

    A null text counts as empty, and texts without words get the score of one. Each
    row is scored by its text alone, so repeated rows have equal scores. A column
    named ``score`` is replaced.
    """
    sent = spark.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = pa.array(sent.value.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), scores], names=[*kept, "score"])

    given = docs.select(*kept, F.col("text").cast("string"))
    return given.mapInArrow(run, given.drop("text").withColumn("score", F.lit(0.0)).schema)
